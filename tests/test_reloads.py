"""Tests that reloads replace only in-scope rows, even with concurrent runs on the same dates."""

import pytest
from pyspark.sql.functions import lit

from tests.support import list_data_files, create_df, line, rows_of
from waybill import LayoutError, SettingsError, load, open_layers, open_processed
from waybill.maintenance.reloads import reload, stage_reload
from waybill.maintenance.versions import undo_run
from waybill.sinks.retention import HistoryError

JAN, EARLY, LATE = 20250110, 20250205, 20250220
FEBRUARY_RANGE = {"start_date": "2025-02-01", "end_date": "2025-02-28"}
FIRST = [(JAN, "EC"), (EARLY, "EC"), (EARLY, "GT"), (LATE, "EC")]


def extract(spark, material: str, *date_country_pairs: tuple[int, str]):
    rows = [
        line(material=material, fecha_proceso=key, pais=country)
        for key, country in date_country_pairs
    ]
    return create_df(spark, rows)


def stored(spark, settings) -> list[tuple]:
    return rows_of(
        open_processed(spark, settings).read(), "fecha_proceso", "pais", "material"
    )


def get_february_settings(settings, country: str | None):
    return settings.override(**FEBRUARY_RANGE, country=country)


@pytest.fixture
def versioned(spark, settings):
    settings = settings.override(versioned=True)
    load(extract(spark, "first", *FIRST), settings)
    return settings


@pytest.mark.parametrize("layout", ["date", "date_country"])
@pytest.mark.parametrize("is_versioned", [False, True])
def test_reload_replaces_only_rows_in_scope(spark, settings, layout, is_versioned):
    settings = settings.override(layout=layout, versioned=is_versioned)
    load(extract(spark, "first", *FIRST), settings)
    january_files = list_data_files(f"{settings.processed_path}/fecha_proceso={JAN}")
    incoming_df = extract(
        spark, "new", (JAN, "EC"), (EARLY, "EC"), (EARLY, "EC"), (EARLY, "GT")
    )
    result = reload(incoming_df.drop("ruta"), get_february_settings(settings, "EC"))
    assert rows_of(
        result.processed.read(), "fecha_proceso", "pais", "material", "ruta"
    ) == [
        (JAN, "EC", "first", 10),
        (EARLY, "GT", "first", 10),
        *[(EARLY, "EC", "new", None)] * 2,
    ]
    assert rows_of(result.curated.read(), "material") == [("new",)] * 2
    assert (
        list_data_files(f"{settings.processed_path}/fecha_proceso={JAN}")
        == january_files
    )


def test_concurrent_reloads_of_two_countries_on_same_date_both_commit(spark, versioned):
    ec_reload = stage_reload(
        extract(spark, "ec", (EARLY, "EC")), get_february_settings(versioned, "EC")
    )
    gt_reload = stage_reload(
        extract(spark, "gt", (EARLY, "GT")), get_february_settings(versioned, "GT")
    )
    assert (ec_reload.commit().version, gt_reload.commit().version) == (2, 3)
    expected = [(JAN, "EC", "first"), (EARLY, "EC", "ec"), (EARLY, "GT", "gt")]
    assert stored(spark, versioned) == expected
    assert rows_of(open_layers(spark, versioned).curated.read(), "material") == [
        ("gt",)
    ]


def test_undoing_run_requires_undoing_reload_that_copied_its_rows(spark, versioned):
    initial_rows = stored(spark, versioned)
    reload(extract(spark, "ec", (EARLY, "EC")), get_february_settings(versioned, "EC"))
    reload(extract(spark, "gt", (EARLY, "GT")), get_february_settings(versioned, "GT"))
    with pytest.raises(HistoryError, match="undo version 3 first"):
        undo_run(spark, versioned, 2)
    undo_run(spark, versioned, 3)
    undo_run(spark, versioned, 2)
    assert stored(spark, versioned) == initial_rows


def test_reload_with_incompatible_schema_or_layout_changes_nothing(spark, settings):
    reload(extract(spark, "first", *FIRST), settings)
    files_before = list_data_files(settings.curated_path), list_data_files(
        settings.processed_path
    )
    incoming_df = extract(spark, "new", (EARLY, "EC"))
    with pytest.raises(LayoutError, match="ruta would be stored as both"):
        reload(
            incoming_df.withColumn("ruta", lit("north")),
            get_february_settings(settings, "EC"),
        )
    with pytest.raises(SettingsError):
        reload(incoming_df, settings.override(layout="date_folders"))
    assert (
        list_data_files(settings.curated_path),
        list_data_files(settings.processed_path),
    ) == files_before
