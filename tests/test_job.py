import logging
from pathlib import Path

import pytest

from tests import golden
from tests.support import assert_same_rows, list_data_files, create_df, line, rows_of
from waybill import LayoutError, OutputExistsError, SettingsError, load, run
from waybill.plans.environments import resolve_environments
from waybill.plans.job import rebuild_processed
from waybill.schema import LOAD_TIME_COLUMN, PROCESSED_COLUMNS
from waybill.settings import LAYOUTS
from waybill.sources.tables import read_table

FEBRUARY_SCOPE = {"start_date": "2025-02-01", "end_date": "2025-02-28", "country": "EC"}


def sizes(result):
    return result.curated.read().count(), result.processed.read().count()


@pytest.mark.parametrize("output_format", ["parquet", "orc", "json", "csv"])
def test_default_run_writes_golden_rows(spark, settings, output_format):
    result = run(spark, settings.override(output_format=output_format))
    stored_df = result.processed.read()
    assert_same_rows(
        rows_of(stored_df),
        [(*row, result.loaded_at) for row in golden.EXPECTED_PROCESSED_ROWS],
    )
    assert {
        name.split("/")[0] for name in list_data_files(settings.processed_path)
    } == {f"fecha_proceso={row[1]}" for row in golden.EXPECTED_PROCESSED_ROWS}


def test_stage_row_counts_are_logged(spark, settings, caplog):
    with caplog.at_level(logging.INFO, "waybill"):
        result = run(spark, settings)
    assert [
        count.rows_out for count in result.stage_counts
    ] == golden.EXPECTED_STAGE_ROW_COUNTS
    assert "step 4 numeric_bounds: 16 rows in, 12 rows out" in caplog.messages
    assert (
        run(spark, settings.override(save_mode="ignore")).stage_counts
        == result.stage_counts
    )


def test_stage_counts_when_all_rows_are_rejected_or_input_is_empty(
    spark, settings, caplog
):
    result = run(spark, settings.override(valid_types=[]))
    assert [count.rows_out for count in result.stage_counts] == [
        21,
        21,
        16,
        12,
        0,
        0,
        0,
        0,
    ]
    assert "no line was kept" in caplog.text
    Path(settings.input_path).write_text(
        golden.INPUT_CSV.splitlines()[0], encoding="utf-8"
    )
    assert [count.rows_out for count in run(spark, settings).stage_counts] == [0] * 8


def test_invalid_date_range_is_rejected_before_reading(spark, settings):
    with pytest.raises(SettingsError):
        run(spark, settings.override(input_path="/nowhere"), start_date="2025-07-01")


@pytest.mark.parametrize("layout", LAYOUTS)
@pytest.mark.parametrize(
    ("second_run", "curated_rows", "processed_rows"),
    [
        ({}, 8, 8),
        ({"country": "PE"}, 0, 8),
        ({"save_mode": "append"}, 16, 16),
        ({"save_mode": "ignore", "end_date": "2025-07-01"}, 8, 9),
    ],
    ids=["same", "empty", "append", "ignore"],
)
def test_rerun_respects_save_mode_and_scope(
    spark, settings, layout, second_run, curated_rows, processed_rows
):
    settings = settings.override(layout=layout)
    run(spark, settings)
    files_before = list_data_files(settings.processed_path)
    assert sizes(run(spark, settings.override(**second_run))) == (
        curated_rows,
        processed_rows,
    )
    if second_run:
        assert files_before.items() <= list_data_files(settings.processed_path).items()


@pytest.mark.parametrize(
    ("layout", "rows"), [("date", 6), ("date_folders", 6), ("date_country", 8)]
)
def test_single_country_rerun_overwrites_only_affected_partitions(
    spark, settings, layout, rows
):
    settings = settings.override(layout=layout)
    run(spark, settings)
    files_before = list_data_files(settings.processed_path)
    assert sizes(run(spark, settings, **FEBRUARY_SCOPE)) == (1, rows)
    replaced = {
        name
        for name, _ in files_before.items()
        - list_data_files(settings.processed_path).items()
    }
    assert replaced and all("20250214" in name for name in replaced)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_error_mode_leaves_existing_output_unchanged(spark, settings, tmp_path, layout):
    error_settings = settings.override(layout=layout, save_mode="error")
    run(spark, error_settings, end_date="2025-02-28")
    files_before = list_data_files(tmp_path)
    with pytest.raises(OutputExistsError) as exc_info:
        run(
            spark,
            error_settings.override(curated_path=str(tmp_path / "other")),
            start_date="2025-02-10",
        )
    assert {name[:8] for name in exc_info.value.partitions} == {"20250214"}
    with pytest.raises(OutputExistsError, match="curated"):
        run(spark, error_settings, start_date="2025-06-01")
    assert list_data_files(tmp_path) == files_before


@pytest.mark.parametrize("layout", LAYOUTS)
def test_partition_layout_mismatch_raises(spark, settings, tmp_path, layout):
    run(spark, settings.override(layout=layout))
    files_before = list_data_files(tmp_path)
    for other_layout in set(LAYOUTS) - {layout}:
        with pytest.raises(LayoutError):
            run(spark, settings.override(layout=other_layout), **FEBRUARY_SCOPE)
    assert list_data_files(tmp_path) == files_before


@pytest.mark.parametrize("layout", LAYOUTS)
def test_rebuild_removes_rows_of_excluded_delivery_types(spark, settings, layout):
    settings = settings.override(layout=layout)
    result = run(spark, settings)
    rebuilt_table = rebuild_processed(
        result.curated.read(), settings.override(routine_types=["ZVE1"])
    )
    assert rows_of(rebuilt_table.read(), "transporte") == [(2,), (3,), (4,), (4,)]


@pytest.mark.parametrize("save_mode", ["overwrite", "append", "ignore", "error"])
def test_uncommitted_output_of_killed_run_is_not_visible(spark, settings, save_mode):
    stale_result = run(spark, settings.under(f"{settings.curated_path}-stale"))
    task_dir = "_temporary/0/task_202501010000000000000000000000000_0001_m_000000"
    stale_result.curated.read().write.parquet(f"{settings.curated_path}/{task_dir}")
    stale_result.processed.read().write.partitionBy("fecha_proceso").parquet(
        f"{settings.processed_path}/{task_dir}"
    )
    assert sizes(run(spark, settings.override(save_mode=save_mode))) == (8, 8)


def test_date_folders_use_plain_names_and_keep_partition_column(spark, settings):
    run(spark, settings.override(layout="date_folders"))
    root = Path(settings.processed_path)
    assert {path.name for path in root.iterdir()} == {
        str(row[1]) for row in golden.EXPECTED_PROCESSED_ROWS
    }
    partition_df = spark.read.parquet(str(root / "20250214"))
    assert tuple(partition_df.columns) == PROCESSED_COLUMNS
    assert rows_of(partition_df, "fecha_proceso") == [(20250214,)] * 3


def test_rerun_preserves_empty_country_partition_without_duplicates(spark, settings):
    raw_df = create_df(spark, [line(pais=" "), line(pais="007"), line(pais="A/B")])
    for save_mode in ("overwrite", "overwrite", "ignore"):
        result = load(
            raw_df, settings.override(layout="date_country", save_mode=save_mode)
        )
        assert rows_of(result.processed.read(), "pais") == [("",), ("007",), ("A/B",)]


def test_csv_read_preserves_leading_zeros_and_tolerates_ragged_rows(spark, settings):
    header = golden.INPUT_CSV.splitlines()[0]
    lines = ["EC,20250101,1,1,ZPRE,00123,1,1,ST,surplus", "EC,20250101,2", ""]
    Path(settings.input_path).write_text("\n".join([header, *lines]), encoding="utf-8")
    assert rows_of(run(spark, settings).processed.read(), "material") == [("00123",)]


def test_multiple_input_files_require_matching_headers(spark, settings, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_text(golden.INPUT_CSV, encoding="utf-8")
    (tmp_path / "in" / "b.csv").write_text(golden.INPUT_CSV, encoding="utf-8")
    settings = settings.override(input_path=str(tmp_path / "in"))
    result = run(spark, settings)
    assert_same_rows(
        rows_of(result.processed.read().drop(LOAD_TIME_COLUMN)),
        golden.EXPECTED_PROCESSED_ROWS * 2,
    )

    swapped_csv = golden.INPUT_CSV.replace("Precio ($),Cantidad", "Cantidad,Precio ($)")
    (tmp_path / "in" / "b.csv").write_text(swapped_csv, encoding="utf-8")
    with pytest.raises(Exception, match="(?i)header"):
        run(spark, settings)


def test_invalid_environments_are_reported(spark, settings, awkward_dir):
    valid, skipped = resolve_environments(
        read_table(spark, awkward_dir, "entornos"), settings
    )
    assert [config.environment for config in valid] == ["closed", "one/country", "wide"]
    assert "after" in skipped["reversed"] and "YYYY-MM-DD" in skipped["blank date"]
