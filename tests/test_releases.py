"""Tests that releases survive expiry, can be restored, and detect missing or corrupt files."""

import time
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pytest

from tests.support import create_df, line, rows_of
from waybill import HistoryError, SettingsError, load, open_layers
from waybill.maintenance.releases import ReleaseManager, fingerprints
from waybill.maintenance.versions import expire_runs, preview_expiry, undo_run

JAN, FEB, MAR = 20250110, 20250205, 20250320
FIRST = [(JAN, "first", 1), (FEB, "first", 1)]


def extract(spark, material: str, *date_keys: int):
    return create_df(
        spark, [line(material=material, fecha_proceso=key) for key in date_keys]
    )


def stored(table) -> list[tuple]:
    return rows_of(
        table.read(version_column="version"), "fecha_proceso", "material", "version"
    )


def files(settings, date_key: int | str = "*") -> list[Path]:
    return sorted(
        Path(settings.processed_path).glob(
            f"_versions/*/fecha_proceso={date_key}/**/part-*"
        )
    )


@pytest.fixture
def releases(spark, settings, request):
    layout = getattr(request, "param", "date")
    settings = settings.override(versioned=True, retained_runs=0, layout=layout)
    load(extract(spark, "first", JAN, FEB), settings)
    releases = ReleaseManager(spark, settings)
    releases.create("close")
    return releases


def test_release_survives_expiry_until_withdrawn(spark, releases):
    settings = releases.settings
    load(extract(spark, "second", FEB), settings)
    load(extract(spark, "third", FEB), settings)
    estimate = preview_expiry(spark, settings).filter("retained_runs = 0")
    estimate = sum(row.freed_bytes for row in estimate.collect())
    assert sum(expire_runs(spark, settings).freed.values()) == estimate > 0
    release_layers = open_layers(spark, settings, "close")
    assert stored(release_layers.curated) == stored(release_layers.processed) == FIRST

    releases.withdraw("close")
    assert len(expire_runs(spark, settings).freed) == 2
    assert stored(open_layers(spark, settings).processed) == [
        (JAN, "first", 1),
        (FEB, "third", 4),
    ]
    for expired_ref in ("close", 1):
        with pytest.raises(HistoryError):
            releases.restore(expired_ref)


def test_undoing_restored_run_requires_undoing_restore_first(spark, releases):
    load(extract(spark, "second", JAN, FEB), releases.settings)
    releases.restore("close")
    with pytest.raises(HistoryError, match="undo version 4 first"):
        undo_run(spark, releases.settings, 1)


@pytest.mark.parametrize("releases", ["date", "date_country"], indirect=True)
def test_restored_dates_are_retained_after_release_is_withdrawn(spark, releases):
    settings = releases.settings
    load(extract(spark, "second", JAN, FEB, MAR), settings)
    expire_runs(spark, settings)
    releases.restore("close", ("2025-02-01", "2025-03-31"))
    releases.withdraw("close")
    expire_runs(spark, settings)
    current_layers = open_layers(spark, settings)
    assert stored(current_layers.processed) == [(JAN, "second", 3), (FEB, "first", 1)]
    assert current_layers.curated.read().count() == 3 and len(files(settings)) == 2


def test_verify_reports_missing_and_corrupt_files(releases):
    assert {row.unchanged for row in releases.verify("close").collect()} == {True}
    files(releases.settings, JAN)[0].unlink()
    # Simulate file corruption.
    files(releases.settings, FEB)[0].write_bytes(b"no longer Parquet")
    assert rows_of(releases.verify("close")) == [
        ("curated", JAN, 1, 1, True),
        ("curated", FEB, 1, 1, True),
        ("processed", JAN, 1, 0, False),
        ("processed", FEB, 1, 0, False),
    ]


def test_restatements_compare_row_content_without_reading_release_files(
    spark, releases
):
    for path in files(releases.settings):
        path.unlink()
    assert rows_of(releases.restatements("close")) == [
        (JAN, 1, 1, True),
        (FEB, 1, 1, True),
    ]
    load(
        extract(spark, "first", JAN).union(extract(spark, "other", FEB, MAR)),
        releases.settings,
    )
    expected = [(JAN, 1, 1, True), (FEB, 1, 1, False), (MAR, 0, 1, False)]
    assert rows_of(releases.restatements("close")) == expected


def test_fingerprints_detect_null_position_and_duplicates_but_ignore_order(spark):
    groups = [
        [("x", None)],
        [(None, "x")],
        [("x", "y")] * 2,
        [("y", "x")] * 2,
        [("x", "")],
    ]
    groups += [[("x", "y"), ("y", "x")], [("y", "x"), ("x", "y")]]
    rows = [(group_id, *row) for group_id, group in enumerate(groups) for row in group]
    rows = create_df(spark, rows, "bag int, a string, b string")
    result = rows_of(fingerprints(rows, "bag", ["bag"]))
    assert (
        len({digest for *_, digest in result}) == 6 and result[5][1:] == result[6][1:]
    )
    widened_df = rows.selectExpr(
        "b", "CAST(NULL AS string) AS aa", "a", "bag", "rand() AS noise"
    )
    assert rows_of(fingerprints(widened_df, "bag", ["bag", "noise"])) == result


def test_release_names_are_validated_and_cannot_be_reassigned(spark, releases):
    load(extract(spark, "second", FEB), releases.settings)
    for name in ("close", "42", " "):
        with pytest.raises(SettingsError):
            releases.create(name)
    with pytest.raises(HistoryError, match="already names version 1"):
        releases.log.release("close", 3)
    releases.create("close", 1)
    releases.create("audit", 1)
    assert releases.log.latest().releases == {"close": 1, "audit": 1}
    with pytest.raises(SettingsError):
        ReleaseManager(spark, releases.settings.override(versioned=False))


def test_reader_within_retention_period_survives_compaction_of_old_runs(
    spark, settings
):
    settings = settings.override(versioned=True, retained_runs=0, retained_hours=1)
    for material in ("first", "second"):
        load(extract(spark, material, FEB), settings.override(save_mode="append"))
    # Commit timestamps have one-second resolution.
    time.sleep(1)
    opened_at = datetime.now(UTC)
    reader = open_layers(spark, settings).processed
    reader.compact()
    assert not expire_runs(spark, settings, opened_at + timedelta(hours=1)).freed
    assert stored(reader) == [(FEB, "first", 1), (FEB, "second", 2)]
    assert open_layers(spark, settings).version.runs == []
    assert len(expire_runs(spark, settings, opened_at + timedelta(hours=2)).freed) == 2


def test_recent_runs_are_retained_regardless_of_run_count(spark, settings):
    settings = settings.override(versioned=True, retained_runs=1, retained_hours=6)
    for material in ("first", "second", "third"):
        load(extract(spark, material, FEB), settings)
    assert not expire_runs(spark, settings).freed
    assert open_layers(spark, settings).version.runs == [1, 2, 3]
    assert expire_runs(spark, settings, datetime.now(UTC) + timedelta(hours=7)).freed
    assert open_layers(spark, settings).version.runs == [3]
    with pytest.raises(SettingsError):
        expire_runs(spark, settings.override(versioned=False))
    with pytest.raises(SettingsError):
        settings.override(retained_hours=-1)
