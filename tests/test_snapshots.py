"""Tests for unversioned snapshots: failed or interrupted overwrites and orphan file cleanup."""

from contextlib import contextmanager
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from tests.support import list_data_files, create_df, line, rows_of
from waybill import OutputExistsError, load, open_layers
from waybill.maintenance.versions import convert_to_versioned_layers, expire_runs
from waybill.plans.stored import open_curated
from waybill.sinks.folders import Folder
from waybill.sinks.retention import ExpiryResult, expire_abandoned
from waybill.sinks.snapshot import SnapshotTable

OLD, NEW = [(0,), (1,)], [(10,), (11,)]
# Filesystem operations when two files overwrite two others: write a marker, move three files out,
# write a marker, move three files in, and write a final marker.
STEPS = 9


@pytest.fixture
def snapshot(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path / "snapshot"), spark.range(0).schema)
    table.write(spark.range(0, 2, 1, 2))
    return table


@contextmanager
def killed_before(step: int):
    """Simulate a crash just before the marker write or file move at zero-based index `step`."""
    step_counter = count()

    def with_fault_injection(operation):
        def wrapper(*args):
            if next(step_counter) == step:
                raise KeyboardInterrupt
            operation(*args)

        return wrapper

    with pytest.MonkeyPatch.context() as patch, pytest.raises(KeyboardInterrupt):
        for name in ("mark", "move_to"):
            patch.setattr(Folder, name, with_fault_injection(getattr(Folder, name)))
        yield


def list_hidden_entries(table) -> list[str]:
    return sorted(path.name for path in Path(table.path).glob("_*"))


def test_failed_overwrite_preserves_existing_rows(spark, snapshot):
    files_before = list_data_files(snapshot.path)
    fail_on_last_row = when(col("id") < 9_999, col("id")).otherwise(
        raise_error("disk full")
    )
    with pytest.raises(Exception, match="disk full"):
        snapshot.write(
            spark.range(0, 10_000, 1, 1).select(fail_on_last_row.alias("id"))
        )
    assert (
        rows_of(snapshot.read()) == OLD
        and list_data_files(snapshot.path) == files_before
    )
    assert list_hidden_entries(snapshot) == ["_SUCCESS"]


@pytest.mark.parametrize("step", range(STEPS))
def test_interrupted_overwrite_leaves_consistent_snapshot(spark, snapshot, step):
    with killed_before(step):
        snapshot.write(spark.range(10, 12, 1, 2))
    expected = NEW if step else OLD
    assert rows_of(snapshot.read()) == expected and snapshot.has_data()
    if "_SUCCESS" in list_hidden_entries(snapshot):
        assert rows_of(spark.read.parquet(snapshot.path)) in (OLD, NEW)

    with pytest.raises(OutputExistsError):
        snapshot.write(spark.range(1), "error")
    assert rows_of(
        spark.read.parquet(snapshot.path)
    ) == expected and "_SUCCESS" in list_hidden_entries(snapshot)


@pytest.mark.parametrize("output_format", ["parquet", "orc", "json", "csv"])
def test_overwrite_can_read_from_same_snapshot(spark, tmp_path, output_format):
    table = SnapshotTable(spark, str(tmp_path), spark.range(0).schema, output_format)
    table.write(spark.range(2))
    table.write(table.read().withColumn("id", col("id") + 10))
    assert rows_of(table.read()) == NEW and list_hidden_entries(table) == ["_SUCCESS"]


def test_expiry_does_not_delete_files_owned_by_another_application(
    spark, settings, next_program
):
    load(create_df(spark, [line(material="old")]), settings)
    files_before = list_data_files(settings.curated_path)
    next_program()
    result = load(create_df(spark, [line(material="new")]), settings)
    assert rows_of(result.curated.read(), "material") == [("new",)]
    assert expire_runs(spark, settings.override(retained_runs=1)) == ExpiryResult()
    [skipped_dir] = expire_runs(spark, settings.override(retained_runs=0)).left
    assert list_data_files(skipped_dir) == files_before


def test_expiry_deletes_abandoned_staged_write_but_publishes_complete_one(
    spark, snapshot
):
    with killed_before(0):
        snapshot.write(spark.range(5))
    assert len(expire_abandoned(snapshot).freed) == 1 and list_hidden_entries(
        snapshot
    ) == ["_SUCCESS"]
    with killed_before(2):
        snapshot.write(spark.range(10, 12))
    assert list(expire_abandoned(snapshot).left.values()) == [0]
    assert rows_of(spark.read.parquet(snapshot.path)) == NEW


@pytest.mark.parametrize("step", [3, 5])
def test_curated_layer_can_be_read_and_converted_to_versioned_after_crash(
    spark, settings, step
):
    load(create_df(spark, [line(material="old")]).coalesce(1), settings)
    with killed_before(step):
        load(
            create_df(spark, [line()]).withColumn("extra", lit("new")).coalesce(1),
            settings,
        )
    assert rows_of(open_curated(spark, settings).read(), "extra") == [("new",)]
    versioned_settings = settings.override(versioned=True)
    convert_to_versioned_layers(spark, versioned_settings)
    assert rows_of(open_layers(spark, versioned_settings).curated.read(), "extra") == [
        ("new",)
    ]
