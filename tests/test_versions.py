"""Test versioned tables: failed and concurrent writes, time travel, undo and expiry."""

import re
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit, raise_error, when
from pyspark.sql.types import StructType

from tests import golden
from tests.support import assert_same_rows, create_df, line, rows_of
from waybill import (
    HistoryError,
    LayoutError,
    OutputExistsError,
    SettingsError,
    load,
    open_layers,
    run,
    stage,
)
from waybill.maintenance.versions import (
    convert_to_versioned_layers,
    expire_runs,
    preview_expiry,
    undo_run,
)
from waybill.sinks.folders import Folder
from waybill.sinks.retention import ExpiryResult
from waybill.sinks.versioned import VersionedTable

SCHEMA = "fecha_proceso int, value string"
JAN, FEB, MAR = 20250110, 20250210, 20250310


def create_dated_df(spark, value: str, *date_keys: int):
    return create_df(spark, [(date_key, value) for date_key in date_keys], SCHEMA)


def extract(spark, material: str, *date_keys: int, **overrides):
    return create_df(
        spark,
        [line(material=material, fecha_proceso=key, **overrides) for key in date_keys],
    )


def read_layer_rows(layers) -> tuple[list, list]:
    tables = layers.curated, layers.processed
    return tuple(rows_of(table.read(), "fecha_proceso", "material") for table in tables)


def stored_files(folder) -> dict[Path, int]:
    return {path: path.stat().st_mtime_ns for path in Path(folder).rglob("part-*")}


@pytest.fixture
def snapshot(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "snapshot"), spark.range(0).schema)
    table.write(spark.range(3))
    return table


@pytest.fixture
def table(spark, tmp_path):
    schema = StructType.fromDDL(SCHEMA)
    table = VersionedTable(
        spark, str(tmp_path / "table"), schema, partition_by=("fecha_proceso",)
    )
    table.write(create_dated_df(spark, "a", 1, 2))
    return table


@pytest.fixture
def versioned(settings):
    return settings.override(versioned=True)


@pytest.fixture
def first(spark, versioned):
    return load(extract(spark, "first", JAN, FEB), versioned)


def test_failed_write_leaves_snapshot_unchanged(spark, snapshot):
    files_before = stored_files(snapshot.path)
    fail_on_last_row = when(col("id") < 9_999, col("id")).otherwise(
        raise_error("disk full")
    )
    with pytest.raises(Exception, match="disk full"):
        snapshot.write(
            spark.range(0, 10_000, 1, 1).select(fail_on_last_row.alias("id"))
        )
    assert (
        rows_of(snapshot.read()) == [(0,), (1,), (2,)]
        and stored_files(snapshot.path) == files_before
    )


def test_overwriting_snapshot_from_itself_does_not_affect_readers(snapshot):
    pinned_table = snapshot.pinned()
    lazy_df = snapshot.read()
    snapshot.write(snapshot.read().filter("id > 0").withColumn("id", col("id") * 10))
    assert rows_of(snapshot.read(version_column="version")) == [(10, 2), (20, 2)]
    for previous_df in (pinned_table.read(), lazy_df, snapshot.pinned(1).read()):
        assert rows_of(previous_df) == [(0,), (1,), (2,)]
    with pytest.raises(HistoryError, match="no version 3"):
        snapshot.pinned(3)


def test_snapshot_save_modes(spark, snapshot):
    snapshot.write(spark.range(9), "ignore")
    with pytest.raises(OutputExistsError):
        snapshot.write(spark.range(0), "error")
    snapshot.write(spark.range(1), "append")
    assert snapshot.compact() == {""} and rows_of(snapshot.read()) == [
        (0,),
        (0,),
        (1,),
        (2,),
    ]
    snapshot.write(spark.range(0))
    assert snapshot.read().isEmpty() and snapshot.log.latest().number == 4


def test_save_modes_apply_per_partition_without_modifying_existing_files(spark, table):
    files_before = stored_files(table.path)
    table.write(create_dated_df(spark, "b", 2, 3), "ignore")
    with pytest.raises(OutputExistsError, match="including 3$"):
        table.write(create_dated_df(spark, "c", 3, 4), "error")
    table.write(create_dated_df(spark, "d", 1), "append")
    table.write(create_dated_df(spark, "e", 3))
    table.clear({"2", "7"})
    assert rows_of(table.read(version_column="by")) == [
        (1, "a", 1),
        (1, "d", 3),
        (3, "e", 4),
    ]
    assert files_before.items() < stored_files(table.path).items()


def test_read_uses_single_scan_with_partition_pruning(spark, table):
    table.write(create_dated_df(spark, "b", 2, 3))
    plan = (
        table.read()
        .filter("fecha_proceso = 3")
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert plan.count("FileScan") == 1 and re.search(
        r"PartitionFilters: \[[^]]*= 3", plan
    )
    changes_df = table.changes_since(1)
    assert rows_of(changes_df) == [(2, "a", -1), (2, "b", 1), (3, "b", 1)]
    assert not any("fecha_proceso=1" in path for path in changes_df.inputFiles())


def test_commit_retries_when_rename_nests_inside_concurrent_commit(
    spark, table, monkeypatch
):
    original_move = Folder.move_to

    def move_after_concurrent_commit(source: Folder, target: Folder) -> None:
        monkeypatch.undo()
        table.write(create_dated_df(spark, "winner", 1))
        original_move(source, target / "_nested")

    monkeypatch.setattr(Folder, "move_to", move_after_concurrent_commit)
    table.write(create_dated_df(spark, "loser", 2))
    assert rows_of(table.read(version_column="by")) == [
        (1, "winner", 2),
        (2, "loser", 3),
    ]


def test_data_is_kept_when_commit_state_is_unknown(spark, table, monkeypatch):
    original_move = Folder.move_to

    def move_then_raise(source: Folder, target: Folder) -> None:
        original_move(source, target)
        raise RuntimeError("no answer")

    monkeypatch.setattr(Folder, "move_to", move_then_raise)
    with pytest.raises(RuntimeError, match="no answer"):
        table.write(create_dated_df(spark, "b", 2))
    assert rows_of(table.read()) == [(1, "a"), (2, "b")]


@pytest.mark.parametrize(
    ("output_format", "layout"),
    [("parquet", "date"), ("csv", "date_country"), ("json", "date")],
)
def test_versioned_run_matches_golden_rows(spark, versioned, output_format, layout):
    versioned = versioned.override(output_format=output_format, layout=layout)
    result = run(spark, versioned)
    assert (
        result.version == 1
        and [count.rows_out for count in result.stage_counts]
        == golden.EXPECTED_STAGE_ROW_COUNTS
    )
    actual_rows = rows_of(open_layers(spark, versioned).processed.read())
    assert_same_rows(
        actual_rows,
        [(*row, result.loaded_at) for row in golden.EXPECTED_PROCESSED_ROWS],
    )


def test_commit_publishes_both_layers_atomically(spark, versioned, first):
    rows_before = read_layer_rows(first)
    staged = stage(extract(spark, "second", FEB), versioned)
    rows_after = [(FEB, "second")], [(JAN, "first"), (FEB, "second")]
    assert (
        read_layer_rows(open_layers(spark, versioned)) == rows_before
        and read_layer_rows(staged.preview) == rows_after
    )
    staged.commit()
    staged.abort()
    assert read_layer_rows(open_layers(spark, versioned)) == rows_after
    assert read_layer_rows(open_layers(spark, versioned, 1)) == rows_before
    with pytest.raises(RuntimeError, match="already ended"):
        staged.commit()


@pytest.mark.parametrize("stop", [RuntimeError, KeyboardInterrupt])
def test_append_can_be_retried_after_failure_in_processed_layer(
    spark, versioned, first, tmp_path, monkeypatch, stop
):
    original_write = VersionedTable.write
    files_before = stored_files(tmp_path)
    append_settings = versioned.override(save_mode="append")
    raw_df = extract(spark, "more", FEB)

    def write_then_raise(table, *args):
        original_write(table, *args)
        if table.name == "processed":
            raise stop

    monkeypatch.setattr(VersionedTable, "write", write_then_raise)
    with pytest.raises(stop):
        load(raw_df, append_settings)
    monkeypatch.undo()
    assert (stored_files(tmp_path) == files_before) == (stop is RuntimeError)
    assert open_layers(spark, versioned).version.number == 1
    assert (
        read_layer_rows(load(raw_df, append_settings))
        == ([(JAN, "first"), (FEB, "first"), (FEB, "more")],) * 2
    )
    orphaned_dirs = expire_runs(spark, versioned.override(retained_runs=0)).freed
    assert len(orphaned_dirs) == (0 if stop is RuntimeError else 2)


def test_concurrent_loads_to_different_country_partitions_do_not_conflict(
    spark, versioned
):
    country_settings = versioned.override(layout="date_country")
    staged_loads = [
        stage(extract(spark, "A", FEB, pais=code), country_settings)
        for code in ("007", " ")
    ]
    result = [staged.commit() for staged in staged_loads][-1]
    assert rows_of(result.processed.read(), "pais") == [("",), ("007",)]


def test_schema_evolution_allows_missing_columns_but_rejects_type_changes(
    spark, versioned, first
):
    narrow_load = load(extract(spark, "narrow", FEB).drop("ruta"), versioned)
    layers = open_layers(spark, versioned)
    assert "ruta" not in layers.curated.read().columns
    assert rows_of(layers.processed.read(), "ruta") == [(10,), (None,)]
    with pytest.raises(
        LayoutError, match="ruta would be stored as both bigint and string"
    ):
        load(extract(spark, "other", MAR).withColumn("ruta", lit("R-1")), versioned)
    undo_run(spark, versioned, narrow_load.version)
    assert rows_of(open_layers(spark, versioned).curated.read(), "ruta") == [
        (10,),
        (10,),
    ]


def test_load_rejects_settings_incompatible_with_existing_tables(
    spark, versioned, first, tmp_path
):
    raw_df = extract(spark, "other", FEB)
    unversioned = versioned.override(versioned=False)
    load(raw_df, unversioned.under(f"{tmp_path}/plain"))
    files_before = stored_files(tmp_path)
    for incompatible_settings in (
        unversioned,
        versioned.under(f"{tmp_path}/plain"),
        versioned.override(layout="date_country"),
        versioned.override(output_format="orc"),
        versioned.override(curated_path=f"{tmp_path}/elsewhere"),
    ):
        with pytest.raises(LayoutError):
            load(raw_df, incompatible_settings)
    with pytest.raises(SettingsError):
        stage(raw_df, unversioned)
    assert stored_files(tmp_path) == files_before


def test_conversion_to_versioned_layers_is_resumable_and_copies_no_data(
    spark, settings, versioned, tmp_path, monkeypatch
):
    rows_before = read_layer_rows(load(extract(spark, "plain", JAN, FEB), settings))
    mtimes_before = sorted(stored_files(tmp_path).values())
    rerun_df = extract(spark, "rerun", FEB)
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(VersionedTable, "adopt")
        convert_to_versioned_layers(spark, versioned)
    for load_settings in (settings, versioned):
        with pytest.raises(LayoutError):
            load(rerun_df, load_settings)

    assert (
        convert_to_versioned_layers(spark, versioned).number
        == convert_to_versioned_layers(spark, versioned).number
        == 1
    )
    assert sorted(stored_files(tmp_path).values()) == mtimes_before
    assert read_layer_rows(load(rerun_df, versioned))[1] == [
        (JAN, "plain"),
        (FEB, "rerun"),
    ]
    undo_run(spark, versioned, 2)
    assert read_layer_rows(open_layers(spark, versioned)) == rows_before


def test_retained_runs_can_be_undone_after_expiry(spark, versioned, first, tmp_path):
    for material, date_keys in (
        ("second", [FEB]),
        ("third", [FEB, MAR]),
        ("fourth", [JAN]),
    ):
        latest_load = load(extract(spark, material, *date_keys), versioned)
    retention_settings = versioned.override(retained_runs=2)
    rows_before = read_layer_rows(latest_load)
    expiry = expire_runs(spark, retention_settings)
    assert [Path(path).name.partition("-")[0] for path in expiry.freed] == [
        "_write=0",
        f"fecha_proceso={FEB}",
    ]
    assert not expiry.left and not any(Path(path).exists() for path in expiry.freed)
    assert expire_runs(spark, retention_settings) == ExpiryResult()
    with pytest.raises(HistoryError, match="has expired"):
        undo_run(spark, versioned, 2)
    with pytest.raises(HistoryError, match="has expired"):
        open_layers(spark, versioned, 1)
    latest_layers = open_layers(spark, versioned)
    assert (
        read_layer_rows(latest_layers) == rows_before
        and latest_layers.version.number == 5
    )

    for _ in range(2):
        undo_run(spark, versioned, 3)
    assert read_layer_rows(open_layers(spark, versioned))[1] == [
        (JAN, "fourth"),
        (FEB, "second"),
    ]
    undo_run(spark, versioned, 4)
    assert (
        expire_runs(spark, retention_settings) == ExpiryResult()
        and read_layer_rows(latest_load) == rows_before
    )
    restored_rows = [(FEB, "second")], [(JAN, "first"), (FEB, "second")]
    assert read_layer_rows(open_layers(spark, versioned)) == restored_rows


def test_staged_load_survives_expiry_unless_its_base_version_expired(
    spark, versioned, first
):
    stale_load = stage(extract(spark, "too old", MAR), versioned)
    load(extract(spark, "second", FEB), versioned)
    active_load = stage(extract(spark, "at work", JAN), versioned)
    expire_runs(spark, versioned.override(retained_runs=0))
    with pytest.raises(HistoryError, match="began at version 1"):
        stale_load.commit()
    assert read_layer_rows(active_load.commit())[1] == [
        (JAN, "at work"),
        (FEB, "second"),
    ]


def test_expiry_reports_but_does_not_delete_files_from_another_application(
    spark, table, next_program
):
    next_program()
    for value in "bc":
        table.write(create_dated_df(spark, value, 1))
    expiry = table.expire(0)
    assert [Path(path).name for path in expiry.left] == ["fecha_proceso=1"]
    assert len(expiry.freed) == 1 and all(map(stored_files, expiry.left))
    assert rows_of(table.read()) == [(1, "c"), (2, "a")]


def test_expiry_preview_matches_actual_bytes_freed(spark, versioned, first):
    append_settings = versioned.override(save_mode="append")
    load(extract(spark, "second", FEB, MAR), append_settings).processed.compact()
    undo_run(spark, versioned, load(extract(spark, "third", JAN), versioned).version)
    load(extract(spark, "fourth", MAR), versioned)
    preview = preview_expiry(spark, versioned).groupBy("retained_runs")
    preview = rows_of(preview.sum("kept_bytes", "freed_bytes", "kept_rows"))
    assert [row[0] for row in preview] == [0, 1, 2, 3, 4] and preview[0][-1] == 1 + 4

    total_freed_bytes = 0
    for retained_runs, kept_bytes, freed_bytes, _ in reversed(preview):
        expiry = expire_runs(spark, versioned.override(retained_runs=retained_runs))
        total_freed_bytes += sum(expiry.freed.values())
        files = stored_files(versioned.curated_path) | stored_files(
            versioned.processed_path
        )
        assert (sum(path.stat().st_size for path in files), total_freed_bytes) == (
            kept_bytes,
            freed_bytes,
        )
