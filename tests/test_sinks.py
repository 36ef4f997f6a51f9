import math
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, raise_error, when

from tests.support import (
    assert_same_rows,
    list_data_files,
    create_df,
    rows_of,
    utc_datetime,
)
from waybill import OutputExistsError
from waybill.maintenance.compaction import compact
from waybill.sinks.folders import Folder
from waybill.sinks.partitioned import PartitionedTable
from waybill.sinks.snapshot import SnapshotTable

SCHEMA = "fecha_proceso int, value string"


@pytest.fixture
def table(spark, tmp_path):
    df = create_df(spark, [(1, "a"), (1, "b"), (2, "c"), (3, "d")], SCHEMA)
    table = PartitionedTable(spark, str(tmp_path / "table"), df.schema)
    table.write(df)
    return table


def inject_publish_failure(monkeypatch, partition_dir: Path):
    """Interrupt the next rewrite at the worst point: a partition is removed but not yet replaced."""

    def failing_publish(_table, _staging_dir):
        partition_dir.rename(partition_dir.with_name("_lost"))
        raise KeyboardInterrupt

    monkeypatch.setattr(PartitionedTable, "_publish", failing_publish)


@pytest.mark.parametrize("output_format", ["parquet", "orc", "json", "csv"])
def test_edge_case_values_round_trip(spark, tmp_path, output_format):
    texts = [
        None,
        "",
        " x ",
        'a,"b"',
        "\\",
        '\\"',
        "\\N",
        "a\nb",
        "a\r\nb",
        "a\rb",
        "#",
        "🚚\t",
    ]
    numbers = [None, math.nan, math.inf, -math.inf, 0.1 + 0.2, 1e-300] * 2
    values = [
        (text, number, utc_datetime(2025, 3, 1, 0, 0, 0, 1))
        for text, number in zip(texts, numbers)
    ]
    df = create_df(spark, values, "text string, number double, at timestamp")
    snapshot = SnapshotTable(spark, str(tmp_path / "table"), df.schema, output_format)
    snapshot.write(df.coalesce(1))
    assert_same_rows(rows_of(snapshot.read()), values)


def test_empty_snapshot_overwrites_existing_data(spark, tmp_path):
    snapshot = SnapshotTable(spark, str(tmp_path / "table"), spark.range(0).schema)
    assert snapshot.read().count() == 0
    snapshot.write(spark.range(5), "error")
    with pytest.raises(OutputExistsError):
        snapshot.write(spark.range(5), "error")
    snapshot.write(spark.range(0))
    assert snapshot.read().count() == 0


def test_error_mode_applies_per_partition(spark, table):
    table.write(create_df(spark, [(4, "e")], SCHEMA), "error")
    with pytest.raises(OutputExistsError, match="including 2$"):
        table.write(create_df(spark, [(2, "x"), (5, "y")], SCHEMA), "error")
    assert rows_of(table.read(), "value") == [(value,) for value in "abcde"]


def test_rewrite_can_empty_partition_and_removes_staging_dir(table):
    untouched_files = list_data_files(f"{table.path}/fecha_proceso=3")
    table.rewrite(table.read({"1", "2"}).filter("value = 'a'"), {"1", "2"})
    assert rows_of(table.read()) == [(1, "a"), (3, "d")]
    assert list_data_files(f"{table.path}/fecha_proceso=3") == untouched_files
    assert not list(Path(table.path).glob("_rewrite*"))


def test_rewrite_does_not_list_other_date_partitions(spark, tmp_path, monkeypatch):
    values = ["", "a/b", "é %", "x"]
    rows = [(date, value, 1) for date in (1, 11, 2) for value in values]
    rows = create_df(spark, rows, f"{SCHEMA}, n int")
    partition_cols = ("fecha_proceso", "value")
    table = PartitionedTable(
        spark, str(tmp_path), rows.schema, partition_by=partition_cols
    )
    table.write(rows)
    listed_paths, original_names = [], Folder.names
    monkeypatch.setattr(
        Folder,
        "names",
        lambda folder: listed_paths.append(folder.path) or original_names(folder),
    )

    partitions = {"1/", "1/a/b", "1/é %"}
    assert (
        table.stored_partitions({*partitions, "1/absent", "3/x"}).keys() == partitions
    )
    table.rewrite(
        table.read(partitions).filter("value != ''").withColumn("n", lit(2)), partitions
    )
    assert not [
        path
        for path in listed_paths
        if "fecha_proceso=11" in path or "fecha_proceso=2" in path
    ]
    first_date_df = table.read().filter("fecha_proceso = 1")
    assert rows_of(first_date_df, "value", "n") == [("a/b", 2), ("x", 1), ("é %", 2)]


def test_interrupted_rewrite_is_recovered_once_by_next_write(spark, table, monkeypatch):
    inject_publish_failure(monkeypatch, Path(table.path, "fecha_proceso=1"))
    with pytest.raises(KeyboardInterrupt):
        table.rewrite(table.read({"1", "2"}).filter("value = 'a'"), {"1", "2"})
    monkeypatch.undo()
    for value in "xy":
        table.write(create_df(spark, [(1, value)], SCHEMA), "append")
    assert rows_of(table.read()) == [(1, "a"), (1, "x"), (1, "y"), (3, "d")]


def test_rewrite_failure_before_publish_leaves_table_unchanged(table):
    failing_df = table.read().withColumn("value", raise_error("lost").cast("string"))
    with pytest.raises(Exception, match="lost"):
        table.rewrite(failing_df, {"1", "2", "3"})
    table.recover()
    assert rows_of(table.read(), "value") == [(value,) for value in "abcd"]


def test_upsert_matches_null_keys(spark, tmp_path):
    schema = "fecha_proceso int, key string, total int"
    table = PartitionedTable(
        spark, str(tmp_path / "table"), create_df(spark, [], schema).schema
    )
    for rows in ([(1, None, 1), (1, "a", 1)], [(1, None, 2), (2, "a", 2)]):
        table.upsert(create_df(spark, rows, schema), ["fecha_proceso", "key"])
    assert_same_rows(rows_of(table.read()), [(1, None, 2), (1, "a", 1), (2, "a", 2)])


def test_skewed_partition_is_written_by_multiple_tasks(spark, tmp_path, configured):
    skewed_date = when(col("id") % 3 == 0, 1).otherwise(col("id") % 20 + 2)
    df = spark.range(0, 60_000, 1, 8).withColumn("fecha_proceso", skewed_date)
    table = PartitionedTable(spark, str(tmp_path / "table"), df.schema)
    with configured({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k"}):
        table.write(df)
    assert len(list_data_files(f"{table.path}/fecha_proceso=1")) > 1
    assert table.read().count() == 60_000


def test_compaction_merges_files_and_recovers_from_interruption(
    spark, table, monkeypatch
):
    table.write(create_df(spark, [(1, "a"), (2, None)], SCHEMA), "append")
    expected_rows = rows_of(table.read())
    untouched_files = list_data_files(f"{table.path}/fecha_proceso=3")
    assert rows_of(compact(table)) == [(1, 2, 1), (2, 2, 1), (3, 1, 1)]
    assert rows_of(table.read()) == expected_rows
    assert list_data_files(f"{table.path}/fecha_proceso=3") == untouched_files

    table.write(create_df(spark, [(2, "z")], SCHEMA), "append")
    expected_rows = rows_of(table.read())
    inject_publish_failure(monkeypatch, Path(table.path, "fecha_proceso=2"))
    with pytest.raises(KeyboardInterrupt):
        compact(table)
    monkeypatch.undo()
    assert rows_of(compact(table), "files_after") == [(1,)] * 3
    assert rows_of(table.read()) == expected_rows


def test_compaction_keeps_large_partition_in_multiple_files(spark, tmp_path):
    df = spark.range(0, 40_000, 1, 40).withColumn("fecha_proceso", lit(1))
    df.write.partitionBy("fecha_proceso").parquet(str(tmp_path / "table"))
    table = PartitionedTable(spark, str(tmp_path / "table"), df.schema)
    target_bytes = table.files().agg(F.sum("bytes")).first()[0] // 4
    [(_, files_before, files_after)] = rows_of(compact(table, target_bytes))
    assert files_before == 40 and 1 < files_after <= 5
    assert rows_of(table.read(), "id") == [(i,) for i in range(40_000)]


@pytest.mark.parametrize(("files_per_task", "most_dates"), [(1, 1), (6, 4)])
def test_compaction_limits_date_partitions_per_task(
    spark, tmp_path, monkeypatch, files_per_task, most_dates
):
    num_dates = 4 * spark.sparkContext.defaultParallelism
    df = spark.range(0, 2 * num_dates, 1, 2).withColumn(
        "fecha_proceso", col("id") % num_dates
    )
    df.write.partitionBy("fecha_proceso").parquet(str(tmp_path / "table"))
    table = PartitionedTable(spark, str(tmp_path / "table"), df.schema)
    task_bytes = files_per_task * table.files().agg(F.min("bytes")).first()[0]
    monkeypatch.setattr(
        "waybill.maintenance.compaction.TASK_BYTES", task_bytes, raising=False
    )

    assert rows_of(compact(table)) == [(date, 2, 1) for date in range(num_dates)]
    assert rows_of(table.read()) == rows_of(df)
    # Files from the same task differ only in their directory and the counter after the first dot.
    task_file_counts = Counter(
        Path(name).name.partition(".")[0] for name in list_data_files(table.path)
    )
    assert max(task_file_counts.values()) <= most_dates
