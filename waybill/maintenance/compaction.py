"""Compaction of the small files that repeated appends leave in a partitioned table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    floor,
    greatest,
    least,
    lit,
    pmod,
    xxhash64,
)

from waybill.sinks.partitioned import PartitionedTable
from waybill.workspace import materialize

TARGET_FILE_BYTES = 128 << 20
# Write tasks sort their rows, which take about 20 times their on-disk size in memory.
TASK_BYTES = 4 << 20


def compact(
    table: PartitionedTable, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Rewrite the partitions whose file count can be at least halved, without changing any rows.

    Returns `files_before` and `files_after` for every partition. A large partition gets one task
    per output file, and small ones share a task only up to `TASK_BYTES`. If the job is
    interrupted, the next write or compaction of the table completes it.
    """
    table.recover()
    partition_cols = list(table.partition_by)
    before_df = (
        table.files()
        .groupBy(*partition_cols)
        .agg(count("*").alias("files_before"), F.sum("bytes").alias("bytes"))
    )
    target_files = greatest(ceil(col("bytes") / target_bytes), lit(1))
    before_df = materialize(before_df.withColumn("wanted", target_files), "file-counts")
    plan_df = before_df.filter(col("files_before") >= 2 * col("wanted"))

    fragmented_partitions = table.partitions_of(plan_df)
    if fragmented_partitions:
        total_bytes = plan_df.agg(F.sum("bytes")).first()[0]
        bytes_per_core = total_bytes // table.spark.sparkContext.defaultParallelism
        plan_df, num_tasks = _place(
            plan_df,
            partition_cols,
            max(min(TASK_BYTES, target_bytes // 2, bytes_per_core), 1),
        )
        # Distribute rows by source file split so that task retries are deterministic.
        split_hash = xxhash64("_metadata.file_path", "_metadata.file_block_start")
        df = (
            table.read(fragmented_partitions)
            .withColumn("_piece", split_hash)
            .join(plan_df, partition_cols)
        )
        task_id = col("_first_task") + pmod("_piece", "_files")
        repartitioned_df = df.repartitionById(num_tasks, task_id.cast("int"))
        table.rewrite(repartitioned_df, fragmented_partitions, gather=False)

    after_df = (
        table.files().groupBy(*partition_cols).agg(count("*").alias("files_after"))
    )
    count_cols = [col(name).cast("int") for name in ("files_before", "files_after")]
    return materialize(
        before_df.join(after_df, partition_cols).select(*partition_cols, *count_cols),
        "file-counts",
    )


def _place(
    plan_df: DataFrame, partition_cols: list[str], task_bytes: int
) -> tuple[DataFrame, int]:
    """Return each partition's `_first_task` and `_files` count, and the total number of tasks.

    Output files are packed by cumulative size, each capped at `task_bytes`, and a task writes the
    files that start in its byte range. The plan has one row per partition, so a global window is safe.
    """
    capped_bytes = least("bytes", col("wanted") * task_bytes)
    start_offset = (
        F.sum(capped_bytes).over(Window.orderBy(*partition_cols)) - capped_bytes
    )
    first_task = floor(start_offset / task_bytes).alias("_first_task")
    assignments_df = plan_df.select(
        *partition_cols, first_task, col("wanted").alias("_files")
    )
    return (
        assignments_df,
        assignments_df.agg(F.max(col("_first_task") + col("_files"))).first()[0],
    )
