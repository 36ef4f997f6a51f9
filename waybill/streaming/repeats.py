"""Deduplicate a stream of lines, no matter how late the duplicates arrive.

Without a watermark, `dropDuplicates` would keep every line in the state store forever. The target
table already holds those lines, partitioned by date, so each batch is anti-joined against the
matching partitions instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from waybill.operators.columns import null_safe_join_condition
from waybill.operators.sizing import fits_broadcast
from waybill.plans.layers import DEFAULT_SETTINGS, get_accepted_lines
from waybill.schema import LINE_COLUMNS
from waybill.settings import Settings
from waybill.sinks.partitioned import PartitionedTable
from waybill.streaming.runtime import StreamingJob, cached, start


def start_dedup_stream(
    raw_df: DataFrame,
    path: str,
    settings: Settings = DEFAULT_SETTINGS,
    trigger_interval: str | None = None,
) -> StreamingJob:
    """Write the deduplicated accepted lines of a raw stream to a date-partitioned table."""
    lines_df = get_accepted_lines(raw_df, settings).select(*LINE_COLUMNS)
    table = PartitionedTable(raw_df.sparkSession, path, lines_df.schema)
    writer = lines_df.writeStream.foreachBatch(
        lambda batch_df, _batch_id: append_new_rows(table, batch_df)
    )
    return start(writer, table, trigger_interval)


def append_new_rows(table: PartitionedTable, batch_df: DataFrame) -> None:
    """Append the distinct rows that are not already in the table. This is idempotent."""
    table.recover()
    if not table.has_data():
        table.write(batch_df.distinct(), "append")
        return
    with cached(batch_df.distinct()) as incoming_df:
        table.write(filter_new_rows(table, incoming_df), "append")


def filter_new_rows(table: PartitionedTable, incoming_df: DataFrame) -> DataFrame:
    """Return the incoming rows not yet in the table, comparing only overlapping partitions."""
    partitions = table.clashes(incoming_df)
    if not partitions:
        return incoming_df
    is_late = table.partition.isin(*partitions)
    existing_df = table.read(partitions).alias("stored")
    late_df = incoming_df.filter(is_late).alias("late")
    join_condition = null_safe_join_condition("stored", "late", table.schema.names)
    # For a small batch, semi-join first to avoid shuffling the existing rows. For a large batch,
    # that would only add another shuffle and sort.
    if fits_broadcast(late_df):
        # Safe to broadcast: existing rows are distinct, so the matches cannot outnumber the batch.
        duplicates_df = broadcast(
            existing_df.join(late_df, join_condition, "left_semi")
        )
        is_duplicate = null_safe_join_condition("stored", "offered", table.schema.names)
        return incoming_df.alias("offered").join(
            duplicates_df, is_duplicate, "left_anti"
        )
    return incoming_df.filter(~is_late).unionByName(
        late_df.join(existing_df, join_condition, "left_anti")
    )
