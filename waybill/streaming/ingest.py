"""Stream raw lines into the curated and processed layers.

Both layers use Spark file sinks, which log each batch's files in `_spark_metadata`, so retries are
idempotent. Spark readers only see logged files, so do not run batch loads against these tables.
The processed layer streams from the curated table, so raw files are parsed only once and processed
is never ahead of curated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from waybill.plans.job import curated_table
from waybill.plans.layers import curated_layer, processed_layer
from waybill.settings import Settings, SettingsError
from waybill.sinks.partitioned import PartitionedTable
from waybill.sinks.table import READ_OPTIONS, WRITE_OPTIONS, FileTable
from waybill.streaming.runtime import StreamingJob, read_file_stream, start


def start_curated_stream(
    raw_df: DataFrame, settings: Settings, trigger_interval: str | None = None
) -> StreamingJob:
    """Append the accepted lines of a raw stream to the curated table."""
    if settings.versioned:
        raise SettingsError(
            "a file sink cannot be versioned; use publishing.start_layers"
        )
    curated_df = curated_layer(raw_df, settings)
    table = curated_table(raw_df.sparkSession, settings, curated_df.schema)
    return start(_build_file_sink(curated_df, table), table, trigger_interval)


def start_processed_stream(
    curated: FileTable, settings: Settings, trigger_interval: str | None = None
) -> StreamingJob:
    """Append new curated rows to the processed table, adding the micro-batch timestamp."""
    options = READ_OPTIONS.get(curated.format, {})
    curated_df = read_file_stream(
        curated.spark, curated.path, curated.schema, curated.format, **options
    )
    processed_df = processed_layer(curated_df, settings)
    table = PartitionedTable(
        curated.spark, settings.processed_path, processed_df.schema, curated.format
    )
    writer = _build_file_sink(
        processed_df.hint("rebalance", *table.partition_by), table
    )
    return start(writer.partitionBy(*table.partition_by), table, trigger_interval)


def refresh_layers(
    raw_df: DataFrame, settings: Settings
) -> tuple[FileTable, FileTable]:
    """Process all available input and return the curated and processed tables."""
    curated = start_curated_stream(raw_df, settings).wait()
    return curated, start_processed_stream(curated, settings).wait()


def _build_file_sink(df: DataFrame, table: FileTable) -> DataStreamWriter:
    options = WRITE_OPTIONS.get(table.format, {})
    return df.writeStream.format(table.format).options(path=table.path, **options)
