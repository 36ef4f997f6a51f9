"""Helpers for reading file streams and starting streaming queries that write to a table."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from waybill.sinks.table import FileTable

# By default, Spark skips files that are copied in with a modification time over a week old.
MAX_FILE_AGE = "36500d"
CHECKPOINT_DIR = "_checkpoint"


@dataclass(frozen=True)
class StreamingJob:
    """A started streaming query and its target table."""

    query: StreamingQuery
    table: FileTable

    def wait(self) -> FileTable:
        """Block until the query terminates and return the table. Raise if the query failed."""
        self.query.awaitTermination()
        return self.table


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    format: str = "parquet",
    **options: Any,
) -> DataFrame:
    """Read the files arriving under `path` as a stream. `maxBytesPerTrigger` limits batch size."""
    reader = spark.readStream.format(format).schema(schema)
    return reader.options(**{"maxFileAge": MAX_FILE_AGE, **options}).load(path)


def start(
    writer: DataStreamWriter,
    table: FileTable,
    trigger_interval: str | None,
    checkpoint_dir: str = CHECKPOINT_DIR,
) -> StreamingJob:
    """Start the query with a `trigger_interval` such as `5 minutes`.

    Without an interval, the query processes all available data and then stops.
    """
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    query = writer.option(
        "checkpointLocation", (table.folder / checkpoint_dir).path
    ).start()
    return StreamingJob(query, table)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` within the block. Lineage is preserved, so lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
