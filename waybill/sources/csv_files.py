"""Read raw extracts from CSV files with a header row."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession


def read_csv(
    spark: SparkSession,
    path: str,
    *,
    infer_types: bool = False,
    options: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Read the CSV files at `path`, taking column names from the header.

    Empty and missing fields become null and extra fields are dropped. All columns are strings
    unless `infer_types` is set, which costs an extra pass and strips leading zeros from numeric
    codes. `options` are passed to Spark's reader, e.g. `multiLine` for quoted line breaks.

    Spark applies one header to all files by position, which silently swaps reordered columns. When
    there are multiple files, each header is therefore validated and a mismatch fails the read; use
    `waybill.landing` to load such files.
    """
    read_options = {"header": True, "escape": '"', **(options or {})}
    untyped_df = spark.read.options(**read_options).csv(path)
    has_multiple_files = len(untyped_df.inputFiles()) > 1
    reader = spark.read.options(
        **{"enforceSchema": not has_multiple_files, **read_options}
    )
    if infer_types:
        return reader.option("inferSchema", True).csv(path)
    return reader.schema(untyped_df.schema).csv(path)
