"""Migration of plain date folders, whose schemas drift between runs, to one partitioned table."""

from __future__ import annotations

from collections import defaultdict
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    element_at,
    format_string,
    lit,
    raise_error,
    split,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from waybill.schema import DATE_KEY
from waybill.sinks.folders import Folder
from waybill.sinks.partitioned import PartitionedTable
from waybill.workspace import run_concurrently

FOLDER_COLUMN = "_folder"


class MigrationError(RuntimeError):
    """Raised when the migration would lose data or fails row count validation."""


def migrate_date_folders(source_path: str, table: PartitionedTable) -> None:
    """Migrate the Parquet folders under `source_path` to a table partitioned by date.

    Each folder's schema is inferred from its own files. Folders with the same schema are read
    together, and all are written in one job, which fails without changing the table if a cast is
    lossy or a row's date does not match its folder. Missing columns are filled with null. The
    source is never modified, and a rerun overwrites the output of the previous migration.
    """
    dfs = []
    for schema, paths in _group_folders_by_schema(table.spark, source_path).items():
        if extra_cols := set(schema.names) - set(table.schema.names):
            raise MigrationError(
                f"{paths[0]} has columns that the table lacks: {sorted(extra_cols)}"
            )
        folder_date = element_at(split("_metadata.file_path", "/"), -2).cast("bigint")
        df = table.spark.read.schema(schema).parquet(*paths)
        cast_cols = [_cast_lossless(schema, field) for field in table.schema]
        dfs.append(df.select(*cast_cols, folder_date.alias(FOLDER_COLUMN)))
    if not dfs:
        return

    source_df = reduce(DataFrame.union, dfs)
    date_error = raise_error(
        format_string("folder %s holds a row of another date", FOLDER_COLUMN)
    )
    validated_date = when(col(DATE_KEY) == col(FOLDER_COLUMN), col(DATE_KEY)).otherwise(
        date_error
    )
    table.write(source_df.withColumn(DATE_KEY, validated_date), "overwrite")

    expected_counts = source_df.groupBy(col(FOLDER_COLUMN).alias(DATE_KEY)).count()
    if mismatches := expected_counts.exceptAll(
        table.read().groupBy(DATE_KEY).count()
    ).take(10):
        raise MigrationError(
            f"{table.path} lacks these dates' row counts: {dict(mismatches)}"
        )


def _group_folders_by_schema(
    spark: SparkSession, path: str
) -> dict[StructType, list[str]]:
    """Group the non-empty date folders by schema, reading only the Parquet footers."""
    root = Folder(spark, path)
    date_folders = [root / name for name in root.names() if name.isdigit()]
    paths = [folder.path for folder in date_folders if folder.has_data()]

    def infer_schema(folder_path: str) -> StructType:
        return spark.read.option("mergeSchema", True).parquet(folder_path).schema

    paths_by_schema = defaultdict(list)
    for folder_path, schema in zip(paths, run_concurrently(spark, infer_schema, paths)):
        paths_by_schema[schema].append(folder_path)
    return paths_by_schema


def _cast_lossless(schema: StructType, target: StructField) -> Column:
    """Cast a source column to its target type, failing the job if a value would change."""
    if target.name not in schema.names:
        return lit(None).cast(target.dataType).alias(target.name)
    source_col = col(target.name)
    source_type = schema[target.name].dataType
    if source_type == target.dataType:
        return source_col
    cast_col = source_col.try_cast(target.dataType)
    is_lossless = (
        cast_col.isNotNull()
        if source_type == StringType()
        else cast_col.try_cast(source_type) == source_col
    )
    error_message = concat(
        lit(f"{target.name} cannot hold "), source_col.cast("string")
    )
    validated_col = when(source_col.isNull() | is_lossless, cast_col).otherwise(
        raise_error(error_message)
    )
    return validated_col.alias(target.name)
