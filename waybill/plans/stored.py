"""Open the layers written by previous loads, using only the settings."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from waybill.plans.job import (
    CuratedTable,
    ProcessedTable,
    get_commit_log,
    curated_table,
    processed_table,
)
from waybill.schema import DATE_KEY, PROCESSED_COLUMNS
from waybill.settings import Settings, SettingsError
from waybill.sinks.commit_log import Version
from waybill.sinks.retention import HistoryError

TYPED_FORMATS = ("parquet", "orc")
# Partition columns, which a layout may store in directory names instead of in the data files.
KEY_SCHEMA = f"{DATE_KEY} int, pais string"


@dataclass(frozen=True)
class LayersSnapshot:
    """Both versioned layers pinned to a single commit, isolated from later commits."""

    curated: CuratedTable
    processed: ProcessedTable
    version: Version


def open_layers(
    spark: SparkSession, settings: Settings, version: int | str | None = None
) -> LayersSnapshot:
    """Open the versioned layers as of the latest completed run, an unexpired version or a release."""
    if not settings.versioned:
        raise SettingsError("only versioned layers can be opened as of one run")
    commit_log = get_commit_log(spark, settings)
    as_of = commit_log.latest() if version is None else commit_log.version(version)
    return LayersSnapshot(
        open_curated(spark, settings, as_of),
        open_processed(spark, settings, as_of),
        as_of,
    )


def open_curated(
    spark: SparkSession, settings: Settings, as_of: Version | None = None
) -> CuratedTable:
    """Open the curated snapshot. If versioned, pin it to `as_of` (default: the latest version)."""
    if settings.versioned:
        return curated_table(
            spark, settings, *_recorded(spark, settings, "curated", as_of)
        )
    paths = curated_table(spark, settings, StructType()).data_paths()
    return curated_table(spark, settings, _read_merged_schema(spark, paths, settings))


def open_processed(
    spark: SparkSession, settings: Settings, as_of: Version | None = None
) -> ProcessedTable:
    """Open the processed table, with `PROCESSED_COLUMNS` first and in their defined order."""
    if settings.versioned:
        stored_schema, as_of = _recorded(spark, settings, "processed", as_of)
    else:
        stored_schema = _read_merged_schema(spark, [settings.processed_path], settings)
    fields = {
        field.name: field for field in (*stored_schema, *StructType.fromDDL(KEY_SCHEMA))
    }
    column_order = dict.fromkeys((*PROCESSED_COLUMNS, *fields))
    schema = StructType([fields[name] for name in column_order if name in fields])
    table = processed_table(spark, settings, schema, as_of)
    table.check_layout()
    return table


def _recorded(
    spark: SparkSession, settings: Settings, layer: str, as_of: Version | None
) -> tuple[StructType, Version]:
    """Return a layer's schema and version. The commit log records the schema for any file format."""
    commit_log = get_commit_log(spark, settings)
    as_of = as_of or commit_log.latest()
    if layer not in as_of.tables:
        raise HistoryError(
            f"{commit_log.folder.path} has no finished run that wrote {layer}"
        )
    return as_of.tables[layer].schema(), as_of


def _read_merged_schema(
    spark: SparkSession, paths: list[str], settings: Settings
) -> StructType:
    """Merge the schemas of all files, since feeds differ and a rewrite must not drop a column."""
    if settings.output_format not in TYPED_FORMATS:
        raise SettingsError(
            f"{settings.output_format} files do not record their column types"
        )
    reader = spark.read.options(mergeSchema=True, recursiveFileLookup=True)
    return reader.load(paths, settings.output_format).schema
