"""Load job that reads an extract once and writes the curated and processed layers."""

from __future__ import annotations

import logging
import time
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if
from pyspark.sql.types import StructType

from waybill.operators.columns import coerce_numeric
from waybill.operators.rules import passes_all
from waybill.plans.layers import (
    standardize_raw_columns,
    class_rules,
    curated_layer,
    processed_layer,
)
from waybill.plans.stages import StageCount, StageCounter, stage_row_counts
from waybill.schema import DATE_KEY, OPTIONAL_TYPES, PROCESSED_COLUMNS
from waybill.settings import Settings, SettingsError
from waybill.sinks.commit_log import Batch, CommitLog, Transaction, Version
from waybill.sinks.date_folders import DateFolderTable
from waybill.sinks.folders import Folder
from waybill.sinks.partitioned import PartitionedTable
from waybill.sinks.snapshot import SnapshotTable
from waybill.sinks.table import OutputExistsError
from waybill.sinks.versioned import COMMITS, VersionedTable
from waybill.sources.csv_files import read_csv

log = logging.getLogger(__name__)

CuratedTable = SnapshotTable | VersionedTable
ProcessedTable = PartitionedTable | DateFolderTable | VersionedTable
# Settings recorded in the commit log for each load.
RECORDED_SETTINGS = ("environment", "start_date", "end_date", "country", "save_mode")


@dataclass(frozen=True)
class Load:
    """Result of a completed load: its two tables, load timestamp and row counts.

    Versioned tables are pinned to the `version` that the load committed.
    """

    curated: CuratedTable
    processed: ProcessedTable
    loaded_at: datetime
    stage_counts: list[StageCount] = field(default_factory=list)
    version: int | None = None

    def published_as(self, version: Version) -> Load:
        """Return a copy of this staged load pinned to its committed version."""
        log.info("published as version %d", version.number)
        tables = [
            replace(table, at=version) for table in (self.curated, self.processed)
        ]
        return Load(*tables, self.loaded_at, self.stage_counts, version.number)


@dataclass(frozen=True)
class StagedLoad:
    """An uncommitted versioned load whose rows are written but visible only through `preview`."""

    preview: Load
    transaction: Transaction

    def commit(self) -> Load:
        """Commit both layers atomically.

        If another run has committed to any of the dates being replaced since this one began,
        nothing is published and a `ConflictError` lists the conflicting dates.
        """
        return self.preview.published_as(self.transaction.commit())

    def abort(self) -> None:
        """Delete the staged rows without publishing them."""
        self.transaction.abort()


def run(
    spark: SparkSession,
    settings: Settings,
    start_date: str | None = None,
    end_date: str | None = None,
    country: str | None = None,
) -> Load:
    """Load the CSV files at `settings.input_path` and log each step's input and output row counts.

    The date and country arguments override the settings for this run only; None or empty values
    are ignored. Malformed or reversed dates raise `SettingsError` before anything is read.
    """
    settings = settings.override(
        start_date=start_date or None,
        end_date=end_date or None,
        country=country or None,
    )
    return load(read_extract(spark, settings), settings, count_rows=True)


def read_extract(spark: SparkSession, settings: Settings) -> DataFrame:
    """Read the raw CSV extract and standardize its column names.

    Transport and route IDs are cast to integers unless schema inference is enabled.
    """
    raw = read_csv(
        spark,
        settings.input_path,
        infer_types=settings.infer_types,
        options=settings.csv_options,
    )
    raw = standardize_raw_columns(raw)
    return raw if settings.infer_types else coerce_numeric(raw, OPTIONAL_TYPES)


def load(
    raw: DataFrame,
    settings: Settings,
    *,
    loaded_at: datetime | None = None,
    final_columns: Sequence[str] = PROCESSED_COLUMNS,
    count_rows: bool = False,
) -> Load:
    """Write both layers from raw lines, using two Spark writes regardless of the number of dates.

    The save mode applies to the whole curated snapshot and to each processed partition
    individually. `overwrite` therefore leaves only this run's rows in curated, and replaces only
    the processed partitions that this run has rows for. With the `date` layouts, a single-country
    run also deletes *other countries'* rows for those dates. Use the `date_country` layout or
    `maintenance.reloads.reload` to preserve them.

    An interrupted `overwrite` run can be completed by rerunning it. A conflict in `error` mode
    raises `OutputExistsError`, and a processed table with a different layout raises `LayoutError`,
    both before anything is written.

    With `versioned` settings, this calls `stage` and then `commit`: both layers are published
    atomically, and other runs may use the same tables concurrently.
    """
    if not settings.versioned:
        return _write_layers(raw, settings, None, loaded_at, final_columns, count_rows)
    options = {
        "loaded_at": loaded_at,
        "final_columns": final_columns,
        "count_rows": count_rows,
    }
    return stage(raw, settings, **options).commit()


def stage(
    raw: DataFrame,
    settings: Settings,
    *,
    loaded_at: datetime | None = None,
    final_columns: Sequence[str] = PROCESSED_COLUMNS,
    count_rows: bool = False,
    batch: Batch | None = None,
) -> StagedLoad:
    """Run a versioned `load` without committing it, so the output can be validated first.

    A failed run deletes its staged files, and orphan files from a killed run are never read.
    Either can be retried in any save mode. If `batch` is given and its feed has already reached
    that batch by commit time, the staged rows are discarded instead of published.
    """
    if not settings.versioned:
        raise SettingsError("only a load of versioned layers can be staged")
    commit_metadata = {name: getattr(settings, name) for name in RECORDED_SETTINGS}
    commit_metadata |= {"batch": batch} if batch else {}
    with get_commit_log(raw.sparkSession, settings).begin(
        "load", **commit_metadata
    ).staging() as transaction:
        transaction.batch = batch
        preview = _write_layers(
            raw, settings, transaction, loaded_at, final_columns, count_rows
        )
    return StagedLoad(preview, transaction)


def _write_layers(
    raw: DataFrame,
    settings: Settings,
    transaction: Transaction | None,
    loaded_at: datetime | None,
    final_columns: Sequence[str],
    count_rows: bool,
) -> Load:
    spark, mode = raw.sparkSession, settings.save_mode
    loaded_at = loaded_at or datetime.now(UTC)
    curated = curated_layer(raw, settings)
    processed = processed_layer(curated, settings, loaded_at, final_columns)
    curated_sink = curated_table(spark, settings, curated.schema, transaction)
    processed_sink = processed_table(spark, settings, processed.schema, transaction)
    scope = settings.start_date, settings.end_date, settings.country or "all countries"
    log.info("%s: loading %s to %s, %s, in %s mode", settings.environment, *scope, mode)

    processed_sink.check_layout()
    has_existing_rows = mode != "overwrite" and curated_sink.has_data()
    if mode == "error":
        conflicts = processed_sink.clashes(processed)
        if conflicts or has_existing_rows:
            raise OutputExistsError(
                processed_sink.path if conflicts else curated_sink.path, conflicts
            )

    writes_curated = not (has_existing_rows and mode == "ignore")
    counter = StageCounter(raw, settings) if count_rows and writes_curated else None
    with _log_duration(f"curated {curated_sink.path}"):
        curated_sink.write(counter.curated if counter else curated, mode)

    # If the snapshot contains only this run's rows, reading it is cheaper than rescanning the source.
    if not has_existing_rows:
        processed = processed_layer(
            curated_sink.read(), settings, loaded_at, final_columns
        )
    with _log_duration(f"processed {processed_sink.path}"):
        processed_sink.write(processed, mode)

    if not count_rows:
        return Load(curated_sink, processed_sink, loaded_at)
    counts = counter.counts() if counter else _count_stages(raw, settings)
    _log_counts(counts)
    return Load(curated_sink, processed_sink, loaded_at, counts)


def rebuild_processed(
    curated: DataFrame,
    settings: Settings,
    final_columns: Sequence[str] = PROCESSED_COLUMNS,
    read_at: Version | None = None,
) -> ProcessedTable:
    """Rebuild the processed partitions covered by `curated`, e.g. after delivery classes change.

    A partition is cleared if none of its lines belongs to a class any more. On versioned layers
    the rebuild is a single commit, which is rejected if its dates have changed since `read_at`,
    the version that `curated` was read from.
    """
    spark = curated.sparkSession
    processed = processed_layer(curated, settings, datetime.now(UTC), final_columns)
    table = processed_table(spark, settings, processed.schema, read_at)
    with _log_duration(f"processed {table.path}"), table.transaction(
        "rebuild"
    ) as table:
        stale_partitions = find_partitions_to_clear(
            table, curated, passes_all(class_rules(settings))
        )
        table.write(processed, "overwrite")
        table.clear(stale_partitions)
    return processed_table(spark, settings, processed.schema)


def find_partitions_to_clear(
    table: ProcessedTable, df: DataFrame, write_condition: Column
) -> set[str]:
    """Return the partitions in `df` where no row matches `write_condition`, in one aggregation.

    A partition overwrite leaves these untouched, so they must be cleared explicitly. Returns an
    empty set for a new table.
    """
    if not table.has_data():
        return set()
    output_count = count_if(write_condition).alias("rows")
    partition_counts = df.groupBy(table.partition.alias("name")).agg(output_count)
    return {row.name for row in partition_counts.filter(col("rows") == 0).collect()}


def get_commit_log(spark: SparkSession, settings: Settings) -> CommitLog:
    """Return the commit log shared by versioned layers, kept in the processed table's directory."""
    return CommitLog(Folder(spark, settings.processed_path) / COMMITS)


def curated_table(
    spark: SparkSession,
    settings: Settings,
    schema: StructType,
    at: Version | Transaction | None = None,
) -> CuratedTable:
    """Return the curated snapshot table configured by `settings`."""
    table_args = (spark, settings.curated_path, schema, settings.output_format)
    if settings.versioned:
        return VersionedTable(
            *table_args, (), "curated", get_commit_log(spark, settings).folder.path, at
        )
    return SnapshotTable(*table_args)


def processed_table(
    spark: SparkSession,
    settings: Settings,
    schema: StructType,
    at: Version | Transaction | None = None,
) -> ProcessedTable:
    """Return the processed table configured by `settings`."""
    table_args = (spark, settings.processed_path, schema, settings.output_format)
    if settings.layout == "date_folders":
        return DateFolderTable(*table_args)
    partition_columns = (
        (DATE_KEY, "pais") if settings.layout == "date_country" else (DATE_KEY,)
    )
    if settings.versioned:
        return VersionedTable(
            *table_args,
            partition_columns,
            "processed",
            get_commit_log(spark, settings).folder.path,
            at,
        )
    return PartitionedTable(*table_args, partition_columns)


def _count_stages(raw: DataFrame, settings: Settings) -> list[StageCount]:
    return [StageCount(*row) for row in stage_row_counts(raw, settings).collect()]


def _log_counts(counts: Sequence[StageCount]) -> None:
    for count in counts:
        log.info("step %d %s: %d rows in, %d rows out", *count)
    if counts[-1].rows_out == 0:
        log.warning(
            "no line was kept; check the dates, and that codes are in upper case"
        )


@contextmanager
def _log_duration(what: str) -> Iterator[None]:
    start_time = time.monotonic()
    yield
    log.info("%s done in %.1f s", what, time.monotonic() - start_time)
