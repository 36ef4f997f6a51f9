"""Version history of the stored layers: convert to versioned, list versions, undo and expire runs.

Versioned layers record their history in the commit log. A plain processed table has history only
for writes made through `RunHistory`, in addition to the backup folders left by rewrites.
"""

from __future__ import annotations

import json
import logging
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence, when
from pyspark.sql.types import StructType

from waybill.maintenance.history import RunHistory
from waybill.plans.job import get_commit_log, curated_table, processed_table
from waybill.plans.stored import (
    TYPED_FORMATS,
    open_curated,
    open_layers,
    open_processed,
)
from waybill.settings import Settings, SettingsError
from waybill.sinks.commit_log import Version
from waybill.sinks.retention import ExpiryResult, expire_abandoned, expire_replaced
from waybill.sinks.table import STREAM_METADATA_DIR, LayoutError

log = logging.getLogger(__name__)

# These jobs only operate on folders, so they need no schema and work with any file format.
EMPTY_SCHEMA = StructType()
VERSION_SCHEMA = (
    "version int, committed_at string, operation string, details string, "
    "changed_partitions int, undo string"
)


def convert_to_versioned_layers(spark: SparkSession, settings: Settings) -> Version:
    """Convert the plain layers at the configured paths to versioned layers and commit version 1.

    Files are moved, not copied. If the conversion is interrupted, loads are rejected until it is
    rerun. It is a no-op on versioned layers. Earlier plain runs can no longer be undone.
    """
    if not settings.versioned or settings.output_format not in TYPED_FORMATS:
        raise SettingsError(
            f"adopting needs versioned settings, and one of {TYPED_FORMATS}"
        )
    run = get_commit_log(spark, settings).begin("adopt")
    if run.base.number:
        return run.base
    plain_settings = settings.override(versioned=False)
    processed = processed_table(spark, plain_settings, EMPTY_SCHEMA)
    if (processed.folder / STREAM_METADATA_DIR).exists():
        raise LayoutError(
            f"{processed.path} is fed by a stream, whose log decides what it holds"
        )
    processed.check_layout()
    processed.recover()
    curated_table(spark, plain_settings, EMPTY_SCHEMA).recover()

    staged_settings = plain_settings.override(
        curated_path=curated_table(spark, settings, EMPTY_SCHEMA).gather_plain_files(),
        processed_path=processed_table(
            spark, settings, EMPTY_SCHEMA
        ).gather_plain_files(),
    )
    curated_table(
        spark, settings, open_curated(spark, staged_settings).schema, run
    ).adopt()
    processed_table(
        spark, settings, open_processed(spark, staged_settings).schema, run
    ).adopt()
    return run.commit()


def list_versions(spark: SparkSession, settings: Settings) -> DataFrame:
    """List each retained version with its operation and number of changed processed partitions.

    `undo` is `possible`, `done`, or null for expired runs and maintenance operations.
    """
    if not settings.versioned:
        raise SettingsError("only versioned layers have versions")
    versions = get_commit_log(spark, settings).retained()

    def to_row(version: Version) -> tuple:
        processed = version.tables.get("processed")
        number = version.number
        num_changed = list(processed.changed.values()).count(number) if processed else 0
        undo_status = "possible" if number in versions[-1].runs else None
        undo_status = "done" if number in versions[-1].undone else undo_status
        details = json.dumps(version.details)
        return (
            number,
            version.committed_at,
            version.operation,
            details,
            num_changed,
            undo_status,
        )

    return spark.createDataFrame(list(map(to_row, versions)), VERSION_SCHEMA)


def undo_run(spark: SparkSession, settings: Settings, run_number: int) -> None:
    """Roll back a run in both versioned layers, or in a plain processed table."""
    if settings.versioned:
        get_commit_log(spark, settings).undo(run_number)
    else:
        RunHistory(processed_table(spark, settings, EMPTY_SCHEMA)).undo(run_number)
    log.info("%s: run %d is undone", settings.processed_path, run_number)


def preview_expiry(spark: SparkSession, settings: Settings) -> DataFrame:
    """Report the rows and bytes an expiry would keep and free, per versioned layer and value of
    `retained_runs` from zero to all. This is a dry run and excludes already expired data.
    """
    layers = open_layers(spark, settings)
    curated_files, processed_files = [
        table.retained_files().withColumn("layer", lit(table.name))
        for table in (layers.curated, layers.processed)
    ]
    metrics = ("rows", "bytes")
    totals = curated_files.union(processed_files).groupBy("layer", "needed_from")
    totals = totals.agg(*[F.sum(name).alias(name) for name in metrics])
    retained_runs = explode(sequence(lit(0), lit(len(layers.version.runs))))
    is_kept = col("retained_runs") >= col("needed_from")
    agg_exprs = [
        F.sum(when(condition, col(name)).otherwise(0)).alias(f"{outcome}_{name}")
        for name in metrics
        for outcome, condition in (("kept", is_kept), ("freed", ~is_kept))
    ]
    scenarios = totals.withColumn("retained_runs", retained_runs)
    return scenarios.groupBy("layer", "retained_runs").agg(*agg_exprs)


def expire_runs(
    spark: SparkSession, settings: Settings, now: datetime | None = None
) -> ExpiryResult:
    """Keep the latest `settings.retained_runs` runs undoable and delete files only older runs need.

    Orphaned files from killed runs are also deleted. Table contents do not change, and the
    operation is idempotent.

    Versioned layers also retain their releases and all runs within `retained_hours` before `now`.
    Readers and runs shorter than that window are safe regardless of concurrent commits.
    """
    if settings.retained_hours and not settings.versioned:
        raise SettingsError(
            "retained_hours needs versioned layers, which record when runs ended"
        )
    curated = curated_table(spark, settings, EMPTY_SCHEMA)
    processed = processed_table(spark, settings, EMPTY_SCHEMA)
    retained_runs = settings.retained_runs
    processed.check_layout()
    if settings.versioned:
        curated.check_layout()
        retention = timedelta(hours=settings.retained_hours)
        processed.log.expire(
            retained_runs, (now or datetime.now(UTC)) - retention if retention else None
        )
        result = curated.free_expired() | processed.free_expired()
    else:
        result = expire_abandoned(curated) | expire_abandoned(processed)
        result |= RunHistory(processed).expire(retained_runs)
        result |= expire_replaced(curated, retained_runs) | expire_replaced(
            processed, retained_runs
        )
    for outcome, folders in (
        ("freed", result.freed),
        ("left for their owner", result.left),
    ):
        log.info(
            "%d expired folders of %d bytes %s",
            len(folders),
            sum(folders.values()),
            outcome,
        )
    return result
