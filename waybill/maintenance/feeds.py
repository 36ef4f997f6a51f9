"""Continuous, exactly-once ingestion of a feed's numbered batches into versioned layers.

The batch number is stored in the same commit record as the rows of both layers, so a scheduler or
stream can retry any batch after any failure without knowing whether it was committed.

Each batch adds a folder to the curated layer, a folder to each of its date partitions, and a run
to the commit log. `compact_and_expire_layers` limits this growth, at a cost proportional to the
recent batches rather than to table size.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from waybill.maintenance.versions import EMPTY_SCHEMA, expire_runs
from waybill.plans.job import get_commit_log, curated_table, processed_table, stage
from waybill.plans.stored import LayersSnapshot, open_layers
from waybill.settings import Settings, SettingsError
from waybill.sinks.commit_log import Batch, ConflictError
from waybill.sinks.retention import ExpiryResult, HistoryError

log = logging.getLogger(__name__)


def load_batch(
    raw_df: DataFrame, settings: Settings, feed: str, batch_id: int
) -> LayersSnapshot:
    """Append raw lines to both layers in one commit, unless the batch is already committed.

    Batch ids are consecutive from 0 for each feed. Skipping ahead raises `HistoryError`, because
    the skipped batches would later be treated as duplicates. A duplicate batch is never read, even
    if its original load was rolled back. The configured save mode is ignored.
    """
    if not settings.versioned:
        raise SettingsError(
            "only versioned layers record which batches they have taken"
        )
    spark = raw_df.sparkSession
    batch = Batch(feed, batch_id)
    latest_commit = get_commit_log(spark, settings).latest()
    next_batch_id = latest_commit.batches.get(feed, -1) + 1
    if not 0 <= batch_id <= next_batch_id:
        raise HistoryError(
            f"the next batch of {feed} is {next_batch_id}, not {batch_id}"
        )
    if latest_commit.has_taken(batch):
        log.info("batch %d of %s is already loaded", batch_id, feed)
    else:
        stage(raw_df, settings.override(save_mode="append"), batch=batch).commit()
    return open_layers(spark, settings)


def compact_and_expire_layers(
    spark: SparkSession, settings: Settings, fan_in: int = 8
) -> ExpiryResult:
    """Compact both layers wherever `fan_in` small folders have accumulated, then expire old runs.

    A compaction that conflicts with a concurrent run is deferred to the next call.
    """
    if not settings.versioned:
        raise SettingsError("only versioned layers can be tidied while they are in use")
    for table_factory in (curated_table, processed_table):
        try:
            table_factory(spark, settings, EMPTY_SCHEMA).compact_recent(fan_in)
        except ConflictError as conflict:
            log.info("%s; its small folders stay for now", conflict)
    return expire_runs(spark, settings)
