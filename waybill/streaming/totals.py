"""Streaming aggregations. State is one row per country and period, regardless of input volume.

Each micro-batch emits the updated totals for the groups it changed and upserts them, so retries
are idempotent. The tables are partitioned by month to limit how much data each batch rewrites.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if

from waybill.functions.dates import (
    date_to_key,
    month_key,
    to_utc_date,
    truncate_to_utc_hour,
)
from waybill.operators.rules import fails_any
from waybill.plans import layers, views
from waybill.schema import DATE_KEY
from waybill.settings import Settings
from waybill.sinks.partitioned import PartitionedTable
from waybill.streaming.runtime import StreamingJob, cached, start


def start_daily_totals_stream(
    raw_df: DataFrame,
    path: str,
    settings: Settings = layers.DEFAULT_SETTINGS,
    every: str | None = None,
) -> StreamingJob:
    """Start a stream that aggregates line counts and per-class units and value by country and day.

    Late-arriving lines update the totals for past days.
    """
    processed_df = layers.processed_layer(
        layers.curated_layer(raw_df, settings), settings
    )
    totals_df = (
        views.filter_finite_measures(processed_df)
        .groupBy("pais", DATE_KEY)
        .agg(
            count("*").alias("line_count"), *views.class_units(), *views.class_values()
        )
    )
    return _start_upsert_stream(
        totals_df.select("*", views.month()), path, ["pais", DATE_KEY], every
    )


def start_quality_monitor(
    raw_df: DataFrame,
    path: str,
    settings: Settings = layers.DEFAULT_SETTINGS,
    every: str | None = None,
    min_rows: int = 10,
    max_reject_rate: float = 0.25,
) -> StreamingJob:
    """Start a stream that counts total and rejected rows by country and UTC hour of arrival.

    `alert` is true when a group has at least `min_rows` rows and its rejection rate exceeds
    `max_reject_rate`.
    """
    row_count = count("*")
    rejected_count = count_if(fails_any(layers.quality_rules(settings)))
    hourly_df = (
        layers.clean_lines(raw_df)
        .filter(col("recibido_en").isNotNull())
        .groupBy(truncate_to_utc_hour(col("recibido_en")).alias("hour_start"), "pais")
        .agg(
            row_count.alias("row_count"),
            rejected_count.alias("rejected_rows"),
            (
                (row_count >= min_rows) & (rejected_count > row_count * max_reject_rate)
            ).alias("alert"),
        )
        .withColumn("month_key", month_key(date_to_key(to_utc_date(col("hour_start")))))
    )
    return _start_upsert_stream(hourly_df, path, ["hour_start", "pais"], every)


def _start_upsert_stream(
    totals_df: DataFrame, path: str, key_cols: Sequence[str], every: str | None
) -> StreamingJob:
    table = PartitionedTable(
        totals_df.sparkSession, path, totals_df.schema, partition_by=("month_key",)
    )

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with cached(batch_df):
            table.upsert(batch_df, key_cols)

    return start(
        totals_df.writeStream.outputMode("update").foreachBatch(upsert_batch),
        table,
        every,
    )
