"""Pre-load partition planning and post-load row count reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, count_if

from waybill.functions.dates import key_to_date
from waybill.operators.rules import fails_any, passes_all
from waybill.plans import layers
from waybill.plans.job import Load
from waybill.plans.readback import combine_metrics_by_date, read_layer_metrics
from waybill.schema import DATE_KEY
from waybill.settings import Settings


def build_partition_plan(processed_df: DataFrame) -> DataFrame:
    """Return the date partitions these rows would be written to, with row and country counts."""
    return (
        processed_df.groupBy(DATE_KEY)
        .agg(count("*").alias("row_count"), count_distinct("pais").alias("countries"))
        .withColumn("real_date", key_to_date(col(DATE_KEY)).isNotNull())
    )


def reconcile(raw_df: DataFrame, load_result: Load, settings: Settings) -> DataFrame:
    """Compare source row counts by outcome with the stored layers' metrics, per raw date key.

    After a correct load, the raw count equals the sum of rejected, out-of-scope and curated rows.
    """
    quality_rules = layers.quality_rules(settings)
    is_out_of_scope = fails_any(layers.scope_rules(settings)) & passes_all(
        quality_rules
    )
    source_metrics_df = (
        layers.clean_lines(raw_df)
        .groupBy(DATE_KEY)
        .agg(
            count("*").alias("raw_rows"),
            count_if(fails_any(quality_rules)).alias("rejected_rows"),
            count_if(is_out_of_scope).alias("out_of_scope_rows"),
        )
    )
    stored_metrics_df = read_layer_metrics(load_result).select(
        DATE_KEY,
        "curated_rows",
        "processed_rows",
        "curated_units",
        (col("routine_units") + col("bonus_units")).alias("processed_units"),
    )
    return combine_metrics_by_date(source_metrics_df, stored_metrics_df)
