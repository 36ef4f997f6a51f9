"""Approximate aggregations using mergeable sketches, with bounded memory per group."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    concat,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
)

from waybill.functions.dates import month_key
from waybill.plans import views
from waybill.schema import DATE_KEY
from waybill.sinks.partitioned import PartitionedTable

# 2**14 HyperLogLog registers give a standard error of 0.8%.
HLL_LOG_REGISTERS = 14
# A quantile's rank error is at most the group size divided by this value.
QUANTILE_ACCURACY = 2_000
# This many counters keep the count error below 0.03% of the group's lines.
MAX_TRACKED_ITEMS = 10_000
ALL_MONTHS = 0


def write_daily_coverage(processed: DataFrame, path: str) -> PartitionedTable:
    """Write line counts and HLL sketches per country and date, overwriting only input dates."""
    route_material = concat(col("ruta").cast("string"), lit(":"), "material")
    summaries = processed.groupBy("pais", DATE_KEY).agg(
        count("*").alias("line_count"),
        hll_sketch_agg("transporte", HLL_LOG_REGISTERS).alias("transports"),
        hll_sketch_agg(route_material, HLL_LOG_REGISTERS).alias("route_materials"),
    )
    table = PartitionedTable(processed.sparkSession, path, summaries.schema)
    table.write(summaries, "overwrite")
    return table


def estimate_monthly_coverage(summaries: DataFrame) -> DataFrame:
    """Estimate distinct transports and route-material pairs per country and month.

    Month 0 is the total across all months.
    """
    periods = explode(array(month_key(col(DATE_KEY)), lit(ALL_MONTHS)))
    estimates = [
        hll_sketch_estimate(hll_union_agg(name)).alias(name)
        for name in ("transports", "route_materials")
    ]
    return (
        summaries.withColumn("month_key", periods)
        .groupBy("pais", "month_key")
        .agg(F.sum("line_count").alias("line_count"), *estimates)
    )


def estimate_quantity_quantiles(processed: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of units per line, by country and material."""
    levels = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    quantiles = percentile_approx(
        "cantidad_estandar", list(levels.values()), QUANTILE_ACCURACY
    )
    return (
        views.filter_finite_measures(processed)
        .groupBy("pais", "material")
        .agg(
            count("*").alias("line_count"),
            *[quantiles[i].alias(name) for i, name in enumerate(levels)],
        )
    )


def find_frequent_materials(processed: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find materials with at least `min_share` of their country's lines, with estimated counts.

    The threshold is 10% below `min_share` so that underestimates do not cause false negatives.
    """
    threshold = 0.9 * min_share
    k = lit(math.ceil(1 / threshold))
    top_k = call_function("approx_top_k", col("material"), k, lit(MAX_TRACKED_ITEMS))
    countries = processed.groupBy("pais").agg(
        top_k.alias("top"), count("*").alias("country_lines")
    )
    return countries.select(
        "pais", inline("top").alias("material", "estimated_lines"), "country_lines"
    ).filter(col("estimated_lines") >= col("country_lines") * threshold)
