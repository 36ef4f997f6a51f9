"""Exact running sums, ranks and medians for groups too large for one task.

A window function processes each group in a single task. These operators split a group into ordered
slices instead. Only slice totals are combined, and each slice is offset by the preceding totals.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, desc, lit, spark_partition_id

from waybill.workspace import materialize


def add_running_sum(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    value: Column,
    slice_by: Column | None = None,
) -> DataFrame:
    """Add `sum_before`, the sum of `value` over the group's preceding rows, and `group_sum`.

    Keys must not be null, and `order_by` must have no ties within a group. `slice_by` must be
    non-decreasing in that order, with few rows per value in a group. If it is omitted, slices come
    from range partitioning, which adapts to any distribution. Those slices are materialized because
    recomputing them could produce different boundaries.
    """
    if slice_by is None:
        partitioned_df = df.repartitionByRange(*keys, *order_by)
        sliced_df = materialize(
            partitioned_df.withColumn("_slice", spark_partition_id()), "slices"
        )
    else:
        sliced_df = df.withColumn("_slice", slice_by)

    def sum_preceding(column: Column, window) -> Column:
        frame = window.rowsBetween(Window.unboundedPreceding, -1)
        return coalesce(F.sum(column).over(frame), lit(0))

    group_window = Window.partitionBy(*keys)
    offsets_df = (
        sliced_df.groupBy(*keys, "_slice")
        .agg(F.sum(value).alias("_sum"))
        .select(
            *keys,
            "_slice",
            sum_preceding(col("_sum"), group_window.orderBy("_slice")).alias("_offset"),
            F.sum("_sum").over(group_window).alias("group_sum"),
        )
    )
    slice_window = Window.partitionBy(*keys, "_slice").orderBy(*order_by)
    return (
        sliced_df.join(offsets_df, [*keys, "_slice"])
        .withColumn("sum_before", col("_offset") + sum_preceding(value, slice_window))
        .drop("_slice", "_offset")
    )


def rank_values_descending(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return each group's distinct values with `rank`: 1 plus the count of higher-valued rows."""
    counts_df = df.groupBy(*keys, value_col).count()
    cumulative_df = add_running_sum(counts_df, keys, [desc(value_col)], col("count"))
    return cumulative_df.select(*keys, value_col, (col("sum_before") + 1).alias("rank"))


def compute_exact_medians(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Compute the `median` and `value_count` of each group's non-null values.

    For an even count, the median is the mean of the two middle values. Spark's built-in `median`
    is avoided because it holds all of a group's distinct values in one task's memory.
    """
    counts_df = df.filter(col(value_col).isNotNull()).groupBy(*keys, value_col).count()
    cumulative_df = add_running_sum(counts_df, keys, [value_col], col("count"))
    midpoint = col("group_sum") / 2
    is_middle = (col("sum_before") <= midpoint) & (
        col("sum_before") + col("count") >= midpoint
    )
    return (
        cumulative_df.filter(is_middle)
        .groupBy(*keys)
        .agg(avg(value_col).alias("median"), F.max("group_sum").alias("value_count"))
    )
