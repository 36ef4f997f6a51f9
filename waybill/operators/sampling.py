"""Deterministic exact-size random samples that depend only on the data and a seed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    explode,
    isnull,
    least,
    lit,
    log,
    row_number,
    sequence,
    shiftrightunsigned,
    when,
    xxhash64,
)

from waybill.operators.columns import null_safe_join_condition


def stratified_sample(
    df: DataFrame, strata: Sequence[str], size: int, seed: int
) -> DataFrame:
    """Sample `size` rows per stratum, or all if it has fewer, adding `stratum_rows` and `weight`.

    Each row gets an exponentially distributed sort key from a hash of its values, and the lowest
    keys are selected, so input order and partitioning do not affect the result. Duplicate rows are
    counted first and generate only their `size` lowest keys, with each copy as likely to be sampled
    as any other row. Spark limits each partition to `size` rows per stratum before ranking.
    """
    columns = df.columns
    distinct_df = df.groupBy(*columns).agg(count("*").alias("_copies"))
    sizes_df = distinct_df.groupBy(*strata).agg(F.sum("_copies").alias("stratum_rows"))

    # xxhash64 skips nulls, so include each column's null flag in the hash.
    row_hash = xxhash64(lit(seed), *columns, *[isnull(name) for name in columns])
    copies_df = distinct_df.withColumn("_identity", row_hash).withColumn(
        "_copy", explode(sequence(lit(0), least("_copies", lit(size)) - 1))
    )
    cumulative_key = aggregate(
        sequence(lit(0), "_copy"),
        lit(0.0),
        lambda acc, i: acc + _exponential_spacing(i),
    )
    sort_key = when(col("_copy") == 0, _exponential_spacing(col("_copy"))).otherwise(
        cumulative_key
    )
    stratum_window = Window.partitionBy(*strata).orderBy("_ticket", "_identity")
    sampled_df = (
        copies_df.withColumn("_ticket", sort_key)
        .withColumn("_place", row_number().over(stratum_window))
        .filter(col("_place") <= size)
    )
    return (
        sampled_df.alias("drawn")
        .join(
            sizes_df.alias("sizes"), null_safe_join_condition("drawn", "sizes", strata)
        )
        .select(*[col(f"drawn.{name}") for name in columns], "stratum_rows")
        .withColumn("weight", col("stratum_rows") / least("stratum_rows", lit(size)))
    )


def _exponential_spacing(copy_index: Column) -> Column:
    """Return the gap between a row's consecutive sort keys, itself exponentially distributed."""
    uniform = (shiftrightunsigned(xxhash64("_identity", copy_index), 11) + 1) / 2.0**53
    return -log(uniform) / (col("_copies") - copy_index)
