"""Skew-resistant joins for data in which one key holds a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, floor, sequence

from waybill.workspace import materialize


def join_aggregate(
    df: DataFrame, agg_df: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows to a per-key aggregate, as an alternative to a window partitioned by the key.

    The aggregate is materialized first, so Spark knows its size and broadcasts it only if it is
    under the session's threshold, which avoids shuffling `df`. Above the threshold each side gets
    its own shuffle, which adaptive query execution (AQE) needs to split a skewed key; it cannot
    when the join directly follows the aggregation.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    return df.join(materialize(agg_df, "summary"), join_keys, how)


def join_ranges(
    points_df: DataFrame,
    key_col: str,
    ranges_df: DataFrame,
    start_col: str,
    end_col: str,
    width: int,
) -> DataFrame:
    """Join each point to every range that contains its integer key, bounds inclusive.

    Ranges are exploded into every bucket of `width` keys that they overlap. This turns the range
    join into an equi-join, so a point is only compared with ranges in its bucket.
    """

    def bucket(name: str) -> Column:
        return floor(col(name) / width)

    bucketed_ranges_df = ranges_df.filter(col(start_col) <= col(end_col)).withColumn(
        "_bucket", explode(sequence(bucket(start_col), bucket(end_col)))
    )
    candidates_df = points_df.withColumn("_bucket", bucket(key_col)).join(
        bucketed_ranges_df, "_bucket"
    )
    return candidates_df.filter(
        col(key_col).between(col(start_col), col(end_col))
    ).drop("_bucket")
