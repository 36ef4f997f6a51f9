"""Column profiling for raw data, before any cleaning."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, length, lit, struct, when

from waybill.functions.values import clean_code, is_blank, sum_if
from waybill.plans.layers import DEFAULT_SETTINGS
from waybill.schema import CODE_COLUMNS
from waybill.settings import Settings


def value_counts(df: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Return the `count` per `column_name` and string `value`, including nulls, in a single scan."""
    string_df = df.select(*[col(name).cast("string") for name in column_names])
    unpivoted_df = string_df.unpivot([], list(column_names), "column_name", "value")
    return unpivoted_df.groupBy("column_name", "value").count()


def profile_columns(df: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Return each column's null, blank and exact distinct counts, maximum length and mode."""
    value, count = col("value"), col("count")
    # Add a zero-count null per column so that an empty table still yields one profile row per column.
    placeholder_df = df.sparkSession.range(1).select(
        explode(lit(list(column_names))).alias("column_name"),
        lit(0).cast("bigint").alias("count"),
    )
    counts_df = value_counts(df, column_names).unionByName(
        placeholder_df, allowMissingColumns=True
    )
    most_frequent = F.min(
        when(value.isNotNull(), struct((-count).alias("rarity"), value))
    )
    return counts_df.groupBy("column_name").agg(
        F.sum(count).alias("row_count"),
        sum_if(value.isNull(), count).alias("null_count"),
        sum_if(is_blank(value), count).alias("blank_count"),
        F.count(value).alias("distinct_count"),
        F.max(length(value)).alias("max_length"),
        most_frequent["value"].alias("top_value"),
        (-most_frequent["rarity"]).alias("top_count"),
    )


def profile_code_spellings(
    raw_df: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each raw code spelling with its share and `status`: clean, repaired or rejected."""
    spellings_df = value_counts(raw_df, CODE_COLUMNS).filter(col("value").isNotNull())
    totals_df = spellings_df.groupBy("column_name").agg(F.sum("count").alias("total"))
    column_name = col("column_name")
    cleaned_value = clean_code(col("value"))
    violations = [
        (column_name == name) & ~cleaned_value.isin(*codes)
        for name, codes in settings.allow_lists.items()
    ]
    return spellings_df.join(totals_df, "column_name").select(
        "column_name",
        col("value").alias("raw_value"),
        cleaned_value.alias("cleaned_value"),
        when(reduce(or_, violations), "rejected")
        .when(cleaned_value != col("value"), "repaired")
        .otherwise("clean")
        .alias("status"),
        col("count").alias("row_count"),
        (col("count") / col("total")).alias("share"),
    )
