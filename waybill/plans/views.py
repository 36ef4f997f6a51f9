"""Filters and aggregates over the processed layer, shared by reports and models."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from waybill.functions.dates import key_to_date, month_key
from waybill.functions.values import is_finite
from waybill.operators.columns import add_pushdown_barrier
from waybill.schema import DATE_KEY


def filter_finite_measures(processed_df: DataFrame) -> DataFrame:
    """Keep rows with a finite quantity and price. NaN passes validation but would corrupt sums."""
    return processed_df.filter(
        is_finite(col("cantidad_origen")) & is_finite(col("precio"))
    )


def routine(processed_df: DataFrame) -> DataFrame:
    """Keep routine rows with a finite quantity and price."""
    return filter_finite_measures(processed_df).filter(is_routine())


def filter_valid_dates(df: DataFrame) -> DataFrame:
    """Keep rows with a valid date key and add the parsed date as `fecha`.

    When applied after an aggregation, the key is parsed once per group rather than once per line.
    """
    dated_df = add_pushdown_barrier(
        df.withColumn("fecha", key_to_date(col(DATE_KEY))), ["fecha"]
    )
    return dated_df.filter(col("fecha").isNotNull())


def is_routine() -> Column:
    return col("cantidad_rutina") > 0


def is_bonus() -> Column:
    return col("cantidad_bonificacion") > 0


def month() -> Column:
    return month_key(col(DATE_KEY)).alias("month_key")


def total_units() -> Column:
    """Return an aggregate expression that sums standard units."""
    return F.sum("cantidad_estandar").alias("units")


def class_units() -> list[Column]:
    """Return aggregate expressions that sum standard units per delivery class."""
    return [
        F.sum("cantidad_rutina").alias("routine_units"),
        F.sum("cantidad_bonificacion").alias("bonus_units"),
    ]


def class_values() -> list[Column]:
    """Return aggregate expressions that sum line amounts per delivery class."""
    return [
        F.sum("valor_rutina").alias("routine_value"),
        F.sum("valor_bonificacion").alias("bonus_value"),
    ]
