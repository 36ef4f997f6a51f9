"""Demand per material: rankings, trends, pack sizes and replacements."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    lit,
    row_number,
    unix_date,
    when,
    year,
)

from waybill.functions.values import sum_if
from waybill.operators.graphs import follow_chains
from waybill.operators.joins import join_aggregate
from waybill.operators.ordered import add_running_sum
from waybill.plans import views
from waybill.plans.layers import DEFAULT_SETTINGS
from waybill.schema import CASE_UNIT, DATE_KEY, STANDARD_UNIT
from waybill.settings import Settings
from waybill.workspace import materialize

# A material gets the first class whose threshold exceeds the cumulative share of those ranked above it.
ABC_PERCENTAGES = {"A": 80, "B": 95}


def get_top_materials_by_month(processed_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` materials by routine units in each country and month, with their share.

    Spark limits each partition to `top_n` rows per group before the ranking shuffle.
    """
    group_cols = ["pais", "month_key"]
    routine_df = views.routine(processed_df)
    sales_df = routine_df.groupBy("pais", views.month(), "material").agg(
        views.total_units()
    )
    totals_df = sales_df.groupBy(*group_cols).agg(F.sum("units").alias("total"))
    rank_window = Window.partitionBy(*group_cols).orderBy(desc("units"), "material")
    return (
        sales_df.withColumn("rank_no", row_number().over(rank_window))
        .filter(col("rank_no") <= top_n)
        .join(totals_df, group_cols)
        .withColumn("share", col("units") / col("total"))
        .select(*group_cols, "rank_no", "material", "units", "share")
    )


def classify_materials_abc(processed_df: DataFrame) -> DataFrame:
    """Classify each country's materials as A, B or C by cumulative share of routine units."""
    sales_df = (
        views.routine(processed_df).groupBy("pais", "material").agg(views.total_units())
    )
    ranked_df = add_running_sum(
        sales_df, ["pais"], [desc("units"), "material"], col("units")
    )
    preceding_units = col("sum_before")
    total = col("group_sum")
    classes = [
        when(preceding_units * 100 < total * threshold, name)
        for name, threshold in ABC_PERCENTAGES.items()
    ]
    return ranked_df.select(
        *sales_df.columns,
        ((preceding_units + col("units")) / total).alias("cumulative_share"),
        coalesce(*classes, lit("C")).alias("abc_class"),
    )


def compute_rolling_demand(processed_df: DataFrame) -> DataFrame:
    """Compute daily routine units per country and material, with 7-day, 28-day and YTD totals.

    Windows run over daily aggregates, so even high-volume materials have only one row per day.
    """
    daily_df = (
        views.routine(processed_df)
        .groupBy("pais", "material", DATE_KEY)
        .agg(views.total_units())
    )
    date_window = Window.partitionBy("pais", "material").orderBy(unix_date("fecha"))
    ytd_window = Window.partitionBy("pais", "material", year("fecha")).orderBy("fecha")

    def rolling_sum(days: int) -> Column:
        return (
            F.sum("units")
            .over(date_window.rangeBetween(1 - days, 0))
            .alias(f"units_{days}d")
        )

    return views.filter_valid_dates(daily_df).select(
        "pais",
        "material",
        "fecha",
        "units",
        rolling_sum(7),
        rolling_sum(28),
        F.sum("units").over(ytd_window).alias("units_ytd"),
    )


def compute_case_factor_impact(
    processed_df: DataFrame,
    materials_df: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compare standard units per country and material using the flat factor vs. catalog pack size.

    Materials without a positive pack size fall back to the flat factor.
    """
    unit = col("unidad_origen")
    quantity = col("cantidad_origen")
    delivered_df = (
        views.filter_finite_measures(processed_df)
        .groupBy("pais", "material")
        .agg(
            sum_if(unit == CASE_UNIT, quantity).alias("cases"),
            sum_if(unit == STANDARD_UNIT, quantity).alias("singles"),
        )
    )
    pack_size = col("unidades_por_caja")
    factor = coalesce(pack_size, lit(settings.units_per_case))
    return delivered_df.join(
        materials_df.filter(pack_size > 0), "material", "left"
    ).select(
        "pais",
        "material",
        factor.alias("factor"),
        pack_size.isNotNull().alias("from_catalog"),
        "cases",
        "singles",
        (col("cases") * settings.units_per_case + col("singles")).alias("flat_units"),
        (col("cases") * factor + col("singles")).alias("catalog_units"),
    )


def compute_successor_volume(
    processed_df: DataFrame, materials_df: DataFrame
) -> DataFrame:
    """Resolve each material to its final replacement code and sum the units per resolved code.

    A material whose replacement chain contains a cycle has no current code.
    """
    chains_df = follow_chains(materials_df, "material", "sustituido_por")
    delivered_df = (
        views.filter_finite_measures(processed_df)
        .groupBy("material")
        .agg(views.total_units())
    )
    is_replaced = col("node").isNotNull()
    resolved_df = delivered_df.join(
        chains_df, col("material") == col("node"), "left"
    ).select(
        "material",
        "units",
        when(is_replaced, col("chain_end"))
        .otherwise(col("material"))
        .alias("current_material"),
        when(is_replaced, col("hops")).otherwise(0).cast("int").alias("hops"),
    )
    resolved_df = materialize(resolved_df, "current-codes")
    totals_df = resolved_df.groupBy("current_material").agg(
        F.sum("units").alias("current_units")
    )
    return join_aggregate(resolved_df, totals_df, "current_material", "left").select(
        *resolved_df.columns, "current_units"
    )
