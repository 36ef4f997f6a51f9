"""Delivered volume by country, period, class and depot."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count,
    count_distinct,
    grouping_id,
    lead,
    lit,
    when,
)

from waybill.plans import views
from waybill.plans.layers import DEFAULT_SETTINGS
from waybill.schema import DATE_KEY
from waybill.settings import Settings


def daily_totals(processed: DataFrame) -> DataFrame:
    """Aggregate lines, transports, and per-class units and value by country and date key."""
    return (
        views.filter_finite_measures(processed)
        .groupBy("pais", DATE_KEY)
        .agg(
            count("*").alias("line_count"),
            count_distinct("transporte").alias("transports"),
            *views.class_units(),
            *views.class_values(),
        )
    )


def compute_monthly_rollup(processed: DataFrame) -> DataFrame:
    """Roll up lines, units and value by country, month and class, including a grand total.

    `level_no` is the number of grouped columns. The rollup expands each input row into four, so
    lines are pre-aggregated to the finest grain first.
    """
    dimensions = ("pais", "month_key", "delivery_class")
    delivery_class = (
        when(views.is_routine(), "routine").otherwise("bonus").alias(dimensions[2])
    )
    pre_aggregated = (
        views.filter_finite_measures(processed)
        .groupBy("pais", views.month(), delivery_class)
        .agg(
            count("*").alias("lines"),
            views.total_units(),
            F.sum("precio").alias("value"),
        )
    )
    level_no = len(dimensions) - bit_count(grouping_id())
    return (
        pre_aggregated.rollup(*dimensions)
        .agg(
            level_no.alias("level_no"),
            F.sum("lines").alias("line_count"),
            F.sum("units").alias("units"),
            when(level_no > 0, F.sum("value")).alias("total_value"),
        )
        .select("level_no", *dimensions, "line_count", "units", "total_value")
    )


def compute_depot_family_volume(
    processed: DataFrame,
    routes: DataFrame,
    materials: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Sum per-class units by depot, product family and month, using the route's depot on each date.

    Lines are pre-aggregated by route, date and family before the point-in-time join, so
    high-volume routes do not skew it.
    """
    daily = (
        views.filter_finite_measures(processed)
        .join(materials.select("material", "familia"), "material", "left")
        .groupBy("ruta", DATE_KEY, "familia")
        .agg(count("*").alias("line_count"), *views.class_units())
    )
    route_window = Window.partitionBy("ruta").orderBy("vigente_desde")
    start = col("vigente_desde")
    end = coalesce(col("until") - 1, lit(settings.last_day))
    depot_intervals = (
        routes.withColumn("until", lead("vigente_desde").over(route_window))
        .filter((start <= settings.last_day) & (end >= settings.first_day))
        .select(col("ruta").alias("served"), start, end.alias("last_day"), "centro")
    )
    join_cond = (col("ruta") == col("served")) & col("fecha").between(
        start, col("last_day")
    )
    return (
        views.filter_valid_dates(daily)
        .filter(col("fecha").between(settings.first_day, settings.last_day))
        .join(depot_intervals, join_cond, "left")
        .groupBy("centro", "familia", views.month())
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("line_count", "routine_units", "bonus_units")
            ]
        )
    )
