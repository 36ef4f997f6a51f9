"""Route reports: bonus share, service gaps and grouping by shared transport."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    lag,
    lit,
    median,
    try_divide,
)

from waybill.operators.graphs import connected_components
from waybill.operators.joins import join_aggregate
from waybill.operators.ordered import rank_values_descending
from waybill.plans import views
from waybill.plans.layers import DEFAULT_SETTINGS
from waybill.schema import DATE_KEY
from waybill.settings import Settings
from waybill.workspace import materialize


def compute_bonus_shares(processed: DataFrame) -> DataFrame:
    """Compute each route's bonus unit share, its rank in its country, and the country's share."""
    totals = (
        views.filter_finite_measures(processed)
        .groupBy("pais", "ruta")
        .agg(*views.class_units())
    )
    totals = materialize(totals, "route-totals")
    routine = col("routine_units")
    bonus = col("bonus_units")
    country_shares = totals.groupBy("pais").agg(
        try_divide(F.sum(bonus), F.sum(routine + bonus)).alias("country_share")
    )
    share = try_divide(bonus, routine + bonus)
    routes = totals.filter(col("ruta").isNotNull()).withColumn("bonus_share", share)
    ranks = rank_values_descending(routes, ["pais"], "bonus_share")
    return (
        routes.join(ranks, ["pais", "bonus_share"])
        .join(country_shares, "pais")
        .select(
            *routes.columns,
            "country_share",
            col("rank").cast("int").alias("share_rank"),
        )
    )


def compute_service_gaps(
    processed: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each route's service days, the gaps between them, and its idle days at period end.

    Lines are first deduplicated by route and date, so each route's window and median process at
    most one row per day.
    """
    route_days = (
        processed.filter(col("ruta").isNotNull()).select("ruta", DATE_KEY).distinct()
    )
    previous_date = lag("fecha").over(Window.partitionBy("ruta").orderBy("fecha"))
    return (
        views.filter_valid_dates(route_days)
        .withColumn("gap", datediff("fecha", previous_date))
        .groupBy("ruta")
        .agg(
            count("*").alias("service_days"),
            F.min("fecha").alias("first_day"),
            F.max("fecha").alias("last_day"),
            F.max("gap").alias("max_gap_days"),
            median("gap").alias("median_gap_days"),
            datediff(lit(settings.last_day), F.max("fecha")).alias("idle_days"),
        )
    )


def find_route_groups(processed: DataFrame) -> DataFrame:
    """Assign each route to its connected component in the graph of shared transports.

    Each route on a transport gets an edge to that transport's lowest route ID. This connects
    them all with only one edge per route.
    """
    lines = views.filter_finite_measures(processed).filter(col("ruta").isNotNull())
    trips = materialize(
        lines.groupBy("transporte", "ruta").agg(views.total_units()), "trips"
    )
    shared = (
        trips.filter(col("transporte").isNotNull())
        .groupBy("transporte")
        .agg(F.min("ruta").alias("lowest"), count("*").alias("routes"))
        .filter(col("routes") > 1)
    )
    components = connected_components(
        join_aggregate(trips, shared, "transporte"), "ruta", "lowest"
    )
    routes = (
        trips.groupBy("ruta")
        .agg(F.sum("units").alias("units"))
        .join(components.withColumnRenamed("node", "ruta"), "ruta", "left")
        .withColumn("group_id", coalesce("component", "ruta"))
    )
    group_totals = routes.groupBy("group_id").agg(
        count("*").alias("group_routes"), F.sum("units").alias("group_units")
    )
    return join_aggregate(routes, group_totals, "group_id").select(
        "ruta", *group_totals.columns
    )
