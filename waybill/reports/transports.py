"""Transport reports: load summaries, bonus audits and material co-occurrence."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_or, col, count, inline, lit, struct, when

from waybill.operators.cooccurrence import find_frequent_pairs
from waybill.operators.joins import join_aggregate
from waybill.operators.sizing import estimate_num_tasks
from waybill.plans import views
from waybill.schema import DATE_KEY


def summarize_transports(
    processed: DataFrame, row_count: int | None = None
) -> DataFrame:
    """Summarize each transport's lines, materials, routes, units per class and main material.

    Lines are pre-aggregated by transport, material and route, with large transports spread across
    partitions by material. The results are aggregated by material and by route, then by transport,
    which avoids a join. Both shuffles are sized from the row count; pass an upper bound as
    `row_count` to skip counting.
    """
    lines = _filter_transport_lines(processed)
    group_keys = ["transporte", "material", "ruta"]
    num_tasks = estimate_num_tasks(lines, row_count)
    pre_aggregated = (
        lines.repartition(num_tasks, "transporte", "material")
        .groupBy(*group_keys)
        .agg(
            count("*").alias("lines"),
            F.min(DATE_KEY).alias("first_fecha"),
            views.total_units(),
            *views.class_units(),
        )
    )
    # Grouping sets would be equivalent, but Spark adds another shuffle after them.
    by_material = struct("material", lit(None).alias("ruta"))
    by_route = struct(lit(None).alias("material"), "ruta")
    measures = ["lines", "units", "routine_units", "bonus_units"]
    subtotals = (
        pre_aggregated.repartition(num_tasks, "transporte")
        .select(
            "transporte", inline(array(by_material, by_route)), "first_fecha", *measures
        )
        .groupBy(*group_keys)
        .agg(
            F.min("first_fecha").alias("first_fecha"),
            *[F.sum(c).alias(c) for c in measures],
        )
    )
    is_material_row = col("material").isNotNull()
    top_material = F.min(when(is_material_row, struct(-col("units"), "material")))
    return subtotals.groupBy("transporte").agg(
        F.min("first_fecha").alias("first_fecha"),
        F.sum(when(is_material_row, col("lines"))).alias("line_count"),
        count("material").alias("materials"),
        count("ruta").alias("routes"),
        F.sum(when(is_material_row, col("routine_units"))).alias("routine_units"),
        F.sum(when(is_material_row, col("bonus_units"))).alias("bonus_units"),
        top_material["material"].alias("main_material"),
    )


def find_bonuses_without_routine(processed: DataFrame) -> DataFrame:
    """Find materials that have bonus lines but no routine lines on the same transport."""
    lines = _filter_transport_lines(processed)
    bonus_only = (
        lines.groupBy("transporte", "material")
        .agg(
            count("*").alias("bonus_lines"),
            F.sum("cantidad_bonificacion").alias("bonus_units"),
            F.sum("valor_bonificacion").alias("bonus_value"),
            bool_or(views.is_routine()).alias("has_routine"),
        )
        .filter(~col("has_routine"))
        .drop("has_routine")
    )
    with_routine = lines.filter(views.is_routine()).select(
        "transporte", lit(True).alias("found")
    )
    return join_aggregate(
        bonus_only, with_routine.distinct(), "transporte", "left"
    ).select(
        *bonus_only.columns, col("found").isNotNull().alias("transport_has_routine")
    )


def find_frequent_material_pairs(
    processed: DataFrame, min_transports: int = 5
) -> DataFrame:
    """Find each country's material pairs that share at least `min_transports` transports.

    Only routine lines count. `lift` is the ratio of observed co-occurrence to that expected if
    the materials were independent.
    """
    lines = _filter_transport_lines(processed).filter(
        views.is_routine() & (col("material") != "")
    )
    pairs = find_frequent_pairs(lines, "pais", "transporte", "material", min_transports)
    return pairs.withColumnsRenamed({"item_a": "material_a", "item_b": "material_b"})


def _filter_transport_lines(processed: DataFrame) -> DataFrame:
    return views.filter_finite_measures(processed).filter(col("transporte").isNotNull())
