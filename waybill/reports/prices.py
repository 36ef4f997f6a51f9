"""Unit price reports for routine deliveries. `precio` is the total line amount."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, last, try_divide

from waybill.functions.values import sum_if
from waybill.operators.joins import join_aggregate
from waybill.operators.ordered import compute_exact_medians
from waybill.plans import views
from waybill.schema import DATE_KEY, LINE_COLUMNS
from waybill.workspace import materialize


def compute_monthly_price_change(processed_df: DataFrame) -> DataFrame:
    """Compute the month-over-month change in price per standard unit, by country and material."""
    unit_price = try_divide(F.sum("precio"), F.sum("cantidad_estandar"))
    monthly_df = (
        _filter_priced_routine_lines(processed_df)
        .groupBy("pais", "material", views.month())
        .agg(views.total_units(), unit_price.alias("unit_price"))
    )
    month_index = floor(col("month_key") / 100) * 12 + col("month_key") % 100
    prev_month_window = (
        Window.partitionBy("pais", "material").orderBy(month_index).rangeBetween(-1, -1)
    )
    return monthly_df.withColumn(
        "previous_price", F.max("unit_price").over(prev_month_window)
    ).withColumn("price_ratio", try_divide("unit_price", "previous_price"))


def find_price_outliers(
    processed_df: DataFrame, factor: float = 5.0, min_lines: int = 10
) -> DataFrame:
    """Return lines with a unit price more than `factor` times above or below the exact group median.

    Lines are grouped by country, material and unit; groups smaller than `min_lines` are skipped.
    """
    group_cols = ["pais", "material", "unidad"]
    lines_df = (
        _filter_priced_routine_lines(processed_df)
        .withColumnsRenamed({"cantidad_origen": "cantidad", "unidad_origen": "unidad"})
        .select(*LINE_COLUMNS)
    )
    lines_df = materialize(lines_df, "priced-lines")
    lines_df = lines_df.withColumn("unit_price", col("precio") / col("cantidad"))
    medians_df = compute_exact_medians(lines_df, group_cols, "unit_price").filter(
        col("value_count") >= min_lines
    )
    price = col("unit_price")
    median = col("median")
    return (
        join_aggregate(lines_df, medians_df, group_cols)
        .filter((price > median * factor) | (price < median / factor))
        .select(*LINE_COLUMNS, price, median.alias("median_price"))
    )


def compute_bonus_value(processed_df: DataFrame) -> DataFrame:
    """Compute bonus units and their value at the latest routine price, by country, material and month.

    The daily price is the amount divided by the units of priced routine lines. A bonus uses the
    latest price as of its date, regardless of age, or counts in `unpriced_units` if there is none.
    Lines are aggregated by day first, so the forward fill scales with days rather than lines.
    """
    units = col("cantidad_estandar")
    amount = col("precio")
    price = col("price")
    is_priced_routine = views.is_routine() & (amount > 0)
    daily = views.filter_finite_measures(processed_df).groupBy(
        "pais", "material", DATE_KEY
    )
    daily = daily.agg(
        try_divide(
            sum_if(is_priced_routine, amount), sum_if(is_priced_routine, units)
        ).alias("price"),
        sum_if(views.is_bonus(), units).alias("given"),
        sum_if(views.is_bonus(), amount).alias("recorded"),
    )
    forward_fill_window = Window.partitionBy("pais", "material").orderBy(DATE_KEY)
    daily = daily.withColumn(
        "price", last(price, ignorenulls=True).over(forward_fill_window)
    )
    bonus_units = col("given")
    return (
        daily.filter(bonus_units > 0)
        .groupBy("pais", "material", views.month())
        .agg(
            F.sum(bonus_units).alias("bonus_units"),
            sum_if(price.isNull(), bonus_units).alias("unpriced_units"),
            F.sum("recorded").alias("recorded_value"),
            sum_if(price.isNotNull(), bonus_units * price).alias(
                "value_at_routine_price"
            ),
        )
    )


def _filter_priced_routine_lines(processed_df: DataFrame) -> DataFrame:
    return views.routine(processed_df).filter(col("precio") > 0)
