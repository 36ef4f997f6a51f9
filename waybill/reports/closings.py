"""Monthly totals as of month-end close and as restated by late-arriving data."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    floor,
    lit,
    make_date,
    posexplode,
    unix_date,
    unix_seconds,
    when,
)

from waybill.functions.dates import SECONDS_PER_DAY
from waybill.functions.values import is_finite, sum_if
from waybill.maintenance.corrections import INITIAL_REVISION
from waybill.plans import views
from waybill.plans.layers import DEFAULT_SETTINGS, with_standard_quantity
from waybill.schema import DATE_KEY
from waybill.settings import Settings

VIEWS = ("closed", "with_late", "final")


def restatements(
    initial_df: DataFrame,
    resent_df: DataFrame,
    closing_day: int = 6,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compute line count, units and value by country and month in three views, from the accepted
    lines of the initial and resent extracts. A month closes at 00:00 UTC on `closing_day` of the next.

    `closed` includes lines received before the close, `with_late` adds late initial extracts, and
    `final` includes everything. Each view uses only its highest visible revision per country-day.
    Lines are aggregated once by day, revision and earliest view; only the aggregates are exploded.
    """
    initial_df = initial_df.withColumns(
        {"revision": lit(INITIAL_REVISION), "late_view": lit(1)}
    )
    lines_df = initial_df.unionByName(
        resent_df.withColumn("late_view", lit(2)), allowMissingColumns=True
    )
    lines_df = with_standard_quantity(lines_df, settings)
    lines_df = lines_df.filter(is_finite(col("cantidad")) & is_finite(col("precio")))
    year = floor(col(DATE_KEY) / 10_000)
    month = floor(col(DATE_KEY) / 100) % 100
    january_anchor = make_date(year.cast("int"), lit(1), lit(closing_day))
    close_date = add_months(january_anchor, month.cast("int"))
    is_on_time = (
        unix_seconds("recibido_en")
        < unix_date(close_date).cast("bigint") * SECONDS_PER_DAY
    )
    first_view = when(is_on_time, 0).otherwise(col("late_view")).alias("first_view")
    totals_df = lines_df.groupBy("pais", DATE_KEY, "revision", first_view).agg(
        count("*").alias("line_count"),
        views.total_units(),
        F.sum("precio").alias("total_value"),
    )

    exploded_df = totals_df.select(
        "*", posexplode(lit(list(VIEWS))).alias("view_no", "view_name")
    )
    visible_revision = when(col("first_view") <= col("view_no"), col("revision"))
    latest_revision = F.max(visible_revision).over(
        Window.partitionBy("pais", DATE_KEY, "view_name")
    )
    return (
        exploded_df.withColumn("counts", visible_revision == latest_revision)
        .groupBy("pais", views.month(), "view_name")
        .agg(
            *[
                sum_if(col("counts"), col(name)).alias(name)
                for name in totals_df.columns[-3:]
            ]
        )
    )
