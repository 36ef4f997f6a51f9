"""Detect missing, partial or duplicated extracts, and gaps in the master data.

Lines are first aggregated by country and day, so each window partition has at most one row per day.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    datediff,
    explode,
    inline,
    isnull,
    lead,
    lit,
    struct,
    when,
)

from waybill.functions.values import sum_if
from waybill.plans.layers import DEFAULT_SETTINGS
from waybill.plans.views import filter_finite_measures, filter_valid_dates, total_units
from waybill.schema import DATE_KEY
from waybill.settings import Settings

BASELINE_WEEKS = 4


def find_missing_dates(
    lines_df: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each country's date ranges with no lines, within the configured period."""
    first_day = lit(settings.first_day)
    last_day = lit(settings.last_day)
    day = col("fecha")
    days_df = filter_valid_dates(lines_df.select("pais", DATE_KEY).distinct()).filter(
        day.between(first_day, last_day)
    )
    date_window = Window.partitionBy("pais").orderBy("fecha")
    adjacent_days_df = days_df.withColumns(
        {"previous": F.lag(day).over(date_window), "next": lead(day).over(date_window)}
    )
    preceding_gap = struct(
        coalesce(date_add("previous", 1), first_day).alias("gap_start"),
        date_sub(day, 1).alias("gap_end"),
    )
    trailing_gap = struct(
        date_add(day, 1).alias("gap_start"), last_day.alias("gap_end")
    )
    return (
        adjacent_days_df.select(
            "pais", inline(array(preceding_gap, when(isnull("next"), trailing_gap)))
        )
        .withColumn("gap_days", datediff("gap_end", "gap_start") + 1)
        .filter(col("gap_days") > 0)
    )


def detect_volume_anomalies(
    processed_df: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    tolerance: float = 2.0,
) -> DataFrame:
    """Return country-days whose volume is more than `tolerance` times above or below the baseline.

    The baseline is the same-weekday median of the previous four weeks; missing days count as zero.
    """
    daily_df = filter_valid_dates(
        filter_finite_measures(processed_df)
        .groupBy("pais", DATE_KEY)
        .agg(total_units())
    )
    # Explode each day into one row for itself and one for each of the four later baselines it is in.
    week_lags = range(BASELINE_WEEKS + 1)
    exploded_df = daily_df.withColumn("ago", explode(lit(list(week_lags))))
    volume_by_lag = [sum_if(col("ago") == lag, col("units")) for lag in week_lags]
    sorted_history = array_sort(array(*volume_by_lag[1:]))
    baseline_df = exploded_df.groupBy(
        "pais", date_add("fecha", 7 * col("ago")).alias("fecha")
    ).agg(
        volume_by_lag[0].alias("units"),
        ((sorted_history[1] + sorted_history[2]) / 2).alias("baseline"),
    )
    units = col("units")
    baseline = col("baseline")
    evaluation_start = settings.first_day + timedelta(weeks=BASELINE_WEEKS)
    alert = when(units > baseline * tolerance, "high").when(
        units < baseline / tolerance, "low"
    )
    return (
        baseline_df.filter(
            col("fecha").between(evaluation_start, settings.last_day) & (baseline > 0)
        )
        .withColumn("alert", alert)
        .filter(col("alert").isNotNull())
    )


def find_unknown_master_keys(
    lines_df: DataFrame, materials_df: DataFrame, routes_df: DataFrame
) -> DataFrame:
    """Return referenced material and route keys that are missing from the master tables."""

    def unpivot_keys(df: DataFrame, key_cols: list[str], *id_cols: str) -> DataFrame:
        string_df = df.select(
            *id_cols, *[col(name).cast("string") for name in key_cols]
        )
        return string_df.unpivot(list(id_cols), key_cols, "kind", "code").filter(
            col("code").isNotNull()
        )

    referenced_keys_df = (
        unpivot_keys(lines_df, ["material", "ruta"], DATE_KEY)
        .groupBy("kind", "code")
        .agg(
            count("*").alias("row_count"),
            F.min(DATE_KEY).alias("first_fecha"),
            F.max(DATE_KEY).alias("last_fecha"),
        )
    )
    master_keys_df = unpivot_keys(materials_df, ["material"]).unionByName(
        unpivot_keys(routes_df, ["ruta"])
    )
    return referenced_keys_df.join(master_keys_df, ["kind", "code"], "left_anti")
