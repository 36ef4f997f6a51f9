"""Weekly demand forecasts per country and material, using exponential smoothing.

The series are short and noisy, so they share one smoothing rate. It is selected by holdout
validation on the last training weeks.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    date_add,
    datediff,
    floor,
    lit,
    posexplode,
    size,
    transform,
    zip_with,
)

from waybill.functions.values import sum_if
from waybill.plans import views
from waybill.schema import DATE_KEY
from waybill.workspace import materialize

SMOOTHING_RATES = (0.05, 0.1, 0.15, 0.2)


def forecast_demand(
    processed_df: DataFrame,
    first_week: date,
    training_weeks: int,
    horizon: int = 4,
    min_active_weeks: int = 10,
) -> DataFrame:
    """Return forecast and actual routine units for the `horizon` weeks after the training period.

    Weeks start on `first_week`'s weekday. Series with demand in fewer than `min_active_weeks`
    training weeks are dropped as too sparse. Weeks after the training period do not affect the fit.
    """
    if training_weeks <= horizon:
        raise ValueError("the training weeks must be more than the horizon")
    series_df = _build_weekly_series(
        processed_df, first_week, training_weeks + horizon
    ).select(
        "pais",
        "material",
        F.slice("weeks", 1, training_weeks).alias("history"),
        F.slice("weeks", training_weeks + 1, horizon).alias("actual"),
    )
    active_weeks = size(F.filter("history", lambda units: units > 0))
    series_df = materialize(
        series_df.filter(active_weeks >= max(min_active_weeks, 1)), "demand"
    )

    rate = _select_smoothing_rate(series_df, training_weeks, horizon)
    week_start = date_add(lit(first_week), 7 * (col("ahead") + training_weeks))
    return (
        series_df.withColumn("forecast_units", _smoothed_level(training_weeks, rate))
        .select("*", posexplode("actual").alias("ahead", "actual_units"))
        .withColumn("week_start", week_start)
        .select("pais", "material", "week_start", "actual_units", "forecast_units")
    )


def _build_weekly_series(
    processed_df: DataFrame, first_week: date, num_weeks: int
) -> DataFrame:
    """Return a zero-filled array of weekly routine units for each country and material."""
    daily_df = (
        views.routine(processed_df)
        .groupBy("pais", "material", DATE_KEY)
        .agg(views.total_units())
    )
    week_index = floor(datediff("fecha", lit(first_week)) / 7)
    weekly_units = [sum_if(col("week") == i, col("units")) for i in range(num_weeks)]
    return (
        views.filter_valid_dates(daily_df)
        .withColumn("week", week_index)
        .groupBy("pais", "material")
        .agg(array(*weekly_units).alias("weeks"))
    )


def _select_smoothing_rate(
    series_df: DataFrame, training_weeks: int, horizon: int
) -> float:
    """Return the rate with the lowest holdout squared error, normalized by each series' demand."""
    fit_weeks = training_weeks - horizon
    holdout = F.slice("history", fit_weeks + 1, horizon)

    def holdout_error(rate: float) -> Column:
        level = _smoothed_level(fit_weeks, rate)
        squared_errors = transform(holdout, lambda units: F.pow(units - level, 2))
        return coalesce(
            F.sum(_array_sum(squared_errors) / _array_sum(col("history"))), lit(0.0)
        )

    errors = series_df.agg(*map(holdout_error, SMOOTHING_RATES)).first()
    return min(zip(errors, SMOOTHING_RATES))[1]


def _smoothed_level(num_weeks: int, rate: float) -> Column:
    """Return the exponentially weighted mean of the first `num_weeks`, with decay `1 - rate`."""
    weights = [(1 - rate) ** age for age in reversed(range(num_weeks))]
    weighted = zip_with(
        F.slice("history", 1, num_weeks), lit(weights), lambda x, w: x * w
    )
    return _array_sum(weighted) / sum(weights)


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)
