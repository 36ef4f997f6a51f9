"""Classify a line as cases or single units from its unit price.

The model is a Gaussian discriminant on the logarithm of price over quantity:

    log price = country level + material offset + gap if in cases + noise

All parameters are derived from counts, means and variances per country, material and unit, so
fitting scans the lines once. An unseen country or material gets a larger noise variance, which
keeps the predicted probability closer to the prior (the overall share of cases).
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    exp,
    isnull,
    lit,
    log,
    try_divide,
    var_pop,
    when,
)

from waybill.functions.values import is_finite, sum_if
from waybill.operators.rules import filter_by_rules, not_null, positive
from waybill.plans.layers import DEFAULT_SETTINGS, clean_lines, scope_rules
from waybill.schema import CASE_UNIT, LINE_COLUMNS, STANDARD_UNIT
from waybill.settings import Settings
from waybill.workspace import materialize

# Variance floor: even prices that were constant in training may deviate by about 10%.
MIN_VARIANCE = 0.01
# Pseudo-count of lines that shrinks each material's offset towards zero.
OFFSET_PRIOR_LINES = 0.25


@dataclass(frozen=True)
class UnitModel:
    """Fitted country levels, material offsets and global parameters of the unit classifier."""

    countries: DataFrame
    materials: DataFrame
    case_log_odds: float
    gap: float
    overall_level: float
    variance_if_both_known: float
    variance_if_country_known: float
    variance_otherwise: float

    def predict(self, lines_df: DataFrame) -> DataFrame:
        """Add `case_probability` and `predicted_unidad`, ignoring the line's recorded unit."""
        joined_df = lines_df.join(self.countries, "pais", "left").join(
            self.materials, "material", "left"
        )
        single_mean = coalesce("level", lit(self.overall_level)) + coalesce(
            "offset", lit(0.0)
        )
        variance = (
            when(isnull("level"), self.variance_otherwise)
            .when(isnull("offset"), self.variance_if_country_known)
            .otherwise(self.variance_if_both_known)
        )
        log_likelihood_ratio = (
            self.gap * (_log_price() - single_mean - self.gap / 2) / variance
        )
        probability = 1 / (1 + exp(-(log_likelihood_ratio + self.case_log_odds)))
        unit = when(probability >= 0.5, CASE_UNIT).otherwise(STANDARD_UNIT)
        return joined_df.select(
            *lines_df.columns,
            probability.alias("case_probability"),
            unit.alias("predicted_unidad"),
        )


def priced_lines(raw_df: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Return in-scope lines with a positive, finite price and quantity and a known or null unit."""
    rules = [
        not_null("pais"),
        not_null("material"),
        positive("cantidad"),
        positive("precio"),
    ]
    has_finite_values = is_finite(col("cantidad")) & is_finite(col("precio"))
    has_usable_unit = isnull("unidad") | col("unidad").isin(CASE_UNIT, STANDARD_UNIT)
    lines_df = filter_by_rules(clean_lines(raw_df), scope_rules(settings) + rules)
    return lines_df.filter(has_finite_values & has_usable_unit).select(*LINE_COLUMNS)


def fit_unit_model(lines_df: DataFrame) -> UnitModel:
    """Fit the model on priced lines that have a unit."""
    stats_df = lines_df.groupBy(
        "pais", "material", (col("unidad") == CASE_UNIT).alias("in_cases")
    ).agg(
        count("*").alias("n"),
        avg(_log_price()).alias("mean"),
        var_pop(_log_price()).alias("variance"),
    )
    stats_df = materialize(stats_df, "price-cells")
    num_cases, num_singles, gap = _estimate_case_price_gap(stats_df)

    n = col("n")
    single_mean = col("mean") - col("in_cases").cast("double") * gap
    countries_df = materialize(
        stats_df.groupBy("pais").agg(_weighted_mean(single_mean).alias("level")),
        "levels",
    )
    residuals_df = stats_df.join(countries_df, "pais").withColumn(
        "residual", single_mean - col("level")
    )
    offset = F.sum(n * col("residual")) / (F.sum(n) + OFFSET_PRIOR_LINES)
    materials_df = materialize(
        residuals_df.groupBy("material").agg(offset.alias("offset")), "offsets"
    )

    def mean_squared_error(error: Column) -> Column:
        return _weighted_mean(col("variance") + error * error)

    overall_level, *variances = (
        residuals_df.join(materials_df, "material")
        .agg(
            coalesce(_weighted_mean(single_mean), lit(0.0)),
            mean_squared_error(col("residual") - col("offset")),
            mean_squared_error(col("residual")),
            mean_squared_error(single_mean) - F.pow(_weighted_mean(single_mean), 2),
        )
        .first()
    )
    variances = [max(variance or 0.0, MIN_VARIANCE) for variance in variances]
    log_odds = math.log((num_cases + 1) / (num_singles + 1))
    return UnitModel(
        countries_df, materials_df, log_odds, gap, overall_level, *variances
    )


def _estimate_case_price_gap(stats_df: DataFrame) -> tuple[int, int, float]:
    """Return the case line count, the single-unit line count and the gap in mean log price.

    The gap is estimated within each country because currencies differ.
    """
    n, in_cases = col("n"), col("in_cases")
    countries_df = stats_df.groupBy("pais").agg(
        sum_if(in_cases, n).alias("cases"),
        sum_if(~in_cases, n).alias("singles"),
        (
            _weighted_mean(col("mean"), in_cases)
            - _weighted_mean(col("mean"), ~in_cases)
        ).alias("gap"),
    )
    weight = col("cases") / (col("cases") + col("singles")) * col("singles")
    gap = try_divide(F.sum(weight * col("gap")), F.sum(weight))
    num_cases, num_singles, gap = countries_df.agg(
        F.sum("cases"), F.sum("singles"), gap
    ).first()
    return num_cases or 0, num_singles or 0, gap or 0.0


def _weighted_mean(value: Column, condition: Column | None = None) -> Column:
    """Return the mean of `value` weighted by line count `n`, or null if no lines match."""
    n = col("n") if condition is None else when(condition, col("n"))
    return F.sum(n * value) / F.sum(n)


def _log_price() -> Column:
    return log("precio") - log("cantidad")
