"""Report rejected lines with their reasons, and flag accepted lines that need review."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, greatest, struct, when

from waybill.functions.dates import key_to_date, month_key
from waybill.functions.values import is_finite
from waybill.operators.rules import Rule, fails_any, first_failure_reason, one_of
from waybill.plans import layers
from waybill.schema import DATE_KEY, LINE_COLUMNS
from waybill.settings import Settings
from waybill.sinks.snapshot import SnapshotTable


def get_dropped_lines(raw_df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return lines that fail a rule after cleaning, with raw values and the first failure `reason`."""
    received_df = layers.standardize_raw_columns(raw_df).withColumn(
        "as_received", struct("*")
    )
    dropped_df = layers.clean_lines(received_df).filter(fails_any(rules))
    return dropped_df.select(
        "as_received.*", first_failure_reason(rules).alias("reason")
    )


def get_rejected_lines(
    raw_df: DataFrame, settings: Settings = layers.DEFAULT_SETTINGS
) -> DataFrame:
    """Return lines that fail the quality rules, with their raw values and `reason`."""
    return get_dropped_lines(raw_df, layers.quality_rules(settings))


def quarantine(
    raw_df: DataFrame, path: str, settings: Settings = layers.DEFAULT_SETTINGS
) -> SnapshotTable:
    """Write the rejected lines to `path` so that they can be corrected and resubmitted."""
    rejected_df = get_rejected_lines(raw_df, settings)
    table = SnapshotTable(
        raw_df.sparkSession, path, rejected_df.schema, settings.output_format
    )
    table.write(rejected_df, settings.save_mode)
    return table


def count_rule_failures(
    raw_df: DataFrame, settings: Settings = layers.DEFAULT_SETTINGS
) -> DataFrame:
    """Count the lines that fail each rule, by country and month. A line may fail several rules.

    A null unit or type is counted only as missing, not also as an invalid code.
    """
    failure_conditions = {
        "missing_rows": fails_any(layers.required_rules()),
        **{rule.reason: rule.broken for rule in layers.numeric_rules()},
        **{
            f"bad_{name}": col(name).isNotNull() & one_of(name, allowed).broken
            for name, allowed in settings.allow_lists.items()
        },
        "rejected_rows": fails_any(layers.quality_rules(settings)),
    }
    date_key = col(DATE_KEY)
    month = when(key_to_date(date_key).isNotNull(), month_key(date_key)).alias(
        "month_key"
    )
    return (
        layers.clean_lines(raw_df)
        .groupBy("pais", month)
        .agg(
            count("*").alias("row_count"),
            *[
                count_if(condition).alias(name)
                for name, condition in failure_conditions.items()
            ],
        )
        .withColumn("rejected_share", col("rejected_rows") / col("row_count"))
    )


def find_suspect_lines(
    accepted_df: DataFrame, settings: Settings = layers.DEFAULT_SETTINGS
) -> DataFrame:
    """Return accepted lines that would distort reports, with one flag column per cause."""
    is_routine = col("tipo_entrega").isin(list(settings.routine_types))
    flags = {
        "impossible_date": key_to_date(col(DATE_KEY)).isNull(),
        "odd_country": ~col("pais").rlike(r"^[A-Z]{2}\z"),
        "blank_material": col("material") == "",
        "non_finite": ~(is_finite(col("cantidad")) & is_finite(col("precio"))),
        "free_routine": is_routine & (col("precio") == 0),
    }
    return accepted_df.select(*LINE_COLUMNS).withColumns(flags).filter(greatest(*flags))
