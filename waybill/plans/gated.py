"""Quarantine country-days with a high rejection rate, so reports do not use incomplete data."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if

from waybill.operators.rules import fails_any, filter_by_rules, not_null
from waybill.plans import layers
from waybill.plans.job import ProcessedTable, processed_table, find_partitions_to_clear
from waybill.schema import DATE_KEY, PROCESSED_COLUMNS
from waybill.settings import Settings
from waybill.sinks.snapshot import SnapshotTable
from waybill.workspace import materialize, scratch

COUNTRY_DAY_KEY = ["pais", DATE_KEY]


@dataclass(frozen=True)
class GatedLoadResult:
    """Tables of published lines, quarantined lines and this run's quarantine counts."""

    processed: ProcessedTable
    holding: ProcessedTable
    report: SnapshotTable


def run_gated_load(
    raw: DataFrame,
    settings: Settings,
    quarantine_path: str,
    min_rows: int = 10,
    max_rejection_rate: float = 0.25,
) -> GatedLoadResult:
    """Write each country-day's valid lines to the processed table or under `quarantine_path`.

    A country-day is quarantined if it has at least `min_rows` lines and its quality gate rejection
    rate exceeds `max_rejection_rate`. All country-days are evaluated before any output is written,
    and each output line includes its country-day's `rejected_share`. In both tables, existing rows
    are removed from the partitions that the run has lines for, so a rerun with a corrected extract
    moves a day from one table to the other.
    """
    spark = raw.sparkSession
    with scratch(spark):
        in_scope = filter_by_rules(
            layers.clean_lines(raw), [*layers.scope_rules(settings), not_null("pais")]
        )
        daily_stats = in_scope.groupBy(*COUNTRY_DAY_KEY).agg(
            count("*").alias("row_count"),
            count_if(fails_any(layers.quality_rules(settings))).alias("rejected_rows"),
        )
        rejection_rate = col("rejected_rows") / col("row_count")
        is_quarantined = (col("row_count") >= min_rows) & (
            rejection_rate > max_rejection_rate
        )
        daily_stats = materialize(
            daily_stats.withColumns(
                {"rejected_share": rejection_rate, "held": is_quarantined}
            ),
            "judged-days",
        )

        lines = layers.curated_layer(raw, settings).drop("rejected_share", "held")
        lines = lines.join(
            daily_stats.select(*COUNTRY_DAY_KEY, "rejected_share", "held"),
            COUNTRY_DAY_KEY,
        )
        columns = [*PROCESSED_COLUMNS, "rejected_share", "held"]
        lines = layers.processed_layer(lines, settings, datetime.now(UTC), columns)
        lines = materialize(lines, "judged-lines")

        def write_lines(path: str, condition: Column) -> ProcessedTable:
            table_settings = settings.override(processed_path=path)
            table = processed_table(spark, table_settings, lines.drop("held").schema)
            has_valid_lines = col("rejected_rows") < col("row_count")
            with table.transaction("gated load") as staged:
                stale_partitions = find_partitions_to_clear(
                    staged, daily_stats, condition & has_valid_lines
                )
                staged.write(lines.filter(condition), "overwrite")
                staged.clear(stale_partitions)
            return table

        quarantine_table = write_lines(f"{quarantine_path}/lines", col("held"))
        quarantined_days = daily_stats.filter("held").drop("held")
        report = SnapshotTable(
            spark, f"{quarantine_path}/report", quarantined_days.schema
        )
        report.write(quarantined_days)
        return GatedLoadResult(
            write_lines(settings.processed_path, ~col("held")), quarantine_table, report
        )
