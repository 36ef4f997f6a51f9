"""Plan reruns: find the dates to reprocess and preview the impact, without modifying any table.

Window functions run over per-day or per-revision aggregates, never over individual lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    datediff,
    desc,
    lit,
    when,
)

from waybill.functions.dates import to_utc_date
from waybill.maintenance.corrections import COUNTRY_DAY_KEY, get_latest_revisions
from waybill.operators.rules import filter_by_rules, not_null, passes_all
from waybill.plans.layers import (
    DEFAULT_SETTINGS,
    clean_lines,
    quality_rules,
    scope_rules,
)
from waybill.plans.views import filter_valid_dates
from waybill.schema import DATE_KEY, LINE_COLUMNS
from waybill.settings import Settings


def compute_rerun_impact(
    existing_df: DataFrame, incoming_df: DataFrame, country: str
) -> DataFrame:
    """Return the effect on each country-day of overwriting whole dates with one country's lines.

    The `effect` is `replaced`, `added` or `stale` for that country, `lost` or `kept` for others.
    """
    is_rerun_country = col("pais") == country
    incoming_df = incoming_df.filter(is_rerun_country)
    counts_df = _compare_row_counts(
        existing_df, incoming_df, [DATE_KEY, "pais"], "stored_rows", "new_rows"
    )
    replaced_dates_df = (
        incoming_df.select(DATE_KEY).distinct().withColumn("replaced", lit(True))
    )
    effect = (
        when(~is_rerun_country, when(col("replaced"), "lost").otherwise("kept"))
        .when(col("new_rows") == 0, "stale")
        .when(col("stored_rows") == 0, "added")
        .otherwise("replaced")
    )
    return (
        counts_df.join(replaced_dates_df, DATE_KEY, "left")
        .withColumn("effect", effect)
        .drop("replaced")
    )


def diff_resends(original_df: DataFrame, resends_df: DataFrame) -> DataFrame:
    """Return lines whose count differs between a country-day's original extract and latest resend.

    Lines have no primary key, so extracts are compared as multisets and an edited line appears
    twice: once as removed and once as added.
    """
    latest_revisions_df = get_latest_revisions(resends_df, COUNTRY_DAY_KEY)
    old_df = original_df.join(latest_revisions_df, list(COUNTRY_DAY_KEY), "left_semi")
    new_df = resends_df.join(
        latest_revisions_df, latest_revisions_df.columns, "left_semi"
    )
    counts_df = _compare_row_counts(
        old_df, new_df, list(LINE_COLUMNS), "old_count", "new_count"
    )
    return counts_df.filter(col("old_count") != col("new_count"))


def find_late_date_ranges(lines_df: DataFrame, grace_days: int = 3) -> DataFrame:
    """Return each country's ranges of consecutive dates with a line more than `grace_days` late."""
    delay = col("delay")
    late_days_df = (
        _count_arrivals_by_delay(lines_df)
        .groupBy("pais", "fecha")
        .agg(
            F.sum(when(delay > grace_days, col("count"))).alias("late"),
            F.max(delay).alias("delay"),
            F.sum("count").alias("rows"),
        )
        .filter(col("late") > 0)
    )
    # Gaps and islands: the date minus its row number is constant across consecutive dates.
    row_number = F.row_number().over(Window.partitionBy("pais").orderBy("fecha"))
    return (
        late_days_df.withColumn("stretch", date_sub("fecha", row_number))
        .groupBy("pais", "stretch")
        .agg(
            F.min("fecha").alias("fecha_inicio"),
            F.max("fecha").alias("fecha_fin"),
            F.sum("late").alias("late_rows"),
            F.max("delay").alias("max_delay_days"),
            F.sum("rows").alias("rerun_rows"),
        )
        .drop("stretch")
    )


def profile_arrival_delays(lines_df: DataFrame) -> DataFrame:
    """Return line counts and cumulative share by country and days from process date to arrival.

    Use this to size the lookback window a daily load needs to be, for example, 99% complete.
    """
    delays_df = (
        _count_arrivals_by_delay(lines_df)
        .filter(col("delay").isNotNull())
        .groupBy("pais", col("delay").alias("delay_days"))
        .agg(F.sum("count").alias("row_count"))
    )
    country_window = Window.partitionBy("pais")
    row_total = F.sum("row_count")
    cumulative_share = row_total.over(
        country_window.orderBy("delay_days")
    ) / row_total.over(country_window)
    return delays_df.withColumn("arrived_share", cumulative_share)


def audit_resends(
    resends_df: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the `status` of each country-day revision in the raw resends.

    A revision is `unusable` if it has no valid lines, `current` if it is the highest usable one,
    and `superseded` otherwise. `out_of_order` is true if a higher revision arrived before it.
    """
    revisions_df = (
        filter_by_rules(
            clean_lines(resends_df), [not_null("pais"), *scope_rules(settings)]
        )
        .groupBy(*COUNTRY_DAY_KEY, "revision")
        .agg(
            F.min("recibido_en").alias("recibido_en"),
            count("*").alias("row_count"),
            count_if(passes_all(quality_rules(settings))).alias("valid_rows"),
        )
    )
    revision_window = Window.partitionBy(*COUNTRY_DAY_KEY).orderBy(desc("revision"))
    higher_revisions_window = revision_window.rowsBetween(Window.unboundedPreceding, -1)
    is_out_of_order = F.min("recibido_en").over(higher_revisions_window) < col(
        "recibido_en"
    )
    status = (
        when(col("valid_rows") == 0, "unusable")
        .when(F.max("valid_rows").over(higher_revisions_window) > 0, "superseded")
        .otherwise("current")
    )
    return revisions_df.withColumns(
        {"status": status, "out_of_order": coalesce(is_out_of_order, lit(False))}
    )


def _count_arrivals_by_delay(lines_df: DataFrame) -> DataFrame:
    """Count lines by country, valid process date and arrival `delay` in UTC days."""
    arrival_date = to_utc_date(col("recibido_en")).alias("arrived")
    counts_df = filter_valid_dates(
        lines_df.groupBy("pais", DATE_KEY, arrival_date).count()
    )
    return counts_df.withColumn("delay", datediff("arrived", "fecha"))


def _compare_row_counts(
    old_df: DataFrame,
    new_df: DataFrame,
    group_columns: list[str],
    old_alias: str,
    new_alias: str,
) -> DataFrame:
    """Count the rows of both DataFrames by `group_columns` in a single aggregation."""
    combined_df = old_df.select(*group_columns, lit(False).alias("is_new")).unionByName(
        new_df.select(*group_columns, lit(True).alias("is_new"))
    )
    return combined_df.groupBy(*group_columns).agg(
        count_if(~col("is_new")).alias(old_alias), count_if("is_new").alias(new_alias)
    )
