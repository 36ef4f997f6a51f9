"""Validate run requests, count their input rows, and replay them to derive the table's state.

A request has `ejecucion_id`, `solicitado_en` and its unparsed arguments: `entorno`,
`fecha_inicio`, `fecha_fin` and `pais`. Null or empty arguments are treated as unset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    lit,
    nullif,
    struct,
    when,
)

from waybill.functions.dates import date_to_key, parse_iso_date
from waybill.operators.joins import join_ranges, join_aggregate
from waybill.plans.layers import DEFAULT_SETTINGS, clean_lines
from waybill.schema import DATE_KEY
from waybill.settings import Settings

# Bin size for range joins: the date keys of one month fit in a range of this many integers.
MONTH_SPAN = 100


def resolve_requests(
    requests_df: DataFrame,
    environments_df: DataFrame | None = None,
    base_settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return each request's `status`, plus `start_key`, `end_key` and `country` if it is `ok`.

    Arguments are resolved from the request first, then its environment, then `base_settings`.
    Without `environments_df`, the request's environment is ignored.
    """
    defaults = {
        "fecha_inicio": base_settings.start_date,
        "fecha_fin": base_settings.end_date,
        "pais": base_settings.country,
    }
    sources = {name: [_null_if_empty(col(f"request.{name}"))] for name in defaults}
    df = requests_df.alias("request")
    is_unknown_env = lit(False)
    if environments_df is not None:
        env_name = _null_if_empty(col("request.entorno"))
        df = df.join(
            environments_df.alias("env"), env_name == col("env.entorno"), "left"
        )
        is_unknown_env = env_name.isNotNull() & isnull("env.entorno")
        for name in defaults:
            sources[name].append(col(f"env.{name}"))
    start, end, country = (
        coalesce(*sources[name], lit(value)) for name, value in defaults.items()
    )

    start_key = date_to_key(parse_iso_date(start))
    end_key = date_to_key(parse_iso_date(end))
    status = (
        when(is_unknown_env, "unknown_environment")
        .when(start_key.isNull(), "bad_start")
        .when(end_key.isNull(), "bad_end")
        .when(start_key > end_key, "reversed")
        .otherwise("ok")
    )
    scope = {
        "start_key": start_key,
        "end_key": end_key,
        "country": _null_if_empty(country),
    }
    return df.select(
        "ejecucion_id",
        "solicitado_en",
        status.alias("status"),
        *[when(status == "ok", value).alias(name) for name, value in scope.items()],
    )


def count_rows_in_scope(resolved_df: DataFrame, raw_df: DataFrame) -> DataFrame:
    """Count the raw lines within each request's date range and country as `rows_in_scope`."""
    country_days_df = clean_lines(raw_df).groupBy(DATE_KEY, "pais").count()
    counts_df = (
        _join_days_to_requests(country_days_df, resolved_df)
        .groupBy("ejecucion_id")
        .agg(F.sum("count").alias("rows"))
    )
    return resolved_df.join(counts_df, "ejecucion_id", "left").select(
        "ejecucion_id",
        "status",
        "start_key",
        "end_key",
        col("country").alias("pais"),
        when(col("status") == "ok", coalesce("rows", lit(0))).alias("rows_in_scope"),
    )


def replay_history(resolved_df: DataFrame, valid_df: DataFrame) -> DataFrame:
    """Replay requests as overwrite runs; return the final row count and run per date and country.

    A run overwrites every date it reads at least one line for, so the last such run wins. This is
    computed from one row per date and country, without executing any run. A run reads the lines in
    `valid_df` that had arrived by its request time, plus those with no arrival time.
    """
    lines_df = valid_df.select(DATE_KEY, "pais", "recibido_en")
    country_days_df = lines_df.groupBy(DATE_KEY, "pais").agg(
        when(count("*") == count("recibido_en"), F.min("recibido_en")).alias(
            "recibido_en"
        )
    )
    has_arrived = isnull("recibido_en") | (col("recibido_en") <= col("solicitado_en"))
    latest_runs_df = (
        _join_days_to_requests(country_days_df, resolved_df)
        .filter(has_arrived)
        .groupBy(DATE_KEY)
        .agg(F.max(struct("solicitado_en", "ejecucion_id", "country")).alias("run"))
        .select(DATE_KEY, "run.*")
    )
    return (
        join_aggregate(lines_df, latest_runs_df, DATE_KEY)
        .filter(has_arrived & _matches_country())
        .groupBy(DATE_KEY, "pais", "ejecucion_id")
        .agg(count("*").alias("row_count"))
    )


def _join_days_to_requests(
    country_days_df: DataFrame, resolved_df: DataFrame
) -> DataFrame:
    """Join each country-day to every valid request whose scope includes it."""
    joined_df = join_ranges(
        country_days_df, DATE_KEY, resolved_df, "start_key", "end_key", MONTH_SPAN
    )
    return joined_df.filter(_matches_country())


def _matches_country() -> Column:
    return isnull("country") | (col("country") == col("pais"))


def _null_if_empty(column: Column) -> Column:
    return nullif(column, lit(""))
