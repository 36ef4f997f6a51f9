"""Suggest corrections for typos and formatting errors. The load itself never applies them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    count,
    floor,
    greatest,
    isnull,
    lit,
    regexp_replace,
    trim,
    upper,
    when,
)

from waybill.functions.dates import key_to_date
from waybill.operators.columns import add_pushdown_barrier
from waybill.plans import layers
from waybill.quality.rejects import get_dropped_lines
from waybill.schema import DATE_KEY, LINE_COLUMNS
from waybill.settings import Settings

# Spaces, tabs, line breaks and non-breaking spaces.
WHITESPACE_PATTERN = "[ \t\r\n\xa0]"


def find_recoverable_lines(
    raw_df: DataFrame, settings: Settings = layers.DEFAULT_SETTINGS
) -> DataFrame:
    """Return dropped lines that a load would accept after automatic `fixes`, corrected and cleaned.

    * `currency_sign`: `$3.10`.
    * `decimal_comma`: `12,50`. Skipped for exactly three decimals (possible thousands separator).
    * `white_space`: tabs, non-breaking spaces or embedded spaces in the unit or type.
    * `date_order`: a date key that is invalid as yyyyMMdd but valid as yyMMdd or ddMMyyyy.
    """
    rules = layers.scope_rules(settings) + layers.quality_rules(settings)
    dropped_df = get_dropped_lines(raw_df, rules).drop("reason")

    def replace_in_columns(
        pattern: str, replacement: str, *column_names: str
    ) -> dict[str, Column]:
        return {
            name: regexp_replace(name, pattern, replacement) for name in column_names
        }

    decimal_comma_pattern = r"^( *[+-]?[0-9]+),([0-9]{1,2} *|[0-9]{4,} *)\z"
    fixes = {
        "currency_sign": replace_in_columns(r"^ *[$€]", "", "precio"),
        "decimal_comma": replace_in_columns(
            decimal_comma_pattern, "$1.$2", "precio", "cantidad"
        ),
        "white_space": {
            name: regexp_replace(trim(name), WHITESPACE_PATTERN, "")
            for name in ("tipo_entrega", "unidad")
        },
        "date_order": {DATE_KEY: _normalize_date_key(col(DATE_KEY).try_cast("int"))},
    }
    fixed_df = dropped_df.withColumn("fixes", array().cast("array<string>"))
    for fix_name, updates in fixes.items():
        change_flags = [trim(value) != trim(name) for name, value in updates.items()]
        applied_fixes = when(
            greatest(lit(False), *change_flags), array_append("fixes", fix_name)
        )
        fixed_df = fixed_df.withColumns(
            {**updates, "fixes": coalesce(applied_fixes, "fixes")}
        )
    fixed_df = add_pushdown_barrier(
        fixed_df.select(*LINE_COLUMNS, "fixes"), LINE_COLUMNS
    )
    return layers.get_accepted_lines(fixed_df, settings)


def suggest_materials(lines_df: DataFrame, materials_df: DataFrame) -> DataFrame:
    """Return each material missing from the catalog, with its line count and a suggested code.

    `match` is `spelling` if the codes differ only in case, whitespace or leading zeros, and
    `suffix` if the unmatched code also has one extra trailing letter. Codes with no match, or with
    several equally good matches, get no suggestion.
    """
    unmatched_df = (
        lines_df.groupBy("material")
        .agg(count("*").alias("row_count"))
        .join(materials_df, "material", "left_anti")
    )
    normalized_code = regexp_replace(
        upper(regexp_replace("material", WHITESPACE_PATTERN, "")), "^0+", ""
    )
    catalog_df = (
        materials_df.groupBy(normalized_code.alias("form"))
        .agg(when(count("*") == 1, F.min("material")).alias("suggestion"))
        .filter(col("form") != "")
    )
    join_keys = {
        "spelling": normalized_code,
        "suffix": regexp_replace(normalized_code, r"[A-Z]\z", ""),
    }
    for match_type, join_key in join_keys.items():
        lookup_df = catalog_df.toDF(f"{match_type}_form", f"by_{match_type}")
        unmatched_df = unmatched_df.join(
            lookup_df, join_key == col(f"{match_type}_form"), "left"
        )
    suffix_suggestion = when(isnull("spelling_form"), col("by_suffix"))
    return unmatched_df.select(
        "material",
        "row_count",
        coalesce("by_spelling", suffix_suggestion).alias("suggestion"),
        when(col("by_spelling").isNotNull(), "spelling")
        .when(suffix_suggestion.isNotNull(), "suffix")
        .alias("match"),
    )


def _normalize_date_key(key: Column) -> Column:
    from_yymmdd = when(key.between(100_000, 999_999), key) + 20_000_000
    day = floor(key / 1_000_000)
    month = floor(key / 10_000) % 100
    year = key % 10_000
    from_ddmmyyyy = (year * 10_000 + month * 100 + day).cast("int")
    candidates = [
        key,
        from_yymmdd,
        when(key.between(1_000_000, 31_999_999), from_ddmmyyyy),
    ]
    return coalesce(
        *[
            when(key_to_date(candidate).isNotNull(), candidate)
            for candidate in candidates
        ],
        key,
    )
