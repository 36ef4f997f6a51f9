"""Recover delivery records from malformed CSV.

Each record lists the repairs applied to it:

* `separator`: the line is delimited by semicolons, tabs or pipes, or differently from its header.
* `rejoined`: two consecutive incomplete lines were merged into exactly one record.
* `decimal_comma`: a price or quantity has a decimal comma, whether quoted or not.
* `iso_date`: the date is formatted as YYYY-MM-DD.
* `header_name`: a column name is missing its word separator, as in `FechaProceso`.

Merging lines or fields is a heuristic, so a merge is kept only if every resulting value is valid
for its column.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    concat,
    get,
    greatest,
    least,
    lit,
    lower,
    octet_length,
    replace,
    size,
    struct,
    transform,
    translate,
    when,
)

from waybill.functions.csv_text import get_field, split_fields
from waybill.functions.dates import date_to_key, parse_iso_date
from waybill.functions.headers import standardize_names
from waybill.functions.values import clean_code, is_blank
from waybill.landing.layouts import get_column_index
from waybill.landing.records import LINEAGE_COLUMNS
from waybill.landing.redeliveries import find_redeliveries
from waybill.operators.columns import coerce_numeric, add_pushdown_barrier
from waybill.operators.rules import first_failure_reason
from waybill.plans.job import Load, load
from waybill.plans.layers import DEFAULT_SETTINGS, clean_lines, quality_rules
from waybill.schema import DATE_KEY, LINE_COLUMNS, OPTIONAL_TYPES, PROCESSED_COLUMNS
from waybill.settings import Settings
from waybill.workspace import materialize

SEPARATORS = (",", ";", "\t", "|")
DECIMAL_COMMA_PATTERN = r"^ *[+-]?[0-9]+,[0-9]+ *\z"
NUMBER_COLUMNS = ("precio", "cantidad")

# Expected text format of each typed column in a correctly reassembled record.
NUMBER_PATTERN = r"^ *[+-]?[0-9]+([.,][0-9]+)?([eE][+-]?[0-9]+)? *\z"
INTEGER_PATTERN = r"^ *[+-]?[0-9]+ *\z"
COLUMN_PATTERNS = {
    DATE_KEY: r"^ *[0-9]{4}-?[0-9]{2}-?[0-9]{2} *\z",
    "transporte": INTEGER_PATTERN,
    "ruta": INTEGER_PATTERN,
    "precio": NUMBER_PATTERN,
    "cantidad": NUMBER_PATTERN,
}


def repair_lines(
    files: DataFrame, lines: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Repair and clean the records of all files with a header, adding `repairs` and `reject_reason`.

    `reject_reason` is null for a valid delivery. Blank lines and repeated headers are dropped, and
    a merged record keeps the line number of its first line.
    """
    non_blank_lines = lines.filter(~is_blank(col("texto"))).join(
        _detect_layouts(files), "archivo_id"
    )
    records = _merge_broken_records(
        _split_with_fallback(non_blank_lines), settings
    ).filter(~_is_repeated_header())
    raw = _repair_split_decimals(records, settings).withColumns(
        _extract_column_values("fields")
    )

    has_comma = {
        name: col(name).rlike(DECIMAL_COMMA_PATTERN) for name in NUMBER_COLUMNS
    }
    iso_date_key = date_to_key(parse_iso_date(col(DATE_KEY))).cast("string")
    separator = col("separator")
    repair_conditions = {
        "separator": (separator != ",") | (separator != col("header_separator")),
        "rejoined": col("rejoined"),
        "decimal_comma": has_comma["precio"] | has_comma["cantidad"],
        "iso_date": iso_date_key.isNotNull(),
        "header_name": col("renamed"),
    }
    normalized_numbers = {
        name: when(condition, translate(name, ",", ".")).otherwise(col(name))
        for name, condition in has_comma.items()
    }
    applied_repairs = array_compact(
        array(*[when(condition, name) for name, condition in repair_conditions.items()])
    )
    raw = raw.withColumns(
        {
            **normalized_numbers,
            DATE_KEY: coalesce(iso_date_key, DATE_KEY),
            "repairs": applied_repairs,
        }
    )
    # Predicate pushdown would inline these nested expressions into filters and blow up the plan.
    raw = add_pushdown_barrier(
        raw.select(*LINEAGE_COLUMNS, *LINE_COLUMNS, "repairs"),
        [*LINE_COLUMNS, "repairs"],
    )
    return coerce_numeric(clean_lines(raw), OPTIONAL_TYPES).withColumn(
        "reject_reason", first_failure_reason(quality_rules(settings))
    )


def load_repaired(files: DataFrame, lines: DataFrame, settings: Settings) -> Load:
    """Load all recoverable records, skipping redelivered files.

    Each row keeps its file ID, its line number and a comma-separated list of `repairs`.
    """
    unique_files = files.join(
        find_redeliveries(files, lines), "archivo_id", "left_anti"
    )
    records = repair_lines(unique_files, lines, settings).drop("reject_reason")
    records = records.withColumn("repairs", array_join("repairs", ","))
    return load(
        records,
        settings,
        final_columns=(*LINEAGE_COLUMNS, *PROCESSED_COLUMNS, "repairs"),
    )


def _detect_layouts(files: DataFrame) -> DataFrame:
    """Detect each header's separator (the one yielding the most fields) and column indices."""
    header_line = col("cabecera")
    separator_candidates = [
        struct(-size(split_fields(header_line, sep)), lit(rank), lit(sep).alias("mark"))
        for rank, sep in enumerate(SEPARATORS)
    ]
    headers = (
        files.filter(header_line.isNotNull())
        .withColumn("header_separator", least(*separator_candidates)["mark"])
        .withColumn("header", _split_by_separator(header_line, col("header_separator")))
        .withColumn("names", standardize_names(col("header")))
    )
    compact_names = transform("names", lambda name: translate(name, "_", ""))
    fallback_indices = {
        name: get_column_index(compact_names, name.replace("_", ""))
        for name in LINE_COLUMNS
    }
    exact_indices = {
        name: get_column_index(col("names"), name) for name in LINE_COLUMNS
    }
    indices = {
        name: when(exact_indices[name] >= 0, exact_indices[name]).otherwise(
            fallback_indices[name]
        )
        for name in exact_indices
    }
    layouts = headers.select(
        "archivo_id",
        "header_separator",
        size("header").alias("width"),
        greatest(*[indices[name] != exact_indices[name] for name in indices]).alias(
            "renamed"
        ),
        *[index.alias(f"at_{name}") for name, index in indices.items()],
    )
    return materialize(layouts, "layouts")


def _extract_column_values(fields_col: str) -> dict[str, Column]:
    return {
        name: get_field(col(fields_col), col(f"at_{name}")) for name in LINE_COLUMNS
    }


def _fits(fields_col: str, settings: Settings) -> Column:
    """Check that every date, number and code field is either null or valid for its column."""
    values = _extract_column_values(fields_col)
    checks = [values[name].rlike(pattern) for name, pattern in COLUMN_PATTERNS.items()]
    checks += [
        clean_code(values[name]).isin(*codes)
        for name, codes in settings.allow_lists.items()
    ]
    return reduce(and_, [coalesce(check, lit(True)) for check in checks])


def _split_by_separator(line: Column, separator: Column) -> Column:
    return coalesce(
        *[when(separator == sep, split_fields(line, sep)) for sep in SEPARATORS]
    )


def _split_with_fallback(lines: DataFrame) -> DataFrame:
    """Add `separator` and `fields`, trying other separators if the header's gives too few fields."""
    text = col("texto")
    header_sep = col("header_separator")
    width = col("width")
    matching_seps = [
        when(size(split_fields(text, sep)) == width, sep) for sep in SEPARATORS
    ]
    fallback_sep = when(size("fields") < width, coalesce(*matching_seps))
    fallback_fields = when(
        col("separator") != header_sep, _split_by_separator(text, col("separator"))
    )
    parsed_lines = (
        lines.withColumn("fields", _split_by_separator(text, header_sep))
        .withColumn("separator", coalesce(fallback_sep, header_sep))
        .withColumn("fields", coalesce(fallback_fields, "fields"))
    )
    return add_pushdown_barrier(parsed_lines, ["fields", "separator"])


def _merge_broken_records(parsed_lines: DataFrame, settings: Settings) -> DataFrame:
    """Merge records that were split across two lines. Only incomplete lines are shuffled."""
    quote_count = octet_length("texto") - octet_length(replace(col("texto"), lit('"')))
    has_open_quote = quote_count % 2 == 1
    is_incomplete = (size("fields") < col("width")) | has_open_quote
    fragments = materialize(parsed_lines.filter(is_incomplete), "pieces")

    def shift_line_numbers(
        df: DataFrame, offset: int, *extra_columns: Column
    ) -> DataFrame:
        return df.select(
            "archivo_id", (col("num_linea") + offset).alias("num_linea"), *extra_columns
        )

    # Keep a line break only inside quotes, where it is part of the value.
    merged_text = concat("texto", when(has_open_quote, "\n").otherwise(""), "rest")
    candidates = fragments.join(
        shift_line_numbers(fragments, -1, col("texto").alias("rest")),
        list(LINEAGE_COLUMNS),
    )
    candidates = candidates.withColumn(
        "fields", _split_by_separator(merged_text, col("separator"))
    ).drop("rest")
    pairs = materialize(candidates.filter(size("fields") == col("width")), "pairs")
    pairs = pairs.filter(_fits("fields", settings))
    # Drop overlapping pairs: a line that ends one record cannot also begin the next.
    merged = pairs.join(
        shift_line_numbers(pairs, 1), list(LINEAGE_COLUMNS), "left_anti"
    )
    merged_keys = shift_line_numbers(merged, 0).unionByName(
        shift_line_numbers(merged, 1)
    )
    unmerged = parsed_lines.filter(~is_incomplete).unionByName(
        fragments.join(merged_keys, list(LINEAGE_COLUMNS), "left_anti")
    )
    return unmerged.withColumn("rejoined", lit(False)).unionByName(
        merged.withColumn("rejoined", lit(True))
    )


def _is_repeated_header() -> Column:
    """Check whether a line's price and unit fields contain their own column names."""
    values = _extract_column_values("fields")
    name_matches = [lower(values[name]).contains(name) for name in ("precio", "unidad")]
    return coalesce(reduce(and_, name_matches), lit(False))


def _repair_split_decimals(records: DataFrame, settings: Settings) -> DataFrame:
    """Merge numbers split by an unquoted decimal comma, in lines that have too many fields.

    If either number could be the split one, assume it is the price: prices nearly always have
    decimals, and quantities seldom do.
    """
    price_idx = col("at_precio")
    quantity_idx = col("at_cantidad")
    first_idx = least(price_idx, quantity_idx)
    second_idx = greatest(price_idx, quantity_idx)

    def is_split_decimal(fields_col: str, index: Column) -> Column:
        candidate = concat(get(fields_col, index), lit(","), get(fields_col, index + 1))
        is_eligible = (
            (col("separator") == ",") & (size(fields_col) > col("width")) & (index >= 0)
        )
        return coalesce(
            when(is_eligible, candidate.rlike(DECIMAL_COMMA_PATTERN)), lit(False)
        )

    def merge_decimal(fields_col: str, index: Column, condition: Column) -> Column:
        number = array(array_join(F.slice(fields_col, index + 1, 2), ","))
        merged = concat(
            F.slice(fields_col, 1, index),
            number,
            F.slice(fields_col, index + 3, size(fields_col)),
        )
        return when(condition, merged).otherwise(col(fields_col))

    both_split = (size("fields") > col("width") + 1) & is_split_decimal(
        "fields", second_idx + 1
    )
    first_split = is_split_decimal("fields", first_idx) & (
        (first_idx == price_idx) | both_split | ~is_split_decimal("fields", second_idx)
    )
    is_valid_repair = (size("mended") < size("fields")) & _fits("mended", settings)
    return (
        records.withColumn("mended", merge_decimal("fields", first_idx, first_split))
        .withColumn(
            "mended",
            merge_decimal("mended", second_idx, is_split_decimal("mended", second_idx)),
        )
        .withColumn(
            "fields", when(is_valid_repair, col("mended")).otherwise(col("fields"))
        )
    )
