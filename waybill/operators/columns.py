"""Operators that rename, clean, add and select columns. All are lazy and need no shuffle."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, current_timestamp, inline, lit, struct
from pyspark.sql.types import DateType

from waybill.functions.dates import date_to_key
from waybill.functions.headers import standard_name
from waybill.functions.values import clean_code, clean_identifier
from waybill.schema import LOAD_TIME_COLUMN


class ColumnError(ValueError):
    """Raised when columns are missing or ambiguous and cannot be resolved by name."""


def standardize_headers(rows: DataFrame) -> DataFrame:
    """Standardize column names, falling back to `col_<position>` when the result is empty."""
    names = [
        standard_name(name) or f"col_{i}"
        for i, name in enumerate(rows.columns, start=1)
    ]
    duplicates = sorted(name for name, count in Counter(names).items() if count > 1)
    if duplicates:
        raise ColumnError(
            f"several columns are named {', '.join(duplicates)} in {rows.columns}"
        )
    return rows.toDF(*names)


def require_columns(rows: DataFrame, names: Iterable[str]) -> DataFrame:
    """Return `rows` unchanged, or raise `ColumnError` if a required column is missing."""
    missing = sorted(set(names) - set(rows.columns))
    if missing:
        raise ColumnError(f"required columns are missing: {', '.join(missing)}")
    return rows


def select_available(rows: DataFrame, names: Iterable[str]) -> DataFrame:
    """Select the named columns in the given order, skipping any that do not exist."""
    available = set(rows.columns)
    return rows.select(*[name for name in names if name in available])


def tag_source_columns(
    rows: DataFrame, names: Iterable[str], suffix: str = "_origen"
) -> DataFrame:
    """Append `suffix` to the column names to mark them as source values before a conversion."""
    return rows.withColumnsRenamed({name: f"{name}{suffix}" for name in names})


def normalize_categories(rows: DataFrame, names: Iterable[str]) -> DataFrame:
    """Trim and upper-case code columns, so that ` cs ` becomes `CS`."""
    return rows.withColumns({name: clean_code(col(name)) for name in names})


def trim_identifiers(rows: DataFrame, names: Iterable[str]) -> DataFrame:
    """Trim identifier columns as strings, preserving case and leading zeros."""
    return rows.withColumns({name: clean_identifier(col(name)) for name in names})


def coerce_numeric(rows: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast columns to the given types, skipping missing columns. Invalid values become null.

    Date columns are converted to yyyyMMdd keys.
    """
    source_types = {
        field.name: field.dataType for field in rows.schema if field.name in types
    }
    exprs = {
        name: date_to_key(col(name)) if data_type == DateType() else col(name)
        for name, data_type in source_types.items()
    }
    return rows.withColumns(
        {name: expr.try_cast(types[name]) for name, expr in exprs.items()}
    )


def audit_columns(
    rows: DataFrame, environment: str, loaded_at: datetime | None = None
) -> DataFrame:
    """Add environment and load time columns. The load time defaults to the query's timestamp."""
    load_time = current_timestamp() if loaded_at is None else lit(loaded_at)
    return rows.withColumns(
        {"etl_entorno": lit(environment), LOAD_TIME_COLUMN: load_time}
    )


def add_pushdown_barrier(rows: DataFrame, names: Sequence[str]) -> DataFrame:
    """Block predicate pushdown on the named columns so they are evaluated once per row.

    Spark inlines a column's expression into every filter that references it, but cannot do so
    through a generator, here a single-row one. Filters on other columns are still pushed down.
    """
    other_cols = [name for name in rows.columns if name not in names]
    return rows.select(*other_cols, inline(array(struct(*names)))).select(*rows.columns)


def null_safe_join_condition(
    left_alias: str, right_alias: str, names: Iterable[str]
) -> Column:
    """Build a null-safe equi-join condition on the named columns of two aliased DataFrames."""
    return reduce(
        and_,
        [col(f"{left_alias}.{n}").eqNullSafe(col(f"{right_alias}.{n}")) for n in names],
    )
