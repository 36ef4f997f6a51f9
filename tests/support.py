"""Helpers for building small test inputs and comparing results regardless of row order."""

from __future__ import annotations

import math
import os
from collections.abc import Callable, Iterable
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from waybill.schema import LOAD_TIME_COLUMN
from waybill.statements import load_sql, with_shared_relations

RAW_SCHEMA = (
    "pais string, fecha_proceso int, transporte bigint, ruta bigint, tipo_entrega string, "
    "material string, precio string, cantidad string, unidad string, observacion string, "
    "recibido_en timestamp"
)
RESEND_SCHEMA = RAW_SCHEMA.replace("observacion string", "revision int")


def data_dir(scale: str) -> str:
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def utc_datetime(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=UTC)


def line(**overrides) -> dict:
    """Return a valid raw delivery line with the given fields overridden."""
    return {
        "pais": "EC",
        "fecha_proceso": 20250214,
        "transporte": 1,
        "ruta": 10,
        "tipo_entrega": "ZPRE",
        "material": "A1",
        "precio": "10.0",
        "cantidad": "2",
        "unidad": "ST",
        "recibido_en": utc_datetime(2025, 2, 15, 6),
        **overrides,
    }


def create_df(
    spark: SparkSession, rows: Iterable[dict | tuple], schema: str = RAW_SCHEMA
) -> DataFrame:
    """Create a DataFrame from dicts or tuples. Columns missing from a dict are null."""
    struct_type = spark.createDataFrame([], schema).schema
    records = [
        row if isinstance(row, dict) else dict(zip(struct_type.names, row))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def rows_of(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted deterministically by value."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    table = table.select(columns) if columns else table
    return sort_rows(zip(*[column.to_pylist() for column in table.columns]))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows by their exact-typed values first, so floating-point error cannot reorder them."""

    def row_sort_key(row: tuple) -> tuple:
        exact_values = [
            (value is not None, value)
            for value in row
            if not isinstance(value, float | list)
        ]
        return (
            repr([value is None for value in row]),
            exact_values,
            [_sort_key(value) for value in row],
        )

    return sorted(map(tuple, rows), key=row_sort_key)


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert multiset equality, treating NaNs as equal and tolerating float summation error."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(expected)


def query_duckdb(directory: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the directory's Parquet tables and the shared relations."""
    return _execute_sql(directory, with_shared_relations(sql))


def assert_matches_sql(spark: SparkSession, query: Callable, directory: str) -> None:
    """Assert that the query's schema and rows match its reference SQL, apart from any load timestamp."""
    actual = query(spark, directory).toArrow()
    expected = _execute_sql(directory, load_sql(query))
    if LOAD_TIME_COLUMN in actual.column_names:
        assert (
            actual[LOAD_TIME_COLUMN].null_count == 0
            and len(actual[LOAD_TIME_COLUMN].unique()) <= 1
        )
        actual = actual.drop_columns(LOAD_TIME_COLUMN)
    assert list(zip(actual.schema.names, actual.schema.types)) == list(
        zip(expected.schema.names, expected.schema.types)
    )
    assert_same_rows(rows_of(actual), rows_of(expected))


def list_data_files(directory: str | Path) -> dict[str, int]:
    """Map the relative path of each non-hidden file under a directory to its modification time."""
    files = {
        path.relative_to(directory): path
        for path in Path(directory).rglob("*")
        if path.is_file()
    }
    return {
        str(relative_path): path.stat().st_mtime_ns
        for relative_path, path in files.items()
        if not any(part.startswith(("_", ".")) for part in relative_path.parts)
    }


def _execute_sql(directory: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(directory).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return pa.table(connection.sql(sql))


def _sort_key(value) -> tuple:
    if isinstance(value, float):
        return (1, 0.0) if math.isnan(value) else (0, float(f"{value:.9e}"))
    return (0, repr(value)) if isinstance(value, list) else ()


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return (math.isnan(got) and math.isnan(wanted)) or math.isclose(
            got, wanted, rel_tol=1e-9
        )
    return got == wanted
