"""Parse and validate CSV headers, and locate the known columns in each file."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    array_position,
    coalesce,
    col,
    count,
    count_distinct,
    get,
    isnull,
    lit,
    posexplode,
    size,
    when,
)

from waybill.functions.csv_text import split_fields
from waybill.functions.headers import standardize_names
from waybill.schema import REQUIRED_COLUMNS


def parse_headers(files: DataFrame) -> DataFrame:
    """Return `archivo_id` and `header` (raw column names, in order) for files with a header."""
    with_header = files.filter(col("cabecera").isNotNull())
    return with_header.select(
        "archivo_id", split_fields(col("cabecera")).alias("header")
    )


def standardize_header_fields(files: DataFrame) -> DataFrame:
    """Return each header field's standardized name and `problem` (`empty`, `duplicate` or null)."""
    headers = parse_headers(files).withColumn("names", standardize_names(col("header")))
    fields = headers.withColumn("repeated", _find_duplicate_names(col("names"))).select(
        "archivo_id", "names", "repeated", posexplode("header").alias("at", "raw_name")
    )
    name = get("names", "at")
    return fields.select(
        "archivo_id",
        (col("at") + 1).alias("field_no"),
        "raw_name",
        name.alias("standard_name"),
        when(name == "", "empty")
        .when(array_contains("repeated", name), "duplicate")
        .alias("problem"),
    )


def get_file_layouts(files: DataFrame, *extra_columns: str) -> DataFrame:
    """Return each file's standardized `names`, `missing_columns`, `problem` and `extra_columns`.

    A non-null `problem` (`no_header`, `duplicate_names` or `missing_columns`) marks the file as
    invalid.
    """
    names = standardize_names(split_fields(col("cabecera"))).alias("names")
    headers = files.select("archivo_id", *extra_columns, names)
    required = lit(sorted(REQUIRED_COLUMNS))
    missing = coalesce(array_except(required, "names"), required)
    return headers.withColumn("missing_columns", missing).withColumn(
        "problem",
        when(isnull("names"), "no_header")
        .when(size(_find_duplicate_names(col("names"))) > 0, "duplicate_names")
        .when(size("missing_columns") > 0, "missing_columns"),
    )


def build_layout_history(files: DataFrame) -> DataFrame:
    """Return each layout's file count, distinct raw header count and first/last received times."""
    return (
        get_file_layouts(files, "cabecera", "recibido_en")
        .groupBy("names", "problem")
        .agg(
            count("*").alias("files"),
            count_distinct("cabecera").alias("spellings"),
            F.min("recibido_en").alias("first_received"),
            F.max("recibido_en").alias("last_received"),
        )
    )


def get_column_index(names: Column, name: str) -> Column:
    """Return the zero-based index of a column in a header, or -1 if it is missing."""
    return (array_position(names, name) - 1).cast("int")


def _find_duplicate_names(names: Column) -> Column:
    """Return the non-empty names that duplicate an earlier element of the array."""
    return F.filter(
        names, lambda name, i: (name != "") & (array_position(names, name) <= i)
    )
