"""Data quality checks on received files before they are loaded.

Lines are aggregated per file before the header join, so a huge file never lands in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    isnull,
    lit,
    posexplode,
    size,
    when,
)

from waybill.functions.csv_text import split_fields
from waybill.functions.dates import parse_iso_date
from waybill.functions.values import is_blank, sum_if
from waybill.landing.layouts import get_file_layouts, parse_headers
from waybill.landing.records import split_lines

INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
DOUBLE_PATTERN = (
    r"^ *([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|-?Infinity) *\z"
)

# Ordered from narrowest to widest; each of the three numeric types can hold the preceding ones.
INFERRED_TYPES = ("int", "bigint", "double", "date", "string")
INT, BIGINT, DOUBLE, DATE, STRING = range(len(INFERRED_TYPES))


def audit_files(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each file's `status`, missing columns, and counts of blank, short and long lines."""
    text = col("texto")
    field_count = when(~is_blank(text), size(split_fields(text))).alias("found")
    field_count_histogram = lines.groupBy("archivo_id", field_count).count()
    header_width = when(col("names").isNotNull(), size("names"))
    count = col("count")
    file_stats = (
        get_file_layouts(files)
        .join(field_count_histogram, "archivo_id", "left")
        .groupBy("archivo_id", "problem", "missing_columns")
        .agg(
            sum_if(count.isNotNull(), count).alias("line_count"),
            sum_if(isnull("found"), count).alias("blank_lines"),
            sum_if(col("found") < header_width, count).alias("short_lines"),
            sum_if(col("found") > header_width, count).alias("long_lines"),
        )
    )
    data_status = when(col("line_count") == col("blank_lines"), "no_data").otherwise(
        "ok"
    )
    return file_stats.withColumn(
        "problem", coalesce("problem", data_status)
    ).withColumnRenamed("problem", "status")


def infer_types(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Infer the narrowest type for each column of each file, and count its non-empty values."""
    values = split_lines(lines).select(
        "archivo_id", posexplode("fields").alias("at", "value")
    )
    type_stats = (
        values.filter(col("value") != "")
        .withColumn("type", _infer_narrowest_type(col("value")))
        .groupBy("archivo_id", "at")
        .agg(
            F.count("*").alias("values"),
            F.min("type").alias("low"),
            F.max("type").alias("high"),
        )
    )
    columns = parse_headers(files).select(
        "archivo_id", posexplode("header").alias("at", "name")
    )
    types_compatible = (col("high") <= DOUBLE) | (col("low") == col("high"))
    common_type = when(types_compatible, col("high")).otherwise(STRING)
    return columns.join(type_stats, ["archivo_id", "at"], "left").select(
        "archivo_id",
        (col("at") + 1).alias("field_no"),
        coalesce("values", lit(0)).alias("value_count"),
        get(lit(list(INFERRED_TYPES)), common_type).alias("inferred_type"),
    )


def _infer_narrowest_type(value: Column) -> Column:
    as_bigint = value.try_cast("bigint")
    integer_type = (
        when(as_bigint.between(-(2**31), 2**31 - 1), INT)
        .when(as_bigint.isNotNull(), BIGINT)
        .otherwise(DOUBLE)
    )
    return (
        when(value.rlike(INTEGER_PATTERN), integer_type)
        .when(value.rlike(DOUBLE_PATTERN), DOUBLE)
        .when(parse_iso_date(value).isNotNull(), DATE)
        .otherwise(STRING)
    )
