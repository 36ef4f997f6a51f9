"""Parse data lines using their own file's header and load them into the data layers."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, sequence, size, transform

from waybill.functions.csv_text import get_field, split_fields
from waybill.functions.values import is_blank
from waybill.landing.layouts import get_file_layouts, parse_headers, get_column_index
from waybill.operators.columns import coerce_numeric
from waybill.plans.job import Load, load
from waybill.schema import LINE_COLUMNS, OPTIONAL_TYPES, PROCESSED_COLUMNS
from waybill.settings import Settings
from waybill.sinks.snapshot import SnapshotTable
from waybill.workspace import materialize

log = logging.getLogger(__name__)

LINEAGE_COLUMNS = ("archivo_id", "num_linea")


def split_lines(lines: DataFrame) -> DataFrame:
    """Split each non-blank line into an array of raw `fields`."""
    non_blank_lines = lines.filter(~is_blank(col("texto")))
    return non_blank_lines.select(
        *LINEAGE_COLUMNS, split_fields(col("texto")).alias("fields")
    )


def scan_lines(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each line's `field_count` and its `fields`, padded or truncated to header width."""
    header_widths = parse_headers(files).select(
        "archivo_id", size("header").alias("width")
    )
    indices = sequence(lit(0), col("width") - 1)
    return (
        split_lines(lines)
        .join(header_widths, "archivo_id")
        .select(
            *LINEAGE_COLUMNS,
            size("fields").alias("field_count"),
            transform(indices, lambda i: get_field(col("fields"), i)).alias("fields"),
        )
    )


def map_lines_to_columns(layouts: DataFrame, lines: DataFrame) -> DataFrame:
    """Map the lines of all valid files to the raw schema, resolving columns by header name."""
    column_indices = layouts.filter(isnull("problem")).select(
        "archivo_id",
        *[get_column_index(col("names"), name).alias(name) for name in LINE_COLUMNS],
    )
    values = [get_field(col("fields"), col(name)).alias(name) for name in LINE_COLUMNS]
    raw = (
        split_lines(lines)
        .join(column_indices, "archivo_id")
        .select(*LINEAGE_COLUMNS, *values)
    )
    return coerce_numeric(raw, OPTIONAL_TYPES)


def load_landing(
    files: DataFrame, lines: DataFrame, settings: Settings, skipped_path: str
) -> Load:
    """Load the valid files into both layers, keeping each row's file ID and line number.

    Invalid files are listed with their `problem` in a table at `skipped_path`.
    """
    layouts = materialize(get_file_layouts(files), "layouts")
    skipped_files = layouts.filter(col("problem").isNotNull()).drop("names")
    skipped_table = SnapshotTable(
        files.sparkSession, skipped_path, skipped_files.schema
    )
    skipped_table.write(skipped_files)
    for problem, count in skipped_files.groupBy("problem").count().collect():
        log.warning("%d files are skipped for %s; see %s", count, problem, skipped_path)
    return load(
        map_lines_to_columns(layouts, lines),
        settings,
        final_columns=LINEAGE_COLUMNS + PROCESSED_COLUMNS,
    )
