"""Run individual pipeline steps over all deliveries in a data directory.

Each function shows one step's effect on real data, to help trace where a line was changed or dropped.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from waybill import schema
from waybill.functions.dates import key_to_date
from waybill.operators import columns
from waybill.operators.rules import filter_by_rules
from waybill.plans import inputs, layers
from waybill.plans.layers import DEFAULT_SETTINGS
from waybill.schema import DATE_KEY
from waybill.sinks.partitioned import PartitionedTable
from waybill.sinks.versioned import VersionedTable
from waybill.workspace import new_scratch_path


def normalize_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim and uppercase the country, delivery type and unit of each line."""
    return columns.normalize_categories(
        _read_raw_lines(spark, data_dir), schema.CODE_COLUMNS
    )


def trim_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim each line's material code, preserving case and leading zeros."""
    return columns.trim_identifiers(
        _read_raw_lines(spark, data_dir), schema.IDENTIFIER_COLUMNS
    )


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast price and quantity to numeric types; unparseable values become null."""
    return columns.coerce_numeric(
        _read_raw_lines(spark, data_dir), schema.NUMERIC_TYPES
    )


def parse_date_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each line's date key into a calendar date, or null if the key is invalid."""
    date_col = key_to_date(col(DATE_KEY)).alias("fecha")
    return _read_raw_lines(spark, data_dir).select(
        "pais", "transporte", "material", DATE_KEY, date_col
    )


def require_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned lines with no nulls in required columns."""
    return filter_by_rules(
        _read_cleaned_lines(spark, data_dir), layers.required_rules()
    )


def numeric_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned lines with a positive quantity and a non-negative price."""
    return filter_by_rules(_read_cleaned_lines(spark, data_dir), layers.numeric_rules())


def domain_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned lines whose unit and delivery type are on the allow-lists."""
    return filter_by_rules(
        _read_cleaned_lines(spark, data_dir), layers.domain_rules(DEFAULT_SETTINGS)
    )


def date_range_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned lines within the default date range."""
    return filter_by_rules(
        _read_cleaned_lines(spark, data_dir), layers.date_rules(DEFAULT_SETTINGS)
    )


def country_filter(
    spark: SparkSession, data_dir: str, country: str = "EC"
) -> DataFrame:
    """Return cleaned lines for the given country."""
    return filter_by_rules(
        _read_cleaned_lines(spark, data_dir),
        layers.country_rules(DEFAULT_SETTINGS.override(country=country)),
    )


def classified_types_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned lines with a routine or bonus delivery type."""
    return filter_by_rules(
        _read_cleaned_lines(spark, data_dir), layers.class_rules(DEFAULT_SETTINGS)
    )


def tag_source_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the cleaned quantity and unit columns to mark them as source values."""
    return columns.tag_source_columns(
        _read_cleaned_lines(spark, data_dir), ("cantidad", "unidad")
    )


def convert_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert cleaned quantities to standard units, or null if the unit has no conversion factor."""
    return layers.standardize_units(_read_cleaned_lines(spark, data_dir))


def split_quantity_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add routine and bonus quantity columns to the converted lines."""
    return layers.with_class_quantities(convert_units(spark, data_dir))


def total_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add per-class quantities and their total to the converted lines."""
    return layers.with_total_quantity(split_quantity_by_class(spark, data_dir))


def value_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add per-class quantities and amounts to the converted lines."""
    return layers.with_class_values(split_quantity_by_class(spark, data_dir))


def audit_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the environment and load timestamp to the cleaned lines."""
    return columns.audit_columns(
        _read_cleaned_lines(spark, data_dir), DEFAULT_SETTINGS.environment
    )


def select_available(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the output columns already present in the curated layer, in output order."""
    return columns.select_available(
        curated_layer(spark, data_dir), schema.PROCESSED_COLUMNS
    )


def curated_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that a default load writes to the curated snapshot."""
    return layers.curated_layer(inputs.read_raw_deliveries(spark, data_dir))


def processed_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that a default load writes to the processed table."""
    return inputs.build_processed_deliveries(spark, data_dir)


def distinct_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date keys of the partitions that a default load overwrites."""
    return processed_layer(spark, data_dir).select(DATE_KEY).distinct()


def snapshot_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all raw lines to a versioned snapshot and read them back."""
    lines_df = _read_raw_lines(spark, data_dir)
    table = VersionedTable(spark, new_scratch_path(spark, "snapshot"), lines_df.schema)
    table.write(lines_df)
    return table.read()


def date_partitioned_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the accepted lines to a date-partitioned table and read them back."""
    accepted_df = layers.get_accepted_lines(_read_raw_lines(spark, data_dir))
    table = PartitionedTable(
        spark, new_scratch_path(spark, "by-date"), accepted_df.schema
    )
    table.write(accepted_df)
    return table.read()


def _read_raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.read_raw_deliveries(spark, data_dir).select(*schema.LINE_COLUMNS)


def _read_cleaned_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return layers.clean_lines(_read_raw_lines(spark, data_dir))
