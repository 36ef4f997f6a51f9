"""Build delivery DataFrames for each stage of a default load, without writing them."""

from pyspark.sql import DataFrame, SparkSession

from waybill.plans.layers import (
    DEFAULT_SETTINGS,
    get_accepted_lines,
    curated_layer,
    processed_layer,
)
from waybill.schema import LINE_COLUMNS
from waybill.settings import Settings
from waybill.sources.tables import read_table
from waybill.workspace import new_scratch_path


def read_raw_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw lines of the original extracts."""
    return read_table(spark, data_dir, "entregas")


def read_raw_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw lines of the corrected extracts, including their `revision`."""
    return read_table(spark, data_dir, "reenvios")


def read_accepted_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned lines accepted by a default load, with their arrival time."""
    return get_accepted_lines(read_raw_deliveries(spark, data_dir)).select(
        *LINE_COLUMNS, "recibido_en"
    )


def read_accepted_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned resent lines accepted by a default load, with their revision."""
    return get_accepted_lines(read_raw_resends(spark, data_dir)).select(
        *LINE_COLUMNS, "revision"
    )


def build_processed_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the rows that a default load writes to the processed table."""
    return processed_layer(curated_layer(read_raw_deliveries(spark, data_dir)))


def create_output_settings(spark: SparkSession, label: str) -> Settings:
    """Return default settings that write both layers to a new directory in shared storage."""
    return DEFAULT_SETTINGS.under(new_scratch_path(spark, label))
