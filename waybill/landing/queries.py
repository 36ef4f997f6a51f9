"""Queries over the landing tables (`archivos` and `lineas_csv`) of a data directory."""

from pyspark.sql import DataFrame, SparkSession

from waybill.landing import audit, layouts, records, redeliveries, repair
from waybill.plans.layers import DEFAULT_SETTINGS
from waybill.schema import LINE_COLUMNS
from waybill.sources.tables import read_table
from waybill.workspace import new_scratch_path


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw line into fields, padded or truncated to the width of its file's header."""
    return records.scan_lines(*_read_landing_tables(spark, data_dir))


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column types per file, to show where dirty data would change an inferred schema."""
    return audit.infer_types(*_read_landing_tables(spark, data_dir))


def standardize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw header name to its standardized name, flagging empty or duplicate results."""
    return layouts.standardize_header_fields(read_table(spark, data_dir, "archivos"))


def csv_layout_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the column layouts that depots have sent and when, to reveal schema drift."""
    return layouts.build_layout_history(read_table(spark, data_dir, "archivos"))


def csv_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each file's header and count its blank, short and long lines."""
    return audit.audit_files(*_read_landing_tables(spark, data_dir))


def redelivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the files that duplicate an earlier file, each with the ID of the original."""
    return redeliveries.find_redeliveries(*_read_landing_tables(spark, data_dir))


def repair_broken_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every record after CSV repair, with the repairs applied and any reject reason."""
    return repair.repair_lines(*_read_landing_tables(spark, data_dir))


def mixed_layout_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all valid files, regardless of column order, and return the processed deliveries."""
    scratch_dir = new_scratch_path(spark, "landing")
    files, lines = _read_landing_tables(spark, data_dir)
    result = records.load_landing(
        files, lines, DEFAULT_SETTINGS.under(scratch_dir), f"{scratch_dir}/skipped"
    )
    output_columns = [
        name for name in LINE_COLUMNS if name not in ("cantidad", "unidad")
    ]
    return result.processed.read().select(
        *records.LINEAGE_COLUMNS, *output_columns, "cantidad_estandar"
    )


def repaired_landing_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the processed table after repairing malformed lines and skipping redelivered files."""
    settings = DEFAULT_SETTINGS.under(new_scratch_path(spark, "repaired"))
    return repair.load_repaired(
        *_read_landing_tables(spark, data_dir), settings
    ).processed.read()


def _read_landing_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "archivos"), read_table(
        spark, data_dir, "lineas_csv"
    )
