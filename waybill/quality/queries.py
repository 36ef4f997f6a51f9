"""Data quality reports for the deliveries in a data directory, using the default settings."""

from pyspark.sql import DataFrame, SparkSession

from waybill.operators.sampling import stratified_sample
from waybill.plans import inputs
from waybill.plans.job import load
from waybill.plans.views import month
from waybill.quality import completeness, profiles, reconciliation, rejects, salvage
from waybill.schema import LINE_COLUMNS
from waybill.sources.tables import read_table
from waybill.workspace import new_scratch_path


def quarantine_rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write rejected lines, unchanged and with their reason, to a quarantine table and read it back."""
    raw_df = inputs.read_raw_deliveries(spark, data_dir).select(*LINE_COLUMNS)
    return rejects.quarantine(raw_df, new_scratch_path(spark, "quarantine")).read()


def rule_failures_by_country_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return failure counts per rule and the rejection rate, by country and month."""
    return rejects.count_rule_failures(inputs.read_raw_deliveries(spark, data_dir))


def suspect_accepted_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accepted lines with an invalid date, malformed code, non-finite number or zero price."""
    return rejects.find_suspect_lines(inputs.read_accepted_deliveries(spark, data_dir))


def recoverable_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dropped lines that automatic fixes would recover, ready for resubmission."""
    return salvage.find_recoverable_lines(inputs.read_raw_deliveries(spark, data_dir))


def material_code_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a likely catalog code for each loaded material that is missing from the catalog."""
    catalog_df = read_table(spark, data_dir, "materiales")
    return salvage.suggest_materials(
        inputs.read_accepted_deliveries(spark, data_dir), catalog_df
    )


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null, blank and distinct counts, maximum length and mode for each source column."""
    return profiles.profile_columns(
        inputs.read_raw_deliveries(spark, data_dir), LINE_COLUMNS
    )


def code_spelling_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every spelling of the country, type and unit codes with its validation status."""
    return profiles.profile_code_spellings(inputs.read_raw_deliveries(spark, data_dir))


def unknown_master_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return loaded materials and routes that are missing from the master data."""
    return completeness.find_unknown_master_keys(
        inputs.read_accepted_deliveries(spark, data_dir),
        read_table(spark, data_dir, "materiales"),
        read_table(spark, data_dir, "rutas"),
    )


def missing_delivery_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's date ranges with no deliveries, which may indicate missing extracts."""
    return completeness.find_missing_dates(
        inputs.read_accepted_deliveries(spark, data_dir)
    )


def daily_volume_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return country-days with anomalous volume, which may indicate partial or duplicate loads."""
    return completeness.detect_volume_anomalies(
        inputs.build_processed_deliveries(spark, data_dir)
    )


def date_partition_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the partitions that a default load would write, without writing them."""
    return reconciliation.build_partition_plan(
        inputs.build_processed_deliveries(spark, data_dir)
    )


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a default load and reconcile source row counts with the stored layers by date."""
    raw_df = inputs.read_raw_deliveries(spark, data_dir)
    settings = inputs.create_output_settings(spark, "reconcile")
    return reconciliation.reconcile(raw_df, load(raw_df, settings), settings)


def stratified_audit_sample(
    spark: SparkSession, data_dir: str, size: int = 50, seed: int = 0
) -> DataFrame:
    """Return a reproducible audit sample of `size` lines per country, month and delivery type."""
    lines_df = inputs.read_accepted_deliveries(spark, data_dir).select(
        *LINE_COLUMNS, month()
    )
    return stratified_sample(
        lines_df, ["pais", "month_key", "tipo_entrega"], size, seed
    )
