"""Queries that load and reload the deliveries in a data directory.

Queries that write use a new directory in shared storage and return the data read back from it.
"""

from __future__ import annotations

import logging
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from waybill.plans import inputs, layers, stages
from waybill.plans.environments import compare_environments, load_environments
from waybill.plans.gated import run_gated_load
from waybill.plans.job import load, rebuild_processed, stage
from waybill.plans.readback import (
    union_layers,
    combine_metrics_by_date,
    read_rows_with_run_number,
    read_layer_metrics,
)
from waybill.plans.star import StarSchema
from waybill.plans.stored import open_layers
from waybill.schema import (
    CORE_COLUMNS,
    DATE_KEY,
    LINE_COLUMNS,
    LOAD_TIME_COLUMN,
    PROCESSED_COLUMNS,
)
from waybill.settings import Settings
from waybill.sinks.snapshot import SnapshotTable
from waybill.sinks.table import OutputExistsError
from waybill.sources.tables import read_table
from waybill.workspace import (
    freeing_shuffles,
    materialize_step,
    new_scratch_path,
    run_concurrently,
)

log = logging.getLogger(__name__)

OUTPUT_FORMATS = ("parquet", "orc", "json", "csv")
ECUADOR_FEBRUARY_SCOPE = {
    "start_date": "2025-02-01",
    "end_date": "2025-02-28",
    "country": "EC",
}
LATE_WINTER_SCOPE = {"start_date": "2025-02-15", "end_date": "2025-03-31"}


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned, valid lines for all dates and countries."""
    return layers.quality_gate(inputs.read_raw_deliveries(spark, data_dir)).select(
        *LINE_COLUMNS
    )


def stage_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the input and output row counts for each step of the default load."""
    return stages.stage_row_counts(inputs.read_raw_deliveries(spark, data_dir))


def country_month_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Ecuador's valid February 2025 deliveries with routine and bonus quantity and value."""
    settings = layers.DEFAULT_SETTINGS.override(**ECUADOR_FEBRUARY_SCOPE)
    curated = layers.curated_layer(
        inputs.read_raw_deliveries(spark, data_dir), settings
    )
    return layers.processed_layer(curated, settings).drop(LOAD_TIME_COLUMN)


def curated_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the December 2024 curated snapshot, then overwrite it with the first half of 2025."""
    raw = inputs.read_raw_deliveries(spark, data_dir)
    december_settings = layers.DEFAULT_SETTINGS.override(
        start_date="2024-12-01", end_date="2024-12-31"
    )
    december_curated = layers.curated_layer(raw, december_settings)
    snapshot = SnapshotTable(
        spark, new_scratch_path(spark, "curated"), december_curated.schema
    )
    snapshot.write(december_curated)
    snapshot.write(layers.curated_layer(raw))
    return snapshot.read()


def scoped_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the processed table after reloading Ecuador's February from the corrected extracts.

    Each date partition in the rerun is fully overwritten, which deletes other countries' rows.
    """
    settings = inputs.create_output_settings(spark, "rerun")
    return _load_then_resend(
        spark, data_dir, settings, settings.override(**ECUADOR_FEBRUARY_SCOPE)
    )


def country_safe_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeat `scoped_rerun` with date and country partitions, preserving other countries' rows."""
    settings = inputs.create_output_settings(spark, "safe-rerun").override(
        layout="date_country"
    )
    return _load_then_resend(
        spark, data_dir, settings, settings.override(**ECUADOR_FEBRUARY_SCOPE)
    )


def fill_missing_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the first quarter, then backfill missing dates from the resends in `ignore` mode."""
    settings = inputs.create_output_settings(spark, "backfill")
    q1_settings = settings.override(end_date="2025-03-31")
    return _load_then_resend(
        spark, data_dir, q1_settings, settings.override(save_mode="ignore")
    )


def append_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load January to March, then March to June in `append` mode, which duplicates March."""
    raw = inputs.read_raw_deliveries(spark, data_dir)
    settings = inputs.create_output_settings(spark, "append")
    initial_load = load(raw, settings.override(end_date="2025-03-31"))
    append_load = load(
        raw, settings.override(start_date="2025-03-01", save_mode="append")
    )
    return read_rows_with_run_number([initial_load, append_load])


def refuse_existing_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored and incoming rows per date after `error` mode rejects March and April resends."""
    settings = inputs.create_output_settings(spark, "refusal")
    initial_load = load(
        inputs.read_raw_deliveries(spark, data_dir),
        settings.override(end_date="2025-03-31"),
    )
    resends = inputs.read_raw_resends(spark, data_dir)
    error_mode_settings = settings.override(
        start_date="2025-03-01", end_date="2025-04-30", save_mode="error"
    )
    try:
        load(resends, error_mode_settings)
    except OutputExistsError as error:
        log.warning("load refused: %s", error)
    else:
        raise RuntimeError(f"a load in error mode wrote over {settings.processed_path}")

    incoming = layers.processed_layer(
        layers.curated_layer(resends, error_mode_settings), error_mode_settings
    )
    return combine_metrics_by_date(
        initial_load.processed.read()
        .groupBy(DATE_KEY)
        .agg(count("*").alias("stored_rows")),
        incoming.groupBy(DATE_KEY).agg(count("*").alias("offered_rows")),
    ).withColumn("conflict", (col("stored_rows") > 0) & (col("offered_rows") > 0))


def environment_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the same extract for each environment in the `entornos` table and compare the results."""
    raw = inputs.read_raw_deliveries(spark, data_dir)
    environments = read_table(spark, data_dir, "entornos")
    loads = load_environments(
        raw,
        environments,
        layers.DEFAULT_SETTINGS,
        new_scratch_path(spark, "environments"),
    )
    return compare_environments(spark, loads)


def output_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return metrics read back from both layers per file format and date; all formats should match.

    Formats are loaded sequentially and only their metrics are retained, so storage holds one load
    at a time.
    """
    raw = inputs.read_raw_deliveries(spark, data_dir)

    def load_and_read_metrics(file_format: str) -> DataFrame:
        with freeing_shuffles(spark):
            result = load(
                raw,
                inputs.create_output_settings(spark, file_format).override(
                    output_format=file_format
                ),
            )
        metrics = read_layer_metrics(result).drop("curated_units")
        return metrics.select(lit(file_format).alias("output_format"), "*")

    steps = [
        partial(load_and_read_metrics, file_format) for file_format in OUTPUT_FORMATS
    ]
    metric_dfs = [materialize_step(spark, step, "figures") for step in steps]
    return reduce(DataFrame.unionByName, metric_dfs)


def bare_date_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write processed rows to one plain folder per date and return them with their folder name."""
    settings = inputs.create_output_settings(spark, "folders").override(
        layout="date_folders"
    )
    result = load(inputs.read_raw_deliveries(spark, data_dir), settings)
    return result.processed.read(folder_column="folder").drop(LOAD_TIME_COLUMN)


def rebuild_from_curated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the processed table from the curated snapshot, replacing bonus type Z05 with ZVE1."""
    settings = inputs.create_output_settings(spark, "rebuild")
    curated = layers.curated_layer(
        inputs.read_raw_deliveries(spark, data_dir), settings
    )
    snapshot = SnapshotTable(spark, settings.curated_path, curated.schema)
    snapshot.write(curated)

    rebuild_settings = settings.override(
        environment="main", bonus_types=("ZVE1", "Z04")
    )
    excluded_columns = (
        "cantidad_origen",
        "unidad_origen",
        "unidad_estandar",
        LOAD_TIME_COLUMN,
    )
    columns = [name for name in PROCESSED_COLUMNS if name not in excluded_columns]
    return rebuild_processed(
        snapshot.read(), rebuild_settings, [*columns, "etl_entorno", LOAD_TIME_COLUMN]
    ).read()


def gated_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid lines marked published or held, based on their country-day's rejection rate."""
    raw = inputs.read_raw_deliveries(spark, data_dir)
    settings = inputs.create_output_settings(spark, "gated")
    result = run_gated_load(raw, settings, new_scratch_path(spark, "holding"))
    published, quarantined = [
        table.read().select(
            *CORE_COLUMNS, lit(status).alias("status"), "rejected_share"
        )
        for table, status in ((result.processed, "published"), (result.holding, "held"))
    ]
    return published.union(quarantined)


def delivery_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each quarter and return the facts joined to the material and route dimensions."""
    star = StarSchema(spark, new_scratch_path(spark, "star"))
    reference_tables = read_table(spark, data_dir, "materiales"), read_table(
        spark, data_dir, "rutas"
    )
    raw = inputs.read_raw_deliveries(spark, data_dir)
    for quarter in ({"end_date": "2025-03-31"}, {"start_date": "2025-04-01"}):
        star.load(raw, *reference_tables, layers.DEFAULT_SETTINGS.override(**quarter))
    return star.read()


def _load_then_resend(
    spark: SparkSession, data_dir: str, first: Settings, second: Settings
) -> DataFrame:
    initial_load = load(inputs.read_raw_deliveries(spark, data_dir), first)
    resend_load = load(inputs.read_raw_resends(spark, data_dir), second)
    return read_rows_with_run_number([initial_load, resend_load])
