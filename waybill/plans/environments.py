"""Run the load for each environment defined in a configuration table."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from functools import reduce
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, isnull, lit

from waybill.functions.values import finite_sum
from waybill.plans.job import Load, load
from waybill.settings import Settings, SettingsError
from waybill.workspace import run_concurrently

log = logging.getLogger(__name__)

MAX_ENVIRONMENTS = 1_000
# Maps each column of the environments table to the setting it overrides.
COLUMN_TO_SETTING = {
    "entorno": "environment",
    "fecha_inicio": "start_date",
    "fecha_fin": "end_date",
    "pais": "country",
    "conversion_cs_a_st": "units_per_case",
    "entregas_rutina": "routine_types",
    "entregas_bonificacion": "bonus_types",
    "unidades_validas": "valid_units",
    "tipos_entrega_validos": "valid_types",
}
SUMMARY_SCHEMA = (
    "entorno string, curated_rows bigint, processed_rows bigint, unconverted_rows bigint, "
    "routine_units double, bonus_units double"
)


def resolve_environments(
    environments: DataFrame, base_settings: Settings
) -> tuple[list[Settings], dict[str, str]]:
    """Return the settings of each valid environment and the error message of each invalid one.

    The table holds configuration, one row per job, so it is collected to the driver, up to
    `MAX_ENVIRONMENTS` rows.
    """
    rows = (
        environments.select(*COLUMN_TO_SETTING)
        .orderBy("entorno")
        .take(MAX_ENVIRONMENTS + 1)
    )
    if len(rows) > MAX_ENVIRONMENTS:
        raise SettingsError(
            f"more than {MAX_ENVIRONMENTS} environments, each of them a whole load"
        )
    valid_settings, errors = [], {}
    for row in rows:
        overrides = {
            COLUMN_TO_SETTING[name]: value for name, value in row.asDict().items()
        }
        try:
            valid_settings.append(base_settings.override(**overrides))
        except SettingsError as error:
            errors[row["entorno"]] = str(error)
    return valid_settings, errors


def load_environments(
    raw: DataFrame, environments: DataFrame, base_settings: Settings, root_path: str
) -> dict[str, Load]:
    """Load `raw` once per valid environment, each into its own directory under `root_path`."""
    valid_settings, errors = resolve_environments(environments, base_settings)
    for name, reason in errors.items():
        log.warning("environment %s is skipped: %s", name, reason)

    def load_environment(settings: Settings) -> tuple[str, Load]:
        output_dir = f"{root_path}/env-{quote(settings.environment, safe='')}"
        return settings.environment, load(raw, settings.under(output_dir))

    return dict(run_concurrently(raw.sparkSession, load_environment, valid_settings))


def compare_environments(spark: SparkSession, loads: Mapping[str, Load]) -> DataFrame:
    """Return one row of counts and unit totals per load, including loads with empty layers."""

    def summarize_environment(name: str) -> DataFrame:
        curated = loads[name].curated.read().select(lit(True).alias("curated"))
        processed = loads[name].processed.read().withColumn("curated", lit(False))
        return curated.unionByName(processed, allowMissingColumns=True).agg(
            lit(name).alias("entorno"),
            count_if("curated").alias("curated_rows"),
            count_if(~col("curated")).alias("processed_rows"),
            count_if(~col("curated") & isnull("cantidad_estandar")).alias(
                "unconverted_rows"
            ),
            finite_sum(col("cantidad_rutina")).alias("routine_units"),
            finite_sum(col("cantidad_bonificacion")).alias("bonus_units"),
        )

    if not loads:
        return spark.createDataFrame([], SUMMARY_SCHEMA)
    return reduce(
        DataFrame.unionByName, run_concurrently(spark, summarize_environment, loads)
    )
