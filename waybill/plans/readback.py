"""Read back the tables written by a load and compute metrics on them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from waybill.functions.values import finite_sum, is_finite
from waybill.plans.job import Load
from waybill.plans.stored import LayersSnapshot
from waybill.schema import DATE_KEY, LOAD_TIME_COLUMN


def combine_metrics_by_date(*metric_dfs: DataFrame) -> DataFrame:
    """Combine per-date metric DataFrames into one row per date key, filling missing values with 0.

    Unlike a plain outer join, this also matches null date keys.
    """
    combined = metric_dfs[0]
    for df in metric_dfs[1:]:
        combined = combined.unionByName(df, allowMissingColumns=True)
    metric_columns = [name for name in combined.columns if name != DATE_KEY]
    return combined.groupBy(DATE_KEY).agg(
        *[coalesce(F.sum(name), lit(0)).alias(name) for name in metric_columns]
    )


def read_layer_metrics(result: Load) -> DataFrame:
    """Return per-date row counts and sums of finite quantities for each stored layer."""
    units = col("cantidad_estandar")
    curated_metrics = (
        result.curated.read()
        .groupBy(DATE_KEY)
        .agg(count("*").alias("curated_rows"), finite_sum(units).alias("curated_units"))
    )
    processed_metrics = (
        result.processed.read()
        .groupBy(DATE_KEY)
        .agg(
            count("*").alias("processed_rows"),
            count_if(~is_finite(units)).alias("non_finite_rows"),
            finite_sum(col("cantidad_rutina")).alias("routine_units"),
            finite_sum(col("cantidad_bonificacion")).alias("bonus_units"),
        )
    )
    return combine_metrics_by_date(curated_metrics, processed_metrics)


def read_rows_with_run_number(loads: Sequence[Load]) -> DataFrame:
    """Read the processed table after several loads, replacing the load timestamp with `run_no`."""
    run_no_exprs = [
        when(col(LOAD_TIME_COLUMN) == result.loaded_at, run_no)
        for run_no, result in enumerate(loads, 1)
    ]
    return (
        loads[-1]
        .processed.read()
        .withColumn("run_no", coalesce(*run_no_exprs))
        .drop(LOAD_TIME_COLUMN)
    )


def union_layers(
    layers: LayersSnapshot, columns: Sequence[str], version_column: str | None = None
) -> DataFrame:
    """Union both versioned layers, tagging each row with its `layer` and optionally its version."""
    output_columns = [*columns, version_column] if version_column else columns
    curated, processed = [
        table.read(version_column=version_column).select(
            lit(table.name).alias("layer"), *output_columns
        )
        for table in (layers.curated, layers.processed)
    ]
    return curated.union(processed)
