"""K-means segmentation of routes by ordering behavior."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, count, lit, log1p, stddev_pop

from waybill.plans import views
from waybill.schema import CASE_UNIT
from waybill.workspace import materialize, run_concurrently

FEATURES = ("bonus_share", "case_share", "log_units")
# A standard deviation below this is floating-point error, so the feature is treated as constant.
MIN_STDDEV = 1e-12


def route_profiles(processed_df: DataFrame, min_lines: int) -> DataFrame:
    """Compute each route's share of bonus lines, share of case lines and mean log line size."""
    return (
        views.filter_finite_measures(processed_df)
        .filter(col("ruta").isNotNull())
        .groupBy("ruta")
        .agg(
            avg(views.is_bonus().cast("double")).alias("bonus_share"),
            avg((col("unidad_origen") == CASE_UNIT).cast("double")).alias("case_share"),
            avg(log1p("cantidad_estandar")).alias("log_units"),
            count("*").alias("lines"),
        )
        .filter(col("lines") >= min_lines)
        .drop("lines")
    )


def segment_routes(
    processed_df: DataFrame,
    num_segments: int = 4,
    min_lines: int = 20,
    num_restarts: int = 8,
) -> DataFrame:
    """Return the profile and zero-based `segment` of each route with at least `min_lines` lines.

    Features are scaled to unit variance. K-means can converge to a poor local optimum, so it is
    run with `num_restarts` different seeds and the model with the lowest training cost is used.
    """
    profiles_df = materialize(route_profiles(processed_df, min_lines), "route-profiles")
    num_routes, *stddevs = profiles_df.agg(
        count("*"), *map(stddev_pop, FEATURES)
    ).first()
    if num_routes == 0:
        return profiles_df.withColumn("segment", lit(0))
    scaled_features = [
        col(name) / stddev if stddev > MIN_STDDEV else lit(0.0)
        for name, stddev in zip(FEATURES, stddevs)
    ]
    features_df = profiles_df.withColumn(
        "features", array_to_vector(array(*scaled_features))
    )

    def fit(seed: int) -> KMeansModel:
        return KMeans(
            k=num_segments, seed=seed, maxIter=100, predictionCol="segment"
        ).fit(features_df)

    models = run_concurrently(processed_df.sparkSession, fit, range(num_restarts))
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(features_df).drop("features")
