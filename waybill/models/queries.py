"""Model queries over the deliveries in a data directory. Predictive models hold out June 2025."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from waybill.models import forecast, segments, units
from waybill.plans import inputs
from waybill.schema import DATE_KEY


def weekly_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual routine demand for four weeks from 2 June, trained on 21 weeks."""
    processed_df = inputs.build_processed_deliveries(spark, data_dir)
    return forecast.forecast_demand(
        processed_df, first_week=date(2025, 1, 6), training_weeks=21
    )


def route_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster routes into four segments by bonus share, case share and line size."""
    return segments.segment_routes(inputs.build_processed_deliveries(spark, data_dir))


def missing_unit_prediction(
    spark: SparkSession, data_dir: str, train_cutoff: int = 20250601
) -> DataFrame:
    """Predict the unit for lines that are missing one and, for validation, all holdout lines."""
    lines_df = units.priced_lines(inputs.read_raw_deliveries(spark, data_dir))
    is_training = col("unidad").isNotNull() & (col(DATE_KEY) < train_cutoff)
    return units.fit_unit_model(lines_df.filter(is_training)).predict(
        lines_df.filter(~is_training)
    )
