"""Report entry points over the deliveries in a data directory, processed with default settings."""

from pyspark.sql import DataFrame, SparkSession

from waybill.plans.inputs import (
    build_processed_deliveries,
    read_raw_deliveries,
    read_raw_resends,
)
from waybill.plans.layers import get_accepted_lines
from waybill.reports import (
    closings,
    materials,
    prices,
    routes,
    sketches,
    transports,
    volumes,
)
from waybill.sources.tables import read_table
from waybill.workspace import new_scratch_path


def daily_country_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return routine and bonus quantity and value per country and process date."""
    return volumes.daily_totals(build_processed_deliveries(spark, data_dir))


def monthly_class_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up lines, units and value by country, month and class, including a grand total."""
    return volumes.compute_monthly_rollup(build_processed_deliveries(spark, data_dir))


def depot_family_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units per depot, product family and month, using each route's depot on that date."""
    return volumes.compute_depot_family_volume(
        build_processed_deliveries(spark, data_dir),
        read_table(spark, data_dir, "rutas"),
        read_table(spark, data_dir, "materiales"),
    )


def route_bonus_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each country's routes by the bonus share of their volume."""
    return routes.compute_bonus_shares(build_processed_deliveries(spark, data_dir))


def route_service_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each route's gaps between service days and the days since its last delivery."""
    return routes.compute_service_gaps(build_processed_deliveries(spark, data_dir))


def route_groups_by_shared_transport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group routes connected by shared transports so they can be planned together."""
    return routes.find_route_groups(build_processed_deliveries(spark, data_dir))


def transport_load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each transport's load, including its main material."""
    raw_count = read_raw_deliveries(spark, data_dir).count()
    return transports.summarize_transports(
        build_processed_deliveries(spark, data_dir), raw_count
    )


def bonus_without_routine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bonuses to audit: materials with no routine delivery on the same transport."""
    return transports.find_bonuses_without_routine(
        build_processed_deliveries(spark, data_dir)
    )


def materials_shipped_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return material pairs that frequently share a transport, with their lift."""
    return transports.find_frequent_material_pairs(
        build_processed_deliveries(spark, data_dir)
    )


def top_materials_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten materials by routine volume for each country and month."""
    return materials.get_top_materials_by_month(
        build_processed_deliveries(spark, data_dir)
    )


def material_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign ABC classes to each country's materials by their share of routine volume."""
    return materials.classify_materials_abc(build_processed_deliveries(spark, data_dir))


def rolling_material_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily routine demand per country and material, with rolling totals."""
    return materials.compute_rolling_demand(build_processed_deliveries(spark, data_dir))


def case_factor_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how quantities would change if cases were converted by each product's pack size."""
    catalog = read_table(spark, data_dir, "materiales")
    return materials.compute_case_factor_impact(
        build_processed_deliveries(spark, data_dir), catalog
    )


def material_successor_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each material's volume under its successor material code."""
    catalog = read_table(spark, data_dir, "materiales")
    return materials.compute_successor_volume(
        build_processed_deliveries(spark, data_dir), catalog
    )


def monthly_unit_price_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month-over-month change in each material's average price per standard unit."""
    return prices.compute_monthly_price_change(
        build_processed_deliveries(spark, data_dir)
    )


def unit_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find routine lines with outlier unit prices, such as from a misplaced decimal point."""
    return prices.find_price_outliers(build_processed_deliveries(spark, data_dir))


def bonus_goods_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the value of bonus goods, since bonus lines often have no amount."""
    return prices.compute_bonus_value(build_processed_deliveries(spark, data_dir))


def month_close_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly country totals at close, with late-arriving lines, and with all resends."""
    original = read_raw_deliveries(spark, data_dir)
    resends = read_raw_resends(spark, data_dir)
    return closings.restatements(
        get_accepted_lines(original), get_accepted_lines(resends)
    )


def approx_distinct_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly distinct transports and route-material pairs from stored daily sketches."""
    processed = build_processed_deliveries(spark, data_dir)
    summaries = sketches.write_daily_coverage(
        processed, new_scratch_path(spark, "coverage")
    )
    return sketches.estimate_monthly_coverage(summaries.read())


def approx_quantity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate line quantity quantiles per material, for setting validation thresholds."""
    return sketches.estimate_quantity_quantiles(
        build_processed_deliveries(spark, data_dir)
    )


def approx_heavy_materials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find materials that account for at least 1% of their country's lines."""
    return sketches.find_frequent_materials(build_processed_deliveries(spark, data_dir))
