"""Tests for query plan properties that results and timings on small data cannot reveal."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sha1, when

from tests.support import data_dir
from waybill import curated_layer, processed_layer, run
from waybill.operators.joins import join_aggregate
from waybill.plans import queries as loads
from waybill.plans.inputs import read_raw_deliveries
from waybill.plans.star import join_route_periods, route_periods
from waybill.quality import queries as quality
from waybill.reports import queries as reports
from waybill.reports.volumes import daily_totals
from waybill.workspace import materialize, get_shared_dir

# Disable broadcast joins and lower the skew thresholds so a few thousand rows count as a hot key.
SMALL_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
}


def get_final_plan(df) -> str:
    """Run the query and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.fixture(autouse=True)
def whole_plans(configured):
    with configured({"spark.sql.maxMetadataStringLength": 10_000}):
        yield


def test_layers_use_one_pruned_scan_without_shuffles_or_python_udfs(spark):
    plan = get_final_plan(loads.country_month_extract(spark, data_dir("sf0.001")))
    assert plan.count("FileScan") == 1 and not re.search("Exchange|Python", plan)
    assert (
        "GreaterThanOrEqual(fecha_proceso,20250201)" in plan
        and "observacion" not in plan
    )


def test_building_layers_triggers_no_spark_jobs(spark):
    raw_df = read_raw_deliveries(spark, data_dir("sf0.001"))
    tracker = spark.sparkContext.statusTracker()
    last_job_id = max(tracker.getJobIdsForGroup())
    processed_layer(curated_layer(raw_df))
    assert max(tracker.getJobIdsForGroup()) == last_job_id


@pytest.mark.parametrize(
    "query",
    [
        loads.stage_row_counts,
        quality.raw_column_profile,
        quality.code_spelling_report,
        quality.daily_volume_alerts,
        quality.stratified_audit_sample,
        reports.monthly_class_rollup,
        reports.transport_load_summary,
        reports.top_materials_by_month,
        reports.approx_heavy_materials,
        reports.bonus_goods_valuation,
    ],
    ids=lambda query: query.__name__,
)
def test_reports_scan_delivery_lines_once(spark, query):
    plan = get_final_plan(query(spark, data_dir("sf0.001")))
    assert plan.count("FileScan") == 1 and not re.search(
        "Cartesian|NestedLoop|Python", plan
    )


@pytest.mark.parametrize(
    "query", [reports.top_materials_by_month, quality.stratified_audit_sample]
)
def test_rankings_apply_window_group_limit_before_shuffle(spark, query):
    assert re.search(
        "WindowGroupLimit .* Partial", get_final_plan(query(spark, data_dir("sf0.001")))
    )


def test_report_on_stored_table_prunes_date_partitions(spark, settings):
    february_df = (
        run(spark, settings).processed.read().filter("fecha_proceso = 20250214")
    )
    assert re.search(
        r"PartitionFilters: \[[^]]*20250214", get_final_plan(daily_totals(february_df))
    )


def test_join_aggregate_uses_skew_join_when_too_large_to_broadcast(spark, configured):
    skewed_key = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    df = spark.range(0, 90_000, 1, 8).select(skewed_key.alias("key"), sha1(F.hex("id")))
    counts_df = df.groupBy("key").count()
    assert "BroadcastHashJoin" in get_final_plan(join_aggregate(df, counts_df, "key"))
    with configured(SMALL_SCALE_CONF):
        assert "skew=true" in get_final_plan(join_aggregate(df, counts_df, "key"))


def test_join_route_periods_uses_skew_join_for_hot_route(spark, configured):
    lines_df = spark.range(0, 90_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id) AS ruta",
        "20250214 AS fecha_proceso",
        "sha1(hex(id)) AS material",
    )
    routes_df = spark.range(9_000).selectExpr(
        "id AS ruta", "DATE '2025-01-01' AS vigente_desde", "'NORTH' AS centro"
    )
    with configured(SMALL_SCALE_CONF):
        assert "skew=true" in get_final_plan(
            join_route_periods(lines_df, route_periods(routes_df))
        )


def test_materialize_truncates_lineage_using_shared_dir(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(
        get_shared_dir(spark).removeprefix("file:") in path for path in files
    )
