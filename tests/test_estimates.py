"""Test approximate results against exact values, and models against held-out data."""

import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from tests.support import (
    query_duckdb,
    assert_same_rows,
    data_dir,
    create_df,
    line,
    rows_of,
)
from waybill import curated_layer, processed_layer
from waybill.functions.dates import to_date_key_literal
from waybill.models import forecast, segments, units
from waybill.models import queries as models
from waybill.quality.queries import stratified_audit_sample
from waybill.reports import queries as reports
from waybill.reports import sketches
from waybill.schema import LINE_COLUMNS


@pytest.fixture(params=["sf0.001", "sf0.01", "awkward"])
def folder(request, awkward_dir):
    return awkward_dir if request.param == "awkward" else data_dir(request.param)


def query_exact_rows(folder, sql):
    return rows_of(query_duckdb(folder, sql))


def processed(spark, lines):
    return processed_layer(curated_layer(create_df(spark, lines)))


def test_distinct_counts_are_within_five_percent(spark, folder):
    exact_sql = """
        SELECT pais, coalesce(month_key, 0), count(*), count(DISTINCT transporte),
            count(DISTINCT (ruta, material)) FILTER (ruta IS NOT NULL)
        FROM loaded GROUP BY GROUPING SETS ((pais, month_key), (pais))
    """
    estimates = rows_of(reports.approx_distinct_coverage(spark, folder))
    for estimate, exact in zip(
        estimates, query_exact_rows(folder, exact_sql), strict=True
    ):
        assert estimate[:3] == exact[:3]
        assert estimate[3:] == pytest.approx(exact[3:], rel=0.05, abs=2)


def test_rerunning_one_date_replaces_only_its_summary(spark, tmp_path):
    initial_rows = [
        line(fecha_proceso=20250101 + i % 2, transporte=i) for i in range(10)
    ]
    sketches.write_daily_coverage(processed(spark, initial_rows), str(tmp_path))
    rerun_rows = [line(fecha_proceso=20250102, transporte=None, ruta=None)]
    table = sketches.write_daily_coverage(processed(spark, rerun_rows), str(tmp_path))
    coverage_df = sketches.estimate_monthly_coverage(table.read())
    assert rows_of(coverage_df) == [("EC", 0, 6, 5, 1), ("EC", 202501, 6, 5, 1)]


def test_approx_quantiles_are_within_rank_error(spark, folder):
    exact_sql = (
        "SELECT pais, material, list(units ORDER BY units) FROM measured GROUP BY ALL"
    )
    exact = query_exact_rows(folder, exact_sql)
    estimates = rows_of(reports.approx_quantity_quantiles(spark, folder))
    for (*group, n, p50, p90, p99), (*exact_group, values) in zip(
        estimates, exact, strict=True
    ):
        assert (group, n) == (exact_group, len(values)) and p50 <= p90 <= p99
        for quantile, estimate in ((0.5, p50), (0.9, p90), (0.99, p99)):
            low_rank = bisect_left(values, estimate)
            high_rank = bisect_right(values, estimate)
            assert low_rank < high_rank
            assert (
                low_rank <= (quantile + 0.005) * n + 1
                and high_rank >= (quantile - 0.005) * n - 1
            )


def assert_heavy_hitters(actual_rows, exact_counts):
    totals = Counter()
    for (country, _), count in exact_counts.items():
        totals[country] += count
    heavy_keys = {
        key for key, count in exact_counts.items() if count >= totals[key[0]] / 100
    }
    assert heavy_keys <= {row[:2] for row in actual_rows}
    for country, material, estimate, line_count in actual_rows:
        assert (
            line_count == totals[country]
            and exact_counts[country, material] >= 0.008 * line_count
        )
        assert abs(estimate - exact_counts[country, material]) <= 0.002 * line_count


def test_heavy_hitters_are_within_error_bounds(spark, folder):
    exact = query_exact_rows(
        folder, "SELECT pais, material, count(*) FROM loaded GROUP BY ALL"
    )
    actual = rows_of(reports.approx_heavy_materials(spark, folder))
    assert_heavy_hitters(
        actual, {(country, material): n for country, material, n in exact}
    )


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = col("id")
    code = (
        when(row_id % 100 < 2, row_id % 100)
        .when(row_id % 130 == 2, 2)
        .otherwise(row_id + 100)
    )
    columns = lit("EC").alias("pais"), code.cast("string").alias("material")
    df = spark.range(0, 200_000, 1, 4).select(*columns)
    assert_heavy_hitters(
        rows_of(sketches.find_frequent_materials(df)), Counter(rows_of(df))
    )


def test_audit_sample_covers_every_stratum(spark, folder):
    sample_df = stratified_audit_sample(spark, folder)
    counts_df = sample_df.groupBy(
        "pais", "month_key", "tipo_entrega", "stratum_rows", "weight"
    ).count()
    strata_sql = """
        SELECT pais, month_key, tipo_entrega, count(*) AS n, n / least(n, 50), least(n, 50)
        FROM loaded GROUP BY pais, month_key, tipo_entrega
    """
    assert_same_rows(rows_of(counts_df), query_exact_rows(folder, strata_sql))


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_forecast_error_is_comparable_to_recent_mean_baseline(spark, scale):
    weekly_sql = """
        SELECT pais, material, (fecha - DATE '2025-01-06') // 7, sum(units) FROM measured
        WHERE is_routine AND fecha BETWEEN '2025-01-06' AND '2025-06-29' GROUP BY ALL
    """
    series = {}
    for country, material, week, demand in query_exact_rows(
        data_dir(scale), weekly_sql
    ):
        series.setdefault((country, material), np.zeros(25))[week] = demand
    series = {
        key: weeks
        for key, weeks in series.items()
        if np.count_nonzero(weeks[:21]) >= 10
    }

    rows = rows_of(models.weekly_demand_forecast(spark, data_dir(scale)))
    holdout_weeks = [date(2025, 6, day) for day in (2, 9, 16, 23)]
    assert_same_rows(
        [row[:4] for row in rows],
        [
            (*key, *week)
            for key, weeks in series.items()
            for week in zip(holdout_weeks, weeks[21:].tolist())
        ],
    )
    error = sum(
        (actual - pred) ** 2 / series[c, m][:21].mean()
        for c, m, _, actual, pred in rows
    )
    baseline_error = sum(
        ((w[21:] - w[13:21].mean()) ** 2).sum() / w[:21].mean() for w in series.values()
    )
    assert error <= 1.15 * baseline_error and all(
        0 <= row[4] < math.inf for row in rows
    )


def test_forecast_has_no_leakage_from_holdout_weeks(spark):
    start = date(2025, 1, 6)

    def run_forecast(holdout_demand):
        demand = [3, 9, 0, 4, 4, 8, 2, 6] + [holdout_demand] * 2
        days = [
            to_date_key_literal(start + timedelta(weeks=week, days=week % 7))
            for week in range(10)
        ]
        lines = [
            line(fecha_proceso=day, cantidad=str(n)) for day, n in zip(days, demand)
        ]
        forecast_df = forecast.forecast_demand(
            processed(spark, lines), start, 8, 2, min_active_weeks=7
        )
        return rows_of(forecast_df, "week_start", "forecast_units")

    assert len(run_forecast(1)) == 2 and run_forecast(1) == run_forecast(1000)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_segments_have_near_optimal_kmeans_cost(spark, scale):
    features_sql = """
        SELECT ruta, avg(is_bonus::INTEGER), avg((unidad = 'CS')::INTEGER), avg(ln(1 + units))
        FROM measured WHERE ruta IS NOT NULL GROUP BY ruta HAVING count(*) >= 20
    """
    rows = rows_of(models.route_segments(spark, data_dir(scale)))
    assert_same_rows(
        [row[:4] for row in rows], query_exact_rows(data_dir(scale), features_sql)
    )
    points, labels = np.array([row[1:4] for row in rows]), np.array(
        [row[4] for row in rows]
    )
    points /= points.std(axis=0)

    def squared_distances(labels):
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    def compute_kmeans_cost(seed):
        initial_centroids = np.random.default_rng(seed).choice(points, 4, replace=False)
        labels = ((points[:, None] - initial_centroids) ** 2).sum(axis=2).argmin(axis=1)
        for _ in range(30):
            labels = squared_distances(labels).argmin(axis=1)
        return squared_distances(labels).min(axis=1).sum()

    assert set(labels) == {0, 1, 2, 3}
    assert (squared_distances(labels).argmin(axis=1) == labels).mean() >= 0.98
    cost = squared_distances(labels)[range(len(rows)), labels].sum()
    assert cost <= 1.2 * min(map(compute_kmeans_cost, range(200)))


def test_segmentation_handles_fewer_routes_than_clusters_and_constant_features(spark):
    lines = [
        line(ruta=route, cantidad=qty) for route, qty in ((1, "1"), (2, "1"), (3, "90"))
    ]
    segments_df = segments.segment_routes(processed(spark, lines), min_lines=1)
    segment_by_route = dict(rows_of(segments_df, "ruta", "segment"))
    assert segment_by_route[1] == segment_by_route[2] != segment_by_route[3]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_unit_model_predicts_holdout_and_unlabeled_lines(spark, scale):
    scoring_sql = f"""
        SELECT {", ".join(LINE_COLUMNS)} FROM cleaned
        WHERE in_period AND pais IS NOT NULL AND material IS NOT NULL
            AND cantidad > 0 AND precio > 0 AND isfinite(cantidad) AND isfinite(precio)
            AND (unidad IS NULL OR unidad IN ('CS', 'ST') AND fecha_proceso >= 20250601)
    """
    rows = rows_of(models.missing_unit_prediction(spark, data_dir(scale)))
    assert_same_rows(
        [row[:9] for row in rows], query_exact_rows(data_dir(scale), scoring_sql)
    )
    assert all(
        0 <= p <= 1 and pred == ("CS" if p >= 0.5 else "ST") for *_, p, pred in rows
    )
    assert np.mean([unit == pred for *_, unit, _, pred in rows if unit]) >= 0.95


def test_unit_model_ignores_input_label_and_handles_unseen_categories(spark):
    rng = random.Random(6)
    samples = [("CS", 200), ("ST", 10)] * 30
    train_rows = [
        line(unidad=u, precio=str(price * rng.uniform(0.9, 1.1)))
        for u, price in samples
    ]
    test_data = [
        line(transporte=1, unidad=unit, precio="190") for unit in ("CS", "ST", None)
    ]
    test_data.append(line(transporte=2, material="new", precio="9"))
    test_data.append(line(transporte=3, pais="BO", precio="1e300"))
    test_data = units.priced_lines(create_df(spark, test_data))

    model = units.fit_unit_model(units.priced_lines(create_df(spark, train_rows)))
    predicted_df = model.predict(test_data).select(
        "transporte", "predicted_unidad", "case_probability"
    )
    assert [row[:2] for row in rows_of(predicted_df.distinct())] == [
        (1, "CS"),
        (2, "ST"),
        (3, "CS"),
    ]
    untrained_model = units.fit_unit_model(test_data.limit(0))
    assert set(rows_of(untrained_model.predict(test_data), "case_probability")) == {
        (0.5,)
    }
