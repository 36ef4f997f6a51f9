"""Test that transport summaries keep partition sizes bounded as the input grows."""

from pyspark.sql.functions import spark_partition_id

from tests.support import create_df, line, rows_of
from tests.test_plans import get_final_plan
from waybill import curated_layer, processed_layer
from waybill.reports.transports import summarize_transports


def test_partition_count_scales_with_transport_count(spark, monkeypatch):
    num_transports = 100 * spark.sparkContext.defaultParallelism
    line_items = [
        ("B", 10, "ZPRE"),
        ("A", 11, "Z04"),
        ("C", None, "ZPRE"),
        ("C", 10, "Z05"),
    ]
    lines = [
        line(
            transporte=transport_id,
            material=material,
            ruta=route,
            tipo_entrega=delivery_type,
        )
        for transport_id in range(num_transports)
        for material, route, delivery_type in line_items
    ]
    processed_df = processed_layer(curated_layer(create_df(spark, lines)))
    *_, scan_stage = get_final_plan(summarize_transports(processed_df)).split(
        "Exchange"
    )
    assert "Aggregate" not in scan_stage

    monkeypatch.setattr("waybill.operators.sizing.ROWS_PER_TASK", 100)
    summary_df = summarize_transports(processed_df)
    assert get_final_plan(summary_df).count("Exchange") == 2
    assert rows_of(summary_df) == [
        (i, 20250214, 4, 3, 2, 4.0, 4.0, "C") for i in range(num_transports)
    ]
    partition_counts_df = summary_df.groupBy(spark_partition_id()).count()
    assert max(rows_of(partition_counts_df, "count")) < (60,)
