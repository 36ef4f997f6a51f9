"""Tests for deduplicating lines with a partition size that stays bounded as the input grows."""

from pyspark.sql.functions import spark_partition_id

from tests.support import create_df, line, rows_of
from tests.test_plans import get_final_plan
from waybill import quality_gate
from waybill.maintenance.arrivals import deduplicate_lines


def test_larger_input_increases_partition_count_not_size(spark, monkeypatch):
    num_distinct = 200 * spark.sparkContext.defaultParallelism
    lines_df = quality_gate(
        create_df(spark, [line(precio=str(i)) for i in range(num_distinct)] * 2)
    )
    _, pre_shuffle_plan = get_final_plan(deduplicate_lines(lines_df)).split("Exchange")
    assert "Aggregate" not in pre_shuffle_plan

    monkeypatch.setattr("waybill.operators.sizing.ROWS_PER_TASK", 100)
    deduplicated_df = deduplicate_lines(lines_df)
    assert rows_of(deduplicated_df, "precio", "copies") == [
        (i, 2) for i in range(num_distinct)
    ]
    partition_sizes_df = deduplicated_df.groupBy(spark_partition_id()).count()
    assert max(rows_of(partition_sizes_df, "count")) < (100,)


def test_deduplicates_equal_numbers_regardless_of_formatting(spark):
    prices = ["0", "-0.0", "2", "2.000", "NaN", "nan"]
    lines_df = quality_gate(
        create_df(spark, [line(precio=price, ruta=None) for price in prices])
    )
    assert rows_of(deduplicate_lines(lines_df), "copies") == [(2,)] * 3
