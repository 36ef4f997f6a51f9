"""Tests for micro-batch deduplication: query plans, and edge-case rows under each join strategy."""

import pytest

from tests.support import assert_same_rows, create_df, line, rows_of
from waybill.plans.layers import get_accepted_lines
from waybill.schema import LINE_COLUMNS
from waybill.sinks.partitioned import PartitionedTable
from waybill.streaming import repeats

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": -1}
NEXT_DAY = 20250215


def lines(spark, rows):
    return get_accepted_lines(create_df(spark, rows)).select(*LINE_COLUMNS)


@pytest.fixture
def table(spark, tmp_path):
    return PartitionedTable(spark, str(tmp_path / "lines"), lines(spark, []).schema)


@pytest.fixture
def plans(monkeypatch):
    """Capture the physical plan of each written DataFrame, before adaptive query execution."""
    captured_plans = []
    original_write = PartitionedTable.write

    def spy_write(table, df, mode):
        captured_plans.append(df._jdf.queryExecution().sparkPlan().toString())
        original_write(table, df, mode)

    monkeypatch.setattr(PartitionedTable, "write", spy_write)
    return captured_plans


def test_new_date_partitions_are_written_without_join(spark, table, plans):
    repeats.append_new_rows(table, lines(spark, [line()]))
    repeats.append_new_rows(table, lines(spark, [line(fecha_proceso=NEXT_DAY)]))
    assert "InMemory" not in plans[0] and "Join" not in plans[0] + plans[1]


def test_large_batch_is_deduplicated_with_single_join(spark, table, plans, configured):
    repeats.append_new_rows(table, lines(spark, [line()]))
    with configured(NO_BROADCAST_CONF):
        repeats.append_new_rows(
            table, lines(spark, [line(), line(fecha_proceso=NEXT_DAY)])
        )
    assert plans[1].count("Join") == 1 and plans[1].startswith("Union")


def test_small_batch_uses_broadcast_semi_join(spark, table, plans, configured):
    repeats.append_new_rows(
        table, lines(spark, [line(transporte=i) for i in range(2_000)])
    )
    with configured({"spark.sql.autoBroadcastJoinThreshold": "2k"}):
        repeats.append_new_rows(table, lines(spark, [line()]))
    assert any(
        "BroadcastHashJoin" in node and "LeftSemi" in node
        for node in plans[1].split("\n")
    )


def test_small_batch_avoids_union_and_sort_merge_join(spark, table, plans, configured):
    initial_rows = [line(transporte=i) for i in [None, *range(2_000)]]
    new_rows = [line(ruta=None), line(fecha_proceso=NEXT_DAY)]
    repeats.append_new_rows(table, lines(spark, initial_rows))
    with configured({"spark.sql.autoBroadcastJoinThreshold": "2k"}):
        repeats.append_new_rows(table, lines(spark, (initial_rows[:2] + new_rows) * 2))
    assert "Union" not in plans[1] and "SortMergeJoin" not in plans[1]
    assert_same_rows(
        rows_of(table.read()), rows_of(lines(spark, initial_rows + new_rows))
    )


@pytest.mark.parametrize("session", [{}, NO_BROADCAST_CONF], ids=["small", "large"])
def test_edge_case_rows_are_deduplicated(spark, table, configured, session):
    initial_rows = [
        line(transporte=None, ruta=None),
        line(precio="NaN"),
        line(precio="0"),
        line(pais=""),
    ]
    late_rows = [line(transporte=0, ruta=0), line(material="a1")]
    next_day_rows = [line(fecha_proceso=NEXT_DAY, ruta=None)]
    skipped_rows = [
        *initial_rows,
        line(precio="-0.0"),
        line(fecha_proceso=None),
        line(material=None),
    ]
    second_batch = (skipped_rows + late_rows + next_day_rows) * 2
    with configured(session):
        for batch in ([], initial_rows * 2, second_batch, second_batch, []):
            repeats.append_new_rows(table, lines(spark, batch))
    assert_same_rows(
        rows_of(table.read()),
        rows_of(lines(spark, initial_rows + late_rows + next_day_rows)),
    )
