"""Test that materialized summaries match a full recomputation from their source table."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, raise_error
from pyspark.sql.types import StructType

from tests.support import create_df, rows_of
from waybill import LayoutError
from waybill.maintenance.summaries import RefreshResult, Summary
from waybill.operators.columns import ColumnError
from waybill.sinks.versioned import VersionedTable

SCHEMA = "fecha_proceso int, pais string, transporte int"


def lines(spark, transport_id: int, *date_keys: int, country: str = "EC"):
    return create_df(
        spark, [(date_key, country, transport_id) for date_key in date_keys], SCHEMA
    )


def transports(rows):
    return rows.groupBy("fecha_proceso", "pais").agg(
        count_distinct("transporte").alias("transports"),
        F.sum("transporte").alias("total"),
    )


def create_source_table(spark, path, partition_by=("fecha_proceso",)) -> VersionedTable:
    table = VersionedTable(
        spark, str(path), StructType.fromDDL(SCHEMA), "parquet", partition_by
    )
    table.write(lines(spark, 7, 1, 2, 3))
    return table


def refresh_and_verify(summary: Summary, **options) -> set[str]:
    """Refresh the summary, assert that it is up to date, and return the refreshed partitions."""
    partitions = summary.refresh(**options).partitions
    assert rows_of(summary.table.read()) == rows_of(
        summary.summarize(summary.source.read())
    )
    assert summary.stale_partitions() == set()
    return partitions


@pytest.fixture
def summary(spark, tmp_path):
    summary = Summary(
        create_source_table(spark, tmp_path / "source"),
        str(tmp_path / "totals"),
        transports,
    )
    assert summary.refresh() == RefreshResult({"1", "2", "3"}, 1)
    return summary


def test_refresh_handles_all_source_operations(spark, summary):
    source = summary.source
    source.write(lines(spark, 7, 2, 4), "append")
    assert summary.stale_partitions() == refresh_and_verify(summary) == {"2", "4"}
    source.compact()
    assert summary.refresh() == RefreshResult(set(), 2)
    source.log.undo(2)
    source.clear({"1"})
    assert refresh_and_verify(summary) == {"1", "2", "4"}
    source.write(lines(spark, 8, 3))
    source.expire(0)
    summary.table.expire(0)
    assert refresh_and_verify(summary) == {"3"}


def test_refresh_reads_only_changed_partitions(spark, summary):
    input_dfs = []
    spy_summary = replace(
        summary, summarize=lambda rows: input_dfs.append(rows) or transports(rows)
    )
    summary.source.write(lines(spark, 8, 2))
    spy_summary.refresh()
    partition_dirs = {
        path.split("/")[-2] for df in input_dfs for path in df.inputFiles()
    }
    assert partition_dirs == {"fecha_proceso=2"}


def test_refresh_recovers_after_failure_or_undo(spark, summary):
    rows_before = rows_of(summary.table.read())
    error_expr = raise_error("lost").cast("bigint")
    failing_summary = replace(
        summary, summarize=lambda rows: transports(rows).withColumn("total", error_expr)
    )
    summary.source.write(lines(spark, 8, 2))
    with pytest.raises(Exception, match="lost"):
        failing_summary.refresh()
    assert rows_of(summary.table.read()) == rows_before and refresh_and_verify(
        summary
    ) == {"2"}

    summary.source.write(lines(spark, 9, 3))
    summary.refresh()
    summary.table.log.undo(2)
    assert refresh_and_verify(summary) == {"2"}
    summary.table.log.undo(summary.table.log.latest().number)
    assert refresh_and_verify(summary) == {"2"}


def test_changing_source_table_requires_full_refresh(spark, summary, tmp_path):
    other_summary = replace(
        summary, source=create_source_table(spark, tmp_path / "other")
    )
    other_summary.source.clear({"3"})
    with pytest.raises(LayoutError, match="another table"):
        other_summary.refresh()
    assert refresh_and_verify(other_summary, everything=True) == {"1", "2", "3"}


def test_date_country_partitioning_refreshes_only_changed_country(spark, tmp_path):
    source = create_source_table(spark, tmp_path / "source", ("fecha_proceso", "pais"))
    summary = Summary(source, str(tmp_path / "totals"), transports)
    summary.refresh()
    source.write(lines(spark, 8, 2, country=""))
    assert refresh_and_verify(summary) == {"2/"}
    with pytest.raises(ColumnError, match="must keep pais"):
        replace(summary, summarize=lambda rows: rows.drop("pais")).refresh()
