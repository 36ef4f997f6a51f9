"""Tests for the compression and storage footprint of the output formats."""

import gzip
from pathlib import Path

import pytest

from tests.support import list_data_files, create_df, line, rows_of
from waybill import load
from waybill.plans import queries as loads
from waybill.sinks.snapshot import SnapshotTable


@pytest.mark.parametrize("output_format", ["json", "csv"])
def test_text_layers_are_stored_compressed(spark, settings, output_format):
    raw_df = create_df(spark, [line(transporte=i) for i in range(2_000)]).coalesce(1)
    result = load(raw_df, settings.override(output_format=output_format))
    for table in (result.curated, result.processed):
        compressed = b"".join(
            Path(table.path, name).read_bytes() for name in list_data_files(table.path)
        )
        text = gzip.decompress(compressed)
        assert text.count(b"\n") == 2_000 and len(compressed) < len(text) / 5


@pytest.mark.parametrize("output_format", ["json", "csv"])
def test_reads_mixed_compressed_and_uncompressed_files(spark, tmp_path, output_format):
    spark.range(2).write.save(str(tmp_path / "table"), output_format)
    table = SnapshotTable(
        spark, str(tmp_path / "table"), spark.range(0).schema, output_format
    )
    table.write(spark.range(2, 4), "append")
    assert rows_of(table.read()) == [(0,), (1,), (2,), (3,)]


def test_format_comparison_stores_one_load_at_a_time(spark, tmp_path, monkeypatch):
    create_df(spark, [line(), line(unidad="CS")]).write.parquet(
        str(tmp_path / "entregas.parquet")
    )
    tables, stored_formats = [], []

    def spy_load(raw_df, settings):
        result = load(raw_df, settings)
        tables.extend([result.curated, result.processed])
        stored_formats.append([table.format for table in tables if table.has_data()])
        return result

    monkeypatch.setattr(loads, "load", spy_load)
    metrics_df = loads.output_formats(spark, str(tmp_path))
    assert stored_formats == [[name, name] for name in loads.OUTPUT_FORMATS]
    expected = [
        (name, 20250214, 2, 2, 0, 42.0, 0.0) for name in sorted(loads.OUTPUT_FORMATS)
    ]
    assert rows_of(metrics_df) == expected
