"""Test exactly-once batch and streaming loads into versioned layers, and folder compaction."""

import math
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import raise_error

from tests.support import RAW_SCHEMA, create_df, line, rows_of
from waybill import HistoryError, SettingsError, open_layers
from waybill.maintenance.feeds import load_batch
from waybill.maintenance.reloads import reload
from waybill.maintenance.versions import undo_run
from waybill.sinks.versioned import count_folders_to_keep
from waybill.streaming.publishing import start_layers
from waybill.streaming.runtime import read_file_stream


@pytest.fixture
def versioned(settings):
    return settings.override(versioned=True)


def lines(spark, *materials: str, **overrides):
    return create_df(
        spark, [line(material=material, **overrides) for material in materials]
    )


def materials(table) -> str:
    return "".join(material for (material,) in rows_of(table.read(), "material"))


def test_batches_are_loaded_exactly_once_and_in_order(spark, versioned):
    failing_df = lines(spark, "x").withColumn(
        "precio", raise_error("read").cast("string")
    )
    load_batch(lines(spark, "a"), versioned, "north", 0)
    assert load_batch(failing_df, versioned, "north", 0).version.number == 1
    with pytest.raises(HistoryError, match="is 1, not 2"):
        load_batch(failing_df, versioned, "north", 2)
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        load_batch(failing_df, versioned, "north", 1)
    bad_version = load_batch(lines(spark, "b"), versioned, "north", 1).version
    load_batch(lines(spark, "c"), versioned, "south", 0)
    undo_run(spark, versioned, bad_version.number)
    layers = load_batch(lines(spark, "b"), versioned, "north", 1)
    assert materials(layers.curated) == materials(layers.processed) == "ac"
    with pytest.raises(SettingsError):
        load_batch(failing_df, versioned.override(versioned=False), "north", 2)


def test_stream_coexists_with_batch_writes_and_recovers_from_lost_commit(
    spark, versioned, tmp_path
):
    input_dir = str(tmp_path / "inbox")
    checkpoint = Path(versioned.processed_path, "_checkpoint-north")

    def run_stream(*new_materials: str) -> str:
        for material in new_materials:
            lines(spark, material).coalesce(1).write.parquet(input_dir, mode="append")
        raw_df = read_file_stream(spark, input_dir, RAW_SCHEMA, maxFilesPerTrigger=1)
        return materials(
            start_layers(raw_df, versioned, name="north", tidy_every=2).wait()
        )

    assert (
        run_stream("a", "b") == materials(open_layers(spark, versioned).curated) == "ab"
    )
    assert list(
        map(len, open_layers(spark, versioned).curated.stored_partitions().values())
    ) == [1]
    reload(lines(spark, "g", pais="GT"), versioned.override(country="GT"))
    # Simulate a crash after the last batch was published but before its checkpoint commit.
    for name in ("1", ".1.crc"):
        (checkpoint / "commits" / name).unlink()
    assert run_stream("c") == "abcg"

    for path in checkpoint.rglob("*"):
        if path.is_file():
            path.unlink()
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        run_stream()
    assert materials(open_layers(spark, versioned).processed) == "abcg"


def test_compaction_bounds_folder_count_and_write_amplification():
    num_appends = 4_096
    sizes = [10**6]
    rewritten_bytes = 0
    max_folders = 0
    for _ in range(num_appends):
        sizes.append(1)
        if (keep_count := count_folders_to_keep(sizes, 8, 10**9)) < len(sizes):
            sizes[keep_count:] = [sum(sizes[keep_count:])]
            rewritten_bytes += sizes[-1]
        max_folders = max(max_folders, len(sizes))
    assert sizes[0] == 10**6 and max_folders <= 8 + math.log2(num_appends)
    assert rewritten_bytes <= num_appends * math.log2(num_appends)
    assert count_folders_to_keep([5, 5, 5, 1, 1], 2, settled_bytes=5) == 3
