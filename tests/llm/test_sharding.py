import random
import struct
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, count_distinct, lit, octet_length, when
from xxhash import xxh64_intdigest

from tests.llm.support import (
    collect_by_id,
    documents,
    preserves_extra_columns,
    read_table_rows,
)
from tests.support import data_dir, create_df, rows_of
from waybill.llm.queries import document_shards
from waybill.llm.sharding import (
    SlotLoads,
    assign_slots,
    rebalance_slots,
    load_slot_map,
    find_moved_slots,
    shard_rows,
    save_slot_map,
    write_shards,
)


def generate_slot_loads(num_slots=4_096) -> SlotLoads:
    rng = random.Random(0)
    return SlotLoads(
        (1,) * num_slots, tuple(rng.randrange(1, 1_000) for _ in range(num_slots))
    )


def compute_imbalance(loads, slot_map) -> float:
    shard_sizes = Counter()
    for shard, size in zip(slot_map.shard_of, loads.sizes):
        shard_sizes[shard] += size
    return max(shard_sizes.values()) * slot_map.shards / sum(loads.sizes)


def has_contiguous_positions(rows, position_col: str) -> bool:
    positions_by_shard = defaultdict(list)
    for row in rows:
        positions_by_shard[row["shard"]].append(row[position_col])
    return all(
        sorted(positions) == list(range(len(positions)))
        for positions in positions_by_shard.values()
    )


def test_slots_shards_and_positions_match_greedy_assignment(spark, tmp_path):
    sizes = {key: key * key % 97 for key in range(-100, 400)}
    slot_by_key = {
        key: xxh64_intdigest(struct.pack("<q", key), 42) % 256 for key in sizes
    }
    loads = [
        sum(sizes[key] for key in sizes if slot_by_key[key] == slot)
        for slot in range(256)
    ]
    shards = [[] for _ in range(5)]
    for slot in sorted(range(256), key=lambda slot: -loads[slot]):
        shard_load = (
            (lambda slots: sum(loads[i] for i in slots)) if loads[slot] else len
        )
        min(shards, key=shard_load).append(slot)
    expected = []
    for shard, slots in enumerate(shards):
        members = sorted(
            (slot, key) for key, slot in slot_by_key.items() if slot in slots
        )
        expected += [
            (key, slot, shard, position) for position, (slot, key) in enumerate(members)
        ]

    df = create_df(spark, sizes.items(), "key bigint, size bigint")
    sharded_df = shard_rows(df, "key", "size", 5, str(tmp_path), slots=256)
    assert rows_of(sharded_df, "key", "virtual_slot", "shard", "position") == sorted(
        expected
    )


def test_adding_shard_moves_slots_only_to_new_shard():
    loads = generate_slot_loads()
    initial_map = rebalance_slots(loads, 16)
    expanded_map = rebalance_slots(loads, 17, initial_map)
    moved_slots = find_moved_slots(initial_map, expanded_map)
    assert (
        compute_imbalance(loads, initial_map) < 1.001
        and compute_imbalance(loads, expanded_map) < 1.01
    )
    assert {expanded_map.shard_of[slot] for slot in moved_slots} == {
        16
    } and expanded_map.version == 2
    assert rebalance_slots(loads, 17, expanded_map).shard_of == expanded_map.shard_of


def test_removing_shard_moves_only_its_slots():
    loads = generate_slot_loads()
    initial_map = rebalance_slots(loads, 16)
    reduced_map = rebalance_slots(loads, 15, initial_map)
    assert {
        initial_map.shard_of[slot]
        for slot in find_moved_slots(initial_map, reduced_map)
    } == {15}
    assert compute_imbalance(loads, reduced_map) < 1.01
    with pytest.raises(ValueError):
        rebalance_slots(generate_slot_loads(8), 16, initial_map)


def test_slot_map_versions_are_retained_and_immutable(spark, tmp_path):
    path = str(tmp_path / "map")
    df = spark.range(500).withColumn("bytes", col("id") % 7 + 1)
    assert load_slot_map(spark, path) is None
    versions = [
        shard_rows(df, "id", "bytes", n, path, 64).first().map_version
        for n in (4, 4, 5)
    ]
    assert versions == [1, 1, 2]
    assert (
        load_slot_map(spark, path).shards,
        load_slot_map(spark, path, 1).shards,
    ) == (5, 4)
    with pytest.raises(OSError):
        save_slot_map(spark, load_slot_map(spark, path), path)


def test_shards_and_writes_all_edge_case_rows(spark, tmp_path):
    rows = [
        (None, "a"),
        (None, None),
        (1, ""),
        (1, ""),
        (2, "x" * 200_000),
        *[(3, "same")] * 5,
    ]
    docs = documents(spark, rows, clashing=True).withColumn(
        "bytes", octet_length("text")
    )
    sharded_df = shard_rows(docs, "doc_id", "bytes", 3, str(tmp_path / "map"))
    write_shards(sharded_df, str(tmp_path / "shards"))
    stored_df = spark.read.parquet(str(tmp_path / "shards"))
    assert stored_df.count() == len(rows) and has_contiguous_positions(
        stored_df.collect(), "position"
    )
    assert preserves_extra_columns(stored_df, "shard")


@pytest.mark.parametrize("hot_key", [None, 0])
def test_spreads_hot_key_without_moving_other_keys(spark, tmp_path, hot_key):
    is_hot = col("id") % 3 == 0
    key = when(is_hot, lit(hot_key)).otherwise(col("id"))
    df = spark.range(0, 30_000, 1, 4).select(key.alias("key"), lit(10).alias("bytes"))
    rows = shard_rows(df, "key", "bytes", 16, str(tmp_path), 256).toArrow().to_pylist()
    shard_counts, slot_counts = (
        Counter(row[name] for row in rows) for name in ("shard", "virtual_slot")
    )
    assert len(rows) == 30_000 and has_contiguous_positions(rows, "position")
    assert (
        max(shard_counts.values()) < 1.05 * min(shard_counts.values())
        and max(slot_counts.values()) < 200
    )

    baseline = collect_by_id(
        assign_slots(df.filter("key > 0"), "key", "bytes", 256), "key"
    )
    for row in rows:
        assert (
            not row["key"]
            or row["virtual_slot"] == baseline[row["key"]]["virtual_slot"]
        )


def test_detects_hot_key_by_size_but_ignores_single_duplicate(spark):
    rows = [*[(i, 1) for i in range(2_000)], (5, 1), *[(-1, 500)] * 20]
    assigned_df = assign_slots(
        create_df(spark, rows, "key bigint, bytes int"), "key", "bytes", 16
    )
    slots_per_key = dict(
        assigned_df.groupBy("key").agg(count_distinct("virtual_slot")).collect()
    )
    assert slots_per_key.pop(-1) > 4 and set(slots_per_key.values()) == {1}


def test_empty_input_produces_balanced_slot_map(spark, tmp_path):
    docs = documents(spark, []).withColumn("bytes", lit(1))
    assert shard_rows(docs, "doc_id", "bytes", 16, str(tmp_path)).collect() == []
    assert set(Counter(load_slot_map(spark, str(tmp_path)).shard_of).values()) == {256}


def test_document_shards_query_produces_balanced_shards(spark):
    rows_by_id = collect_by_id(document_shards(spark, data_dir("sf0.01")))
    shard_sizes = Counter()
    for row in read_table_rows("documents"):
        actual = rows_by_id[row["doc_id"]]
        content = row["text"].encode()
        assert (actual["size"], actual["text_crc32"]) == (
            len(content) + 1,
            zlib.crc32(content),
        )
        shard_sizes[actual["shard"]] += actual["size"]
    assert sorted(shard_sizes) == list(range(16)) and max(
        shard_sizes.values()
    ) < 1.01 * min(shard_sizes.values())
    assert has_contiguous_positions(rows_by_id.values(), "slot")
