"""Sharding with a fixed number of virtual slots, using only DataFrame functions.

Each record's key is hashed to a stable virtual slot. A small versioned map assigns slots to shards,
so rebalancing updates the map and moves only the records in reassigned slots. Hot keys are the one
exception: their records would overload a single slot, so they are spread across all slots.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    xxhash64,
)

from waybill.llm.batches import column
from waybill.sinks.folders import Folder
from waybill.workspace import materialize

VIRTUAL_SLOTS = 4_096


@dataclass(frozen=True)
class SlotLoads:
    """Row count and total bytes per virtual slot."""

    rows: tuple[int, ...]
    sizes: tuple[int, ...]


@dataclass(frozen=True)
class SlotMap:
    """A versioned mapping from virtual slot to shard."""

    version: int
    shards: int
    shard_of: tuple[int, ...]


def assign_slots(
    df: DataFrame, key_col: str, size_col: str, slots: int = VIRTUAL_SLOTS
) -> DataFrame:
    """Add a `virtual_slot` column to `df`, replacing any existing column of that name.

    A key (including null) is hot if it occurs more than once and exceeds one slot's share of the
    rows or bytes. Its rows may be exact duplicates, so they are distributed by read position. They
    are materialized with their slots, because a recomputed task could assign different ones.
    """
    key_hash = xxhash64(column(key_col))
    hot_hashes = _find_hot_key_hashes(
        df.select(key_hash, column(size_col)).toDF("hash", "size"), slots
    )

    def with_slot(subset_df: DataFrame, hash_expr: Column) -> DataFrame:
        return subset_df.withColumn(
            "virtual_slot", pmod(hash_expr, lit(slots)).cast("int")
        )

    if not hot_hashes:
        return with_slot(df, key_hash)
    hot_df = with_slot(
        df.filter(key_hash.isin(hot_hashes)), xxhash64(monotonically_increasing_id())
    )
    return with_slot(df.filter(~key_hash.isin(hot_hashes)), key_hash).union(
        materialize(hot_df, "hot-records")
    )


def measure_slot_loads(
    slotted_df: DataFrame, size_col: str, slots: int = VIRTUAL_SLOTS
) -> SlotLoads:
    """Compute the load per `virtual_slot`, counting null sizes as 0. Collects one row per slot."""
    totals_df = slotted_df.groupBy("virtual_slot").agg(
        F.count("*"), F.sum(column(size_col))
    )
    load_by_slot = {
        slot: (count, total or 0) for slot, count, total in totals_df.collect()
    }
    return SlotLoads(*zip(*[load_by_slot.get(slot, (0, 0)) for slot in range(slots)]))


def rebalance_slots(
    loads: SlotLoads,
    num_shards: int,
    current_map: SlotMap | None = None,
    tolerance: float = 0.01,
) -> SlotMap:
    """Return the next (or initial) slot map version, with shards roughly balanced by bytes.

    A slot moves only if its shard was removed or must shed load to get within `tolerance` of the
    mean. Slots are reassigned largest first to the least loaded shard, with ties going to the lower
    shard number. Empty slots go to the shard with the fewest slots, to spread future records.
    """
    if num_shards < 1 or (
        current_map and len(current_map.shard_of) != len(loads.sizes)
    ):
        raise ValueError("a map needs a shard at least, and keeps its number of slots")
    sizes = loads.sizes
    slot_to_shard = (
        list(current_map.shard_of) if current_map else [num_shards] * len(sizes)
    )
    largest_first = sorted(range(len(sizes)), key=lambda slot: -sizes[slot])
    shard_bytes = [0] * num_shards
    slot_counts = [0] * num_shards
    for slot, shard in enumerate(slot_to_shard):
        if shard < num_shards:
            shard_bytes[shard] += sizes[slot]
            slot_counts[shard] += 1

    mean_bytes = sum(sizes) / num_shards
    overloaded = {
        shard
        for shard in range(num_shards)
        if shard_bytes[shard] > mean_bytes * (1 + tolerance)
    }
    for slot in largest_first:
        if (shard := slot_to_shard[slot]) in overloaded and 0 < sizes[
            slot
        ] <= shard_bytes[shard] - mean_bytes:
            shard_bytes[shard] -= sizes[slot]
            slot_counts[shard] -= 1
            slot_to_shard[slot] = num_shards

    unassigned = [slot for slot in largest_first if slot_to_shard[slot] >= num_shards]
    for slot, shard in _assign_to_least_loaded(
        {slot: sizes[slot] for slot in unassigned if sizes[slot]}, shard_bytes
    ):
        slot_to_shard[slot] = shard
        slot_counts[shard] += 1
    for slot, shard in _assign_to_least_loaded(
        {slot: 1 for slot in unassigned if not sizes[slot]}, slot_counts
    ):
        slot_to_shard[slot] = shard
    return SlotMap(
        current_map.version + 1 if current_map else 1, num_shards, tuple(slot_to_shard)
    )


def save_slot_map(spark: SparkSession, slot_map: SlotMap, path: str) -> None:
    """Save a new map version under `path`. Versions are immutable: writing an existing one fails."""
    map_df = spark.range(len(slot_map.shard_of), numPartitions=1).select(
        col("id").cast("int").alias("virtual_slot"),
        _lookup_by_slot(slot_map.shard_of, "int", col("id")).alias("shard"),
        lit(slot_map.shards).alias("shards"),
    )
    folder = Folder(spark, path)
    with folder.draft("_draft-") as staging_dir:
        map_df.write.parquet((staging_dir / "map").path)
        (staging_dir / "map").move_to(folder / f"version={slot_map.version}")


def load_slot_map(
    spark: SparkSession, path: str, version: int | None = None
) -> SlotMap | None:
    """Load the given map version, or by default the latest (None if no map has been saved)."""
    version_dirs = [
        name for name in Folder(spark, path).names() if name.startswith("version=")
    ]
    version = version or max(
        (int(name.partition("=")[2]) for name in version_dirs), default=None
    )
    if version is None:
        return None
    rows = sorted(
        spark.read.parquet((Folder(spark, path) / f"version={version}").path).collect()
    )
    return SlotMap(version, rows[0].shards, tuple(row.shard for row in rows))


def shard_rows(
    df: DataFrame,
    key_col: str,
    size_col: str,
    num_shards: int,
    map_path: str,
    slots: int = VIRTUAL_SLOTS,
) -> DataFrame:
    """Add or replace the `virtual_slot`, `shard`, `position` and `map_version` columns of `df`.

    The map under `map_path` is rebalanced for `df` and saved as a new version if it changed.
    `position` is a contiguous zero-based index within each shard, ordered by slot and then key.
    Sizes must be non-negative. The key and size are read several times, so materialize a computed
    size first. Empty input produces an empty result and a map that distributes the slots evenly.

    Rows with the same key (including null) share a slot unless the key is hot, and are ordered by
    size. Duplicate texts with different keys are distributed like any other rows. Records are never
    split, so one that exceeds a shard's share makes its shard correspondingly larger.
    """
    spark = df.sparkSession
    current_map = load_slot_map(spark, map_path)
    slots = len(current_map.shard_of) if current_map else slots
    slotted_df = assign_slots(df, key_col, size_col, slots)
    loads = measure_slot_loads(slotted_df, size_col, slots)
    slot_map = rebalance_slots(loads, num_shards, current_map)
    if current_map and (current_map.shards, current_map.shard_of) == (
        num_shards,
        slot_map.shard_of,
    ):
        slot_map = current_map
    else:
        save_slot_map(spark, slot_map, map_path)

    shard_row_counts = [0] * num_shards
    slot_offsets = []
    for shard, count in zip(slot_map.shard_of, loads.rows):
        slot_offsets.append(shard_row_counts[shard])
        shard_row_counts[shard] += count
    slot = col("virtual_slot")
    index_in_slot = (
        row_number().over(
            Window.partitionBy(slot).orderBy(column(key_col), column(size_col))
        )
        - 1
    )
    return slotted_df.withColumns(
        {
            "shard": _lookup_by_slot(slot_map.shard_of, "int", slot),
            "position": _lookup_by_slot(slot_offsets, "bigint", slot) + index_in_slot,
            "map_version": lit(slot_map.version),
        }
    )


def find_moved_slots(old_map: SlotMap, new_map: SlotMap) -> list[int]:
    """Return the virtual slots whose shard differs between two map versions."""
    shard_pairs = enumerate(zip(old_map.shard_of, new_map.shard_of, strict=True))
    return [slot for slot, (old, new) in shard_pairs if old != new]


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of `shard_rows` to a new directory, partitioned by `shard`.

    Each file holds a range of positions, so a large shard can be written by multiple tasks.
    """
    partitioned_df = sharded_df.repartitionByRange("shard", "position")
    partitioned_df.sortWithinPartitions("shard", "position").write.partitionBy(
        "shard"
    ).parquet(path)


def _find_hot_key_hashes(df: DataFrame, slots: int) -> list[int]:
    """Collect the hot key hashes. Fewer than `slots` keys can exceed each of the two thresholds."""
    load_aggs = F.count("*").alias("rows"), coalesce(F.sum("size"), lit(0)).alias(
        "bytes"
    )
    total_rows, total_bytes = df.agg(*load_aggs).first()
    exceeds_share = (col("rows") > total_rows / slots) | (
        col("bytes") > total_bytes / slots
    )
    hot_keys_df = (
        df.groupBy("hash").agg(*load_aggs).filter((col("rows") > 1) & exceeds_share)
    )
    return [key_hash for (key_hash,) in hot_keys_df.select("hash").collect()]


def _lookup_by_slot(values: Sequence[int], element_type: str, slot: Column) -> Column:
    """Look up `values[slot]`, embedding `values` in the query plan as a single literal."""
    return get(
        from_json(lit(json.dumps(values)), f"array<{element_type}>"), slot.cast("int")
    )


def _assign_to_least_loaded(
    slot_weights: dict[int, int], shard_loads: Sequence[int]
) -> list[tuple[int, int]]:
    """Greedily assign each slot, in order, to the least loaded shard. Return (slot, shard) pairs."""
    heap = sorted((load, shard) for shard, load in enumerate(shard_loads))
    assignments = []
    for slot, weight in slot_weights.items():
        load, shard = heap[0]
        heapq.heapreplace(heap, (load + weight, shard))
        assignments.append((slot, shard))
    return assignments
