"""Exact item co-occurrence counts, without exploding baskets into one row per pair."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_distinct,
    desc,
    floor,
    greatest,
    least,
    lit,
    pmod,
    size,
    xxhash64,
)
from pyspark.sql.types import StructType

from waybill.operators.ordered import add_running_sum
from waybill.workspace import materialize

BASKET = ["group", "basket"]
TILE = ["group", "low", "high"]


def find_frequent_pairs(
    df: DataFrame,
    group_col: str,
    basket_col: str,
    item_col: str,
    min_baskets: int,
    block_items: int = 2_048,
) -> DataFrame:
    """Find the item pairs that co-occur in at least `min_baskets` baskets of a group.

    Returns the group, `item_a` < `item_b`, `together` and `lift`. Input columns must not be null.

    Counts are the sparse product of the basket-item matrix with itself, restricted to items that
    meet the minimum support. `block_items` bounds memory per task and does not affect the result.
    """
    basket_items = (
        df.select(group_col, basket_col, item_col)
        .toDF("group", "basket", "item")
        .distinct()
    )
    basket_items = materialize(basket_items, "members")
    items = _index_frequent_items(basket_items, min_baskets)
    counts = compute_partial_pair_counts(
        basket_items.join(items, ["group", "item"]), min_baskets, block_items
    )
    pairs = counts.groupBy("group", "no_a", "no_b").agg(
        F.sum("count").alias("together")
    )
    pairs = pairs.filter(col("together") >= min_baskets)
    for side in "ab":
        item_lookup = items.toDF(
            "group", f"item_{side}", f"support_{side}", f"no_{side}"
        )
        pairs = pairs.join(item_lookup, ["group", f"no_{side}"])

    basket_counts = basket_items.groupBy("group").agg(
        count_distinct("basket").alias("baskets")
    )
    expected_count = col("support_a") / col("baskets") * col("support_b")
    return pairs.join(basket_counts, "group").select(
        col("group").alias(group_col),
        least("item_a", "item_b").alias("item_a"),
        greatest("item_a", "item_b").alias("item_b"),
        "together",
        (col("together") / expected_count).alias("lift"),
    )


def compute_partial_pair_counts(
    basket_items: DataFrame, min_baskets: int, block_items: int
) -> DataFrame:
    """Return `group`, `no_a` < `no_b` and partial `count`s that sum to each frequent pair's total.

    `basket_items` has `group`, `basket` and the item index `no`. The matrix product is split into
    tiles of two item blocks, and a basket is sent only to tiles in which it has a pair. Large tiles
    are hash-sharded by basket, with at least as many entries per shard as a tile has cells.

    A shard emits a count only if the tile's remaining baskets could raise it to the threshold, so
    its output is bounded by its frequent pairs or its own entries, regardless of basket size.
    """
    block = floor(col("no") / block_items).alias("block")
    blocks = basket_items.groupBy(*BASKET, block).agg(
        collect_list(col("no") % block_items)
    )
    blocks = materialize(blocks.toDF(*BASKET, "block", "slots"), "basket-parts")
    block_pairs = blocks.toDF(*BASKET, "low", "left").join(
        blocks.toDF(*BASKET, "high", "right"), BASKET
    )
    diagonal = blocks.select(*BASKET, "block", "slots", "block", "slots").toDF(
        *block_pairs.columns
    )
    tiled = block_pairs.filter(col("low") < col("high")).union(
        diagonal.filter(size("left") > 1)
    )

    num_shards = floor(F.sum(size("left") + size("right")) / block_items**2)
    tile_stats = tiled.groupBy(*TILE).agg(
        F.count("*").alias("baskets"), greatest(num_shards, lit(1)).alias("shards")
    )
    tiled = tiled.join(materialize(tile_stats, "tiles"), TILE)
    tiled = tiled.withColumn("shard", pmod(xxhash64("basket"), col("shards")))
    count_fields = StructType.fromDDL("no_a bigint, no_b bigint, count bigint")
    schema = StructType([basket_items.schema["group"], *count_fields])
    count_pairs = _make_shard_pair_counter(min_baskets, block_items)
    return (
        tiled.drop("basket").groupBy(*TILE, "shard").applyInArrow(count_pairs, schema)
    )


def _index_frequent_items(basket_items: DataFrame, min_baskets: int) -> DataFrame:
    """Index each group's items that meet the minimum support, in descending order of frequency.

    This puts the most frequent items in the same blocks, leaving the other tiles with few baskets.
    """
    items = (
        basket_items.groupBy("group", "item")
        .count()
        .filter(col("count") >= min_baskets)
    )
    indexed = add_running_sum(items, ["group"], [desc("count"), "item"], lit(1))
    indexed = indexed.select("group", "item", "count", "sum_before")
    return materialize(indexed.toDF("group", "item", "support", "no"), "frequent-items")


def _make_shard_pair_counter(min_baskets: int, block_items: int) -> Callable:
    """Build the per-shard UDF. It is a closure so that executors do not need this package."""

    def count_pairs(key: tuple, shard: pa.Table) -> pa.Table:
        group, low_block, high_block, _ = key
        left = shard["left"].combine_chunks()
        right = shard["right"].combine_chunks()
        min_count = max(min_baskets - (shard["baskets"][0].as_py() - len(shard)), 1)
        right_slots = right.flatten().to_numpy()
        sizes = right.value_lengths().to_numpy()
        end_offsets = np.cumsum(sizes)

        left_slots = left.flatten().to_numpy()
        baskets_by_slot = left.value_parent_indices().to_numpy()[np.argsort(left_slots)]
        entries = [np.empty((3, 0), np.int64)]
        for slot, baskets in enumerate(
            np.split(baskets_by_slot, np.cumsum(np.bincount(left_slots))[:-1])
        ):
            if len(baskets) < min_count:
                continue
            # Compute one row of the matrix product: each item's co-occurrence count with this item.
            shifts = np.repeat(
                end_offsets[baskets] - np.cumsum(sizes[baskets]), sizes[baskets]
            )
            counts = np.bincount(right_slots[shifts + np.arange(len(shifts))])
            candidates = np.flatnonzero(counts >= min_count)
            candidates = (
                candidates[candidates > slot] if low_block == high_block else candidates
            )
            entries.append(
                np.stack(
                    [np.full_like(candidates, slot), candidates, counts[candidates]]
                )
            )
        slot, other_slot, count = np.hstack(entries)
        item_indices = (
            low_block.as_py() * block_items + slot,
            high_block.as_py() * block_items + other_slot,
        )
        columns = [pa.repeat(group, len(count)), *item_indices, count]
        return pa.table(columns, ["group", "no_a", "no_b", "count"])

    return count_pairs
