"""Exact n-gram Jaccard similarity self-join and near-duplicate clustering of documents.

1. Documents with identical shingle sets are deduplicated, keeping the smallest id.
2. `shingles` finds candidate groups of sets that share rare shingles. Every matching pair falls
   within at least one group.
3. Each group is partitioned into tiles of bounded size, and `set_index` joins each tile.
4. For clustering, each tile emits a spanning forest instead of all its pairs. Sets already known to
   be connected are not compared again, so a very large cluster takes linear work. Only a set that
   nearly matches such a cluster without joining it is compared against all of its blocks.

Texts are split into words on ASCII whitespace, with A-Z lowercased. A document's shingle set holds
its distinct `width`-word n-grams as 64-bit hashes; a shorter text is a single shingle. Null, empty
and whitespace-only texts have an empty set and match nothing.

Ids must be integers, and rows with a null id are ignored. Rows that share an id are treated as one
document; if their texts differ, the largest set is used. Long texts are not truncated. Other
columns are ignored, and empty input returns no rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from waybill.llm.batches import column, text_of
from waybill.llm.set_index import SetIndex
from waybill.llm.shingles import (
    find_candidate_groups,
    with_set_signatures,
    compute_shingle_sets,
)
from waybill.operators.graphs import connected_components
from waybill.operators.joins import join_aggregate
from waybill.workspace import materialize, release

# Fixed overhead added to each set's shingle count, which also bounds the tiny sets per tile.
SET_WEIGHT = 100
TILE_KEYS = ["leader", "index_block", "probe_block"]


@dataclass(frozen=True)
class JaccardJoin:
    """Self-join that matches documents whose Jaccard similarity is at least `percent` / 100.

    `block_weight` bounds the shingle count on each side of a tile and does not affect results.
    """

    id: str = "doc_id"
    text: str = "text"
    width: int = 5
    percent: int = 75
    block_weight: int = 300_000

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return the id, `n_shingles`, `component_id` and `copy_of` for each document.

        `component_id` is the smallest id in the document's connected component, and `copy_of` is
        the smallest id with an identical shingle set. Either may be the document's own id.
        """
        sets_df, members_df, texts_df = self._prepare(docs)
        forest_df = materialize(
            self._forests(_build_diagonal_tiles(members_df), texts_df), "forests"
        )

        # Multi-block groups still need cross-block comparisons, except between two settled sets
        # (those already connected to the anchor).
        settled_df = (
            forest_df.filter("settled").select("leader", "id", "settled").distinct()
        )
        multi_block_df = members_df.filter(col("blocks") > 1).join(
            settled_df, ["leader", "id"], "left"
        )
        multi_block_df = materialize(
            multi_block_df.fillna(False, "settled"), "large-groups"
        )
        edges_df = forest_df
        if not multi_block_df.filter(~col("settled")).isEmpty():
            edges_df = forest_df.unionByName(
                self._forests(self._cross_tiles(multi_block_df), texts_df)
            )
        components_df = connected_components(edges_df, "id", "root").toDF(
            "copy_of", "component_id"
        )
        release(members_df, texts_df, forest_df, multi_block_df)
        return sets_df.join(components_df, "copy_of", "left").select(
            col("id").alias(self.id),
            col("size").alias("n_shingles"),
            coalesce("component_id", "copy_of").alias("component_id"),
            "copy_of",
        )

    def links(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return all matching pairs of distinct sets, and the document-to-set mapping.

        The pairs have `id_a` < `id_b`, `intersection` and `union`; their count can be quadratic in
        the size of a near-duplicate cluster. The mapping has the id, `n_shingles` and `copy_of`.
        """
        sets_df, members_df, texts_df = self._prepare(docs)
        tiles_df = self._cross_tiles(members_df.withColumn("settled", lit(False)))
        schema = "id_a bigint, id_b bigint, intersection bigint, union bigint"
        pairs_df = self._per_tile(tiles_df, texts_df, _find_tile_pairs, schema)
        mapping_df = sets_df.select("id", "size", "copy_of").toDF(
            self.id, "n_shingles", "copy_of"
        )
        return pairs_df.filter(col("id_a") < col("id_b")).distinct(), mapping_df

    def keep_one(self, docs: DataFrame) -> DataFrame:
        """Deduplicate `docs`, keeping the rows with the smallest id in each cluster.

        Rows with a null id are kept, and all columns are preserved.
        """
        clusters_df = self.groups(docs).toDF("id", "size", "component_id", "copy_of")
        duplicates_df = clusters_df.filter(col("id") != col("component_id")).select(
            "id"
        )
        return docs.join(
            duplicates_df, docs[self.id] == duplicates_df["id"], "left_anti"
        )

    def _prepare(self, docs: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return per-document set metadata, candidate group members and those members' texts."""
        if not 0 < self.percent <= 100:
            raise ValueError("percent must be from 1 to 100")
        df = docs.select(text_of(self.text), column(self.id).cast("bigint")).toDF(
            "text", "id"
        )
        df = df.filter(col("id").isNotNull())
        signatures_df = with_set_signatures(df, self.width).select(
            "id",
            struct("size", "digest", xxhash64("text").alias("version")).alias("set"),
        )
        signatures_df = (
            signatures_df.groupBy("id")
            .agg(F.max("set").alias("set"))
            .select("id", "set.*")
        )
        signatures_df = materialize(signatures_df, "sets")
        min_ids_df = (
            signatures_df.filter("size > 0")
            .groupBy("digest")
            .agg(F.min("id").alias("first"))
        )
        sets_df = signatures_df.join(min_ids_df.hint("rebalance"), "digest", "left")
        sets_df = sets_df.select(
            "id", "size", "version", coalesce("first", "id").alias("copy_of")
        )
        sets_df = materialize(sets_df, "copies")
        release(signatures_df)

        unique_df = sets_df.filter(col("id") == col("copy_of"))
        n_shingles = sets_df.agg(F.sum("size")).first()[0] or 0
        candidates_df = find_candidate_groups(
            df, unique_df, n_shingles, self.width, self.percent
        )
        candidates_df = materialize(candidates_df, "candidates")
        members_df = self._members(candidates_df)
        release(candidates_df)

        member_sets_df = materialize(
            unique_df.join(members_df, "id", "left_semi"), "wanted"
        )
        texts_df = df.withColumn("version", xxhash64("text"))
        texts_df = texts_df.join(
            member_sets_df, ["id", "version"], "left_semi"
        ).dropDuplicates(["id", "version"])
        texts_df = materialize(texts_df.select("id", "text"), "member-texts")
        release(member_sets_df)
        return sets_df, members_df, texts_df

    def _members(self, candidates_df: DataFrame) -> DataFrame:
        """Keep candidates that can match within their group, adding its `blocks` and `anchor`.

        The smaller set of a matching pair always has `reach` >= `size`, so only those sets are
        `indexed`. The anchor has the highest `reach` / `size` ratio, and therefore the smallest
        share of unique shingles.
        """
        size, reach = col("size"), col("reach")
        candidates_df = candidates_df.withColumn("indexed", reach >= size)
        min_sizes_df = (
            candidates_df.filter("indexed")
            .groupBy("leader")
            .agg(F.min(size).alias("smallest"))
        )
        eligible_df = join_aggregate(candidates_df, min_sizes_df, "leader").filter(
            reach >= col("smallest")
        )
        eligible_df = materialize(eligible_df, "candidates")
        groups_df = eligible_df.groupBy("leader").agg(
            count("*").alias("sets"),
            self._blocks().alias("blocks"),
            F.max(struct(reach / size, "id"))["id"].alias("anchor"),
        )
        groups_df = groups_df.filter(col("sets") > 1).drop("sets")
        members_df = materialize(
            join_aggregate(eligible_df, groups_df, "leader"), "members"
        )
        release(eligible_df)
        return members_df

    def _blocks(self) -> Column:
        return ceil(F.sum(col("size") + SET_WEIGHT) / self.block_weight)

    def _cross_tiles(self, members_df: DataFrame) -> DataFrame:
        """Pair each index block with each probe block in its group, unless both are settled."""

        def assign_blocks(df: DataFrame) -> tuple[DataFrame, DataFrame]:
            """Return rows with block ids (negative for settled sets), and the distinct blocks."""
            counts_df = df.groupBy("leader", "settled").agg(
                self._blocks().alias("count")
            )
            bucket = pmod(xxhash64("id"), col("count"))
            assigned_df = df.join(
                counts_df.hint("rebalance"), ["leader", "settled"]
            ).select(
                "leader",
                "id",
                when(col("settled"), -1 - bucket).otherwise(bucket).alias("own"),
            )
            assigned_df = materialize(assigned_df, "blocks")
            return (
                assigned_df,
                assigned_df.select("leader", col("own").alias("other")).distinct(),
            )

        index_df, index_blocks_df = assign_blocks(members_df.filter("indexed"))
        probe_df, probe_blocks_df = assign_blocks(members_df)
        has_unsettled = greatest("own", "other") >= 0
        index_df = index_df.join(probe_blocks_df.hint("rebalance"), "leader").filter(
            has_unsettled
        )
        probe_df = probe_df.join(index_blocks_df.hint("rebalance"), "leader").filter(
            has_unsettled
        )
        tiles_df = index_df.select(
            "leader", "own", "other", "id", lit(True), lit(False)
        ).union(probe_df.select("leader", "other", "own", "id", lit(False), lit(True)))
        return tiles_df.toDF(*TILE_KEYS, "id", "indexed", "probing")

    def _forests(self, tiles_df: DataFrame, texts_df: DataFrame) -> DataFrame:
        schema = "leader bigint, id bigint, root bigint, settled boolean"
        return self._per_tile(tiles_df, texts_df, _find_tile_components, schema)

    def _per_tile(
        self, tiles_df: DataFrame, texts_df: DataFrame, result_fn: Callable, schema: str
    ):
        """Run the similarity join within each tile and apply `result_fn` to the matches."""
        width, percent = self.width, self.percent

        def join_tile(tile: pa.Table) -> pa.Table:
            tokens, sizes = compute_shingle_sets(tile["text"].combine_chunks(), width)
            index = SetIndex(tokens, sizes, tile["indexed"].to_numpy(), percent)
            return result_fn(
                tile, sizes, index.answers(np.flatnonzero(tile["probing"].to_numpy()))
            )

        return (
            tiles_df.join(texts_df, "id")
            .groupBy(*TILE_KEYS)
            .applyInArrow(join_tile, schema)
        )


def _build_diagonal_tiles(members_df: DataFrame) -> DataFrame:
    """Pair each block with itself, replicating the anchor to every block to connect them."""
    all_blocks = sequence(lit(0).cast("bigint"), col("blocks") - 1)
    hash_block = array(pmod(xxhash64("id"), col("blocks")))
    block = explode(when(col("id") == col("anchor"), all_blocks).otherwise(hash_block))
    assigned_df = members_df.select(
        "leader", "id", "anchor", block.alias("index_block")
    )
    side_flags = dict.fromkeys(["indexed", "probing"], lit(True))
    return assigned_df.withColumns({"probe_block": col("index_block"), **side_flags})


def _find_tile_components(
    tile: pa.Table, _sizes: np.ndarray, answers: Iterator
) -> pa.Table:
    """Return each connected set's `root`, and whether it is `settled` (connected to the anchor)."""
    ids = tile["id"].to_numpy()
    roots = ids.copy()
    for probe_idx, match_idx, _ in answers:
        merged_roots = np.unique(np.append(roots[match_idx], roots[probe_idx]))
        if len(merged_roots) > 1:
            roots[np.isin(roots, merged_roots)] = merged_roots[0]
    anchor = tile["anchor"][0].as_py() if "anchor" in tile.column_names else None
    is_settled = np.isin(roots, roots[ids == anchor])
    forest = pa.table(
        {"leader": tile["leader"], "id": ids, "root": roots, "settled": is_settled}
    )
    return forest.filter(is_settled | (roots != ids))


def _find_tile_pairs(tile: pa.Table, sizes: np.ndarray, answers: Iterator) -> pa.Table:
    ids = tile["id"].to_numpy()
    pairs = [np.empty((4, 0), np.int64)]
    for probe_idx, match_idx, overlaps in answers:
        pair_ids = np.minimum(ids[probe_idx], ids[match_idx]), np.maximum(
            ids[probe_idx], ids[match_idx]
        )
        pairs.append(
            np.stack(
                [*pair_ids, overlaps, sizes[probe_idx] + sizes[match_idx] - overlaps]
            )
        )
    return pa.table(list(np.hstack(pairs)), ["id_a", "id_b", "intersection", "union"])
