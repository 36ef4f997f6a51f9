"""Approximate nearest neighbour search by Euclidean distance, over a sharded graph index.

Vectors are hash-partitioned by id, so shards are balanced regardless of the vector distribution.
Each shard has its own graph, and each block of queries searches every shard. A search scores a
smaller fraction of a larger shard, so shards are as large as memory allows.

A row is excluded, both as a query and as a candidate, if its id is null or its vector is null,
empty, all zeros, or contains a null or non-finite component. Only vectors of the same dimension are
compared. For duplicate ids, the vector that sorts first is kept. Other columns are ignored.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from waybill.llm.batches import column, lists, spread
from waybill.llm.graph_index import ProximityGraph, build_graph

INDEX_SCHEMA = (
    "dimensions int, shard bigint, node bigint, ids array<bigint>, vector array<double>, "
    "edges array<bigint>, is_entry boolean"
)
RESULT_SCHEMA = "query_id bigint, vec_id bigint, score double"
# Shards are not split below this row count just to increase parallelism.
MIN_ROWS = 2_048
MIN_BEAM_WIDTH = 64


def build_index(
    vectors: DataFrame,
    id: str = "vec_id",
    vector: str = "embedding",
    shard_bytes: int = 96 << 20,
    degree: int = 32,
    beam: int = 40,
    alpha: float = 1.2,
) -> DataFrame:
    """Build a proximity graph per shard from the valid vectors. Persist it before searching.

    Identical vectors in a shard share one node that lists all their ids. Pruning keeps `degree`
    edges per node, chosen from a beam search of width `beam`; a larger `alpha` prunes less.

    A shard's vectors and edges use up to `shard_bytes` (by default, 112,000 64-dimensional vectors),
    and building it needs about five times that much memory. Smaller inputs get one shard per core.
    """
    rows = _filter_valid_vectors(vectors, id, vector)
    num_rows, total_bytes = rows.agg(
        count("*"), F.sum(8 * col("dimensions") + 12 * degree)
    ).first()
    parallelism = min(
        rows.sparkSession.sparkContext.defaultParallelism,
        math.ceil(num_rows / MIN_ROWS),
    )
    num_shards = max(math.ceil((total_bytes or 0) / shard_bytes), parallelism, 1)

    def build_shard(key: tuple, shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("id")
        points, row_to_node = np.unique(
            _to_matrix(shard) + 0.0, axis=0, return_inverse=True
        )
        graph = build_graph(points, degree, beam, alpha)
        nodes = np.arange(len(points))
        ids = shard["id"].to_numpy()[np.argsort(row_to_node, kind="stable")]
        return pa.table(
            {
                "dimensions": pa.repeat(key[0], len(nodes)),
                "shard": pa.repeat(key[1], len(nodes)),
                "node": nodes,
                "ids": lists(ids, np.bincount(row_to_node)),
                "vector": lists(points.ravel(), np.full(len(nodes), points.shape[1])),
                "edges": lists(
                    graph.edges.ravel(), np.full(len(nodes), graph.edges.shape[1])
                ),
                "is_entry": np.isin(nodes, graph.entries),
            }
        )

    # Fix the partition count, or AQE would coalesce this CPU-heavy stage because its input is small.
    sharded = rows.withColumn("shard", pmod(xxhash64("id"), lit(num_shards)))
    sharded = sharded.repartition(2 * num_shards, "dimensions", "shard")
    return sharded.groupBy("dimensions", "shard").applyInArrow(
        build_shard, INDEX_SCHEMA
    )


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int = 10,
    id: str = "vec_id",
    vector: str = "embedding",
    beam: int | None = None,
    block_rows: int = 4_096,
    exclude_own_id: bool = True,
) -> DataFrame:
    """Return each query's approximate top `k`: `query_id`, 1-based `rank`, `vec_id` and `score`.

    `score` is the double-precision distance between the original vectors, and ties are broken by
    the smaller id. A query with fewer than `k` candidates returns all of them, and one with none
    returns no rows. `beam` defaults to the square root of the shard's node count, which keeps recall
    stable as shards grow.
    """
    queries = _filter_valid_vectors(queries, id, vector)
    num_blocks = max(math.ceil(queries.count() / block_rows), 1)
    num_shards = (index.agg(F.max("shard")).first()[0] or 0) + 1
    tile_keys = ["dimensions", "shard", "block"]
    nodes = index.withColumn("block", explode(sequence(lit(0), lit(num_blocks - 1))))
    query_blocks = queries.withColumn(
        "block", pmod(xxhash64("id"), lit(num_blocks)).cast("int")
    )
    shard_ids = sequence(lit(0).cast("bigint"), lit(num_shards - 1))
    query_blocks = query_blocks.withColumn("shard", explode(shard_ids))

    def search(shard: pa.Table, block: pa.Table) -> pa.Table:
        results = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
        if len(shard) and len(block):
            beam_width = beam or max(math.isqrt(len(shard)), MIN_BEAM_WIDTH)
            results = _search_shard(
                shard.sort_by("node"), block, k + 1, max(beam_width, k + 1)
            )
        return pa.table(list(results), ["query_id", "vec_id", "score"])

    results = (
        nodes.groupBy(*tile_keys)
        .cogroup(query_blocks.groupBy(*tile_keys))
        .applyInArrow(search, RESULT_SCHEMA)
    )
    if exclude_own_id:
        results = results.filter(col("query_id") != col("vec_id"))
    # Spark also applies the rank limit before the shuffle, so each task sends k rows per query.
    rank = row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    ranked = results.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(col("rank") <= k)


def _filter_valid_vectors(rows: DataFrame, id: str, vector: str) -> DataFrame:
    rows = rows.select(column(id).cast("bigint"), column(vector).cast("array<double>"))
    is_finite = forall("vector", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    is_valid = col("id").isNotNull() & is_finite & exists("vector", lambda x: x != 0)
    rows = rows.toDF("id", "vector").filter(is_valid)
    rows = rows.groupBy("id").agg(F.min("vector").alias("vector"))
    return rows.withColumn("dimensions", size("vector"))


def _to_matrix(table: pa.Table, name: str = "vector") -> np.ndarray:
    return table[name].combine_chunks().flatten().to_numpy().reshape(len(table), -1)


def _search_shard(shard: pa.Table, block: pa.Table, limit: int, beam: int) -> tuple:
    """Return up to `limit` nearest ids from each query's final beam, with their exact distances."""
    points = _to_matrix(shard)
    queries = _to_matrix(block)
    graph = ProximityGraph(
        points, _to_matrix(shard, "edges"), np.flatnonzero(shard["is_entry"].to_numpy())
    )
    beams = graph.search(queries, beam)
    distances = np.stack(
        [
            np.linalg.norm(points.take(nodes, 0, mode="clip") - queries, axis=1)
            for nodes in beams.T
        ]
    ).T
    query_idx, beam_pos = np.nonzero(beams < len(points))
    nodes = beams[query_idx, beam_pos]
    distances = distances[query_idx, beam_pos]

    ids = shard["ids"].combine_chunks()
    counts = np.minimum(ids.value_lengths().to_numpy()[nodes], limit)
    ids = ids.values.to_numpy()[spread(ids.offsets.to_numpy()[nodes], counts)]
    query_idx = np.repeat(query_idx, counts)
    distances = np.repeat(distances, counts)
    order = np.lexsort((ids, distances, query_idx))
    order = order[np.arange(len(order)) - np.searchsorted(query_idx, query_idx) < limit]
    return block["id"].to_numpy()[query_idx[order]], ids[order], distances[order]
