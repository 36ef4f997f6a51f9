"""Document shingle sets and candidate generation by prefix filtering.

Shingles are ordered by ascending corpus frequency, so two similar sets must share a shingle in
their prefixes. Shingles with the same frequency and leader (the lowest id of a document containing
them) form a contiguous run in that order, so each document only needs its shingle count per run.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, floor
from xxhash import xxh3_128_digest

from waybill.llm.batches import (
    to_binary_array,
    map_chunks,
    to_byte_buffers,
    to_record_batch,
    with_text_columns,
)
from waybill.llm.words import NON_SPACE, TokenizedTexts, mix64

MIN_BUCKETS, BUCKET_SHINGLES = 128, 2_000_000
# Shingles that occur repeatedly within chunks are hot. The most frequent of them are broadcast.
HOT_COUNT, HOT_SHINGLES = 64, 1 << 18
# Shingles are encoded for the shuffle as 31 hash bits or, with this flag set, as a hot list index.
HOT_FLAG = 1 << 31
HOT_FREQUENCY = 1 << 40
RUN_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("id", "frequency", "leader", "shingles")]
)


def compute_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes (concatenated) and the size of each set."""
    tokenized = TokenizedTexts(texts, NON_SPACE)
    window_starts, hashes = tokenized.windows(width)
    hashes = mix64(hashes)
    offsets = np.searchsorted(window_starts, tokenized.first)
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        hashes[start:end].sort()
    is_distinct = np.ones(len(hashes) + 1, np.bool_)
    is_distinct[1:-1] = hashes[1:] != hashes[:-1]
    is_distinct[offsets] = True
    distinct_indices = np.flatnonzero(is_distinct[:-1])
    return hashes[distinct_indices], np.diff(np.searchsorted(distinct_indices, offsets))


def with_set_signatures(texts_df: DataFrame, width: int) -> DataFrame:
    """Add the `size` and 128-bit `digest` of each text's shingle set."""

    def compute_signatures(chunk: pa.Array) -> tuple:
        hashes, sizes = compute_shingle_sets(chunk, width)
        return sizes, list(
            map(xxh3_128_digest, np.split(hashes, np.cumsum(sizes)[:-1]))
        )

    return with_text_columns(
        texts_df, "text", "size bigint, digest binary", compute_signatures
    )


def find_candidate_groups(
    texts_df: DataFrame,
    sets_df: DataFrame,
    total_shingles: int,
    width: int,
    threshold_pct: int,
) -> DataFrame:
    """Return candidate groups of `sets_df` as `leader`, `id`, `size` and `reach`. Any two similar
    sets share at least one group in which each one's `reach` is at least the other's size.

    `texts_df` has `text` and `id` columns and contains `total_shingles` shingles. A set joins the
    leader's group for each shared shingle in its prefix, so a mostly unique set joins no group.
    """
    runs_df = _count_shared_shingles(texts_df, total_shingles, width)
    runs_df = runs_df.groupBy("id", "frequency", "leader").agg(
        F.sum("shingles").alias("shingles")
    )
    suffix_window = Window.partitionBy("id").orderBy(desc("frequency"), desc("leader"))
    runs_df = runs_df.join(sets_df.select("id", "size"), "id")
    runs_df = runs_df.withColumn("tail", F.sum("shingles").over(suffix_window))
    # The overlap of two sets lies entirely in the suffix that starts at their first common shingle.
    prefix_df = runs_df.filter(100 * F.col("tail") >= threshold_pct * F.col("size"))
    max_match_size = floor(
        F.max("tail") * (100 + threshold_pct) / threshold_pct
    ) - F.col("size")
    return prefix_df.groupBy("leader", "id", "size").agg(max_match_size.alias("reach"))


def _count_shared_shingles(
    texts_df: DataFrame, total_shingles: int, width: int
) -> DataFrame:
    """Count each document's shared shingles by frequency and leader.

    Shingles are packed and hash-partitioned into buckets. Hot shingles need no counting, so they are
    partitioned by document id. Code collisions inflate frequencies, but that only affects the order,
    and any order that is consistent across documents finds every similar pair.
    """
    hot_broadcast = texts_df.sparkSession.sparkContext.broadcast(
        _find_hot_shingles(texts_df, width)
    )
    num_buckets = max(MIN_BUCKETS, math.ceil(total_shingles / BUCKET_SHINGLES))

    def partition_chunk(chunk: pa.Array, ids: pa.Array) -> tuple:
        return _partition_into_buckets(
            *compute_shingle_sets(chunk, width),
            ids.to_numpy(),
            hot_broadcast.value["hashes"],
            num_buckets,
        )

    def count_runs(bucket: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            [to_record_batch(_count_bucket_runs(bucket, hot_broadcast), RUN_SCHEMA)]
        )

    packed_df = map_chunks(
        texts_df,
        partition_chunk,
        "bucket bigint, ids binary, counts binary, codes binary",
    )
    schema = "id bigint, frequency bigint, leader bigint, shingles bigint"
    return packed_df.groupBy("bucket").applyInArrow(count_runs, schema)


def _find_hot_shingles(texts_df: DataFrame, width: int) -> dict[str, np.ndarray]:
    """Return the hash, frequency lower bound and approximate leader of each hot shingle."""

    def count_frequent_shingles(chunk: pa.Array, ids: pa.Array) -> tuple:
        hashes, sizes = compute_shingle_sets(chunk, width)
        doc_ids = np.repeat(ids.to_numpy(), sizes)
        order = np.argsort(hashes)
        starts, counts = _find_runs(hashes[order])
        leaders = np.minimum.reduceat(doc_ids[order], starts)
        is_frequent = counts > 2
        return (
            hashes[order[starts[is_frequent]]].view(np.int64),
            counts[is_frequent],
            leaders[is_frequent],
        )

    chunk_counts_df = map_chunks(
        texts_df, count_frequent_shingles, "hash bigint, count bigint, leader bigint"
    )
    totals_df = chunk_counts_df.groupBy("hash").agg(
        F.sum("count").alias("count"), F.min("leader")
    )
    hot_df = totals_df.filter(F.col("count") >= HOT_COUNT).orderBy(
        desc("count"), "hash"
    )
    hashes, counts, leaders = [
        col.to_numpy() for col in hot_df.limit(HOT_SHINGLES).toArrow()
    ]
    order = np.argsort(hashes.view(np.uint64))
    return dict(
        hashes=hashes.view(np.uint64)[order],
        counts=counts[order],
        leaders=leaders[order],
    )


def _partition_into_buckets(
    hashes, sizes, ids, hot_hashes: np.ndarray, num_buckets: int
) -> tuple:
    """Return one row per bucket with its document ids, per-document counts and shingle codes."""
    doc_indices = np.repeat(np.arange(len(ids)), sizes)
    codes = (hashes & np.uint64(HOT_FLAG - 1)).astype(np.uint32)
    bucket_ids = (hashes >> np.uint64(32)) % np.uint64(num_buckets)
    if len(hot_hashes):
        hot_indices = hot_hashes.searchsorted(hashes) % len(hot_hashes)
        matches = np.flatnonzero(hot_hashes[hot_indices] == hashes)
        codes[matches] = hot_indices[matches] + HOT_FLAG
        bucket_ids[matches] = mix64(ids.view(np.uint64))[
            doc_indices[matches]
        ] % np.uint64(num_buckets)

    bucket_ids = bucket_ids.astype(np.min_scalar_type(num_buckets))
    order = np.argsort(bucket_ids, kind="stable")
    bucket_ids = bucket_ids[order]
    doc_indices = doc_indices[order]
    starts, counts = _find_runs(bucket_ids, doc_indices)
    bucket_starts, _ = _find_runs(bucket_ids[starts])
    doc_offsets = np.append(bucket_starts, len(starts))
    return (
        bucket_ids[starts[bucket_starts]],
        to_binary_array(ids[doc_indices[starts]], 8 * doc_offsets),
        to_binary_array(counts.astype(np.int32), 4 * doc_offsets),
        to_binary_array(codes[order], 4 * np.append(starts[bucket_starts], len(codes))),
    )


def _count_bucket_runs(bucket: pa.Table, hot_broadcast: Broadcast) -> tuple:
    """Count the shared shingles in one bucket by document id, frequency and leader."""

    def unpack(name: str, dtype) -> np.ndarray:
        return np.concatenate(
            [to_byte_buffers(chunk)[0] for chunk in bucket[name].chunks]
        ).view(dtype)

    codes = unpack("codes", np.uint32)
    ids = unpack("ids", np.int64)
    doc_indices = np.repeat(
        np.arange(len(ids), dtype=np.uint32), unpack("counts", np.int32)
    )
    entries = np.sort(codes.astype(np.uint64) << np.uint64(32) | doc_indices)
    codes = (entries >> np.uint64(32)).astype(np.uint32)
    is_shared = codes >= HOT_FLAG
    is_shared[1:] |= (is_repeated := codes[1:] == codes[:-1])
    is_shared[:-1] |= is_repeated
    codes = codes[is_shared]
    doc_ids = ids[entries[is_shared].astype(np.uint32)]

    starts, counts = _find_runs(codes)
    frequencies = counts.copy()
    leaders = np.minimum.reduceat(doc_ids, starts)
    is_hot = codes[starts] >= HOT_FLAG
    hot_indices = codes[starts[is_hot]] - HOT_FLAG
    frequencies[is_hot] = HOT_FREQUENCY + hot_broadcast.value["counts"][hot_indices]
    leaders[is_hot] = hot_broadcast.value["leaders"][hot_indices]

    run_keys = [doc_ids, np.repeat(frequencies, counts), np.repeat(leaders, counts)]
    grouped = pa.table(run_keys, RUN_SCHEMA.names[:3]).group_by(
        RUN_SCHEMA.names[:3], use_threads=False
    )
    totals = grouped.aggregate([([], "count_all")])
    return [
        col.to_numpy() for col in totals.select([*RUN_SCHEMA.names[:3], "count_all"])
    ]


def _find_runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive entries with equal keys."""
    is_run_start = np.ones(len(keys[0]), np.bool_)
    is_run_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))
