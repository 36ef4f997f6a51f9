"""Exact BM25 rankings from an inverted index that is sharded by document.

A shard is a batch of consecutive documents in read order, so no text is shuffled, and a term that
occurs in every document produces one bounded posting list per shard. Each shard evaluates each
query with the Best Position Algorithm, using corpus-wide statistics, and Spark merges the
per-shard top-k results.

Terms are runs of digits, letters and non-ASCII characters, with A-Z lower-cased. They are compared
by 64-bit hash. Scores are integers, so they do not depend on summation order.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    desc,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    size,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType
from xxhash import xxh3_64_intdigest

from waybill.llm.batches import column, lists, map_chunks, map_partitions, text_of
from waybill.llm.best_position import ImpactLists
from waybill.llm.words import TokenizedTexts, count_pairs
from waybill.workspace import materialize

INDEX_SCHEMA = (
    "shard bigint, term bigint, docs array<int>, counts array<int>, ids array<bigint>"
)
# Sentinel term for the row that stores a shard's document ids, with their lengths in `counts`.
ALL_DOCUMENTS_TERM = 0


@dataclass(frozen=True)
class Bm25:
    """Fixed-point BM25 scoring, with k1 in tenths and b in percent."""

    k1_tenths: int = 8
    b_percent: int = 90

    def weights(self, doc_freqs: np.ndarray, num_docs: int) -> np.ndarray:
        """Return the inverse document frequencies, in thousandths."""
        return np.floor(1000 * np.log((2 * num_docs + 2) / (2 * doc_freqs + 1))).astype(
            np.int64
        )

    def norms(self, lengths: np.ndarray, num_docs: int, num_tokens: int) -> np.ndarray:
        """Return length norms in percent. Intermediate values exceed 64 bits on a large corpus."""
        relative_lengths = (
            lengths.astype(object) * (self.b_percent * num_docs) // num_tokens
        )
        return 100 - self.b_percent + relative_lengths.astype(np.int64)

    def impacts(
        self, weights: np.ndarray, term_freqs: np.ndarray, norms: np.ndarray
    ) -> np.ndarray:
        return weights * (
            10**9 * term_freqs // (1000 * term_freqs + self.k1_tenths * norms)
        )


def index_documents(
    docs: DataFrame, id: str = "doc_id", text: str = "text", shard_bytes: int = 16 << 20
) -> DataFrame:
    """Build an inverted index with a row of postings and term frequencies per shard and term.

    The index can be persisted, and the union of two indexes is the index of both corpora. Texts are
    never truncated. Rows with a null id, a null text or no terms are skipped. Duplicate rows count
    as separate documents. Other columns are ignored, and an empty input produces an empty index.
    """
    rows = (
        docs.select(text_of(text), column(id).cast("bigint"))
        .toDF("text", "id")
        .dropna()
    )
    rows = rows.withColumn("place", monotonically_increasing_id())
    return map_partitions(rows, partial(_build_shards, shard_bytes), INDEX_SCHEMA)


def search_documents(
    index: DataFrame,
    queries: DataFrame,
    k: int = 10,
    id: str = "item_id",
    text: str = "text",
    scoring: Bm25 = Bm25(),
    block_terms: int = 1 << 17,
) -> DataFrame:
    """Return each query's top `k` documents: `query_id`, 1-based `rank`, `doc_id` and `score` > 0.

    Each term counts once per query, and ties are broken by the smaller document id. Rows with the
    same id, which may be null, form one query with the terms of all their texts. A query with no
    match (e.g. a null or empty text, or an empty index) returns no rows. Other columns are ignored.

    The index is scanned once. Queries are joined to its posting lists in blocks of about
    `block_terms` terms.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    terms_df = materialize(query_terms(queries, id, text), "query-terms")
    postings = materialize(index.join(terms_df, "term", "left_semi"), "needed-lists")
    shard_tokens = aggregate(
        "counts", lit(0).cast("bigint"), lambda acc, count: acc + count
    )
    totals = F.count("*"), F.sum(size("counts")), F.sum(shard_tokens)
    num_shards, num_docs, num_tokens = (
        postings.filter(col("term") == ALL_DOCUMENTS_TERM).agg(*totals).first()
    )

    num_blocks = max(math.ceil(terms_df.count() / block_terms), 1)
    block = pmod(xxhash64("query_id"), lit(num_blocks)).alias("block")
    term_queries = terms_df.groupBy("term", block).agg(
        collect_list(struct("query_id")).alias("askers")
    )
    doc_freqs = postings.groupBy("term").agg(F.sum(size("counts")).alias("holders"))
    tiles = postings.join(
        materialize(term_queries.join(doc_freqs, "term"), "term-askers"), "term"
    )

    def search(tile: pa.Table) -> pa.Table:
        return _search_tile(tile, k, scoring, num_docs, num_tokens)

    # Fix the partition count, or AQE would coalesce this CPU-heavy stage because its input is small.
    parallelism = index.sparkSession.sparkContext.defaultParallelism
    tiles = tiles.repartition(
        max(num_shards * num_blocks // 2, parallelism), "shard", "block"
    )
    results = (
        StructType([terms_df.schema["query_id"]])
        .add("doc_id", "long")
        .add("score", "long")
    )
    results = tiles.groupBy("shard", "block").applyInArrow(search, results)
    # Spark also applies the rank limit before the shuffle, so each task sends k rows per query.
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "doc_id")
    )
    ranked = results.select("query_id", rank.alias("rank"), "doc_id", "score")
    return ranked.filter(col("rank") <= k)


def _build_shards(
    shard_bytes: int, chunks: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    buffer = []
    for chunk in chunks:
        buffer.append(chunk)
        if sum(batch.nbytes for batch in buffer) >= shard_bytes:
            yield from _build_shard_rows(buffer)
            buffer = []
    if buffer:
        yield from _build_shard_rows(buffer)


def _build_shard_rows(chunks: list[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield one shard's index rows. The shard id hashes its document ids and input position."""
    tokenized = (TokenizedTexts(chunk["text"]) for chunk in chunks)
    hashes, lengths = map(
        np.concatenate, zip(*[(batch.hashes, batch.counts) for batch in tokenized])
    )
    if not len(hashes):
        return
    ids = np.concatenate([chunk["id"].to_numpy() for chunk in chunks])
    ids = ids[lengths > 0]
    lengths = lengths[lengths > 0]
    shard_id = xxh3_64_intdigest(ids.tobytes(), chunks[0]["place"][0].as_py()) >> 1
    yield [shard_id], [ALL_DOCUMENTS_TERM], [None], [lengths], [ids]

    terms = pa.array(hashes.view(np.int64)).dictionary_encode()
    doc_idx = np.repeat(np.arange(len(ids), dtype=np.int32), lengths)
    term_idx, doc_idx, term_freqs = count_pairs(terms.indices.to_numpy(), doc_idx)
    sizes = np.bincount(term_idx)
    postings = lists(doc_idx, sizes), lists(term_freqs, sizes)
    yield np.full(len(sizes), shard_id), terms.dictionary, *postings, pa.nulls(
        len(sizes)
    )


def query_terms(queries: DataFrame, id: str, text: str) -> DataFrame:
    """Return the distinct (query, term) pairs, adding `ALL_DOCUMENTS_TERM` to every query."""

    def extract_terms(texts: pa.Array, ids: pa.Array) -> tuple:
        tokens = TokenizedTexts(texts)
        hashes = np.append(
            tokens.hashes.view(np.int64), np.full(len(ids), ALL_DOCUMENTS_TERM)
        )
        return ids.take(np.append(tokens.text_of, np.arange(len(ids)))), hashes

    rows = queries.select(text_of(text), column(id)).toDF("text", "query_id")
    schema = StructType([rows.schema["query_id"]]).add("term", "long")
    return map_chunks(rows, extract_terms, schema).distinct()


def _search_tile(
    tile: pa.Table, k: int, scoring: Bm25, num_docs: int, num_tokens: int
) -> pa.Table:
    """Return the top `k` documents in one shard for each query in one block."""
    is_doc_list = pc.equal(tile["term"], ALL_DOCUMENTS_TERM)
    doc_list = tile.filter(is_doc_list)
    tile = tile.filter(pc.invert(is_doc_list))
    weights = scoring.weights(tile["holders"].to_numpy(), num_docs)
    tile = tile.filter(weights > 0)
    weights = weights[weights > 0]

    sizes = pc.list_value_length(tile["docs"]).to_numpy()
    docs = _flatten_list_column(tile, "docs")
    norms = scoring.norms(
        _flatten_list_column(doc_list, "counts"), num_docs, num_tokens
    )
    impacts = scoring.impacts(
        np.repeat(weights, sizes), _flatten_list_column(tile, "counts"), norms[docs]
    )
    impact_lists = ImpactLists(
        _flatten_list_column(doc_list, "ids"), sizes, docs, impacts
    )

    term_queries = tile["askers"].combine_chunks()
    queries = pa.table(
        {
            "query_id": term_queries.flatten().field(0),
            "list": term_queries.value_parent_indices(),
        }
    )
    queries = queries.group_by("query_id", use_threads=False).aggregate(
        [("list", "list")]
    )
    rankings = [
        impact_lists.top(list_ids.values.to_numpy(), k)
        for list_ids in queries["list_list"]
    ]
    query_idx = np.repeat(
        np.arange(len(queries)), np.array([len(hits.ids) for hits in rankings], int)
    )
    return pa.table(
        {
            "query_id": queries["query_id"].take(query_idx),
            "doc_id": np.concatenate(
                [impact_lists.ids[:0], *[hits.ids for hits in rankings]]
            ),
            "score": np.concatenate([impacts[:0], *[hits.scores for hits in rankings]]),
        }
    )


def _flatten_list_column(table: pa.Table, name: str) -> np.ndarray:
    return pc.list_flatten(table[name]).to_numpy().astype(np.int64)
