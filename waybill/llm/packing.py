"""Pack lexically similar documents into fixed-length training sequences.

Based on Zhao et al., "Analysing the Impact of Sequence Composition on Language Model Pre-Training"
(2024). Documents are hash-partitioned into shards, so duplicates and sources do not cause skew,
and each shard gets a BM25 index built with corpus-wide term statistics. A window starts with a
seed document and is filled with the seed's highest-scoring unused neighbours. The document that
overflows it is split and seeds the next window, so only the last sequence of a shard is padded.

The texts are shuffled once, and each shard is tokenized, indexed and packed in a single task.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    array_sort,
    col,
    collect_list,
    concat,
    flatten,
    lit,
    octet_length,
    pmod,
    size,
    struct,
    xxhash64,
)

from waybill.llm.batches import (
    to_binary_array,
    column,
    lists,
    map_groups,
    map_partitions,
    spread,
    text_of,
)
from waybill.llm.fragments import FragmentEncoder, split_into_fragments, read_tokenizer
from waybill.llm.words import TokenizedTexts, count_pairs

PIECE_SCHEMA = (
    "id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, "
    "seed_id bigint, score double"
)
# Document frequencies are counted in this many hash buckets, regardless of corpus size.
TERM_BUCKETS = 1 << 20
# Per-document overhead added to the text size, which bounds the number of documents per shard.
DOCUMENT_BYTES = 512
# A sequence id is the shard number followed by this many bits for the index within the shard.
SEQUENCE_BITS = 32
K1, B = 1.2, 0.75
# Impact scores are stored as integer thousandths so that ties compare exactly equal.
FIXED_POINT_SCALE = 1000
MAX_DENSE_LISTS = 512


@dataclass(frozen=True)
class RetrievalPacking:
    """Pack documents into sequences of `window` tokens.

    Texts are encoded with the byte-level `tokenizers` file at `tokenizer_path`. Each document ends
    with `end_id`, and each of its tokens belongs to exactly one piece. A null or empty text encodes
    to `end_id` alone. A text longer than the window spans as many sequences as needed. Ties between
    neighbours, including those with no shared terms, are broken by ascending id, nulls last. Rows
    with the same id and text are deduplicated. Other columns are ignored, and empty input produces
    no pieces.
    """

    tokenizer_path: str
    window: int = 2048
    end_id: int = 1
    id: str = "doc_id"
    text: str = "text"
    shard_bytes: int = 6 << 20

    def __post_init__(self) -> None:
        if self.window < 1:
            raise ValueError(f"a window must hold an id, not {self.window}")

    def pieces(self, docs_df: DataFrame, packed: bool = False) -> DataFrame:
        """Return one row per piece: the document id, `start` in the document, `length`,
        `doc_tokens`, `sequence_id`, `offset` in the sequence, `seed_id`, `score` and `token_ids`.

        `score` is the document's BM25 score for the terms of the sequence's seed, or null for the
        seed itself. With `packed`, `token_ids` is one binary value of little-endian uint32s.
        """
        sc = docs_df.sparkSession.sparkContext
        tokenizer_json = read_tokenizer(self.tokenizer_path)
        texts_df = docs_df.select(
            column(self.id).cast("bigint"), text_of(self.text)
        ).toDF("id", "text")
        total_bytes = F.sum(octet_length("text") + DOCUMENT_BYTES).alias("weight")
        id_stats_df = texts_df.groupBy("id").agg(
            total_bytes, F.count("*").alias("rows")
        )
        total_bytes, has_duplicate_ids = id_stats_df.agg(
            F.sum("weight"), F.max("rows") > 1
        ).first()
        # Unique ids imply unique rows, so the deduplication shuffle can be skipped.
        texts_df = texts_df.distinct() if has_duplicate_ids else texts_df
        broadcast_state = sc.broadcast(
            {"tokenizer": tokenizer_json, **_compute_corpus_statistics(texts_df)}
        )

        def pack_shard(shard: pa.Table) -> tuple:
            # Store the encoder in the broadcast value so that a worker's tasks share its cache.
            state = broadcast_state.value
            if "encoder" not in state:
                state["encoder"] = FragmentEncoder(state["tokenizer"])
            return self._pack_shard(shard, state, packed)

        num_shards = max(math.ceil((total_bytes or 0) / self.shard_bytes), 1)
        shard_id = pmod(xxhash64("id", "text"), lit(num_shards)).cast("int")
        # Assign shards round-robin. Hashing would give some tasks several times their share.
        num_partitions = min(
            max(math.ceil(num_shards / 2), 4 * sc.defaultParallelism), num_shards
        )
        sharded_df = texts_df.withColumn("shard", shard_id).repartitionById(
            num_partitions, "shard"
        )
        schema = f"{PIECE_SCHEMA}, token_ids {'binary' if packed else 'array<int>'}"
        return map_groups(
            sharded_df.groupBy("shard"), pack_shard, schema
        ).withColumnRenamed("id", self.id)

    def sequences(self, docs_df: DataFrame, pad_id: int = 0) -> DataFrame:
        """Return one row per sequence: `sequence_id`, `token_ids` padded to the window, and the
        ordered `doc_ids` and `lengths` of its pieces, for building attention masks."""
        grouped_pieces = (
            self.pieces(docs_df).withColumnRenamed(self.id, "id").groupBy("sequence_id")
        )
        piece = struct("offset", "id", "length", "token_ids")
        token_ids = flatten("pieces.token_ids")
        padding = array_repeat(lit(pad_id), self.window - size(token_ids))
        return grouped_pieces.agg(
            array_sort(collect_list(piece)).alias("pieces")
        ).select(
            "sequence_id",
            concat(token_ids, padding).alias("token_ids"),
            col("pieces.id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
        )

    def _pack_shard(self, shard: pa.Table, state: dict, packed: bool) -> tuple:
        shard = shard.sort_by([("id", "ascending"), ("text", "ascending")])
        doc_ids = shard["id"].combine_chunks()
        fragments, fragment_offsets = split_into_fragments(
            shard["text"].combine_chunks()
        )
        tokens = state["encoder"].encode(fragments.dictionary).take(fragments.indices)
        doc_offsets = tokens.offsets.to_numpy()[fragment_offsets]
        tokens = np.insert(tokens.values.to_numpy(), doc_offsets[1:], self.end_id)
        doc_sizes = np.diff(doc_offsets) + 1

        index = NeighbourIndex(
            *_build_bm25_postings(fragments, fragment_offsets, state), len(doc_ids)
        )
        doc_idx, start, length, seed_idx, score = fill_windows(
            doc_sizes, index.scores, self.window
        )
        sequence_id, offset = np.divmod(length.cumsum() - length, self.window)
        sequence_id += shard["shard"][0].as_py() << SEQUENCE_BITS

        piece_starts = (doc_sizes.cumsum() - doc_sizes)[doc_idx] + start
        tokens = np.concatenate(
            [tokens[pos : pos + count] for pos, count in zip(piece_starts, length)]
        )
        token_ids = (
            to_binary_array(
                tokens.astype("<i4", copy=False), 4 * np.append(0, length.cumsum())
            )
            if packed
            else lists(tokens, length)
        )
        seed_columns = doc_ids.take(seed_idx), pa.array(
            score / FIXED_POINT_SCALE, mask=doc_idx == seed_idx
        )
        return (
            doc_ids.take(doc_idx),
            start,
            length,
            doc_sizes[doc_idx],
            sequence_id,
            offset,
            *seed_columns,
            token_ids,
        )


class NeighbourIndex:
    """Inverted index that scores all documents against the terms of a seed document.

    Postings are sorted by term, then document. The longest posting lists are stored as rows of a
    dense matrix, which is faster to sum.
    """

    def __init__(
        self,
        term_idx: np.ndarray,
        doc_idx: np.ndarray,
        impacts: np.ndarray,
        num_docs: int,
    ) -> None:
        doc_freqs = np.bincount(term_idx)
        dense_terms = np.argsort(-doc_freqs)[:MAX_DENSE_LISTS]
        term_to_row = np.full(len(doc_freqs), -1, np.int32)
        term_to_row[dense_terms] = np.arange(len(dense_terms))
        is_dense = term_to_row[term_idx] >= 0
        self.rows = np.zeros((len(dense_terms), num_docs), np.int32)
        self.rows[term_to_row[term_idx[is_dense]], doc_idx[is_dense]] = impacts[
            is_dense
        ]
        self.rows_of = _split_by_document(
            term_to_row[term_idx[is_dense]], doc_idx[is_dense], num_docs
        )

        # Skip terms that occur in only one document, since they cannot match a neighbour.
        is_sparse = ~is_dense & (doc_freqs[term_idx] > 1)
        self.docs = doc_idx[is_sparse]
        self.impacts = impacts[is_sparse]
        self.sizes = np.bincount(term_idx[is_sparse])
        self.starts = self.sizes.cumsum() - self.sizes
        self.terms_of = _split_by_document(term_idx[is_sparse], self.docs, num_docs)

    def scores(self, seed_idx: int) -> np.ndarray:
        """Return every other document's impact scores summed over all of the seed's terms."""
        terms = self.terms_of[seed_idx]
        postings = spread(self.starts[terms], self.sizes[terms])
        sparse_scores = np.bincount(
            self.docs[postings], self.impacts[postings], self.rows.shape[1]
        )
        return sparse_scores + self.rows[self.rows_of[seed_idx]].sum(
            axis=0, dtype=np.int32
        )


def fill_windows(doc_sizes: np.ndarray, score_fn: Callable, window: int) -> np.ndarray:
    """Return the document index, start, length, seed and score of each piece, in packing order.

    A window that does not continue a split document is seeded with the first unused document.
    """
    is_used = np.zeros(len(doc_sizes), np.bool_)
    doc_sizes = doc_sizes.tolist()
    pieces = []
    remaining = window
    seed_idx = None
    scores = None
    for _ in doc_sizes:
        if remaining == window:
            doc_idx = seed_idx = int(is_used.argmin())
            score, scores = 0, None
        else:
            if scores is None:
                scores = np.where(is_used, -1, score_fn(seed_idx))
            doc_idx = int(scores.argmax())
            score, scores[doc_idx] = int(scores[doc_idx]), -1
        is_used[doc_idx], start = True, 0
        while start < doc_sizes[doc_idx]:
            if start:
                seed_idx, scores = doc_idx, None
            length = min(doc_sizes[doc_idx] - start, remaining)
            pieces.append((doc_idx, start, length, seed_idx, score))
            start = start + length
            remaining = remaining - length or window
    return np.array(pieces, np.int64).reshape(-1, 5).T


def _compute_corpus_statistics(texts_df: DataFrame) -> dict:
    """Compute the IDF of each term bucket and the mean document length in words."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        counts = np.zeros(TERM_BUCKETS + 2, np.int64)
        for batch in batches:
            words = TokenizedTexts(batch["text"])
            np.add.at(
                counts, count_pairs(_to_term_buckets(words.hashes), words.text_of)[0], 1
            )
            counts[TERM_BUCKETS:] += len(batch), len(words.hashes)
        yield np.flatnonzero(counts), counts[counts > 0]

    partial_counts_df = map_partitions(
        texts_df.select("text"), count_terms, "slot int, count bigint"
    )
    totals = (
        partial_counts_df.groupBy("slot").agg(F.sum("count").alias("count")).toArrow()
    )
    counts = np.zeros(TERM_BUCKETS + 2)
    counts[totals["slot"].to_numpy()] = totals["count"].to_numpy()
    doc_freqs, (num_docs, num_words) = counts[:TERM_BUCKETS], counts[TERM_BUCKETS:]
    idf = np.log((num_docs + 1) / (doc_freqs + 0.5))
    return {"idf": idf, "mean_words": num_words / num_docs if num_words else 1.0}


def _build_bm25_postings(
    fragments: pa.DictionaryArray, fragment_offsets: np.ndarray, corpus_stats: dict
) -> tuple:
    """Return the term, document and impact score of each posting. Words never span fragments, so
    only the distinct fragments need to be tokenized."""
    words = TokenizedTexts(fragments.dictionary)
    terms = pa.array(words.hashes).dictionary_encode()
    fragment_terms = lists(terms.indices, words.counts).take(fragments.indices)
    doc_lengths = np.diff(fragment_terms.offsets.to_numpy()[fragment_offsets])
    doc_idx = np.repeat(np.arange(len(doc_lengths), dtype=np.int32), doc_lengths)
    term_idx, doc_idx, tf = count_pairs(fragment_terms.values.to_numpy(), doc_idx)
    weights = (
        FIXED_POINT_SCALE
        * (K1 + 1)
        * corpus_stats["idf"][_to_term_buckets(terms.dictionary.to_numpy())]
    )
    norms = K1 * (1 - B + B * doc_lengths / corpus_stats["mean_words"])
    return (
        term_idx,
        doc_idx,
        np.rint(weights[term_idx] * tf / (tf + norms[doc_idx])).astype(np.int32),
    )


def _to_term_buckets(hashes: np.ndarray) -> np.ndarray:
    return (hashes & np.uint64(TERM_BUCKETS - 1)).view(np.int64)


def _split_by_document(
    values: np.ndarray, doc_idx: np.ndarray, num_docs: int
) -> list[np.ndarray]:
    doc_idx, values, _ = count_pairs(doc_idx, values)
    return np.split(
        values, doc_idx.searchsorted(np.arange(1, num_docs, dtype=doc_idx.dtype))
    )
