"""A persistent inverted index that supports adding and removing documents.

Posting lists are bucketed by term, so a small batch of queries reads only a few buckets. Each update
is one atomic commit, and a search sees the snapshot before or after it. Weights are computed at
query time, so rankings always match those of an index rebuilt from the current documents.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, posexplode, xxhash64
from pyspark.sql.types import StructType

from waybill.llm.batches import column, lists, to_record_batch
from waybill.llm.lexical_search import (
    ALL_DOCUMENTS_TERM,
    INDEX_SCHEMA,
    Bm25,
    index_documents,
    query_terms,
    search_documents,
)
from waybill.sinks.versioned import VersionedTable
from waybill.workspace import materialize, scratch

NUM_BUCKETS = 64


@dataclass(frozen=True)
class StoredIndex:
    """An inverted index stored at `path`. It is empty until documents are added.

    Null, empty, long and duplicate rows are handled as in `index_documents` and `search_documents`.
    """

    spark: SparkSession
    path: str

    @cached_property
    def table(self) -> VersionedTable:
        """The posting list table. Use its `compact_recent` and `expire` to limit the file count."""
        schema = StructType.fromDDL(f"{INDEX_SCHEMA}, bucket int")
        return VersionedTable(self.spark, self.path, schema, partition_by=("bucket",))

    def add(
        self, docs_df: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> None:
        """Append documents without reading the existing index. Documents are not deduplicated."""
        with scratch(self.spark), self.table.transaction("add") as table:
            # Materialize before the shuffle, since a retried task may produce different shards.
            postings_df = materialize(
                index_documents(docs_df, id_col, text_col), "added-lists"
            )
            # Salt shard ids: they derive from document ids, which an earlier append may have used.
            salted_shard = xxhash64("shard", lit(uuid.uuid4().hex))
            table.write(
                postings_df.withColumns({"shard": salted_shard, "bucket": _bucket()}),
                "append",
            )

    def remove(self, docs_df: DataFrame, id_col: str = "doc_id") -> None:
        """Delete all documents with the given ids. This rewrites the whole index, so batch
        deletions. Raises `ConflictError` if the index is modified concurrently."""
        with scratch(self.spark), self.table.transaction("remove") as table:
            remaining_df = remove_documents(
                table.read().drop("bucket"), docs_df, id_col
            )
            table.rewrite(
                remaining_df.withColumn("bucket", _bucket()), table.stored_partitions()
            )

    def lists_for(
        self, queries_df: DataFrame, id_col: str = "item_id", text_col: str = "text"
    ) -> DataFrame:
        """Read the buckets containing the query terms. No other files are listed or opened."""
        snapshot = self.table.pinned()
        terms_df = query_terms(queries_df, id_col, text_col)
        return snapshot.read(snapshot.partitions_of(terms_df.select(_bucket()))).drop(
            "bucket"
        )

    def search(
        self,
        queries_df: DataFrame,
        k: int = 10,
        id_col: str = "item_id",
        text_col: str = "text",
        scoring: Bm25 = Bm25(),
    ) -> DataFrame:
        """Return the top `k` documents per query as `query_id`, `rank`, `doc_id` and `score`."""
        return search_documents(
            self.lists_for(queries_df, id_col, text_col),
            queries_df,
            k,
            id_col,
            text_col,
            scoring,
        )


def remove_documents(
    index_df: DataFrame, docs_df: DataFrame, id_col: str = "doc_id"
) -> DataFrame:
    """Remove the given document ids from the index, using only its posting lists and no source text.

    Null, unknown and duplicate ids are harmless. Only affected shards are processed in Python, one
    at a time, and a shard with no remaining documents is dropped.
    """
    indexed_docs_df = index_df.filter(col("term") == ALL_DOCUMENTS_TERM)
    indexed_docs_df = indexed_docs_df.select(
        "shard", posexplode("ids").alias("number", "id")
    )
    deletes_df = indexed_docs_df.join(
        docs_df.select(column(id_col).cast("bigint").alias("id")), "id", "left_semi"
    )
    deletes_df = materialize(deletes_df.select("shard", "number"), "leaving")
    affected_shards_df = materialize(
        deletes_df.select("shard").distinct(), "losing-shards"
    )
    affected_groups = index_df.join(affected_shards_df, "shard", "left_semi").groupBy(
        "shard"
    )
    pruned_df = affected_groups.cogroup(deletes_df.groupBy("shard")).applyInArrow(
        _prune_shard, INDEX_SCHEMA
    )
    return index_df.join(affected_shards_df, "shard", "left_anti").unionByName(
        pruned_df
    )


def _prune_shard(shard: pa.Table, leaving: pa.Table) -> pa.Table:
    """Drop the documents in `leaving` from one shard and renumber the remaining ones from 0."""
    is_corpus_row = pc.equal(shard["term"], ALL_DOCUMENTS_TERM)
    corpus_row = shard.filter(is_corpus_row)
    term_rows = shard.filter(pc.invert(is_corpus_row))
    ids, lengths = [
        pc.list_flatten(corpus_row[name]).to_numpy() for name in ("ids", "counts")
    ]
    keep_doc = np.ones(len(ids), np.bool_)
    keep_doc[leaving["number"].to_numpy()] = False
    if not keep_doc.any():
        return shard[:0]

    docs, counts = [term_rows[name].combine_chunks() for name in ("docs", "counts")]
    doc_indices = docs.flatten().to_numpy()
    keep_posting = keep_doc[doc_indices]
    sizes = np.bincount(
        docs.value_parent_indices().to_numpy()[keep_posting], minlength=len(term_rows)
    )
    postings = (keep_doc.cumsum() - 1)[
        doc_indices[keep_posting]
    ], counts.flatten().filter(keep_posting)
    shard_id = shard["shard"][0].as_py()
    terms = term_rows["term"].to_numpy()
    postings = [lists(values, sizes) for values in postings]
    term_batch = np.full(len(terms), shard_id), terms, *postings, pa.nulls(len(terms))
    corpus_batch = (
        [shard_id],
        [ALL_DOCUMENTS_TERM],
        [None],
        [lengths[keep_doc]],
        [ids[keep_doc]],
    )
    term_batch = to_record_batch(term_batch, shard.schema)
    corpus_batch = to_record_batch(corpus_batch, shard.schema)
    return pa.Table.from_batches([corpus_batch, term_batch.filter(sizes > 0)])


def _bucket() -> Column:
    return pmod("term", lit(NUM_BUCKETS)).cast("int").alias("bucket")
