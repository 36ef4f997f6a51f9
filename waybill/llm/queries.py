"""Queries that run the training-data operators on the full tables in a data directory.

Large results, such as token ids, are reported as counts and digests that are easy to compare
between runs. The operators themselves return the full results.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    sha2,
    size,
    transform,
)

from waybill.llm.batches import use_small_batches
from waybill.llm.decontamination import find_contamination
from waybill.llm.jaccard import JaccardJoin
from waybill.llm.languages import fit_dictionaries, identify_language
from waybill.llm.lexical_search import index_documents, search_documents
from waybill.llm.license_templates import PHRASE_TEMPLATES
from waybill.llm.licenses import scan_licenses
from waybill.llm.line_dedup import LineDeduplicator
from waybill.llm.neighbours import build_index, search_index
from waybill.llm.packing import RetrievalPacking
from waybill.llm.personal_data import PII_TYPES, PiiDetector
from waybill.llm.sharding import shard_rows
from waybill.llm.tokens import read_ranks, encode_and_decode
from waybill.llm.toxicity import DEFAULT_THRESHOLD, fit_toxicity, score_toxicity
from waybill.llm.vector_codes import encode_vectors, fit_codebooks
from waybill.sources.tables import read_table
from waybill.workspace import materialize, new_scratch_path

VOCABULARY = "byte_bpe_50k.tiktoken"
TOKENIZER = "byte_bpe_50k.json"
NUM_SHARDS = 16


def load_default_ranks(tokenizer_dir: str | None = None) -> dict[bytes, int]:
    """Load the default vocabulary from `tokenizer_dir`, falling back to $TOKENIZER_DIR."""
    return read_ranks(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY)
    )


def is_in_fold(fold: int, num_folds: int) -> Column:
    """Return whether a row is in the given fold, based only on a hash of its `doc_id`."""
    return crc32(col("doc_id").cast("string")) % num_folds == fold


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten nearest neighbours of every hundredth vector, excluding the vector itself."""
    vectors_df = read_table(spark, data_dir, "embeddings")
    index_df = materialize(build_index(vectors_df), "graph-index")
    return search_index(index_df, vectors_df.filter(col("vec_id") % 100 == 0), k=10)


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    encoded_df = encode_and_decode(
        _read_texts(spark, data_dir), load_default_ranks(), packed=True
    )
    return encoded_df.select(
        "doc_id",
        (length("token_ids") / 4).cast("bigint").alias("n_tokens"),
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's well-formed identifier counts by type, and all PII span offsets."""

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    def count_base_spans(kind: str) -> Column:
        return size(F.filter("base", lambda span: span.kind == kind)).cast("bigint")

    spans_df = PiiDetector().find(_read_texts(spark, data_dir))
    return spans_df.withColumn(
        "base", F.filter("spans", lambda span: span.base)
    ).select(
        "doc_id",
        *[count_base_spans(kind).alias(f"n_{kind}") for kind in PII_TYPES],
        sha2(format_spans(col("base")), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, training on two thirds of the labels."""
    docs_df = _read_texts(spark, data_dir)
    is_held_out = is_in_fold(1, 3)
    model = fit_toxicity(
        docs_df, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    return score_toxicity(docs_df, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (col("score") >= DEFAULT_THRESHOLD).cast("int").alias("predicted"),
        col("evidence.id").alias("nearest_examples"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove blocks of lines that occur in an earlier document, and report the removed lines."""
    return LineDeduplicator().report(_read_texts(spark, data_dir))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on four fifths of the documents.

    `rejected` flags documents that have no letters or too small a margin to be reliable.
    """
    docs_df = _read_documents(spark, data_dir)
    is_held_out = is_in_fold(0, 5)
    dictionaries = fit_dictionaries(docs_df.filter(~is_held_out))
    return identify_language(docs_df.select("doc_id", "text"), dictionaries).select(
        "doc_id",
        is_held_out.alias("held_out"),
        col("best_language").alias("lang_pred"),
        "score",
        "margin",
        (col("language") == "und").alias("rejected"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many of each document's words overlap benchmark passages, and from which items."""
    contamination_df = find_contamination(
        _read_texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("bigint").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards balanced by bytes; `slot` is the position within the shard."""
    text_bytes = coalesce("text", lit("")).cast("binary")
    sizes_df = _read_texts(spark, data_dir).select(
        "doc_id",
        (length(text_bytes).cast("bigint") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
    )
    sizes_df = materialize(sizes_df, "sizes")
    sharded_df = shard_rows(
        sizes_df, "doc_id", "size", NUM_SHARDS, new_scratch_path(spark, "slot-map")
    )
    return sharded_df.select(
        *sizes_df.columns,
        lit("bytes").alias("law"),
        "shard",
        col("position").alias("slot"),
        lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        "map_version",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components by 5-word shingle Jaccard similarity >= 0.75."""
    return JaccardJoin().groups(_read_texts(spark, data_dir))


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's key phrase positions and the labels of all its license matches."""

    def join_labels(spans_col: str) -> Column:
        return array_join(array_sort(array_distinct(col(spans_col)["label"])), ",")

    findings_df = scan_licenses(_read_texts(spark, data_dir))
    findings_df = findings_df.withColumn(
        "base", F.filter("spans", lambda span: span.template < len(PHRASE_TEMPLATES))
    )
    return findings_df.select(
        "doc_id",
        "n_words",
        size("base").cast("bigint").alias("n_base"),
        array_min("base.first_word").alias("first_word"),
        array_max("base.first_word").alias("last_word"),
        join_labels("base").alias("base_labels"),
        join_labels("spans").alias("labels"),
        coalesce(array_max("spans.similarity"), lit(0.0)).alias("score"),
    )


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten documents by BM25 score for each benchmark item."""
    index = index_documents(_read_texts(spark, data_dir))
    results_df = search_documents(index, read_table(spark, data_dir, "benchmark"), k=10)
    return results_df.withColumnRenamed("query_id", "item_id")


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize each embedding to eight codebook entries, with the error per vector and label."""
    vectors_df = read_table(spark, data_dir, "embeddings")
    codebooks = fit_codebooks(vectors_df)
    encoded_df = encode_vectors(vectors_df, codebooks).select(
        "vec_id", "label", "code", "error"
    )
    encoded_df = materialize(encoded_df.dropna(subset="code"), "vector-codes")
    label_errors_df = encoded_df.groupBy(col("label").alias("of")).agg(
        F.sum("error").alias("label_error")
    )
    label_errors_df = materialize(label_errors_df, "label-errors")
    digest = hashlib.sha256(
        ",".join(map(str, codebooks.entries.flat)).encode()
    ).hexdigest()
    return encoded_df.join(label_errors_df, col("label").eqNullSafe(col("of"))).select(
        "vec_id",
        lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        lit(digest).alias("codebooks_sha256"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack similar documents into 2,048-token sequences and return the position of each piece."""
    packer = RetrievalPacking(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
    return packer.pieces(_read_texts(spark, data_dir), packed=True).select(
        "doc_id",
        "start",
        "length",
        crc32("token_ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "seed_id",
        "score",
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_documents(spark, data_dir).select("doc_id", "text")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    use_small_batches(spark)
    return read_table(spark, data_dir, "documents")
