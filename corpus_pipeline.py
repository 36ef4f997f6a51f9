"""From raw documents to training tokens: filter, deduplicate, decontaminate, tokenize.

Each stage takes `(spark, docs, data_dir)` and processes the full output of the previous stage. All
but the last return the columns of `docs`. Every stage reads texts without truncation, handles
duplicate rows consistently, passes extra columns through regardless of name, and returns no rows
for empty input.
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, raise_error, size, when

from waybill.llm.batches import pack_rows, use_small_batches
from waybill.llm.decontamination import drop_contaminated
from waybill.llm.jaccard import JaccardJoin
from waybill.llm.line_dedup import LineDeduplicator
from waybill.llm.queries import load_default_ranks
from waybill.llm.tokens import encode_and_decode
from waybill.llm.toxicity import filter_toxic_docs, fit_toxicity
from waybill.sources.tables import read_table
from waybill.workspace import materialize_step, release


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents classified as toxic, scoring the full text regardless of length.

    Null and empty texts are scored as having no evidence. An empty `labels` table keeps all rows.
    """
    use_small_batches(spark)
    return filter_toxic_docs(
        docs, fit_toxicity(docs, read_table(spark, data_dir, "labels"))
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove line blocks that appear in an earlier document, and drop documents this leaves empty.

    A near duplicate that loses lines is dropped entirely, because the next stage could not match
    the remaining text. Null and empty texts are unchanged, long texts are aligned in full, and
    empty input gives empty output. `n_chars` is recomputed if present.
    """
    use_small_batches(spark)
    deduped_df = LineDeduplicator().apply(
        docs, drop_emptied=True, copy_percent=JaccardJoin.percent
    )
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate group, comparing all shingles of the full text.

    Null texts and texts without words are always kept. Empty input gives empty output.
    """
    use_small_batches(spark)
    return JaccardJoin().keep_one(docs)


def remove_contaminated(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from a benchmark item anywhere in their text.

    Null and empty texts never match. An empty `benchmark` table keeps all rows.
    """
    use_small_batches(spark)
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add `token_ids`, `n_tokens`, and `round_trips` (whether decoding reproduces the text).

    Existing columns with those names are replaced. A failed round trip fails the job so that bad
    token ids never reach training. Null text is treated as empty and has no tokens. Long texts are
    encoded in full, duplicate rows are encoded independently, and empty input gives empty output.
    """
    use_small_batches(spark)
    encoded_df = encode_and_decode(pack_rows(docs, "text"), load_default_ranks())
    round_trips = col("decoded") == coalesce("text", lit(""))
    round_trip_error = raise_error("a document's token ids do not decode to its text")
    token_cols = {
        "token_ids": when(round_trips, col("token_ids")).otherwise(round_trip_error),
        "n_tokens": size("token_ids").cast("bigint"),
        "round_trips": round_trips,
    }
    passthrough_cols = [
        col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() not in token_cols
    ]
    return encoded_df.select(
        *passthrough_cols, *[expr.alias(name) for name, expr in token_cols.items()]
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `data_dir` and return the tokenized corpus.

    Each stage's output is materialized as Parquet in the shared directory and read back by the
    next, so losing an executor only recomputes part of one stage. A stage's materialized input and
    intermediate results are deleted once its output is written.
    """
    docs = read_table(spark, data_dir, "documents")
    materialized_dfs = []
    for name, stage in STAGES:
        docs = materialize_step(spark, partial(stage, spark, docs, data_dir), name)
        release(*materialized_dfs)
        materialized_dfs = [docs]
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir")
    parser.add_argument("output", help="a new folder for the tokenized corpus")
    arguments = parser.parse_args()
    session = SparkSession.builder.appName("waybill corpus").getOrCreate()
    run(session, arguments.data_dir).write.parquet(arguments.output)
