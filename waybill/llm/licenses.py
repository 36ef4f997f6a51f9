"""License detection by diagonal voting, using only built-in DataFrame functions.

Each word n-gram of a document is joined to the template n-grams by hash. A match votes for a
diagonal: its position in the document minus its position in the template. All matches from an exact
copy fall on one diagonal, and inserted or deleted words shift later matches to a neighbouring one.
Neighbouring diagonals are merged into a band. Within a band, a candidate span runs from a diagonal
that starts the template to one that ends it, and is verified by its edit distance to the template.
A spurious match, caused by a few template words repeated nearby, therefore cannot extend a span.

Texts are scanned once and never shuffled. Only the matches and their context words are shuffled.
"""

from __future__ import annotations

import json
import re
import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_position,
    array_sort,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    desc,
    explode,
    explode_outer,
    flatten,
    from_json,
    get,
    greatest,
    inline,
    lag,
    least,
    levenshtein,
    lit,
    lpad,
    posexplode_outer,
    regexp_extract_all,
    row_number,
    sequence,
    size,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from waybill.llm.batches import column, evaluate_once, text_of
from waybill.llm.license_templates import (
    LICENSE_TEMPLATES,
    NOTICE_TEMPLATES,
    PHRASE_TEMPLATES,
    LicenseTemplate,
)

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
LOWERCASE_MAPPING = string.ascii_uppercase, string.ascii_lowercase
NGRAM_WORDS = 3
# Each match also includes the words after its n-gram, to fill the gaps that edits leave in a span.
CONTEXT_WORDS = NGRAM_WORDS + 3
MAX_TEMPLATE_WORDS = 200_000
# For edit distance, each distinct template word is encoded as one character in this range.
FIRST_LETTER, MAX_LETTERS = 0x4E00, 20_000
DOCUMENT_KEYS = ["id", "version"]
# Template index, word count, and maximum number of edits allowed in a matching span.
TEMPLATE_COLUMNS = ["template", "length", "edits"]


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = PHRASE_TEMPLATES
    + NOTICE_TEMPLATES
    + LICENSE_TEMPLATES,
    id: str = "doc_id",
    text: str = "text",
    max_shift: int = 4,
    min_similarity: float = 0.85,
) -> DataFrame:
    """Return each document's id, `n_words`, and matching license `spans` sorted by position.

    A span has `first_word`, `end_word` (exclusive), `template` (its index in `templates`), `label`
    and `similarity`: 1 minus the word-level edit distance divided by the longer length. Diagonals
    at most `max_shift` apart are merged, and spans below `min_similarity` are dropped. Words are
    runs of digits, letters and non-ASCII characters, with A-Z lower-cased.

    Among overlapping spans of one template, the most similar is kept, with ties broken by earliest
    position. Exact matches are always kept. A null or empty text has no words or spans, and long
    texts are not truncated. Rows with the same id, which may be null, and the same text are
    deduplicated. Other columns are ignored, and an empty input returns no rows.
    """
    tables = _build_template_tables(docs.sparkSession, templates, min_similarity)
    ngrams, encoded_templates, widths, max_edits = tables
    matches = _match_ngrams(
        docs.select(column(id), text_of(text)).toDF("id", "text"), ngrams, widths
    )
    spans = _spans(_aggregate_diagonals(matches, max_shift), max_edits)
    spans = spans.join(broadcast(encoded_templates), "template", "left")
    spans = spans.withColumn("similarity", _compute_similarity())
    is_match = col("similarity") >= when(col("edits") == 0, 1.0).otherwise(
        min_similarity
    )
    span = struct("first_word", "end_word", "template", "label", "similarity")
    spans = spans.select(
        *DOCUMENT_KEYS, "n_words", "template", when(is_match, span).alias("span")
    )
    results = _suppress_overlapping_spans(spans).groupBy(*DOCUMENT_KEYS, "n_words")
    results = results.agg(array_sort(collect_set("span")))
    return results.drop("version").toDF(id, "n_words", "spans")


def _match_ngrams(docs: DataFrame, ngrams: DataFrame, widths: list[int]) -> DataFrame:
    """Return one row per n-gram match, plus null-template rows so that no document is dropped."""
    words = regexp_extract_all(
        translate("text", *LOWERCASE_MAPPING), lit(WORD_PATTERN), 0
    )
    docs = docs.select("id", xxhash64("text").alias("version"), words.alias("words"))
    shifted = [
        F.slice("words", i + 1, size("words")).alias(f"w{i}")
        for i in range(CONTEXT_WORDS)
    ]
    positions = docs.select(
        *DOCUMENT_KEYS,
        size("words").cast("bigint").alias("n_words"),
        posexplode_outer(arrays_zip(*shifted)).alias("at", "next"),
    )
    context = [col("next")[f"w{i}"] for i in range(CONTEXT_WORDS)]
    hashes = array(*[xxhash64(lit(width), *context[:width]) for width in widths])
    joined = positions.withColumn("hash", explode(hashes)).join(
        broadcast(ngrams), "hash", "left"
    )
    matches = joined.filter(col("template").isNotNull() | (coalesce("at", lit(0)) == 0))
    return matches.select(
        *DOCUMENT_KEYS,
        "n_words",
        *TEMPLATE_COLUMNS,
        "width",
        col("at").cast("bigint").alias("at"),
        (col("at") - col("template_at")).alias("diagonal"),
        array(*context).alias("words"),
    ).repartition(*DOCUMENT_KEYS)


def _aggregate_diagonals(matches: DataFrame, max_shift: int) -> DataFrame:
    """Return each diagonal's word range, its context words, and the `band` it belongs to."""
    context_words = transform(
        "words", lambda word, i: struct((col("at") + i).alias("at"), word.alias("word"))
    )
    diagonals = matches.groupBy(
        *DOCUMENT_KEYS, "n_words", *TEMPLATE_COLUMNS, "diagonal"
    ).agg(
        F.min("at").alias("first_word"),
        F.max(col("at") + col("width")).alias("end_word"),
        array_distinct(flatten(collect_set(context_words))).alias("words"),
    )
    window = Window.partitionBy(*DOCUMENT_KEYS, "template").orderBy("diagonal")
    shift = col("diagonal") - lag("diagonal").over(window)
    is_same_band = shift <= least("edits", lit(max_shift))
    diagonals = diagonals.withColumn("opens", when(is_same_band, 0).otherwise(1))
    return diagonals.withColumn("band", F.sum("opens").over(window))


def _spans(diagonals: DataFrame, max_edits: int) -> DataFrame:
    """Pair each diagonal with every `end_word` within its template's edit budget, or with null.

    Each template word before the first match or after the last costs one edit, as does each unit of
    shift between the two diagonals. `words` holds the context words of all diagonals in range.
    """
    band_window = Window.partitionBy(*DOCUMENT_KEYS, "template", "band").orderBy(
        "diagonal"
    )
    nearby = collect_list(struct("diagonal", "end_word", "words"))
    spans = diagonals.withColumn(
        "nearby", nearby.over(band_window.rangeBetween(-max_edits, max_edits))
    )
    prefix_edits = col("first_word") - col("diagonal")

    def is_valid_end(other: Column) -> Column:
        suffix_edits = col("length") - (other.end_word - other.diagonal)
        edits = prefix_edits + F.abs(other.diagonal - col("diagonal")) + suffix_edits
        return (edits <= col("edits")) & (other.end_word > col("first_word"))

    ends = explode_outer(F.filter("nearby", is_valid_end)["end_word"])
    return spans.withColumn("words", flatten("nearby.words")).withColumn(
        "end_word", ends
    )


def _compute_similarity() -> Column:
    """Compute a span's Levenshtein similarity to its template, encoding each word as one character.

    A word that is not in any match's context is treated as absent from the template.
    """
    start = col("first_word")
    end = col("end_word")

    def encode_span(span_words: Column) -> Column:
        def encode_word(word: Column, i: Column) -> Column:
            gap = word["at"] - coalesce(get(span_words, i - 1)["at"] + 1, start)
            char = get(
                "letters", array_position("vocabulary", word["word"]).cast("int") - 1
            )
            return lpad(coalesce(char, lit("?")), gap.cast("int") + 1, "?")

        return array_join(transform(span_words, encode_word), "")

    span_words = F.filter(
        "words", lambda word: (word["at"] >= start) & (word["at"] < end)
    )
    distance = levenshtein(
        evaluate_once(array_sort(array_distinct(span_words)), encode_span), "spelling"
    )
    return when(end.isNotNull(), 1 - distance / greatest(end - start, "length"))


def _suppress_overlapping_spans(spans: DataFrame) -> DataFrame:
    """Null out each inexact `span` that is not the best in its group of overlapping spans."""
    window = Window.partitionBy(*DOCUMENT_KEYS, "template").orderBy("span")
    prev_max_end = F.max("span.end_word").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    spans = spans.withColumn(
        "opens", when(col("span.first_word") < prev_max_end, 0).otherwise(1)
    )
    spans = spans.withColumn("run", F.sum("opens").over(window))
    overlap_window = Window.partitionBy(*DOCUMENT_KEYS, "template", "run")
    rank = row_number().over(overlap_window.orderBy(desc("span.similarity"), "span"))
    should_keep = (rank == 1) | (col("span.similarity") == 1)
    return spans.withColumn("span", when(should_keep, col("span")))


def _build_template_tables(
    spark: SparkSession, templates: Sequence[LicenseTemplate], min_similarity: float
) -> tuple:
    """Return the template n-grams, encoded templates, n-gram widths and maximum edit budget.

    The total template size is validated here because both tables are broadcast. A template with
    fewer than `NGRAM_WORDS` words becomes a single n-gram.
    """
    rows = []
    for template_idx, (label, text, exact) in enumerate(templates):
        words = re.findall(
            WORD_PATTERN, text.translate(str.maketrans(*LOWERCASE_MAPPING))
        )
        word_to_char = {
            word: chr(FIRST_LETTER + i) for i, word in enumerate(dict.fromkeys(words))
        }
        if not 0 < len(word_to_char) <= MAX_LETTERS:
            raise ValueError(
                f"template {template_idx} ({label}) has no words or too many"
            )
        rows.append(
            {
                "template": template_idx,
                "label": label,
                "length": len(words),
                "edits": 0 if exact else int(len(words) / min_similarity) - len(words),
                "words": words,
                "width": min(len(words), NGRAM_WORDS),
                "vocabulary": list(word_to_char),
                "letters": list(word_to_char.values()),
                "spelling": "".join(map(word_to_char.get, words)),
            }
        )
    if sum(len(row["words"]) for row in rows) > MAX_TEMPLATE_WORDS:
        raise ValueError(f"the templates have more than {MAX_TEMPLATE_WORDS} words")

    schema = (
        "array<struct<template: int, label: string, length: int, edits: int, words: array<string>, "
        "width: int, vocabulary: array<string>, letters: array<string>, spelling: string>>"
    )
    templates_df = spark.range(1, numPartitions=1)
    templates_df = templates_df.select(inline(from_json(lit(json.dumps(rows)), schema)))
    starts = explode(sequence(lit(0), size("words") - col("width")))
    ngram = F.slice("words", col("template_at") + 1, col("width"))
    ngrams = templates_df.withColumn("template_at", starts).select(
        *TEMPLATE_COLUMNS,
        "width",
        "template_at",
        xxhash64("width", ngram).alias("hash"),
    )
    widths = sorted({row["width"] for row in rows}) or [NGRAM_WORDS]
    max_edits = max((row["edits"] for row in rows), default=0)
    return (
        ngrams,
        templates_df.drop("words", "width", "length", "edits"),
        widths,
        max_edits,
    )
