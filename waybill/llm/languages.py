"""Compression-based language identification.

A text is assigned the language whose dictionary compresses it best. Each dictionary is plain sample
text, used as a zstandard raw-content dictionary.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)
from zstandard import DICT_TYPE_RAWCONTENT, ZstdCompressionDict, ZstdCompressor

from waybill.llm.batches import column, with_text_columns
from waybill.workspace import materialize, release

UNDETERMINED = "und"
LANGUAGE_SCHEMA = "language string, best_language string, margin double, score double"
# Map ASCII digits, punctuation and whitespace to spaces, since they carry no language signal.
LETTERS_ONLY_TABLE = bytes(
    byte if byte >= 0x80 or chr(byte).isalpha() else 32 for byte in range(256)
)
COMPRESSION_LEVEL = 6
# Compress long texts in chunks, or they would match their own content instead of the dictionary.
PIECE_BYTES = 1_024


def fit_dictionaries(
    docs: DataFrame,
    text: str = "text",
    language: str = "lang",
    sample_texts: int = 128,
    max_languages: int = 256,
) -> dict[str, bytes]:
    """Build a compression dictionary for each language that has a text containing a letter.

    At most `sample_texts` distinct texts are sampled per language, without truncation. Texts are
    hashed into that many buckets, and each bucket contributes the text closest to `PIECE_BYTES` in
    length, so that long texts do not dominate. Rows with a null language or text are ignored, and
    empty input returns an empty dict.

    Raises `ValueError` if there are more than `max_languages` languages.
    """
    labelled_df = docs.select(
        column(language).cast("string"), column(text).cast("string")
    )
    labelled_df = labelled_df.toDF("language", "text").filter(
        col("text").rlike(r"\p{L}")
    )
    labelled_df = labelled_df.dropna().withColumn("hash", xxhash64("text"))
    length_diff = F.abs(octet_length("text") - PIECE_BYTES)
    buckets = labelled_df.select("language", struct(length_diff, "hash").alias("rank"))
    buckets = buckets.groupBy(
        "language", pmod("rank.hash", lit(sample_texts)).alias("stratum")
    )
    keys_df = buckets.agg(F.min("rank")["hash"].alias("hash")).drop("stratum")
    keys_df = materialize(
        keys_df.limit((max_languages + 1) * sample_texts), "language-sample"
    )
    if keys_df.select("language").distinct().count() > max_languages:
        raise ValueError(f"{language} has more than {max_languages} values")

    sample_df = labelled_df.join(broadcast(keys_df), ["language", "hash"], "left_semi")
    texts_by_lang = defaultdict(list)
    for lang, _, content in sorted(
        sample_df.select("language", "hash", "text").distinct().collect()
    ):
        texts_by_lang[lang].append(_normalize_text(content))
    release(keys_df)
    return {lang: b" ".join(texts) for lang, texts in texts_by_lang.items()}


def identify_language(
    docs: DataFrame,
    dictionaries: Mapping[str, bytes],
    text: str = "text",
    min_margin: float = 0.02,
) -> DataFrame:
    """Add or overwrite the `language`, `best_language`, `margin` and `score` columns.

    `best_language` gives the smallest compressed size for the full text, with ties broken by name.
    `margin` is the fraction by which the runner-up's size is larger, or 1 if there is no runner-up.
    `language` is `best_language`, or `und` if the margin is below `min_margin`. `score` is the best
    language's softmax weight over the compressed sizes, from 0 to 1.

    Texts that are null, empty or without letters get `und` with margin and score 0, as do all texts
    if `dictionaries` is empty. Each row is classified independently, regardless of length or
    duplicates. Empty input returns no rows.
    """
    languages = sorted(dictionaries)
    dictionaries_bc = docs.sparkSession.sparkContext.broadcast(
        [dictionaries[lang] for lang in languages]
    )

    def classify_batch(texts: pa.Array) -> tuple:
        compressors = list(map(_create_compressor, dictionaries_bc.value))
        return zip(
            *[
                _classify_text(value, languages, compressors, min_margin)
                for value in texts.to_pylist()
            ]
        )

    return with_text_columns(docs, text, LANGUAGE_SCHEMA, classify_batch)


def _normalize_text(text: str) -> bytes:
    return b" ".join(text.lower().encode().translate(LETTERS_ONLY_TABLE).split())


def _create_compressor(content: bytes) -> ZstdCompressor:
    dictionary = ZstdCompressionDict(content, dict_type=DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(level=COMPRESSION_LEVEL)
    return ZstdCompressor(
        COMPRESSION_LEVEL, dictionary, write_content_size=False, write_dict_id=False
    )


def _classify_text(
    text: str, languages: list[str], compressors: list, min_margin: float
) -> tuple:
    if not languages or not any(map(str.isalpha, text)):
        return UNDETERMINED, UNDETERMINED, 0.0, 0.0
    data = _normalize_text(text)
    chunks = [
        data[start : start + PIECE_BYTES] for start in range(0, len(data), PIECE_BYTES)
    ]
    sizes = np.array(
        [
            sum(len(compressor.compress(chunk)) for chunk in chunks)
            for compressor in compressors
        ]
    )
    best, *others = np.argsort(sizes, kind="stable")
    margin = float(sizes[others[0]] / sizes[best] - 1) if others else 1.0
    # Random variation in compressed size grows with the square root of the length.
    score = 1 / np.exp(2 * (sizes[best] - sizes) / np.sqrt(sizes[best])).sum()
    return (
        languages[best] if margin >= min_margin else UNDETERMINED,
        languages[best],
        margin,
        float(score),
    )
