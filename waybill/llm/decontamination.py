"""Detect and remove benchmark contamination in training documents.

The benchmark's word n-grams (windows) are hashed into a size-bounded Bloom filter, which is
broadcast. A single scan checks every document n-gram against it, regardless of benchmark size. The
few candidates are verified by a join on the n-gram text, so the benchmark is never collected.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_join,
    array_prepend,
    array_sort,
    bit_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    flatten,
    inline,
    length,
    lit,
    pmod,
    struct,
    substr,
    when,
    xxhash64,
    zip_with,
)

from waybill.llm.batches import (
    column,
    lists,
    map_chunks,
    pack_rows,
    text_of,
    unpack_rows,
    with_text_columns,
)
from waybill.llm.words import TokenizedTexts, mix64
from waybill.workspace import materialize, release

SPAN_COLUMNS = ["first_word", "end_word", "start", "end"]
CANDIDATE_SCHEMA = (
    f"struct<{', '.join(f'{name}: bigint' for name in SPAN_COLUMNS)}, phrase: binary>"
)
# Blocked Bloom filter: an array of 64-bit cells, where each hash sets a few bits in a single cell.
CELLS_PER_WINDOW, BITS_PER_HASH = 16, 4


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    id: str = "doc_id",
    text: str = "text",
    **options,
) -> DataFrame:
    """Return the id, `n_words`, `n_hit`, `items` and `spans` for each row of `docs`.

    Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased. A window is
    `window` consecutive words of a benchmark item, or the whole item if it is shorter. `n_hit`
    counts the document words covered by a matching window. `items` holds the distinct ids of the
    matched items, as sorted strings. `spans` holds the maximal runs of matched words, as word and
    code point offsets with exclusive ends.

    Null or empty documents and items have no words, and long texts are not truncated. Items with a
    null id still match but are omitted from `items`. Duplicate items count once, while duplicate
    documents each produce a row. Other columns are ignored. An empty benchmark matches nothing, and
    an empty `docs` returns no rows.

    Options are `window` (default 10), the benchmark column names `item_id` and `item_text`, and
    `filter_bytes` (default 64 MB). `filter_bytes` caps the broadcast size and does not affect
    results, but below two bytes per window many false positives reach the join.
    """
    texts_df = docs.select(column(id), text_of(text)).toDF("id", "text")
    scanned_df, hits_df = _scan(texts_df, benchmark, **options)
    array_cols = [coalesce(name, array()).alias(name) for name in ("items", "spans")]
    return scanned_df.join(hits_df, "version", "left").select(
        col("id").alias(id),
        "n_words",
        coalesce("n_hit", lit(0)).alias("n_hit"),
        *array_cols,
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, text: str = "text", **options
):
    """Return the documents with no `find_contamination` hits, preserving all columns."""
    return _join_hits(docs, benchmark, text, "left_anti", options).select("row.*")


def cut_contamination(
    docs: DataFrame, benchmark: DataFrame, text: str = "text", **options
):
    """Return all documents with contaminated spans removed from the text. Null texts stay null."""
    joined_df = _join_hits(docs, benchmark, text, "left", options)
    starts = array_prepend(col("spans.end"), lit(0).cast("bigint"))
    ends = array_append(col("spans.start"), length("text").cast("bigint"))
    segments = zip_with(
        starts, ends, lambda start, end: substr("text", start + 1, end - start)
    )
    return unpack_rows(
        joined_df, docs.columns, text, coalesce(array_join(segments, ""), "text")
    )


def _join_hits(
    docs: DataFrame, benchmark: DataFrame, text: str, how: str, options: dict
):
    """Join documents to their hits. Texts are not shuffled if the hits can be broadcast."""
    packed_df = pack_rows(docs, text)
    scanned_df, hits_df = _scan(packed_df.select("text"), benchmark, **options)
    release(scanned_df)
    return _with_text_hash(packed_df).join(hits_df, "version", how)


def _with_text_hash(df: DataFrame) -> DataFrame:
    return df.withColumn("version", xxhash64(text_of("text")))


def _scan(
    df: DataFrame,
    benchmark: DataFrame,
    item_id: str = "item_id",
    item_text: str = "text",
    window: int = 10,
    filter_bytes: int = 64 << 20,
) -> tuple[DataFrame, DataFrame]:
    """Return the rows with `n_words` and a text hash (`version`), and the hits for each hash."""
    items_df = benchmark.select(text_of(item_text), column(item_id).cast("string"))
    schema = "phrase binary, item string, width int, hash bigint, bits bigint"
    windows_df = map_chunks(items_df, partial(_extract_windows, window), schema)
    windows_df = materialize(windows_df.distinct(), "windows")
    bloom_bc = df.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(windows_df, filter_bytes)
    )

    def probe_filter(texts: pa.Array) -> tuple:
        return _find_candidate_windows(texts, *bloom_bc.value)

    probe_schema = f"n_words bigint, suspects array<{CANDIDATE_SCHEMA}>"
    scanned_df = with_text_columns(
        _with_text_hash(df), "text", probe_schema, probe_filter
    )
    scanned_df = materialize(scanned_df.drop("text"), "suspects")
    candidates_df = scanned_df.select("version", inline("suspects")).distinct()
    hits_df = materialize(_merge_hits(candidates_df.join(windows_df, "phrase")), "hits")
    release(windows_df)
    return scanned_df, hits_df


def _extract_windows(window: int, texts: pa.Array, ids: pa.Array) -> tuple:
    words = TokenizedTexts(texts)
    starts, hashes = words.windows(window)
    item_idx = words.text_of[starts]
    widths = np.minimum(words.counts[item_idx], window)
    hash_cols = hashes.view(np.int64), _compute_bloom_masks(hashes).view(np.int64)
    return words.phrases(starts, widths), ids.take(item_idx), widths, *hash_cols


def _build_bloom_filter(
    windows_df: DataFrame, filter_bytes: int
) -> tuple[np.ndarray, list[int]]:
    """Return the Bloom filter cells (a power-of-two count) and the distinct window widths."""
    width_counts = dict(windows_df.groupBy("width").count().collect())
    max_cells = min(CELLS_PER_WINDOW * sum(width_counts.values()), filter_bytes // 8)
    cells = np.zeros(1 << max(max_cells.bit_length() - 1, 0), np.int64)
    masks = (
        windows_df.groupBy(pmod("hash", lit(len(cells)))).agg(bit_or("bits")).toArrow()
    )
    cells[masks[0].to_numpy()] = masks[1].to_numpy()
    return cells.view(np.uint64), sorted(width_counts)


def _compute_bloom_masks(hashes: np.ndarray) -> np.ndarray:
    shifts = 6 * np.arange(BITS_PER_HASH, dtype=np.uint64)[:, None]
    return np.bitwise_or.reduce(
        np.uint64(1) << (mix64(hashes) >> shifts & np.uint64(63))
    )


def _find_candidate_windows(
    texts: pa.Array, cells: np.ndarray, widths: list[int]
) -> tuple:
    """Return each text's word count and the windows that pass the Bloom filter."""
    words = TokenizedTexts(texts)
    spans = [np.empty((2, 0), np.int64)]
    for width in widths:
        starts, hashes = words.grams(width)
        cell_bits = cells[hashes.view(np.int64) & (len(cells) - 1)]
        nonzero = np.flatnonzero(cell_bits)
        starts = starts[
            nonzero[_compute_bloom_masks(hashes[nonzero]) & ~cell_bits[nonzero] == 0]
        ]
        spans.append([starts, starts + width])
    spans = np.hstack(spans)
    first, end = spans[:, np.argsort(spans[0])]

    text_idx = words.text_of[first]
    continuation_bytes = np.flatnonzero(
        np.frombuffer(words.data, np.uint8) & 0xC0 == 0x80
    )
    offsets = np.stack(
        [words.offsets[text_idx], words.starts[first], words.ends[end - 1]]
    )
    text_start, *char_bounds = offsets - continuation_bytes.searchsorted(offsets)
    fields = [*([first, end] - words.first[text_idx]), *(char_bounds - text_start)]
    fields.append(words.phrases(first, end - first))
    candidates = pa.StructArray.from_arrays(fields, [*SPAN_COLUMNS, "phrase"])
    return words.counts, lists(candidates, np.bincount(text_idx, minlength=len(texts)))


def _merge_hits(hits_df: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent matches into `n_hit`, `items` and `spans` per text hash."""
    window_spec = Window.partitionBy("version").orderBy("first_word")
    prev_end = F.max("end_word").over(
        window_spec.rangeBetween(Window.unboundedPreceding, -1)
    )
    hits_df = hits_df.withColumn(
        "opens", when(col("first_word") <= prev_end, 0).otherwise(1)
    )
    spans = hits_df.withColumn("run", F.sum("opens").over(window_spec)).groupBy(
        "version", "run"
    )
    bounds = [
        agg_fn(name).alias(name)
        for name, agg_fn in zip(SPAN_COLUMNS, 2 * [F.min, F.max])
    ]
    spans = spans.agg(*bounds, collect_set("item").alias("items"))
    return spans.groupBy("version").agg(
        F.sum(col("end_word") - col("first_word")).alias("n_hit"),
        array_sort(array_distinct(flatten(collect_list("items")))).alias("items"),
        array_sort(collect_list(struct(*SPAN_COLUMNS))).alias("spans"),
    )
