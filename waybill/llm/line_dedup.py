"""Line-level deduplication: remove blocks of lines that already appear in an earlier document.

A seed is the hash of one line or, because a short line is not distinctive enough, of the fewest
adjacent lines that reach the minimum block length. Every long enough common block consists of seeds.

* A rare seed pairs each document that contains it with the earliest such document, so the number of
  pairs is at most linear in the number of seeds. Each pair's shared seeds are aligned by patience
  diff, and the common blocks are removed from the later document.
* A frequent seed is boilerplate and does not indicate that two documents are related. It needs no
  alignment: it is itself a common block, and is removed from every document but the earliest.

No match is shorter than a seed, so both paths delete the same lines. A pair holds only its shared
seeds. The texts are shuffled once, to join them with the line numbers to delete.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_sort,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    flatten,
    get,
    greatest,
    inline,
    isnull,
    least,
    lit,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from waybill.llm.batches import (
    column,
    map_chunks,
    evaluate_once,
    text_of,
    unpack_rows,
    with_text_columns,
)
from waybill.llm.patience import find_common_blocks
from waybill.llm.words import NON_SPACE, TokenizedTexts
from waybill.workspace import materialize, release

DOCUMENT_KEYS = ["id", "version"]
LINES_SCHEMA = "numbers array<int>, chars bigint, seeds array<struct<seed: bigint, first: int, last: int>>"
SHINGLE_WORDS = 5


@dataclass(frozen=True)
class LineDeduplicator:
    """Keep each block of whole lines with at least `min_chars` characters in its first document only.

    Lines are split on line feeds, stripped of surrounding whitespace and compared by 64-bit hash.
    Blank lines are ignored in comparisons, and are removed if the lines on both sides are removed.
    Duplicates within one document are kept. A seed with up to `max_holders` occurrences is treated
    as rare; this threshold does not affect the result.

    The earlier document is the one with the smaller id. Rows with the same id are never deduplicated
    against each other, so duplicate rows get the same result. Rows with a null id are excluded from
    matching, and null, empty or blank texts are returned unchanged. Long texts are aligned in full.
    Other columns pass through regardless of their names, and an empty input returns no rows.
    """

    id: str = "doc_id"
    text: str = "text"
    min_chars: int = 50
    max_holders: int = 64

    def apply(
        self,
        docs: DataFrame,
        drop_emptied: bool = False,
        copy_percent: int | None = None,
    ) -> DataFrame:
        """Return `docs` with duplicate lines removed and no columns added.

        With `drop_emptied`, documents left with only whitespace after line removal are dropped.

        A near-duplicate would be reduced to its edited lines, which no downstream step could link
        to the original. With `copy_percent`, a document is dropped entirely if its word shingles
        reach that Jaccard similarity with the similar-length document it shares the most seeds with.
        """
        rows = self._shortened(docs, copy_percent).filter(isnull("is_copy"))
        if drop_emptied:
            rows = rows.filter(isnull("deleted") | col("text").rlike(r"(?U)\S"))
        return unpack_rows(rows, docs.columns, self.text, col("text"))

    def report(self, docs: DataFrame) -> DataFrame:
        """Return each row's id, deduplicated `text`, and sorted, 0-based `deleted_lines`."""
        rows = self._shortened(docs)
        deleted = coalesce("deleted", array().cast("array<int>"))
        return rows.select(
            col("id").alias(self.id), "text", deleted.alias("deleted_lines")
        )

    def _shortened(self, docs: DataFrame, copy_percent: int | None = None) -> DataFrame:
        other_cols = [column(name) for name in docs.columns if name != self.text]
        rows = docs.select(column(self.id), column(self.text), struct(*other_cols))
        rows = rows.toDF("id", "text", "row").withColumn(
            "version", xxhash64(text_of("text"))
        )
        rows = rows.join(
            self._deletions(rows.drop("row"), copy_percent), DOCUMENT_KEYS, "left"
        )

        def remove_deleted_lines(lines: Column) -> Column:
            kept_line_numbers = array_except(
                sequence(lit(0), size(lines) - 1), "deleted"
            )
            return array_join(
                transform(kept_line_numbers, lambda i: get(lines, i)), "\n"
            )

        deduped_text = evaluate_once(split("text", "\n"), remove_deleted_lines)
        return rows.withColumn(
            "text", when(isnull("deleted"), col("text")).otherwise(deduped_text)
        )

    def _deletions(self, rows: DataFrame, copy_percent: int | None) -> DataFrame:
        """Return the line numbers to delete per affected document, and `is_copy` if it is dropped."""
        rows = rows.dropna(subset="id")
        lines = with_text_columns(
            rows,
            "text",
            LINES_SCHEMA,
            partial(_extract_batch_line_features, self.min_chars),
        )
        lines = materialize(lines.drop("text").dropDuplicates(DOCUMENT_KEYS), "lines")
        seeds = lines.select(*DOCUMENT_KEYS, "chars", inline("seeds"))
        earliest = F.min(struct("id", "first", "last", "chars")).alias("partner")
        seed_stats = seeds.groupBy("seed").agg(count("*").alias("holders"), earliest)
        seed_stats = materialize(seed_stats.filter(col("holders") > 1), "shared-seeds")
        duplicate_seeds = seeds.join(seed_stats, "seed").filter(
            col("id") > col("partner.id")
        )
        duplicate_seeds = materialize(duplicate_seeds.drop("seed"), "repeated-seeds")

        is_rare = col("holders") <= self.max_holders
        shared = collect_list(array("first", "last", "partner.first", "partner.last"))
        pairs = duplicate_seeds.filter(is_rare).groupBy(
            *DOCUMENT_KEYS, col("partner.id").alias("earlier")
        )
        pairs = pairs.agg(shared.alias("shared")).select("shared", *DOCUMENT_KEYS)
        frequent_seeds = duplicate_seeds.filter(~is_rare).select(
            *DOCUMENT_KEYS, "first", "last"
        )
        blocks = map_chunks(pairs, _align_document_pairs, frequent_seeds.schema).union(
            frequent_seeds
        )

        to_delete = blocks.select(
            *DOCUMENT_KEYS, explode(sequence("first", "last")).alias("place")
        )
        to_delete = to_delete.groupBy(*DOCUMENT_KEYS).agg(
            array_sort(collect_set("place")).alias("places")
        )
        to_delete = to_delete.join(
            lines.select(*DOCUMENT_KEYS, "numbers"), DOCUMENT_KEYS
        )
        if copy_percent is None:
            to_delete = to_delete.withColumn("is_copy", lit(None).cast("boolean"))
        else:
            to_delete = to_delete.join(
                _find_near_duplicates(rows, duplicate_seeds, copy_percent),
                DOCUMENT_KEYS,
                "left",
            )
        deleted = flatten(transform("places", _include_following_blank_lines)).alias(
            "deleted"
        )
        deleted = materialize(
            to_delete.select(*DOCUMENT_KEYS, deleted, "is_copy"), "deleted-lines"
        )
        release(lines, seed_stats, duplicate_seeds)
        return deleted


def _find_near_duplicates(
    rows: DataFrame, duplicate_seeds: DataFrame, min_percent: int
) -> DataFrame:
    """Return documents that are near-duplicates of their best match, verified on both full texts."""
    length_cols = "chars", "partner.chars"
    candidates = duplicate_seeds.filter(
        100 * least(*length_cols) >= min_percent * greatest(*length_cols)
    )
    seed_counts = candidates.groupBy(
        *DOCUMENT_KEYS, col("partner.id").alias("earlier")
    ).count()
    best_match = F.min(struct(-col("count"), "earlier"))["earlier"].alias("earlier")
    pairs = materialize(
        seed_counts.groupBy(*DOCUMENT_KEYS).agg(best_match), "main-partners"
    )
    paired_ids = materialize(
        pairs.select("id").union(pairs.select("earlier")).distinct(), "paired"
    )
    texts = materialize(
        rows.join(paired_ids, "id", "left_semi").dropna(), "paired-texts"
    )
    originals = texts.select("id", "text").toDF("earlier", "original")
    pairs = pairs.join(originals, "earlier").join(texts, DOCUMENT_KEYS)

    def filter_by_jaccard(
        copies: pa.Array, originals: pa.Array, ids: pa.Array, versions: pa.Array
    ) -> tuple:
        shingle_sets = zip(_iter_shingle_sets(copies), _iter_shingle_sets(originals))
        is_similar = pa.array(
            [100 * len(a & b) >= min_percent * len(a | b) for a, b in shingle_sets]
        )
        return ids.filter(is_similar), versions.filter(is_similar)

    pairs = pairs.select("text", "original", *DOCUMENT_KEYS)
    near_duplicates = map_chunks(
        pairs, filter_by_jaccard, pairs.select(DOCUMENT_KEYS).schema
    )
    return near_duplicates.distinct().withColumn("is_copy", lit(True))


def _iter_shingle_sets(texts: pa.Array) -> Iterator[set]:
    tokens = TokenizedTexts(texts, NON_SPACE)
    starts, hashes = tokens.windows(SHINGLE_WORDS)
    return (
        set(shingles.tolist())
        for shingles in np.split(hashes, starts.searchsorted(tokens.first[1:-1]))
    )


def _include_following_blank_lines(place: Column, order: Column) -> Column:
    """Return a deleted line's number, plus following blank lines if the next line is deleted too."""
    line_number = get("numbers", place)
    is_next_deleted = get("places", order + 1) == place + 1
    return sequence(
        line_number,
        when(is_next_deleted, get("numbers", place + 1) - 1).otherwise(line_number),
    )


def _extract_batch_line_features(min_chars: int, texts: pa.Array) -> zip:
    return zip(*[_extract_line_features(text, min_chars) for text in texts.to_pylist()])


def _extract_line_features(text: str, min_chars: int) -> tuple[list, int, list]:
    """Return the non-blank lines' numbers, their total length, and the seeds sorted by position."""
    stripped = [line.strip() for line in text.split("\n")]
    line_numbers = [i for i, line in enumerate(stripped) if line]
    lines = [stripped[i] for i in line_numbers]
    offsets = [0, *accumulate(map(len, lines))]

    line_ranges = set()
    for i in range(len(lines)):
        line_ranges.add((i, bisect_left(offsets, offsets[i] + min_chars, i + 1)))
        line_ranges.add(
            (bisect_right(offsets, offsets[i + 1] - min_chars, 0, i + 1) - 1, i + 1)
        )
    seeds = [
        {
            "seed": _hash_line("\n".join(lines[start:end])),
            "first": start,
            "last": end - 1,
        }
        for start, end in sorted(line_ranges)
        if start >= 0 and end <= len(lines)
    ]
    return line_numbers, offsets[-1], seeds


def _align_document_pairs(shared: pa.Array, ids: pa.Array, versions: pa.Array) -> tuple:
    """Return one row per common block of each pair, with its first and last line positions."""
    pairs = enumerate(shared.to_pylist())
    blocks = [
        (pair_idx, *block)
        for pair_idx, seeds in pairs
        for block in _find_common_line_blocks(sorted(seeds))
    ]
    pair_idx, first, last = np.array(blocks, np.int64).reshape(-1, 3).T
    return ids.take(pair_idx), versions.take(pair_idx), first, last


def _find_common_line_blocks(seeds: list[list[int]]) -> Iterator[tuple[int, int]]:
    """Yield the later document's common blocks, given each shared seed's lines in both documents.

    Alignment preserves line order, so unmatched gaps are realigned to find moved or repeated blocks.
    Each gap is capped at half the size of its parent; otherwise a reversed text would need a nearly
    full alignment for each of its lines.
    """
    source_ranges = [tuple(seed[2:]) for seed in seeds]
    gaps = [(0, len(seeds))]
    while gaps:
        low, high = gaps.pop()
        segment, cursor, max_gap = source_ranges[low:high], low, (high - low + 1) // 2
        for _, offset, length in [
            *find_common_blocks(sorted(set(segment)), segment),
            (0, len(segment), 0),
        ]:
            start = low + offset
            gaps += [
                (i, min(i + max_gap, start)) for i in range(cursor, start, max_gap)
            ]
            yield from _merge_contiguous_seeds(
                seeds[start : (cursor := start + length)]
            )


def _merge_contiguous_seeds(seeds: list[list[int]]) -> list[list[int]]:
    """Merge aligned seeds into contiguous line ranges. Unshared lines may lie between the ranges."""
    line_ranges = []
    for first, last, *_ in seeds:
        if line_ranges and first <= line_ranges[-1][1] + 1:
            line_ranges[-1][1] = max(line_ranges[-1][1], last)
        else:
            line_ranges.append([first, last])
    return line_ranges


def _hash_line(line: str) -> int:
    return xxh3_64_intdigest(line.encode()) - (1 << 63)
