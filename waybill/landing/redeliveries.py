"""Detect redelivered (duplicate) files, which would double-count deliveries if loaded."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, count, floor, lit, struct, xxhash64

from waybill.operators.joins import join_aggregate
from waybill.operators.ordered import add_running_sum
from waybill.workspace import materialize, release

# Line numbers are unique within a file, so slicing by line number caps a slice at this many rows.
LINES_PER_SLICE = 1 << 16
FILE_COLUMNS = ["archivo_id", "recibido_en", "cabecera", "line_count", "content"]


def find_redeliveries(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the files with the same header and lines, in the same order, as an earlier file.

    An order-independent fingerprint rules out most files without shuffling the lines. The
    remaining files get a second, order-sensitive fingerprint. Because hashes can collide, each
    candidate is then compared with its original line by line, and any that differ are regrouped
    and compared again.
    """
    unordered_hashes = lines.groupBy("archivo_id").agg(
        count("*").alias("line_count"), _fingerprint("texto").alias("content")
    )
    candidates = materialize(
        _find_duplicate_candidates(files.join(unordered_hashes, "archivo_id")),
        "suspects",
    )
    indexed_lines = materialize(
        _add_line_positions(lines.join(candidates, "archivo_id", "left_semi")), "lines"
    )
    ordered_hashes = indexed_lines.groupBy("archivo_id").agg(
        _fingerprint("position", "texto").alias("content")
    )

    unresolved = candidates.drop("content").join(ordered_hashes, "archivo_id")
    comparisons = []
    while not comparisons or not unresolved.isEmpty():
        comparisons.append(
            materialize(
                _compare_candidate_lines(
                    _find_duplicate_candidates(unresolved), indexed_lines
                ),
                "compared-files",
            )
        )
        unresolved = comparisons[-1].filter("differs")
    release(candidates, indexed_lines)

    duplicates = reduce(DataFrame.union, comparisons).filter(~col("differs"))
    duplicates = duplicates.filter(col("archivo_id") != col("original_id"))
    copy_counts = duplicates.groupBy("original_id").agg(
        (count("*") + 1).alias("copies")
    )
    return join_aggregate(duplicates, copy_counts, "original_id").select(
        "archivo_id", "original_id", "line_count", "copies"
    )


def _fingerprint(*columns: str) -> Column:
    return bit_xor(xxhash64(*columns))


def _add_line_positions(lines: DataFrame) -> DataFrame:
    slice_id = floor(col("num_linea") / LINES_PER_SLICE)
    indexed_lines = add_running_sum(
        lines, ["archivo_id"], ["num_linea"], lit(1), slice_by=slice_id
    )
    return indexed_lines.select(
        "archivo_id", col("sum_before").alias("position"), "texto"
    )


def _find_duplicate_candidates(files: DataFrame) -> DataFrame:
    """Return the files that share a header, line count and `content` hash with another file.

    `original_id` identifies the earliest file in each group.
    """
    files = files.select(
        *FILE_COLUMNS, struct("cabecera", "line_count", "content").alias("same")
    )
    files = materialize(files, "fingerprints")
    groups = files.groupBy("same").agg(
        F.min(struct("recibido_en", "archivo_id"))["archivo_id"].alias("original_id"),
        count("*").alias("files"),
    )
    return join_aggregate(files, groups.filter(col("files") > 1), "same").drop(
        "same", "files"
    )


def _compare_candidate_lines(
    candidates: DataFrame, indexed_lines: DataFrame
) -> DataFrame:
    """Add `differs`, true if any line differs from the original's line at the same position."""
    file_pairs = candidates.select("archivo_id", "original_id").filter(
        "archivo_id != original_id"
    )
    original_lines = indexed_lines.toDF("original_id", "position", "original_text")
    line_pairs = indexed_lines.join(file_pairs, "archivo_id").join(
        original_lines, ["original_id", "position"]
    )
    mismatches = line_pairs.filter(~col("texto").eqNullSafe(col("original_text")))
    mismatches = mismatches.select("archivo_id", lit(True).alias("differs")).distinct()
    return candidates.join(mismatches, "archivo_id", "left").fillna(False, "differs")
