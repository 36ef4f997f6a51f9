"""Product quantization (one byte per subvector) with equal-average nearest-neighbour search.

Vectors are scaled to integers and split into subvectors, each stored as the index of the nearest
centroid in its codebook. All arithmetic is exact, so results do not depend on partitioning.
Training scans every vector in each iteration and shuffles only the per-centroid sums.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_max,
    array_min,
    asc_nulls_last,
    col,
    desc,
    greatest,
    lit,
    size,
    sqrt,
    when,
)

from waybill.llm.batches import (
    to_binary_array,
    column,
    lists,
    map_chunks,
    with_computed_columns,
)
from waybill.workspace import materialize, release

MAX_CENTROIDS = 256
CODEBOOK_SCHEMA = "part int, scale bigint, entries array<array<bigint>>"


@dataclass(frozen=True)
class Codebooks:
    """Centroids indexed as `entries[subspace, code]`; a component x is stored as floor(scale * x)."""

    entries: np.ndarray
    scale: int

    @property
    def dimensions(self) -> int:
        return self.entries.shape[0] * self.entries.shape[2]

    def cut(self, vectors: pa.Array) -> np.ndarray:
        """Scale the non-null vectors and split them into a (subspace, vector, component) array."""
        parts, _, subvector_dim = self.entries.shape
        scaled = np.floor(self.scale * vectors.flatten().to_numpy()).astype(np.int64)
        return scaled.reshape(
            len(vectors) - vectors.null_count, parts, subvector_dim
        ).swapaxes(0, 1)


def fit_codebooks(
    df: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    parts: int = 8,
    entries: int = 16,
    rounds: int = 6,
    scale: int = 4096,
) -> Codebooks:
    """Train codebooks with k-means, seeded from the vectors with the smallest ids (nulls last).

    Each iteration assigns every subvector to its nearest centroid and updates each centroid to the
    floored mean of its cluster; an empty cluster keeps its centroid. With fewer vectors than
    `entries` there are fewer centroids, and an empty input gives none. Duplicate rows each count,
    and other columns are ignored.

    A vector is excluded if it is null, or has a component that is null, non-finite or large enough
    to overflow 64-bit distances. It is also excluded unless it has the most common length among
    those divisible by `parts`; ties go to the shorter length.
    """
    if parts < 1 or not 1 <= entries <= MAX_CENTROIDS:
        raise ValueError(f"there must be a part, and 1 to {MAX_CENTROIDS} entries")
    df = df.select(column(id_col), column(vector_col).cast("array<double>")).toDF(
        "id", "vector"
    )
    valid_df = materialize(
        df.filter(_is_valid_vector(col("vector"), parts, scale)), "vectors"
    )
    length_counts = valid_df.groupBy(size("vector").alias("length")).count()
    most_common = length_counts.orderBy(desc("count"), "length").first()
    length = most_common["length"] if most_common else 0
    books = Codebooks(np.zeros((parts, 0, length // parts), np.int64), scale)

    if length:
        df = valid_df.filter(size("vector") == length)
        seeds = df.orderBy(asc_nulls_last("id"), "vector").limit(entries).collect()
        books = Codebooks(books.cut(pa.array([seed.vector for seed in seeds])), scale)
        for _ in range(rounds):
            books = _update_centroids(books, df.select("vector"))
    release(valid_df)
    return books


def write_codebooks(spark: SparkSession, books: Codebooks, path: str) -> None:
    """Write the codebooks as one row per subspace. Fails if the path exists, because codes can
    only be decoded with the codebooks that produced them."""
    rows = [
        (part, books.scale, centroids)
        for part, centroids in enumerate(books.entries.tolist())
    ]
    spark.createDataFrame(rows, CODEBOOK_SCHEMA).repartition(1).write.parquet(path)


def read_codebooks(spark: SparkSession, path: str) -> Codebooks:
    """Load saved codebooks, which encode and decode exactly as the originals did."""
    parts = sorted(spark.read.schema(CODEBOOK_SCHEMA).parquet(path).collect())
    entries = np.array([part.entries for part in parts], np.int64)
    return Codebooks(
        entries if entries.size else entries.reshape(len(parts), 0, 0), parts[0].scale
    )


def encode_vectors(
    df: DataFrame, books: Codebooks, vector_col: str = "embedding"
) -> DataFrame:
    """Add or replace the columns `code` (one byte per subvector) and `error`.

    `error` is the squared distance between the scaled vector and its centroids; ties go to the
    lowest centroid index. Both columns are null for a vector that training would exclude.
    Each row is encoded independently, including duplicates.
    """

    def encode(vectors: pa.Array) -> tuple:
        parts = books.cut(vectors)
        is_null = vectors.is_null().to_numpy(zero_copy_only=False)
        centroid_ids, errors, _ = map(
            np.array, zip(*map(nearest_entries, parts, books.entries))
        )
        offsets = np.arange(parts.shape[1] + 1) * len(parts)
        codes = to_binary_array(centroid_ids.T.astype(np.uint8).ravel(), offsets)
        indices = pa.array(np.cumsum(~is_null) - 1, mask=is_null)
        return codes.take(indices), pa.array(errors.sum(axis=0)).take(indices)

    values = column(vector_col).cast("array<double>")
    is_valid = _is_valid_vector(values, len(books.entries), books.scale)
    values = when(is_valid & (size(values) == books.dimensions), values)
    return with_computed_columns(df, [values], "code binary, error bigint", encode)


def decode_vectors(
    df: DataFrame, books: Codebooks, code_col: str = "code"
) -> DataFrame:
    """Add or replace the column `decoded`, the vector reconstructed from each code.

    The result is null if the code is null or invalid for these codebooks.
    """
    parts, entries, _ = books.entries.shape

    def decode(codes: pa.Array) -> list:
        codes = codes.to_pylist()
        valid_mask = np.array(
            [len(code or b"") == parts and max(code) < entries for code in codes]
        )
        code_bytes = b"".join(
            code for code, is_valid in zip(codes, valid_mask) if is_valid
        )
        centroid_ids = np.frombuffer(code_bytes, np.uint8).reshape(-1, parts)
        midpoints = (books.entries[np.arange(parts), centroid_ids] + 0.5) / books.scale
        vectors = lists(midpoints.ravel(), np.full(len(centroid_ids), books.dimensions))
        return [vectors.take(pa.array(np.cumsum(valid_mask) - 1, mask=~valid_mask))]

    return with_computed_columns(
        df, [column(code_col)], "decoded array<double>", decode
    )


def nearest_entries(
    points: np.ndarray, entries: np.ndarray
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return each point's nearest centroid and squared distance, and the distance computation count.

    Based on Guan and Kamel, "Equal-Average Hyperplane Partitioning Method for Vector Quantization"
    (1992). The squared gap between component sums, divided by the dimension, is a lower bound on
    the squared distance. Each point therefore scans centroids in order of increasing gap until the
    bound exceeds its best distance. An equal bound is not pruned, as a lower index could still tie.
    """
    order = np.argsort(entries.sum(axis=1), kind="stable")
    centroid_sums = entries.sum(axis=1)[order]
    point_sums = points.sum(axis=1)
    above = centroid_sums.searchsorted(point_sums)
    below = above - 1
    nearest = np.zeros(len(points), np.int64)
    min_dist = np.full(len(points), np.iinfo(np.int64).max // max(points.shape[1], 1))
    active, num_computed = np.arange(len(points)), 0
    for _ in range(len(entries)):
        low, high = below[active], above[active]
        gap_below = point_sums[active] - centroid_sums.take(low, mode="clip")
        gap_above = centroid_sums.take(high, mode="clip") - point_sums[active]
        step_down = (high == len(entries)) | ((low >= 0) & (gap_below <= gap_above))
        in_bound = (
            np.where(step_down, gap_below, gap_above) ** 2
            <= points.shape[1] * min_dist[active]
        )
        active = active[in_bound]
        candidate = order[np.where(step_down, low, high)[in_bound]]
        step_down = step_down[in_bound]
        below[active] -= step_down
        above[active] += ~step_down

        differences = points[active] - entries[candidate]
        distances = np.einsum("ij,ij->i", differences, differences)
        prev_min = min_dist[active]
        is_better = (distances < prev_min) | (
            (distances == prev_min) & (candidate < nearest[active])
        )
        nearest[active[is_better]], min_dist[active[is_better]] = (
            candidate[is_better],
            distances[is_better],
        )
        num_computed += len(active)
    return nearest, min_dist, num_computed


def _is_valid_vector(vector: Column, parts: int, scale: int) -> Column:
    length = size(vector)
    # Below this limit, neither a vector's error nor a subvector's squared sum gap exceeds 2 ** 62.
    limit = 2**30 / scale / greatest(sqrt(length), length / parts, lit(1))
    in_range = (array_max(vector) < limit) & (array_min(vector) > -limit)
    return (length % parts == 0) & in_range & (size(array_compact(vector)) == length)


def _update_centroids(books: Codebooks, vectors: DataFrame) -> Codebooks:
    """Run one k-means iteration, collecting a sum and count per centroid component to the driver."""
    sums = map_chunks(
        vectors,
        partial(_compute_centroid_sums, books),
        "component int, total bigint, parts bigint",
    )
    sums = sums.groupBy("component").agg(
        F.sum(col("total").cast("decimal(28)")), F.sum("parts")
    )
    centroids = books.entries.copy()
    for component, total, count in sums.collect():
        centroids.flat[component] = int(total) // count
    return Codebooks(centroids, books.scale)


def _compute_centroid_sums(books: Codebooks, vectors: pa.Array) -> tuple:
    totals, counts = np.zeros((2, *books.entries.shape), np.int64)
    for part, points in enumerate(books.cut(vectors)):
        nearest = nearest_entries(points, books.entries[part])[0]
        np.add.at(totals[part], nearest, points)
        counts[part] = np.bincount(nearest, minlength=len(counts[part]))[:, None]
    nonempty_idx = np.flatnonzero(counts)
    return nonempty_idx, totals.ravel()[nonempty_idx], counts.ravel()[nonempty_idx]
