"""Exact top-k inner product search using a block-max inverted index.

Based on Ding and Suel, "Faster Top-k Document Retrieval Using Block-Max Indexes" (2011). Vectors
are grouped into blocks, and each long posting list stores its maximum weight per block. A short
list has about one posting per block, so it is accumulated directly instead. Together they give an
upper bound on each block's scores. A search scores the blocks with the highest bounds first, then
prunes those that cannot reach the top k. Queries are batched to share each block access.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from waybill.llm.batches import spread

BLOCK_SIZE = 64
MAX_LONG_LISTS = 1_024
# The number of scores held per query batch, and the number of postings accumulated at a time.
BATCH_SCORES, BATCH_POSTINGS = 1 << 20, 1 << 16


class SparseVectors(NamedTuple):
    """`count` sparse vectors in COO format: one entry per positive weight, sorted by vector."""

    vector: np.ndarray
    term: np.ndarray
    weight: np.ndarray
    count: int


class TopKResult(NamedTuple):
    """Vector IDs and inner products, one row per query, in descending order and zero-padded."""

    vectors: np.ndarray
    products: np.ndarray
    blocks_opened: int


@dataclass(frozen=True)
class BlockMaxIndex:
    """A block-max inverted index over sparse vectors.

    `vectors[position]` is the ID of the vector at that position, and `row_of` maps each term with
    a long posting list to a row. `blocks[block, row]` holds that term's weights in a block, and
    `maxima[row, block]` their maximum. The postings of any other term span `starts[term]` to
    `starts[term + 1]` in `places` and `weights`.
    """

    vectors: np.ndarray
    row_of: np.ndarray
    blocks: np.ndarray
    maxima: np.ndarray
    starts: np.ndarray
    places: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(
        cls,
        vectors: SparseVectors,
        num_terms: int,
        max_long_lists: int = MAX_LONG_LISTS,
    ) -> BlockMaxIndex:
        """Build an index of `vectors` over `num_terms` terms, storing weights as float32."""
        vector_ids, term_ids, weights, num_vectors = vectors
        frequent_terms = np.argsort(
            -np.bincount(term_ids, minlength=num_terms), kind="stable"
        )[:max_long_lists]
        term_to_row = np.full(num_terms, -1, np.int32)
        term_to_row[frequent_terms] = np.arange(len(frequent_terms))
        is_long = term_to_row[term_ids] >= 0
        dense = np.zeros(
            ((num_vectors // BLOCK_SIZE + 1) * BLOCK_SIZE, len(frequent_terms) + 1),
            np.float32,
        )
        dense[vector_ids[is_long], term_to_row[term_ids[is_long]]] = weights[is_long]

        # Sort vectors by their most common term, then by its weight. This clusters them by
        # language, which tightens the upper bounds.
        most_common_term = (dense > 0).argmax(axis=1)
        order = np.lexsort(
            (dense[np.arange(len(dense)), most_common_term], most_common_term)
        )
        blocks = (
            dense[order]
            .reshape(-1, BLOCK_SIZE, dense.shape[1])
            .transpose(0, 2, 1)
            .copy()
        )

        short_postings = np.flatnonzero(~is_long)
        short_postings = short_postings[np.argsort(term_ids[short_postings])]
        starts = np.append(
            0, np.bincount(term_ids[short_postings], minlength=num_terms).cumsum()
        )
        positions = np.argsort(order).astype(np.int32)[vector_ids[short_postings]]
        maxima = blocks.max(axis=2).T.astype(float)
        return cls(
            order,
            term_to_row,
            blocks,
            maxima,
            starts,
            positions,
            weights[short_postings].astype(np.float32),
        )

    def search(self, queries: SparseVectors, k: int) -> TopKResult:
        """Return each query's top `k` vectors by positive inner product, breaking ties by ID."""
        top_ids = np.zeros((queries.count, k), np.int64)
        top_scores = np.zeros((queries.count, k))
        batch_size = max(BATCH_SCORES // len(self.vectors), 1)
        total_blocks = 0
        for start in range(0, queries.count, batch_size):
            batch_slice = slice(
                *queries.vector.searchsorted([start, start + batch_size])
            )
            entries = (
                queries.vector[batch_slice] - start,
                queries.term[batch_slice],
                queries.weight[batch_slice],
            )
            batch = SparseVectors(*entries, min(batch_size, queries.count - start))
            query_ids, vector_ids, scores, blocks_scored = self._contenders(batch, k)

            order = np.lexsort((vector_ids, -scores, query_ids))
            rank = np.arange(len(query_ids)) - query_ids.searchsorted(query_ids)
            top_k = order[rank < k]
            output_idx = (start + query_ids[rank < k], rank[rank < k])
            top_ids[output_idx], top_scores[output_idx], total_blocks = (
                vector_ids[top_k],
                scores[top_k],
                total_blocks + blocks_scored,
            )
        return TopKResult(top_ids, top_scores, total_blocks)

    def _contenders(self, queries: SparseVectors, k: int) -> tuple:
        """Return the candidates' query IDs, vector IDs and scores, and the count of blocks scored.

        A candidate must reach the kth best score found after scoring the highest-bound blocks.
        """
        query_ids, term_ids, weights, num_queries = queries
        is_long = self.row_of[term_ids] >= 0
        dense = np.zeros((num_queries, len(self.maxima)))
        dense[query_ids[is_long], self.row_of[term_ids[is_long]]] = weights[is_long]
        scores = self._short_sums(queries).reshape(
            num_queries, len(self.blocks), BLOCK_SIZE
        )
        upper_bounds = scores.max(axis=2) + dense @ self.maxima

        def score_blocks(mask: np.ndarray) -> None:
            for block in np.flatnonzero(mask.any(axis=0)):
                rows = np.flatnonzero(mask[:, block])
                scores[rows, block] += dense[rows] @ self.blocks[block]

        is_top_decile = upper_bounds >= np.quantile(
            upper_bounds, 0.9, axis=1, keepdims=True
        )
        score_blocks(is_top_decile & (upper_bounds > 0))
        # Unscored blocks hold only partial sums, so the threshold can only be an underestimate.
        flat_scores = scores.reshape(num_queries, -1)
        threshold = np.partition(flat_scores, -min(k, flat_scores.shape[1]))[
            :, -min(k, flat_scores.shape[1]), None
        ]
        threshold = np.maximum(threshold, np.finfo(float).tiny)
        score_blocks(~is_top_decile & (upper_bounds >= threshold))
        query_ids, positions = np.nonzero(flat_scores >= threshold)
        blocks_scored = np.count_nonzero(
            (is_top_decile & (upper_bounds > 0)) | (upper_bounds >= threshold)
        )
        return (
            query_ids,
            self.vectors[positions],
            flat_scores[query_ids, positions],
            blocks_scored,
        )

    def _short_sums(self, queries: SparseVectors) -> np.ndarray:
        """Return each query's partial inner products with all vectors, using only short lists."""
        query_ids, term_ids, weights, num_queries = queries
        sizes = self.starts[term_ids + 1] - self.starts[term_ids]
        partial_scores = np.zeros(num_queries * len(self.vectors))
        split_points = np.flatnonzero(np.diff(sizes.cumsum() // BATCH_POSTINGS)) + 1
        for batch_slice in map(
            slice, [0, *split_points], [*split_points, len(term_ids)]
        ):
            postings = spread(self.starts[term_ids[batch_slice]], sizes[batch_slice])
            flat_idx = (
                np.repeat(
                    query_ids[batch_slice] * len(self.vectors), sizes[batch_slice]
                )
                + self.places[postings]
            )
            np.add.at(
                partial_scores,
                flat_idx,
                np.repeat(weights[batch_slice], sizes[batch_slice])
                * self.weights[postings],
            )
        return partial_scores
