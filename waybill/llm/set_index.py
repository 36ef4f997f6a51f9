"""Exact Jaccard similarity join over one bounded tile of sets, exploiting set relations.

Based on Wang et al., "Leveraging Set Relations in Exact Set Similarity Join" (2017). Posting lists
are split into blocks by set size and sorted by token position, so one comparison can skip a block
or its remainder. When a set is close to the last one probed (the pivot), its matches are computed
incrementally from the pivot's overlaps.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from waybill.llm.batches import spread

# Derive matches incrementally if a set differs from the pivot by at most this fraction of its size.
MAX_DERIVED_DIFFERENCE = 0.25


class SetIndex:
    """Inverted index of non-empty sets, given as their concatenated distinct `tokens` and `sizes`.

    Two sets match if their Jaccard similarity is at least `threshold_pct` percent. Probing a set
    returns the matching sets that are flagged in `is_indexed` and are no larger than it.
    """

    def __init__(
        self,
        tokens: np.ndarray,
        sizes: np.ndarray,
        is_indexed: np.ndarray,
        threshold_pct: int,
    ):
        self.sizes = sizes
        self.indexed = is_indexed
        self.percent = threshold_pct
        self.starts = np.cumsum(sizes) - sizes
        self.derived = 0
        set_ids = np.repeat(np.arange(len(sizes)), sizes)

        # Renumber tokens by ascending frequency and sort each set in that order.
        _, token_idx, counts = np.unique(
            tokens, return_inverse=True, return_counts=True
        )
        ranks = np.argsort(np.argsort(counts, kind="stable"))[token_idx]
        self.tokens = np.sort(set_ids * len(counts) + ranks) % len(counts)
        self.marks = np.zeros(len(counts), np.bool_)

        postings = np.flatnonzero(is_indexed[set_ids])
        postings = postings[np.argsort(self.tokens[postings], kind="stable")]
        self.holders = set_ids[postings]
        self.lists = np.searchsorted(self.tokens[postings], np.arange(len(counts) + 1))
        self._cut_blocks(postings, set_ids[postings])

    def answers(
        self, probe_ids: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each probe set's id, the ids of its matches and their intersection sizes."""
        pivot_id = pivot_overlaps = None
        for probe_id in probe_ids[
            np.argsort(-self.sizes[probe_ids], kind="stable")
        ].tolist():
            if pivot_id is not None and (delta := self._change(pivot_id, probe_id)):
                if pivot_overlaps is None:
                    pivot_overlaps = self._holding(self._set(pivot_id))
                candidate_ids = np.flatnonzero(self.indexed)
                overlaps = (
                    pivot_overlaps + self._holding(delta[0]) - self._holding(delta[1])
                )
                overlaps = overlaps[candidate_ids]
                self.derived += 1
            else:
                pivot_id, pivot_overlaps = probe_id, None
                candidate_ids = self._candidates(probe_id)
                overlaps = self._overlaps(probe_id, candidate_ids)
            size = self.sizes[probe_id]
            sizes = self.sizes[candidate_ids]
            is_match = (
                (overlaps >= self._needed(size, sizes))
                & (sizes <= size)
                & (candidate_ids != probe_id)
            )
            yield probe_id, candidate_ids[is_match], overlaps[is_match]

    def _set(self, set_id: int) -> np.ndarray:
        return self.tokens[self.starts[set_id] :][: self.sizes[set_id]]

    def _needed(self, size, other_size):
        """Return the minimum overlap required for sets of the given sizes to match."""
        return -(-self.percent * (size + other_size) // (100 + self.percent))

    def _cut_blocks(self, postings: np.ndarray, set_ids: np.ndarray) -> None:
        """Index each set's prefix, which shares a token with any match of equal or larger size."""
        positions = postings - self.starts[set_ids]
        sizes = self.sizes[set_ids]
        prefix_idx = np.flatnonzero(positions <= sizes - self._needed(sizes, sizes))
        self.scale = int(self.sizes.max()) + 1
        keys = self.tokens[postings[prefix_idx]] * self.scale + sizes[prefix_idx]
        self.block_keys, block_idx = np.unique(keys, return_inverse=True)
        position_keys = block_idx * self.scale + positions[prefix_idx]
        order = np.argsort(position_keys)
        self.places, self.prefix_holders = (
            position_keys[order],
            set_ids[prefix_idx][order],
        )

    def _candidates(self, probe_id: int) -> np.ndarray:
        """Return the indexed sets that pass the prefix, length and positional filters."""
        size = self.sizes[probe_id]
        min_size = -(-self.percent * size // 100)
        prefix = self._set(probe_id)[: size - min_size + 1]
        max_sizes = (size - np.arange(len(prefix))) * (
            100 + self.percent
        ) // self.percent - size
        start = self.block_keys.searchsorted(prefix * self.scale + min_size)
        end = self.block_keys.searchsorted(
            prefix * self.scale + np.minimum(max_sizes, size), "right"
        )
        blocks = spread(start, np.maximum(end - start, 0))

        sizes = self.block_keys[blocks] % self.scale
        start = self.places.searchsorted(blocks * self.scale)
        max_positions = sizes - self._needed(size, sizes)
        end = self.places.searchsorted(blocks * self.scale + max_positions, "right")
        return np.unique(self.prefix_holders[spread(start, np.maximum(end - start, 0))])

    def _overlaps(self, probe_id: int, candidate_ids: np.ndarray) -> np.ndarray:
        sizes = self.sizes[candidate_ids]
        self.marks[self._set(probe_id)] = True
        cumulative_overlaps = np.cumsum(
            self.marks[self.tokens[spread(self.starts[candidate_ids], sizes)]]
        )
        self.marks[self._set(probe_id)] = False
        return np.diff(cumulative_overlaps[np.cumsum(sizes) - 1], prepend=0)

    def _change(
        self, pivot_id: int, probe_id: int
    ) -> tuple[np.ndarray, np.ndarray] | None:
        """Return the tokens added and removed relative to the pivot, or None if too many differ."""
        added = np.setdiff1d(
            self._set(probe_id), self._set(pivot_id), assume_unique=True
        )
        num_removed = self.sizes[pivot_id] - self.sizes[probe_id] + len(added)
        if len(added) + num_removed > MAX_DERIVED_DIFFERENCE * self.sizes[probe_id]:
            return None
        return added, np.setdiff1d(
            self._set(pivot_id), self._set(probe_id), assume_unique=True
        )

    def _holding(self, tokens: np.ndarray) -> np.ndarray:
        """Count how many of `tokens` each set contains; sets that are not indexed get zero."""
        postings = spread(
            self.lists[tokens], self.lists[tokens + 1] - self.lists[tokens]
        )
        return np.bincount(self.holders[postings], minlength=len(self.sizes))
