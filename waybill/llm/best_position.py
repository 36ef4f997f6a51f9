"""Exact top-k retrieval over impact-ordered posting lists, using the Best Position Algorithm.

Implements the direct-access variant from Akbarinia, Pacitti and Valduriez, "Best Position
Algorithms for Top-k Queries" (2007). Scoring a document reveals its position in every list. A
list's best position is the end of its fully seen prefix, and often lies far beyond the last
position read. The sum of the impacts at the best positions is an upper bound on the score of any
unseen document. Reading resumes directly after them, so no position is visited twice.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from waybill.llm.batches import spread


class Ranking(NamedTuple):
    """IDs and scores of the top documents, and the number of documents scored to find them."""

    ids: np.ndarray
    scores: np.ndarray
    scored: int


class ImpactLists:
    """Impact-ordered posting lists, built from concatenated lists each sorted by document index.

    Impacts must be positive. `ids` maps document indices to IDs, and `sizes` holds the length of
    each list.
    """

    def __init__(
        self, ids: np.ndarray, sizes: np.ndarray, docs: np.ndarray, impacts: np.ndarray
    ) -> None:
        self.ids = ids
        self.sizes = sizes
        self.starts = np.cumsum(sizes) - sizes
        list_idx = np.repeat(np.arange(len(sizes)), sizes)
        order = np.lexsort((-impacts, list_idx))
        self.docs = docs[order]
        self.impacts = impacts[order]
        # For random access: sorted (list, document) keys and each one's position in impact order.
        self.keys = list_idx * len(ids) + docs
        self.places = np.empty_like(order)
        self.places[order] = np.arange(len(order))

    def top(self, list_ids: np.ndarray, k: int) -> Ranking:
        """Return the top `k` documents by total impact over `list_ids`; the smaller ID wins ties.

        The search stops early only when the threshold is strictly below the kth score, since an
        unseen document with an equal score might have a smaller ID. The number of positions read
        doubles on each iteration, which keeps the iteration count low.
        """
        starts = self.starts[list_ids]
        sizes = self.sizes[list_ids]
        # One flag per position, plus a sentinel after each list that is never set.
        ends = np.cumsum(sizes + 1) - 1
        flag_offsets = ends - sizes - starts
        seen = np.zeros(ends[-1] + 1, np.bool_)
        ids = self.ids[:0]
        scores = self.impacts[:0]
        num_scored = 0
        batch_size = k
        while True:
            unseen = np.flatnonzero(~seen)
            first_unseen = unseen.searchsorted(ends - sizes)
            remaining = unseen.searchsorted(ends) - first_unseen
            best_positions = (unseen[first_unseen] - flag_offsets - 1)[remaining > 0]
            can_stop = len(ids) == k and self.impacts[best_positions].sum() < scores[-1]
            if can_stop or not remaining.any():
                return Ranking(ids, scores, num_scored)

            read_counts = np.minimum(remaining, batch_size)
            positions = unseen[spread(first_unseen, read_counts)] - np.repeat(
                flag_offsets, read_counts
            )
            docs = np.flatnonzero(np.bincount(self.docs[positions]))
            # Skip exhausted lists, which cannot contain any of these unseen documents.
            active_lists = np.flatnonzero(remaining)
            list_idx, doc_idx, positions = self._look_up(list_ids[active_lists], docs)
            seen[positions + flag_offsets[active_lists[list_idx]]] = True
            batch_scores = np.zeros(len(docs), self.impacts.dtype)
            np.add.at(batch_scores, doc_idx, self.impacts[positions])

            ids = np.append(ids, self.ids[docs])
            scores = np.append(scores, batch_scores)
            top_k = np.lexsort((ids, -scores))[:k]
            ids = ids[top_k]
            scores = scores[top_k]
            num_scored = num_scored + len(docs)
            batch_size = 2 * batch_size

    def _look_up(self, list_ids: np.ndarray, docs: np.ndarray) -> tuple:
        """Return indices into `list_ids` and `docs`, and the position, of each matching posting."""
        lookup_keys = list_ids[:, None] * len(self.ids) + docs
        key_idx = self.keys.searchsorted(lookup_keys)
        list_idx, doc_idx = np.nonzero(
            self.keys.take(key_idx, mode="clip") == lookup_keys
        )
        return list_idx, doc_idx, self.places[key_idx[list_idx, doc_idx]]
