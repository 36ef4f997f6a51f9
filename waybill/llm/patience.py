"""Patience diff: find the common blocks of two sequences, anchored on their rarest shared items."""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Hashable, Sequence
from itertools import chain
from operator import itemgetter


def find_common_blocks(
    old: Sequence[Hashable], new: Sequence[Hashable]
) -> list[tuple[int, int, int]]:
    """Return matching blocks as `(start in old, start in new, length)`, ascending in both.

    Items that occur once on each side are matched along their longest increasing subsequence. Each
    match is extended over adjacent equal items, and the remaining gaps are aligned the same way.
    """
    blocks, gaps = [], [(0, len(old), 0, len(new))]
    while gaps:
        old_start, old_end, new_start, new_end = gaps.pop()
        anchors = _find_anchors(
            old, range(old_start, old_end), new, range(new_start, new_end)
        )
        anchors = _longest_increasing_subsequence(anchors)
        for old_idx, new_idx in anchors:
            if old_idx < old_start or new_idx < new_start:
                continue
            while (
                old_idx > old_start
                and new_idx > new_start
                and old[old_idx - 1] == new[new_idx - 1]
            ):
                old_idx, new_idx = old_idx - 1, new_idx - 1
            max_length = min(old_end - old_idx, new_end - new_idx)
            length = 0
            while (
                length < max_length and old[old_idx + length] == new[new_idx + length]
            ):
                length += 1
            blocks.append((old_idx, new_idx, length))
            gaps.append((old_start, old_idx, new_start, new_idx))
            old_start = old_idx + length
            new_start = new_idx + length
        if anchors:
            gaps.append((old_start, old_end, new_start, new_end))
    return sorted(blocks)


def _find_anchors(
    old: Sequence, old_range: range, new: Sequence, new_range: range
) -> list:
    """Return index pairs of items unique on both sides, falling back to the rarest shared items."""
    if not old_range or not new_range:
        return []
    old_positions = defaultdict(list)
    new_positions = defaultdict(list)
    for i in old_range:
        old_positions[old[i]].append(i)
    for i in new_range:
        if new[i] in old_positions:
            new_positions[new[i]].append(i)
    common = [
        (old_positions[item], positions) for item, positions in new_positions.items()
    ]
    min_count = min((len(left) + len(right) for left, right in common), default=0)
    rarest = [
        zip(left, right)
        for left, right in common
        if len(left) + len(right) == min_count
    ]
    return sorted(chain.from_iterable(rarest), key=itemgetter(1))


def _longest_increasing_subsequence(
    pairs: list[tuple[int, int]],
) -> list[tuple[int, int]]:
    """Return the longest subsequence of `pairs` whose first elements increase.

    Uses patience sorting. `pairs` must already be sorted by their second element.
    """
    pile_tops, piles = [], []
    for pair in pairs:
        pile_idx = bisect_left(pile_tops, pair[0])
        pile_tops[pile_idx : pile_idx + 1] = [pair[0]]
        piles[pile_idx : pile_idx + 1] = [
            (pair, piles[pile_idx - 1] if pile_idx else None)
        ]
    subsequence = []
    node = piles[-1] if piles else None
    while node:
        pair, node = node
        subsequence.append(pair)
    return subsequence[::-1]
