"""Build and beam-search a directed proximity graph over the vectors of one shard.

Based on Subramanya et al., "DiskANN" (2019). Points are inserted in batches: greedy search finds
candidate neighbours for each point, and robust pruning drops those dominated by a closer selected
neighbour. Searches run in lockstep so that the computation is vectorized in numpy.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

BATCH_SIZE = 256
CACHE_BYTES = 1 << 18
# Normalized coordinates are clipped to this magnitude so that their squares stay finite in float32.
SENTINEL_COORDINATE = 1e15
# Key of an empty beam slot. It sorts last and counts as already expanded.
EMPTY_SLOT = np.iinfo(np.int64).max


@dataclass
class ProximityGraph:
    """Directed graph for approximate nearest neighbour search.

    `edges[i]` holds the out-neighbours of `points[i]`, padded with `len(points)`. Searches start at
    `entries`, from which every point is reachable, and compare distances in the given `precision`.
    """

    points: np.ndarray
    edges: np.ndarray
    entries: np.ndarray
    precision: type = np.float64

    def __post_init__(self) -> None:
        # Centring and scaling preserves distance ordering. Medians are robust to outliers, so the
        # bulk of the points keeps its floating-point precision.
        self.scale = np.abs(self.points).max() or 1.0
        self.centre = np.median(self.points / self.scale, axis=0)
        self.spread = (
            np.median(np.abs(self.points / self.scale - self.centre).max(axis=1)) or 1.0
        )
        self.placed = np.pad(self.place(self.points), [(0, 1), (0, 0)])

    def place(self, vectors: np.ndarray) -> np.ndarray:
        limit = SENTINEL_COORDINATE * self.spread
        centred = (vectors / self.scale - self.centre).clip(-limit, limit)
        return (centred / self.spread).astype(self.precision)

    def search(self, queries: np.ndarray, beam_width: int) -> np.ndarray:
        """Return each query's `beam_width` nearest points found, in order, padded like `edges`."""
        batches = np.split(
            self.place(queries), range(BATCH_SIZE, len(queries), BATCH_SIZE)
        )
        return np.vstack([self.walk(batch, beam_width)[0] for batch in batches])

    def walk(
        self, queries: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run beam search and return the final beams and the points that were expanded.

        Each step expands the nearest unexpanded point in each beam, until none remain. A beam entry
        is packed into one integer key: the high bits of the distance, the point index and an
        expanded flag. This lets a single sort merge new points into the beam.
        """
        n_queries, pad_id = len(queries), len(self.points)
        low_mask = (2 << pad_id.bit_length()) - 1
        visited = np.zeros(n_queries * (pad_id + 1), np.bool_)
        visited[pad_id :: pad_id + 1] = True
        results = np.empty((n_queries, beam_width), np.int64)
        expanded = []
        active = np.arange(n_queries)
        beams = np.full((n_queries, beam_width), EMPTY_SLOT)
        candidates = np.tile(self.entries, (n_queries, 1))
        while len(active):
            flat_idx = active[:, None] * (pad_id + 1) + candidates
            unvisited = np.flatnonzero(~visited.take(flat_idx))
            visited[flat_idx.take(unvisited)] = True
            nodes = candidates.take(unvisited)
            keys = np.full(candidates.size, EMPTY_SLOT)
            distances = self._distances(
                queries, unvisited // candidates.shape[1], nodes
            )
            keys[unvisited] = distances.view(np.int64) & ~low_mask | nodes << 1
            beams = np.concatenate([beams, keys.reshape(candidates.shape)], axis=1)
            beams.sort()
            beams = beams[:, :beam_width]

            nearest_idx = np.arange(len(active)), (beams & 1).argmin(axis=1)
            nearest_keys = beams[nearest_idx]
            beams[nearest_idx] = nearest_keys | 1
            has_next = nearest_keys & 1 == 0
            if not has_next.all():
                results[active[~has_next]] = beams[~has_next]
                active = active[has_next]
                queries = queries[has_next]
                beams = beams[has_next]
            nodes = (nearest_keys[has_next] & low_mask) >> 1
            expanded.append(np.full(n_queries, pad_id))
            expanded[-1][active] = nodes
            candidates = self.edges.take(nodes, axis=0)
        return np.minimum((results & low_mask) >> 1, pad_id), np.stack(expanded, axis=1)

    def prune(
        self, nodes: np.ndarray, candidates: np.ndarray, degree: int, alpha: float
    ) -> None:
        """Select each node's out-edges from its distinct candidates, nearest first.

        A candidate is dropped if a selected neighbour is `alpha` times closer to it than the node
        is. A first pass with alpha = 1 keeps long-range edges that a dense cluster would displace.
        """
        pad_id = len(self.points)
        rows = np.arange(len(nodes))
        node_vectors = self.placed[nodes]
        candidates = np.where(candidates == nodes[:, None], pad_id, candidates)
        distances = np.full(candidates.shape, np.inf)
        is_valid = candidates < pad_id
        distances[is_valid] = self._distances(
            node_vectors, is_valid.nonzero()[0], candidates[is_valid]
        )
        order = distances.argsort(kind="stable")[
            :, : is_valid.sum(axis=1).max().clip(1, 3 * degree)
        ]
        candidates = np.take_along_axis(candidates, order, axis=1)
        gram = np.empty((*candidates.shape, candidates.shape[1]), self.precision)
        for chunk in self._pieces(candidates):
            # Centre on the node to avoid losing precision on distances within a dense cluster.
            vectors = self.placed.take(candidates[chunk], axis=0)
            vectors -= node_vectors[chunk, None]
            np.matmul(vectors, vectors.transpose(0, 2, 1).copy(), gram[chunk])
        distances = gram.diagonal(axis1=1, axis2=2).copy()

        edges = np.full_like(self.edges[nodes], pad_id)
        n_edges = np.zeros(len(nodes), np.int64)
        dist_to_selected = np.full_like(distances, np.inf)
        is_available = candidates < pad_id
        for alpha_sq in (1.0, alpha**2):
            while True:
                is_eligible = is_available & (alpha_sq * dist_to_selected > distances)
                best = is_eligible.argmax(axis=1)
                can_add = is_eligible[rows, best] & (n_edges < degree)
                if not can_add.any():
                    break
                dist_to_best = (
                    distances + distances[rows, best, None] - 2 * gram[rows, best]
                )
                dist_to_best[~can_add] = np.inf
                np.minimum(dist_to_selected, dist_to_best, out=dist_to_selected)
                selected = rows[can_add], best[can_add]
                edges[can_add, n_edges[can_add]], is_available[selected] = (
                    candidates[selected],
                    False,
                )
                n_edges += can_add
        self.edges[nodes] = edges

    def link_back(self, nodes: np.ndarray, degree: int, alpha: float) -> None:
        """Add reverse edges for the new nodes, and prune adjacency lists that overflow."""
        pad_id = len(self.points)
        capacity = self.edges.shape[1]
        source_idx, slot = np.nonzero(self.edges[nodes] < pad_id)
        targets = self.edges[nodes[source_idx], slot]
        order = np.argsort(targets, kind="stable")
        sources = nodes[source_idx[order]]
        targets, starts, row = np.unique(
            targets[order], return_index=True, return_inverse=True
        )
        insert_at = (
            (self.edges[targets] < pad_id).sum(axis=1)[row]
            + np.arange(len(row))
            - starts[row]
        )
        adjacency = np.full(
            (len(targets), max(capacity, insert_at.max() + 1) + 1), pad_id
        )
        adjacency[:, :capacity] = self.edges[targets]
        adjacency[row, insert_at] = sources
        self.edges[targets] = adjacency[:, :capacity]
        overflow_rows = np.flatnonzero(adjacency[:, capacity] < pad_id)
        for start in range(0, len(overflow_rows), BATCH_SIZE):
            batch = overflow_rows[start : start + BATCH_SIZE]
            self.prune(targets[batch], adjacency[batch], degree, alpha)

    def _distances(
        self, queries: np.ndarray, query_idx: np.ndarray, nodes: np.ndarray
    ) -> np.ndarray:
        """Return the squared distance from each node to its query in `queries[query_idx]`."""
        distances = np.empty(len(nodes), self.precision)
        for chunk in self._pieces(nodes):
            diffs = self.placed.take(nodes[chunk], axis=0)
            diffs -= queries.take(query_idx[chunk], axis=0)
            np.einsum("ij,ij->i", diffs, diffs, out=distances[chunk])
        return distances.astype(np.float64, copy=False)

    def _pieces(self, nodes: np.ndarray) -> list[slice]:
        """Return row slices sized so that each slice's vectors fit in the CPU cache."""
        step = max(
            CACHE_BYTES // (math.prod(nodes.shape[1:]) * self.placed[0].nbytes), 1
        )
        return [slice(start, start + step) for start in range(0, len(nodes), step)]


def build_graph(
    points: np.ndarray, degree: int, beam_width: int, alpha: float
) -> ProximityGraph:
    """Build a proximity graph over distinct points.

    Adjacency lists grow to 1.5 times `degree` before they are pruned. Edge selection only needs
    float32, which halves the memory read at each step.
    """
    n_points = len(points)
    empty_edges = np.full((n_points, degree + degree // 2), n_points)
    graph = ProximityGraph(points, empty_edges, np.zeros(1, np.int64), np.float32)
    graph.entries[0] = np.square(graph.placed[:n_points]).sum(axis=1).argmin()
    order = np.random.default_rng(0).permutation(
        np.delete(np.arange(n_points), graph.entries)
    )
    n_inserted = 0
    while n_inserted < len(order):
        nodes = order[
            n_inserted : n_inserted + min(max(n_inserted // 2, 1), BATCH_SIZE)
        ]
        graph.prune(
            nodes, graph.walk(graph.placed[nodes], beam_width)[1], degree, alpha
        )
        graph.link_back(nodes, degree, alpha)
        n_inserted += len(nodes)

    # Pruning can remove a point's last incoming edge, so add unreachable points as entry points.
    visited = np.append(np.zeros(n_points, np.bool_), True)
    frontier = graph.entries
    while len(frontier):
        visited[frontier] = True
        frontier = np.unique(graph.edges[frontier])
        frontier = frontier[~visited[frontier]]
        if not len(frontier):
            frontier = np.flatnonzero(~visited)[:1]
            graph.entries = np.append(graph.entries, frontier)
    return graph
