"""Build and range-search a flat proximity graph over the unit vectors of a single task.

Based on Subramanya et al., "DiskANN: Fast Accurate Billion-point Nearest Neighbor Search on a
Single Node" (2019). Pruning is vectorised across nodes, and search across queries.
"""

from typing import NamedTuple

import numpy as np

from brackish.llm.arrays import (
    bounded_spans,
    distinct_pairs,
    lengths_to_offsets,
    ranges,
)

ROWS_PER_BATCH = 256

_VALUES_PER_BATCH = 1 << 20


class Graph(NamedTuple):
    """Adjacency lists in compressed sparse row (CSR) format."""

    neighbours: np.ndarray
    offsets: np.ndarray

    @classmethod
    def undirected(
        cls, sources: np.ndarray, targets: np.ndarray, n_nodes: int
    ) -> "Graph":
        edges = distinct_pairs(np.append(sources, targets), np.append(targets, sources))
        return cls(
            edges[1], lengths_to_offsets(np.bincount(edges[0], minlength=n_nodes))
        )


def dot_products(
    vectors: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute the dot product of each pair of rows, in batches to bound memory use."""
    products = np.empty(len(left), vectors.dtype)
    batch_size = _VALUES_PER_BATCH // vectors.shape[1] + 1
    for start in range(0, len(left), batch_size):
        batch = slice(start, start + batch_size)
        products[batch] = np.vecdot(
            vectors.take(left[batch], 0), vectors.take(right[batch], 0)
        )
    return products


def find_medoid(vectors: np.ndarray) -> int:
    """Return the index of the vector nearest to the mean."""
    return int((vectors @ vectors.mean(axis=0)).argmax())


def build_pruned_edges(
    vectors: np.ndarray, degree: int, alpha: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sources and targets of at most ``degree`` edges per node, sorted by source.

    A node's candidates are its nearest neighbours and a few long-range nodes, taken nearest first.
    A candidate is pruned if a selected neighbour is ``alpha`` times closer to it than the node is.
    """
    n_nearest = min(2 * degree, len(vectors))
    long_range = np.random.default_rng(0).integers(
        len(vectors), size=(len(vectors), degree // 2 + 1)
    )
    long_range[:, 0] = find_medoid(vectors)
    sources, targets = [], []
    for nodes in np.array_split(
        np.arange(len(vectors)), len(vectors) // ROWS_PER_BATCH + 1
    ):
        similarities = vectors[nodes] @ vectors.T
        nearest = np.argpartition(-similarities, n_nearest - 1, axis=1)[:, :n_nearest]
        candidates = np.hstack([nearest, long_range[nodes]])
        distances = 1 - np.take_along_axis(similarities, candidates, axis=1)
        candidates = np.take_along_axis(candidates, distances.argsort(axis=1), axis=1)
        distances = np.sort(distances, axis=1)
        pairwise_distances = 1 - vectors[candidates] @ vectors[candidates].transpose(
            0, 2, 1
        )

        is_eligible = candidates != nodes[:, None]
        is_selected = np.zeros(candidates.shape, bool)
        for rank in range(candidates.shape[1]):
            is_selected[:, rank] = is_eligible[:, rank] & (
                is_selected.sum(axis=1) < degree
            )
            is_eligible &= ~(
                is_selected[:, rank, None]
                & (alpha**2 * pairwise_distances[:, rank] <= distances)
            )
        sources.append(np.repeat(nodes, is_selected.sum(axis=1)))
        targets.append(candidates[is_selected])
    return np.concatenate(sources), np.concatenate(targets)


class RangeSearch:
    """Greedy beam search followed by range expansion, using nodes of the graph as queries."""

    def __init__(self, vectors: np.ndarray, graph: Graph, queries: np.ndarray):
        self._vectors = vectors
        self._graph = graph
        self._queries = queries
        self._scores = np.full((len(queries), len(vectors)), -np.inf, np.float32)
        self._unexpanded = self._scores.copy()

    def run(
        self, entries: list[int], beam: int, min_cosine: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (query, visited node) pairs with a similarity of at least ``min_cosine``.

        Starting from ``entries``, each query expands its best unexpanded node until ``beam``
        expanded nodes score higher. It then expands every node in range until none remain.
        """
        rows = np.arange(len(self._queries))
        for entry in entries:
            self._visit(rows, np.full(len(rows), entry))
        beam_scores = np.full((len(rows), beam), -np.inf, np.float32)
        while True:
            nodes = self._unexpanded.argmax(axis=1)
            worst_slots = beam_scores.argmin(axis=1)
            active_rows = np.flatnonzero(
                self._unexpanded[rows, nodes] > beam_scores[rows, worst_slots]
            )
            if not len(active_rows):
                break
            beam_scores[active_rows, worst_slots[active_rows]] = self._scores[
                active_rows, nodes[active_rows]
            ]
            self._expand(active_rows, nodes[active_rows])

        # Seed range expansion with each query's own node, in case the greedy search missed it.
        self._visit(rows, self._queries)
        while len((frontier := np.nonzero(self._unexpanded >= min_cosine))[0]):
            self._expand(*frontier)
        rows, nodes = np.nonzero(self._scores >= min_cosine)
        return self._queries[rows], nodes

    def _expand(self, rows: np.ndarray, nodes: np.ndarray) -> None:
        self._unexpanded[rows, nodes] = -np.inf
        neighbours, offsets = self._graph
        degrees = offsets[nodes + 1] - offsets[nodes]
        for start, end in bounded_spans(lengths_to_offsets(degrees), _VALUES_PER_BATCH):
            edges = ranges(offsets[nodes[start:end]], degrees[start:end])
            self._visit(
                np.repeat(rows[start:end], degrees[start:end]), neighbours[edges]
            )

    def _visit(self, rows: np.ndarray, nodes: np.ndarray) -> None:
        is_unvisited = self._scores[rows, nodes] == -np.inf
        rows, nodes = distinct_pairs(rows[is_unvisited], nodes[is_unvisited])
        scores = dot_products(self._vectors, self._queries[rows], nodes)
        self._scores[rows, nodes] = self._unexpanded[rows, nodes] = scores
