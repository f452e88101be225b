"""Detect dense clusters of near-duplicate vectors that need no pairwise search internally.

Two vectors within half the threshold angle of the same centroid are within the full angle of each
other. All pairs in such a cluster therefore match, and the match count follows from its size. A
cluster that holds a significant fraction of all vectors can be detected from a bounded sample.
"""

import math
from dataclasses import dataclass

import numpy as np

from brackish.llm.arrays import ranges

NO_DENSE_CLUSTER = -1
MAX_DENSE_CLUSTERS = 256

_MIN_SAMPLED_MEMBERS = 8
# Well above the rounding error of a double-precision cosine similarity.
_MARGIN = 1e-9


@dataclass(frozen=True)
class Crowds:
    """Dense cluster centroids and the minimum cosine similarity required for membership.

    ``hubs`` holds at most ``MAX_DENSE_CLUSTERS`` unit centroids, largest cluster first.
    """

    hubs: np.ndarray
    min_cosine: float

    @classmethod
    def fit(
        cls, values: np.ndarray, offsets: np.ndarray, threshold: float, min_share: float
    ) -> "Crowds":
        """Find dense clusters that hold at least ``min_share`` of a sample of ragged vectors."""
        lengths = np.diff(offsets)
        dim = int(np.bincount(lengths).argmax())
        unit_vectors = _unit_vectors_with_dimension(values, offsets, dim)[1]
        min_cosine = math.sqrt(max(1 + threshold, 0) / 2) + _MARGIN
        min_cluster_size = max(min_share * len(lengths), _MIN_SAMPLED_MEMBERS)

        centroids = []
        adjacency = unit_vectors[:MAX_DENSE_CLUSTERS] @ unit_vectors.T >= max(
            threshold, 0
        )
        while (
            neighbours := adjacency[adjacency.sum(axis=1).argmax()].copy()
        ).sum() >= min_cluster_size:
            centroid = unit_vectors[neighbours].sum(axis=0)
            centroid /= np.linalg.norm(centroid)
            if (
                unit_vectors[neighbours] @ centroid >= min_cosine
            ).sum() >= min_cluster_size:
                centroids.append(centroid)
            adjacency[:, neighbours] = False
        return cls(np.reshape(centroids, (len(centroids), dim)), min_cosine)

    def numbers(self, values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the id of each ragged vector's first matching cluster, or ``NO_DENSE_CLUSTER``."""
        cluster_ids = np.full(len(offsets) - 1, NO_DENSE_CLUSTER)
        if len(self.hubs):
            row_ids, unit_vectors = _unit_vectors_with_dimension(
                values, offsets, self.hubs.shape[1]
            )
            is_member = unit_vectors @ self.hubs.T >= self.min_cosine
            cluster_ids[row_ids] = np.where(
                is_member.any(axis=1), is_member.argmax(axis=1), NO_DENSE_CLUSTER
            )
        return cluster_ids


def _unit_vectors_with_dimension(
    values: np.ndarray, offsets: np.ndarray, dim: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and unit vectors of the rows that have ``dim`` components."""
    row_ids = np.flatnonzero(np.diff(offsets) == dim)
    vectors = values[ranges(offsets[row_ids], np.full(len(row_ids), dim))].reshape(
        -1, dim
    )
    return row_ids, vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
