"""Assign vectors to overlapping cells using two small codebooks.

Each half of a rotated vector has a k-means codebook, and a cell is a pair of their centroids
(Babenko and Lempitsky, "The Inverted Multi-Index", 2012). A few thousand centroids fitted to a
bounded sample thus give millions of cells. With more cells, each vector needs more assignments to
share one with its neighbours, so this overlap is calibrated on pairs at the target similarity.
"""

import math
from dataclasses import dataclass

import numpy as np

from brackish.llm.arrays import (
    bounded_spans,
    lengths_to_offsets,
    offsets_to_segment_ids,
    ranges,
)

_KMEANS_ITERATIONS = 8
_MAX_DIMENSIONS = 1024
_ROWS_PER_BATCH = 2048
_PROBE_PAIRS = 2000
_PROBE_VALUES_PER_BATCH = 1 << 14


@dataclass(frozen=True)
class Cells:
    """A rotation matrix and the centroids for each half of the rotated unit vectors."""

    rotation: np.ndarray
    centres: tuple[np.ndarray, np.ndarray]

    @classmethod
    def fit(
        cls, values: np.ndarray, offsets: np.ndarray, codebook_size: int
    ) -> "Cells":
        """Fit ``codebook_size`` centroids to each half of the sampled ragged vectors."""
        dim = min(int(np.median(np.diff(offsets)) + 1) // 2 * 2, _MAX_DIMENSIONS)
        rotation = np.linalg.qr(np.random.default_rng(0).normal(size=(dim, dim)))[0]
        halves = np.hsplit(_rotate_and_normalise(values, offsets, rotation), 2)
        return cls(rotation, tuple(_fit_kmeans(half, codebook_size) for half in halves))

    @property
    def count(self) -> int:
        return len(self.centres[0]) ** 2

    def nearest(
        self, values: np.ndarray, offsets: np.ndarray, overlap: int
    ) -> np.ndarray:
        """Return the ids of each vector's ``overlap`` nearest cells, or all if there are fewer."""
        halves = np.hsplit(_rotate_and_normalise(values, offsets, self.rotation), 2)
        distances = [
            _relative_squared_distances(half, centres)
            for half, centres in zip(halves, self.centres)
        ]
        top_ids = [
            np.argsort(dist, axis=1, kind="stable")[:, :overlap] for dist in distances
        ]
        top_distances = [
            np.take_along_axis(dist, ids, axis=1)
            for dist, ids in zip(distances, top_ids)
        ]
        # The pair of the i-th and j-th nearest centroids is no closer than i * j - 1 other pairs.
        ranks = np.arange(1, top_ids[0].shape[1] + 1)
        first, second = np.nonzero(np.outer(ranks, ranks) <= overlap)
        cell_distances = top_distances[0][:, first] + top_distances[1][:, second]
        cell_ids = top_ids[0][:, first] * len(self.centres[0]) + top_ids[1][:, second]
        order = np.argsort(cell_distances, axis=1, kind="stable")[:, :overlap]
        return np.take_along_axis(cell_ids, order, axis=1)

    def overlap_for(
        self,
        values: np.ndarray,
        offsets: np.ndarray,
        cosine: float,
        target_recall: float,
    ) -> int:
        """Estimate the minimum overlap that reaches ``target_recall`` for pairs at ``cosine``.

        Pairs are generated from the given ragged vectors, which should be held out from fitting.
        """
        rng, min_overlaps = np.random.default_rng(1), []
        for _ in range(math.ceil(_PROBE_PAIRS / (len(offsets) - 1))):
            for start, end in bounded_spans(offsets, _PROBE_VALUES_PER_BATCH):
                batch = values[offsets[start] : offsets[end]]
                batch_offsets = offsets[start : end + 1] - offsets[start]
                min_overlaps += self._overlaps_to_meet(
                    batch,
                    _sample_vectors_at_cosine(batch, batch_offsets, cosine, rng),
                    batch_offsets,
                )
        return int(np.quantile(min_overlaps, target_recall, method="higher"))

    def _overlaps_to_meet(
        self,
        left: np.ndarray,
        right: np.ndarray,
        offsets: np.ndarray,
        n_probes: int = 16,
    ) -> list[int]:
        """Return the minimum overlap at which each pair shares a cell, in no particular order."""
        cell_ids = np.hstack(
            [self.nearest(side, offsets, n_probes) for side in (left, right)]
        )
        order = np.argsort(cell_ids, axis=1)
        is_shared = np.diff(np.take_along_axis(cell_ids, order, axis=1)) == 0
        ranks = order % (cell_ids.shape[1] // 2) + 1
        min_overlaps = np.where(
            is_shared, np.maximum(ranks[:, 1:], ranks[:, :-1]), n_probes + 1
        ).min(axis=1)
        is_unmatched = min_overlaps > n_probes
        lengths = np.diff(offsets)
        if not is_unmatched.any():
            return min_overlaps.tolist()
        retry_mask = np.repeat(is_unmatched, lengths)
        retry_offsets = lengths_to_offsets(lengths[is_unmatched])
        retry_overlaps = self._overlaps_to_meet(
            left[retry_mask], right[retry_mask], retry_offsets, 4 * n_probes
        )
        return min_overlaps[~is_unmatched].tolist() + retry_overlaps


def _sample_vectors_at_cosine(
    values: np.ndarray, offsets: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """Sample a vector at ``cosine`` to each ragged vector. 1-D vectors cannot be rotated."""
    row_ids = offsets_to_segment_ids(offsets)
    cosine = min(max(cosine, -1), 1)
    normalised = values / np.sqrt(np.bincount(row_ids, values**2))[row_ids]
    orthogonal = rng.normal(size=len(values))
    orthogonal -= normalised * np.bincount(row_ids, orthogonal * normalised)[row_ids]
    can_rotate = np.diff(offsets)[row_ids] > 1
    orthogonal /= np.where(
        can_rotate, np.sqrt(np.bincount(row_ids, orthogonal**2))[row_ids], 1
    )
    return np.where(
        can_rotate,
        cosine * normalised + math.sqrt(1 - cosine**2) * orthogonal,
        normalised,
    )


def _rotate_and_normalise(
    values: np.ndarray, offsets: np.ndarray, rotation: np.ndarray
) -> np.ndarray:
    """Normalise and rotate vectors, wrapping component indices modulo the rotation's dimension."""
    dim = len(rotation)
    row_ids = offsets_to_segment_ids(offsets)
    normalised = values / np.sqrt(np.bincount(row_ids, values**2))[row_ids]
    flat_indices = row_ids * dim + ranges(0, np.diff(offsets)) % dim
    resized = np.bincount(flat_indices, normalised, (len(offsets) - 1) * dim).reshape(
        -1, dim
    )
    return (resized @ rotation).astype(np.float32)


def _relative_squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return squared distances to the centroids, omitting each point's constant squared norm."""
    return (centres**2).sum(axis=1) - 2 * points @ centres.T


def _fit_kmeans(points: np.ndarray, n_clusters: int) -> np.ndarray:
    centres = points[:n_clusters].copy()
    batches = np.array_split(points, len(points) // _ROWS_PER_BATCH + 1)
    for _ in range(_KMEANS_ITERATIONS):
        labels = np.concatenate(
            [
                _relative_squared_distances(batch, centres).argmin(axis=1)
                for batch in batches
            ]
        )
        sizes = np.bincount(labels, minlength=len(centres))
        sums = np.column_stack(
            [np.bincount(labels, column, len(centres)) for column in points.T]
        )
        centres[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centres
