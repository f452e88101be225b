"""Prefix, positional and suffix filters for an exact set-similarity join within one task.

Based on Xiao, Wang, Lin and Yu, "Efficient Similarity Joins for Near Duplicate Detection" (2008).
All sets are sorted by the same global element order. Elements unique to one set sort first; they
count towards the set's size but are not listed. All calculations use integer arithmetic.
"""

from collections.abc import Callable, Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np

from brackish.llm.arrays import (
    bounded_spans,
    lengths_to_offsets,
    offsets_to_segment_ids,
    ranges,
    run_offsets,
    stable_argsort,
)

_BATCH_SIZE = 1 << 19
_SUFFIX_PARTS = 4


class _Candidates(NamedTuple):
    """Candidate set pairs, with each side's flat-array position of their first common element."""

    larger: np.ndarray
    smaller: np.ndarray
    in_larger: np.ndarray
    in_smaller: np.ndarray

    def where(self, mask: np.ndarray) -> "_Candidates":
        return _Candidates(*(column[mask] for column in self))


def _ceil_fraction(sizes: np.ndarray, fraction: Fraction) -> np.ndarray:
    """Return ``ceil(size * fraction)`` for each size."""
    return -(-sizes * fraction.numerator // fraction.denominator)


def probe_prefix_length(
    sizes: np.ndarray, listed: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return each set's prefix length, in listed elements, that any similar set must overlap."""
    return (listed - _ceil_fraction(sizes, threshold) + 1).clip(0, listed)


def index_prefix_length(
    sizes: np.ndarray, listed: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return the shorter prefix length needed to match similar sets of equal or greater size."""
    return probe_prefix_length(sizes, listed, 2 * threshold / (1 + threshold))


class SetJoin:
    """Self-join of ragged, sorted sets on a Jaccard similarity of at least ``threshold``."""

    def __init__(
        self,
        elements: np.ndarray,
        offsets: np.ndarray,
        sizes: np.ndarray,
        threshold: Fraction,
    ):
        self._offsets = offsets
        self._sizes = sizes
        self._threshold = threshold
        self._universe, self._ranks = np.unique(elements, return_inverse=True)
        self._owners = offsets_to_segment_ids(offsets)
        self._places = self._owners << 32 | self._ranks

    def similar_pairs(
        self,
        join_keys: np.ndarray,
        pair_filter: Callable[[np.ndarray, np.ndarray], np.ndarray],
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return both set indices and the overlap of each similar pair passing ``pair_filter``.

        Only pairs whose first common element is in ``join_keys`` are included.
        """
        is_join_key = np.zeros(len(self._universe), bool)
        is_join_key[np.searchsorted(self._universe, join_keys)] = True
        bitsets = self._bit_rows()
        results = [np.empty((3, 0), np.int64)]
        for pairs in self._prefix_matches():
            on_join_key = is_join_key[self._ranks[pairs.in_larger]]
            pairs = pairs.where(on_join_key & pair_filter(pairs.larger, pairs.smaller))
            pairs = pairs.where(self._positional_bound(pairs) >= self._needed(pairs))
            pairs = pairs.where(self._suffix_bound(pairs) >= self._needed(pairs))
            overlaps = _count_overlaps(bitsets, pairs)
            is_similar = overlaps >= self._needed(pairs)
            results.append(
                np.stack([pairs.larger, pairs.smaller, overlaps])[:, is_similar]
            )
        return tuple(np.concatenate(results, axis=1))

    def _prefix_matches(self) -> Iterator[_Candidates]:
        """Yield distinct pairs that pass the length and prefix filters, in bounded batches."""
        sizes = self._sizes
        starts = self._offsets[:-1]
        listed = np.diff(self._offsets)
        index = ranges(starts, index_prefix_length(sizes, listed, self._threshold))
        index = index[stable_argsort(self._ranks[index])]
        posting_offsets = lengths_to_offsets(
            np.bincount(self._ranks[index], minlength=len(self._universe))
        )

        probe_lengths = probe_prefix_length(sizes, listed, self._threshold)
        probes = ranges(starts, probe_lengths)
        probe_offsets = lengths_to_offsets(probe_lengths)
        first_hits = posting_offsets[self._ranks[probes]]
        n_hits = posting_offsets[self._ranks[probes] + 1] - first_hits
        sort_keys = sizes << 32 | np.arange(len(sizes))
        min_sizes = _ceil_fraction(sizes, self._threshold)

        for low, high in bounded_spans(
            lengths_to_offsets(n_hits)[probe_offsets], _BATCH_SIZE
        ):
            batch = slice(probe_offsets[low], probe_offsets[high])
            probe_pos = np.repeat(probes[batch], n_hits[batch])
            index_pos = index[ranges(first_hits[batch], n_hits[batch])]
            pairs = _Candidates(
                self._owners[probe_pos], self._owners[index_pos], probe_pos, index_pos
            )
            pairs = pairs.where(
                (sort_keys[pairs.smaller] < sort_keys[pairs.larger])
                & (sizes[pairs.smaller] >= min_sizes[pairs.larger])
            )
            pair_keys = pairs.larger * len(sizes) + pairs.smaller
            order = stable_argsort(pair_keys)
            yield pairs.where(order[run_offsets(pair_keys[order])[:-1]])

    def _needed(self, pairs: _Candidates) -> np.ndarray:
        total_sizes = self._sizes[pairs.larger] + self._sizes[pairs.smaller]
        return _ceil_fraction(total_sizes, self._threshold / (1 + self._threshold))

    def _positional_bound(self, pairs: _Candidates) -> np.ndarray:
        """Upper-bound the overlap by the shorter of the suffixes starting at the first match."""
        ends = self._offsets[1:]
        return np.minimum(
            ends[pairs.larger] - pairs.in_larger, ends[pairs.smaller] - pairs.in_smaller
        )

    def _suffix_bound(self, pairs: _Candidates) -> np.ndarray:
        """Upper-bound the overlap by splitting both suffixes at the same pivots.

        Each part contributes at most the length of its shorter side.
        """
        ends = self._offsets[1:]
        suffix_lengths = ends[pairs.smaller] - pairs.in_smaller
        smaller_splits = (
            pairs.in_smaller
            + np.arange(_SUFFIX_PARTS + 1)[:, None] * suffix_lengths // _SUFFIX_PARTS
        )
        pivots = np.searchsorted(
            self._places, pairs.larger << 32 | self._ranks[smaller_splits[1:-1]]
        )
        larger_splits = np.vstack([pairs.in_larger, pivots, ends[pairs.larger]])
        return np.minimum(
            np.diff(smaller_splits, axis=0), np.diff(larger_splits, axis=0)
        ).sum(axis=0)

    def _bit_rows(self) -> np.ndarray:
        """Encode each set as a bitset over the elements that occur in at least two sets."""
        is_shared = np.bincount(self._ranks) > 1
        mask = is_shared[self._ranks]
        columns = (np.cumsum(is_shared) - 1)[self._ranks[mask]]
        width = int(is_shared.sum()) // 64 + 1
        bitsets = np.zeros(len(self._sizes) * width, np.uint64)
        word_indices = self._owners[mask] * width + (columns >> 6)
        np.add.at(
            bitsets, word_indices, np.uint64(1) << (columns & 63).astype(np.uint64)
        )
        return bitsets.reshape(-1, width)


def _count_overlaps(bitsets: np.ndarray, pairs: _Candidates) -> np.ndarray:
    overlaps = np.empty(len(pairs.larger), np.int64)
    pairs_per_batch = _BATCH_SIZE // bitsets.shape[1] + 1
    for start in range(0, len(overlaps), pairs_per_batch):
        batch = slice(start, start + pairs_per_batch)
        intersections = bitsets[pairs.larger[batch]] & bitsets[pairs.smaller[batch]]
        overlaps[batch] = np.bitwise_count(intersections).sum(axis=1)
    return overlaps
