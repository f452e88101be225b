"""Two-stage suffix array construction over a single task's bytes.

Only S-type suffixes (those smaller than their successor) are sorted by comparison. The remaining
L-type suffixes are induced in one scan over the first-byte buckets (Itoh and Tanaka, "An Efficient
Method for in Memory Construction of Suffix Arrays", 1999; Ko and Aluru, 2003).
"""

from itertools import pairwise

import numpy as np

from brackish.llm.arrays import (
    sliding_uint64,
    offsets_to_segment_ids,
    ranges,
    run_offsets,
    stable_argsort,
)

_BYTE_LIMITS = np.array([1 << 8 * n_bytes for n_bytes in range(8)], np.uint64)


def sort_suffixes(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the suffix array of ``data``, sorted by at least the first ``depth`` bytes."""
    if not len(data):
        return np.empty(0, np.int64)
    runs = run_offsets(data)
    is_s_type_run = np.append(data[runs[:-2]] < data[runs[1:-1]], False)
    s_suffixes = np.flatnonzero(np.repeat(is_s_type_run, np.diff(runs)))
    return _induced_sort(
        data, _sort_directly(data, s_suffixes, depth), ranges(0, np.diff(runs))
    )


def compute_lcp(data: np.ndarray, suffixes: np.ndarray, depth: int) -> np.ndarray:
    """Return each suffix's longest common prefix (LCP) length with the previous suffix.

    Lengths are in bytes and capped at ``depth``. The first entry is zero.
    """
    uint64_view = sliding_uint64(data, ">", beyond=depth)
    lcp = np.full(len(suffixes), depth, np.int32)
    lcp[:1] = 0
    active = np.arange(1, len(suffixes))
    left = suffixes[:-1]
    right = suffixes[1:]
    for offset in range(0, depth, 8):
        diff_bits = uint64_view[offset:][left] ^ uint64_view[offset:][right]
        mismatched = np.flatnonzero(diff_bits)
        matched = np.flatnonzero(diff_bits == 0)
        unmatched_bytes = np.searchsorted(_BYTE_LIMITS, diff_bits[mismatched], "right")
        lcp[active[mismatched]] = np.minimum(offset + 8 - unmatched_bytes, depth)
        active = active[matched]
        left = left[matched]
        right = right[matched]
    lcp[1:] = np.minimum(lcp[1:], len(data) - np.maximum(suffixes[:-1], suffixes[1:]))
    return lcp


def _sort_directly(data: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    """Sort suffixes eight bytes at a time, re-sorting only tied groups whose next bytes differ."""
    uint64_view = sliding_uint64(data, ">", beyond=depth)
    aligned_depth = -(-depth // 8) * 8
    group_ids = np.zeros(len(starts), np.int64)
    for offset in range(0, aligned_depth + 1, 8):
        if offset < aligned_depth:
            keys = uint64_view[offset:][starts].astype(np.uint64)
        else:
            # Padding is indistinguishable from zero bytes, so break remaining ties shortest first.
            keys = np.minimum(len(data) - starts, aligned_depth)
        needs_sort = np.zeros(len(starts), bool)
        needs_sort[
            group_ids[1:][(keys[1:] != keys[:-1]) & (group_ids[1:] == group_ids[:-1])]
        ] = True
        positions = np.flatnonzero(needs_sort[group_ids])
        by_key = positions[np.argsort(keys[positions])]
        order = by_key[stable_argsort(group_ids[by_key])]
        starts[positions], keys[positions] = starts[order], keys[order]
        if len(positions):
            group_ids = offsets_to_segment_ids(run_offsets(group_ids, keys))
    return starts


def _induced_sort(
    data: np.ndarray, s_suffixes: np.ndarray, offsets_in_run: np.ndarray
) -> np.ndarray:
    """Scan buckets in ascending order, inducing each suffix's L-type predecessor into its bucket.

    Within a bucket, induced suffixes precede the sorted S-type suffixes. Suffixes in a run of equal
    bytes would be appended to the bucket being scanned, so the whole run is placed in one step.
    """
    bounds = np.searchsorted(data[s_suffixes], np.arange(257))
    pending = [[np.empty(0, np.int64)] for _ in range(256)]
    pending[data[-1]].append(np.array([len(data) - 1]))
    buckets = []
    for byte in np.flatnonzero(np.bincount(data)):
        run_ends = np.concatenate(pending[byte])
        run_lengths = offsets_in_run[run_ends] + 1
        steps = ranges(0, run_lengths)
        induced = (np.repeat(run_ends, run_lengths) - steps)[stable_argsort(steps)]
        bucket = np.concatenate([induced, s_suffixes[bounds[byte] : bounds[byte + 1]]])
        buckets.append(bucket)

        l_suffixes = bucket[(bucket > 0) & (data[bucket - 1] > byte)] - 1
        l_suffixes = l_suffixes[np.argsort(data[l_suffixes], kind="stable")]
        target_buckets = data[l_suffixes]
        for low, high in pairwise(run_offsets(target_buckets)):
            pending[target_buckets[low]].append(l_suffixes[low:high])
    return np.concatenate(buckets)
