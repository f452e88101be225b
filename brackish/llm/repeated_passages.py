"""Remove passages that already occur in an earlier document, using sharded suffix arrays.

A *window* is a substring of ``min_bytes`` bytes. Equal windows must reach the same suffix array:

1. A window's *anchor* (minimiser) is the smallest hash of its substrings of about half its length.
   Equal windows have equal anchors, so an anchor unique to one document rules out a duplicate.
2. Each shared anchor gets a partition key, ``home``, taken from one of its occurrences. Adjacent
   windows of a copied passage share the key, so they are shuffled as one segment with little
   data amplification.
3. Segments are sharded by that key. Each shard sorts its suffixes; neighbours with a common prefix
   of ``min_bytes`` are equal windows, and all but those with the lowest document id are duplicates.
4. A skewed key that would fill over half a shard is salted into sub-partitions (``lanes``). Each
   emits the first occurrence of each of its windows, packed into blocks by hash bucket, for a
   second comparison across lanes.

Hashes only determine partitioning. Every removal is based on an exact byte comparison.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brackish.llm.arrays import (
    GOLDEN_GAMMA,
    sliding_uint64,
    mix64,
    offsets_to_segment_ids,
    pack_binary,
    run_offsets,
    unpack_binary,
)
from brackish.llm.census import (
    CHUNK_BYTES,
    ChunkKeys,
    KeyStatsLookup,
    map_with_key_stats,
)
from brackish.llm.documents import (
    join_doc_results,
    repartition_groups,
    let,
    select_text_bytes,
    text_or_empty,
)
from brackish.llm.scratch import Store, store, working_tables
from brackish.llm.suffix_array import compute_lcp, sort_suffixes
from brackish.llm.words import hash_spans
from brackish.operators.joins import join_attributes, broadcast_if_small

_HOME_BYTES = 1024
# Shuffle overhead per segment row, excluding its text.
_ROW_BYTES = 64
_WINDOWS_PER_BATCH = 1 << 15
_LANES_PER_BUCKET = 4
_SPAN_SCHEMA = "doc_id long, text_hash long, start long, end long"


class _AnchorRuns(NamedTuple):
    """Runs of windows sharing an anchor, with each run's row, in-row offset and window count."""

    anchors: np.ndarray
    rows: np.ndarray
    starts: np.ndarray
    counts: np.ndarray


def remove_repeated_passages(
    docs: DataFrame,
    min_bytes: int = 50,
    shard_bytes: int = 1 << 19,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Remove substrings of at least ``min_bytes`` bytes that occur in a document with a lower id.

    Adds ``removed`` (the maximal spans, as ``start`` and ``end`` byte offsets), ``kept_bytes`` (the
    remaining bytes) and ``kept_text`` (those bytes as text, with U+FFFD for any split character).
    Matching uses the original texts, and matches never cross document boundaries.

    Every row is returned, and null text is treated as empty. Duplicates within a document or
    between rows with the same id are kept. Rows with a null id are excluded from matching. Texts
    are never truncated. ``shard_bytes`` and ``chunk_bytes`` only control task size.
    """
    if min_bytes < 8:
        raise ValueError("min_bytes must be at least 8")

    with working_tables(docs.sparkSession) as materialise:
        segments_df = map_with_key_stats(
            select_text_bytes(docs).where("doc_id IS NOT NULL"),
            lambda chunk: _anchor_keys(chunk, min_bytes),
            lambda chunk, lookup_stats: _extract_shared_segments(
                chunk, lookup_stats, min_bytes
            ),
            "doc_id long, text_hash long, start long, home long, size long, piece binary",
            chunk_bytes,
        )
        spans_df = _find_repeated_spans(
            materialise(segments_df, "pieces"), min_bytes, shard_bytes, materialise
        )
        removed_df = store(_merge_spans(spans_df), "passages")
    return join_doc_results(docs, removed_df, _remove_spans)


def _window_anchors(uint64_view: np.ndarray, min_bytes: int) -> np.ndarray:
    """Compute the anchor of every window within a sliding eight-byte view of the text."""
    width = max(8, min_bytes // 16 * 8)
    mixed = mix64(uint64_view)
    hashes = mixed[: len(mixed) - width + 8]
    for shift in range(8, width, 8):
        hashes = hashes * GOLDEN_GAMMA + mixed[shift : shift + len(hashes)]
    n_covered, n_substrings = 1, min_bytes - width + 1
    while n_covered < n_substrings:
        step = min(n_covered, n_substrings - n_covered)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        n_covered += step
    return hashes


def _anchor_runs(data: np.ndarray, offsets: np.ndarray, min_bytes: int) -> _AnchorRuns:
    uint64_view = sliding_uint64(data)
    start_limits = np.maximum(offsets[1:] - min_bytes + 1, offsets[:-1])
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = is_boundary[start_limits] = is_boundary[
        ::_WINDOWS_PER_BATCH
    ] = True

    n_windows = max(len(data) - min_bytes + 1, 0)
    anchor_batches = [np.empty(0, np.uint64)]
    for low in range(0, n_windows, _WINDOWS_PER_BATCH):
        high = min(low + _WINDOWS_PER_BATCH, n_windows)
        anchors = _window_anchors(uint64_view[low : high + min_bytes - 8], min_bytes)
        is_boundary[low + 1 : high] |= anchors[1:] != anchors[:-1]
        anchor_batches.append(anchors[is_boundary[low:high]])

    starts = np.flatnonzero(is_boundary[:n_windows])
    rows = offsets_to_segment_ids(np.searchsorted(starts, offsets))
    counts = np.diff(starts, append=n_windows)
    runs = mix64(np.concatenate(anchor_batches)), rows, starts - offsets[rows], counts
    within_text = starts < start_limits[rows]
    return _AnchorRuns(*(column[within_text] for column in runs))


def _anchor_keys(chunk: pa.Table, min_bytes: int) -> ChunkKeys:
    """Label anchors by document, then position, so adjacent anchors get the same partition key."""
    runs = _anchor_runs(*unpack_binary(chunk["text"]), min_bytes)
    doc_hashes = (mix64(chunk["doc_id"].to_numpy()) << 21).view(np.int64)
    return ChunkKeys(
        runs.anchors, runs.rows, doc_hashes[runs.rows] + runs.starts // _HOME_BYTES
    )


def _extract_shared_segments(
    chunk: pa.Table, lookup_stats: KeyStatsLookup, min_bytes: int
) -> pa.Table:
    data, offsets = unpack_binary(chunk["text"])
    runs = _anchor_runs(data, offsets, min_bytes)
    frequencies, partition_keys = lookup_stats(runs.anchors)
    is_shared = frequencies > 0
    bounds = run_offsets(
        runs.rows, is_shared, partition_keys, runs.starts // _WINDOWS_PER_BATCH
    )
    mask = is_shared[bounds[:-1]]
    first = bounds[:-1][mask]
    last = bounds[1:][mask] - 1
    rows = runs.rows[first]
    starts = runs.starts[first]
    sizes = runs.starts[last] + runs.counts[last] - starts + min_bytes - 1
    return pa.table(
        {
            "doc_id": chunk["doc_id"].take(rows),
            "text_hash": chunk["text_hash"].take(rows),
            "start": starts,
            "home": partition_keys[first],
            "size": sizes,
            "piece": _substrings(data, offsets[rows] + starts, sizes),
        }
    )


def _substrings(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> pa.Array:
    text = data.tobytes()
    spans = zip(starts.tolist(), (starts + sizes).tolist())
    return pa.array([text[start:end] for start, end in spans], pa.binary())


def _find_repeated_spans(
    segments_df: DataFrame, min_bytes: int, shard_bytes: int, materialise: Store
) -> DataFrame:
    """Find duplicate spans within each shard, then across the salted lanes of skewed keys."""
    shuffle_bytes = F.sum(F.col("size") + _ROW_BYTES)
    n_shards = (segments_df.agg(shuffle_bytes).first()[0] or 0) // shard_bytes + 1
    lane_counts_df = segments_df.groupBy("home").agg(
        F.ceil(2 * shuffle_bytes / shard_bytes).alias("lanes")
    )
    skewed_keys_df = materialise(lane_counts_df.where("lanes > 1"), "crowded")
    n_buckets = (
        skewed_keys_df.agg(F.sum("lanes")).first()[0] or 0
    ) // _LANES_PER_BUCKET + 1

    def find_shard_duplicates(shard: pa.Table) -> pa.Table:
        return _compare_windows(shard, min_bytes, n_buckets)

    def find_bucket_duplicates(bucket: pa.Table) -> pa.Table:
        return _find_duplicate_windows(
            unpack_binary(bucket["windows"], _window_dtype(min_bytes))[0], min_bytes
        )

    salt = F.pmod(F.xxhash64("doc_id", "start"), "lanes")
    sharded_df = join_attributes(
        segments_df, broadcast_if_small(skewed_keys_df), ["home"]
    ).select(
        F.pmod(F.xxhash64("home", salt), F.lit(n_shards)).alias("shard"),
        F.col("lanes").isNotNull().alias("split"),
        *("doc_id", "text_hash", "start", "piece"),
    )
    shards = repartition_groups(sharded_df, "shard", n_shards, per_task=8).groupBy(
        "shard"
    )
    shard_results_df = shards.applyInArrow(
        find_shard_duplicates, f"{_SPAN_SCHEMA}, bucket long, windows binary"
    )
    shard_results_df = materialise(shard_results_df, "windows")
    blocks_df = shard_results_df.where("bucket IS NOT NULL").select("bucket", "windows")
    cross_lane_df = (
        repartition_groups(blocks_df, "bucket", n_buckets)
        .groupBy("bucket")
        .applyInArrow(find_bucket_duplicates, _SPAN_SCHEMA)
    )
    return (
        shard_results_df.where("bucket IS NULL")
        .drop("bucket", "windows")
        .unionByName(cross_lane_df)
    )


def _window_dtype(min_bytes: int) -> np.dtype:
    location_fields = [(name, np.int64) for name in ("doc_id", "text_hash", "start")]
    return np.dtype([*location_fields, ("bytes", np.uint8, min_bytes)])


def _compare_windows(shard: pa.Table, min_bytes: int, n_buckets: int) -> pa.Table:
    """Return the shard's duplicate spans, plus packed blocks of windows to compare across lanes."""
    data, offsets = unpack_binary(shard["piece"])
    suffixes = sort_suffixes(data, min_bytes)
    group_ids = np.cumsum(compute_lcp(data, suffixes, min_bytes) < min_bytes)

    segment_ids = offsets_to_segment_ids(offsets)
    is_window = suffixes + min_bytes <= offsets[1:][segment_ids[suffixes]]
    windows = suffixes[is_window]
    group_offsets = run_offsets(group_ids[is_window])
    doc_ids = shard["doc_id"].to_numpy()[segment_ids[windows]]
    is_duplicate = doc_ids > np.repeat(
        np.minimum.reduceat(doc_ids, group_offsets[:-1]), np.diff(group_offsets)
    )

    def get_locations(positions: np.ndarray) -> dict[str, np.ndarray]:
        rows = segment_ids[positions]
        locations = {
            name: shard[name].to_numpy()[rows]
            for name in ("doc_id", "text_hash", "start")
        }
        return locations | {"start": locations["start"] + positions - offsets[rows]}

    duplicates = np.sort(windows[is_duplicate])
    runs = run_offsets(duplicates - np.arange(len(duplicates)))
    spans = get_locations(duplicates[runs[:-1]])
    spans["end"] = spans["start"] + np.diff(runs) + min_bytes - 1

    candidates = windows[
        ~is_duplicate & shard["split"].to_numpy()[segment_ids[windows]]
    ]
    buckets = (
        hash_spans(data, candidates, candidates + min_bytes) % np.uint64(n_buckets)
    ).view(np.int64)
    candidates = candidates[np.argsort(buckets)]
    buckets = np.sort(buckets)
    records = np.empty(len(candidates), _window_dtype(min_bytes))
    for name, values in get_locations(candidates).items():
        records[name] = values
    records["bytes"] = np.lib.stride_tricks.sliding_window_view(data, min_bytes)[
        candidates
    ]
    bounds = run_offsets(buckets)
    blocks = {"bucket": buckets[bounds[:-1]], "windows": pack_binary(records, bounds)}
    return pa.concat_tables(
        [pa.table(spans), pa.table(blocks)], promote_options="default"
    )


def _find_duplicate_windows(records: np.ndarray, min_bytes: int) -> pa.Table:
    """Return the spans of windows that also occur in ``records`` with a lower document id."""
    texts = pack_binary(
        records["bytes"].ravel(), np.arange(len(records) + 1) * min_bytes
    )
    group_ids = texts.dictionary_encode().indices.to_numpy()
    min_doc_ids = np.full(len(records), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, group_ids, records["doc_id"])
    is_duplicate = records["doc_id"] > min_doc_ids[group_ids]
    locations = {
        name: records[name][is_duplicate] for name in ("doc_id", "text_hash", "start")
    }
    return pa.table(locations | {"end": locations["start"] + min_bytes})


def _merge_spans(spans_df: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent spans into ``starts`` and ``ends`` arrays."""
    aggregated_df = spans_df.groupBy("doc_id", "text_hash").agg(
        F.sort_array(F.collect_list("start")).alias("all_starts"),
        F.sort_array(F.collect_list("end")).alias("all_ends"),
    )
    starts = F.col("all_starts")
    ends = F.col("all_ends")
    last = F.size("all_ends") - 1
    return aggregated_df.select(
        "doc_id",
        "text_hash",
        F.filter(
            starts, lambda start, i: (i == 0) | (start > F.get(ends, i - 1))
        ).alias("starts"),
        F.filter(ends, lambda end, i: (i == last) | (end < F.get(starts, i + 1))).alias(
            "ends"
        ),
    )


def _remove_spans(found: Column) -> dict[str, Column]:
    starts, ends = (F.coalesce(found[name], F.array()) for name in ("starts", "ends"))

    def concat_gaps(data: Column) -> Column:
        gaps = F.zip_with(
            F.array_prepend(ends, 0),
            F.array_append(starts, F.length(data)),
            lambda low, high: F.substring(data, low + 1, high - low).cast("string"),
        )
        return F.array_join(gaps, "")

    remaining_text = let(text_or_empty().cast("binary"), concat_gaps)
    return {
        "removed": F.arrays_zip(starts.alias("start"), ends.alias("end")),
        "kept_bytes": remaining_text.cast("binary"),
        "kept_text": F.make_valid_utf8(remaining_text),
    }
