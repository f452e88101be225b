"""Look up the corpus-wide document frequency of each document's hashed keys.

A corpus has about as many keys (shingles, anchors) as words, too many for one row per key. Instead,
documents are partitioned into chunks and keys into shards, both of bounded size, and each chunk
sends each shard one packed block of its distinct keys. The shard sums the counts and responds in
request order, so responses can omit the keys. A chunk requests each key once, however frequent.

Within a shard, keys are identified by 32 bits, so about one key in 4,000 collides with another and
shares its count, regardless of corpus size. Frequencies can therefore be overestimated but never
underestimated, and a key gets the same result wherever it occurs.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brackish.llm.arrays import (
    LOW_32_MASK,
    distinct_pairs,
    pack_binary,
    run_offsets,
    unpack_binary,
)
from brackish.llm.documents import repartition_groups, total_bytes

CHUNK_BYTES = 3 << 20

_CHUNKS_PER_SHARD = 2
_STEPS_PER_DOUBLING = 6


class ChunkKeys(NamedTuple):
    """The keys in a chunk: uniform 64-bit hashes, their row indices and optional labels."""

    hashes: np.ndarray
    rows: np.ndarray
    labels: np.ndarray | None = None


class KeyStats(NamedTuple):
    """Corpus-wide statistics for each key.

    ``commonness`` is the log-scaled document frequency: 0 for a key in one document, capped at 255.
    If keys are labelled, ``labels`` holds the minimum label of each key found in several documents.
    """

    commonness: np.ndarray
    labels: np.ndarray | None


KeyStatsLookup = Callable[[np.ndarray], KeyStats]


def map_with_key_stats(
    texts: DataFrame,
    extract_keys: Callable[[pa.Table], ChunkKeys],
    map_chunk: Callable[[pa.Table, KeyStatsLookup], pa.Table],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Count keys across all ``texts``, then call ``map_chunk(chunk, lookup)`` on each chunk.

    ``lookup`` must receive every hash that ``extract_keys`` returns for the chunk; order and
    duplicates do not matter. Chunks are assigned by row content, so task retries are deterministic.
    """
    n_chunks = total_bytes(texts, "text") // chunk_bytes + 1
    n_shards = n_chunks // _CHUNKS_PER_SHARD + 1

    def build_chunk_requests(chunk: pa.Table) -> pa.Table:
        return _build_requests(extract_keys(chunk), chunk["chunk"][0].as_py(), n_shards)

    def process_chunk(chunk: pa.Table, responses: pa.Table) -> pa.Table:
        return map_chunk(
            chunk, lambda hashes: _parse_responses(responses, hashes, n_shards)
        )

    chunk_id = F.pmod(F.xxhash64("doc_id", "text_hash"), F.lit(n_chunks))
    chunks = repartition_groups(
        texts.withColumn("chunk", chunk_id), "chunk", n_chunks
    ).groupBy("chunk")
    requests = chunks.applyInArrow(
        build_chunk_requests,
        "shard long, asker long, keys binary, counts binary, labels binary",
    )
    responses = (
        repartition_groups(requests, "shard", n_shards)
        .groupBy("shard")
        .applyInArrow(
            _build_responses, "shard long, asker long, commonness binary, labels binary"
        )
    )
    responses_by_chunk = repartition_groups(responses, "asker", n_chunks).groupBy(
        "asker"
    )
    return chunks.cogroup(responses_by_chunk).applyInArrow(process_chunk, schema)


def _assign_slots(hashes: np.ndarray, n_shards: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct (shard, 32-bit key) slots and the slot index of each hash."""
    shards = (hashes >> 32) * np.uint64(n_shards) >> 32
    return np.unique(shards << 32 | hashes & LOW_32_MASK, return_inverse=True)


def _min_label_per_slot(
    labels: np.ndarray, slot_indices: np.ndarray, n_slots: int
) -> np.ndarray:
    min_labels = np.full(n_slots, np.iinfo(np.int64).max)
    np.minimum.at(min_labels, slot_indices, labels)
    return min_labels


def _build_requests(keys: ChunkKeys, chunk_id: int, n_shards: int) -> pa.Table:
    slots, slot_indices = _assign_slots(keys.hashes, n_shards)
    doc_counts = np.bincount(distinct_pairs(slot_indices, keys.rows)[0])
    shards = (slots >> 32).astype(np.int64)
    offsets = run_offsets(shards)
    if keys.labels is None:
        labels = pack_binary(np.empty(0, np.int64), np.zeros_like(offsets))
    else:
        labels = pack_binary(
            _min_label_per_slot(keys.labels, slot_indices, len(slots)), offsets
        )
    return pa.table(
        {
            "shard": shards[offsets[:-1]],
            "asker": np.full(len(offsets) - 1, chunk_id),
            "keys": pack_binary(slots.astype(np.uint32), offsets),
            "counts": pack_binary(doc_counts.astype(np.uint32), offsets),
            "labels": labels,
        }
    )


def _build_responses(questions: pa.Table) -> pa.Table:
    keys, offsets = unpack_binary(questions["keys"], np.uint32)
    slots, slot_indices = np.unique(keys, return_inverse=True)
    doc_counts = np.bincount(
        slot_indices, unpack_binary(questions["counts"], np.uint32)[0]
    )
    commonness = (
        np.ceil(_STEPS_PER_DOUBLING * np.log2(doc_counts))
        .clip(max=255)
        .astype(np.uint8)
    )
    labels, label_offsets = unpack_binary(questions["labels"], np.int64)
    if len(labels):
        labels = np.where(
            doc_counts > 1, _min_label_per_slot(labels, slot_indices, len(slots)), 0
        )[slot_indices]
    return pa.table(
        {
            "shard": questions["shard"],
            "asker": questions["asker"],
            "commonness": pack_binary(commonness[slot_indices], offsets),
            "labels": pack_binary(labels, label_offsets),
        }
    )


def _parse_responses(
    responses: pa.Table, hashes: np.ndarray, n_shards: int
) -> KeyStats:
    slots, slot_indices = _assign_slots(hashes, n_shards)
    responses = responses.sort_by("shard")
    commonness = unpack_binary(responses["commonness"])[0]
    labels = unpack_binary(responses["labels"], np.int64)[0]
    if len(commonness) != len(slots):
        raise RuntimeError("the documents changed while their keys were being counted")
    return KeyStats(
        commonness[slot_indices],
        labels[slot_indices] if len(labels) == len(slots) else None,
    )
