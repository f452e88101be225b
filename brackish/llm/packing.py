"""Pack documents into training sequences in Hilbert curve order, keeping similar ones adjacent.

Each document's bag of tokens is hashed to a low-dimensional direction vector. The Hilbert curve
preserves locality in that space, so sorting by it groups similar documents. The sorted documents
are concatenated into one stream and split into full sequences; only the last needs padding.
Only keys and lengths are sorted; token ids are computed once and shuffled once.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brackish.llm.arrays import (
    bounded_batches,
    segment_sums,
    mix64,
    lengths_to_offsets,
    offsets_to_segment_ids,
    pack_binary,
    ranges,
    unpack_binary,
)
from brackish.llm.documents import select_text_bytes
from brackish.llm.scratch import store
from brackish.llm.tokens import BATCH_BYTES, broadcast_encoder
from brackish.operators.joins import broadcast_if_small
from brackish.runtime import spread

_KEY_BITS = 60
_SEGMENTS_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long,"
    " curve_key long, ids binary"
)


def pack_by_hilbert_order(
    docs: DataFrame,
    tokenizer: str,
    end_id: int,
    sequence_length: int = 2048,
    dimensions: int = 4,
) -> DataFrame:
    """Tokenise documents, append ``end_id``, and split them into segments that fill sequences.

    A segment holds ``length`` of its document's ``doc_tokens`` tokens, beginning at ``start``, as
    little-endian 32-bit ``ids``. It is placed at ``offset`` in sequence ``sequence_id``.
    ``tokenizer`` is the path to a JSON file for the tokenizers library.

    A null or empty text yields only the end id, and a long text spans multiple sequences. Ties on
    ``curve_key`` are broken by id, nulls first. Every row is packed, including duplicates.
    Other columns are ignored, and empty input produces no segments.
    """
    if sequence_length < 1 or not 2 <= dimensions <= 8:
        raise ValueError("sequences need a length, and the curve 2 to 8 dimensions")
    encoder = broadcast_encoder(docs.sparkSession, tokenizer, end_id)
    id_dtype = encoder.value.narrowest_type

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_batches(batches, "text", BATCH_BYTES):
            ids, offsets = encoder.value.encode(batch["text"])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "text_hash": batch["text_hash"],
                    "curve_key": hilbert_keys(ids, offsets, dimensions),
                    "doc_tokens": np.diff(offsets),
                    "ids": pack_binary(ids, offsets),
                }
            )

    def segment_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_batches(batches, "ids", BATCH_BYTES):
            yield _split_into_segments(batch, id_dtype, sequence_length)

    encoded = spread(select_text_bytes(docs)).mapInArrow(
        encode_batches,
        "doc_id long, text_hash long, curve_key long, doc_tokens long, ids binary",
    )
    encoded = store(
        encoded.withColumn("row", F.monotonically_increasing_id()), "encoded"
    )
    with_positions = encoded.select("row", "doc_id", "curve_key", "ids").join(
        _compute_stream_positions(encoded), "row"
    )
    return with_positions.mapInArrow(segment_batches, _SEGMENTS_SCHEMA)


def assemble_sequences(
    segments: DataFrame, sequence_length: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with its segments' ``ids``, ``doc_ids`` and ``offsets``.

    The ``ids`` are concatenated and keep their encoding. A short sequence is padded with
    ``pad_id``, unless its ``n_tokens`` is a power of two.
    """
    sequences = segments.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
            "pieces"
        ),
        F.sum("length").alias("n_tokens"),
    )
    pad_length = F.when(
        F.bit_count("n_tokens") > 1, sequence_length - F.col("n_tokens")
    ).otherwise(0)
    padding = F.unhex(
        F.repeat(F.lit(pad_id.to_bytes(4, "little").hex()), pad_length.cast("int"))
    )
    content = F.array_join(F.col("pieces.ids").cast("array<string>"), "").cast("binary")
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
        F.concat(content, padding).alias("ids"),
    )


def hilbert_keys(ids: np.ndarray, offsets: np.ndarray, dimensions: int) -> np.ndarray:
    """Return the Hilbert index of each bag of token ids, using a hash-based random projection."""
    ids = ids.astype(np.intp)
    hashes = mix64(np.arange(1, ids.max() + 2))
    axes = hashes.view(np.int8).reshape(-1, 8).T[:dimensions] + np.float32(0.5)
    points = np.stack(
        [segment_sums(axis.take(ids), offsets) for axis in axes], dtype=np.float64
    )
    points /= np.maximum(np.linalg.norm(points, axis=0), 1)
    bits = _KEY_BITS // dimensions
    return hilbert_index(((points + 1) / 2 * ((1 << bits) - 1)).astype(np.int64), bits)


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return each grid cell's distance along the Hilbert curve. ``cells`` has one row per axis.

    Follows Skilling, "Programming the Hilbert curve" (2004): undo each level's reflections and
    axis swaps, interleave the bits, and decode the result as a Gray code.
    """
    axes = cells.copy()
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            upper_half = (axis >> level & 1).astype(bool)
            swap_bits = np.where(upper_half, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(upper_half, low_mask, swap_bits)
            axis ^= swap_bits
    index = np.zeros(axes.shape[1], np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            index = index << 1 | (index ^ axis >> level) & 1
    return index


def _compute_stream_positions(encoded: DataFrame) -> DataFrame:
    """Return the stream ``position`` of the first token of each ``row``.

    Cumulative sums run within each range partition, offset by the totals of preceding partitions.
    """
    sort_keys = ("curve_key", "doc_id", "text_hash", "row")
    partitioned = encoded.select(*sort_keys, "doc_tokens").repartitionByRange(
        *sort_keys
    )
    partitioned = store(
        partitioned.withColumn("range", F.spark_partition_id()), "curve"
    )
    totals = partitioned.groupBy("range").agg(F.sum("doc_tokens").alias("total"))
    preceding_total = F.sum("total").over(Window.orderBy("range")) - F.col("total")
    partition_offsets = store(
        totals.select("range", preceding_total.alias("base")), "ranges"
    )
    running_total = F.sum("doc_tokens").over(
        Window.partitionBy("range").orderBy(*sort_keys)
    )
    return partitioned.join(broadcast_if_small(partition_offsets), "range").select(
        "row", (F.col("base") + running_total - F.col("doc_tokens")).alias("position")
    )


def _split_into_segments(
    batch: pa.RecordBatch, id_dtype: np.dtype, sequence_length: int
) -> pa.RecordBatch:
    ids, offsets = unpack_binary(batch["ids"], id_dtype)
    doc_starts = batch["position"].to_numpy()
    sizes = np.diff(offsets)
    first = doc_starts // sequence_length
    last = (doc_starts + sizes - 1) // sequence_length
    doc_indices = offsets_to_segment_ids(lengths_to_offsets(last - first + 1))
    sequence_ids = ranges(first, last - first + 1)
    starts = np.maximum(doc_starts[doc_indices], sequence_ids * sequence_length)
    ends = np.minimum(
        (doc_starts + sizes)[doc_indices], (sequence_ids + 1) * sequence_length
    )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(doc_indices),
            "start": starts - doc_starts[doc_indices],
            "length": ends - starts,
            "doc_tokens": sizes[doc_indices],
            "sequence_id": sequence_ids,
            "offset": starts - sequence_ids * sequence_length,
            "curve_key": batch["curve_key"].take(doc_indices),
            "ids": pack_binary(ids.astype("<u4"), lengths_to_offsets(ends - starts)),
        }
    )
