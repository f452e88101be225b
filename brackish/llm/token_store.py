"""Store token ids as Parquet list columns, laid out for selective reads.

``<path>/tokens`` has one file per shard, sorted by ascending ``doc_id`` within and across files.
Row groups and pages are small and indexed, so predicate pushdown on ``doc_id`` or token positions
skips non-matching pages, and metadata-only queries never read the ids. ``<path>/shards`` records
each shard's global token offset. It is written last, so a store without it is incomplete.
"""

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from brackish.llm.arrays import bounded_batches, to_list_array
from brackish.llm.documents import select_text_bytes, total_bytes
from brackish.llm.tokens import BATCH_BYTES, broadcast_encoder
from brackish.operators.joins import broadcast_if_small


@dataclass(frozen=True)
class StorageLayout:
    """Shard size and Parquet layout settings for a token store.

    ``dictionary`` encoding suits the small vocabulary of token ids; ``delta`` encoding lets a page
    be read without a dictionary. The sorted metadata columns are always delta-encoded.
    """

    encoding: Literal["dictionary", "delta"] = "dictionary"
    shard_text_bytes: int = 48 << 20
    row_group_bytes: int = 8 << 20
    page_bytes: int = 128 << 10
    page_rows: int = 256

    def writer_options(self) -> dict[str, str]:
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(f"unknown encoding {self.encoding!r}")
        return {
            "compression": "zstd",
            "parquet.compression.codec.zstd.level": "1",
            "parquet.writer.version": "PARQUET_2_0",
            "parquet.enable.dictionary": "false",
            "parquet.enable.dictionary#ids.list.element": str(
                self.encoding == "dictionary"
            ),
            "parquet.block.size": str(self.row_group_bytes),
            "parquet.page.size": str(self.page_bytes),
            "parquet.page.row.count.limit": str(self.page_rows),
            "parquet.page.size.row.check.min": "8",
        }


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    layout: StorageLayout = StorageLayout(),
) -> None:
    """Tokenize each document, append ``end_id`` and write the ids to a new store at ``path``.

    ``tokenizer_path`` points to a ``tokenizers`` JSON file. Null or empty text yields only
    ``end_id``, and long texts are not split across rows. Every row is written: null ``doc_id``
    values sort first, and duplicates are ordered deterministically. Other columns are ignored.
    Empty input produces an empty store. Fails if the store already exists.
    """
    spark = docs.sparkSession
    options = layout.writer_options()
    encoder = broadcast_encoder(spark, tokenizer_path, end_id)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard_offset = 0
        for batch in bounded_batches(batches, "text", BATCH_BYTES):
            ids, offsets = encoder.value.encode(batch["text"])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "shard_start": shard_offset + offsets[:-1],
                    "shard_end": shard_offset + offsets[1:],
                    "ids": to_list_array(ids.astype(np.int32), offsets),
                }
            )
            shard_offset += len(ids)

    texts = select_text_bytes(docs)
    text_bytes = total_bytes(texts, "text")
    min_shards = min(spark.sparkContext.defaultParallelism, text_bytes // BATCH_BYTES)
    n_shards = max(text_bytes // layout.shard_text_bytes + 1, min_shards)
    (
        texts.repartitionByRange(n_shards, "doc_id", "text_hash")
        .sortWithinPartitions("doc_id", "text_hash")
        .mapInArrow(
            encode_partition,
            "doc_id long, shard_start long, shard_end long, ids array<int>",
        )
        .withColumn("shard", F.spark_partition_id())
        .write.options(**options)
        .parquet(f"{path}/tokens")
    )
    tokens = spark.read.parquet(f"{path}/tokens")
    shard_sizes = tokens.groupBy("shard").agg(F.max("shard_end").alias("shard_tokens"))
    base_offset = F.sum("shard_tokens").over(Window.orderBy("shard")) - F.col(
        "shard_tokens"
    )
    shard_sizes.withColumn("base", base_offset).write.parquet(f"{path}/shards")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, token ``ids``, ``n_tokens`` and global ``start`` offset.

    Omit ``ids`` to read only metadata, or filter on ``doc_id`` to skip non-matching pages.
    """
    return _add_global_offsets(
        spark.read.parquet(f"{path}/tokens"), spark.read.parquet(f"{path}/shards")
    )


def read_token_range(spark: SparkSession, path: str, start: int, end: int) -> DataFrame:
    """Read documents as in ``read_tokens``, sliced to the global token range ``[start, end)``."""
    tokens = spark.read.parquet(f"{path}/tokens")
    shards = spark.read.parquet(f"{path}/shards")
    base_offset, shard = F.col("base"), F.col("shard")
    overlapping_shards = shards.where(
        (base_offset < end) & (base_offset + F.col("shard_tokens") > start)
    )
    first, last = overlapping_shards.agg(
        F.min(F.struct(shard, base_offset)), F.max(F.struct(shard, base_offset))
    ).first()
    if first is None or start >= end:
        return _add_global_offsets(tokens.where(F.lit(False)), shards)
    overlapping_docs = tokens.where(
        shard.between(first.shard, last.shard)
        & ((shard > first.shard) | (F.col("shard_end") > start - first.base))
        & ((shard < last.shard) | (F.col("shard_start") < end - last.base))
    )
    slice_start = F.greatest("start", F.lit(start))
    n_tokens = F.least(F.col("start") + F.col("n_tokens"), F.lit(end)) - slice_start
    ids = F.slice(
        "ids", (slice_start - F.col("start") + 1).cast("int"), n_tokens.cast("int")
    )
    return _add_global_offsets(overlapping_docs, shards).withColumns(
        {"start": slice_start, "n_tokens": n_tokens, "ids": ids}
    )


def ids_checksum(ids: Column) -> Column:
    """Compute the CRC-32 of each id list, encoded as little-endian unsigned 32-bit integers."""

    @F.arrow_udf(LongType())
    def compute_checksums(id_lists: pa.Array) -> pa.Array:
        values = id_lists.values.to_numpy().astype("<i4", copy=False)
        spans = pairwise(id_lists.offsets.to_pylist())
        return pa.array(
            [zlib.crc32(values[start:end]) for start, end in spans], pa.int64()
        )

    return compute_checksums(ids)


def _add_global_offsets(tokens: DataFrame, shards: DataFrame) -> DataFrame:
    return tokens.join(broadcast_if_small(shards), "shard").selectExpr(
        "doc_id",
        "base + shard_start AS start",
        "shard_end - shard_start AS n_tokens",
        "ids",
    )
