"""Corpus folder readers and production settings shared by the corpus queries and pipeline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brackish.llm.mixing import MixConfig
from brackish.llm.packing import pack_by_hilbert_order
from brackish.llm.tokens import get_tokenizer_path

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

TRAINING_MIX = MixConfig(weights=(5, 2, 1), budget=1.5, max_rate=2.0)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table ``<name>.parquet`` from a corpus folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def read_trusted_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``doc_id`` of each document labelled as high quality and non-toxic."""
    return (
        table(spark, folder, "labels")
        .where("quality = 1 AND toxic = 0")
        .select("doc_id")
    )


def pack_training_segments(docs: DataFrame) -> DataFrame:
    """Pack documents into sequences of 2048 byte-level tokens, with a checksum per segment."""
    segments = pack_by_hilbert_order(
        docs, get_tokenizer_path("byte_bpe_50k.json"), end_id=1
    )
    return segments.select(
        *("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"),
        *("sequence_id", "offset", "curve_key", "ids"),
    )
