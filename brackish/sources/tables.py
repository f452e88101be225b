"""Readers for Parquet tables and binary files."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from brackish.operators.columns import require_columns
from brackish.runtime import read_with_small_batches
from brackish.schemas import PAYLOAD_COLUMNS


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet table and validate that it has the columns in ``schema``.

    The schema is not passed to the reader, because that would silently fill missing columns
    with nulls.
    """
    df = open_files(spark, schema, lambda session: session.read.parquet(path))
    return require_columns(df, schema, path)


def open_files(
    spark: SparkSession, schema: StructType, reader: Callable[[SparkSession], DataFrame]
) -> DataFrame:
    """Call ``reader``, using small batches to limit task memory if rows contain whole files."""
    if PAYLOAD_COLUMNS.isdisjoint(schema.names):
        return reader(spark)
    return read_with_small_batches(spark, reader)


def read_files(spark: SparkSession, pattern: str) -> DataFrame:
    """Read one row per matching file: ``file_name``, ``received_at`` in UTC and ``file_bytes``."""
    return (
        spark.read.format("binaryFile")
        .load(pattern)
        .selectExpr(
            "path AS file_name",
            "convert_timezone('UTC', modificationTime) AS received_at",
            "content AS file_bytes",
        )
    )
