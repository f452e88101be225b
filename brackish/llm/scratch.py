"""Materialise intermediate tables to shared storage for stages that shuffle corpus-sized data.

A materialised table survives executor loss, so its upstream shuffle files are cleaned up
immediately. A job therefore only needs enough disk for its largest stage.
"""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from brackish.folders import HadoopPath
from brackish.runtime import new_scratch_path, setting

Store = Callable[[DataFrame, str], DataFrame]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": str(16 << 20),
}


def store(df: DataFrame, label: str) -> DataFrame:
    """Materialise ``df`` as a scratch table that lasts for the lifetime of the application."""
    return _materialise_parquet(df, new_scratch_path(df.sparkSession, label))


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[Store]:
    """Yield a function like ``store`` whose tables are deleted when the context exits."""
    with HadoopPath(spark, new_scratch_path(spark, "work")).temporarily() as temp_dir:
        yield lambda df, label: _materialise_parquet(
            df, f"{temp_dir}/{label}-{uuid.uuid4().hex}"
        )


def _materialise_parquet(df: DataFrame, path: str) -> DataFrame:
    spark = df.sparkSession
    with setting(spark, _SHUFFLE_CLEANUP_CONF, "true"):
        df.write.options(**_PARQUET_OPTIONS).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
