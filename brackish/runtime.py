"""Utilities for Spark sessions, shared scratch storage and lineage truncation."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from brackish.folders import HadoopPath

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Spark's file splits are at least 4 MB, so below this threshold over half of the cores are idle.
_BYTES_PER_CORE = 2 * 1024 * 1024
_LARGE_ROWS_PER_BATCH = 16

_scratch_roots: dict[tuple[str, str], str] = {}


def build_session(
    name: str = "brackish", master: str | None = None, **conf: str
) -> SparkSession:
    """Get or create a session with adaptive execution for skewed joins and the web UI disabled."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
    }
    builder = SparkSession.builder.appName(name).config(map=defaults | conf)
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, which is shared by all executors.

    Falls back to a temporary directory only in local mode.
    """
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    spark.sparkContext.setCheckpointDir(
        "file://" + tempfile.mkdtemp(prefix="brackish-")
    )
    return spark.sparkContext.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory, valid for the lifetime of the application."""
    shared_dir = get_shared_dir(spark)
    cache_key = (spark.sparkContext.applicationId, shared_dir)
    if cache_key not in _scratch_roots:
        root = HadoopPath(spark, f"{shared_dir}/brackish-{uuid.uuid4().hex}")
        root.create_temporary()
        _scratch_roots[cache_key] = root.path
    return f"{_scratch_roots[cache_key]}/{prefix}-{uuid.uuid4().hex}"


def materialise(rows: DataFrame, prefix: str) -> DataFrame:
    """Write ``rows`` to Parquet in the shared directory and read them back.

    This truncates the lineage and makes the result survive executor loss. It also gives Spark
    size statistics for deciding whether to broadcast it.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, prefix)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` until the context exits. Lost cache blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Override a session config value and restore it on exit."""
    previous_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return Spark's file-based size estimate for ``rows``, or a very large value if unknown."""
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def spread(rows: DataFrame) -> DataFrame:
    """Repartition input that is small on disk but expensive to decode, so it uses all cores.

    Input that is already large enough to be split across the cores is not shuffled.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    if rows.isStreaming or estimate_size_bytes(rows) >= parallelism * _BYTES_PER_CORE:
        return rows
    return rows.repartition(parallelism)


def read_with_small_batches(
    spark: SparkSession, read_fn: Callable[[SparkSession], DataFrame]
) -> DataFrame:
    """Return the DataFrame from ``read_fn``, scanned with a small Parquet reader batch size.

    The default batch of 4096 rows would exhaust task memory with megabyte-sized values. A scan
    uses the batch size of the session that opened its files, so reading through a clone of
    ``spark`` avoids slowing down other scans.
    """
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    cloned_session.conf.set(
        "spark.sql.parquet.columnarReaderBatchSize", _LARGE_ROWS_PER_BATCH
    )
    dataset = getattr(spark._jvm, "org.apache.spark.sql.classic.Dataset")
    return DataFrame(
        dataset.ofRows(
            spark._jsparkSession, read_fn(cloned_session)._jdf.logicalPlan()
        ),
        spark,
    )


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a local relation from a few config rows. Reading it requires no Python worker."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
