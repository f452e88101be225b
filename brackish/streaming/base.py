"""Shared components for streaming jobs: file source, checkpointing and micro-batch processing.

Laboratories report months or years after sampling, so these jobs use no watermark and never drop
late data. Unbounded state is kept in tables rather than the state store, unless it is small.
Every table write is keyed by micro-batch ID, so it is idempotent when Spark replays a batch after
a restart. Older batches are compacted incrementally as the job runs.
"""

import posixpath
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from brackish.folders import escape_glob
from brackish.schemas import OBSERVATIONS
from brackish.sinks.batches import BatchTable
from brackish.sources.tables import open_files

MAX_FILES_PER_BATCH = 1000


def read_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    max_files: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Read a Parquet stream from ``path``, which can be a directory or a single file."""
    parent, name = posixpath.split(escape_glob(path.rstrip("/")))
    # Spark treats a plain path as a directory, whereas a glob matches a file or a directory.
    pattern = posixpath.join(parent, "{" + name + "}")

    def read(session: SparkSession) -> DataFrame:
        reader = session.readStream.schema(schema).option(
            "maxFilesPerTrigger", max_files
        )
        return reader.parquet(pattern)

    return open_files(spark, schema, read)


class StreamJob(ABC):
    """Base class for streaming jobs that store their checkpoint and tables under ``folder``."""

    input_schema = OBSERVATIONS
    output_mode = "append"

    def __init__(self, folder: str):
        self.folder = folder

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Transform the stream before ``foreachBatch``, where Spark can still prune the scan."""
        return stream_df

    @abstractmethod
    def absorb(self, rows: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the job's tables. Implementations must be idempotent."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's currently stored result."""

    def start(self, stream_df: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start the job or resume from its checkpoint, using Spark's ``trigger`` options."""
        return (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(self._process)
            .trigger(**(trigger or {"processingTime": "1 minute"}))
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available input, stop the query, and return the result."""
        self.start(stream_df, availableNow=True).awaitTermination()
        return self.read()

    def tables(self) -> list[BatchTable]:
        """Return the tables managed by this job."""
        return [attr for attr in vars(self).values() if isinstance(attr, BatchTable)]

    def compact(self) -> list[str]:
        """Fully compact the job's tables and return the obsolete directories."""
        return [folder for table in self.tables() for folder in table.compact()]

    def _process(self, rows: DataFrame, batch_id: int) -> None:
        self.absorb(rows, batch_id)
        for table in self.tables():
            table.tidy(before=batch_id)
