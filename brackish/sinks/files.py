"""Full-table Parquet and CSV outputs. Existing output is replaced only after a successful write."""

import logging
import posixpath
import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from brackish.folders import HadoopPath

# Fields may contain line breaks, so files are not splittable and each is read by a single task.
CSV_ROWS_PER_FILE = 100_000

_CSV_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Matches part files, partition directories, markers, checksums, and staging or backup directories.
_OUTPUT_ENTRY_PATTERN = re.compile(
    r"part-.*|\w+=.*|_.*|\..*\.crc|\.spark-staging-.*|\..+\.(incoming|replaced)-\w+"
)

logger = logging.getLogger(__name__)


def require_safe_to_overwrite(spark: SparkSession, path: str) -> None:
    """Raise ``FileExistsError`` if ``path`` contains anything other than previous output."""
    unexpected = [
        name
        for name in HadoopPath(spark, path).names()
        if not _OUTPUT_ENTRY_PATTERN.fullmatch(name)
    ]
    if unexpected:
        raise FileExistsError(
            f"{path} is not an earlier output: it holds {unexpected[0]}"
        )


@contextmanager
def replacing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a hidden staging path next to ``path``, and move it into place on success.

    On failure, ``path`` is unchanged. On success, the previous output is kept alongside it as a
    backup named ``.<name>.replaced-<id>``, which its owner is responsible for deleting.
    """
    require_safe_to_overwrite(spark, path)
    target = HadoopPath(spark, path)
    parent, name = posixpath.split(target.path)
    prefix = posixpath.join(parent, f".{name}")
    attempt_id = uuid.uuid4().hex[:12]
    staging_path = f"{prefix}.incoming-{attempt_id}"
    backup_path = f"{prefix}.replaced-{attempt_id}"
    yield staging_path
    target_existed = target.exists()
    if target_existed:
        target.move_to(backup_path)
        logger.info("the earlier content of %s is now in %s", path, backup_path)
    try:
        HadoopPath(spark, staging_path).move_to(target.path)
    except Exception:
        if target_existed and not target.exists():
            HadoopPath(spark, backup_path).move_to(target.path)
        raise
    spark.catalog.refreshByPath(target.path)


def write_parquet(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``rows`` as Parquet and read them back with the same schema."""
    with replacing(rows.sparkSession, path) as staging_path:
        rows.write.parquet(staging_path, partitionBy=list(partition_by))
    return read_parquet(rows.sparkSession, path, rows.schema)


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a possibly empty Parquet table, restoring partition columns to their schema order."""
    df = spark.read.schema(schema).parquet(path)
    return df if df.columns == schema.names else df.to(schema.toNullable())


def write_csv(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` as UTF-8 CSV files with headers and read them back.

    Nulls and empty strings become empty fields. Other strings are preserved, including spaces and
    line breaks, and numbers keep full precision. Each file has at most ``CSV_ROWS_PER_FILE`` rows.
    """
    with replacing(rows.sparkSession, path) as staging_path:
        writer = rows.write.options(**_CSV_DIALECT, nullValue="", emptyValue="")
        writer.option("maxRecordsPerFile", CSV_ROWS_PER_FILE).csv(staging_path)
    return read_csv(rows.sparkSession, path, rows.schema)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the output of ``write_csv``, failing on any field that does not match its type."""
    reader = spark.read.schema(schema).options(**_CSV_DIALECT)
    return reader.csv(
        path,
        multiLine=True,
        mode="FAILFAST",
        positiveInf="Infinity",
        negativeInf="-Infinity",
    )


def quarantine_rows(rows: DataFrame, path: str, description: str) -> int:
    """Write rejected rows to ``path``, log a warning if there are any, and return the row count."""
    metrics = Observation()
    write_parquet(rows.observe(metrics, F.count(F.lit(1)).alias("rows")), path)
    count = metrics.get["rows"]
    if count:
        logger.warning("%d %s, listed in %s", count, description, path)
    return count
