"""Published measurement tables, stored as plain Parquet so that any tool can read them."""

from collections.abc import Collection, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from brackish import schemas
from brackish.folders import HadoopPath
from brackish.operators.columns import require_layout
from brackish.runtime import setting
from brackish.sinks.files import read_parquet, require_safe_to_overwrite, write_parquet


class MeasurementTable:
    """A measurement table with a target schema, partitioned by ``year`` if it has that column."""

    def __init__(
        self, spark: SparkSession, path: str, layout: StructType = schemas.MEASUREMENTS
    ):
        self.spark = spark
        self.path = path
        self.layout = layout

    @property
    def is_yearly(self) -> bool:
        return "year" in self.layout.names and len(self.layout) > 1

    def read(self) -> DataFrame:
        return read_parquet(self.spark, self.path, self.layout)

    def write(self, rows: DataFrame, *, gather: bool = True) -> DataFrame:
        """Overwrite the whole table and read it back.

        ``gather=False`` skips the rebalance shuffle, so each task writes one file per year.
        """
        require_layout(rows, self.layout, self.path)
        if not self.is_yearly:
            return write_parquet(rows, self.path)
        with _avoid_sorts(self.spark):
            return write_parquet(
                _rebalance_by_year(rows) if gather else rows, self.path, ["year"]
            )

    def replace_years(
        self, rows: DataFrame, years: Collection[int], retained: DataFrame | None = None
    ) -> None:
        """Overwrite the partitions for ``years`` with ``rows``, leaving other partitions unchanged.

        ``rows`` may be derived from this table, as Spark swaps the partitions only after writing.
        ``retained`` holds existing rows to keep in those partitions. They are already partitioned
        by year, so they are not shuffled again.
        """
        if not self.is_yearly:
            raise ValueError(f"{self.path} is not divided by year")
        require_layout(rows, self.layout, self.path)
        require_safe_to_overwrite(self.spark, self.path)
        year_filter = F.col("year").isin(*years)
        output_rows = _rebalance_by_year(rows.where(year_filter))
        if retained is not None:
            output_rows = output_rows.unionByName(retained.where(year_filter))
        metrics = Observation()
        with _avoid_sorts(self.spark):
            (
                output_rows.observe(metrics, F.collect_set("year").alias("years"))
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .parquet(self.path, partitionBy="year")
            )
        # Dynamic partition overwrite skips years that no longer have rows, so clear them explicitly.
        existing_entries = HadoopPath(self.spark, self.path).names()
        for year in set(years).difference(metrics.get["years"]):
            if f"year={year}" in existing_entries:
                write_parquet(rows.drop("year").limit(0), f"{self.path}/year={year}")


class ResearchTable:
    """A table of measurements from multiple sources, partitioned by source and year."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def load(self, source: str, measurements: DataFrame) -> None:
        """Overwrite one source's rows, lowercasing ``species_en`` as its case varies by source."""
        if not source.isidentifier():
            raise ValueError(
                f"a source is named by letters, digits and underscores: {source!r}"
            )
        require_layout(measurements, schemas.MEASUREMENTS, source)
        table = MeasurementTable(self.spark, f"{self.path}/source={source}")
        table.write(measurements.withColumn("species_en", F.lower("species_en")))

    def read(self) -> DataFrame:
        schema = schemas.struct(
            schemas.struct(source=schemas.TEXT), schemas.MEASUREMENTS
        )
        return read_parquet(self.spark, self.path, schema)


def _rebalance_by_year(rows: DataFrame) -> DataFrame:
    """Rebalance by year, sizing partitions by data volume to avoid small output files."""
    return rows.hint("rebalance", "year")


@contextmanager
def _avoid_sorts(spark: SparkSession) -> Iterator[None]:
    """Temporarily configure Spark to avoid sorting wide rows for writes and joins.

    Each task keeps one concurrent writer per year, and joins use a shuffled hash join if the
    smaller side's runtime size fits in a task. Beyond either limit, Spark falls back to sorting.
    """
    with (
        setting(spark, "spark.sql.maxConcurrentOutputFileWriters", "16"),
        setting(
            spark, "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold", "64m"
        ),
    ):
        yield
