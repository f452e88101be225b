"""Queries that round-trip the harmonised wide sheet in ``data_dir`` through shared scratch storage."""

from pyspark.sql import DataFrame, SparkSession

from brackish.archive import Archive
from brackish.runtime import new_scratch_path
from brackish.sinks.files import write_csv
from brackish.sinks.measurements import MeasurementTable


def sink_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the sheet measurements through CSV, including infinite values."""
    return write_csv(
        Archive(spark, data_dir).sheet_measurements, new_scratch_path(spark, "export")
    )


def sink_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the sheet measurements through a year-partitioned table, including null years."""
    table = MeasurementTable(spark, new_scratch_path(spark, "published"))
    return table.write(Archive(spark, data_dir).sheet_measurements)
