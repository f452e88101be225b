"""Entry points that run each streaming job on all available data in a ``data_dir`` table.

Tables and checkpoints are written to shared scratch storage. To retain them and resume later,
instantiate the job with a dedicated directory.
"""

from pyspark.sql import DataFrame, SparkSession

from brackish.archive import Archive
from brackish.runtime import new_scratch_path
from brackish.streaming.base import StreamJob, read_stream
from brackish.streaming.deliveries import FeatureSightings, WorkbookReadings
from brackish.streaming.measurements import PublishedMeasurements, StationCoordinates
from brackish.streaming.results import CurrentResults, LipidNormalisation, WeeklyIntake


def stream_harmonise_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published measurements, updated for late fat readings and new positions."""
    archive = Archive(spark, data_dir)
    folder = new_scratch_path(spark, "published")
    job = PublishedMeasurements(spark, folder, archive.lookup, archive.tissue_factors)
    return _run_stream_job(job, archive)


def stream_station_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's mean coordinates, ignoring duplicate positions."""
    job = StationCoordinates(spark, new_scratch_path(spark, "stations"))
    return _run_stream_job(job, Archive(spark, data_dir))


def stream_current_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each result's latest version, handling duplicates and out-of-order corrections."""
    job = CurrentResults(spark, new_scratch_path(spark, "current-results"))
    return _run_stream_job(job, Archive(spark, data_dir))


def stream_weekly_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incoming, censored, missing-value and overdue results by week and substance group."""
    archive = Archive(spark, data_dir)
    job = WeeklyIntake(spark, new_scratch_path(spark, "intake"), archive.lookup)
    return _run_stream_job(job, archive)


def stream_lipid_normalisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert wet-weight PCBs and BFRs to lipid weight once the sample's fat reading arrives."""
    archive = Archive(spark, data_dir)
    job = LipidNormalisation(
        spark, new_scratch_path(spark, "lipid-results"), archive.lookup
    )
    return _run_stream_job(job, archive)


def stream_feature_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each feature in the ingested pages."""
    job = FeatureSightings(spark, new_scratch_path(spark, "sightings"))
    return _run_stream_job(job, Archive(spark, data_dir), "feature_pages")


def stream_workbook_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return workbook readings for analytes detected in at least one workbook."""
    archive = Archive(spark, data_dir)
    job = WorkbookReadings(
        spark, new_scratch_path(spark, "readings"), archive.sheet_layout
    )
    return _run_stream_job(job, archive, "workbooks")


def _run_stream_job(
    job: StreamJob, archive: Archive, table_name: str = "observations"
) -> DataFrame:
    return job.catch_up(
        read_stream(archive.spark, archive.path(table_name), job.input_schema)
    )
