"""Named queries that run batch jobs on the tables in ``data_dir``, writing to shared scratch space.

Each function returns its job's output. To keep the output, call the job directly with a path.
"""

from pyspark.sql import DataFrame, SparkSession

from brackish import schemas
from brackish.archive import Archive
from brackish.jobs import publishing
from brackish.jobs.backfill import backfill, get_completed_years
from brackish.jobs.feature_store import FeatureStore
from brackish.jobs.releases import publish_update
from brackish.jobs.revisions import Edition, refresh_years, restate
from brackish.jobs.workbook_loading import WorkbookLoader
from brackish.operators.joins import broadcast_if_small
from brackish.plans import observations as long_plan
from brackish.runtime import create_local_dataframe, new_scratch_path
from brackish.settings import Scope, SheetScope
from brackish.sinks.files import write_csv
from brackish.sinks.measurements import MeasurementTable, ResearchTable
from brackish.sources.named_sheet import pack_columns


def harmonise_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish standardised regional perch and eelpout results from the stored observations."""
    archive = Archive(spark, data_dir)
    return publishing.publish_observations(
        spark,
        observations=archive.path("observations"),
        lookup=archive.path("contaminants"),
        factors=archive.path("tissue_factors"),
        output=new_scratch_path(spark, "published"),
    )


def harmonise_feature_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all complete downloads using the latest lookup file and factor workbook."""
    archive = Archive(spark, data_dir)
    return publishing.publish_feature_pages(
        spark,
        pages=archive.path("feature_pages"),
        lookup=archive.path("lookup_files"),
        factors=archive.path("factor_workbooks"),
        output=new_scratch_path(spark, "published"),
    )


def harmonise_wide_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the stored wide sheet: PFAS as liver equivalents, PCBs and BFRs per lipid weight."""
    archive = Archive(spark, data_dir)
    return publishing.publish_sheet(
        spark,
        sheet=archive.path("fish_sheet"),
        headings=archive.path("sheet_headers"),
        lookup=archive.path("contaminants"),
        factors=archive.path("tissue_factors"),
        output=new_scratch_path(spark, "published"),
    )


def harmonise_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all valid workbooks using the latest lookup file and factor workbook."""
    archive = Archive(spark, data_dir)
    return publishing.publish_workbooks(
        spark,
        workbooks=archive.path("workbooks"),
        headings=archive.path("sheet_headers"),
        lookup=archive.path("lookup_files"),
        factors=archive.path("factor_workbooks"),
        output=new_scratch_path(spark, "published"),
    )


def combine_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine service and sheet measurements into a single research table."""
    archive = Archive(spark, data_dir)
    table = ResearchTable(spark, new_scratch_path(spark, "research"))
    table.load("service", archive.measurements(fractions=True, positions=True))
    table.load("sheet", archive.sheet_measurements)
    return table.read()


def export_measurements_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the harmonised observations as CSV, and read the export back."""
    measurements = Archive(spark, data_dir).measurements(fractions=True, positions=True)
    return write_csv(measurements, new_scratch_path(spark, "export"))


def upsert_downloaded_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialise a feature store from the observations and upsert all complete downloads."""
    archive = Archive(spark, data_dir)
    store = FeatureStore(spark, new_scratch_path(spark, "feature-store"))
    store.initialise(archive.observations)
    store.merge(archive.downloaded_features)
    return store.read()


def refresh_year_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish observations reported before 2024, then refresh 2022 and 2023 from all reports."""
    archive = Archive(spark, data_dir)
    reference = Edition(archive.lookup, archive.tissue_factors)
    table = MeasurementTable(spark, new_scratch_path(spark, "published"))
    initial_observations = archive.observations.where(
        "reported_at < TIMESTAMP_NTZ '2024-01-01 00:00:00'"
    )
    table.write(
        long_plan.harmonise_observations(
            initial_observations, reference.lookup, reference.tissue_factors
        )
    )
    refresh_years(
        table, archive.observations, reference, Scope(first_year=2022, last_year=2023)
    )
    return table.read()


def restate_with_new_editions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish with the stored lookup and factors, then restate using their latest versions."""
    archive = Archive(spark, data_dir)
    table = MeasurementTable(spark, new_scratch_path(spark, "published"))
    table.write(archive.measurements(fractions=True, positions=True))
    restate(
        table,
        archive.observations,
        old=Edition(archive.lookup, archive.tissue_factors),
        new=Edition(archive.newest_lookup, archive.newest_tissue_factors),
    )
    return table.read()


def resume_yearly_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a backfill before it commits 2019, then resume it in a second run."""
    archive = Archive(spark, data_dir)
    reference = Edition(archive.lookup, archive.tissue_factors)
    table = MeasurementTable(spark, new_scratch_path(spark, "published"))
    backfill(
        table, archive.observations, reference, should_stop=lambda year: year >= 2019
    )
    backfill(table, archive.observations, reference)

    runs = create_local_dataframe(
        spark,
        get_completed_years(table).items(),
        schemas.struct(year=schemas.INT, run_no=schemas.INT),
    )
    return (
        table.read()
        .join(broadcast_if_small(runs), "year")
        .select("run_no", *table.layout.names)
    )


def resume_workbook_loading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load workbooks received before 2025, rerun on all workbooks, and return their load status."""
    archive = Archive(spark, data_dir)
    loader = WorkbookLoader(
        spark,
        new_scratch_path(spark, "samples"),
        archive.sheet_layout,
        SheetScope().sheet_name,
    )
    loader.load(
        archive.workbooks.where("received_at < TIMESTAMP_NTZ '2025-01-01 00:00:00'")
    )
    loader.load(archive.workbooks)
    return loader.summary()


def load_named_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the monitoring sheet from all workbooks by header and return its columns as arrays."""
    table = publishing.load_named_sheet(
        spark,
        workbooks=Archive(spark, data_dir).path("workbooks"),
        sheet_name=SheetScope().sheet_name,
        output=new_scratch_path(spark, "sheet"),
    )
    return pack_columns(table)


def publish_release_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish releases before and after merging the downloads, and return the changelog."""
    archive = Archive(spark, data_dir)
    return publish_update(
        new_scratch_path(spark, "releases"),
        archive.observations,
        archive.downloaded_features,
        Edition(archive.lookup, archive.tissue_factors),
    )
