"""End-to-end publishing jobs that read from input paths and write a table.

Each job writes under its ``output`` directory: the table goes to ``measurements``, alongside any
CSV export and quarantined records. Jobs return the written table. Rerunning a job overwrites
its output.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from brackish import schemas
from brackish.plans.observations import harmonise_observations
from brackish.plans.sheet import harmonise_sheet
from brackish.runtime import materialise
from brackish.settings import Conventions, Scope, SheetScope
from brackish.sinks.files import quarantine_rows, write_csv, write_parquet
from brackish.sinks.measurements import MeasurementTable
from brackish.sources import workbooks as delivered
from brackish.sources.editions import read_lookup, read_tissue_factors
from brackish.sources.named_sheet import read_named_sheet, build_typed_table
from brackish.sources.pages import assemble_downloads, read_pages
from brackish.sources.sheet_layout import SheetLayout
from brackish.sources.tables import read_table

logger = logging.getLogger(__name__)


def publish_observations(
    spark: SparkSession,
    *,
    observations: str,
    lookup: str,
    factors: str,
    output: str,
    scope: Scope = Scope(),
    layout: StructType = schemas.MEASUREMENTS,
    conventions: Conventions = Conventions(),
    csv: bool = False,
) -> DataFrame:
    """Harmonise and publish a table of raw observations, such as a download snapshot."""
    measurements = harmonise_observations(
        read_table(spark, observations, schemas.FEATURES),
        read_lookup(spark, lookup),
        read_tissue_factors(spark, factors),
        scope,
        layout,
        conventions,
    )
    return _publish_by_year(measurements, output, csv)


def publish_feature_pages(
    spark: SparkSession,
    *,
    pages: str,
    lookup: str,
    factors: str,
    output: str,
    scope: Scope = Scope(),
    layout: StructType = schemas.MEASUREMENTS,
    conventions: Conventions = Conventions(),
    csv: bool = True,
) -> DataFrame:
    """Publish features from all complete downloads in the stored service responses."""
    features = assemble_downloads(
        read_pages(spark, pages), report=f"{output}/failed_downloads"
    )
    measurements = harmonise_observations(
        features,
        read_lookup(spark, lookup),
        read_tissue_factors(spark, factors),
        scope,
        layout,
        conventions,
    )
    return _publish_by_year(measurements, output, csv)


def publish_sheet(
    spark: SparkSession,
    *,
    sheet: str,
    headings: str,
    lookup: str,
    factors: str,
    output: str,
    scope: SheetScope = SheetScope(),
    layout: StructType = schemas.MEASUREMENTS,
) -> DataFrame:
    """Publish a stored wide-format sheet, ordered by station."""
    measurements = harmonise_sheet(
        read_table(spark, sheet, schemas.struct(row_id=schemas.LONG)),
        _read_headers(spark, headings, scope),
        read_lookup(spark, lookup),
        read_tissue_factors(spark, factors),
        scope,
        layout,
        order_by=["row_id"],
    )
    return write_parquet(measurements, f"{output}/measurements")


def publish_workbooks(
    spark: SparkSession,
    *,
    workbooks: str,
    headings: str,
    lookup: str,
    factors: str,
    output: str,
    scope: SheetScope = SheetScope(),
    layout: StructType = schemas.MEASUREMENTS,
) -> DataFrame:
    """Combine and publish the samples from all valid workbooks, ordered by station."""
    expected_layout = _read_headers(spark, headings, scope)
    files = delivered.read_workbooks(spark, workbooks)
    sheet_rows = materialise(
        delivered.read_sheet_rows(files, expected_layout, scope.sheet_name), "sheets"
    )
    quarantine_rows(
        delivered.rejected_workbooks(sheet_rows),
        f"{output}/rejected_workbooks",
        "workbooks were rejected",
    )
    measurements = harmonise_sheet(
        delivered.extract_typed_samples(sheet_rows, expected_layout),
        expected_layout,
        read_lookup(spark, lookup),
        read_tissue_factors(spark, factors),
        scope,
        layout,
        order_by=["workbook_id", "sheet_row"],
    )
    return write_parquet(measurements, f"{output}/measurements")


def load_named_sheet(
    spark: SparkSession, *, workbooks: str, sheet_name: str, output: str
) -> DataFrame:
    """Load a sheet from all workbooks into ``table``, inferring one column per header."""
    sheet_rows = read_named_sheet(
        delivered.read_workbooks(spark, workbooks), sheet_name
    )
    quarantine_rows(
        delivered.rejected_workbooks(sheet_rows),
        f"{output}/rejected_workbooks",
        "workbooks are unreadable or lack the sheet",
    )
    return write_parquet(build_typed_table(sheet_rows), f"{output}/table")


def _read_headers(spark: SparkSession, path: str, scope: SheetScope) -> SheetLayout:
    sheet_layout = delivered.read_layout(spark, path, scope.sheet_name)
    for header in sheet_layout.missing_headings(scope):
        logger.warning(
            "the sheet has no heading %r; a range that ends there is empty", header
        )
    return sheet_layout


def _publish_by_year(measurements: DataFrame, output: str, csv: bool) -> DataFrame:
    table = MeasurementTable(
        measurements.sparkSession, f"{output}/measurements", measurements.schema
    )
    published = table.write(measurements)
    if csv:
        write_csv(published, f"{output}/csv")
    return published
