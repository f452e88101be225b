"""Source queries that run against the tables in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from brackish.archive import Archive
from brackish.operators.selection import restrict_to_scope
from brackish.runtime import new_scratch_path
from brackish.settings import SheetScope
from brackish.sinks.files import quarantine_rows
from brackish.sources import editions, named_sheet, pages, workbooks


def scan_filtered_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored observations for the default species, habitat, medium and years."""
    return Archive(spark, data_dir).scoped_observations


def flatten_feature_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten valid pages into one typed row per feature and quarantine invalid pages."""
    raw_pages = Archive(spark, data_dir).feature_pages
    quarantine_rows(
        pages.bad_pages(raw_pages),
        new_scratch_path(spark, "bad-pages"),
        "pages are not usable",
    )
    return pages.flatten_pages(raw_pages)


def audit_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each download is complete, with the resume offset for failed ones."""
    page_counts = pages.count_features(Archive(spark, data_dir).feature_pages)
    return pages.audit_downloads(pages.trace_pagination(page_counts))


def scan_paged_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the features of complete downloads, excluding superseded and out-of-sequence pages."""
    raw_pages = Archive(spark, data_dir).feature_pages
    return pages.assemble_downloads(
        raw_pages, report=new_scratch_path(spark, "failed-downloads")
    )


def scan_filtered_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the features of complete downloads, filtered to the default scope."""
    return restrict_to_scope(Archive(spark, data_dir).downloaded_features)


def scan_lookup_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the records of every lookup edition without normalising their text."""
    return editions.parse_lookup_records(Archive(spark, data_dir).lookup_files)


def load_lookup_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the four required columns of each lookup edition, or report its missing headers."""
    return editions.parse_lookup_by_header(Archive(spark, data_dir).lookup_files)


def scan_factor_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the muscle-to-liver factors of every edition."""
    return editions.read_factor_records(Archive(spark, data_dir).factor_workbooks)


def scan_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read every workbook's monitoring sheet, with one column of inferred type per header."""
    files = Archive(spark, data_dir).workbooks
    return named_sheet.build_typed_table(
        named_sheet.read_named_sheet(files, SheetScope().sheet_name)
    )


def scan_workbook_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the data cells of every sheet in every workbook, using inferred column types."""
    return workbooks.extract_typed_cells(Archive(spark, data_dir).workbooks)


def scan_workbooks_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the samples of all valid workbooks using the stored sheet's schema."""
    archive = Archive(spark, data_dir)
    layout = archive.sheet_layout
    sheet_rows = workbooks.read_sheet_rows(
        archive.workbooks, layout, SheetScope().sheet_name
    )
    return workbooks.extract_typed_samples(sheet_rows, layout)


def validate_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each workbook is readable, has the expected sheet and headers, and is unique."""
    archive = Archive(spark, data_dir)
    return workbooks.validate_workbooks(
        archive.workbooks, archive.sheet_layout, SheetScope().sheet_name
    )


def infer_workbook_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the schema of every sheet in every readable workbook."""
    return workbooks.infer_schemas(
        workbooks.extract_sheet_cells(Archive(spark, data_dir).workbooks)
    )
