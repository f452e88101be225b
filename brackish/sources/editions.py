"""Readers for editions of the manually maintained contaminant lookup and tissue factor tables."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brackish import schemas
from brackish.functions import constant
from brackish.operators.columns import SchemaError, require_columns
from brackish.runtime import materialise
from brackish.sources.tables import read_files
from brackish.sources.workbooks import parse_cell_numbers, unpack_sheets

FACTOR_SHEET = "HELCOM"

# Maps the lookup file's four required headings to output column names.
LOOKUP_HEADINGS = {
    "contaminant": "contaminant",
    "substance_group": "substance_group",
    "UNIK_PARAMETERKOD": "contaminant_code",
    "CAS_number": "cas_number",
}

# Quotes are escaped by doubling. A quote inside an unquoted field is treated as a literal.
_CSV_DIALECT = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "unescapedQuoteHandling": "STOP_AT_DELIMITER",
}
_CSV_FIELD = r'(?:"(?:[^"]++|"")*+")?(?:[^,\r\n]++|\r(?!\n))*+'
_CSV_RECORD = f"{_CSV_FIELD}(?:,{_CSV_FIELD})*+"

logger = logging.getLogger(__name__)


def get_latest_edition(files: DataFrame) -> DataFrame:
    """Select the file with the highest ``edition``, to avoid decoding the others."""
    return files.orderBy(F.desc("edition")).limit(1)


def parse_lookup_records(lookup_files: DataFrame) -> DataFrame:
    """Parse each ``file_text`` into untrimmed string columns, skipping the header."""
    record = F.from_csv(
        "line", F.lit(schemas.LOOKUP_RECORD.simpleString()), _CSV_DIALECT
    )
    return (
        lookup_files.select(
            "edition", F.posexplode(_split_csv_records()).alias("line_no", "line")
        )
        .where("line_no > 0")
        .select("edition", record.alias("record"))
        .select("edition", "record.*")
    )


def parse_lookup_by_header(lookup_files: DataFrame) -> DataFrame:
    """Parse each ``file_text`` into numbered records, resolving ``LOOKUP_HEADINGS`` by name.

    A file missing any required heading yields only record 0, which lists its ``missing_headings``.
    """
    header = _split_csv_fields(F.coalesce(F.get("lines", 0), F.lit("")))
    headings = F.transform(
        header, lambda field: F.btrim(_unquote_field(field), F.lit(" \t"))
    )
    positions = [
        F.array_position("headings", heading).cast("int") for heading in LOOKUP_HEADINGS
    ]
    missing = F.array_join(
        F.array_except(constant(list(LOOKUP_HEADINGS)), "headings"), ","
    )
    lines = F.when(missing == "", F.col("lines")).otherwise(F.array(F.lit(None)))
    value_columns = [
        _unquote_field(F.get("fields", F.col("places")[i] - 1)).alias(name)
        for i, name in enumerate(LOOKUP_HEADINGS.values())
    ]
    return (
        lookup_files.select("edition", _split_csv_records().alias("lines"))
        .withColumn("headings", headings)
        .select(
            "edition",
            F.array(*positions).alias("places"),
            F.nullif(missing, F.lit("")).alias("missing_headings"),
            F.posexplode(lines).alias("record_no", "line"),
        )
        .where("record_no > 0 OR missing_headings IS NOT NULL")
        .withColumn("fields", _split_csv_fields(F.col("line")))
        .select(
            "edition",
            F.col("record_no").cast("long"),
            *value_columns,
            "missing_headings",
        )
    )


def read_factor_sheet_rows(
    factor_workbooks: DataFrame, sheet_name: str = FACTOR_SHEET
) -> DataFrame:
    """Read the factor sheet of each workbook, resolving its three columns by heading.

    Row 1 of each file holds its ``status``: ok, unreadable, no_sheet or bad_header.
    """

    def index_expr(heading: str) -> str:
        return f"int(array_position(headings, '{heading}')) - 1"

    has_missing_heading = (
        f"least({', '.join(map(index_expr, schemas.TISSUE_FACTORS.names))}) < 0"
    )
    return (
        unpack_sheets(factor_workbooks, ["file_name", "edition"], sheet_name)
        .withColumn("numbers", parse_cell_numbers())
        .selectExpr(
            "file_name",
            f"IF(status = 'ok' AND {has_missing_heading}, 'bad_header', status) AS status",
            "edition",
            "sheet_row",
            f"get(cells, {index_expr('contaminant')}) AS contaminant",
            f"get(numbers, {index_expr('perch')}) AS perch",
            f"get(numbers, {index_expr('eelpout')}) AS eelpout",
        )
    )


def read_factor_records(
    factor_workbooks: DataFrame, sheet_name: str = FACTOR_SHEET
) -> DataFrame:
    """Read the non-empty factor rows of valid workbooks and log a warning for each invalid one."""
    sheet_rows = materialise(
        read_factor_sheet_rows(factor_workbooks, sheet_name), "factor-sheets"
    )
    invalid_files = sheet_rows.where("sheet_row = 1 AND status != 'ok'").select(
        "file_name", "status"
    )
    for file_name, status in invalid_files.toLocalIterator():
        logger.warning("factor workbook %s cannot be used: %s", file_name, status)
    return sheet_rows.where(
        "status = 'ok' AND sheet_row > 1 "
        "AND (contaminant IS NOT NULL OR perch IS NOT NULL OR eelpout IS NOT NULL)"
    ).drop("file_name", "status")


def read_lookup(spark: SparkSession, path: str) -> DataFrame:
    """Read the lookup from a CSV file, a Parquet table, or the latest file in a table of editions.

    CSV files are maintained manually, so their columns are resolved by heading and a missing
    heading raises ``SchemaError``.
    """
    if path.endswith(".csv"):
        return _read_lookup_file(spark, path)
    table = spark.read.parquet(path)
    if "file_text" not in table.columns:
        return require_columns(table, schemas.LOOKUP, path)
    latest_edition = get_latest_edition(
        require_columns(table, schemas.LOOKUP_FILES, path)
    )
    return materialise(parse_lookup_records(latest_edition), "lookup")


def read_tissue_factors(spark: SparkSession, path: str) -> DataFrame:
    """Read the factors from a workbook, a Parquet table, or the latest file in a table of editions."""
    if path.endswith(".xlsx"):
        return read_factor_records(
            read_files(spark, path).withColumn("edition", F.expr("1L"))
        )
    table = spark.read.parquet(path)
    if "file_bytes" not in table.columns:
        return require_columns(table, schemas.TISSUE_FACTORS, path)
    return read_factor_records(
        get_latest_edition(require_columns(table, schemas.FACTOR_WORKBOOKS, path))
    )


def _read_lookup_file(spark: SparkSession, path: str) -> DataFrame:
    text = F.regexp_replace(
        F.col("file_bytes").cast("string"), "^\N{BYTE ORDER MARK}", ""
    )
    files = read_files(spark, path).select(
        F.lit(1).alias("edition"), text.alias("file_text")
    )
    records = materialise(parse_lookup_by_header(files), "lookup")
    if error_row := records.where("record_no = 0").first():
        raise SchemaError(f"{path} lacks the headings {error_row.missing_headings}")
    renamed = records.withColumnRenamed("contaminant_code", "unik_parameterkod")
    return renamed.select(*schemas.LOOKUP.names)


def _split_csv_records() -> Column:
    """Split ``file_text`` into raw CSV records, dropping blank lines."""
    return F.array_remove(F.regexp_extract_all("file_text", F.lit(_CSV_RECORD), 0), "")


def _split_csv_fields(line: Column) -> Column:
    return F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(f",({_CSV_FIELD})"), 1
    )


def _unquote_field(field: Column) -> Column:
    """Unquote a CSV field. The appended comma stops an all-space field parsing as a blank line."""
    record = F.concat(field, F.lit(","))
    return F.from_csv(record, F.lit("text string, rest string"), _CSV_DIALECT)["text"]
