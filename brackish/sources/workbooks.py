"""Read XLSX workbooks in parallel, one file at a time per core.

Python only unpacks the files. Every row includes its sheet's headers, so Spark can validate and
cast it without a join or shuffle.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from brackish import schemas
from brackish.functions import constant, named_expressions, quote
from brackish.functions.numbers import parse_number
from brackish.operators.joins import join_attributes
from brackish.runtime import materialise, spread
from brackish.sources.sheet_layout import SheetLayout
from brackish.sources.tables import read_files, read_table
from brackish.sources.xlsx import UnreadableWorkbook, read_sheets

_SHEET_ROW_SCHEMA = schemas.struct(
    status=schemas.TEXT,
    sheet_name=schemas.TEXT,
    headings=ArrayType(schemas.TEXT),
    sheet_row=schemas.INT,
    cells=ArrayType(schemas.TEXT),
    is_text=ArrayType(schemas.BOOLEAN),
)

REJECTED_WORKBOOKS_SCHEMA = schemas.struct(
    workbook_id=schemas.LONG, file_name=schemas.TEXT, reason=schemas.TEXT
)


def read_workbooks(spark: SparkSession, path: str) -> DataFrame:
    """Read a table of workbooks, or the files that a pattern such as ``inbox/*.xlsx`` matches."""
    if not path.endswith(".xlsx"):
        return read_table(spark, path, schemas.WORKBOOKS)
    return read_files(spark, path).selectExpr("xxhash64(file_name) AS workbook_id", "*")


def read_layout(spark: SparkSession, path: str, sheet_name: str) -> SheetLayout:
    """Read the expected sheet layout from a header table or a template workbook."""
    if not path.endswith(".xlsx"):
        return SheetLayout.from_table(read_table(spark, path, schemas.SHEET_HEADERS))
    template = unpack_sheets(read_files(spark, path), [], sheet_name).first()
    if template.status != "ok":
        raise ValueError(
            f"cannot take the headings of {sheet_name} from {path}: {template.status}"
        )
    return SheetLayout.from_headings([header or "" for header in template.headings])


def unpack_sheets(
    files: DataFrame, keep_cols: Sequence[str], sheet_name: str | None = None
) -> DataFrame:
    """Parse ``file_bytes`` into one row per non-blank row of the named sheet, or of all sheets.

    Row 1 is always emitted. An invalid file yields only that row, with ``status`` set to
    ``unreadable`` or ``no_sheet``, so a corrupt file never fails the job.
    """
    schema = schemas.struct(
        StructType([files.schema[name] for name in keep_cols]), _SHEET_ROW_SCHEMA
    )
    unpack = partial(
        _unpack_files, sheet_name=sheet_name, schema=to_arrow_schema(schema)
    )
    return files.select(*keep_cols, "file_bytes").mapInArrow(unpack, schema)


def check_headings(sheet_rows: DataFrame, layout: SheetLayout) -> DataFrame:
    """Set ``status`` to ``bad_header`` for sheets whose headers do not match ``layout``."""
    expected = [header.strip(" \t") or None for header in layout.headings]
    while expected and expected[-1] is None:
        expected.pop()
    is_mismatch = F.expr("status = 'ok'") & (F.col("headings") != constant(expected))
    status = F.when(is_mismatch, "bad_header").otherwise(F.col("status"))
    return sheet_rows.withColumn("status", status).drop("sheet_name", "headings")


def read_sheet_rows(
    workbooks: DataFrame,
    layout: SheetLayout,
    sheet_name: str,
    keep_cols: Sequence[str] = ("workbook_id", "file_name"),
) -> DataFrame:
    """Read the named sheet of every workbook, tagging each row with its workbook's ``status``."""
    return check_headings(
        unpack_sheets(spread(workbooks), keep_cols, sheet_name), layout
    )


def parse_cell_numbers() -> Column:
    """Parse a row's ``cells`` as numbers. Text cells are parsed only if they are plain decimals."""

    def parse_cell(cell: Column, is_text: Column) -> Column:
        return F.when(is_text, parse_number(cell)).otherwise(cell.try_cast("double"))

    return F.zip_with("cells", "is_text", parse_cell)


def extract_typed_samples(
    sheet_rows: DataFrame,
    layout: SheetLayout,
    keep_cols: Sequence[str] = ("workbook_id",),
) -> DataFrame:
    """Project the data rows of valid workbooks onto the layout's columns, typed by position."""
    columns = [
        f"get({'cells' if position in layout.text_positions else 'numbers'}, {position - 1}) "
        f"AS {quote(name)}"
        for position, name in enumerate(layout.names, 1)
    ]
    samples = sheet_rows.withColumn("numbers", parse_cell_numbers()).where(
        _is_sample(layout)
    )
    return samples.selectExpr(*keep_cols, "sheet_row", *columns)


def rejected_workbooks(sheet_rows: DataFrame) -> DataFrame:
    """Return one row per rejected workbook, with the rejection ``reason``."""
    rejected = sheet_rows.where("sheet_row = 1 AND status != 'ok'")
    return rejected.selectExpr("workbook_id", "file_name", "status AS reason")


def file_digest() -> Column:
    """Hash ``file_bytes`` with SHA-256 to compare files without shuffling their contents."""
    return F.sha2("file_bytes", 256)


def validate_workbooks(
    workbooks: DataFrame, layout: SheetLayout, sheet_name: str
) -> DataFrame:
    """Report each workbook's status, row and unparsed cell counts, and the file it duplicates."""
    unparsed_count = (
        "size(filter(is_text, (text, i) -> "
        f"text AND {_is_numeric_column(layout, 'i')} AND numbers[i] IS NULL))"
    )
    stats = (
        read_sheet_rows(workbooks, layout, sheet_name, ["workbook_id"])
        .withColumn("numbers", parse_cell_numbers())
        .groupBy("workbook_id", "status")
        .agg(
            *named_expressions(
                data_rows=f"IF(status = 'ok', count_if({_is_sample(layout)}), NULL)",
                unparsed_cells=f"IF(status = 'ok', sum(IF(sheet_row > 1, {unparsed_count}, 0)), NULL)",
            )
        )
    )
    digests = workbooks.select("workbook_id", file_digest().alias("digest"))
    originals = digests.groupBy("digest").agg(F.min("workbook_id").alias("original"))
    duplicate_lookup = join_attributes(digests, originals, ["digest"]).selectExpr(
        "workbook_id", "nullif(original, workbook_id) AS copy_of"
    )
    return stats.join(duplicate_lookup, "workbook_id")


def extract_sheet_cells(workbooks: DataFrame) -> DataFrame:
    """Explode all sheets of readable workbooks into one row per non-blank cell with a header."""
    row_keys = ["workbook_id", "sheet_name", "sheet_row"]
    return (
        unpack_sheets(spread(workbooks), ["workbook_id"])
        .selectExpr(
            *row_keys,
            "posexplode(arrays_zip(headings, cells, is_text)) AS (place, cell)",
        )
        .where("cell.headings IS NOT NULL AND cell.cells IS NOT NULL")
        .selectExpr(
            *row_keys,
            "place + 1 AS col_no",
            "cell.headings AS heading",
            "cell.cells AS text",
            "cell.is_text",
        )
    )


def infer_schemas(cells: DataFrame) -> DataFrame:
    """Return each column's unique header, inferred type and count of non-blank data cells.

    Duplicate headers get a ``...<position>`` suffix. A column with any text cell is typed as text.
    """
    header_count = "count(*) OVER (PARTITION BY workbook_id, sheet_name, heading)"
    return (
        cells.groupBy("workbook_id", "sheet_name", "col_no", "heading")
        .agg(
            *named_expressions(
                filled_cells="count_if(sheet_row > 1)",
                has_text="bool_or(sheet_row > 1 AND is_text)",
            )
        )
        .selectExpr(
            "workbook_id",
            "sheet_name",
            "col_no",
            f"IF({header_count} > 1, concat(heading, '...', col_no), heading) AS heading",
            "CASE WHEN has_text THEN 'text' WHEN filled_cells = 0 THEN 'empty' ELSE 'numeric' END "
            "AS inferred_type",
            "filled_cells",
        )
    )


def extract_typed_cells(workbooks: DataFrame) -> DataFrame:
    """Return one row per data cell, as ``text`` or ``number`` based on the inferred column type."""
    join_keys = ["workbook_id", "sheet_name", "col_no"]
    cells = materialise(extract_sheet_cells(workbooks), "cells")
    typed = join_attributes(
        cells.where("sheet_row > 1").drop("heading"), infer_schemas(cells), join_keys
    )
    return typed.selectExpr(
        *join_keys,
        "sheet_row",
        "heading",
        "IF(inferred_type = 'text', text, NULL) AS text",
        "IF(inferred_type = 'numeric', try_cast(text AS double), NULL) AS number",
    )


def _is_numeric_column(layout: SheetLayout, index: str) -> str:
    """Build a SQL predicate for whether the layout's column at zero-based ``index`` is numeric."""
    text_exclusions = "".join(
        f" AND {index} != {position - 1}" for position in layout.text_positions
    )
    return f"({index} < {len(layout.names)}{text_exclusions})"


def _is_sample(layout: SheetLayout) -> str:
    """Build a SQL predicate for data rows of valid workbooks with any non-null typed value."""
    num_cols = len(layout.names)
    text_cells = [
        f"get(cells, {position - 1})"
        for position in layout.text_positions
        if position <= num_cols
    ]
    not_null_checks = [f"{cell} IS NOT NULL" for cell in text_cells]
    not_null_checks.append(f"array_max(slice(numbers, 1, {num_cols})) IS NOT NULL")
    return f"status = 'ok' AND sheet_row > 1 AND ({' OR '.join(not_null_checks)})"


def _unpack_files(
    batches: Iterator[pa.RecordBatch], sheet_name: str | None, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for *passthrough, content in zip(*batch.columns):
            try:
                sheets = read_sheets(content.as_py(), sheet_name)
                status = "ok" if sheets else "no_sheet"
            except UnreadableWorkbook:
                sheets, status = {}, "unreadable"
            for name, rows in (sheets or {None: {}}).items():
                headers, _ = rows.setdefault(1, ([], []))
                metadata = [
                    *(value.as_py() for value in passthrough),
                    status,
                    name,
                    headers,
                ]
                metadata_arrays = [
                    pa.repeat(pa.scalar(value, field.type), len(rows))
                    for value, field in zip(metadata, schema)
                ]
                cells, is_text = zip(*rows.values())
                yield pa.record_batch(
                    [*metadata_arrays, list(rows), cells, is_text], schema=schema
                )
