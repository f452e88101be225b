"""Reference readers for the CSV and XLSX tables that share no code with the library."""

import csv
import io
import re
import zipfile
from functools import cache
from xml.dom import minidom

import pyarrow as pa
import pyarrow.parquet as pq

SHEET_NAME = "miljogifter_fisk_2010_2023"
LOOKUP_FIELDS = (
    "contaminant",
    "substance_group",
    "contaminant_full_name",
    "contaminant_alt_name",
    "cas_number",
    "unik_parameterkod",
    "source_label",
    "archive_code",
)

# Maps (row number, column number) to (text, is stored as text) for each non-blank cell.
Cells = dict[tuple[int, int], tuple[str, bool]]


def records(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def read_lookup_editions(data_dir: str) -> pa.Table:
    rows = []
    for file in records(data_dir, "lookup_files"):
        _, *lines = filter(None, csv.reader(io.StringIO(file["file_text"], newline="")))
        for fields in lines:
            non_empty_fields = {
                name: field for name, field in zip(LOOKUP_FIELDS, fields) if field
            }
            rows.append({"edition": file["edition"], **non_empty_fields})
    schema = pa.schema(
        [("edition", pa.int64()), *[(name, pa.string()) for name in LOOKUP_FIELDS]]
    )
    return pa.Table.from_pylist(rows, schema)


def newest(editions: pa.Table) -> pa.Table:
    edition_numbers = editions["edition"].to_pylist()
    return editions.filter(
        [edition == max(edition_numbers) for edition in edition_numbers]
    )


@cache
def sheets(content: bytes) -> dict[str, Cells] | None:
    """Return the cells of each sheet by name, or None if the file is not a ZIP archive."""
    if not zipfile.is_zipfile(io.BytesIO(content)):
        return None
    package = zipfile.ZipFile(io.BytesIO(content))

    def find_elements(part: str, tag: str) -> list:
        path = part[1:] if part.startswith("/") else f"xl/{part}"
        if path not in package.namelist():
            return []
        return minidom.parseString(package.read(path)).getElementsByTagName(tag)

    def get_text(element, tag: str) -> str:
        return "".join(
            n.data for e in element.getElementsByTagName(tag) for n in e.childNodes
        )

    def parse_cells(part: str) -> Cells:
        cells = {}
        for cell in find_elements(part, "c"):
            letters, digits = re.fullmatch(
                r"(\D+)(\d+)", cell.getAttribute("r")
            ).groups()
            col_no = sum(
                (ord(c) - 64) * 26**power for power, c in enumerate(reversed(letters))
            )
            cell_type = cell.getAttribute("t")
            raw_value = get_text(cell, "v") + get_text(cell, "t")
            value = shared_strings[int(raw_value)] if cell_type == "s" else raw_value
            if cell_type != "e" and value.strip(" \t"):
                cells[int(digits), col_no] = (value.strip(" \t"), cell_type != "")
        return cells

    shared_strings = [
        get_text(item, "t") for item in find_elements("sharedStrings.xml", "si")
    ]
    relationships = find_elements("_rels/workbook.xml.rels", "Relationship")
    parts = {
        rel.getAttribute("Id"): rel.getAttribute("Target") for rel in relationships
    }
    worksheets = find_elements("workbook.xml", "sheet")
    return {
        sheet.getAttribute("name"): parse_cells(parts[sheet.getAttribute("r:id")])
        for sheet in worksheets
    }


def number(text: str) -> float | None:
    try:
        return float(text) if set(text) <= set("0123456789+-.eE") else None
    except ValueError:
        return None


def parse_typed_rows(cells: Cells, columns: dict[int, pa.Field]) -> list[dict]:
    """Parse the rows below the header, skipping those with no value in any of ``columns``."""
    rows = {}
    for (row_no, col_no), (text, _) in cells.items():
        if row_no > 1 and col_no in columns:
            value = text if columns[col_no].type == pa.string() else number(text)
            if value is not None:
                rows.setdefault(row_no, {"sheet_row": row_no})[
                    columns[col_no].name
                ] = value
    return list(rows.values())


def get_heading_row(cells: Cells) -> dict[int, str]:
    return {
        col_no: text for (row_no, col_no), (text, _) in cells.items() if row_no == 1
    }


def read_factor_editions(data_dir: str) -> pa.Table:
    fields = pq.read_schema(f"{data_dir}/tissue_factors.parquet")
    rows = []
    for file in records(data_dir, "factor_workbooks"):
        cells = sheets(file["file_bytes"])["HELCOM"]
        column_numbers = {
            text: col_no
            for col_no, text in sorted(get_heading_row(cells).items(), reverse=True)
        }
        columns = {column_numbers[field.name]: field for field in fields}
        rows += [
            {"edition": file["edition"], **row}
            for row in parse_typed_rows(cells, columns)
        ]
    schema = pa.schema([("edition", pa.int64()), ("sheet_row", pa.int32()), *fields])
    return pa.Table.from_pylist(rows, schema)


def read_sheet_fields(data_dir: str) -> dict[int, pa.Field]:
    return dict(
        enumerate(pq.read_schema(f"{data_dir}/fish_sheet.parquet").remove(0), 1)
    )


def get_workbook_status(data_dir: str, content: bytes) -> str:
    expected_headings = {
        row["col_no"]: row["heading"].strip(" \t")
        for row in records(data_dir, "sheet_headers")
    }
    if sheets(content) is None:
        return "unreadable"
    if SHEET_NAME not in sheets(content):
        return "no_sheet"
    return (
        "ok"
        if get_heading_row(sheets(content)[SHEET_NAME]) == expected_headings
        else "bad_header"
    )


def read_workbook_samples(data_dir: str) -> pa.Table:
    columns = read_sheet_fields(data_dir)
    rows = [
        {"workbook_id": workbook["workbook_id"], **row}
        for workbook in records(data_dir, "workbooks")
        if get_workbook_status(data_dir, workbook["file_bytes"]) == "ok"
        for row in parse_typed_rows(sheets(workbook["file_bytes"])[SHEET_NAME], columns)
    ]
    schema = pa.schema(
        [("workbook_id", pa.int64()), ("sheet_row", pa.int32()), *columns.values()]
    )
    return pa.Table.from_pylist(rows, schema)


def read_workbooks_as_sheet(data_dir: str) -> pa.Table:
    """Return all workbook samples with a ``row_id``, for use in place of ``fish_sheet``."""
    samples = read_workbook_samples(data_dir)
    return samples.append_column("row_id", pa.array(range(len(samples)), pa.int64()))
