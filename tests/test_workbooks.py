"""Tests for reading workbooks and lookup files. The corrupt files are synthetic."""

import csv
import io
import zipfile
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from brackish import schemas
from brackish.jobs import publishing
from brackish.jobs.queries import load_named_sheet
from brackish.operators.columns import SchemaError
from brackish.runtime import create_local_dataframe
from brackish.settings import SheetScope
from brackish.sources import editions, queries, workbooks
from brackish.sources.named_sheet import (
    pack_columns,
    read_named_sheet,
    build_typed_table,
)
from brackish.sources.sheet_layout import SheetLayout
from brackish.sources.xlsx import UnreadableWorkbook, read_sheets
from tests import builders, plain_readers
from tests.builders import RawCell, xlsx
from tests.compare import assert_same_rows, to_sorted_tuples

EDGE_CASE_FIELDS = st.text('aå ,"\r\n\\#-\0', max_size=5)


@pytest.mark.parametrize("addresses", [True, False])
def test_reads_all_cell_types(addresses):
    cases = [
        (" shared\t", ("shared", True)),
        (RawCell("inlineStr", "<is><t>a &lt; b</t></is>"), ("a < b", True)),
        (
            RawCell("inlineStr", "<is><r><t>in </t></r><r><t>runs</t></r></is>"),
            ("in runs", True),
        ),
        (
            RawCell("inlineStr", "<is><t>a_x000D_b</t><rPh><t>hint</t></rPh></is>"),
            ("a\rb", True),
        ),
        (None, (None, False)),
        (" ", (None, False)),
        (RawCell("e", "<f>1/0</f><v>#DIV/0!</v>"), (None, False)),
        (RawCell("n", "<f>A1</f>"), (None, False)),
        (RawCell("n", "<f>1+1</f><v>2</v>"), ("2", False)),
        (RawCell("str", "<f>A1</f><v>result</v>"), ("result", True)),
        (RawCell("b", "<v>1</v>"), ("1", False)),
    ]
    input_cells, expected = zip(*cases)
    content = xlsx(
        {"first": [["other"]], "data": [[], [" "], input_cells]}, addresses=addresses
    )
    assert read_sheets(content, "data") == {
        "data": {3: tuple(map(list, zip(*expected)))}
    }


def test_corrupt_files_raise_unreadable_workbook():
    content = xlsx({"notes": [["note"]], "data": [["heading"], [1.5]]})
    archive = zipfile.ZipFile(io.BytesIO(content))
    parts = {name: archive.read(name) for name in archive.namelist()}
    corrupt_files = [content[:length] for length in range(0, len(content), 7)]
    corrupt_files += [
        builders.build_zip({n: p for n, p in parts.items() if n != omitted})
        for omitted in parts
    ]
    corrupt_files += [
        builders.build_zip(parts | {"xl/tab1.xml": parts["xl/tab1.xml"][:-5]})
    ]
    corrupt_files += [xlsx({"data": [[RawCell("s", "<v>99</v>")]]})]
    out_of_range_xml = parts["xl/tab1.xml"].replace(b'row r="2"', b'row r="9999999999"')
    corrupt_files += [builders.build_zip(parts | {"xl/tab1.xml": out_of_range_xml})]
    for file in corrupt_files:
        with pytest.raises(UnreadableWorkbook):
            read_sheets(file, "data")


def test_flipped_byte_raises_or_leaves_result_unchanged():
    content = xlsx({"data": [["heading"], [1.5]]})
    for offset in range(len(content)):
        flipped = (
            content[:offset] + bytes([content[offset] ^ 0xFF]) + content[offset + 1 :]
        )
        try:
            assert read_sheets(flipped) == read_sheets(content)
        except UnreadableWorkbook:
            continue


def test_extracts_typed_samples_and_validates_workbooks(spark):
    layout = SheetLayout(("name", "level"), ("Name ", "Level"), text_positions=(1,))
    rows = [
        ["Name", "\tLevel"],
        [7, " 1.5"],
        ["b", "<0,05"],
        [],
        [None, "n/a", "x"],
        [None, -2],
    ]
    valid_file = xlsx({"data": rows})
    invalid_files = [
        valid_file[:-9],
        xlsx({"Data": rows}),
        xlsx({"data": [["Level", "Name"]]}),
        xlsx({"data": []}),
    ]
    files_df = builders.workbooks(
        spark,
        valid_file,
        *invalid_files,
        xlsx({"data": rows[:1]}),
        valid_file,
        valid_file[:-9],
    )

    sheet_rows_df = workbooks.read_sheet_rows(files_df, layout, "data")
    assert to_sorted_tuples(
        workbooks.extract_typed_samples(sheet_rows_df, layout).where("workbook_id < 7")
    ) == [
        (1, 2, "7", 1.5),
        (1, 3, "b", None),
        (1, 6, None, -2.0),
    ]
    assert to_sorted_tuples(workbooks.validate_workbooks(files_df, layout, "data")) == [
        (1, "ok", 3, 2, None),
        (2, "unreadable", None, None, None),
        (3, "no_sheet", None, None, None),
        (4, "bad_header", None, None, None),
        (5, "bad_header", None, None, None),
        (6, "ok", 0, 0, None),
        (7, "ok", 3, 2, 1),
        (8, "unreadable", None, None, 2),
    ]


def test_layout_resolves_first_matching_column_and_reports_missing_headings():
    layout = SheetLayout.from_headings(["Lokal", "A", "Sum", "B", "A", "Lokal"])
    scope = SheetScope(
        analyte_ranges=(("A", "B"), ("B", "Z")), excluded_headings=("Sum", "Y")
    )
    assert layout.names == ("lokal", "m002", "m003", "m004", "m005", "m006")
    assert layout.analyte_columns(scope) == ["m002", "m004"]
    assert layout.missing_headings(scope) == ["Z", "Y"]


def test_typed_scan_matches_reference_reader(spark, odd_dir):
    assert_same_rows(
        queries.scan_workbooks_typed(spark, odd_dir),
        plain_readers.read_workbook_samples(odd_dir),
    )


def test_validation_matches_reference_reader(spark, odd_dir):
    workbook_records = plain_readers.records(odd_dir, "workbooks")
    columns = plain_readers.read_sheet_fields(odd_dir)
    expected = []
    for workbook in workbook_records:
        content = workbook["file_bytes"]
        status = plain_readers.get_workbook_status(odd_dir, content)
        counts = (None, None)
        if status == "ok":
            cells = plain_readers.sheets(content)[plain_readers.SHEET_NAME]
            unparsed_count = sum(
                plain_readers.number(text) is None
                for (row_no, col_no), (text, _) in cells.items()
                if row_no > 1 and columns[col_no].type == "double"
            )
            counts = (
                len(plain_readers.parse_typed_rows(cells, columns)),
                unparsed_count,
            )
        first_id = min(
            other["workbook_id"]
            for other in workbook_records
            if other["file_bytes"] == content
        )
        duplicate_of = first_id if first_id < workbook["workbook_id"] else None
        expected.append((workbook["workbook_id"], status, *counts, duplicate_of))
    assert to_sorted_tuples(queries.validate_workbooks(spark, odd_dir)) == sorted(
        expected
    )


def test_schema_inference_matches_reference_reader(spark, odd_dir):
    expected_columns, expected_cells = [], []
    for workbook in plain_readers.records(odd_dir, "workbooks"):
        for sheet_name, cells in (
            plain_readers.sheets(workbook["file_bytes"]) or {}
        ).items():
            headings = plain_readers.get_heading_row(cells)
            heading_counts = Counter(headings.values())
            for col_no, text in headings.items():
                data_cells = {
                    row: cell
                    for (row, col), cell in cells.items()
                    if col == col_no and row > 1
                }
                has_text = any(is_text for _, is_text in data_cells.values())
                col_type = "text" if has_text else "numeric" if data_cells else "empty"
                heading = f"{text}...{col_no}" if heading_counts[text] > 1 else text
                column_key = (workbook["workbook_id"], sheet_name, col_no)
                expected_columns.append(
                    (*column_key, heading, col_type, len(data_cells))
                )
                expected_cells += [
                    (
                        *column_key,
                        row,
                        heading,
                        *((cell, None) if has_text else (None, float(cell))),
                    )
                    for row, (cell, _) in data_cells.items()
                ]
    assert to_sorted_tuples(queries.infer_workbook_schemas(spark, odd_dir)) == sorted(
        expected_columns
    )
    assert to_sorted_tuples(queries.scan_workbook_cells(spark, odd_dir)) == sorted(
        expected_cells
    )

    sheet_name = SheetScope().sheet_name
    col_types = [
        (heading, col_type)
        for _, sheet, _, heading, col_type, _ in expected_columns
        if sheet == sheet_name
    ]
    text_cols = sorted(
        {heading for heading, col_type in col_types if col_type == "text"}
    )
    numeric_cols = sorted({heading for heading, _ in col_types}.difference(text_cols))
    content_by_id = {
        wb["workbook_id"]: wb["file_bytes"]
        for wb in plain_readers.records(odd_dir, "workbooks")
    }
    rows = defaultdict(dict)
    for workbook_id, sheet, col_no, row, heading, *_ in expected_cells:
        if sheet == sheet_name:
            cell, _ = plain_readers.sheets(content_by_id[workbook_id])[sheet_name][
                row, col_no
            ]
            rows[workbook_id, row][heading] = (
                cell if heading in text_cols else float(cell)
            )
    assert to_sorted_tuples(load_named_sheet(spark, odd_dir)) == [
        (*key, [*map(rows[key].get, text_cols)], [*map(rows[key].get, numeric_cols)])
        for key in sorted(rows)
    ]


def test_named_sheet_aligns_columns_by_heading_and_infers_types_across_files(
    spark, tmp_path
):
    first_rows = [
        ["b.c", "x", "x", None, "A"],
        [1.5, 1, 2, "lost", 7],
        [None, None, None, "lost"],
    ]
    second_rows = [["a", "b.c"], [], [3, "<0,05"]]
    files = (
        xlsx({"data": first_rows}),
        xlsx({"other": first_rows, "data": second_rows}),
        xlsx({"other": []}),
        b"",
    )
    builders.workbooks(spark, *files).write.parquet(f"{tmp_path}/in")
    sheet_df = publishing.load_named_sheet(
        spark, workbooks=f"{tmp_path}/in", sheet_name="data", output=f"{tmp_path}/out"
    )
    assert sheet_df.columns[2:] == ["A", "a (2)", "b.c", "x...2", "x...3"]
    assert to_sorted_tuples(sheet_df) == [
        (1, 2, 7, None, "1.5", 1, 2),
        (2, 3, None, 3, "<0,05", None, None),
    ]
    rejected_df = spark.read.parquet(f"{tmp_path}/out/rejected_workbooks")
    assert to_sorted_tuples(rejected_df, "workbook_id", "reason") == [
        (3, "no_sheet"),
        (4, "unreadable"),
    ]
    assert pack_columns(
        build_typed_table(read_named_sheet(builders.workbooks(spark), "data"))
    ).isEmpty()


def test_editions_match_reference_reader(spark, odd_dir):
    assert_same_rows(
        queries.scan_lookup_csv(spark, odd_dir),
        plain_readers.read_lookup_editions(odd_dir),
    )
    assert_same_rows(
        queries.scan_factor_workbooks(spark, odd_dir),
        plain_readers.read_factor_editions(odd_dir),
    )


@settings(max_examples=25, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.lists(EDGE_CASE_FIELDS, min_size=2, max_size=10), max_size=20),
    st.sampled_from(["\n", "\r\n"]),
)
def test_lookup_csv_round_trips_special_characters(spark, records, line_terminator):
    buffer = io.StringIO(newline="")
    csv.writer(buffer, lineterminator=line_terminator).writerows(
        [editions.LOOKUP_HEADINGS, [], *records]
    )
    files_df = create_local_dataframe(
        spark, [("lookup.csv", 1, buffer.getvalue())], schemas.LOOKUP_FILES
    )
    expected = [
        (1, *[field or None for field in (record + [""] * 8)[:8]]) for record in records
    ]
    assert (
        list(map(tuple, editions.parse_lookup_records(files_df).collect())) == expected
    )
    expected_by_header = [
        (1, record_no, *row[1:5], None) for record_no, row in enumerate(expected, 1)
    ]
    assert (
        to_sorted_tuples(editions.parse_lookup_by_header(files_df))
        == expected_by_header
    )


def test_read_lookup_parses_csv_and_rejects_missing_headings(spark, tmp_path):
    path = tmp_path / "lookup.csv"
    header = '\ufeffCAS_number,note," contaminant\t",substance_group,UNIK_PARAMETERKOD,contaminant'
    path.write_text(
        f'{header}\n5" pipe,x,NADONA ,"4,8-""di""\noxa",CH/1,second\n\n,, \n'
    )
    assert to_sorted_tuples(editions.read_lookup(spark, str(path))) == [
        (None, " ", None, None),
        ("CH/1", "NADONA ", '4,8-"di"\noxa', '5" pipe'),
    ]
    path.write_text("contaminant,substance_group,code,CAS_number\nHg,Metals,CH/1,-\n")
    with pytest.raises(SchemaError, match="lacks the headings UNIK_PARAMETERKOD"):
        editions.read_lookup(spark, str(path))


def test_lookup_file_with_missing_headings_yields_one_error_row(spark):
    records = [
        ("a", 1, ""),
        ("b", 2, "cas_number,UNIK_PARAMETERKOD,substance_group\n1,2,3"),
    ]
    assert to_sorted_tuples(
        editions.parse_lookup_by_header(
            create_local_dataframe(spark, records, schemas.LOOKUP_FILES)
        )
    ) == [
        (1, 0, *[None] * 4, "contaminant,substance_group,UNIK_PARAMETERKOD,CAS_number"),
        (2, 0, *[None] * 4, "contaminant,CAS_number"),
    ]


def test_factor_reader_resolves_columns_by_heading_and_logs_invalid_files(
    spark, caplog
):
    rows = [
        ["eelpout", "note", "perch", "contaminant", "perch"],
        [1, "x", " 2", "PFOS", 9],
        [None, "y", "?"],
    ]
    contents = [
        xlsx({"Draft": rows, "HELCOM": rows}),
        xlsx({"HELCOM": [["perch"], [3]]}),
        xlsx({"a": []}),
        b"?",
    ]
    records = [
        (f"v{edition}.xlsx", edition, content)
        for edition, content in enumerate(contents, 1)
    ]
    files_df = create_local_dataframe(spark, records, schemas.FACTOR_WORKBOOKS)

    assert to_sorted_tuples(editions.read_factor_records(files_df)) == [
        (1, 2, "PFOS", 2.0, 1.0)
    ]
    for edition, status in ((2, "bad_header"), (3, "no_sheet"), (4, "unreadable")):
        assert f"v{edition}.xlsx cannot be used: {status}" in caplog.text
    assert (
        editions.read_factor_records(editions.get_latest_edition(files_df)).count() == 0
    )
