"""Parse a single XLSX file into rows of strings. Casting and validation are left to Spark."""

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from xml.etree.ElementTree import Element, ParseError, iterparse

MAX_ROWS = 1048576
MAX_COLUMNS = 16384

# Exceptions that zipfile and ElementTree raise for truncated, corrupt or non-XLSX files.
_CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ParseError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)
_ESCAPED_CHARACTER = re.compile(r"_x(?![Dd][89A-Fa-f])([0-9A-Fa-f]{4})_")

# A row's cell values by position (None if blank), and flags marking the cells stored as text.
Row = tuple[list[str | None], list[bool]]


class UnreadableWorkbook(Exception):
    """The bytes are not a complete XLSX file."""


def read_sheets(
    content: bytes, sheet_name: str | None = None
) -> dict[str, dict[int, Row]]:
    """Read the non-blank rows of all sheets, or only ``sheet_name``, keyed by sheet and row number.

    Text is trimmed of spaces and tabs, formulas return their cached result, and errors are blank.
    """
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as package:
            if package.testzip() is not None:
                raise zipfile.BadZipFile("a part does not match its checksum")
            sheet_parts, string_part = _locate_parts(package)
            shared_strings = [
                _parse_rich_text(item)
                for item in _iter_elements(package, string_part, "si")
            ]
            return {
                name: dict(_iter_rows(package, part, shared_strings))
                for name, part in sheet_parts.items()
                if sheet_name in (None, name)
            }
    except _CORRUPT_FILE_ERRORS as error:
        raise UnreadableWorkbook(str(error)) from error


def _local_name(qualified_name: str) -> str:
    return qualified_name.rpartition("}")[2]


def _iter_elements(
    package: zipfile.ZipFile, part: str | None, tag: str
) -> Iterator[Element]:
    """Stream the ``tag`` elements of a part, freeing each one after use."""
    if part is None:
        return
    suffix = "}" + tag
    with package.open(part) as stream:
        for _, element in iterparse(stream):
            if element.tag.endswith(suffix):
                yield element
                element.clear()


def _read_relationships(package: zipfile.ZipFile, part: str) -> dict[str, str]:
    """Return the parts referenced by ``part``, keyed by both relationship id and type."""
    directory, name = posixpath.split(part)
    targets = {}
    for rel in _iter_elements(
        package, posixpath.join(directory, "_rels", f"{name}.rels"), "Relationship"
    ):
        target = posixpath.normpath(
            posixpath.join(directory, rel.attrib["Target"])
        ).lstrip("/")
        targets[rel.attrib["Id"]] = targets[rel.attrib["Type"].rpartition("/")[2]] = (
            target
        )
    return targets


def _locate_parts(package: zipfile.ZipFile) -> tuple[dict[str, str], str | None]:
    workbook_part = _read_relationships(package, "")["officeDocument"]
    targets = _read_relationships(package, workbook_part)
    sheet_parts = {}
    for sheet in _iter_elements(package, workbook_part, "sheet"):
        attributes = {_local_name(key): value for key, value in sheet.items()}
        sheet_parts[attributes["name"]] = package.getinfo(
            targets[attributes["id"]]
        ).filename
    return sheet_parts, targets.get("sharedStrings")


def _parse_rich_text(item: Element) -> str:
    """Concatenate and unescape the text runs of a string item, skipping phonetic hints."""
    runs = [child for child in item if _local_name(child.tag) in ("t", "r")]
    text = "".join(
        t.text or "" for run in runs for t in run.iter() if t.tag.endswith("}t")
    )
    return _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)


def _parse_column_index(cell_ref: str) -> int:
    col_no = 0
    for letter in cell_ref.rstrip("0123456789"):
        col_no = col_no * 26 + ord(letter) - ord("A") + 1
    if not 1 <= col_no <= MAX_COLUMNS:
        raise ValueError(f"no such cell: {cell_ref}")
    return col_no - 1


def _iter_rows(
    package: zipfile.ZipFile, part: str, shared_strings: list[str]
) -> Iterator[tuple[int, Row]]:
    """Yield numbered non-blank rows. A row or cell without a reference follows the previous one."""
    row_no = 0
    for row in _iter_elements(package, part, "row"):
        row_no = int(row.get("r", row_no + 1))
        if not 1 <= row_no <= MAX_ROWS:
            raise ValueError(f"no such row: {row_no}")
        namespace = row.tag.removesuffix("row")
        cells, index = {}, -1
        for cell in row.findall(namespace + "c"):
            cell_ref = cell.get("r")
            cell_type = cell.get("t", "n")
            index = _parse_column_index(cell_ref) if cell_ref else index + 1
            text = cell.findtext(namespace + "v", "")
            if cell_type == "s" and text:
                text = shared_strings[int(text)]
            elif cell_type == "inlineStr":
                text = "".join(map(_parse_rich_text, cell.findall(namespace + "is")))
            if cell_type != "e" and (text := text.strip(" \t")):
                cells[index] = (text, cell_type not in ("n", "b"))
        if cells:
            values, is_text = zip(
                *[cells.get(i, (None, False)) for i in range(max(cells) + 1)]
            )
            yield row_no, (list(values), list(is_text))
