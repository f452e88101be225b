"""Test data builders. All names and values are synthetic and have no scientific meaning."""

import io
import json
import zipfile
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from xml.sax.saxutils import escape, quoteattr

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from brackish import schemas
from brackish.runtime import create_local_dataframe

BASE_TIMESTAMP = datetime(2024, 6, 3, 12)

LOOKUP = (
    ("CH/hg", "Hg", "Metals", "7439-97-6"),
    ("CH/pfos", "PFOS", "PFAS", "-"),
    ("CH/pfoa", "PFOA", "PFAS", None),
    ("CH/pfna", "PFNA", "PFAS", ""),
    ("CH/cb28", "CB28", "PCBs", "7012-37-5"),
    ("CH12/68", "fat_percentage", "Biological", "-"),
    ("CH12/224", "dry_weight_percentage", "Biological", "-"),
)
FACTORS = (("PFOS", 16.0, 8.0), ("PFOA", 4.0, None), ("PFNA", None, 2.0))

_DEFAULT_OBSERVATION = {
    "reported_at": BASE_TIMESTAMP,
    "provkodoriginal": "fish",
    "rapportkodlabb": "sample",
    "provtagningsdatum": "2019-08-05Z",
    "art": "Abborre",
    "provplatsmiljo": "HAV-BRACKV",
    "media": "Biota",
    "provtagningssyfte": "RMO",
    "provplatsnamn": "Viken",
    "provplatstyp": "Punktkalla",
    "e": 674032.0,
    "n": 6580822.0,
    "organ": "MUSKEL",
    "ntlkemiparameterid": "CH/hg",
    "matvardetal": 2.0,
    "enhet": "ng.g-1.vv-1",
}
_DEFAULT_MEASUREMENT = {
    "year": 2019,
    "station_name": "Viken",
    "species_en": "perch",
    "organ": "Muscle",
    "contaminant": "Hg",
    "substance_group": "Metals",
    "unit": "ng.g-1.ww-1",
    "value": 1.0,
    "is_censored": False,
}


def table(
    spark: SparkSession, schema: StructType, records: Iterable[Mapping]
) -> DataFrame:
    return create_local_dataframe(
        spark, [[row.get(name) for name in schema.names] for row in records], schema
    )


def observation_records(*overrides: Mapping) -> list[dict]:
    """Build one observation per override mapping, defaulting to an in-scope mercury result."""
    return [
        {"feature_id": f"f{i}", **_DEFAULT_OBSERVATION, **override}
        for i, override in enumerate(overrides)
    ]


def observations(spark: SparkSession, *overrides: Mapping) -> DataFrame:
    return table(spark, schemas.OBSERVATIONS, observation_records(*overrides))


def measurements(spark: SparkSession, overrides: Iterable[Mapping]) -> DataFrame:
    return table(
        spark,
        schemas.MEASUREMENTS,
        [_DEFAULT_MEASUREMENT | override for override in overrides],
    )


def lookup(spark: SparkSession, rows: Sequence[tuple] = LOOKUP) -> DataFrame:
    return create_local_dataframe(spark, rows, schemas.LOOKUP)


def factors(spark: SparkSession, rows: Sequence[tuple] = FACTORS) -> DataFrame:
    return create_local_dataframe(spark, rows, schemas.TISSUE_FACTORS)


def body(count: int, prefix: str = "f") -> str:
    """Build a JSON page body with ``count`` features, each with an ID and no properties."""
    return json.dumps(
        {"features": [{"id": f"{prefix}{i}", "properties": {}} for i in range(count)]}
    )


def page_records(
    *requests: tuple[int, int, int, str | None], first_id: int = 1
) -> list[dict]:
    """Build page records from (download ID, offset, status, body) tuples given in fetch order."""
    field_names = ("download_id", "start_index", "http_status", "body")
    return [
        dict(
            zip(field_names, request),
            page_id=page_id,
            fetched_at=BASE_TIMESTAMP + timedelta(seconds=page_id),
        )
        for page_id, request in enumerate(requests, first_id)
    ]


def pages(
    spark: SparkSession, *requests: tuple[int, int, int, str | None]
) -> DataFrame:
    return table(spark, schemas.FEATURE_PAGES, page_records(*requests))


def workbook_records(*files: bytes, first_id: int = 1) -> list[dict]:
    """Build workbook records with ``received_at`` increasing in argument order."""
    return [
        {
            "workbook_id": workbook_id,
            "file_name": f"delivery-{workbook_id}.xlsx",
            "received_at": BASE_TIMESTAMP + timedelta(seconds=workbook_id),
            "file_bytes": content,
        }
        for workbook_id, content in enumerate(files, first_id)
    ]


def workbooks(spark: SparkSession, *files: bytes) -> DataFrame:
    return table(spark, schemas.WORKBOOKS, workbook_records(*files))


@dataclass(frozen=True)
class RawCell:
    """A worksheet cell defined by its type attribute and inner XML."""

    kind: str
    xml: str


def xlsx(sheets: Mapping[str, Sequence[Sequence]], *, addresses: bool = True) -> bytes:
    """Build an XLSX workbook, storing text as shared strings and leaving None cells empty."""
    main_xmlns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rels_ns = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    shared_strings = []

    def render_cell(value, row_no: int, col_index: int) -> str:
        col_letters = ("" if col_index < 26 else chr(64 + col_index // 26)) + chr(
            65 + col_index % 26
        )
        address = f' r="{col_letters}{row_no}"' if addresses else ""
        if value is None:
            return "" if addresses else "<c/>"
        if isinstance(value, str):
            shared_strings.append(value)
            value = RawCell("s", f"<v>{len(shared_strings) - 1}</v>")
        if isinstance(value, RawCell):
            return f'<c{address} t="{value.kind}">{value.xml}</c>'
        return f"<c{address}><v>{value!r}</v></c>"

    def render_row(values: Sequence, row_no: int) -> str:
        cells = "".join(
            render_cell(value, row_no, col_index)
            for col_index, value in enumerate(values)
        )
        return (
            f'<row r="{row_no}">{cells}</row>' if addresses else f"<row>{cells}</row>"
        )

    def render_relationships(targets: Sequence[tuple[str, str]]) -> str:
        entries = "".join(
            f'<Relationship Id="id{i}" Type="{rels_ns}/{rel_type}" Target="{target}"/>'
            for i, (rel_type, target) in enumerate(targets)
        )
        package_ns = "http://schemas.openxmlformats.org/package/2006/relationships"
        return f'<Relationships xmlns="{package_ns}">{entries}</Relationships>'

    parts = {}
    for sheet_index, rows in enumerate(sheets.values()):
        content = "".join(
            render_row(values, row_no) for row_no, values in enumerate(rows, 1)
        )
        worksheet_xml = (
            f"<worksheet {main_xmlns}><sheetData>{content}</sheetData></worksheet>"
        )
        parts[f"xl/tab{sheet_index}.xml"] = worksheet_xml
    targets = [("worksheet", f"/{name}") for name in parts] + [
        ("sharedStrings", "sharedStrings.xml")
    ]
    sheets_xml = "".join(
        f'<sheet name={quoteattr(name)} r:id="id{i}"/>' for i, name in enumerate(sheets)
    )
    strings_xml = "".join(
        f'<si><t xml:space="preserve">{escape(text)}</t></si>'
        for text in shared_strings
    )
    parts |= {
        "_rels/.rels": render_relationships([("officeDocument", "xl/workbook.xml")]),
        "xl/_rels/workbook.xml.rels": render_relationships(targets),
        "xl/workbook.xml": f'<workbook {main_xmlns} xmlns:r="{rels_ns}"><sheets>{sheets_xml}</sheets></workbook>',
        "xl/sharedStrings.xml": f"<sst {main_xmlns}>{strings_xml}</sst>",
    }
    return build_zip(parts)


def build_zip(parts: Mapping[str, str | bytes]) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, content in parts.items():
            archive.writestr(zipfile.ZipInfo(name), content, zipfile.ZIP_DEFLATED)
    return buffer.getvalue()
