"""Build a copy of the input tables containing the edge cases their schemas allow.

The malformed text and files here are synthetic test data.
"""

import json
import random
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from brackish.settings import SheetScope
from tests import builders
from tests.compare import INPUT_TABLES

_EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " padded ",
    'a,"b"\r\nc\\',
    "#x",
    "NULL",
    "Ａ",
    "\U0001f41f",
    "å",
]
_EDGE_CASE_NUMBERS = [None, nan, inf, -inf, 0.0, -0.0, -3.5]

_OBSERVATION_EDGE_CASES = {
    "provkodoriginal": _EDGE_CASE_TEXTS,
    "rapportkodlabb": _EDGE_CASE_TEXTS,
    "provplatsnamn": [*_EDGE_CASE_TEXTS, "Sa1", "Oxelosund_Sa1"],
    "nationellt_provplatsid": [None, ""],
    "provtagningsdatum": [
        *(
            None,
            "",
            "2019-02-29",
            "2020-02-29x",
            "2019-8-5",
            " 2019-08-05",
            "2019-08-5T",
        ),
        *(
            "2013-12-31T23:59:59Z",
            "2014-01-01",
            "2023-12-31T23:59:59Z",
            "2023-12-32",
            "2024-01-01",
        ),
        *("0000-01-01", "0001-01-01", "9999-12-31"),
    ],
    "art": [None, "ABBORRE ", ""],
    "organ": [None, "Muscle", "Liver", ""],
    "provplatstyp": [None, "Bakgrund"],
    "provtagningssyfte": [None, ""],
    "ntlkemiparameterid": [None, "ch12/68 ", "CH12/68"],
    "enhet": [None, "pg.g-1.lv-1", "mg.kg-1.tv-1"],
    "matvstd": [None, "", "q"],
    "matvardetal": _EDGE_CASE_NUMBERS,
    "matosakerhet": _EDGE_CASE_NUMBERS,
    "e": [None, nan, inf],
    "n": [None, nan, -inf],
    "antal": [None, -1, 2**31 - 1],
    "analysmetod": _EDGE_CASE_TEXTS,
}
_SAMPLE_EDGE_CASES = {
    "lokal": [None, "Strömmen", "Strömmen"],
    "ar": [None, nan, inf, 2015.9, -0.5, 2.0**31, 2.0**31 - 0.5],
    "antal_fiskar": [None, nan, 2.5, 1e12],
    "fetthalt_muskel": _EDGE_CASE_NUMBERS,
    "fangstdatum": [None, nan, 60.9, 61.0, 2958465.0, 2958465.5, 43000.75],
    "sweref_e": [None, nan, inf],
    "sweref_n": [None, nan, inf],
    **dict.fromkeys(
        ["m014", "m027", "m042", "m066", "m069", "m072", "m091", "m103"],
        _EDGE_CASE_NUMBERS,
    ),
}
_PROPERTY_EDGE_CASES = [
    {"e": "NaN", "n": "12", "antal": 3.0, "matvardetal": True, "matosakerhet": [1]},
    {
        "antal": 2**40,
        "kon": 7,
        "organ": False,
        "art": {"a": [1]},
        "E": 5,
        "extra": None,
    },
    {"analysmetod": ' "quoted"\n\\ å \U0001f41f ', "matvardetal": 1e-7, "antal": -2},
    {},
    None,
]


def write_edge_case_archive(source: Path, target: Path) -> None:
    """Copy the tables from ``source`` to ``target``, injecting edge cases deterministically."""
    source_tables = {
        name: pq.read_table(source / f"{name}.parquet") for name in INPUT_TABLES
    }
    tables = {name: table.to_pylist() for name, table in source_tables.items()}
    rng = random.Random(7)

    tables["observations"] = _build_edge_case_observations(tables["observations"], rng)
    tables["fish_sheet"] = [
        _inject_edge_cases(row, _SAMPLE_EDGE_CASES, 0.05, rng)
        for row in tables["fish_sheet"]
    ]
    tables["feature_pages"] += _build_edge_case_pages(
        tables["observations"][0]["feature_id"]
    )
    tables["workbooks"] += _build_edge_case_workbooks(
        [row["heading"] for row in tables["sheet_headers"]]
    )
    tables["tissue_factors"] += [
        {"contaminant": "PFJA", "perch": 0.0, "eelpout": inf},
        {"contaminant": "PFKS", "perch": nan, "eelpout": 1.0},
        {"contaminant": "PFOS", "perch": 3.0, "eelpout": nan},
        {"contaminant": "Hg", "perch": 2.0, "eelpout": None},
    ]
    for name, rows in tables.items():
        rng.shuffle(rows)
        edge_case_table = pa.Table.from_pylist(rows, source_tables[name].schema)
        pq.write_table(edge_case_table, target / f"{name}.parquet")


def _inject_edge_cases(
    row: dict, edge_cases: dict[str, list], rate: float, rng: random.Random
) -> dict:
    overrides = {
        name: rng.choice(values)
        for name, values in edge_cases.items()
        if rng.random() < rate
    }
    return row | overrides


def _build_edge_case_observations(rows: list[dict], rng: random.Random) -> list[dict]:
    """Inject edge cases, keeping rows with the same ``feature_id`` and ``reported_at`` identical."""
    versions = {(row["feature_id"], row["reported_at"]): row for row in rows}
    for key, row in versions.items():
        versions[key] = _inject_edge_cases(row, _OBSERVATION_EDGE_CASES, 0.01, rng)
    modified_rows = [versions[row["feature_id"], row["reported_at"]] for row in rows]
    return modified_rows + [modified_rows[0]] * 500


def _build_edge_case_pages(existing_id: str) -> list[dict]:
    features = [
        {"id": f"odd{i}", "properties": properties}
        for i, properties in enumerate(_PROPERTY_EDGE_CASES)
    ]
    features += [
        {"id": existing_id},
        {"id": 17},
        {"id": "odd0", "properties": {"kon": "M"}},
    ]
    full_page = builders.body(1000, "odd-full-")
    return builders.page_records(
        (901, 0, 200, json.dumps({"features": features}, indent=1)),
        (
            902,
            0,
            200,
            json.dumps({"features": [None, 5, "text", [], {"id": "after-others"}]}),
        ),
        (903, 0, 200, '{"features": null}'),
        (904, 0, 200, builders.body(1) + " left over"),
        (904, 0, 200, builders.body(1) * 2),
        (904, 0, 200, f"[{builders.body(1)}]"),
        (904, 0, 200, "null"),
        (904, 0, 200, ""),
        (905, -1000, 200, full_page),
        (905, 0, 200, full_page),
        (905, 500, 200, builders.body(3)),
        (905, 2000, 200, builders.body(3)),
        (906, 0, 200, builders.body(1001, "odd-long-")),
        (906, 1000, 200, " {} "),
        first_id=10_000,
    )


def _build_edge_case_workbooks(headings: list[str]) -> list[dict]:
    sheet_name = SheetScope().sheet_name
    sample = [
        "\tStrömmen ",
        12,
        None,
        " ",
        None,
        None,
        " 2015.5",
        None,
        "Ja",
        3,
        None,
        None,
        0,
    ]
    rows = [
        headings,
        sample + [0, "1e2", "NaN", "1d", "-.5"],
        [],
        [None] * 20 + ["only text"],
    ]
    duplicated_workbook = builders.xlsx({"Empty": [], sheet_name: rows})
    return builders.workbook_records(
        duplicated_workbook,
        duplicated_workbook,
        builders.xlsx({sheet_name: [headings + ["one more"]]}),
        builders.xlsx({sheet_name: [[], headings]}),
        b"",
        first_id=10_000,
    )
