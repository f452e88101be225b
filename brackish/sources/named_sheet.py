"""Read a named sheet from any number of workbooks into one table with an inferred schema.

Columns are aligned across files by heading rather than position. Only distinct header rows are
compared, so data rows are never exploded into individual cells.
"""

from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brackish.functions import constant, quote
from brackish.operators.columns import SchemaError
from brackish.operators.joins import join_attributes, broadcast_if_small
from brackish.runtime import materialise, spread
from brackish.sources.workbooks import unpack_sheets
from brackish.sources.xlsx import MAX_COLUMNS

KEYS = ("workbook_id", "sheet_row")


def read_named_sheet(workbooks: DataFrame, sheet_name: str) -> DataFrame:
    """Parse and materialise the sheet's rows. Row 1 holds each file's ``status`` and ``headings``."""
    rows = unpack_sheets(spread(workbooks), ["workbook_id", "file_name"], sheet_name)
    with_layout_hash = rows.withColumns(
        {
            "layout": F.xxhash64(F.to_json("headings")),
            "headings": F.expr("IF(sheet_row = 1, headings, NULL)"),
        }
    )
    return materialise(with_layout_hash, "sheets")


def build_typed_table(sheet_rows: DataFrame) -> DataFrame:
    """Return ``workbook_id``, ``sheet_row`` and one typed column per heading, in code point order.

    A column is a string if it contains text in any file, and a double otherwise. Duplicate headings
    within a file are suffixed with ``...`` and their position. Spark column names are
    case-insensitive, so names that differ only by case are numbered. Rows with no value under any
    heading are dropped.
    """
    data_rows = sheet_rows.where("sheet_row > 1")
    positions = materialise(_heading_positions(sheet_rows, data_rows), "headings")
    columns = sorted(
        positions.groupBy("heading").agg(F.bool_or("has_text")).head(MAX_COLUMNS + 1)
    )
    if len(columns) > MAX_COLUMNS:
        raise SchemaError(f"the files have more than {MAX_COLUMNS} different headings")
    headings = [heading for heading, _ in columns]

    position_map = F.map_from_entries(
        F.collect_list(F.struct("heading", "place"))
    ).alias("place_of")
    ordered_positions = F.transform(
        constant(headings), lambda name: F.try_element_at("place_of", name)
    )
    layouts = (
        positions.groupBy("layout")
        .agg(position_map)
        .select("layout", ordered_positions.alias("places"))
    )
    aligned = join_attributes(
        data_rows,
        broadcast_if_small(materialise(layouts, "layouts")),
        ["layout"],
        "inner",
    )
    cast_exprs = [
        f"try_cast(aligned[{i}] AS {'string' if has_text else 'double'}) AS {quote(name)}"
        for i, (name, (_, has_text)) in enumerate(zip(_column_names(headings), columns))
    ]
    return (
        aligned.where("exists(places, place -> get(cells, place) IS NOT NULL)")
        .withColumn("aligned", F.expr("transform(places, place -> get(cells, place))"))
        .selectExpr(*KEYS, *cast_exprs)
    )


def pack_columns(table: DataFrame) -> DataFrame:
    """Pack string columns into a ``texts`` array and doubles into ``numbers``, for a fixed schema."""

    def array_expr(element_type: str) -> str:
        names = [quote(name) for name, dtype in table.dtypes if dtype == element_type]
        return f"CAST(array({', '.join(names)}) AS array<{element_type}>)"

    return table.selectExpr(
        *KEYS, f"{array_expr('string')} AS texts", f"{array_expr('double')} AS numbers"
    )


def _heading_positions(sheet_rows: DataFrame, data_rows: DataFrame) -> DataFrame:
    """Return each unique ``heading``, its index (``place``) and ``has_text`` per distinct header row."""
    text_positions = "array_compact(transform(is_text, (text, i) -> IF(text, i, NULL)))"
    text_columns = data_rows.selectExpr(
        "layout", f"explode({text_positions}) AS place", "true AS found"
    )
    heading_count = "count(*) OVER (PARTITION BY layout, text)"
    return (
        sheet_rows.where("sheet_row = 1")
        .selectExpr("layout", "posexplode(headings) AS (place, text)")
        .where("text IS NOT NULL")
        .distinct()
        .join(text_columns.distinct(), ["layout", "place"], "left")
        .selectExpr(
            "layout",
            "place",
            f"IF({heading_count} > 1, concat(text, '...', place + 1), text) AS heading",
            "found IS NOT NULL AS has_text",
        )
    )


def _column_names(headings: list[str]) -> list[str]:
    name_counts, names = Counter(KEYS), []
    for heading in headings:
        name_counts[heading.lower()] += 1
        occurrence = name_counts[heading.lower()]
        names.append(heading if occurrence == 1 else f"{heading} ({occurrence})")
    return names
