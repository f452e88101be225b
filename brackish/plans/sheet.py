"""Harmonise wide-format data, which has one row per sample and one column per analyte."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from brackish import schemas
from brackish.functions.names import specimen_key
from brackish.functions.numbers import has_number, whole_number
from brackish.operators.columns import conform_to_layout, require_columns
from brackish.operators.conversions import (
    censor_from_sign,
    convert_tissue,
    normalise_to_lipid,
)
from brackish.operators.detection import detected_columns
from brackish.operators.enrichment import join_lookup, join_perch_factors
from brackish.operators.joins import broadcast_if_small
from brackish.operators.reshape import unpivot_numbers
from brackish.operators.translation import parse_headings
from brackish.settings import SheetScope
from brackish.sources.sheet_layout import SheetLayout


def is_selected_station(scope: SheetScope = SheetScope()) -> Column:
    """Return whether a sample's station name exactly matches one of ``scope.stations``."""
    return F.col("lokal").isin(*scope.stations)


def reading_columns(sheet: DataFrame) -> list[str]:
    """Return the columns after the last sample metadata column, excluding ``row_id``."""
    last_metadata_index = max(map(sheet.columns.index, schemas.SHEET_SAMPLE.names))
    return [
        name for name in sheet.columns[last_metadata_index + 1 :] if name != "row_id"
    ]


def unpivot_readings(
    samples: DataFrame, columns: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    """Unpivot ``columns`` to one row per non-empty cell, with sample metadata and censoring."""
    metadata = {
        "specimen_id": specimen_key("lokal", "ar"),
        "station_name": F.col("lokal"),
        "year": whole_number("ar"),
        "number_individuals": whole_number("antal_fiskar"),
        "fat_percentage": F.col("fetthalt_muskel"),
    }
    with_metadata = require_columns(samples, schemas.SHEET_SAMPLE, "sheet").withColumns(
        metadata
    )
    readings = unpivot_numbers(
        with_metadata, [*keys, *metadata], columns, "sheet_column", "reading"
    )
    return censor_from_sign(readings).select(
        *keys, "sheet_column", *metadata, "value", "is_censored"
    )


def detected_readings(
    sheet: DataFrame,
    headings: SheetLayout,
    scope: SheetScope = SheetScope(),
    keys: Sequence[str] = ("row_id",),
    *,
    in_ranges: bool = False,
) -> DataFrame:
    """Return the selected stations' readings for analytes detected there at least once.

    Undetected analyte columns are pruned in a separate first pass, so they are never unpivoted.
    ``in_ranges`` range-partitions the samples by station and ``keys`` before unpivoting, so a later
    sort of the readings in that order needs no additional shuffle.
    """
    analytes = headings.analyte_columns(scope)
    required_schema = schemas.struct(
        schemas.SHEET_SAMPLE, **dict.fromkeys(analytes, schemas.NUMBER)
    )
    samples = require_columns(sheet, required_schema, "sheet").where(
        is_selected_station(scope)
    )
    detected = detected_columns(samples, analytes)
    if in_ranges:
        samples = samples.repartitionByRange("lokal", *keys)
    return unpivot_readings(samples, detected, keys)


def identify_readings(
    readings: DataFrame, headings: SheetLayout, lookup: DataFrame
) -> DataFrame:
    """Join readings to their parsed headings and keep those whose substance is in the lookup.

    Headings are parsed once per column, not once per reading.
    """
    parsed_headings = parse_headings(
        broadcast_if_small(headings.to_table(readings.sparkSession))
    )
    return join_lookup(
        readings.join(parsed_headings, "sheet_column"), lookup, "contaminant"
    )


def label_as_perch(readings: DataFrame) -> DataFrame:
    """Add the species and class. All samples are labelled perch, ignoring the sheet's species."""
    return readings.withColumns({"species_en": F.lit("Perch"), "class": F.lit("Fish")})


def harmonise_readings(
    readings: DataFrame,
    headings: SheetLayout,
    lookup: DataFrame,
    tissue_factors: DataFrame,
) -> DataFrame:
    """Identify and convert readings, preserving the keys that trace each row to its source cell."""
    require_columns(lookup, schemas.LOOKUP, "lookup")
    require_columns(tissue_factors, schemas.TISSUE_FACTORS, "tissue factors")
    return (
        identify_readings(
            readings, headings, lookup.where("substance_group IS NOT NULL")
        )
        .transform(join_perch_factors, tissue_factors)
        .transform(convert_tissue)
        .transform(normalise_to_lipid)
        .where(has_number("value"))
        .transform(label_as_perch)
    )


def harmonise_sheet(
    sheet: DataFrame,
    headings: SheetLayout,
    lookup: DataFrame,
    tissue_factors: DataFrame,
    scope: SheetScope = SheetScope(),
    layout: StructType = schemas.MEASUREMENTS,
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Convert a wide sheet to ``layout``: PFAS as liver equivalents, PCBs/BFRs per lipid weight.

    ``order_by`` names the columns that define the original row order. If given, the result is
    sorted by station and then by these columns, which also lets a large station span partitions.
    """
    readings = detected_readings(
        sheet, headings, scope, order_by, in_ranges=bool(order_by)
    )
    harmonised = harmonise_readings(readings, headings, lookup, tissue_factors)
    if order_by:
        harmonised = harmonised.orderBy("station_name", *order_by, "col_no")
    return conform_to_layout(harmonised, layout)
