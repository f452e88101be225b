"""Map results and sheet headings to the target vocabulary. No step requires a shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brackish import vocabulary
from brackish.functions.dates import season, pad_two_digits
from brackish.functions.measures import header_unit, is_censored, limit_label
from brackish.functions.names import parse_header, lookup_spelling
from brackish.functions.recode import recode


def add_calendar(results: DataFrame, *, fix_early_july: bool = False) -> DataFrame:
    """Derive ``season`` and zero-padded ``month`` and ``day`` strings from ``date``."""
    return results.withColumns(
        {
            "month": pad_two_digits(F.month("date")),
            "day": pad_two_digits(F.dayofmonth("date")),
            "season": season("date", fix_early_july=fix_early_july),
        }
    )


def translate_vocabulary(results: DataFrame) -> DataFrame:
    """Map species, sex, tissue, site type and station aliases to the target vocabulary.

    Unmapped tissues and station names are left unchanged; other unmapped codes become null.
    """
    return results.withColumns(
        {
            "species": recode("art", vocabulary.LATIN_SPECIES),
            "species_en": recode("art", vocabulary.ENGLISH_SPECIES),
            "class": F.lit("Fish"),
            "sex": recode("kon", vocabulary.SEXES),
            "organ": recode("organ", vocabulary.SERVICE_ORGANS, keep_unknown=True),
            "laboratory": recode("provplatstyp", vocabulary.SITE_TYPES),
            "station_name": recode(
                "station_name", vocabulary.STATION_ALIASES, keep_unknown=True
            ),
        }
    )


def standardise_units_and_limits(results: DataFrame) -> DataFrame:
    """Add the standard ``unit`` label, ``loq_lod`` and ``is_censored``. Values are not rescaled."""
    return results.withColumns(
        {
            "unit": recode("enhet", vocabulary.UNITS),
            "loq_lod": limit_label("matvstd"),
            "is_censored": is_censored("matvstd"),
        }
    )


def parse_headings(headings: DataFrame) -> DataFrame:
    """Parse ``heading`` into its components and derive ``contaminant``, ``unit`` and ``organ``."""
    return headings.withColumns(parse_header("heading")).withColumns(
        {
            "contaminant": lookup_spelling("analyte"),
            "unit": header_unit("source_unit", "basis"),
            "organ": recode("tissue", vocabulary.HEADING_ORGANS),
        }
    )
