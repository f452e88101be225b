"""Column expressions for sheet headers, analyte names, specimen keys and CAS numbers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from brackish import vocabulary
from brackish.functions import ColumnOrName, as_column
from brackish.functions.numbers import whole_number
from brackish.functions.recode import recode

# (?U) makes \s match all Unicode whitespace; manually entered headers contain non-breaking spaces.
_WORD = r"(?U)\S+"
_OUTER_SPACE = r"(?U)\A\s+|\s+\z"
_LAST_THREE_WORDS = r"(?U)(\s+\S+){3}\z"

_CAS_NUMBER = r"\A\d{2,7}-\d\d-\d\z"


def parse_header(header: ColumnOrName) -> dict[str, Column]:
    """Parse an ``<analyte> <unit> <basis> <tissue>`` header, splitting from the right.

    If there is no known unit in the expected position, the whole header is used as the analyte.
    """
    trimmed = F.regexp_replace(header, _OUTER_SPACE, "")
    tokens = F.regexp_extract_all(header, F.lit(_WORD), 0)
    unit, basis, tissue = (
        F.try_element_at(tokens, F.lit(index)) for index in (-3, -2, -1)
    )
    has_unit = (F.size(tokens) > 3) & unit.isin(*vocabulary.HEADING_UNITS)
    return {
        "analyte": F.when(
            has_unit, F.regexp_replace(trimmed, _LAST_THREE_WORDS, "")
        ).otherwise(trimmed),
        "source_unit": F.when(has_unit, unit),
        "basis": basis,
        "tissue": tissue,
    }


def resolve_analyte_alias(analyte: ColumnOrName) -> Column:
    """Map a sheet's analyte alias to its lookup name, leaving other names unchanged."""
    return recode(analyte, vocabulary.ANALYTE_ALIASES, keep_unknown=True)


def normalise_name(name: ColumnOrName) -> Column:
    """Uppercase and remove spaces, asterisks and hyphens, preserving mercury's chemical symbol."""
    normalised = F.upper(F.translate(name, " *-", ""))
    return recode(normalised, vocabulary.ELEMENT_SYMBOLS, keep_unknown=True)


def shorten_congener(name: ColumnOrName) -> Column:
    """Shorten congener prefixes, e.g. ``PCB28`` to ``CB28`` and ``PBDE47`` to ``BDE47``.

    Non-congeners such as ``PCBSUM`` are unchanged.
    """
    for long_prefix, short_prefix in vocabulary.CONGENER_PREFIXES.items():
        name = F.regexp_replace(name, rf"\A{long_prefix}(\d)", f"{short_prefix}$1")
    return name


def lookup_spelling(analyte: ColumnOrName) -> Column:
    """Normalise an analyte name from a sheet header to match the lookup table."""
    return shorten_congener(normalise_name(resolve_analyte_alias(analyte)))


def specimen_key(station: ColumnOrName, year: ColumnOrName) -> Column:
    """Build a ``<station>_<year>`` key, using ``NA`` for missing parts.

    Samples from the same station and year share a key.
    """
    parts = (station, whole_number(year).cast("string"))
    return F.concat_ws("_", *[F.coalesce(part, F.lit("NA")) for part in parts])


def cas_status(cas_number: ColumnOrName) -> Column:
    """Classify a CAS number as ``missing``, ``valid``, ``bad_check_digit`` or ``free_text``."""
    text = as_column(cas_number)
    # Reverse the digits so each index is its weight: 0 for the check digit, then 1, 2, ...
    digits = F.reverse(F.regexp_extract_all(text, F.lit(r"\d"), 0)).cast("array<int>")
    weighted = F.transform(digits, lambda digit, weight: digit * weight)
    checksum = F.aggregate(weighted, F.lit(0), lambda acc, x: acc + x) % 10
    return (
        F.when(text.isNull() | text.isin("", "-"), "missing")
        .when(~text.rlike(_CAS_NUMBER), "free_text")
        .when(checksum == F.get(digits, 0), "valid")
        .otherwise("bad_check_digit")
    )
