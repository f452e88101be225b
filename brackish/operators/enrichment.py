"""Enrich results with the contaminant lookup and tissue factors.

Both tables are maintained manually. A duplicate key intentionally produces duplicate rows:
``quality.lookup`` reports such entries, and deduplicating here would hide the error.
"""

from pyspark.sql import DataFrame

from brackish.functions.numbers import has_number
from brackish.operators.joins import broadcast_if_small
from brackish.operators.reshape import unpivot_numbers


def substances(lookup: DataFrame) -> DataFrame:
    """Return lookup entries with a non-null contaminant, using the target schema's column names."""
    return lookup.where("contaminant IS NOT NULL").selectExpr(
        "contaminant",
        "unik_parameterkod AS contaminant_code",
        "substance_group",
        "cas_number",
    )


def unpivot_factors(tissue_factors: DataFrame) -> DataFrame:
    """Unpivot the tissue factors into ``contaminant``, ``species_en`` and ``tc``.

    Rows without a perch factor are dropped as incomplete, even if they have an eelpout factor.
    """
    complete_factors = tissue_factors.where(has_number("perch"))
    return unpivot_numbers(
        complete_factors, ["contaminant"], ["perch", "eelpout"], "species_en", "tc"
    )


def join_lookup(
    rows: DataFrame, lookup: DataFrame, on: str, how: str = "inner"
) -> DataFrame:
    """Join the lookup on an exact match of ``contaminant_code`` or ``contaminant``."""
    return rows.join(broadcast_if_small(substances(lookup)), on, how)


def join_factors(rows: DataFrame, tissue_factors: DataFrame) -> DataFrame:
    """Add the tissue factor ``tc`` by contaminant and species, or null if there is no match."""
    factors = broadcast_if_small(unpivot_factors(tissue_factors))
    return rows.join(factors, ["contaminant", "species_en"], "left")


def join_perch_factors(rows: DataFrame, tissue_factors: DataFrame) -> DataFrame:
    """Add the tissue factor ``tc`` assuming all rows are perch, or null if there is no match."""
    factors = tissue_factors.where(has_number("perch")).selectExpr(
        "contaminant", "perch AS tc"
    )
    return rows.join(broadcast_if_small(factors), "contaminant", "left")
