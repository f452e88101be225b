"""Grouping keys and filters for comparable measurements."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brackish.functions.numbers import is_finite, is_positive

# Values may only be aggregated together if they match on all of these keys.
SERIES_KEYS = ("contaminant", "species_en", "organ", "unit")

GEOMETRIC_MEAN_SQL = "exp(avg(ln(value)))"


def comparable(
    measurements: DataFrame, *required_cols: str, positive: bool = False
) -> DataFrame:
    """Filter to measurements with a finite value and non-null organ, unit and ``required_cols``.

    If ``positive`` is true, also require a positive value so that its logarithm is defined.
    """
    not_null_sql = " AND ".join(
        f"{name} IS NOT NULL" for name in ("organ", "unit", *required_cols)
    )
    has_valid_value = is_positive("value") if positive else is_finite("value")
    return measurements.where(F.expr(not_null_sql) & has_valid_value)
