"""Predicates and conversions for doubles that may be null, NaN or infinite."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from brackish.functions import ColumnOrName, as_column

_DECIMAL_NUMBER = r"\A[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"


def nan_to_null(number: ColumnOrName) -> Column:
    """Replace NaN with null."""
    return F.nanvl(number, F.lit(None))


def has_number(number: ColumnOrName) -> Column:
    """Return whether the value is neither null nor NaN. Infinity counts as a number."""
    return F.isnotnull(nan_to_null(number))


def is_finite(number: ColumnOrName) -> Column:
    """Return whether the value is finite: false for NaN or infinity, null for null input."""
    return F.abs(number) < math.inf


def is_positive(number: ColumnOrName) -> Column:
    """Return whether the value is positive and finite, and therefore has a finite logarithm."""
    number = as_column(number)
    return (number > 0) & (number < math.inf)


def percentage_or_null(number: ColumnOrName) -> Column:
    """Return the value if it is in the range (0, 100], otherwise null."""
    number = as_column(number)
    return F.when((number > 0) & (number <= 100), number)


def whole_number(number: ColumnOrName) -> Column:
    """Truncate to an int, returning null for NaN or on overflow."""
    return as_column(number).try_cast("int")


def parse_number(text: ColumnOrName) -> Column:
    """Parse a dot-decimal string as a double. Other input, such as ``<0,05``, returns null."""
    text = as_column(text)
    return F.when(text.rlike(_DECIMAL_NUMBER), text.cast("double"))


def divide(dividend: Column, divisor: Column) -> Column:
    """Divide two columns. Division by zero returns infinity (NaN for 0/0) instead of raising."""
    return F.when(divisor == 0, dividend * math.inf).otherwise(
        F.try_divide(dividend, divisor)
    )
