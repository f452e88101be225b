"""Identify columns of a wide sheet that contain no detected values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from brackish import schemas
from brackish.functions import named_expressions, quote
from brackish.operators.reshape import unpivot_numbers
from brackish.runtime import create_local_dataframe

_CELL_SCHEMA = schemas.struct(sheet_column=schemas.TEXT, cell=schemas.NUMBER)


def detection_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the readings and detections in each of ``columns`` in a single pass.

    ``readings`` counts cells that are neither null nor NaN. ``non_negative`` excludes readings
    below the detection limit, which the sheet encodes as negative numbers. ``kept`` is true if
    the column has at least one detection. In text columns, every non-null cell counts as one.
    """
    # Add a null placeholder per column so that empty columns also appear in the result.
    placeholders = create_local_dataframe(
        df.sparkSession, [(name, None) for name in columns], _CELL_SCHEMA
    )
    counts = named_expressions(
        readings="count(cell)",
        non_negative="count_if(cell >= 0)",
        kept="count_if(cell >= 0) > 0",
    )
    return (
        _unpivot_non_empty_cells(df, columns)
        .union(placeholders)
        .groupBy("sheet_column")
        .agg(*counts)
    )


def detected_columns(df: DataFrame, columns: Sequence[str]) -> list[str]:
    """Return the ``columns`` with at least one detection. Runs one job that collects only names."""
    detections = (
        _unpivot_non_empty_cells(df, columns).where("cell >= 0").select("sheet_column")
    )
    detected = {row.sheet_column for row in detections.distinct().collect()}
    return [name for name in columns if name in detected]


def prune_undetected(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop any of ``columns`` whose values are all missing or below the detection limit."""
    undetected = set(columns).difference(detected_columns(df, columns))
    return df.drop(*undetected)


def _unpivot_non_empty_cells(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot non-empty cells to numeric values, mapping any text to zero."""
    text_columns = [
        name
        for name in columns
        if not isinstance(df.schema[name].dataType, NumericType)
    ]
    numeric_df = df.withColumns(
        {name: F.when(F.isnotnull(quote(name)), 0) for name in text_columns}
    )
    return unpivot_numbers(numeric_df, [], columns, *_CELL_SCHEMA.names)
