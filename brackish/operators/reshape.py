"""Helpers for unpivoting and unioning DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brackish.functions import constant, quote
from brackish.functions.numbers import has_number


def unpivot_numbers(
    df: DataFrame,
    id_columns: Sequence[str],
    value_columns: Sequence[str],
    var_name: str,
    value_name: str,
) -> DataFrame:
    """Unpivot ``value_columns`` to long format, keeping ``id_columns`` and dropping nulls and NaNs.

    ``var_name`` holds the source column name and ``value_name`` its value. Values are exploded
    from a single array, so the generated code stays small regardless of the table's width.
    """
    values = F.expr(
        f"CAST(array({', '.join(map(quote, value_columns))}) AS array<double>)"
    )
    quoted_ids = [quote(column) for column in id_columns]
    return (
        df.select(*quoted_ids, F.posexplode(values).alias("_place", value_name))
        .where(has_number(value_name))
        .select(
            *quoted_ids,
            F.get(constant(list(value_columns)), "_place").alias(var_name),
            value_name,
        )
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, keeping duplicates and filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
