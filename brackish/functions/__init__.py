"""Column expression helpers. Each accepts columns or column names and uses only Spark built-ins."""

import json

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(column) if isinstance(column, str) else column


def constant(values: list | tuple | dict, data_type: str = "array<string>") -> Column:
    """Build a single literal of type ``data_type`` from a list or mapping.

    ``lit`` makes one JVM call per element. This takes one call and is constant-folded by Spark.
    """
    return F.from_json(F.lit(json.dumps(values)), data_type)


def quote(name: str) -> str:
    """Backtick-quote a column name to escape dots, spaces and other special characters."""
    return "`" + name.replace("`", "``") + "`"


def named_expressions(**expressions: str) -> list[Column]:
    """Build a column from each SQL expression, aliased to its keyword name."""
    return [F.expr(f"{sql} AS {quote(name)}") for name, sql in expressions.items()]
