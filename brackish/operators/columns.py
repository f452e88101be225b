"""Schema validation and column selection, renaming and ordering."""

from collections.abc import Iterable, Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

from brackish.functions import quote


class SchemaError(ValueError):
    """Raised when an input's columns or types do not match the required schema."""


def require_columns(df: DataFrame, schema: StructType, table_name: str) -> DataFrame:
    """Return ``df``, or raise an error listing every missing or mistyped column of ``schema``."""
    actual_types = {field.name: field.dataType for field in df.schema}
    errors = []
    for field in schema:
        if field.name not in actual_types:
            errors.append(f"{field.name} is missing")
        elif actual_types[field.name] != field.dataType:
            actual = actual_types[field.name].simpleString()
            expected = field.dataType.simpleString()
            errors.append(f"{field.name} is {actual}, not {expected}")
    if errors:
        raise SchemaError(f"{table_name}: " + "; ".join(errors))
    return df


def require_layout(df: DataFrame, schema: StructType, table_name: str) -> DataFrame:
    """Return ``df`` if its column names, order and types exactly match ``schema``."""
    require_columns(df, schema, table_name)
    if df.columns != schema.names:
        raise SchemaError(
            f"{table_name}: the columns are {df.columns}, not {schema.names}"
        )
    return df


def source_column_name(field: StructField) -> str:
    """Return the field's ``source`` metadata, falling back to its name, in lowercase."""
    return field.metadata.get("source", field.name).lower()


def conform_to_layout(df: DataFrame, schema: StructType) -> DataFrame:
    """Rename, reorder and cast columns to match ``schema``.

    Names are matched case-insensitively. Missing columns are filled with nulls and extra columns
    are dropped. The operation is idempotent.
    """
    source_columns = {name.lower(): quote(name) for name in df.columns}

    def build_cast_sql(field: StructField) -> str:
        source = source_columns.get(source_column_name(field)) or source_columns.get(
            field.name.lower(), "NULL"
        )
        return (
            f"CAST({source} AS {field.dataType.simpleString()}) AS {quote(field.name)}"
        )

    return df.selectExpr(*map(build_cast_sql, schema))


def flatten_structs(df: DataFrame) -> DataFrame:
    """Recursively flatten struct columns into top-level columns named like ``outer.inner``."""

    def iter_leaf_paths(schema: StructType, *path: str) -> Iterator[tuple[str, ...]]:
        for field in schema:
            if isinstance(field.dataType, StructType):
                yield from iter_leaf_paths(field.dataType, *path, field.name)
            else:
                yield *path, field.name

    paths = list(iter_leaf_paths(df.schema))
    return df.select(*(".".join(map(quote, path)) for path in paths)).toDF(
        *map(".".join, paths)
    )


def strip_prefix(df: DataFrame, prefix: str) -> DataFrame:
    """Remove ``prefix`` from the column names that start with it."""
    return df.toDF(*[name.removeprefix(prefix) for name in df.columns])


def resolve_range_indices(
    labels: Sequence[str], ranges: Iterable[tuple[str, str]]
) -> list[int]:
    """Resolve inclusive ranges of ``labels`` to deduplicated indices in first-seen order.

    A duplicate label resolves to its first occurrence. A range with a missing endpoint is empty,
    and one whose end precedes its start is traversed in reverse.
    """
    indices = []
    for first, last in ranges:
        if first in labels and last in labels:
            start = labels.index(first)
            end = labels.index(last)
            step = 1 if start <= end else -1
            indices.extend(range(start, end + step, step))
    return list(dict.fromkeys(indices))


def select_ranges(df: DataFrame, *ranges: tuple[str, str]) -> DataFrame:
    """Select inclusive ranges of columns, each given by its first and last column name."""
    names = df.columns
    return df.selectExpr(
        *[quote(names[index]) for index in resolve_range_indices(names, ranges)]
    )
