"""Helpers for comparing tables regardless of row order, with floating-point tolerance."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from brackish.statements import get_statement

INPUT_TABLES = (
    "observations",
    "feature_pages",
    "fish_sheet",
    "workbooks",
    "sheet_headers",
    "contaminants",
    "tissue_factors",
    "lookup_files",
    "factor_workbooks",
    "coast_cells",
)


def run_sql(sql: str, data_dir: Path | str, **tables: pa.Table) -> pa.Table:
    """Run DuckDB SQL on the input tables in ``data_dir``; ``tables`` overrides or adds tables."""
    with duckdb.connect() as connection:
        for name in set(INPUT_TABLES).difference(tables):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        for name, table in tables.items():
            connection.from_arrow(table).to_table(name)
        return connection.sql(sql).to_arrow_table()


def run_statement(name: str, data_dir: Path | str, **tables: pa.Table) -> pa.Table:
    return run_sql(get_statement(name), data_dir, **tables)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table, rtol=1e-9
) -> None:
    """Assert that columns, types and rows match, including duplicates but ignoring row order."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)} != {_get_column_types(expected)}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    actual, expected = _sort_table(actual), _sort_table(expected)
    for field in actual.schema:
        left = actual[field.name]
        right = expected[field.name]
        if pa.types.is_floating(field.type):
            assert left.is_null().equals(
                right.is_null()
            ), f"the nulls of {field.name} differ"
            np.testing.assert_allclose(
                left.to_numpy(),
                right.to_numpy(),
                rtol=rtol,
                atol=1e-12,
                err_msg=field.name,
            )
        else:
            assert left.equals(
                right
            ), f"{field.name}: {_describe_first_difference(left, right)}"


def to_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as plain tuples, sorted with nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(map(tuple, rows), key=lambda row: [(v is not None, v) for v in row])


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type)) for field in table.schema]


def _sort_table(table: pa.Table) -> pa.Table:
    """Sort by non-float columns, then by floats cast to float32 to tolerate rounding differences.

    Full-precision values are used only to break remaining ties.
    """
    exact_keys, rounded_keys, tiebreakers = [], [], []
    for column in table.columns:
        if pa.types.is_floating(column.type):
            rounded_keys.append(column.cast(pa.float32(), safe=False))
            tiebreakers.append(column)
        else:
            exact_keys.append(column)
    keys = pa.table(
        {str(i): key for i, key in enumerate(exact_keys + rounded_keys + tiebreakers)}
    )
    return table.take(
        pc.sort_indices(keys, [(name, "ascending") for name in keys.column_names])
    )


def _describe_first_difference(left: pa.ChunkedArray, right: pa.ChunkedArray) -> str:
    return next(
        f"{a!r} != {b!r}" for a, b in zip(left.to_pylist(), right.to_pylist()) if a != b
    )
