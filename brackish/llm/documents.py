"""Helpers for reading a documents table and joining operator results back to it.

Rows are keyed by ``doc_id`` and a hash of ``text``, so results join to the right rows even when ids
are null or duplicated. Operators work on copies of the few columns they need. Other columns never
affect them, and an existing column with the same name as a result column is overwritten.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brackish.llm.words import WORD_PATTERN


def doc_key_columns() -> dict[str, Column]:
    """Return the key columns that identify a document row."""
    return {"doc_id": F.col("doc_id").cast("long"), "text_hash": F.xxhash64("text")}


def named(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its key in ``columns``."""
    return [column.alias(name) for name, column in columns.items()]


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit(""))


def word_count(text: Column) -> Column:
    """Count the words in ``text``, delimited by ASCII whitespace."""
    return F.regexp_count(text, F.lit(WORD_PATTERN)).cast("long")


def select_text_bytes(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``text_hash`` and the ``text`` as non-null UTF-8 bytes."""
    return docs.select(
        *named(doc_key_columns()), text_or_empty().cast("binary").alias("text")
    )


def total_bytes(df: DataFrame, column: str) -> int:
    """Return the total size in bytes of a string or binary column."""
    return df.agg(F.sum(F.octet_length(column))).first()[0] or 0


def repartition_groups(
    df: DataFrame, key: str, n_groups: int, per_task: int = 4
) -> DataFrame:
    """Repartition ``n_groups`` bounded-size groups by ``key`` so that task size stays bounded."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(
        max(min(parallelism, 2 * n_groups), n_groups // per_task), key
    )


def unused_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it in a lambda."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def join_doc_results(
    docs: DataFrame,
    doc_results: DataFrame,
    build_columns: Callable[[Column], Mapping[str, Column]],
    join_keys: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Left-join ``doc_results`` to ``docs`` and add the columns returned by ``build_columns``.

    ``doc_results`` must be unique on ``join_keys``, which default to ``doc_key_columns()``.
    ``build_columns`` receives the matching row as a struct, which is null for unmatched documents.
    """
    join_keys = join_keys or doc_key_columns()
    key_col = unused_column_name(docs, "own")
    result_col = unused_column_name(docs, "found")
    join_conditions = [
        F.col(key_col)[key].eqNullSafe(F.col(result_col)[key]) for key in join_keys
    ]
    return (
        docs.withColumn(key_col, F.struct(*named(join_keys)))
        .join(
            doc_results.select(F.struct("*").alias(result_col)), join_conditions, "left"
        )
        .withColumns(dict(build_columns(F.col(result_col))))
        .drop(key_col, result_col)
    )
