"""Deduplicate versioned records, keeping the latest version of each."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from brackish import schemas
from brackish.functions import named_expressions, quote
from brackish.functions.numbers import nan_to_null
from brackish.operators.sieve import BloomFilter
from brackish.runtime import materialise


def newest(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: str
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values for each key.

    ``aggregates`` are SQL expressions over all of a key's rows; each replaces or adds a column.
    This uses an aggregation rather than a window, so partial aggregation lets each task shuffle
    one row per key, regardless of how many duplicates it reads.
    """
    value_columns = [
        name for name in df.columns if name not in keys and name not in aggregates
    ]
    latest_expr = f"max_by({_struct_sql(value_columns)}, {_struct_sql(order_by)})"
    grouped = df.groupBy(*keys).agg(
        *named_expressions(**aggregates, _newest=latest_expr)
    )
    return grouped.select(*keys, *aggregates, "_newest.*")


def get_latest_reported(observations: DataFrame) -> DataFrame:
    """Return each feature's latest reported version. The result is as cheap to read as the input.

    Duplicates are detected from the ids alone, so full rows are shuffled only for candidates.
    """
    duplicate_ids = (
        observations.groupBy("feature_id").count().where("count > 1").drop("count")
    )
    bloom_filter = BloomFilter(materialise(duplicate_ids, "repeated"))
    latest = newest(
        bloom_filter.candidates(observations), ["feature_id"], ["reported_at"]
    )
    return materialise(latest, "newest").unionByName(bloom_filter.others(observations))


def get_latest_stored(observations: DataFrame) -> DataFrame:
    """Return the latest reported version of each feature, replacing NaN with null."""
    return _normalise_features(get_latest_reported(observations))


def get_latest_downloaded(features: DataFrame) -> DataFrame:
    """Return the latest download of each feature that has an id, replacing NaN with null."""
    with_ids = features.where("feature_id IS NOT NULL")
    return _normalise_features(
        newest(with_ids, ["feature_id"], ["fetched_at", "page_id", "feature_no"])
    )


def _normalise_features(features: DataFrame) -> DataFrame:
    numeric_columns = [
        field.name
        for field in schemas.SOURCE_FIELDS
        if field.dataType == schemas.NUMBER
    ]
    return features.select(*schemas.FEATURES.names).withColumns(
        {name: nan_to_null(name) for name in numeric_columns}
    )


def _struct_sql(columns: Sequence[str]) -> str:
    return f"struct({', '.join(map(quote, columns))})"
