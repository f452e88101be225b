"""Join helpers: a size-based broadcast hint and a skew-tolerant join."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brackish.functions import quote
from brackish.runtime import estimate_size_bytes

BROADCAST_BYTES = 8 * 1024 * 1024


def broadcast_if_small(rows: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Add a broadcast hint to ``rows`` if its source files total at most ``max_bytes``.

    Larger tables and tables of unknown size are returned unchanged and use a shuffle join.
    """
    return F.broadcast(rows) if estimate_size_bytes(rows) <= max_bytes else rows


def join_attributes(
    facts: DataFrame,
    attributes: DataFrame,
    on: Sequence[str],
    how: str = "left",
    *,
    match_nulls: bool = True,
) -> DataFrame:
    """Join per-key ``attributes`` onto ``facts``, whose join keys may be heavily skewed.

    Both sides may grow with the data, so no hint is set: adaptive query execution (AQE)
    broadcasts the attributes if they are small, and otherwise splits hot keys across tasks.
    Skew splitting requires a dedicated shuffle on both sides and no downstream reuse of the
    partitioning. A plain join next to an aggregation on the same key does not qualify; a
    null-safe join does, because Spark partitions it by derived expressions. The condition is
    therefore always null-safe, and ``match_nulls=False`` filters null keys out of ``attributes``.

    Avoid consecutive calls on the same keys: the second join would reuse the partitioning.
    """
    if not match_nulls:
        attributes = attributes.where(
            " AND ".join(f"{quote(key)} IS NOT NULL" for key in on)
        )
    key_aliases = {key: f"_attached_{key}" for key in on}
    join_condition = " AND ".join(
        f"{quote(key)} <=> {quote(alias)}" for key, alias in key_aliases.items()
    )
    joined = facts.join(
        attributes.withColumnsRenamed(key_aliases), F.expr(join_condition), how
    )
    return joined.drop(*key_aliases.values())
