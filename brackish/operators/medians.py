"""Compute exact medians for groups of any size.

Rows are first aggregated into counts per distinct value. If a group has too many distinct values
for one task, a histogram gives lower and upper bounds for its median, and its values are clamped
to those bounds. This preserves the median and reduces the number of distinct values by a factor
of about 1,000 per pass.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brackish.functions import named_expressions
from brackish.functions.numbers import is_finite
from brackish.operators.joins import join_attributes, broadcast_if_small
from brackish.operators.reshape import union_by_name
from brackish.runtime import materialise

# Maximum number of distinct values per group to sort in a single task.
MAX_SORTED_VALUES = 100_000

_HISTOGRAM_BINS = 1024
_REACHES_LOWER_MIDDLE = "2 * reached >= total"
_REACHES_UPPER_MIDDLE = "2 * reached > total"


def medians(
    df: DataFrame,
    keys: Sequence[str],
    *,
    lower: bool = False,
    max_sorted: int = MAX_SORTED_VALUES,
) -> DataFrame:
    """Return the count (``results``) and ``median`` of the finite ``value`` entries per group.

    For an even count, use the mean of the two middle values, or the smaller if ``lower`` is set.
    ``max_sorted`` only affects how the work is distributed; the result is always exact.
    """
    if max_sorted < 4:
        raise ValueError("max_sorted must be at least 4")
    grouped = df.where(is_finite("value")).groupBy(*keys, "value")
    value_counts = materialise(grouped.agg(F.count("*").alias("weight")), "tally")
    small_group_counts = []
    while not (
        oversized_groups := _find_oversized_groups(value_counts, keys, max_sorted)
    ).isEmpty():
        oversized_groups = broadcast_if_small(
            materialise(oversized_groups, "crowded-groups")
        )
        small_group_counts.append(
            join_attributes(value_counts, oversized_groups, keys, "anti")
        )
        value_counts = materialise(
            _clamp_to_median_bins(value_counts, oversized_groups, keys), "tally"
        )

    low = f"min(IF({_REACHES_LOWER_MIDDLE}, value, NULL))"
    high = f"min(IF({_REACHES_UPPER_MIDDLE}, value, NULL))"
    median = low if lower else f"IF({low} = {high}, {low}, {low} / 2 + {high} / 2)"
    ranked = _add_cumulative_weights(
        union_by_name([*small_group_counts, value_counts]), keys, "value"
    )
    return ranked.groupBy(*keys).agg(
        *named_expressions(results="max(total)", median=median)
    )


def _find_oversized_groups(
    value_counts: DataFrame, keys: Sequence[str], max_sorted: int
) -> DataFrame:
    aggregates = named_expressions(
        entries="count(*)", smallest="min(value)", largest="max(value)"
    )
    return value_counts.groupBy(*keys).agg(*aggregates).where(f"entries > {max_sorted}")


def _add_cumulative_weights(
    df: DataFrame, keys: Sequence[str], order: str
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(order)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    weight_sum = F.sum("weight")
    return df.withColumns(
        {
            "reached": weight_sum.over(running_window),
            "total": weight_sum.over(full_window),
        }
    )


def _clamp_to_median_bins(
    value_counts: DataFrame, oversized_groups: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Clamp each oversized group's values to its median's histogram bin and re-aggregate."""
    # Halve before subtracting to avoid overflow with extreme values.
    scaled_value = "(value / 2 - smallest / 2) / (largest / 2 - smallest / 2)"
    histogram = (
        join_attributes(value_counts, oversized_groups, keys, "inner")
        .groupBy(
            *keys, *named_expressions(bin=f"floor({scaled_value} * {_HISTOGRAM_BINS})")
        )
        .agg(
            *named_expressions(
                weight="sum(weight)", smallest="min(value)", largest="max(value)"
            )
        )
    )
    # Both middle values lie between these two edges. If they fall into different bins, the edges
    # are the middle values themselves, in reverse order.
    edges = named_expressions(
        edge_a=f"min(IF({_REACHES_UPPER_MIDDLE}, smallest, NULL))",
        edge_b=f"min(IF({_REACHES_LOWER_MIDDLE}, largest, NULL))",
    )
    bounds = _add_cumulative_weights(histogram, keys, "bin").groupBy(*keys).agg(*edges)
    clamped = "least(greatest(value, least(edge_a, edge_b)), greatest(edge_a, edge_b))"
    return (
        join_attributes(
            value_counts,
            broadcast_if_small(materialise(bounds, "brackets")),
            keys,
            "inner",
        )
        .groupBy(*keys, *named_expressions(value=clamped))
        .agg(F.sum("weight").alias("weight"))
    )
