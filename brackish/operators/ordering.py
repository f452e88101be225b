"""Distributed row numbers and running totals for data too large for a single task.

Range partitioning splits the data into roughly equal partitions (``_slice``), regardless of skew.
Each partition is numbered or summed independently, then offset by the preceding partitions' total.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brackish.functions import constant
from brackish.operators.joins import join_attributes
from brackish.runtime import materialise


def add_row_numbers(df: DataFrame, order: Sequence[str], name: str) -> DataFrame:
    """Add a 1-based row number as column ``name``, sorting by ``order`` ascending, nulls last."""
    ordered = df.orderBy(*map(F.asc_nulls_last, order)).withColumns(
        {"_slice": F.spark_partition_id(), "_serial": F.monotonically_increasing_id()}
    )
    sliced = materialise(ordered, "ordered")
    partition_stats = sliced.groupBy("_slice").agg(F.count("*"), F.max("_serial"))
    # IDs are consecutive within a partition, so a per-partition offset converts them to row numbers.
    offsets, cumulative_count = [], 0
    for partition_id, row_count, max_id in sorted(partition_stats.collect()):
        cumulative_count += row_count
        offsets += [None] * (partition_id - len(offsets)) + [cumulative_count - max_id]
    offset = F.get(constant(offsets, "array<bigint>"), "_slice")
    return sliced.withColumn(name, F.col("_serial") + offset).drop("_slice", "_serial")


def add_range_slices(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Range-partition ``df`` and add the partition ID as ``_slice``, for ``running_total``.

    Within each group, ``_slice`` is non-decreasing in ``order``.
    """
    partitioned = df.repartitionByRange(*keys, order)
    return materialise(
        partitioned.withColumn("_slice", F.spark_partition_id()), "slices"
    )


def running_total(
    sliced: DataFrame,
    keys: Sequence[str],
    order: str,
    amount: Column,
    name: str,
    *,
    descending: bool = False,
) -> DataFrame:
    """Add the per-group cumulative sum of ``amount``, including the current row, as ``name``."""
    direction = F.desc if descending else F.asc
    start = Window.unboundedPreceding
    offset_window = (
        Window.partitionBy(*keys).orderBy(direction("_slice")).rowsBetween(start, -1)
    )
    local_window = (
        Window.partitionBy(*keys, "_slice")
        .orderBy(direction(order))
        .rowsBetween(start, 0)
    )

    partition_totals = sliced.groupBy(*keys, "_slice").agg(
        F.sum(amount).alias("_carried")
    )
    offsets = partition_totals.withColumn(
        "_carried", F.sum("_carried").over(offset_window)
    )
    total = F.coalesce("_carried", F.lit(0)) + F.sum(amount).over(local_window)
    return (
        join_attributes(sliced, offsets, [*keys, "_slice"])
        .withColumn(name, total)
        .drop("_carried")
    )
