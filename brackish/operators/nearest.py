"""Exact 2D nearest-neighbour search without a cross join.

Targets are indexed in a tree of minimum bounding boxes, each with at most ``fan_out`` children.
A branch-and-bound search visits only the boxes that could contain the nearest target. Dense
regions get more levels, while distant outliers add only one.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brackish.functions import named_expressions
from brackish.operators.joins import join_attributes
from brackish.operators.reshape import union_by_name
from brackish.operators.stations import filter_valid_coordinates
from brackish.runtime import materialise

FAN_OUT = 64

_BOX_AGGREGATES = {
    "points": "count(*)",
    "first_name": "min(name)",
    "west": "min(e)",
    "east": "max(e)",
    "south": "min(n)",
    "north": "max(n)",
}
_DISTANCE_TO_BOX_SQL = (
    "hypot(greatest(b.west - e, e - b.east, 0), greatest(b.south - n, n - b.north, 0))"
)
_DISTANCE_TO_FIRST_POINT_SQL = "hypot(b.e - e, b.n - n)"


def nearest(
    queries: DataFrame,
    targets: DataFrame,
    keys: Sequence[str],
    *,
    tolerance: float = 0.0,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Return each query point's ``nearest_name`` and ``distance`` among targets with the same keys.

    Both inputs need ``keys``, a ``name`` that is unique per key, and coordinates ``e`` and ``n``.
    Targets within ``tolerance`` of the minimum distance are tied, and ties are broken by smallest
    name. Query points whose keys match no target are omitted.
    """
    if fan_out < 4:
        raise ValueError("fan_out must be at least 4")
    points = (
        filter_valid_coordinates(targets)
        .groupBy(*keys, "e", "n")
        .agg(F.min("name").alias("name"))
    )
    level = _add_bounding_boxes(points.withColumn("box", F.lit("")), keys)
    frontier = queries.selectExpr(
        *keys, "name", "e", "n", "'' AS box", "double('inf') AS reach"
    )
    candidates = []
    while True:
        level = materialise(
            _add_bounding_boxes(_subdivide_boxes(level, keys, fan_out), keys), "boxes"
        )
        branches = _descend_to_child_boxes(frontier, level, keys, tolerance)
        level = level.where("points > 1")
        if level.isEmpty():
            return _select_nearest(
                union_by_name([*candidates, branches]), keys, tolerance
            )
        branches = materialise(_prune_search_branches(branches, keys), "searches")
        candidates.append(branches.where("points = 1"))
        frontier = branches.where("points > 1")


def neighbour_links(
    points: DataFrame, radius: float, *, fan_out: int = FAN_OUT
) -> DataFrame:
    """Return a sparse edge list with the same connected components as all pairs within ``radius``.

    Grid cells are small enough that all points in a cell are neighbours, so one edge per point
    connects them. Each point then needs at most one edge per nearby cell, to its nearest point.
    """
    cell_size = f"{0.7 * radius!r}D"
    cell_keys = ["cell_e", "cell_n"]
    binned_points = points.selectExpr(
        "name",
        "e",
        "n",
        f"rint(e / {cell_size}) AS cell_e",
        f"rint(n / {cell_size}) AS cell_n",
    )
    representatives = binned_points.groupBy(*cell_keys).agg(
        F.min("name").alias("nearest_name")
    )
    intra_cell_edges = join_attributes(binned_points, representatives, cell_keys)

    # Edges are undirected, so only half of the nearby cells need to be searched.
    offsets = [(de, dn) for de in range(3) for dn in range(-2, 3) if (de, dn) > (0, 0)]
    nearby_cells_sql = ", ".join(f"cell_e + {de}, cell_n + {dn}" for de, dn in offsets)
    queries = binned_points.selectExpr(
        "name",
        "e",
        "n",
        f"stack({len(offsets)}, {nearby_cells_sql}) AS (cell_e, cell_n)",
    )
    cross_cell_edges = nearest(
        queries, binned_points, cell_keys, fan_out=fan_out
    ).where(F.col("distance") <= radius)
    return union_by_name([intra_cell_edges, cross_cell_edges]).select(
        "name", "nearest_name"
    )


def _add_bounding_boxes(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    boxes = points.groupBy(*keys, "box").agg(*named_expressions(**_BOX_AGGREGATES))
    return join_attributes(points, boxes, [*keys, "box"])


def _subdivide_boxes(level: DataFrame, keys: Sequence[str], fan_out: int) -> DataFrame:
    """Split each box into grid cells, or into single-point leaves if it has few enough points."""
    bins_per_axis = math.isqrt(fan_out)

    def bin_index_sql(axis: str, low: str, high: str) -> str:
        scaled_value = f"try_divide({axis} / 2 - {low} / 2, {high} / 2 - {low} / 2)"
        return f"least(floor({scaled_value} * {bins_per_axis}), {bins_per_axis - 1})"

    cell_index = f"{bin_index_sql('e', 'west', 'east')} * {bins_per_axis} + {bin_index_sql('n', 'south', 'north')}"
    child_id = f"IF(points <= {fan_out}, concat(box, '=', name), concat(box, '/', {cell_index}))"
    return level.selectExpr(
        *keys, "name", "e", "n", "box AS parent", f"{child_id} AS box"
    )


def _descend_to_child_boxes(
    frontier: DataFrame, level: DataFrame, keys: Sequence[str], tolerance: float
) -> DataFrame:
    """Expand each search branch into the child boxes within its search radius, ``reach``."""
    children = (
        level.where("name = first_name")
        .groupBy(*keys, "parent")
        .agg(
            F.collect_list(F.struct("box", "e", "n", *_BOX_AGGREGATES)).alias(
                "children"
            )
        )
        .withColumnRenamed("parent", "box")
    )
    # Each box's representative point gives an upper bound on the nearest-neighbour distance.
    upper_bound = f"array_min(transform(children, b -> {_DISTANCE_TO_FIRST_POINT_SQL}))"
    query_columns = [*keys, "name", "e", "n", "reach"]
    return (
        join_attributes(frontier, children, [*keys, "box"], "inner")
        .withColumn("reach", F.expr(f"least(reach, {upper_bound} + {tolerance!r}D)"))
        .selectExpr(
            *query_columns,
            f"explode(filter(children, b -> {_DISTANCE_TO_BOX_SQL} <= reach)) AS b",
        )
        .selectExpr(
            *query_columns,
            "b.box",
            "b.points",
            "b.first_name AS nearest_name",
            f"{_DISTANCE_TO_BOX_SQL} AS distance",
        )
    )


def _prune_search_branches(branches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Prune branches beyond the smallest search radius found for the same query point."""
    min_radius = F.min("reach").over(Window.partitionBy(*keys, "name"))
    return branches.withColumn("reach", min_radius).where("distance <= reach")


def _select_nearest(
    candidates: DataFrame, keys: Sequence[str], tolerance: float
) -> DataFrame:
    min_distance = F.min("distance").over(Window.partitionBy(*keys, "name"))
    return (
        candidates.withColumn("reach", min_distance + tolerance)
        .where("distance <= reach")
        .groupBy(*keys, "name")
        .agg(
            *named_expressions(
                nearest_name="min(nearest_name)",
                distance="min_by(distance, nearest_name)",
            )
        )
    )
