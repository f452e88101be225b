"""Spatial interpolation between stations by local kriging of log concentrations.

Stations are averaged per grid cell, and the grid is partitioned into tiles that are solved
independently, each with a margin of surrounding cells. The geometry therefore bounds the size of a
tile's linear system, regardless of station density. All series share one fitted correlation range,
and sparse series shrink towards the pooled variances, so even a single station yields a map.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brackish.analytics.series import SERIES_KEYS, comparable
from brackish.functions import constant, named_expressions
from brackish.operators.joins import join_attributes, broadcast_if_small
from brackish.runtime import materialise, spread

_EARTH_RADIUS_KM = 6371.0
_Z_95 = 1.959964
_TILE_CELLS = 8
_MARGIN_CELLS = 8
# Prior weight of the variances pooled across all series, as an equivalent number of stations.
_POOLED_STATIONS = 6

_BLOCK_COLUMNS = (
    "cell_row",
    "cell_col",
    "latitude",
    "longitude",
    "stations",
    "log_level",
)
_ESTIMATE_COLUMNS = ("cell_row", "cell_col", "stations", "log_level", "log_error")


@dataclass(frozen=True)
class SurfaceConfig:
    """Grid resolution and candidate spatial correlation ranges."""

    rows_per_degree: int = 4
    columns_per_degree: int = 2
    ranges_km: tuple[float, ...] = (20.0, 40.0, 80.0, 160.0, 320.0, 640.0)

    def centres(self, cells: np.ndarray) -> np.ndarray:
        return _to_cartesian_km(
            (cells + 0.5) / (self.rows_per_degree, self.columns_per_degree)
        )


class _Tile(NamedTuple):
    """Kriging inputs for one series and tile: blocks (including the margin) and series moments."""

    blocks: np.ndarray
    tile_row: int
    tile_col: int
    mean: float
    mean_variance: float
    sill: float
    nugget: float


def interpolate_surface(
    measurements: DataFrame,
    coast_cells: DataFrame | None = None,
    surface: SurfaceConfig = SurfaceConfig(),
) -> DataFrame:
    """Predict the concentration at a new station, with a 95% interval, for each series and cell.

    Every series with a geolocated station is predicted in its own cells and in all ``coast_cells``,
    given by ``cell_row`` and ``cell_col``. Without ``coast_cells``, predictions extend up to the
    fitted ``range_km`` from the stations, limited by the tile margin.
    """
    blocks = materialise(_aggregate_cell_blocks(measurements, surface), "blocks")
    moments = materialise(_variance_components(blocks), "moments")
    sampled_tiles = join_attributes(
        _group_blocks_by_tile(blocks), broadcast_if_small(moments), SERIES_KEYS
    )
    tiles = sampled_tiles = materialise(sampled_tiles, "tiles")
    range_km = _fit_range(sampled_tiles, surface.ranges_km)

    tile_masks = None
    if coast_cells is not None:
        tile_masks = _build_tile_bitmasks(coast_cells, surface)
        tile_indices = [
            dict(zip(("tile_row", "tile_col"), tile_index)) for tile_index in tile_masks
        ]
        coast_tiles = F.inline(
            constant(tile_indices, "array<struct<tile_row: long, tile_col: long>>")
        )
        join_keys = [*SERIES_KEYS, "tile_row", "tile_col"]
        unsampled_tiles = join_attributes(
            moments.select("*", coast_tiles),
            sampled_tiles.select(*join_keys),
            join_keys,
            "anti",
        )
        tiles = materialise(
            sampled_tiles.unionByName(unsampled_tiles.withColumn("blocks", F.array())),
            "tiles",
        )

    krige = partial(_krige_tile, surface=surface, range_km=range_km, listed=tile_masks)
    return _map_tiles(tiles, krige, _ESTIMATE_COLUMNS).select(
        *SERIES_KEYS,
        *named_expressions(
            latitude=f"(cell_row + 0.5D) / {surface.rows_per_degree}",
            longitude=f"(cell_col + 0.5D) / {surface.columns_per_degree}",
            stations="bigint(stations)",
            predicted="exp(log_level)",
            lower=f"exp(log_level - {_Z_95}D * log_error)",
            upper=f"exp(log_level + {_Z_95}D * log_error)",
            range_km=f"{range_km}D",
        ),
    )


def _aggregate_cell_blocks(
    measurements: DataFrame, surface: SurfaceConfig
) -> DataFrame:
    """Compute the stations' mean position, mean log level and sum of squares per series and cell."""
    position_exprs = {"latitude": "avg(latitude)", "longitude": "avg(longitude)"}
    cell_keys = named_expressions(
        cell_row=f"floor(latitude * {surface.rows_per_degree})",
        cell_col=f"floor(longitude * {surface.columns_per_degree})",
    )
    return (
        comparable(measurements, "station_name", positive=True)
        .where("abs(latitude) <= 90 AND abs(longitude) <= 180")
        .groupBy(*SERIES_KEYS, "station_name")
        .agg(*named_expressions(**position_exprs, level="avg(ln(value))"))
        .groupBy(*SERIES_KEYS, *cell_keys)
        .agg(
            *named_expressions(
                **position_exprs,
                stations="count(*)",
                log_level="avg(level)",
                scatter="var_pop(level) * count(*)",
            )
        )
    )


def _variance_components(blocks: DataFrame) -> DataFrame:
    """Split the variance between stations into a regional ``sill`` and a local ``nugget``.

    The nugget is the variance between stations in the same cell. The pooled estimates use a prior
    with total variance 1, nugget 0.5 and the weight of one station.
    """
    mean_sql = "sum(stations * log_level) / sum(stations)"
    between_cells_sql = (
        f"sum(stations * log_level * log_level) - sum(stations) * pow({mean_sql}, 2)"
    )
    series_stats = blocks.groupBy(*SERIES_KEYS).agg(
        *named_expressions(
            n="sum(stations)",
            cells="count(*)",
            mean=mean_sql,
            squares=f"greatest({between_cells_sql} + sum(scatter), 0)",
            within="sum(scatter)",
        )
    )
    pooled_variance, pooled_nugget = series_stats.selectExpr(
        "coalesce((sum(squares) + 1) / (sum(n - 1) + 1), 1)",
        "coalesce((sum(within) + 0.5D) / (sum(n - cells) + 1), 0.5D)",
    ).first()
    prior_weight = _POOLED_STATIONS
    nugget_sql = f"(within + {prior_weight} * total * {pooled_nugget / pooled_variance!r}D) / (n - cells + {prior_weight})"
    return (
        series_stats.withColumn(
            "total",
            F.expr(
                f"(squares + {prior_weight * pooled_variance!r}D) / (n - 1 + {prior_weight})"
            ),
        )
        .withColumn("nugget", F.expr(f"least({nugget_sql}, total)"))
        .withColumn("sill", F.expr("total - nugget"))
        .selectExpr(
            *SERIES_KEYS,
            "mean",
            "sill / cells + nugget / n AS mean_variance",
            "sill",
            "nugget",
        )
    )


def _group_blocks_by_tile(blocks: DataFrame) -> DataFrame:
    def explode_tiles_sql(column: str) -> str:
        bounds = (
            f"floor(({column} {sign} {_MARGIN_CELLS}) / {_TILE_CELLS})" for sign in "-+"
        )
        return f"explode(sequence({', '.join(bounds)}))"

    return (
        blocks.withColumn("tile_row", F.expr(explode_tiles_sql("cell_row")))
        .withColumn("tile_col", F.expr(explode_tiles_sql("cell_col")))
        .groupBy(*SERIES_KEYS, "tile_row", "tile_col")
        .agg(
            *named_expressions(
                blocks=f"flatten(collect_list(array({', '.join(_BLOCK_COLUMNS)})))"
            )
        )
    )


def _build_tile_bitmasks(
    coast_cells: DataFrame, surface: SurfaceConfig
) -> dict[tuple[int, int], int]:
    """Collect a bitmask of coast cells per tile. The global grid bounds the number of tiles."""
    bit_index = (
        f"pmod(cell_row, {_TILE_CELLS}) * {_TILE_CELLS} + pmod(cell_col, {_TILE_CELLS})"
    )
    masks = (
        coast_cells.where(F.abs("cell_row") <= 90 * surface.rows_per_degree)
        .where(F.abs("cell_col") <= 180 * surface.columns_per_degree)
        .groupBy(
            *(F.floor(F.col(name) / _TILE_CELLS) for name in ("cell_row", "cell_col"))
        )
        .agg(F.expr(f"bit_or(shiftleft(1L, {bit_index}))"))
    )
    return {(row, column): mask for row, column, mask in masks.collect()}


def _map_tiles(
    tiles: DataFrame, solve: Callable[[_Tile], np.ndarray], columns: tuple[str, ...]
) -> DataFrame:
    """Apply ``solve`` to each tile and prepend the series keys to its numeric output rows."""

    def solve_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tile_params = batch.drop_columns([*SERIES_KEYS, "blocks"]).to_pylist()
            results = [
                solve(
                    _Tile(
                        blocks.values.to_numpy().reshape(-1, len(_BLOCK_COLUMNS)),
                        **tile,
                    )
                )
                for tile, blocks in zip(tile_params, batch["blocks"])
            ]
            source_indices = np.repeat(
                np.arange(len(results)), [len(rows) for rows in results]
            )
            arrays = [
                *batch.select(SERIES_KEYS).take(source_indices).columns,
                *np.concatenate(results).T,
            ]
            yield pa.record_batch(arrays, names=[*SERIES_KEYS, *columns])

    schema = [f"{name} string" for name in SERIES_KEYS] + [
        f"{name} double" for name in columns
    ]
    return spread(tiles).mapInArrow(solve_batches, ", ".join(schema))


def _fit_range(tiles: DataFrame, candidates: tuple[float, ...]) -> float:
    """Select the correlation range by leave-one-out cross-validation over cells."""

    def compute_losses(tile: _Tile) -> np.ndarray:
        in_tile = (
            tile.blocks[:, :2] // _TILE_CELLS == (tile.tile_row, tile.tile_col)
        ).all(axis=1)
        if not in_tile.any():
            return np.empty((0, 2))
        precisions = np.linalg.inv(
            _covariances(tile, np.reshape(candidates, (-1, 1, 1)))
        )
        precision_diag = np.diagonal(precisions, axis1=1, axis2=2)
        losses = (
            precisions @ (tile.blocks[:, 5] - tile.mean)
        ) ** 2 / precision_diag - np.log(precision_diag)
        return np.column_stack([candidates, losses[:, in_tile].sum(axis=1)])

    totals = (
        _map_tiles(tiles, compute_losses, ("range_km", "loss"))
        .groupBy("range_km")
        .sum("loss")
    )
    losses = dict(totals.collect())
    return min(candidates, key=lambda candidate: round(losses.get(candidate, 0.0), 6))


def _covariances(tile: _Tile, range_km: float | np.ndarray) -> np.ndarray:
    coordinates = _to_cartesian_km(tile.blocks[:, 2:4])
    spatial_covariance = tile.sill * np.exp(
        -_pairwise_distances(coordinates, coordinates) / range_km
    )
    return spatial_covariance + np.diag(tile.nugget / tile.blocks[:, 4])


def _krige_tile(
    tile: _Tile, surface: SurfaceConfig, range_km: float, listed: dict | None
) -> np.ndarray:
    """Krige the target cells of one tile. Estimates far from all blocks revert to the mean."""
    tile_index, (station_counts, log_levels) = (
        tile.tile_row,
        tile.tile_col,
    ), tile.blocks[:, 4:].T
    cells = np.indices((_TILE_CELLS, _TILE_CELLS)).reshape(
        2, -1
    ).T + _TILE_CELLS * np.array(tile_index)
    stations_per_cell = (cells[:, None] == tile.blocks[:, :2]).all(
        axis=2
    ) @ station_counts
    distances = _pairwise_distances(
        _to_cartesian_km(tile.blocks[:, 2:4]), surface.centres(cells)
    )
    if listed is None:
        is_target = (stations_per_cell > 0) | (distances <= range_km).any(axis=0)
    else:
        is_target = (stations_per_cell > 0) | (
            listed.get(tile_index, 0) >> np.arange(len(cells)) & 1 == 1
        )

    cross_covariance = tile.sill * np.exp(-distances[:, is_target] / range_km)
    weights = np.linalg.solve(_covariances(tile, range_km), cross_covariance)
    variance = tile.nugget + tile.sill - (weights * cross_covariance).sum(axis=0)
    variance += tile.mean_variance * (1 - weights.sum(axis=0)) ** 2
    predicted = tile.mean + (log_levels - tile.mean) @ weights
    return np.column_stack(
        [cells[is_target], stations_per_cell[is_target], predicted, np.sqrt(variance)]
    )


def _pairwise_distances(origins: np.ndarray, targets: np.ndarray) -> np.ndarray:
    return np.linalg.norm(origins[:, None] - targets, axis=2)


def _to_cartesian_km(degrees: np.ndarray) -> np.ndarray:
    """Convert latitudes and longitudes to 3D Cartesian coordinates in kilometres."""
    latitude, longitude = np.radians(degrees).T
    cos_latitude = np.cos(latitude)
    axes = [
        cos_latitude * np.cos(longitude),
        cos_latitude * np.sin(longitude),
        np.sin(latitude),
    ]
    return _EARTH_RADIUS_KM * np.column_stack(axes)
