"""Spatial aggregation, nearest-neighbour matching, clustering and entity resolution for stations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brackish.analytics.series import GEOMETRIC_MEAN_SQL, SERIES_KEYS, comparable
from brackish.functions import named_expressions
from brackish.functions.numbers import is_finite
from brackish.operators.components import label_components
from brackish.operators.joins import join_attributes
from brackish.operators.nearest import nearest, neighbour_links
from brackish.operators.stations import filter_valid_coordinates
from brackish.runtime import materialise
from brackish.vocabulary import BACKGROUND_SITE

AREA_RADIUS_M = 500.0
TIE_TOLERANCE_M = 0.001


def grid_cell_concentrations(
    measurements: DataFrame, rows_per_degree: int = 4, columns_per_degree: int = 2
) -> DataFrame:
    """Compute the geometric mean and maximum of each series in every grid cell that has stations."""
    cell_keys = named_expressions(
        cell_row=f"int(floor(latitude * {rows_per_degree}))",
        cell_col=f"int(floor(longitude * {columns_per_degree}))",
    )
    return (
        comparable(measurements, "station_name", positive=True)
        .where(is_finite("latitude") & is_finite("longitude"))
        .groupBy(*cell_keys, *SERIES_KEYS)
        .agg(
            *named_expressions(
                results="count(*)",
                stations="count(DISTINCT station_name)",
                geometric_mean=GEOMETRIC_MEAN_SQL,
                highest="max(value)",
            )
        )
    )


def nearest_reference_stations(observations: DataFrame) -> DataFrame:
    """Match each non-reference station to the nearest reference station for the same species."""
    stations = materialise(_mean_station_positions(observations, "art"), "stations")
    non_reference_df = stations.where("NOT is_reference")
    matches = nearest(
        non_reference_df,
        stations.where("is_reference"),
        ["art"],
        tolerance=TIE_TOLERANCE_M,
    )
    return join_attributes(non_reference_df, matches, ["art", "name"]).selectExpr(
        "art",
        "name AS station_name",
        "nearest_name AS reference_name",
        "distance AS distance_m",
    )


def sampling_areas(
    observations: DataFrame, radius_m: float = AREA_RADIUS_M
) -> DataFrame:
    """Cluster stations into areas by transitively linking those at most ``radius_m`` apart."""
    stations = materialise(_mean_station_positions(observations), "stations")
    areas = label_components(
        stations, "name", neighbour_links(stations, radius_m), "area_name"
    )
    area_sizes = areas.groupBy("area_name").agg(F.count("*").alias("stations"))
    return join_attributes(areas, area_sizes, ["area_name"]).selectExpr(
        "name AS station_name", "area_name", "stations"
    )


def station_identities(observations: DataFrame) -> DataFrame:
    """Group station names into connected components linked by shared station codes.

    Each name gets an edge only to the minimum name for its code, avoiding all-pairs edges.
    """
    station_codes = observations.where("provplatsnamn IS NOT NULL").selectExpr(
        "provplatsnamn AS station_name", "nullif(nationellt_provplatsid, '') AS code"
    )
    station_codes = materialise(station_codes.distinct(), "station-codes")
    min_names = station_codes.groupBy("code").agg(
        F.min("station_name").alias("first_name")
    )
    edges = join_attributes(
        station_codes, min_names, ["code"], match_nulls=False
    ).select("station_name", "first_name")

    # Count each code under its minimum name so it is counted exactly once in its component.
    vertices = edges.groupBy("station_name").agg(
        *named_expressions(own_codes="count_if(station_name = first_name)")
    )
    components = label_components(vertices, "station_name", edges, "canonical_name")
    component_counts = components.groupBy("canonical_name").agg(
        *named_expressions(names="count(*)", codes="sum(own_codes)")
    )
    return join_attributes(components, component_counts, ["canonical_name"]).drop(
        "own_codes"
    )


def _mean_station_positions(observations: DataFrame, *keys: str) -> DataFrame:
    """Average each named station's distinct positions, in metres, and flag reference sites."""
    return (
        filter_valid_coordinates(observations)
        .where("provplatsnamn IS NOT NULL")
        .groupBy(*keys, *named_expressions(name="provplatsnamn"), "e", "n")
        .agg(
            *named_expressions(
                is_reference=f"bool_or(provplatstyp <=> '{BACKGROUND_SITE}')"
            )
        )
        .groupBy(*keys, "name")
        .agg(
            *named_expressions(
                e="avg(e)", n="avg(n)", is_reference="bool_or(is_reference)"
            )
        )
    )
