"""Station coordinates. Each position counts once, regardless of how many results it has."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brackish.functions import named_expressions
from brackish.functions.numbers import is_finite
from brackish.operators.projection import add_lat_lon


def filter_valid_coordinates(observations: DataFrame) -> DataFrame:
    """Return the observations that have a finite easting and northing."""
    return observations.where(is_finite("e") & is_finite("n"))


def distinct_positions(observations: DataFrame) -> DataFrame:
    """Return the distinct valid positions per ``station_name``. Null names form their own group."""
    station = F.col("provplatsnamn").alias("station_name")
    return filter_valid_coordinates(observations).select(station, "e", "n").distinct()


def station_centroids(positions: DataFrame) -> DataFrame:
    """Compute each station's mean ``latitude`` and ``longitude`` and count its ``positions``."""
    agg_exprs = named_expressions(
        latitude="avg(latitude)", longitude="avg(longitude)", positions="count(*)"
    )
    return add_lat_lon(positions).groupBy("station_name").agg(*agg_exprs)


def station_coordinates(observations: DataFrame) -> DataFrame:
    """Build the station table. Only distinct positions are reprojected, not every result."""
    return station_centroids(distinct_positions(observations)).drop("positions")
