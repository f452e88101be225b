"""Time series analysis by station.

Results are first aggregated to one row per year, so downstream windows and arrays hold one entry
per calendar year regardless of how many results a station has.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brackish.analytics.series import SERIES_KEYS, comparable
from brackish.functions import named_expressions
from brackish.operators.medians import medians

STATION_SERIES_KEYS = ("station_name", *SERIES_KEYS)


def yearly_log_levels(measurements: DataFrame) -> DataFrame:
    """Compute the mean log concentration, ``log_level``, for each station, series and year."""
    valid_df = comparable(measurements, "station_name", "year", positive=True)
    return valid_df.groupBy(*STATION_SERIES_KEYS, "year").agg(
        *named_expressions(log_level="avg(ln(value))")
    )


def monitoring_runs(measurements: DataFrame) -> DataFrame:
    """Find each station's runs of consecutive monitored years and the gap before each run."""
    keys = ["station_name", "species_en", "substance_group"]
    year_window = Window.partitionBy(*keys).orderBy("year")
    return (
        measurements.where("station_name IS NOT NULL AND year IS NOT NULL")
        .groupBy(*keys, "year")
        .count()
        .withColumns(
            {
                "run": F.col("year") - F.row_number().over(year_window),
                "previous": F.lag("year").over(year_window),
            }
        )
        .groupBy(*keys, "run")
        .agg(
            *named_expressions(
                first_year="min(year)",
                last_year="max(year)",
                results="sum(count)",
                gap_before="min(year) - min_by(previous, year) - 1",
            )
        )
        .drop("run")
    )


def monotonic_trends(measurements: DataFrame, min_years: int = 4) -> DataFrame:
    """Compute the Mann-Kendall statistic and Sen's slope for each series of yearly medians."""
    valid_df = comparable(measurements, "station_name", "year")
    pairwise_diffs_sql = """flatten(transform(points, earlier ->
        transform(filter(points, later -> later.year > earlier.year), later ->
            struct(later.median - earlier.median AS rise, later.year - earlier.year AS span))))"""
    slopes_sql = "sort_array(transform(steps, step -> step.rise / step.span))"
    return (
        medians(valid_df, [*STATION_SERIES_KEYS, "year"], lower=True)
        .groupBy(*STATION_SERIES_KEYS)
        .agg(
            *named_expressions(
                years="count(*)", points="collect_list(struct(year, median))"
            )
        )
        .where(F.col("years") >= max(min_years, 2))
        .withColumn("steps", F.expr(pairwise_diffs_sql))
        .select(
            *STATION_SERIES_KEYS,
            "years",
            *named_expressions(
                kendall_s="aggregate(steps, 0L, (total, step) -> total + bigint(sign(step.rise)))",
                sen_slope=f"get({slopes_sql}, int((size(steps) - 1) / 2))",
            ),
        )
    )


def log_linear_trends(measurements: DataFrame, min_years: int = 3) -> DataFrame:
    """Fit each series' log-linear trend; return yearly and scatter factors and the latest fitted value."""
    series_window = Window.partitionBy(*STATION_SERIES_KEYS)
    regression_cols = {
        "mean_year": F.avg("year").over(series_window),
        "mean_level": F.avg("log_level").over(series_window),
        "slope": F.regr_slope("log_level", "year").over(series_window),
    }
    return (
        yearly_log_levels(measurements)
        .withColumns(regression_cols)
        .withColumn("fitted", F.expr("mean_level + slope * (year - mean_year)"))
        .groupBy(*STATION_SERIES_KEYS)
        .agg(
            *named_expressions(
                years="count(*)",
                last_year="max(year)",
                yearly_factor="exp(max(slope))",
                fitted_level="exp(max_by(fitted, year))",
                scatter="exp(sqrt(try_divide(sum(pow(log_level - fitted, 2)), count(*) - 2)))",
            )
        )
        .where(F.col("years") >= min_years)
    )
