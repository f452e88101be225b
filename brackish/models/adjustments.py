"""Adjustments that make levels comparable across sampled stations, tissues and fish sizes."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brackish.analytics.series import SERIES_KEYS
from brackish.analytics.trends import STATION_SERIES_KEYS, yearly_log_levels
from brackish.functions import constant, named_expressions
from brackish.functions.numbers import is_positive
from brackish.functions.recode import recode
from brackish.operators.joins import join_attributes, broadcast_if_small
from brackish.runtime import materialise
from brackish.vocabulary import LIVER, MUSCLE, PFAS, SERVICE_NG_G_WET, SERVICE_ORGANS

STANDARD_LENGTH_CM = 20.0


def station_adjusted_year_index(measurements: DataFrame) -> DataFrame:
    """Estimate the yearly level of each series, adjusted for which stations were sampled.

    Log levels are modelled as a mean plus a station effect plus a year effect, with a unit ridge
    penalty on every effect. Given the year effects, station effects have a closed-form solution.
    Substituting it leaves one normal equation per year, whose terms are sums over stations that
    Spark aggregates in a single pass. No iteration is needed.
    """
    levels = materialise(yearly_log_levels(measurements), "levels")
    years = sorted(levels.agg(F.collect_set("year")).first()[0])
    overlap_sql = "".join(
        f", sum(IF(array_contains(visited, {year}), shrink, 0))" for year in years
    )
    equations = (
        levels.groupBy(*STATION_SERIES_KEYS)
        .agg(
            *named_expressions(
                points="collect_list(struct(year, log_level))",
                total="sum(log_level)",
                shrink="1 / (count(*) + 1)",
            )
        )
        .selectExpr(
            *SERIES_KEYS, "total", "shrink", "points.year AS visited", "inline(points)"
        )
        .groupBy(*SERIES_KEYS, "year")
        .agg(
            *named_expressions(
                stations="count(*)",
                terms=f"array(count(*), sum(log_level), sum(total * shrink){overlap_sql})",
            )
        )
        .withColumn(
            "place", F.array_position(constant(years, "array<int>"), F.col("year")) - 1
        )
    )
    solve_udf = F.pandas_udf(_solve_year_levels, "array<double>")
    return (
        equations.groupBy(*SERIES_KEYS)
        .agg(
            *named_expressions(
                system="collect_list(struct(year, stations, place, terms))"
            )
        )
        .selectExpr(
            *SERIES_KEYS,
            "system.year",
            "system.stations",
            "system.place",
            "system.terms",
        )
        .withColumn("adjusted_level", solve_udf("place", F.flatten("terms")))
        .selectExpr(*SERIES_KEYS, "inline(arrays_zip(year, stations, adjusted_level))")
    )


def _solve_year_levels(places: pd.Series, terms: pd.Series) -> pd.Series:
    def solve_series(year_indices: np.ndarray, flat_terms: np.ndarray) -> np.ndarray:
        rows = flat_terms.reshape(len(year_indices), -1)
        station_counts, log_sums, station_corrections = rows[:, :3].T
        overlap = rows[:, 3:][:, year_indices]
        mean = log_sums.sum() / station_counts.sum()
        rhs = log_sums - station_corrections - mean * overlap.diagonal()
        return np.exp(
            mean + np.linalg.solve(np.diag(station_counts + 1) - overlap, rhs)
        )

    return pd.Series(map(solve_series, places, terms), dtype=object)


def fit_tissue_factors(results: DataFrame, min_pairs: int = 3) -> DataFrame:
    """Fit muscle-to-liver conversion factors for PFAS from specimens quantified in both tissues."""
    group_keys = ["art", "contaminant"]
    is_quantified_pfas = F.expr(f"substance_group = '{PFAS}' AND matvstd IS NULL")
    is_ng_g_wet = F.col("enhet").isin(*SERVICE_NG_G_WET)
    mean_log_sql = "avg(IF(tissue = '{}', ln(value), NULL))".format
    return (
        results.where(is_quantified_pfas & is_ng_g_wet & is_positive("value"))
        .withColumn("tissue", recode("organ", SERVICE_ORGANS))
        .where("specimen_id IS NOT NULL AND tissue IS NOT NULL")
        .groupBy(*group_keys, "specimen_id")
        .agg(
            *named_expressions(
                log_ratio=f"{mean_log_sql(LIVER)} - {mean_log_sql(MUSCLE)}"
            )
        )
        .groupBy(*group_keys)
        .agg(
            *named_expressions(
                pairs="count(log_ratio)",
                factor="exp(avg(log_ratio))",
                spread="exp(stddev_samp(log_ratio))",
            )
        )
        .where(F.col("pairs") >= min_pairs)
    )


def length_adjusted_mercury(
    weight_bases: DataFrame, biology: DataFrame, length_cm: float = STANDARD_LENGTH_CM
) -> DataFrame:
    """Normalise each specimen's muscle mercury level to a fish length of ``length_cm``.

    Mercury accumulates with size, so a power law in length is fitted for each species.
    """
    is_mercury = F.expr(
        f"contaminant = 'Hg' AND organ = '{MUSCLE}' AND NOT is_censored"
    )
    lengths = biology.where("length_cm IS NOT NULL").select("specimen_id", "length_cm")
    levels = (
        weight_bases.where(is_mercury & is_positive("ng_g_wet"))
        .groupBy("species_en", "specimen_id")
        .agg(*named_expressions(log_level="avg(ln(ng_g_wet))"))
    )
    specimens = materialise(levels.join(lengths, "specimen_id"), "specimens")
    slope_sql = "IF(min(length_cm) < max(length_cm), regr_slope(log_level, ln(length_cm)), NULL)"
    slopes = materialise(
        specimens.groupBy("species_en").agg(*named_expressions(slope=slope_sql)),
        "slopes",
    )
    return join_attributes(
        specimens, broadcast_if_small(slopes), ["species_en"]
    ).selectExpr(
        "species_en",
        "specimen_id",
        "length_cm",
        "exp(log_level) AS measured",
        "slope",
        f"exp(log_level) * pow({length_cm!r}D / length_cm, slope) AS adjusted",
    )
