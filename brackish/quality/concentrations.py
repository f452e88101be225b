"""Data quality checks on published values, and sampling of results for manual review."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brackish.analytics.series import SERIES_KEYS, comparable
from brackish.functions import named_expressions
from brackish.functions.numbers import is_positive
from brackish.operators.joins import join_attributes, broadcast_if_small
from brackish.operators.medians import medians
from brackish.runtime import materialise
from brackish.vocabulary import NG_G_LIPID


def find_concentration_outliers(
    measurements: DataFrame, factor: float = 100.0, min_results: int = 10
) -> DataFrame:
    """Find quantified results more than ``factor`` times above or below their series median.

    Natural variation is rarely that large, but a value in the wrong unit is off by a factor of 1000.
    """
    quantified = comparable(measurements, positive=True).where("NOT is_censored")
    series_medians = medians(quantified, SERIES_KEYS, lower=True).where(
        F.col("results") >= min_results
    )
    return (
        join_attributes(
            quantified,
            broadcast_if_small(materialise(series_medians, "medians")),
            SERIES_KEYS,
            "inner",
        )
        .selectExpr(
            "sample_id",
            "station_name",
            "date",
            *SERIES_KEYS,
            "value",
            "median AS series_median",
            "value / median AS ratio",
        )
        .where(~F.col("ratio").between(1 / factor, factor))
    )


def wet_lipid_agreement(readings: DataFrame) -> DataFrame:
    """Compare lipid values converted from wet weight with those reported for the same sample.

    Expects the output of ``plans.sheet.harmonise_readings``, keyed by ``row_id``. A geometric mean
    ratio far from 1 means the laboratory used a different fat percentage from the one in the sheet.
    """
    keys = ["station_name", "year", "contaminant"]
    ratio = "avg(IF(basis = 'vv', value, NULL)) / avg(IF(basis = 'lipid', value, NULL))"
    return (
        readings.where(
            F.expr(f"unit = '{NG_G_LIPID}' AND NOT is_censored") & is_positive("value")
        )
        .groupBy(*keys, "row_id")
        .agg(*named_expressions(ratio=ratio))
        .where("ratio IS NOT NULL")
        .groupBy(*keys)
        .agg(
            *named_expressions(
                pairs="count(*)",
                typical_ratio="exp(avg(ln(ratio)))",
                lowest_ratio="min(ratio)",
                highest_ratio="max(ratio)",
            )
        )
    )


def stratified_sample(results: DataFrame, size: int = 20, seed: int = 1) -> DataFrame:
    """Sample ``size`` features per substance group and year, or all if there are fewer.

    Features are ranked by a seeded hash, so the sample is independent of row order and partitioning
    and is deterministic across task retries. Each task shuffles only its local top ``size`` rows.
    """
    stratum_keys = ["substance_group", "year"]
    features = results.select(*stratum_keys, "feature_id").distinct()
    sort_hash = F.xxhash64(F.lit(seed), *stratum_keys, "feature_id")
    row_number = F.row_number().over(
        Window.partitionBy(*stratum_keys).orderBy(sort_hash, "feature_id")
    )
    ranked = features.select(*stratum_keys, row_number.alias("draw_no"), "feature_id")
    stratum_sizes = features.groupBy(*stratum_keys).agg(
        F.count("*").alias("population")
    )
    return join_attributes(
        ranked.where(F.col("draw_no") <= size), stratum_sizes, stratum_keys
    )
