"""Reporting tables for concentrations, sums, detection rates and coverage."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brackish.analytics.series import GEOMETRIC_MEAN_SQL, SERIES_KEYS, comparable
from brackish.functions import named_expressions
from brackish.operators.joins import join_attributes, broadcast_if_small
from brackish.operators.medians import MAX_SORTED_VALUES, medians
from brackish.operators.ordering import running_total, add_range_slices
from brackish.operators.selection import map_source_columns
from brackish.runtime import materialise
from brackish.vocabulary import LIPOPHILIC_GROUPS, LIVER, MUSCLE, PFAS

# Maps each exposure matrix column to its (contaminant, organ, weight basis).
EXPOSURES = {
    "hg_wet": ("Hg", MUSCLE, "ng_g_wet"),
    "pfos_wet": ("PFOS", LIVER, "ng_g_wet"),
    "cb28_lipid": ("CB28", MUSCLE, "ng_g_lipid"),
    "cb180_lipid": ("CB180", MUSCLE, "ng_g_lipid"),
    "bde47_lipid": ("BDE47", MUSCLE, "ng_g_lipid"),
    "bde209_lipid": ("BDE209", MUSCLE, "ng_g_lipid"),
    "hbcd_lipid": ("HBCD", MUSCLE, "ng_g_lipid"),
}

# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000
# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_SKETCH_BITS = 14
# The tolerance stops floating-point error from putting a product of exactly 0.5 below the threshold.
_MEDIAN_THRESHOLD = 0.5 - 1e-9


def station_year_summary(
    measurements: DataFrame, max_rows: int = MAX_SORTED_VALUES
) -> DataFrame:
    """Compute counts, min, max, median and geometric mean for each station, year and series.

    The input is read once. Groups of up to ``max_rows`` rows use a single aggregation; larger,
    skewed groups are distributed across tasks. The results are exact either way.
    """
    keys = ["station_name", "year", *SERIES_KEYS]
    projected_df = comparable(measurements, "station_name").select(
        *keys, "sample_id", "value", "is_censored"
    )
    valid_df = materialise(projected_df, "comparable")
    agg_exprs = {
        "results": "count(*)",
        "censored": "count_if(is_censored)",
        "samples": "bigint(size(collect_set(sample_id)))",
        "lowest": "min(value)",
        "median": "median(value)",
        "highest": "max(value)",
        "geometric_mean": GEOMETRIC_MEAN_SQL,
    }
    skewed_keys = (
        valid_df.groupBy(*keys).count().where(F.col("count") > max_rows).drop("count")
    )
    if skewed_keys.isEmpty():
        return valid_df.groupBy(*keys).agg(*named_expressions(**agg_exprs))

    skewed_keys = broadcast_if_small(materialise(skewed_keys, "crowded-groups"))
    regular_df, skewed_df = (
        join_attributes(valid_df, skewed_keys, keys, how) for how in ("anti", "semi")
    )
    mergeable_exprs = {
        name: sql
        for name, sql in agg_exprs.items()
        if name not in ("results", "median")
    }
    mergeable_exprs["samples"] = "count(DISTINCT sample_id)"
    skewed_stats = skewed_df.groupBy(*keys).agg(*named_expressions(**mergeable_exprs))
    skewed_summary = skewed_stats.join(
        medians(skewed_df, keys, max_sorted=max_rows), keys
    )
    return (
        regular_df.groupBy(*keys)
        .agg(*named_expressions(**agg_exprs))
        .unionByName(skewed_summary)
    )


def substance_group_sums(
    measurements: DataFrame, groups: Sequence[str] = (*LIPOPHILIC_GROUPS, PFAS)
) -> DataFrame:
    """Sum each group per sample, taking censored results as zero (lower) or their limit (upper)."""
    keys = ["sample_id", "organ", "substance_group", "unit"]
    return (
        comparable(measurements, "sample_id")
        .where(F.col("substance_group").isin(*groups) & F.expr("value >= 0"))
        .groupBy(*keys, "contaminant")
        .agg(
            *named_expressions(
                quantified="bool_or(NOT is_censored)",
                lower_mean="avg(IF(is_censored, 0, value))",
                upper_mean="avg(value)",
            )
        )
        .groupBy(*keys)
        .agg(
            *named_expressions(
                substances="count(*)",
                quantified="count_if(quantified)",
                lower_sum="sum(lower_mean)",
                upper_sum="sum(upper_mean)",
            )
        )
    )


def detection_rate_rollup(measurements: DataFrame) -> DataFrame:
    """Roll up the fraction of quantified results by year, contaminant and group, and overall."""
    keys = ["substance_group", "contaminant", "year"]
    level_sql = "element_at(array('year', 'contaminant', 'group', 'all'), bit_count(grouping_id()) + 1)"
    # Pre-aggregate by station, because the rollup duplicates its input for each grouping level.
    return (
        measurements.groupBy(*keys, "station_name")
        .agg(
            *named_expressions(
                results="count(*)", quantified="count_if(NOT is_censored)"
            )
        )
        .rollup(*keys)
        .agg(
            *named_expressions(
                level=level_sql,
                results="sum(results)",
                quantified="sum(quantified)",
                stations="count(DISTINCT station_name)",
                detection_rate="sum(quantified) / sum(results)",
            )
        )
        .select("level", *keys, "results", "quantified", "stations", "detection_rate")
    )


def top_stations(
    measurements: DataFrame, top_n: int = 10, min_results: int = 3
) -> DataFrame:
    """Return the ``top_n`` stations for each series, ranked by the median of quantified results."""
    quantified_df = comparable(measurements, "station_name").where("NOT is_censored")
    rank_window = Window.partitionBy(*SERIES_KEYS).orderBy(
        F.desc("median"), "station_name"
    )
    rank = F.row_number().over(rank_window).alias("place")
    # Spark pushes the rank limit down into each task, before the shuffle.
    return (
        medians(quantified_df, [*SERIES_KEYS, "station_name"], lower=True)
        .where(F.col("results") >= min_results)
        .select(*SERIES_KEYS, rank, "station_name", "results", "median")
        .where(F.col("place") <= top_n)
    )


def censored_medians(measurements: DataFrame) -> DataFrame:
    """Estimate yearly Kaplan-Meier medians, treating censored values as upper bounds.

    In descending order, each value scales the remaining probability by
    ``1 - quantified / at_or_below``. The median is the first quantified value at which that
    probability drops below 0.5, or null if it never does.
    """
    keys = [*SERIES_KEYS, "year"]
    value_counts = (
        comparable(measurements, positive=True)
        .groupBy(*keys, "value")
        .agg(
            *named_expressions(
                results="count(*)", quantified="count_if(NOT is_censored)"
            )
        )
    )
    log_survival_factor = F.expr(
        "coalesce(log1p(-quantified / at_or_below), double('-inf'))"
    )
    return (
        add_range_slices(value_counts, keys, "value")
        .transform(running_total, keys, "value", F.col("results"), "at_or_below")
        .transform(
            running_total,
            keys,
            "value",
            log_survival_factor,
            "log_left",
            descending=True,
        )
        .groupBy(*keys)
        .agg(
            *named_expressions(
                results="sum(results)",
                censored="sum(results - quantified)",
                median=f"max(IF(quantified > 0 AND exp(log_left) < {_MEDIAN_THRESHOLD!r}D, value, NULL))",
            )
        )
    )


def approximate_quantiles(measurements: DataFrame) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of each series with a fixed-accuracy sketch."""
    quantiles = F.percentile_approx("value", [0.05, 0.5, 0.95], _QUANTILE_ACCURACY)
    return (
        comparable(measurements)
        .groupBy(*SERIES_KEYS)
        .agg(F.count("*").alias("results"), quantiles.alias("q"))
        .selectExpr(
            *SERIES_KEYS, "results", "q[0] AS p05", "q[1] AS p50", "q[2] AS p95"
        )
    )


def approximate_coverage(observations: DataFrame) -> DataFrame:
    """Estimate distinct sample and station counts for each parameter, per year and overall.

    Overall rows have a null year and merge the yearly HLL sketches, so the input is read once.
    """
    distinct_cols = {"samples": "sample_id", "stations": "station_name"}
    # The sketch ignores empty strings, so add a prefix to count them like any other value.
    sketches = {
        name: f"hll_sketch_agg(concat('=', {column}), {_SKETCH_BITS})"
        for name, column in distinct_cols.items()
    }
    estimates = {
        name: f"hll_sketch_estimate(hll_union_agg({name}))" for name in distinct_cols
    }
    return (
        map_source_columns(observations)
        .where("contaminant_code IS NOT NULL AND year IS NOT NULL")
        .groupBy("contaminant_code", "year")
        .agg(*named_expressions(results="count(*)", **sketches))
        .withColumn("year", F.expr("explode(array(year, NULL))"))
        .groupBy("contaminant_code", "year")
        .agg(*named_expressions(results="sum(results)", **estimates))
    )


def exposure_matrix(weight_bases: DataFrame, biology: DataFrame) -> DataFrame:
    """Pivot to one row per specimen, with its biology and mean concentration per main contaminant."""
    mean_exprs = {
        name: f"avg(IF(contaminant = '{contaminant}' AND organ = '{organ}', {basis}, NULL))"
        for name, (contaminant, organ, basis) in EXPOSURES.items()
    }
    by_specimen = weight_bases.where("specimen_id IS NOT NULL").groupBy("specimen_id")
    means_df = by_specimen.agg(*named_expressions(**mean_exprs))
    return means_df.join(biology, "specimen_id", "left").select(
        *biology.columns, *EXPOSURES
    )
