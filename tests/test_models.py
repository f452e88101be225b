"""Test models against brute-force solutions, synthetic ground truth and held-out samples."""

import math

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import DataFrame

from brackish.models import queries
from brackish.models.adjustments import station_adjusted_year_index
from brackish.models.apportionment import apportion_sources, contaminant_levels
from brackish.models.fitting import ConvergenceError, iterate_until_converged
from brackish.models.lognormal import fit_censored_lognormal, maximise_likelihood
from brackish.models.patterns import (
    INDICATOR_PCBS,
    cluster_profiles,
    congener_profiles,
    principal_components,
)
from brackish.models.predictions import classify_impacted, impute_fat
from brackish.models.surface import interpolate_surface
from brackish.operators.conversions import express_on_weight_bases
from brackish.plans.observations import identify_results
from tests import builders
from tests.compare import run_statement, to_sorted_tuples

SERIES_KEYS = ["contaminant", "species_en", "organ", "unit"]


@pytest.fixture(scope="module")
def positive(odd_dir) -> pd.DataFrame:
    df = (
        run_statement("comparable_measurements", odd_dir).to_pandas().query("value > 0")
    )
    return df.assign(log=np.log(df["value"]))


@pytest.fixture(scope="module")
def pcb_levels(odd_dir) -> pd.DataFrame:
    df = (
        run_statement("express_on_weight_bases", odd_dir)
        .to_pandas()
        .query("ng_g_lipid > 0")
    )
    return df.pivot_table("ng_g_lipid", "sample_id", "contaminant")[
        list(INDICATOR_PCBS)
    ].dropna()


def to_pandas_by_sample(df: DataFrame) -> pd.DataFrame:
    return df.toPandas().set_index("sample_id").sort_index()


def build_congener_profiles(spark, levels):
    rows = [
        {
            "sample_id": f"{sample:04d}",
            "contaminant": name,
            "value": level,
            "unit": "ng.g-1.lw-1",
        }
        for sample, row in enumerate(levels)
        for name, level in zip(INDICATOR_PCBS, row)
    ]
    return congener_profiles(
        express_on_weight_bases(builders.measurements(spark, rows))
    )


def assert_maximum_likelihood(
    fit, log_values: np.ndarray, is_censored: np.ndarray
) -> None:
    def log_likelihood(mu: float, sigma: float) -> float:
        z = (log_values - mu) / sigma
        censored_terms = [
            math.log(math.erfc(-t / math.sqrt(2))) for t in z[is_censored]
        ]
        return math.fsum(
            [*censored_terms, *(-(z[~is_censored] ** 2) / 2 - math.log(sigma))]
        )

    assert (fit.results, fit.censored) == (len(log_values), is_censored.sum())
    mu = math.log(fit.geometric_mean)
    step = 1e-6 * fit.sigma
    param_grid = [
        (mu + a * step, fit.sigma + b * step) for a in (-1, 0, 1) for b in (-1, 0, 1)
    ]
    assert max(param_grid, key=lambda params: log_likelihood(*params)) == (
        mu,
        fit.sigma,
    )


def test_lognormal_fits_maximise_likelihood(spark, odd_dir, positive):
    fits = {
        row[:4]: row for row in queries.fit_censored_lognormal(spark, odd_dir).collect()
    }
    distinct_counts = (
        positive[~positive["is_censored"]].groupby(SERIES_KEYS)["value"].nunique()
    )
    assert set(fits) == set(distinct_counts[distinct_counts >= 10].index)
    for key, group in positive.groupby(SERIES_KEYS):
        if key in fits:
            assert_maximum_likelihood(
                fits[key], group["log"].values, group["is_censored"].values
            )


def test_lognormal_fits_handle_censoring_edge_cases(spark):
    rng = np.random.default_rng(1)
    series = {
        "nothing censored": (rng.normal(size=10), []),
        "nearly all censored": (rng.normal(3, 0.1, 10), np.full(5000, 2.0)),
        "limits all different": (rng.normal(size=50), rng.normal(-1, 0.2, 5000)),
        "limits far below": (rng.normal(0, 1e-4, 200), [-50.0]),
        "limits far above": (rng.normal(0, 1e-4, 10), np.full(3000, 50.0)),
    }
    rows = [
        {"contaminant": name, "value": math.exp(log_value), "is_censored": is_censored}
        for name, subsets in series.items()
        for is_censored, log_values in zip((False, True), subsets)
        for log_value in log_values
    ]
    fits = fit_censored_lognormal(builders.measurements(spark, rows)).collect()
    assert len(fits) == len(series)
    for fit in fits:
        uncensored, limits = series[fit.contaminant]
        log_values = np.concatenate([uncensored, limits])
        assert_maximum_likelihood(
            fit, log_values, np.arange(len(log_values)) >= len(uncensored)
        )


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.integers(10, 10**12),
    st.lists(
        st.tuples(st.floats(-1e6, 1e6), st.integers(1, 10**12)), min_size=1, max_size=5
    ),
)
def test_solver_converges_for_any_number_of_censored_results(
    uncensored_count, censored
):
    limits, weights = np.array(censored).T
    mu, sigma = maximise_likelihood(uncensored_count, limits, weights)
    assert 0 < sigma < math.inf
    assert mu <= 1e-6 * sigma


def test_year_index_matches_full_ridge_regression(spark, odd_dir, positive):
    station_years = (
        positive.groupby([*SERIES_KEYS, "station_name", "year"])["log"]
        .mean()
        .reset_index()
    )
    expected = {}
    for key, group in station_years.groupby(SERIES_KEYS):
        year_dummies = pd.get_dummies(group["year"])
        design = np.hstack(
            [year_dummies, pd.get_dummies(group["station_name"])]
        ).astype(float)
        mean = group["log"].mean()
        regularised_gram = design.T @ design + np.eye(design.shape[1])
        effects = np.linalg.solve(regularised_gram, design.T @ (group["log"] - mean))
        for year, effect in zip(year_dummies, effects):
            expected[(*key, year)] = (
                year_dummies[year].sum(),
                pytest.approx(math.exp(mean + effect), 1e-9),
            )
    actual = queries.station_adjusted_year_index(spark, odd_dir).collect()
    assert {row[:5]: row[5:] for row in actual} == expected


def test_principal_components_match_dense_svd(spark, odd_dir, pcb_levels):
    log_values = np.log(pcb_levels.values)
    log_ratios = log_values - log_values.mean(axis=1, keepdims=True)
    _, singular_values, components = np.linalg.svd(
        log_ratios - log_ratios.mean(axis=0), full_matrices=False
    )
    variance_ratios = singular_values**2 / (singular_values**2).sum()
    expected = {
        (component_no, name): pytest.approx(
            (loading * np.sign(max(component, key=abs)), ratio)
        )
        for component_no, (component, ratio) in enumerate(
            zip(components[:3], variance_ratios), 1
        )
        for name, loading in zip(INDICATOR_PCBS, component)
    }
    actual = queries.congener_principal_components(spark, odd_dir).collect()
    assert {row[:2]: row[2:] for row in actual} == expected
    assert (
        principal_components(
            build_congener_profiles(spark, pcb_levels.values[:7])
        ).count()
        == 0
    )


def test_clusters_are_stable_and_near_optimal(spark, odd_dir, pcb_levels):
    actual = (
        queries.cluster_congener_profiles(spark, odd_dir)
        .toPandas()
        .set_index("sample_id")
    )
    assert sorted(actual.index) == sorted(pcb_levels.index)
    actual = actual.loc[pcb_levels.index]
    np.testing.assert_allclose(actual["total_lipid"], pcb_levels.sum(axis=1))
    points = pcb_levels.values / pcb_levels.values.sum(axis=1, keepdims=True)

    def get_centroid_distances(labels: np.ndarray) -> np.ndarray:
        centroids = [
            points[labels == label].mean(axis=0) for label in np.unique(labels)
        ]
        return np.linalg.norm(points[:, None] - centroids, axis=2)

    labels = actual["cluster"].values
    assert set(labels) == {0, 1, 2, 3}
    np.testing.assert_allclose(
        actual["distance"],
        get_centroid_distances(labels)[np.arange(len(labels)), labels],
        atol=1e-12,
    )
    assert (get_centroid_distances(labels).argmin(axis=1) == labels).mean() >= 0.98

    rng, costs = np.random.default_rng(2), []
    for _ in range(200):
        labels = np.linalg.norm(points[:, None] - rng.choice(points, 4), axis=2).argmin(
            axis=1
        )
        for _ in range(20):
            labels = get_centroid_distances(labels).argmin(axis=1)
        costs.append((get_centroid_distances(labels).min(axis=1) ** 2).sum())
    assert (actual["distance"] ** 2).sum() <= 1.1 * min(costs)


def test_cluster_count_is_limited_by_distinct_profiles(spark):
    uniform = np.ones(7)
    increasing = np.arange(1.0, 8)
    actual = to_sorted_tuples(
        cluster_profiles(
            build_congener_profiles(spark, [uniform, 2 * uniform, increasing])
        ),
        "sample_id",
        "cluster",
    )
    assert [cluster for _, cluster in actual] in ([0, 0, 1], [1, 1, 0])


@pytest.mark.usefixtures("many_partitions")
def test_apportionment_recovers_synthetic_sources_despite_unit_errors(spark):
    rng = np.random.default_rng(3)
    sources = (
        np.array([[6, 3, 1, 0, 0, 0, 0], [0, 1, 2, 5, 2, 0, 0], [0, 0, 0, 0, 1, 3, 6]])
        / 10
    )
    shares = rng.dirichlet([0.3] * 3, 300)
    levels = 100 * (shares @ sources + 1e-4) * rng.lognormal(0, 0.02, (300, 7))
    levels[:4, 2] *= 1000

    levels[200:, 1::2] = np.nan

    rows = [
        {
            "sample_id": f"{sample:04d}",
            "contaminant": INDICATOR_PCBS[pcb_index],
            "value": level,
        }
        for (sample, pcb_index), level in np.ndenumerate(levels)
    ]
    measured = contaminant_levels(
        express_on_weight_bases(builders.measurements(spark, rows))
    )
    actual = apportion_sources(measured).toPandas()
    source_by_marker = dict(zip(INDICATOR_PCBS, sources.argmax(axis=0)))
    actual["planted"] = actual["marker"].map(source_by_marker)
    contributions = actual.pivot(
        index="sample_id", columns="planted", values="ng_g_wet"
    ).values
    assert (contributions >= 0).all() and set(actual["substances"]) == {4, 7}
    np.testing.assert_allclose(contributions.sum(axis=1), np.nansum(levels, axis=1))
    expected = 100 * shares * (np.isfinite(levels) @ sources.T)
    assert np.abs(contributions - expected)[4:].mean() < 3


def test_non_converging_fit_raises_convergence_error():
    with pytest.raises(ConvergenceError):
        iterate_until_converged(1.0, lambda loss: (loss, 0.99 * loss), tolerance=1e-3)


def test_year_index_covers_all_input_years(spark):
    df = builders.measurements(spark, [{"year": year} for year in range(2012, 2025)])
    assert to_sorted_tuples(
        station_adjusted_year_index(df), "year"
    ) == to_sorted_tuples(df, "year")
    assert station_adjusted_year_index(df.limit(0)).isEmpty()


def test_sparse_series_are_interpolated_to_all_coast_cells_with_calibrated_intervals(
    spark,
):
    rng = np.random.default_rng(5)
    latitudes = (np.arange(224, 264) + 0.5) / 4

    def simulate_levels(series: int) -> np.ndarray:
        return np.exp(series % 7 + np.sin(latitudes + series) + rng.normal(0, 0.3, 40))

    rows = [
        {"contaminant": str(series), "station_name": str(cell_index), "value": value}
        | {"latitude": latitudes[cell_index], "longitude": 18.25}
        for series in range(90)
        for cell_index in rng.choice(
            40, 1 + series % 3 if series < 80 else 25, replace=False
        )
        for value in [simulate_levels(series)[cell_index]]
    ]
    coast_cells = spark.range(224, 264).selectExpr("id AS cell_row", "36 AS cell_col")
    cells = interpolate_surface(
        builders.measurements(spark, rows), coast_cells
    ).toPandas()
    cells = cells.astype({"contaminant": int}).sort_values(["contaminant", "latitude"])
    assert len(cells) == 90 * 40 and cells["range_km"].min() > 40

    held_out = np.concatenate([simulate_levels(series) for series in range(90)])
    is_covered = (cells["lower"] <= held_out) & (held_out <= cells["upper"])
    interval_width = np.log(cells["upper"] / cells["lower"])
    is_sparse = cells["contaminant"] < 80
    assert (
        0.9 <= is_covered[is_sparse].mean() < 0.995
        and is_covered[~is_sparse].mean() >= 0.9
    )
    assert interval_width[is_sparse].mean() > interval_width[~is_sparse].mean()


def test_surface_predicts_held_out_stations(spark):
    rng = np.random.default_rng(4)
    stations = pd.DataFrame({"latitude": rng.uniform(56, 62, 500)})
    stations["longitude"] = stations["latitude"] - 42 + rng.normal(0, 0.2, 500)
    stations["value"] = np.exp(
        np.sin(2 * stations["latitude"]) + rng.normal(0, 0.2, 500)
    )
    stations["station_name"] = stations.index.astype(str)
    training = stations[:300]
    held_out = stations[300:]

    cells = interpolate_surface(
        builders.measurements(spark, training.to_dict("records"))
    ).toPandas()
    assert not cells.duplicated(["latitude", "longitude"]).any()
    assert cells["stations"].sum() == len(training)
    interval_width = np.log(cells["upper"] / cells["lower"])
    assert (
        interval_width[cells["stations"] == 0].mean()
        > interval_width[cells["stations"] > 0].mean()
    )

    snapped_to_grid = held_out.assign(
        latitude=(held_out["latitude"] * 4 // 1 + 0.5) / 4,
        longitude=(held_out["longitude"] * 2 // 1 + 0.5) / 2,
    )
    eval_df = snapped_to_grid.merge(cells, on=["latitude", "longitude"])
    assert len(eval_df) == len(held_out)
    assert (
        np.log(eval_df["value"] / eval_df["predicted"]).std()
        < 0.4 * np.log(eval_df["value"]).std()
    )
    assert eval_df["value"].between(eval_df["lower"], eval_df["upper"]).mean() >= 0.9


def test_all_samples_are_apportioned_and_all_series_are_interpolated(
    spark, odd_dir, positive
):
    contributions = queries.apportion_contaminant_sources(spark, odd_dir).toPandas()
    measurements = run_statement("express_on_weight_bases", odd_dir).to_pandas()
    valid_df = measurements.query("ng_g_wet > 0 or ng_g_lipid > 0 or ng_g_dry > 0")
    assert set(contributions["sample_id"]) == set(valid_df["sample_id"].dropna())
    np.testing.assert_allclose(contributions.groupby("sample_id")["share"].sum(), 1)
    wet_weight_df = measurements.groupby("sample_id").filter(
        lambda group: (group["ng_g_wet"] > 0).all()
    )
    levels = wet_weight_df.pivot_table("ng_g_wet", "sample_id", "contaminant")
    fits = (
        contributions.groupby("sample_id")
        .agg({"ng_g_wet": "sum", "misfit": "max"})
        .loc[levels.index]
    )
    np.testing.assert_allclose(fits["ng_g_wet"], levels.sum(axis=1))
    normalised = levels / np.exp(np.log(levels).mean())
    single_source_misfit = np.sqrt(
        (1 - normalised.mean(axis=1) ** 2 / (normalised**2).mean(axis=1)).clip(0)
    )
    assert fits["misfit"].median() < single_source_misfit.median()

    cells = queries.interpolate_concentration_surface(spark, odd_dir).toPandas()
    geolocated = positive[
        np.isfinite(positive["latitude"]) & positive["station_name"].notna()
    ]
    cell_counts = cells.groupby(SERIES_KEYS).size()
    assert set(cell_counts.index) == set(geolocated.groupby(SERIES_KEYS).groups)
    assert (
        cell_counts.min()
        >= spark.read.parquet(f"{odd_dir}/coast_cells.parquet").count()
    )
    assert np.isfinite(cells["upper"]).all()
    assert cells.eval("0 < lower < predicted < upper").all()


def test_fat_imputation_outperforms_tissue_mean_on_held_out_years(spark, odd_dir):
    actual = to_pandas_by_sample(queries.impute_fat_percentage(spark, odd_dir))
    results = run_statement("identify_results", odd_dir).to_pandas()
    fractions = run_statement("sample_fractions", odd_dir).to_pandas()
    fat = fractions.set_index("sample_id")["fat_percentage"]
    first_years = results.groupby("sample_id")["year"].min()
    assert actual["held_out"].to_dict() == (first_years >= 2022).to_dict()
    np.testing.assert_allclose(
        actual["measured"], fat[(fat > 0) & (fat <= 100)].reindex(actual.index)
    )
    assert actual["predicted"].between(0, 100, inclusive="right").all()

    log_values = np.log(actual["measured"])
    training = log_values.where(~actual["held_out"])
    tissue_means = training.groupby(
        [actual["art"], actual["organ"]], dropna=False
    ).transform("mean")
    baseline_error = (tissue_means.fillna(training.mean()) - log_values)[
        actual["held_out"]
    ].abs()
    model_error = (np.log(actual["predicted"]) - log_values)[actual["held_out"]].abs()
    assert model_error.count() >= 100
    assert model_error.mean() < baseline_error.mean()


def test_held_out_fat_readings_do_not_leak_into_predictions(spark, tmp_path):
    def predict(*readings):
        fat_records = [
            {
                "ntlkemiparameterid": "CH12/68",
                "rapportkodlabb": sampling_date,
                "provtagningsdatum": sampling_date,
                "matvardetal": value,
            }
            for sampling_date, value in readings
        ]
        return impute_fat(
            identify_results(
                builders.observations(spark, *fat_records), builders.lookup(spark)
            )
        )

    result = predict(("2015-01-01", 2.0), ("2022-01-01", 8.0))
    assert to_sorted_tuples(result.rows, "predicted") == [(pytest.approx(2.0),)] * 2
    assert (result.held_out_samples, result.baseline) == (1, pytest.approx(math.log(4)))
    assert result.write(str(tmp_path)).count() == 2
    assert spark.read.parquet(f"{tmp_path}/quality").first().baseline == result.baseline
    assert to_sorted_tuples(
        predict(("2022-01-01", 8.0)).rows, "measured", "predicted"
    ) == [(8.0, None)]


def test_scores_separate_impacted_sites_on_held_out_years(spark, odd_dir, positive):
    actual = to_pandas_by_sample(queries.classify_impacted_samples(spark, odd_dir))
    df = positive.dropna(subset="sample_id")
    labels = {"Impacted": 1, "Point source": 1, "Industrial harbour": 1, "Reference": 0}
    np.testing.assert_array_equal(
        actual["label"], df["laboratory"].map(labels).groupby(df["sample_id"]).max()
    )
    assert actual["score"].between(0, 1).all()

    residuals = df["log"] - df.groupby(SERIES_KEYS)["log"].transform("mean")
    eval_df = actual.assign(baseline=residuals.groupby(df["sample_id"]).mean()).query(
        "held_out"
    )

    def compute_roc_auc(column: str) -> float:
        reference, impacted = (
            eval_df[eval_df["label"] == label][column].values for label in (0, 1)
        )
        assert min(len(reference), len(impacted)) >= 30
        return (np.sign(impacted[:, None] - reference).mean() + 1) / 2

    assert compute_roc_auc("score") >= compute_roc_auc("baseline") - 0.02


def test_classifier_returns_scores_for_single_class_input(spark):
    rows = [
        {"sample_id": str(value), "value": value, "laboratory": "Reference"}
        for value in (1, 4)
    ]
    result = classify_impacted(builders.measurements(spark, rows))
    assert to_sorted_tuples(result.rows, "score") == [
        (pytest.approx(1 / 3),),
        (pytest.approx(2 / 3),),
    ]
    assert (result.model, result.baseline) == (None, None)
