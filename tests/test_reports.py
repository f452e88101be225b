"""Test reports and checks that SQL alone cannot express against reference implementations."""

import random
from bisect import bisect_left, bisect_right

import numpy as np
import pytest
from pyspark.sql import functions as F

from brackish import schemas
from brackish.analytics import queries as analytics
from brackish.analytics.correlations import contaminant_correlations
from brackish.analytics.summaries import censored_medians
from brackish.operators import queries as operators
from brackish.operators.conversions import express_on_weight_bases
from brackish.quality import queries as quality
from brackish.quality.concentrations import stratified_sample
from tests import builders, plain_readers
from tests.compare import assert_same_rows, run_sql, run_statement, to_sorted_tuples

SERIES_KEYS = ["contaminant", "species_en", "organ", "unit"]


def test_approximate_quantiles_are_within_rank_tolerance(spark, odd_dir):
    measurements_pdf = run_statement("comparable_measurements", odd_dir).to_pandas()
    groups = {
        key: sorted(values)
        for key, values in measurements_pdf.groupby(SERIES_KEYS)["value"]
    }
    estimates = analytics.approx_concentration_quantiles(spark, odd_dir).collect()
    assert {row[:4]: row.results for row in estimates} == {
        k: len(v) for k, v in groups.items()
    }
    for row in estimates:
        values, tolerance = groups[row[:4]], 0.005 * row.results + 1
        for quantile, estimate in zip((0.05, 0.5, 0.95), (row.p05, row.p50, row.p95)):
            min_rank = bisect_left(values, estimate) + 1
            max_rank = bisect_right(values, estimate)
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance <= quantile * row.results <= max_rank + tolerance
            )


def test_approximate_coverage_counts_are_within_tolerance(spark, odd_dir):
    exact_counts = run_statement("exact_coverage_counts", odd_dir)
    expected = {
        (code, year): (
            results,
            pytest.approx(samples, 0.05, 2),
            pytest.approx(stations, 0.05, 2),
        )
        for code, year, results, samples, stations in zip(
            *exact_counts.to_pydict().values()
        )
    }
    estimates = analytics.approx_coverage_counts(spark, odd_dir).collect()
    assert {row[:2]: row[2:] for row in estimates} == expected


def test_stratified_sample_draws_up_to_twenty_features_per_stratum(spark, odd_dir):
    results_pdf = run_statement("identify_results", odd_dir).to_pandas()
    ids_by_stratum = results_pdf.groupby(["substance_group", "year"])["feature_id"].agg(
        set
    )
    sample_pdf = quality.stratified_review_sample(spark, odd_dir).toPandas()
    strata = dict(list(sample_pdf.groupby(["substance_group", "year"])))
    assert set(strata) == set(ids_by_stratum.index)
    for key, stratum_pdf in strata.items():
        assert sorted(stratum_pdf["draw_no"]) == list(
            range(1, min(20, len(ids_by_stratum[key])) + 1)
        )
        assert (
            stratum_pdf["feature_id"].is_unique
            and set(stratum_pdf["feature_id"]) <= ids_by_stratum[key]
        )
        assert set(stratum_pdf["population"]) == {len(ids_by_stratum[key])}


def test_stratified_sample_is_uniform_and_deterministic_per_seed(spark):
    ids = [f"f{i}" for i in range(10)] + ["f0"] * 20
    records = [
        {"year": year, "feature_id": feature_id}
        for year in range(500)
        for feature_id in ids
    ]
    results_df = builders.table(spark, schemas.RESULTS, records)
    sample_df = stratified_sample(results_df, size=2)
    assert to_sorted_tuples(sample_df) == to_sorted_tuples(
        stratified_sample(results_df.orderBy(F.rand(1)).coalesce(1), size=2)
    )
    assert to_sorted_tuples(sample_df) != to_sorted_tuples(
        stratified_sample(results_df, size=2, seed=2)
    )
    assert all(
        70 < count < 130
        for _, count in to_sorted_tuples(sample_df.groupBy("feature_id").count())
    )


def test_lookup_change_impact_matches_reference(spark, odd_dir):
    stored_by_code = {
        row["unik_parameterkod"]: row
        for row in plain_readers.records(odd_dir, "contaminants")
    }
    latest_edition = plain_readers.newest(
        plain_readers.read_lookup_editions(odd_dir)
    ).to_pylist()
    usage_pdf = run_sql(
        "SELECT ntlkemiparameterid AS code, provplatsnamn FROM observations", odd_dir
    ).to_pandas()
    labels = {
        "contaminant": "renamed",
        "substance_group": "regrouped",
        "cas_number": "cas_changed",
    }

    expected = []
    for code in {
        *stored_by_code,
        *(row["unik_parameterkod"] for row in latest_edition),
    } - {None}:
        matches = [row for row in latest_edition if row["unik_parameterkod"] == code]
        if code not in stored_by_code:
            changes = ["added"]
        elif len(matches) != 1:
            changes = ["ambiguous" if matches else "removed"]
        else:
            changes = [
                labels[f]
                for f in labels
                if (stored_by_code[code][f] or None) != matches[0][f]
            ]
        stations = usage_pdf[usage_pdf["code"] == code]["provplatsnamn"]
        expected += [
            (code, change, len(stations), stations.nunique()) for change in changes[:1]
        ]
    assert to_sorted_tuples(quality.lookup_change_impact(spark, odd_dir)) == sorted(
        expected
    )


def test_tissue_factor_coverage_matches_reference(spark, odd_dir):
    latest_factors = plain_readers.newest(plain_readers.read_factor_editions(odd_dir))
    join_keys = ["contaminant", "species_en"]
    latest_coverage = run_statement(
        "stored_factor_coverage", odd_dir, tissue_factors=latest_factors
    )
    latest_coverage = latest_coverage.select(
        [*join_keys, "stored_factors"]
    ).rename_columns([*join_keys, "newest_factors"])
    expected = run_statement("stored_factor_coverage", odd_dir).join(
        latest_coverage, join_keys
    )
    assert_same_rows(quality.tissue_factor_coverage(spark, odd_dir), expected)


def test_sheet_column_selection_matches_sql(spark, odd_dir):
    profile_pdf = run_statement("sheet_detection_profile", odd_dir).to_pandas()
    sum_columns = ["m024", "m025"]
    selected_df = operators.select_column_ranges(spark, odd_dir)
    assert set(selected_df.columns) == {
        "row_id",
        "lokal",
        *sum_columns,
        *profile_pdf["sheet_column"],
    }

    detected_columns = ", ".join(
        sorted(profile_pdf[profile_pdf["kept"]]["sheet_column"])
    )
    filtered_rows = run_statement("filter_members", odd_dir)
    for actual_df, columns, source in (
        (selected_df, ", ".join(selected_df.columns), "fish_sheet"),
        (
            operators.drop_columns(spark, odd_dir),
            f"* EXCLUDE ({', '.join(sum_columns)})",
            "fish_sheet",
        ),
        (
            operators.prune_undetected_columns(spark, odd_dir),
            f"row_id, {detected_columns}",
            "fish_sheet SEMI JOIN chosen USING (row_id)",
        ),
    ):
        assert_same_rows(
            actual_df,
            run_sql(f"SELECT {columns} FROM {source}", odd_dir, chosen=filtered_rows),
        )


@pytest.mark.usefixtures("many_partitions")
def test_kaplan_meier_medians_match_hand_calculated_values(spark):
    censored, detected = True, False
    results_by_year = {
        2014: [(1, detected), (2, detected), (3, detected), (4, detected)],
        2015: [
            (1, detected),
            (2, detected),
            (3, detected),
            (9, censored),
            (9, censored),
        ],
        2016: [(1, censored), (1, censored), (5, detected), (6, detected)],
        2017: [(1, censored), (5, detected), (6, detected)],
        2018: [(1, censored)],
    }
    rows = [
        {"year": year, "value": value, "is_censored": is_censored}
        for year, results in results_by_year.items()
        for value, is_censored in results
    ]
    medians_df = censored_medians(builders.measurements(spark, rows))
    assert [median for _, median in to_sorted_tuples(medians_df, "year", "median")] == [
        2,
        2,
        None,
        5,
        None,
    ]


@pytest.mark.usefixtures("many_partitions")
def test_correlations_merge_across_batches_without_losing_precision(spark):
    rng = random.Random(6)
    high_variance = np.array([rng.gauss(0, 1) for _ in range(200)])
    low_variance = 20 + 1e-7 * (
        high_variance + [rng.gauss(0, 1) for _ in high_variance]
    )
    log_concentrations = {
        "constant": np.full(200, 3.0),
        "narrow": low_variance,
        "rare": high_variance[:19],
        "wide": high_variance,
    }
    rows = [
        {"sample_id": str(sample_id), "contaminant": name, "value": value}
        for name, log_values in log_concentrations.items()
        for sample_id, value in enumerate(np.exp(log_values))
    ]
    correlations_df = contaminant_correlations(
        express_on_weight_bases(builders.measurements(spark, rows))
    )
    assert to_sorted_tuples(
        correlations_df, "contaminant_a", "contaminant_b", "samples", "correlation"
    ) == [
        ("constant", "narrow", 200, None),
        ("constant", "wide", 200, None),
        (
            "narrow",
            "wide",
            200,
            pytest.approx(np.corrcoef(low_variance, high_variance)[0, 1], abs=1e-6),
        ),
    ]
