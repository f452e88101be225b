"""Test quality checks, reports and small models on synthetic rows against hand-computed results."""

import json
import math
from dataclasses import replace
from datetime import timedelta
from math import inf, nan

import pytest
from pytest import approx

from brackish import schemas
from brackish.analytics import comparisons, geography, summaries, trends
from brackish.models import adjustments
from brackish.models.effects import condition_on_exposure
from brackish.operators.conversions import express_on_weight_bases
from brackish.operators.samples import specimen_biology
from brackish.plans.sheet import detected_readings, harmonise_readings
from brackish.quality import concentrations, downloads, lookup, losses, observations
from brackish.settings import SheetScope
from brackish.sources.pages import assemble_downloads
from brackish.sources.sheet_layout import SheetLayout
from tests import builders
from tests.builders import BASE_TIMESTAMP
from tests.compare import to_sorted_tuples

LATER_TIMESTAMP = BASE_TIMESTAMP + timedelta(days=1)
LIPID_UNIT = "ng.g-1.lw-1"


def build_value_records(*values, **fields):
    return [{"value": value, **fields} for value in values]


@pytest.fixture
def measured(spark):
    return lambda *record_groups: builders.measurements(spark, sum(record_groups, []))


@pytest.fixture
def biology(spark):
    """Return a factory that builds a specimen biology DataFrame from (id, name, value) tuples."""

    def build_biology(*readings):
        rows = [
            dict(zip(("specimen_id", "contaminant", "value"), row)) for row in readings
        ]
        return specimen_biology(builders.table(spark, schemas.RESULTS, rows))

    return build_biology


def build_wide_sheet(spark, analytes, *samples):
    """Build a wide sheet DataFrame and its layout from (station, fat, readings...) tuples."""
    headings = [
        "Lokal",
        "År",
        "Antal fiskar i poolat prov",
        "Fetthalt muskel %",
        *analytes,
    ]
    layout = replace(SheetLayout.from_headings(headings), text_positions=(1,))
    records = [
        dict(zip(layout.names, (station, None, 3.0, *cells)), row_id=row_id)
        for row_id, (station, *cells) in enumerate(samples)
    ]
    schema = schemas.struct(layout.schema, row_id=schemas.LONG)
    return builders.table(spark, schema, records), layout


def test_quarantine_uses_first_matching_reason_and_writes_counts(spark, tmp_path):
    overrides_by_reason = {
        "bad_date": {"provtagningsdatum": "2019-02-29"},
        "out_of_scope": {"art": "Gadda"},
        "excluded_purpose": {"provtagningssyfte": None},
        "unknown_code": {"ntlkemiparameterid": "ch/hg"},
        "no_value": {"matvardetal": nan},
        "biological": {"ntlkemiparameterid": "CH12/68"},
        "no_factor": {"ntlkemiparameterid": "CH/pfna"},
    }
    rows = [{}]
    for overrides in reversed(overrides_by_reason.values()):
        rows.insert(0, rows[0] | overrides)
    dropped_df = losses.find_dropped_observations(
        builders.observations(spark, *rows),
        builders.lookup(spark),
        builders.factors(spark),
    )
    quarantine_df = losses.write_quarantine(dropped_df, str(tmp_path))
    assert [
        reason for _, reason in to_sorted_tuples(quarantine_df, "feature_id", "reason")
    ] == list(overrides_by_reason)
    assert dict(
        to_sorted_tuples(spark.read.parquet(f"{tmp_path}/reasons"))
    ) == dict.fromkeys(overrides_by_reason, 1)


def test_every_sheet_reading_has_one_outcome(spark):
    analytes = [
        f"{name} µg/kg vv muskel"
        for name in ("PCB28", "PFOS", "PFNA", "Xy", "PFOA", "Hg")
    ]
    sheet_df, layout = build_wide_sheet(
        spark,
        analytes,
        ("Strömmen", 2.0, 1.0, 0.0, 1.0, 1.0, -1.0, 1.0),
        ("Strömmen", None, 1.0, -1.0, nan),
        (None, 2.0, None, None, None, None, 5.0),
    )
    duplicate_factors_df = builders.factors(
        spark, [*builders.FACTORS, ("PFOS", 3.0, None)]
    )
    scope = SheetScope(analyte_ranges=((analytes[4], analytes[0]),))
    outcomes_df = losses.sheet_reading_losses(
        sheet_df, layout, builders.lookup(spark), duplicate_factors_df, scope
    )
    assert to_sorted_tuples(outcomes_df) == [
        ("m005", "no_fat", 1),
        ("m005", "published", 1),
        ("m006", "published", 2),
        ("m007", "no_factor", 1),
        ("m008", "unknown_name", 1),
        ("m009", "other_station", 1),
        ("m009", "pruned", 1),
        ("m010", "not_selected", 1),
    ]


def test_wet_and_lipid_readings_are_compared_per_sample(spark):
    analytes = ["PCB28 µg/kg vv muskel", "PCB 28 ng/g lipid muskel"]
    readings = [(2.0, 1.0, 25.0), (1.0, 4.0, 50.0), (1.0, 4.0, -50.0), (0.0, 4.0, 50.0)]
    sheet_df, layout = build_wide_sheet(
        spark, analytes, *(("Strömmen", *cells) for cells in readings)
    )
    detected_df = detected_readings(
        sheet_df, layout, SheetScope(analyte_ranges=(tuple(analytes),))
    )
    harmonised_df = harmonise_readings(
        detected_df, layout, builders.lookup(spark), builders.factors(spark)
    )
    assert to_sorted_tuples(concentrations.wet_lipid_agreement(harmonised_df)) == [
        approx(("Strömmen", None, "CB28", 2, 4.0, 2.0, 8.0))
    ]


def test_change_detection_compares_only_latest_feature_versions(spark):
    versions = [
        {"feature_id": "a", "reported_at": BASE_TIMESTAMP, "kon": "old"},
        {
            "feature_id": "a",
            "reported_at": LATER_TIMESTAMP,
            "kon": "M",
            "antal": 2,
            "e": nan,
        },
        {"feature_id": "stored only", "reported_at": BASE_TIMESTAMP},
    ]
    features = [
        {"id": "a", "properties": {"art": "superseded"}},
        {"id": "a", "properties": {"kon": "m"}},
        {"id": "new", "properties": {"kon": "F"}},
    ]
    pages_df = builders.pages(spark, (1, 0, 200, json.dumps({"features": features})))
    stored_df = builders.table(spark, schemas.OBSERVATIONS, versions)
    assert to_sorted_tuples(
        downloads.find_changed_fields(stored_df, assemble_downloads(pages_df))
    ) == [
        ("a", "antal", None, None, 2.0, None),
        ("a", "kon", "M", "m", None, None),
    ]


def test_lookup_validation_flags_invalid_entries(spark):
    entries = [
        ("CH/hg", "Hg", "Metals", "7439-97-6"),
        ("b", "Cd", "Metals", "7439-97-5"),
        ("c", "PFOS", "PFAS", "-"),
        ("d", "PFOS", "PFAS", "7439-97-6 "),
        ("e", "NADONA ", "PFAS", None),
    ]
    observations_df = builders.observations(spark, {}, {}, {"ntlkemiparameterid": "B"})
    assert to_sorted_tuples(
        lookup.validate_lookup(builders.lookup(spark, entries), observations_df)
    ) == [
        ("CH/hg", 2, False, True, "valid"),
        ("b", 0, False, False, "bad_check_digit"),
        ("c", 0, True, True, "missing"),
        ("d", 0, True, True, "free_text"),
        ("e", 0, False, False, "missing"),
    ]


def test_reports_unmapped_codes_with_suggested_corrections(spark):
    df = builders.observations(
        spark,
        {"art": "ABBORRE ", "kon": "U"},
        {"art": "ABBORRE ", "kon": "", "reported_at": LATER_TIMESTAMP},
    )
    assert to_sorted_tuples(
        observations.find_unmapped_codes(df, builders.lookup(spark))
    ) == [
        ("art", "ABBORRE ", 2, BASE_TIMESTAMP, LATER_TIMESTAMP, "Abborre"),
        ("kon", "", 1, LATER_TIMESTAMP, LATER_TIMESTAMP, None),
    ]


def test_classifies_duplicates_as_copied_corrected_or_replicated(spark):
    rows = [
        *[{"rapportkodlabb": "a", "feature_id": "x", "matvardetal": nan}] * 2,
        {"rapportkodlabb": "b", "feature_id": "y"},
        {
            "rapportkodlabb": "b",
            "feature_id": "y",
            "reported_at": LATER_TIMESTAMP,
            "matvardetal": 3.0,
        },
        *[
            {"rapportkodlabb": sample_id}
            for sample_id in ("c", "c", "alone", None, None)
        ],
    ]
    assert to_sorted_tuples(
        observations.find_duplicate_results(builders.observations(spark, *rows))
    ) == [
        ("a", "CH/hg", 2, 1, 1, "copied", None, None),
        ("b", "CH/hg", 2, 1, 2, "corrected", 2.0, 3.0),
        ("c", "CH/hg", 2, 2, 2, "replicated", 2.0, 2.0),
    ]


def test_sample_id_conflicts_ignore_nulls_and_date_format_differences(spark):
    consistent_rows = [
        {},
        {"art": None},
        {"provtagningsdatum": "2019-08-05T10"},
        {"provtagningsdatum": "?"},
    ]
    conflicting_rows = [
        {"rapportkodlabb": "b", "organ": organ}
        for organ in ("LEVER", "LEVER", "MUSKEL")
    ]
    conflicts_df = observations.find_sample_id_conflicts(
        builders.observations(spark, *consistent_rows, *conflicting_rows)
    )
    assert to_sorted_tuples(conflicts_df) == [("b", 1, 1, 1, 1, 2, 3)]


def test_flags_only_positions_over_5_km_from_median(spark):
    positions = [
        (-3000.0, -4000.0),
        (-1.0, -1.0),
        (1.0, 1.0),
        *[(6000.0, 8000.0)] * 5,
        (inf, 0.0),
    ]
    df = builders.observations(spark, *({"e": e, "n": n} for e, n in positions))
    assert to_sorted_tuples(observations.find_position_outliers(df)) == [
        ("Viken", 6000.0, 8000.0, 10_000.0, 5)
    ]


def test_profiles_fields_by_year(spark):
    field_values = [(None, nan), ("", 0.0), ("  ", -0.0), ("M", -2.0), ("M", None)]
    rows = [{"kon": sex, "matvardetal": value} for sex, value in field_values]
    profile_df = observations.profile_fields(
        builders.observations(spark, *rows, {"provtagningsdatum": "2019-13-01"})
    )
    assert profile_df.count() == 2 * 22
    assert to_sorted_tuples(profile_df.where("field IN ('kon', 'matvardetal')")) == [
        (None, "kon", 1, 1, 0, 0, 0),
        (None, "matvardetal", 1, 0, 0, 0, 1),
        (2019, "kon", 5, 1, 2, 0, 3),
        (2019, "matvardetal", 5, 2, 0, 1, 2),
    ]


def test_outlier_threshold_of_100x_lower_median_is_exclusive(measured):
    df = measured(
        build_value_records(0.5, 1, 100, 100, 100, 200, 200, 200, 10_000, 10_100),
        build_value_records(1e9, is_censored=True),
        build_value_records(*[1] * 8, 1e9, contaminant="only nine"),
    )
    outliers = to_sorted_tuples(
        concentrations.find_concentration_outliers(df),
        "value",
        "series_median",
        "ratio",
    )
    assert outliers == [(0.5, 100, 0.005), (10_100, 100, 101)]


def test_weight_basis_conversion_requires_sample_id_and_valid_percentage(measured):
    sample_fields = {
        "sample_id": "s",
        "fat_percentage": 2.0,
        "dry_weight_percentage": 20.0,
    }
    df = measured(
        build_value_records(3, **sample_fields, unit="ug.g-1.dw-1"),
        build_value_records(-500, **sample_fields, unit="pg.g-1.lw-1"),
        build_value_records(
            4,
            **sample_fields | {"fat_percentage": 100.0, "dry_weight_percentage": 100.5},
        ),
        build_value_records(7, **sample_fields | {"sample_id": None}, unit=LIPID_UNIT),
        build_value_records(inf, **sample_fields)
        + build_value_records(1, **sample_fields, unit=None),
    )
    assert to_sorted_tuples(
        express_on_weight_bases(df), "ng_g_wet", "ng_g_lipid", "ng_g_dry"
    ) == [
        (None, 7, None),
        approx((-0.01, -0.5, -0.05)),
        (4, 4, None),
        approx((600, 30_000, 3000)),
    ]


def test_builds_specimen_biology_and_exposure_matrix(measured, biology):
    biology_df = biology(
        *(("a", "body_length", length) for length in (18.0, 18.0, 24.0, -1.0)),
        ("a", "body_mass", 96.0),
        ("b", "age_years", 3.0),
        (None, "age_years", 3.0),
    )
    assert to_sorted_tuples(biology_df) == [
        approx(("a", 20, 96, None, 1.2)),
        ("b", None, None, 3, None),
    ]
    measurements_df = measured(
        build_value_records(1, 1, 4, specimen_id="a", is_censored=True),
        build_value_records(9, specimen_id="a", organ="Liver"),
        build_value_records(5, specimen_id="c", contaminant="CB28", unit=LIPID_UNIT),
        build_value_records(1),
    )
    matrix_df = summaries.exposure_matrix(
        express_on_weight_bases(measurements_df), biology_df
    )
    assert to_sorted_tuples(
        matrix_df, "specimen_id", "length_cm", "hg_wet", "pfos_wet", "cb28_lipid"
    ) == [
        ("a", 20, 2, None, None),
        ("c", None, None, None, 5),
    ]


def test_substance_group_sums_use_per_substance_means(measured):
    pcb_fields = {"sample_id": "s", "substance_group": "PCBs"}
    df = measured(
        build_value_records(4, -1, **pcb_fields, contaminant="CB28"),
        build_value_records(2, **pcb_fields, contaminant="CB28", is_censored=True),
        build_value_records(0.5, **pcb_fields, contaminant="CB33", is_censored=True),
        build_value_records(0, **pcb_fields, contaminant="CB28", unit=LIPID_UNIT),
        build_value_records(7, sample_id="s"),
    )
    assert to_sorted_tuples(summaries.substance_group_sums(df)) == [
        ("s", "Muscle", "PCBs", LIPID_UNIT, 1, 1, 0, 0),
        ("s", "Muscle", "PCBs", "ng.g-1.ww-1", 2, 1, 2, 3.5),
    ]


@pytest.mark.parametrize("max_rows", [100, 4])
def test_station_year_summary_is_identical_for_normal_and_oversized_groups(
    measured, max_rows
):
    df = measured(
        build_value_records(0, 1, 2, inf, sample_id="a")
        + build_value_records(8, 16, sample_id="b", is_censored=True),
        build_value_records(4)
        + build_value_records(-1, 0, year=2020)
        + build_value_records(1, station_name=None),
    )
    summary_df = summaries.station_year_summary(df, max_rows)
    assert to_sorted_tuples(summary_df, "year", *summary_df.columns[6:]) == [
        approx((2019, 6, 2, 2, 0, 3, 16, 4)),
        (2020, 2, 0, 0, -1, -0.5, 0, None),
    ]


def test_detection_rate_rollup_sums_result_counts_and_counts_distinct_stations(
    measured,
):
    df = measured(
        build_value_records(1, 1) + build_value_records(1, year=2020, is_censored=True),
        build_value_records(1, contaminant="Cd", station_name=None),
    )
    assert to_sorted_tuples(summaries.detection_rate_rollup(df)) == [
        ("all", None, None, None, 4, 3, 1, 0.75),
        ("contaminant", "Metals", "Cd", None, 1, 1, 0, 1),
        ("contaminant", "Metals", "Hg", None, 3, 2, 1, 2 / 3),
        ("group", "Metals", None, None, 4, 3, 1, 0.75),
        ("year", "Metals", "Cd", 2019, 1, 1, 0, 1),
        ("year", "Metals", "Hg", 2019, 2, 2, 1, 1),
        ("year", "Metals", "Hg", 2020, 1, 0, 1, 0),
    ]
    assert summaries.detection_rate_rollup(measured()).isEmpty()


def test_top_stations_breaks_ties_by_code_point(measured):
    tied_groups = [
        build_value_records(5, 5, 5, station_name=name) for name in "Åabcdefghi" + "Z"
    ]
    df = measured(
        *tied_groups,
        build_value_records(1, 6, 8, 9, station_name="top"),
        build_value_records(99, 99),
    )
    assert to_sorted_tuples(
        summaries.top_stations(df), "place", "station_name", "results", "median"
    ) == [
        (1, "top", 4, 6),
        *((rank, name, 3, 5) for rank, name in enumerate("Zabcdefgh", 2)),
    ]


def test_monitoring_runs_group_consecutive_years(measured):
    df = measured(
        *(
            build_value_records(1, year=year)
            for year in (2014, 2015, 2015, 2017, 2021, 2022)
        )
    )
    runs = to_sorted_tuples(
        trends.monitoring_runs(df), "first_year", "last_year", "results", "gap_before"
    )
    assert runs == [(2014, 2015, 3, None), (2017, 2017, 1, 1), (2021, 2022, 2, 3)]


def test_ties_do_not_contribute_to_kendall_s(measured):
    values_by_year = {2014: [1, 9], 2015: [3], 2016: [3], 2018: [2]}
    df = measured(
        *(
            build_value_records(*values, year=year)
            for year, values in values_by_year.items()
        )
    )
    # The six pairwise slopes are -1/2, -1/3, 0, 1/4, 1 and 2.
    assert to_sorted_tuples(
        trends.monotonic_trends(df), "years", "kendall_s", "sen_slope"
    ) == [(4, 1, 0)]
    assert trends.monotonic_trends(df.where("year > 2014")).isEmpty()


def test_log_linear_trend_weights_years_equally(measured):
    df = measured(
        build_value_records(0.5, 2, 0, year=2020),
        build_value_records(16, year=2021),
        build_value_records(4, year=2022),
    )
    # On a log2 scale the yearly means are 0, 4 and 2, giving slope 1 and residuals -1, 2 and -1.
    output_cols = ("years", "last_year", "yearly_factor", "fitted_level", "scatter")
    assert to_sorted_tuples(trends.log_linear_trends(df), *output_cols) == [
        approx((3, 2022, 2, 8, 2**6**0.5))
    ]


def test_compares_sheet_with_reference_site_perch_from_same_year(measured):
    sheet_df = measured(build_value_records(4, 8, 0), build_value_records(5, year=2020))
    service_df = measured(
        build_value_records(1, 2, laboratory="Reference"),
        build_value_records(50, laboratory="Impacted"),
        build_value_records(50, laboratory="Reference", species_en="eelpout"),
    )
    comparison_df = comparisons.compare_with_reference_sites(sheet_df, service_df)
    assert to_sorted_tuples(comparison_df, "year", *comparison_df.columns[5:]) == [
        (2019, 2, 6, 2, 1.5, 4),
        (2020, 1, 5, 0, None, None),
    ]


def test_enrichment_weights_stations_equally(measured):
    df = measured(
        build_value_records(1, 1, 1, laboratory="Reference"),
        build_value_records(4, laboratory="Reference", station_name="b"),
        build_value_records(3, 12, laboratory="Impacted")
        + build_value_records(7, laboratory="Impacted", organ="Liver"),
    )
    output_cols = ("organ", "site_type", "stations", "geometric_mean", "enrichment")
    assert to_sorted_tuples(comparisons.site_type_enrichment(df), *output_cols) == [
        approx(("Liver", "Impacted", 1, 7, None)),
        approx(("Muscle", "Impacted", 1, 6, 3)),
        approx(("Muscle", "Reference", 2, 2, 1)),
    ]


def test_grid_cell_lower_bounds_are_inclusive(measured):
    df = measured(
        build_value_records(1, 4, 0, latitude=59.25, longitude=18.0),
        build_value_records(16, latitude=59.49, longitude=18.49, station_name="b"),
        build_value_records(3, latitude=59.24, longitude=-0.1)
        + build_value_records(3, latitude=nan, longitude=18.0),
    )
    grid_df = geography.grid_cell_concentrations(df)
    assert to_sorted_tuples(grid_df, "cell_row", "cell_col", *grid_df.columns[6:]) == [
        approx((236, -1, 1, 1, 3, 3)),
        approx((237, 36, 3, 2, 4, 16)),
    ]


def test_tissue_factors_require_three_quantified_pairs(spark):
    common_fields = {
        "art": "Abborre",
        "substance_group": "PFAS",
        "enhet": "ug.kg-1.vv-1",
    }
    rows = [
        common_fields
        | {
            "contaminant": contaminant,
            "specimen_id": specimen_id,
            "organ": organ,
            "value": value,
        }
        for contaminant in ("PFOS", "PFOA")
        for specimen_id, liver_value in (("a", 4.0), ("b", 8.0), ("c", 16.0))
        for organ, value in (("MUSKEL", 1.0), ("MUSKEL", 4.0), ("LEVER", liver_value))
    ]
    rows[-1]["matvstd"] = "q"
    factors_df = adjustments.fit_tissue_factors(
        builders.table(spark, schemas.RESULTS, rows)
    )
    assert to_sorted_tuples(factors_df) == [approx(("Abborre", "PFOS", 3, 4, 2))]


def test_mercury_is_adjusted_only_where_lengths_differ(measured, biology):
    biology_df = biology(
        *(
            (specimen_id, "body_length", cm)
            for specimen_id, cm in zip("abc", (10.0, 40.0, 25.0))
        )
    )
    measurements_df = measured(
        build_value_records(0.5, 2, specimen_id="a")
        + build_value_records(99, specimen_id="a", is_censored=True),
        build_value_records(16, specimen_id="b")
        + build_value_records(3, specimen_id="c", species_en="eelpout"),
    )
    assert to_sorted_tuples(
        adjustments.length_adjusted_mercury(
            express_on_weight_bases(measurements_df), biology_df
        )
    ) == [
        approx(("eelpout", "c", 25, 3, None, None)),
        approx(("perch", "a", 10, 1, 2, 4)),
        approx(("perch", "b", 40, 16, 2, 4)),
    ]


def test_body_condition_regression_controls_for_station_year(measured, biology):
    specimens = {
        "a": (1, 0.0, 2019),
        "b": (2, 0.4, 2019),
        "c": (4, 0.2, 2019),
        "d": (64, -1.0, 2020),
    }
    biology_df = biology(
        *((specimen_id, "body_length", 10.0) for specimen_id in specimens),
        *(
            (specimen_id, "body_mass", 10 * math.exp(log_condition))
            for specimen_id, (_, log_condition, _) in specimens.items()
        ),
    )
    measurements_df = measured(
        *(
            build_value_records(value, specimen_id=specimen_id, year=year)
            for specimen_id, (value, _, year) in specimens.items()
        ),
        *(
            build_value_records(5, specimen_id=specimen_id, contaminant="Cd")
            for specimen_id in "abc"
        ),
    )
    # The slope is 0.1 with residuals -0.1, 0.2 and -0.1; the single 2020 specimen has no effect.
    margin = 2 * math.sqrt(0.06 / 2)
    assert to_sorted_tuples(
        condition_on_exposure(express_on_weight_bases(measurements_df), biology_df)
    ) == [
        ("perch", "Muscle", "Cd", 3, 1, None, None, None),
        approx(
            (
                "perch",
                "Muscle",
                "Hg",
                4,
                2,
                *(math.exp(0.1 + k * margin) for k in (0, -1, 1)),
            )
        ),
    ]
