"""Tests for the two harmonisation plans, using hand-calculated expected results."""

from dataclasses import replace
from math import inf, nan

import pytest

from brackish import schemas
from brackish.operators.columns import SchemaError
from brackish.plans.observations import harmonise_observations
from brackish.plans.sheet import harmonise_sheet
from brackish.settings import Conventions, Scope, SheetScope
from brackish.sources.sheet_layout import SheetLayout
from tests import builders
from tests.compare import to_sorted_tuples

FAT_FIELDS = {"ntlkemiparameterid": "CH12/68"}


@pytest.fixture
def long(spark):
    def run(*overrides, factors=builders.FACTORS, lookup=builders.LOOKUP, **options):
        reference_dfs = builders.lookup(spark, lookup), builders.factors(spark, factors)
        return harmonise_observations(
            builders.observations(spark, *overrides), *reference_dfs, **options
        )

    return run


@pytest.fixture
def wide(spark):
    """Harmonise samples given as (station, fat, readings...) under the given analyte headings."""

    def run(analytes, *samples, **options):
        sample_headings = [
            "Lokal",
            "År",
            "Antal fiskar i poolat prov",
            "Fetthalt muskel %",
        ]
        layout = replace(
            SheetLayout.from_headings(sample_headings + analytes), text_positions=(1,)
        )
        records = [
            dict(zip(layout.names, (station, 2015.0, 3.0, *cells)), row_id=row_id)
            for row_id, (station, *cells) in enumerate(samples)
        ]
        sheet_df = builders.table(
            spark, schemas.struct(layout.schema, row_id=schemas.LONG), records
        )
        scope = SheetScope(analyte_ranges=((analytes[0], analytes[-1]),))
        reference_dfs = builders.lookup(spark), builders.factors(spark)
        return harmonise_sheet(sheet_df, layout, *reference_dfs, scope, **options)

    return run


def test_harmonised_observation_has_expected_schema_and_values(long):
    result_df = long(
        {"kon": "F", "antal": 12, "matvstd": "q", "matosakerhet": 0.5}, FAT_FIELDS
    )
    assert result_df.dtypes == [
        (field.name, field.dataType.simpleString()) for field in schemas.MEASUREMENTS
    ]
    (row,) = result_df.collect()
    assert row[:7] == ("fish", "sample", 2019, "08", "05", row.date, "Autumn")
    assert row[7:11] == (
        "Viken",
        None,
        pytest.approx(59.33023123),
        pytest.approx(18.05918974),
    )
    assert row[11:18] == (
        "Point source",
        "Perca fluviatilis",
        "perch",
        "Fish",
        "Female",
        "Muscle",
        12,
    )
    assert row[18:24] == ("Hg", "CH/hg", "Metals", "7439-97-6", 2.0, "ng.g-1.ww-1")
    assert row[24:] == (0.5, "<LOQ", True, 2.0, None)


def test_filters_out_excluded_and_null_purposes(long):
    purposes = [
        {"provtagningssyfte": p, "provkodoriginal": p} for p in ("RMO", "KO", None)
    ]
    assert to_sorted_tuples(long(*purposes), "specimen_id") == [("RMO",)]
    unfiltered_df = long(*purposes, scope=Scope(excluded_purposes=()))
    assert to_sorted_tuples(unfiltered_df, "specimen_id") == [("KO",), ("RMO",)]


def test_scope_is_configurable(long):
    pike = {
        "art": "Gadda",
        "provplatsmiljo": "SJO",
        "provtagningsdatum": "1999-12-31T23:00",
    }
    scope = Scope(species=("Gadda",), habitat="SJO", first_year=1999, last_year=1999)
    assert to_sorted_tuples(long({}, pike, scope=scope), "year", "species") == [
        (1999, None)
    ]


@pytest.mark.parametrize(
    "wrong", [{"species": "Abborre"}, {"species": ()}, {"first_year": 2030}]
)
def test_rejects_invalid_scope(wrong):
    with pytest.raises(ValueError):
        Scope(**wrong)


def test_sample_and_station_joins_are_null_safe_by_default(long):
    null_keys = {"rapportkodlabb": None, "provplatsnamn": None}
    overrides = [
        null_keys,
        null_keys | FAT_FIELDS,
        null_keys | FAT_FIELDS | {"matvardetal": 4.0},
    ]
    columns = ("fat_percentage", "latitude")
    assert to_sorted_tuples(long(*overrides), *columns) == [
        (3.0, pytest.approx(59.33023123))
    ]
    unmatched_df = long(*overrides, conventions=Conventions(match_null_keys=False))
    assert to_sorted_tuples(unmatched_df, *columns) == [(None, None)]


def test_muscle_pfas_require_species_and_perch_factors(long):
    overrides = [
        {"ntlkemiparameterid": code, "art": species, "matosakerhet": 0.5}
        for code in ("CH/pfos", "CH/pfoa", "CH/pfna")
        for species in ("Abborre", "Tanglake")
    ]
    result_df = long(*overrides, {"ntlkemiparameterid": "CH/pfna", "organ": "LEVER"})
    assert to_sorted_tuples(
        result_df, "contaminant", "species_en", "organ", "value", "uncertainty"
    ) == [
        ("PFNA", "perch", "Liver", 2.0, None),
        ("PFOA", "perch", "Liver", 8.0, 0.5),
        ("PFOS", "eelpout", "Liver", 16.0, 0.5),
        ("PFOS", "perch", "Liver", 32.0, 0.5),
    ]


def test_duplicate_reference_rows_fan_out_in_joins(long):
    factors = [("Hg", 2.0, None), ("Hg", 3.0, None), ("Hg", nan, None)]
    lookup = [builders.LOOKUP[0]] * 2 + [
        ("CH/hg", None, "Metals", ""),
        ("CH/hg", "Hg", None, ""),
    ]
    assert (
        to_sorted_tuples(long({}, factors=factors, lookup=lookup), "value")
        == [(2.0,)] * 4
    )


def test_station_coordinates_average_distinct_positions_across_purposes(long):
    position = {"provplatsnamn": "Sa1", "e": 500000.0, "n": 6500000.0}
    other_position = position | {"n": 0.0, "provtagningssyfte": "NMO"}
    result_df = long(
        position,
        position,
        position | {"n": None},
        other_position,
        position | {"n": 1.0, "media": "Sediment"},
    )
    midpoint = ("Oxelosund_Sa1", pytest.approx(58.64029694 / 2), 15.0)
    assert (
        to_sorted_tuples(result_df, "station_name", "latitude", "longitude")
        == [midpoint] * 3
    )


def test_keeps_unknown_units_and_drops_missing_values(long):
    overrides = [
        {"matvardetal": value, "enhet": "ug.kg-1.tv-1"}
        for value in (-1.0, inf, nan, None)
    ]
    assert to_sorted_tuples(long(*overrides), "value", "unit") == [
        (-1.0, None),
        (inf, None),
    ]


def test_schema_error_names_missing_column(spark):
    observations_df = builders.observations(spark, {}).drop("enhet")
    with pytest.raises(SchemaError, match="observations: enhet is missing"):
        harmonise_observations(
            observations_df, builders.lookup(spark), builders.factors(spark)
        )


def test_converts_wet_weight_pcbs_to_lipid_weight(wide):
    samples = [
        ("Strömmen", fat, value) for value, fat in [(2, 0.5), (2, 0), (0, 0), (2, None)]
    ]
    result_df = wide(["PCB28 µg/kg vv muskel"], *samples)
    assert to_sorted_tuples(result_df, "value", "unit") == [
        (400.0, "ng.g-1.lw-1"),
        (inf, "ng.g-1.lw-1"),
    ]


def test_analyte_pruning_uses_only_selected_stations(wide):
    analytes = ["PFOS µg/kg vv lever", "Kvicksilver (MB) ug/kg vv muskel"]
    result_df = wide(
        analytes,
        ("Strömmen", 1, -1, -1),
        ("Brunnsviken", 1, None, 0),
        ("Sjön", 1, 5, 5),
    )
    assert to_sorted_tuples(
        result_df, "specimen_id", "contaminant", "value", "is_censored", "unit"
    ) == [
        ("Brunnsviken_2015", "Hg", 0.0, True, None),
        ("Strömmen_2015", "Hg", 1.0, True, None),
    ]


def test_sheet_readings_use_perch_factor_and_known_contaminants(wide):
    analytes = [
        f"{name} µg/kg vv muskel"
        for name in ("PFOS (MB)", "PFNA", "Okänd", "SummaPCB7")
    ]
    result_df = wide(analytes, ("Strömmen", None, 2, 2, 2, 2))
    assert to_sorted_tuples(
        result_df, "species_en", "contaminant", "organ", "value", "number_individuals"
    ) == [("Perch", "PFOS", "Liver", 32.0, 3)]


def test_ordered_output_preserves_sheet_order_within_station(wide):
    analytes = ["PFOS µg/kg vv lever", "Hg µg/kg vv muskel"]
    samples = [("Strömmen", 1, 3, 4), ("Brunnsviken", 1, 1, 2), ("Strömmen", 1, 5, 6)]
    result_df = wide(analytes, *samples, order_by=["row_id"])
    assert [row.value for row in result_df.collect()] == [1, 2, 3, 4, 5, 6]
