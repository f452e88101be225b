"""Test the column functions against hand-computed expected values."""

from datetime import date
from math import inf, isnan, nan

import pytest
from pyspark.sql import functions as F

from brackish import schemas
from brackish.functions import dates, measures, names, numbers
from brackish.functions.recode import recode
from brackish.runtime import create_local_dataframe


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def check(request, spark, configure):
    """Assert that a function maps each key of ``cases`` to its value, with ANSI mode on and off."""
    configure({"spark.sql.ansi.enabled": request.param})

    def assert_cases(column_fn, cases: dict, data_type=schemas.TEXT):
        df = create_local_dataframe(
            spark, [(value,) for value in cases], schemas.struct(given=data_type)
        )
        results = [row[0] for row in df.select(column_fn("given")).collect()]
        assert dict(zip(cases, results)) == cases

    return assert_cases


def test_sampling_date_requires_valid_iso_date_prefix(check):
    expected_date = date(2019, 8, 5)
    valid = dict.fromkeys(
        ["2019-08-05", "2019-08-05Z", "2019-08-05T23:59:59+14:00"], expected_date
    )
    invalid = [
        None,
        "",
        "x",
        "2019-08",
        "2019-8-5",
        "2019-08-5T",
        " 2019-08-05",
        "2019-02-29",
    ]
    check(dates.sampling_date, valid | dict.fromkeys(invalid))


def test_season_is_null_in_early_july_unless_fix_is_enabled(check):
    seasons = {
        (2, 29): "Winter",
        (3, 1): "Spring",
        (6, 30): "Spring",
        (7, 1): None,
        (7, 9): None,
        (7, 10): "Spring",
        (7, 15): "Spring",
        (7, 16): "Autumn",
        (12, 31): "Autumn",
    }
    cases = {date(2020, *month_day): season for month_day, season in seasons.items()}
    check(dates.season, cases | {None: None}, schemas.DATE)
    fixed_cases = {day: season or "Spring" for day, season in cases.items()}
    check(lambda day: dates.season(day, fix_early_july=True), fixed_cases, schemas.DATE)


def test_serial_date_supports_spreadsheet_date_range(check):
    cases = {
        61.0: date(1900, 3, 1),
        43831.9: date(2020, 1, 1),
        2958465.0: date(9999, 12, 31),
    }
    check(
        dates.serial_date,
        cases | dict.fromkeys([60.9, 2958465.5, nan, inf, None]),
        schemas.NUMBER,
    )


def test_whole_number_truncates_and_returns_null_when_out_of_range(check):
    cases = {
        2015.9: 2015,
        -0.9: 0,
        2.0**31 - 0.5: 2**31 - 1,
        2.0**31: None,
        nan: None,
        -inf: None,
    }
    check(numbers.whole_number, cases, schemas.NUMBER)


def test_numeric_predicates_handle_nan_and_infinity(check):
    check(
        numbers.has_number,
        {1.0: True, inf: True, nan: False, None: False},
        schemas.NUMBER,
    )
    check(
        numbers.is_finite,
        {-1.0: True, -inf: False, nan: False, None: None},
        schemas.NUMBER,
    )
    check(
        numbers.is_positive,
        {1.0: True, 0.0: False, inf: False, nan: False},
        schemas.NUMBER,
    )


def test_parse_number_accepts_only_decimal_strings(check):
    invalid = ["<0,05", "0,25", "NaN", "inf", "1d", "0x1p3", "1 000", "1\n", "", "."]
    check(
        numbers.parse_number,
        {"-.5": -0.5, "+3.": 3.0, "1e2": 100.0} | dict.fromkeys(invalid),
    )


def test_per_lipid_weight_returns_infinity_or_nan_for_zero_fat(spark):
    cases = [(2.0, 0.5), (2.0, 0.0), (2.0, -0.0), (2.0, None), (0.0, 0.0)]
    df = create_local_dataframe(
        spark, cases, schemas.struct(value=schemas.NUMBER, fat=schemas.NUMBER)
    )
    *results, zero_over_zero = (
        row[0] for row in df.select(measures.per_lipid_weight("value", "fat")).collect()
    )
    assert results == [400.0, inf, inf, None]
    assert isnan(zero_over_zero)


def test_recode_matches_exactly_and_handles_special_characters(check):
    mapping = {"it's": 'a "term" \\', "U": None, "${x}": "kept"}
    check(lambda code: recode(code, mapping), mapping | {"IT'S": None, None: None})
    check(
        lambda code: recode(code, {"a": "b"}, keep_unknown=True),
        {"a": "b", "a ": "a ", None: None},
    )


def test_qualifiers_map_to_limit_labels_and_censoring_flags(check):
    labels = {
        None: ">LOQ",
        "q": "<LOQ",
        "b": "<LOD",
        "Ja": ">LOD, <LOQ",
        "": None,
        "Q": None,
    }
    check(measures.limit_label, labels)
    check(measures.is_censored, {code: code in ("q", "b", "Ja") for code in labels})


def test_parse_header_splits_from_the_right(check):
    cases = {
        "PCB 28 ng/g lipid muskel": ("PCB 28", "ng/g", "lipid", "muskel"),
        " PFOS µg/kg  vv\tlever ": ("PFOS", "µg/kg", "vv", "lever"),
        "PFOS μg/kg vv lever": ("PFOS μg/kg vv lever", None, "vv", "lever"),
        "ng/g vv muskel": ("ng/g vv muskel", None, "vv", "muskel"),
        "Fetthalt lever %": ("Fetthalt lever %", None, "lever", "%"),
        "Lokal": ("Lokal", None, None, "Lokal"),
        "": ("", None, None, None),
    }
    check(lambda heading: F.struct(*names.parse_header(heading).values()), cases)


def test_analyte_names_are_normalized_to_lookup_spelling(check):
    cases = {
        "PBDE-209*": "BDE209",
        "pcb 28": "CB28",
        "PCBSUM": "PCBSUM",
        "Kvicksilver (MB)": "Hg",
        "PFOS (MB)": "PFOS",
        "h-g": "Hg",
        "Cd": "CD",
        "Okänd": "OKÄND",
    }
    check(names.lookup_spelling, cases)


def test_specimen_key_uses_na_for_missing_year(check):
    cases = {2015.0: "Strömmen_2015", None: "Strömmen_NA", nan: "Strömmen_NA"}
    check(
        lambda year: names.specimen_key(F.lit("Strömmen"), year), cases, schemas.NUMBER
    )


def test_cas_number_validation(check):
    cases = {"7439-97-6": "valid", "50-00-0": "valid", "7439-97-5": "bad_check_digit"}
    cases |= dict.fromkeys([None, "", "-"], "missing")
    cases |= dict.fromkeys(
        ["7439-97-6 ", "7439-97-6\n", "2031-04-06", "5-00-5"], "free_text"
    )
    check(names.cas_status, cases)
