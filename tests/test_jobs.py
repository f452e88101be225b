"""Tests for batch jobs: results on the edge-case tables, failure recovery and idempotency."""

from collections import Counter
from datetime import datetime

import pyarrow as pa
import pytest

from brackish import schemas
from brackish.jobs import queries
from brackish.jobs.backfill import backfill, get_completed_years
from brackish.jobs.feature_store import FeatureStore
from brackish.jobs.releases import ReleaseStore, publish_update
from brackish.jobs.revisions import Edition, restate
from brackish.jobs.workbook_loading import WorkbookLoader
from brackish.plans.observations import harmonise_observations
from brackish.settings import Scope
from brackish.sinks.measurements import MeasurementTable
from brackish.sources.sheet_layout import SheetLayout
from brackish.statements import with_dependencies
from tests import builders, plain_readers
from tests.compare import assert_same_rows, run_sql, run_statement, to_sorted_tuples


class SimulatedCrash(Exception):
    """Simulates an application crash at the point where it is raised."""


def stop(*_):
    raise SimulatedCrash


@pytest.fixture
def newest_editions(odd_dir):
    return {
        "contaminants": plain_readers.newest(
            plain_readers.read_lookup_editions(odd_dir)
        ),
        "tissue_factors": plain_readers.newest(
            plain_readers.read_factor_editions(odd_dir)
        ),
    }


def test_download_job_matches_reference_sql(spark, odd_dir, newest_editions):
    features = run_statement("scan_paged_features", odd_dir)
    expected = run_statement(
        "harmonise_observations", odd_dir, observations=features, **newest_editions
    )
    assert_same_rows(queries.harmonise_feature_pages(spark, odd_dir), expected)


def test_workbook_job_matches_reference_sql(spark, odd_dir, newest_editions):
    sheet = plain_readers.read_workbooks_as_sheet(odd_dir)
    expected = run_statement(
        "harmonise_wide_sheet", odd_dir, fish_sheet=sheet, **newest_editions
    )
    assert_same_rows(queries.harmonise_workbooks(spark, odd_dir), expected)


def test_restatement_matches_full_recompute(spark, odd_dir, newest_editions):
    expected = run_statement("harmonise_observations", odd_dir, **newest_editions)
    assert_same_rows(queries.restate_with_new_editions(spark, odd_dir), expected)


def test_refresh_replaces_only_recent_years(spark, odd_dir):
    def harmonise_where(condition: str) -> pa.Table:
        sql = "-- uses: dated_observations\n"
        sql += f"SELECT * EXCLUDE (sampling_date) FROM dated_observations WHERE {condition}"
        observations = run_sql(with_dependencies(sql), odd_dir)
        return run_statement(
            "harmonise_observations", odd_dir, observations=observations
        )

    expected = run_sql(
        "FROM early WHERE year < 2022 UNION ALL FROM recent",
        odd_dir,
        early=harmonise_where("year(reported_at) < 2024"),
        recent=harmonise_where("year(sampling_date) >= 2022"),
    )
    assert_same_rows(queries.refresh_year_range(spark, odd_dir), expected)


def test_workbooks_load_incrementally_over_two_runs(spark, odd_dir):
    row_counts = Counter(
        plain_readers.read_workbook_samples(odd_dir)["workbook_id"].to_pylist()
    )
    workbooks = plain_readers.records(odd_dir, "workbooks")
    expected, seen = [], set()
    for workbook in sorted(
        workbooks, key=lambda row: (row["received_at"], row["workbook_id"])
    ):
        outcome = "duplicate" if workbook["file_bytes"] in seen else "loaded"
        if plain_readers.get_workbook_status(odd_dir, workbook["file_bytes"]) != "ok":
            outcome = "rejected"
        seen.add(workbook["file_bytes"])
        run_no = 1 if workbook["received_at"] < datetime(2025, 1, 1) else 2
        loaded_count = row_counts[workbook["workbook_id"]] if outcome == "loaded" else 0
        expected.append((workbook["workbook_id"], run_no, outcome, loaded_count))
    assert to_sorted_tuples(queries.resume_workbook_loading(spark, odd_dir)) == sorted(
        expected
    )


@pytest.fixture
def history(spark):
    return builders.observations(
        spark,
        {"provtagningsdatum": "2014-05-01"},
        {
            "provtagningsdatum": "2016-05-01",
            "ntlkemiparameterid": "CH/pfos",
            "e": 600000.0,
        },
        {"provtagningsdatum": "2016-05-01", "ntlkemiparameterid": "CH12/68"},
        {"provtagningsdatum": "2016-05-01"},
        {"provtagningsdatum": "2017-05-01", "ntlkemiparameterid": "CH/cb28"},
        {"provtagningsdatum": "2018-05-01", "ntlkemiparameterid": "CH/new"},
    )


@pytest.fixture
def edition(spark):
    return Edition(builders.lookup(spark), builders.factors(spark))


def recompute_measurements(observations, reference_data):
    return harmonise_observations(
        observations, reference_data.lookup, reference_data.tissue_factors
    )


def test_restate_inserts_updates_and_deletes_idempotently(
    spark, tmp_path, history, edition
):
    lookup_rows = [row for row in builders.LOOKUP if row[1] != "CB28"] + [
        ("CH/new", "Cd", "Metals", "")
    ]
    factors = [("PFOS", 10.0, 8.0), *builders.FACTORS[1:]]
    new_edition = Edition(
        builders.lookup(spark, lookup_rows), builders.factors(spark, factors)
    )
    table = MeasurementTable(spark, str(tmp_path))
    table.write(recompute_measurements(history, edition))
    unaffected_files = set((tmp_path / "year=2014").iterdir())

    for _ in range(2):
        changes = restate(table, history, edition, new_edition)
        assert_same_rows(table.read(), recompute_measurements(history, new_edition))
    assert to_sorted_tuples(changes) == [
        ("CH/cb28", "CB28", "lookup"),
        ("CH/new", "Cd", "lookup"),
        ("CH/pfos", "PFOS", "factor"),
    ]
    assert set((tmp_path / "year=2014").iterdir()) == unaffected_files
    assert restate(table, history, new_edition, new_edition).count() == 0


def test_removing_fat_code_restates_all_rows(spark, tmp_path, history, edition):
    new_edition = Edition(
        edition.lookup.where("unik_parameterkod != 'CH12/68'"), edition.tissue_factors
    )
    table = MeasurementTable(spark, str(tmp_path))
    table.write(recompute_measurements(history, edition))
    restate(table, history, edition, new_edition)
    assert_same_rows(table.read(), recompute_measurements(history, new_edition))


def test_backfill_publishes_only_complete_years_and_resumes(
    spark, tmp_path, history, edition
):
    table = MeasurementTable(spark, str(tmp_path))
    scope = Scope(last_year=2018)
    first_run_years = backfill(
        table, history, edition, scope, should_stop=lambda year: year == 2016
    )
    assert first_run_years == [2014, 2015]
    assert list(tmp_path.glob("_staging/**/year=2016/part-*"))
    assert to_sorted_tuples(spark.read.parquet(str(tmp_path)), "year") == [(2014,)]
    committed_files = set((tmp_path / "year=2014").iterdir())

    assert backfill(table, history, edition, scope, years_per_scan=2) == [
        2016,
        2017,
        2018,
    ]
    assert get_completed_years(table) == {2014: 1, 2015: 1, 2016: 2, 2017: 2, 2018: 2}
    assert set((tmp_path / "year=2014").iterdir()) == committed_files
    assert_same_rows(table.read(), recompute_measurements(history, edition))
    assert backfill(table, history, edition, scope) == []

    table.replace_years(table.read(), [2017])
    assert backfill(table, history, edition, scope) == []


def test_feature_store_merge_recovers_from_failure_and_is_idempotent(
    spark, tmp_path, monkeypatch
):
    store = FeatureStore(spark, str(tmp_path))
    store.initialise(
        builders.observations(spark, {}, {"matosakerhet": float("nan")}, {})
    )
    download_schema = schemas.struct(
        schemas.FEATURES,
        fetched_at=schemas.TIMESTAMP_NTZ,
        page_id=schemas.LONG,
        feature_no=schemas.INT,
    )
    downloaded = builders.observation_records(
        {"matvardetal": None, "feature_no": 1},
        {},
        {"feature_id": "f0", "feature_no": 0},
        {"feature_id": "new"},
        {"feature_id": None},
    )
    features = builders.table(spark, download_schema, downloaded)

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(store.table, "write", stop)
        store.merge(features)
    assert to_sorted_tuples(store.read(), "action") == [("untouched",)] * 3

    store.merge(features)
    merged = to_sorted_tuples(store.read().drop("action"))
    assert to_sorted_tuples(store.read(), "feature_id", "action", "matvardetal") == [
        ("f0", "updated", None),
        ("f1", "unchanged", 2.0),
        ("f2", "untouched", 2.0),
        ("new", "inserted", 2.0),
    ]
    assert spark.read.parquet(f"{tmp_path}/without_id").count() == 1
    store.merge(features)
    assert to_sorted_tuples(store.read().drop("action")) == merged


def test_crash_before_ledger_write_does_not_duplicate_samples(
    spark, tmp_path, monkeypatch
):
    layout = SheetLayout(("lokal",), ("Lokal",))
    xlsx_a, xlsx_b = (
        builders.xlsx({"data": [["Lokal"], [name]]}) for name in ("a", "b")
    )
    workbooks = builders.workbooks(spark, xlsx_a, b"no workbook", xlsx_b, xlsx_a)
    loader = WorkbookLoader(spark, str(tmp_path), layout, "data")
    loader.load(workbooks.where("workbook_id <= 2"))

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(loader.ledger, "write", stop)
        loader.load(workbooks)
    assert to_sorted_tuples(loader.samples(), "lokal") == [("a",)]

    for _ in range(2):
        loader.load(workbooks)
        assert to_sorted_tuples(loader.summary()) == [
            (1, 1, "loaded", 1),
            (2, 1, "rejected", 0),
            (3, 2, "loaded", 1),
            (4, 2, "duplicate", 0),
        ]
    assert loader.ledger.batches() == loader.sample_table.batches() == [1, 2]
    assert to_sorted_tuples(loader.rejected()) == [(2, "delivery-2.xlsx", "unreadable")]


def test_release_reports_changes_and_is_published_atomically(
    spark, tmp_path, edition, monkeypatch
):
    fat_record = {"ntlkemiparameterid": "CH12/68", "rapportkodlabb": "fatty"}
    existing = builders.observations(
        spark, {}, {}, {}, {"rapportkodlabb": "fatty"}, fat_record
    )
    download_schema = schemas.struct(
        schemas.FEATURES,
        fetched_at=schemas.TIMESTAMP_NTZ,
        page_id=schemas.LONG,
        feature_no=schemas.INT,
    )
    downloaded = builders.observation_records(
        {"matvardetal": float("inf"), "kon": "F"},
        {"matvardetal": None},
        {"matvardetal": 2.0 + 1e-12},
        {"feature_id": "new"},
        fat_record | {"matvardetal": 3.0},
    )
    update_args = (
        str(tmp_path),
        existing,
        builders.table(spark, download_schema, downloaded),
        edition,
    )
    releases = ReleaseStore(spark, str(tmp_path))

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr("brackish.jobs.releases.release_changes", stop)
        publish_update(*update_args)
    assert releases.current() == 1

    assert to_sorted_tuples(publish_update(*update_args)) == [
        ("f0", "revised", 1, 1, "sex,value"),
        ("f1", "withdrawn", 1, 0, None),
        ("f3", "indirect", 1, 1, "fat_percentage"),
        ("new", "added", 0, 1, None),
    ]
    assert releases.current() == 2
    assert to_sorted_tuples(releases.read(1), "feature_id", "value") == [
        (f"f{i}", 2.0) for i in range(4)
    ]


def test_release_changes_match_reference_diff(spark, odd_dir):
    def get_feature_ranges(features_sql: str) -> dict[str, dict]:
        features = run_sql(with_dependencies(features_sql), odd_dir)
        rows = run_statement("converted_observations", odd_dir, observations=features)
        range_exprs = ", ".join(
            f"[min({name}), max({name})] AS {name}" for name in columns
        )
        sql = f"SELECT feature_id, count(*) AS n, {range_exprs} FROM rows GROUP BY ALL"
        return {
            row["feature_id"]: row
            for row in run_sql(sql, odd_dir, rows=rows).to_pylist()
        }

    def is_same_range(old: list, new: list) -> bool:
        is_float = isinstance(old[0], float) and isinstance(new[0], float)
        return old == (
            pytest.approx(new, rel=1e-9, abs=0, nan_ok=True) if is_float else new
        )

    columns = [name for name in schemas.MEASUREMENTS.names if name != "class"]
    before = get_feature_ranges(
        "SELECT DISTINCT ON (feature_id) * FROM observations ORDER BY 1, 2 DESC"
    )
    after = get_feature_ranges(
        "-- uses: upsert_downloaded_features\n"
        "SELECT *, NULL::timestamp AS reported_at FROM upsert_downloaded_features"
    )
    merged = run_statement("upsert_downloaded_features", odd_dir).to_pylist()
    updated_ids = {row["feature_id"] for row in merged if row["action"] == "updated"}

    expected = [
        (key, "added", 0, after[key]["n"], None) for key in after.keys() - before
    ]
    expected += [
        (key, "withdrawn", before[key]["n"], 0, None) for key in before.keys() - after
    ]
    for key in before.keys() & after:
        old, new = before[key], after[key]
        if changed_columns := [
            name for name in columns if not is_same_range(old[name], new[name])
        ]:
            change_type = "revised" if key in updated_ids else "indirect"
            expected.append(
                (key, change_type, old["n"], new["n"], ",".join(changed_columns))
            )
    assert to_sorted_tuples(queries.publish_release_changes(spark, odd_dir)) == sorted(
        expected
    )
