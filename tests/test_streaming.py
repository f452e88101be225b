"""Test each streaming job with out-of-order micro-batches and one injected failure.

The failure occurs at the worst point: after a batch is written but before Spark commits it to the
checkpoint. After a restart, the output must still match the result for the full input table.
"""

from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from brackish import schemas
from brackish.archive import Archive
from brackish.settings import SheetScope
from brackish.sources.sheet_layout import SheetLayout
from brackish.streaming import queries
from brackish.streaming.base import read_stream
from brackish.streaming.deliveries import FeatureSightings, WorkbookReadings
from brackish.streaming.measurements import PublishedMeasurements
from brackish.streaming.results import CurrentResults, LipidNormalisation, WeeklyIntake
from tests import builders, plain_readers
from tests.compare import assert_same_rows, run_sql, run_statement, to_sorted_tuples

NUM_BATCHES = 3


@pytest.fixture
def archive(spark, odd_dir):
    return Archive(spark, odd_dir)


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "job")


@pytest.fixture
def feed(spark, archive, tmp_path):
    def run_with_restart(
        create_job, table_name="observations", schema=schemas.OBSERVATIONS
    ):
        landing_dir = tmp_path / "landing"
        landing_dir.mkdir()
        source_table = pq.read_table(archive.path(table_name))
        for part in range(NUM_BATCHES):
            pq.write_table(
                source_table[part::NUM_BATCHES], landing_dir / f"part-{part}.parquet"
            )
        stream_df = read_stream(spark, str(landing_dir), schema, max_files=1)

        failing_job = create_job()
        process_batch = failing_job.absorb

        def process_batch_then_fail(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            assert batch_id == 0, "planned death"

        failing_job.absorb = process_batch_then_fail
        with pytest.raises(StreamingQueryException, match="planned death"):
            failing_job.catch_up(stream_df)

        restarted_job = create_job()
        query = restarted_job.start(stream_df, availableNow=True)
        query.awaitTermination()
        assert [progress.batchId for progress in query.recentProgress] == [1, 2]
        return restarted_job

    return run_with_restart


def test_published_measurements(spark, archive, folder, feed):
    job = feed(
        lambda: PublishedMeasurements(
            spark, folder, archive.lookup, archive.tissue_factors
        )
    )
    expected = run_statement("harmonise_observations", archive.folder)
    assert_same_rows(job.read(), expected)
    assert len(job.compact()) == 4 * (NUM_BATCHES - 1)
    assert_same_rows(job.read(), expected)


def test_current_results(spark, archive, folder, feed):
    job = feed(lambda: CurrentResults(spark, folder))
    assert_same_rows(
        job.read(), run_statement("stream_current_results", archive.folder)
    )


def test_weekly_intake(spark, archive, folder, feed):
    job = feed(lambda: WeeklyIntake(spark, folder, archive.lookup))
    assert_same_rows(job.read(), run_statement("stream_weekly_intake", archive.folder))


def test_lipid_normalisation(spark, archive, folder, feed):
    job = feed(lambda: LipidNormalisation(spark, folder, archive.lookup))
    assert_same_rows(
        job.read(), run_statement("stream_lipid_normalisation", archive.folder)
    )


def test_feature_sightings(spark, archive, folder, feed):
    job = feed(
        lambda: FeatureSightings(spark, folder), "feature_pages", schemas.FEATURE_PAGES
    )
    assert_same_rows(job.read(), run_statement("stream_feature_pages", archive.folder))
    valid_page_count = run_statement("good_pages", archive.folder).num_rows
    assert (
        job.quarantine.read().count()
        == archive.feature_pages.count() - valid_page_count
    )


def test_workbook_readings(spark, archive, folder, feed):
    sheet = plain_readers.read_workbooks_as_sheet(archive.folder)
    expected = run_sql(
        "SELECT workbook_id, sheet_row, readings.* EXCLUDE row_id "
        "FROM readings JOIN sheet USING (row_id)",
        archive.folder,
        readings=run_statement(
            "unpivot_sheet_readings", archive.folder, fish_sheet=sheet
        ),
        sheet=sheet,
    )
    job = feed(
        lambda: WorkbookReadings(spark, folder, archive.sheet_layout),
        "workbooks",
        schemas.WORKBOOKS,
    )
    assert_same_rows(job.read(), expected)
    assert_same_rows(queries.stream_workbook_readings(spark, archive.folder), expected)
    reasons = {reason for (reason,) in to_sorted_tuples(job.rejected.read(), "reason")}
    assert reasons == {"unreadable", "no_sheet", "bad_header"}


def test_analyte_is_excluded_until_first_detection(spark, tmp_path, folder):
    headings = (
        "Lokal",
        "År",
        "Antal fiskar i poolat prov",
        "Fetthalt muskel %",
        "A",
        "B",
    )
    layout = SheetLayout(
        (*schemas.SHEET_SAMPLE.names, "a", "b"), headings, text_positions=(1,)
    )
    scope = SheetScope(sheet_name="data", analyte_ranges=(("A", "B"),))
    job = WorkbookReadings(spark, folder, layout, scope)

    def ingest_workbook(station, *readings):
        content = builders.xlsx({"data": [headings, [station, 2020, 1, 1, *readings]]})
        builders.workbooks(spark, content).write.parquet(
            f"{tmp_path}/landing", mode="append"
        )
        stream_df = read_stream(spark, f"{tmp_path}/landing", schemas.WORKBOOKS)
        return to_sorted_tuples(job.catch_up(stream_df), "sheet_column", "value")

    assert ingest_workbook("Strömmen", 1, -2) == [("a", 1.0)]
    assert ingest_workbook("Elsewhere", 3, 4) == [("a", 1.0)]
    assert ingest_workbook("Brunnsviken", -5, 0) == [
        ("a", 1.0),
        ("a", 5.0),
        ("b", 0.0),
        ("b", 2.0),
    ]


def test_deduplicates_and_joins_against_earlier_batches(spark, tmp_path):
    later_timestamp = builders.BASE_TIMESTAMP + timedelta(days=90)
    result_record = {"feature_id": "result", "ntlkemiparameterid": "CH/cb28"}
    fat_record = {
        "feature_id": "fat",
        "ntlkemiparameterid": "CH12/68",
        "reported_at": later_timestamp,
    }
    current_job = CurrentResults(spark, f"{tmp_path}/current")
    lipid_job = LipidNormalisation(spark, f"{tmp_path}/lipid", builders.lookup(spark))
    for batch_id, records in enumerate(
        [[result_record], [], [fat_record], [result_record]]
    ):
        for job in (current_job, lipid_job):
            job.absorb(job.prepare(builders.observations(spark, *records)), batch_id)
    assert to_sorted_tuples(current_job.read(), "feature_id", "versions") == [
        ("fat", 1),
        ("result", 1),
    ]
    assert to_sorted_tuples(lipid_job.read(), "feature_id", "fat_feature_id") == [
        ("result", "fat")
    ]


def test_fat_readings_join_within_ninety_days_inclusive(spark, folder, configure):
    configure({"spark.sql.session.timeZone": "Europe/Helsinki"})
    max_gap = timedelta(days=90)
    epsilon = timedelta(microseconds=1)
    fat_records = [
        {"ntlkemiparameterid": "CH12/68", "reported_at": builders.BASE_TIMESTAMP + gap}
        for gap in (max_gap, -max_gap, max_gap + epsilon, -max_gap - epsilon)
    ]
    job = LipidNormalisation(spark, folder, builders.lookup(spark))
    job.absorb(
        job.prepare(
            builders.observations(
                spark, {"ntlkemiparameterid": "CH/cb28"}, *fat_records
            )
        ),
        0,
    )
    assert to_sorted_tuples(job.read(), "fat_feature_id", "ng_g_lipid") == [
        ("f1", 100.0),
        ("f2", 100.0),
    ]
