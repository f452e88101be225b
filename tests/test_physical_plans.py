"""Tests for the physical plan properties that determine how queries scale on a cluster."""

import re

import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from brackish import catalogue, schemas
from brackish.archive import Archive
from brackish.operators.joins import join_attributes, broadcast_if_small
from brackish.plans.observations import harmonise_observations
from brackish.sources import pages
from brackish.streaming.base import read_stream

NO_AUTOMATIC_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

# Scale the adaptive query execution (AQE) size thresholds down to fit the test tables.
LARGE_DATA_CONF = NO_AUTOMATIC_BROADCAST | {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.shuffle.partitions": "32",
}


def get_final_plan(df: DataFrame) -> str:
    df.toArrow()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


@pytest.fixture
def archive(spark, data_root, configure):
    configure({"spark.sql.maxMetadataStringLength": "10000"})
    return Archive(spark, data_root / "sf0.01")


@pytest.fixture
def plans_of(spark, archive, configure, monkeypatch):
    """Capture the DataFrames a query writes or returns, with automatic broadcasts disabled."""
    configure(NO_AUTOMATIC_BROADCAST)
    written_dfs = []
    original_write = DataFrameWriter.parquet

    def record_write(writer, *args, **kwargs):
        written_dfs.append(writer._df)
        original_write(writer, *args, **kwargs)

    def run_query(name: str) -> list[DataFrame]:
        monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
        result = catalogue.queries()[name](spark, archive.folder)
        return [*written_dfs, result]

    return run_query


def get_shuffle_exchanges(df: DataFrame) -> list[str]:
    """Return the input columns and partitioning of each shuffle exchange."""
    sql_utils = df.sparkSession._jvm.PythonSQLUtils
    plan = sql_utils.explainString(df._jdf.queryExecution(), "formatted")
    return re.findall(r"\) Exchange\n(.*\n.*)", plan)


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
@pytest.mark.parametrize("name", ["scan_paged_features", "resume_workbook_loading"])
def test_joins_do_not_shuffle_raw_payloads(
    plans_of, monkeypatch, name, broadcast_bytes
):
    monkeypatch.setattr(
        "brackish.jobs.workbook_loading.BROADCAST_BYTES", broadcast_bytes
    )
    monkeypatch.setattr(broadcast_if_small, "__defaults__", (broadcast_bytes,))
    hash_shuffles = [
        text
        for df in plans_of(name)
        for text in get_shuffle_exchanges(df)
        if "hashpart" in text
    ]
    assert hash_shuffles and not any(
        re.search(r"\b(body|file_bytes)#", text) for text in hash_shuffles
    )


def test_pages_are_decoded_before_pagination_join(archive, configure, monkeypatch):
    configure(NO_AUTOMATIC_BROADCAST)
    monkeypatch.setattr(broadcast_if_small, "__defaults__", (0,))
    pagination = pages.trace_pagination(pages.count_features(archive.feature_pages))
    features = pages.filter_complete_features(
        pages.flatten_pages(archive.feature_pages), pagination
    )
    assert not any(
        "body#" in text and "hashpart" in text
        for text in get_shuffle_exchanges(features)
    )


@pytest.mark.parametrize("name", ["cluster_congener_profiles", "impute_fat_percentage"])
def test_samples_are_not_shuffled_on_low_cardinality_keys(plans_of, name):
    sample_shuffles = [
        text
        for df in plans_of(name)
        for text in get_shuffle_exchanges(df)
        if "sample_id#" in text
    ]
    assert sample_shuffles and not any(
        re.search(r"hashpart.*\b(cluster|art)#", text) for text in sample_shuffles
    )


def test_summary_scans_observations_once(plans_of):
    plans = [
        df._jdf.queryExecution().sparkPlan() for df in plans_of("station_year_summary")
    ]
    assert sum(plan.toString().count("observations.parquet") for plan in plans) == 1


def test_only_raw_payload_tables_are_read_in_small_batches(spark, archive):
    def get_batch_size(df: DataFrame) -> int:
        scan = df._jdf.queryExecution().sparkPlan().collectLeaves().head()
        conf = scan.relation().sparkSession().sessionState().conf()
        return conf.parquetVectorizedReaderBatchSize()

    assert (
        get_batch_size(archive.feature_pages) == get_batch_size(archive.workbooks) == 16
    )
    assert get_batch_size(archive.observations) == 4096
    assert (
        read_stream(spark, archive.path("workbooks"), schemas.WORKBOOKS).sparkSession
        is spark
    )


def test_long_format_plan_is_single_scan_without_fractions_or_coordinates(
    archive, configure
):
    configure(NO_AUTOMATIC_BROADCAST)
    plan = get_final_plan(archive.measurements().select("contaminant", "value"))
    assert "ShuffleQueryStage" not in plan and "Python" not in plan

    (scan,) = [line for line in plan.splitlines() if "observations.parquet" in line]
    pushed_filters = scan.partition("PushedFilters")[2]
    for predicate in (
        "In(art",
        "EqualTo(media",
        "GreaterThanOrEqual(provtagningsdatum",
        "In(provtagningssyfte",
    ):
        assert predicate in pushed_filters
    assert "analysmetod" not in scan and "provplatsnamn" not in scan


def test_wide_format_plan_does_not_shuffle(archive, configure):
    configure(NO_AUTOMATIC_BROADCAST)
    plan = get_final_plan(archive.sheet_measurements)
    assert "ShuffleQueryStage" not in plan and "Python" not in plan
    assert "In(lokal" in plan and "notering" not in plan


def test_skewed_sample_and_station_keys_trigger_skew_joins(archive, configure):
    configure(LARGE_DATA_CONF)
    is_hot = F.expr("pmod(hash(feature_id), 3) = 0")
    skewed_df = archive.observations.repartition(8).withColumns(
        {
            key: F.when(~is_hot, F.col(key))
            for key in ("rapportkodlabb", "provplatsnamn")
        }
    )
    plan = get_final_plan(
        harmonise_observations(skewed_df, archive.lookup, archive.tissue_factors)
    )
    assert plan.count("Join(skew=true)") == 2


def test_skew_join_applies_between_aggregations_on_join_key(spark, configure):
    configure(LARGE_DATA_CONF)
    facts = spark.range(30_000).selectExpr(
        "IF(id % 3 = 0, 0, nullif(id, 1)) AS key", "rand(1) AS x"
    )
    means = facts.groupBy("key").agg(F.avg("x").alias("mean"))
    max_deviations = (
        join_attributes(facts, means, ["key"])
        .groupBy("key")
        .agg(F.expr("max(x - mean)"))
    )
    assert "Join(skew=true)" in get_final_plan(max_deviations)


def test_table_is_broadcast_only_within_size_limit(archive, configure):
    configure(NO_AUTOMATIC_BROADCAST)
    codes = archive.observations.selectExpr("ntlkemiparameterid AS unik_parameterkod")
    for max_bytes, expected_join in (
        (100, "SortMergeJoin"),
        (100_000, "BroadcastHashJoin"),
    ):
        lookup = broadcast_if_small(archive.lookup, max_bytes=max_bytes)
        assert expected_join in get_final_plan(codes.join(lookup, "unik_parameterkod"))


@pytest.mark.parametrize(
    "name", ["top_stations_by_concentration", "stratified_review_sample"]
)
def test_rankings_apply_window_group_limit_before_shuffle(spark, archive, name):
    plan = get_final_plan(catalogue.queries()[name](spark, archive.folder))
    assert re.search(r"WindowGroupLimit .*Partial", plan)
