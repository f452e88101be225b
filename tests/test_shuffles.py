"""Test that jobs shuffle full rows only for the few affected features, with auto-broadcast off."""

import pytest
from pyspark.sql import functions as F

from brackish import schemas
from brackish.jobs.feature_store import FeatureStore
from brackish.jobs.releases import release_changes
from brackish.jobs.revisions import Edition, restate
from brackish.operators.sieve import BloomFilter
from brackish.operators.versions import get_latest_stored
from brackish.plans.observations import harmonise_observations
from brackish.quality.downloads import find_changed_fields
from brackish.sinks.measurements import MeasurementTable
from brackish.streaming.results import CurrentResults
from tests import builders
from tests.compare import to_sorted_tuples
from tests.shuffles import (
    NO_AUTOMATIC_BROADCAST,
    count_shuffled_rows,
    track_write_shuffles,
)

MANY, FEW = 1000, 50
LATER_TIMESTAMP = builders.BASE_TIMESTAMP.replace(year=2030)


@pytest.fixture(autouse=True)
def no_automatic_broadcast(configure):
    configure(NO_AUTOMATIC_BROADCAST)


@pytest.fixture
def stored(spark):
    """Return ``MANY`` features, plus a correction for f0 and a duplicate of f1."""
    correction = {
        "feature_id": "f0",
        "reported_at": LATER_TIMESTAMP,
        "matvardetal": 5.0,
    }
    return builders.observations(spark, *[{}] * MANY, correction, {"feature_id": "f1"})


@pytest.mark.parametrize(("max_blocks", "most"), [(1, 5000), (100, 700)])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, max_blocks, most
):
    df = spark.range(5000).selectExpr("id", "nullif(id, 0) AS key")
    bloom_filter = BloomFilter(df.where("id % 10 = 0").select("key"), max_blocks)
    candidates = to_sorted_tuples(bloom_filter.candidates(df), "id")
    non_matches = to_sorted_tuples(bloom_filter.others(df), "id")
    assert sorted(candidates + non_matches) == [(i,) for i in range(5000)]
    assert all(i % 10 for (i,) in non_matches) and len(candidates) <= most


def test_get_latest_stored_shuffles_only_duplicate_features(stored, monkeypatch):
    shuffle_counts = track_write_shuffles(monkeypatch, "analysmetod")
    latest_df = get_latest_stored(stored)
    assert 0 < sum(shuffle_counts) + count_shuffled_rows(latest_df, "analysmetod") < FEW
    assert latest_df.count() == MANY
    assert to_sorted_tuples(latest_df.where("matvardetal = 5"), "feature_id") == [
        ("f0",)
    ]


def test_release_comparison_shuffles_only_changed_features(spark):
    def build_release(**overrides: list[dict]):
        features = {f"f{i}": [{"value": 1.0}] for i in range(MANY)} | overrides
        records = [
            row | {"feature_id": key} for key, rows in features.items() for row in rows
        ]
        schema = schemas.struct(schemas.MEASUREMENTS, feature_id=schemas.TEXT)
        return builders.table(spark, schema, records)

    changes_df = release_changes(
        build_release(f0=[{"month": "05"}], f1=[{"value": 1.0}] * 2),
        build_release(
            f0=[{"day": "05"}],
            f1=[{"value": -1.0}] * 2,
            f2=[{"value": 1 + 1.1e-9}],
            f3=[{"value": 1 + 0.9e-9}],
        ),
        builders.observations(spark, {}),
    )
    assert to_sorted_tuples(changes_df) == [
        ("f0", "revised", 1, 1, "month,day"),
        ("f1", "indirect", 2, 2, "value"),
        ("f2", "indirect", 1, 1, "value"),
    ]
    assert 0 < count_shuffled_rows(changes_df, "feature_id") < FEW


@pytest.fixture
def downloaded(spark):
    features_df = builders.observations(spark, {}, {}, {"feature_id": "new"})
    fetch_metadata = {
        "fetched_at": F.col("reported_at"),
        "page_id": F.lit(1),
        "feature_no": F.lit(0),
    }
    return features_df.withColumns(fetch_metadata)


def test_merge_does_not_shuffle_full_store(
    spark, tmp_path, stored, downloaded, monkeypatch
):
    store = FeatureStore(spark, str(tmp_path))
    store.initialise(stored)
    shuffle_counts = track_write_shuffles(monkeypatch, "analysmetod")
    store.merge(downloaded)
    merged_df = store.read()
    assert 0 < sum(shuffle_counts) + count_shuffled_rows(merged_df, "analysmetod") < FEW
    assert merged_df.count() == MANY + 1
    assert to_sorted_tuples(
        merged_df.where("action != 'untouched'"), "feature_id", "action"
    ) == [
        ("f0", "updated"),
        ("f1", "unchanged"),
        ("new", "inserted"),
    ]


def test_download_comparison_does_not_shuffle_full_store(
    stored, downloaded, monkeypatch
):
    shuffle_counts = track_write_shuffles(monkeypatch, "analysmetod")
    changes_df = find_changed_fields(stored, downloaded)
    assert (
        0 < sum(shuffle_counts) + count_shuffled_rows(changes_df, "analysmetod") < FEW
    )
    assert to_sorted_tuples(changes_df) == [("f0", "matvardetal", None, None, 5.0, 2.0)]


def test_unique_results_are_stored_without_shuffle(
    spark, tmp_path, stored, monkeypatch
):
    job = CurrentResults(spark, str(tmp_path))
    shuffle_counts = track_write_shuffles(monkeypatch, "analysmetod")
    job.absorb(stored, 0)
    job.absorb(
        builders.observations(
            spark, {}, {}, {"reported_at": LATER_TIMESTAMP, "matvardetal": 7.0}
        ),
        1,
    )
    current_df = job.read()
    assert (
        0 < sum(shuffle_counts) + count_shuffled_rows(current_df, "analysmetod") < FEW
    )
    assert current_df.count() == MANY
    assert to_sorted_tuples(
        current_df.where("versions != 1"), "feature_id", "versions", "matvardetal"
    ) == [
        ("f0", 2, 5.0),
        ("f2", 2, 7.0),
    ]


def test_restate_does_not_shuffle_unchanged_rows(spark, tmp_path, monkeypatch):
    history_df = builders.observations(
        spark, {"ntlkemiparameterid": "CH/pfos"}, *[{}] * MANY
    )
    old_reference = Edition(builders.lookup(spark), builders.factors(spark))
    new_reference = Edition(
        old_reference.lookup, builders.factors(spark, [("PFOS", 10.0, 8.0)])
    )
    table = MeasurementTable(spark, str(tmp_path))
    table.write(
        harmonise_observations(
            history_df, old_reference.lookup, old_reference.tissue_factors
        )
    )
    shuffle_counts = track_write_shuffles(monkeypatch, "cas_number")
    restate(table, history_df, old_reference, new_reference)
    assert 0 < shuffle_counts[-1] < FEW
    assert to_sorted_tuples(table.read().groupBy("value").count()) == [
        (2.0, MANY),
        (20.0, 1),
    ]
