"""Versioned releases of the published table, each with a changelog against the previous release."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from brackish import schemas
from brackish.folders import HadoopPath
from brackish.functions import named_expressions, quote
from brackish.jobs.feature_store import FeatureStore
from brackish.jobs.revisions import Edition
from brackish.operators.sieve import BloomFilter
from brackish.operators.versions import get_latest_reported
from brackish.plans.observations import (
    harmonise_observations,
    materialise_station_coordinates,
)
from brackish.runtime import materialise
from brackish.settings import Conventions, Scope
from brackish.sinks.measurements import MeasurementTable

RELEASE_SCHEMA = schemas.struct(
    schemas.struct(feature_id=schemas.TEXT), schemas.MEASUREMENTS
)

_RELATIVE_TOLERANCE = 1e-9


class ReleaseStore:
    """Stores each release's ``measurements`` and (from release 2) ``changes`` in ``release=<n>``.

    A release is staged in a draft folder and published with a single rename. The previous release
    stays current until then, and published releases are immutable.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def current(self) -> int:
        """Return the latest release number, or 0 if there are no releases."""
        name_parts = [
            name.partition("=") for name in HadoopPath(self.spark, self.folder).names()
        ]
        return max(
            (int(value) for key, _, value in name_parts if key == "release"), default=0
        )

    def read(self, release_no: int) -> DataFrame:
        return self._table(f"{self.folder}/release={release_no}").read()

    def changes(self, release_no: int) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/release={release_no}/changes")

    def publish(self, measurements: DataFrame, revised: DataFrame) -> int:
        """Publish a release and return its number. ``revised`` lists features updated at source."""
        previous_no = self.current()
        staging_path = f"{self.folder}/draft-{uuid.uuid4().hex}"
        staged = self._table(staging_path).write(measurements, gather=False)
        if previous_no:
            release_changes(self.read(previous_no), staged, revised).write.parquet(
                f"{staging_path}/changes"
            )
        HadoopPath(self.spark, staging_path).move_to(
            f"{self.folder}/release={previous_no + 1}"
        )
        return previous_no + 1

    def _table(self, release_path: str) -> MeasurementTable:
        return MeasurementTable(
            self.spark, f"{release_path}/measurements", RELEASE_SCHEMA
        )


def publish_update(
    folder: str,
    observations: DataFrame,
    downloaded: DataFrame,
    reference_data: Edition,
    scope: Scope = Scope(),
    conventions: Conventions = Conventions(),
) -> DataFrame:
    """Merge ``downloaded`` features, publish the result as a new release and return its changes.

    The first call bootstraps the feature store and release 1 from the stored ``observations``.
    Retry a failed call with the same downloads or a superset of them.
    """
    spark = observations.sparkSession
    store = FeatureStore(spark, f"{folder}/store")
    releases = ReleaseStore(spark, folder)

    def harmonise(features: DataFrame) -> DataFrame:
        return harmonise_observations(
            features,
            reference_data.lookup,
            reference_data.tissue_factors,
            scope,
            RELEASE_SCHEMA,
            conventions,
            materialise_station_coordinates(features, scope),
        )

    if not (store.exists() and releases.current()):
        latest_reported = get_latest_reported(observations)
        if not store.exists():
            store.initialise(latest_reported)
        if not releases.current():
            initial_release = harmonise(latest_reported)
            releases.publish(initial_release, revised=initial_release.limit(0))
    merged = store.merge(downloaded, merge_no=releases.current())
    release_no = releases.publish(
        harmonise(store.read()), revised=merged.where("action = 'updated'")
    )
    return releases.changes(release_no)


def release_changes(
    before: DataFrame, after: DataFrame, revised: DataFrame
) -> DataFrame:
    """Return one row per feature that was ``added``, ``withdrawn`` or modified between releases.

    A modified feature is ``revised`` if it was updated at source, and otherwise ``indirect``: other
    features changed its fractions or position. A feature can have several rows, so a column counts
    as changed if its minimum or maximum differs. Only features whose fingerprints differ are
    shuffled in full and compared column by column.
    """
    candidate_filter = BloomFilter(
        materialise(_find_change_candidates(before, after), "suspects")
    )

    def aggregate_min_max(df: DataFrame, side: str) -> DataFrame:
        min_max_exprs = [
            f"array(min({quote(name)}), max({quote(name)})) AS {quote(name)}"
            for name in schemas.MEASUREMENTS.names
        ]
        aggregations = {
            side: f"struct({', '.join(min_max_exprs)})",
            f"rows_{side}": "count(*)",
        }
        # Repartition first: a feature's few rows are cheaper to shuffle than their min/max values.
        repartitioned = candidate_filter.candidates(df).repartition("feature_id")
        return repartitioned.groupBy("feature_id").agg(
            *named_expressions(**aggregations)
        )

    def build_match_expr(name: str, bound_index: int) -> str:
        old, new = (
            f"{side}.{quote(name)}[{bound_index}]" for side in ("before", "after")
        )
        if schemas.MEASUREMENTS[name].dataType != schemas.NUMBER:
            return f"{old} <=> {new}"
        relative_diff = (
            f"try_divide(abs({old} - {new}), greatest(abs({old}), abs({new})))"
        )
        return f"({old} <=> {new} OR {relative_diff} <= {_RELATIVE_TOLERANCE})"

    changed_exprs = [
        f"IF({build_match_expr(name, 0)} AND {build_match_expr(name, 1)}, NULL, '{name}')"
        for name in schemas.MEASUREMENTS.names
    ]
    in_both = "before IS NOT NULL AND after IS NOT NULL"
    differences = (
        aggregate_min_max(before, "before")
        .join(aggregate_min_max(after, "after"), "feature_id", "full")
        .selectExpr(
            "feature_id",
            "coalesce(rows_before, 0) AS rows_before",
            "coalesce(rows_after, 0) AS rows_after",
            f"IF({in_both}, concat_ws(',', {', '.join(changed_exprs)}), NULL) AS changed_columns",
        )
        .where("changed_columns IS DISTINCT FROM ''")
    )
    change_type_expr = (
        "CASE WHEN rows_before = 0 THEN 'added' WHEN rows_after = 0 THEN 'withdrawn' "
        "WHEN is_revised THEN 'revised' ELSE 'indirect' END AS change"
    )
    revised_flags = revised.selectExpr("feature_id", "true AS is_revised")
    return differences.join(revised_flags, "feature_id", "left").selectExpr(
        "feature_id", change_type_expr, "rows_before", "rows_after", "changed_columns"
    )


def _find_change_candidates(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return all feature ids except those whose row fingerprints match in both releases.

    Numbers are quantised to half the tolerance before hashing, so rounding errors rarely alter a
    fingerprint but real changes always do. Nulls are flagged explicitly because the hash skips them.
    """

    def build_hash_inputs(name: str) -> str:
        column = quote(name)
        if schemas.MEASUREMENTS[name].dataType != schemas.NUMBER:
            return f"isnull({column}), {column}"
        quantised = f"rint(ln(abs({column})) / {_RELATIVE_TOLERANCE / 2})"
        return f"isnull({column}), signum({column}), {quantised}"

    fingerprint = f"shiftright(xxhash64({', '.join(map(build_hash_inputs, schemas.MEASUREMENTS.names))}), 4)"
    signed_fingerprints = before.selectExpr(
        "feature_id", f"-{fingerprint} AS fingerprint"
    ).unionByName(after.selectExpr("feature_id", f"{fingerprint} AS fingerprint"))
    return (
        signed_fingerprints.repartition("feature_id")
        .groupBy("feature_id")
        .agg(*named_expressions(balance="try_sum(fingerprint)"))
        .where("balance IS DISTINCT FROM 0 OR feature_id IS NULL")
        .select("feature_id")
    )
