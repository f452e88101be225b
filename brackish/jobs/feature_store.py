"""Maintain a deduplicated table with the latest version of each feature."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brackish import schemas
from brackish.operators.sieve import BloomFilter
from brackish.operators.versions import newest, get_latest_downloaded, get_latest_stored
from brackish.runtime import materialise
from brackish.sinks.batches import KeyedTable
from brackish.sinks.files import quarantine_rows

_FIELDS = schemas.SOURCE_FIELDS.names
_STORE_SCHEMA = schemas.struct(
    schemas.FEATURES, action=schemas.TEXT, merge_no=schemas.INT
)


class FeatureStore:
    """An observation table that supports upserts of downloaded features.

    Each merge writes only the downloaded features, as a separate batch. Earlier batches are not
    modified, so the table remains readable if the merge fails.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.folder = path
        self.table = KeyedTable(
            spark,
            f"{path}/features",
            _STORE_SCHEMA,
            keys=["feature_id"],
            merge=lambda df: newest(df, ["feature_id"], ["merge_no"]),
            later_wins=True,
        )

    def exists(self) -> bool:
        return self.table.next_batch() > 0

    def initialise(self, observations: DataFrame) -> None:
        """Initialise the table with the latest version of each stored feature."""
        if self.exists():
            raise FileExistsError(f"{self.folder} already holds features")
        merge_metadata = {"action": F.lit("untouched"), "merge_no": F.lit(0)}
        self.table.write(get_latest_stored(observations).withColumns(merge_metadata), 0)

    def merge(self, features: DataFrame, merge_no: int | None = None) -> DataFrame:
        """Upsert downloaded features and return them with their ``action``.

        Features with a null ID are quarantined. Pass the latest ``merge_no`` to rerun that merge.
        """
        merge_no = self.table.next_batch() if merge_no is None else merge_no
        features = materialise(features, "downloaded")
        quarantine_rows(
            features.where("feature_id IS NULL"),
            f"{self.folder}/without_id/merge_no={merge_no}",
            "downloaded features have no id",
        )
        existing = (
            BloomFilter(features.select("feature_id").distinct())
            .candidates(self.table.read(before=merge_no))
            .select("feature_id", F.struct(*_FIELDS).alias("stored"))
        )
        action = (
            F.when(F.isnull("stored"), "inserted")
            .when(F.equal_null("stored", F.struct(*_FIELDS)), "unchanged")
            .otherwise("updated")
        )
        joined = get_latest_downloaded(features).join(existing, "feature_id", "left")
        changes = joined.withColumns({"action": action, "merge_no": F.lit(merge_no)})
        return self.table.write(changes, merge_no)

    def read(self) -> DataFrame:
        """Return every feature with the ``action`` from the latest merge that included it."""
        return self.table.read().select("feature_id", "action", *_FIELDS)
