"""Streaming jobs for raw observations: latest versions, weekly intake and lipid normalisation."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from brackish import schemas
from brackish.functions import named_expressions
from brackish.functions.dates import sampling_date
from brackish.functions.measures import is_censored, per_lipid_weight
from brackish.functions.numbers import has_number, is_positive
from brackish.operators.enrichment import join_lookup
from brackish.operators.joins import join_attributes
from brackish.operators.selection import SOURCE_COLUMN_MAPPING
from brackish.operators.sieve import BloomFilter
from brackish.operators.versions import newest
from brackish.plans.observations import identify_results
from brackish.runtime import cached, setting
from brackish.settings import Scope
from brackish.sinks.batches import BatchTable, KeyedTable
from brackish.streaming.base import StreamJob
from brackish.vocabulary import FAT_CODE, LIPOPHILIC_GROUPS, SERVICE_NG_G_WET

OVERDUE_DAYS = 365
FAT_READING_DAYS = 90

_VERSION_SCHEMA = schemas.struct(
    feature_id=schemas.TEXT, reported_at=schemas.TIMESTAMP_NTZ
)
# Parquet data skipping works on date columns, but not on TIMESTAMP_NTZ columns.
_DATED_VERSION_SCHEMA = schemas.struct(_VERSION_SCHEMA, reported_on=schemas.DATE)
_CURRENT_RESULTS_SCHEMA = schemas.struct(
    schemas.struct(
        feature_id=schemas.TEXT,
        versions=schemas.LONG,
        reported_at=schemas.TIMESTAMP_NTZ,
    ),
    schemas.SOURCE_FIELDS,
)
_INTAKE_SCHEMA = schemas.struct(
    week_start=schemas.DATE,
    substance_group=schemas.TEXT,
    **dict.fromkeys(["results", "censored", "no_value", "overdue"], schemas.LONG),
)
_ARRIVAL_SCHEMA = schemas.struct(
    _DATED_VERSION_SCHEMA,
    sample_id=schemas.TEXT,
    contaminant=schemas.TEXT,
    value=schemas.NUMBER,
    is_wet=schemas.BOOLEAN,
    is_fat=schemas.BOOLEAN,
)
_CONVERTED_SCHEMA = schemas.struct(
    _VERSION_SCHEMA,
    fat_feature_id=schemas.TEXT,
    fat_reported_at=schemas.TIMESTAMP_NTZ,
    sample_id=schemas.TEXT,
    contaminant=schemas.TEXT,
    ng_g_lipid=schemas.NUMBER,
)


class CurrentResults(StreamJob):
    """Track the latest reported version and the version count of each feature."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(folder)
        self.versions = BatchTable(spark, f"{folder}/versions", _DATED_VERSION_SCHEMA)
        self.current = KeyedTable(
            spark,
            f"{folder}/current",
            _CURRENT_RESULTS_SCHEMA,
            ["feature_id"],
            self._merge,
        )

    @staticmethod
    def _merge(rows: DataFrame) -> DataFrame:
        return newest(rows, ["feature_id"], ["reported_at"], versions="sum(versions)")

    def absorb(self, rows: DataFrame, batch_id: int) -> None:
        versions_df = _with_report_date(rows.select(*_VERSION_SCHEMA.names).distinct())
        history_filter = _build_history_filter(rows, batch_id)
        new_versions_df = self.versions.write_unseen(
            versions_df, _VERSION_SCHEMA.names, batch_id, among=history_filter
        )
        with cached(self._needing_comparison(rows, new_versions_df)) as feature_ids_df:
            bloom_filter = BloomFilter(feature_ids_df)
            by_feature = bloom_filter.candidates(new_versions_df).groupBy("feature_id")
            counts_df = by_feature.agg(F.count("*").alias("versions"))
            latest_df = newest(
                bloom_filter.candidates(rows), ["feature_id"], ["reported_at"]
            )
            unique_df = bloom_filter.others(rows).withColumn(
                "versions", F.lit(1).cast("long")
            )
            # The inner join drops features whose rows all duplicate previously seen versions.
            self.current.write(
                latest_df.join(counts_df, "feature_id").unionByName(unique_df), batch_id
            )

    @staticmethod
    def _needing_comparison(rows: DataFrame, new_versions_df: DataFrame) -> DataFrame:
        """Return the feature IDs that need deduplication.

        A non-null ID whose only row is a new version is excluded, as it can be written as is.
        """
        flags_df = rows.selectExpr(
            "feature_id", "1 AS arrived", "0 AS added"
        ).unionByName(
            new_versions_df.selectExpr("feature_id", "0 AS arrived", "1 AS added")
        )
        return (
            flags_df.groupBy("feature_id")
            .agg(*named_expressions(is_single="sum(arrived) = 1 AND sum(added) = 1"))
            .where("NOT is_single OR feature_id IS NULL")
            .select("feature_id")
        )

    def read(self) -> DataFrame:
        return self.current.read()


class WeeklyIntake(StreamJob):
    """Aggregate volume and data quality metrics by reporting week and substance group.

    The counters are kept in the state store, which holds one small row per week and group.
    """

    output_mode = "update"
    _KEYS = ("week_start", "substance_group")
    _STATE_PARTITIONS = "4"

    def __init__(self, spark: SparkSession, folder: str, lookup: DataFrame):
        super().__init__(folder)
        self.lookup = lookup
        # Counters increase monotonically, so the row with the highest result count is the latest.
        self.weeks = KeyedTable(
            spark,
            f"{folder}/weeks",
            _INTAKE_SCHEMA,
            self._KEYS,
            merge=lambda rows: newest(rows, self._KEYS, ["results"]),
            later_wins=True,
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        report_date = F.expr("date(reported_at)")
        delay_days = F.datediff(report_date, sampling_date("provtagningsdatum"))
        return (
            stream_df.withColumnsRenamed(SOURCE_COLUMN_MAPPING)
            .transform(join_lookup, self.lookup, "contaminant_code", "left")
            .groupBy(
                F.date_sub(report_date, F.weekday(report_date)).alias("week_start"),
                "substance_group",
            )
            .agg(
                F.count("*").alias("results"),
                F.count_if(is_censored("matvstd")).alias("censored"),
                F.count_if(~has_number("value")).alias("no_value"),
                F.count_if(delay_days > OVERDUE_DAYS).alias("overdue"),
            )
        )

    def start(self, stream_df: DataFrame, **trigger: str | bool) -> StreamingQuery:
        # Each state partition writes a file per batch. The partition count is fixed at first start.
        with setting(
            stream_df.sparkSession,
            "spark.sql.shuffle.partitions",
            self._STATE_PARTITIONS,
        ):
            return super().start(stream_df, **trigger)

    def absorb(self, rows: DataFrame, batch_id: int) -> None:
        self.weeks.write(rows, batch_id)

    def read(self) -> DataFrame:
        return self.weeks.read()


class LipidNormalisation(StreamJob):
    """Convert wet-weight PCBs and BFRs to lipid weight once a fat reading for the sample arrives.

    Each result is joined to every fat reading of its sample reported within ``max_days`` of it.
    A pair is written exactly once, by the batch in which the later of its two records arrives.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        lookup: DataFrame,
        scope: Scope = Scope(),
        max_days: int = FAT_READING_DAYS,
    ):
        super().__init__(folder)
        self.lookup = lookup
        self.scope = scope
        self.max_days = max_days
        self.arrivals = BatchTable(spark, f"{folder}/arrivals", _ARRIVAL_SCHEMA)
        self.converted = BatchTable(spark, f"{folder}/converted", _CONVERTED_SCHEMA)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        is_lipophilic = F.col("substance_group").isin(*LIPOPHILIC_GROUPS)
        flag_columns = {
            "is_wet": is_lipophilic & F.col("enhet").isin(*SERVICE_NG_G_WET),
            "is_fat": (F.col("contaminant_code") == FAT_CODE) & is_positive("value"),
        }
        return (
            identify_results(stream_df, self.lookup, self.scope, keep=["reported_at"])
            .withColumns(flag_columns)
            .where("sample_id IS NOT NULL AND (is_wet OR is_fat)")
            .transform(_with_report_date)
            .select(*_ARRIVAL_SCHEMA.names)
        )

    def absorb(self, rows: DataFrame, batch_id: int) -> None:
        history_filter = _build_history_filter(rows, batch_id, self.max_days)
        new_df = self.arrivals.write_unseen(
            rows.distinct(), _VERSION_SCHEMA.names, batch_id, among=history_filter
        )
        sample_ids_df = new_df.select("sample_id").distinct()
        history_df = self.arrivals.read(before=batch_id).where(history_filter)
        previous_df = join_attributes(history_df, sample_ids_df, ["sample_id"], "semi")
        pairs_df = self._pair(new_df, new_df.union(previous_df)).union(
            self._pair(previous_df, new_df)
        )
        self.converted.write(pairs_df, batch_id)

    def read(self) -> DataFrame:
        return self.converted.read()

    def _pair(self, results_df: DataFrame, fat_readings_df: DataFrame) -> DataFrame:
        """Join on sample ID and time bucket, so reused sample IDs do not match across years."""
        period_expr = f"floor(unix_date(reported_on) / {self.max_days})"
        wet_weight_df = results_df.where("is_wet").withColumn(
            "period", F.expr(period_expr)
        )
        fat_df = fat_readings_df.where("is_fat").select(
            "sample_id",
            *named_expressions(
                period=f"explode(sequence({period_expr} - 1, {period_expr} + 1))",
                fat_feature_id="feature_id",
                fat_reported_at="reported_at",
                fat_percentage="value",
            ),
        )
        return (
            join_attributes(wet_weight_df, fat_df, ["sample_id", "period"], "inner")
            .where(
                f"abs(reported_at - fat_reported_at) <= INTERVAL {self.max_days} DAYS"
            )
            .withColumn("ng_g_lipid", per_lipid_weight("value", "fat_percentage"))
        )


def _with_report_date(rows: DataFrame) -> DataFrame:
    return rows.withColumn("reported_on", F.expr("date(reported_at)"))


def _build_history_filter(
    rows: DataFrame, batch_id: int, margin_days: int = 0
) -> Column:
    """Build a date-range predicate for the history relevant to a batch. Batch 0 has no history.

    Rows arrive roughly in reporting order, so the predicate prunes most older files. A very
    late row only widens the date range.
    """
    if batch_id == 0:
        return F.lit(False)
    min_date, max_date = rows.selectExpr(
        "date(min(reported_at))", "date(max(reported_at))"
    ).first()
    return F.col("reported_on").between(
        F.date_sub(F.lit(min_date), margin_days),
        F.date_add(F.lit(max_date), margin_days),
    )
