"""Streaming jobs that incrementally update the station table and published measurements."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brackish import schemas
from brackish.functions import named_expressions
from brackish.operators.columns import conform_to_layout
from brackish.operators.joins import join_attributes
from brackish.operators.projection import add_lat_lon
from brackish.operators.samples import fraction_readings
from brackish.operators.selection import restrict_to_scope
from brackish.operators.stations import distinct_positions
from brackish.plans.observations import identify_results, standardise_results
from brackish.settings import Conventions, Scope
from brackish.sinks.batches import BatchTable, create_summing_table
from brackish.streaming.base import StreamJob
from brackish.vocabulary import DRY_WEIGHT_CODE, FAT_CODE

_POSITIONS_SCHEMA = schemas.struct(
    station_name=schemas.TEXT, e=schemas.NUMBER, n=schemas.NUMBER
)
_STATION_SUMS_SCHEMA = schemas.struct(
    station_name=schemas.TEXT,
    latitudes=schemas.NUMBER,
    longitudes=schemas.NUMBER,
    positions=schemas.LONG,
)
_SAMPLE_SUMS_SCHEMA = schemas.struct(
    sample_id=schemas.TEXT,
    fat=schemas.NUMBER,
    fat_readings=schemas.LONG,
    dry_weight=schemas.NUMBER,
    dry_weight_readings=schemas.LONG,
)
_STORED_ROWS_SCHEMA = schemas.struct(
    schemas.drop_fields(
        schemas.MEASUREMENTS, *schemas.FRACTION_COLUMNS, *schemas.POSITION_COLUMNS
    ),
    source_station=schemas.TEXT,
)


class StationCoordinates(StreamJob):
    """Maintain the mean of each station's distinct positions, deduplicated across batches."""

    def __init__(self, spark: SparkSession, folder: str, scope: Scope = Scope()):
        super().__init__(folder)
        self.scope = scope
        self.positions = BatchTable(spark, f"{folder}/positions", _POSITIONS_SCHEMA)
        self.sums = create_summing_table(
            spark, f"{folder}/stations", _STATION_SUMS_SCHEMA, ["station_name"]
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return restrict_to_scope(stream_df, self.scope).select(
            "provplatsnamn", "e", "n"
        )

    def absorb(self, rows: DataFrame, batch_id: int) -> None:
        new_positions_df = self.positions.write_unseen(
            distinct_positions(rows), _POSITIONS_SCHEMA.names, batch_id
        )
        increments_df = add_lat_lon(new_positions_df).selectExpr(
            "station_name",
            "latitude AS latitudes",
            "longitude AS longitudes",
            "1L AS positions",
        )
        self.sums.upsert(increments_df, batch_id)

    def read(self, before: int | None = None) -> DataFrame:
        return self.sums.read(before).selectExpr(
            "station_name",
            "latitudes / positions AS latitude",
            "longitudes / positions AS longitude",
            "positions",
        )


class PublishedMeasurements(StreamJob):
    """Maintain harmonised observations that match the batch job's output for all input so far.

    A late fat reading affects every row of its sample, and a new position affects every row of
    its station, which may be a third of the table. These attributes are therefore stored in
    separate tables and joined at read time, so a correction writes only one row.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        lookup: DataFrame,
        tissue_factors: DataFrame,
        scope: Scope = Scope(),
        conventions: Conventions = Conventions(),
    ):
        super().__init__(folder)
        self.lookup = lookup
        self.tissue_factors = tissue_factors
        self.scope = scope
        self.conventions = conventions
        self.stations = StationCoordinates(spark, folder, scope)
        self.samples = create_summing_table(
            spark, f"{folder}/samples", _SAMPLE_SUMS_SCHEMA, ["sample_id"]
        )
        self.rows = BatchTable(spark, f"{folder}/measurements", _STORED_ROWS_SCHEMA)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return restrict_to_scope(stream_df, self.scope)

    def absorb(self, rows: DataFrame, batch_id: int) -> None:
        results_df = identify_results(rows, self.lookup, self.scope)
        self.stations.absorb(rows, batch_id)
        self.samples.upsert(_extract_fraction_amounts(results_df), batch_id)
        keyed_df = results_df.withColumn("source_station", F.col("station_name"))
        # Write the measurements last: readers treat this write as the batch's commit marker.
        self.rows.write(
            standardise_results(keyed_df, self.tissue_factors, self.conventions),
            batch_id,
        )

    def read(self) -> DataFrame:
        next_batch_id = self.rows.next_batch()
        fractions_df = self.samples.read(next_batch_id).selectExpr(
            "sample_id",
            "try_divide(fat, fat_readings) AS fat_percentage",
            "try_divide(dry_weight, dry_weight_readings) AS dry_weight_percentage",
        )
        positions_df = self.stations.read(next_batch_id).withColumnRenamed(
            "station_name", "source_station"
        )
        df = self.rows.read(next_batch_id)
        for attributes_df, join_key in (
            (fractions_df, "sample_id"),
            (positions_df, "source_station"),
        ):
            df = join_attributes(
                df,
                attributes_df,
                [join_key],
                match_nulls=self.conventions.match_null_keys,
            )
        return conform_to_layout(df, schemas.MEASUREMENTS)

    def tables(self) -> list[BatchTable]:
        return super().tables() + self.stations.tables()


def _extract_fraction_amounts(results_df: DataFrame) -> DataFrame:
    exprs = {}
    for name, code in (("fat", FAT_CODE), ("dry_weight", DRY_WEIGHT_CODE)):
        exprs[name] = f"IF(contaminant_code = '{code}', value, NULL)"
        exprs[f"{name}_readings"] = f"bigint(contaminant_code = '{code}')"
    return fraction_readings(results_df).select(
        "sample_id", *named_expressions(**exprs)
    )
