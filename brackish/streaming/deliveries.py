"""Streaming jobs for deliveries that require parsing: service pages and workbooks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brackish import schemas
from brackish.operators.detection import detection_profile
from brackish.operators.versions import newest
from brackish.plans.sheet import is_selected_station, unpivot_readings
from brackish.runtime import cached
from brackish.settings import SheetScope
from brackish.sinks.batches import BatchTable, KeyedTable
from brackish.sources.pages import PAGES_PER_ROW_GROUP, bad_pages, flatten_pages
from brackish.sources.sheet_layout import SheetLayout
from brackish.sources.workbooks import (
    REJECTED_WORKBOOKS_SCHEMA,
    read_sheet_rows,
    rejected_workbooks,
    extract_typed_samples,
)
from brackish.streaming.base import StreamJob

_BAD_PAGES_SCHEMA = schemas.struct(schemas.FEATURE_PAGES, reason=schemas.TEXT)
_SIGHTINGS_SCHEMA = schemas.struct(
    schemas.struct(
        feature_id=schemas.TEXT,
        sightings=schemas.LONG,
        first_fetched=schemas.TIMESTAMP_NTZ,
        last_fetched=schemas.TIMESTAMP_NTZ,
        page_id=schemas.LONG,
        feature_no=schemas.INT,
    ),
    schemas.SOURCE_FIELDS,
)
_READINGS_SCHEMA = schemas.struct(
    workbook_id=schemas.LONG,
    sheet_row=schemas.INT,
    sheet_column=schemas.TEXT,
    specimen_id=schemas.TEXT,
    station_name=schemas.TEXT,
    year=schemas.INT,
    number_individuals=schemas.INT,
    fat_percentage=schemas.NUMBER,
    value=schemas.NUMBER,
    is_censored=schemas.BOOLEAN,
)
_SHEET_COLUMNS_SCHEMA = schemas.struct(sheet_column=schemas.TEXT)


class FeatureSightings(StreamJob):
    """Track the latest record and occurrence count of each feature across valid pages."""

    input_schema = schemas.FEATURE_PAGES

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(folder)
        self.quarantine = BatchTable(
            spark, f"{folder}/quarantine", _BAD_PAGES_SCHEMA, PAGES_PER_ROW_GROUP
        )
        self.features = KeyedTable(
            spark, f"{folder}/features", _SIGHTINGS_SCHEMA, ["feature_id"], self._merge
        )

    @staticmethod
    def _merge(rows: DataFrame) -> DataFrame:
        return newest(
            rows,
            ["feature_id"],
            ["last_fetched", "page_id", "feature_no"],
            sightings="sum(sightings)",
            first_fetched="min(first_fetched)",
        )

    def absorb(self, rows: DataFrame, batch_id: int) -> None:
        self.quarantine.write(bad_pages(rows), batch_id)
        sightings_df = (
            flatten_pages(rows, ["page_id", "fetched_at"])
            .where("feature_id IS NOT NULL")
            .withColumns(
                {"sightings": F.expr("1L"), "first_fetched": F.col("fetched_at")}
            )
            .withColumnRenamed("fetched_at", "last_fetched")
        )
        self.features.upsert(sightings_df, batch_id)

    def read(self) -> DataFrame:
        return self.features.read().drop("page_id", "feature_no")


class WorkbookReadings(StreamJob):
    """Extract readings for the selected stations from incoming workbooks.

    An analyte's readings are buffered until it is detected in at least one workbook. The batch
    containing the first detection also publishes the analyte's backlog.
    """

    input_schema = schemas.WORKBOOKS

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        headings: SheetLayout,
        scope: SheetScope = SheetScope(),
    ):
        super().__init__(folder)
        self.headings = headings
        self.scope = scope
        self.rejected = BatchTable(
            spark, f"{folder}/rejected", REJECTED_WORKBOOKS_SCHEMA
        )
        self.detected = BatchTable(spark, f"{folder}/detected", _SHEET_COLUMNS_SCHEMA)
        self.held = BatchTable(spark, f"{folder}/held", _READINGS_SCHEMA)
        self.published = BatchTable(spark, f"{folder}/published", _READINGS_SCHEMA)

    def absorb(self, rows: DataFrame, batch_id: int) -> None:
        analytes = self.headings.analyte_columns(self.scope)
        already_detected = _collect_column_names(self.detected.read(before=batch_id))
        undetected = [name for name in analytes if name not in already_detected]

        with cached(
            read_sheet_rows(rows, self.headings, self.scope.sheet_name)
        ) as sheet_df:
            self.rejected.write(rejected_workbooks(sheet_df), batch_id)
            samples_df = extract_typed_samples(sheet_df, self.headings).where(
                is_selected_station(self.scope)
            )
            detections_df = detection_profile(samples_df, undetected).where("kept")
            newly_detected = _collect_column_names(
                self.detected.write(detections_df, batch_id)
            )

            readings_df = unpivot_readings(
                samples_df, analytes, ["workbook_id", "sheet_row"]
            )
            is_detected = F.col("sheet_column").isin(already_detected + newly_detected)
            backlog_df = self.held.read(before=batch_id).where(
                F.col("sheet_column").isin(newly_detected)
            )
            self.held.write(readings_df.where(~is_detected), batch_id)
            self.published.write(
                readings_df.where(is_detected).unionByName(backlog_df), batch_id
            )

    def read(self) -> DataFrame:
        return self.published.read()


def _collect_column_names(columns_df: DataFrame) -> list[str]:
    """Collect sheet column names to the driver. The result size is bounded by the sheet width."""
    return [row.sheet_column for row in columns_df.collect()]
