"""Access to a directory of input tables, each stored under its standard name as ``<name>.parquet``."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from brackish import schemas
from brackish.operators.conversions import express_on_weight_bases
from brackish.operators.selection import restrict_to_scope
from brackish.plans.observations import harmonise_observations, identify_results
from brackish.plans.sheet import detected_readings, harmonise_sheet
from brackish.sources.editions import read_lookup, read_tissue_factors
from brackish.sources.pages import assemble_downloads
from brackish.sources.sheet_layout import SheetLayout
from brackish.sources.tables import read_table


class Archive:
    """Schema-validated input tables and the default pipeline stages that queries build on."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def _read(self, table: str, schema: StructType) -> DataFrame:
        return read_table(self.spark, self.path(table), schema)

    @cached_property
    def observations(self) -> DataFrame:
        return self._read("observations", schemas.OBSERVATIONS)

    @cached_property
    def feature_pages(self) -> DataFrame:
        return self._read("feature_pages", schemas.FEATURE_PAGES)

    @cached_property
    def fish_sheet(self) -> DataFrame:
        return self._read(
            "fish_sheet", schemas.struct(schemas.SHEET_SAMPLE, row_id=schemas.LONG)
        )

    @cached_property
    def workbooks(self) -> DataFrame:
        return self._read("workbooks", schemas.WORKBOOKS)

    @cached_property
    def sheet_headers(self) -> DataFrame:
        return self._read("sheet_headers", schemas.SHEET_HEADERS)

    @cached_property
    def lookup(self) -> DataFrame:
        return self._read("contaminants", schemas.LOOKUP)

    @cached_property
    def tissue_factors(self) -> DataFrame:
        return self._read("tissue_factors", schemas.TISSUE_FACTORS)

    @cached_property
    def lookup_files(self) -> DataFrame:
        return self._read("lookup_files", schemas.LOOKUP_FILES)

    @cached_property
    def factor_workbooks(self) -> DataFrame:
        return self._read("factor_workbooks", schemas.FACTOR_WORKBOOKS)

    @cached_property
    def coast_cells(self) -> DataFrame:
        return self._read("coast_cells", schemas.COAST_CELLS)

    @cached_property
    def sheet_layout(self) -> SheetLayout:
        return SheetLayout.from_table(self.sheet_headers)

    @cached_property
    def newest_lookup(self) -> DataFrame:
        return read_lookup(self.spark, self.path("lookup_files"))

    @cached_property
    def newest_tissue_factors(self) -> DataFrame:
        return read_tissue_factors(self.spark, self.path("factor_workbooks"))

    @cached_property
    def downloaded_features(self) -> DataFrame:
        return assemble_downloads(self.feature_pages)

    @cached_property
    def scoped_observations(self) -> DataFrame:
        return restrict_to_scope(self.observations)

    @cached_property
    def results(self) -> DataFrame:
        return identify_results(self.observations, self.lookup)

    @cached_property
    def sheet_readings(self) -> DataFrame:
        return detected_readings(self.fish_sheet, self.sheet_layout)

    @cached_property
    def sheet_measurements(self) -> DataFrame:
        return harmonise_sheet(
            self.fish_sheet, self.sheet_layout, self.lookup, self.tissue_factors
        )

    def measurements(
        self, *, fractions: bool = False, positions: bool = False
    ) -> DataFrame:
        """Return harmonised observations. Fraction and position columns need joins, so are opt-in."""
        output_schema = schemas.MEASUREMENTS
        if not fractions:
            output_schema = schemas.drop_fields(
                output_schema, *schemas.FRACTION_COLUMNS
            )
        if not positions:
            output_schema = schemas.drop_fields(
                output_schema, *schemas.POSITION_COLUMNS
            )
        return harmonise_observations(
            self.observations, self.lookup, self.tissue_factors, layout=output_schema
        )

    @cached_property
    def weight_bases(self) -> DataFrame:
        return express_on_weight_bases(self.measurements(fractions=True))
