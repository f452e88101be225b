"""Queries that run each stage of the two harmonisation plans on the tables in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from brackish import schemas
from brackish.archive import Archive
from brackish.functions.dates import serial_date
from brackish.functions.names import specimen_key
from brackish.operators import samples, stations, translation
from brackish.operators.detection import detection_profile
from brackish.operators.joins import broadcast_if_small
from brackish.operators.ordering import add_row_numbers
from brackish.operators.projection import EPSG_3011, add_lat_lon
from brackish.operators.selection import map_source_columns
from brackish.plans.observations import harmonise_observations
from brackish.plans.sheet import is_selected_station
from brackish.settings import SheetScope

# Output schema for a dataset that also requires the untranslated codes and the tissue factor.
AUDIT_LAYOUT = schemas.struct(
    basin=schemas.TEXT,
    station_name=schemas.TEXT,
    specimen_id=schemas.TEXT,
    year=schemas.LONG,
    month=schemas.INT,
    art=schemas.TEXT,
    kon=schemas.TEXT,
    organ=schemas.TEXT,
    liver_weight=schemas.NUMBER,
    contaminant=schemas.TEXT,
    value=schemas.NUMBER,
    tc=schemas.NUMBER,
    unit=schemas.TEXT,
    enhet=schemas.TEXT,
    matvstd=schemas.TEXT,
    analysinstrument=schemas.TEXT,
    analysmetod=schemas.TEXT,
)


def identify_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return in-scope regional results with a value and known substance, in the internal schema."""
    return Archive(spark, data_dir).results


def sampling_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each observation's sampling date, year, month, day and season."""
    df = translation.add_calendar(
        map_source_columns(Archive(spark, data_dir).observations)
    )
    return df.select("feature_id", "date", "year", "month", "day", "season")


def translate_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each observation's species, sex, tissue, site type and station to the target terms."""
    df = map_source_columns(Archive(spark, data_dir).observations)
    return translation.translate_vocabulary(df).select(
        "feature_id",
        "species",
        "species_en",
        "sex",
        "organ",
        "laboratory",
        "station_name",
    )


def standardise_units_and_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each observation's standard unit label and whether it is below the LOQ or LOD."""
    df = map_source_columns(Archive(spark, data_dir).observations)
    return translation.standardise_units_and_limits(df).select(
        "feature_id", "value", "unit", "loq_lod", "is_censored"
    )


def sample_fractions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean fat and dry-weight percentages for each laboratory sample."""
    return samples.sample_fractions(Archive(spark, data_dir).results)


def reproject_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproject each observation with valid coordinates to latitude and longitude, for maps."""
    points = stations.filter_valid_coordinates(Archive(spark, data_dir).observations)
    return add_lat_lon(points.select("feature_id", "e", "n"))


def station_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean latitude and longitude of each station's distinct in-scope positions."""
    return stations.station_coordinates(Archive(spark, data_dir).scoped_observations)


def conform_to_custom_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the harmonised observations conformed to ``AUDIT_LAYOUT``."""
    archive = Archive(spark, data_dir)
    return harmonise_observations(
        archive.observations,
        archive.lookup,
        archive.tissue_factors,
        layout=AUDIT_LAYOUT,
    )


def sheet_detection_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readings per analyte column at the selected stations and flag detected analytes."""
    archive = Archive(spark, data_dir)
    analytes = archive.sheet_layout.analyte_columns(SheetScope())
    return (
        detection_profile(archive.fish_sheet.where(is_selected_station()), analytes)
        .join(broadcast_if_small(archive.sheet_layout.to_table(spark)), "sheet_column")
        .select("sheet_column", "heading", "readings", "non_negative", "kept")
    )


def parse_sheet_headings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the substance, unit and tissue from each heading of the wide sheet."""
    return translation.parse_headings(Archive(spark, data_dir).sheet_headers).select(
        "sheet_column", "source_unit", "basis", "tissue", "contaminant", "unit", "organ"
    )


def unpivot_sheet_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot detected analytes at the selected stations, inferring censoring from the sign."""
    return Archive(spark, data_dir).sheet_readings


def sort_sheet_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the selected stations' samples, ordered by station and then by original row order."""
    selected = Archive(spark, data_dir).fish_sheet.where(is_selected_station())
    df = selected.select(
        "row_id", "lokal", specimen_key("lokal", "ar").alias("specimen_id")
    )
    return add_row_numbers(df, ["lokal", "row_id"], "sort_position").selectExpr(
        "row_id", "sort_position", "lokal AS station_name", "specimen_id"
    )


def recover_sheet_dates_and_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sheet sample's catch date and position, which the published rows omit."""
    reprojected = add_lat_lon(
        Archive(spark, data_dir).fish_sheet, "sweref_e", "sweref_n", EPSG_3011
    )
    return reprojected.select(
        "row_id", serial_date("fangstdatum").alias("date"), "latitude", "longitude"
    )
