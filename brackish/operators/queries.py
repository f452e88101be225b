"""Run individual steps of the two pipelines against the full tables in ``data_dir``.

Each query shows the effect of one rule, which is the quickest way to trace a published value.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brackish import schemas
from brackish.archive import Archive
from brackish.functions import named_expressions, names
from brackish.functions.dates import season
from brackish.functions.measures import needs_tissue_factor
from brackish.functions.numbers import has_number
from brackish.operators import (
    columns,
    conversions,
    detection,
    enrichment,
    reshape,
    samples,
    selection,
    stations,
    translation,
)
from brackish.operators.joins import join_attributes, broadcast_if_small
from brackish.operators.ordering import add_row_numbers
from brackish.plans import sheet
from brackish.settings import Scope, SheetScope
from brackish.sources.pages import PROPERTY_PREFIX, flatten_pages, explode_page_features

_CELL_KEYS = ("row_id", "sheet_column")


# Filtering and projecting observations


def project_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the pass-through source columns and rename them to match the target schema."""
    source_df = Archive(spark, data_dir).observations.select(
        "feature_id", *selection.SOURCE_COLUMN_MAPPING
    )
    return source_df.withColumnsRenamed(selection.SOURCE_COLUMN_MAPPING)


def map_source_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all observations with internal column names, before the lookup join."""
    schema = schemas.drop_fields(
        schemas.RESULTS, "contaminant", "substance_group", "cas_number"
    )
    return _load_mapped_observations(spark, data_dir).select(*schema.names)


def filter_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep observations with a contaminant code and a value that is neither null nor NaN."""
    valid_df = _load_mapped_observations(spark, data_dir).where(
        F.isnotnull("contaminant_code") & has_number("value")
    )
    return valid_df.select("feature_id", "contaminant_code", "value")


def exclude_purposes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep regional monitoring observations, excluding those with a null sampling purpose."""
    regional = Archive(spark, data_dir).observations.where(
        selection.is_regional(Scope())
    )
    return regional.select("feature_id", "provtagningssyfte")


def exclude_biological(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter identified results to concentrations, excluding biological measurements."""
    results = selection.exclude_biological(Archive(spark, data_dir).results)
    return results.select("feature_id", "contaminant", "substance_group", "value")


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform identified results to the target schema; columns not yet derived are null."""
    return columns.conform_to_layout(
        Archive(spark, data_dir).results, schemas.MEASUREMENTS
    )


# Downloaded features


def flatten_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the features of all valid pages, keeping their request metadata."""
    return flatten_pages(
        Archive(spark, data_dir).feature_pages, ["download_id", "start_index"]
    )


def strip_column_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the features of all valid pages and strip the property prefix from column names."""
    features = explode_page_features(Archive(spark, data_dir).feature_pages)
    return columns.strip_prefix(features, PROPERTY_PREFIX)


def union_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union stored and downloaded features, filling missing columns with nulls."""
    archive = Archive(spark, data_dir)
    return reshape.union_by_name(
        [archive.observations, flatten_pages(archive.feature_pages)]
    )


# Translating observations


def date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw date string with its parsed date, year, month and day."""
    df = translation.add_calendar(_load_mapped_observations(spark, data_dir))
    return df.select("feature_id", "provtagningsdatum", "date", "year", "month", "day")


def derive_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the published season and a variant that treats early July as spring."""
    return _load_mapped_observations(spark, data_dir).select(
        "feature_id",
        "date",
        season("date").alias("season"),
        season("date", fix_early_july=True).alias("season_without_gap"),
    )


def recode_species(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Swedish, Latin and English species names."""
    return _load_translated_observations(spark, data_dir).select(
        "feature_id", "art", "species", "species_en"
    )


def recode_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source sex code and its mapped label."""
    return _load_translated_observations(spark, data_dir).select(
        "feature_id", "kon", "sex"
    )


def recode_organ(spark: SparkSession, data_dir: str) -> DataFrame:
    """Translate liver and muscle to English, leaving other tissue names unchanged."""
    return _load_translated_observations(spark, data_dir).select("feature_id", "organ")


def recode_site_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the site type and its mapped label, stored as ``laboratory`` in the target schema."""
    return _load_translated_observations(spark, data_dir).select(
        "feature_id", "provplatstyp", "laboratory"
    )


def alias_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return station names, prefixing bare abbreviations with the town name."""
    return _load_translated_observations(spark, data_dir).select(
        "feature_id", "station_name"
    )


def recode_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source unit and its standard label."""
    df = translation.standardise_units_and_limits(
        _load_mapped_observations(spark, data_dir)
    )
    return df.select("feature_id", "enhet", "unit")


def censor_from_qualifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the qualifier with its derived LOQ/LOD label and censoring flag."""
    df = translation.standardise_units_and_limits(
        _load_mapped_observations(spark, data_dir)
    )
    return df.select("feature_id", "matvstd", "loq_lod", "is_censored")


# Enriching observations with sample, station and substance data


def mean_fractions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and count of each sample's fat and dry-weight readings."""
    readings = samples.fraction_readings(Archive(spark, data_dir).results)
    aggregates = named_expressions(readings="count(*)", value="avg(value)")
    return readings.groupBy("sample_id", "contaminant").agg(*aggregates)


def pivot_fractions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each sample's fat and dry-weight percentages into columns."""
    return samples.sample_fractions(Archive(spark, data_dir).results)


def join_sample_fractions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each concentration to its sample's fat and dry-weight percentages."""
    results = Archive(spark, data_dir).results
    concentrations = selection.exclude_biological(results)
    facts = concentrations.select("feature_id", "sample_id", "contaminant", "value")
    return join_attributes(facts, samples.sample_fractions(results), ["sample_id"])


def distinct_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct positions of each station."""
    return stations.distinct_positions(Archive(spark, data_dir).observations)


def station_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's centroid and position count, without filtering by scope."""
    return stations.station_centroids(distinct_positions(spark, data_dir))


def join_station_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each identified result to its station's centroid."""
    archive = Archive(spark, data_dir)
    coordinates = stations.station_coordinates(archive.scoped_observations)
    return join_attributes(
        archive.results.select("feature_id", "station_name"),
        coordinates,
        ["station_name"],
    )


def join_lookup_by_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner-join observations to the lookup on contaminant code."""
    archive = Archive(spark, data_dir)
    codes = selection.map_source_columns(archive.observations).select(
        "contaminant_code", "feature_id"
    )
    return enrichment.join_lookup(codes, archive.lookup, "contaminant_code")


def join_factor_by_species(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left-join identified results to the tissue factors on contaminant and species."""
    archive = Archive(spark, data_dir)
    translated = translation.translate_vocabulary(archive.results)
    return enrichment.join_factors(translated, archive.tissue_factors).select(
        "feature_id",
        "contaminant",
        "substance_group",
        "species_en",
        "organ",
        "value",
        "tc",
    )


def unpivot_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per valid tissue factor, with the number of results it applies to."""
    archive = Archive(spark, data_dir)
    keys = ["contaminant", "species_en"]
    translated = translation.translate_vocabulary(archive.results)
    to_convert = translated.where(needs_tissue_factor("substance_group", "organ"))
    usage_counts = to_convert.groupBy(*keys).agg(F.count("*").alias("results"))
    factors = enrichment.unpivot_factors(archive.tissue_factors)
    return factors.join(usage_counts, keys, "left").fillna(0, ["results"])


def convert_tissue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert muscle PFAS results to liver concentrations, or to null if there is no factor."""
    return conversions.convert_tissue(join_factor_by_species(spark, data_dir))


# Filtering and reshaping the wide sheet


def filter_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the sheet to samples from the selected stations."""
    selected = Archive(spark, data_dir).fish_sheet.where(sheet.is_selected_station())
    return selected.select("row_id", *schemas.SHEET_SAMPLE.names)


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the sheet's congener sum columns to avoid double counting."""
    archive = Archive(spark, data_dir)
    return archive.fish_sheet.drop(
        *archive.sheet_layout.named(SheetScope().excluded_headings)
    )


def select_column_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the sheet's analyte column ranges."""
    archive = Archive(spark, data_dir)
    ranges = [
        archive.sheet_layout.named(bounds) for bounds in SheetScope().analyte_ranges
    ]
    complete_ranges = [tuple(bounds) for bounds in ranges if len(bounds) == 2]
    return columns.select_ranges(
        archive.fish_sheet, ("row_id", "lokal"), *complete_ranges
    )


def column_detection_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile detections in every sheet column, text or numeric, across all stations."""
    archive = Archive(spark, data_dir)
    return detection.detection_profile(archive.fish_sheet, archive.sheet_layout.names)


def prune_undetected_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter to the selected stations, then drop analyte columns with no detections."""
    archive = Archive(spark, data_dir)
    analytes = archive.sheet_layout.analyte_columns(SheetScope())
    selected = archive.fish_sheet.where(sheet.is_selected_station()).select(
        "row_id", *analytes
    )
    return detection.prune_undetected(selected, analytes)


def sort_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number all samples, ordered by station (nulls last) and then by sheet row."""
    df = Archive(spark, data_dir).fish_sheet.select("row_id", "lokal")
    return add_row_numbers(df, ["lokal", "row_id"], "sort_position")


def specimen_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sample's station and year with the specimen ID derived from them."""
    key = names.specimen_key("lokal", "ar").alias("specimen_id")
    return Archive(spark, data_dir).fish_sheet.select("row_id", "lokal", "ar", key)


def unpivot_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the sheet to one row per non-empty reading."""
    return _unpivot_sheet_cells(Archive(spark, data_dir))


def censor_from_sign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each signed reading to an absolute value and a below-limit censoring flag."""
    return conversions.censor_from_sign(unpivot_measurements(spark, data_dir))


def add_constants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the sheet's implicit species and class to the detected readings."""
    return sheet.label_as_perch(
        Archive(spark, data_dir).sheet_readings.select(*_CELL_KEYS, "value")
    )


# Enriching readings with metadata from column headings


def split_measure_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading with the analyte, unit, basis and tissue parsed from its heading."""
    parts = {
        name: F.col(name) for name in ("analyte", "source_unit", "basis", "tissue")
    }
    return _cells_with_heading(spark, data_dir, **parts)


def alias_contaminants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading with its analyte name, resolving the two known aliases."""
    return _cells_with_heading(
        spark, data_dir, analyte=names.resolve_analyte_alias("analyte")
    )


def clean_contaminant_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading with its analyte name uppercased and stripped of punctuation."""
    normalised = names.normalise_name(names.resolve_analyte_alias("analyte"))
    return _cells_with_heading(spark, data_dir, analyte=normalised)


def rewrite_congener_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading with its analyte name in lookup format, including congener prefixes."""
    return _cells_with_heading(spark, data_dir, contaminant=F.col("contaminant"))


def recode_unit_and_basis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading with the standard label for its heading's unit and weight basis."""
    return _cells_with_heading(spark, data_dir, unit=F.col("unit"))


def join_lookup_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner-join detected readings to the lookup on contaminant name."""
    return _load_identified_readings(Archive(spark, data_dir)).select(
        *_CELL_KEYS, "contaminant", "contaminant_code", "substance_group", "cas_number"
    )


def join_factor_by_contaminant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left-join identified readings to the perch tissue factors on contaminant."""
    archive = Archive(spark, data_dir)
    df = enrichment.join_perch_factors(
        _load_identified_readings(archive), archive.tissue_factors
    )
    return df.select(*_CELL_KEYS, "contaminant", "value", "tc")


def normalise_to_lipid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return identified readings with wet-weight PCBs and BFRs normalised to lipid weight."""
    df = conversions.normalise_to_lipid(
        _load_identified_readings(Archive(spark, data_dir))
    )
    return df.select(*_CELL_KEYS, "substance_group", "fat_percentage", "value", "unit")


def _load_mapped_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return selection.map_source_columns(Archive(spark, data_dir).observations)


def _load_translated_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return translation.translate_vocabulary(_load_mapped_observations(spark, data_dir))


def _unpivot_sheet_cells(archive: Archive) -> DataFrame:
    reading_columns = sheet.reading_columns(archive.fish_sheet)
    return reshape.unpivot_numbers(
        archive.fish_sheet, ["row_id"], reading_columns, "sheet_column", "reading"
    )


def _cells_with_heading(
    spark: SparkSession, data_dir: str, **derived: Column
) -> DataFrame:
    archive = Archive(spark, data_dir)
    headings = translation.parse_headings(broadcast_if_small(archive.sheet_headers))
    joined = _unpivot_sheet_cells(archive).join(
        headings.withColumns(derived), "sheet_column"
    )
    return joined.select(*_CELL_KEYS, "reading", *derived)


def _load_identified_readings(archive: Archive) -> DataFrame:
    return sheet.identify_readings(
        archive.sheet_readings, archive.sheet_layout, archive.lookup
    )
