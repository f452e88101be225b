"""Data quality queries over the tables in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from brackish.archive import Archive
from brackish.plans.sheet import harmonise_readings
from brackish.quality import concentrations, downloads, lookup, losses, observations
from brackish.runtime import new_scratch_path


def quarantine_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine all unpublished observations and list each with the reason it was dropped."""
    archive = Archive(spark, data_dir)
    dropped = losses.find_dropped_observations(
        archive.observations, archive.lookup, archive.tissue_factors
    )
    quarantine = losses.write_quarantine(dropped, new_scratch_path(spark, "quarantine"))
    return quarantine.select(
        "feature_id", "reported_at", "ntlkemiparameterid", "reason"
    )


def sheet_reading_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the published readings per sheet column and report where the rest are dropped."""
    archive = Archive(spark, data_dir)
    return losses.sheet_reading_losses(
        archive.fish_sheet, archive.sheet_layout, archive.lookup, archive.tissue_factors
    )


def page_property_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift: properties the service added, omitted or sent with a different type."""
    return downloads.profile_property_drift(Archive(spark, data_dir).feature_pages)


def diff_download_against_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return field-level differences between stored results and later downloads."""
    archive = Archive(spark, data_dir)
    return downloads.find_changed_fields(
        archive.observations, archive.downloaded_features
    )


def validate_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lookup entry's validation errors and the number of results that use it."""
    archive = Archive(spark, data_dir)
    return lookup.validate_lookup(archive.lookup, archive.observations)


def lookup_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the codes changed in the latest lookup edition, with counts of affected results."""
    archive = Archive(spark, data_dir)
    return lookup.lookup_change_impact(
        archive.lookup, archive.newest_lookup, archive.observations
    )


def tissue_factor_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the stored and the latest tissue factors cover the PFAS muscle results."""
    archive = Archive(spark, data_dir)
    return lookup.tissue_factor_coverage(
        archive.results,
        stored_factors=archive.tissue_factors,
        newest_factors=archive.newest_tissue_factors,
    )


def unmapped_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unmapped source codes and suggest a correction for each."""
    archive = Archive(spark, data_dir)
    return observations.find_unmapped_codes(archive.observations, archive.lookup)


def duplicate_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find parameters reported more than once per sample: copies, corrections or replicates."""
    return observations.find_duplicate_results(Archive(spark, data_dir).observations)


def sample_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sample ids shared by multiple samples, which mixes up their fat readings."""
    return observations.find_sample_id_conflicts(Archive(spark, data_dir).observations)


def stray_station_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mistyped or swapped coordinates that distort a station's mean position."""
    return observations.find_position_outliers(Archive(spark, data_dir).observations)


def profile_observation_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness of each source field by sampling year."""
    return observations.profile_fields(Archive(spark, data_dir).observations)


def concentration_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find quantified results that deviate enough from comparable ones to suggest a unit error."""
    return concentrations.find_concentration_outliers(
        Archive(spark, data_dir).measurements()
    )


def wet_lipid_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare converted lipid values with those reported by the laboratory."""
    archive = Archive(spark, data_dir)
    harmonised = harmonise_readings(
        archive.sheet_readings,
        archive.sheet_layout,
        archive.lookup,
        archive.tissue_factors,
    )
    return concentrations.wet_lipid_agreement(harmonised)


def stratified_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 20 results per substance group and year for review against laboratory reports."""
    return concentrations.stratified_sample(Archive(spark, data_dir).results)
