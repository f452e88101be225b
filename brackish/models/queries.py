"""Entry points that fit each model to the tables in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from brackish.archive import Archive
from brackish.models import (
    adjustments,
    apportionment,
    lognormal,
    patterns,
    predictions,
    surface,
)
from brackish.models.effects import condition_on_exposure
from brackish.operators.samples import specimen_biology
from brackish.runtime import new_scratch_path


def fit_censored_lognormal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each contaminant's geometric mean and sigma, accounting for censored results."""
    return lognormal.fit_censored_lognormal(Archive(spark, data_dir).measurements())


def station_adjusted_year_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each contaminant's yearly level, adjusted for the stations sampled that year."""
    return adjustments.station_adjusted_year_index(
        Archive(spark, data_dir).measurements()
    )


def fit_tissue_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate muscle-to-liver conversion factors, including for PFAS with no existing factor."""
    return adjustments.fit_tissue_factors(Archive(spark, data_dir).results)


def length_adjusted_mercury(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust mercury in muscle to a standard length so fish of different sizes are comparable."""
    archive = Archive(spark, data_dir)
    biology = specimen_biology(archive.results)
    return adjustments.length_adjusted_mercury(archive.weight_bases, biology)


def impute_fat_percentage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each sample's fat percentage so all results can be normalised to lipid weight."""
    fat_predictions = predictions.impute_fat(Archive(spark, data_dir).results)
    return fat_predictions.write(new_scratch_path(spark, "fat"))


def classify_impacted_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all samples, including unlabelled ones, by similarity to those from impacted sites."""
    impact_predictions = predictions.classify_impacted(
        Archive(spark, data_dir).measurements()
    )
    return impact_predictions.write(new_scratch_path(spark, "impact"))


def cluster_congener_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group samples into four clusters of similar PCB profiles, which suggest common sources."""
    return patterns.cluster_profiles(_pcb_profiles(spark, data_dir))


def congener_principal_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the first three principal components of the samples' PCB profiles."""
    return patterns.principal_components(_pcb_profiles(spark, data_dir))


def apportion_contaminant_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each sample's contaminants into contributions from three fitted source profiles."""
    concentrations = apportionment.contaminant_levels(
        Archive(spark, data_dir).weight_bases
    )
    return apportionment.apportion_sources(concentrations)


def interpolate_concentration_surface(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate each series' concentrations along the whole coast, with prediction intervals."""
    archive = Archive(spark, data_dir)
    return surface.interpolate_surface(
        archive.measurements(positions=True), archive.coast_cells
    )


def fit_condition_on_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each contaminant's association with fish body condition within station and year."""
    archive = Archive(spark, data_dir)
    return condition_on_exposure(
        archive.weight_bases, specimen_biology(archive.results)
    )


def _pcb_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return patterns.congener_profiles(Archive(spark, data_dir).weight_bases)
