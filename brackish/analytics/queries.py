"""Analytics queries, each run on the tables in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from brackish.analytics import comparisons, correlations, geography, summaries, trends
from brackish.archive import Archive
from brackish.operators import samples


def express_on_weight_bases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert results to ng/g of wet, lipid and dry weight so laboratories can be compared."""
    return Archive(spark, data_dir).weight_bases.select(
        "specimen_id",
        "sample_id",
        "station_name",
        "year",
        "species_en",
        "organ",
        "contaminant",
        "substance_group",
        "is_censored",
        "ng_g_wet",
        "ng_g_lipid",
        "ng_g_dry",
    )


def specimen_biology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each specimen's length, mass, age and condition, derived from unpublished rows."""
    return samples.specimen_biology(Archive(spark, data_dir).results)


def specimen_exposure_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per specimen with its biology and main contaminants, for effect studies."""
    archive = Archive(spark, data_dir)
    return summaries.exposure_matrix(
        archive.weight_bases, samples.specimen_biology(archive.results)
    )


def substance_group_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lower- and upper-bound sums of PCBs, BFRs and PFAS for each sample."""
    return summaries.substance_group_sums(Archive(spark, data_dir).measurements())


def station_year_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the core reporting table of contaminant concentrations by station and year."""
    return summaries.station_year_summary(Archive(spark, data_dir).measurements())


def detection_rate_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of quantified results by group, contaminant and year, with subtotals."""
    return summaries.detection_rate_rollup(Archive(spark, data_dir).measurements())


def top_stations_by_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten stations by median concentration for each contaminant series."""
    return summaries.top_stations(Archive(spark, data_dir).measurements())


def censored_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate yearly medians without imputing values for left-censored results."""
    return summaries.censored_medians(Archive(spark, data_dir).measurements())


def approx_concentration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of each contaminant's concentrations over all years."""
    return summaries.approximate_quantiles(Archive(spark, data_dir).measurements())


def approx_coverage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct sample and station counts for each parameter, per year and overall."""
    return summaries.approximate_coverage(Archive(spark, data_dir).scoped_observations)


def monitoring_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each station's runs of consecutive monitored years and the gaps between them."""
    return trends.monitoring_runs(Archive(spark, data_dir).measurements())


def monotonic_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rank-based monotonic trend statistics for each station's series."""
    return trends.monotonic_trends(Archive(spark, data_dir).measurements())


def fit_time_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each station's yearly change and latest concentration from a log-linear fit."""
    return trends.log_linear_trends(Archive(spark, data_dir).measurements())


def compare_sheet_with_reference_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the sheet's stations with the service's reference sites by year."""
    archive = Archive(spark, data_dir)
    return comparisons.compare_with_reference_sites(
        archive.sheet_measurements, archive.measurements()
    )


def site_type_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ratio of concentrations at each site type to those at reference sites."""
    return comparisons.site_type_enrichment(Archive(spark, data_dir).measurements())


def contaminant_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between contaminants across samples."""
    return correlations.contaminant_correlations(Archive(spark, data_dir).weight_bases)


def grid_cell_concentrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate concentrations on a grid of 0.25 degrees latitude by 0.5 degrees longitude."""
    return geography.grid_cell_concentrations(
        Archive(spark, data_dir).measurements(positions=True)
    )


def nearest_reference_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each non-reference station to the nearest reference station for the same species."""
    return geography.nearest_reference_stations(
        Archive(spark, data_dir).scoped_observations
    )


def cluster_stations_into_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster neighbouring stations into areas so their short time series can be pooled."""
    return geography.sampling_areas(Archive(spark, data_dir).scoped_observations)


def link_station_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each station's aliases to a canonical name using shared station codes."""
    return geography.station_identities(Archive(spark, data_dir).observations)
