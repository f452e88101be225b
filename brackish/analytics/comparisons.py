"""Compare concentrations by station or site type with those at reference sites."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brackish.analytics.series import SERIES_KEYS, comparable
from brackish.functions import named_expressions
from brackish.operators.joins import join_attributes
from brackish.operators.medians import medians
from brackish.operators.reshape import union_by_name
from brackish.vocabulary import REFERENCE_SITE


def compare_with_reference_sites(
    sheet_df: DataFrame, service_df: DataFrame, species_en: str = "perch"
) -> DataFrame:
    """Compare each sheet station's yearly median with that of all the service's reference sites."""
    join_keys = ["year", "contaminant", "organ", "unit"]
    is_reference = (F.col("laboratory") == REFERENCE_SITE) & (
        F.col("species_en") == species_en
    )
    # Pool the reference sites under a null station name to compute both sides' medians in one pass.
    combined_df = union_by_name(
        [
            sheet_df.where("station_name IS NOT NULL").select(
                "station_name", *join_keys, "value"
            ),
            service_df.where(is_reference).select(*join_keys, "value"),
        ]
    )
    medians_df = medians(
        comparable(combined_df, "year", positive=True), ["station_name", *join_keys]
    )
    reference_df = medians_df.where("station_name IS NULL").selectExpr(
        *join_keys, "results AS reference_results", "median AS reference_median"
    )
    return join_attributes(
        medians_df.where("station_name IS NOT NULL"), reference_df, join_keys
    ).withColumns(
        {
            "reference_results": F.expr("coalesce(reference_results, 0)"),
            "ratio": F.expr("median / reference_median"),
        }
    )


def site_type_enrichment(measurements: DataFrame) -> DataFrame:
    """Compute each site type's geometric mean ratio to reference sites, weighting stations equally."""
    reference_mean = F.when(
        F.col("site_type") == REFERENCE_SITE, F.col("geometric_mean")
    )
    return (
        comparable(measurements, "station_name", "laboratory", positive=True)
        .groupBy(
            *SERIES_KEYS, *named_expressions(site_type="laboratory"), "station_name"
        )
        .agg(*named_expressions(log_level="avg(ln(value))"))
        .groupBy(*SERIES_KEYS, "site_type")
        .agg(
            *named_expressions(
                stations="count(*)", geometric_mean="exp(avg(log_level))"
            )
        )
        .withColumn(
            "enrichment",
            F.col("geometric_mean")
            / F.max(reference_mean).over(Window.partitionBy(*SERIES_KEYS)),
        )
    )
