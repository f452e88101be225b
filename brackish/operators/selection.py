"""Filter raw observations and map source columns to their internal names."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brackish.functions.dates import sampling_date
from brackish.settings import Scope
from brackish.vocabulary import BIOLOGICAL

# Source-to-target names for columns that only need renaming.
SOURCE_COLUMN_MAPPING = {
    "provkodoriginal": "specimen_id",
    "rapportkodlabb": "sample_id",
    "provplatsnamn": "station_name",
    "nationellt_provplatsid": "station_code",
    "antal": "number_individuals",
    "ntlkemiparameterid": "contaminant_code",
    "matvardetal": "value",
    "matosakerhet": "uncertainty",
}


def in_scope(scope: Scope) -> Column:
    """Return a predicate matching the scope's species, habitat, medium and sampling years.

    Years are compared on the raw date string to allow predicate pushdown; valid date strings sort
    chronologically. The upper bound of December 32 includes every timestamp on December 31.
    """
    raw_date = F.col("provtagningsdatum")
    return (
        F.col("art").isin(*scope.species)
        & (F.col("provplatsmiljo") == scope.habitat)
        & (F.col("media") == scope.medium)
        & raw_date.between(
            f"{scope.first_year:04d}-01-01", f"{scope.last_year:04d}-12-32"
        )
        & F.isnotnull(sampling_date(raw_date))
    )


def is_regional(scope: Scope) -> Column:
    """Return a predicate matching sampling purposes that are neither null nor excluded."""
    purpose = F.col("provtagningssyfte")
    return F.isnotnull(purpose) & ~purpose.isin(*scope.excluded_purposes)


def restrict_to_scope(observations: DataFrame, scope: Scope = Scope()) -> DataFrame:
    """Filter observations to ``scope``, regardless of sampling purpose."""
    return observations.where(in_scope(scope))


def map_source_columns(observations: DataFrame) -> DataFrame:
    """Rename source columns to their internal names and add the sampling ``date`` and ``year``."""
    with_date = observations.withColumn("date", sampling_date("provtagningsdatum"))
    return with_date.withColumn("year", F.year("date")).withColumnsRenamed(
        SOURCE_COLUMN_MAPPING
    )


def exclude_biological(results: DataFrame) -> DataFrame:
    """Drop biological measurements (fat, length, age, etc.) and rows with no substance group."""
    return results.where(F.col("substance_group") != BIOLOGICAL)
