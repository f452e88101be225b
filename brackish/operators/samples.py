"""Aggregate sample and specimen attributes that the service reports as separate result rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brackish.functions import named_expressions
from brackish.functions.numbers import is_positive
from brackish.vocabulary import DRY_WEIGHT_CODE, FAT_CODE

# Maps each output column to the body measurement's name in the lookup.
BODY_MEASURES = {
    "length_cm": "body_length",
    "mass_g": "body_mass",
    "age_years": "age_years",
}


def fraction_readings(results: DataFrame) -> DataFrame:
    """Filter identified results to fat and dry-weight readings."""
    return results.where(F.col("contaminant_code").isin(FAT_CODE, DRY_WEIGHT_CODE))


def sample_fractions(results: DataFrame) -> DataFrame:
    """Compute the mean ``fat_percentage`` and ``dry_weight_percentage`` per sample.

    All readings are included, and those with a null sample ID form one group. Averaging and
    pivoting share one aggregation, so hot keys are partially aggregated before the shuffle.
    """
    means = named_expressions(
        fat_percentage=f"avg(IF(contaminant_code = '{FAT_CODE}', value, NULL))",
        dry_weight_percentage=f"avg(IF(contaminant_code = '{DRY_WEIGHT_CODE}', value, NULL))",
    )
    return fraction_readings(results).groupBy("sample_id").agg(*means)


def specimen_biology(results: DataFrame) -> DataFrame:
    """Compute each specimen's mean length, mass and age, and Fulton's condition factor."""
    is_body_measure = F.col("contaminant").isin(*BODY_MEASURES.values())
    means = {
        column: f"avg(IF(contaminant = '{name}', value, NULL))"
        for column, name in BODY_MEASURES.items()
    }
    return (
        results.where(
            is_body_measure & F.isnotnull("specimen_id") & is_positive("value")
        )
        .groupBy("specimen_id")
        .agg(*named_expressions(**means))
        .withColumn(
            "condition_factor", F.expr("try_divide(100 * mass_g, pow(length_cm, 3))")
        )
    )
