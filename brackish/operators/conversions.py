"""Conversions between tissues and weight bases. None of these requires a shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brackish.functions.measures import (
    needs_lipid_basis,
    needs_tissue_factor,
    per_lipid_weight,
)
from brackish.functions.numbers import is_finite, percentage_or_null
from brackish.schemas import FRACTION_COLUMNS
from brackish.vocabulary import LIVER, NG_G_LIPID


def censor_from_sign(readings: DataFrame) -> DataFrame:
    """Split ``reading`` into value and censoring flag. Sheets store non-detects as negated limits."""
    return readings.withColumns(
        {"value": F.abs("reading"), "is_censored": F.expr("reading <= 0")}
    ).drop("reading")


def convert_tissue(results: DataFrame) -> DataFrame:
    """Convert PFAS in muscle to liver concentrations using the factor ``tc``.

    If the factor is missing the value becomes null, so it is never mislabelled as a liver value.
    """
    needs_conversion = needs_tissue_factor("substance_group", "organ")
    return _replace_where(
        results, needs_conversion, value=F.expr("value * tc"), organ=F.lit(LIVER)
    )


def normalise_to_lipid(results: DataFrame) -> DataFrame:
    """Convert wet-weight PCBs and flame retardants to lipid weight using ``fat_percentage``."""
    needs_conversion = needs_lipid_basis("substance_group", "unit")
    value = per_lipid_weight("value", "fat_percentage")
    return _replace_where(
        results, needs_conversion, value=value, unit=F.lit(NG_G_LIPID)
    )


def express_on_weight_bases(measurements: DataFrame) -> DataFrame:
    """Keep finite results that have a unit and add ``ng_g_wet``, ``ng_g_lipid`` and ``ng_g_dry``.

    The reported basis is only rescaled. The other two need the sample's own fat or dry-weight
    percentage, and are null where that is missing or invalid.
    """
    ng_g = F.expr("value * IF(unit LIKE 'ug%', 1000, 1) / IF(unit LIKE 'pg%', 1000, 1)")
    fat_fraction, dry_fraction = (
        F.when(F.isnotnull("sample_id"), percentage_or_null(percentage_col) / 100)
        for percentage_col in FRACTION_COLUMNS
    )
    is_lipid = F.expr("unit LIKE '%lw-1'")
    is_dry = F.expr("unit LIKE '%dw-1'")
    wet_factor = (
        F.when(is_lipid, fat_fraction).when(is_dry, dry_fraction).otherwise(1.0)
    )
    return measurements.where(F.isnotnull("unit") & is_finite("value")).withColumns(
        {
            "ng_g_wet": ng_g * wet_factor,
            "ng_g_lipid": ng_g
            * F.when(is_lipid, 1.0).otherwise(F.try_divide(wet_factor, fat_fraction)),
            "ng_g_dry": ng_g
            * F.when(is_dry, 1.0).otherwise(F.try_divide(wet_factor, dry_fraction)),
        }
    )


def _replace_where(
    df: DataFrame, condition: Column, **replacements: Column
) -> DataFrame:
    """Conditionally replace columns in one projection, so each expression uses the original row."""
    return df.withColumns(
        {
            name: F.when(condition, new_value).otherwise(F.col(name))
            for name, new_value in replacements.items()
        }
    )
