"""Model the association between fish body condition and contaminant exposure."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brackish.functions import named_expressions
from brackish.functions.numbers import is_positive
from brackish.operators.joins import join_attributes

_EXPOSURE_KEYS = ("species_en", "organ", "contaminant")
_MIN_SPREAD = 1e-9


def condition_on_exposure(weight_bases: DataFrame, biology: DataFrame) -> DataFrame:
    """Estimate the factor by which condition changes ``per_doubling`` of wet-weight concentration.

    The regression uses station-year fixed effects, so only fish caught together are compared. It
    therefore needs only the within-group moments, which are computed in two aggregations.
    ``lower`` and ``upper`` are two standard errors from the estimate. All three are null if
    exposure does not vary or there are no residual degrees of freedom.
    """
    conditions = biology.where("condition_factor IS NOT NULL").selectExpr(
        "specimen_id", "ln(condition_factor) AS y"
    )
    exposures = (
        weight_bases.where(is_positive("ng_g_wet"))
        .where(
            "station_name IS NOT NULL AND organ IS NOT NULL AND specimen_id IS NOT NULL"
        )
        .groupBy(*_EXPOSURE_KEYS, "station_name", "year", "specimen_id")
        .agg(*named_expressions(x="avg(log2(ng_g_wet))"))
    )
    moments = (
        join_attributes(exposures, conditions, ["specimen_id"], "inner")
        .groupBy(*_EXPOSURE_KEYS, "station_name", "year")
        .agg(
            *named_expressions(
                n="count(*)", xx="var_pop(x)", xy="covar_pop(x, y)", yy="var_pop(y)"
            )
        )
        .groupBy(*_EXPOSURE_KEYS)
        .agg(
            *named_expressions(points="sum(n)", station_years="count(*)"),
            *named_expressions(xx="sum(n * xx)", xy="sum(n * xy)", yy="sum(n * yy)"),
        )
    )
    dof_sql = "(points - station_years - 1)"
    is_estimable = F.expr(f"{dof_sql} >= 1 AND xx >= {_MIN_SPREAD}")
    slope = F.when(is_estimable, F.expr("xy / xx"))
    std_error = F.when(
        is_estimable, F.expr(f"sqrt(greatest(yy - xy * xy / xx, 0) / ({dof_sql} * xx))")
    )
    return moments.select(
        *_EXPOSURE_KEYS,
        "points",
        "station_years",
        F.exp(slope).alias("per_doubling"),
        F.exp(slope - 2 * std_error).alias("lower"),
        F.exp(slope + 2 * std_error).alias("upper"),
    )
