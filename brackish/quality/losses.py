"""Report which results and readings are dropped before publication, and why."""

import logging

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from brackish import schemas, vocabulary
from brackish.functions import constant, named_expressions
from brackish.functions.dates import sampling_date
from brackish.functions.measures import (
    needs_lipid_basis,
    needs_tissue_factor,
    per_lipid_weight,
)
from brackish.functions.numbers import has_number
from brackish.functions.recode import recode
from brackish.operators.detection import detected_columns
from brackish.operators.enrichment import (
    join_lookup,
    join_perch_factors,
    substances,
    unpivot_factors,
)
from brackish.operators.joins import broadcast_if_small
from brackish.operators.reshape import unpivot_numbers
from brackish.operators.selection import in_scope, is_regional
from brackish.operators.translation import parse_headings
from brackish.plans.sheet import is_selected_station, reading_columns
from brackish.runtime import create_local_dataframe, materialise
from brackish.settings import Scope, SheetScope
from brackish.sinks.files import write_parquet
from brackish.sources.sheet_layout import SheetLayout

# Reasons for dropping an observation, in the order the plan checks them.
DROP_REASONS = (
    "bad_date",
    "out_of_scope",
    "excluded_purpose",
    "unknown_code",
    "no_value",
    "biological",
    "no_factor",
)

logger = logging.getLogger(__name__)


def find_dropped_observations(
    observations: DataFrame,
    lookup: DataFrame,
    tissue_factors: DataFrame,
    scope: Scope = Scope(),
) -> DataFrame:
    """Return observations that produce no published row, with all columns and a drop ``reason``.

    The lookup and factors are pre-aggregated to one row per code, so the join does not fan out
    and the plan needs no shuffle.
    """
    codes = broadcast_if_small(
        materialise(_summarise_codes(lookup, tissue_factors), "codes")
    )
    organ = recode("organ", vocabulary.SERVICE_ORGANS, keep_unknown=True)
    needs_factor = F.col("only_pfas") & F.equal_null(organ, F.lit(vocabulary.MUSCLE))
    factors = F.try_element_at("factors", "art")
    pass_conditions = {
        "bad_date": F.isnotnull(sampling_date("provtagningsdatum")),
        "out_of_scope": in_scope(scope),
        "excluded_purpose": is_regional(scope),
        "unknown_code": F.isnotnull("factors"),
        "no_value": has_number("matvardetal"),
        "biological": F.col("is_concentration"),
        "no_factor": ~needs_factor | _can_convert(F.col("matvardetal"), factors),
    }
    drop_reason = F.coalesce(
        *[
            F.when(pass_conditions[reason], None).otherwise(reason)
            for reason in DROP_REASONS
        ]
    )
    return (
        observations.join(codes, "ntlkemiparameterid", "left")
        .select(*observations.columns, drop_reason.alias("reason"))
        .where("reason IS NOT NULL")
    )


def write_quarantine(dropped: DataFrame, output_dir: str) -> DataFrame:
    """Write and return the ``dropped`` observations, and write counts per reason to ``reasons``."""
    metrics = Observation()
    count_exprs = named_expressions(
        **{reason: f"count_if(reason = '{reason}')" for reason in DROP_REASONS}
    )
    quarantined = write_parquet(
        dropped.observe(metrics, *count_exprs), f"{output_dir}/dropped"
    )
    schema = schemas.struct(reason=schemas.TEXT, results=schemas.LONG)
    counts = create_local_dataframe(
        quarantined.sparkSession, metrics.get.items(), schema
    )
    write_parquet(counts.coalesce(1), f"{output_dir}/reasons")
    logger.info("quarantined in %s: %s", output_dir, metrics.get)
    return quarantined


def sheet_reading_losses(
    sheet: DataFrame,
    headings: SheetLayout,
    lookup: DataFrame,
    tissue_factors: DataFrame,
    scope: SheetScope = SheetScope(),
) -> DataFrame:
    """Count non-empty cells per reading column and ``outcome`` (published, or the drop reason)."""
    analytes = headings.analyte_columns(scope)
    detected = detected_columns(sheet.where(is_selected_station(scope)), analytes)
    needs_factor = needs_tissue_factor("substance_group", "organ")
    needs_lipid = needs_lipid_basis("substance_group", "unit")
    column_conversions = (
        parse_headings(headings.to_table(sheet.sparkSession))
        .transform(
            join_lookup, lookup.where("substance_group IS NOT NULL"), "contaminant"
        )
        .transform(join_perch_factors, tissue_factors)
        .groupBy("sheet_column")
        .agg(
            F.bool_or(~needs_factor & ~needs_lipid).alias("unconverted"),
            F.bool_or(needs_factor).alias("to_liver"),
            F.bool_or(needs_lipid).alias("to_lipid"),
            _factor_range(needs_factor).alias("factors"),
        )
    )
    value = F.abs("reading")
    has_lipid_value = F.col("to_lipid") & has_number(
        per_lipid_weight(value, "fetthalt_muskel")
    )
    outcome = (
        F.when(F.expr("chosen IS NOT TRUE"), "other_station")
        .when(~F.col("sheet_column").isin(analytes), "not_selected")
        .when(~F.col("sheet_column").isin(detected), "pruned")
        .when(F.isnull("factors"), "unknown_name")
        .when(
            F.col("unconverted")
            | has_lipid_value
            | _can_convert(value, F.col("factors")),
            "published",
        )
        .when(F.col("to_liver"), "no_factor")
        .otherwise("no_fat")
    )
    readings = unpivot_numbers(
        sheet.withColumn("chosen", is_selected_station(scope)),
        ["chosen", "fetthalt_muskel"],
        reading_columns(sheet),
        "sheet_column",
        "reading",
    )
    return (
        readings.join(
            broadcast_if_small(materialise(column_conversions, "columns")),
            "sheet_column",
            "left",
        )
        .groupBy("sheet_column", outcome.alias("outcome"))
        .agg(F.count("*").alias("readings"))
    )


def _summarise_codes(lookup: DataFrame, tissue_factors: DataFrame) -> DataFrame:
    """Return one row per known code, with concentration and PFAS-only flags and species factors."""
    group = F.col("substance_group")
    is_concentration = group != vocabulary.BIOLOGICAL
    is_pfas = group == vocabulary.PFAS
    ranges = [
        _factor_range(is_pfas & (F.col("species_en") == species))
        for species in vocabulary.ENGLISH_SPECIES.values()
    ]
    ranges_by_species = F.map_from_arrays(
        constant(list(vocabulary.ENGLISH_SPECIES)), F.array(*ranges)
    )
    return (
        substances(lookup)
        .join(
            broadcast_if_small(unpivot_factors(tissue_factors)), "contaminant", "left"
        )
        .groupBy(*named_expressions(ntlkemiparameterid="contaminant_code"))
        .agg(
            F.bool_or(is_concentration).alias("is_concentration"),
            F.bool_and(F.when(is_concentration, is_pfas)).alias("only_pfas"),
            ranges_by_species.alias("factors"),
        )
    )


def _factor_range(condition: Column) -> Column:
    """Aggregate the factors matching ``condition`` to their minimum and maximum absolute values."""
    magnitude = F.when(condition, F.abs("tc"))
    return F.array(F.min(magnitude), F.max(magnitude))


def _can_convert(value: Column, factor_range: Column) -> Column:
    """Return whether any factor yields a number. Only 0 * inf fails, so the bounds suffice."""
    return has_number(value * factor_range[0]) | has_number(value * factor_range[1])
