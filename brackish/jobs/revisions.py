"""Incremental updates to a published table without a full rebuild."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brackish.operators.enrichment import substances, unpivot_factors
from brackish.operators.joins import broadcast_if_small
from brackish.operators.reshape import union_by_name
from brackish.operators.samples import fraction_readings, sample_fractions
from brackish.plans.observations import (
    harmonise_observations,
    harmonise_results,
    identify_results,
    materialise_station_coordinates,
)
from brackish.runtime import materialise
from brackish.settings import Conventions, Scope
from brackish.sinks.measurements import MeasurementTable

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Edition:
    """The lookup table and tissue factors used to publish a table."""

    lookup: DataFrame
    tissue_factors: DataFrame


def refresh_years(
    table: MeasurementTable,
    observations: DataFrame,
    edition: Edition,
    scope: Scope,
    conventions: Conventions = Conventions(),
) -> None:
    """Recompute and overwrite the years in ``scope``, using only those years' observations."""
    measurements = harmonise_observations(
        observations,
        edition.lookup,
        edition.tissue_factors,
        scope,
        table.layout,
        conventions,
    )
    table.replace_years(measurements, scope.years)


def list_changes(old: Edition, new: Edition) -> DataFrame:
    """Return the parameter codes affected by a reference data update, with the ``cause``.

    The cause is ``lookup`` if the code's lookup entries differ, and ``factor`` if its factors do.
    If the fat or dry-weight code was added or removed, every code is listed with ``fractions``,
    because those codes populate a column on every row.
    """
    before = substances(old.lookup)
    after = substances(new.lookup)
    all_entries = before.unionByName(after)
    changed_factors = _symmetric_difference(
        unpivot_factors(old.tissue_factors), unpivot_factors(new.tissue_factors)
    )
    changes_by_cause = {
        "lookup": _symmetric_difference(before, after),
        "factor": all_entries.join(changed_factors, "contaminant", "semi"),
    }
    fraction_codes = [
        fraction_readings(lookup).select("contaminant_code").distinct()
        for lookup in (before, after)
    ]
    if not _symmetric_difference(*fraction_codes).isEmpty():
        changes_by_cause["fractions"] = all_entries
    labelled_changes = [
        df.select("contaminant_code", "contaminant", F.lit(cause).alias("cause"))
        for cause, df in changes_by_cause.items()
    ]
    return (
        union_by_name(labelled_changes).where("contaminant_code IS NOT NULL").distinct()
    )


def restate(
    table: MeasurementTable,
    observations: DataFrame,
    old: Edition,
    new: Edition,
    scope: Scope = Scope(),
    conventions: Conventions = Conventions(),
) -> DataFrame:
    """Migrate a table from the ``old`` reference data to the ``new``, and return the changes.

    Rows with changed codes are dropped and recomputed from the raw observations, so no value is
    converted twice and the operation is idempotent. Only years containing such rows are
    rewritten.
    """
    if not {"year", "contaminant_code"}.issubset(table.layout.names):
        raise ValueError(
            f"{table.path} needs a year and a contaminant_code to be restated"
        )
    changes = materialise(list_changes(old, new), "changes")
    changed_codes = broadcast_if_small(changes.select("contaminant_code"))
    published = table.read()
    results = identify_results(observations, new.lookup, scope)
    affected = results.join(changed_codes, "contaminant_code", "semi")

    years = _distinct_years(published.join(changed_codes, "contaminant_code", "semi"))
    if not years.issuperset(scope.years):
        years |= _distinct_years(affected)
    logger.info("restating the years %s of %s", sorted(years), table.path)
    if years:
        recomputed = harmonise_results(
            affected,
            new.tissue_factors,
            sample_fractions(results),
            materialise_station_coordinates(observations, scope),
            table.layout,
            conventions,
        )
        unaffected = published.join(changed_codes, "contaminant_code", "anti")
        table.replace_years(recomputed, years, retained=unaffected)
    return changes


def _distinct_years(df: DataFrame) -> set[int]:
    """Return the distinct non-null years in ``df``."""
    return {year for (year,) in df.select("year").dropna().distinct().collect()}


def _symmetric_difference(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the distinct rows whose occurrence counts differ between two DataFrames."""
    signed = before.withColumn("sign", F.lit(-1)).unionByName(
        after.withColumn("sign", F.lit(1))
    )
    count_deltas = signed.groupBy(*before.columns).agg(F.sum("sign").alias("sign"))
    return count_deltas.where("sign != 0").drop("sign")
