"""Resumable backfill that commits one year at a time to limit the work lost on interruption."""

import itertools
import logging
from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame

from brackish.folders import HadoopPath
from brackish.jobs.revisions import Edition
from brackish.operators.samples import sample_fractions
from brackish.operators.selection import restrict_to_scope
from brackish.operators.stations import station_coordinates
from brackish.plans.observations import harmonise_results, identify_results
from brackish.runtime import materialise
from brackish.settings import Conventions, Scope
from brackish.sinks.measurements import MeasurementTable

_COMPLETION_MARKER_PREFIX = "_completed-by-run-"

logger = logging.getLogger(__name__)


def get_completed_years(table: MeasurementTable) -> dict[int, int]:
    """Map each backfilled year to the number of the run that completed it."""
    markers = HadoopPath(table.spark, table.path).find(
        "year=*", f"{_COMPLETION_MARKER_PREFIX}*"
    )
    return {
        int(partition_dir.removeprefix("year=")): int(
            marker.removeprefix(_COMPLETION_MARKER_PREFIX)
        )
        for partition_dir, marker in markers
    }


def backfill(
    table: MeasurementTable,
    observations: DataFrame,
    edition: Edition,
    scope: Scope = Scope(),
    conventions: Conventions = Conventions(),
    *,
    years_per_scan: int = 3,
    should_stop: Callable[[int], bool] = lambda year: False,
) -> list[int]:
    """Backfill the pending years in ``scope``, oldest first, and return the years published.

    Years are written in batches of ``years_per_scan`` to a staging directory hidden from readers.
    Larger batches need fewer input scans; smaller ones lose less work on interruption. Each
    partition then gets a completion marker and is committed with a single rename. ``should_stop``
    is checked before each commit, e.g. to stay within a maintenance window. Sample fractions and
    station coordinates are computed across all years in scope.
    """
    if not table.is_yearly:
        raise ValueError(f"{table.path} is not divided by year")
    completed = get_completed_years(table)
    # Another job, such as a refresh, may have written a partition without a completion marker.
    published = HadoopPath(table.spark, table.path).names()
    pending = [
        year
        for year in scope.years
        if year not in completed and f"year={year}" not in published
    ]
    if not pending:
        return []
    run_no = max(completed.values(), default=0) + 1

    all_results = identify_results(observations, edition.lookup, scope)
    fractions = materialise(sample_fractions(all_results), "fractions")
    stations = materialise(
        station_coordinates(restrict_to_scope(observations, scope)), "stations"
    )
    staging_table = MeasurementTable(
        table.spark, f"{table.path}/_staging/years", table.layout
    )

    for batch_years in itertools.batched(pending, years_per_scan):
        batch_scope = replace(
            scope, first_year=batch_years[0], last_year=batch_years[-1]
        )
        results = identify_results(observations, edition.lookup, batch_scope)
        measurements = harmonise_results(
            results,
            edition.tissue_factors,
            fractions,
            stations,
            table.layout,
            conventions,
        )
        staging_table.write(measurements)
        for year in batch_years:
            if should_stop(year):
                logger.warning("run %d of the backfill stops before %d", run_no, year)
                return pending[: pending.index(year)]
            staged_partition = HadoopPath(
                table.spark, f"{staging_table.path}/year={year}"
            )
            staged_partition.touch(f"{_COMPLETION_MARKER_PREFIX}{run_no}")
            staged_partition.move_to(f"{table.path}/year={year}")
    return pending
