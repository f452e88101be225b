"""Harmonise long-format data, which has one raw observation per analysis result."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from brackish import schemas
from brackish.functions.numbers import has_number
from brackish.operators.columns import (
    conform_to_layout,
    require_columns,
    source_column_name,
)
from brackish.operators.conversions import convert_tissue
from brackish.operators.enrichment import join_factors, join_lookup
from brackish.operators.joins import join_attributes, broadcast_if_small
from brackish.operators.samples import sample_fractions
from brackish.operators.selection import (
    exclude_biological,
    in_scope,
    is_regional,
    map_source_columns,
    restrict_to_scope,
)
from brackish.operators.stations import station_coordinates
from brackish.operators.translation import (
    add_calendar,
    standardise_units_and_limits,
    translate_vocabulary,
)
from brackish.runtime import materialise
from brackish.settings import Conventions, Scope


def identify_results(
    observations: DataFrame,
    lookup: DataFrame,
    scope: Scope = Scope(),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return the in-scope regional results that have a value and a known substance.

    The output has the ``schemas.RESULTS`` columns, followed by any input columns named in ``keep``.
    """
    require_columns(observations, schemas.FEATURES, "observations")
    require_columns(lookup, schemas.LOOKUP, "lookup")
    return (
        observations.where(
            in_scope(scope) & is_regional(scope) & has_number("matvardetal")
        )
        .transform(map_source_columns)
        .transform(join_lookup, lookup, "contaminant_code")
        .selectExpr(*schemas.RESULTS.names, *keep)
    )


def standardise_results(
    results: DataFrame,
    tissue_factors: DataFrame,
    conventions: Conventions = Conventions(),
) -> DataFrame:
    """Filter results to concentrations, standardise them and convert PFAS to liver equivalents."""
    require_columns(tissue_factors, schemas.TISSUE_FACTORS, "tissue factors")
    return (
        exclude_biological(results)
        .transform(add_calendar, fix_early_july=conventions.fix_early_july)
        .transform(translate_vocabulary)
        .transform(standardise_units_and_limits)
        .transform(join_factors, tissue_factors)
        .transform(convert_tissue)
        .where(has_number("value"))
    )


def materialise_station_coordinates(
    observations: DataFrame, scope: Scope = Scope()
) -> DataFrame:
    """Materialise the coordinates of in-scope stations so that the table size is known.

    Otherwise Spark may shuffle all results by station before switching to a broadcast join.
    """
    coordinates = station_coordinates(restrict_to_scope(observations, scope))
    return broadcast_if_small(materialise(coordinates, "stations"))


def harmonise_results(
    results: DataFrame,
    tissue_factors: DataFrame,
    fractions: DataFrame | None = None,
    coordinates: DataFrame | None = None,
    layout: StructType = schemas.MEASUREMENTS,
    conventions: Conventions = Conventions(),
) -> DataFrame:
    """Join sample and station attributes to identified results and conform to the target layout.

    The two joins that may shuffle run first, while rows still hold short codes. The station join
    must also precede translation because its join key is the untranslated station name.
    """
    for attributes, join_key in (
        (fractions, "sample_id"),
        (coordinates, "station_name"),
    ):
        if attributes is not None:
            results = join_attributes(
                results, attributes, [join_key], match_nulls=conventions.match_null_keys
            )
    return conform_to_layout(
        standardise_results(results, tissue_factors, conventions), layout
    )


def harmonise_observations(
    observations: DataFrame,
    lookup: DataFrame,
    tissue_factors: DataFrame,
    scope: Scope = Scope(),
    layout: StructType = schemas.MEASUREMENTS,
    conventions: Conventions = Conventions(),
    coordinates: DataFrame | None = None,
) -> DataFrame:
    """Return standardised regional results, with PFAS converted to liver equivalents.

    Besides the default columns, ``layout`` may include the untranslated columns and the factor
    ``tc``. Sample fractions and station positions are computed only if it needs them; with neither,
    the plan is a single scan with no shuffle. Pass ``coordinates`` to use precomputed positions.
    """
    required_columns = {source_column_name(field) for field in layout}
    results = identify_results(observations, lookup, scope)
    fractions = None
    if required_columns.intersection(schemas.FRACTION_COLUMNS):
        fractions = sample_fractions(results)
    if coordinates is None and required_columns.intersection(schemas.POSITION_COLUMNS):
        coordinates = station_coordinates(restrict_to_scope(observations, scope))
    return harmonise_results(
        results, tissue_factors, fractions, coordinates, layout, conventions
    )
