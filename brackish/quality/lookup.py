"""Find errors and changes in manually maintained lookup tables, and count the affected results."""

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from brackish.functions import named_expressions
from brackish.functions.measures import needs_tissue_factor
from brackish.functions.names import cas_status, lookup_spelling
from brackish.operators.enrichment import substances, unpivot_factors
from brackish.operators.joins import broadcast_if_small
from brackish.operators.translation import translate_vocabulary

# Published lookup fields and their change labels, in order of precedence.
_FIELD_CHANGES = {
    "contaminant": "renamed",
    "substance_group": "regrouped",
    "cas_number": "cas_changed",
}


def validate_lookup(lookup: DataFrame, observations: DataFrame) -> DataFrame:
    """Report each entry's usage, CAS status and whether its name is duplicated or can match a sheet."""
    usage = _group_by_code(observations).agg(F.count("*").alias("results"))
    return (
        substances(lookup)
        .join(usage, "contaminant_code", "left")
        .select(
            "contaminant_code",
            *named_expressions(
                results="coalesce(results, 0)",
                name_repeated="count(*) OVER (PARTITION BY contaminant) > 1",
            ),
            F.equal_null("contaminant", lookup_spelling("contaminant")).alias(
                "sheet_can_match"
            ),
            cas_status("cas_number").alias("cas_status"),
        )
    )


def lookup_change_impact(
    lookup: DataFrame, new_lookup: DataFrame, observations: DataFrame
) -> DataFrame:
    """Return the codes that ``new_lookup`` would change, with their result and station counts."""

    def aggregate_entries(table: DataFrame, alias: str) -> DataFrame:
        fields = ", ".join(
            f"min(nullif({field}, '')) AS {field}" for field in _FIELD_CHANGES
        )
        return (
            table.where("unik_parameterkod IS NOT NULL")
            .groupBy(*named_expressions(contaminant_code="unik_parameterkod"))
            .agg(F.expr(f"struct(count(*) AS listed, {fields}) AS {alias}"))
        )

    change = (
        F.when(F.isnull("old"), "added")
        .when(F.isnull("new"), "removed")
        .when(F.expr("new.listed > 1"), "ambiguous")
    )
    for field, label in _FIELD_CHANGES.items():
        change = change.when(F.expr(f"old.{field} IS DISTINCT FROM new.{field}"), label)

    usage = _group_by_code(observations).agg(
        *named_expressions(results="count(*)", stations="count(DISTINCT provplatsnamn)")
    )
    return (
        aggregate_entries(lookup, "old")
        .join(aggregate_entries(new_lookup, "new"), "contaminant_code", "full")
        .select("contaminant_code", change.alias("change"))
        .where("change IS NOT NULL")
        .join(usage, "contaminant_code", "left")
        .fillna(0, ["results", "stations"])
    )


def tissue_factor_coverage(results: DataFrame, **factor_tables: DataFrame) -> DataFrame:
    """Count the factors for PFAS in muscle, in one column named after each of ``factor_tables``.

    During harmonisation, results with no factor are dropped and those with several are duplicated.
    """
    keys = ["contaminant", "species_en"]
    coverage = (
        translate_vocabulary(results)
        .where(needs_tissue_factor("substance_group", "organ"))
        .groupBy(*keys)
        .agg(
            *named_expressions(results="count(*)", samples="count(DISTINCT sample_id)")
        )
    )
    for name, table in factor_tables.items():
        counts = unpivot_factors(table).groupBy(*keys).agg(F.count("*").alias(name))
        coverage = coverage.join(broadcast_if_small(counts), keys, "left")
    return coverage.fillna(0, list(factor_tables))


def _group_by_code(observations: DataFrame) -> GroupedData:
    return observations.groupBy(
        *named_expressions(contaminant_code="ntlkemiparameterid")
    )
