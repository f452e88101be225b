"""Check raw observations for unmapped codes, duplicates, id conflicts and position outliers."""

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brackish import schemas, vocabulary
from brackish.functions import named_expressions
from brackish.functions.dates import sampling_date
from brackish.operators.joins import join_attributes, broadcast_if_small
from brackish.operators.medians import medians
from brackish.operators.selection import map_source_columns
from brackish.operators.stations import filter_valid_coordinates
from brackish.runtime import create_local_dataframe, materialise

OUTLIER_DISTANCE_M = 5000.0

# The vocabulary mapping for each translated source field.
_RULE_TABLES = {
    "art": vocabulary.ENGLISH_SPECIES,
    "kon": vocabulary.SEXES,
    "organ": vocabulary.SERVICE_ORGANS,
    "provplatstyp": vocabulary.SITE_TYPES,
    "enhet": vocabulary.UNITS,
    "matvstd": vocabulary.LIMIT_LABELS,
}
_CODE_FIELD = "ntlkemiparameterid"


def find_unmapped_codes(observations: DataFrame, lookup: DataFrame) -> DataFrame:
    """Find codes that are missing from the rule tables and the lookup.

    ``suggestion`` is a known code that differs only in ASCII case and leading or trailing spaces.
    """
    rule_codes = create_local_dataframe(
        observations.sparkSession,
        [(field, code) for field, table in _RULE_TABLES.items() for code in table],
        schemas.struct(field=schemas.TEXT, source_value=schemas.TEXT),
    )
    known_codes = rule_codes.union(
        lookup.select(F.lit(_CODE_FIELD), "unik_parameterkod")
    )
    normalised = F.translate(
        F.trim("source_value"), string.ascii_uppercase, string.ascii_lowercase
    )
    suggestions = known_codes.groupBy("field", normalised.alias("folded")).agg(
        F.min("source_value").alias("suggestion")
    )
    usage_exprs = named_expressions(
        results="count(*)",
        first_reported="min(reported_at)",
        last_reported="max(reported_at)",
    )
    return (
        observations.unpivot(
            "reported_at", [*_RULE_TABLES, _CODE_FIELD], "field", "source_value"
        )
        .where("source_value IS NOT NULL")
        .groupBy("field", "source_value")
        .agg(*usage_exprs)
        .join(broadcast_if_small(known_codes), ["field", "source_value"], "anti")
        .withColumn("folded", normalised)
        .join(broadcast_if_small(suggestions), ["field", "folded"], "left")
        .drop("folded")
    )


def find_duplicate_results(observations: DataFrame) -> DataFrame:
    """Find duplicates by sample and contaminant, classified as replicated, corrected or copied."""
    keys = ["sample_id", "contaminant_code"]
    agg_exprs = named_expressions(
        results="sum(results)", lowest="min(lowest)", highest="max(highest)"
    )
    kind_expr = (
        "CASE WHEN features > 1 THEN 'replicated' WHEN versions > 1 THEN 'corrected' "
    )
    kind_expr += "ELSE 'copied' END AS kind"
    return (
        map_source_columns(observations)
        .where("sample_id IS NOT NULL AND contaminant_code IS NOT NULL")
        .groupBy(*keys, "feature_id")
        .agg(
            *named_expressions(
                results="count(*)",
                versions="count(DISTINCT reported_at)",
                lowest="min(nanvl(value, NULL))",
                highest="max(nanvl(value, NULL))",
            )
        )
        .groupBy(*keys)
        .agg(
            *agg_exprs,
            *named_expressions(features="count(*)", versions="sum(versions)"),
        )
        .where("results > 1")
        .selectExpr(
            *keys, "results", "features", "versions", kind_expr, "lowest", "highest"
        )
    )


def find_sample_id_conflicts(observations: DataFrame) -> DataFrame:
    """Find sample ids associated with more than one specimen, station, date, species or organ."""
    attributes = {
        "specimens": "specimen_id",
        "stations": "station_name",
        "dates": "date",
        "species": "art",
        "organs": "organ",
    }
    distinct_counts = {
        name: f"count(DISTINCT {column})" for name, column in attributes.items()
    }
    # Five distinct counts expand the input fivefold, so pre-aggregate each sample's results.
    return (
        map_source_columns(observations)
        .where("sample_id IS NOT NULL")
        .groupBy("sample_id", *attributes.values())
        .count()
        .groupBy("sample_id")
        .agg(*named_expressions(**distinct_counts, results="sum(count)"))
        .where(F.greatest(*attributes) > 1)
    )


def find_position_outliers(
    observations: DataFrame, distance_m: float = OUTLIER_DISTANCE_M
) -> DataFrame:
    """Find positions more than ``distance_m`` metres from their station's median position."""
    valid_df = filter_valid_coordinates(observations).where("provplatsnamn IS NOT NULL")
    grouped = valid_df.groupBy(
        *named_expressions(station_name="provplatsnamn"), "e", "n"
    )
    positions = materialise(grouped.agg(F.count("*").alias("results")), "positions")
    coordinates = positions.unpivot("station_name", ["e", "n"], "axis", "value")
    centres = (
        medians(coordinates, ["station_name", "axis"])
        .groupBy("station_name")
        .agg(
            *named_expressions(
                **{f"centre_{a}": f"max(IF(axis = '{a}', median, NULL))" for a in "en"}
            )
        )
    )
    return (
        join_attributes(positions, centres, ["station_name"])
        .selectExpr(
            "station_name",
            "e",
            "n",
            "hypot(e - centre_e, n - centre_n) AS distance_m",
            "results",
        )
        .where(F.col("distance_m") > distance_m)
    )


def profile_fields(observations: DataFrame) -> DataFrame:
    """Count missing, blank, negative and distinct values per sampling year and source field."""
    stack_rows = [
        (
            f"'{field.name}', {field.name}, double(NULL)"
            if field.dataType == schemas.TEXT
            else f"'{field.name}', string(NULL), nanvl(double({field.name}), NULL)"
        )
        for field in schemas.SOURCE_FIELDS
    ]
    return (
        observations.withColumn("year", F.year(sampling_date("provtagningsdatum")))
        .selectExpr(
            "year",
            f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (field, text, number)",
        )
        .groupBy("year", "field", "text", "number")
        .count()
        .groupBy("year", "field")
        .agg(
            *named_expressions(
                results="sum(count)",
                missing="sum(IF(text IS NULL AND number IS NULL, count, 0))",
                blank="sum(IF(trim(text) = '', count, 0))",
                negative="sum(IF(number < 0, count, 0))",
                distinct_values="count(text) + count(number)",
            )
        )
    )
