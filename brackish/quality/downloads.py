"""Detect schema drift in downloaded features and upstream changes to stored results."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brackish import schemas
from brackish.functions import constant, named_expressions
from brackish.functions.recode import recode
from brackish.operators.sieve import BloomFilter
from brackish.operators.versions import get_latest_downloaded, get_latest_stored
from brackish.runtime import materialise, spread
from brackish.sources.page_json import parse_feature_structure, is_valid_page

# JSON type by a value's first character, after strings are emptied. Anything else is a number.
_JSON_TYPES = {
    "": "string",
    "t": "boolean",
    "f": "boolean",
    "[": "array",
    "{": "object",
    "n": "null",
}


def profile_property_drift(pages: DataFrame) -> DataFrame:
    """Count occurrences of each property by JSON type, reporting missing source fields as ``absent``.

    The features in a page share a few distinct schemas, so they are counted by schema first and only
    the schemas are exploded. If a feature has a duplicate property key, the last value is used.
    """
    features = F.when(
        is_valid_page(),
        parse_feature_structure("struct<properties: map<string, string>>"),
    )
    first_char_expr = (
        "translate(coalesce(left(value, 1), 'n'), '123456789-', '0000000000')"
    )
    schema_counts = (
        spread(pages)
        .select("page_id", F.explode(features).alias("feature"))
        .selectExpr("page_id", "coalesce(feature.properties, map()) AS members")
        .groupBy(
            "page_id",
            *named_expressions(
                names="map_keys(members)",
                initials=f"transform(map_values(members), value -> {first_char_expr})",
            ),
        )
        .count()
    )

    def pair_with_type(name: Column) -> Column:
        index_from_end = F.array_position(F.reverse("names"), name).cast("int")
        json_type = recode(F.element_at("initials", -index_from_end), _JSON_TYPES)
        return F.array(name, F.coalesce(json_type, F.lit("number")))

    expected = constant(schemas.SOURCE_FIELDS.names)
    present = F.transform("names", pair_with_type)
    absent = F.transform(
        F.array_except(expected, "names"), lambda n: F.array(n, F.lit("absent"))
    )
    return (
        schema_counts.select(
            "page_id",
            "count",
            F.explode(F.array_union(present, absent)).alias("member"),
        )
        .groupBy(*named_expressions(property="member[0]", json_type="member[1]"))
        .agg(
            F.array_contains(expected, F.col("member")[0]).alias("expected"),
            *named_expressions(features="sum(count)", pages="count(DISTINCT page_id)"),
        )
    )


def find_changed_fields(observations: DataFrame, features: DataFrame) -> DataFrame:
    """Diff each feature's latest download against the store, with one row per changed field."""
    fields = F.struct(*schemas.SOURCE_FIELDS.names)
    downloaded = materialise(get_latest_downloaded(features), "downloaded")
    # A download covers a small part of the store, so pre-filter stored versions by its feature ids.
    bloom_filter = BloomFilter(downloaded.select("feature_id"))
    versions = materialise(bloom_filter.candidates(observations), "versions")
    comparison = get_latest_stored(versions).select(
        "feature_id", fields.alias("stored")
    )
    comparison = comparison.join(
        downloaded.select("feature_id", fields.alias("downloaded")), "feature_id"
    )

    def build_stack_row(name: str) -> str:
        if schemas.SOURCE_FIELDS[name].dataType == schemas.TEXT:
            return f"'{name}', stored.{name}, downloaded.{name}, NULL, NULL"
        return f"'{name}', NULL, NULL, double(stored.{name}), double(downloaded.{name})"

    stack_rows = [build_stack_row(name) for name in schemas.SOURCE_FIELDS.names]
    columns = "field, stored_text, downloaded_text, stored_number, downloaded_number"
    return (
        comparison.where("stored IS DISTINCT FROM downloaded")
        .selectExpr(
            "feature_id",
            f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS ({columns})",
        )
        .where(
            "NOT (stored_text <=> downloaded_text AND stored_number <=> downloaded_number)"
        )
    )
