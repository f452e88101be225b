"""Strict, lossless parsing of JSON page bodies using only built-in Spark functions.

Spark's parser is fast but lenient: it stops after the first value, accepts malformed input, and
reformats numbers that are read as strings. Each body is therefore parsed once inside an envelope
that exposes parse errors, and only pages that fail the checks are parsed again.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brackish.schemas import SOURCE_FIELDS, TEXT

_STRICT_JSON_OPTIONS = "'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false'"
# The sentinel is derived from the body's hash, so it is very unlikely to occur in the body.
_SENTINEL_SQL = "concat('<', xxhash64(body), '>')"

_FEATURE_DDL = f"struct<id: string, properties: {SOURCE_FIELDS.simpleString()}>"
_TEXT_FIELDS = [field.name for field in SOURCE_FIELDS if field.dataType == TEXT]

_STRING_CONTENT_PATTERN = r'(?:[^"\\]++|\\.)*+'
_NEXT_NUMBER_PATTERN = (
    rf'\G((?:"{_STRING_CONTENT_PATTERN}"|[^"0-9-]++)*+)([0-9-][0-9.eE+-]*+)'
)
_KEY_OR_STRING_PATTERN = (
    rf'("{_STRING_CONTENT_PATTERN}"\s*+:)|("){_STRING_CONTENT_PATTERN}(")'
)
_BLANK_STRINGS_SQL = f"regexp_replace(body, r'{_KEY_OR_STRING_PATTERN}', '$1$2$3')"
# Matches an array, object or number other than a plain integer in what may be a string field.
_LOSSY_PARSE_PATTERN = (
    r":(?=\s*+(?:[\[{]|-0|-?[0-9]++[.eE]))"
    rf'(?<="(?:id|{"|".join(_TEXT_FIELDS)})"\s?:|\s\s:)'
)


def is_valid_page() -> Column:
    """Check that the HTTP status is 200 and the body is exactly one well-formed JSON object."""
    return F.expr(
        _let_binding_sql("page", _parse_in_envelope(""), _is_well_formed_sql("page"))
    )


def decode_pages(pages: DataFrame) -> DataFrame:
    """Replace ``body`` with a typed ``features`` array, which is null for invalid pages.

    Non-string values in string properties are kept as JSON text, preserving number formatting.
    """
    fast_path = F.when(
        ~F.col("body").rlike(_LOSSY_PARSE_PATTERN), F.expr(_features_sql("_parsed"))
    )
    features = F.coalesce(fast_path, F.expr(_lossless_features_sql()), F.array())
    is_valid = F.expr(_is_well_formed_sql("_parsed")) | is_valid_page()
    return (
        pages.withColumn(
            "_parsed", F.expr(_parse_in_envelope(f"features: array<{_FEATURE_DDL}>, "))
        )
        .withColumn("features", F.when(is_valid, features))
        .drop("_parsed", "body")
    )


def feature_count() -> Column:
    """Count the features without decoding them. The count is null for invalid pages."""
    count_sql = _let_binding_sql(
        "page",
        _parse_in_envelope("features: array<struct<>>, "),
        f"IF({_is_well_formed_sql('page')}, array_size({_features_sql('page')}), NULL)",
    )
    fallback_count = F.when(
        is_valid_page(), F.expr(f"coalesce(array_size({_raw_features_sql('body')}), 0)")
    )
    return F.coalesce(F.expr(count_sql), fallback_count)


def parse_feature_structure(element_ddl: str) -> Column:
    """Parse a valid page's features as ``element_ddl`` structs, with string values blanked."""
    parse_sql = f"from_json(text, '{element_ddl}', map({_STRICT_JSON_OPTIONS}))"
    return F.expr(
        f"transform({_raw_features_sql(_BLANK_STRINGS_SQL)}, text -> {parse_sql})"
    )


def _let_binding_sql(name: str, value: str, expression: str) -> str:
    """Build SQL that evaluates ``value`` once and binds it to ``name`` in ``expression``."""
    return f"transform(array({value}), {name} -> {expression})[0]"


def _parse_in_envelope(fields_ddl: str) -> str:
    envelope = """concat('{"items":[{"seal":"', mark, '"},', body, ',{"seal":"', mark, '"}]}')"""
    json_sql = _let_binding_sql("mark", _SENTINEL_SQL, envelope)
    schema = f"items array<struct<{fields_ddl}seal: string>>, fault string"
    return f"from_json({json_sql}, '{schema}', map({_STRICT_JSON_OPTIONS}, 'columnNameOfCorruptRecord', 'fault'))"


def _features_sql(parsed: str) -> str:
    return f"get({parsed}.items, 1).features"


def _is_well_formed_sql(parsed: str) -> str:
    """Build a SQL predicate: HTTP 200, no parse error and one object between the sentinels."""
    return (
        f"http_status = 200 AND {parsed}.fault IS NULL AND array_size({parsed}.items) <=> 3 "
        f"AND get({parsed}.items, 1) IS NOT NULL AND get({parsed}.items, 0).seal <=> {_SENTINEL_SQL} "
        f"AND get({parsed}.items, 2).seal <=> get({parsed}.items, 0).seal"
    )


def _raw_features_sql(body: str) -> str:
    """Build SQL that extracts each feature as JSON text. String elements lose their quotes."""
    return f"from_json({body}, 'features array<string>', map({_STRICT_JSON_OPTIONS})).features"


def _lossless_features_sql() -> str:
    """Build slow-path SQL: quote numbers with a sentinel prefix, then parse each element."""
    tagged_body = f"""regexp_replace(body, r'{_NEXT_NUMBER_PATTERN}', concat('$1"', mark, '$2"'))"""
    string_fields = ", ".join(f"{name}: string" for name in SOURCE_FIELDS.names)
    parsed = f"from_json(text, 'id string, properties struct<{string_fields}>', map({_STRICT_JSON_OPTIONS}))"

    number_sql = "IF(startswith({0}, mark), substr({0}, length(mark) + 1), NULL)".format
    untagged = """regexp_replace(member, concat('"', mark, '([^"]*)"'), '$1')"""
    field_refs = ", ".join(
        ["feature.id", *(f"feature.properties.{name}" for name in _TEXT_FIELDS)]
    )
    texts = f"transform(array({field_refs}), member -> coalesce({number_sql('member')}, {untagged}))"

    def property_sql(name: str) -> str:
        if name in _TEXT_FIELDS:
            return f"texts[{_TEXT_FIELDS.index(name) + 1}]"
        data_type = SOURCE_FIELDS[name].dataType.simpleString()
        return f"try_cast({number_sql(f'feature.properties.{name}')} AS {data_type})"

    properties = ", ".join(
        f"'{name}', {property_sql(name)}" for name in SOURCE_FIELDS.names
    )
    typed = f"named_struct('id', texts[0], 'properties', named_struct({properties}))"
    feature = _let_binding_sql(
        "feature",
        f"IF(outline LIKE '{{%', {parsed}, NULL)",
        _let_binding_sql("texts", texts, typed),
    )
    zip_args = (
        f"{_raw_features_sql(tagged_body)}, {_raw_features_sql(_BLANK_STRINGS_SQL)}"
    )
    return _let_binding_sql(
        "mark", _SENTINEL_SQL, f"zip_with({zip_args}, (text, outline) -> {feature})"
    )
