"""Tests for decoding and auditing stored service responses. Malformed bodies are synthetic."""

import pytest

from brackish.quality.downloads import profile_property_drift
from brackish.sources import pages
from brackish.sources.page_json import decode_pages
from tests import builders
from tests.builders import body
from tests.compare import to_sorted_tuples

WELL_FORMED = [
    "{}",
    ' {"features": []}\n',
    '{"features": {"a": 1}}',
    '{"a": 1, "a": 2}',
]
MALFORMED = [
    *(
        "",
        " ",
        "null",
        "7",
        '"text"',
        "[]",
        "[{}]",
        "{},{}",
        "{}{}",
        "{} x",
        "{}}",
        "{}]",
    ),
    *(
        "{'features': []}",
        '{"a": NaN}',
        '{"a": 01}',
        '{"a": 1,}',
        '{"a": "raw\ttab"}',
        "<html>",
    ),
    '{"features":[{"id":"a"}]}],"x":[',
    '{"features":[{"id":"b"}]}],"closed":true} junk',
    '{"features":[{"id":"c"}]},{"seal":"<0>"}]} junk',
    '{}],"items":[{},{"features":[{"id":"c"}]}',
    '{"features":[{"id":"d","properties":{"e":01}},{"id":"e"}]}',
]


def test_valid_page_requires_single_complete_json_object(spark):
    full_body = body(2)
    truncated_bodies = [full_body[:length] for length in range(1, len(full_body))]
    bodies = [*WELL_FORMED, full_body, *MALFORMED, *truncated_bodies, None]
    pages_df = builders.pages(
        spark, *[(1, 0, 200, text) for text in bodies], (1, 0, 503, full_body)
    )

    valid_df = pages_df.where(pages.is_valid_page())
    assert {row.body for row in valid_df.collect()} == {*WELL_FORMED, full_body}
    assert to_sorted_tuples(
        pages.flatten_pages(pages_df), "feature_no", "feature_id"
    ) == [(0, "f0"), (1, "f1")]
    assert to_sorted_tuples(pages.bad_pages(pages_df).groupBy("reason").count()) == [
        ("http_error", 1),
        ("malformed_body", len(MALFORMED + truncated_bodies)),
        ("no_body", 1),
    ]


def test_counting_and_decoding_agree_on_page_validity(spark):
    mixed_body = '{"features": [null, 5, "text", [], {"properties": {"e": "x"}}]}'
    counts = {
        **dict.fromkeys(MALFORMED),
        **dict.fromkeys(WELL_FORMED, 0),
        body(3): 3,
        mixed_body: 5,
    }
    pages_df = builders.pages(spark, *[(1, 0, 200, text) for text in counts])
    expected = list(enumerate(counts.values(), 1))
    assert (
        to_sorted_tuples(pages.count_features(pages_df), "page_id", "feature_count")
        == expected
    )
    assert (
        to_sorted_tuples(
            decode_pages(pages_df).selectExpr("page_id", "array_size(features)")
        )
        == expected
    )


def test_string_columns_preserve_number_formatting(spark):
    text = r"""{"features": [
        {"id": 1.50, "properties": {"rapportkodlabb":20190805.10,"kon":1e3,"e":1.50,"antal":3}},
        {"id": -0, "properties": {"rapportkodlabb": {"e": [1.10, "2.20"]},"e":"1.5","antal":3.0}},
        {"id": "x\"kon\":1.50", "properties": {"kon": true, "e": -2E2, "antal": 99999999999}}
    ]}"""
    features = pages.flatten_pages(builders.pages(spark, (1, 0, 200, text)))
    assert to_sorted_tuples(
        features, "feature_no", "feature_id", "rapportkodlabb", "kon", "e", "antal"
    ) == [
        (0, "1.50", "20190805.10", "1e3", 1.5, 3),
        (1, "-0", '{"e":[1.10,"2.20"]}', None, None, None),
        (2, 'x"kon":1.50', None, "true", -200.0, None),
    ]


def test_json_encoded_string_is_not_parsed_as_feature(spark):
    text = (
        r'{"features":["{\"id\":\"ghost\",\"properties\":{\"x\":1}}", {"id":"real"}]}'
    )
    pages_df = builders.pages(spark, (1, 0, 200, text))
    features = pages.flatten_pages(pages_df)
    assert to_sorted_tuples(features, "feature_no", "feature_id") == [
        (0, None),
        (1, "real"),
    ]
    assert profile_property_drift(pages_df).where("json_type != 'absent'").isEmpty()


def test_schema_drift_detects_all_json_types_despite_duplicate_keys(spark):
    first_page = (
        '{"x":{"a":1,"a":2},"kon":"M"}',
        '{"x":[],"kon":"true","kon":-1.5}',
        "null",
    )
    second_page = '{"x":false,"kon":"{"}', '{"x":null,"Kon":""}'
    bodies = [
        '{"features":['
        + ",".join(f'{{"properties":{properties}}}' for properties in page)
        + "]}"
        for page in (first_page, second_page)
    ]
    drift = profile_property_drift(
        builders.pages(spark, *[(1, 0, 200, text) for text in bodies])
    )
    assert to_sorted_tuples(drift.where("property IN ('x', 'kon', 'Kon', 'art')")) == [
        ("Kon", "string", False, 1, 1),
        ("art", "absent", True, 5, 2),
        ("kon", "absent", True, 2, 2),
        ("kon", "number", True, 1, 1),
        ("kon", "string", True, 2, 2),
        *(
            ("x", json_type, False, 1, 1)
            for json_type in ("array", "boolean", "null", "object")
        ),
    ]


def test_audit_follows_pagination_to_first_partial_or_missing_page(spark):
    pages_df = builders.pages(
        spark,
        *[
            (1, 0, 200, body(2)),
            (1, 2, 503, None),
            (1, 2, 200, body(0)),
            (1, 4, 200, body(2)),
        ],
        *[(2, 0, 200, body(2)), (2, 4, 200, body(1))],
        *[(3, 0, 200, body(2)), (3, 0, 200, body(1)), (3, 0, 500, body(2))],
        (4, 0, 200, "{"),
    )
    pagination = pages.trace_pagination(pages.count_features(pages_df), page_size=2)
    assert to_sorted_tuples(pages.audit_downloads(pagination, page_size=2)) == [
        (1, "complete", None, 2, 2, 4, 1),
        (2, "failed", 2, 1, 2, 2, 0),
        (3, "complete", None, 1, 1, 3, 1),
        (4, "failed", 0, 0, 0, 1, 1),
    ]


@pytest.mark.parametrize("failing", [[], [(2, 0, 200, body(1000, "lost"))]])
def test_failed_downloads_are_excluded_and_reported(spark, tmp_path, caplog, failing):
    pages_df = builders.pages(spark, (1, 0, 200, body(1)), (1, 0, 500, None), *failing)
    features = pages.assemble_downloads(pages_df, report=str(tmp_path))
    assert to_sorted_tuples(features, "download_id", "feature_id") == [(1, "f0")]
    report = spark.read.parquet(str(tmp_path))
    assert to_sorted_tuples(report, "download_id", "resume_index") == [(2, 1000)] * len(
        failing
    )
    assert ("1 downloads are incomplete" in caplog.text) == bool(failing)


def test_assembles_downloads_from_json_files(spark, tmp_path):
    bodies_by_path = {
        "a/0.json": body(1000),
        "a/1000.json": body(1, "å"),
        "b/1000.json": body(5),
    }
    for path, text in bodies_by_path.items():
        (tmp_path / path).parent.mkdir(exist_ok=True)
        (tmp_path / path).write_text(text)
    features = pages.assemble_downloads(pages.read_pages(spark, f"{tmp_path}/*/*.json"))
    assert features.count() == 1001
