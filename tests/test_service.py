"""Download tests that use stub functions as the service. No network connections are opened."""

import io
import json
import urllib.error
import urllib.request
from pathlib import Path
from urllib.parse import parse_qs, urlsplit

import pytest

from brackish.settings import Scope
from brackish.sources.service import (
    NO_RESPONSE,
    DownloadError,
    HttpService,
    Paging,
    build_cql_filter,
    download_features,
)
from tests.compare import to_sorted_tuples

PAGING = Paging(page_size=10, pages_per_run=3, connections=3, backoff_seconds=0)


def service(totals: dict[int, int], log_path: Path, faults: dict | None = None):
    """Stub a service with ``totals[year]`` features. ``faults`` sets a request's first responses."""

    def fetch(cql: str, limit: int, start_index: int):
        year = int(cql[-12:-8])
        request_key = f"{year}:{start_index}"
        with log_path.open("a") as log_file:
            log_file.write(request_key + "\n")
        attempt = log_path.read_text().split().count(request_key)
        fault_responses = (faults or {}).get(request_key, [])
        if attempt <= len(fault_responses):
            return fault_responses[attempt - 1]
        indices = range(totals[year])[start_index : start_index + limit]
        return 200, json.dumps(
            {"features": [{"id": f"{year}-{index}"} for index in indices]}
        )

    return fetch


def build_scope(totals: dict[int, int]) -> Scope:
    return Scope(species=("Abborre",), first_year=min(totals), last_year=max(totals))


def get_expected_ids(totals: dict[int, int]) -> list[tuple]:
    return sorted(
        (f"{year}-{index}",) for year, total in totals.items() for index in range(total)
    )


def test_cql_filter_covers_full_scope_and_escapes_quotes():
    assert build_cql_filter(Scope(species=("Abborre", "O'Brien"), habitat="'")) == (
        "art IN ('Abborre', 'O''Brien') AND provplatsmiljo = '''' AND media = 'Biota' AND "
        "provtagningsdatum >= DATE('2014-01-01') AND provtagningsdatum <= DATE('2023-12-31')"
    )


def test_pagination_fetches_all_features_with_few_extra_requests(spark, tmp_path):
    totals = {2014: 0, 2015: 9, 2016: 10, 2017: 11, 2018: 30, 2019: 265}
    log_path = tmp_path / "requests"
    features_df = download_features(
        spark, service(totals, log_path), str(tmp_path), build_scope(totals), PAGING
    )
    assert to_sorted_tuples(features_df, "feature_id") == get_expected_ids(totals)

    requests = log_path.read_text().split()
    assert len(requests) == len(set(requests))
    requests_per_year = [
        sum(request.startswith(str(year)) for request in requests) for year in totals
    ]
    assert requests_per_year == [1, 1, 2, 2, 11, 27]


def test_tolerates_transient_errors_and_errors_after_last_page(spark, tmp_path):
    totals = {2014: 35}
    faults = {
        "2014:10": [(503, None), (200, '{"features": [')],
        "2014:60": [(400, None)] * 3,
    }
    fetch = service(totals, tmp_path / "requests", faults)
    features_df = download_features(
        spark, fetch, str(tmp_path), build_scope(totals), PAGING
    )
    assert to_sorted_tuples(features_df, "feature_id") == get_expected_ids(totals)


def test_retries_unless_body_is_a_single_valid_json_object(spark, tmp_path):
    totals = {2014: 25}
    # Synthetic invalid response bodies: objects inside an array, a bare null, a NaN and trailing text.
    faults = {
        "2014:0": [(200, '[{"features": []}]'), (200, "null")],
        "2014:10": [(200, '{"features": [NaN]}'), (200, '{"features": []} {}')],
    }
    fetch = service(totals, tmp_path / "requests", faults)
    features_df = download_features(
        spark, fetch, str(tmp_path), build_scope(totals), PAGING
    )
    assert to_sorted_tuples(features_df, "feature_id") == get_expected_ids(totals)


def test_persistent_error_publishes_nothing_and_restart_resumes(spark, tmp_path):
    totals = {2014: 25, 2015: 25}
    failing_fetch = service(
        totals, tmp_path / "first", {"2015:10": [(500, "{}")] * PAGING.attempts}
    )
    with pytest.raises(DownloadError, match="offset 10 .*2015"):
        download_features(
            spark, failing_fetch, str(tmp_path), build_scope(totals), PAGING
        )
    assert not (tmp_path / "snapshot").exists()

    log_path = tmp_path / "second"
    features_df = download_features(
        spark, service(totals, log_path), str(tmp_path), build_scope(totals), PAGING
    )
    assert to_sorted_tuples(features_df, "feature_id") == get_expected_ids(totals)
    assert log_path.read_text().split() == ["2015:10", "2015:20"]


def test_request_includes_filter_limit_and_offset(monkeypatch):
    requested_urls = []

    class FakeResponse(io.BytesIO):
        status = 200

    def fake_urlopen(url, timeout):
        requested_urls.append(urlsplit(url))
        return FakeResponse('{"å": 1}'.encode())

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    assert HttpService("https://example.org/v1/")("art = 'å&+'", 1000, 2000) == (
        200,
        '{"å": 1}',
    )
    assert requested_urls[0].path == "/v1/collections/analysresultat/items"
    assert parse_qs(requested_urls[0].query) == {
        "f": ["application/json"],
        "filter": ["art = 'å&+'"],
        "filter-lang": ["cql2-text"],
        "limit": ["1000"],
        "startIndex": ["2000"],
    }


@pytest.mark.parametrize(
    ("failure", "status"),
    [
        (urllib.error.HTTPError("", 429, "", None, None), 429),
        (TimeoutError(), NO_RESPONSE),
    ],
)
def test_failed_request_returns_status_code(monkeypatch, failure, status):
    def fake_urlopen(url, timeout):
        raise failure

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    assert HttpService("https://example.org")("", 1, 0) == (status, None)
