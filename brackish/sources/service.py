"""Parallel, resumable downloads from a paginated OGC feature service.

The scope is split into one filter per species and year. The service does not report a total count,
so pages are fetched in batches of increasing size. Each batch assigns every unfinished filter runs
of consecutive pages, and an executor fetches each run, stopping at the first partial page. This
distributes pages across all connections even when filters are skewed, and wastes at most one
request per run. Each batch is written to storage before the next begins.
"""

import json
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from datetime import UTC, datetime
from functools import partial
from hashlib import blake2b
from http import HTTPStatus
from http.client import HTTPException
from operator import methodcaller

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from brackish import schemas
from brackish.runtime import create_local_dataframe, materialise, setting
from brackish.settings import Scope
from brackish.sinks.batches import BatchTable
from brackish.sinks.files import write_parquet
from brackish.sources.pages import (
    PAGE_SIZE,
    PAGES_PER_ROW_GROUP,
    audit_downloads,
    filter_complete_features,
    flatten_pages,
    trace_pagination,
)

# Takes a CQL2 filter, a limit and a zero-based offset; returns the HTTP status and the body.
# It runs on the executors, so it has to be picklable.
FetchPage = Callable[[str, int, int], tuple[int, str | None]]

NO_RESPONSE = 0

_STORED_PAGES_SCHEMA = schemas.struct(schemas.FEATURE_PAGES, feature_count=schemas.INT)
_FETCH_RUNS_SCHEMA = schemas.struct(
    download_id=schemas.LONG,
    cql=schemas.TEXT,
    start_index=schemas.INT,
    page_id=schemas.LONG,
)
_BATCH_GROWTH_FACTOR = 8
# Stored pages decompress to ten times their size. At Spark's default partition size, a task would
# take a minute to decode them, and the last straggler would leave all other cores idle.
_STORED_BYTES_PER_TASK = "16m"


class DownloadError(RuntimeError):
    """A required page could not be fetched. Pages already fetched are kept for the next attempt."""


@dataclass(frozen=True)
class Paging:
    """Pagination, concurrency and retry settings that control the load on the service."""

    page_size: int = PAGE_SIZE
    pages_per_run: int = 32
    connections: int = 8
    max_runs_per_wave: int = 4096
    attempts: int = 3
    backoff_seconds: float = 1.0


@dataclass(frozen=True)
class HttpService:
    """Fetches the pages of one collection over HTTP."""

    base_url: str
    collection: str = "analysresultat"
    timeout_seconds: float = 120.0

    def page_url(self, cql: str, limit: int, start_index: int) -> str:
        query = {
            "f": "application/json",
            "filter": cql,
            "filter-lang": "cql2-text",
            "limit": limit,
            "startIndex": start_index,
        }
        encoded = urllib.parse.urlencode(query, quote_via=urllib.parse.quote)
        return (
            f"{self.base_url.rstrip('/')}/collections/{self.collection}/items?{encoded}"
        )

    def __call__(
        self, cql: str, limit: int, start_index: int
    ) -> tuple[int, str | None]:
        url = self.page_url(cql, limit, start_index)
        try:
            with urllib.request.urlopen(url, timeout=self.timeout_seconds) as response:
                return response.status, response.read().decode(
                    "utf-8", errors="replace"
                )
        except urllib.error.HTTPError as error:
            return error.code, None
        except (OSError, HTTPException):
            return NO_RESPONSE, None


def build_cql_filter(scope: Scope) -> str:
    """Build a CQL2 text filter for the species, habitat, medium and years in ``scope``."""

    def quote_literal(text: str) -> str:
        return "'" + text.replace("'", "''") + "'"

    predicates = (
        f"art IN ({', '.join(map(quote_literal, scope.species))})",
        f"provplatsmiljo = {quote_literal(scope.habitat)}",
        f"media = {quote_literal(scope.medium)}",
        f"provtagningsdatum >= DATE('{scope.first_year:04d}-01-01')",
        f"provtagningsdatum <= DATE('{scope.last_year:04d}-12-31')",
    )
    return " AND ".join(predicates)


def download_features(
    spark: SparkSession,
    fetch: FetchPage,
    output_dir: str,
    scope: Scope = Scope(),
    paging: Paging = Paging(),
) -> DataFrame:
    """Download all features in scope, write them to ``output_dir/snapshot`` and return that table.

    Raw responses are stored in ``output_dir/pages``. Calling again with the same directory and
    page size resumes the download, so each new snapshot needs its own directory. The snapshot is
    only written once the download is complete.
    """
    filters = _split_scope(scope)
    page_table = BatchTable(
        spark, f"{output_dir}/pages", _STORED_PAGES_SCHEMA, PAGES_PER_ROW_GROUP
    )
    requested_ends: dict[int, int] = {}
    runs_per_filter = 1
    while True:
        pages = page_table.read().where(F.col("download_id").isin(*filters))
        pagination = materialise(trace_pagination(pages, paging.page_size), "downloads")
        resume_offsets = _get_resume_offsets(pagination, filters, paging)
        if not resume_offsets:
            break
        for download_id, offset in resume_offsets.items():
            if offset < requested_ends.get(download_id, 0):
                raise DownloadError(
                    f"no good page at offset {offset} of: {filters[download_id]}"
                )

        runs_per_filter = min(
            runs_per_filter, max(1, paging.max_runs_per_wave // len(resume_offsets))
        )
        run_length = paging.pages_per_run * paging.page_size
        requested_ends = {
            key: start + runs_per_filter * run_length
            for key, start in resume_offsets.items()
        }
        runs = [
            (download_id, filters[download_id], start_index)
            for download_id, offset in resume_offsets.items()
            for start_index in range(offset, requested_ends[download_id], run_length)
        ]
        _fetch_batch(page_table, runs, fetch, paging)
        runs_per_filter *= _BATCH_GROWTH_FACTOR

    features = filter_complete_features(flatten_pages(pages), pagination).select(
        *schemas.FEATURES.names
    )
    with setting(spark, "spark.sql.files.maxPartitionBytes", _STORED_BYTES_PER_TASK):
        return write_parquet(features, f"{output_dir}/snapshot")


def _split_scope(scope: Scope) -> dict[int, str]:
    """Split the scope into disjoint filters, keyed by ids that are stable across attempts."""
    filters = [
        build_cql_filter(
            replace(scope, species=(species,), first_year=year, last_year=year)
        )
        for species in scope.species
        for year in scope.years
    ]
    return {
        int.from_bytes(blake2b(cql.encode(), digest_size=7).digest()): cql
        for cql in filters
    }


def _get_resume_offsets(
    pagination: DataFrame, filters: dict[int, str], paging: Paging
) -> dict[int, int]:
    """Return the resume offset of each unfinished filter. Collects one row per filter."""
    audit = audit_downloads(pagination, paging.page_size).select(
        "download_id", "resume_index"
    )
    offsets = dict.fromkeys(filters, 0) | dict(audit.collect())
    return {
        download_id: offset
        for download_id, offset in offsets.items()
        if offset is not None
    }


def _fetch_batch(
    page_table: BatchTable,
    runs: list[tuple[int, str, int]],
    fetch: FetchPage,
    paging: Paging,
) -> None:
    batch_id = page_table.next_batch()
    runs_with_ids = [
        (*run, (batch_id << 32) + i * paging.pages_per_run)
        for i, run in enumerate(runs)
    ]
    fetch_runs = partial(
        _fetch_runs,
        fetch=fetch,
        paging=paging,
        schema=to_arrow_schema(_STORED_PAGES_SCHEMA),
    )
    requests = create_local_dataframe(
        page_table.spark, runs_with_ids, _FETCH_RUNS_SCHEMA
    ).repartition(paging.connections)
    page_table.write(requests.mapInArrow(fetch_runs, _STORED_PAGES_SCHEMA), batch_id)


def _fetch_runs(
    batches: Iterator[pa.RecordBatch],
    fetch: FetchPage,
    paging: Paging,
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    for run in (run for batch in batches for run in batch.to_pylist()):
        for page_index in range(paging.pages_per_run):
            start_index = run["start_index"] + page_index * paging.page_size
            page = _fetch_page(fetch, run["cql"], start_index, paging)
            page.update(
                page_id=run["page_id"] + page_index, download_id=run["download_id"]
            )
            yield pa.RecordBatch.from_pylist([page], schema)
            if (page["feature_count"] or 0) < paging.page_size:
                break


def _fetch_page(fetch: FetchPage, cql: str, start_index: int, paging: Paging) -> dict:
    """Fetch a page with retries. If all fail, return the last with ``feature_count`` None."""
    for attempt in range(paging.attempts):
        time.sleep(paging.backoff_seconds * (2**attempt - 1))
        status, body = fetch(cql, paging.page_size, start_index)
        feature_count = _parse_feature_count(body) if status == HTTPStatus.OK else None
        if feature_count is not None:
            break
    return {
        "start_index": start_index,
        "http_status": status,
        "fetched_at": datetime.now(UTC).replace(tzinfo=None),
        "body": body,
        "feature_count": feature_count,
    }


def _parse_feature_count(body: str | None) -> int | None:
    """Return the feature count, or None if the body is not a single well-formed JSON object."""

    def reject_constant(constant: str):
        raise ValueError(f"{constant} is not JSON")

    if not (body or "").lstrip().startswith("{"):
        return None
    # Discard each object as soon as it is parsed to avoid building the full JSON tree.
    get_features = methodcaller("get", "features")
    try:
        features = json.loads(
            body, parse_constant=reject_constant, object_hook=get_features
        )
    except ValueError:
        return None
    return len(features) if isinstance(features, list) else 0
