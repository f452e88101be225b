"""Decode stored feature service responses and check downloads for completeness."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brackish.functions import named_expressions
from brackish.operators.columns import flatten_structs, strip_prefix
from brackish.operators.joins import join_attributes, broadcast_if_small
from brackish.runtime import materialise, spread
from brackish.schemas import FEATURE_PAGES
from brackish.sinks.files import quarantine_rows
from brackish.sources.page_json import decode_pages, feature_count, is_valid_page
from brackish.sources.tables import read_files, read_table

PAGE_SIZE = 1000
PROPERTY_PREFIX = "properties."

# A full page is close to 1 MB, and Spark reads up to 4096 rows of a row group at once.
PAGES_PER_ROW_GROUP = 64


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read a table of responses, or bodies saved as ``<download>/<start index>.json``."""
    if not path.endswith(".json"):
        return read_table(spark, path, FEATURE_PAGES)
    return read_files(spark, path).selectExpr(
        "xxhash64(file_name) AS page_id",
        "xxhash64(regexp_replace(file_name, '[^/]*$', '')) AS download_id",
        "try_cast(regexp_extract(file_name, '([0-9]+)[.]json$') AS int) AS start_index",
        "200 AS http_status",
        "received_at AS fetched_at",
        "string(file_bytes) AS body",
    )


def explode_page_features(
    pages: DataFrame, keep_cols: Sequence[str] = ("page_id",)
) -> DataFrame:
    """Explode valid pages into one row per feature, with columns named by JSON path."""
    return _explode_features(decode_pages(spread(pages)), keep_cols).where(
        "feature_no IS NOT NULL"
    )


def flatten_pages(
    pages: DataFrame, keep_cols: Sequence[str] = ("page_id",)
) -> DataFrame:
    """Flatten valid pages into one typed row per feature, with ``keep_cols`` first.

    Missing properties and strings in numeric properties become null; the row is kept.
    """
    return _rename_to_source_fields(explode_page_features(pages, keep_cols))


def bad_pages(pages: DataFrame) -> DataFrame:
    """Return the invalid pages, which yield no features, with a rejection ``reason``."""
    reason = "CASE WHEN http_status != 200 THEN 'http_error' WHEN body IS NULL THEN 'no_body' "
    reason += "ELSE 'malformed_body' END"
    return pages.where(~is_valid_page()).withColumn("reason", F.expr(reason))


def count_features(pages: DataFrame) -> DataFrame:
    """Replace ``body`` with ``feature_count``, which is null for invalid pages."""
    return spread(pages).withColumn("feature_count", feature_count()).drop("body")


def trace_pagination(page_counts: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Trace each download's pagination from offset 0 to its first partial or missing page.

    Returns one row per download and offset: the ``page_id`` and ``feature_count`` of the latest
    valid attempt, whether pagination ``used`` it, and whether the download is ``complete``.
    Negative and misaligned offsets share one row. The windows thus process no bodies or retries,
    only one narrow row per multiple of the page size that fits an int: about two million at most.
    """
    aligned_offset = (
        f"IF(start_index >= 0 AND start_index % {page_size} = 0, start_index, NULL)"
    )
    offsets = page_counts.groupBy(
        "download_id", *named_expressions(offset=aligned_offset)
    ).agg(
        *named_expressions(
            attempts="count(*)",
            bad_attempts="count_if(feature_count IS NULL)",
            page="max(IF(feature_count >= 0, struct(fetched_at, page_id, feature_count), NULL))",
        )
    )
    full_pages_before = (
        f"count_if(offset IS NOT NULL AND page.feature_count >= {page_size}) OVER ("
        "PARTITION BY download_id ORDER BY offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    is_used = f"page IS NOT NULL AND offset <=> {full_pages_before} * {page_size}"
    is_complete = (
        f"bool_or(used AND feature_count < {page_size}) OVER (PARTITION BY download_id)"
    )
    return offsets.selectExpr(
        "download_id", "attempts", "bad_attempts", "page.*", f"{is_used} AS used"
    ).withColumn("complete", F.expr(is_complete))


def audit_downloads(pagination: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Summarise each download's status, resume offset, and page, feature and attempt counts."""
    return pagination.groupBy("download_id").agg(
        *named_expressions(
            status="IF(bool_or(complete), 'complete', 'failed')",
            resume_index=f"IF(bool_or(complete), NULL, int(count_if(used) * {page_size}))",
            pages_used="count_if(used)",
            features="sum(IF(used, feature_count, 0))",
            attempts="sum(attempts)",
            bad_attempts="sum(bad_attempts)",
        )
    )


def filter_complete_features(features: DataFrame, pagination: DataFrame) -> DataFrame:
    """Filter ``features`` to the pages used by complete downloads.

    Uses an inner join because Spark would push a semi-join below decoding and shuffle raw bodies.
    """
    used_pages = pagination.where("used AND complete").select("page_id")
    return join_attributes(
        features, broadcast_if_small(used_pages), ["page_id"], "inner"
    )


def assemble_downloads(pages: DataFrame, report: str | None = None) -> DataFrame:
    """Return the features of complete downloads, listing failed ones at ``report`` if given.

    Bodies are decoded once and materialised for both the pagination trace and the join.
    """
    page_cols = ["download_id", "page_id", "fetched_at", "start_index", "feature_count"]
    decoded = decode_pages(spread(pages)).withColumn(
        "feature_count", F.array_size("features")
    )
    exploded = materialise(
        _rename_to_source_fields(_explode_features(decoded, page_cols)), "features"
    )
    page_counts = exploded.where("feature_no IS NULL OR feature_no = 0").select(
        *page_cols
    )
    pagination = materialise(trace_pagination(page_counts), "downloads")
    if report is not None:
        failed = audit_downloads(pagination.where("NOT complete"))
        quarantine_rows(failed, report, "downloads are incomplete and give no rows")
    features = exploded.where("feature_no IS NOT NULL").drop(
        "start_index", "feature_count"
    )
    return filter_complete_features(features, pagination)


def _explode_features(decoded: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Explode ``features``, keeping one row with a null ``feature_no`` for pages without any."""
    exploded = decoded.select(
        *keep_cols, F.posexplode_outer("features").alias("feature_no", "feature")
    )
    return flatten_structs(exploded.select(*keep_cols, "feature_no", "feature.*"))


def _rename_to_source_fields(features: DataFrame) -> DataFrame:
    return strip_prefix(features, PROPERTY_PREFIX).withColumnRenamed("id", "feature_id")
