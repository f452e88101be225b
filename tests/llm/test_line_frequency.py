"""Test text quality metrics against a Python reference, and per-host boilerplate removal."""

import random
import re
from collections import Counter

import pyarrow.parquet as pq

from brackish.llm import queries
from brackish.llm.line_frequency import QualityThresholds, apply_quality_rules
from tests.compare import assert_same_rows, run_statement, to_sorted_tuples
from tests.llm.corpora import (
    documents,
    sort_rows,
    build_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def compute_expected_metrics(text):
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    n_repeat_words = len(
        {i + k for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(5)}
    )
    failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_metrics_match_reference_without_python_udfs(spark):
    rng = random.Random(7)
    fragments = ["a ", "a ", "a ", "a\n", "b ", "\n", "#é😀 ", "\r\n", " "]
    rows = [
        (i, "".join(rng.choices(fragments, k=i % 60))) for i in range(300)
    ] + build_edge_case_rows()
    result_df = apply_quality_rules(with_conflicting_columns(documents(spark, rows)))
    expected = sort_rows(
        [(row[0], *compute_expected_metrics(row[1] or "")) for row in rows]
    )
    assert to_sorted_tuples(result_df, "doc_id", *METRIC_COLUMNS) == expected
    assert result_df.where("kept AND base_failed").isEmpty()
    assert not re.search(
        "Python|Arrow|Pandas", result_df._jdf.queryExecution().toString()
    )


def test_removes_boilerplate_per_host_and_rejects_documents_with_too_little_content(
    spark,
):
    rng = random.Random(8)
    bodies = [generate_text(rng, 20) for _ in range(12)]
    footer = "Copyright {} by the owner of this site, who reserves all and any rights"
    rows = [
        (i, f"{bodies[i]}\n\n{footer.format(1990 + i)}", "en", None) for i in range(3)
    ]
    uppercase_footer = footer.format(7).upper().replace(" ", "  ")
    rows += [(3, f"  {uppercase_footer}\r\ntoo few left", "en", None)] * 2
    rows += [
        (i, f"{bodies[i]}\n{footer.format(1)}", "en", "at the limit")
        for i in range(4, 7)
    ]
    rows += [(i, bodies[7], "en", "copies") for i in range(7, 12)]
    result_df = apply_quality_rules(
        documents(spark, rows), limits=QualityThresholds(min_documents=3)
    )
    assert to_sorted_tuples(
        result_df, "doc_id", "clean_text", "n_removed_lines", "n_removed_words", "kept"
    ) == [
        *((i, bodies[i] + "\n", 1, 14, True) for i in range(3)),
        *[(3, "too few left", 1, 14, False)] * 2,
        *((row[0], row[1], 0, 0, True) for row in rows[5:]),
    ]


def test_removes_lines_shared_by_dozens_of_documents_regardless_of_host_size(spark):
    body_expr = "translate(string(id), '0123456789', 'abcdefghij')"
    footer_expr = "CASE WHEN id < 250 THEN 'Home' WHEN id < 287 THEN 'Help' WHEN id < 323 THEN 'Bye' END"
    text_expr = f"concat_ws(char(10), {body_expr}, {footer_expr}) AS text"
    result_df = apply_quality_rules(
        spark.range(50_000).selectExpr("id doc_id", text_expr, "'web' source")
    )
    assert to_sorted_tuples(result_df.where("n_removed_lines = 1"), "doc_id") == [
        (i,) for i in range(287)
    ]


def test_empty_input_returns_no_rows(spark):
    assert apply_quality_rules(documents(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, data_root):
    data_dir = data_root / "sf0.01"
    docs_table = pq.read_table(data_dir / "documents.parquet")
    expected = run_statement("line_frequency_rules", data_dir, documents=docs_table)
    assert_same_rows(queries.line_frequency_rules(spark, str(data_dir)), expected)
