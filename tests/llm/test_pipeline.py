"""Test the pipeline end to end on a corpus with known cases. The email address is fictitious."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from brackish.llm.corpus import DOCUMENT_COLUMNS
from brackish.llm.scratch import store
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    build_edge_case_rows,
    generate_text,
    table,
    with_conflicting_columns,
)


@pytest.fixture
def folder(spark, tmp_path):
    labels_df = table(
        spark, [(i, 1, 0) for i in range(50)], "doc_id long, quality int, toxic int"
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    return str(tmp_path)


def test_each_stage_transforms_previous_stage_output(spark, folder):
    rng = random.Random(13)
    rows = [(i, generate_text(rng, 200), "en", "ab"[i % 2]) for i in range(80)]
    rows += [
        (80, "CHEAP!! PILLS!! " * 30),
        (81, rows[5][1]),
        (82, apply_random_edits(rng, rows[6][1], 1)),
        (
            83,
            f"{generate_text(rng, 100)} kim@example.org {generate_text(rng, 100)}",
            "en",
            "a",
        ),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows + build_edge_case_rows()))
    results = []
    for name, stage in corpus_pipeline.STAGES:
        docs_df = store(stage(spark, docs_df, folder), name)
        results.append(docs_df.collect())
    filtered, deduplicated, redacted, mixed, segments = results

    def count_ids(result):
        return Counter(row.doc_id for row in result)

    assert all(tuple(result[0].asDict()) == DOCUMENT_COLUMNS for result in results[:-1])
    assert {*range(80), 81, 82, 83} <= set(count_ids(filtered)) and not {
        80,
        1000,
    } & set(count_ids(filtered))
    assert count_ids(filtered) - count_ids(deduplicated) == Counter([81, 82, 1003])
    (redacted_row,) = set(redacted) - set(deduplicated)
    assert redacted_row.text == rows[83][1].replace("kim@example.org", "<EMAIL>")
    assert redacted_row.n_chars == len(redacted_row.text)
    assert set(mixed) <= set(redacted) and count_ids(mixed)[83] == 2
    assert count_ids(
        segment for segment in segments if segment.start == 0
    ) == count_ids(mixed)


def test_empty_input_returns_no_rows(spark, folder):
    documents(spark, []).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).collect() == []
