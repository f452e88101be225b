"""Test every document query on an unlabelled corpus containing only null or empty texts."""

import pytest

from brackish.llm import queries
from tests.compare import to_sorted_tuples
from tests.llm.corpora import documents, table, with_conflicting_columns

EXPECTED = {
    queries.suffix_array_dedup: {"n_removed": 0, "n_spans": 0},
    queries.curve_packing: {"start": 0, "length": 1, "sequence_id": 0},
    queries.line_frequency_rules: {"n_words": 0, "base_failed": True, "kept": False},
    queries.personal_data_spans: {"n_email": 0, "spans": ""},
    queries.ngram_jaccard_join: {"n_shingles": 0},
    queries.perplexity_quality: {"perplexity": None, "kept": False},
    queries.source_mixing: {"size": 0, "target": 0, "taken": 0},
    queries.parquet_token_store: {"n_tokens": 1},
}


@pytest.fixture(scope="module")
def wordless(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("wordless")
    docs_df = documents(spark, [(1, None, None, None), (2, ""), (2, ""), (None, None)])
    with_conflicting_columns(docs_df).write.parquet(f"{data_dir}/documents.parquet")
    labels_df = table(
        spark, [(None, None, None)], "doc_id long, quality int, toxic int"
    )
    labels_df.write.parquet(f"{data_dir}/labels.parquet")
    return str(data_dir)


@pytest.mark.parametrize("query", EXPECTED)
def test_query_handles_null_and_empty_texts(spark, wordless, query):
    expected = EXPECTED[query]
    assert to_sorted_tuples(query(spark, wordless), "doc_id", *expected) == [
        (doc_id, *expected.values()) for doc_id in (None, 1, 2, 2)
    ]
