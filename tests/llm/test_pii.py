"""Test PII patterns, the CRF tagger and redaction. All personal data here is synthetic."""

import hashlib
import re
from itertools import pairwise, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from brackish.llm import corpus, queries
from brackish.llm.crf import Crf, compute_gradients
from brackish.llm.pii import detect_pii
from brackish.llm.pii_examples import generate_synthetic_examples
from brackish.llm.pii_patterns import find_pattern_spans
from brackish.llm.pii_tagger import train_tagger
from tests.compare import to_sorted_tuples
from tests.llm.corpora import (
    documents,
    sort_rows,
    build_edge_case_rows,
    with_conflicting_columns,
)

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"a@.-_+ (é1",
    "b.c",
    "x@y.z",
    "1.",
    "0255.",
    "256",
    "4111 1111 ",
    "11111111",
    "+46",
]


def find_reference_spans(text):
    spans = []
    for kind, pattern in REFERENCE_PATTERNS.items():
        for match in re.finditer(pattern, text):
            digits = [int(char) for char in reversed(match[0]) if char.isdigit()]
            luhn_sum = sum(digits[::2]) + sum(2 * d - 9 * (d > 4) for d in digits[1::2])
            if (
                kind == "email"
                or (kind == "ip" and max(map(int, match[0].split("."))) <= 255)
                or (kind == "card" and 14 <= len(digits) <= 19 and luhn_sum % 10 == 0)
                or (kind == "phone" and 10 <= len(digits) <= 15)
            ):
                spans.append((kind, *match.span()))
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def tagger(spark):
    return train_tagger(generate_synthetic_examples(spark))


@settings(deadline=None, max_examples=1000)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_linear_time_patterns_match_reference_patterns(text):
    assert [span[:3] for span in find_pattern_spans(text)] == find_reference_spans(text)


def test_long_non_matching_input_avoids_catastrophic_backtracking():
    assert find_pattern_spans("@ + . " + "7" * 500_000 + ".1.1.1") == []


def test_crf_decoding_and_gradients_match_brute_force():
    rng = np.random.default_rng(0)
    model = Crf(rng.normal(size=(6, 3)), rng.normal(size=(3, 3)))
    offsets = np.array([0, 3, 4, 9, 11, 16])
    features = rng.integers(6, size=(2, 16))
    labels = rng.integers(3, size=16)

    def score_paths(start, end):
        emission_scores = model.scores(features[:, start:end])
        return {
            path: emission_scores[range(end - start), path].sum()
            + model.transitions[(0, *path), (*path, 0)].sum()
            for path in product(range(3), repeat=end - start)
        }

    def compute_loss():
        scores = [(score_paths(a, b), tuple(labels[a:b])) for a, b in pairwise(offsets)]
        return sum(
            np.logaddexp.reduce(list(s.values())) - s[true_path]
            for s, true_path in scores
        )

    best_paths = [
        max(scores := score_paths(a, b), key=scores.get) for a, b in pairwise(offsets)
    ]
    assert model.decode(features, offsets).tolist() == [
        label for path in best_paths for label in path
    ]

    gradients = compute_gradients(model, features, offsets, labels)
    base_loss = compute_loss()
    for weights, gradient in zip((model.emissions, model.transitions), gradients):
        for index in np.ndindex(weights.shape):
            weights[index] += 1e-6
            assert (compute_loss() - base_loss) / 1e-6 == pytest.approx(
                gradient[index], abs=1e-4
            )
            weights[index] -= 1e-6


def test_held_out_examples_are_tagged_accurately(spark, tagger):
    examples_df = generate_synthetic_examples(spark, 1000, seed=1).withColumnRenamed(
        "spans", "truth"
    )
    rows = detect_pii(examples_df, tagger).collect()
    predicted = {(i, *span[:3]) for i, row in enumerate(rows) for span in row.spans}
    expected = {(i, *span) for i, row in enumerate(rows) for span in row.truth}
    assert len(predicted & expected) >= 0.9 * max(len(predicted), len(expected))


def test_redacts_model_and_pattern_spans_and_leaves_edge_case_rows_unchanged(
    spark, tagger
):
    cases = {
        "😀 ask Dr. Ingrid Vasko or mail é.iv@example.org.": "😀 ask Dr. <NAME> or mail <EMAIL>.",
        "paid with 4111 1111 1111 1111, from 10.0.0.7": "paid with <CARD>, from <IP>",
        "just call (202) 555-0143 today": "just call <PHONE> today",
        f'set token = "{"3fa9" * 10}" here': 'set token = "<SECRET>" here',
        "Version 2.0 came out in 1999, at 10:30.": "Version 2.0 came out in 1999, at 10:30.",
    }
    docs_df = with_conflicting_columns(
        documents(spark, [*enumerate(cases), *build_edge_case_rows()])
    )
    expected = [
        *enumerate(cases.values()),
        *(row[:2] for row in build_edge_case_rows()),
    ]
    assert to_sorted_tuples(
        detect_pii(docs_df, tagger), "doc_id", "redacted_text"
    ) == sort_rows(expected)
    assert detect_pii(documents(spark, []), tagger).collect() == []


def test_untrained_tagger_redacts_only_pattern_matches(spark):
    untrained_tagger = train_tagger(generate_synthetic_examples(spark, 0))
    docs_df = documents(spark, [(1, "Dr. Vasko at iv@example.org")])
    assert (
        detect_pii(docs_df, untrained_tagger).first().redacted_text
        == "Dr. Vasko at <EMAIL>"
    )


def test_query_hashes_pattern_spans_and_finds_no_pii_in_clean_documents(
    spark, data_root
):
    data_dir = str(data_root / "sf0.01")
    texts_by_id = dict(
        to_sorted_tuples(corpus.table(spark, data_dir, "documents"), "doc_id", "text")
    )
    for row in queries.personal_data_spans(spark, data_dir).collect():
        text = texts_by_id.pop(row.doc_id)
        pattern_spans = [
            ":".join(map(str, span)) for span in find_reference_spans(text)
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(pattern_spans).encode()).hexdigest()
        )
        assert list(row[1:5]) == [
            sum(s.startswith(kind) for s in pattern_spans)
            for kind in REFERENCE_PATTERNS
        ]
        assert set(pattern_spans) <= set(row.spans.split(","))
        assert not row.spans or re.search("[0-9]{2}|@", text)
    assert not texts_by_id
