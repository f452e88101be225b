"""Test suffix sorting and repeated passage removal against brute-force implementations."""

import hashlib
import os
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from brackish.llm import corpus, queries
from brackish.llm.repeated_passages import remove_repeated_passages
from brackish.llm.suffix_array import compute_lcp, sort_suffixes
from tests.compare import to_sorted_tuples
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    sort_rows,
    build_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def brute_force_remove_passages(rows, min_bytes=50):
    """Yield the document ID, removed byte spans and remaining bytes for each row."""
    encoded_docs = [(row[0], (row[1] or "").encode()) for row in rows]
    first_doc_ids = {}
    for doc_id, data in sorted(doc for doc in encoded_docs if doc[0] is not None):
        for offset in range(len(data) - min_bytes + 1):
            first_doc_ids.setdefault(data[offset : offset + min_bytes], doc_id)
    for doc_id, data in encoded_docs:
        removal_mask = bytearray(len(data))
        for offset in range(len(data) - min_bytes + 1) if doc_id is not None else ():
            if first_doc_ids[data[offset : offset + min_bytes]] < doc_id:
                removal_mask[offset : offset + min_bytes] = b"x" * min_bytes
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        yield doc_id, [
            match.span() for match in re.finditer(b"x+", removal_mask)
        ], kept_bytes


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.sampled_from([0, 1, 1, 2, 255]), max_size=90),
    st.sampled_from([3, 8, 20, 100]),
)
def test_suffix_order_and_lcp_are_correct_up_to_depth(values, depth):
    text = bytes(values)
    data = np.array(values, np.uint8)
    suffixes = sort_suffixes(data, depth)
    prefixes = [text[start : start + depth] for start in suffixes]
    assert sorted(suffixes) == list(range(len(text))) and prefixes == sorted(prefixes)
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *prefixes], prefixes)
    ]
    assert compute_lcp(data, suffixes, depth).tolist() == expected_lcp


@pytest.mark.parametrize(
    "sizes", [{}, {"min_bytes": 23, "shard_bytes": 900, "chunk_bytes": 9000}]
)
def test_removal_matches_brute_force_with_default_and_small_shards(spark, sizes):
    rng = random.Random(1)
    original = generate_text(rng, 300)
    footer = generate_text(rng, 20)
    rows = [(i, apply_random_edits(rng, original, i % 4)) for i in range(20)]
    rows += [
        (90 - i, f"{generate_text(rng, 30)} {footer} {generate_text(rng, 10)}")
        for i in range(60)
    ]
    rows += build_edge_case_rows()
    cleaned_df = remove_repeated_passages(
        with_conflicting_columns(documents(spark, rows)), **sizes
    )
    expected = sort_rows(
        list(brute_force_remove_passages(rows, sizes.get("min_bytes", 50)))
    )
    assert to_sorted_tuples(cleaned_df, "doc_id", "removed", "kept_bytes") == expected


def test_match_boundary_conditions(spark):
    passage = "".join(chr(ord("0") + i) for i in range(50))
    rows = [
        (1, passage + "é" + "~" * 120),
        (2, f"({passage[:49]})"),
        (3, f" {passage}è"),
        (4, passage[:25]),
        (5, passage[25:]),
    ]
    cleaned_df = remove_repeated_passages(documents(spark, rows))
    assert to_sorted_tuples(cleaned_df, "doc_id", "kept_text") == [
        *rows[:2],
        (3, " �"),
        *rows[3:],
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []


def test_suffix_array_dedup_query_matches_brute_force(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    expected = []
    for doc_id, spans, kept_bytes in brute_force_remove_passages(
        corpus.table(spark, data_dir, "documents").collect()
    ):
        removed_length = sum(end - start for start, end in spans)
        digest = hashlib.sha256(kept_bytes).hexdigest()
        expected.append(
            (
                doc_id,
                len(kept_bytes) + removed_length,
                removed_length,
                len(spans),
                digest,
            )
        )
    assert to_sorted_tuples(queries.suffix_array_dedup(spark, data_dir)) == sorted(
        expected
    )
