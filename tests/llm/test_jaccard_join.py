"""Test the prefix-filtered Jaccard join against a brute-force comparison of all pairs."""

import random
import re
from dataclasses import replace
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from brackish.llm import corpus, queries
from brackish.llm.arrays import lengths_to_offsets
from brackish.llm.jaccard_join import (
    JaccardConfig,
    drop_near_duplicates,
    label_near_duplicates,
)
from brackish.llm.prefix_filter import SetJoin
from tests.compare import to_sorted_tuples
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    sort_rows,
    build_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

RESULT_COLUMNS = ("doc_id", "n_shingles", "component_id", "n_links")


def shingles(text, width):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_jaccard_join(rows, config):
    ids = [row[0] for row in rows]
    sets = [shingles(row[1], config.shingle_words) for row in rows]
    components = [{i} for i in range(len(rows))]
    n_links = [0] * len(rows)
    for a, b in combinations(
        [i for i in range(len(rows)) if sets[i] and ids[i] is not None], 2
    ):
        overlap = len(sets[a] & sets[b])
        if overlap >= config.ratio * (len(sets[a]) + len(sets[b]) - overlap):
            n_links[a], n_links[b] = n_links[a] + 1, n_links[b] + 1
            for member in (merged := components[a] | components[b]):
                components[member] = merged
    component_ids = [min(ids[member] for member in members) for members in components]
    return sort_rows(list(zip(ids, map(len, sets), component_ids, n_links)))


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.tuples(st.sets(st.integers(0, 13), min_size=1), st.integers(0, 2)),
        min_size=1,
    ),
    st.sampled_from([Fraction(1, 3), Fraction(3, 5), Fraction(4, 5), Fraction(1)]),
)
def test_filters_report_each_similar_pair_exactly_once(sets, threshold):
    elements = np.array(
        [element for members, _ in sets for element in sorted(members)], np.uint64
    )
    sizes = np.array([len(members) + n_unique for members, n_unique in sets])
    join = SetJoin(
        elements,
        lengths_to_offsets([len(members) for members, _ in sets]),
        sizes,
        threshold,
    )
    actual = []
    for parity in (0, 1):
        pairs = join.similar_pairs(
            elements[elements % 2 == parity], lambda a, b: a != b
        )
        actual += [(min(a, b), max(a, b), overlap) for a, b, overlap in zip(*pairs)]
    overlaps = [
        (a, b, len(sets[a][0] & sets[b][0]))
        for a, b in combinations(range(len(sets)), 2)
    ]
    expected = [
        (a, b, n)
        for a, b, n in overlaps
        if n >= threshold * int(sizes[a] + sizes[b] - n)
    ]
    assert sorted(actual) == expected


@pytest.mark.parametrize(
    "rule",
    [JaccardConfig(3, 0.9), JaccardConfig(2, 0.6, chunk_bytes=20_000, block_sets=7)],
)
def test_components_and_links_match_brute_force_including_tiled_joins(
    spark, many_partitions, rule
):
    rng = random.Random(2)
    base_text, chain_text = generate_text(rng, 150), generate_text(rng, 200)
    rows = [(i, apply_random_edits(rng, base_text, i % 4)) for i in range(60)]
    rows += [
        (200 - i, chain_text := apply_random_edits(rng, chain_text, 2))
        for i in range(30)
    ]
    rows += [(300 + i, " ".join(rng.choices("abc", k=i))) for i in range(40)]
    distinct_words = [f"w{i}" for i in range(13)]
    rows += [(400 + n, " ".join(distinct_words[:n])) for n in (10, 11, 12)]
    rows += [
        (500, "Two WORDS"),
        (501, "two\twords"),
        (502, "É"),
        (503, "é"),
        *build_edge_case_rows(),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    expected = brute_force_jaccard_join(rows, rule)
    assert (
        to_sorted_tuples(
            label_near_duplicates(docs_df, rule, count_links=True), *RESULT_COLUMNS
        )
        == expected
    )
    small_blocks_df = label_near_duplicates(docs_df, replace(rule, block_sets=5))
    assert to_sorted_tuples(small_blocks_df, *RESULT_COLUMNS[:3]) == [
        row[:3] for row in expected
    ]


def test_deduplication_keeps_one_document_per_component_with_all_columns(spark):
    rng = random.Random(3)
    text = generate_text(rng, 200)
    rows = [
        (7, text, "fr"),
        (7, text, "de"),
        (8, text),
        (9, apply_random_edits(rng, text, 1)),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [*rows, (None, text), (10, None), (11, None)])
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [(None, "en"), (7, "de"), (10, "en"), (11, "en")]
    assert to_sorted_tuples(deduplicated_df, "doc_id", "lang", "component_id") == [
        (*row, "other") for row in expected
    ]


def test_empty_input_returns_no_rows(spark):
    assert label_near_duplicates(documents(spark, [])).collect() == []


def test_query_matches_brute_force(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    expected = brute_force_jaccard_join(
        corpus.table(spark, data_dir, "documents").collect(), JaccardConfig(3, 0.9)
    )
    assert to_sorted_tuples(queries.ngram_jaccard_join(spark, data_dir)) == [
        row[:3] for row in expected
    ]
