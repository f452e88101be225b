"""Test source mixing targets against hand-computed values, and the sampling that meets them."""

from collections import Counter

import pytest

from brackish.llm.mixing import MixConfig, mix_sources, plan_mix, source_targets
from tests.compare import to_sorted_tuples
from tests.llm.corpora import documents, build_edge_case_rows, with_conflicting_columns


def build_sized_documents(spark, **sizes):
    source_sizes = [
        (None if source == "null" else source, size) for source, size in sizes.items()
    ]
    return documents(
        spark,
        [
            (i, "w " * size, "en", source)
            for i, (source, size) in enumerate(source_sizes)
        ],
    )


def test_weights_cycle_in_code_point_order_and_excess_is_redistributed(spark):
    docs_df = build_sized_documents(spark, a=75, null=500, Z=10, é=415, ü=0)
    targets_df = source_targets(docs_df, MixConfig((5, 2, 1), budget=1.5))
    # "Z" is capped immediately, and "a" only after the excess from "Z" and "ü" is redistributed.
    assert to_sorted_tuples(targets_df, "source", "weight", "target") == [
        (None, 2, pytest.approx(1330 * 2 / 3)),
        ("Z", 5, 20),
        ("a", 2, 150),
        ("é", 1, pytest.approx(1330 / 3)),
        ("ü", 5, 0),
    ]


def test_named_weights_exclude_other_sources_and_max_rate_caps_targets(spark):
    docs_df = build_sized_documents(spark, a=10, b=10, null=30)
    targets_df = source_targets(
        docs_df, MixConfig({"a": 1, None: 3}, budget=9, max_rate=3)
    )
    assert to_sorted_tuples(targets_df, "source", "target", "rate") == [
        (None, 90, 3),
        ("a", 30, 3),
        ("b", 0, 0),
    ]


def test_sampling_meets_targets_and_is_independent_of_partitioning(spark):
    docs_df = documents(
        spark, [(i, "w " * (1 + i % 7), "en", "abb"[i % 3]) for i in range(9000)]
    )
    config = MixConfig({"a": 3, "b": 2})
    plan_df = plan_mix(docs_df, config)
    assert to_sorted_tuples(plan_df.select("source", "copies").distinct()) == list(
        zip("aabb", [1, 2, 0, 1])
    )
    totals_df = (
        plan_df.selectExpr("target", "size * copies AS taken")
        .groupBy("target")
        .sum("taken")
    )
    assert all(
        n_words == pytest.approx(target, rel=0.03)
        for target, n_words in totals_df.collect()
    )

    copy_counts = Counter(
        row.doc_id for row in mix_sources(docs_df.repartition(5), config).collect()
    )
    assert copy_counts == +Counter(dict(to_sorted_tuples(plan_df, "doc_id", "copies")))


def test_upsamples_edge_case_rows_unchanged_and_handles_empty_input(spark):
    docs_df = with_conflicting_columns(documents(spark, build_edge_case_rows()))
    assert to_sorted_tuples(
        mix_sources(docs_df, MixConfig([1], budget=2))
    ) == to_sorted_tuples(docs_df.union(docs_df))
    blank_docs_df = plan_mix(docs_df, MixConfig([1])).where(
        "doc_id BETWEEN 1000 AND 1002"
    )
    assert to_sorted_tuples(blank_docs_df, "size") == [(0,)] * 3
    assert mix_sources(documents(spark, []), MixConfig([1])).collect() == []
