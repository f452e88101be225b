"""Test the graph search against exact all-pairs cosine similarity."""

import math

import numpy as np
import pyarrow as pa
import pytest

from brackish.llm import embedding_dedup
from brackish.llm.embedding_dedup import (
    GraphIndexConfig,
    _fit_cells,
    label_similar_vectors,
)
from brackish.llm.vector_crowds import NO_DENSE_CLUSTER, Crowds
from brackish.llm.vector_graph import build_pruned_edges
from tests.compare import to_sorted_tuples
from tests.llm.corpora import table, with_conflicting_columns

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>"


def normalise_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def generate_near_threshold_pairs(rng, n_pairs):
    """Generate pairs of unit vectors with cosine similarity from just over 0.90 to 0.93."""
    left = normalise_vectors(rng.normal(size=(n_pairs, 64)))
    orthogonal = rng.normal(size=(n_pairs, 64))
    orthogonal = normalise_vectors(
        orthogonal - left * np.vecdot(orthogonal, left)[:, None]
    )
    cosines = rng.uniform(0.9001, 0.93, (n_pairs, 1))
    return left, cosines * left + np.sqrt(1 - cosines**2) * orthogonal


def test_near_threshold_pairs_share_a_cell_with_thousands_of_cells():
    rng = np.random.default_rng(15)
    sample = pa.table({"embedding": list(rng.normal(size=(20_000, 64)))})
    cells, overlap = _fit_cells(sample, 1_000_000, 0.9, GraphIndexConfig())
    pairs = generate_near_threshold_pairs(rng, 3000)
    offsets = 64 * np.arange(3001)
    left, right = (cells.nearest(side.ravel(), offsets, overlap) for side in pairs)
    assert cells.count > 3000
    assert (left[:, :, None] == right[:, None, :]).any(axis=(1, 2)).mean() >= 0.985


def test_finds_near_threshold_links_across_many_clusters(spark):
    vectors = np.vstack(generate_near_threshold_pairs(np.random.default_rng(16), 1500))
    # Odd ids are never audited, so the first search must find the links without a retry.
    embeddings_df = table(
        spark,
        [(2 * i + 1, v) for i, v in enumerate(vectors.tolist())],
        EMBEDDINGS_SCHEMA,
    )
    labelled_df = label_similar_vectors(
        embeddings_df, 0.9, GraphIndexConfig(shard_rows=24)
    )
    assert labelled_df.where("n_links = 1").count() >= 0.985 * len(vectors)


def test_pruning_keeps_nearest_neighbours_and_drops_occluded_ones():
    angles = np.array([0.0, 0.1, 0.2, 0.3, -0.15])
    points = np.column_stack([np.cos(angles), np.sin(angles)]).astype(np.float32)
    sources, targets = build_pruned_edges(points, degree=4, alpha=1.2)
    assert targets[sources == 0].tolist() == [1, 4]


def test_dense_cluster_members_are_pairwise_similar_despite_outliers():
    rng = np.random.default_rng(13)
    angles = np.concatenate(
        [rng.normal(0, 0.2, 600), rng.normal(2, 0.01, 300), [4, 4.01]]
    )
    vectors = np.column_stack([np.cos(angles), np.sin(angles)])[
        rng.permutation(len(angles))
    ]
    ragged = np.append(3 * vectors, [1.0, 0.0, 0.0]), np.append(
        2 * np.arange(903), 1807
    )
    cluster_ids = Crowds.fit(*ragged, threshold=0.9, min_share=0.2).numbers(*ragged)
    assert (
        set(cluster_ids) == {NO_DENSE_CLUSTER, 0, 1}
        and cluster_ids[-1] == NO_DENSE_CLUSTER
    )
    assert 400 < (cluster_ids == 0).sum() < 600 and (cluster_ids == 1).sum() == 300
    for cluster_id in (0, 1):
        members = vectors[cluster_ids[:-1] == cluster_id]
        assert (members @ members.T).min() >= 0.9


def test_single_dense_cluster_is_fully_linked(spark):
    vectors = (1 + 0.05 * np.random.default_rng(14).normal(size=(300, 16))).tolist()
    embeddings_df = table(
        spark, list(enumerate(vectors + vectors[:20])), EMBEDDINGS_SCHEMA
    )
    labelled_df = label_similar_vectors(
        embeddings_df, 0.9, GraphIndexConfig(shard_rows=20)
    )
    assert set(
        to_sorted_tuples(labelled_df, "n_links", "component_id", "audited_recall")
    ) == {(319, 0, 1.0)}


def test_high_recall_and_no_false_positives_with_dense_cluster(spark):
    rng = np.random.default_rng(12)
    background = normalise_vectors(rng.normal(size=(2000, 64)))
    near_threshold = background[:600] + 0.46 * normalise_vectors(
        rng.normal(size=(600, 64))
    )
    dense_cluster = background[-1] + 0.1 * normalise_vectors(
        rng.normal(size=(1200, 64))
    )
    vectors = np.vstack(
        [background, near_threshold, dense_cluster, background[:50]]
    ).astype(np.float32)
    unit_vectors = normalise_vectors(vectors.astype(np.float64))
    expected_links = (unit_vectors @ unit_vectors.T >= 0.9).sum(axis=1) - 1

    embeddings_df = table(spark, list(enumerate(vectors.tolist())), EMBEDDINGS_SCHEMA)
    labelled_df = label_similar_vectors(
        embeddings_df, 0.9, GraphIndexConfig(shard_rows=200)
    ).orderBy("vec_id")
    result = labelled_df.drop("embedding").toPandas()
    n_links = result.n_links.to_numpy()
    assert (n_links <= expected_links).all()
    assert (
        n_links[:600].sum() >= 0.93 * expected_links[:600].sum()
        and n_links.sum() >= 0.98 * expected_links.sum()
    )
    assert set(result.component_id[2600:3800]) == {1999}
    assert (n_links[2600:3800] == expected_links[2600:3800]).all()
    assert result.audited_recall[0] == pytest.approx(
        n_links[::100].sum() / expected_links[::100].sum()
    )


def build_skewed_embeddings(spark):
    """Build 20 similar pairs, 300 exact duplicates and a dense cluster of 300 near-duplicates."""
    rng = np.random.default_rng(17)
    pairs = generate_near_threshold_pairs(rng, 20)
    dense_cluster = 1 + 0.02 * rng.normal(size=(300, 64))
    vectors = np.vstack([*pairs, np.full((300, 64), -1.0), dense_cluster])
    return table(spark, list(enumerate(vectors.tolist())), EMBEDDINGS_SCHEMA)


def test_duplicates_and_dense_clusters_do_not_mask_zero_recall(spark):
    # Negative slack makes the search miss every pair.
    zero_recall_config = GraphIndexConfig(shard_rows=200, slack=-0.09, audit_every=10)
    with pytest.raises(RuntimeError, match="recall is 0.000"):
        label_similar_vectors(build_skewed_embeddings(spark), 0.9, zero_recall_config)


def test_low_recall_search_is_retried_despite_duplicates(spark, monkeypatch):
    original_search = embedding_dedup._search
    beam_widths = []

    def fail_first_search(*args):
        beam_widths.append(args[-2].beam)
        return (
            original_search(*args).limit(0)
            if len(beam_widths) == 1
            else original_search(*args)
        )

    monkeypatch.setattr(embedding_dedup, "_search", fail_first_search)
    config = GraphIndexConfig(shard_rows=200, audit_every=10)
    labelled_df = label_similar_vectors(
        build_skewed_embeddings(spark).where("vec_id < 340"), 0.9, config
    )
    assert beam_widths == [8, 16]
    assert set(to_sorted_tuples(labelled_df, "n_links", "audited_recall")) == {
        (1, 1.0),
        (299, 1.0),
    }


def test_recall_weights_audited_rows_equally(spark):
    # Row 0 has 98 links that the search can find, and row 100 has one that it cannot.
    rows = [(0, [1.0, 0.0]), *((i, [1.0, 0.01]) for i in range(1, 99))]
    rows += [(100, [-1.0, 0.0]), (101, [-1.0, 0.4])]
    config = GraphIndexConfig(slack=-0.09, min_recall=0.5)
    labelled_df = label_similar_vectors(
        table(spark, rows, EMBEDDINGS_SCHEMA), 0.9, config
    )
    assert labelled_df.first().audited_recall == 0.5


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
        [0.0, 0.0],
    ]
    rows = [
        *enumerate(invalid_vectors),
        *[
            (10, [1.0, 0.0]),
            (11, [1e30, 4e29]),
            (12, [1e-30, 9e-31]),
            (13, [-1.0, 0.0]),
        ],
        *[(20, [1.0, 0.0, 0.0])] * 2,
        (None, [1.0, 0.0]),
    ]
    labelled_df = label_similar_vectors(
        with_conflicting_columns(table(spark, rows, EMBEDDINGS_SCHEMA))
    )
    assert to_sorted_tuples(
        labelled_df, "vec_id", "n_links", "component_id", "kept"
    ) == [
        (None, 0, None, True),
        *((i, 0, i, True) for i in range(len(invalid_vectors))),
        *[(10, 1, 10, True), (11, 2, 10, False), (12, 1, 10, False), (13, 0, 13, True)],
        *[(20, 1, 20, True)] * 2,
    ]


def test_empty_input_returns_no_rows(spark):
    assert label_similar_vectors(table(spark, [], EMBEDDINGS_SCHEMA)).collect() == []
