"""Near-duplicate detection for embeddings, using range search on a robust-pruned flat graph.

1. Deduplicate identical vectors into nodes. Assign each node to enough of its nearest clusters for
   pairs at the threshold to share one; this overlap grows with the table size.
2. Build a pruned graph for each cluster shard. Oversized clusters are split into several shards.
3. Merge each node's adjacency lists across its shards.
4. Search the merged graph for each node, starting from the medoids of its clusters. If a cluster
   has several shards, every pair of shards is searched together so that none is skipped.
5. Verify each candidate pair in double precision, in the first cluster that both nodes share.
6. Audit recall against a brute-force search for a sample of vectors, and double the overlap if it
   is too low. Only links that require a search count, and audited rows are weighted equally.

A dense cluster (``crowd``) of near duplicates would produce a quadratic number of links. Its
members are instead verified against its hub, which proves that they are all linked. They remain in
the graph, but only as search targets for other nodes.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brackish.llm import links
from brackish.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    run_offsets,
    iter_sorted_groups,
)
from brackish.llm.documents import join_doc_results, repartition_groups, named
from brackish.llm.scratch import Store, store, working_tables
from brackish.llm.vector_cells import Cells
from brackish.llm.vector_crowds import MAX_DENSE_CLUSTERS, NO_DENSE_CLUSTER, Crowds
from brackish.llm.vector_graph import (
    ROWS_PER_BATCH,
    Graph,
    RangeSearch,
    dot_products,
    find_medoid,
    build_pruned_edges,
)
from brackish.operators.joins import join_attributes, broadcast_if_small

log = logging.getLogger(__name__)

_SAMPLE_PER_CENTRE = 8
_PROBE_FRACTION = 0.1
_AUDIT_BLOCK_ROWS = 4096
_MAX_ATTEMPTS = 3
_ROUNDING_TOLERANCE = 1e-12
# Neighbours are identified by a 32-bit hash tag. A collision only adds or redirects an edge.
_EDGES_SCHEMA = (
    "node binary, group long, block long, n_blocks long, neighbours array<int>"
)
_GROUND_TRUTH_SCHEMA = pa.schema(
    {"node": pa.binary(), "count": pa.int64(), "links": pa.int64()}
)


@dataclass(frozen=True)
class GraphIndexConfig:
    """Settings for building, searching and auditing the graph index.

    Clusters are fitted on at most ``sample_rows`` vectors, with a target size of ``shard_rows``.
    Each vector is assigned to at least ``overlap`` clusters, or more if needed for a fraction
    ``meeting_share`` of the pairs exactly at the threshold to share one; closer pairs are more
    likely to. It gets ``degree`` edges per cluster, pruned with ``alpha``. The search uses a beam of
    width ``beam`` and expands nodes with a cosine similarity up to ``slack`` below the threshold.
    The audit samples the ids divisible by ``audit_every`` and requires ``min_recall``.
    """

    sample_rows: int = 20_000
    shard_rows: int = 1024
    overlap: int = 4
    degree: int = 12
    alpha: float = 1.2
    beam: int = 8
    slack: float = 0.1
    audit_every: int = 100
    min_recall: float = 0.9
    meeting_share: float = 0.99


def label_similar_vectors(
    embeddings: DataFrame,
    threshold: float = 0.9,
    index: GraphIndexConfig = GraphIndexConfig(),
) -> DataFrame:
    """Link rows with an ``embedding`` cosine similarity >= ``threshold`` and label the components.

    Adds ``n_links``; ``component_id``, the smallest ``vec_id`` in the connected component; ``kept``,
    true for that id; and ``audited_recall``. There are no false positives, but links may be missed.

    ``audited_recall`` is the fraction of true links found, averaged over the audited rows. Links
    between identical vectors or within a dense cluster cannot be missed and are excluded. It is 1 if
    the audited rows have only such links, and null if they have no links. Raises ``RuntimeError`` if
    recall is still below the index's ``min_recall`` after three increasingly wide searches.

    All rows are returned. Vectors that are null, empty or zero, or contain a null or non-finite
    value, are never linked. Nor are rows with a null id, which get a null component and are kept.
    Only vectors of equal dimension are compared. Identical vectors and duplicate rows always link.
    """
    vector = F.col("embedding")
    is_finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    is_valid = (
        F.col("vec_id").isNotNull() & is_finite & F.exists(vector, lambda x: x != 0)
    )
    hash_parts = (
        F.lpad(F.hex(F.xxhash64(F.lit(seed), vector)), 16, "0") for seed in (0, 1)
    )
    fingerprint = F.when(is_valid, F.unhex(F.concat(*hash_parts)))
    join_keys = {"vec_id": F.col("vec_id").cast("long"), "content": fingerprint}

    with working_tables(embeddings.sparkSession) as keep:
        rows = embeddings.select(*named(join_keys), vector).withColumn(
            "node", F.col("content")
        )
        members = keep(rows.drop("embedding"), "members")
        nodes = keep(links.distinct_nodes(rows, "vec_id", "embedding"), "nodes")
        is_audited = (F.col("vec_id") % index.audit_every == 0) & F.col(
            "content"
        ).isNotNull()
        summaries, recall = _search_with_recall(
            nodes, members.where(is_audited), threshold, index, keep
        )
        labelled = links.label_members(members, "vec_id", summaries, keep)
        components = store(labelled.distinct(), "classes")
    if (
        recall is None
        and not components.where(is_audited & (F.col("n_links") > 0)).isEmpty()
    ):
        recall = 1.0

    return join_doc_results(
        embeddings,
        components,
        lambda results: {
            "n_links": results["n_links"],
            "component_id": results["component_id"],
            "kept": results["component_id"].eqNullSafe(results["vec_id"]),
            "audited_recall": F.lit(recall).cast("double"),
        },
        join_keys,
    )


def _scale_vectors(rows: pa.RecordBatch | pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the vectors as ragged doubles, each scaled losslessly so squares cannot overflow."""
    lengths = pc.list_value_length(rows["embedding"]).to_numpy()
    values = pc.list_flatten(rows["embedding"]).to_numpy()
    offsets = lengths_to_offsets(lengths)
    exponents = np.frexp(np.maximum.reduceat(np.abs(values), offsets[:-1]))[1]
    return np.ldexp(values.astype(np.float64), -np.repeat(exponents, lengths)), offsets


def _to_matrix(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
    return _scale_vectors(rows)[0].reshape(len(rows), -1)


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)


def _search_with_recall(
    nodes: DataFrame,
    audit_sample: DataFrame,
    threshold: float,
    index: GraphIndexConfig,
    keep: Store,
) -> tuple[DataFrame, float | None]:
    """Return all link summaries and the recall (None if the sample has no links to search for)."""
    n_nodes = nodes.count()
    if not n_nodes:
        return nodes.sparkSession.createDataFrame([], links.SUMMARY_SCHEMA), None

    ground_truth = None
    for _ in range(_MAX_ATTEMPTS):
        crowds, cells, overlap = _fit_index(nodes, n_nodes, threshold, index)
        placed = keep(_place(nodes, crowds, cells, overlap), "placed")
        if ground_truth is None:
            ground_truth = keep(
                _count_true_links(audit_sample, placed.drop("clusters"), threshold),
                "truth",
            )
        summaries = keep(_search(placed, crowds, threshold, index, keep), "links")
        recall = _mean_recall(ground_truth, summaries)
        if recall is None or recall >= index.min_recall:
            if len(crowds.hubs):
                summaries = summaries.union(
                    keep(_summarise_dense_groups(placed), "links")
                )
            return summaries, recall
        log.warning("recall is %.3f with an overlap of %d", recall, overlap)
        index = replace(index, overlap=2 * overlap, beam=2 * index.beam)
    raise RuntimeError(
        f"recall is {recall:.3f} with an overlap of {overlap}, but {index.min_recall} is required;"
        " raise the index's overlap, degree or slack"
    )


def _mean_recall(ground_truth: DataFrame, summaries: DataFrame) -> float | None:
    link_counts = summaries.groupBy("node").agg(F.sum("links").alias("links"))
    recall_expr = "sum(count * coalesce(links, 0) / true_links) / sum(count)"
    return (
        ground_truth.join(link_counts, "node", "left")
        .selectExpr(recall_expr)
        .first()[0]
    )


def _search(
    placed: DataFrame,
    crowds: Crowds,
    threshold: float,
    index: GraphIndexConfig,
    keep: Store,
) -> DataFrame:
    """Build and search the graph, and return the link summaries of all tiles."""

    def build_shard_graphs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard in iter_sorted_groups(batches, ("group", "block")):
            sources, targets = build_pruned_edges(
                _l2_normalise(_to_matrix(shard)), index.degree, index.alpha
            )
            offsets = lengths_to_offsets(np.bincount(sources, minlength=len(shard)))
            neighbours = to_list_array(shard["tag"].to_numpy()[targets], offsets)
            yield shard.select(["node", *shard_cols]).append_column(
                "neighbours", neighbours
            )

    shard_cols = ("group", "block", "n_blocks")
    memberships = placed.withColumn("group", F.explode("clusters"))
    if len(crowds.hubs):
        memberships = _mark_settled_members(memberships, keep)
    adjacency = (
        links.assign_blocks(memberships, F.lit(0.5 / index.shard_rows), keep)
        .select(*shard_cols, "node", "tag", "embedding")
        .repartition("group", "block")
        .sortWithinPartitions("group", "block", "node")
        .mapInArrow(build_shard_graphs, _EDGES_SCHEMA)
        .groupBy("node")
        .agg(
            F.array_distinct(F.flatten(F.collect_list("neighbours"))).alias(
                "neighbours"
            ),
            F.collect_list(F.struct(*shard_cols)).alias("shards"),
        )
    )
    graph = placed.join(keep(adjacency, "adjacency"), "node")
    return links.map_tiles(
        graph.select("*", F.inline("shards")).drop("shards"),
        lambda tile: _search_tile(tile, threshold, index),
        links.SUMMARY_SCHEMA,
    )


def _fit_index(
    nodes: DataFrame, n_nodes: int, threshold: float, index: GraphIndexConfig
) -> tuple[Crowds, Cells, int]:
    """Use a sample to find dense clusters larger than a shard, then fit cells counting each once."""
    sample = (
        nodes.orderBy("node").limit(index.sample_rows).select("embedding").toArrow()
    )
    crowds = Crowds.fit(*_scale_vectors(sample), threshold, index.shard_rows / n_nodes)
    dense_ids = crowds.numbers(*_scale_vectors(sample))
    fit_mask = dense_ids == NO_DENSE_CLUSTER
    fit_mask[np.unique(dense_ids, return_index=True)[1]] = True
    return crowds, *_fit_cells(
        sample.filter(fit_mask), n_nodes * fit_mask.mean(), threshold, index
    )


def _fit_cells(
    sample: pa.Table, n_nodes: float, threshold: float, index: GraphIndexConfig
) -> tuple[Cells, int]:
    """Fit the clusters and their overlap iteratively, since raising either one raises the other."""
    n_probes = math.ceil(_PROBE_FRACTION * len(sample))
    probes = _scale_vectors(sample.slice(len(sample) - n_probes))
    train_sample = sample.slice(0, max(len(sample) - n_probes, 1))
    overlap = index.overlap
    while True:
        centres_per_half = math.ceil(math.sqrt(n_nodes * overlap / index.shard_rows))
        centres_per_half = min(
            centres_per_half, len(train_sample) // _SAMPLE_PER_CENTRE
        )
        cells = Cells.fit(
            *_scale_vectors(train_sample),
            centres_per_half if centres_per_half**2 > overlap else 1,
        )
        required_overlap = cells.overlap_for(*probes, threshold, index.meeting_share)
        if required_overlap <= overlap:
            return cells, overlap
        overlap = required_overlap


def _place(nodes: DataFrame, crowds: Crowds, cells: Cells, overlap: int) -> DataFrame:
    """Add ``tag``, ``crowd`` and ``clusters``. Vectors of unequal dimension share no cluster."""

    @F.arrow_udf("struct<crowd: long, clusters: array<long>>")
    def assign_clusters(vectors: pa.Array) -> pa.Array:
        dense_ids, nearest_cells = [], []
        for start in range(0, len(vectors), ROWS_PER_BATCH):
            values, offsets = _scale_vectors(
                pa.table({"embedding": vectors[start : start + ROWS_PER_BATCH]})
            )
            base_cell_ids = np.diff(offsets)[:, None] * cells.count
            dense_ids.append(crowds.numbers(values, offsets))
            nearest_cells.append(
                base_cell_ids + cells.nearest(values, offsets, overlap)
            )
        cell_ids = np.concatenate(nearest_cells)
        clusters = to_list_array(
            cell_ids.ravel(), np.arange(len(cell_ids) + 1) * cell_ids.shape[1]
        )
        columns = np.concatenate(dense_ids), clusters
        return pa.StructArray.from_arrays(columns, ["crowd", "clusters"])

    assigned = nodes.withColumn("location", assign_clusters("embedding"))
    return assigned.select(*nodes.columns, F.hash("node").alias("tag"), "location.*")


def _mark_settled_members(memberships: DataFrame, keep: Store) -> DataFrame:
    """Flag each group's first dense cluster as ``settled`` to skip comparisons within it."""
    dense_members = memberships.where(F.col("crowd") != NO_DENSE_CLUSTER)
    first_dense_ids = keep(
        dense_members.groupBy("group").agg(F.min("crowd").alias("first_crowd")),
        "crowds",
    )
    joined = join_attributes(
        memberships, broadcast_if_small(first_dense_ids), ["group"]
    )
    return joined.withColumn("settled", F.expr("crowd <=> first_crowd"))


def _summarise_dense_groups(placed: DataFrame) -> DataFrame:
    """Summarise the links within dense clusters. Broadcasts at most ``MAX_DENSE_CLUSTERS`` rows."""
    dense_members = placed.where(F.col("crowd") != NO_DENSE_CLUSTER)
    sizes = dense_members.groupBy("crowd").agg(
        F.min("node").alias("root"), F.sum("copies").alias("size")
    )
    joined = dense_members.join(F.broadcast(sizes), "crowd")
    return joined.selectExpr("node", "root", "size - copies AS links")


def _search_tile(
    tile: pa.RecordBatch, threshold: float, index: GraphIndexConfig
) -> pa.RecordBatch:
    vectors = _to_matrix(tile)
    unit_vectors = _l2_normalise(vectors)
    squared_norms = np.vecdot(vectors, vectors)
    sources = pc.list_parent_indices(tile["neighbours"]).to_numpy()
    targets = (
        pc.index_in(tile["neighbours"].flatten(), tile["tag"]).fill_null(-1).to_numpy()
    )
    graph = Graph.undirected(sources[targets >= 0], targets[targets >= 0], len(tile))
    blocks = tile["block"].to_numpy()
    shards = [np.flatnonzero(blocks == block) for block in np.unique(blocks)]
    medoids = [shard[find_medoid(unit_vectors[shard])] for shard in shards]

    dense_ids = tile["crowd"].to_numpy()
    query_indices = np.flatnonzero(
        dense_ids
        != dense_ids[dense_ids != NO_DENSE_CLUSTER].min(initial=MAX_DENSE_CLUSTERS)
    )
    candidates = np.zeros((len(tile), len(tile)), bool)
    for start in range(0, len(query_indices), ROWS_PER_BATCH):
        search = RangeSearch(
            unit_vectors, graph, query_indices[start : start + ROWS_PER_BATCH]
        )
        candidates[search.run(medoids, index.beam, threshold - index.slack)] = True
    candidates = np.triu(candidates | candidates.T, 1) & (
        (dense_ids[:, None] != dense_ids) | (dense_ids == NO_DENSE_CLUSTER)
    )

    clusters = tile["clusters"].flatten().to_numpy().reshape(len(tile), -1)
    has_candidate = candidates.any(axis=0) | candidates.any(axis=1)
    members, positions = np.nonzero(
        (clusters < tile["group"][0].as_py()) & has_candidate[:, None]
    )
    earlier_clusters = clusters[members, positions]
    order = np.argsort(earlier_clusters)
    for cluster_members in np.split(
        members[order], run_offsets(earlier_clusters[order])[1:-1]
    ):
        if len(cluster_members) > 1:
            candidates[np.ix_(cluster_members, cluster_members)] = False

    summaries = []
    for batch_indices in np.array_split(
        np.arange(len(tile)), len(tile) // ROWS_PER_BATCH + 1
    ):
        rows, right = np.nonzero(candidates[batch_indices])
        in_tile = links.belongs_to_tile(tile, batch_indices[rows], right)
        left = batch_indices[rows[in_tile]]
        right = right[in_tile]
        cosines = dot_products(vectors, left, right) / np.sqrt(
            squared_norms[left] * squared_norms[right]
        )
        is_similar = cosines >= threshold
        summaries.append(
            links.summarise_links(tile, left[is_similar], right[is_similar])
        )
    return pa.concat_batches(summaries)


def _count_true_links(
    audit_sample: DataFrame, nodes: DataFrame, threshold: float
) -> DataFrame:
    """Return each ``node`` with its audited row ``count`` and ``true_links``, if both are nonzero.

    Links to other nodes outside its dense cluster are counted by a blockwise brute-force search.
    """

    def count_block_links(queries: pa.Table, corpus: pa.Table) -> pa.Table:
        if not len(queries) or not len(corpus):
            return _GROUND_TRUTH_SCHEMA.empty_table()
        vectors = _to_matrix(corpus)
        copies = corpus["copies"].to_numpy()
        batch_counts = []
        for batch in queries.to_batches(ROWS_PER_BATCH):
            query_vectors = _to_matrix(batch)
            dense_ids = batch["crowd"].to_numpy()[:, None]
            norms = np.sqrt(
                np.outer(
                    np.vecdot(query_vectors, query_vectors), np.vecdot(vectors, vectors)
                )
            )
            cosines = query_vectors @ vectors.T / norms
            # Matrix products round differently, so recompute borderline pairs as the search does.
            is_borderline = np.abs(cosines - threshold) < _ROUNDING_TOLERANCE
            for row in np.flatnonzero(is_borderline.any(axis=1)):
                mask = is_borderline[row]
                cosines[row, mask] = (
                    np.vecdot(query_vectors[row], vectors[mask]) / norms[row, mask]
                )
            is_similar = cosines >= threshold
            is_similar &= batch["tag"].to_numpy()[:, None] != corpus["tag"].to_numpy()
            is_similar &= (dense_ids != corpus["crowd"].to_numpy()) | (
                dense_ids == NO_DENSE_CLUSTER
            )
            batch_counts.append(is_similar @ copies)
        link_counts = np.concatenate(batch_counts)
        counts = pa.table(
            [queries["node"], queries["count"], link_counts],
            schema=_GROUND_TRUTH_SCHEMA,
        )
        return counts.filter(link_counts > 0)

    def replicate_to_grid(
        rows: DataFrame, n_blocks: int, n_other_blocks: int, cell_expr: str
    ) -> DataFrame:
        replicated = rows.withColumns(
            {
                "tag": F.xxhash64("node"),
                "own": F.pmod(F.xxhash64("node"), F.lit(n_blocks)),
                "other": F.explode(
                    F.sequence(F.lit(0).cast("long"), F.lit(n_other_blocks - 1))
                ),
                "width": F.size("embedding"),
            }
        )
        with_cell = replicated.withColumn("cell", F.expr(cell_expr)).drop(
            "own", "other"
        )
        # Both sides derive from the same table, so assign new column ids to avoid ambiguity.
        return repartition_groups(
            with_cell.toDF(*with_cell.columns), "cell", n_blocks * n_other_blocks
        )

    queries = nodes.join(audit_sample.groupBy("node").count(), "node")
    n_rows, n_columns = (
        n // _AUDIT_BLOCK_ROWS + 1 for n in (queries.count(), nodes.count())
    )
    query_grid = replicate_to_grid(
        queries, n_rows, n_columns, f"own * {n_columns} + other"
    )
    corpus_grid = replicate_to_grid(
        nodes, n_columns, n_rows, f"other * {n_columns} + own"
    )
    blocks = query_grid.groupBy("cell", "width").cogroup(
        corpus_grid.groupBy("cell", "width")
    )
    counts = blocks.applyInArrow(
        count_block_links, "node binary, count long, links long"
    )
    return counts.groupBy("node", "count").agg(F.sum("links").alias("true_links"))
