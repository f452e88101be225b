"""Connected components of a graph given as an edge list.

Tasks first run union-find on each local batch of edges. The remaining graph is contracted by
alternating large-star and small-star steps (Kiveris et al., "Connected Components in MapReduce and
Beyond", 2014). The number of steps is logarithmic in the component size, and no step collects a
node's full adjacency list.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brackish.functions import named_expressions
from brackish.operators.joins import join_attributes
from brackish.runtime import materialise


def find_component_roots(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to ``root``, the smallest ID in its component.

    Roots and isolated nodes have no output row.
    """
    pairs = edge_list.toDF("node", "root").where("node != root")
    edges = materialise(pairs.mapInArrow(_merge_within_batches, pairs.schema), "edges")
    while not _is_star_forest(edges):
        edges = materialise(_small_star(_large_star(edges)), "edges")
    return edges


def label_components(
    nodes: DataFrame, id_col: str, edges: DataFrame, label_col: str
) -> DataFrame:
    """Add ``label_col``, holding the smallest node ID in each node's connected component."""
    roots = find_component_roots(edges).toDF(id_col, label_col)
    return join_attributes(nodes, roots, [id_col]).withColumn(
        label_col, F.coalesce(label_col, id_col)
    )


def _merge_within_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Use union-find to map each node to the smallest node reachable within its batch of edges."""

    def find(parents: dict, node):
        while (parent := parents.get(node, node)) != node:
            parents[node] = parents.get(parent, parent)
            node = parent
        return node

    for batch in batches:
        parents = {}
        for edge in zip(batch["node"].to_pylist(), batch["root"].to_pylist()):
            smaller, larger = sorted(find(parents, endpoint) for endpoint in edge)
            if smaller != larger:
                parents[larger] = smaller
        nodes = list(parents)
        yield pa.record_batch(
            [nodes, [find(parents, node) for node in nodes]], schema=batch.schema
        )


def _min_root_per_node(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's ``root`` with that root's smallest parent, if it has one."""
    min_parents = _min_root_per_node(edges).withColumnRenamed("node", "root")
    return join_attributes(edges, min_parents, ["root"]).selectExpr(
        "node", "coalesce(smallest, root) AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its smallest parent."""
    return (
        join_attributes(edges, _min_root_per_node(edges), ["node"])
        .selectExpr("IF(root = smallest, node, root) AS node", "smallest AS root")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node points to a single root and no root has outgoing edges."""
    endpoints = edges.selectExpr("stack(2, node, 1, root, 0) AS (name, outgoing)")
    degrees = endpoints.groupBy("name").agg(
        *named_expressions(outgoing="sum(outgoing)", edges="count(*)")
    )
    return degrees.where("outgoing > 0 AND edges > 1").isEmpty()
