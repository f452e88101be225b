"""Cluster candidate groups into near-duplicate components without materialising a row per link.

Rows with identical content form one *node*, identified by a content fingerprint. Nodes are
compared within groups, and large groups are split into tiles that each fit in a task. A tile
emits one row per linked node, with the root of its component and its link count in that tile.
"""

from collections.abc import Callable, Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brackish.llm.arrays import iter_sorted_groups
from brackish.llm.scratch import Store
from brackish.operators.components import label_components
from brackish.operators.joins import join_attributes, broadcast_if_small

SUMMARY_SCHEMA = "node binary, root binary, links long"

_TILE_KEYS = ("group", "low_block", "high_block")
_TILES_PER_BATCH = 64


def distinct_nodes(members: DataFrame, id_col: str, *content_cols: str) -> DataFrame:
    """Return one row per ``node`` with its ``first_id``, ``copies`` count and ``content_cols``."""
    return (
        members.where("node IS NOT NULL")
        .groupBy("node")
        .agg(
            F.min(id_col).alias("first_id"),
            F.count("*").alias("copies"),
            *(F.first(name).alias(name) for name in content_cols),
        )
    )


def assign_blocks(grouped: DataFrame, load: Column, materialise: Store) -> DataFrame:
    """Assign each node a ``block``, to be compared with the first ``n_blocks`` of its group.

    ``load`` is the fraction of a block that a node occupies. Nodes flagged by the optional
    ``settled`` column need no comparison with each other; they go in the last blocks and are
    compared only with the blocks of unsettled nodes.
    """
    settled = F.col("settled") if "settled" in grouped.columns else F.lit(False)
    sizes = grouped.groupBy("group").agg(
        F.ceil(F.sum(F.when(settled, 0.0).otherwise(load))).alias("n_open"),
        F.ceil(F.sum(F.when(settled, load).otherwise(0.0))).alias("n_settled"),
    )
    split_groups = broadcast_if_small(
        materialise(sizes.where("n_open > 1 OR n_settled > 0"), "crowded")
    )
    n_open = F.coalesce("n_open", F.lit(1))
    n_settled = F.coalesce("n_settled", F.lit(0))
    node_hash = F.xxhash64("node", "group")
    block = F.when(settled, n_open + F.pmod(node_hash, n_settled)).otherwise(
        F.pmod(node_hash, n_open)
    )
    return (
        join_attributes(grouped, split_groups, ["group"])
        .withColumns(
            {
                "block": block,
                "n_blocks": n_open + F.when(settled, 0).otherwise(n_settled),
            }
        )
        .where("n_blocks > 0")
        .drop("n_open", "n_settled", "settled")
    )


def map_tiles(
    blocks: DataFrame, compare: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply ``compare`` to every tile: a single block, or a pair of blocks to cross-compare."""

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for results in batched(
            map(compare, iter_sorted_groups(batches, _TILE_KEYS)), _TILES_PER_BATCH
        ):
            yield pa.concat_batches(results)

    tiles = (
        blocks.withColumn(
            "other", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1))
        )
        .withColumn("low_block", F.least("block", "other"))
        .withColumn("high_block", F.greatest("block", "other"))
        .drop("other", "n_blocks")
    )
    return (
        tiles.repartition(*_TILE_KEYS)
        .sortWithinPartitions(*_TILE_KEYS, "node")
        .mapInArrow(compare_tiles, schema)
    )


def belongs_to_tile(
    tile: pa.RecordBatch, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return a mask of the row pairs assigned to this tile. Each pair in a group has one tile."""
    blocks = tile["block"].to_numpy()
    return (blocks[left] != blocks[right]) | (
        tile["low_block"][0] == tile["high_block"][0]
    )


def summarise_links(
    tile: pa.RecordBatch, left: np.ndarray, right: np.ndarray
) -> pa.RecordBatch:
    """Reduce the distinct links between rows of a tile to one row per linked node."""
    copies = tile["copies"].to_numpy()
    link_counts = np.bincount(
        np.append(left, right), copies[np.append(right, left)], len(tile)
    )
    roots = np.arange(len(tile))
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        unmerged = roots[left] != roots[right]
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
    linked = np.flatnonzero(link_counts)
    nodes = tile["node"].cast(pa.binary())
    return pa.record_batch(
        {
            "node": nodes.take(linked),
            "root": nodes.take(roots[linked]),
            "links": link_counts[linked].astype(np.int64),
        }
    )


def label_members(
    members: DataFrame, id_col: str, summaries: DataFrame, materialise: Store
) -> DataFrame:
    """Replace each member's ``node`` with its ``n_links`` and ``component_id``.

    Exact duplicates are linked to each other. A member with a null node is a singleton component.
    """
    link_counts = summaries.groupBy("node").agg(F.sum("links").alias("links"))
    nodes = distinct_nodes(members, id_col).join(link_counts, "node", "left")
    linked = nodes.selectExpr(
        "node", "first_id", "copies - 1 + coalesce(links, 0) AS n_links"
    )
    edges = summaries.select("node", "root")
    node_roots = materialise(
        label_components(linked.where("n_links > 0"), "node", edges, "root"), "rooted"
    )
    components = node_roots.groupBy("root").agg(F.min("first_id").alias("component_id"))
    labels = join_attributes(node_roots, components, ["root"]).select(
        "node", "n_links", "component_id"
    )
    return (
        join_attributes(members, labels, ["node"])
        .withColumn("n_links", F.coalesce("n_links", F.lit(0)))
        .withColumn("component_id", F.coalesce("component_id", id_col))
        .drop("node")
    )
