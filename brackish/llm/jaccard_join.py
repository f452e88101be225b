"""Exact Jaccard similarity join on word shingles, using rarest-first prefix filtering.

1. Sort each document's shingle set by corpus frequency, rarest first. Similar sets must overlap
   within a short prefix of that order, so documents with no shared prefix shingle are pruned.
2. Deduplicate identical sets into nodes, and join the nodes on their prefix shingles.
3. Assign each prefix shingle to the group of the first document containing it. A set is shuffled
   once per group rather than once per shingle, and near duplicates usually have a single group.
4. Apply the length, positional and suffix filters to the pairs in each tile of a group. Each pair
   is verified only once, in the group of its first common shingle.

A dense cluster of near duplicates would produce a quadratic number of links. To avoid this, the
sets of a group that exceeds one block are first verified against its hub, the most representative
set. Those linked to the hub are already connected, so they are only compared with the remaining
sets. Connected components are exact either way. Shingles are compared by 56 bits of their hash.
"""

from dataclasses import dataclass
from fractions import Fraction
from hashlib import blake2b
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brackish.functions import quote
from brackish.llm import links
from brackish.llm.arrays import (
    GOLDEN_GAMMA,
    distinct_pairs,
    to_list_array,
    mix64,
    lengths_to_offsets,
    offsets_to_segment_ids,
    pack_binary,
    ranges,
    stable_argsort,
    unpack_binary,
)
from brackish.llm.census import (
    CHUNK_BYTES,
    ChunkKeys,
    KeyStatsLookup,
    map_with_key_stats,
)
from brackish.llm.documents import (
    join_doc_results,
    doc_key_columns,
    unused_column_name,
    select_text_bytes,
)
from brackish.llm.prefix_filter import SetJoin, probe_prefix_length
from brackish.llm.scratch import Store, store, working_tables
from brackish.llm.words import hash_spans, lower_ascii, split_words
from brackish.operators.joins import join_attributes, broadcast_if_small

_SETS_SCHEMA = (
    "doc_id long, text_hash long, n_shingles long, n_shared long, node binary,"
    " prefix array<long>, shingles binary"
)


@dataclass(frozen=True)
class JaccardConfig:
    """Settings for linking documents whose shingle sets have a Jaccard similarity >= ``threshold``.

    A shingle has ``shingle_words`` words, and a shorter text forms a single shingle. ASCII letters
    are lowercased. The other fields only control task size: the bytes of text per chunk, and the
    sets and shingles per block of a group.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    chunk_bytes: int = CHUNK_BYTES
    block_sets: int = 512
    block_shingles: int = 1 << 18

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingles need a word, and the threshold must lie in (0, 1]"
            )

    @property
    def ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)

    def is_reached(self, overlap: Column, size_sum: Column) -> Column:
        """Check whether two sets sharing ``overlap`` shingles reach the Jaccard threshold."""
        return (
            overlap * self.ratio.denominator
            >= (size_sum - overlap) * self.ratio.numerator
        )

    def load(self) -> Column:
        """Return the fraction of a block's capacity that a set uses."""
        shingle_load = F.least(F.col("n_shingles") / self.block_shingles, F.lit(1.0))
        return F.greatest(shingle_load, F.lit(1 / self.block_sets))


def label_near_duplicates(
    docs: DataFrame,
    config: JaccardConfig = JaccardConfig(),
    *,
    count_links: bool = False,
) -> DataFrame:
    """Add ``n_shingles`` and ``component_id``, the smallest id in the connected component.

    ``count_links`` also adds ``n_links``, which requires verifying all pairs even in dense clusters.

    All rows are returned, and texts are never truncated. The threshold is inclusive. Texts that are
    null or have no words are never linked. Nor are rows with a null id, which get a null component.
    Duplicate rows are treated like any other copies and are linked to each other.
    """
    with working_tables(docs.sparkSession) as keep:
        shingle_sets = keep(_build_ranked_sets(docs, config), "sets")
        content_cols = ("n_shingles", "n_shared", "prefix", "shingles")
        nodes = links.distinct_nodes(
            shingle_sets.where("size(prefix) > 0"), "doc_id", *content_cols
        )
        summaries = _link_nodes(
            keep(nodes, "nodes"), config, keep, use_hubs=not count_links
        )
        members = shingle_sets.select("doc_id", "text_hash", "n_shingles", "node")
        labelled = links.label_members(members, "doc_id", summaries, keep)
        components = store(labelled.distinct(), "classes")
    output_cols = ["n_shingles", "component_id", *["n_links"] * count_links]
    return join_doc_results(
        docs, components, lambda results: {name: results[name] for name in output_cols}
    )


def drop_near_duplicates(
    docs: DataFrame, config: JaccardConfig = JaccardConfig()
) -> DataFrame:
    """Keep the document with the smallest id in each component, preserving the input columns.

    Unlinked documents are kept, including those with no words or a null id. Rows with the same id
    and text are deduplicated deterministically.
    """
    row_col = unused_column_name(docs, "row")
    row_number_col = unused_column_name(docs, "place")
    non_text_cols = [quote(name) for name in docs.columns if name != "text"]
    packed_docs = docs.select("doc_id", "text", F.struct(*non_text_cols).alias(row_col))
    dedup_window = Window.partitionBy(*doc_key_columns().values()).orderBy(
        F.to_json(row_col)
    )
    return (
        label_near_duplicates(packed_docs, config)
        .where("doc_id <=> component_id")
        .select(
            "text",
            f"{row_col}.*",
            F.row_number().over(dedup_window).alias(row_number_col),
        )
        .where(F.col(row_number_col) == 1)
        .select(*map(quote, docs.columns))
    )


def _hash_shingles(chunk: pa.Table, shingle_words: int) -> ChunkKeys:
    data, offsets = unpack_binary(chunk["text"])
    words = split_words(data, offsets)
    n_words = np.diff(words.offsets)
    # Zero-pad between texts so that a text shorter than a shingle still yields one.
    padded_offsets = lengths_to_offsets(n_words + shingle_words - 1)
    padded = np.zeros(padded_offsets[-1], np.uint64)
    padded[ranges(padded_offsets[:-1], n_words)] = hash_spans(
        lower_ascii(data), *words[:2]
    )

    hashes = padded[: len(padded) - shingle_words + 1]
    for shift in range(1, shingle_words):
        hashes = hashes * GOLDEN_GAMMA + padded[shift : shift + len(hashes)]
    counts = np.maximum(n_words - shingle_words + 1, n_words > 0)
    return ChunkKeys(
        mix64(hashes[ranges(padded_offsets[:-1], counts)]),
        offsets_to_segment_ids(lengths_to_offsets(counts)),
    )


def _build_ranked_sets(docs: DataFrame, config: JaccardConfig) -> DataFrame:
    return map_with_key_stats(
        select_text_bytes(docs),
        lambda chunk: _hash_shingles(chunk, config.shingle_words),
        lambda chunk, lookup_stats: _rank_shingles(chunk, lookup_stats, config),
        _SETS_SCHEMA,
        config.chunk_bytes,
    )


def _rank_shingles(
    chunk: pa.Table, lookup_stats: KeyStatsLookup, config: JaccardConfig
) -> pa.Table:
    """Return each document's shared shingles, rarest first, or none if its prefix shares none."""
    shingles = _hash_shingles(chunk, config.shingle_words)
    hashes, hash_indices = np.unique(shingles.hashes, return_inverse=True)
    frequency = lookup_stats(hashes).commonness
    rows, hash_indices = distinct_pairs(shingles.rows, hash_indices)
    hashes, frequency = hashes[hash_indices], frequency[hash_indices]
    sizes = np.bincount(rows, minlength=len(chunk))
    nodes = [
        blake2b(hashes[start:end], digest_size=16).digest()
        for start, end in pairwise(lengths_to_offsets(sizes))
    ]
    is_valid = (sizes > 0) & chunk["doc_id"].is_valid().to_numpy()

    n_shared = np.bincount(rows[frequency > 0], minlength=len(chunk))
    prefix_lengths = probe_prefix_length(sizes, n_shared, config.ratio)
    selected = np.flatnonzero((frequency > 0) & (prefix_lengths > 0)[rows])
    selected = selected[stable_argsort(rows[selected] << 8 | frequency[selected])]
    ranked = frequency[selected].astype(np.uint64) << 56 | hashes[selected] >> 8
    offsets = lengths_to_offsets(np.where(prefix_lengths > 0, n_shared, 0))
    prefixes = ranked[ranges(offsets[:-1], prefix_lengths)].view(np.int64)
    return pa.table(
        {
            "doc_id": chunk["doc_id"],
            "text_hash": chunk["text_hash"],
            "n_shingles": sizes,
            "n_shared": n_shared,
            "node": pa.array(nodes, pa.binary(), mask=~is_valid),
            "prefix": to_list_array(prefixes, lengths_to_offsets(prefix_lengths)),
            "shingles": pack_binary(ranked, offsets),
        }
    )


def _link_nodes(
    nodes: DataFrame, config: JaccardConfig, keep: Store, use_hubs: bool
) -> DataFrame:
    """Return the link summaries from the hubs and tiles of all groups."""
    memberships = keep(_assign_candidate_groups(nodes, config), "memberships")
    hub_links = None
    if use_hubs:
        hubs = memberships.groupBy("group").agg(
            F.sum(config.load()).alias("load"),
            F.expr("max(struct(typicality, node)).node AS root"),
        )
        hubs = keep(hubs.where("load > 1").drop("load"), "hubs")
        if not hubs.isEmpty():
            hub_links = keep(
                _links_with_hubs(memberships, hubs, nodes, config), "spokes"
            )
            memberships = (
                memberships.join(hub_links, ["group", "node"], "left")
                .where("NOT node <=> root")
                .withColumn("settled", F.isnotnull("root"))
            )
    blocks = links.assign_blocks(
        memberships.drop("root", "typicality"), config.load(), keep
    )
    with_shingles = blocks.join(nodes.select("node", "copies", "shingles"), "node")
    summaries = links.map_tiles(
        with_shingles, lambda tile: _join_tile(tile, config), links.SUMMARY_SCHEMA
    )
    if hub_links is not None:
        summaries = summaries.union(hub_links.selectExpr("node", "root", "1L AS links"))
    return keep(summaries, "links")


def _assign_candidate_groups(nodes: DataFrame, config: JaccardConfig) -> DataFrame:
    """Return one row per set and candidate group, with the prefix shingles used as join keys.

    A shingle is dropped as a join key if the set has too few shingles after it to match even the
    smallest set with that key. A set's ``typicality`` grows with its rarest shingle's frequency.
    """
    min_frequency_expr = "shiftrightunsigned(prefix[0], 56)"
    prefix_entries = nodes.selectExpr(
        *("node", "first_id", "n_shingles", "n_shared"),
        f"IF(n_shared = n_shingles, {min_frequency_expr}, n_shared - n_shingles) AS typicality",
        "posexplode(prefix) AS (place, shingle)",
    )
    size = F.col("n_shingles")
    n_remaining = F.col("n_shared") - F.col("place")
    join_keys = prefix_entries.groupBy("shingle").agg(
        F.min("first_id").alias("group"),
        F.min(size).alias("smallest"),
        (
            (F.count("*") > 1) & F.bool_or(config.is_reached(n_remaining, 2 * size))
        ).alias("joins"),
    )
    return (
        join_attributes(prefix_entries, join_keys.where("joins"), ["shingle"], "inner")
        .where(config.is_reached(n_remaining, size + F.col("smallest")))
        .groupBy("node", "n_shingles", "typicality", "group")
        .agg(F.collect_list("shingle").alias("meeting_points"))
    )


def _links_with_hubs(
    memberships: DataFrame, hubs: DataFrame, nodes: DataFrame, config: JaccardConfig
) -> DataFrame:
    """Return ``group``, ``node`` and ``root`` for each set that matches its group's hub."""

    @F.arrow_udf("long")
    def count_overlap(member_shingles: pa.Array, hub_shingles: pa.Array) -> pa.Array:
        def intersection_size(*sets: pa.Scalar) -> int:
            elements = (np.frombuffer(packed.as_py(), np.uint64) for packed in sets)
            return len(np.intersect1d(*elements, assume_unique=True))

        return pa.array(
            map(intersection_size, member_shingles, hub_shingles), pa.int64()
        )

    hub_sets = nodes.selectExpr(
        "node AS root", "n_shingles AS hub_size", "shingles AS hub_set"
    )
    members = join_attributes(memberships, broadcast_if_small(hubs), ["group"], "inner")
    members = members.join(nodes.select("node", "shingles"), "node")
    is_similar = config.is_reached(
        count_overlap("shingles", "hub_set"), F.expr("n_shingles + hub_size")
    )
    return (
        join_attributes(
            members,
            hub_sets.join(broadcast_if_small(hubs), "root", "semi"),
            ["root"],
            "inner",
        )
        .where(is_similar)
        .select("group", "node", "root")
    )


def _join_tile(tile: pa.RecordBatch, config: JaccardConfig) -> pa.RecordBatch:
    join = SetJoin(
        *unpack_binary(tile["shingles"], np.uint64),
        tile["n_shingles"].to_numpy(),
        config.ratio,
    )
    larger, smaller, _ = join.similar_pairs(
        tile["meeting_points"].flatten().to_numpy().view(np.uint64),
        lambda left, right: links.belongs_to_tile(tile, left, right),
    )
    return links.summarise_links(tile, larger, smaller)
