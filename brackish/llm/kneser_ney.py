"""Training and scoring for an interpolated modified Kneser-Ney language model on Spark.

Estimation follows Chen and Goodman, "An Empirical Study of Smoothing Techniques for Language
Modeling" (1998). The model stores three weights per n-gram::

    P(n-gram) = exp(inherited) * (ratio + P(n-gram without its first token))

``inherited`` is the log back-off weight of the n-gram's context, and ``imposed`` is its own log
back-off weight as the context of the next token. Applying the latter one token early, as in
Heafield, Koehn and Lavie, "Language Model Rest Costs and Space-Efficient Storage" (2012), lets each
token be scored from the n-grams that end in it. The model is therefore sharded by the last two
tokens of each n-gram, and scoring is a single join in which unseen n-grams have no match. Only the
unigram entries are collected to the driver.

A word-shape token represents many words, so an out-of-vocabulary (OOV) word gets only a fraction of
its shape's probability: 1 / (n + 1), for n OOV words in the training text. The fraction is the same
for all shapes, since a shape that is rare in training does not cover fewer words. A repetition
(stutter) token can also represent any word and gets the same penalty.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import reduce
from itertools import chain
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brackish.llm.arrays import (
    bounded_batches,
    segment_sums,
    mix64,
    offsets_to_segment_ids,
    pack_binary,
    run_offsets,
    stable_argsort,
    unpack_binary,
)
from brackish.llm.documents import repartition_groups, named, select_text_bytes
from brackish.llm.ngrams import (
    BATCH_BYTES,
    BEGIN,
    END,
    Vocabulary,
    count_ngrams,
    is_placeholder_token,
    learn_vocabulary,
    ngram_keys,
)
from brackish.llm.scratch import Store, store, working_tables
from brackish.llm.words import WORD_PATTERN
from brackish.operators.joins import join_attributes, broadcast_if_small
from brackish.runtime import spread

# A token's weight is its log-probability as an integer, so that sums do not depend on row order.
_UNITS_PER_NAT = 1 << 24
_SKEWED_CONTEXT_THRESHOLD = 1024
# An entry takes 20 bytes and a lookup 8, so shard replicas add at most a third to the shuffle size.
_LOOKUPS_PER_REPLICATED_ENTRY = 8
_UNIGRAM_SHARD = -1
_WEIGHT_COLUMNS = ("ratio", "inherited", "imposed")
_BLOCKS_SCHEMA = (
    "shard long, ngrams binary, ratio binary, inherited binary, imposed binary"
)


@dataclass(frozen=True)
class ShardingConfig:
    """Partitioning settings for training and scoring. They do not affect the scores.

    A shard holds about ``shard_entries`` entries. A hot shard with more than ``lane_ngrams`` n-gram
    lookups is replicated across salt buckets (``lanes``), as long as the lookups outweigh the cost
    of replication. The shards are joined in ``passes`` passes, each of which scans the whole corpus
    but needs only its part of the shuffle space. The highest-order n-grams are estimated in the same
    number of passes.
    """

    shard_entries: int = 1 << 21
    min_shards: int = 12
    lane_ngrams: int = 1 << 22
    passes: int = 6


class Unigrams(NamedTuple):
    """Unigram probabilities and back-off weights, indexed by token id.

    ``unknown_share`` is the fraction of a word shape's probability assigned to one OOV word.
    """

    probabilities: np.ndarray
    back_offs: np.ndarray
    unknown_share: float


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: unigram entries, and higher-order entries packed into blocks by ``shard``."""

    order: int
    vocabulary: Vocabulary
    unigrams: Unigrams
    blocks: DataFrame
    n_shards: int
    n_entries: int


def train(
    docs: DataFrame,
    order: int = 3,
    vocabulary_size: int | None = None,
    sharding: ShardingConfig = ShardingConfig(),
) -> LanguageModel:
    """Train a model on every ``text`` containing a word. If there is none, the model is uniform."""
    if not 2 <= order <= 4:
        raise ValueError("the order must be 2, 3 or 4")
    with working_tables(docs.sparkSession) as keep:
        with working_tables(docs.sparkSession) as keep_texts:
            texts = keep_texts(
                _filter_docs_with_words(docs).select(F.col("text").cast("binary")),
                "training",
            )
            vocabulary = learn_vocabulary(texts, vocabulary_size)
            counts = [keep(count_ngrams(texts, vocabulary, order), "counts")]
        for length in range(order - 1, 0, -1):
            suffix = vocabulary.suffix(_ngram_columns(counts[-1]), length)
            lower_order = counts[-1].groupBy(
                *named(dict(zip(vocabulary.parts(length), suffix)))
            )
            counts.append(keep(lower_order.count(), "counts"))
        target_token = vocabulary.suffix(_ngram_columns(counts[0]), 1)[0]
        oov_counts = counts[0].where(is_placeholder_token(target_token))
        n_oov = oov_counts.agg(F.sum("count")).first()[0] or 0

        # Lower-order n-grams have a second entry for their role as a context.
        n_entries = counts[0].count() + 2 * reduce(DataFrame.union, counts[1:]).count()
        n_shards = max(sharding.min_shards, n_entries // sharding.shard_entries + 1)
        # Estimate the highest order last: only one pass at a time fits alongside the growing model.
        lower_order = (
            _estimate_weights(level, vocabulary, keep, 1) for level in counts[1:]
        )
        levels = chain(
            *lower_order,
            _estimate_weights(counts[0], vocabulary, keep, sharding.passes),
        )
        stored_blocks = (
            store(_pack_blocks(level, vocabulary, n_shards), "model")
            for level in levels
        )
        blocks = reduce(DataFrame.union, stored_blocks)
    unigrams = _build_unigrams(blocks, vocabulary.n_ids, n_oov)
    return LanguageModel(order, vocabulary, unigrams, blocks, n_shards, n_entries)


def perplexities(
    docs: DataFrame, model: LanguageModel, sharding: ShardingConfig = ShardingConfig()
) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and per-token ``perplexity`` for each text with a word."""
    texts = spread(select_text_bytes(_filter_docs_with_words(docs)))
    with working_tables(docs.sparkSession) as keep:
        loads = (
            _shard_loads(texts, model).groupBy("shard").agg(F.sum("load").alias("load"))
        )
        replication_threshold = (
            _LOOKUPS_PER_REPLICATED_ENTRY * model.n_entries // model.n_shards
        )
        lookups_per_replica = max(sharding.lane_ngrams, replication_threshold)
        replica_counts = loads.select(
            "shard", F.ceil(F.col("load") / lookups_per_replica).alias("lanes")
        )
        replica_counts = keep(replica_counts, "lanes")
        shards_by_pass = np.array_split(
            np.arange(model.n_shards), min(sharding.passes, model.n_shards)
        )
        partial_sums = [
            keep(
                _join_shards(
                    texts, model, range(shard_ids[0], shard_ids[-1] + 1), replica_counts
                ),
                "sums",
            )
            for shard_ids in shards_by_pass
        ]
        mean_log_prob = F.sum("weight") / F.sum("tokens") / _UNITS_PER_NAT
        sums_by_doc = reduce(DataFrame.union, partial_sums).groupBy(
            "doc_id", "text_hash"
        )
        return store(
            sums_by_doc.agg(F.exp(-mean_log_prob).alias("perplexity")), "perplexities"
        )


def discounts(counts_of_counts: Mapping[int, int]) -> list[float]:
    """Estimate the discounts for counts of one, two, and three or more from the counts of counts.

    Falls back to half the count if an estimate is undefined or out of range, as on a tiny corpus.
    """
    n = [counts_of_counts.get(count, 0) for count in range(5)]
    if not all(n[1:4]):
        return [0.5, 1.0, 1.5]
    base_discount = n[1] / (n[1] + 2 * n[2])
    estimates = {k: k - (k + 1) * base_discount * n[k + 1] / n[k] for k in (1, 2, 3)}
    return [value if 0 < value < k else k / 2 for k, value in estimates.items()]


def _filter_docs_with_words(docs: DataFrame) -> DataFrame:
    return docs.where(F.col("text").rlike(WORD_PATTERN))


def _ngram_columns(counts: DataFrame) -> list[Column]:
    return [F.col(name) for name in counts.columns if name != "count"]


def _estimate_weights(
    counts: DataFrame, vocabulary: Vocabulary, keep: Store, n_passes: int
) -> Iterator[DataFrame]:
    """Estimate ``ratio`` and ``inherited`` for one order; ``eldest`` flags one n-gram per context.

    Sums per context use a window, except for skewed contexts, which are aggregated and joined back.
    The contexts are hash-partitioned into ``n_passes`` DataFrames.
    """
    count = F.col("count")
    counts_of_counts = dict(
        counts.where(count <= 4).groupBy(count.alias("times")).count().collect()
    )
    discount = F.lit(discounts(counts_of_counts))[
        F.least(count, F.lit(3)).cast("int") - 1
    ]
    parts = _ngram_columns(counts)
    aggregates = {
        "total": F.sum(count),
        "spare": F.sum(discount),
        "first": F.min(parts[0]),
    }

    context_cols = {
        f"context_{i}": part for i, part in enumerate(vocabulary.context(parts))
    }
    ngrams = counts.withColumns(context_cols)
    context_stats = ngrams.groupBy(*context_cols).agg(
        F.count("*").alias("followers"), *named(aggregates)
    )
    skewed = context_stats.where(F.col("followers") > _SKEWED_CONTEXT_THRESHOLD).drop(
        "followers"
    )
    skewed = broadcast_if_small(keep(skewed, "crowded"))
    context_window = Window.partitionBy(*context_cols)
    for pass_index in range(n_passes):
        pass_ngrams = ngrams.where(
            F.pmod(F.xxhash64(*context_cols), F.lit(n_passes)) == pass_index
        )
        non_skewed = join_attributes(
            pass_ngrams, skewed, list(context_cols), "anti"
        ).withColumns(
            {
                name: aggregate.over(context_window)
                for name, aggregate in aggregates.items()
            }
        )
        yield non_skewed.unionByName(
            join_attributes(pass_ngrams, skewed, list(context_cols), "inner")
        ).select(
            *parts,
            ((count - discount) / F.col("spare")).cast("float").alias("ratio"),
            F.log(F.col("spare") / F.col("total")).cast("float").alias("inherited"),
            (parts[0] == F.col("first")).alias("eldest"),
        )


def _assign_shards(suffixes: np.ndarray, n_shards: int) -> np.ndarray:
    return ((mix64(suffixes) >> 32) * np.uint64(n_shards) >> 32).view(np.int64)


def _pack_blocks(
    estimates: DataFrame, vocabulary: Vocabulary, n_shards: int
) -> DataFrame:
    """Pack one entry per n-gram and one per context into binary blocks by shard."""
    unigram_mask, bigram_mask = map(vocabulary.last_tokens, (1, 2))

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *parts, ratio, inherited, is_first = (
                np.asarray(column) for column in batch.columns
            )
            contexts = vocabulary.context([part[is_first] for part in parts])
            parts = [np.append(part, context) for part, context in zip(parts, contexts)]
            keys, suffixes = ngram_keys(parts), parts[0]
            weights = np.zeros((len(_WEIGHT_COLUMNS), len(keys)), np.float32)
            weights[:2, : len(ratio)] = ratio, inherited
            weights[2, len(ratio) :] = inherited[is_first]

            shards = np.where(
                suffixes > unigram_mask,
                _assign_shards(suffixes & bigram_mask, n_shards),
                _UNIGRAM_SHARD,
            )
            order = stable_argsort(shards - _UNIGRAM_SHARD)
            bounds = run_offsets(shards[order])
            packed = (pack_binary(column[order], bounds) for column in (keys, *weights))
            names = ["shard", "ngrams", *_WEIGHT_COLUMNS]
            yield pa.record_batch([shards[order[bounds[:-1]]], *packed], names)

    return estimates.mapInArrow(pack_batches, _BLOCKS_SCHEMA)


def _unpack_entries(blocks: pa.Table) -> tuple[np.ndarray, ...]:
    """Return the blocks' distinct n-grams and their weight arrays, each ending in a zero sentinel."""
    ngrams, inverse = np.unique(
        unpack_binary(blocks["ngrams"], np.int64)[0], return_inverse=True
    )
    weights = (unpack_binary(blocks[name], np.float32)[0] for name in _WEIGHT_COLUMNS)
    return ngrams, *(
        np.bincount(inverse, values, len(ngrams) + 1) for values in weights
    )


def _build_unigrams(blocks: DataFrame, n_ids: int, n_oov: int) -> Unigrams:
    tokens, ratio, _, imposed = _unpack_entries(
        blocks.where(F.col("shard") == _UNIGRAM_SHARD).toArrow()
    )
    back_offs = np.exp(np.bincount(tokens, imposed[:-1], n_ids))
    # Id zero is the empty context, which backs off to the uniform distribution.
    probabilities = back_offs[0] * (
        np.bincount(tokens, ratio[:-1], n_ids) + 1 / (n_ids - END)
    )
    probabilities[BEGIN] = 1
    return Unigrams(probabilities, back_offs, 1 / (n_oov + 1))


def _shard_loads(texts: DataFrame, model: LanguageModel) -> DataFrame:
    vocabulary = model.vocabulary
    n_shards = model.n_shards

    def count_lookups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        loads = np.zeros(n_shards, np.int64)
        for batch in bounded_batches(batches, "text", BATCH_BYTES):
            (bigrams,), _ = vocabulary.ngrams(batch["text"], 2)
            shards = _assign_shards(bigrams, n_shards)
            loads += np.bincount(shards, minlength=n_shards)
        yield pa.record_batch(
            {"shard": np.flatnonzero(loads), "load": loads[loads > 0]}
        )

    return texts.select("text").mapInArrow(count_lookups, "shard long, load long")


def _join_shards(
    texts: DataFrame, model: LanguageModel, shards: range, replica_counts: DataFrame
) -> DataFrame:
    """Return the total n-gram ``weight`` and number of scored ``tokens`` per document and shard."""
    vocabulary = model.vocabulary
    order = model.order
    n_shards = model.n_shards
    unigrams = model.unigrams
    bigram_mask = vocabulary.last_tokens(2)
    # Scoring only needs the bit width of the token ids, not the words themselves.
    codec = Vocabulary(np.empty(0, np.int64), vocabulary.token_bits)

    def build_lookups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_batches(batches, "text", BATCH_BYTES):
            parts, offsets = vocabulary.ngrams(batch["text"], order)
            shard_ids = _assign_shards(parts[0] & bigram_mask, n_shards)
            rows = offsets_to_segment_ids(offsets)
            selected = np.flatnonzero(
                (shard_ids >= shards.start) & (shard_ids < shards.stop)
            )
            selected = selected[stable_argsort(shard_ids[selected])]
            bounds = run_offsets(shard_ids[selected], rows[selected])
            run_starts = selected[bounds[:-1]]
            ngrams = np.column_stack([part[selected] for part in parts]).ravel()
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(rows[run_starts]),
                    "text_hash": batch["text_hash"].take(rows[run_starts]),
                    "shard": shard_ids[run_starts],
                    "ngrams": pack_binary(ngrams, bounds * len(parts)),
                }
            )

    def score_lookups(lookups: pa.Table, blocks: pa.Table) -> pa.Table:
        return _sum_weights(lookups, blocks, unigrams, codec, order)

    replica_counts = replica_counts.where(
        F.col("shard").between(shards.start, shards.stop - 1)
    )
    n_replicas = replica_counts.agg(F.sum("lanes")).first()[0] or 1
    replica_counts = broadcast_if_small(replica_counts)
    lookups = (
        texts.mapInArrow(
            build_lookups, "doc_id long, text_hash long, shard long, ngrams binary"
        )
        .join(replica_counts, "shard")
        .withColumn("lane", F.pmod(F.xxhash64("doc_id", "text_hash"), "lanes"))
    )
    replicas = model.blocks.join(replica_counts, "shard").selectExpr(
        "shard", "ngrams", *_WEIGHT_COLUMNS, "explode(sequence(0, lanes - 1)) AS lane"
    )
    salted_key = F.col("lane") * n_shards + F.col("shard")
    lookups, replicas = (
        repartition_groups(
            df.withColumn("task", salted_key).drop("shard", "lane", "lanes"),
            "task",
            n_replicas,
            1,
        )
        for df in (lookups, replicas)
    )
    cogrouped = lookups.groupBy("task").cogroup(replicas.groupBy("task"))
    return cogrouped.applyInArrow(
        score_lookups, "doc_id long, text_hash long, weight long, tokens long"
    )


def _sum_weights(
    lookups: pa.Table,
    blocks: pa.Table,
    unigrams: Unigrams,
    codec: Vocabulary,
    order: int,
) -> pa.Table:
    """Score one shard's lookups, which store the parts of each n-gram contiguously."""
    model_keys, ratio, inherited, imposed = _unpack_entries(blocks)
    index = pd.Index(model_keys)
    inherited = np.exp(inherited)
    imposed = np.exp(imposed)
    n_parts = len(codec.parts(order))
    weight_sums = [np.empty(0, np.int64)]
    token_counts = [np.empty(0, np.int64)]
    for batch in bounded_batches(lookups.to_batches(), "ngrams", BATCH_BYTES):
        ngrams, offsets = unpack_binary(batch["ngrams"], np.int64)
        parts = ngrams.reshape(-1, n_parts).T
        offsets = offsets // n_parts
        target_tokens = codec.suffix(parts, 1)[0]
        lower_order_probs = unigrams.probabilities[target_tokens]
        scores = lower_order_probs * unigrams.back_offs[target_tokens]
        scores[is_placeholder_token(target_tokens)] *= unigrams.unknown_share
        for length in range(2, order + 1):
            # Unseen n-grams get index -1, which selects the trailing sentinel entry.
            positions = index.get_indexer(ngram_keys(codec.suffix(parts, length)))
            unscaled_probs = lower_order_probs + ratio[positions]
            scores *= unscaled_probs / lower_order_probs * imposed[positions]
            lower_order_probs = unscaled_probs * inherited[positions]
        weight_sums.append(
            segment_sums(
                np.rint(np.log(scores) * _UNITS_PER_NAT).astype(np.int64), offsets
            )
        )
        token_counts.append(
            segment_sums((target_tokens != BEGIN).astype(np.int64), offsets)
        )
    return (
        lookups.select(["doc_id", "text_hash"])
        .append_column("weight", pa.array(np.concatenate(weight_sums)))
        .append_column("tokens", pa.array(np.concatenate(token_counts)))
    )
