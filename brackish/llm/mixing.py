"""Mix sources to target weights by upsampling and downsampling their documents.

A source's sampling rate is its target word count divided by its actual word count. A document is
emitted ``floor(rate)`` times, and once more if its hash falls below the rate's fractional part.
Documents are never grouped, so the cost per row is independent of source size.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brackish.llm.documents import (
    join_doc_results,
    doc_key_columns,
    text_or_empty,
    word_count,
)
from brackish.llm.scratch import store
from brackish.operators.joins import broadcast_if_small
from brackish.operators.ordering import add_row_numbers

_DRAW_BITS = 53


@dataclass(frozen=True)
class MixConfig:
    """Source weights and sampling limits for a data mix.

    ``weights`` maps sources to weights; unlisted sources are excluded. A sequence of weights is
    assigned round-robin to the sources in code point order, nulls last. The total target,
    ``budget`` times the corpus word count, is split by weight. Each source is capped at
    ``max_rate`` times its own word count, and the excess is redistributed among the others.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_rate: float = 2.0
    seed: int = 0

    def __post_init__(self) -> None:
        values = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not values or min(*values, self.budget, self.max_rate) < 0:
            raise ValueError(
                "a recipe needs weights, and none of its numbers may be negative"
            )


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Add each document's ``size`` and ``copies``, and its source's ``source_size`` and ``target``.

    All rows are returned. A text that is null or has no words has size 0, and a source without
    words gets no copies. A null source forms its own group. Sampling is deterministic, hashing only
    id, text and seed: rows without an id are sampled by text, and duplicate rows each count towards
    the source size and get the same number of copies.
    """

    def build_mix_columns(source: Column) -> dict[str, Column]:
        rate = source["rate"]
        doc_hash = F.xxhash64(*doc_key_columns().values(), F.lit(config.seed))
        draw = F.shiftrightunsigned(doc_hash, 64 - _DRAW_BITS) / float(1 << _DRAW_BITS)
        return {
            "size": word_count(text_or_empty()),
            "source_size": source["source_size"],
            "target": source["target"],
            "copies": F.floor(rate) + (draw < rate - F.floor(rate)).cast("long"),
        }

    targets = broadcast_if_small(source_targets(docs, config))
    return join_doc_results(
        docs, targets, build_mix_columns, {"source": F.col("source")}
    )


def mix_sources(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Replicate each row of ``docs``, unchanged, by its ``copies`` count from ``plan_mix``."""
    planned = plan_mix(
        docs.select("doc_id", "text", "source", F.struct("*").alias("row")), config
    )
    copies = F.explode(F.array_repeat(F.lit(True), F.col("copies").cast("int")))
    return planned.select("row", copies).select("row.*")


def source_targets(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return ``source_size`` in words, ``weight``, ``target`` and ``rate`` for each ``source``."""
    sizes = docs.groupBy("source").agg(
        F.sum(word_count(text_or_empty())).alias("source_size")
    )
    sources = _assign_weights(store(sizes, "sources"), config.weights)
    max_words = F.col("source_size") * float(config.max_rate)
    share = F.col("weight") * _words_per_weight(sources, max_words, config.budget)
    target = F.when(F.col("weight") > 0, F.least(share, max_words)).otherwise(0.0)
    rate = F.coalesce(F.try_divide(target, "source_size"), F.lit(0.0))
    return store(sources.withColumns({"target": target, "rate": rate}), "targets")


def _assign_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        names = F.array(*(F.lit(name) for name in weights if name is not None))
        values = F.array(
            *(F.lit(float(w)) for name, w in weights.items() if name is not None)
        )
        weight_map = F.map_from_arrays(
            names.cast("array<string>"), values.cast("array<double>")
        )
        mapped_weight = F.coalesce(
            F.try_element_at(weight_map, F.col("source")), F.lit(0.0)
        )
        null_weight = float(weights.get(None, 0))
        return sources.withColumn(
            "weight", F.when(F.isnull("source"), null_weight).otherwise(mapped_weight)
        )
    weight_array = F.array(*(F.lit(float(weight)) for weight in weights))
    index = F.pmod(F.col("place") - 1, F.lit(len(weights))).cast("int")
    return (
        add_row_numbers(sources, ["source"], "place")
        .withColumn("weight", weight_array[index])
        .drop("place")
    )


def _words_per_weight(sources: DataFrame, max_words: Column, budget: float) -> float:
    """Compute the words allocated per unit of weight, using the water-filling algorithm.

    The allocation grows until uncapped sources absorb the budget that capped sources cannot use.
    """
    allocation, n_uncapped = 0.0, None
    while True:
        weight = F.col("weight")
        is_uncapped = (weight > 0) & (weight * allocation < max_words)
        totals = sources.agg(
            F.count_if(is_uncapped).alias("n_open"),
            F.sum("source_size").alias("words"),
            F.sum(F.when(is_uncapped, weight)).alias("open_weight"),
            F.sum(F.when(~is_uncapped & (weight > 0), max_words).otherwise(0.0)).alias(
                "given"
            ),
        ).first()
        if totals.n_open in (0, n_uncapped):
            return allocation
        n_uncapped = totals.n_open
        allocation = max(
            allocation, (budget * totals.words - totals.given) / totals.open_weight
        )
