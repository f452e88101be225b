"""Quality classifier that rejects documents with high perplexity under a model of trusted text.

Half of the trusted documents train the model. The other half are held out to calibrate a
perplexity threshold per language. A language without held-out documents falls back to those of
all languages. Low-quality text therefore cannot raise a threshold until it makes up three quarters
of a language, or half of it if no trusted document is held out at all.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brackish.llm.documents import join_doc_results, doc_key_columns, named
from brackish.llm.kneser_ney import ShardingConfig, perplexities, train
from brackish.llm.scratch import store
from brackish.operators.joins import join_attributes, broadcast_if_small
from brackish.operators.sieve import bloom_semi_join


@dataclass(frozen=True)
class PerplexityCutoff:
    """A language's threshold is ``tolerance`` times the larger of two perplexity quantiles.

    One is the ``trusted_quantile`` of its held-out trusted documents, falling back to those of all
    languages and then to the language's own median. The other is the ``corpus_quantile`` of all its
    documents, which ensures that this fraction is kept even when the trusted text is not
    representative of the corpus.
    """

    trusted_quantile: float = 0.99
    corpus_quantile: float = 0.25
    tolerance: float = 2.0


def classify_by_perplexity(
    docs: DataFrame,
    trusted_ids: DataFrame,
    cutoff: PerplexityCutoff = PerplexityCutoff(),
    order: int = 3,
    sharding: ShardingConfig = ShardingConfig(),
) -> DataFrame:
    """Add each document's ``perplexity``, the ``max_perplexity`` of its ``lang``, and ``kept``.

    ``trusted_ids`` lists the ``doc_id`` of known good documents. Duplicate texts fall on the same
    side of the train/holdout split. Without trusted text, all perplexities are equal and pass.

    All rows are returned and texts are never truncated. A text that is null or has no words has no
    perplexity and is rejected; a perplexity equal to the threshold passes. A null language forms
    its own group. Rows without an id are never trusted, but are classified normally, as are
    duplicate rows.
    """
    ids = trusted_ids.select(doc_key_columns()["doc_id"].alias("doc_id")).distinct()
    is_train = F.xxhash64("text") < 0
    texts = docs.select(doc_key_columns()["doc_id"].alias("doc_id"), "text")
    train_docs = bloom_semi_join(texts, ids).where(is_train)
    scores = perplexities(docs, train(train_docs, order, sharding=sharding), sharding)

    keys = doc_key_columns() | {"lang": F.col("lang")}
    doc_flags = docs.select(*named(keys), is_train.alias("trains")).distinct()
    doc_flags = doc_flags.join(ids.withColumn("trusted", F.lit(True)), "doc_id", "left")
    scored = store(
        join_attributes(doc_flags, scores, list(doc_key_columns())), "scored"
    )
    thresholds = store(_compute_thresholds(scored, cutoff), "limits")

    def build_quality_columns(result: Column) -> dict[str, Column]:
        perplexity = result["perplexity"]
        threshold = result["max_perplexity"]
        is_kept = F.coalesce(perplexity <= threshold, F.lit(False))
        return {"perplexity": perplexity, "max_perplexity": threshold, "kept": is_kept}

    return join_doc_results(
        docs,
        join_attributes(scored, broadcast_if_small(thresholds), ["lang"]),
        build_quality_columns,
        keys,
    )


def _compute_thresholds(scored: DataFrame, cutoff: PerplexityCutoff) -> DataFrame:
    """Compute ``max_perplexity`` per language.

    Quantiles use all rows, bucketed in 1% steps to keep the aggregation state small.
    """
    bucket = F.floor(100 * F.log("perplexity")) + 1
    held_out = F.when(F.col("trusted") & ~F.col("trains"), bucket)
    trusted_quantile = F.percentile(held_out, cutoff.trusted_quantile)
    global_quantile = F.lit(scored.agg(trusted_quantile).first()[0]).cast("double")
    baseline = F.coalesce(trusted_quantile, global_quantile, F.median(bucket))
    quantile = F.greatest(baseline, F.percentile(bucket, cutoff.corpus_quantile))
    threshold = cutoff.tolerance * F.exp(quantile / 100)
    return scored.groupBy("lang").agg(threshold.alias("max_perplexity"))
