"""Test the sharded model against a recursive reference, and the classifier on held-out labels."""

import math
import random
import string
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from brackish.llm import corpus, ngrams
from brackish.llm.kneser_ney import ShardingConfig, discounts, perplexities, train
from brackish.llm.ngrams import BEGIN, END, STUTTER, Vocabulary, learn_vocabulary
from brackish.llm.perplexity_filter import classify_by_perplexity
from tests.compare import to_sorted_tuples
from tests.llm.corpora import (
    documents,
    build_edge_case_rows,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.shuffles import (
    NO_AUTOMATIC_BROADCAST,
    count_shuffled_rows,
    track_write_shuffles,
)


class ReferenceNgramModel:
    def __init__(self, texts, vocabulary, order):
        self.vocabulary, self.order = vocabulary, order
        counts = Counter(ngram for text in texts for ngram in self.ngrams(text))
        self.n_unknown = sum(
            count for ngram, count in counts.items() if self.is_unknown(ngram)
        )
        self.followers = defaultdict(dict)
        self.discounts = {}
        for length in range(order, 0, -1):
            self.discounts[length] = [0, *discounts(Counter(counts.values()))]
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)

    def ngrams(self, text):
        word_ids = self.vocabulary.tokens(pa.array([text]))[0].tolist()
        tokens = [BEGIN] * (self.order - 1) + word_ids + [END]
        return [tuple(tokens[i : i + self.order]) for i in range(len(word_ids) + 1)]

    def is_unknown(self, ngram):
        return END < ngram[-1] < self.vocabulary.n_ids - len(self.vocabulary.words)

    def probability(self, ngram):
        if not ngram:
            return 1 / (self.vocabulary.n_ids - END)
        backoff_prob = self.probability(ngram[1:])
        followers = self.followers.get(ngram[:-1])
        if not followers:
            return backoff_prob
        discount = self.discounts[len(ngram)]
        count = followers.get(ngram[-1], 0)
        backoff_mass = sum(discount[min(n, 3)] for n in followers.values())
        return (count - discount[min(count, 3)] + backoff_mass * backoff_prob) / sum(
            followers.values()
        )

    def perplexity(self, text):
        log_probs = [math.log(self.probability(ngram)) for ngram in self.ngrams(text)]
        oov_penalty = sum(map(self.is_unknown, self.ngrams(text))) * math.log(
            self.n_unknown + 1
        )
        return math.exp((oov_penalty - sum(log_probs)) / len(log_probs))


def test_unknown_words_map_to_shape_tokens_and_repeat_runs_reset_per_text():
    texts = pa.array(["no " * 7, "no " * 4, "", "yes Yes yes!"])
    tokens, offsets = Vocabulary(np.empty(0, np.int64), 21).tokens(texts)
    assert offsets.tolist() == [0, 7, 11, 11, 14]
    assert np.flatnonzero(tokens == STUTTER).tolist() == [5, 6]
    assert tokens[0] == tokens[11] and len(set(tokens[11:])) == 3


def test_discounts_are_estimated_from_counts_of_counts():
    assert discounts({1: 100, 2: 50, 3: 20, 4: 10}) == pytest.approx([0.5, 1.4, 2.0])
    assert discounts({1: 3}) == [0.5, 1.0, 1.5]


@pytest.mark.parametrize(
    ("order", "sharding"),
    [(3, ShardingConfig(passes=1)), (4, ShardingConfig(500, 2, 300, passes=2))],
)
def test_perplexities_match_reference_model(spark, order, sharding):
    rng = random.Random(9)
    train_texts = [generate_text(rng, 60) for _ in range(60)]
    texts = [
        *train_texts[:5],
        *(generate_text(rng, 50) for _ in range(20)),
        "ka " * 900,
        "ZZ!! 9$",
        "lo",
    ]
    model = train(documents(spark, list(enumerate(train_texts))), order, 40, sharding)
    reference = ReferenceNgramModel(train_texts, model.vocabulary, order)
    context = reference.ngrams(train_texts[0])[5][:-1]
    tokens = range(END, model.vocabulary.n_ids)
    assert sum(
        reference.probability((*context, token)) for token in tokens
    ) == pytest.approx(1)

    docs_df = documents(spark, [*enumerate(texts), (0, texts[0]), (99, " ")])
    assert to_sorted_tuples(
        perplexities(docs_df, model, sharding), "doc_id", "perplexity"
    ) == [
        (i, pytest.approx(reference.perplexity(text), rel=1e-6))
        for i, text in enumerate(texts)
    ]


def test_large_vocabulary_is_not_truncated_and_skewed_contexts_are_exact(spark):
    words = [f"w{i}" for i in range(40_000)]
    train_texts = [" of the ".join(words[i::40]) for i in range(40)] * 3
    model = train(documents(spark, list(enumerate(train_texts))))
    assert len(model.vocabulary.words) == len(words) + 2

    texts = ["w1 of the w41 of the w39999", "the w7 of of unheard"]
    reference = ReferenceNgramModel(train_texts, model.vocabulary, 3)
    scores_df = perplexities(
        documents(spark, list(enumerate(texts))), model, ShardingConfig(passes=1)
    )
    assert to_sorted_tuples(scores_df, "doc_id", "perplexity") == [
        (i, pytest.approx(reference.perplexity(text), rel=1e-6))
        for i, text in enumerate(texts)
    ]


def test_vocabulary_exceeding_21_bit_ids_is_not_truncated(spark):
    words_expr = "transform(sequence(0, 2999), i -> concat('w', id * 1000 + i % 1000))"
    texts_df = spark.range(2200).selectExpr(
        f"cast(array_join({words_expr}, ' ') AS binary) AS text"
    )
    vocabulary = learn_vocabulary(texts_df)
    assert (
        len(vocabulary.words) == 2_200_000
        and vocabulary.n_ids <= 1 << vocabulary.token_bits
    )


def test_wide_token_ids_do_not_change_perplexity(spark, monkeypatch):
    monkeypatch.setattr(ngrams, "_MIN_TOKEN_BITS", 31)
    rng = random.Random(11)
    texts = [generate_text(rng, 60) for _ in range(50)]
    docs_df = documents(spark, list(enumerate(texts)))
    model = train(docs_df.where("doc_id < 40"))
    assert len(model.vocabulary.parts(3)) == 2
    reference = ReferenceNgramModel(texts[:40], model.vocabulary, 3)
    assert to_sorted_tuples(
        perplexities(docs_df, model, ShardingConfig(passes=1)), "doc_id", "perplexity"
    ) == [
        (i, pytest.approx(reference.perplexity(text), rel=1e-6))
        for i, text in enumerate(texts)
    ]


def test_training_set_selection_does_not_shuffle_text(spark, configure, monkeypatch):
    def intercept_train(train_df, *_, **__):
        raise InterruptedError(train_df)

    configure(NO_AUTOMATIC_BROADCAST)
    monkeypatch.setattr("brackish.llm.perplexity_filter.train", intercept_train)
    docs_df = spark.range(6000).selectExpr(
        "nullif(id, 0) AS doc_id", "concat('w', id) AS text"
    )
    with pytest.raises(InterruptedError) as exc_info:
        classify_by_perplexity(
            docs_df, docs_df.where("doc_id % 3 = 0 OR doc_id IS NULL")
        )
    (train_df,) = exc_info.value.args
    assert to_sorted_tuples(train_df) == to_sorted_tuples(
        docs_df.where("doc_id % 3 = 0 AND xxhash64(text) < 0")
    )
    assert count_shuffled_rows(train_df, "text") < 100


def test_shard_is_replicated_only_when_lookups_exceed_its_size(spark, monkeypatch):
    rng = random.Random(13)
    texts = [generate_text(rng, 60) for _ in range(20)]
    sharding = ShardingConfig(min_shards=2, lane_ngrams=100, passes=1)
    model = train(documents(spark, list(enumerate(texts))), sharding=sharding)
    n_blocks = model.blocks.where("shard >= 0").count()
    shuffled_row_counts = track_write_shuffles(monkeypatch, "imposed")

    baseline_df = perplexities(
        documents(spark, list(enumerate(texts))), model, sharding
    )
    assert sum(shuffled_row_counts) == n_blocks
    repeated_df = perplexities(
        documents(spark, list(enumerate(texts * 60))), model, sharding
    )
    assert sum(shuffled_row_counts) >= 3 * n_blocks
    assert to_sorted_tuples(repeated_df, "perplexity") == sorted(
        to_sorted_tuples(baseline_df, "perplexity") * 60
    )


def test_rejects_gibberish_formatted_as_prose(spark):
    rng = random.Random(12)
    texts = [generate_text(rng, 80) for _ in range(400)]
    # Generate gibberish by replacing each lowercase letter with two random ones.
    for text in texts[:10]:
        noise = ("".join(rng.choices(string.ascii_lowercase, k=2)) for _ in text)
        texts.append(
            "".join(new if old.islower() else old for old, new in zip(text, noise))
        )
    docs_df = documents(spark, list(enumerate(texts)))
    classified_df = classify_by_perplexity(
        docs_df, docs_df.where("doc_id < 400"), sharding=ShardingConfig(passes=1)
    )
    assert to_sorted_tuples(classified_df.where("NOT kept"), "doc_id") == [
        (i,) for i in range(400, 410)
    ]


def test_separates_low_quality_from_clean_text_on_held_out_labels(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    trusted_df = corpus.read_trusted_ids(spark, data_dir).where("doc_id % 2 = 0")
    classified_df = classify_by_perplexity(
        corpus.table(spark, data_dir, "documents"), trusted_df
    )
    held_out_df = corpus.table(spark, data_dir, "labels").join(
        trusted_df, "doc_id", "anti"
    )
    keep_rates_df = (
        classified_df.join(held_out_df, "doc_id")
        .groupBy("quality")
        .agg(F.avg(F.col("kept").cast("int")))
    )
    keep_rates = dict(keep_rates_df.collect())
    assert keep_rates[1] >= 0.97 and keep_rates[0] <= 0.25


def test_classifies_edge_case_rows(spark):
    rng = random.Random(10)
    rows = (
        [(i, generate_text(rng, 80)) for i in range(60)]
        + [(60, "BUY!! NOW!! " * 20)]
        + build_edge_case_rows()
    )
    trusted_df = table(spark, [(i,) for i in [*range(40), 3, None]], "doc_id long")
    docs_df = with_conflicting_columns(documents(spark, rows))
    classified_rows = classify_by_perplexity(docs_df, trusted_df).collect()
    assert len(classified_rows) == len(rows)
    assert all(
        (row.perplexity is None) == (not (row.text or "").strip())
        for row in classified_rows
    )
    rejected_ids = {row.doc_id for row in classified_rows if not row.kept}
    non_prose_ids = {1006, 1007, -1000}
    assert rejected_ids - non_prose_ids == {None, 60, 1000, 1001, 1002}
    assert all(row.kept for row in classified_rows if row.doc_id is None and row.text)


@pytest.mark.parametrize("held_out", [True, False])
def test_spam_does_not_set_threshold_for_language_without_trusted_text(spark, held_out):
    rng = random.Random(13)
    rows = [(i, generate_text(rng, 80)) for i in range(60)]
    for first_id, lang in ((100, "xx"), (200, None)):
        rows += [(first_id + i, generate_text(rng, 80), lang) for i in range(20)]
        # Synthetic spam makes up most of the language, or a third if no trusted text is held out.
        rows += [
            (-first_id - i, "BUY!! NOW!! " * 20, lang)
            for i in range(40 if held_out else 10)
        ]
    docs_df = documents(spark, rows)
    trusted_df = docs_df.where("lang = 'en'").where(
        F.lit(held_out) | (F.xxhash64("text") < 0)
    )
    classified_df = classify_by_perplexity(
        docs_df, trusted_df, sharding=ShardingConfig(passes=1)
    )
    predictions = to_sorted_tuples(
        classified_df.where("lang IS DISTINCT FROM 'en'"), "doc_id", "kept"
    )
    assert [i for i, kept in predictions if kept] == [
        *range(100, 120),
        *range(200, 220),
    ]


def test_keeps_all_non_blank_documents_without_trusted_text(spark):
    docs_df = documents(spark, [(1, "some words"), (2, "OTHER!! words here")])
    predictions = to_sorted_tuples(
        classify_by_perplexity(docs_df, docs_df.limit(0)), "kept", "perplexity"
    )
    assert all(a == b and a[0] for a, b in pairwise(predictions))
