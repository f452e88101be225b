"""Queries that run each operator with its production parameters on a full corpus table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brackish.llm import corpus
from brackish.llm.chat import format_conversations
from brackish.llm.documents import text_or_empty
from brackish.llm.embedding_dedup import label_similar_vectors
from brackish.llm.jaccard_join import JaccardConfig, label_near_duplicates
from brackish.llm.line_frequency import apply_quality_rules
from brackish.llm.mixing import plan_mix
from brackish.llm.perplexity_filter import classify_by_perplexity
from brackish.llm.pii import detect_pii
from brackish.llm.pii_examples import generate_synthetic_examples
from brackish.llm.pii_patterns import PATTERN_KINDS
from brackish.llm.pii_tagger import train_tagger
from brackish.llm.repeated_passages import remove_repeated_passages
from brackish.llm.token_store import ids_checksum, read_tokens, write_tokens
from brackish.llm.tokens import get_tokenizer_path
from brackish.runtime import new_scratch_path


def suffix_array_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove 50-byte substrings that occur in earlier documents.

    Returns removal statistics and a hash of the remaining bytes for each document.
    """
    deduped_df = remove_repeated_passages(
        corpus.table(spark, sf_dir, "documents"), min_bytes=50
    )
    n_bytes = F.octet_length(text_or_empty()).cast("long")
    return deduped_df.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept_bytes")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def chat_formatting(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Format each conversation as ChatML and report the edits that made its role order valid."""
    return format_conversations(corpus.table(spark, sf_dir, "conversations"))


def curve_packing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document segment's position in the training sequences and its checksum."""
    return corpus.pack_training_segments(corpus.table(spark, sf_dir, "documents")).drop(
        "ids"
    )


def embedding_near_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each vector's link count, component and keep flag at a cosine threshold of 0.9."""
    labelled_df = label_similar_vectors(
        corpus.table(spark, sf_dir, "embeddings"), threshold=0.9
    )
    return labelled_df.select(
        "vec_id", "n_links", "component_id", "kept", "audited_recall"
    )


def line_frequency_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality metrics, source-level boilerplate counts and keep flag."""
    return apply_quality_rules(
        corpus.table(spark, sf_dir, "documents"), host="source"
    ).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "n_removed_lines", "n_removed_words"),
    )


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return counts and a hash of each document's regex matches, plus a list of all PII spans."""

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(entries, ",")

    def count_spans(spans: Column, kind: str) -> Column:
        return F.size(F.filter(spans, lambda span: span["kind"] == kind)).cast("long")

    tagger = train_tagger(generate_synthetic_examples(spark))
    pattern_spans = F.filter("spans", lambda span: span["origin"] == "pattern")
    return detect_pii(corpus.table(spark, sf_dir, "documents"), tagger).select(
        "doc_id",
        *(
            count_spans(pattern_spans, kind).alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        F.sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def ngram_jaccard_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's component at a Jaccard threshold of 0.9 on three-word shingles."""
    config = JaccardConfig(shingle_words=3, threshold=0.9)
    labelled_df = label_near_duplicates(
        corpus.table(spark, sf_dir, "documents"), config
    )
    return labelled_df.select("doc_id", "n_shingles", "component_id")


def perplexity_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's perplexity and keep flag under a model fit on trusted documents."""
    docs = corpus.table(spark, sf_dir, "documents")
    classified_df = classify_by_perplexity(docs, corpus.read_trusted_ids(spark, sf_dir))
    return classified_df.select(
        "doc_id", "lang", "perplexity", "max_perplexity", "kept"
    )


def source_mixing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the word count each document adds to the training mix, with its source's target."""
    plan_df = plan_mix(corpus.table(spark, sf_dir, "documents"), corpus.TRAINING_MIX)
    return plan_df.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
        "source",
    )


def parquet_token_store(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents to a token store, then read back each one's offset and checksum."""
    path = new_scratch_path(spark, "token-store")
    docs = corpus.table(spark, sf_dir, "documents")
    write_tokens(docs, path, get_tokenizer_path("word_bpe_49k.json"), end_id=2)
    checksum = ids_checksum(F.col("ids")).alias("ids_crc32")
    return read_tokens(spark, path).select("doc_id", "start", "n_tokens", checksum)
