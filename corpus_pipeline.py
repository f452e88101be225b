"""Build packed training sequences from raw documents: filter, deduplicate, redact, mix and pack.

Each stage's output is written to Parquet and read back by the next, so losing an executor
recomputes at most part of one stage. All stages except the last return the ``documents`` columns
and ignore any others. Empty input produces empty output.

Usage: ``spark-submit corpus_pipeline.py <corpus folder> <new output folder>``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brackish.llm import corpus
from brackish.llm.corpus import DOCUMENT_COLUMNS
from brackish.llm.jaccard_join import JaccardConfig, drop_near_duplicates
from brackish.llm.mixing import mix_sources
from brackish.llm.perplexity_filter import classify_by_perplexity
from brackish.llm.pii import detect_pii
from brackish.llm.pii_examples import generate_synthetic_examples
from brackish.llm.pii_tagger import train_tagger
from brackish.llm.scratch import store
from brackish.runtime import build_session


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by perplexity, using a model trained on the corpus's trusted documents.

    Texts that are null or contain no words are dropped. A null language is treated as a separate
    language. Rows with null IDs and duplicate rows are classified like any other.
    """
    classified_df = classify_by_perplexity(docs, corpus.read_trusted_ids(spark, sf_dir))
    return classified_df.where("kept").select(*DOCUMENT_COLUMNS)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each near-duplicate cluster.

    Matching uses five-word shingles and a Jaccard similarity threshold of 0.8. Duplicate rows are
    reduced to one. Rows with no words or a null ID never match other rows.
    """
    config = JaccardConfig(shingle_words=5, threshold=0.8)
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS), config)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders. All rows are kept, and rows without PII are unchanged."""
    tagged_df = detect_pii(docs, train_tagger(generate_synthetic_examples(spark)))
    n_chars = F.when(F.size("spans") > 0, F.length("redacted_text")).otherwise(
        F.col("n_chars")
    )
    redacted_df = tagged_df.withColumns(
        {"text": F.col("redacted_text"), "n_chars": n_chars}
    )
    return redacted_df.select(*DOCUMENT_COLUMNS)


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Upsample or downsample each source to its target weight.

    Copies keep their original ID. A null source is treated as a separate source.
    """
    return mix_sources(docs.select(*DOCUMENT_COLUMNS), corpus.TRAINING_MIX)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into sequences and return the segments with IDs. Null text counts as empty."""
    return corpus.pack_training_segments(docs)


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("ngram_jaccard_join", remove_near_duplicates),
    ("pii", redact_personal_data),
    ("source_mixing", mix_to_target_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in a corpus directory."""
    docs = corpus.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument(
        "corpus", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the pieces of the sequences")
    arguments = parser.parse_args()
    run(build_session("corpus-pipeline"), arguments.corpus).write.parquet(
        arguments.output
    )
