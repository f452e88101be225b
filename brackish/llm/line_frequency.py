"""Quality rules: strip the lines that a host repeats across its documents, and judge what is left.

Menus, footers and notices give themselves away by occurring in many documents of one host. All of
this runs in built-in functions. Only hashes of lines are shuffled to count them, and the text
itself only if the cleaned text is read.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brackish.llm.documents import (
    join_doc_results,
    doc_key_columns,
    let,
    named,
    unused_column_name,
    text_or_empty,
    word_count,
)
from brackish.llm.scratch import store, working_tables
from brackish.llm.words import WORD_PATTERN
from brackish.operators.joins import join_attributes

SYMBOL_PATTERN = r"[#*$%&|<>]"

_WINDOW_WORDS = 5
_IRREGULAR_WHITESPACE = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"


@dataclass(frozen=True)
class QualityThresholds:
    """When a line is boilerplate, and when a document fails.

    A line goes if more than ``host_share`` of its host's documents have it. That limit is at least
    ``min_documents``, which spares small hosts, and at most ``max_documents``, since the footer of
    one section or language is only a small share of a large host. A document fails if it has, or is
    left with, fewer than ``min_words``; if it keeps less than ``min_kept_percent`` of its words; or
    if more than ``max_repeat_percent`` of them lie in repeated five-word windows.
    """

    host_share: float = 0.005
    min_documents: int = 5
    max_documents: int = 36
    min_words: int = 10
    min_kept_percent: int = 25
    max_repeat_percent: int = 20


def apply_quality_rules(
    docs: DataFrame,
    host: str = "source",
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add the ``text_measures``, the text without boilerplate, and the verdict.

    ``clean_text`` lacks ``n_removed_lines`` lines with ``n_removed_words`` words. ``base_failed``
    judges the text as it came, and ``kept`` also requires that enough of it is left. Lines are
    compared in lower case, with all digits alike and white space evened out.

    Every row is returned, and texts of any length are read whole. A null text is empty and fails.
    A null ``host`` is a host of its own, and ids play no part. Equal texts count as one document,
    so copies and repeated rows do not turn each other into boilerplate. A line at the limit stays.
    """
    keys = doc_key_columns() | {"host": F.col(host)}
    with working_tables(docs.sparkSession) as keep:
        lines = keep(_hash_lines(docs.select(*named(keys), "text")), "lines")
        removals = (
            join_attributes(
                lines,
                _find_boilerplate_lines(lines, limits),
                ["host", "line_hash"],
                "inner",
            )
            .groupBy(*keys)
            .agg(F.collect_set(F.struct("line_no", "n_words")).alias("lines"))
        )
        removals = store(removals, "boilerplate")

    def verdict(found: Column) -> dict[str, Column]:
        removed = F.coalesce(found["lines"], F.array())
        n_words = F.col("n_words")
        lost = F.aggregate(
            removed["n_words"], F.lit(0).cast("long"), lambda a, b: a + b
        )
        repetitive = 100 * F.col("n_repeat_words") > limits.max_repeat_percent * n_words
        base_failed = (n_words < limits.min_words) | repetitive
        left = n_words - lost
        depleted = (left < limits.min_words) | (
            100 * left < limits.min_kept_percent * n_words
        )
        return {
            "base_failed": base_failed,
            "kept": ~base_failed & ~depleted,
            "n_removed_lines": F.size(removed).cast("long"),
            "n_removed_words": lost,
            "clean_text": _remove_lines(text_or_empty(), removed["line_no"]),
        }

    return join_doc_results(add_text_metrics(docs), removals, verdict, keys)


def add_text_metrics(docs: DataFrame) -> DataFrame:
    """Add what can be told from each text alone.

    ``n_words`` and their code points ``word_chars``; ``n_symbols``; ``n_dup_lines``, the lines
    with a word that equal an earlier line; and ``n_repeat_words``, the words in five-word windows
    that occur more than once.
    """
    name = unused_column_name(docs, "words")
    text, words = text_or_empty(), F.col(name)
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    measures = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
        "n_dup_lines": let(
            lines, lambda found: F.size(found) - F.size(F.array_distinct(found))
        ),
        "n_repeat_words": _count_repeated_words(words),
    }
    return (
        docs.withColumn(name, F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0))
        .withColumns(
            {label: measure.cast("long") for label, measure in measures.items()}
        )
        .drop(name)
    )


def _count_repeated_words(words: Column) -> Column:
    """Sort a text's windows, so that equal ones are neighbours, and measure what these cover."""
    starts = F.sequence(F.lit(1), F.size(words) - (_WINDOW_WORDS - 1))
    windows = F.transform(
        starts, lambda i: F.concat_ws(" ", F.slice(words, i, _WINDOW_WORDS))
    )

    def repeated_starts(ordered: Column) -> Column:
        def has_twin(entry: Column, i: Column) -> Column:
            before = F.get(ordered, i - 1)["window"]
            after = F.get(ordered, i + 1)["window"]
            return entry["window"].eqNullSafe(before) | entry["window"].eqNullSafe(
                after
            )

        return F.sort_array(F.filter(ordered, has_twin)["start"])

    def covered(found: Column) -> Column:
        steps = F.transform(found, lambda at, i: F.get(found, i + 1) - at)
        width = F.lit(_WINDOW_WORDS)
        return F.aggregate(
            steps, F.lit(0), lambda total, step: total + F.least(step, width)
        )

    def count(texts: Column) -> Column:
        ordered = F.sort_array(
            F.arrays_zip(texts.alias("window"), starts.alias("start"))
        )
        all_differ = F.size(F.array_distinct(texts)) == F.size(texts)
        return F.when(all_differ, 0).otherwise(
            let(let(ordered, repeated_starts), covered)
        )

    return F.when(F.size(words) > _WINDOW_WORDS, let(windows, count)).otherwise(0)


def _hash_lines(docs: DataFrame) -> DataFrame:
    lines = docs.select(
        "*", F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    evened = F.trim(F.regexp_replace("line", _IRREGULAR_WHITESPACE, " "))
    return lines.where(F.col("line").rlike(WORD_PATTERN)).select(
        *("doc_id", "text_hash", "host", "line_no"),
        F.xxhash64(F.regexp_replace(F.lower(evened), "[0-9]+", "0")).alias("line_hash"),
        word_count(F.col("line")).alias("n_words"),
    )


def _find_boilerplate_lines(lines: DataFrame, limits: QualityThresholds) -> DataFrame:
    """``host`` and ``line_hash`` of the boilerplate. Distinct counts spread a hot line by text."""
    documents = F.count_distinct("text_hash")
    hosts = lines.groupBy("host").agg(documents.alias("host_documents"))
    counts = lines.groupBy("host", "line_hash").agg(documents.alias("documents"))
    limit = F.least(
        F.col("host_documents") * limits.host_share, F.lit(limits.max_documents)
    )
    return (
        join_attributes(
            counts.where(F.col("documents") > limits.min_documents), hosts, ["host"]
        )
        .where(F.col("documents") > limit)
        .select("host", "line_hash")
    )


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def remaining(lines: Column) -> Column:
        wanted = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), line_numbers)
        return F.array_join(F.transform(wanted, lambda i: F.get(lines, i)), "\n")

    return F.when(F.size(line_numbers) == 0, text).otherwise(
        let(F.split(text, "\n"), remaining)
    )
