"""Small test corpora. All texts are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from brackish.runtime import create_local_dataframe

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = (
    "text_hash own found row place chunk shard node words host size copies kept spans perplexity"
    " n_words n_links component_id target removed part count a.b"
).split()

_SYLLABLES = "ka lo mi ne su ta ri bo é ün zu pe".split()


def table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    return create_local_dataframe(spark, rows, StructType.fromDDL(schema))


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text[, lang[, source]])`` tuples."""
    full_rows = [
        (*row, *("en", "web")[len(row) - 2 :], len(row[1] or "") or None)
        for row in rows
    ]
    return table(spark, full_rows, DOCUMENTS_SCHEMA)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("other") for name in CONFLICTING_COLUMNS})


def words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def generate_text(rng: random.Random, n_words: int) -> str:
    """Generate about ``n_words`` random words, with one sentence per line."""
    sentences = (
        " ".join(words(rng, 10)).capitalize() + "." for _ in range(n_words // 10)
    )
    return "\n".join(sentences)


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    """Return ``text`` with random words replaced, inserted or deleted."""
    tokens = text.split(" ")
    for _ in range(n_edits):
        index = rng.randrange(len(tokens))
        tokens[index : index + 1] = words(rng, rng.randint(0, 2))
    return " ".join(tokens)


def build_edge_case_rows(first_id: int = 1000) -> list[tuple]:
    """Build rows with nulls in every column, blank and very long texts, and duplicate rows and ids."""
    rng = random.Random(99)
    duplicate_text = generate_text(rng, 60)
    null_id_text = generate_text(rng, 40)
    return [
        (first_id, None),
        (first_id + 1, ""),
        (first_id + 2, " \t\n\x0b\x0c\r"),
        (first_id + 3, duplicate_text, None, None),
        (first_id + 3, duplicate_text, None, None),
        (first_id + 3, generate_text(rng, 30)),
        (None, null_id_text),
        (None, None, None, None),
        (first_id + 4, null_id_text),
        (first_id + 5, generate_text(rng, 30_000)),
        (first_id + 6, "x" * 70_000),
        (first_id + 7, "x" * 60 + " 😀 　 \x00 <|endoftext|>  <|endoftext|>"),
        (-first_id, "one"),
    ]


def sort_rows(rows: list[tuple]) -> list[tuple]:
    """Sort rows with nulls first, matching ``tests.compare.to_sorted_tuples``."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
