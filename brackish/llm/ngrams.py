"""Tokenisation and n-gram encoding for the language model.

The vocabulary grows with the training text: every word that reaches a minimum count gets its own
token. Rarer words map to a word shape, based on their character classes, initial capital and last
character. Out-of-vocabulary words typical of good prose are therefore more likely than words whose
shapes never occur in it. An n-gram's tokens are bit-packed into integers called *parts*: the last
token takes the lowest bits of the first part, and tokens that do not fit go into a second. No token
id is zero, so n-grams of different orders never collide.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brackish.llm.arrays import (
    bounded_batches,
    mix64,
    lengths_to_offsets,
    ranges,
    run_offsets,
    unpack_binary,
)
from brackish.llm.scratch import working_tables
from brackish.llm.words import (
    build_byte_class_table,
    span_class_bitmasks,
    hash_spans,
    split_words,
)

BATCH_BYTES = 2 << 20

# Special tokens: start of text, end of text, and a word repeated too many times in a row.
BEGIN, END, STUTTER = 1, 2, 3
_MAX_WORD_REPEATS = 5

# Character classes used in word shapes; all other symbols fall into an eighth class.
_CHAR_CLASSES = build_byte_class_table(
    [
        "abcdefghijklmnopqrstuvwxyz",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
        "0123456789",
        ".",
        ",",
        "!?",
        "'\"()-:;",
    ]
)
_UPPERCASE_CLASS = 1
_FIRST_SHAPE_ID = STUTTER + 1
_FIRST_WORD_ID = _FIRST_SHAPE_ID + (1 << 12)
_MIN_TOKEN_BITS = 21
_PART_COLUMNS = ("tail", "head")


@dataclass(frozen=True)
class Vocabulary:
    """Word hashes in descending frequency order. Every token id fits in ``token_bits`` bits."""

    words: np.ndarray
    token_bits: int

    @property
    def n_ids(self) -> int:
        return _FIRST_WORD_ID + len(self.words)

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.words)

    @property
    def _per_part(self) -> int:
        return 63 // self.token_bits

    def parts(self, length: int) -> tuple[str, ...]:
        """Return the part column names for an n-gram of the given length."""
        return _PART_COLUMNS[: 1 + (length > self._per_part)]

    def last_tokens(self, length: int) -> int:
        """Return the bitmask that selects the last ``length`` tokens of a part."""
        return (1 << self.token_bits * min(length, self._per_part)) - 1

    def suffix[Part: (np.ndarray, Column)](
        self, parts: Sequence[Part], length: int
    ) -> list[Part]:
        """Return the parts encoding the last ``length`` tokens of each n-gram."""
        lengths = range(length, 0, -self._per_part)
        return [
            _apply_mask(part, self.last_tokens(n)) for part, n in zip(parts, lengths)
        ]

    def context[Part: (np.ndarray, Column)](self, parts: Sequence[Part]) -> list[Part]:
        """Return the parts encoding each n-gram without its last token."""
        shifted = [_shift_right(part, self.token_bits) for part in parts]
        if len(parts) > 1:
            carry_factor = 1 << self.token_bits * (self._per_part - 1)
            shifted[0] = (
                shifted[0] + _apply_mask(parts[1], self.last_tokens(1)) * carry_factor
            )
        return shifted

    def tokens(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of one token id per word, and the offsets of each text."""
        data, text_offsets = unpack_binary(texts)
        starts, ends, offsets = split_words(data, text_offsets)
        hashes = hash_spans(data, starts, ends)
        tokens = _FIRST_WORD_ID + self._index.get_indexer(hashes.view(np.int64))
        unknown = np.flatnonzero(tokens < _FIRST_WORD_ID)
        tokens[unknown] = _FIRST_SHAPE_ID + _word_shapes(
            data, starts[unknown], ends[unknown]
        )
        tokens[_find_excess_repeats(hashes, offsets)] = STUTTER
        return tokens, offsets

    def ngrams(
        self, texts: pa.Array, order: int
    ) -> tuple[list[np.ndarray], np.ndarray]:
        """Return the packed n-grams and the offsets of each text.

        Each text has one n-gram of only ``BEGIN`` tokens, one per word, and one for ``END``.
        """
        tokens, offsets = self.tokens(texts)
        lengths = np.diff(offsets)
        padded_offsets = lengths_to_offsets(lengths + order + 1)
        padded = np.full(padded_offsets[-1], BEGIN, np.int64)
        padded[ranges(padded_offsets[:-1] + order, lengths)] = tokens
        padded[padded_offsets[1:] - 1] = END
        n_ngrams = len(padded) - order + 1
        valid_starts = ranges(padded_offsets[:-1], lengths + 2)
        parts = []
        for stop in range(order, 0, -self._per_part):
            start = max(stop - self._per_part, 0)
            part = padded[start : start + n_ngrams]
            for shift in range(start + 1, stop):
                part = part << self.token_bits | padded[shift : shift + n_ngrams]
            parts.append(part[valid_starts])
        return parts, lengths_to_offsets(lengths + 2)


def is_placeholder_token[Tokens: (np.ndarray, Column)](tokens: Tokens) -> Tokens:
    """Return a mask of the tokens that do not identify a word: word shapes and ``STUTTER``."""
    return (tokens >= STUTTER) & (tokens < _FIRST_WORD_ID)


def ngram_keys(parts: Sequence[np.ndarray]) -> np.ndarray:
    """Return an integer key per n-gram: its only part, or a hash if it has two parts."""
    return parts[0] ^ mix64(parts[1]).view(np.int64) if len(parts) > 1 else parts[0]


def learn_vocabulary(
    texts: DataFrame, size: int | None = None, min_count: int = 3
) -> Vocabulary:
    """Build a vocabulary of the words that occur at least ``min_count`` times.

    Rarer words are excluded so that shape tokens get training data. The id width grows with the
    vocabulary. The count threshold is raised only when needed to fit a given ``size``.
    """
    if size is not None and size < 0:
        raise ValueError("the size of a vocabulary cannot be negative")

    def hash_words(column: pa.Array) -> list[np.ndarray]:
        data, offsets = unpack_binary(column)
        return [hash_spans(data, *split_words(data, offsets)[:2]).view(np.int64)]

    count = F.col("count")
    with working_tables(texts.sparkSession) as materialise:
        words = materialise(
            _count_keys(texts, hash_words, ["key"]).where(count >= min_count), "words"
        )
        if size is not None:
            histogram = words.groupBy(count.alias("times")).count().toPandas()
            histogram = histogram.sort_values("times", ascending=False)
            count_cutoff = max(
                histogram["times"][histogram["count"].cumsum() > size], default=0
            )
            words = words.where(count > count_cutoff)
        vocab_table = words.toArrow()
    vocab_table = vocab_table.sort_by([("count", "descending"), ("key", "ascending")])
    token_bits = max((_FIRST_WORD_ID + len(vocab_table)).bit_length(), _MIN_TOKEN_BITS)
    if 2 * token_bits > 63:
        raise OverflowError(
            f"the ids of {len(vocab_table)} words do not fit two to an integer"
        )
    return Vocabulary(vocab_table["key"].to_numpy(), token_bits)


def count_ngrams(texts: DataFrame, vocabulary: Vocabulary, order: int) -> DataFrame:
    """Return the parts and ``count`` of each n-gram of ``order`` ending in a word or ``END``."""

    def extract_ngrams(column: pa.Array) -> list[np.ndarray]:
        parts = vocabulary.ngrams(column, order)[0]
        has_target = parts[0] & vocabulary.last_tokens(1) != BEGIN
        return [part[has_target] for part in parts]

    return _count_keys(texts, extract_ngrams, vocabulary.parts(order))


def _apply_mask[Part: (np.ndarray, Column)](part: Part, mask: int) -> Part:
    return part.bitwiseAND(mask) if isinstance(part, Column) else part & mask


def _shift_right[Part: (np.ndarray, Column)](part: Part, bits: int) -> Part:
    return F.shiftright(part, bits) if isinstance(part, Column) else part >> bits


def _word_shapes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Encode each word in 12 bits: character classes present, last class, and initial capital."""
    classes = _CHAR_CLASSES.take(data[ranges(starts, ends - starts)])
    bounds = lengths_to_offsets(ends - starts)
    class_masks = span_class_bitmasks(classes, bounds[:-1], bounds[1:])
    return (
        class_masks << 4
        | classes[bounds[1:] - 1] << 1
        | (classes[bounds[:-1]] == _UPPERCASE_CLASS)
    )


def _find_excess_repeats(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return indices of words equal to the previous ``_MAX_WORD_REPEATS`` words in their text."""
    repeats = np.setdiff1d(np.flatnonzero(hashes[1:] == hashes[:-1]) + 1, offsets)
    candidates = repeats[_MAX_WORD_REPEATS - 1 :]
    return candidates[candidates - repeats[: len(candidates)] == _MAX_WORD_REPEATS - 1]


def _count_keys(
    texts: DataFrame,
    extract_keys: Callable[[pa.Array], list[np.ndarray]],
    names: Sequence[str],
) -> DataFrame:
    def count_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_batches(batches, "text", BATCH_BYTES):
            keys = np.array(extract_keys(batch["text"]))
            keys = np.sort(keys) if len(keys) == 1 else keys[:, np.lexsort(keys)]
            runs = run_offsets(*keys)
            distinct = {name: key[runs[:-1]] for name, key in zip(names, keys)}
            yield pa.record_batch(distinct | {"count": np.diff(runs)})

    schema = ", ".join(f"{name} long" for name in (*names, "count"))
    partial_counts = texts.select("text").mapInArrow(count_per_batch, schema)
    return partial_counts.groupBy(*names).agg(F.sum("count").alias("count"))
