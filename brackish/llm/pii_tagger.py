"""Tag PII with a CRF over word-shape features of each token and its neighbours.

Each line is a token sequence with BIO (begin, inside, outside) labels. The tagger uses no lexical
features apart from a short list of cue words such as titles, so it generalises to any
whitespace-delimited language.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brackish.llm.arrays import offsets_to_segment_ids, run_offsets, unpack_binary
from brackish.llm.crf import Crf, fit_crf
from brackish.llm.words import (
    build_byte_class_table,
    span_class_bitmasks,
    hash_spans,
    lower_ascii,
    split_words,
)

# Words that often appear next to PII. Words in the same string share a cue id.
CUE_WORDS = (
    "mr mrs ms dr prof herr frau monsieur madame mme señor señora sra",
    "dear sincerely regards signed",
    "name named nombre nom",
    "phone tel telephone telefon téléphone teléfono mobile fax call",
    "card visa mastercard",
    "password passwd passwort token secret key api_key apikey bearer",
    "ssn passport iban account",
    "street avenue road lane boulevard",
    "at",
    "dot",
    "com org net edu",
    "is ist est",
)

# Character classes used for word shapes. A word's core (the word without surrounding punctuation)
# starts and ends with one of the first three classes, and may also start with the next two.
_CHAR_CLASSES = build_byte_class_table(
    [
        string.ascii_lowercase,
        string.ascii_uppercase,
        string.digits,
        *"+()@.-:_/=",
        "\"'[]",
        ",;",
    ]
)
_CORE_ENDS, _CORE_STARTS = 3, 5
_MAX_PUNCTUATION = 8
_LENGTH_BUCKETS = np.digitize(np.arange(41), [*range(1, 20), 24, 32, 40])

# Each feature template is an (attribute, relative token position) pair.
_SHAPE, _SIZED_SHAPE, _EDGES, _CUE = range(4)
_FEATURE_TEMPLATES = (
    *((_SHAPE, offset) for offset in (-2, -1, 0, 1, 2)),
    *((_SIZED_SHAPE, offset) for offset in (-1, 0, 1)),
    *((_EDGES, offset) for offset in (-1, 0, 1)),
    *((_CUE, offset) for offset in (-2, -1, 0, 1, 2)),
)


class _Tokens(NamedTuple):
    """Tokenised text: byte spans of the word cores, row indices, line offsets and attributes."""

    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray
    lines: np.ndarray
    attributes: list[np.ndarray]


@dataclass(frozen=True)
class Tagger:
    """A trained tagger. Labels ``2k + 1`` and ``2k + 2`` are the B and I tags of kind ``k``."""

    kinds: tuple[str, ...]
    known_values: list[np.ndarray]
    crf: Crf

    def tag(self, texts: pa.Array) -> Iterator[tuple[int, str, int, int]]:
        """Yield (row, kind, start byte, end byte) for each span. ``texts`` must have no nulls."""
        data, offsets = unpack_binary(texts)
        tokens = _tokenise(data, offsets)
        labels = self.crf.decode(
            _extract_features(tokens, self.known_values), tokens.lines
        )
        kind_ids = (labels - 1) // 2
        runs = run_offsets(
            kind_ids, np.cumsum(labels & 1), offsets_to_segment_ids(tokens.lines)
        )
        for run in np.flatnonzero(labels[runs[:-1]]):
            first, last = runs[run], runs[run + 1] - 1
            row = int(tokens.rows[first])
            start = tokens.starts[first] - offsets[row]
            end = tokens.ends[last] - offsets[row]
            yield row, self.kinds[kind_ids[first]], int(start), int(end)


def train_tagger(examples: DataFrame, max_examples: int = 20_000) -> Tagger:
    """Train a tagger on short ``text`` labelled with ``spans`` of ``kind``, ``start`` and ``end``.

    Offsets are in code points. At most ``max_examples`` rows are sampled by text hash. Rows with
    null text are skipped. If the examples contain no spans, the tagger detects nothing.
    """
    ordered_df = examples.where("text IS NOT NULL").orderBy(F.xxhash64("text"), "spans")
    rows = ordered_df.select("text", "spans").limit(max_examples).collect()
    kinds = tuple(sorted({span.kind for row in rows for span in row.spans or ()}))
    data, offsets = unpack_binary(pa.array([row.text for row in rows], pa.string()))
    tokens = _tokenise(data, offsets)

    labels = np.zeros(len(tokens.starts), np.intp)
    for row_offset, (text, spans) in zip(offsets, rows):
        for span in spans or ():
            start, end = (
                row_offset + len(text[:pos].encode()) for pos in (span.start, span.end)
            )
            first_token = tokens.ends.searchsorted(start, "right")
            span_labels = labels[first_token : tokens.starts.searchsorted(end)]
            span_labels[:] = 2 * kinds.index(span.kind) + 2
            span_labels[:1] -= 1

    vocabs = [np.unique(values) for values in tokens.attributes]
    shape = (
        sum(len(vocabs[attribute]) + 2 for attribute, _ in _FEATURE_TEMPLATES),
        2 * len(kinds) + 1,
    )
    return Tagger(
        kinds,
        vocabs,
        fit_crf(_extract_features(tokens, vocabs), tokens.lines, labels, shape),
    )


def _tokenise(data: np.ndarray, offsets: np.ndarray) -> _Tokens:
    words = split_words(data, offsets)
    rows = offsets_to_segment_ids(words.offsets)
    after_newline = np.searchsorted(words.starts, np.flatnonzero(data == ord("\n")))
    line_offsets = np.unique(np.concatenate([words.offsets, after_newline]))

    char_classes = _CHAR_CLASSES.take(data)
    starts, ends = _strip_punctuation(char_classes, words.starts, words.ends)
    shapes = (
        span_class_bitmasks(char_classes, starts, ends).astype(np.int64) << 4
        | char_classes[starts]
    )
    length_buckets = _LENGTH_BUCKETS.take(ends - starts, mode="clip")
    leading = np.where(starts > words.starts, char_classes[starts - 1], 0)
    trailing = np.where(ends < words.ends, char_classes.take(ends, mode="clip"), 0)
    cue_ids = _lookup_cue_ids(hash_spans(lower_ascii(data), starts, ends))
    attributes = [
        shapes,
        shapes << 5 | length_buckets,
        leading.astype(np.int64) << 4 | trailing,
        cue_ids,
    ]
    return _Tokens(starts, ends, rows, line_offsets, attributes)


def _strip_punctuation(
    char_classes: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Trim leading and trailing punctuation from each word, keeping at least one character."""
    starts, lasts = starts.copy(), ends - 1
    for boundary, step, limit in ((lasts, -1, _CORE_ENDS), (starts, 1, _CORE_STARTS)):
        active = np.flatnonzero(char_classes[boundary] >= limit)
        for _ in range(_MAX_PUNCTUATION):
            active = active[
                (char_classes[boundary[active]] >= limit)
                & (starts[active] < lasts[active])
            ]
            boundary[active] += step
    return starts, lasts + 1


def _lookup_cue_ids(hashes: np.ndarray) -> np.ndarray:
    data, offsets = unpack_binary(pa.array(CUE_WORDS))
    cues = split_words(data, offsets)
    word_indices = pd.Index(hash_spans(data, cues.starts, cues.ends)).get_indexer(
        hashes
    )
    return np.append(offsets_to_segment_ids(cues.offsets), len(CUE_WORDS))[word_indices]


def _extract_features(tokens: _Tokens, vocabs: list[np.ndarray]) -> np.ndarray:
    """Return feature ids with shape (templates, tokens).

    Each template reserves its first two ids for padding beyond the line and for unseen values.
    """
    value_ids = [
        (pd.Index(vocab).get_indexer(values) + 2).astype(np.int32)
        for vocab, values in zip(vocabs, tokens.attributes)
    ]
    line_ids = offsets_to_segment_ids(tokens.lines).astype(np.int32)
    padded_line_ids = np.pad(line_ids, 2, constant_values=-1)
    features = np.empty((len(_FEATURE_TEMPLATES), len(line_ids)), np.int32)
    base_id = 0
    for feature_row, (attribute, offset) in zip(features, _FEATURE_TEMPLATES):
        same_line = padded_line_ids[2 + offset : 2 + offset + len(line_ids)] == line_ids
        np.add(
            np.roll(value_ids[attribute], -offset) * same_line, base_id, out=feature_row
        )
        base_id += len(vocabs[attribute]) + 2
    return features
