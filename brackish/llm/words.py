"""Vectorised word splitting and hashing over batches of UTF-8 text.

A word is a run of bytes other than ASCII whitespace. Texts are ragged byte arrays; see ``arrays``.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from brackish.llm.arrays import (
    GOLDEN_GAMMA,
    sliding_uint64,
    mix64,
    lengths_to_offsets,
    ranges,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class WordSpans(NamedTuple):
    """Byte spans of words. Text ``i`` contains words ``offsets[i]:offsets[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def split_words(data: np.ndarray, text_offsets: np.ndarray) -> WordSpans:
    """Return the word spans of all texts. Words never cross text boundaries."""
    is_word_byte = (data != 0x20) & (data - 0x09 > 0x0D - 0x09)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[text_offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
    return WordSpans(starts, ends, np.searchsorted(starts, text_offsets))


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """Lowercase ASCII letters, leaving other bytes unchanged."""
    return data | (data - ord("A") < 26).view(np.uint8) * np.uint8(0x20)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each span."""
    blocks = sliding_uint64(data, beyond=1)
    lengths = ends - starts
    hashes = mix64(blocks[starts] & _BYTE_MASKS[np.minimum(lengths, 8)])
    hashes += lengths.view(np.uint64)

    long_spans = np.flatnonzero(lengths > 8)
    n_tail_blocks = (lengths[long_spans] - 1) // 8
    block_offsets = 8 * ranges(1, n_tail_blocks)
    span_ids = np.repeat(long_spans, n_tail_blocks)
    tails = (
        blocks[starts[span_ids] + block_offsets]
        & _BYTE_MASKS[np.minimum(lengths[span_ids] - block_offsets, 8)]
    )
    tails = mix64(mix64(tails) + block_offsets.view(np.uint64) * GOLDEN_GAMMA)
    hashes[long_spans] += np.add.reduceat(tails, lengths_to_offsets(n_tail_blocks)[:-1])
    return hashes


def build_byte_class_table(classes: Sequence[str]) -> np.ndarray:
    """Build a lookup table from each byte to the index of its character class.

    Non-ASCII bytes map to class 0, and unlisted ASCII bytes map to ``len(classes)``.
    """
    table = np.full(256, len(classes), np.uint8)
    table[0x80:] = 0
    for class_id, chars in enumerate(classes):
        table[list(chars.encode("ascii"))] = class_id
    return table


def span_class_bitmasks(
    class_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return a bitmask of the byte classes (up to 16) present in each span.

    Spans must be non-empty and in ascending order.
    """
    bits = np.uint16(1) << np.append(class_ids, np.uint8(0))
    return np.bitwise_or.reduceat(bits, np.column_stack([starts, ends]).ravel())[::2]
