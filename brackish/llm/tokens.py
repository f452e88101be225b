"""Batch tokenization with a word cache, so frequent words are tokenized only once.

Byte-level and word-level BPE never merge across the space before a word, or between its last letter
and a punctuation mark. A text's token ids are therefore the concatenated ids of its words and
punctuation, most of which are cache hits.
"""

import os
import pickle
import string
from collections.abc import Callable
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from brackish.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    lengths_to_offsets,
    pack_binary,
    ranges,
    unpack_binary,
)

BATCH_BYTES = 2 << 20

Ragged = tuple[np.ndarray, np.ndarray]

_MAX_DEFINITION_BYTES = 64 << 20
_WORDS_PER_CALL = 256
_CACHE_SLOTS = 1 << 21
_CACHED_IDS = 12 << 20
_KEY_BYTES = 24
_BEFORE, _BETWEEN = 1, 2

# UTF-8 lead bytes of all non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
_PROBE_TEXT = (
    "One of the 12 3.5 cases, isn't it ?  Two\n e.g. \n\n Été (a)! x_y-z of the end. "
)


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer JSON file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def broadcast_encoder(spark: SparkSession, path: str, end_id: int) -> Broadcast:
    """Broadcast an ``Encoder`` so executors need no local file and workers reuse their cache."""
    if os.path.getsize(path) > _MAX_DEFINITION_BYTES:
        raise ValueError(f"{path} is too large for a tokenizer definition")
    encoder = Encoder(Path(path).read_text(encoding="utf-8"), end_id)
    return spark.sparkContext.broadcast(_PickleByValue(encoder))


class _PickleByValue:
    """Pickle ``value`` with cloudpickle, like task closures, so it loads without this package."""

    def __init__(self, value: object):
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)


class Encoder:
    """Encode texts as ``Tokenizer.encode(text, add_special_tokens=False)`` followed by ``end_id``.

    Falls back to encoding whole texts if a probe shows that the tokenizer is context-dependent.
    """

    def __init__(self, tokenizer_json: str, end_id: int):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end_id = end_id
        max_token_id = max(end_id, *self._tokenizer.get_vocab().values())
        self.narrowest_type = np.dtype("<u2" if max_token_id < 1 << 16 else "<u4")

        added_tokens = self._tokenizer.get_added_tokens_decoder()
        self._cuts = _build_split_boundary_table(
            [token.content.encode() for token in added_tokens.values()]
        )
        self._separators = [
            (token_id, token.content.encode())
            for token_id, token in added_tokens.items()
            if not (
                token.lstrip or token.rstrip or token.single_word or token.normalized
            )
        ][:1]
        self._cache = None
        probe_ids, _ = self.encode(pa.array([_PROBE_TEXT]))
        if not np.array_equal(probe_ids[:-1], self._ids_of(_PROBE_TEXT.encode())):
            self._cuts[:] = 0
            self._separators = []
        # Drop the cache to keep the broadcast small.
        self._cache = None

    def encode(self, texts: pa.Array) -> Ragged:
        """Encode an array of UTF-8 texts into token ids of dtype ``narrowest_type`` and offsets."""
        if self._cache is None or self._cache.is_full:
            self._cache = _WordTokenCache(self.narrowest_type)
        data, text_offsets = unpack_binary(texts)
        split_types = self._cuts.take(data[:-1].astype(np.uint16) << 8 | data[1:])
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[: len(split_types)] = split_types == _BEFORE
        is_boundary[1 : len(split_types) + 1] |= split_types == _BETWEEN
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)

        words = pack_binary(data, word_offsets).dictionary_encode()
        word_token_ids, token_offsets = self._cache.ids_of(
            words.dictionary, self._tokenize
        )
        word_indices = words.indices.to_numpy().astype(np.intp)
        lengths = np.diff(token_offsets).take(word_indices)
        ids = word_token_ids.take(ranges(token_offsets.take(word_indices), lengths))
        offsets = lengths_to_offsets(lengths)[
            np.searchsorted(word_offsets, text_offsets)
        ]
        return np.insert(ids, offsets[1:], self._end_id), offsets + np.arange(
            len(offsets)
        )

    def _tokenize(self, words: tuple[bytes, ...]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``words`` and the token count of each word.

        The tokenizer encodes segments between special tokens independently, which is much cheaper
        than one call per word. This fails only if a word contains the special token itself.
        """
        for separator_id, separator in self._separators:
            ids = self._ids_of(separator.join(words) + separator)
            separator_positions = np.flatnonzero(ids == separator_id)
            if len(separator_positions) == len(words):
                return (
                    np.delete(ids, separator_positions),
                    np.diff(separator_positions, prepend=-1) - 1,
                )
        ids_per_word = [self._ids_of(word) for word in words]
        return np.concatenate(ids_per_word), np.array(
            [len(ids) for ids in ids_per_word]
        )

    def _ids_of(self, text: bytes) -> np.ndarray:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        texts = [text.decode(errors="replace")]
        (encoding,) = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return np.array(encoding.ids, self.narrowest_type)


class _WordTokenCache:
    """Fixed-size, direct-mapped cache of short words' token ids. Collisions evict the old entry."""

    def __init__(self, id_dtype: np.dtype):
        self._keys = np.zeros((_CACHE_SLOTS, _KEY_BYTES // 8), np.uint64)
        self._spans = np.zeros((_CACHE_SLOTS, 2), np.int32)
        self._ids = np.empty(0, id_dtype)

    @property
    def is_full(self) -> bool:
        return len(self._ids) > _CACHED_IDS

    def ids_of(self, words: pa.Array, tokenize: Callable) -> Ragged:
        """Look up the token ids of distinct words, calling ``tokenize`` on cache misses."""
        keys, is_cacheable = self._keys_of(words)
        hashes = np.zeros(len(keys), np.uint64)
        for key_part in keys.T:
            hashes = mix64(hashes * GOLDEN_GAMMA + key_part)
        slots = (hashes % np.uint64(len(self._keys))).astype(np.intp)
        spans = self._spans.take(slots, axis=0)
        misses = np.flatnonzero(
            ~is_cacheable | (self._keys.take(slots, axis=0) != keys).any(axis=1)
        )
        if len(misses):
            uncached_words = words.take(misses).to_numpy(zero_copy_only=False)
            ids, lengths = zip(*map(tokenize, batched(uncached_words, _WORDS_PER_CALL)))
            lengths = np.concatenate(lengths)
            spans[misses] = np.column_stack(
                [len(self._ids) + lengths_to_offsets(lengths)[:-1], lengths]
            )
            self._ids = np.concatenate([self._ids, *ids])
            misses = misses[np.unique(slots[misses], return_index=True)[1]]
            self._keys[slots[misses]], self._spans[slots[misses]] = (
                keys[misses],
                spans[misses],
            )
        return self._ids.take(ranges(*spans.T)), lengths_to_offsets(spans[:, 1])

    @staticmethod
    def _keys_of(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return cache keys packing each word's bytes and length, and a mask of words that fit."""
        data, offsets = unpack_binary(words)
        is_cacheable = np.diff(offsets) < _KEY_BYTES
        lengths = np.diff(offsets) * is_cacheable
        keys = np.zeros((len(words), _KEY_BYTES), np.uint8)
        keys[np.arange(_KEY_BYTES) < lengths[:, None]] = data[
            np.repeat(is_cacheable, np.diff(offsets))
        ]
        keys[:, -1] = lengths
        return keys.view(np.uint64), is_cacheable


def _build_split_boundary_table(special_tokens: list[bytes]) -> np.ndarray:
    """Build a lookup table of whether text can be split before or between each pair of bytes.

    Whitespace tokenization depends on what follows, so a space is a split point only when a plain
    word is guaranteed to follow it.
    """
    table = np.zeros((256, 256), np.uint8)
    table[ord(" "), ord("!") :] = _BEFORE
    table[
        ord(" "), [*_UNICODE_SPACE_LEAD_BYTES, *(token[0] for token in special_tokens)]
    ] = 0
    punctuation = string.punctuation.replace("'", "")
    table[np.ix_(list(string.ascii_letters.encode()), list(punctuation.encode()))] = (
        _BETWEEN
    )
    for token in special_tokens:
        table[list(token[:-1]), list(token[1:])] = 0
    return table
