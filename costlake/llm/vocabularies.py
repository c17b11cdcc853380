"""Shared tokenizer utilities: vocabulary file lookup and cached word-level encoding."""

import os
from collections.abc import Callable, Iterable, Iterator
from itertools import filterfalse
from pathlib import Path

import numpy as np
import pyarrow as pa

ID_BYTES = 4

# Returns a mask of whether a text may be split between each pair of adjacent UTF-8 bytes.
SplitRule = Callable[[np.ndarray], np.ndarray]

_GROUP_BYTES = 1 << 21
_WORDS_PER_CALL = 2000
_MAX_CACHED_WORD_LENGTH = 64


def resolve_vocabulary_path(name: str, folder: str | None = None) -> Path:
    """Resolve a file in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


def chunk_by_bytes(items: Iterable, size_fn: Callable[..., int]) -> Iterator[list]:
    """Yield consecutive items in chunks of a few megabytes."""
    chunk, size = [], 0
    for item in items:
        chunk.append(item)
        size += size_fn(item)
        if size >= _GROUP_BYTES:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def chunk_texts(texts: pa.Array) -> Iterator[list[bytes]]:
    """Yield the texts of an Arrow batch in chunks of a few megabytes."""
    return chunk_by_bytes((text.as_py() for text in texts), len)


def unpack_id_lists(encoded: Iterable[bytes]) -> pa.Array:
    """Convert packed 32-bit integers to an Arrow array of token id lists."""
    encoded = list(encoded)
    offsets = np.cumsum([0, *map(len, encoded)]) // ID_BYTES
    values = np.frombuffer(b"".join(encoded), np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def byte_pairs(data: np.ndarray) -> np.ndarray:
    """Convert each pair of adjacent bytes to an index into a flattened 256x256 lookup table."""
    return data[:-1].astype(np.uint16) << 8 | data[1:]


def split_words(
    texts: list[bytes], split_rule: SplitRule
) -> tuple[pa.Array, np.ndarray]:
    """Split texts into a flat word array, with each text's start offset and a final end offset."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    text_offsets = np.cumsum([0, *map(len, texts)])
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = split_rule(data)
    # Don't split before a text's last byte: a rule's one-byte lookahead would read the next text.
    is_boundary[text_offsets - 1] = False
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(data)]
    words = pa.Array.from_buffers(pa.large_binary(), len(word_offsets) - 1, buffers)
    return words, word_offsets.searchsorted(text_offsets)


class WordEncoder:
    """Encodes texts word by word, using a bounded cache to avoid re-encoding repeated words.

    Arrow dictionary encoding deduplicates the words in a chunk of texts, and their token ids are
    then restored to the original order. When the cache is full, the newest entries are evicted,
    since frequent words tend to appear first.
    """

    def __init__(
        self,
        split_rule: SplitRule,
        encode_words: Callable[[list[bytes]], list[bytes]],
        capacity: int = 600_000,
    ):
        self._may_cut = split_rule
        self._encode_words = encode_words
        self._capacity = capacity
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        """Return the token ids of each text. Texts must be valid UTF-8."""
        words, text_offsets = split_words(texts, self._may_cut)
        dict_array = words.dictionary_encode()
        ids_per_word = unpack_id_lists(
            self._look_up(dict_array.dictionary.to_pylist())
        ).take(dict_array.indices)
        end_offsets = ids_per_word.offsets.to_numpy()[text_offsets[1:]]
        return np.split(ids_per_word.values.to_numpy(), end_offsets)[:-1]

    def _look_up(self, words: list[bytes]) -> list[bytes]:
        cache = self._known
        misses = list(filterfalse(cache.__contains__, words))
        for start in range(0, len(misses), _WORDS_PER_CALL):
            batch = misses[start : start + _WORDS_PER_CALL]
            cache.update(zip(batch, self._encode_words(batch)))
        encoded = list(map(cache.__getitem__, words))
        for word in misses:
            if len(word) > _MAX_CACHED_WORD_LENGTH:
                del cache[word]
        if len(cache) > self._capacity:
            for _ in range(len(cache) - self._capacity * 3 // 4):
                cache.popitem()
        return encoded
