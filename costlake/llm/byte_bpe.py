"""Tokenization with the ``tokenizers`` library, cached so each distinct word is encoded once.

A byte-level BPE tokenizer always splits before the last whitespace preceding other text, and
between a letter and punctuation. Texts are split at those boundaries, and only uncached words are
passed to the library, batched into a few calls. Token ids map to fixed bytes, so decoding uses a
lookup table. Other tokenizer types fall back to the library for whole-text encoding and decoding.
"""

import json
import string
from array import array
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from costlake.llm.documents import as_text
from costlake.llm.vocabularies import ID_BYTES, WordEncoder, byte_pairs

_SPACES = string.whitespace.encode()
# UTF-8 lead bytes of all non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
# A byte-level vocabulary maps these bytes to themselves, and the rest to U+0100 onwards.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
_NON_PRINTABLE_BYTES = dict(
    enumerate(sorted(set(range(256)).difference(_PRINTABLE_BYTES)), start=0x100)
)


def _byte_mask(members: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(members))


@dataclass
class TextTokenizer:
    """A broadcastable ``tokenizer.json`` whose lookup tables are cached for the worker's lifetime.

    No special tokens are added and nothing is padded or truncated. As in the library, a special
    token's string appearing in a text is encoded as that token.
    """

    definition: str

    @classmethod
    def from_file(cls, path: str | Path) -> "TextTokenizer":
        return cls(Path(path).read_text("utf-8"))

    def __getstate__(self) -> dict:
        return {"definition": self.definition}

    @cached_property
    def size(self) -> int:
        """The vocabulary size, defined as the highest token id plus one."""
        return max(self._library.get_vocab().values()) + 1

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        """Encode each UTF-8 text as token ids."""
        return self._words.encode([as_text(text).encode() for text in texts])

    def decode_runs(self, ids: np.ndarray, starts: list[int]) -> list[str]:
        """Decode each run of ids, from an offset in ``starts`` to the next offset or the end."""
        bounds = [*starts, len(ids)]
        if self._spellings is None:
            runs = (ids[start:end].tolist() for start, end in pairwise(bounds))
            return [
                self._library.decode(run, skip_special_tokens=False) for run in runs
            ]
        _, offsets, data = self._spellings.take(ids).buffers()
        byte_offsets = np.frombuffer(offsets, np.int64, len(ids) + 1)[bounds].tolist()
        decoded = data.to_pybytes()
        return [as_text(decoded[start:end]) for start, end in pairwise(byte_offsets)]

    @cached_property
    def _library(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _words(self) -> WordEncoder:
        if _is_plain_byte_level(json.loads(self.definition)):
            return WordEncoder(self._may_cut, self._encode_together)
        return WordEncoder(
            lambda _: np.False_, lambda texts: list(map(self._ask_library, texts))
        )

    @cached_property
    def _special_tokens(self) -> dict[int, bytes]:
        tokens = self._library.get_added_tokens_decoder()
        return {token_id: token.content.encode() for token_id, token in tokens.items()}

    @cached_property
    def _opens_word(self) -> np.ndarray:
        """Byte-pair mask: whitespace, then a byte that can't start a space or special token."""
        special = bytes(token[0] for token in self._special_tokens.values())
        return np.outer(
            _byte_mask(_SPACES),
            ~_byte_mask(_SPACES + _UNICODE_SPACE_LEAD_BYTES + special),
        ).ravel()

    @cached_property
    def _closes_word(self) -> np.ndarray:
        """Byte-pair mask: a letter, then punctuation that is not used in any special token."""
        letters = _byte_mask(string.ascii_letters.encode())
        punct = _byte_mask(string.punctuation.encode())
        return np.outer(
            letters, punct & ~_byte_mask(b"".join(self._special_tokens.values()))
        ).ravel()

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """The decoded length in bytes of each token id."""
        lengths = np.zeros(self.size, np.int64)
        for token, token_id in self._library.get_vocab().items():
            lengths[token_id] = len(self._special_tokens.get(token_id, token))
        return lengths

    @cached_property
    def _spellings(self) -> pa.Array | None:
        """The id-to-bytes lookup table, or None unless the tokenizer decodes at the byte level."""
        spec = json.loads(self.definition)
        if (
            not _is_plain_byte_level(spec)
            or (spec["decoder"] or {}).get("type") != "ByteLevel"
        ):
            return None
        id_to_bytes = {
            token_id: token.translate(_NON_PRINTABLE_BYTES).encode("latin-1")
            for token, token_id in spec["model"]["vocab"].items()
            if token_id not in self._special_tokens
        } | self._special_tokens
        return pa.array(
            [id_to_bytes.get(i, b"") for i in range(self.size)], pa.large_binary()
        )

    def _may_cut(self, data: np.ndarray) -> np.ndarray:
        pairs = byte_pairs(data)
        is_boundary = self._closes_word[pairs]
        is_boundary[:-1] |= self._opens_word[pairs[1:]]
        return is_boundary

    def _ask_library(self, text: bytes) -> bytes:
        (encoding,) = self._library.encode_batch_fast(
            [text.decode()], add_special_tokens=False
        )
        return array("i", encoding.ids).tobytes()

    def _encode_together(self, words: list[bytes]) -> list[bytes]:
        """Encode words, batching those whose leading whitespace makes them safe to concatenate."""
        is_start = self._opens_word.tobytes()
        batch = [
            word for word in words if len(word) > 1 and is_start[word[0] << 8 | word[1]]
        ]
        packed = self._ask_library(b"".join(batch))
        token_ends = np.cumsum(self._token_bytes[np.frombuffer(packed, np.int32)])
        word_ends = np.cumsum([0, *map(len, batch)])
        offsets = (token_ends.searchsorted(word_ends, "right") * ID_BYTES).tolist()
        encoded = {
            word: packed[start:end]
            for word, start, end in zip(batch, offsets, offsets[1:])
        }
        return [encoded.get(word) or self._ask_library(word) for word in words]


def _is_plain_byte_level(spec: dict) -> bool:
    pre_tokenizer = spec["pre_tokenizer"] or {}
    model = spec["model"]
    return (
        spec["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and not any(
            any(map(token.get, ("lstrip", "rstrip", "single_word")))
            or any(map(str.isspace, token["content"]))
            for token in spec["added_tokens"]
        )
    )
