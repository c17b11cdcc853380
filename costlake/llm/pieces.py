"""SentencePiece encoding and decoding for byte-pair encoding (BPE) vocabularies.

Each word is first split into characters. A priority queue holds every adjacent symbol pair that
forms a vocabulary piece, ordered by highest score with ties broken by leftmost position, and pairs
are merged until the queue is empty. Texts are split into words only at boundaries that no piece can
span, so words can be encoded independently and cached. Every batch is validated against the
``sentencepiece`` library, which also handles model loading, normalisation and decoding.
"""

from array import array
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property
from heapq import heapify, heappop, heappush
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from costlake.llm.documents import (
    Batches,
    as_text,
    make_batch_udf,
    map_batches,
    text_bytes,
)
from costlake.llm.vocabularies import (
    SplitRule,
    WordEncoder,
    byte_pairs,
    unpack_id_lists,
    split_words,
    chunk_texts,
)

# SentencePiece's whitespace marker, used in pieces and normalised text.
SPACE = "\N{LOWER ONE EIGHTH BLOCK}"


class EncodingMismatch(RuntimeError):
    """Raised when token ids differ from the library's, meaning the model is not plain BPE."""


class SentencePieceCodec:
    """Column functions that encode and decode text with a SentencePiece model.

    Each row is encoded independently, without truncation or sampling. Null text is encoded as an
    empty string, and null ids decode to an empty string. Special token strings such as ``</s>`` in
    the input are treated as ordinary text.

    Args:
        model_file: Local model path. The model is broadcast, so executors don't need the file.
        add_start: Whether to prepend the BOS token id to each text.
        add_end: Whether to append the EOS token id to each text.
        check_whole_texts: Whether to also validate every full text against the library, which
            doubles the cost. By default, each word is validated only when it is first encoded.
    """

    def __init__(
        self,
        spark: SparkSession,
        model_file: str | Path,
        *,
        add_start: bool = False,
        add_end: bool = True,
        check_whole_texts: bool = False,
    ):
        model = SentencePieceModel(
            Path(model_file).read_bytes(), add_start, add_end, check_whole_texts
        )
        self._model = spark.sparkContext.broadcast(model)

    def encode(self, text: str = "text") -> Column:
        """Encode a text column as arrays of token ids."""
        encode_udf = make_batch_udf(
            lambda texts: self._model.value.encode(texts), "array<int>"
        )
        return encode_udf(text_bytes(text))

    def decode(self, ids: str = "ids") -> Column:
        """Decode a column of token id arrays to text."""
        return make_batch_udf(
            lambda id_lists: self._model.value.decode(id_lists), "string"
        )(ids)

    def encode_documents(self, docs: DataFrame, *, decode: bool = False) -> DataFrame:
        """Return ``doc_id``, ``ids``, ``n_tokens`` and optionally the ``decoded`` text per row.

        Tasks emit results a few megabytes at a time, so this uses less memory than ``encode``.
        """

        def encode_batches(batches: Batches) -> Batches:
            model = self._model.value
            for batch in batches:
                doc_ids = batch["doc_id"]
                for texts in chunk_texts(batch["bytes"]):
                    ids = model.encode(pa.array(texts, pa.binary()))
                    chunk_doc_ids = doc_ids[: len(ids)]
                    doc_ids = doc_ids[len(ids) :]
                    decoded = {"decoded": model.decode(ids)} if decode else {}
                    yield pa.record_batch(
                        {"doc_id": chunk_doc_ids, "ids": ids, **decoded}
                    )

        texts_df = docs.select(col("doc_id").cast("long"), text_bytes().alias("bytes"))
        schema = "doc_id long, ids array<int>" + (", decoded string" if decode else "")
        encoded_df = map_batches(texts_df, encode_batches, schema)
        return encoded_df.withColumn("n_tokens", F.size("ids").cast("long"))


def merge_by_score(word: str, priorities: dict[str, float]) -> list[str]:
    """Split a word into BPE pieces. ``priorities`` maps each piece to its negated score."""
    size, get_priority = len(word), priorities.get
    # An active symbol is word[start:ends[start]]; starts[end] maps its end back to its start.
    ends = list(range(1, size + 2))
    starts = list(range(-1, size))
    heap = [
        (priority, start, start + 1, start + 2)
        for start in range(size - 1)
        if (priority := get_priority(word[start : start + 2])) is not None
    ]
    heapify(heap)
    while heap:
        _, start, middle, end = heappop(heap)
        if ends[start] != middle or ends[middle] != end:
            continue
        ends[start], ends[middle], starts[end] = end, 0, start
        if start and (priority := get_priority(word[starts[start] : end])) is not None:
            heappush(heap, (priority, starts[start], start, end))
        if (
            end < size
            and (priority := get_priority(word[start : ends[end]])) is not None
        ):
            heappush(heap, (priority, start, end, ends[end]))
    return [word[start:end] for start, end in zip(range(size), ends) if end]


@dataclass
class SentencePieceModel:
    """Encodes and decodes Arrow batches. Lookup tables are built lazily and cached per worker."""

    serialized: bytes
    add_start: bool = False
    add_end: bool = True
    check_whole_texts: bool = False

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode an array of UTF-8 texts as token id lists."""
        bos = array("i", [self._library.bos_id()] * self.add_start).tobytes()
        eos = array("i", [self._library.eos_id()] * self.add_end).tobytes()
        chunks = map(self._encode_texts, chunk_texts(texts))
        return unpack_id_lists(
            bos + ids.tobytes() + eos for chunk in chunks for ids in chunk
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode token id lists to text, treating null lists as empty and skipping null ids."""
        rows = (
            ids.values.drop_null().to_numpy().tolist() if ids.is_valid else []
            for ids in id_lists
        )
        return pa.array(
            [self._library.decode(ids) if ids else "" for ids in rows], pa.string()
        )

    @cached_property
    def _library(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.serialized)

    @cached_property
    def _piece_ids(self) -> dict[str, int]:
        sp = self._library
        reserved_checks = (sp.is_control, sp.is_unknown, sp.is_byte, sp.is_unused)
        regular_ids = (
            i
            for i in range(sp.piece_size())
            if not any(check(i) for check in reserved_checks)
        )
        return {sp.id_to_piece(i).replace(SPACE, " "): i for i in regular_ids}

    @cached_property
    def _priorities(self) -> dict[str, float]:
        return {
            piece: -self._library.get_score(i) for piece, i in self._piece_ids.items()
        }

    @cached_property
    def _byte_ids(self) -> list[int]:
        """The token id of each byte, or the unknown id if the model has no byte fallback."""
        return [self._library.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]

    @cached_property
    def _may_cut(self) -> SplitRule:
        return build_split_rule(self._piece_ids)

    @cached_property
    def _words(self) -> WordEncoder:
        return WordEncoder(self._may_cut, self._encode_new_words)

    def _normalize(self, text: bytes) -> bytes:
        return self._library.normalize(as_text(text)).replace(SPACE, " ").encode()

    def _encode_texts(self, texts: list[bytes]) -> list[np.ndarray]:
        encoded = self._words.encode([self._normalize(text) for text in texts])
        encoded = [self._fuse_unknown(ids) for ids in encoded]
        if self.check_whole_texts:
            for text, ids in zip(texts, encoded):
                self._check(text, ids)
        return encoded

    def _encode_word(self, word: bytes) -> bytes:
        ids, piece_ids = array("i"), self._piece_ids
        for piece in merge_by_score(word.decode(), self._priorities):
            if piece in piece_ids:
                ids.append(piece_ids[piece])
            else:
                ids.extend(
                    self._byte_ids[byte] for byte in piece.replace(" ", SPACE).encode()
                )
        return ids.tobytes()

    def _encode_new_words(self, words: list[bytes]) -> list[bytes]:
        """Encode uncached words, validating a text built from them against the library."""
        probe_text = b"\n".join(words)
        probe_words = split_words([self._normalize(probe_text)], self._may_cut)[
            0
        ].to_pylist()
        ids_by_word = {word: self._encode_word(word) for word in {*words, *probe_words}}
        ids = np.frombuffer(
            b"".join(map(ids_by_word.__getitem__, probe_words)), np.int32
        )
        self._check(probe_text, self._fuse_unknown(ids))
        return [ids_by_word[word] for word in words]

    def _fuse_unknown(self, ids: np.ndarray) -> np.ndarray:
        """Collapse consecutive unknown ids into one if the model has no byte fallback."""
        if self._byte_ids[0] != self._library.unk_id():
            return ids
        is_unknown = ids == self._library.unk_id()
        return np.delete(ids, np.flatnonzero(is_unknown[1:] & is_unknown[:-1]))

    def _check(self, text: bytes, ids: np.ndarray) -> None:
        if self._library.encode(as_text(text)) != ids.tolist():
            raise EncodingMismatch(f"sentencepiece gives other ids for {text[:80]!r}")


def build_split_rule(pieces: Iterable[str]) -> SplitRule:
    """Build a rule that splits between characters unless a piece contains that byte pair."""
    allowed = np.ones((256, 256), bool)
    allowed[:, 0x80:0xC0] = False
    for piece in pieces:
        for left, right in pairwise(piece.encode()):
            allowed[left, right] = False
    return lambda data: allowed.ravel()[byte_pairs(data)]
