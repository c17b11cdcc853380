"""Chat formatting into prefix trees, so that turns shared by conversations are trained on once.

A turn is rendered as ``<|im_start|>role``, a newline, its text, ``<|im_end|>`` and a newline.
Roles and texts are escaped, so their content cannot be mistaken for a marker. The two markers are
single tokens, assigned the first two ids after the tokenizer's vocabulary.

Conversations that share a prefix of turns are merged into a tree with one node per turn. A tree
is one training sequence: its nodes' tokens in depth-first order. Each branch's position ids
continue from its parent, and a token may attend only to its node's ancestors and, causally, to its
own node. Every token therefore has the same context as in a standalone conversation.

Sorting by turn hashes puts conversations in depth-first order, so trees are built in a
streaming pass. A very common prefix is spread across tasks and repeated once per tree.
"""

import re
from collections.abc import Iterable, Iterator, Sized
from hashlib import sha256
from itertools import groupby
from operator import itemgetter
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, transform, when, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from costlake.llm.byte_bpe import TextTokenizer
from costlake.llm.conversations import TURN_OVERHEAD_BYTES, collect_turns
from costlake.llm.documents import Batches, as_text, map_batches
from costlake.llm.vocabularies import chunk_by_bytes
from costlake.session import get_shuffle_partitions

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

TREE_SCHEMA = """
    tree_id long,
    part long,
    token_ids array<int>,
    position_ids array<int>,
    loss_mask array<boolean>,
    nodes array<struct<
        parent: int, start: int, end: int, n_conversations: int,
        ancestors: array<struct<start: int, end: int>>
    >>,
    conversations array<struct<conv_id: long, last_node: int>>
"""
CONVERSATION_SCHEMA = """
    conv_id long, part long, tree_id long, turns array<struct<role: string, text: string>>,
    formatted string, loss_text string
"""
DIGEST_SCHEMA = """
    conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string,
    formatted_chars long
"""

_MARKER_OPENING = re.compile(r"<(\\*\|)")
_ESCAPED_OPENING = re.compile(r"<\\(\\*\|)")
_BYTES_PER_ELEMENT = 4

Turn = tuple[str, str]


def escape(text: str) -> str:
    r"""Escape every ``<|`` with a backslash, adding one more to already escaped sequences."""
    return _MARKER_OPENING.sub(r"<\\\1", text)


def unescape(text: str) -> str:
    return _ESCAPED_OPENING.sub(r"<\1", text)


def _escape_role(role: str) -> str:
    return escape(role.replace("%", "%25").replace("\n", "%0A"))


def _unescape_role(role: str) -> str:
    return unescape(role).replace("%0A", "\n").replace("%25", "%")


def _parse_turn(segment: str) -> Turn:
    role, text = segment.removesuffix(f"{TURN_END}\n").split("\n", 1)
    return _unescape_role(role), unescape(text)


class _Conversation(NamedTuple):
    conv_id: int | None
    part: int | None
    turns: list[Turn]

    @classmethod
    def from_row(cls, row: dict) -> "_Conversation":
        roles, texts = (map(as_text, row[name].as_py()) for name in ("role", "text"))
        return cls(row["conv_id"].as_py(), row["part"].as_py(), list(zip(roles, texts)))

    def size(self) -> int:
        return sum(
            len(role) + len(text) + TURN_OVERHEAD_BYTES for role, text in self.turns
        )


class ChatFormatter:
    """Encodes rows of ``conv_id``, ``turn``, ``role`` and ``text`` as trees, and decodes them.

    A null role or text is treated as empty. Rows are ordered by turn (nulls last), then by role and
    text. Duplicate rows are kept as repeated turns, and each row with a null ``conv_id`` is a
    separate conversation. Turns are never split or dropped.

    Args:
        tokenizer_file: A local ``tokenizer.json`` that decodes losslessly, as byte-level ones do.
        max_tree_tokens: Token limit per tree. A conversation that would exceed it starts a new one.
        max_tree_conversations: Conversation limit per tree, needed as duplicates add no tokens.
        max_conversation_bytes: Longer conversations are split at turn boundaries into parts of
            about this size. Each part is a separate tree, with its own positions and attention.
        trained_role: The role to train on. The loss mask covers only the text of its turns.
    """

    def __init__(
        self,
        spark: SparkSession,
        tokenizer_file: str | Path,
        *,
        max_tree_tokens: int = 16_384,
        max_tree_conversations: int = 1024,
        max_conversation_bytes: int = 2 << 20,
        trained_role: str = "assistant",
    ):
        if max_conversation_bytes < 1:
            raise ValueError("max_conversation_bytes must be positive")
        self._tokenizer = spark.sparkContext.broadcast(
            TextTokenizer.from_file(tokenizer_file)
        )
        self._max_tokens = max_tree_tokens
        self._max_conversations = max_tree_conversations
        self._max_bytes = max_conversation_bytes
        self._trained_role = trained_role

    def trees(self, turns_df: DataFrame) -> DataFrame:
        """Build one ``TREE_SCHEMA`` row per tree, identified by its first conversation's id.

        Ranges are half-open. A node's ``n_conversations`` is the weight that makes its loss equal
        to that of separate conversations. ``part`` orders the trees of a split conversation, and
        is null otherwise.
        """
        turn_hashes = transform(
            "turns", lambda turn: xxhash64(turn["role"], turn["text"])
        )
        part_hash = array(xxhash64("conv_id", "part"))
        sorted_df = (
            collect_turns(turns_df, self._max_bytes)
            .withColumn(
                "path", when(col("part").isNull(), turn_hashes).otherwise(part_hash)
            )
            .repartitionByRange(
                get_shuffle_partitions(turns_df.sparkSession), "path", "conv_id"
            )
            .sortWithinPartitions("path", "conv_id")
            .select("conv_id", "part", "turns.role", "turns.text")
        )
        return _map_rows(sorted_df, self._grow_trees, TREE_SCHEMA)

    def read_back(self, trees_df: DataFrame) -> DataFrame:
        """Decode a ``CONVERSATION_SCHEMA`` row per conversation or part from its attended turns."""
        return _map_rows(
            trees_df.drop("position_ids"), self._read_trees, CONVERSATION_SCHEMA
        )

    def digests(self, trees_df: DataFrame) -> DataFrame:
        """Compute a ``DIGEST_SCHEMA`` row per stored conversation, to reconcile with its source.

        ``turns_sha256`` covers each turn's role and text, both followed by a newline, and
        ``loss_sha256`` the unescaped text under the loss mask. SHA-256 is sequential, so the parts
        of a split conversation stream through one task, which holds only a few at a time.
        """

        def digest_unsplit(rows: Iterable[dict]) -> Iterator[dict]:
            return (
                _digest_conversation(conv["conv_id"], [conv])
                for conv in self._read_trees(rows)
            )

        def digest_split(rows: Iterable[dict]) -> Iterator[dict]:
            conversations = groupby(self._read_trees(rows), itemgetter("conv_id"))
            return (
                _digest_conversation(conv_id, parts) for conv_id, parts in conversations
            )

        trees_df = trees_df.drop("position_ids")
        split_df = trees_df.where("part IS NOT NULL").repartition("tree_id")
        return _map_rows(
            trees_df.where("part IS NULL"), digest_unsplit, DIGEST_SCHEMA
        ).union(
            _map_rows(
                split_df.sortWithinPartitions("tree_id", "part"),
                digest_split,
                DIGEST_SCHEMA,
            )
        )

    def _grow_trees(self, conversations: Iterator[dict]) -> Iterator[dict]:
        tree = _Tree()
        for (conv_id, part, turns), encoded in self._encoded(conversations):
            prefix_len = (
                tree.shared_turns(turns) if part is None and tree.part is None else 0
            )
            n_new_tokens = sum(len(ids) for ids, _ in encoded[prefix_len:])
            overflows = n_new_tokens > 0 and tree.size + n_new_tokens > self._max_tokens
            if (
                not prefix_len
                or overflows
                or len(tree.conversations) >= self._max_conversations
            ):
                yield from tree.as_rows()
                tree = _Tree(part)
            tree.add(conv_id, turns, encoded)
        yield from tree.as_rows()

    def _encoded(self, rows: Iterator[dict]) -> Iterator[tuple[_Conversation, list]]:
        """Yield each conversation with its encoded turns, tokenizing adjacent rows in batches."""
        for batch in chunk_by_bytes(
            map(_Conversation.from_row, rows), _Conversation.size
        ):
            distinct_turns = list(
                dict.fromkeys(turn for conv in batch for turn in conv.turns)
            )
            encoded = dict(zip(distinct_turns, self._encode(distinct_turns)))
            for conv in batch:
                yield conv, [encoded[turn] for turn in conv.turns]

    def _encode(self, turns: list[Turn]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return each turn's ids and loss mask. Texts are encoded separately to align the mask."""
        tokenizer = self._tokenizer.value
        parts = [
            part
            for role, text in turns
            for part in (f"{_escape_role(role)}\n", escape(text))
        ]
        newline, *ids = tokenizer.encode([part.encode() for part in ("\n", *parts)])
        start_marker, end_marker = np.int32([[tokenizer.size], [tokenizer.size + 1]])
        encoded = []
        for (role, _), header, body in zip(turns, ids[::2], ids[1::2]):
            tokens = np.concatenate([start_marker, header, body, end_marker, newline])
            mask = np.zeros(len(tokens), bool)
            mask[1 + len(header) :][: len(body)] = role == self._trained_role
            encoded.append((tokens, mask))
        return encoded

    def _read_trees(self, trees: Iterable[dict]) -> Iterator[dict]:
        for tree in trees:
            tokens, mask = (
                np.asarray(tree[name].values) for name in ("token_ids", "loss_mask")
            )
            tree_key = {name: tree[name].as_py() for name in ("tree_id", "part")}
            for conversation in tree["conversations"].as_py():
                spans = _attention_ranges(
                    _read_node(tree["nodes"][conversation["last_node"]])
                )
                attended = (
                    np.concatenate([arr[a:b] for a, b in spans])
                    for arr in (tokens, mask)
                )
                yield tree_key | {"conv_id": conversation["conv_id"]} | self._decode(
                    *attended
                )

    def _decode(self, tokens: np.ndarray, mask: np.ndarray) -> dict:
        tokenizer = self._tokenizer.value
        markers = {tokenizer.size: TURN_START, tokenizer.size + 1: TURN_END}
        is_marker = tokens >= tokenizer.size
        run_keys = np.where(is_marker, tokens, mask)
        starts = [0, *((run_keys[1:] != run_keys[:-1]).nonzero()[0] + 1).tolist()]
        decoded = tokenizer.decode_runs(np.where(is_marker, 0, tokens), starts)
        texts = list(map(markers.get, tokens[starts].tolist(), decoded))
        formatted = "".join(texts)
        turns = [_parse_turn(turn) for turn in formatted.split(TURN_START)[1:]]
        loss_texts = (
            unescape(text) for text, start in zip(texts, starts) if mask[start]
        )
        return {
            "turns": turns,
            "formatted": formatted,
            "loss_text": "".join(loss_texts),
        }


class _Tree:
    """A prefix tree built in depth-first order, so only its latest branch can be extended."""

    def __init__(self, part: int | None = None):
        self.part = part
        self.size = 0
        self.conversations: list[tuple[int | None, int]] = []
        self._nodes: list[dict] = []
        self._branch: list[tuple[Turn, int]] = []
        self._columns = {"token_ids": [], "position_ids": [], "loss_mask": []}

    def shared_turns(self, turns: list[Turn]) -> int:
        count = 0
        while (
            count < min(len(turns), len(self._branch))
            and turns[count] == self._branch[count][0]
        ):
            count += 1
        return count

    def add(self, conv_id: int | None, turns: list[Turn], encoded: list[tuple]) -> None:
        """Add a conversation, creating a node for each turn after the shared prefix."""
        prefix_len = self.shared_turns(turns)
        del self._branch[prefix_len:]
        for turn, (tokens, mask) in zip(turns[prefix_len:], encoded[prefix_len:]):
            parent = self._branch[-1][1] if self._branch else None
            ancestors = [] if parent is None else _attention_ranges(self._nodes[parent])
            position = sum(end - start for start, end in ancestors)
            positions = np.arange(position, position + len(tokens), dtype=np.int32)
            for column, values in zip(
                self._columns.values(), (tokens, positions, mask)
            ):
                column.append(values)
            node = {
                "parent": parent,
                "start": self.size,
                "end": self.size + len(tokens),
            }
            self._branch.append((turn, len(self._nodes)))
            self._nodes.append(node | {"ancestors": ancestors, "n_conversations": 0})
            self.size += len(tokens)
        for _, node in self._branch:
            self._nodes[node]["n_conversations"] += 1
        self.conversations.append((conv_id, self._branch[-1][1]))

    def as_rows(self) -> Iterator[dict]:
        """Yield the tree as a ``TREE_SCHEMA`` row, or nothing if it is empty."""
        if self.conversations:
            yield {
                name: np.concatenate(chunks) for name, chunks in self._columns.items()
            } | {
                "tree_id": self.conversations[0][0],
                "part": self.part,
                "nodes": self._nodes,
                "conversations": self.conversations,
            }


def _read_node(node: pa.StructScalar) -> dict:
    """Read the token ranges of a stored node and its ancestors."""
    ancestors = [
        (span["start"].as_py(), span["end"].as_py()) for span in node["ancestors"]
    ]
    return {
        "start": node["start"].as_py(),
        "end": node["end"].as_py(),
        "ancestors": ancestors,
    }


def _attention_ranges(node: dict) -> list[tuple[int, int]]:
    """Return the token ranges of a node and its ancestors, merging adjacent ranges."""
    *preceding, (start, end) = node["ancestors"] or [(node["start"], node["start"])]
    if end == node["start"]:
        return [*preceding, (start, node["end"])]
    return [*preceding, (start, end), (node["start"], node["end"])]


def _digest_conversation(conv_id: int | None, parts: Iterable[dict]) -> dict:
    """Build a ``DIGEST_SCHEMA`` row from a conversation's ordered ``CONVERSATION_SCHEMA`` rows."""
    turns_hash, loss_hash = sha256(), sha256()
    row = {"conv_id": conv_id, "n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
    for part in parts:
        turns_hash.update(
            "".join(f"{role}\n{text}\n" for role, text in part["turns"]).encode()
        )
        loss_hash.update(part["loss_text"].encode())
        row["n_turns"] += len(part["turns"])
        row["loss_chars"] += len(part["loss_text"])
        row["formatted_chars"] += len(part["formatted"])
    return row | {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }


def _estimate_row_bytes(row: dict) -> int:
    return _BYTES_PER_ELEMENT * sum(
        len(val) for val in row.values() if isinstance(val, Sized)
    )


def _map_rows(df: DataFrame, func, output_schema: str) -> DataFrame:
    """Stream each partition through a generator that maps rows of Arrow scalars to Python rows."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(output_schema))

    def map_partition(batches: Batches) -> Batches:
        results = func(
            dict(zip(batch.column_names, row))
            for batch in batches
            for row in zip(*batch.columns)
        )
        for chunk in chunk_by_bytes(results, _estimate_row_bytes):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    return map_batches(df, map_partition, output_schema)
