"""Detect benchmark contamination in documents with approximate substring matching.

A benchmark item matches a document if its word-level edit distance to some substring of the
document is at most k. When such an item is split into k + 1 pieces, at least one piece must match
exactly. An Aho-Corasick automaton searches for all pieces in one pass, and the window around each
hit is verified with Myers' bit-parallel edit distance (1999). No match within k edits is missed.

Documents are scanned without a shuffle. The benchmark is broadcast in size-limited blocks.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import repeat

import ahocorasick
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    inline_outer,
    length,
    lit,
    pmod,
    struct,
    xxhash64,
    zeroifnull,
)

from costlake.llm.documents import (
    DOC_KEY,
    as_text,
    normalize_text,
    with_doc_key,
    doc_key_columns,
    make_row_udf,
    checkpoint_step,
    text_bytes,
)
from costlake.storage import release

_MATCHES_SCHEMA = "array<struct<item_id: long, distance: int>>"
_NUM_BUCKETS = 1 << 16
_BYTES_PER_ITEM = 64
_OOV_WORD_ID = 0


@dataclass(frozen=True)
class Decontaminator:
    """Matches documents against a benchmark DataFrame with an integer ``item_id`` and ``text``.

    Matching ignores case, punctuation and whitespace. Null and empty texts never match, on either
    side. Benchmark items are deduplicated, an item with a null id still flags documents, and each
    document row is evaluated independently.

    Attributes:
        max_error_percent: Maximum edit distance as a percentage of an item's words, rounded down.
        min_item_words: Shorter items, such as "yes", are skipped because they match by chance.
        block_bytes: Target size of each broadcast block. A task needs about 20 times this much
            memory, and each additional block requires another scan of the documents.
    """

    max_error_percent: int = 20
    min_item_words: int = 4
    block_bytes: int = 16 << 20

    def __post_init__(self):
        if not 0 <= self.max_error_percent < 100 or self.min_item_words < 1:
            raise ValueError(
                "max_error_percent must be from 0 to 99 and min_item_words positive"
            )

    def matches(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``item_id`` and the minimum edit distance for each row-item match."""
        return self._matches(docs, benchmark).drop(*DOC_KEY)

    def report(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return each row's ``contaminated`` flag, matched item count and closest match."""
        best_match = F.min(struct("distance", "item_id")).alias("best")
        matches = self._matches(docs, benchmark).distinct()
        match_stats = matches.groupBy(*DOC_KEY).agg(
            count("*").alias("n_items"), best_match
        )
        return (
            docs.select("doc_id", *doc_key_columns())
            .join(match_stats, DOC_KEY, "left")
            .select(
                "doc_id",
                col("n_items").isNotNull().alias("contaminated"),
                zeroifnull("n_items").alias("n_items"),
                col("best.item_id").alias("closest_item"),
                "best.distance",
            )
        )

    def keep_clean(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return the documents that match no benchmark item."""
        matches = self._matches(docs, benchmark)
        return with_doc_key(docs).join(matches, DOC_KEY, "left_anti").select("row.*")

    def _matches(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        block_matches = [
            docs.select("doc_id", *doc_key_columns(), inline_outer(search_expr)).filter(
                "distance IS NOT NULL"
            )
            for search_expr in self._searches(benchmark)
        ]
        return checkpoint_step(reduce(DataFrame.union, block_matches), "contamination")

    def _searches(self, benchmark: DataFrame) -> list[Column]:
        """Build one expression per benchmark block that lists its matches in ``text``."""
        items = checkpoint_step(
            benchmark.select(col("item_id").cast("long"), text_bytes().alias("bytes"))
            .distinct()
            .withColumn(
                "bucket", pmod(xxhash64("item_id", "bytes"), lit(_NUM_BUCKETS))
            ),
            "benchmark",
        )
        bucket_sizes = (
            items.groupBy("bucket")
            .agg(F.sum(length("bytes") + _BYTES_PER_ITEM))
            .collect()
        )
        block_starts, block_size = [0], 0
        for bucket, bucket_size in sorted(bucket_sizes):
            if block_size and block_size + bucket_size > self.block_bytes:
                block_starts.append(bucket)
                block_size = 0
            block_size += bucket_size
        search_exprs = [
            self._search(items.filter(col("bucket").between(start, stop - 1)))
            for start, stop in zip(block_starts, [*block_starts[1:], _NUM_BUCKETS])
        ]
        release(items)
        return search_exprs

    def _search(self, block: DataFrame) -> Column:
        items = [(item.item_id, as_text(bytes(item.bytes))) for item in block.collect()]
        index = PieceIndex(items, self.max_error_percent, self.min_item_words)
        broadcast_index = block.sparkSession.sparkContext.broadcast(index)
        return make_row_udf(
            lambda data: broadcast_index.value.search(as_text(data)), _MATCHES_SCHEMA
        )(text_bytes())


@dataclass
class PieceIndex:
    """Search index over one benchmark block. Lookup tables are built lazily on the worker."""

    items: list[tuple[int | None, str]]
    max_error_percent: int
    min_item_words: int

    def search(self, text: str) -> list[tuple[int | None, int]]:
        """Return the id and minimum edit distance of every item that matches ``text``."""
        vocab, patterns, automaton = self._tables
        if not patterns:
            return []
        word_ids = tuple(
            map(vocab.get, normalize_text(text).split(), repeat(_OOV_WORD_ID))
        )
        starts_by_item = defaultdict(set)
        for end_in_text, pieces in automaton.iter(word_ids):
            for item_index, end_in_item in pieces:
                starts_by_item[item_index].add(end_in_text - end_in_item)
        matches = []
        unique_word_ids = set(word_ids) if starts_by_item else set()
        for item_index, starts in starts_by_item.items():
            item_id, pattern = patterns[item_index]
            max_edits = self._budget(pattern)
            # Common phrases hit many items, so prune early: each missing word costs an edit.
            if (
                len(pattern) - sum(map(unique_word_ids.__contains__, pattern))
                > max_edits
            ):
                continue
            windows = _merge_candidate_ranges(
                starts, max_edits, len(pattern) + max_edits
            )
            distance = min(
                substring_edit_distance(pattern, word_ids[start:end])
                for start, end in windows
            )
            if distance <= max_edits:
                matches.append((item_id, distance))
        return matches

    def _budget(self, pattern: Sequence[int]) -> int:
        return len(pattern) * self.max_error_percent // 100

    @cached_property
    def _tables(self) -> tuple[dict[bytes, int], list, ahocorasick.Automaton]:
        vocab, patterns = {}, []
        automaton = ahocorasick.Automaton(
            ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE
        )
        for item_id, text in self.items:
            if len(words := normalize_text(text).split()) < self.min_item_words:
                continue
            pattern = tuple(vocab.setdefault(word, len(vocab) + 1) for word in words)
            num_pieces = self._budget(pattern) + 1
            boundaries = [len(pattern) * i // num_pieces for i in range(num_pieces + 1)]
            for start, end in zip(boundaries, boundaries[1:]):
                if (piece := pattern[start:end]) not in automaton:
                    automaton.add_word(piece, [])
                automaton.get(piece).append((len(patterns), end - 1))
            patterns.append((item_id, pattern))
        automaton.make_automaton()
        return vocab, patterns, automaton


def _merge_candidate_ranges(
    starts: set[int], lookbehind: int, lookahead: int
) -> Iterator[tuple[int, int]]:
    """Yield the ranges around the candidate start positions, merging any that overlap."""
    first, *rest = sorted(starts)
    last = first
    for start in rest:
        if start - lookbehind > last + lookahead:
            yield max(first - lookbehind, 0), last + lookahead
            first = start
        last = start
    yield max(first - lookbehind, 0), last + lookahead


def substring_edit_distance(pattern: Sequence, text: Sequence) -> int:
    """Return the minimum edit distance between a non-empty pattern and any substring of ``text``.

    Bit i of ``vert_pos`` and ``vert_neg`` marks a vertical delta of +1 or -1 at row i of the current
    distance matrix column. Python's arbitrary-precision integers allow patterns of any length.
    """
    symbol_masks = defaultdict(int)
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] |= 1 << position
    full_mask = (1 << len(pattern)) - 1
    last_row_mask = 1 << (len(pattern) - 1)
    vert_pos, vert_neg = full_mask, 0
    min_distance = distance = len(pattern)
    for symbol in text:
        match_mask = symbol_masks.get(symbol, 0)
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        if horiz_pos & last_row_mask:
            distance += 1
        elif horiz_neg & last_row_mask:
            distance -= 1
            min_distance = min(min_distance, distance)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & full_mask
        vert_neg = horiz_pos << 1 & diag_zero & full_mask
    return min_distance
