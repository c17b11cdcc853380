"""Exact substring deduplication using suffix arrays over shards of the corpus.

A byte is removed if it lies in a window of ``min_bytes`` bytes that also occurs earlier: in a
document with a smaller id, or at a lower offset in the same document. Windows never span documents
and are compared on the original input, so the first occurrence of every passage is kept.

The corpus is sharded by content rather than by document, so identical windows always land in the
same shard and no cross-shard comparison is needed:

1. Assign each window an anchor (see ``anchors``). Only windows whose anchor occurs more than once
   are *candidates*. This step shuffles hashes and positions, but no text.
2. Extract candidates that share an anchor as a *segment*. Segments are deduplicated before and
   during the shuffle, keeping the earliest, so a passage costs the same however often it occurs.
3. Replace hot anchors (those with too many segments) with longer ones until every group is small.
4. Pack whole groups into shards. Build each shard's suffix array by induced sorting and use its
   longest common prefix (LCP) array to find first occurrences. All other candidates are duplicates.

Hashes are only used to group windows; equality is always checked on the bytes themselves.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    greatest,
    least,
    length,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from costlake.llm.anchors import AnchorSelector, WindowRuns
from costlake.llm.documents import (
    DOC_KEY,
    Batches,
    as_text,
    with_doc_key,
    doc_key_columns,
    map_batches,
    make_row_udf,
    checkpoint_step,
    text_bytes,
)
from costlake.llm.induced_sort import permuted_lcp, suffix_array
from costlake.session import get_shuffle_partitions
from costlake.storage import release

_RUN_SCHEMA = "doc long, variant int, start int, end int"
_REGION_SCHEMA = "doc long, variant int, start int, bytes binary"
_SEGMENT_SCHEMA = (
    "doc long, variant int, start int, anchor long, lead int, bytes binary"
)
_REMOVAL_SCHEMA = "spans array<struct<start: int, end: int>>, kept binary"
_SPLIT_WAYS = 4


@dataclass(frozen=True)
class SubstringDeduplicator:
    """Finds and removes duplicate substrings, keeping the first occurrence.

    Null text is treated as empty, and texts shorter than a window are unchanged. Documents with a
    null id sort last. Different texts with the same id are ordered by hash. Rows with the same id
    and text count as one document: they aren't deduplicated against each other, and each gets that
    document's result.

    Attributes:
        min_bytes: Minimum length of a duplicate to remove, in UTF-8 bytes.
        shard_bytes: Approximate text size per suffix array. A task holds one shard at a time and
            uses about 60 bytes of memory per byte of text.
        max_group: Maximum number of distinct segments per anchor before the group is split.

    Only ``min_bytes`` affects the result.
    """

    min_bytes: int = 100
    shard_bytes: int = 1 << 20
    max_group: int = 4096

    def __post_init__(self):
        if min(self.min_bytes, self.shard_bytes, self.max_group) < 1:
            raise ValueError("min_bytes, shard_bytes and max_group must be positive")

    def report(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_bytes``, the maximal removed ``spans`` and ``kept`` bytes per row.

        Spans are half-open byte ranges and may begin or end inside a multi-byte character.
        """
        texts_df = docs.select(
            "doc_id", *doc_key_columns(), text_bytes().alias("bytes")
        )
        removal = make_row_udf(self._cut_bytes, _REMOVAL_SCHEMA)("bytes", "edges")
        return (
            texts_df.join(self._repeated_windows(docs), DOC_KEY, "left")
            .select(
                "doc_id",
                length("bytes").cast("long").alias("n_bytes"),
                removal.alias("cut"),
            )
            .select("doc_id", "n_bytes", "cut.*")
        )

    def remove(self, docs: DataFrame) -> DataFrame:
        """Remove duplicate substrings from ``text`` and drop documents that become empty.

        Partially covered characters are removed entirely, so the text remains valid UTF-8.
        """
        is_unchanged = col("edges").isNull()
        remove_udf = make_row_udf(self._cut_text, "string")
        remaining_text = remove_udf(
            when(~is_unchanged, text_bytes("row.text")), "edges"
        )
        # explode() blocks filter pushdown, which would evaluate the UDF a second time.
        return (
            with_doc_key(docs)
            .join(self._repeated_windows(docs), DOC_KEY, "left")
            .withColumn("rest", explode(array(remaining_text)))
            .filter(is_unchanged | (col("rest") != ""))
            .select(
                col("row").withField("text", coalesce("rest", "row.text")).alias("row")
            )
            .select("row.*")
        )

    def _repeated_windows(self, docs: DataFrame) -> DataFrame:
        """Return sorted boundaries (``edges``) of duplicate window runs per affected document."""
        texts_df = docs.select(*doc_key_columns(), text_bytes().alias("bytes"))
        candidates_df = checkpoint_step(self._candidates(texts_df), "repeat-candidates")
        # Checkpoint the regions to free the shuffled texts before the segments are materialised.
        extracted_df = map_batches(
            texts_df.join(candidates_df, DOC_KEY), self._cut_regions, _REGION_SCHEMA
        )
        regions_df = checkpoint_step(extracted_df, "repeat-regions")
        segments_df, checkpoints = self._small_groups(
            _map_sorted_batches(regions_df, self._cut_segments, _SEGMENT_SCHEMA)
        )
        release(regions_df)
        shards_df = segments_df.repartition(
            get_shuffle_partitions(docs.sparkSession), "anchor"
        )
        first_runs_df = map_batches(
            shards_df.sortWithinPartitions("anchor"), self._first_windows, _RUN_SCHEMA
        )
        boundaries = _symmetric_difference(col("edges"), coalesce("firsts", array()))
        duplicates_df = checkpoint_step(
            candidates_df.join(
                _run_boundaries(first_runs_df, "firsts"), DOC_KEY, "left"
            )
            .select(*DOC_KEY, boundaries.alias("edges"))
            .filter(size("edges") > 0),
            "repeats",
        )
        release(candidates_df, *checkpoints)
        return duplicates_df

    def _candidates(self, texts_df: DataFrame) -> DataFrame:
        runs_df = _map_sorted_batches(
            texts_df, self._anchor_runs, f"{_RUN_SCHEMA}, anchor long, known boolean"
        )
        is_shared = count("*").over(Window.partitionBy("anchor")) > 1
        return _run_boundaries(
            runs_df.withColumn("shared", is_shared).filter("known OR shared"), "edges"
        )

    def _anchor_runs(self, batches: Batches) -> Batches:
        """Yield window runs, flagged as ``known`` candidates if their anchor recurs in the batch.

        Only one run per batch and anchor keeps the original anchor. The rest are already known
        candidates, so their keys are salted to stop a frequent anchor from skewing one partition.
        """
        for batch in batches:
            blocks = AnchorSelector(self.min_bytes).runs(batch["bytes"].to_pylist())
            if not (merged := [_merge_periodic_runs(block) for block in blocks]):
                continue
            runs = WindowRuns(*map(np.concatenate, zip(*merged)))
            _, first_indices, counts = np.unique(
                runs.anchor, return_index=True, return_counts=True
            )
            salted_anchors = runs.anchor + np.arange(len(runs.anchor))
            salted_anchors[first_indices] = runs.anchor[first_indices]
            is_known = np.ones(len(salted_anchors), bool)
            is_known[first_indices] = counts > 1
            columns = {
                "start": runs.start.astype(np.int32),
                "end": runs.end.astype(np.int32),
            }
            yield _rows_of(
                batch, runs.text, **columns, anchor=salted_anchors, known=is_known
            )

    def _cut_regions(self, batches: Batches) -> Batches:
        """Extract the bytes covered by each contiguous range of candidate windows."""
        for batch in batches:
            rows, starts, regions = [], [], []
            for row, (text, boundaries) in enumerate(
                zip(batch["bytes"], batch["edges"].to_pylist())
            ):
                data = text.as_py()
                for start, end in _pairs(boundaries):
                    rows.append(row)
                    starts.append(start)
                    regions.append(data[start : end + self.min_bytes - 1])
            columns = {
                "start": np.int32(starts),
                "bytes": pa.array(regions, pa.binary()),
            }
            yield _rows_of(batch, np.intp(rows), **columns)

    def _cut_segments(self, batches: Batches) -> Batches:
        """Split regions into segments, deduplicating within each block."""
        overlap = self.min_bytes - 1
        for batch in batches:
            regions = batch["bytes"].to_pylist()
            offsets = batch["start"].to_numpy()
            for runs in AnchorSelector(self.min_bytes).runs(regions):
                first_seen: dict[bytes, int] = {}
                positions = zip(
                    runs.text.tolist(), runs.start.tolist(), runs.end.tolist()
                )
                for index, (region, start, end) in enumerate(positions):
                    first_seen.setdefault(regions[region][start : end + overlap], index)
                first_indices = np.fromiter(first_seen.values(), np.intp)
                yield _rows_of(
                    batch,
                    runs.text[first_indices],
                    start=(offsets[runs.text] + runs.start)[first_indices].astype(
                        np.int32
                    ),
                    anchor=runs.anchor[first_indices],
                    lead=runs.lead[first_indices].astype(np.int32),
                    bytes=pa.array(list(first_seen), pa.binary()),
                )

    def _small_groups(
        self, segments_df: DataFrame
    ) -> tuple[DataFrame, list[DataFrame]]:
        """Return distinct segments (at most ``max_group`` per anchor) and their checkpoints."""
        n_offsets = AnchorSelector(self.min_bytes).choices
        small_group_dfs, checkpoints = [], []
        while True:
            distinct_df = checkpoint_step(
                _deduplicate_segments(segments_df), "repeat-segments"
            )
            # With only one possible offset, an anchor covers its whole window and cannot be hot.
            is_hot = (col("count") > self.max_group) & lit(n_offsets > 1)
            hot_anchors_df = checkpoint_step(
                distinct_df.groupBy("anchor").count().filter(is_hot).select("anchor"),
                "hot-anchors",
            )
            checkpoints += [distinct_df, hot_anchors_df]
            if hot_anchors_df.isEmpty():
                return (
                    reduce(DataFrame.unionByName, small_group_dfs, distinct_df),
                    checkpoints,
                )
            small_group_dfs.append(
                distinct_df.join(hot_anchors_df, "anchor", "left_anti")
            )
            n_offsets = max(1, n_offsets // _SPLIT_WAYS)
            hot_segments_df = distinct_df.join(hot_anchors_df, "anchor", "left_semi")
            segments_df = self._lengthen_anchors(hot_segments_df, n_offsets)

    def _lengthen_anchors(self, segments_df: DataFrame, n_offsets: int) -> DataFrame:
        """Split segments by grouping windows into anchor offset buckets of width ``n_offsets``.

        Windows in a bucket have more bytes in common, and these become the new anchor. The offset
        depends only on a window's content, so identical windows stay in the same group.
        """
        lead, bucket_start = col("lead"), col("low")
        last_lead = lead - (length("bytes") - self.min_bytes)
        bucket_starts = sequence(
            last_lead - last_lead % n_offsets, lead, lit(n_offsets)
        )
        first = lead - least(lead, bucket_start + n_offsets - 1)
        last = lead - greatest(last_lead, bucket_start)
        common_bytes = substring(
            "bytes", lead - bucket_start + 1, self.min_bytes - n_offsets + 1
        )
        return segments_df.withColumn("low", explode(bucket_starts)).select(
            *DOC_KEY,
            (col("start") + first).alias("start"),
            xxhash64(common_bytes).alias("anchor"),
            (lead - bucket_start - first).alias("lead"),
            substring("bytes", first + 1, last - first + self.min_bytes).alias("bytes"),
        )

    def _shards(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        """Rebatch anchor-sorted segments into shards without splitting an anchor group."""
        pending = []
        for batch in batches:
            buffer = pa.concat_batches([*pending, batch])
            while buffer.num_rows:
                anchors = buffer["anchor"].to_numpy()
                cumulative_bytes = np.cumsum(
                    pc.binary_length(buffer["bytes"]).to_numpy()
                )
                last_index = min(
                    cumulative_bytes.searchsorted(self.shard_bytes), len(anchors) - 1
                )
                split_index = anchors.searchsorted(anchors[last_index], "right")
                if split_index == len(anchors):
                    break
                yield buffer.slice(0, split_index)
                buffer = buffer.slice(split_index)
            pending = [buffer] if buffer.num_rows else []
        yield from pending

    def _first_windows(self, batches: Batches) -> Batches:
        """Yield the runs of windows that are first occurrences within their shard."""
        for shard in self._shards(batches):
            shard = shard.sort_by([(name, "ascending") for name in (*DOC_KEY, "start")])
            text = np.frombuffer(b"".join(shard["bytes"].to_pylist()), np.uint8)
            lengths = pc.binary_length(shard["bytes"]).to_numpy()
            ends = np.cumsum(lengths)
            is_window_start = np.repeat(ends - self.min_bytes, lengths) >= np.arange(
                len(text)
            )

            suffixes = suffix_array(text)
            group_ids = np.cumsum(
                (permuted_lcp(text, suffixes) < self.min_bytes)[suffixes]
            )
            ranks = np.flatnonzero(is_window_start[suffixes])
            group_starts = np.flatnonzero(np.diff(group_ids[ranks], prepend=-1))
            first_offsets = np.sort(np.minimum.reduceat(suffixes[ranks], group_starts))

            segment_ids = ends.searchsorted(first_offsets, "right")
            run_starts = np.flatnonzero(
                np.diff(first_offsets + segment_ids, prepend=-2) != 1
            )
            shift = shard["start"].to_numpy() - (ends - lengths)
            start = (first_offsets[run_starts] + shift[segment_ids[run_starts]]).astype(
                np.int32
            )
            end = start + np.diff(run_starts, append=len(first_offsets)).astype(
                np.int32
            )
            yield _rows_of(shard, segment_ids[run_starts], start=start, end=end)

    def _spans(self, boundaries: list[int]) -> list[tuple[int, int]]:
        """Merge window runs into the maximal byte ranges they cover."""
        spans = []
        for start, end in _pairs(boundaries):
            if spans and start <= spans[-1][1]:
                start = spans.pop()[0]
            spans.append((start, end + self.min_bytes - 1))
        return spans

    def _cut_bytes(
        self, data: bytes, boundaries: list[int] | None
    ) -> tuple[list, bytes]:
        spans = self._spans(boundaries or [])
        return spans, _remove_spans(data, spans)

    def _cut_text(self, data: bytes | None, boundaries: list[int] | None) -> str | None:
        if boundaries is None:
            return None

        def align_to_char(offset: int, step: int) -> int:
            while 0 < offset < len(data) and data[offset] & 0xC0 == 0x80:
                offset += step
            return offset

        spans = [
            (align_to_char(start, -1), align_to_char(end, 1))
            for start, end in self._spans(boundaries)
        ]
        return as_text(_remove_spans(data, spans))


def _map_sorted_batches(df: DataFrame, func, schema: str) -> DataFrame:
    """Sort each partition before mapping its batches, so task retries are deterministic."""
    return map_batches(df.sortWithinPartitions(*df.drop("bytes").columns), func, schema)


def _rows_of(batch: pa.RecordBatch, rows: np.ndarray, **columns) -> pa.RecordBatch:
    """Build a batch from the document keys of the selected rows, followed by ``columns``."""
    return pa.record_batch({name: batch[name].take(rows) for name in DOC_KEY} | columns)


def _merge_periodic_runs(runs: WindowRuns) -> WindowRuns:
    """Merge adjacent same-anchor runs, keeping the first separate so the duplicate is detected."""
    matches_prev = np.zeros(len(runs.text) + 1, bool)
    matches_prev[1:-1] = (runs.anchor[1:] == runs.anchor[:-1]) & (
        runs.text[1:] == runs.text[:-1]
    )
    boundaries = np.flatnonzero(~(matches_prev & np.roll(matches_prev, 1)))
    merged = WindowRuns(*(column[boundaries[:-1]] for column in runs))
    return merged._replace(end=runs.end[boundaries[1:] - 1])


def _deduplicate_segments(segments_df: DataFrame) -> DataFrame:
    return (
        segments_df.groupBy("anchor", "lead", "bytes")
        .agg(F.min(struct(*DOC_KEY, "start")).alias("earliest"))
        .select("earliest.*", "anchor", "lead", "bytes")
    )


def _symmetric_difference(left: Column, right: Column) -> Column:
    return sort_array(concat(array_except(left, right), array_except(right, left)))


def _run_boundaries(runs_df: DataFrame, output_col: str) -> DataFrame:
    """Collect the sorted start and end offsets of each document's runs, merging adjacent runs."""
    boundaries = _symmetric_difference(collect_set("start"), collect_set("end"))
    return runs_df.groupBy(*DOC_KEY).agg(boundaries.alias(output_col))


def _pairs(boundaries: list[int]) -> Iterator[tuple[int, int]]:
    return zip(boundaries[::2], boundaries[1::2])


def _remove_spans(data: bytes, spans: list[tuple[int, int]]) -> bytes:
    boundaries = [0, *(offset for span in spans for offset in span), len(data)]
    return b"".join(data[start:end] for start, end in _pairs(boundaries))
