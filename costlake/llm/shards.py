"""Sharded corpora, and resharding that minimizes data movement.

A shard is a sequence of Parquet files listed in the ``manifest`` table. Resharding solves a
minimum-cost flow from the current sizes to the new capacities. Each source shard keeps its leading
rows, and the rest are split into one contiguous *block* per target shard. Only files that overlap a
moving block are rewritten. The new manifest references all other files in place, so the source
folder must be retained, and it remains readable and unchanged.

A document's size is the byte length of its UTF-8 text (zero if null) plus one. Every row is kept
with all its columns, regardless of their names, including duplicate rows and rows with null ids.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    length,
    lit,
    pmod,
    replace,
    struct,
    url_decode,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from costlake.llm.documents import text_bytes
from costlake.llm.min_cost_flow import solve_min_cost_transfers
from costlake.session import (
    batched_listing_settings,
    create_local_df,
    get_shuffle_partitions,
)
from costlake.storage import list_folder

_SORT_COLUMNS = ("digest", "document.doc_id")
_TRANSFER_SCHEMA = "shard int, target int, start long, end long"


class ShardTransfer(NamedTuple):
    """The byte range [``start``, ``end``) of a source ``shard``, assigned to shard ``target``."""

    shard: int
    target: int
    start: int
    end: int


@dataclass(frozen=True)
class ShardedCorpus:
    """A folder with a shard manifest. Immutable once the manifest is written."""

    spark: SparkSession
    path: str

    @classmethod
    def create(cls, docs: DataFrame, path: str, num_shards: int) -> "ShardedCorpus":
        """Write documents to a new folder, sharded by a hash of their text."""
        if num_shards < 1:
            raise ValueError("there must be at least one shard")
        rows = docs.select(
            struct("*").alias("document"),
            (length(text_bytes()) + 1).cast("long").alias("size"),
            xxhash64(text_bytes()).alias("digest"),
        ).withColumn("shard", pmod("digest", lit(num_shards)).cast("int"))
        corpus = cls(docs.sparkSession, path)
        partitioned = rows.repartitionByRange(
            get_shuffle_partitions(corpus.spark), "shard", *_SORT_COLUMNS
        )
        return corpus._publish(corpus._write_files(partitioned))

    def manifest(self) -> DataFrame:
        """Return each ``file`` with its shard, row and byte counts, and offsets in the shard."""
        return self.spark.read.parquet(f"{self.path}/manifest")

    def sizes(self) -> list[int]:
        """Return the size of each shard in bytes, up to the last non-empty shard."""
        bytes_by_shard = dict(self.manifest().groupBy("shard").sum("n_bytes").collect())
        return [
            bytes_by_shard.get(shard, 0)
            for shard in range(max(bytes_by_shard, default=-1) + 1)
        ]

    def read(self, shard: int | None = None) -> DataFrame:
        """Read each ``document`` with its ``size``, ``shard`` and gapless per-shard ``slot``."""
        files = (
            self.manifest()
            if shard is None
            else self.manifest().filter(col("shard") == shard)
        )
        slot = col("first_slot") + col("row_index")
        return self._rows_of(files).select(
            "shard", slot.alias("slot"), "size", "document"
        )

    def even_capacities(self, num_shards: int) -> list[int]:
        """Return capacities that distribute this corpus evenly across ``num_shards`` shards."""
        base_capacity, remainder = divmod(sum(self.sizes()), num_shards)
        return [base_capacity + (shard < remainder) for shard in range(num_shards)]

    def plan(
        self, capacities: Sequence[int], costs: np.ndarray | None = None
    ) -> list[ShardTransfer]:
        """Plan how each shard is split into blocks, starting with the block that stays in place."""
        blocks = []
        for shard, bytes_by_target in enumerate(
            solve_min_cost_transfers(self.sizes(), capacities, costs)
        ):
            start = 0
            for target in sorted(
                np.flatnonzero(bytes_by_target).tolist(), key=lambda dest: dest != shard
            ):
                blocks.append(
                    ShardTransfer(
                        shard,
                        target,
                        start,
                        start := start + int(bytes_by_target[target]),
                    )
                )
        return blocks

    def reshard(
        self,
        path: str,
        capacities: Sequence[int],
        costs: np.ndarray | None = None,
        max_group_share: float = 0.02,
    ) -> "ShardedCorpus":
        """Reshard the corpus into the new folder ``path``, filling shards up to ``capacities``.

        Rows are never split: each is assigned to the block that contains its midpoint, so a shard
        can deviate from its capacity by half a row per block boundary. Duplicate texts in a file
        move together, unless their total size exceeds ``max_group_share`` of the mean capacity.
        """
        block_rows = [block._asdict() for block in self.plan(capacities, costs)]
        # Small enough to broadcast: there are at most a few blocks per shard.
        blocks = broadcast(
            create_local_df(
                self.spark, block_rows, StructType.fromDDL(_TRANSFER_SCHEMA)
            )
        )
        move_offsets = (
            blocks.filter("shard != target")
            .groupBy("shard")
            .agg(F.min("start").alias("stays"))
        )
        files = self.manifest().join(move_offsets, "shard", "left")
        needs_rewrite = coalesce(
            col("first_byte") + col("n_bytes") > col("stays"), lit(False)
        )

        midpoint = _midpoint_offset(max_group_share * sum(capacities) / len(capacities))
        reassigned_rows = (
            self._rows_of(files.filter(needs_rewrite))
            .withColumn("middle", midpoint)
            .join(blocks, "shard")
            .filter((col("middle") >= col("start")) & (col("middle") < col("end")))
            .select("document", "size", "digest", col("target").alias("shard"))
        )
        corpus = ShardedCorpus(self.spark, path)
        new_files = corpus._write_files(reassigned_rows)
        return corpus._publish(
            files.filter(~needs_rewrite).select(new_files.columns).union(new_files)
        )

    def _row_schema(self) -> StructType:
        return self.spark.read.parquet(f"{self.path}/schema").schema

    def _rows_of(self, files: DataFrame) -> DataFrame:
        """Read the given files and join each row to its file's manifest entry.

        Only the paths are collected to the driver, as they are when Spark plans any scan.
        """
        paths = [entry.file for entry in files.select("file").collect()]
        with batched_listing_settings(self.spark):
            reader = self.spark.read.schema(self._row_schema()).option(
                "recursiveFileLookup", True
            )
            rows = reader.parquet(*paths or [f"{self.path}/schema"])
        return rows.select("*", _source_file(), "_metadata.row_index").join(
            files, "file"
        )

    def _write_files(self, rows: DataFrame) -> DataFrame:
        """Write rows without repartitioning and return statistics for each output file."""
        if list_folder(self.spark, self.path):
            raise FileExistsError(f"{self.path} is not empty")
        create_local_df(self.spark, [], rows.drop("shard").schema).write.parquet(
            f"{self.path}/schema"
        )
        sorted_rows = rows.sortWithinPartitions("shard", *_SORT_COLUMNS)
        sorted_rows.write.partitionBy("shard").parquet(
            f"{self.path}/files", compression="zstd"
        )
        with batched_listing_settings(self.spark):
            written_rows = self.spark.read.schema(rows.schema).parquet(
                f"{self.path}/files"
            )
        return written_rows.groupBy("shard", _source_file()).agg(
            count("*").alias("n_rows"),
            F.sum("size").alias("n_bytes"),
            lit(None).cast("long").alias("first_slot"),
        )

    def _publish(self, files: DataFrame) -> "ShardedCorpus":
        """Write the manifest with per-shard offsets, ordering existing files before new ones."""
        shard_window = Window.partitionBy("shard").orderBy(
            col("first_slot").asc_nulls_last(), "file"
        )
        preceding_window = shard_window.rowsBetween(Window.unboundedPreceding, -1)
        files.withColumns(
            {
                "first_slot": zeroifnull(F.sum("n_rows").over(preceding_window)),
                "first_byte": zeroifnull(F.sum("n_bytes").over(preceding_window)),
            }
        ).write.parquet(f"{self.path}/manifest")
        return self


def _source_file() -> Column:
    uri = replace(col("_metadata.file_path"), lit("+"), lit("%2B"))
    return url_decode(uri).alias("file")


def _midpoint_offset(max_group_bytes: float) -> Column:
    """Return the shard byte offset of a row's midpoint, or its duplicate group's if it is small."""
    row_window = Window.partitionBy("file").orderBy("digest", "row_index")
    row_end = col("first_byte") + F.sum("size").over(row_window)
    digest_window = Window.partitionBy("file").orderBy("digest")
    group_end = col("first_byte") + F.sum("size").over(digest_window)
    group_bytes = F.sum("size").over(
        digest_window.rangeBetween(Window.currentRow, Window.currentRow)
    )
    return when(group_bytes <= max_group_bytes, group_end - group_bytes / 2).otherwise(
        row_end - col("size") / 2
    )
