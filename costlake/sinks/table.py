"""The cost table: a Parquet dataset partitioned by cost date.

Upserts and maintenance use Spark's dynamic partition overwrite, so their cost scales with the
affected partitions rather than the table size. New files become visible only after every task has
succeeded, so writes tolerate executor loss. The final commit is not atomic across partitions: use
one writer per table at a time, and re-read the table after each write.
"""

import logging
from collections.abc import Iterable, Sequence
from contextlib import nullcontext
from dataclasses import dataclass
from datetime import date
from typing import Literal

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, struct
from pyspark.sql.types import StructType

from costlake.operators.bypass import IN_PLACE, flag_in_place_rows
from costlake.operators.keys import repeated_keys
from costlake.operators.merge import Merge
from costlake.operators.skew import prepare_for_skew_join
from costlake.schema import LINE_ITEMS, TableSpec, validate_schema
from costlake.session import (
    batched_listing_settings,
    create_local_df,
    unsorted_writes,
    write_settings,
)
from costlake.storage import list_folder

logger = logging.getLogger(__name__)

Day = date | None

# Spark's partition name for null values.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Prefix of the directories where Spark stages new partitions before committing them.
_STAGING_PREFIX = ".spark-staging-"
# The data is mostly paths and ids, which compress poorly with Snappy, Spark's default codec.
_DEFAULT_CODEC = "zstd"


class InterruptedWriteError(RuntimeError):
    """Raised when an earlier write was interrupted mid-commit, so a partition may be missing."""


class DuplicateKeysError(ValueError):
    """Raised when a batch contains duplicate keys and ``on_duplicate`` is ``error``."""


@dataclass(frozen=True)
class CostTable:
    """A Parquet table at ``path``, defined by the spec ``grain``. It need not exist yet."""

    spark: SparkSession
    path: str
    grain: TableSpec = LINE_ITEMS

    def dates(self) -> list[Day]:
        """List partition dates from directory names alone. None represents the null partition."""
        return self._dates_among(list_folder(self.spark, self.path))

    def dates_to_write(self) -> list[Day]:
        """List partition dates before a write, checking that no earlier commit was interrupted.

        Raises:
            InterruptedWriteError: If uncommitted partitions remain in a Spark staging directory.
        """
        names = list_folder(self.spark, self.path)
        for staging_dir in (
            f"{self.path}/{name}" for name in names if name.startswith(_STAGING_PREFIX)
        ):
            if staged_dates := self._dates_among(list_folder(self.spark, staging_dir)):
                raise InterruptedWriteError(
                    f"{staging_dir} holds the new content of {len(staged_dates)} dates, such as {staged_dates[0]}; move"
                    " in any that the table lacks, then remove that folder and load again"
                )
        return self._dates_among(names)

    def _dates_among(self, names: list[str]) -> list[Day]:
        prefix = f"{self.grain.partition}="
        values = sorted(
            name.removeprefix(prefix) for name in names if name.startswith(prefix)
        )
        return [
            None if value == _NULL_PARTITION else date.fromisoformat(value)
            for value in values
        ]

    def exists(self) -> bool:
        return bool(self.dates())

    def folder(self, day: Day) -> str:
        return f"{self.path}/{self.grain.partition}={day or _NULL_PARTITION}"

    def read(self, dates: Iterable[Day] | None = None) -> DataFrame:
        """Read the whole table, or only ``dates`` without listing files in other partitions.

        Returns an empty DataFrame if the table does not exist.
        """
        existing_dates = self.dates()
        if dates is not None:
            requested_dates = set(dates)
            existing_dates = [day for day in existing_dates if day in requested_dates]
        return self.read_stored(existing_dates)

    def read_stored(self, existing_dates: Sequence[Day]) -> DataFrame:
        """Read partitions that are known to exist, without listing the table root again."""
        if not existing_dates:
            return create_local_df(self.spark, [], self.grain.schema)
        reader = self.spark.read.schema(self.grain.schema).option("basePath", self.path)
        with batched_listing_settings(self.spark):
            return reader.parquet(*map(self.folder, existing_dates)).select(
                *self.grain.columns
            )

    def read_window(
        self, start: date, end: date, scopes: DataFrame | None = None
    ) -> DataFrame:
        """Read rows from ``start`` to ``end`` inclusive, optionally filtered by ``scope_id``.

        A row matches only the scope it was loaded under. A missing table only logs a warning.
        """
        existing_dates = self.dates()
        if not existing_dates:
            logger.warning("There is no cost table at %s", self.path)
        df = self.read_stored(
            [day for day in existing_dates if day and start <= day <= end]
        )
        if scopes is None:
            return df
        scope_ids_df = prepare_for_skew_join(
            scopes.select(col("scope_id").alias("_source_scope")).distinct()
        )
        return df.join(scope_ids_df, "_source_scope", "left_semi").select(
            *self.grain.columns
        )

    def stats(self) -> DataFrame:
        """Compute a one-row summary in a single scan. A missing table sets only ``table_exists``."""
        partition_col = self.grain.partition
        counts_df = self.read().groupBy(partition_col, "_source_scope_name").count()
        stats_df = counts_df.agg(
            lit(True).alias("table_exists"),
            F.sum("count").alias("total_rows"),
            # Wrap the column in a struct so the null partition is counted too.
            count_distinct(struct(partition_col)).alias("partition_count"),
            count_distinct("_source_scope_name").alias("scope_count"),
            F.min(partition_col).alias("min_date"),
            F.max(partition_col).alias("max_date"),
        )
        if self.exists():
            return stats_df
        return create_local_df(
            self.spark, [{"table_exists": False}], stats_df.schema.toNullable()
        )

    def create(self, rows: DataFrame) -> int:
        """Create the table and return the row count. Raise ``FileExistsError`` if it exists."""
        if self.exists():
            raise FileExistsError(f"there is already a cost table at {self.path}")
        return self.append(rows)

    def append(self, rows: DataFrame) -> int:
        """Append rows without checking keys and return the row count. Reruns create duplicates.

        The first non-empty write creates the table. The batch is read more than once, so cache or
        materialize an expensive or non-deterministic source first.
        """
        rows = self._checked(rows)
        if rows.isEmpty():
            return 0
        if (flagged_df := flag_in_place_rows(rows, self.grain)) is None:
            partitioned_df = self._by_date(rows)
            settings = nullcontext()
        else:
            shuffled_df = self._by_date(flagged_df.filter(~col(IN_PLACE)))
            partitioned_df = (
                flagged_df.filter(IN_PLACE).union(shuffled_df).drop(IN_PLACE)
            )
            settings = unsorted_writes(rows.sparkSession)
        observation = Observation()
        # Count after the shuffle so that retried map tasks do not double-count rows.
        observed_df = partitioned_df.observe(observation, count("*").alias("rows"))
        with settings:
            self._write(observed_df, "append")
        logger.info("Appended %d rows to %s", observation.get["rows"], self.path)
        return observation.get["rows"]

    def append_missing(self, rows: DataFrame, key_cols: Sequence[str]) -> int:
        """Append rows whose ``key_cols`` values are not yet in the table and return their count.

        This is idempotent, even after a partial write, and rewrites no existing data. The rows
        are read more than once, so cache them if they are expensive to compute.
        """
        existing_keys_df = self.read(self.count_by_date(rows)).select(*key_cols)
        return self.append(rows.join(existing_keys_df, list(key_cols), "left_anti"))

    def upsert(
        self,
        rows: DataFrame,
        *,
        only_newer: bool = False,
        on_duplicate: Literal["last", "error"] = "last",
        null_safe: bool = True,
    ) -> int:
        """Upsert rows by key and return the input row count, before deduplication.

        The batch's latest row per key replaces the entire existing row or is inserted. The
        operation is idempotent and deletes nothing. The batch is read twice (keys only on the first
        pass), so cache or materialize an expensive or non-deterministic source first.

        Args:
            only_newer: Keep an existing row that arrived later than the incoming one, so that
                batches can be applied in any order.
            on_duplicate: ``error`` rejects a batch with duplicate keys, because two distinct
                charges can share a key.
            null_safe: If False, a key containing a null never matches an existing row.
        """
        if on_duplicate not in ("last", "error"):
            raise ValueError(
                f"on_duplicate must be 'last' or 'error', not {on_duplicate!r}"
            )
        rows = self._checked(rows)
        if on_duplicate == "error" and (
            duplicate := repeated_keys(rows, self.grain.key).first()
        ):
            raise DuplicateKeysError(
                f"the batch repeats keys, for example {duplicate.asDict()}"
            )
        return self._merge(
            Merge(rows, self.grain, only_newer=only_newer, null_safe=null_safe)
        )

    def apply_history(self, rows: DataFrame, append_flag: str) -> int:
        """Apply appends and upserts by ``grain.order`` in one write; return the input row count.

        Rows whose ``append_flag`` column is true are appended, and the rest are upserted.
        """
        rows = self._checked(rows, append_flag)
        return self._merge(
            Merge(rows, self.grain, only_newer=True, append_if=col(append_flag))
        )

    def replace_dates(self, rows: DataFrame, *, arranged: bool = False) -> None:
        """Overwrite the date partitions present in ``rows`` and leave the others untouched.

        If ``arranged`` is True, preserve the caller's partitioning and sort order.
        """
        self._write(rows if arranged else self._by_date(rows), "overwrite")

    def write_merged(self, merge: Merge, existing_df: DataFrame | None) -> None:
        """Apply ``merge`` to ``existing_df`` and overwrite the partitions present in the result."""
        merged_df = merge.onto(existing_df)
        with (
            unsorted_writes(merged_df.sparkSession)
            if merge.leaves_rows_in_place
            else nullcontext()
        ):
            self.replace_dates(merged_df, arranged=True)

    def empty_dates(self, dates: Iterable[Day]) -> None:
        """Truncate the given date partitions."""
        empty_df = self.read_stored([]).drop(self.grain.partition).coalesce(1)
        for day in dates:
            empty_df.write.mode("overwrite").parquet(self.folder(day))

    def count_by_date(self, rows: DataFrame) -> dict[Day, int]:
        """Count rows per date. The result has one entry per date, so it is safe to collect."""
        return dict(rows.groupBy(self.grain.partition).count().collect())

    def _merge(self, merge: Merge) -> int:
        row_counts = merge.sizes.rows
        if row_counts:
            affected_dates = [day for day in self.dates() if day in row_counts]
            existing_df = self.read_stored(affected_dates) if affected_dates else None
            self.write_merged(merge, existing_df)
        logger.info(
            "Merged %d rows on %d dates of %s",
            row_counts.total(),
            len(row_counts),
            self.path,
        )
        return row_counts.total()

    def _checked(self, rows: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Validate a batch and align it to the table schema, followed by ``passthrough_cols``."""
        grain = self.grain

        def get_required_schema(schema: StructType) -> StructType:
            return StructType(
                [
                    f
                    for f in schema
                    if f.name not in (*grain.optional, *passthrough_cols)
                ]
            )

        validate_schema(
            get_required_schema(rows.schema),
            get_required_schema(grain.schema),
            "the batch",
        )
        for day in self.dates_to_write()[:1]:
            existing_schema = self.spark.read.parquet(self.folder(day)).schema
            existing_schema.add(grain.schema[grain.partition])
            validate_schema(
                get_required_schema(existing_schema),
                get_required_schema(grain.schema),
                f"the table at {self.path}",
            )
        missing_fields = (
            grain.schema[name] for name in grain.optional if name not in rows.columns
        )
        null_cols = {
            field.name: lit(None).cast(field.dataType) for field in missing_fields
        }
        return rows.withColumns(null_cols).select(*grain.columns, *passthrough_cols)

    def _by_date(self, rows: DataFrame) -> DataFrame:
        # Rebalancing writes one file per small partition and splits large ones across tasks.
        return rows.hint("rebalance", self.grain.partition)

    def _write(self, rows: DataFrame, mode: str) -> None:
        writer = rows.write.mode(mode).partitionBy(self.grain.partition)
        codec = rows.sparkSession.conf.get(
            "spark.sql.parquet.compression.codec", _DEFAULT_CODEC
        )
        with write_settings(rows.sparkSession):
            writer.option("partitionOverwriteMode", "dynamic").parquet(
                self.path, compression=codec
            )
