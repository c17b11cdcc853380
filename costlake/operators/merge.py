"""Upsert a batch into stored rows by key.

The latest batch row for each key overwrites every matching stored row, or is inserted if there is
no match. Rows are never deleted, so duplicates from earlier appends are preserved.

Rows are wide, so the goal is to shuffle them only once. A scan of the key columns collects size
statistics per date. Rows are then shuffled to the task that writes their date and, since the date
is part of the key, merged within that task. A hot key would overload a single task, so skewed dates
use a slower fallback that pre-aggregates the batch and joins it to the stored rows.

In a large merge of wide rows, most keys are unique. Rows that have a unique key and are already
clustered by date bypass the shuffle and are written by the task that reads them.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    array,
    array_contains,
    bool_or,
    col,
    desc,
    isnull,
    lit,
    max_by,
    min_by,
    nth_value,
    row_number,
    struct,
    when,
    xxhash64,
)

from costlake.operators import bypass
from costlake.operators.bypass import IN_PLACE, MAYBE_DUPLICATE
from costlake.operators.keys import group_by_key, null_safe_join
from costlake.operators.placement import (
    KEY_HASH,
    TASK,
    DateSizes,
    DatePartitioner,
    measure_dates,
)
from costlake.schema import TableSpec

# Minimum ratio of total columns to key columns that justifies extra scans of the key columns.
_WIDE_ROW_THRESHOLD = 6


class Merge:
    """An upsert of one batch. Collects per-date statistics on creation; call ``onto`` to apply it.

    Args:
        only_newer: Keep a stored row if it is newer than the incoming row by ``grain.order``.
        null_safe: If False, keys containing a null never match a stored row.
        append_if: Rows matching this condition are appended instead. With ``only_newer``, the batch
            can then hold a full history of appends and merges, which are applied in order.
    """

    def __init__(
        self,
        batch: DataFrame,
        grain: TableSpec,
        *,
        only_newer: bool = False,
        null_safe: bool = True,
        append_if: Column | None = None,
    ):
        if grain.order is None:
            raise ValueError(
                "a merge needs a grain that says which of two rows is the later"
            )
        self._batch, self._grain = batch, grain
        self._only_newer = only_newer
        self._null_safe = null_safe
        self._append_if = lit(False) if append_if is None else append_if
        self._key = (*grain.key, "_apart")
        self.sizes = measure_dates(batch, grain)
        self.leaves_rows_in_place = False

    def onto(self, stored: DataFrame | None) -> DataFrame:
        """Merge the batch into ``stored`` and return rows ready for a date-partitioned write.

        Sets ``leaves_rows_in_place`` to indicate whether some bypass the shuffle and are unsorted.
        """
        sizes = self.sizes
        events = self._events(self._batch)
        if stored is not None:
            sizes += measure_dates(stored, self._grain)
            events = self._events(stored, is_stored=True).union(events)
        cores = events.sparkSession.sparkContext.defaultParallelism
        partitioner = DatePartitioner(sizes, self._grain, cores)
        bypassed, events = self._set_lone_rows_aside(events, sizes, partitioner)
        self.leaves_rows_in_place = bypassed is not None
        merged = self._in_place(partitioner.shuffle(events))
        if partitioner.hot_dates:
            joined = self._by_join(events.filter(partitioner.is_hot()))
            merged = merged.union(joined.hint("rebalance", self._grain.partition))
        return merged if bypassed is None else bypassed.union(merged)

    def _set_lone_rows_aside(
        self, events: DataFrame, sizes: DateSizes, partitioner: DatePartitioner
    ) -> tuple[DataFrame | None, DataFrame]:
        """Return the output rows that bypass the shuffle (or None) and the events left to merge."""
        grain = self._grain
        is_wide = len(grain.columns) >= _WIDE_ROW_THRESHOLD * len(grain.key)
        if (
            not is_wide
            or max(sizes.rows.values(), default=0) < bypass.MIN_ROWS_IN_PLACE
        ):
            return None, events
        flagged = bypass.flag_in_place_rows(
            bypass.flag_possible_duplicates(events, grain.key), grain, "_order"
        )
        if flagged is None:
            return None, events
        can_bypass = col(IN_PLACE) & ~col(MAYBE_DUPLICATE) & partitioner.is_measured()
        bypassed = (
            flagged.filter(can_bypass)
            .select(*grain.key, "_values.*")
            .select(*grain.columns)
        )
        return bypassed, flagged.filter(~can_bypass).drop(IN_PLACE, MAYBE_DUPLICATE)

    def _events(self, rows: DataFrame, is_stored: bool = False) -> DataFrame:
        """Project stored or incoming rows to a common event schema.

        ``_stays`` flags stored and appended rows, which are always retained but may be updated.
        """
        grain = self._grain
        values = struct(*(name for name in grain.columns if name not in grain.key))
        has_null_key = array_contains(array(*map(isnull, grain.key)), True)
        return rows.select(
            *grain.key,
            (has_null_key & lit(is_stored and not self._null_safe)).alias("_apart"),
            lit(is_stored).alias("_stored"),
            (lit(True) if is_stored else self._append_if).alias("_stays"),
            col(grain.order).alias("_order"),
            values.alias("_values"),
        )

    def _in_place(self, events: DataFrame) -> DataFrame:
        """Merge repartitioned rows with a single sort, by date first as the writer requires."""
        partition_cols = dict.fromkeys(
            (self._grain.partition, TASK, KEY_HASH, *self._key)
        )
        latest_merge_first = Window.partitionBy(*partition_cols).orderBy(
            "_stays", desc("_order")
        )
        full_window = latest_merge_first.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        first_row = {
            name: nth_value(name, 1).over(full_window) for name in ("_stays", "_values")
        }
        flagged = events.withColumns(
            {
                "_winner": when(~first_row["_stays"], first_row["_values"]),
                "_inserts": _first_event_is_merge(full_window)
                & (row_number().over(latest_merge_first) == 1),
            }
        )
        return self._overwritten(flagged.filter("_stays OR _inserts"))

    def _by_join(self, events: DataFrame) -> DataFrame:
        """Merge by partial aggregation and a left join to avoid sending a hot key to one task."""
        latest_updates = group_by_key(events, self._key).agg(
            max_by(_if_merged("_values"), _if_merged("_order")).alias("_winner"),
            _first_event_is_merge().alias("_inserts"),
        )
        inserted = latest_updates.filter("_inserts").select(
            *self._grain.key, "_winner.*"
        )
        retained = null_safe_join(
            events.filter("_stays"),
            latest_updates.filter("_winner IS NOT NULL"),
            self._key,
            "left",
        )
        return self._overwritten(retained).unionByName(inserted)

    def _overwritten(self, events: DataFrame) -> DataFrame:
        grain, update = self._grain, col("_winner")
        should_update = (
            update[grain.order] >= col("_order")
            if self._only_newer
            else update.isNotNull()
        )
        values = when(should_update, update).otherwise(col("_values"))
        flattened = events.withColumn("_values", values).select(*grain.key, "_values.*")
        return flattened.select(*grain.columns)


def _if_merged(name: str) -> Column:
    return when(~col("_stays"), col(name))


def _first_event_is_merge(window: WindowSpec | None = None) -> Column:
    """Check whether a key's first event is a merge, the only case in which a merge inserts a row."""
    first_is_retained = min_by("_stays", struct(~col("_stored"), "_order"))
    return ~(first_is_retained if window is None else first_is_retained.over(window))


def preview_merge(
    stored: DataFrame,
    incoming: DataFrame,
    key: Sequence[str],
    order: str,
    compare_cols: Sequence[str],
) -> DataFrame:
    """Return the action a merge would take for each key, based on the latest row from each side.

    ``merge_action`` is ``update``, ``insert`` or ``untouched``. ``stored_<order>`` and
    ``incoming_<order>`` identify the two rows, and for updates ``changed_columns`` counts how many
    of ``compare_cols`` differ.

    Only rows with duplicate keys are shuffled, and their values only if the key is on both sides.
    """
    compare_cols = [name for name in compare_cols if name not in key]
    payload_cols = col(order).alias("_order"), struct(*compare_cols).alias("_values")
    combined = stored.select(
        *key, *payload_cols, lit(False).alias("_incoming")
    ).unionByName(incoming.select(*key, *payload_cols, lit(True).alias("_incoming")))
    is_incoming = col("_incoming")
    order_col = col("_order")
    key_hash = xxhash64(*key)
    matched_hashes = (
        combined.groupBy(key_hash.alias("hash"))
        .agg((bool_or(is_incoming) & bool_or(~is_incoming)).alias("matched"))
        .filter("matched")
        .select("hash")
    )
    flagged = bypass.flag_possible_duplicates(combined, key)
    possible_duplicates = bypass.flag_bloom_filter_matches(
        flagged.filter(MAYBE_DUPLICATE), "_matched", key_hash, matched_hashes
    )
    row = struct("_order", when(col("_matched"), col("_values")).alias("_values"))
    sort_keys = {
        "old": when(~is_incoming, order_col),
        "new": when(is_incoming, order_col),
    }
    latest_per_key = group_by_key(possible_duplicates.withColumn("_row", row), key).agg(
        *(max_by("_row", sort_key).alias(side) for side, sort_key in sort_keys.items())
    )
    unique_rows = (
        flagged.filter(~col(MAYBE_DUPLICATE))
        .withColumn("_matched", lit(False))
        .select(
            *key,
            *(
                when(sort_key.isNotNull(), row).alias(side)
                for side, sort_key in sort_keys.items()
            ),
        )
    )
    paired = unique_rows.union(latest_per_key.select(*unique_rows.columns))
    old, new = col("old"), col("new")
    action = (
        when(old.isNull(), "insert").when(new.isNull(), "untouched").otherwise("update")
    )
    old_values = old["_values"]
    new_values = new["_values"]
    change_flags = (
        (~old_values[name].eqNullSafe(new_values[name])).cast("int")
        for name in compare_cols
    )
    return paired.select(
        *key,
        action.alias("merge_action"),
        old["_order"].alias(f"stored_{order}"),
        new["_order"].alias(f"incoming_{order}"),
        when(action == "update", sum(change_flags)).alias("changed_columns"),
    )
