"""Repartition rows by date for writing, co-locating rows that have the same key.

Spark's built-in rebalancing splits a large date partition without regard to keys. Splitting by key
instead lets the merge and the subsequent write share a single shuffle.
"""

import math
from collections import Counter
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    pmod,
    raise_error,
    try_element_at,
    unix_date,
    xxhash64,
)

from costlake.schema import TableSpec

TASK = "_task"
KEY_HASH = "_key_hash"

_MIN_ROWS_PER_TASK = 10_000
_MAX_ROWS_PER_TASK = 1_000_000
# Number of field values a task can sort in memory (about 200 MB).
_MAX_FIELDS_PER_TASK = 6_000_000
# Opening a file takes about as long as writing this many rows.
_ROWS_PER_FILE_OPENED = 1_000
_NUM_HASH_BUCKETS = 128

_EPOCH = date(1970, 1, 1)
_NULL_DAY_NUMBER = -(2**31)


@dataclass(frozen=True)
class DateSizes:
    """Per-date row counts: the total (``rows``) and a hottest-key estimate (``largest_key``)."""

    rows: Counter
    largest_key: Counter

    def __add__(self, other: "DateSizes") -> "DateSizes":
        return DateSizes(self.rows + other.rows, self.largest_key + other.largest_key)


def measure_dates(rows: DataFrame, grain: TableSpec) -> DateSizes:
    """Count rows per date using a fixed number of hash buckets, reading only the key columns.

    Without skew, buckets fill evenly, so the largest bucket's excess over the mean estimates the
    size of a hot key. Only one row per date is collected to the driver.
    """
    bucket = pmod(xxhash64(*grain.key), lit(_NUM_HASH_BUCKETS))
    bucket_counts = rows.groupBy(grain.partition, bucket).count()
    date_stats = (
        bucket_counts.groupBy(grain.partition)
        .agg(F.sum("count"), F.max("count"))
        .collect()
    )
    return DateSizes(
        Counter({day: count for day, count, _ in date_stats}),
        Counter(
            {
                day: max_count - count // _NUM_HASH_BUCKETS
                for day, count, max_count in date_stats
            }
        ),
    )


def _day_number(day: date | None) -> int:
    return _NULL_DAY_NUMBER if day is None else (day - _EPOCH).days


class DatePartitioner:
    """Assign date partitions to tasks, combining small partitions and splitting large ones.

    A date is too skewed to split by key if one key would fill more than half a task. These
    ``hot_dates`` are not assigned a task and must be handled by the caller.
    """

    def __init__(self, sizes: DateSizes, grain: TableSpec, cores: int):
        weights = {
            day: count + _ROWS_PER_FILE_OPENED for day, count in sizes.rows.items()
        }
        max_rows = min(_MAX_ROWS_PER_TASK, _MAX_FIELDS_PER_TASK / len(grain.columns))
        rows_per_task = min(
            max(sum(weights.values()) / cores, _MIN_ROWS_PER_TASK), max_rows
        )
        self.hot_dates = {
            day for day, count in sizes.largest_key.items() if count > rows_per_task / 2
        }
        self._key = grain.key
        self._day = coalesce(unix_date(grain.partition), lit(_NULL_DAY_NUMBER))
        self._tasks: dict[int, range] = {}
        task_offset = 0.0
        for day in sorted(weights.keys() - self.hot_dates, key=_day_number):
            tasks_needed = weights[day] / rows_per_task
            first_task = int(task_offset + min(tasks_needed, 1) / 2)
            self._tasks[_day_number(day)] = range(
                first_task, first_task + math.ceil(tasks_needed)
            )
            task_offset += (
                tasks_needed if tasks_needed <= 1 else math.ceil(tasks_needed)
            )

    def is_hot(self) -> Column:
        return self._day.isin([_day_number(day) for day in self.hot_dates])

    def is_measured(self) -> Column:
        return self._day.isin(list(self._tasks)) | self.is_hot()

    def shuffle(self, rows: DataFrame) -> DataFrame:
        """Filter out hot dates and repartition by assigned task, adding ``TASK`` and ``KEY_HASH``.

        A date with no statistics raises an error, as it would be written without its stored rows.
        """
        map_entries = (
            f"{day}, array({tasks.start}, {len(tasks)})"
            for day, tasks in self._tasks.items()
        )
        task_ranges = expr(f"map({', '.join(map_entries)})").cast("map<int,array<int>>")
        batch_changed_error = raise_error("the batch changed after it was measured")
        task_range = coalesce(
            try_element_at(task_ranges, self._day), batch_changed_error
        )
        first_task = col("_span")[0]
        num_tasks = col("_span")[1]
        return (
            rows.filter(~self.is_hot())
            .withColumns({"_span": task_range, KEY_HASH: xxhash64(*self._key)})
            .withColumn(TASK, first_task + pmod(KEY_HASH, num_tasks).cast("int"))
            .drop("_span")
            .repartitionById(
                max((tasks.stop for tasks in self._tasks.values()), default=1), TASK
            )
        )
