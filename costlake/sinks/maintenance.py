"""Cost table maintenance jobs: compaction, clustering and deduplication.

Each job returns the partition dates it rewrote and is a no-op if the table does not exist.
"""

import json
import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from dataclasses import replace

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    element_at,
    expr,
    lit,
    substring_index,
    xxhash64,
)

from costlake.operators.keys import repeated_keys
from costlake.operators.merge import Merge
from costlake.operators.zorder import CLUSTER_COLUMNS, Z_VALUE, build_zorder_transform
from costlake.schema import DATE, LINE_ITEMS, TableSpec
from costlake.sinks.table import CostTable, Day
from costlake.storage import list_files, read_bytes, write_bytes

_SMALLEST_TARGET_BYTES = 16 * 1024 * 1024
_MAX_TARGET_BYTES = 256 * 1024 * 1024
# Measured in Parquet bytes; rows are at least ten times larger in memory.
_BYTES_PER_TASK = 12 * 1024 * 1024
# Each file is written by one task, which sorts up to this many fields (about 450 MB) in memory.
_MAX_FIELDS_PER_FILE = 16_000_000
_MAX_CONCURRENT_JOBS = 16


def get_partition_file_stats(
    table: CostTable, existing_dates: Sequence[Day] | None = None
) -> DataFrame:
    """Return file statistics for all partitions, or ``existing_dates``, without opening any files.

    ``files`` is the data file count, ``bytes`` is their total size, and ``version`` is a hash of
    the file names that changes on every write.
    """
    partition_col = table.grain.partition
    partition_dirs = [
        table.folder(day)
        for day in (table.dates() if existing_dates is None else existing_dates)
    ]
    return (
        list_files(table.spark, table.path, partition_col, DATE, partition_dirs)
        .groupBy(partition_col)
        .agg(
            F.count("*").alias("files"),
            F.sum("length").alias("bytes"),
            bit_xor(xxhash64(substring_index("path", "/", -1))).alias("version"),
        )
    )


def _tie_breaker(grain: TableSpec) -> Column:
    """Return a hash that splits a skewed sort value across files and is stable across retries."""
    return xxhash64(grain.order) if grain.order else xxhash64(*grain.key)


def _read_whole_partitions(
    table: CostTable, bytes_by_date: Mapping[Day, int]
) -> DataFrame:
    """Read date partitions and bin-pack them into tasks by size, without splitting any."""
    num_cores = table.spark.sparkContext.defaultParallelism
    target_task_bytes = min(sum(bytes_by_date.values()) / num_cores, _BYTES_PER_TASK)
    task_by_date, task_id, task_bytes = {}, 0, 0
    for day, size in bytes_by_date.items():
        if task_bytes and task_bytes + size / 2 > target_task_bytes:
            task_id, task_bytes = task_id + 1, 0
        task_by_date[str(day)] = task_id
        task_bytes += size
    lookup = expr(
        f"map({', '.join(f'{day!r}, {task_id}' for day, task_id in task_by_date.items())})"
    )
    date_key = coalesce(col(table.grain.partition).cast("string"), lit(str(None)))
    return table.read_stored(list(bytes_by_date)).repartitionById(
        task_id + 1, element_at(lookup, date_key)
    )


def _rewrite_partitions(
    table: CostTable,
    file_counts: Mapping[Day, int],
    bytes_by_date: Mapping[Day, int],
    transform: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    sort_by: Sequence[str] = (),
) -> list[Day]:
    """Rewrite each partition into at most its target file count, with disjoint ``sort_by`` ranges.

    Single-file partitions share one job. Each larger partition needs its own job to control its
    file count exactly. The jobs run concurrently to keep the cluster busy.
    """
    grain = table.grain

    def sort_and_write(df: DataFrame) -> None:
        sorted_df = df.sortWithinPartitions(grain.partition, *sort_by)
        table.replace_dates(sorted_df.select(*grain.columns), arranged=True)

    def split_partition(day: Day, num_files: int) -> DataFrame:
        df = transform(table.read_stored([day]))
        repartition = df.repartitionByRange if sort_by else df.repartition
        return repartition(num_files, *sort_by, _tie_breaker(grain))

    output_dfs = [
        split_partition(day, count) for day, count in file_counts.items() if count > 1
    ]
    if single_file_dates := [day for day, count in file_counts.items() if count == 1]:
        output_dfs.append(
            transform(
                _read_whole_partitions(
                    table, {day: bytes_by_date[day] for day in single_file_dates}
                )
            )
        )
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        list(
            pool.map(inheritable_thread_target(table.spark)(sort_and_write), output_dfs)
        )
    return list(file_counts)


def _find_existing_dates(table: CostTable, dates: Iterable[Day] | None) -> list[Day]:
    """Return the existing dates to process. This is a job's only listing of the table root."""
    existing_dates = table.dates_to_write()
    return (
        existing_dates
        if dates is None
        else list(set(existing_dates).intersection(dates))
    )


def _measure(
    table: CostTable,
    dates: Iterable[Day] | None,
    target_bytes: int | None,
    is_candidate: Callable[[Row], bool],
) -> list[tuple[Day, Row, float]]:
    """Return each candidate partition's date, file statistics and size in target-sized files.

    The default target is 256 MB, or less if there is too little data for one such file per core.
    On-disk size is a poor estimate of in-memory size, so by default partitions over 16 MB are also
    limited to the number of rows per file that a task can sort in memory.
    """
    file_stats = get_partition_file_stats(
        table, _find_existing_dates(table, dates)
    ).collect()
    candidates, row_counts = [row for row in file_stats if is_candidate(row)], {}
    if target_bytes is None:
        bytes_per_core = (
            sum(row.bytes for row in file_stats)
            / table.spark.sparkContext.defaultParallelism
        )
        target_bytes = min(
            max(bytes_per_core, _SMALLEST_TARGET_BYTES), _MAX_TARGET_BYTES
        )
        if large_partitions := [
            row[0] for row in candidates if row.bytes > _SMALLEST_TARGET_BYTES
        ]:
            row_counts = table.count_by_date(table.read_stored(large_partitions))
    target_rows = _MAX_FIELDS_PER_FILE / len(table.grain.columns)
    return [
        (
            row[0],
            row,
            max(row.bytes / target_bytes, row_counts.get(row[0], 0) / target_rows),
        )
        for row in candidates
    ]


def compact(
    table: CostTable,
    target_file_bytes: int | None = None,
    dates: Iterable[Day] | None = None,
) -> list[Day]:
    """Compact partitions that fit in one file or whose files average under half the target size."""
    candidates = _measure(
        table, dates, target_file_bytes, lambda stats: stats.files > 1
    )
    file_counts = {
        day: math.ceil(est_files)
        for day, stats, est_files in candidates
        if est_files <= 1 or est_files < stats.files / 2
    }
    return _rewrite_partitions(
        table, file_counts, {day: stats.bytes for day, stats, _ in candidates}
    )


def optimize(
    table: CostTable,
    columns: Sequence[str] | None = None,
    target_file_bytes: int | None = None,
    dates: Iterable[Day] | None = None,
) -> list[Day]:
    """Compact partitions and Z-order their rows by ``columns`` in a single rewrite.

    Only partitions that changed since they were last optimized with these settings are read and
    rewritten, as tracked in the table's ``_optimized.json``. ``dates`` restricts them further.
    By default, line items are clustered by subscription, resource group and service, and other rows
    by their key. Data and schema are unchanged, and no partition's file count increases.
    """
    grain = table.grain
    manifest_path = f"{table.path}/_optimized.json"
    if columns is None:
        has_cluster_cols = CLUSTER_COLUMNS.keys() <= set(grain.columns)
        columns = (
            CLUSTER_COLUMNS
            if has_cluster_cols
            else [c for c in grain.key if c != grain.partition]
        )

    def get_fingerprint(stats: Row) -> list:
        return [stats.version, target_file_bytes, *columns]

    # If the manifest is missing or corrupt, every partition is optimized again.
    manifest = {}
    with suppress(ValueError):
        manifest = json.loads(read_bytes(table.spark, manifest_path) or b"{}")
    candidates = _measure(
        table,
        dates,
        target_file_bytes,
        lambda stats: manifest.get(str(stats[0])) != get_fingerprint(stats),
    )
    file_counts = {
        day: min(stats.files, math.ceil(est_files))
        for day, stats, est_files in candidates
    }
    if not file_counts:
        return []
    bucket_cols = {name: f"_{name}_bucket" for name in columns}
    add_z_value = build_zorder_transform(
        table.read_stored(list(file_counts)), bucket_cols
    )
    bytes_by_date = {day: stats.bytes for day, stats, _ in candidates}
    rewritten_dates = _rewrite_partitions(
        table, file_counts, bytes_by_date, add_z_value, [Z_VALUE]
    )
    manifest |= {
        str(stats[0]): get_fingerprint(stats)
        for stats in get_partition_file_stats(table, rewritten_dates).collect()
    }
    write_bytes(table.spark, manifest_path, json.dumps(manifest).encode())
    return rewritten_dates


def create_clustered_table(
    rows: DataFrame, path: str, grain: TableSpec = LINE_ITEMS
) -> CostTable:
    """Write rows to a new Z-ordered table, keeping the bucket and ``z_value`` columns."""
    zorder_df = build_zorder_transform(rows)(rows)
    table = CostTable(rows.sparkSession, path, replace(grain, schema=zorder_df.schema))
    if table.exists():
        raise FileExistsError(f"there is already a cost table at {path}")
    partitioned_df = zorder_df.repartitionByRange(
        grain.partition, Z_VALUE, _tie_breaker(grain)
    )
    table.replace_dates(
        partitioned_df.sortWithinPartitions(grain.partition, Z_VALUE), arranged=True
    )
    return table


def remove_duplicates(
    table: CostTable, dates: Iterable[Day] | None = None
) -> list[Day]:
    """Keep the latest row per key, rewriting only the partitions that contain duplicates."""
    grain = table.grain
    # Key hashes are enough to find affected partitions; a collision only causes an extra rewrite.
    df = table.read_stored(_find_existing_dates(table, dates))
    hashes_df = df.select(grain.partition, xxhash64(*grain.key).alias("key_hash"))
    dates = list(table.count_by_date(repeated_keys(hashes_df, hashes_df.columns)))
    if dates:
        table.write_merged(Merge(table.read_stored(dates), grain), None)
    return dates
