"""Compaction, clustering and repair rewrite files but preserve data, apart from deduplication."""

from collections import Counter, defaultdict
from datetime import timedelta
from itertools import chain, pairwise
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, count, count_distinct, struct, when

from costlake.operators.lineage import as_line_items
from costlake.operators.zorder import CLUSTER_COLUMNS, build_zorder_transform
from costlake.plans import line_items
from costlake.plans.sql import load_statement
from costlake.sinks import maintenance
from costlake.sinks.table import CostTable, InterruptedWriteError
from costlake.storage import list_folder
from tests.helpers import (
    assert_same_table,
    list_data_files,
    frame,
    make_line,
    march,
    run_sql,
    values,
)


def make_table(spark, tmp_path, *batches):
    table = CostTable(spark, str(tmp_path / "table"))
    for lines in batches:
        table.append(as_line_items(frame(spark, "cost_lines", lines)))
    return table


def list_partition_files(table, day):
    return list_data_files(table.folder(day))


@pytest.fixture
def fragmented(spark, tmp_path):
    """Return a table with a large 12-file partition and a small single-file partition."""
    rng = Random(3)

    def make_batch(start):
        return [
            make_line(
                line_id, **{name: f"{rng.randrange(64):02}" for name in CLUSTER_COLUMNS}
            )
            for line_id in range(start, start + 400)
        ]

    batches = [make_batch(start) for start in range(0, 4800, 400)]
    batches[0].append(make_line(-1, day=march(2)))
    return make_table(spark, tmp_path, *batches)


def get_partition_bytes(table, day):
    return sum(file.stat().st_size for file in Path(table.folder(day)).glob("part-*"))


@pytest.mark.parametrize(
    "job", [maintenance.compact, maintenance.optimize, maintenance.remove_duplicates]
)
def test_maintenance_is_noop_for_missing_table(spark, tmp_path, job):
    assert job(make_table(spark, tmp_path)) == []
    assert not (tmp_path / "table").exists()


def test_compaction_reaches_target_size_and_skips_compacted_partitions(fragmented):
    before = fragmented.read().toArrow()
    small_partition_files = list_partition_files(fragmented, march(2))
    assert maintenance.compact(
        fragmented, get_partition_bytes(fragmented, march(1)) // 3 + 1
    ) == [march(1)]
    assert len(list_partition_files(fragmented, march(1))) == 3
    assert maintenance.compact(fragmented) == [march(1)]
    assert len(list_partition_files(fragmented, march(1))) == 1
    assert maintenance.compact(fragmented) == []
    assert list_partition_files(fragmented, march(2)) == small_partition_files
    assert_same_table(fragmented.read().toArrow(), before)


def test_optimize_enables_file_skipping_on_every_cluster_column(fragmented):
    before = fragmented.read().toArrow()
    maintenance.optimize(fragmented, target_file_bytes=1)
    assert_same_table(fragmented.read().toArrow(), before)
    assert [len(list_partition_files(fragmented, march(day))) for day in (1, 2)] == [
        12,
        1,
    ]

    files = [
        pq.read_table(file) for file in Path(fragmented.folder(march(1))).glob("part-*")
    ]
    for name in CLUSTER_COLUMNS:
        ranges = [
            (min(file[name].to_pylist()), max(file[name].to_pylist())) for file in files
        ]
        files_scanned = sum(
            low <= f"{value:02}" <= high for low, high in ranges for value in range(64)
        )
        assert files_scanned / (64 * len(files)) < 0.85

    maintenance.optimize(fragmented)
    assert_same_table(fragmented.read().toArrow(), before)


def test_optimize_rewrites_only_changed_or_requested_partitions(
    spark, tmp_path, monkeypatch
):
    lines = [make_line(n, day=day) for n, day in enumerate([march(1), march(2), None])]
    table = make_table(spark, tmp_path, lines, lines)
    requested_dates = [march(1), march(9)]
    assert maintenance.optimize(table, target_file_bytes=1, dates=requested_dates) == [
        march(1)
    ]
    optimized_files = list_partition_files(table, march(1))
    listed_paths = []

    def spy_list_folder(spark, path):
        listed_paths.append(path)
        return list_folder(spark, path)

    with monkeypatch.context() as patch:
        patch.setattr("costlake.sinks.table.list_folder", spy_list_folder)
        assert set(maintenance.optimize(table, target_file_bytes=1)) == {march(2), None}
    assert listed_paths == [table.path]
    assert maintenance.optimize(table, target_file_bytes=1) == []
    table.upsert(
        as_line_items(frame(spark, "cost_lines", [make_line(7, day=march(2))]))
    )
    assert maintenance.optimize(table, target_file_bytes=1) == [march(2)]
    assert list_partition_files(table, march(1)) == optimized_files


def test_interrupted_partition_overwrite_blocks_writes_but_not_reads(spark, tmp_path):
    table = make_table(spark, tmp_path, [make_line(1)])
    df = as_line_items(frame(spark, "cost_lines", [make_line(2)]))
    staging_dir = Path(table.path, ".spark-staging-1")
    (staging_dir / "_temporary").mkdir(parents=True)
    assert table.append(df) == 1
    (staging_dir / "_cost_date=2025-03-02").mkdir()
    for write in (table.upsert, table.append, lambda _: maintenance.compact(table)):
        with pytest.raises(InterruptedWriteError, match="2025-03-02"):
            write(df)
    assert table.read().count() == 2


def test_deduplication_rewrites_only_partitions_with_duplicates(spark, tmp_path):
    first_batch = [make_line(1, day=None), make_line(2, day=march(2))]
    table = make_table(
        spark, tmp_path, first_batch, [make_line(3, day=None, tags="kept")] * 2
    )
    clean_partition_files = list_partition_files(table, march(2))
    assert maintenance.remove_duplicates(table) == [None]
    assert values(table.read(), "line_id", "tags") == [(2, None), (3, "kept")]
    assert list_partition_files(table, march(2)) == clean_partition_files
    assert maintenance.remove_duplicates(table) == []


def test_compaction_report(spark, data_dir):
    report = line_items.compact_table(spark, data_dir).toArrow()
    totals = report.drop_columns(["files_before", "files_after"])
    assert_same_table(totals, run_sql(data_dir, load_statement("control_totals")))
    assert set(report["files_after"].to_pylist()) == {1}
    assert max(report["files_before"].to_pylist()) > 1


def test_frequent_values_do_not_share_buckets_with_rare_neighbors(spark):
    row_id = col("id")
    value = (
        when(row_id == 0, "")
        .when(row_id == 1, "5 and a bit")
        .when(row_id % 3 == 0, None)
        .when(row_id % 3 == 1, "5")
        .otherwise(row_id.cast("string"))
    )
    df = spark.range(600_000).select(value.alias("value"))
    bucketed_df = build_zorder_transform(df, {"value": "bucket"})(df)
    bucket_stats_df = bucketed_df.groupBy("bucket").agg(
        count("*").alias("rows"), count_distinct(struct("value")).alias("values")
    )
    assert values(bucket_stats_df.filter("rows > 6000"), "values") == [(1,), (1,)]


def test_zorder_buckets_preserve_order_and_files_cover_disjoint_ranges(
    spark, data_dir, tmp_path
):
    clustered = line_items.zorder_table(spark, data_dir, str(tmp_path)).toArrow()
    select_clause = (
        f"SELECT line_id, usage_date AS _cost_date, {', '.join(CLUSTER_COLUMNS)}"
    )
    assert_same_table(
        clustered.select(range(5)),
        run_sql(data_dir, f"{select_clause} FROM cost_lines"),
    )

    rows = clustered.to_pylist()
    for name, bucket_col in CLUSTER_COLUMNS.items():
        pairs = sorted(
            {((row[name] is not None, row[name]), row[bucket_col]) for row in rows}
        )
        assert all(
            a[0] != b[0] and 0 <= a[1] <= b[1] < 2**16 for a, b in pairwise(pairs)
        )
        bucket_sizes = Counter(row[bucket_col] for row in rows)
        for bucket_id, distinct_count in Counter(
            bucket_id for _, bucket_id in pairs
        ).items():
            assert distinct_count == 1 or bucket_sizes[bucket_id] <= len(rows) / 4
    for row in rows:
        bits = zip(
            *(f"{row[bucket_col]:016b}" for bucket_col in CLUSTER_COLUMNS.values())
        )
        assert row["z_value"] == int("".join(map("".join, bits)), 2)

    by_partition = defaultdict(list)
    for file in tmp_path.rglob("part-*"):
        by_partition[file.parent].append(
            pq.ParquetFile(file).read(["z_value"])[0].to_pylist()
        )
    for files in by_partition.values():
        z_values = list(chain(*sorted(files, key=lambda file: (file[0], file[-1]))))
        assert z_values == sorted(z_values)


def count_rewrite_tasks(job, spark, tmp_path, monkeypatch):
    """Count the tasks that rewrite 40 date partitions (one null), each sized to fill a task."""
    monkeypatch.setattr(maintenance, "_BYTES_PER_TASK", 1)
    days = [None, *(march(1) + timedelta(offset) for offset in range(39))]
    lines = [make_line(line_id, day=day) for line_id, day in enumerate(days)]
    table = make_table(spark, tmp_path, lines, lines)
    assert set(job(table)) == set(days)
    assert table.read().count() == 80 and len(list_data_files(table.path)) == 40
    return len({Path(name).name.split("-")[1] for name in list_data_files(table.path)})


def test_compaction_task_count_scales_with_data_size(spark, tmp_path, monkeypatch):
    assert count_rewrite_tasks(maintenance.compact, spark, tmp_path, monkeypatch) == 40


def test_optimize_task_count_scales_with_data_size(spark, tmp_path, monkeypatch):
    assert count_rewrite_tasks(maintenance.optimize, spark, tmp_path, monkeypatch) == 40
