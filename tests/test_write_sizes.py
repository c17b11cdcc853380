"""Tests that task sizes and disk usage stay small as write volume grows."""

import re
from collections import Counter
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from costlake import session
from costlake.operators import bypass
from costlake.operators.lineage import as_line_items
from costlake.plans import line_items
from costlake.sinks import maintenance
from costlake.sinks.table import CostTable
from tests.helpers import frame, make_line, march, values, write_dataset, write_parquet

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"


@pytest.fixture
def table(spark, tmp_path, monkeypatch):
    """Return a table with the shuffle bypass threshold lowered to 20 rows per date."""
    monkeypatch.setattr(bypass, "MIN_ROWS_IN_PLACE", 20)
    return CostTable(spark, str(tmp_path / "table"))


def items(spark, lines):
    return as_line_items(frame(spark, "cost_lines", lines)).coalesce(1)


def read_parquet_footers(directory):
    return [pq.read_metadata(file) for file in Path(directory).rglob("part-*")]


def test_upsert_reads_large_batch_in_small_splits(spark, tmp_path, table, monkeypatch):
    path = tmp_path / "batch.parquet"
    write_parquet(
        path, "cost_lines", [make_line(n, resource_id=str(n)) for n in range(400)]
    )
    pq.write_table(pq.read_table(path), path, row_group_size=100)
    monkeypatch.setattr(
        session, "_READ_LIMITS", {MAX_PARTITION_BYTES_KEY: 2048}, raising=False
    )
    with session.overriding(spark, {MAX_PARTITION_BYTES_KEY: "1g"}):
        assert table.upsert(as_line_items(spark.read.parquet(str(path)))) == 400
        assert spark.conf.get(MAX_PARTITION_BYTES_KEY) == "1g"
    assert [footer.num_rows for footer in read_parquet_footers(table.path)] == [100] * 4
    assert values(table.read(), "line_id") == [(n,) for n in range(400)]


def test_small_split_settings_preserves_lower_session_limit(spark):
    with session.overriding(
        spark, {MAX_PARTITION_BYTES_KEY: "1k"}
    ), session.small_split_settings(spark):
        assert spark.conf.get(MAX_PARTITION_BYTES_KEY) == "1024"


def test_late_arriving_lines_are_shuffled_when_dates_exceed_open_file_limit(
    spark, table
):
    days = [march(1)] * 500 + [march(2) + timedelta(n % 60) for n in range(1200)]
    batch_df = items(spark, [make_line(n, day=day) for n, day in enumerate(days)])
    in_place_df = bypass.flag_in_place_rows(batch_df, table.grain).filter(
        bypass.IN_PLACE
    )
    assert Counter(values(in_place_df, "_cost_date")) == {(march(1),): 500}


@pytest.mark.parametrize(
    "settings, codec",
    [({}, "ZSTD"), ({"spark.sql.parquet.compression.codec": "snappy"}, "SNAPPY")],
)
def test_compression_defaults_to_zstd_unless_session_sets_codec(
    spark, table, settings, codec
):
    with session.overriding(spark, settings):
        table.upsert(items(spark, [make_line(1)]))
    assert [
        footer.row_group(0).column(0).compression
        for footer in read_parquet_footers(table.path)
    ] == [codec]


@pytest.mark.parametrize("job", [maintenance.optimize, maintenance.compact])
def test_maintenance_splits_small_partition_with_high_row_count(
    spark, table, monkeypatch, job
):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 1)
    monkeypatch.setattr(maintenance, "_SMALLEST_TARGET_BYTES", 1)
    monkeypatch.setattr(
        maintenance,
        "_MAX_FIELDS_PER_FILE",
        100 * len(table.grain.columns),
        raising=False,
    )
    with session.overriding(spark, {"spark.sql.files.maxRecordsPerFile": "30"}):
        table.append(items(spark, [make_line(n, day=None) for n in range(300)]))
    assert job(table) == [None]
    row_counts = [footer.num_rows for footer in read_parquet_footers(table.path)]
    assert len(row_counts) == 3 and max(row_counts) < 130
    assert values(table.read(), "line_id") == [(n,) for n in range(300)]
    assert job(table) == []


def test_appended_lines_are_counted_without_shuffling_every_row(
    spark, tmp_path, capsys
):
    line_ids = [*range(-150, 150), 2**40, 2**40, None]
    lines = [*(make_line(n, 0.1) for n in line_ids), make_line(1, None, day=None)]
    data_dir = write_dataset(tmp_path, cost_lines=lines)
    totals_df = line_items.append_cost_lines(
        spark, data_dir, rerun_from=march(1) - timedelta(365)
    )
    assert {row[1:] for row in totals_df.collect()} == {
        (march(1), 606, 301, 60.6),
        (None, 2, 1, 0.0),
    }
    totals_df.explain("formatted")
    shuffle_row_counts = re.findall(
        r"ShuffleQueryStage .*rowCount=([^)]+)", capsys.readouterr().out
    )
    assert shuffle_row_counts and max(map(float, shuffle_row_counts)) <= 10
