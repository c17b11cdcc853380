"""Streaming results match batch results despite out-of-order input and crashes before commit."""

import os
from dataclasses import dataclass, replace
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from costlake.plans.sql import load_statement
from costlake.sinks.table import CostTable
from costlake.sinks.widening import daily_table
from costlake.streaming import lines, pages
from costlake.streaming.landing import LandingZone
from tests.helpers import (
    assert_same_table,
    body,
    list_data_files,
    frame,
    make_line,
    march,
    page,
    run_sql,
    count_scratch_entries,
    values,
    write_parquet,
)


@dataclass(frozen=True)
class CrashingLandingZone(LandingZone):
    """Fails the query after writing a micro-batch but before committing it to the checkpoint."""

    def start(self, stream_df, write_batch, output_mode="append"):
        def write_then_crash(batch_df):
            write_batch(batch_df)
            raise InterruptedError("crash made up for the test")

        return super().start(stream_df, write_then_crash, output_mode)


@pytest.fixture
def landing(spark, tmp_path):
    return LandingZone(spark, str(tmp_path / "landing"), str(tmp_path / "checkpoint"))


@pytest.fixture
def replay_badly(awkward_dir, landing):
    """Replay a table as out-of-order, overlapping batches, injecting a crash on the second."""

    def replay(table_name, start_query):
        rows = pq.read_table(f"{awkward_dir}/{table_name}.parquet").to_pylist()
        Random(5).shuffle(rows)
        for batch_no, batch in enumerate(
            [rows[0::3], rows[1::3], rows[2::3] + rows[:20]]
        ):
            write_parquet(f"{landing.folder}/{batch_no}.parquet", table_name, batch)
            if batch_no == 1:
                with pytest.raises(StreamingQueryException, match="crash made up"):
                    start_query(CrashingLandingZone(**vars(landing))).awaitTermination()
            start_query(landing).awaitTermination()

    return replay


def assert_matches_sql(df, data_dir, query_name):
    expected = run_sql(data_dir, load_statement(query_name))
    assert_same_table(df.select(*expected.column_names).toArrow(), expected)


def test_report_loads_match_batch_result(spark, tmp_path, awkward_dir, replay_badly):
    table = daily_table(spark, str(tmp_path / "table"))
    pending = CostTable(spark, str(tmp_path / "held"), pages.PENDING_PAGES)
    replay_badly(
        "response_pages",
        lambda source: pages.start_report_loads(source, table, pending),
    )
    assert_matches_sql(table.read(), awkward_dir, "daily_cost_table")


def test_fetch_health_matches_batch_result(spark, tmp_path, awkward_dir, replay_badly):
    table = CostTable(spark, str(tmp_path / "table"), pages.HOURLY_HEALTH)
    replay_badly(
        "response_pages", lambda source: pages.start_fetch_health(source, table)
    )
    assert_matches_sql(table.read(), awkward_dir, "stream_fetch_health")
    assert "RocksDB" in (tmp_path / "checkpoint" / "offsets" / "0").read_text()


def test_line_upserts_match_batch_result(spark, tmp_path, awkward_dir, replay_badly):
    table = CostTable(spark, str(tmp_path / "table"))
    replay_badly("cost_lines", lambda source: lines.start_line_upserts(source, table))
    assert_matches_sql(table.read(), awkward_dir, "stream_upsert_lines")


def test_daily_totals_match_batch_result(spark, tmp_path, awkward_dir, replay_badly):
    amounts = CostTable(spark, str(tmp_path / "amounts"), lines.LINE_AMOUNTS)
    totals = CostTable(spark, str(tmp_path / "totals"), lines.DAILY_TOTALS)
    replay_badly(
        "cost_lines", lambda source: lines.start_daily_totals(source, amounts, totals)
    )
    assert_matches_sql(totals.read(), awkward_dir, "stream_daily_cost")


def test_running_query_ingests_files_in_batches_regardless_of_age(
    spark, tmp_path, landing
):
    table = CostTable(spark, str(tmp_path / "table"))
    for line_id in (1, 2):
        write_parquet(
            f"{landing.folder}/{line_id}.parquet", "cost_lines", [make_line(line_id)]
        )
    throttled_source = replace(
        landing, max_files_per_batch=1, interval="100 milliseconds"
    )
    query = lines.start_line_upserts(throttled_source, table)
    try:
        query.processAllAvailable()
        old_file = tmp_path / "old.parquet"
        write_parquet(old_file, "cost_lines", [make_line(3)])
        os.utime(old_file, (1, 1))
        os.link(old_file, f"{landing.folder}/3.parquet")
        query.processAllAvailable()
    finally:
        query.stop()
    assert sum(progress.numInputRows > 0 for progress in query.recentProgress) == 3
    assert values(table.read(), "line_id") == [(3,)]


def test_report_is_buffered_until_all_pages_arrive(spark, tmp_path, landing):
    table = daily_table(spark, str(tmp_path / "table"))
    pending = CostTable(spark, str(tmp_path / "held"), pages.PENDING_PAGES)
    for page_no in (3, 1, 2):
        assert not table.exists()
        payload = body([[1.0, 20250300 + page_no, "USD"]], "next" * (page_no < 3))
        file = f"{landing.folder}/{page_no}.parquet"
        write_parquet(file, "response_pages", [page(payload, page_no)])
        pages.start_report_loads(landing, table, pending).awaitTermination()
    assert table.dates() == [march(1), march(2), march(3)]
    assert pending.read().isEmpty()


def test_only_incomplete_reports_stay_pending_and_replay_is_idempotent(spark, tmp_path):
    table = daily_table(spark, str(tmp_path / "table"))
    pending = CostTable(spark, str(tmp_path / "held"), pages.PENDING_PAGES)
    first_batch = [
        page(body([[1.0]], "next"), scope_id=scope) for scope in ("ends", "waits")
    ]
    second_batch = [
        page(body([[2.0]]), 2, scope_id="ends"),
        page(body(), 3, scope_id="waits"),
    ]
    initial_scratch_count = count_scratch_entries(spark)
    for batch in (first_batch, second_batch, second_batch + first_batch):
        pages.store_pages(frame(spark, "response_pages", batch), table, pending)
        if batch is not first_batch:
            assert values(pending.read(), "scope_id", "page_no") == [
                ("waits", 1),
                ("waits", 3),
            ]
            assert values(table.read(), "_source_scope", "PreTaxCost") == [
                ("ends", 2.0)
            ]
    assert count_scratch_entries(spark) == initial_scratch_count


def test_empty_group_total_is_deleted_without_rewriting_other_partitions(
    spark, tmp_path, landing
):
    amounts = CostTable(spark, str(tmp_path / "amounts"), lines.LINE_AMOUNTS)
    totals = CostTable(spark, str(tmp_path / "totals"), lines.DAILY_TOTALS)

    def ingest_batch(name, *rows):
        write_parquet(f"{landing.folder}/{name}.parquet", "cost_lines", list(rows))
        lines.start_daily_totals(landing, amounts, totals).awaitTermination()

    ingest_batch("first", make_line(1, 5.0), make_line(2, 1.0, march(2)))
    files_before = list_data_files(totals.folder(march(2)))
    ingest_batch("second", make_line(3, 4.0, billing_currency_code="EUR"))
    assert values(totals.read(), "usage_date", "currency", "total_cost") == [
        (march(1), "EUR", 4.0),
        (march(2), "USD", 1.0),
    ]
    assert list_data_files(totals.folder(march(2))) == files_before
