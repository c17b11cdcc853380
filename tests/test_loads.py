"""Tests for the daily cost load entry points, using recorded response pages."""

from datetime import date

import pytest

import costlake
from costlake.loads.csv_reports import import_csv_reports
from costlake.loads.resumable import load_resumably
from costlake.loads.service import load_windows, replay_runs
from costlake.operators.runs import resolve_runs
from costlake.schema import DAILY_FIELDS
from costlake.sinks.table import CostTable
from costlake.sinks.widening import non_null_extras
from tests.helpers import NOON, SCOPE, body, list_data_files, frame, march, page, values


@pytest.fixture
def path(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def recorded(spark):
    return lambda *pages: costlake.RecordedTransport(
        frame(spark, "response_pages", pages)
    )


def cost(day, amount):
    return [amount, 20250300 + day, "USD"]


def make_daily_page(day, amount, **overrides):
    return page(body([cost(day, amount)]), start=march(day), **overrides)


def stored(spark, path):
    return values(costlake.daily_table(spark, path).read(), "_cost_date", "PreTaxCost")


def test_load_defaults_to_previous_day_and_csv_sink(spark, recorded, path):
    transport = recorded(make_daily_page(1, 1.0), make_daily_page(2, 2.0))
    result = costlake.run_load(
        spark, transport, f" {SCOPE},", path, as_of=march(3), run_id=1
    )
    assert (result.rows_written, result.success) == (1, True)
    assert values(
        costlake.daily_csv_store(spark, path).read(), "report_name", "PreTaxCost"
    ) == [("cost_data_2025-03-02_subscription-aaaaaaaa.csv", 2.0)]


def test_failed_scope_writes_no_rows_and_does_not_block_others(
    spark, recorded, path, tmp_path
):
    transport = recorded(
        make_daily_page(1, 1.0),
        page(body([cost(1, 5.0)], link="next"), scope_id="broken"),
        page(None, 2, scope_id="broken", http_status=503, fetch_error="busy"),
        page(body([]), scope_id="idle"),
    )
    scopes = [SCOPE, "broken", "idle", "unknown"]
    log_path = str(tmp_path / "log")
    result = costlake.load_days(
        spark,
        transport,
        scopes,
        path,
        [march(1), "2025-03-01"],
        run_id=1,
        log_path=log_path,
    )
    assert stored(spark, path) == [(march(1), 1.0)]
    assert values(spark.read.parquet(log_path), "scope_id", "status", "message") == [
        ("broken", "failed", "page 2 could not be fetched: busy"),
        ("idle", "empty", None),
        (SCOPE, "ok", None),
        ("unknown", "not_fetched", "no page was fetched"),
    ]
    assert not result.success
    assert values(result.errors, "scope_id", "cause", "first_day", "messages") == [
        ("broken", "server", march(1), ["busy"]),
        ("unknown", "not_fetched", march(1), []),
    ]
    assert values(result.summary, "scopes_processed", "total_rows", "error_count") == [
        (["idle", "subscription-aaaaaaaa"], 1, 2)
    ]


def test_empty_reports_create_no_table(spark, recorded, path, tmp_path):
    result = costlake.load_days(
        spark, recorded(page(body())), SCOPE, path, [march(1)], run_id=1
    )
    assert result.success
    assert not (tmp_path / "out").exists()


def test_backfill_replaces_restated_days_and_is_idempotent(spark, recorded, path):
    transport = recorded(
        make_daily_page(1, 1.0),
        make_daily_page(2, 2.0),
        make_daily_page(2, 2.5, run_id=2),
        make_daily_page(3, 3.0, run_id=2),
    )
    initial_result = costlake.load_days(
        spark, transport, SCOPE, path, [march(1), march(2)], run_id=1
    )
    assert values(initial_result.summary, "windows_processed") == [(2,)]
    unchanged_file = list_data_files(path)[0]
    for _ in range(2):
        costlake.load_backfill(
            spark, transport, SCOPE, path, 2, as_of=march(4), run_id=2
        )
        assert stored(spark, path) == [
            (march(1), 1.0),
            (march(2), 2.5),
            (march(3), 3.0),
        ]
    assert unchanged_file in list_data_files(path)


@pytest.mark.parametrize("page_size", [1, 3, 7])
def test_range_load_assigns_cost_dates_regardless_of_page_size(
    spark, recorded, path, page_size
):
    rows = [cost(day, float(day)) for day in range(1, 8)]
    pages = [
        page(
            body(rows[offset : offset + page_size], "next" * (offset + page_size < 7)),
            page_no,
            end=march(7),
        )
        for page_no, offset in enumerate(range(0, 7, page_size), start=1)
    ]
    costlake.load_range(
        spark, recorded(*pages), SCOPE, path, march(1), march(7), run_id=1
    )
    assert stored(spark, path) == [(march(day), float(day)) for day in range(1, 8)]


def test_lifetime_takes_precedence_over_other_date_arguments(spark, recorded, path):
    transport = recorded(
        page(body([cost(1, 1.0)]), start=date(2024, 2, 29), end=march(31))
    )
    ignored_options = {"backfill_days": 0, "days": [march(1), march(2)]}
    result = costlake.load_lifetime(
        spark, transport, SCOPE, path, march(31), run_id=1, **ignored_options
    )
    assert values(result.log, "status") == [("ok",)]
    assert stored(spark, path) == [(march(1), 1.0)]


def test_reload_without_merge_appends_duplicates(spark, recorded, path):
    transport = recorded(make_daily_page(1, 1.0))
    for _ in range(2):
        costlake.load_days(
            spark, transport, SCOPE, path, [march(1)], run_id=1, merge=False
        )
    assert stored(spark, path) == [(march(1), 1.0)] * 2


@pytest.mark.parametrize(
    ("scopes", "arguments"),
    [
        (" , ", {}),
        ("your-scope", {}),
        (SCOPE, {"backfill_days": 0}),
        (SCOPE, {"start": march(1)}),
        (SCOPE, {"start": march(2), "end": march(1)}),
        (SCOPE, {"days": ["2025-02-30"]}),
        (SCOPE, {"sink": "paper"}),
        (SCOPE, {"extra_columns": True}),
    ],
)
def test_invalid_run_is_rejected_before_fetching(spark, path, scopes, arguments):
    with pytest.raises(costlake.InvalidRun):
        costlake.run_load(spark, None, scopes, path, **arguments)


def test_failed_windows_can_be_retried_from_load_log(spark, recorded, path):
    transport = recorded(
        make_daily_page(1, 1.0),
        make_daily_page(1, 9.0, run_id=2),
        make_daily_page(2, 2.0, run_id=2),
    )
    initial_result = costlake.load_backfill(
        spark, transport, SCOPE, path, 2, as_of=march(3), run_id=1
    )
    failures_df = initial_result.log.filter("message IS NOT NULL")
    assert load_windows(
        failures_df, transport, costlake.daily_table(spark, path), run_id=2
    ).success
    assert stored(spark, path) == [(march(1), 1.0), (march(2), 2.0)]


def test_replays_run_history_into_existing_table(spark, recorded, path):
    transport = recorded(
        *(make_daily_page(1, float(run_id), run_id=run_id) for run_id in range(1, 5))
    )
    settings = {
        "started_at": NOON,
        "scopes": SCOPE,
        "storage_mode": "delta",
        "arg_date": march(1),
    }
    for no_merge_by_run in ({1: False}, {2: True, 3: False, 4: True}):
        runs = [
            dict(settings, run_id=run_id, no_merge=no_merge)
            for run_id, no_merge in no_merge_by_run.items()
        ]
        requests_df = resolve_runs(frame(spark, "load_runs", runs))
        replay_runs(requests_df, transport, costlake.daily_table(spark, path))
    assert stored(spark, path) == [(march(1), 3.0), (march(1), 3.0), (march(1), 4.0)]


def test_csv_import_keeps_latest_records_and_quarantines_invalid_rows(
    spark, recorded, path, tmp_path
):
    folder = tmp_path / "reports"
    (folder / "_team").mkdir(parents=True)
    (folder / "range.csv").write_text(
        "PreTaxCost,UsageDate,Currency,_source_scope,_ingestion_timestamp,_cost_date\n"
        "1.0,20250301,USD,s,2025-03-05T06:00:00.123456,2025-03-01_to_2025-03-03\n"
        "2.0,20250302.0,USD,s,2025-03-05T06:00:00.123456,2025-03-01_to_2025-03-03\n"
        "3.0,20250303,USD,s,2025-03-05T06:00:00.123456,2025-03-01_to_2025-03-03\n"
        "4.0,20250230,USD,s,2025-03-05T06:00:00.123456,2025-03-01_to_2025-03-03\n"
    )
    (folder / "_team" / ".day.csv").write_text(
        "_cost_date,_ingestion_timestamp,_source_scope,Currency,PreTaxCost\n"
        "2025-03-01,2025-03-05T06:00:00.123456,s,USD,1.5\n"
        "2025-03-02,2025-03-05T07:00:00,s,USD,2.5\n"
        "2025-03-02,2025-03-06T07:00:00,s,USD,n/a\n"
        "2025-03-02,3/6/2025 7:00,s,USD,9\n"
        "2025-03-02,2025-03-06T07:00:00,,USD,9\n"
        "2025-03-02\n"
    )
    transport = recorded(make_daily_page(3, 3.5, scope_id="s"))
    costlake.load_days(spark, transport, "s", path, [march(3)], run_id=1)
    for _ in range(2):
        imported_count, rejected_count, quarantine_path = import_csv_reports(
            spark, str(folder), path
        )
        assert (imported_count, rejected_count) == (5, 5)
        assert stored(spark, path) == [
            (march(1), 1.0),
            (march(2), 2.5),
            (march(3), 3.5),
        ]
    assert values(
        spark.read.parquet(quarantine_path), "path", "record_no", "reason"
    ) == [
        ("_team/.day.csv", 3, "bad_cost"),
        ("_team/.day.csv", 4, "no_ingestion_time"),
        ("_team/.day.csv", 5, "no_scope"),
        ("_team/.day.csv", 6, "field_count"),
        ("range.csv", 4, "no_cost_date"),
    ]


def test_extra_columns_evolve_schema_and_are_preserved_by_default_loads(
    spark, recorded, path
):
    def load_scope(scope, extra_fields, **options):
        response_body = body(
            [[*cost(1, 1.0), *extra_fields.values()]],
            columns=[*DAILY_FIELDS, *extra_fields],
        )
        transport = recorded(page(response_body, scope_id=scope))
        costlake.load_days(
            spark, transport, scope, path, [march(1)], run_id=1, **options
        )

    load_scope("a", {"Cost Status": "final", "_cost_date": "x"}, extra_columns=True)
    load_scope("b", {"currency": True, "a.b": 2.5}, extra_columns=True)
    load_scope("c", {"Cost Status": "ignored"})
    table = costlake.daily_table(spark, path)
    assert table.grain.optional == ("Cost Status", "extra1_a_b", "extra1_currency")
    assert values(
        table.read(), "_source_scope", "Currency", non_null_extras(table)
    ) == [
        ("a", "USD", [("Cost Status", "final")]),
        ("b", "USD", [("a.b", "2.5"), ("currency", "true")]),
        ("c", "USD", []),
    ]


def test_restart_skips_completed_reports_and_reprocesses_uncheckpointed_batch(
    spark, path, tmp_path, monkeypatch
):
    days = range(1, 7)
    pages_df = frame(
        spark,
        "response_pages",
        [
            make_daily_page(day, float(run_id), run_id=run_id)
            for day in days
            for run_id in (1, 2)
        ],
    )
    table = costlake.daily_table(spark, path)
    checkpoint_path = str(tmp_path / "ledger")
    completed_count = load_resumably(
        pages_df, table, checkpoint_path, batches=3, stop_after=1
    )
    assert 0 < completed_count < 12

    original_upsert = CostTable.upsert

    def upsert_then_crash(*args, **kwargs):
        original_upsert(*args, **kwargs)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(CostTable, "upsert", upsert_then_crash)
        load_resumably(pages_df, table, checkpoint_path, batches=2)

    assert (
        load_resumably(pages_df, table, checkpoint_path, batches=2)
        == 12 - completed_count
    )
    assert load_resumably(pages_df, table, checkpoint_path) == 0
    assert stored(spark, path) == [(march(day), 2.0) for day in days]
