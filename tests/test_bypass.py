"""Tests that rows bypass unnecessary shuffles without changing the results."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, count_if, isnotnull

from costlake.analytics import coverage
from costlake.loads.resumable import load_resumably
from costlake.operators import bypass, merge
from costlake.operators.lineage import as_line_items
from costlake.operators.placement import DateSizes, DatePartitioner
from costlake.schema import DAILY_COSTS, LINE_ITEMS
from costlake.sinks import maintenance
from costlake.sinks.table import CostTable
from costlake.sources.reports import Reports
from costlake.streaming.landing import LandingZone
from costlake.streaming.lines import start_line_upserts
from costlake.streaming.pages import PENDING_PAGES, store_pages
from tests.helpers import body, frame, make_line, march, page, values, write_parquet


@pytest.fixture
def table(spark, tmp_path, monkeypatch):
    """Return a table with the shuffle bypass threshold lowered to 20 rows per date."""
    monkeypatch.setattr(bypass, "MIN_ROWS_IN_PLACE", 20)
    return CostTable(spark, str(tmp_path / "table"))


@pytest.fixture
def moved(monkeypatch):
    """Record the number of rows shuffled by each merge."""
    counts = []
    original_shuffle = DatePartitioner.shuffle

    def shuffle_spy(partitioner, df):
        counts.append(df.count())
        return original_shuffle(partitioner, df)

    monkeypatch.setattr(DatePartitioner, "shuffle", shuffle_spy)
    return counts


def charges(line_ids, day=march(1)):
    return [
        make_line(line_id, day=day, resource_id=str(line_id)) for line_id in line_ids
    ]


def items(spark, lines):
    return as_line_items(frame(spark, "cost_lines", lines)).coalesce(1)


def test_flags_all_duplicate_keys_with_few_false_positives(spark):
    df = spark.range(100_000).union(spark.range(50_000))
    flagged_df = bypass.flag_possible_duplicates(df, ["id"]).filter(
        bypass.MAYBE_DUPLICATE
    )
    true_positives, false_positives = flagged_df.agg(
        *map(count_if, (df.id < 50_000, df.id >= 50_000))
    ).first()
    assert true_positives == 100_000 and false_positives < 100


def test_stream_shuffles_only_restated_and_late_lines(spark, tmp_path, table, moved):
    table.append(items(spark, charges(range(10, 60))))
    landing = LandingZone(
        spark, str(tmp_path / "landing"), str(tmp_path / "checkpoint")
    )
    restated_lines = [make_line(1, resource_id="10"), make_line(200, resource_id="11")]
    incoming_lines = (
        charges(range(60, 100), None) + restated_lines + charges([201], march(2))
    )
    write_parquet(f"{landing.folder}/1.parquet", "cost_lines", incoming_lines)
    start_line_upserts(landing, table).awaitTermination()
    assert values(table.read(), "line_id") == [
        (n,) for n in (10, *range(12, 100), 200, 201)
    ]
    assert moved == [5]


def test_upsert_shuffles_only_rows_with_duplicate_keys(spark, table, moved):
    table.append(items(spark, charges([0, *range(50)])))
    batch_df = items(
        spark, [*charges(range(50, 100)), make_line(100, None, resource_id="0")]
    )
    expected = [*((n, 1.0) for n in range(1, 100)), (100, None), (100, None)]
    for _ in range(2):
        assert table.upsert(batch_df) == 51
        assert values(table.read(), "line_id", "cost_in_billing_currency") == expected
    assert moved == [3, 103]


def test_partitions_of_wide_rows_are_sized_for_in_memory_sort(spark):
    partitioner = DatePartitioner(
        DateSizes(Counter({march(1): 10**7}), Counter()), LINE_ITEMS, cores=4
    )
    assert partitioner.shuffle(items(spark, charges([1]))).rdd.getNumPartitions() > 50


def test_deduplication_shuffles_only_duplicates(spark, table, moved):
    table.create(items(spark, [*charges(range(50)), make_line(50, resource_id="0")]))
    assert maintenance.remove_duplicates(table) == [march(1)]
    assert values(table.read(), "line_id") == [(n,) for n in range(1, 51)]
    assert moved == [2]


def test_merge_preview_shuffles_values_only_for_matched_keys(spark, monkeypatch):
    grouped_rows = []
    original_group_by_key = merge.group_by_key

    def group_by_key_spy(df, key):
        grouped_rows.extend(values(df, "_order", isnotnull("_row._values")))
        return original_group_by_key(df, key)

    monkeypatch.setattr(merge, "group_by_key", group_by_key_spy)
    target_df = items(
        spark,
        [
            *charges([1, 2]),
            make_line(3, resource_id="2"),
            make_line(4, resource_id=None),
        ],
    )
    source_df = items(
        spark, [make_line(5, resource_id=None, tags="new"), *charges([6])]
    )
    preview_df = merge.preview_merge(
        target_df, source_df, ["resource_id"], "line_id", ["tags"]
    )
    assert values(preview_df, "*") == [
        (None, "update", 4, 5, 1),
        ("1", "untouched", 1, None, None),
        ("2", "untouched", 3, None, None),
        ("6", "insert", None, 6, None),
    ]
    assert grouped_rows == [(2, False), (3, False), (4, True), (5, True)]


def test_restatements_are_computed_only_for_changed_daily_costs(spark, monkeypatch):
    processed_currencies = set()
    original_keep_last = coverage.keep_last

    def keep_last_spy(df, key, order):
        processed_currencies.update(currency for (currency,) in values(df, "currency"))
        return original_keep_last(df, key, order)

    monkeypatch.setattr(coverage, "keep_last", keep_last_spy)
    costs = {
        "USD": (1.0, 1.0),
        "EUR": (1.0, 2.0),
        None: (None, 3.0),
        "JPY": (None, None),
    }
    pages = [
        page(
            body(
                [[cost[run_id], 20250301, currency] for currency, cost in costs.items()]
            ),
            run_id=run_id,
        )
        for run_id in (0, 1)
    ]
    restatements_df = coverage.daily_restatements(
        Reports.decode(frame(spark, "response_pages", pages))
    )
    assert values(restatements_df, "currency", "old_cost", "new_cost") == [
        (None, None, 3),
        ("EUR", 1, 2),
    ]
    assert processed_currencies == {"EUR", None}


@pytest.fixture
def judged(monkeypatch):
    """Record the IDs of runs whose pages are aggregated for report validation."""
    run_ids = set()
    original_verdicts = Reports.verdicts

    def verdicts_spy(reports):
        run_ids.update(run_id for (run_id,) in values(reports.pages, "run_id"))
        return original_verdicts(reports)

    monkeypatch.setattr(Reports, "verdicts", verdicts_spy)
    return run_ids


@pytest.fixture
def plain_unfinished_and_undated(spark):
    pages = [
        page(body([[1.0]]), run_id=1),
        page(body([[2.0]], "next"), run_id=2),
        page(body([[3.0]]), run_id=3, end=march(2)),
    ]
    return frame(spark, "response_pages", pages)


def test_load_skips_aggregation_for_trivially_valid_reports(
    plain_unfinished_and_undated, judged
):
    reports = Reports.decode(plain_unfinished_and_undated, extra_columns=True)
    assert values(reports.daily_costs(), "PreTaxCost") == [(1.0,)]
    assert judged == {2, 3}


def test_stop_after_continues_past_failures_without_decoding_later_batches(
    spark, tmp_path, monkeypatch
):
    decoded_dates = []
    original_decode = Reports.decode

    def decode_spy(df):
        decoded_dates.extend(day for (day,) in values(df, "window_end"))
        return original_decode(df)

    monkeypatch.setattr(Reports, "decode", decode_spy)
    bodies = {1: None, 2: body([[2.0]]), 3: body([[3.0]])}
    pages_df = frame(
        spark, "response_pages", [page(bodies[day], start=march(day)) for day in bodies]
    )
    daily_table = CostTable(spark, str(tmp_path / "daily"), DAILY_COSTS)
    pages_df = pages_df.union(pages_df.filter(col("window_end") > march(1))).union(
        pages_df.filter(col("window_end") > march(2))
    )
    assert (
        load_resumably(
            pages_df, daily_table, str(tmp_path / "ledger"), batches=3, stop_after=1
        )
        == 1
    )
    assert set(decoded_dates) == {march(1), march(2)}


def test_stream_skips_aggregation_for_trivially_valid_reports(
    tmp_path, plain_unfinished_and_undated, judged
):
    spark = plain_unfinished_and_undated.sparkSession
    daily_table = CostTable(spark, str(tmp_path / "daily"), DAILY_COSTS)
    pending_table = CostTable(spark, str(tmp_path / "held"), PENDING_PAGES)
    store_pages(plain_unfinished_and_undated, daily_table, pending_table)
    assert values(daily_table.read(), "PreTaxCost", "_cost_date") == [(1.0, march(1))]
    assert values(pending_table.read(), "run_id") == [(2,)]
    assert judged == {2, 3}


def test_append_rebalances_only_small_date_groups(spark, tmp_path, table, monkeypatch):
    rebalanced_ids = []
    original_by_date = CostTable._by_date

    def by_date_spy(self, df):
        rebalanced_ids.extend(values(df, "line_id"))
        return original_by_date(self, df)

    monkeypatch.setattr(CostTable, "_by_date", by_date_spy)
    write_parquet(tmp_path / "a", "cost_lines", charges(range(30)))
    write_parquet(
        tmp_path / "b", "cost_lines", charges(range(30, 60), None) + charges([60, None])
    )
    first_df, second_df = (
        as_line_items(spark.read.parquet(str(tmp_path / name))) for name in "ab"
    )
    assert table.append(first_df.union(second_df)) == 62
    assert values(table.read(), "*") == values(first_df.union(second_df), "*")
    assert rebalanced_ids == [(None,), (60,)]
    assert table.append(first_df) == 30
