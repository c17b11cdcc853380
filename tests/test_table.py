"""Tests for cost table create, append, upsert and read operations."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import current_timezone, date_add, lit

from costlake.analytics import spend
from costlake.operators.lineage import as_delivered_lines, as_line_items, as_readings
from costlake.operators.merge import Merge
from costlake.plans.line_items import create_cost_table
from costlake.schema import (
    COST,
    COST_DATE,
    DAILY_COSTS,
    STRING,
    SchemaMismatchError,
    struct,
)
from costlake.session import create_local_df, overriding
from costlake.sinks.table import CostTable, DuplicateKeysError
from costlake.sources.dataset import Dataset
from tests.helpers import SCOPE, list_data_files, frame, make_line, march, values


@pytest.fixture
def table(spark, tmp_path):
    return CostTable(spark, str(tmp_path / "table"))


@pytest.fixture
def items(spark):
    return lambda *lines: as_line_items(frame(spark, "cost_lines", lines))


def test_create_partitions_by_date_and_preserves_null_dates(table, items):
    assert (
        table.create(
            items(make_line(1), make_line(2, day=march(2)), make_line(3, day=None))
        )
        == 3
    )
    assert table.dates() == [march(1), march(2), None]
    assert values(table.read(), "line_id", COST_DATE) == [
        (1, march(1)),
        (2, march(2)),
        (3, None),
    ]
    with pytest.raises(FileExistsError):
        table.create(items(make_line(4)))


def test_empty_batch_does_not_create_table(table, items):
    assert table.create(items()) == table.append(items()) == table.upsert(items()) == 0
    assert not Path(table.path).exists()


def test_append_allows_duplicates_and_preserves_existing_files(table, items):
    table.append(items(make_line(1)))
    initial_files = list_data_files(table.path)
    assert table.append(items(make_line(1))) == 1
    assert values(table.read(), "line_id") == [(1,), (1,)]
    assert set(initial_files) < set(list_data_files(table.path))


def test_append_missing_skips_existing_keys(table, items):
    assert table.append_missing(items(make_line(1)), ["line_id"]) == 1
    assert table.append_missing(items(make_line(1), make_line(2)), ["line_id"]) == 1
    assert values(table.read(), "line_id") == [(1,), (2,)]


@pytest.mark.parametrize(
    "spoil",
    [
        lambda df: df.drop("tags"),
        lambda df: df.withColumn("extra", lit(1)),
        lambda df: df.withColumn("quantity", lit("many")),
    ],
)
def test_rejects_batch_with_schema_mismatch(spark, table, items, spoil):
    with pytest.raises(SchemaMismatchError):
        table.append(spoil(items(make_line(1))))
    with pytest.raises(SchemaMismatchError):
        as_line_items(spoil(frame(spark, "cost_lines", [make_line(1)])))
    assert not table.exists()


def test_create_cost_table_rejects_source_files_with_missing_columns(spark, tmp_path):
    lines_df = frame(spark, "cost_lines", [make_line(1)])
    lines_df.drop("tags").write.parquet(str(tmp_path / "cost_lines.parquet"))
    with pytest.raises(
        SchemaMismatchError, match="tags is absent but should be string"
    ):
        create_cost_table(spark, str(tmp_path))


def test_append_rejects_rows_with_different_grain(spark, table, items):
    table.create(items(make_line(1)))
    daily_df = create_local_df(spark, [{COST_DATE: march(2)}], DAILY_COSTS.schema)
    with pytest.raises(SchemaMismatchError, match="the table at"):
        CostTable(spark, table.path, DAILY_COSTS).append(daily_df)


def test_upsert_updates_matched_rows_and_preserves_unmatched_rows(table, items):
    table.upsert(
        items(make_line(1), make_line(2, scope_id="other"), make_line(3, day=march(2)))
    )
    unaffected_files = [name for name in list_data_files(table.path) if "03-02" in name]

    batch_df = items(
        make_line(4, 9.0), make_line(5, None), make_line(6, 3.0, resource_id="R")
    )
    assert table.upsert(batch_df) == 3
    expected = [(2, 1.0), (3, 1.0), (5, None), (6, 3.0)]
    assert values(table.read(), "line_id", COST) == expected
    assert [
        name for name in list_data_files(table.path) if "03-02" in name
    ] == unaffected_files

    table.upsert(batch_df)
    assert values(table.read(), "line_id", COST) == expected


@pytest.mark.parametrize(("only_newer", "winner"), [(False, 1), (True, 2)])
def test_upsert_applies_older_row_unless_only_newer_is_set(
    table, items, only_newer, winner
):
    table.upsert(items(make_line(2)))
    table.upsert(items(make_line(1)), only_newer=only_newer)
    assert values(table.read(), "line_id") == [(winner,)]


@pytest.mark.parametrize(("null_safe", "stored"), [(True, 1), (False, 2)])
def test_upsert_matches_null_keys_only_when_null_safe(table, items, null_safe, stored):
    for _ in range(2):
        table.upsert(
            items(make_line(1, day=None, resource_id=None)), null_safe=null_safe
        )
    assert table.read().count() == stored


def test_upsert_rejects_duplicate_keys_in_error_mode(table, items):
    with pytest.raises(DuplicateKeysError):
        table.upsert(items(make_line(1), make_line(2)), on_duplicate="error")
    assert not table.exists()


def test_merge_does_not_overwrite_unread_partition(spark, table, items):
    table.create(items(make_line(1), make_line(2, day=march(2))))
    # The batch's date evaluates to March 1 when partition sizes are computed, but March 2 on write.
    nondeterministic_df = items(make_line(3)).withColumn(
        COST_DATE, date_add(COST_DATE, (current_timezone() == "UTC").cast("int"))
    )
    with overriding(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        merge = Merge(nondeterministic_df, table.grain)
    with overriding(spark, {"spark.sql.session.timeZone": "UTC"}):
        with pytest.raises(PySparkException, match="the batch changed"):
            table.replace_dates(merge.onto(table.read(merge.sizes.rows)), arranged=True)
    assert values(table.read(), "line_id") == [(1,), (2,)]


def test_read_window_prunes_partitions_and_filters_by_scope(spark, table, items):
    daily_lines = [make_line(day, day=march(day)) for day in range(1, 6)]
    table.create(
        items(
            *daily_lines,
            make_line(6, day=None),
            make_line(7, day=march(2), scope_id=SCOPE.upper()),
        )
    )
    scopes_df = create_local_df(
        spark, [{"scope_id": SCOPE}] * 2, struct(scope_id=STRING)
    )
    window_df = table.read_window(march(2), march(3), scopes_df)
    assert values(window_df, "line_id") == [(2,), (3,)]
    assert len(window_df.inputFiles()) == 2


def test_reports_match_between_stored_tables_and_source_data(spark, table, awkward_dir):
    dataset = Dataset(spark, awkward_dir)
    table.upsert(as_line_items(dataset.cost_lines()))
    stored_df = as_delivered_lines(table.read())
    source_df = dataset.cost_lines()
    assert values(spend.cost_rollup(stored_df), "*") == values(
        spend.cost_rollup(source_df), "*"
    )

    daily_table = CostTable(spark, f"{table.path}-daily", DAILY_COSTS)
    reports = dataset.reports()
    daily_table.upsert(reports.daily_costs())
    assert values(as_readings(daily_table.read()), "*") == values(
        reports.latest_readings(), "*"
    )


def test_charge_type_filter_applies_after_restatements(spark):
    restated_lines = [
        make_line(1, 5.0),
        make_line(2, -5.0, charge_type="Refund"),
        make_line(3, 2.0, meter_id="other"),
    ]
    usage_df = spend.daily_cost(
        frame(spark, "cost_lines", restated_lines), charge_types=["Usage"]
    )
    assert values(usage_df, "PreTaxCost", "line_count") == [(2.0, 1)]


def test_missing_table_is_logged_and_not_created_on_read(table, caplog):
    assert table.read_window(march(1), march(2)).count() == 0
    assert table.path in caplog.text
    assert values(table.stats(), "*") == [(False, None, None, None, None, None)]
    assert not Path(table.path).exists()


def test_stats_reports_one_partition_and_no_date_range_for_null_dates(table, items):
    table.create(items(make_line(1, day=None)))
    assert values(table.stats(), "*") == [(True, 1, 1, 1, None, None)]
