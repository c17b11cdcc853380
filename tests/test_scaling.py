"""Test the query plan properties that let jobs scale to large and skewed data."""

import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, date_add, lit, spark_partition_id, when

from costlake.operators.keys import keep_last
from costlake.operators.merge import Merge
from costlake.operators.skew import prepare_for_skew_join
from costlake.plans import audits, daily_loads, reports
from costlake.schema import DATE, LONG, TableSpec, struct
from costlake.session import overriding
from costlake.sinks.table import CostTable
from costlake.sources.exports import conform_records
from costlake.sources.pages import decode_chains, parse_pages
from costlake.sources.reports import Reports
from tests.helpers import (
    body,
    list_data_files,
    executed_plans,
    make_export,
    frame,
    march,
    page,
    physical_plan,
    shuffled_columns,
    write_dataset,
)

TABLE_SPEC = TableSpec(struct(id=LONG, key=LONG, day=DATE), ("day", "key"), "id", "day")

# Lower the thresholds so Spark plans a few thousand rows as it would billions.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.shuffle.partitions": "32",
}


@pytest.fixture
def as_if_large(spark):
    with overriding(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.fixture
def skewed(spark, monkeypatch):
    """Return 60,000 rows, a third of which share a single key and date."""
    monkeypatch.setattr("costlake.operators.placement._MAX_ROWS_PER_TASK", 15_000)
    key = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    day = date_add(lit(march(1)), (key % 20).cast("int"))
    return spark.range(60_000, numPartitions=8).withColumns({"key": key, "day": day})


def max_partition_fraction(df):
    """Return the fraction of rows in the largest partition, without column pruning."""
    partition_sizes = Counter(
        row[0] for row in df.select(spark_partition_id(), "*").collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def final_plan(df):
    df.collect()
    return physical_plan(df).split("== Initial Plan ==")[0]


def test_report_prunes_unused_columns(spark, sample_dir):
    with overriding(spark, {"spark.sql.maxMetadataStringLength": "5000"}):
        plan = physical_plan(reports.daily_cost(spark, sample_dir))
    (read_schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert len(read_schema.split(",")) == 8
    assert "PushedFilters: [IsNotNull(usage_date)]" in plan
    assert plan.count("Exchange") == 2


@pytest.mark.parametrize("job", [reports.consolidated_cost, reports.top_resources])
def test_reused_cost_lines_are_scanned_once(spark, sample_dir, job):
    assert final_plan(job(spark, sample_dir)).count("FileScan") == 1


def test_load_does_not_shuffle_page_bodies(spark, awkward_dir):
    no_broadcast_conf = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    with overriding(spark, no_broadcast_conf), executed_plans(spark) as plans:
        daily_loads.load_daily(spark, awkward_dir)
    shuffled = set().union(*shuffled_columns(plans))
    assert "entries" in shuffled and "body" not in shuffled


def test_hot_key_is_partially_aggregated_before_shuffle(skewed):
    _, before_shuffle = physical_plan(keep_last(skewed, ["key"], "id")).split(
        "Exchange"
    )
    assert "partial_max_by" in before_shuffle


def test_merge_shuffles_and_sorts_once_and_splits_large_partition(skewed):
    df = skewed.select("id", col("id").alias("key"), "day")
    merged_df = Merge(df, TABLE_SPEC).onto(df)
    plan = final_plan(merged_df)
    assert (plan.count("Exchange"), plan.count("Sort ")) == (1, 1)
    assert max_partition_fraction(merged_df) < 0.3


def test_merge_uses_skew_join_for_heavily_duplicated_target_key(skewed, as_if_large):
    merged_df = Merge(skewed, TABLE_SPEC).onto(skewed)
    assert "skew=true" in final_plan(merged_df)
    assert merged_df.count() == 60_000
    assert max_partition_fraction(merged_df) < 0.3


def test_prepared_aggregate_enables_skew_join(skewed, as_if_large):
    counts_df = skewed.groupBy("key").count()
    assert "skew=true" not in final_plan(skewed.join(counts_df, "key"))
    assert "skew=true" in final_plan(
        skewed.join(prepare_for_skew_join(counts_df), "key")
    )


def test_date_covered_by_many_reports_uses_skew_join(spark, tmp_path, as_if_large):
    pages = [
        page(body([[1.0]] * (run_id == 0)), run_id=run_id) for run_id in range(5000)
    ]
    data_dir = write_dataset(tmp_path, response_pages=pages)
    assert "skew=true" in final_plan(audits.vanished_daily_rows(spark, data_dir))


def test_skewed_date_partition_is_written_by_multiple_tasks(
    spark, skewed, tmp_path, as_if_large
):
    table = CostTable(spark, str(tmp_path / "table"), TABLE_SPEC)
    assert table.append(skewed) == 60_000
    assert len(list_data_files(table.folder(march(1)))) >= 8


def test_large_file_records_are_parsed_in_parallel(spark, as_if_large):
    num_records = 50_000
    content = "Quantity,Tags\n" + "".join(
        f'{n},"{n:100}\n"\n' for n in range(1, num_records + 1)
    )
    files_df = frame(
        spark, "export_files", [make_export(1, content), make_export(2, "Quantity\n1")]
    )
    records_df = conform_records(files_df).filter("quantity = record_no")
    assert records_df.count() == num_records + 1
    assert max_partition_fraction(records_df) < 1 / 8


def test_long_report_is_decoded_in_parallel_with_consecutive_row_numbers(
    spark, as_if_large
):
    num_pages = 9000
    pages = [
        page(body([[n]] * (n % 3), "next" * (n < num_pages)), n)
        for n in range(1, num_pages + 1)
    ]
    pages_df = frame(spark, "response_pages", pages)
    assert max_partition_fraction(decode_chains(parse_pages(pages_df))) < 1 / 8

    rows = (
        Reports.decode(pages_df)
        .numbered_rows()
        .select("row_no", "PreTaxCost")
        .collect()
    )
    expected = [n for n in range(1, num_pages + 1) for _ in range(n % 3)]
    assert sorted(rows) == list(enumerate(expected, start=1))
