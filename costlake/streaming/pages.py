"""Streaming ingestion and health metrics for the cost service's paginated responses."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from costlake.functions.dates import utc_day, truncate_to_utc_hour
from costlake.operators.skew import prepare_for_skew_join
from costlake.schema import (
    DATE,
    DOUBLE,
    LONG,
    PAGE_KEY,
    REPORT_FIELDS,
    REPORT_KEY,
    RESPONSE_PAGES,
    TIMESTAMP,
    TableSpec,
    struct,
)
from costlake.session import overriding
from costlake.sinks.table import CostTable, Day
from costlake.sources.pages import decode_chains, parse_pages, with_outcome
from costlake.sources.reports import Reports
from costlake.storage import cached, staged
from costlake.streaming.landing import LandingZone

PENDING_PAGES = TableSpec(RESPONSE_PAGES, key=PAGE_KEY, partition="window_end")
FINISHED_REPORTS = TableSpec(
    struct(**REPORT_FIELDS), key=REPORT_KEY, partition="window_end"
)

HOURLY_HEALTH = TableSpec(
    struct(
        hour_start=TIMESTAMP,
        page_count=LONG,
        throttled=LONG,
        denied=LONG,
        other_errors=LONG,
        unreadable=LONG,
        failure_share=DOUBLE,
        fetch_date=DATE,
    ),
    key=("fetch_date", "hour_start"),
    order="page_count",
    partition="fetch_date",
)

# Page deduplication state is unbounded and would outgrow the heap, so keep it on disk in RocksDB.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def store_pages(batch_df: DataFrame, table: CostTable, held: CostTable) -> None:
    """Upsert the valid reports that a batch completes, and buffer pending pages in ``held``.

    Only buffered pages for the batch's dates are reread, and a report's pages are evicted once it
    is finished. For a finished multi-page report, only the key is retained, so that a late
    duplicate page is not buffered indefinitely. Every step is safe to replay after a restart.
    """
    join_keys = list(REPORT_KEY)
    finished_table = CostTable(
        held.spark, f"{held.path}/_finished/reports", FINISHED_REPORTS
    )
    dates = held.count_by_date(batch_df)
    new_df = batch_df.join(finished_table.read(dates), join_keys, "left_anti")
    buffered_df = held.read(dates).join(
        prepare_for_skew_join(new_df.select(*join_keys).distinct()),
        join_keys,
        "left_semi",
    )
    is_paginated = "waiting OR last_page > 1"
    with (
        cached(parse_pages(buffered_df.unionByName(new_df))) as parsed_df,
        staged(decode_chains(parsed_df), "decoded") as decoded_df,
        staged(
            Reports(decoded_df).doubtful().verdicts().filter(is_paginated), "paged"
        ) as status_df,
    ):
        table.upsert(Reports(decoded_df).daily_costs(), only_newer=True)
        with cached(
            batch_df.join(status_df.filter("waiting"), join_keys, "left_semi")
        ) as pending_df:
            held.append_missing(pending_df, PAGE_KEY)
        finished_table.append(status_df.filter("NOT waiting").select(*join_keys))
    _evict_finished_pages(held, dates, finished_table.read(dates))


def _evict_finished_pages(
    held: CostTable, dates: Iterable[Day], finished_df: DataFrame
) -> None:
    """Remove finished reports' pages for ``dates``, rewriting only the affected partitions."""
    join_keys = list(REPORT_KEY)
    if stale_dates := held.count_by_date(
        held.read(dates).join(finished_df, join_keys, "left_semi")
    ):
        remaining_df = (
            held.read(stale_dates)
            .join(finished_df, join_keys, "left_anti")
            .select(*held.grain.columns)
        )
        emptied_dates = stale_dates.keys() - held.count_by_date(remaining_df).keys()
        held.replace_dates(remaining_df)
        held.empty_dates(emptied_dates)


def start_report_loads(
    landing: LandingZone, table: CostTable, held: CostTable
) -> StreamingQuery:
    """Maintain the daily cost table as pages arrive, regardless of order or batch boundaries.

    ``held`` is a ``PENDING_PAGES`` table. Row precedence comes from the data, not arrival order, so
    a late-arriving older run never overwrites a newer one.
    """
    pages_df = landing.read(RESPONSE_PAGES)
    return landing.start(pages_df, lambda batch_df: store_pages(batch_df, table, held))


def compute_hourly_health(pages_df: DataFrame) -> DataFrame:
    """Count pages and failures by type per UTC hour, for a batch or streaming DataFrame."""
    is_error = col("outcome") == "error"
    status = zeroifnull("http_status")
    failure_conditions = {
        "throttled": is_error & (status == 429),
        "denied": is_error & status.isin(401, 403),
        "other_errors": is_error & ~status.isin(429, 401, 403),
        "unreadable": col("outcome") == "unreadable",
    }
    return (
        with_outcome(pages_df)
        .select(
            *PAGE_KEY,
            "outcome",
            "http_status",
            truncate_to_utc_hour("fetched_at").alias("hour_start"),
        )
        .dropDuplicates(list(PAGE_KEY))
        .groupBy("hour_start")
        .agg(
            count("*").alias("page_count"),
            *(
                count_if(condition).alias(name)
                for name, condition in failure_conditions.items()
            ),
        )
        .withColumn(
            "failure_share", sum(map(col, failure_conditions)) / col("page_count")
        )
    )


def start_fetch_health(
    landing: LandingZone, table: CostTable, state_partitions: int | None = None
) -> StreamingQuery:
    """Maintain an ``HOURLY_HEALTH`` table by upserting the hours that each micro-batch updates.

    ``state_partitions`` is fixed on the first run for the lifetime of the checkpoint. It defaults
    to one partition per core.
    """
    num_partitions = state_partitions or landing.spark.sparkContext.defaultParallelism
    settings = {
        **_ROCKSDB_STATE_SETTINGS,
        "spark.sql.shuffle.partitions": str(num_partitions),
    }
    health_df = compute_hourly_health(landing.read(RESPONSE_PAGES))

    def upsert_batch(batch_df: DataFrame) -> None:
        with cached(
            batch_df.withColumn("fetch_date", utc_day("hour_start"))
        ) as updates_df:
            table.upsert(updates_df)

    with overriding(landing.spark, settings):
        return landing.start(health_df, upsert_batch, output_mode="update")
