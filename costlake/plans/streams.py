"""Jobs that replay a landed table through its streaming load to simulate scheduled runs.

The table is split into batches. After each batch lands, the stream resumes from its checkpoint,
processes the new data and stops.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import unix_micros
from pyspark.sql.streaming import StreamingQuery

from costlake.loads.exports import quarantine_table
from costlake.operators.ranges import split_by_range
from costlake.plans import resolve_output_folder
from costlake.schema import ARRIVAL, COST, EXPORT_ITEMS, LINEAGE_FIELDS
from costlake.sinks.table import CostTable
from costlake.sinks.widening import daily_table
from costlake.sources.dataset import Dataset
from costlake.streaming import exports, lines, pages
from costlake.streaming.landing import LandingZone

_NUM_DELIVERIES = 3


def _replay_deliveries(
    rows: DataFrame,
    landed_at: str,
    out: str,
    start: Callable[[LandingZone], StreamingQuery],
) -> None:
    landing = LandingZone(rows.sparkSession, f"{out}/landing", f"{out}/checkpoint")
    for batch_df in split_by_range(rows, unix_micros(landed_at), _NUM_DELIVERIES):
        batch_df.write.mode("append").parquet(landing.folder)
        start(landing).awaitTermination()


def stream_load_reports(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Stream response pages into the daily cost table and return its rows."""
    out = resolve_output_folder(spark, out)
    table = daily_table(spark, f"{out}/table")
    pending_table = CostTable(spark, f"{out}/held", pages.PENDING_PAGES)
    start = partial(pages.start_report_loads, table=table, held=pending_table)
    _replay_deliveries(
        Dataset(spark, data_dir).response_pages(), "fetched_at", out, start
    )
    return table.read().drop(ARRIVAL)


def stream_fetch_health(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Return hourly counts of throttled, denied, failed and malformed API responses."""
    out = resolve_output_folder(spark, out)
    table = CostTable(spark, f"{out}/table", pages.HOURLY_HEALTH)
    start = partial(pages.start_fetch_health, table=table)
    _replay_deliveries(
        Dataset(spark, data_dir).response_pages(), "fetched_at", out, start
    )
    return table.read().drop("fetch_date")


def stream_upsert_lines(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Upsert line items, including arbitrarily late corrections, and return the main columns."""
    out = resolve_output_folder(spark, out)
    table = CostTable(spark, f"{out}/table")
    start = partial(lines.start_line_upserts, table=table)
    _replay_deliveries(
        Dataset(spark, data_dir).cost_lines(), "delivered_at", out, start
    )
    charge_cols = ("subscription_id", "resource_id", "meter_id")
    amount_cols = ("quantity", COST, "billing_currency_code")
    return table.read().select(
        "line_id", *charge_cols, *amount_cols, "tags", *LINEAGE_FIELDS
    )


def stream_daily_cost(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Return totals per scope, day and currency, updated as lines arrive or are restated."""
    out = resolve_output_folder(spark, out)
    amounts = CostTable(spark, f"{out}/amounts", lines.LINE_AMOUNTS)
    totals = CostTable(spark, f"{out}/table", lines.DAILY_TOTALS)
    start = partial(lines.start_daily_totals, amounts=amounts, totals=totals)
    _replay_deliveries(
        Dataset(spark, data_dir).cost_lines(), "delivered_at", out, start
    )
    return totals.read()


def stream_export_files(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Append each export file's valid records exactly once and return the per-file load log."""
    out = resolve_output_folder(spark, out)
    table = CostTable(spark, f"{out}/table", EXPORT_ITEMS)
    quarantine = quarantine_table(spark, f"{out}/quarantine")
    log = CostTable(spark, f"{out}/log", exports.FILE_LOG)
    start = partial(
        exports.start_export_loads, table=table, quarantine=quarantine, log=log
    )
    _replay_deliveries(Dataset(spark, data_dir).export_files(), "landed_at", out, start)
    return log.read().drop("landed_date")
