"""A long-running batched load that can be stopped and resumed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_date

from costlake.operators.ranges import build_range_filters, compute_range_bounds
from costlake.schema import REPORT_FIELDS, REPORT_KEY, struct
from costlake.sinks.table import CostTable
from costlake.sources.reports import Reports, is_loadable
from costlake.storage import exists, release


def _report_sort_key(run_id: Column, scope_id: Column, window_end: Column) -> Column:
    """Build a report's sort key: date first, so a batch rewrites few partitions, then a hash."""
    return unix_date(window_end) * 2**32 + F.hash(run_id, scope_id)


def load_resumably(
    pages: DataFrame,
    table: CostTable,
    ledger_path: str,
    *,
    batches: int = 8,
    stop_after: int | None = None,
) -> int:
    """Upsert the valid reports not yet in the ledger and return the number of rows written.

    Pending reports are split into ``batches`` of roughly equal size. Each batch is upserted before
    it is recorded in the ledger, and upserts are idempotent, so a crash between the two steps
    causes no data loss or duplicates. ``stop_after`` limits the number of batches per call, for
    loads that must fit a time window. Invalid reports are not recorded and are retried on every
    run, so a batch of only invalid reports doesn't count toward the limit. Pages are decoded one
    batch at a time, so stopping early wastes no decoding work.
    """
    spark = pages.sparkSession
    if exists(spark, ledger_path):
        ledger = spark.read.schema(struct(**REPORT_FIELDS)).parquet(ledger_path)
        pages = pages.join(ledger, list(REPORT_KEY), "left_anti")
    sort_key = _report_sort_key(col("run_id"), col("scope_id"), col("window_end"))
    rows_written = batches_loaded = 0
    for batch_filter in build_range_filters(
        sort_key, compute_range_bounds(pages, sort_key, batches) if batches > 1 else []
    ):
        if batches_loaded == stop_after:
            break
        reports = Reports.decode(pages.filter(batch_filter))
        try:
            row_count = table.upsert(reports.daily_costs(), only_newer=True)
            ledger_entries = (
                reports.verdicts()
                .filter(is_loadable())
                .select(*REPORT_KEY, "rows_written")
            )
            ledger_entries.write.mode("append").parquet(ledger_path)
            batches_loaded += row_count > 0 or not ledger_entries.isEmpty()
        finally:
            release(reports.pages)
        rows_written += row_count
    return rows_written
