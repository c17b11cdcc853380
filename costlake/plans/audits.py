"""Jobs that audit the completeness, freshness and consistency of loaded data."""

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costlake.analytics import coverage, deliveries
from costlake.functions.dates import utc_day
from costlake.plans import PERIOD_END
from costlake.sources.dataset import Dataset


def line_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find line items that violate the documented schema or have an unknown meter or subscription."""
    data = Dataset(spark, data_dir)
    return deliveries.line_quality_checks(
        data.cost_lines(), data.meter_catalog(), data.subscriptions()
    )


def duplicate_merge_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate merge keys within a delivery and the cost that a merge would drop."""
    return deliveries.duplicate_merge_keys(Dataset(spark, data_dir).cost_lines())


def delivery_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each scope's delivery lag to help size its backfill window."""
    return deliveries.delivery_lag_profile(Dataset(spark, data_dir).cost_lines())


def month_close_adjustments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report cost adjustments made after each month's close."""
    return deliveries.month_close_adjustments(Dataset(spark, data_dir).cost_lines())


def missed_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the date ranges that still need a backfill for each scope."""
    return coverage.find_coverage_gaps(Dataset(spark, data_dir).verdicts())


def plan_catch_up(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Plan backfill windows per scope for coverage gaps within the service's retention period.

    ``as_of`` is the planning date and defaults to the date of the latest fetch.
    """
    if as_of is None:
        pages = Dataset(spark, data_dir).response_pages()
        latest_fetch_date = pages.select(utc_day(F.max("fetched_at"))).first()[0]
        as_of = latest_fetch_date or datetime.now(timezone.utc).date()
    return coverage.plan_backfill_windows(missed_days(spark, data_dir), as_of)


def scope_freshness(
    spark: SparkSession, data_dir: str, expected_through: date = PERIOD_END
) -> DataFrame:
    """Report data freshness and repeated load failures per scope."""
    return coverage.scope_freshness(
        Dataset(spark, data_dir).verdicts(), expected_through
    )


def daily_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each restatement of a day's cost by a later fetch."""
    return coverage.daily_restatements(Dataset(spark, data_dir).reports())


def vanished_daily_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored daily cost rows that the service no longer reports."""
    return coverage.find_stale_daily_rows(Dataset(spark, data_dir).reports())


def reconcile_daily_to_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the service's daily totals against the sums of the delivered line items."""
    data = Dataset(spark, data_dir)
    return coverage.reconcile_daily_to_lines(
        data.reports().latest_readings(), data.cost_lines()
    )
