"""Data quality checks for daily costs: coverage gaps, freshness, restatements, reconciliation."""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    greatest,
    inline,
    lead,
    least,
    lit,
    make_ym_interval,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from costlake.analytics.charges import get_current_lines
from costlake.functions.dates import (
    date_sequence,
    lifetime_start,
    month_start,
    window_label,
)
from costlake.functions.money import amounts_as_doubles, to_money, total
from costlake.operators.bypass import flag_bloom_filter_matches
from costlake.operators.keys import keep_last
from costlake.operators.skew import (
    salted_join,
    with_previous_row,
    with_range_buckets,
    with_exclusive_running_sum,
)
from costlake.schema import ARRIVAL
from costlake.sources.reports import DAY_KEY, Reports, is_loadable
from costlake.storage import materialize


def find_coverage_gaps(report_statuses: DataFrame) -> DataFrame:
    """Return date ranges within each scope's requested period that no loadable report covers.

    Each report window emits +1 and -1 events on the days where coverage starts and stops. Events
    are pre-aggregated by day, so a scope's running sum covers at most one row per calendar day.
    """
    coverage_delta = is_loadable().cast("int")
    boundary_events = inline(
        array(
            struct(col("window_start").alias("day"), coverage_delta.alias("step")),
            struct(
                date_add("window_end", 1).alias("day"), (-coverage_delta).alias("step")
            ),
        )
    )
    scope_window = Window.partitionBy("scope_id").orderBy("day")
    intervals = (
        report_statuses.filter("window_start <= window_end")
        .select("scope_id", boundary_events)
        .groupBy("scope_id", "day")
        .agg(F.sum("step").alias("step"))
        .withColumns(
            {
                "covered": F.sum("step").over(scope_window) > 0,
                "until": lead("day").over(scope_window),
            }
        )
        .withColumn("gap_no", count_if("covered").over(scope_window))
    )
    return (
        intervals.filter("NOT covered AND until IS NOT NULL")
        .groupBy("scope_id", "gap_no")
        .agg(
            F.min("day").alias("gap_start"),
            date_sub(F.max("until"), 1).alias("gap_end"),
            datediff(F.max("until"), F.min("day")).alias("day_count"),
        )
        .drop("gap_no")
    )


def plan_backfill_windows(gaps: DataFrame, as_of: date) -> DataFrame:
    """Split the gaps from ``find_coverage_gaps`` into one request per gap and calendar month.

    A report succeeds or fails atomically, so long gaps are requested month by month. Days that
    are outside the service's retention period or in the future on ``as_of`` are excluded.
    """
    first_day = greatest("gap_start", lifetime_start(lit(as_of)))
    last_day = least("gap_end", lit(as_of))
    months = sequence(month_start(first_day), last_day, make_ym_interval(months=lit(1)))
    start = greatest(first_day, "month")
    end = least(last_day, F.last_day("month"))
    return (
        gaps.filter(first_day <= last_day)
        .withColumn("month", explode(months))
        .select(
            "scope_id",
            start.alias("window_start"),
            end.alias("window_end"),
            window_label(start, end).alias("window_label"),
        )
    )


def scope_freshness(report_statuses: DataFrame, expected_through: date) -> DataFrame:
    """Return each scope's latest covered date and failure count since its last successful run."""
    loadable = is_loadable()
    run_stats = materialize(
        report_statuses.groupBy("scope_id", "run_id").agg(
            count("*").alias("reports"),
            count_if(~loadable).alias("failures"),
            F.max(when(loadable, col("window_end"))).alias("covered_through"),
            F.max("last_cost_date").alias("last_cost_date"),
        ),
        "scope-runs",
    )
    run_succeeded = col("failures") < col("reports")
    scope_stats = run_stats.groupBy("scope_id").agg(
        F.sum("reports").alias("report_count"),
        F.sum("failures").alias("failed_count"),
        F.max(when(run_succeeded, col("run_id"))).alias("last_good_run_id"),
        F.max("covered_through").alias("covered_through"),
        F.max("last_cost_date").alias("last_cost_date"),
    )
    last_successful_runs = scope_stats.select("scope_id", "last_good_run_id")
    recent_failures = (
        salted_join(
            run_stats.filter(~run_succeeded),
            last_successful_runs,
            ["scope_id"],
            spread_by="run_id",
        )
        .filter("last_good_run_id IS NULL OR run_id > last_good_run_id")
        .groupBy("scope_id")
        .agg(F.sum("reports").alias("since"))
    )
    days_behind = datediff(lit(expected_through), "covered_through")
    return scope_stats.join(recent_failures, "scope_id", "left").select(
        *scope_stats.columns,
        when(days_behind < 0, 0).otherwise(days_behind).alias("days_behind"),
        zeroifnull("since").alias("failures_since"),
    )


def _filter_restatement_candidates(readings: DataFrame) -> DataFrame:
    """Return all readings for keys whose cost changed, plus a few false positives.

    Only key hashes and costs are shuffled, not full rows.
    """
    key_hash = xxhash64(*DAY_KEY)
    cost = col("cost")
    cost_changed = (F.min(cost) != F.max(cost)) | (
        bool_or(cost.isNull()) & F.max(cost).isNotNull()
    )
    costs = readings.select(key_hash.alias("hash"), cost).repartition("hash")
    changed_hashes = (
        costs.groupBy("hash")
        .agg(cost_changed.alias("differs"))
        .filter("differs")
        .select("hash")
    )
    flagged = flag_bloom_filter_matches(readings, "_unsteady", key_hash, changed_hashes)
    return flagged.filter("_unsteady").drop("_unsteady")


def daily_restatements(reports: Reports) -> DataFrame:
    """Return each daily cost change between consecutive reports, which upserts would overwrite."""
    arrival = col(ARRIVAL)
    report_key = struct(arrival.run_id, arrival.window_start, arrival.window_end)
    candidates = _filter_restatement_candidates(reports.readings()).withColumn(
        "report", report_key
    )
    readings = keep_last(candidates, (*DAY_KEY, "report"), ARRIVAL).select(
        *DAY_KEY, "report", arrival.run_id.alias("run_id"), "cost"
    )
    bucketed = with_range_buckets(readings, "run_id", like=reports.pages)
    changes = with_previous_row(bucketed, DAY_KEY, "report", ["run_id", "cost"]).filter(
        "previous IS NOT NULL AND NOT (previous.cost <=> cost)"
    )
    numbered = with_exclusive_running_sum(
        materialize(changes, "changes"), DAY_KEY, "report", lit(1)
    )
    return numbered.select(
        *DAY_KEY,
        (col("total_before") + 1).cast("int").alias("change_no"),
        col("previous.run_id").alias("old_run_id"),
        col("run_id").alias("new_run_id"),
        col("previous.cost").alias("old_cost"),
        col("cost").alias("new_cost"),
    )


def find_stale_daily_rows(reports: Reports) -> DataFrame:
    """Return stored daily costs that loadable reports from later runs cover but no longer contain.

    Upserts never delete, so these rows stay in the table. Report windows are exploded into days,
    which turns a range join on the scope into an equi-join with one row per currency on one side.
    """
    stored = reports.latest_readings().select(
        *DAY_KEY,
        col("cost").alias("stored_cost"),
        col(ARRIVAL).run_id.alias("stored_run_id"),
    )
    window_dates = explode(date_sequence(col("window_start"), col("window_end")))
    covered_days = (
        reports.verdicts().filter(is_loadable()).withColumn("cost_date", window_dates)
    )
    return (
        covered_days.join(stored, ["scope_id", "cost_date"])
        .filter("run_id > stored_run_id")
        # Grouping by a struct avoids reusing the join's partitioning, so a skewed day can be split.
        .groupBy(struct(*stored.columns).alias("stored"))
        .agg(
            count("*").alias("later_reports"),
            F.min("run_id").alias("first_absent_run_id"),
        )
        .select("stored.*", "later_reports", "first_absent_run_id")
    )


def reconcile_daily_to_lines(
    days: DataFrame, lines: DataFrame, tolerance: Decimal = Decimal("0.01")
) -> DataFrame:
    """Compare the service's ``cost`` per scope, day and currency with the sum of its line items.

    ``status`` is ``only_report``, ``only_lines``, ``match`` or ``differs``.
    """
    current_lines = get_current_lines(
        lines.filter("usage_date IS NOT NULL")
    ).withColumnRenamed("usage_date", "cost_date")
    combined = days.select(*DAY_KEY, "cost", lit(True).alias("reported")).unionByName(
        current_lines.select(*DAY_KEY, "cost", lit(False).alias("reported"))
    )
    is_reported = col("reported")
    daily_totals = combined.groupBy(*DAY_KEY).agg(
        F.max(when(is_reported, zeroifnull("cost"))).alias("reported_cost"),
        when(bool_or(~is_reported), total("cost", ~is_reported)).alias("line_cost"),
    )
    status = (
        when(col("line_cost").isNull(), "only_report")
        .when(col("reported_cost").isNull(), "only_lines")
        .when(F.abs(to_money("reported_cost") - col("line_cost")) <= tolerance, "match")
        .otherwise("differs")
    )
    return amounts_as_doubles(daily_totals.withColumn("status", status))
