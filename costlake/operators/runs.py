"""Resolve run configs into work items and summarize their load results."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    date_sub,
    explode,
    greatest,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    unix_micros,
    when,
    zeroifnull,
)

from costlake.functions.dates import (
    date_sequence,
    lifetime_start,
    utc_day,
    window_label,
)
from costlake.functions.scopes import scope_list, scope_name
from costlake.functions.text import ascii_lower, evaluate_once
from costlake.schema import REPORT_KEY
from costlake.sources.reports import is_loadable

# The storage_mode setting that selects the table sink; every other value selects CSV.
TABLE_STORAGE_MODE = "delta"

VALIDATION_ERRORS = {
    "no_scopes": "no scope is configured",
    "half_range": "a range needs both a start and an end",
    "reversed_range": "the range starts after it ends",
    "bad_days": "a backfill needs at least one day",
}


def resolve_runs(runs: DataFrame, as_of: date | None = None) -> DataFrame:
    """Validate each run's config and resolve its scopes, date range and sink before fetching.

    ``run_mode`` is chosen in order of precedence: lifetime, range, backfill, date, then yesterday
    as the default. Arguments for other modes are ignored. ``problem`` is a ``VALIDATION_ERRORS``
    key or null; when it is set, ``first_day`` and ``last_day`` are null. Relative dates are based
    on ``as_of``, which defaults to the run's UTC start date.
    """
    today = utc_day("started_at") if as_of is None else lit(as_of)
    yesterday = date_sub(today, 1)
    start, end, num_days, day = map(
        col, ("arg_start", "arg_end", "arg_days", "arg_date")
    )
    range_error = when(start.isNull() | end.isNull(), "half_range").when(
        start > end, "reversed_range"
    )

    def build_request(
        mode: str, first: Column, last: Column, error: Column | None = None
    ) -> Column:
        return struct(
            lit(mode).alias("mode"),
            first.alias("first"),
            last.alias("last"),
            lit(error).cast("string").alias("problem"),
        )

    backfill_start = date_sub(today, greatest(num_days, lit(1)))
    request = (
        when(
            col("arg_lifetime"), build_request("lifetime", lifetime_start(today), today)
        )
        .when(
            start.isNotNull() | end.isNotNull(),
            build_request("range", start, end, range_error),
        )
        .when(
            num_days.isNotNull(),
            build_request(
                "backfill", backfill_start, yesterday, when(num_days < 1, "bad_days")
            ),
        )
        .when(day.isNotNull(), build_request("date", day, day))
        .otherwise(build_request("yesterday", yesterday, yesterday))
    )
    scope_ids = array_distinct(scope_list(col("scopes")))
    error = when(size("scope_ids") == 0, "no_scopes").otherwise(col("asked.problem"))
    is_table_sink = ascii_lower("storage_mode") == TABLE_STORAGE_MODE
    parsed_df = runs.withColumn("asked", request).withColumn(
        "scope_ids", evaluate_once(scope_ids)
    )
    return parsed_df.select(
        "run_id",
        "started_at",
        "scope_ids",
        col("asked.mode").alias("run_mode"),
        error.alias("problem"),
        when(error.isNull(), col("asked.first")).alias("first_day"),
        when(error.isNull(), col("asked.last")).alias("last_day"),
        when(is_table_sink, "table").otherwise("csv").alias("sink"),
        when(is_table_sink & col("no_merge"), "append")
        .otherwise("merge")
        .alias("write_mode"),
    )


def explode_scopes(runs: DataFrame) -> DataFrame:
    """Return each run's scopes with their 1-based positions and short names, keeping duplicates."""
    exploded_df = runs.select(
        "run_id", posexplode(scope_list(col("scopes"))).alias("position", "scope_id")
    )
    return exploded_df.select(
        "run_id",
        (col("position") + 1).alias("scope_no"),
        "scope_id",
        scope_name(col("scope_id")).alias("scope_name"),
    )


def build_work_items(requests: DataFrame) -> DataFrame:
    """Build one work item per valid resolved run, distinct scope and date window.

    Backfills use one window per day so that a failed day does not affect the others. All other
    modes use a single window.
    """
    first_day = col("first_day")
    last_day = col("last_day")
    is_backfill = col("run_mode") == "backfill"
    starts = when(is_backfill, date_sequence(first_day, last_day)).otherwise(
        array(first_day)
    )
    return (
        requests.filter("problem IS NULL")
        .withColumn("scope_id", explode("scope_ids"))
        .withColumn("window_start", explode(starts))
        .withColumn(
            "window_end", when(is_backfill, col("window_start")).otherwise(last_day)
        )
        .select(
            *REPORT_KEY,
            window_label(col("window_start"), col("window_end")).alias("window_label"),
        )
    )


def load_log(work_items: DataFrame, report_statuses: DataFrame) -> DataFrame:
    """Build the load log by joining work items to the statuses of their fetched reports.

    ``status`` is the report's status, or ``not_fetched`` if there is no report. ``rows_written``
    counts source rows before any merge, not the net number of rows added to the table.
    """
    is_fetched = col("status").isNotNull()
    return work_items.join(report_statuses, list(REPORT_KEY), "left").select(
        *REPORT_KEY,
        scope_name(col("scope_id")).alias("scope_name"),
        coalesce("status", lit("not_fetched")).alias("status"),
        zeroifnull("rows_written").alias("rows_written"),
        "failed_page",
        when(is_fetched, col("message"))
        .otherwise("no page was fetched")
        .alias("message"),
        when(is_fetched, col("cause")).otherwise("not_fetched").alias("cause"),
        "fetch_error",
        "fetched_at",
    )


def list_errors(requests: DataFrame, log: DataFrame) -> DataFrame:
    """Return the count and date range of failed work items per run, scope and ``cause``.

    ``messages`` holds the distinct fetch errors. An invalid run is one error with a null scope.
    """
    invalid_runs = requests.filter("problem IS NOT NULL").select(
        "run_id", lit("invalid_run").alias("cause")
    )
    return (
        log.filter(~is_loadable())
        .unionByName(invalid_runs, allowMissingColumns=True)
        .groupBy("run_id", "scope_id", "cause")
        .agg(
            count("*").alias("error_count"),
            F.min("window_start").alias("first_day"),
            F.max("window_end").alias("last_day"),
            # Bounded by the number of days: a run has at most one work item per scope and day.
            sort_array(collect_set("fetch_error")).alias("messages"),
        )
    )


def summarize_runs(requests: DataFrame, log: DataFrame, pages: DataFrame) -> DataFrame:
    """Return one row per resolved run with its load metrics, fetch duration and success flag.

    Empty reports count as processed. Any other work item that wrote no rows counts as an error, as
    does an invalid run.
    """
    is_processed = is_loadable()
    # Both sets are bounded by the run's config: its scope list and its date range.
    windows = collect_set(when(is_processed, struct("window_start", "window_end")))
    scope_names = collect_set(when(is_processed, col("scope_name")))
    run_metrics = log.groupBy("run_id").agg(
        size(windows).cast("bigint").alias("windows"),
        sort_array(scope_names).alias("names"),
        F.sum("rows_written").alias("written"),
        count_if(~is_processed).alias("failures"),
    )
    finish_times = pages.groupBy("run_id").agg(F.max("fetched_at").alias("finished_at"))
    error_count = zeroifnull("failures") + col("problem").isNotNull().cast("int")
    elapsed_micros = unix_micros("finished_at") - unix_micros("started_at")
    return (
        requests.join(run_metrics, "run_id", "left")
        .join(finish_times, "run_id", "left")
        .select(
            "run_id",
            zeroifnull("windows").alias("windows_processed"),
            coalesce("names", array().cast("array<string>")).alias("scopes_processed"),
            zeroifnull("written").alias("total_rows"),
            error_count.alias("error_count"),
            (error_count == 0).alias("success"),
            (elapsed_micros / 1e6).alias("duration_seconds"),
        )
    )
