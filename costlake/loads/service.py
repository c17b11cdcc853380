"""Load daily costs from the cost service.

Each load uses one query plan and one write, regardless of the number of scopes and days.
Failed work items are logged without affecting the others; write failures are raised.
"""

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, datetime, timezone
from functools import partial
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from costlake.functions.scopes import report_name
from costlake.operators.runs import (
    VALIDATION_ERRORS,
    list_errors,
    load_log,
    resolve_runs,
    summarize_runs,
    build_work_items,
)
from costlake.schema import (
    ARRIVAL,
    DAILY_FIELDS,
    DAILY_COSTS,
    EXTRAS,
    LINEAGE_FIELDS,
    LOAD_RUNS,
    LONG,
    REPORT_KEY,
    STRING,
    TIMESTAMP,
    struct,
)
from costlake.session import create_local_df, write_settings
from costlake.sinks.csv_store import REPORT_NAME, CsvStore
from costlake.sinks.table import CostTable
from costlake.sinks.widening import daily_table, evolve_schema
from costlake.sources.reports import Reports
from costlake.sources.transport import Transport, prefilter_pages
from costlake.storage import materialize, release, staged

Target = CostTable | CsvStore
# A date object or a yyyy-MM-dd string.
DateLike = date | str

_RUN_SCHEMA = struct(run_id=LONG, started_at=TIMESTAMP, problem=STRING)


class InvalidRun(ValueError):
    """Raised for invalid load settings, before any data is fetched or written."""


@dataclass(frozen=True)
class LoadResult:
    """Load outcome: pre-merge ``rows_written``, a ``log`` row per work item, a ``summary`` per run.

    ``errors`` lists the failed scopes with their days, the cause and the service's messages.
    """

    rows_written: int
    log: DataFrame
    summary: DataFrame
    errors: DataFrame

    @property
    def success(self) -> bool:
        return self.errors.isEmpty()


def daily_csv_store(spark: SparkSession, path: str) -> CsvStore:
    """Return a store that holds one daily cost CSV report per window and scope name."""
    return CsvStore(
        spark, path, struct(**DAILY_FIELDS, **LINEAGE_FIELDS), DAILY_COSTS.key
    )


def _write_to_target(rows: DataFrame, target: Target, merge: bool) -> int:
    if isinstance(target, CsvStore):
        arrival = col(ARRIVAL)
        name = report_name(
            arrival.window_start, arrival.window_end, col("_source_scope_name")
        )
        return target.upsert(rows.withColumn(REPORT_NAME, name), ARRIVAL)
    if EXTRAS in rows.columns:
        rows = evolve_schema(rows, target.path)
    table = daily_table(target.spark, target.path)
    return table.upsert(rows, only_newer=True) if merge else table.append(rows)


def _load_reports(
    requests: DataFrame,
    work_items: DataFrame,
    pages: DataFrame,
    write_fn: Callable[[DataFrame], int],
    log_path: str | None,
    extra_columns: bool = False,
) -> LoadResult:
    """Write the valid reports for ``work_items``. Only the log remains in scratch storage."""
    reports = Reports.decode(
        pages, work_items.select(*REPORT_KEY), extra_columns=extra_columns
    )
    try:
        release(pages)
        rows_written = write_fn(reports.daily_costs())
        log = materialize(load_log(work_items, reports.verdicts()), "load-log")
    finally:
        release(reports.pages)
    if log_path:
        with write_settings(log.sparkSession):
            log.write.mode("append").parquet(log_path)
    # Deduplicate runs: a run that lists several days has one request per day.
    runs = requests.select(*_RUN_SCHEMA.fieldNames()).distinct()
    return LoadResult(
        rows_written, log, summarize_runs(runs, log, log), list_errors(runs, log)
    )


def _check_target(target: Target, extra_columns: bool) -> None:
    if extra_columns and isinstance(target, CsvStore):
        raise InvalidRun("extra columns can be kept only in the table sink")


def _new_run(run_id: int | None) -> dict:
    """Create a run starting now. The ID defaults to epoch microseconds, so later runs take priority."""
    return {
        "run_id": time.time_ns() // 1000 if run_id is None else run_id,
        "started_at": datetime.now(timezone.utc),
    }


def _as_date(day: DateLike | None) -> date | None:
    try:
        return date.fromisoformat(day) if isinstance(day, str) else day
    except ValueError:
        raise InvalidRun(f"{day!r} is not a date") from None


def load_requests(
    requests: DataFrame,
    transport: Transport,
    target: Target,
    *,
    merge: bool = True,
    log_path: str | None = None,
    extra_columns: bool = False,
) -> LoadResult:
    """Fetch the reports for any number of resolved runs and write them to ``target``.

    With ``merge``, a table keeps the latest row per scope, day and currency. Otherwise rows are
    appended, so reloading a day creates duplicates. CSV reports are always merged. The log is also
    appended to ``log_path`` if set. With ``extra_columns``, the table schema evolves to include
    every column that the service returns.
    """
    _check_target(target, extra_columns)
    work_items = build_work_items(requests)
    write_fn = partial(_write_to_target, target=target, merge=merge)
    return _load_reports(
        requests,
        work_items,
        transport.fetch(work_items),
        write_fn,
        log_path,
        extra_columns,
    )


def load_windows(
    windows: DataFrame,
    transport: Transport,
    target: Target,
    *,
    log_path: str | None = None,
    run_id: int | None = None,
) -> LoadResult:
    """Fetch and merge the given ``(scope_id, window_start, window_end)`` windows as a single run.

    Use this to run a catch-up plan or to retry the failed items from an earlier load's log.
    """
    run = _new_run(run_id)
    request = create_local_df(windows.sparkSession, [run], _RUN_SCHEMA)
    run_windows = windows.withColumn("run_id", lit(run["run_id"]).cast(LONG))
    with staged(run_windows.select(*REPORT_KEY).distinct(), "work") as work_items:
        write_fn = partial(_write_to_target, target=target, merge=True)
        return _load_reports(
            request, work_items, transport.fetch(work_items), write_fn, log_path
        )


def load_landed_pages(
    requests: DataFrame,
    pages: DataFrame,
    target: Target,
    *,
    merge: bool = True,
    log_path: str | None = None,
    extra_columns: bool = False,
) -> LoadResult:
    """Load every report landed by the given runs, regardless of what the runs requested."""
    _check_target(target, extra_columns)
    work_items = (
        pages.select(*REPORT_KEY).distinct().join(requests, "run_id", "left_semi")
    )
    write_fn = partial(_write_to_target, target=target, merge=merge)
    return _load_reports(
        requests,
        work_items,
        prefilter_pages(pages, requests, ["run_id"]),
        write_fn,
        log_path,
        extra_columns,
    )


def infer_runs_from_pages(pages: DataFrame) -> DataFrame:
    """Build placeholder runs from landed pages when the original run settings are unavailable."""
    runs = pages.groupBy("run_id").agg(F.min("fetched_at").alias("started_at"))
    return runs.withColumn("problem", lit(None).cast(STRING))


def replay_runs(
    requests: DataFrame,
    transport: Transport,
    table: CostTable,
    *,
    log_path: str | None = None,
) -> LoadResult:
    """Replay resolved runs against one table, merging or appending per each run's write mode.

    Equivalent to executing the runs sequentially in ``run_id`` order, but writes the table once.
    """
    append_flags = requests.select(
        "run_id", (col("write_mode") == "append").alias("_append")
    )

    def write_history(rows: DataFrame) -> int:
        flagged = rows.join(
            append_flags, col(ARRIVAL).run_id == append_flags.run_id
        ).drop("run_id")
        return daily_table(table.spark, table.path).apply_history(flagged, "_append")

    work_items = build_work_items(requests)
    return _load_reports(
        requests, work_items, transport.fetch(work_items), write_history, log_path
    )


def run_load(
    spark: SparkSession,
    transport: Transport,
    scopes: str | Sequence[str],
    path: str,
    *,
    lifetime: bool = False,
    start: DateLike | None = None,
    end: DateLike | None = None,
    backfill_days: int | None = None,
    days: Sequence[DateLike] = (),
    as_of: DateLike | None = None,
    sink: Literal["csv", "table"] = "csv",
    merge: bool = True,
    log_path: str | None = None,
    run_id: int | None = None,
    extra_columns: bool = False,
) -> LoadResult:
    """Load costs for ``scopes`` (a list or comma-separated string) into ``path``.

    Date options, in order of precedence: ``lifetime``, ``start`` with ``end``,
    ``backfill_days``, ``days``. Defaults to yesterday if none is set.

    Args:
        as_of: The date to treat as today. Defaults to the current UTC date.
        sink: ``csv`` for the CSV report store, ``table`` for the daily cost table.
        merge: If False, append rows to the table without checking for existing keys.
        log_path: Directory to which the outcome of each work item is appended.
        run_id: Determines run order (higher is later). Defaults to the current time.
        extra_columns: Keep every column the service returns, evolving the table schema as needed.

    Raises:
        InvalidRun: If there are no scopes, the date range is incomplete or reversed, or the
            backfill is shorter than one day.
    """
    target_factories = {"csv": daily_csv_store, "table": daily_table}
    if sink not in target_factories:
        raise InvalidRun(f"sink must be 'csv' or 'table', not {sink!r}")
    settings = {
        **_new_run(run_id),
        "scopes": scopes if isinstance(scopes, str) else ",".join(scopes),
        "arg_lifetime": lifetime,
        "arg_start": _as_date(start),
        "arg_end": _as_date(end),
        "arg_days": backfill_days,
    }
    daily_settings = [{**settings, "arg_date": _as_date(day)} for day in days or [None]]
    requests = resolve_runs(
        create_local_df(spark, daily_settings, LOAD_RUNS), _as_date(as_of)
    ).distinct()
    if error_code := requests.first().problem:
        raise InvalidRun(VALIDATION_ERRORS[error_code])
    target = target_factories[sink](spark, path)
    return load_requests(
        requests,
        transport,
        target,
        merge=merge,
        log_path=log_path,
        extra_columns=extra_columns,
    )


def load_days(
    spark: SparkSession,
    transport: Transport,
    scopes: str | Sequence[str],
    table_path: str,
    days: Sequence[DateLike] = (),
    as_of: DateLike | None = None,
    **options,
) -> LoadResult:
    """Run the standard load of ``days`` (yesterday by default) into the daily cost table."""
    options |= {"days": days, "as_of": as_of}
    return run_load(spark, transport, scopes, table_path, sink="table", **options)


def load_backfill(
    spark: SparkSession,
    transport: Transport,
    scopes: str | Sequence[str],
    table_path: str,
    days: int,
    as_of: DateLike | None = None,
    **options,
) -> LoadResult:
    """Reload the last ``days`` days to fill gaps and replace restated costs."""
    options |= {"backfill_days": days, "as_of": as_of}
    return run_load(spark, transport, scopes, table_path, sink="table", **options)


def load_range(
    spark: SparkSession,
    transport: Transport,
    scopes: str | Sequence[str],
    table_path: str,
    start: DateLike,
    end: DateLike,
    **options,
) -> LoadResult:
    """Load ``start`` through ``end`` with one report per scope, partitioning rows by cost date."""
    if start is None and end is None:
        raise InvalidRun(VALIDATION_ERRORS["half_range"])
    options |= {"start": start, "end": end}
    return run_load(spark, transport, scopes, table_path, sink="table", **options)


def load_lifetime(
    spark: SparkSession,
    transport: Transport,
    scopes: str | Sequence[str],
    table_path: str,
    as_of: DateLike | None = None,
    **options,
) -> LoadResult:
    """Run the initial load, covering the service's full 13-month retention period through today."""
    options |= {"lifetime": True, "as_of": as_of}
    return run_load(spark, transport, scopes, table_path, sink="table", **options)
