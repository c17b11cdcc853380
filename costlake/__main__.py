"""Command-line entry point for schedulers and ``spark-submit``."""

import argparse
import inspect
import sys
from collections.abc import Sequence
from datetime import date
from functools import partial
from pkgutil import resolve_name

from pyspark.sql import SparkSession

import costlake
from costlake import CostTable, CredentialError, HttpTransport, InvalidRun
from costlake.operators.stats import compute_file_stats
from costlake.plans import (
    audits,
    daily_loads,
    exports,
    line_items,
    reports,
    runs,
    streams,
)
from costlake.schema import EXPORT_ITEMS, LINE_ITEMS
from costlake.sinks import csv_store, maintenance
from costlake.sources.csv_files import read_csv_folder

JOBS = {
    name: job
    for module in (runs, daily_loads, line_items, exports, audits, reports, streams)
    for name, job in inspect.getmembers(module, inspect.isfunction)
    if job.__module__ == module.__name__ and not name.startswith("_")
}
TABLES = {
    "daily": costlake.daily_table,
    "lines": partial(CostTable, grain=LINE_ITEMS),
    "exports": partial(CostTable, grain=EXPORT_ITEMS),
}
MAINTENANCE_COMMANDS = {
    "compact": maintenance.compact,
    "optimize": maintenance.optimize,
    "deduplicate": maintenance.remove_duplicates,
}


def _load(spark: SparkSession, url: str, token_from: str, **options) -> int:
    try:
        result = costlake.run_load(
            spark, HttpTransport(url, resolve_name(token_from)), **options
        )
    except (InvalidRun, CredentialError) as exc:
        print(f"nothing was loaded: {exc}", file=sys.stderr)
        return 2
    result.summary.show(truncate=200, vertical=True)
    for error in result.errors.orderBy("scope_id", "cause").toLocalIterator():
        date_range = f"{error.first_day} to {error.last_day}"
        error_summary = f"{error.scope_id}: {error.error_count} failed, {date_range}"
        print(error_summary, error.cause, *error.messages, sep="; ", file=sys.stderr)
    return 0 if result.success else 1


def _import(spark: SparkSession, **options) -> int:
    result = costlake.import_csv_reports(spark, **options)
    print(
        f"imported {result.rows_imported} rows; {result.rows_rejected} are in {result.quarantine_path}"
    )
    return 0


def _table(
    spark: SparkSession, action: str, path: str, grain: str, dates: list | None
) -> int:
    table = TABLES[grain](spark, path)
    if action in MAINTENANCE_COMMANDS:
        print(
            f"dates rewritten: {len(MAINTENANCE_COMMANDS[action](table, dates=dates))}"
        )
    table.stats().show()
    return 0


def _files(spark: SparkSession, folder: str, show: int) -> int:
    if csv_store.is_store(spark, folder):
        stats = csv_store.report_stats(spark, folder)
    else:
        stats = compute_file_stats(read_csv_folder(spark, folder))
    stats.orderBy(stats.columns[0]).show(show + 1, truncate=False)
    return 0


def _job(
    spark: SparkSession, name: str, data_dir: str, result: str | None, **options
) -> int:
    job_options = {
        option: value for option, value in options.items() if value is not None
    }
    if unknown := job_options.keys() - inspect.signature(JOBS[name]).parameters.keys():
        print(f"{name} has no setting {', '.join(sorted(unknown))}", file=sys.stderr)
        return 2
    result_df = JOBS[name](spark, data_dir, **job_options)
    if result:
        result_df.write.parquet(result)
    else:
        result_df.show()
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="costlake", description="Cloud cost data on Spark."
    )
    subparsers = parser.add_subparsers(required=True)
    date_kwargs = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}

    load_parser = subparsers.add_parser(
        "load", help="fetch daily costs; exits with 1 if any item failed"
    )
    load_parser.set_defaults(command=_load)
    load_parser.add_argument("scopes", help="comma-separated scope ids")
    load_parser.add_argument(
        "path", help="the table or store of CSV reports to load into"
    )
    load_parser.add_argument(
        "--url", required=True, help="the query address, containing {scope_id}"
    )
    load_parser.add_argument("--token-from", required=True, metavar="MODULE:FUNCTION")
    load_parser.add_argument("--lifetime", action="store_true", help="all 13 months")
    load_parser.add_argument("--start", **date_kwargs, help="first day of a range")
    load_parser.add_argument("--end", **date_kwargs, help="last day of a range")
    load_parser.add_argument(
        "--backfill-days", type=int, metavar="N", help="each of the last N days"
    )
    load_parser.add_argument(
        "--day", **date_kwargs, dest="days", action="append", default=[]
    )
    load_parser.add_argument(
        "--as-of", **date_kwargs, help="the day that counts as today"
    )
    load_parser.add_argument("--sink", choices=("csv", "table"), default="csv")
    load_parser.add_argument(
        "--append", dest="merge", action="store_false", help="skip the key check"
    )
    load_parser.add_argument(
        "--log-path", help="a folder for the outcome of each work item"
    )
    load_parser.add_argument(
        "--run-id", type=int, help="higher is later; by default the current time"
    )
    load_parser.add_argument(
        "--extra-columns", action="store_true", help="keep all columns returned"
    )

    import_parser = subparsers.add_parser(
        "import", help="move loose CSV reports into the daily cost table"
    )
    import_parser.set_defaults(command=_import)
    import_parser.add_argument("folder")
    import_parser.add_argument("table_path")
    import_parser.add_argument(
        "--quarantine-path", help="a folder for the records that are refused"
    )

    table_parser = subparsers.add_parser(
        "table", help="describe or maintain a cost table"
    )
    table_parser.set_defaults(command=_table)
    table_parser.add_argument("action", choices=("stats", *MAINTENANCE_COMMANDS))
    table_parser.add_argument("path")
    table_parser.add_argument(
        "--grain", choices=TABLES, required=True, help="what its rows are"
    )
    table_parser.add_argument(
        "--day", **date_kwargs, dest="dates", action="append", help="rewrite only these"
    )

    files_parser = subparsers.add_parser(
        "files", help="profile a folder of CSV files or a CSV store"
    )
    files_parser.set_defaults(command=_files)
    files_parser.add_argument("folder")
    files_parser.add_argument(
        "--show", type=int, default=50, help="files to list after the total"
    )

    job_parser = subparsers.add_parser(
        "job",
        help="run a ready-made job over a folder of landed tables",
        formatter_class=argparse.RawDescriptionHelpFormatter,
        epilog="\n".join(
            f"{name}: {job.__doc__.splitlines()[0]}" for name, job in JOBS.items()
        ),
    )
    job_parser.set_defaults(command=_job)
    job_parser.add_argument("name", choices=JOBS, metavar="name")
    job_parser.add_argument("data_dir")
    job_parser.add_argument(
        "--result", help="a new folder for the result; without it a few rows print"
    )
    job_parser.add_argument(
        "--out", help="a folder for the job's tables; without it they are not kept"
    )
    job_parser.add_argument(
        "--as-of", **date_kwargs, help="plan_catch_up: the day to plan for"
    )
    job_parser.add_argument(
        "--expected-through", **date_kwargs, help="scope_freshness: the last day due"
    )
    job_parser.add_argument(
        "--new-since",
        **date_kwargs,
        help="predict_cost_center: when new resources begin",
    )
    job_parser.add_argument(
        "--window",
        **date_kwargs,
        nargs=2,
        help="read_cost_window: its first and last day",
    )
    job_parser.add_argument(
        "--merge-from",
        **date_kwargs,
        help="upserts and previews: the day the batch begins",
    )
    job_parser.add_argument(
        "--rerun-from",
        **date_kwargs,
        help="append_cost_lines: the day the rerun begins",
    )
    job_parser.add_argument(
        "--discount", type=float, help="size_reservations: such as 0.35"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    options = vars(_build_parser().parse_args(argv))
    spark = SparkSession.getActiveSession() or costlake.build_session()
    return options.pop("command")(spark, **options)


if __name__ == "__main__":
    sys.exit(main())
