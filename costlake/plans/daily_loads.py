"""Jobs that build the daily cost table, or its CSV reports, from recorded runs and pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from costlake.loads import service
from costlake.loads.resumable import load_resumably
from costlake.operators.ranges import split_by_range
from costlake.operators.runs import resolve_runs
from costlake.plans import resolve_output_folder
from costlake.schema import ARRIVAL, COST_DATE
from costlake.sinks import csv_store
from costlake.sinks.widening import daily_table, non_null_extras
from costlake.sources.dataset import Dataset
from costlake.sources.transport import RecordedTransport


def _upsert_runs(
    spark: SparkSession, data_dir: str, out: str | None, *modes: str
) -> DataFrame:
    data = Dataset(spark, data_dir)
    out = resolve_output_folder(spark, out)
    requests = resolve_runs(data.load_runs()).filter(col("run_mode").isin(*modes))
    table = daily_table(spark, f"{out}/table")
    transport = RecordedTransport(data.response_pages())
    service.load_requests(requests, transport, table, log_path=f"{out}/log")
    return table.read().drop(ARRIVAL)


def load_daily(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Upsert all runs for yesterday or a specific date and return the table."""
    return _upsert_runs(spark, data_dir, out, "yesterday", "date")


def load_backfill(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Upsert all backfill runs, one report per day, and return the table."""
    return _upsert_runs(spark, data_dir, out, "backfill")


def load_range(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Upsert all date-range runs, one report per range, and return the table."""
    return _upsert_runs(spark, data_dir, out, "range")


def load_lifetime(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Upsert all runs for the full 13-month history and return the table."""
    return _upsert_runs(spark, data_dir, out, "lifetime")


def _load_in_two_batches(
    data: Dataset, requests: DataFrame, target: service.Target, out: str, **options
) -> None:
    """Load landed pages into ``target`` in two sequential batches, split by ``run_id``."""
    for batch in split_by_range(requests, col("run_id"), 2):
        service.load_landed_pages(
            batch, data.response_pages(), target, log_path=f"{out}/log", **options
        )


def load_append(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Load all append-mode runs and return the table. Fast, but reloaded days are duplicated."""
    data = Dataset(spark, data_dir)
    out = resolve_output_folder(spark, out)
    table = daily_table(spark, f"{out}/table")
    requests = resolve_runs(data.load_runs()).filter("write_mode = 'append'")
    _load_in_two_batches(data, requests, table, out, merge=False)
    return table.read().drop(ARRIVAL)


def load_csv_store(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Load all runs that used the CSV sink, merging reruns, and return the reports."""
    data = Dataset(spark, data_dir)
    out = resolve_output_folder(spark, out)
    store = service.daily_csv_store(spark, f"{out}/reports")
    _load_in_two_batches(
        data,
        resolve_runs(data.load_runs()).filter("sink = 'csv'"),
        store,
        out,
        merge=True,
    )
    return store.read()


def report_stats(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Load all runs that used the CSV sink, then count each stored report's records and bytes."""
    data = Dataset(spark, data_dir)
    path = f"{resolve_output_folder(spark, out)}/reports"
    requests = resolve_runs(data.load_runs()).filter("sink = 'csv'")
    service.load_landed_pages(
        requests, data.response_pages(), service.daily_csv_store(spark, path)
    )
    return csv_store.report_stats(spark, path)


def load_extra_columns(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Load all reports with schema evolution, returning extra columns as name and value arrays."""
    data = Dataset(spark, data_dir)
    out = resolve_output_folder(spark, out)
    requests = service.infer_runs_from_pages(data.response_pages())
    _load_in_two_batches(
        data, requests, daily_table(spark, f"{out}/table"), out, extra_columns=True
    )
    evolved_table = daily_table(spark, f"{out}/table")
    extra_cols = non_null_extras(evolved_table)
    return evolved_table.read().select(
        "_source_scope",
        COST_DATE,
        "Currency",
        "PreTaxCost",
        "UsageDate",
        "_ingestion_timestamp",
        extra_cols["name"].alias("extra_names"),
        extra_cols["value"].alias("extra_values"),
    )


def load_mixed_runs(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Replay all valid table-sink runs in order, each in its write mode, and return the table."""
    data = Dataset(spark, data_dir)
    out = resolve_output_folder(spark, out)
    table = daily_table(spark, f"{out}/table")
    requests = resolve_runs(data.load_runs()).filter("sink = 'table'")
    transport = RecordedTransport(data.response_pages())
    service.replay_runs(requests, transport, table, log_path=f"{out}/log")
    return table.read().drop(ARRIVAL)


def resume_stopped_load(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Stop a full load halfway, resume it from its checkpoint ledger and return the table."""
    data = Dataset(spark, data_dir)
    out = resolve_output_folder(spark, out)
    table = daily_table(spark, f"{out}/table")
    load_resumably(
        data.response_pages(), table, f"{out}/ledger", batches=2, stop_after=1
    )
    load_resumably(data.response_pages(), table, f"{out}/ledger", batches=1)
    return table.read().drop(ARRIVAL)
