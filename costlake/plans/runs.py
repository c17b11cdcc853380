"""Jobs that inspect load requests and the service's responses."""

from pyspark.sql import DataFrame, SparkSession

from costlake.operators import hierarchy, runs
from costlake.plans import resolve_output_folder
from costlake.schema import PAGE_KEY
from costlake.sources.dataset import Dataset
from costlake.sources.transport import RecordedTransport, scan_pages


def resolve_run_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's date mode, date range, sink and write mode, or its validation error."""
    return runs.resolve_runs(Dataset(spark, data_dir).load_runs()).drop(
        "started_at", "scope_ids"
    )


def parse_scope_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's configured scopes with their positions and short names."""
    return runs.explode_scopes(Dataset(spark, data_dir).load_runs())


def plan_work_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the scopes and date windows to fetch for each valid run."""
    return runs.build_work_items(
        runs.resolve_runs(Dataset(spark, data_dir).load_runs())
    )


def overlapping_scopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find nested scopes within a run, which load the same charges twice."""
    data = Dataset(spark, data_dir)
    return hierarchy.find_overlapping_scopes(
        runs.resolve_runs(data.load_runs()),
        data.subscriptions(),
        data.management_groups(),
    )


def scan_report_pages(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Paginate through each work item's recorded responses and write them to a page table."""
    transport = RecordedTransport(Dataset(spark, data_dir).response_pages())
    path = f"{resolve_output_folder(spark, out)}/pages"
    pages = scan_pages(plan_work_list(spark, data_dir), transport, path)
    return pages.select(*PAGE_KEY, "outcome", "http_status", "body")


def decode_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every complete report into typed, numbered daily rows."""
    return Dataset(spark, data_dir).reports().numbered_rows()


def _build_load_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.load_log(
        plan_work_list(spark, data_dir), Dataset(spark, data_dir).verdicts()
    )


def load_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each work item loaded, was empty or failed, so failures can be retried."""
    return _build_load_log(spark, data_dir).drop("cause", "fetch_error", "fetched_at")


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each run's windows, scopes, row count, errors, duration and success."""
    data = Dataset(spark, data_dir)
    requests = runs.resolve_runs(data.load_runs())
    return runs.summarize_runs(
        requests, _build_load_log(spark, data_dir), data.response_pages()
    )


def run_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each run's failures with their scope, date range, cause and service error messages."""
    requests = runs.resolve_runs(Dataset(spark, data_dir).load_runs())
    return runs.list_errors(requests, _build_load_log(spark, data_dir))
