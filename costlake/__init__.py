"""Load, store and analyse cloud cost data with Apache Spark."""

from costlake.loads.csv_reports import import_csv_reports
from costlake.loads.service import (
    InvalidRun,
    LoadResult,
    daily_csv_store,
    load_backfill,
    load_days,
    load_lifetime,
    load_range,
    load_windows,
    run_load,
)
from costlake.session import build_session
from costlake.sinks.table import CostTable
from costlake.sinks.widening import daily_table
from costlake.sources.http import CredentialError, HttpTransport
from costlake.sources.transport import RecordedTransport

__all__ = [
    "CostTable",
    "CredentialError",
    "HttpTransport",
    "InvalidRun",
    "LoadResult",
    "RecordedTransport",
    "build_session",
    "daily_csv_store",
    "daily_table",
    "import_csv_reports",
    "load_backfill",
    "load_days",
    "load_lifetime",
    "load_range",
    "load_windows",
    "run_load",
]
