"""Streaming ingestion of CSV exports, with one input row per landed file."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when
from pyspark.sql.streaming import StreamingQuery

from costlake.functions.dates import utc_day
from costlake.loads.exports import set_aside
from costlake.schema import ARRIVAL, DATE, EXPORT_FILES, LONG, STRING, TableSpec, struct
from costlake.sinks.table import CostTable
from costlake.sources.exports import conform_records, get_valid_items, is_csv
from costlake.storage import cached
from costlake.streaming.landing import LandingZone

FILE_LOG = TableSpec(
    struct(
        file_id=LONG,
        status=STRING,
        stored_rows=LONG,
        rejected_rows=LONG,
        first_date=DATE,
        last_date=DATE,
        landed_date=DATE,
    ),
    key=("landed_date", "file_id"),
    partition="landed_date",
)


def build_file_log(files_df: DataFrame, conformed_df: DataFrame) -> DataFrame:
    """Return each file's load status: ``ignored``, ``empty``, ``rejected``, ``partial`` or ``loaded``."""
    is_valid = col("reason").isNull()
    file_stats_df = conformed_df.groupBy("file_id").agg(
        count_if(is_valid).alias("stored_rows"),
        count_if(~is_valid).alias("rejected_rows"),
        F.min(when(is_valid, col("cost_date"))).alias("first_date"),
        F.max(when(is_valid, col("cost_date"))).alias("last_date"),
    )
    status = (
        when(~is_csv(col("file_name")), "ignored")
        .when(col("stored_rows").isNull(), "empty")
        .when(col("stored_rows") == 0, "rejected")
        .when(col("rejected_rows") > 0, "partial")
        .otherwise("loaded")
    )
    return (
        files_df.join(file_stats_df, "file_id", "left")
        .withColumns({"status": status, "landed_date": utc_day("landed_at")})
        .fillna(0, ["stored_rows", "rejected_rows"])
        .select(*FILE_LOG.columns)
    )


def store_files(
    files_df: DataFrame, table: CostTable, quarantine: CostTable, log: CostTable
) -> None:
    """Append valid records, rejected records and log entries, skipping any already written."""
    files_df = files_df.dropDuplicates(["file_id"])
    with cached(conform_records(files_df)) as conformed_df:
        table.append_missing(get_valid_items(conformed_df), [ARRIVAL])
        set_aside(conformed_df, quarantine)
        log.append_missing(build_file_log(files_df, conformed_df), ["file_id"])


def start_export_loads(
    landing: LandingZone, table: CostTable, quarantine: CostTable, log: CostTable
) -> StreamingQuery:
    """Append each landed file's valid records to an ``EXPORT_ITEMS`` table, exactly once.

    Records are not deduplicated by business key: a charge that appears in two files is stored twice.
    ``log`` is a ``FILE_LOG`` table and is written last, so any file it lists is fully processed.
    """
    files_df = landing.read(EXPORT_FILES)
    return landing.start(
        files_df, lambda batch_df: store_files(batch_df, table, quarantine, log)
    )
