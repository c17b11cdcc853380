"""Import daily costs from standalone CSV files into the daily cost table."""

from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    lit,
    regexp_extract,
    size,
    struct,
    unix_micros,
    when,
)

from costlake.functions.dates import number_to_date
from costlake.functions.text import (
    empty_as_null,
    parse_date,
    parse_number,
    parse_utc_time,
)
from costlake.operators.keys import keep_last
from costlake.operators.lineage import add_lineage
from costlake.schema import ARRIVAL, COST_DATE, DAILY_COSTS
from costlake.sinks.widening import daily_table
from costlake.sources.csv_files import (
    explode_records,
    get_field_by_name,
    read_csv_folder,
)
from costlake.storage import cached, exists

_DIGITS = r"\A([0-9]{1,18})(?:\.0)?\z"
_REJECT_COLUMNS = ["path", "record_no", "reason", "fields"]


class ImportResult(NamedTuple):
    """Counts of records accepted (before deduplication) and rejected to ``quarantine_path``."""

    rows_imported: int
    rows_rejected: int
    quarantine_path: str


def import_csv_reports(
    spark: SparkSession,
    folder: str,
    table_path: str,
    quarantine_path: str | None = None,
) -> ImportResult:
    """Upsert the ``*.csv`` reports in a folder and its subfolders. The import is idempotent.

    Each file is parsed with its own header. For each scope, day and currency, the most recently
    ingested row is kept, whether existing or incoming. Ties among incoming rows are broken by the
    last path, then the last record. Invalid records are written to ``quarantine_path`` (by default
    inside the table's folder) with their path, record number, fields and rejection reason.
    """
    quarantine_path = quarantine_path or f"{table_path}/_quarantine/reports"
    table = daily_table(spark, table_path)
    time_ordered_table = replace(
        table, grain=replace(table.grain, order="_ingestion_timestamp")
    )
    with cached(
        validate_records(read_csv_folder(spark, folder, recursive=True))
    ) as records:
        total_count, rejected_count = records.select(
            count("*"), count("reason")
        ).first()
        if rejected_count:
            _quarantine(records.filter("reason IS NOT NULL"), quarantine_path)
        sort_key = struct("_ingestion_timestamp", "path", "record_no").alias("_order")
        valid_records = records.filter("reason IS NULL").select(
            *DAILY_COSTS.columns, sort_key
        )
        latest_records = keep_last(valid_records, DAILY_COSTS.key, "_order").drop(
            "_order"
        )
        time_ordered_table.upsert(latest_records, only_newer=True)
    return ImportResult(total_count - rejected_count, rejected_count, quarantine_path)


def validate_records(files: DataFrame) -> DataFrame:
    """Parse report records into the daily cost schema, setting ``reason`` on invalid records.

    The cost date comes from ``UsageDate``, falling back to ``_cost_date`` if that is a single date.
    Timestamps have no time zone and are treated as UTC. The scope's short name and the ingestion
    date are recomputed.
    """
    records = explode_records(files.withColumnRenamed("file_name", "path")).withColumns(
        {
            "PreTaxCost": parse_number(get_field_by_name("PreTaxCost")),
            "UsageDate": empty_as_null(
                regexp_extract(get_field_by_name("UsageDate"), _DIGITS, 1)
            ),
            "Currency": get_field_by_name("Currency"),
        }
    )
    usage_date_number = col("UsageDate").cast("bigint")
    cost_date = coalesce(
        number_to_date(usage_date_number), parse_date(get_field_by_name(COST_DATE))
    )
    ingested_at = parse_utc_time(get_field_by_name("_ingestion_timestamp"))
    reason = (
        when(size("fields") != size("header"), "field_count")
        .when(
            get_field_by_name("PreTaxCost").isNotNull() & isnull("PreTaxCost"),
            "bad_cost",
        )
        .when(isnull("_source_scope"), "no_scope")
        .when(isnull(COST_DATE), "no_cost_date")
        .when(isnull("_ingestion_timestamp"), "no_ingestion_time")
    )
    # Run ids are timestamps in microseconds, so later loads will overwrite these rows.
    run_id = unix_micros("_ingestion_timestamp")
    arrival = struct(run_id, COST_DATE, COST_DATE, lit(1), "record_no")
    validated = add_lineage(
        records, get_field_by_name("_source_scope"), cost_date, ingested_at
    ).withColumns(
        {
            "UsageDate": usage_date_number,
            ARRIVAL: arrival.cast(DAILY_COSTS.schema[ARRIVAL].dataType),
            "reason": reason,
            "fields": when(reason.isNotNull(), col("fields")),
        }
    )
    return validated.select(*_REJECT_COLUMNS, *DAILY_COSTS.columns)


def _quarantine(rejects: DataFrame, path: str) -> None:
    rejects, spark = rejects.select(*_REJECT_COLUMNS), rejects.sparkSession
    if exists(spark, path):
        existing_rejects = spark.read.schema(rejects.schema).parquet(path)
        rejects = rejects.join(existing_rejects, _REJECT_COLUMNS, "left_anti")
    rejects.hint("rebalance").write.mode("append").parquet(path)
