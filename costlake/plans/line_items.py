"""Jobs that build, read and maintain the line-item cost table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from costlake.functions.dates import utc_midnight
from costlake.operators import stats
from costlake.operators.keys import null_safe_join
from costlake.operators.lineage import as_line_items
from costlake.operators.merge import preview_merge
from costlake.operators.ranges import split_by_range
from costlake.operators.runs import explode_scopes
from costlake.operators.zorder import CLUSTER_COLUMNS, Z_VALUE
from costlake.plans import PERIOD_START, PERIOD_BOUNDARY_RANGE, resolve_output_folder
from costlake.schema import COST, COST_DATE, ITEM_FIELDS, LINE_KEY
from costlake.sinks import maintenance
from costlake.sinks.table import CostTable
from costlake.sources.dataset import Dataset
from costlake.storage import materialize


def _create_table(spark: SparkSession, out: str | None) -> CostTable:
    return CostTable(spark, f"{resolve_output_folder(spark, out)}/table")


def _create_table_from_lines(
    spark: SparkSession, data_dir: str, out: str | None
) -> CostTable:
    table = _create_table(spark, out)
    table.create(as_line_items(Dataset(spark, data_dir).cost_lines()))
    return table


def _create_appended_table(
    spark: SparkSession, data_dir: str, out: str | None
) -> CostTable:
    """Append all line items in three batches, so partitions with late data have multiple files."""
    table = _create_table(spark, out)
    for batch in split_by_range(
        Dataset(spark, data_dir).cost_lines(), col("line_id"), 3
    ):
        table.append(as_line_items(batch))
    return table


def _split_by_delivery_date(lines: DataFrame, day: date) -> tuple[DataFrame, DataFrame]:
    """Split line items into those delivered before ``day`` (UTC) and those on or after it."""
    is_before_cutoff = col("delivered_at") < utc_midnight(day)
    return lines.filter(is_before_cutoff), lines.filter(~is_before_cutoff)


def create_cost_table(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Validate the line items' schema, write them with lineage columns and return the new table."""
    table = _create_table(spark, out)
    table.create(as_line_items(Dataset(spark, data_dir).as_landed("cost_lines")))
    return table.read()


def append_cost_lines(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    rerun_from: date = PERIOD_START,
) -> DataFrame:
    """Show that appends are not idempotent by loading deliveries from ``rerun_from`` onward twice.

    Returns the resulting table's row count, distinct line count and cost per scope and date.
    """
    table = _create_table(spark, out)
    initial_df, rerun_df = _split_by_delivery_date(
        Dataset(spark, data_dir).cost_lines(), rerun_from
    )
    for batch in (initial_df, rerun_df, rerun_df):
        table.append(as_line_items(batch))
    return stats.compute_line_totals(table.read())


def upsert_cost_lines(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    merge_from: date = PERIOD_START,
) -> DataFrame:
    """Load the deliveries before ``merge_from``, upsert the rest and return the table."""
    table = _create_table(spark, out)
    for batch in _split_by_delivery_date(
        Dataset(spark, data_dir).cost_lines(), merge_from
    ):
        table.upsert(as_line_items(batch))
    return table.read()


def merge_preview(
    spark: SparkSession, data_dir: str, merge_from: date = PERIOD_START
) -> DataFrame:
    """Preview which keys deliveries since ``merge_from`` would update, insert or leave unchanged."""
    target_df, source_df = _split_by_delivery_date(
        Dataset(spark, data_dir).cost_lines(), merge_from
    )
    return preview_merge(target_df, source_df, LINE_KEY, "line_id", list(ITEM_FIELDS))


def read_cost_window(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    window: tuple[date, date] = PERIOD_BOUNDARY_RANGE,
) -> DataFrame:
    """Write all line items, then read only the dates in ``window`` for the configured scopes."""
    scopes = explode_scopes(Dataset(spark, data_dir).load_runs())
    filtered_df = _create_table_from_lines(spark, data_dir, out).read_window(
        *window, scopes
    )
    return filtered_df.select(
        "line_id",
        "_source_scope",
        COST_DATE,
        "subscription_id",
        "resource_id",
        "meter_id",
        "quantity",
        COST,
        "billing_currency_code",
    )


def table_stats(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Return statistics for a table before (``missing``) and after (``stored``) it is created."""
    out = resolve_output_folder(spark, out)

    def get_labeled_stats(label: str, table: CostTable) -> DataFrame:
        return table.stats().select(lit(label).alias("target"), "*")

    before_df = get_labeled_stats("missing", _create_table(spark, out))
    return get_labeled_stats(
        "stored", _create_table_from_lines(spark, data_dir, out)
    ).unionByName(before_df)


def stored_scopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the short scope names in the line items and count the scopes that share each name."""
    return stats.count_scopes_by_name(
        as_line_items(Dataset(spark, data_dir).cost_lines())
    )


def compact_table(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Compact a table built from appends and return control totals and file counts per date."""
    table = _create_appended_table(spark, data_dir, out)

    def get_file_counts(alias: str) -> DataFrame:
        return maintenance.get_partition_file_stats(table).select(
            COST_DATE, col("files").alias(alias)
        )

    before_df = materialize(get_file_counts("files_before"), "file-counts")
    maintenance.compact(table)
    file_counts = null_safe_join(before_df, get_file_counts("files_after"), [COST_DATE])
    return null_safe_join(stats.control_totals(table.read()), file_counts, [COST_DATE])


def optimize_table(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Compact and cluster a table built from appends and return its rows, which are unchanged."""
    table = _create_appended_table(spark, data_dir, out)
    maintenance.optimize(table)
    return table.read()


def zorder_table(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write all line items in Z-order and return each row's bucket IDs and Z-value."""
    line_items = as_line_items(Dataset(spark, data_dir).cost_lines())
    table = maintenance.create_clustered_table(
        line_items, f"{resolve_output_folder(spark, out)}/table"
    )
    bucket_cols = CLUSTER_COLUMNS.values()
    return table.read().select(
        "line_id", COST_DATE, *CLUSTER_COLUMNS, *bucket_cols, Z_VALUE
    )


def repair_appended_table(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Deduplicate a table of all deliveries and return its control totals before and after."""
    table = _create_table_from_lines(spark, data_dir, out)

    def get_control_totals(suffix: str) -> DataFrame:
        col_names = COST_DATE, f"rows_{suffix}", f"cost_{suffix}"
        return stats.control_totals(table.read()).toDF(*col_names)

    before_df = materialize(get_control_totals("before"), "control-totals")
    maintenance.remove_duplicates(table)
    return null_safe_join(before_df, get_control_totals("after"), [COST_DATE]).select(
        COST_DATE, "rows_before", "rows_after", "cost_before", "cost_after"
    )
