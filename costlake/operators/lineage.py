"""Lineage columns that record each stored row's source scope, ingestion time and cost date."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, current_timestamp

from costlake.functions.dates import utc_day
from costlake.functions.scopes import scope_name
from costlake.schema import ARRIVAL, COST_LINES, LINE_ITEMS, validate_schema


def add_lineage(
    df: DataFrame,
    scope_id: Column,
    cost_date: Column,
    ingested_at: Column | None = None,
) -> DataFrame:
    """Add the five lineage columns; the ingestion time defaults to now."""
    if ingested_at is None:
        ingested_at = current_timestamp()
    return df.withColumns(
        {
            "_source_scope": scope_id,
            "_source_scope_name": scope_name(scope_id),
            "_ingestion_timestamp": ingested_at,
            "_ingestion_date": utc_day(ingested_at),
            "_cost_date": cost_date,
        }
    )


def as_line_items(lines: DataFrame) -> DataFrame:
    """Validate the schema of delivered cost lines and convert them to the line-item table schema."""
    validate_schema(lines.schema, COST_LINES, "the delivery")
    with_lineage = add_lineage(
        lines, col("scope_id"), col("usage_date"), col("delivered_at")
    )
    return with_lineage.select(*LINE_ITEMS.columns)


def as_delivered_lines(line_items: DataFrame) -> DataFrame:
    """Convert line-item table rows back to the delivery schema expected by line-level reports."""
    renamed = line_items.drop("usage_date").withColumnsRenamed(
        {
            "_source_scope": "scope_id",
            "_ingestion_timestamp": "delivered_at",
            "_cost_date": "usage_date",
        }
    )
    return renamed.select(*COST_LINES.fieldNames())


def as_readings(daily_costs: DataFrame) -> DataFrame:
    """Project the daily cost table to a ``cost`` per scope, day and currency for reporting."""
    return daily_costs.select(
        col("_source_scope").alias("scope_id"),
        col("_cost_date").alias("cost_date"),
        col("Currency").alias("currency"),
        col("PreTaxCost").alias("cost"),
        ARRIVAL,
    )
