"""Streaming upserts and daily totals for delivered line items."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import StreamingQuery

from costlake.functions.money import amounts_as_doubles, total
from costlake.operators.lineage import as_line_items
from costlake.schema import (
    COST,
    COST_LINES,
    DATE,
    DOUBLE,
    LINE_KEY,
    LONG,
    STRING,
    TableSpec,
    struct,
)
from costlake.sinks.table import CostTable
from costlake.streaming.landing import LandingZone

# The latest version of each line item, with only the columns needed to compute totals.
LINE_AMOUNTS = TableSpec(
    struct(
        **{
            name: COST_LINES[name].dataType
            for name in (*LINE_KEY, "line_id", COST, "billing_currency_code")
        }
    ),
    key=LINE_KEY,
    order="line_id",
    partition="usage_date",
)

DAILY_TOTALS = TableSpec(
    struct(
        scope_id=STRING,
        usage_date=DATE,
        currency=STRING,
        total_cost=DOUBLE,
        line_count=LONG,
    ),
    key=("scope_id", "usage_date", "currency"),
    partition="usage_date",
)


def start_line_upserts(landing: LandingZone, table: CostTable) -> StreamingQuery:
    """Upsert line items, keeping the highest ``line_id`` per key regardless of arrival order."""
    items_df = as_line_items(landing.read(COST_LINES))
    return landing.start(
        items_df, lambda batch_df: table.upsert(batch_df, only_newer=True)
    )


def start_daily_totals(
    landing: LandingZone, amounts: CostTable, totals: CostTable
) -> StreamingQuery:
    """Maintain a ``DAILY_TOTALS`` table, correcting totals when line items are restated.

    Applying a restatement requires the line it replaces, regardless of age. That state is too large
    and too rarely accessed for a state store, so it is kept in ``amounts``, a ``LINE_AMOUNTS``
    table. Each micro-batch upserts into it and recomputes the totals for the affected dates.
    Unlike applying deltas, this is idempotent when a batch is replayed.
    """

    def update_totals(batch_df: DataFrame) -> None:
        if not amounts.upsert(batch_df, only_newer=True):
            return
        totals_df = (
            amounts.read(amounts.count_by_date(batch_df))
            .groupBy(
                "scope_id", "usage_date", col("billing_currency_code").alias("currency")
            )
            .agg(total(COST).alias("total_cost"), count("*").alias("line_count"))
        )
        totals.replace_dates(amounts_as_doubles(totals_df))

    lines_df = landing.read(COST_LINES).filter("usage_date IS NOT NULL")
    return landing.start(lines_df.select(*LINE_AMOUNTS.columns), update_totals)
