"""Spend aggregations over delivered line items by day, month, owner and charge type."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    grouping_id,
    lit,
    row_number,
)

from costlake.analytics.charges import charges, get_current_lines
from costlake.functions.dates import date_to_number, month_start
from costlake.functions.money import amounts_as_doubles, share, total
from costlake.functions.text import ascii_lower
from costlake.operators.keys import keep_last
from costlake.schema import ARRIVAL, CHARGE_KEY, COST, COST_DATE


def daily_cost(lines: DataFrame, charge_types: list[str] | None = None) -> DataFrame:
    """Return cost per scope, day and currency in the cost service's report schema.

    Includes all charges, with refunds keeping their sign, unless filtered by ``charge_types``.
    """
    dated_lines = lines.filter("usage_date IS NOT NULL")
    if charge_types is None:
        current_lines = get_current_lines(dated_lines)
    else:
        current_lines = get_current_lines(dated_lines, "charge_type").filter(
            col("charge_type").isin(charge_types)
        )
    grouped_by_day = current_lines.groupBy(
        "scope_id",
        date_to_number("usage_date").alias("UsageDate"),
        col("currency").alias("Currency"),
    )
    return amounts_as_doubles(
        grouped_by_day.agg(
            total("cost").alias("PreTaxCost"), count("*").alias("line_count")
        )
    )


def consolidated_cost(lines: DataFrame) -> DataFrame:
    """Return monthly cost per subscription, deduplicated across scopes, with duplicate totals.

    The latest of a charge's current lines across scopes is kept and the rest are duplicates.
    Duplicate totals are all lines minus the deduplicated ones, which avoids collecting each
    charge's lines.
    """
    group_cols = ("subscription_id", "usage_month", "currency")

    def with_dedup_flag(df: DataFrame, flag: bool) -> DataFrame:
        return df.select(*group_cols, "cost", lit(flag).alias("represents"))

    current_lines = get_current_lines(lines).drop("scope_id")
    deduplicated_lines = keep_last(current_lines, CHARGE_KEY, "line_id")
    is_deduplicated = col("represents")
    return amounts_as_doubles(
        with_dedup_flag(current_lines, False)
        .unionByName(with_dedup_flag(deduplicated_lines, True))
        .groupBy(*group_cols)
        .agg(
            count_if(is_deduplicated).alias("charge_count"),
            total("cost", is_deduplicated).alias("total_cost"),
            (count_if(~is_deduplicated) - count_if(is_deduplicated)).alias(
                "copy_count"
            ),
            (total("cost", ~is_deduplicated) - total("cost", is_deduplicated)).alias(
                "copy_cost"
            ),
        )
    )


def cost_rollup(lines: DataFrame) -> DataFrame:
    """Roll up cost by currency (level 0), subscription (1), resource group (2) and service (3)."""
    hierarchy = ("currency", "subscription_id", "resource_group", "service_name")
    # Pre-aggregate by resource so the grouping sets don't expand every line item fourfold.
    resource_costs = (
        charges(lines, "resource_group", "service_name")
        .groupBy(*hierarchy, "resource_id")
        .agg(total("cost").alias("cost"), count("*").alias("charges"))
    )
    rollup = resource_costs.groupingSets(
        [hierarchy[:depth] for depth in range(1, 5)], *hierarchy
    ).agg(
        (3 - bit_count(grouping_id())).alias("rollup_level"),
        total("cost").alias("total_cost"),
        F.sum("charges").alias("charge_count"),
        count_distinct("resource_id").alias("resource_count"),
    )
    return amounts_as_doubles(
        rollup.select(
            "rollup_level", *hierarchy, "total_cost", "charge_count", "resource_count"
        )
    )


def top_resources(lines: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the ``top_n`` resources by cost per month and currency, with their share of spend.

    Resource ids are grouped case-insensitively (ASCII letters only).
    """
    month_key = ("usage_month", "currency")
    resource_costs = (
        charges(lines.filter("usage_date IS NOT NULL AND resource_id IS NOT NULL"))
        .groupBy(*month_key, ascii_lower("resource_id").alias("resource_key"))
        .agg(total("cost").alias("total_cost"))
    )
    # Filtering on the rank lets Spark keep only each task's top rows before the window shuffle.
    rank_window = Window.partitionBy(*month_key).orderBy(
        desc("total_cost"), "resource_key"
    )
    top_ranked = resource_costs.withColumn(
        "cost_rank", row_number().over(rank_window)
    ).filter(col("cost_rank") <= top_n)
    monthly_totals = resource_costs.groupBy(*month_key).agg(
        total("total_cost").alias("month_cost")
    )
    month_cost = F.max("month_cost").over(Window.partitionBy(*month_key))
    return amounts_as_doubles(
        top_ranked.unionByName(monthly_totals, allowMissingColumns=True)
        .withColumn("cost_share", share(col("total_cost"), month_cost))
        .filter("cost_rank IS NOT NULL")
        .select(*month_key, "cost_rank", "resource_key", "total_cost", "cost_share")
    )


def _pivot_cost_aggs(column: str, values_by_alias: dict[str, str]) -> list[Column]:
    """Build a cost total per listed value of ``column``; null and the rest go to ``other_cost``."""
    pivot_col = col(column)
    is_other = pivot_col.isNull() | ~pivot_col.isin(*values_by_alias.values())
    return [
        *(
            total("cost", pivot_col == value).alias(name)
            for name, value in values_by_alias.items()
        ),
        total("cost", is_other).alias("other_cost"),
    ]


def pricing_model_mix(lines: DataFrame) -> DataFrame:
    """Return each subscription's monthly usage cost by pricing model, with its reserved share."""
    pricing_models = {
        "on_demand_cost": "OnDemand",
        "reservation_cost": "Reservation",
        "spot_cost": "Spot",
    }
    reserved_cost = total("cost", col("pricing_model") == "Reservation")
    return amounts_as_doubles(
        charges(lines, "charge_type", "pricing_model", "reservation_id")
        .filter("charge_type = 'Usage'")
        .groupBy("subscription_id", "usage_month", "currency")
        .agg(
            *_pivot_cost_aggs("pricing_model", pricing_models),
            share(reserved_cost, total("cost")).alias("reserved_share"),
            count_distinct("reservation_id").alias("reservation_count"),
        )
    )


def invoice_statement(lines: DataFrame) -> DataFrame:
    """Return usage, purchase, refund and net totals per invoice section and billing period."""
    invoice_key = (
        "billing_account_id",
        "billing_profile_id",
        "invoice_section_id",
        "billing_period_start_date",
    )
    charge_types = {
        "usage_cost": "Usage",
        "purchase_cost": "Purchase",
        "refund_cost": "Refund",
    }
    return amounts_as_doubles(
        charges(lines, *invoice_key, "charge_type", "publisher_type")
        .groupBy(*invoice_key, "currency")
        .agg(
            *_pivot_cost_aggs("charge_type", charge_types),
            total("cost").alias("net_cost"),
            total("cost", col("publisher_type") == "Marketplace").alias(
                "marketplace_cost"
            ),
        )
    )


def history_totals(history: DataFrame) -> DataFrame:
    """Return monthly cost per scope in the consolidated history, with feed and file row counts."""
    from_feed = col(ARRIVAL).from_feed
    grouped_by_month = history.groupBy(
        col("_source_scope").alias("scope_id"),
        month_start(COST_DATE).alias("usage_month"),
        col("billing_currency_code").alias("currency"),
    )
    return amounts_as_doubles(
        grouped_by_month.agg(
            count_if(from_feed).alias("feed_rows"),
            count_if(~from_feed).alias("file_rows"),
            total(COST).alias("total_cost"),
        )
    )
