"""Cost allocation by tag, cost center, scope and management group."""

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    inline_outer,
    lag,
    lead,
    lit,
    max_by,
    sha2,
    sort_array,
    struct,
    to_json,
    when,
    zeroifnull,
)

from costlake.analytics.charges import charges, reservation_charges
from costlake.functions.money import amounts_as_doubles, share, total
from costlake.functions.tags import tag_pairs, tag_value
from costlake.functions.text import ascii_lower, empty_as_null, evaluate_once
from costlake.operators.hierarchy import (
    explode_ancestor_nodes,
    group_ancestors,
    resolve_scope_nodes,
)
from costlake.operators.keys import group_by_key, keep_last
from costlake.operators.skew import prepare_for_skew_join
from costlake.schema import CHARGE_KEY, COST
from costlake.storage import materialize

REQUIRED_TAGS = ("project", "environment", "team")


def cost_by_tag(lines: DataFrame) -> DataFrame:
    """Aggregate monthly cost by tag.

    A charge counts in full under each of its tags, or under null if it is untagged.
    """
    month_key = ("usage_month", "currency")
    # Many charges share a tag string, so pre-aggregate to avoid parsing it for every charge.
    cost_by_tag_string = (
        charges(lines, "tags")
        .groupBy("tags", *month_key)
        .agg(total("cost").alias("cost"), count("*").alias("charges"))
    )
    return amounts_as_doubles(
        cost_by_tag_string.select("*", inline_outer(tag_pairs(col("tags"))))
        .groupBy("tag_key", "tag_value", *month_key)
        .agg(total("cost").alias("total_cost"), F.sum("charges").alias("charge_count"))
    )


def untagged_spend(
    lines: DataFrame, required_tags: tuple[str, ...] = REQUIRED_TAGS
) -> DataFrame:
    """Return the cost missing each required tag and the fully tagged share, per subscription."""
    subscription_key = ("subscription_id", "currency")
    has_tag = {key: tag_value(col("pairs"), key).isNotNull() for key in required_tags}
    fully_tagged_cost = total("cost", reduce(and_, has_tag.values()))
    return amounts_as_doubles(
        charges(lines, "tags")
        .groupBy(*subscription_key, "tags")
        .agg(total("cost").alias("cost"))
        .withColumn("pairs", evaluate_once(tag_pairs(col("tags"))))
        .groupBy(*subscription_key)
        .agg(
            total("cost").alias("total_cost"),
            *(
                total("cost", ~present).alias(f"no_{key}_cost")
                for key, present in has_tag.items()
            ),
            fully_tagged_cost.alias("fully_tagged_cost"),
            share(fully_tagged_cost, total("cost")).alias("tagged_share"),
        )
    )


def cost_center_chargeback(lines: DataFrame) -> DataFrame:
    """Return monthly cost per subscription and cost center, before and after allocation.

    Unassigned cost is allocated proportionally to the cost centers with a positive direct cost. If
    there are none, it stays under the null cost center, so ``direct_cost`` and ``charged_cost``
    always have the same total.
    """
    pool_key = ("subscription_id", "usage_month", "currency")
    center_costs = (
        charges(lines, "cost_center")
        .groupBy(*pool_key, empty_as_null("cost_center").alias("cost_center"))
        .agg(total("cost").alias("direct_cost"))
    )
    direct_cost = col("direct_cost")
    is_unassigned = col("cost_center").isNull()
    is_eligible = ~is_unassigned & (direct_cost > 0)
    pool_window = Window.partitionBy(*pool_key)
    allocation_base = F.sum(when(is_eligible, direct_cost)).over(pool_window)
    unassigned_cost = zeroifnull(
        F.sum(when(is_unassigned, direct_cost)).over(pool_window)
    )
    charged_cost = (
        when(
            is_eligible,
            direct_cost + unassigned_cost * share(direct_cost, allocation_base),
        )
        .when(is_unassigned & allocation_base.isNotNull(), 0.0)
        .otherwise(direct_cost)
    )
    return amounts_as_doubles(center_costs.withColumn("charged_cost", charged_cost))


def management_group_costs(
    lines: DataFrame, subscriptions: DataFrame, groups: DataFrame
) -> DataFrame:
    """Return each management group's monthly rolled-up cost and direct subscription cost.

    Charges for unknown or ungrouped subscriptions are reported under a null ``group_id``.
    """
    month_key = ("usage_month", "currency")
    # Each subscription belongs to one group, so subscription counts can be rolled up like costs.
    direct_costs = materialize(
        charges(lines)
        .groupBy("subscription_id", *month_key)
        .agg(total("cost").alias("cost"))
        .join(subscriptions, "subscription_id", "left")
        .groupBy("group_id", *month_key)
        .agg(
            total("cost").alias("cost"), count("subscription_id").alias("subscriptions")
        ),
        "group-costs",
    )
    descendant_costs = direct_costs.join(group_ancestors(groups), "group_id").select(
        col("ancestor_id").alias("group_id"), *month_key, "cost", "subscriptions"
    )
    return amounts_as_doubles(
        direct_costs.withColumn("own_cost", col("cost"))
        .unionByName(descendant_costs, allowMissingColumns=True)
        .groupBy("group_id", *month_key)
        .agg(
            total("cost").alias("total_cost"),
            total("own_cost").alias("direct_cost"),
            F.sum("subscriptions").alias("subscription_count"),
        )
    )


def daily_cost_by_scope(
    lines: DataFrame, scopes: DataFrame, subscriptions: DataFrame, groups: DataFrame
) -> DataFrame:
    """Aggregate daily cost by ``scope_id``, counting each charge once per scope.

    A charge belongs to its resource group, its subscription, every scope that delivered it, and all
    of their ancestors. The result therefore covers scopes that were never loaded directly and
    charges with an unknown subscription. Resource group matching is case-insensitive (ASCII only).
    Undated charges are reported under a null date.
    """
    day_key = ("usage_date", "currency")
    charge_fields = struct(
        col(COST).alias("cost"),
        col("billing_currency_code").alias("currency"),
        ascii_lower("resource_group").alias("resource_group"),
    )
    origin = struct("subscription_id", "latest.resource_group", "delivered_by").alias(
        "parts"
    )
    origin_costs = materialize(
        group_by_key(lines, CHARGE_KEY)
        .agg(
            max_by(charge_fields, "line_id").alias("latest"),
            sort_array(collect_set("scope_id")).alias("delivered_by"),
        )
        .groupBy(origin, "usage_date", "latest.currency")
        .agg(total("latest.cost").alias("cost"), count("*").alias("charges"))
        .withColumn("origin", sha2(to_json("parts"), 256)),
        "origin-costs",
    )

    def resolve_nodes(df: DataFrame) -> DataFrame:
        return resolve_scope_nodes(df, fold_case=True, keep_others=True)

    origins = origin_costs.select("origin", "parts.*").distinct()
    source_nodes = resolve_nodes(
        origins.select("origin", explode("delivered_by").alias("scope_id"))
    )
    owner_nodes = origins.drop("delivered_by")
    start_nodes = source_nodes.drop("scope_id").unionByName(
        owner_nodes, allowMissingColumns=True
    )
    origin_scopes = (
        explode_ancestor_nodes(start_nodes, subscriptions, groups)
        .select("origin", "place")
        .union(source_nodes.select("origin", "place"))
        .distinct()
        .join(
            prepare_for_skew_join(resolve_nodes(scopes.select("scope_id").distinct())),
            "place",
        )
    )
    return amounts_as_doubles(
        origin_costs.join(origin_scopes.select("origin", "scope_id"), "origin")
        .groupBy("scope_id", *day_key)
        .agg(total("cost").alias("total_cost"), F.sum("charges").alias("charge_count"))
    )


def amortized_reservation_cost(lines: DataFrame) -> DataFrame:
    """Amortize each reservation's monthly fees across the resource groups that used it.

    ``billed_fees`` are purchases net of refunds, attributed to the buyer. ``amortized_fees`` are
    the same fees allocated in proportion to usage. Paid usage is weighted by cost. Usage billed at
    0 is weighted by quantity, valued at the mean unit price of the reservation's paid usage if
    there is any. In a month with no usage, ``is_unused`` is true and the fees are not reallocated,
    so both fee columns always have the same total.
    """
    pool_key = ("reservation_id", "usage_month", "currency")
    charge_type = col("charge_type")
    cost = zeroifnull("cost")
    has_usage = (charge_type == "Usage") & (col("quantity") > 0)
    resource_group_costs = (
        reservation_charges(lines, "resource_group", "charge_type", "quantity")
        .filter(
            col("reservation_id").isNotNull()
            & charge_type.isin("Usage", "Purchase", "Refund")
        )
        .groupBy(*pool_key, "subscription_id", "resource_group")
        .agg(
            total("cost", charge_type == "Usage").alias("usage_cost"),
            total("cost", charge_type != "Usage").alias("billed_fees"),
            total("cost", (charge_type == "Usage") & (cost > 0)).alias("paid"),
            total("quantity", has_usage & (cost > 0)).alias("paid_units"),
            total("quantity", has_usage & (cost <= 0)).alias("free_units"),
        )
    )
    pool_window = Window.partitionBy(*pool_key)
    unit_price = coalesce(
        share(*(F.sum(name).over(pool_window) for name in ("paid", "paid_units"))),
        lit(1.0),
    )
    total_weight = F.sum("weight").over(pool_window)
    allocated_fees = F.sum("billed_fees").over(pool_window) * share(
        col("weight"), total_weight
    )
    return amounts_as_doubles(
        resource_group_costs.withColumn(
            "weight", col("paid") + col("free_units") * unit_price
        )
        .withColumns(
            {
                "amortized_fees": coalesce(allocated_fees, "billed_fees"),
                "is_unused": total_weight == 0,
            }
        )
        .drop("paid", "paid_units", "free_units", "weight")
    )


def resource_tag_history(lines: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each resource's tag string and cost center.

    Versions are numbered from 1. The latest line determines each day's state, and days with no
    lines do not close a version.
    """
    states = lines.filter("usage_date IS NOT NULL AND resource_id IS NOT NULL").select(
        ascii_lower("resource_id").alias("resource_key"),
        "usage_date",
        "line_id",
        "tags",
        "cost_center",
    )
    # Deduplicating to one row per resource and day bounds each window partition by the date range.
    daily_states = keep_last(states, ("resource_key", "usage_date"), "line_id")
    resource_window = Window.partitionBy("resource_key").orderBy("usage_date")
    state = struct("tags", "cost_center")
    return (
        daily_states.withColumns(
            {
                "changed": ~state.eqNullSafe(lag(state).over(resource_window)),
                "is_last_day": lead("usage_date").over(resource_window).isNull(),
            }
        )
        .withColumn("version_no", count_if("changed").over(resource_window).cast("int"))
        .groupBy("resource_key", "version_no", "tags", "cost_center")
        .agg(
            F.min("usage_date").alias("first_date"),
            F.max("usage_date").alias("last_date"),
            count("*").cast("int").alias("day_count"),
            bool_or("is_last_day").alias("is_current"),
        )
    )
