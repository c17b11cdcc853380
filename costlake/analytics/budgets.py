"""Budget burn forecasting and reservation sizing."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    datediff,
    dayofmonth,
    desc,
    explode,
    first,
    greatest,
    isnull,
    least,
    lit,
    map_from_entries,
    max_by,
    nth_value,
    struct,
    try_element_at,
    when,
)

from costlake.analytics.charges import charges
from costlake.functions.dates import date_sequence, month_start
from costlake.functions.money import amounts_as_doubles, to_money, total
from costlake.operators.keys import null_safe_join, keep_last
from costlake.storage import materialize

_SERIES_KEY = ("scope_id", "currency")
_BUDGET_KEY = (*_SERIES_KEY, "budget_month")


def get_current_budgets(budgets: DataFrame) -> DataFrame:
    """Return the latest ``budget`` per scope, currency and month, unless withdrawn (null)."""
    monthly_budgets = budgets.filter("budget_month IS NOT NULL").select(
        *_SERIES_KEY,
        month_start("budget_month").alias("budget_month"),
        "budget_id",
        col("amount").alias("budget"),
    )
    return (
        keep_last(monthly_budgets, _BUDGET_KEY, "budget_id")
        .filter("budget IS NOT NULL")
        .drop("budget_id")
    )


def budget_burn(
    budgets: DataFrame, daily_costs: DataFrame, lookback_days: int = 28
) -> DataFrame:
    """Compare each current budget with its month-to-date cost and forecast when it runs out.

    ``daily_costs`` has one ``cost`` per scope, day and currency. Days after a series' ``last_day``
    are forecast at its ``daily_rate``, the mean of its costs in the ``lookback_days`` ending on
    that day. ``status`` is ``exceeded`` if the budget ran out by ``last_day``, ``at_risk`` if it is
    forecast to, ``within`` if it is not, and ``no_data`` if the series has no costs.
    """
    cost_date = col("cost_date")
    last_day = col("last_day")
    is_recent = datediff(last_day, cost_date) < lookback_days
    # Each series has one row per day, so the date range bounds the window partition and map sizes.
    series = (
        daily_costs.filter("cost IS NOT NULL")
        .withColumn("last_day", F.max(cost_date).over(Window.partitionBy(*_SERIES_KEY)))
        .groupBy(*_SERIES_KEY, "last_day")
        .agg(
            total("cost", is_recent).alias("recent_cost"),
            count_if(is_recent).alias("recent_days"),
            map_from_entries(collect_list(struct(cost_date, "cost"))).alias("costs"),
        )
    )
    month_dates = date_sequence(col("budget_month"), F.last_day("budget_month"))
    budget_window = Window.partitionBy(*_BUDGET_KEY).orderBy(cost_date)
    cumulative_spend = (
        null_safe_join(get_current_budgets(budgets), series, _SERIES_KEY, "left")
        .withColumn("cost_date", explode(month_dates))
        .withColumn("cost", to_money(try_element_at("costs", cost_date)))
        .withColumn("spent", to_money(F.sum("cost").over(budget_window)))
        .withColumn("days_ahead", greatest(datediff(cost_date, last_day), lit(0)))
    )

    def multiply_by_days(amount: Column, days_col: str) -> Column:
        return amount * col(days_col).cast("decimal(4,0)")

    # Cross-multiply to keep the comparison exact, since dividing to get the rate would round.
    forecast_days = least("days_ahead", dayofmonth(cost_date))
    remaining_budget = to_money("budget") - col("spent")
    exceeds_budget = multiply_by_days(
        col("recent_cost"), "days_ahead"
    ) > multiply_by_days(remaining_budget, "recent_days")
    daily_rate = col("recent_cost").cast("double") / col("recent_days")
    month_to_date = when(last_day.isNotNull(), max_by("spent", cost_date))
    forecast = (
        cumulative_spend.withColumn("days_ahead", forecast_days)
        .groupBy("scope_id", "budget_month", "currency", "budget", "last_day")
        .agg(
            first(daily_rate).alias("daily_rate"),
            month_to_date.alias("month_to_date"),
            (month_to_date + first(daily_rate) * F.max("days_ahead")).alias(
                "forecast_cost"
            ),
            F.min(when(exceeds_budget, cost_date)).alias("run_out_date"),
        )
    )
    status = (
        when(last_day.isNull(), "no_data")
        .when(isnull("run_out_date"), "within")
        .when(col("run_out_date") <= last_day, "exceeded")
        .otherwise("at_risk")
    )
    return amounts_as_doubles(forecast.withColumn("status", status))


def size_reservations(
    lines: DataFrame, discount: Decimal | float = Decimal("0.35")
) -> DataFrame:
    """Find the daily commitment that would have maximized savings per subscription and meter.

    A commitment is billed at a ``discount`` for every day of the on-demand usage period, whether
    used or not, and excess demand is billed at full price. Increasing the commitment saves money
    while demand exceeds it on more than ``1 - discount`` of the days, so the optimum is a quantile
    of daily demand.
    """
    price_factor = 1 - Decimal(str(discount))
    if not 0 <= price_factor <= 1:
        raise ValueError("the discount must be between 0 and 1")
    meter_key = ("subscription_id", "meter_id", "currency")
    daily_demand = materialize(
        charges(lines.filter("usage_date IS NOT NULL"), "charge_type", "pricing_model")
        .filter("charge_type = 'Usage' AND pricing_model = 'OnDemand'")
        .groupBy(*meter_key, "usage_date")
        .agg(total("cost").alias("demand")),
        "daily-demand",
    )
    period_days = (
        daily_demand.select(
            datediff(F.max("usage_date"), F.min("usage_date")) + 1
        ).first()[0]
        or 0
    )

    demand = to_money(greatest("demand", lit(0)))
    commitment = col("daily_commitment")
    demand_window = Window.partitionBy(*meter_key).orderBy(desc("demand"))
    unbounded_window = demand_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    optimal_commitment = to_money(
        nth_value(demand, int(price_factor * period_days) + 1).over(unbounded_window)
    )
    on_demand_cost = total(demand).cast("double")
    committed_cost = commitment * float(price_factor * period_days) + total(
        demand - commitment, demand > commitment
    )
    underused_days = when(
        commitment > 0, period_days - count_if(demand >= commitment)
    ).otherwise(0)
    return (
        daily_demand.withColumn("daily_commitment", optimal_commitment)
        .groupBy(*meter_key, commitment)
        .agg(
            on_demand_cost.alias("on_demand_cost"),
            least(committed_cost, on_demand_cost).alias("committed_cost"),
            underused_days.cast("int").alias("underused_days"),
        )
        .select(
            *meter_key, "on_demand_cost", commitment, "committed_cost", "underused_days"
        )
        .transform(amounts_as_doubles)
    )
