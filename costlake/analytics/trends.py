"""Cost time series: month-over-month changes, rolling totals, spike detection and forecasting.

Every window runs over a series already aggregated to one row per day or month, so partition size
is bounded by the date range regardless of the number of line items.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    col,
    collect_list,
    count,
    date_add,
    explode,
    get,
    lag,
    regr_sxx,
    regr_sxy,
    sequence,
    size,
    sort_array,
    struct,
    try_divide,
    unix_date,
    weekday,
    when,
    zeroifnull,
)

from costlake.analytics.charges import charges
from costlake.functions.dates import month_start
from costlake.functions.money import amounts_as_doubles, to_money, share, total
from costlake.functions.text import evaluate_once


def previous_month_value(column: str, series_key: Sequence[str]) -> Column:
    """Return a column's value in the calendar month before ``usage_month``, or null if missing."""
    window = Window.partitionBy(*series_key).orderBy("usage_month")
    is_consecutive = lag("usage_month").over(window) == add_months("usage_month", -1)
    return when(is_consecutive, lag(column).over(window))


def monthly_cost_trend(lines: DataFrame) -> DataFrame:
    """Return each subscription's monthly cost per service, with its month-over-month change."""
    series_key = ("subscription_id", "service_name", "currency")
    return amounts_as_doubles(
        charges(lines.filter("usage_date IS NOT NULL"), "service_name")
        .groupBy(*series_key, "usage_month")
        .agg(total("cost").alias("total_cost"))
        .withColumn("previous_cost", previous_month_value("total_cost", series_key))
        .withColumn("cost_change", col("total_cost") - col("previous_cost"))
        .withColumn("change_ratio", share(col("cost_change"), col("previous_cost")))
    )


def rolling_daily_cost(daily_costs: DataFrame) -> DataFrame:
    """Return 7-day, 30-day and month-to-date totals from one row per scope, day and currency."""
    series_window = Window.partitionBy("scope_id", "currency").orderBy("day_no")
    month_window = Window.partitionBy("scope_id", "currency", "month").orderBy("day_no")
    window_7d = series_window.rangeBetween(-6, 0)
    window_30d = series_window.rangeBetween(-29, 0)
    prepared = daily_costs.withColumns(
        {
            "day_cost": to_money("cost"),
            "day_no": unix_date("cost_date"),
            "month": month_start("cost_date"),
        }
    )
    return amounts_as_doubles(
        prepared.select(
            "scope_id",
            "cost_date",
            "currency",
            zeroifnull("cost").alias("day_cost"),
            F.sum(prepared.day_cost).over(window_7d).alias("cost_7d"),
            F.sum(prepared.day_cost).over(window_30d).alias("cost_30d"),
            F.sum(prepared.day_cost).over(month_window).alias("month_to_date"),
            count("*").over(window_30d).cast("int").alias("days_30d"),
        )
    )


def cost_spikes(
    lines: DataFrame,
    lookback_days: int = 28,
    min_baseline_days: int = 14,
    factor: int = 3,
) -> DataFrame:
    """Return days when a subscription's usage cost for a service exceeds ``factor`` times baseline.

    The baseline is the exact median over days with charges in the preceding ``lookback_days``. It
    must be positive and based on at least ``min_baseline_days`` days.
    """
    series_key = ("subscription_id", "service_name", "currency")
    lookback_window = (
        Window.partitionBy(*series_key)
        .orderBy(unix_date("usage_date"))
        .rangeBetween(-lookback_days, -1)
    )
    baseline_days = size("baseline")
    lower_mid = ((baseline_days - 1) / 2).cast("int")
    upper_mid = (baseline_days / 2).cast("int")
    twice_median = get("ranked", lower_mid) + get("ranked", upper_mid)
    median = twice_median.cast("double") / 2
    return amounts_as_doubles(
        charges(lines.filter("usage_date IS NOT NULL"), "service_name", "charge_type")
        .filter("charge_type = 'Usage'")
        .groupBy(*series_key, "usage_date")
        .agg(total("cost").alias("day_cost"))
        .withColumn("baseline", collect_list("day_cost").over(lookback_window))
        .filter(baseline_days >= min_baseline_days)
        .withColumn("ranked", evaluate_once(sort_array("baseline")))
        .filter((twice_median > 0) & (col("day_cost") * 2 > twice_median * factor))
        .select(
            *series_key,
            "usage_date",
            "day_cost",
            median.alias("median_cost"),
            baseline_days.alias("baseline_days"),
            share(col("day_cost"), median).alias("spike_ratio"),
        )
    )


def forecast_daily_cost(
    daily_costs: DataFrame, horizon: int = 30, min_history: int = 28
) -> DataFrame:
    """Forecast the next ``horizon`` days per scope and currency from trend and weekly seasonality.

    The model is a least-squares regression with a shared slope and an intercept per weekday. Days
    without a cost are treated as missing, not zero. The fit needs only each weekday's means and
    co-moments, so all series are fitted in two aggregations. A series must have at least
    ``min_history`` days of data and cover every day of the week.
    """
    series_key = ("scope_id", "currency")
    epoch_day = unix_date("cost_date")
    weekday_stats = (
        daily_costs.filter("cost IS NOT NULL")
        .groupBy(*series_key, weekday("cost_date").alias("weekday"))
        .agg(
            count("*").alias("days"),
            F.max("cost_date").alias("last_day"),
            avg(epoch_day).alias("mean_day"),
            avg("cost").alias("mean_cost"),
            regr_sxx("cost", epoch_day).alias("sxx"),
            regr_sxy("cost", epoch_day).alias("sxy"),
        )
    )
    weekday_means = sort_array(collect_list(struct("weekday", "mean_day", "mean_cost")))
    models = weekday_stats.groupBy(*series_key).agg(
        F.sum("days").cast("int").alias("history_days"),
        F.max("last_day").alias("last_day"),
        try_divide(F.sum("sxy"), F.sum("sxx")).alias("slope"),
        weekday_means.alias("centers"),
    )
    forecast_dates = sequence(date_add("last_day", 1), date_add("last_day", horizon))
    means = get("centers", weekday("forecast_date"))
    prediction = means.mean_cost + col("slope") * (
        unix_date("forecast_date") - means.mean_day
    )
    return (
        models.filter((col("history_days") >= min_history) & (size("centers") == 7))
        .withColumn("forecast_date", explode(forecast_dates))
        .select(
            *series_key,
            "forecast_date",
            "history_days",
            prediction.alias("forecast_cost"),
        )
    )
