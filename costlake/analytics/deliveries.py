"""Line item delivery analytics: data quality violations, duplicates and late-arriving data."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    concat,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    isnotnull,
    isnull,
    last_day,
    lit,
    max_by,
    when,
    xxhash64,
)

from costlake.functions.dates import month_start, utc_day
from costlake.functions.money import amounts_as_doubles, to_money, total
from costlake.functions.tags import parse_tags
from costlake.operators.keys import group_by_key, repeated_keys
from costlake.operators.skew import with_previous_row, with_range_buckets
from costlake.schema import CHARGE_KEY, COST, ITEM_FIELDS, LINE_KEY
from costlake.storage import materialize

# The documented values of the columns that classify a charge.
ACCEPTED_VALUES = {
    "pricing_model": ("OnDemand", "Reservation", "Spot"),
    "charge_type": ("Usage", "Purchase", "Refund"),
    "frequency": ("UsageBased", "OneTime", "Recurring"),
}
COST_TOLERANCE = 0.01


def _any_null(*columns: str) -> Column:
    return reduce(or_, map(isnull, columns))


def _failed_rule_names(rules: dict[str, Column]) -> Column:
    return array(*(when(is_violated, name) for name, is_violated in rules.items()))


def line_quality_checks(
    lines: DataFrame, meters: DataFrame, subscriptions: DataFrame
) -> DataFrame:
    """Return one row per line and violated rule. A comparison with null is not a violation."""
    usage_date = col("usage_date")
    expected_cost = col("quantity") * col("effective_price")
    billing_period = col("billing_period_start_date"), col("billing_period_end_date")
    row_rules = {
        "missing_key": _any_null(*CHARGE_KEY),
        "missing_amount": _any_null(COST, "billing_currency_code"),
        "cost_mismatch": F.abs(col(COST) - expected_cost) > COST_TOLERANCE,
        "outside_period": ~usage_date.between(*billing_period),
        "unknown_kind": reduce(
            or_, (~col(name).isin(*values) for name, values in ACCEPTED_VALUES.items())
        ),
        "bad_tags": (col("tags") != "") & parse_tags(col("tags")).isNull(),
    }
    referential_rules = {
        "unknown_meter": isnotnull("meter_id") & isnull("meter_listed"),
        "unknown_subscription": isnotnull("subscription_id") & isnull("owner_listed"),
    }
    known_meters = meters.select("meter_id", lit(True).alias("meter_listed"))
    known_subscriptions = subscriptions.select(
        "subscription_id", lit(True).alias("owner_listed")
    )
    # Evaluate row-level rules first, so a lookup join shuffles only ids and rule results.
    row_violations = _failed_rule_names(row_rules).alias("own")
    return (
        lines.select(
            "line_id", "scope_id", "meter_id", "subscription_id", row_violations
        )
        .join(known_meters, "meter_id", "left")
        .join(known_subscriptions, "subscription_id", "left")
        .withColumn(
            "rule_name", explode(concat("own", _failed_rule_names(referential_rules)))
        )
        .filter("rule_name IS NOT NULL")
        .select("line_id", "rule_name", "scope_id")
    )


def duplicate_merge_keys(lines: DataFrame) -> DataFrame:
    """Return merge keys duplicated within a delivery, where a merge could drop a real charge.

    ``variant_count`` is 1 for exact duplicates. ``dropped_cost`` is the cost lost by keeping only
    the last line.
    """
    key_cols = ("scope_id", "delivered_at", *CHARGE_KEY)
    non_key_cols = [name for name in ITEM_FIELDS if name not in key_cols]
    # Duplicates are rare, so prefilter on 64-bit key hashes before comparing full rows.
    hashed = lines.withColumn("key_hash", xxhash64(*key_cols))
    duplicate_hashes = materialize(
        repeated_keys(hashed, ["key_hash"]).select("key_hash"), "repeated-keys"
    )
    candidates = hashed.join(duplicate_hashes, "key_hash", "left_semi")
    variants = candidates.groupBy(*key_cols, *non_key_cols).agg(
        count("*").alias("lines"),
        F.max("line_id").alias("line_id"),
        total(COST).alias("cost"),
    )
    return amounts_as_doubles(
        variants.groupBy(*key_cols)
        .agg(
            F.sum("lines").alias("line_count"),
            count("*").alias("variant_count"),
            F.max("line_id").alias("kept_line_id"),
            (total("cost") - to_money(max_by(COST, "line_id"))).alias("dropped_cost"),
        )
        .filter("line_count > 1")
    )


def delivery_lag_profile(lines: DataFrame) -> DataFrame:
    """Count each scope's first, restated and repeated lines by days from usage to delivery.

    The lag buckets correspond to a daily load and to 7-day and 30-day backfills.
    """
    lags = lines.filter("usage_date IS NOT NULL").select(
        *LINE_KEY,
        "line_id",
        COST,
        datediff(utc_day("delivered_at"), "usage_date").alias("lag")
    )
    with_previous = with_previous_row(
        with_range_buckets(lags, "line_id"), LINE_KEY, "line_id", [COST]
    )
    previous, lag = col("previous"), col("lag")
    line_kind = (
        when(previous.isNull(), "first")
        .when(previous[COST].eqNullSafe(col(COST)), "repeated")
        .otherwise("restated")
    )
    return with_previous.groupBy("scope_id", line_kind.alias("line_kind")).agg(
        count_if(lag <= 1).alias("within_1"),
        count_if(lag.between(2, 7)).alias("within_7"),
        count_if(lag.between(8, 30)).alias("within_30"),
        count_if(lag > 30).alias("beyond_30"),
        F.max(lag).alias("max_lag"),
    )


def month_close_adjustments(lines: DataFrame, closing_day: int = 2) -> DataFrame:
    """Return each month's cost at close, with the late and restated cost that arrived afterwards.

    A month closes at 00:00 UTC on ``closing_day`` of the next month. Closing, late and restated
    cost sum to ``final_cost``. Each charge is attributed entirely to its final line's currency.
    """
    before_close = utc_day("delivered_at") < date_add(
        last_day("usage_date"), closing_day
    )
    pre_close_line_id = when(before_close, col("line_id"))
    costs_by_key = group_by_key(lines.filter("usage_date IS NOT NULL"), LINE_KEY).agg(
        max_by(COST, "line_id").alias("final"),
        max_by("billing_currency_code", "line_id").alias("currency"),
        max_by(COST, pre_close_line_id).alias("closing"),
        bool_or(before_close).alias("known"),
    )
    known_at_close = col("known")
    return amounts_as_doubles(
        costs_by_key.groupBy(
            "scope_id", month_start("usage_date").alias("usage_month"), "currency"
        ).agg(
            total("closing").alias("closing_cost"),
            total("final", ~known_at_close).alias("late_cost"),
            (total("final", known_at_close) - total("closing")).alias("restated_cost"),
            total("final").alias("final_cost"),
        )
    )
