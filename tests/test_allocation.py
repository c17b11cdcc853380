"""Tests for scope, reservation, budget and gap reports against hand-calculated values."""

from datetime import date, datetime, timedelta, timezone

import pytest

from costlake.analytics.allocation import (
    amortized_reservation_cost,
    daily_cost_by_scope,
)
from costlake.analytics.budgets import budget_burn, size_reservations
from costlake.plans import audits
from costlake.schema import DATE, DOUBLE, STRING, struct
from costlake.session import create_local_df
from costlake.sinks.mart import DimensionIntegrityError, CostMart
from tests.helpers import (
    SCOPE,
    body,
    frame,
    make_line,
    march,
    page,
    values,
    write_dataset,
)

TEAM, COMPANY = (f"providers/P/managementGroups/{name}" for name in ("team", "company"))


def test_scope_cost_includes_charges_within_or_delivered_for_scope(spark):
    subscription = "subscriptions/s"
    resource_group = "subscriptions/s/resourceGroups/Web"
    account = "accounts/7"
    lines = [
        make_line(1, 1.0, scope_id=subscription, resource_id="a", resource_group="web"),
        make_line(2, 1.0, scope_id=TEAM, resource_id="a", resource_group="web"),
        make_line(3, 2.0, scope_id=subscription, resource_id="b", resource_group="WEB"),
        make_line(4, 4.0, scope_id=TEAM, subscription_id="unlisted"),
        make_line(5, 8.0, scope_id=resource_group, subscription_id=None),
        make_line(6, 16.0, scope_id=account, subscription_id="elsewhere"),
    ]
    scope_rows = [
        {"scope_id": scope}
        for scope in (
            subscription,
            subscription,
            resource_group,
            TEAM,
            COMPANY,
            account,
        )
    ]
    result_df = daily_cost_by_scope(
        frame(spark, "cost_lines", lines),
        create_local_df(spark, scope_rows, struct(scope_id=STRING)),
        frame(
            spark, "cloud_subscriptions", [{"subscription_id": "s", "group_id": "team"}]
        ),
        frame(
            spark,
            "management_groups",
            [{"group_id": "team", "parent_group_id": "company"}],
        ),
    )
    assert values(result_df, "scope_id", "total_cost", "charge_count") == [
        (account, 16.0, 1),
        (COMPANY, 15.0, 4),
        (TEAM, 15.0, 4),
        (subscription, 11.0, 3),
        (resource_group, 11.0, 3),
    ]


def test_amortizes_reservation_fees_by_quantity_including_zero_cost_usage(spark):
    def make_purchase(line_id, reservation_id, cost):
        overrides = {
            "charge_type": "Purchase",
            "resource_id": None,
            "resource_group": "buyer",
        }
        return make_line(line_id, cost, reservation_id=reservation_id, **overrides)

    def make_usage(line_id, reservation_id, resource_group, cost, quantity):
        overrides = {"resource_id": str(line_id), "resource_group": resource_group}
        return make_line(
            line_id, cost, reservation_id=reservation_id, quantity=quantity, **overrides
        )

    lines = [
        *(
            make_purchase(1, "free", 100.0),
            make_usage(2, "free", "a", 0.0, 720.0),
            make_usage(3, "free", "b", None, 240.0),
        ),
        *(
            make_purchase(4, "mixed", 50.0),
            make_usage(5, "mixed", "a", 2.0, 10.0),
            make_usage(6, "mixed", "b", 0.0, 30.0),
        ),
        *(make_purchase(7, "idle", 30.0), make_usage(8, "idle", "a", 0.0, 0.0)),
    ]
    result_df = amortized_reservation_cost(frame(spark, "cost_lines", lines))
    assert values(
        result_df, "reservation_id", "resource_group", "amortized_fees", "is_unused"
    ) == [
        ("free", "a", 75.0, False),
        ("free", "b", 25.0, False),
        ("free", "buyer", 0.0, False),
        ("idle", "a", 0.0, True),
        ("idle", "buyer", 30.0, True),
        ("mixed", "a", 12.5, False),
        ("mixed", "b", 37.5, False),
        ("mixed", "buyer", 0.0, False),
    ]


def test_catch_up_plan_extends_to_latest_fetch(spark, tmp_path):
    day = date(2025, 4, 10)
    fetched_at = datetime(2025, 4, 11, tzinfo=timezone.utc)
    pages = [
        page(body([]), end=day - timedelta(1)),
        page(None, start=day, fetched_at=fetched_at, fetch_error="busy"),
    ]
    plan_df = audits.plan_catch_up(spark, write_dataset(tmp_path, response_pages=pages))
    assert values(plan_df, "scope_id", "window_start", "window_end") == [
        (SCOPE, day, day)
    ]


def test_budgets_run_out_only_when_exceeded(spark):
    schema = struct(scope_id=STRING, currency=STRING, cost_date=DATE, cost=DOUBLE)
    costs = {
        date(2025, 1, 5): 99.0,
        march(1): 0.1,
        march(2): 0.2,
        march(3): 0.7,
        march(4): None,
    }
    daily_rows = [
        {"scope_id": "s", "cost_date": day, "cost": cost} for day, cost in costs.items()
    ]
    monthly_amounts = [
        (1, 200.0),
        (1, 50.0),
        (2, 0.0),
        (3, 2.0),
        (4, 10.0),
        (5, 1.0),
        (5, None),
    ]
    budgets = [
        {
            "budget_id": n,
            "scope_id": "s",
            "budget_month": date(2025, month, 9),
            "amount": amount,
        }
        for n, (month, amount) in enumerate(monthly_amounts)
    ]
    budgets.append(budgets[0] | {"budget_id": 9, "currency": "EUR"})
    burn_df = budget_burn(
        frame(spark, "scope_budgets", budgets),
        create_local_df(spark, daily_rows, schema),
    )
    assert values(
        burn_df, "budget", "month_to_date", "forecast_cost", "run_out_date", "status"
    ) == [
        (0.0, 0.0, 0.0, None, "within"),
        (2.0, 1.0, pytest.approx(31 / 3), march(7), "at_risk"),
        (10.0, 0.0, 10.0, None, "within"),
        (50.0, 99.0, 99.0, date(2025, 1, 5), "exceeded"),
        (200.0, None, None, None, "no_data"),
    ]


def test_reservation_sizing_breaks_cost_ties_by_smallest_commitment(spark):
    increasing_usage = [make_line(day, float(day), march(day)) for day in range(1, 21)]
    usage = [*increasing_usage, make_line(21, 50.0, meter_id="rare")]
    lines_df = frame(
        spark, "cost_lines", [row | {"pricing_model": "OnDemand"} for row in usage]
    )
    # Commitments of 7 and 8 both cost 182 over the 20 days.
    assert values(
        size_reservations(lines_df).drop("subscription_id", "currency"), "*"
    ) == [
        ("m", 210.0, 7.0, 182.0, 6),
        ("rare", 50.0, 0.0, 50.0, 0),
    ]


def test_publish_overwrites_mart_unless_dimension_has_duplicate_keys(spark, tmp_path):
    lines = [
        make_line(
            1,
            1.0,
            march(9),
            resource_name="latest",
            meter_name="own",
            subscription_name="own",
        ),
        make_line(2, 2.0, march(2), resource_name="earlier"),
    ]
    lines = frame(spark, "cost_lines", lines)
    meters_df = frame(spark, "meter_catalog", [])
    subscriptions_df = frame(
        spark, "cloud_subscriptions", [{"subscription_id": "s", "group_id": "g"}]
    )
    mart = CostMart(spark, str(tmp_path))
    for _ in range(2):
        mart.publish(lines, subscriptions_df, meters_df)
    with pytest.raises(DimensionIntegrityError, match="subscriptions has 2 rows"):
        mart.publish(
            lines.filter("line_id = 2"),
            subscriptions_df.union(subscriptions_df),
            meters_df,
        )
    columns = (
        "total_cost",
        "subscription_name",
        "group_id",
        "resource_name",
        "meter_name",
    )
    assert values(mart.read(), *columns) == [(3.0, None, "g", "latest", "own")]
