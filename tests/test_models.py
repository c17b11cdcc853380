"""Test models and approximate jobs against brute force, error bounds and held-out labels."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from costlake.analytics.change import DIMENSIONS, explain_cost_change
from costlake.analytics.cost_centers import predict_cost_center
from costlake.analytics.peers import cluster_subscriptions
from costlake.analytics.sketches import approx_active_resources
from costlake.analytics.trends import forecast_daily_cost
from costlake.plans import reports
from costlake.plans.sql import load_statement
from costlake.schema import DATE, DOUBLE, STRING, struct
from costlake.session import create_local_df
from tests.helpers import frame, make_line, march, run_sql, values

FEBRUARY = date(2025, 2, 10)
CONSTANT_COLUMNS = ("usage_date", "meter_id", "charge_type", "billing_currency_code")


def group_query_rows(data_dir, query_name, num_key_cols):
    """Run a named SQL query and group its rows by the first ``num_key_cols`` columns."""
    groups = defaultdict(list)
    for row in run_sql(data_dir, load_statement(query_name)).to_pylist():
        fields = tuple(row.values())
        groups[fields[:num_key_cols]].append(fields[num_key_cols:])
    return groups


def least_squares_forecasts(histories):
    def build_design_matrix(days):
        return np.array(
            [[(day - FEBRUARY).days, *np.eye(7)[day.weekday()]] for day in days]
        )

    expected = {}
    for series_key, history in histories.items():
        days, costs = zip(*((day, cost) for day, cost in history if cost is not None))
        if len(days) >= 28 and len({day.weekday() for day in days}) == 7:
            horizon = [max(days) + timedelta(step) for step in range(1, 31)]
            forecast = (
                build_design_matrix(horizon)
                @ np.linalg.lstsq(build_design_matrix(days), costs)[0]
            )
            expected |= {
                (*series_key, day, len(days)): cost
                for day, cost in zip(horizon, forecast)
            }
    assert expected
    return pytest.approx(expected, rel=1e-9, abs=1e-9)


def test_forecasts_match_direct_least_squares_fit(spark, sample_dir):
    actual = {
        row[:4]: row[4]
        for row in reports.forecast_daily_cost(spark, sample_dir).collect()
    }
    assert actual == least_squares_forecasts(
        group_query_rows(sample_dir, "daily_cost_history", 2)
    )


def test_forecasts_skip_gaps_and_require_min_history_and_all_weekdays(spark):
    days = [FEBRUARY + timedelta(step) for step in range(60)]
    histories = {
        ("gaps", None): [
            (day, None if day.day == 3 else 90.0 - day.day) for day in days[::2]
        ],
        ("short", "USD"): [(day, 1.0) for day in days[:27]],
        ("no sundays", "USD"): [(day, 1.0) for day in days if day.weekday() < 6],
    }
    schema = struct(scope_id=STRING, currency=STRING, cost_date=DATE, cost=DOUBLE)
    rows = [
        dict(zip(schema.fieldNames(), (*series_key, *observation)))
        for series_key, history in histories.items()
        for observation in history
    ]
    actual = forecast_daily_cost(create_local_df(spark, rows, schema)).collect()
    assert {row[:4]: row[4] for row in actual} == least_squares_forecasts(histories)


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    exact = group_query_rows(data_dir, "exact_active_resources", 3)
    estimates = reports.approx_active_resources(spark, data_dir).collect()
    assert Counter(row[:3] for row in estimates) == Counter(list(exact))
    for row in estimates:
        ((line_count, *distinct_counts),) = exact[row[:3]]
        assert row.line_count == line_count
        for estimate, count in zip(row[4:], distinct_counts):
            assert abs(estimate - count) <= (max(2, 0.05 * count) if count else 0)


def test_approx_distinct_counts_stay_within_tolerance_beyond_sketch_size(spark):
    lines_df = spark.range(500_000).select(
        lit(march(1)).alias("usage_date"),
        lit("Models").alias("service_name"),
        col("id").cast("string").alias("resource_id"),
        lit(None).cast("string").alias("subscription_id"),
    )
    for row in approx_active_resources(lines_df).collect():
        assert row.resource_count == pytest.approx(500_000, rel=0.03)
        assert row.subscription_count == 0


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    exact = group_query_rows(data_dir, "resource_day_costs", 2)
    estimates = reports.approx_cost_quantiles(spark, data_dir).collect()
    assert len(estimates) == len(exact)
    for row in estimates:
        costs = sorted(float(cost) for (cost,) in exact[row[:2]])
        assert (row.value_count, row.max_cost) == (len(costs), costs[-1])
        tolerance = 0.005 * len(costs) + 1
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[4:]):
            min_rank = bisect_left(costs, estimate) + 1
            max_rank = bisect_right(costs, estimate)
            assert min_rank <= max_rank
            assert min_rank - tolerance <= quantile * len(costs) <= max_rank + tolerance


def test_subscriptions_are_assigned_to_nearest_centroid(spark, data_dir):
    usage = {
        key: dict(costs)
        for key, costs in group_query_rows(data_dir, "service_usage", 2).items()
    }
    services = sorted({service for costs in usage.values() for service in costs})
    rows = reports.cluster_subscriptions(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(usage)

    costs = np.array(
        [[usage[row[:2]].get(service, 0) for service in services] for row in rows]
    )
    profiles = costs / costs.sum(axis=1, keepdims=True)
    labels = np.array([row.cluster_id for row in rows])
    assert set(labels) == set(range(5))
    centroids = np.array([profiles[labels == label].mean(axis=0) for label in range(5)])
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assigned_distances = distances[range(len(rows)), labels]
    assert [row.total_cost for row in rows] == pytest.approx(costs.sum(axis=1))
    assert [row.center_distance for row in rows] == pytest.approx(
        assigned_distances, abs=1e-9
    )
    assert (assigned_distances <= distances.min(axis=1) + 0.001).all()


@pytest.mark.parametrize(
    ("mixes", "clusters"),
    [
        ([(1, 2)], 1),
        ([(1, 2), (0.1, 0.2), (3, 0)], 2),
        ([(1, 0), (1, 1e-9), (1, 1e-6), (1, 1e-3), (1, 1)], 5),
    ],
)
def test_up_to_five_distinct_profiles_get_separate_clusters(spark, mixes, clusters):
    lines = [
        make_line(
            sub_id * 2 + index,
            cost,
            subscription_id=str(sub_id),
            meter_id=name,
            service_name=name,
        )
        for sub_id, mix in enumerate(mixes)
        for index, (name, cost) in enumerate(zip("ab", mix))
    ]
    result_df = cluster_subscriptions(frame(spark, "cost_lines", lines))
    assert set(values(result_df, "cluster_id", "center_distance")) == {
        (n, 0) for n in range(clusters)
    }


def test_clustering_handles_high_service_cardinality(spark):
    # Ten subscriptions in five pairs that share a main service; each also has 2,500 unique services.
    row_id, sub_id = col("id"), col("id") % 10
    lines_df = spark.range(25_010).select(
        row_id.alias("line_id"),
        sub_id.cast("string").alias("subscription_id"),
        row_id.cast("string").alias("resource_id"),
        when(row_id < 10, sub_id % 5)
        .otherwise(row_id)
        .cast("string")
        .alias("service_name"),
        when(row_id < 10, 2500.0).otherwise(1.0).alias("cost_in_billing_currency"),
        *(lit(make_line(0)[name]).alias(name) for name in CONSTANT_COLUMNS),
    )
    rows = cluster_subscriptions(lines_df).collect()
    assert len({(int(row.subscription_id) % 5, row.cluster_id) for row in rows}) == 5
    assert {row.cluster_id for row in rows} == set(range(5))
    assert [row.center_distance for row in rows] == pytest.approx(
        [5000**0.5 / 10_000] * 10
    )


def test_cost_center_predictions_meet_resource_group_baseline_on_holdout(
    spark, sample_dir
):
    resources = group_query_rows(sample_dir, "resource_centers", 1)
    counts_by_group = defaultdict(Counter)
    for _, group, center in sorted(
        resources[(True,)], key=lambda resource: resource[2]
    ):
        counts_by_group[group][center] += 1
    overall_counts = sum(counts_by_group.values(), Counter())
    baseline = sum(
        (counts_by_group.get(group) or overall_counts).most_common(1)[0][0] == center
        for _, group, center in resources[(False,)]
    )

    rows = reports.predict_cost_center(spark, sample_dir).collect()
    assert {row[:2] for row in rows} == {
        (key, center) for key, _, center in resources[(False,)]
    }
    assert all(
        row.predicted_center in overall_counts and 0 <= row.confidence <= 1
        for row in rows
    )
    assert (
        sum(row.predicted_center == row.known_center for row in rows) >= baseline > 50
    )


def test_holdout_cost_centers_do_not_leak_into_training(spark):
    new_lines = [
        make_line(n, resource_id=f"new{n}", resource_group="g", cost_center="leak")
        for n in range(3)
    ]
    untrained_df = predict_cost_center(frame(spark, "cost_lines", new_lines), march(1))
    assert set(values(untrained_df, "predicted_center", "confidence")) == {(None, None)}

    existing_lines = [
        make_line(
            10, day=FEBRUARY, resource_id="OLD", cost_center="replaced", tags='{"cut'
        ),
        make_line(11, resource_id="old", cost_center="007"),
        make_line(12, day=FEBRUARY, resource_id="unassigned", cost_center=""),
    ]
    result_df = predict_cost_center(
        frame(spark, "cost_lines", new_lines + existing_lines), march(1)
    )
    expected = [(None, "007"), *[("leak", "007")] * 3]
    assert values(result_df, "known_center", "predicted_center") == expected


def test_injected_cost_increases_are_ranked_by_magnitude(spark):
    increases = {("s1", "Models"): 400.0, ("s3", None): 250.0}
    combinations = product(
        [FEBRUARY, march(1)], ["s1", "s2", "s3"], ["Models", "Disks", None], "xy"
    )
    lines = [
        make_line(
            line_id,
            100.0 + (day == march(1)) * increases.get((sub_id, service), 1.0),
            day,
            subscription_id=sub_id,
            service_name=service,
            resource_location=region,
            resource_id=f"{service}/{region}",
        )
        for line_id, (day, sub_id, service, region) in enumerate(combinations)
    ]
    result_df = explain_cost_change(frame(spark, "cost_lines", lines))
    assert values(result_df, "segment_no", *DIMENSIONS[:3], "cost_change") == [
        (None, None, None, None, 14.0),
        (1, "s1", "Models", None, 800.0),
        (2, "s3", "(none)", None, 500.0),
    ]


def test_segments_and_residual_sum_to_monthly_change(spark, data_dir):
    cells = group_query_rows(data_dir, "monthly_segment_costs", 2)
    segments = defaultdict(list)
    for row in reports.explain_cost_change(spark, data_dir).collect():
        segments[row.usage_month, row.currency].append(row)

    def get_previous_month(month):
        return (month - timedelta(1)).replace(day=1)

    assert (
        set(segments)
        == {key for key in cells if (get_previous_month(key[0]), key[1]) in cells}
        != set()
    )
    for (month, currency), rows in segments.items():
        unassigned = {
            "previous_cost": cells[get_previous_month(month), currency],
            "current_cost": cells[month, currency],
        }
        for row in sorted(rows, key=lambda row: row.segment_no or len(rows)):
            for cost_col, remaining in unassigned.items():
                matched = [
                    cell
                    for cell in remaining
                    if all(
                        row[name] in (None, value)
                        for name, value in zip(DIMENSIONS, cell)
                    )
                ]
                assert row[cost_col] == pytest.approx(
                    float(sum(cell[-1] for cell in matched))
                )
                unassigned[cost_col] = [
                    cell for cell in remaining if cell not in matched
                ]
        assert not any(unassigned.values())
        assert sum(row.cost_change for row in rows) == pytest.approx(
            rows[0].month_change
        )
