"""Jobs that report on spend."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from costlake.analytics import (
    allocation,
    budgets,
    change,
    cost_centers,
    meters,
    peers,
    sketches,
    spend,
    trends,
)
from costlake.operators.runs import explode_scopes
from costlake.plans import PERIOD_START, resolve_output_folder
from costlake.sinks.mart import CostMart
from costlake.sources.dataset import Dataset


def daily_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate line-item cost by scope, day and currency."""
    return spend.daily_cost(Dataset(spark, data_dir).cost_lines())


def consolidated_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute deduplicated monthly cost and the amount double-counted by overlapping scopes."""
    return spend.consolidated_cost(Dataset(spark, data_dir).cost_lines())


def cost_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute drill-down totals by subscription, resource group and service."""
    return spend.cost_rollup(Dataset(spark, data_dir).cost_lines())


def top_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most expensive resources per month and currency."""
    return spend.top_resources(Dataset(spark, data_dir).cost_lines())


def pricing_model_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report on-demand, reserved and spot usage per subscription and month."""
    return spend.pricing_model_mix(Dataset(spark, data_dir).cost_lines())


def invoice_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the invoice per billing period and section from line items."""
    return spend.invoice_statement(Dataset(spark, data_dir).cost_lines())


def cost_by_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly cost by tag, such as project, team or environment."""
    return allocation.cost_by_tag(Dataset(spark, data_dir).cost_lines())


def untagged_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each subscription's spend with no project, environment or team tag."""
    return allocation.untagged_spend(Dataset(spark, data_dir).cost_lines())


def cost_center_chargeback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute chargeback per cost center, subscription and month, including unassigned cost."""
    return allocation.cost_center_chargeback(Dataset(spark, data_dir).cost_lines())


def management_group_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly cost through the management group hierarchy."""
    data = Dataset(spark, data_dir)
    return allocation.management_group_costs(
        data.cost_lines(), data.subscriptions(), data.management_groups()
    )


def configured_scope_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily cost of all line items under each scope configured in any run."""
    data = Dataset(spark, data_dir)
    scopes = explode_scopes(data.load_runs())
    return allocation.daily_cost_by_scope(
        data.cost_lines(), scopes, data.subscriptions(), data.management_groups()
    )


def amortized_reservation_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amortize reservation fees across their consumers and report months with no usage."""
    return allocation.amortized_reservation_cost(Dataset(spark, data_dir).cost_lines())


def resource_tag_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each resource's tag and cost center history with effective dates."""
    return allocation.resource_tag_history(Dataset(spark, data_dir).cost_lines())


def token_usage_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute token usage and cost per million tokens by model and meter."""
    data = Dataset(spark, data_dir)
    return meters.token_usage_by_model(data.cost_lines(), data.meter_catalog())


def meter_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each meter's monthly cost change into price and volume effects."""
    return meters.meter_price_trend(Dataset(spark, data_dir).cost_lines())


def monthly_cost_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the month-over-month cost change per subscription and service."""
    return trends.monthly_cost_trend(Dataset(spark, data_dir).cost_lines())


def cost_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect daily cost spikes per subscription and service."""
    return trends.cost_spikes(Dataset(spark, data_dir).cost_lines())


def rolling_daily_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 7-day, 30-day and month-to-date totals of the reported daily costs."""
    return trends.rolling_daily_cost(
        Dataset(spark, data_dir).reports().latest_readings()
    )


def forecast_daily_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each scope's daily cost for the next 30 days."""
    return trends.forecast_daily_cost(
        Dataset(spark, data_dir).reports().latest_readings()
    )


def budget_burn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each monthly budget with actual and projected cost and report its exhaustion date."""
    data = Dataset(spark, data_dir)
    return budgets.budget_burn(data.scope_budgets(), data.reports().latest_readings())


def size_reservations(
    spark: SparkSession, data_dir: str, discount: float = 0.35
) -> DataFrame:
    """Find the daily commitment per subscription and meter that would have maximized savings."""
    return budgets.size_reservations(Dataset(spark, data_dir).cost_lines(), discount)


def publish_cost_mart(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Publish the monthly fact table and its dimensions for dashboards, and return them joined."""
    data = Dataset(spark, data_dir)
    mart = CostMart(spark, f"{resolve_output_folder(spark, out)}/mart")
    mart.publish(data.cost_lines(), data.subscriptions(), data.meter_catalog())
    return mart.read()


def approx_active_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of billed resources and subscriptions per service and month."""
    return sketches.approx_active_resources(Dataset(spark, data_dir).cost_lines())


def approx_cost_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of daily resource cost per service as a baseline for outlier detection."""
    return sketches.approx_cost_quantiles(Dataset(spark, data_dir).cost_lines())


def cluster_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster subscriptions into five peer groups by service mix."""
    return peers.cluster_subscriptions(Dataset(spark, data_dir).cost_lines())


def predict_cost_center(
    spark: SparkSession, data_dir: str, new_since: date = PERIOD_START
) -> DataFrame:
    """Predict a cost center for each new or unassigned resource."""
    return cost_centers.predict_cost_center(
        Dataset(spark, data_dir).cost_lines(), new_since
    )


def explain_cost_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the main spend segments driving each month's cost change."""
    return change.explain_cost_change(Dataset(spark, data_dir).cost_lines())
