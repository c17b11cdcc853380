"""Usage and pricing analytics: token usage per model and unit prices per meter."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, regexp_extract, try_divide, when

from costlake.analytics.charges import charges
from costlake.analytics.trends import previous_month_value
from costlake.functions.money import amounts_as_doubles, share, total

_TOKEN_UNIT = r"\A([0-9]+)([KM]?) Tokens\z"


def tokens_per_unit(unit: Column) -> Column:
    """Parse the token count from a billing unit such as ``100K Tokens``; null for other units."""
    number, suffix = (regexp_extract(unit, _TOKEN_UNIT, group) for group in (1, 2))
    multiplier = when(suffix == "K", 1e3).when(suffix == "M", 1e6).otherwise(1.0)
    return number.try_cast("double") * multiplier


def token_usage_by_model(lines: DataFrame, meters: DataFrame) -> DataFrame:
    """Return monthly tokens and cost per million tokens by model and meter, across billing units.

    A charge's null model, meter name or unit falls back to the value in the meter catalog.
    """
    meter_cols = ("meter_sub_category", "meter_name", "unit_of_measure")
    model, meter, unit = (
        coalesce(f"used.{name}", f"listed.{name}") for name in meter_cols
    )
    usage = (
        charges(lines, *meter_cols, "charge_type", "quantity")
        .filter("charge_type = 'Usage' AND quantity IS NOT NULL")
        .groupBy("meter_id", *meter_cols, "usage_month", "currency")
        .agg(F.sum("quantity").alias("quantity"), total("cost").alias("cost"))
    )
    return amounts_as_doubles(
        usage.alias("used")
        .join(meters.alias("listed"), "meter_id", "left")
        .select(
            model.alias("model_name"),
            meter.alias("meter_name"),
            "usage_month",
            "currency",
            "cost",
            (col("quantity") * tokens_per_unit(unit)).alias("tokens"),
        )
        .filter("tokens IS NOT NULL")
        .groupBy("model_name", "meter_name", "usage_month", "currency")
        .agg(F.sum("tokens").alias("token_count"), total("cost").alias("total_cost"))
        .withColumn(
            "cost_per_million", share(col("total_cost"), col("token_count")) * 1e6
        )
    )


def meter_price_trend(lines: DataFrame) -> DataFrame:
    """Return each meter's monthly quantity and unit price, with their month-over-month ratios.

    The product of the two ratios is the cost ratio, which separates price and volume effects.
    """
    series_key = ("meter_id", "currency")

    def month_over_month_ratio(column: str) -> Column:
        return try_divide(column, previous_month_value(column, series_key))

    metered_lines = lines.filter("usage_date IS NOT NULL AND meter_id IS NOT NULL")
    monthly_usage = (
        charges(metered_lines, "charge_type", "quantity")
        .filter("charge_type = 'Usage' AND quantity > 0 AND cost IS NOT NULL")
        .groupBy(*series_key, "usage_month")
        .agg(
            F.sum("quantity").alias("total_quantity"), total("cost").alias("total_cost")
        )
    )
    return (
        amounts_as_doubles(monthly_usage)
        .withColumn("unit_price", col("total_cost") / col("total_quantity"))
        .withColumn("volume_ratio", month_over_month_ratio("total_quantity"))
        .withColumn("price_ratio", month_over_month_ratio("unit_price"))
    )
