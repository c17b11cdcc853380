"""Approximate aggregates over the full history, using fixed-size mergeable sketches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    when,
    xxhash64,
)

from costlake.analytics.charges import charges
from costlake.functions.dates import month_start
from costlake.functions.money import total

# 2**14 HyperLogLog registers give a standard error of 0.8 percent in at most 16 KB.
_REGISTER_BITS = 14
# The relative rank error of a quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 10_000
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def approx_active_resources(lines: DataFrame) -> DataFrame:
    """Estimate distinct resource and subscription counts at three rollup levels.

    The levels are service and month (2), service (1) and grand total (0). Sketches are built once
    at the finest grain and merged for the subtotals.
    """
    count_cols = {
        "resource_count": "resource_id",
        "subscription_count": "subscription_id",
    }

    def build_sketch(column: str) -> Column:
        # HLL sketches ignore empty strings, so hash the values to count those too.
        return hll_sketch_agg(
            when(col(column).isNotNull(), xxhash64(column)), _REGISTER_BITS
        )

    monthly_sketches = (
        lines.filter("usage_date IS NOT NULL")
        .groupBy("service_name", month_start("usage_date").alias("usage_month"))
        .agg(
            count("*").alias("lines"),
            *(build_sketch(name).alias(name) for name in count_cols.values()),
        )
    )
    rollup = monthly_sketches.rollup("service_name", "usage_month").agg(
        (2 - bit_count(grouping_id())).alias("rollup_level"),
        F.sum("lines").alias("line_count"),
        *(
            hll_sketch_estimate(hll_union_agg(name)).alias(alias)
            for alias, name in count_cols.items()
        ),
    )
    return rollup.filter("line_count > 0").select(
        "rollup_level", "service_name", "usage_month", "line_count", *count_cols
    )


def approx_cost_quantiles(lines: DataFrame) -> DataFrame:
    """Return approximate quantiles and the maximum of daily resource cost by service and currency."""
    estimates = percentile_approx("cost", list(_QUANTILES.values()), _QUANTILE_ACCURACY)
    return (
        charges(
            lines.filter("usage_date IS NOT NULL AND resource_id IS NOT NULL"),
            "service_name",
        )
        .groupBy("service_name", "currency", "resource_id", "usage_date")
        .agg(total("cost").cast("double").alias("cost"))
        .groupBy("service_name", "currency")
        .agg(
            count("*").alias("value_count"),
            F.max("cost").alias("max_cost"),
            *(estimates[index].alias(name) for index, name in enumerate(_QUANTILES)),
        )
    )
