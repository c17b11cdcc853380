"""Attribute month-over-month cost changes to the top contributing spend segments."""

from functools import reduce
from itertools import combinations
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    explode,
    lit,
    signum,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from costlake.analytics.charges import charges
from costlake.functions.money import amounts_as_doubles, total
from costlake.functions.tags import tag_pairs, tag_value
from costlake.operators.keys import null_safe_join, keep_last
from costlake.storage import materialize, release

DIMENSIONS = (
    "subscription_id",
    "service_name",
    "resource_location",
    "meter_id",
    "tag_value",
)
# Sentinel for missing values, since null acts as a wildcard in a segment.
NO_VALUE = "(none)"

_MONTH_KEY = ("usage_month", "currency")


def _monthly_cost_aggs() -> list[Column]:
    return [total(name).alias(name) for name in ("previous_cost", "current_cost")]


def _cost_delta() -> Column:
    return col("current_cost") - col("previous_cost")


def _aggregate_by_dimensions(lines: DataFrame, tag_key: str) -> DataFrame:
    """Aggregate current and previous month cost per cell (a combination of all dimensions)."""
    source_dimensions = [name for name in DIMENSIONS if name != "tag_value"]
    is_current = col("months_ahead") == 0
    cost = col("cost")
    return (
        charges(
            lines.filter("usage_date IS NOT NULL"),
            "service_name",
            "resource_location",
            "tags",
        )
        .groupBy(*_MONTH_KEY, *source_dimensions, "tags")
        .agg(total("cost").alias("cost"))
        .withColumn("tag_value", tag_value(tag_pairs(col("tags")), tag_key))
        .fillna(NO_VALUE, list(DIMENSIONS))
        .withColumn("months_ahead", explode(lit([0, 1])))
        .withColumn("usage_month", add_months("usage_month", "months_ahead"))
        .groupBy(*_MONTH_KEY, *DIMENSIONS)
        .agg(
            F.sum(when(~is_current, cost)).alias("previous_cost"),
            F.sum(when(is_current, cost)).alias("current_cost"),
        )
    )


def _select_top_segments(cells: DataFrame, max_dimensions: int) -> DataFrame:
    """Return the highest-scoring segment per month and currency.

    Only segments that changed in the same direction as the total are considered. The score is the
    squared change divided by the segment's spend, which rewards a large share of the change and
    penalizes unchanged spend. Ties, such as segments covering the same cells, go to the segment
    with the most dimensions, as it is the most informative.
    """
    month_cols = (*_MONTH_KEY, "month_change")
    grouping_sets = [
        (*month_cols, *dimensions)
        for size in range(1, max_dimensions + 1)
        for dimensions in combinations(DIMENSIONS, size)
    ]
    spend = F.abs(zeroifnull("previous_cost")) + F.abs(zeroifnull("current_cost"))
    segments = (
        cells.groupingSets(grouping_sets, *month_cols, *DIMENSIONS)
        .agg(*_monthly_cost_aggs(), total(spend).alias("spend"))
        .filter(signum(_cost_delta()) == signum("month_change"))
    )
    score = try_divide(_cost_delta().cast("double") ** 2, col("spend").cast("double"))
    specificity = sum(col(name).isNotNull().cast("int") for name in DIMENSIONS)
    return keep_last(
        segments, _MONTH_KEY, struct(score, specificity, *DIMENSIONS)
    ).drop("spend")


def explain_cost_change(
    lines: DataFrame,
    tag_key: str = "project",
    max_segments: int = 5,
    max_dimensions: int = 3,
    target_share: float = 0.8,
) -> DataFrame:
    """Break down each currency's month-over-month cost change into top segments and a residual.

    A segment filters on up to ``max_dimensions`` of subscription, service, region, meter and the
    value of ``tag_key``; null is a wildcard. Segments are selected greedily from the remaining
    spend until they explain ``target_share`` of the change or ``max_segments`` is reached. The
    residual row has a null ``segment_no`` and null dimensions, and ensures that each month's rows
    sum to ``month_change``.
    """
    cells = materialize(_aggregate_by_dimensions(lines, tag_key), "change-cells")
    is_comparable = (count("previous_cost") > 0) & (count("current_cost") > 0)
    monthly_totals = materialize(
        cells.groupBy(*_MONTH_KEY)
        .agg(is_comparable.alias("comparable"), *_monthly_cost_aggs())
        .filter("comparable")
        .select(
            *_MONTH_KEY,
            "previous_cost",
            "current_cost",
            _cost_delta().alias("month_change"),
        ),
        "change-months",
    )
    changed_months = monthly_totals.filter("month_change <> 0").select(
        *_MONTH_KEY, "month_change"
    )
    remaining_cells = null_safe_join(cells, changed_months, _MONTH_KEY).withColumn(
        "explained", lit(0.0)
    )

    segment_dfs = []
    for segment_no in range(1, max_segments + 1):
        top_segments = materialize(
            _select_top_segments(remaining_cells, max_dimensions), "change-segments"
        )
        segment_dfs.append(top_segments.withColumn("segment_no", lit(segment_no)))
        if segment_no == max_segments:
            break
        unexplained = _exclude_segment(remaining_cells, top_segments).filter(
            col("explained") < target_share
        )
        remaining_cells, previous_cells = (
            materialize(unexplained, "change-cells"),
            remaining_cells,
        )
        release(previous_cells)
        if remaining_cells.isEmpty():
            break
    release(cells, remaining_cells)

    segments = reduce(DataFrame.unionByName, segment_dfs)
    negated_segments = segments.withColumns(
        {name: -col(name) for name in ("previous_cost", "current_cost")}
    )
    residual = (
        monthly_totals.unionByName(negated_segments.select(*monthly_totals.columns))
        .groupBy(*_MONTH_KEY, "month_change")
        .agg(*_monthly_cost_aggs())
    )
    return amounts_as_doubles(
        segments.unionByName(residual, allowMissingColumns=True).select(
            *_MONTH_KEY,
            "segment_no",
            *DIMENSIONS,
            "previous_cost",
            "current_cost",
            _cost_delta().alias("cost_change"),
            "month_change",
            _share_of_change().alias("change_share"),
        )
    )


def _share_of_change() -> Column:
    return try_divide(_cost_delta().cast("double"), col("month_change").cast("double"))


def _exclude_segment(cells: DataFrame, top_segments: DataFrame) -> DataFrame:
    """Drop the cells in each month's selected segment and add its share to ``explained``."""
    segment = struct(*DIMENSIONS, _share_of_change().alias("share")).alias("segment")
    in_segment = reduce(
        and_, (coalesce(f"segment.{name}", name) == col(name) for name in DIMENSIONS)
    )
    return (
        null_safe_join(cells, top_segments.select(*_MONTH_KEY, segment), _MONTH_KEY)
        .filter(~in_segment)
        .withColumn("explained", col("explained") + col("segment.share"))
        .drop("segment")
    )
