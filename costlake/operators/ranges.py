"""Range bucketing over a small list of boundaries, without a join or a sort."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, get, lit, when


def range_bucket_index(value: Column, bounds: Sequence) -> Column:
    """Count the ascending ``bounds`` that are <= ``value`` by binary search. Return 0 for null."""
    if not bounds:
        return lit(0)
    bounds_array = lit(list(bounds))
    strides = lit([1 << bit for bit in reversed(range(len(bounds).bit_length()))])

    def search_step(index: Column, stride: Column) -> Column:
        return when(
            get(bounds_array, index + stride - 1) <= value, index + stride
        ).otherwise(index)

    return aggregate(strides, lit(0), search_step)


def compute_range_bounds(df: DataFrame, value: Column, num_buckets: int) -> list[int]:
    """Estimate up to ``num_buckets - 1`` ascending quantile boundaries for an integer ``value``."""
    probabilities = [i / num_buckets for i in range(num_buckets)]
    quantiles = df.select(value.alias("number")).approxQuantile(
        "number", probabilities, 0.1 / num_buckets
    )
    return sorted({int(quantile) for quantile in quantiles})[1:]


def build_range_filters(value: Column, bounds: Sequence) -> list[Column]:
    """Build one filter per range, in order. ``value`` must not be null."""
    lower_filters = [lit(True), *(value >= bound for bound in bounds)]
    upper_filters = [*(value < bound for bound in bounds), lit(True)]
    return [lower & upper for lower, upper in zip(lower_filters, upper_filters)]


def split_by_range(df: DataFrame, value: Column, num_batches: int) -> list[DataFrame]:
    """Split ``df`` into up to ``num_batches`` similarly sized batches by ascending ``value``."""
    return [
        df.filter(condition)
        for condition in build_range_filters(
            value, compute_range_bounds(df, value, num_batches)
        )
    ]
