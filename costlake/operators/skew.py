"""Window functions and joins that stay parallel on skewed keys.

A standard window sends all rows for a key to one task. These operators split each key into ordered
range buckets, process the buckets independently, then combine only one row per bucket.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lag,
    last,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from costlake.operators.keys import null_safe_join
from costlake.operators.ranges import compute_range_bounds, range_bucket_index
from costlake.session import get_shuffle_partitions

SLICE = "_slice"

_MIN_RANGE_BUCKETS = 32
_MAX_RANGE_BUCKETS = 4096


def with_range_buckets(
    df: DataFrame, col_name: str, like: DataFrame | None = None
) -> DataFrame:
    """Add ``SLICE``, an index that splits a numeric column into range buckets of equal row count.

    The bucket count roughly matches the number of shuffle partitions. Pass ``like`` to compute the
    bounds from a cheaper DataFrame with the same distribution.
    """
    num_buckets = min(
        max(get_shuffle_partitions(df.sparkSession), _MIN_RANGE_BUCKETS),
        _MAX_RANGE_BUCKETS,
    )
    bounds = compute_range_bounds(
        df if like is None else like, col(col_name), num_buckets
    )
    return df.withColumn(SLICE, range_bucket_index(col(col_name), bounds))


def with_previous_row(
    df: DataFrame, key_cols: Sequence[str], order_col: str, value_cols: Sequence[str]
) -> DataFrame:
    """Add ``previous``, a struct of the preceding row's ``value_cols``; null for a key's first row.

    ``order_col`` must be unique per key, and ``SLICE`` must be non-decreasing in ``order_col``.
    """
    value = struct(*value_cols)
    bucket_window = Window.partitionBy("_key_hash", *key_cols, SLICE).orderBy(order_col)
    full_frame = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    lagged_df = (
        df.withColumn("_key_hash", xxhash64(*key_cols)).withColumns(
            {
                "_before": lag(value).over(bucket_window),
                "_last": last(value).over(full_frame),
            }
        )
        # Rows whose lag is already resolved each get their own window partition, so only the
        # first rows of a key's buckets are grouped together.
        .withColumn("_settled", when(col("_before").isNotNull(), col(order_col)))
    )
    cross_bucket_window = Window.partitionBy(
        "_key_hash", *key_cols, "_settled"
    ).orderBy(SLICE)
    previous = coalesce("_before", lag("_last").over(cross_bucket_window))
    return lagged_df.select(*df.columns, previous.alias("previous"))


def with_exclusive_running_sum(
    df: DataFrame, key_cols: Sequence[str], order_col: str, amount: Column
) -> DataFrame:
    """Add ``total_before``, the sum of the integer ``amount`` over the key's preceding rows.

    ``order_col`` must be unique per key, and ``SLICE`` must be non-decreasing in ``order_col``.
    The input is scanned twice.
    """
    amounts_df = df.withColumn("_amount", amount)

    def sum_preceding(partition_cols: Sequence[str], sort_col: str) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(sort_col)
        return F.sum("_amount").over(window.rowsBetween(Window.unboundedPreceding, -1))

    bucket_offsets = (
        amounts_df.groupBy(*key_cols, SLICE)
        .agg(F.sum("_amount").alias("_amount"))
        .select(*key_cols, SLICE, sum_preceding(key_cols, SLICE).alias("_carried"))
        .filter("_carried IS NOT NULL")
    )
    local_sums = amounts_df.withColumn(
        "_within", sum_preceding([*key_cols, SLICE], order_col)
    )
    return null_safe_join(
        local_sums, bucket_offsets, [*key_cols, SLICE], "left"
    ).select(
        *df.columns,
        (zeroifnull("_within") + zeroifnull("_carried")).alias("total_before")
    )


def prepare_for_skew_join(agg_df: DataFrame) -> DataFrame:
    """Rebalance an aggregate before joining it to skewed data on its grouping key.

    AQE splits a skewed join partition only if both sides come directly from a shuffle, which an
    aggregate on the join key does not. A small lookup is still broadcast based on its runtime size.
    """
    return agg_df.hint("rebalance")


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    key_cols: Sequence[str],
    spread_by: str,
    num_salts: int = 32,
) -> DataFrame:
    """Inner-join ``df`` to a much smaller ``lookup``, using ``num_salts`` salt values per key."""
    salted_df = df.withColumn("_salt", pmod(F.hash(spread_by), lit(num_salts)))
    replicated = lookup.withColumn(
        "_salt", explode(sequence(lit(0), lit(num_salts - 1)))
    )
    return null_safe_join(salted_df, replicated, [*key_cols, "_salt"]).drop("_salt")
