"""Z-order values over string columns, enabling file skipping for filters on any of them."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, get, lit

from costlake.operators.ranges import range_bucket_index
from costlake.schema import STRING

# The most common filter columns in cost queries, mapped to their bucket column names.
CLUSTER_COLUMNS = {
    "subscription_id": "subscription_bucket",
    "resource_group": "group_bucket",
    "service_name": "service_bucket",
}
Z_VALUE = "z_value"

_BUCKET_BITS = 16
_SAMPLE_ROWS = 20_000
_BUCKETS = 256
_MAX_COLUMNS = 6


def interleave_bits(col_names: Sequence[str], num_bits: int) -> Column:
    """Interleave the low ``num_bits`` of integer columns; the first column is most significant."""
    terms = (
        f"shiftleft(bigint(bit_get(`{name}`, {bit})), {bit * len(col_names) + offset})"
        for offset, name in enumerate(reversed(col_names))
        for bit in range(num_bits)
    )
    return expr(" | ".join(terms))


def _bucket(
    column: Column, value_counts: dict[str | None, int], num_bits: int
) -> Column:
    """Map strings to order-preserving buckets with similar row counts.

    Null and each frequent value get a dedicated bucket. Bucket IDs scale with the cumulative
    fraction of rows, so low-cardinality and high-cardinality columns carry equal weight in the
    high bits.
    """
    sample_size = sum(value_counts.values())
    bucket_size = sample_size / _BUCKETS
    cumulative_count = value_counts.pop(None, 0)
    # Map each bucket's lower bound to the number of sampled rows that precede it.
    lower_bounds = {"": cumulative_count}
    bucket_offset = cumulative_count
    for value, count in sorted(value_counts.items()):
        if cumulative_count + count - bucket_offset > bucket_size:
            lower_bounds[value] = bucket_offset = cumulative_count
        cumulative_count += count
        if count > bucket_size:
            # End the bucket at the next possible string so it also excludes unsampled values.
            lower_bounds[value + "\0"] = bucket_offset = cumulative_count
    id_scale = (1 << num_bits) - 1 - len(lower_bounds)
    bucket_ids = [
        index + id_scale * offset // max(sample_size, 1)
        for index, offset in enumerate([0, *lower_bounds.values()])
    ]
    return get(lit(bucket_ids), range_bucket_index(column, list(lower_bounds)))


def build_zorder_transform(
    df: DataFrame, columns: Mapping[str, str] = CLUSTER_COLUMNS
) -> Callable[[DataFrame], DataFrame]:
    """Build a transform that adds a bucket ID per column and interleaves them into ``z_value``.

    Bucket bounds come from a bounded-size sample of ``df``. The transform then assigns buckets to
    every row without a join or a shuffle.
    """
    dtypes = [df.schema[name].dataType for name in columns]
    if not 0 < len(dtypes) <= _MAX_COLUMNS or set(dtypes) != {STRING}:
        raise ValueError(
            f"Z-order takes 1 to {_MAX_COLUMNS} text columns, not {list(columns)}"
        )
    fraction = _SAMPLE_ROWS / max(df.count(), _SAMPLE_ROWS)
    sample_df = df.select(*columns).sample(fraction, seed=1)
    counts = (
        sample_df.unpivot([], None, "name", "text")
        .groupBy("name", "text")
        .count()
        .collect()
    )
    num_bits = min(_BUCKET_BITS, 63 // len(columns))
    bucket_exprs = {
        alias: _bucket(
            F.col(name), {value: n for col, value, n in counts if col == name}, num_bits
        )
        for name, alias in columns.items()
    }
    z_value = interleave_bits(list(bucket_exprs), num_bits)
    return lambda input_df: input_df.withColumns(bucket_exprs).withColumn(
        Z_VALUE, z_value
    )
