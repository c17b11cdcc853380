"""Null-safe grouping, deduplication and joins by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, max_by, struct, xxhash64
from pyspark.sql.group import GroupedData


def group_by_key(rows: DataFrame, key: Sequence[str]) -> GroupedData:
    """Group by ``key``, optimized for sort-based aggregation of strings or whole rows.

    Keys are paths with long common prefixes. A leading ``_key_hash`` lets the sort resolve nearly
    every comparison on eight bytes; equality is still determined by the full key.
    """
    return rows.withColumn("_key_hash", xxhash64(*key)).groupBy("_key_hash", *key)


def keep_last(
    rows: DataFrame,
    key: Sequence[str],
    order: Column | str,
    *,
    present_keys_only: bool = False,
) -> DataFrame:
    """Deduplicate by ``key``, keeping the entire row with the highest ``order``.

    Map-side partial aggregation means that even a key with millions of duplicates sends only one
    row per task to its reducer. All columns of that row are shuffled, so select the ones you need
    first.

    With ``present_keys_only``, key columns missing from ``rows`` are ignored. If all of them are
    missing, ``rows`` is returned unchanged.
    """
    if present_keys_only:
        key = [name for name in key if name in rows.columns]
        if not key:
            return rows
    value_cols = [name for name in rows.columns if name not in key]
    if not value_cols:
        return rows.distinct()
    latest = group_by_key(rows, key).agg(
        max_by(struct(*value_cols), order).alias("_kept")
    )
    return latest.select(*key, "_kept.*").select(*rows.columns)


def repeated_keys(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the duplicate keys with their ``count``."""
    return rows.groupBy(*key).count().filter("count > 1")


def null_safe_join(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner or left join, keeping a single copy of the join key columns."""
    join_condition = [col(f"l.{name}").eqNullSafe(col(f"r.{name}")) for name in key]
    joined = left.alias("l").join(right.alias("r"), join_condition, how)
    return joined.select(
        "l.*", *(f"r.{name}" for name in right.columns if name not in key)
    )
