"""Summary statistics and control totals for stored data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    lit,
    octet_length,
    shiftright,
    size,
    zeroifnull,
)

from costlake.functions.csv import count_records
from costlake.functions.money import amounts_as_doubles, total
from costlake.schema import COST, COST_DATE
from costlake.session import create_local_df

# Line IDs in a block differ only in this many low bits, which bounds the size of collect_set.
_BLOCK_BITS = 16


def count_scopes_by_name(df: DataFrame) -> DataFrame:
    """Return the distinct scope count, row count and date range for each short scope name."""
    return df.groupBy("_source_scope_name").agg(
        count_distinct("_source_scope").alias("scope_count"),
        count("*").alias("row_count"),
        F.min(COST_DATE).alias("first_date"),
        F.max(COST_DATE).alias("last_date"),
    )


def control_totals(df: DataFrame) -> DataFrame:
    """Compute ``row_count`` and ``total_cost`` of line items per date to validate a rewrite.

    The cost is a checksum over all scopes and currencies, not a reportable amount.
    """
    agg_exprs = count("*").alias("row_count"), total(COST).alias("total_cost")
    return amounts_as_doubles(df.groupBy(COST_DATE).agg(*agg_exprs))


def compute_line_totals(df: DataFrame) -> DataFrame:
    """Compute ``row_count``, ``distinct_lines`` and ``total_cost`` per scope and date.

    Line items are pre-aggregated in blocks of consecutive IDs. Blocks are disjoint, so distinct
    counts sum exactly, and lines delivered together shuffle as one row per block, not per line.
    """
    key_cols = "_source_scope", COST_DATE
    block_totals = df.groupBy(shiftright("line_id", _BLOCK_BITS), *key_cols).agg(
        count("*").alias("row_count"),
        size(collect_set("line_id")).alias("distinct_lines"),
        total(COST).alias("total_cost"),
    )
    counts = (
        zeroifnull(F.sum(name)).alias(name) for name in ("row_count", "distinct_lines")
    )
    totals = block_totals.groupBy(*key_cols).agg(
        *counts, total("total_cost").alias("total_cost")
    )
    return amounts_as_doubles(totals)


def compute_file_stats(files: DataFrame) -> DataFrame:
    """Return each CSV file's record count and size, plus a total row with a null ``file_name``."""
    metrics_df = files.select(
        "file_name",
        count_records(col("content")).alias("row_count"),
        octet_length("content").alias("bytes"),
    )
    return profile(metrics_df, "file_name", "file_count")


def profile(df: DataFrame, group_col: str, count_col: str) -> DataFrame:
    """Roll up row counts and sizes by ``group_col``, with the grand total under a null key."""
    # Count each row in its own group and the null group. The zero row gives empty input a total.
    rollup_df = df.withColumn(count_col, lit(1))
    rollup_df = rollup_df.withColumn(group_col, explode(array(group_col, lit(None))))
    zeros = [{count_col: 0, "row_count": 0, "bytes": 0}]
    return (
        rollup_df.unionByName(
            create_local_df(df.sparkSession, zeros, rollup_df.schema.toNullable())
        )
        .groupBy(group_col)
        .agg(
            F.sum(count_col).alias(count_col),
            F.sum("row_count").alias("row_count"),
            (F.sum("bytes") / 1024).alias("size_kb"),
        )
    )
