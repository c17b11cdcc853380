"""Deduplicate delivered line items, per scope or across scopes, to avoid double counting."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, when

from costlake.functions.dates import month_start
from costlake.operators.keys import keep_last
from costlake.schema import CHARGE_KEY, COST, LINE_KEY


def _get_latest_lines(
    lines: DataFrame, key: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    projected = lines.select(
        *key,
        "line_id",
        col(COST).alias("cost"),
        col("billing_currency_code").alias("currency"),
        *columns,
    )
    return keep_last(projected, key, "line_id").withColumn(
        "usage_month", month_start("usage_date")
    )


def get_current_lines(lines: DataFrame, *columns: str) -> DataFrame:
    """Return the latest line for each charge *per scope*, matching the line-item table.

    The result contains the key, ``line_id``, ``cost``, ``currency``, ``usage_month`` and the
    requested ``columns``. No other columns are read or shuffled.
    """
    return _get_latest_lines(lines, LINE_KEY, columns)


def reservation_charges(lines: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate like ``charges``, adding ``reservation_id`` to the output and the key for fees.

    Fees have no resource, so two reservations purchased on the same day would otherwise be treated
    as duplicates.
    """
    is_fee = isnull("resource_id") | col("charge_type").isin("Purchase", "Refund")
    keyed_lines = lines.withColumn("fee_of", when(is_fee, col("reservation_id")))
    return _get_latest_lines(
        keyed_lines, (*CHARGE_KEY, "fee_of"), ("reservation_id", *columns)
    )


def charges(lines: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate like ``get_current_lines``, but keep one row per charge across all scopes."""
    return _get_latest_lines(lines, CHARGE_KEY, columns)
