"""Exact sums of monetary amounts stored as doubles.

Floating-point sums depend on row order, so amounts are summed as decimals and cast back to
doubles only in the final result.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, raise_error, when, zeroifnull
from pyspark.sql.types import DecimalType

# Eight digits below Spark's maximum precision, so adding or subtracting totals preserves scale.
MONEY = DecimalType(30, 10)


def to_money(amount: Column | str) -> Column:
    """Cast an amount to ``MONEY``, treating null as 0. Overflow raises regardless of ANSI mode."""
    overflow_error = raise_error(
        "an amount is not a number with at most 20 digits before the point"
    )
    return coalesce(zeroifnull(amount).try_cast(MONEY), overflow_error)


def total(amount: Column | str, condition: Column | None = None) -> Column:
    """Sum a group's amounts exactly, optionally filtered by ``condition``; 0 if there are none."""
    decimal_amount = (
        to_money(amount) if condition is None else when(condition, to_money(amount))
    )
    return to_money(F.sum(decimal_amount))


def share(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or null if the denominator is not positive."""
    return when(denominator > 0, numerator.cast("double") / denominator.cast("double"))


def amounts_as_doubles(rows: DataFrame) -> DataFrame:
    """Cast every decimal column of a final result to double."""
    decimal_cols = [
        field.name for field in rows.schema if isinstance(field.dataType, DecimalType)
    ]
    return rows.withColumns({name: col(name).cast("double") for name in decimal_cols})
