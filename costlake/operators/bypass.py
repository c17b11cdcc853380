"""Identify rows that can bypass the shuffle.

Wide rows are several times larger in a shuffle than in Parquet. Most rows in a large delivery have
a unique key and are already clustered by date. The flags added here depend only on row values, so
they split a DataFrame deterministically even when it is recomputed.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_get,
    bitmap_construct_agg,
    broadcast,
    col,
    conv,
    count,
    greatest,
    lit,
    pmod,
    shiftright,
    spark_partition_id,
    substring,
    when,
    xxhash64,
)

from costlake.operators.keys import repeated_keys
from costlake.schema import TableSpec
from costlake.session import MAX_OPEN_FILES, small_split_settings

IN_PLACE = "_in_place"
MAYBE_DUPLICATE = "_shared"

# Minimum rows per date and task to justify a separate output file.
MIN_ROWS_IN_PLACE = 5_000
# Reserve the remaining open files for dates whose range extends from another task into this one.
_MAX_RUNS_PER_TASK = MAX_OPEN_FILES - 4

# Number of Spark bitmaps per Bloom filter: at most 16 MB, regardless of the number of hashes.
_NUM_BITMAPS = 4096
_BITS_PER_BITMAP = 32_768


def flag_in_place_rows(
    rows: DataFrame, grain: TableSpec, order: str | None = None
) -> DataFrame | None:
    """Add ``IN_PLACE`` to flag rows writable without a shuffle. Return None if no rows qualify.

    A row qualifies if it is within the ``order`` range where its date's rows form large runs.
    Scattered late-arriving rows fall outside that range regardless of their count: a task can keep
    only a limited number of files open, so a run must also hold a minimum share of the task's rows.
    At most one range per date is collected to the driver.
    """
    date_col = grain.partition
    order = order or grain.order
    if order is None:
        return None
    run_stats = (
        rows.select(
            col(date_col).alias("_day"), order, spark_partition_id().alias("_task")
        )
        .groupBy("_day", "_task")
        .agg(
            count("*").alias("rows"),
            F.min(order).alias("low"),
            F.max(order).alias("high"),
        )
        .withColumn(
            "share",
            F.sum("rows").over(Window.partitionBy("_task")) / _MAX_RUNS_PER_TASK,
        )
    )
    is_large = col("rows") >= greatest("share", lit(MIN_ROWS_IN_PLACE))
    date_window = Window.partitionBy("_day")
    bounds = {
        "_first": F.min(when(is_large, col("low"))).over(date_window),
        "_last": F.max(when(is_large, col("high"))).over(date_window),
    }
    ranges = (
        run_stats.withColumns(bounds)
        .filter("high >= _first AND low <= _last")
        .groupBy("_day", *bounds)
        .agg(avg("rows").alias("rows"))
        .filter(col("rows") >= MIN_ROWS_IN_PLACE / 2)
        .drop("rows")
    )
    with small_split_settings(rows.sparkSession):
        collected_ranges = ranges.toArrow()
    if not collected_ranges:
        return None
    lookup = broadcast(
        rows.sparkSession.createDataFrame(collected_ranges, ranges.schema)
    )
    in_range = col(order).between(col("_first"), col("_last")).eqNullSafe(True)
    joined = rows.join(lookup, col(date_col).eqNullSafe(col("_day")), "left")
    return joined.withColumn(IN_PLACE, in_range).drop(*ranges.columns)


def flag_bloom_filter_matches(
    rows: DataFrame, name: str, key_hash: Column, hashes: DataFrame
) -> DataFrame:
    """Add a boolean column ``name`` that is true if ``key_hash`` is in single-column ``hashes``.

    Uses a Bloom filter with a false positive rate of about 1% per million hashes.
    """

    def bitmap_index(value: Column) -> Column:
        return pmod(shiftright(value, 32), lit(_NUM_BITMAPS))

    def bit_position(value: Column) -> Column:
        return pmod(value, lit(_BITS_PER_BITMAP)).cast("int")

    hash_col = col(hashes.columns[0])
    # Repartition first so that each bitmap is built once and each task holds only its own bitmaps.
    bitmaps = (
        hashes.select(
            bitmap_index(hash_col).alias("_bitmap"), bit_position(hash_col).alias("bit")
        )
        .repartition("_bitmap")
        .groupBy("_bitmap")
        .agg(bitmap_construct_agg("bit").alias("_bits"))
    )
    bit = bit_position(key_hash)
    byte = conv(F.hex(substring("_bits", shiftright(bit, 3) + 1, 1)), 16, 10).cast(
        "int"
    )
    joined = rows.join(
        broadcast(bitmaps), bitmap_index(key_hash) == col("_bitmap"), "left"
    )
    return joined.withColumn(name, bit_get(byte, bit % 8).eqNullSafe(1)).drop(
        *bitmaps.columns
    )


def flag_possible_duplicates(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Add ``MAYBE_DUPLICATE``, which is false only if the row's key is guaranteed to be unique."""
    key_hash = xxhash64(*key)
    duplicate_hashes = repeated_keys(rows.select(key_hash.alias("hash")), ["hash"])
    return flag_bloom_filter_matches(
        rows, MAYBE_DUPLICATE, key_hash, duplicate_hashes.select("hash")
    )
