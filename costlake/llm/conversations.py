"""Aggregation of turn rows into conversations of bounded size.

Conversation sizes are computed first, using partial aggregation. Any that is too long for a single
training example is split at turn boundaries into *parts*. Turns are assigned to parts by byte
offset, a prefix sum over range partitions, so no task holds or sorts the entire conversation.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    col,
    collect_list,
    count,
    explode,
    expr,
    flatten,
    greatest,
    least,
    length,
    lit,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    substring,
    transform,
    zeroifnull,
)

from costlake.llm.documents import checkpoint_step, text_bytes
from costlake.session import get_shuffle_partitions
from costlake.storage import release

# Chat template overhead per turn; it also bounds the number of empty turns in a part.
TURN_OVERHEAD_BYTES = 24

_SLICE_KEY_BYTES = 256


def collect_turns(turns_df: DataFrame, max_bytes: int) -> DataFrame:
    """Return one row per conversation or ``part``, with its ``conv_id`` and ordered ``turns``.

    ``part`` is null for a conversation within ``max_bytes``. Otherwise, part n holds the turns
    starting at byte offsets in ``[n * max_bytes, (n + 1) * max_bytes)``, and empty parts are
    omitted. Turns are never split or dropped.

    A turn's ``role`` and ``text`` are UTF-8 bytes, empty if null. Rows are ordered by ``turn``
    (nulls last), then by role and text. Duplicate rows are kept as repeated turns, and each row
    with a null ``conv_id`` is a separate conversation.
    """
    turn = struct(
        col("turn").isNull().alias("unnumbered"),
        col("turn").alias("number"),
        text_bytes("role").alias("role"),
        text_bytes().alias("text"),
    )
    df = turns_df.select(col("conv_id").cast("long"), turn.alias("turn"))
    keyed_df = df.filter("conv_id IS NOT NULL")
    sizes_df = keyed_df.groupBy("conv_id").agg(F.sum(_turn_bytes()).alias("bytes"))
    oversized_df = checkpoint_step(
        sizes_df.filter(col("bytes") > max_bytes).drop("bytes"), "long-conversations"
    )
    if oversized_df.isEmpty():
        release(oversized_df)
        return _collect_whole_conversations(df)
    parts_df = _split_long_conversations(
        keyed_df.join(oversized_df, "conv_id", "left_semi"), max_bytes
    )
    return _collect_whole_conversations(
        df.join(oversized_df, "conv_id", "left_anti")
    ).unionByName(parts_df)


def _turn_bytes() -> Column:
    return length("turn.role").cast("long") + length("turn.text") + TURN_OVERHEAD_BYTES


def _collect_whole_conversations(df: DataFrame) -> DataFrame:
    grouped = df.filter("conv_id IS NOT NULL").groupBy("conv_id")
    conversations_df = grouped.agg(sort_array(collect_list("turn")).alias("turns"))
    null_id_df = df.filter("conv_id IS NULL").select("conv_id", array("turn"))
    return conversations_df.union(null_id_df).withColumn("part", lit(None).cast("long"))


def _split_long_conversations(df: DataFrame, max_bytes: int) -> DataFrame:
    """Split long conversations into parts. Duplicate rows are shuffled as one row with a count."""

    def count_copies_before(part_expr: str) -> Column:
        n_started = expr(f"(({part_expr}) * {max_bytes} - start + size - 1) div size")
        return least("copies", greatest(n_started, lit(0)))

    first, last = (
        expr(f"({pos}) div {max_bytes}") for pos in ("start", "start + bytes - size")
    )
    copies = (count_copies_before("part + 1") - count_copies_before("part")).cast("int")
    turn_counts = sort_array(collect_list(struct("turn", "copies")))
    repeated_turns = transform(
        turn_counts, lambda x: array_repeat(x["turn"], x["copies"])
    )
    return (
        _compute_turn_offsets(df)
        .withColumn("part", explode(sequence(first, last)))
        .select("conv_id", "part", "turn", copies.alias("copies"))
        .filter("copies > 0")
        .repartition(get_shuffle_partitions(df.sparkSession), "conv_id", "part")
        .groupBy("conv_id", "part")
        .agg(flatten(repeated_turns).alias("turns"))
    )


def _compute_turn_offsets(df: DataFrame) -> DataFrame:
    """Compute each distinct turn's ``size``, ``copies``, total ``bytes`` and ``start`` offset."""

    def sum_preceding_bytes(window: WindowSpec) -> Column:
        return zeroifnull(
            F.sum("bytes").over(window.rowsBetween(Window.unboundedPreceding, -1))
        )

    # Range partitioning collects sampled keys on the driver, so use only a prefix of the text.
    text_prefix = substring("turn.text", 1, _SLICE_KEY_BYTES)
    range_keys = ("conv_id", "turn.unnumbered", "turn.number", "turn.role", text_prefix)
    partitioned_df = checkpoint_step(
        df.groupBy("conv_id", "turn")
        .agg(count("*").alias("copies"))
        .withColumns({"size": _turn_bytes(), "bytes": _turn_bytes() * col("copies")})
        .repartitionByRange(get_shuffle_partitions(df.sparkSession), *range_keys)
        .withColumn("slice", spark_partition_id()),
        "long-turns",
    )
    keys = ["conv_id", "slice"]
    totals_df = partitioned_df.groupBy(keys).agg(F.sum("bytes").alias("bytes"))
    offset = sum_preceding_bytes(Window.partitionBy("conv_id").orderBy("slice")).alias(
        "offset"
    )
    start = col("offset") + sum_preceding_bytes(
        Window.partitionBy(keys).orderBy("turn")
    )
    return partitioned_df.join(totals_df.select(*keys, offset), keys).withColumn(
        "start", start
    )
