"""Test keyed merges and skew-resistant windows against row-by-row reference implementations."""

from collections import Counter, defaultdict
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from costlake.operators import merge
from costlake.operators.hierarchy import group_ancestors
from costlake.operators.keys import keep_last
from costlake.operators.placement import DateSizes
from costlake.operators.ranges import split_by_range
from costlake.operators.skew import (
    SLICE,
    with_previous_row,
    with_range_buckets,
    with_exclusive_running_sum,
)
from costlake.schema import BOOLEAN, DATE, LONG, STRING, TableSpec, struct
from costlake.session import create_local_df
from tests.helpers import frame, march, values

ROW_SCHEMA = struct(key=STRING, seq=LONG, value=LONG)
EVENT_SCHEMA = struct(key=STRING, seq=LONG, value=LONG, appended=BOOLEAN)
TABLE_SPEC = TableSpec(
    struct(day=DATE, key=STRING, seq=LONG, value=LONG), ("day", "key"), "seq", "day"
)


def make_df(spark, *rows, schema=ROW_SCHEMA):
    return create_local_df(
        spark, [dict(zip(schema.fieldNames(), row)) for row in rows], schema
    )


def test_keep_last_returns_entire_latest_row_and_treats_null_keys_as_equal(spark):
    df = make_df(
        spark, ("a", 2, None), ("a", 1, 5), (None, 3, 6), (None, 4, 7), ("A", 0, 8)
    )
    deduplicated_df = keep_last(df, ["key"], "seq")
    assert values(deduplicated_df, "*") == [(None, 4, 7), ("A", 0, 8), ("a", 2, None)]


def test_keep_last_can_ignore_missing_key_columns(spark):
    df = make_df(spark, ("a", 1, 1), ("a", 2, 2))
    assert keep_last(df, ["key", "other"], "seq", present_keys_only=True).count() == 1
    assert keep_last(df, ["other"], "seq", present_keys_only=True).count() == 2


@pytest.fixture(params=["no", "one", "every"], ids="{} date is hot".format)
def merged(spark, monkeypatch, request):
    """Return a function that merges (key, seq, value, appended) rows, simulating hot keys by date."""
    real_measure_dates = merge.measure_dates
    hot_dates = {"no": [], "one": [None], "every": [None, march(1), march(2)]}[
        request.param
    ]

    def fake_measure_dates(df, spec):
        return real_measure_dates(df, spec) + DateSizes(
            Counter(), Counter(dict.fromkeys(hot_dates, 10**9))
        )

    monkeypatch.setattr(merge, "measure_dates", fake_measure_dates)
    monkeypatch.setattr("costlake.operators.placement._MAX_ROWS_PER_TASK", 400)

    def make_dated_df(rows):
        day = when(col("key") < "f", march(1)).when(col("key") < "m", march(2))
        return make_df(spark, *rows, schema=EVENT_SCHEMA).withColumn("day", day)

    def run_merge(target, batch, **options):
        result_df = merge.Merge(make_dated_df(batch), TABLE_SPEC, **options).onto(
            make_dated_df(target)
        )
        return Counter(values(result_df, *ROW_SCHEMA.fieldNames()))

    return run_merge


def test_merge_updates_all_matching_target_rows_and_deletes_none(merged):
    target = [("a", 1, 1), ("a", 2, 2), ("x", 3, 3), ("x", 9, 9), (None, 4, 4)]
    batch = [("x", 5, 5), ("x", 6, None), ("g", 7, 7), (None, 8, 8)]
    common_rows = [("a", 1, 1), ("a", 2, 2), ("g", 7, 7), (None, 8, 8)]
    assert merged(target, batch) == Counter([*common_rows, *[("x", 6, None)] * 2])
    assert merged(target, batch, only_newer=True) == Counter(
        [*common_rows, ("x", 6, None), ("x", 9, 9)]
    )


def test_null_keys_do_not_match_when_null_safe_is_disabled(merged):
    result = merged(
        [("a", 1, 1), (None, 2, 2)], [("a", 3, 3), (None, 4, 4)], null_safe=False
    )
    assert result == Counter([("a", 3, 3), (None, 2, 2), (None, 4, 4)])


@pytest.mark.parametrize("seed", range(3))
def test_single_merge_matches_applying_batches_sequentially(merged, seed):
    rng = Random(seed)
    keys = [None, *"abcdefghijklmnopqrst"]
    target = [(rng.choice(keys), seq, seq) for seq in range(8)]
    expected, events = list(target), []
    for start in range(10, 70, 4):
        batch = [(rng.choice(keys), seq, seq) for seq in range(start, start + 4)]
        is_append = rng.random() < 0.5
        events += [(*row, is_append) for row in batch]
        if is_append:
            expected += batch
        else:
            latest_by_key = {row[0]: row for row in batch}
            existing_keys = {row[0] for row in expected}
            expected = [latest_by_key.get(row[0], row) for row in expected]
            expected += [
                row for key, row in latest_by_key.items() if key not in existing_keys
            ]
    assert merged(
        target, events, only_newer=True, append_if=col("appended")
    ) == Counter(expected)


@pytest.fixture
def skewed():
    rng = Random(7)
    sequence_numbers = sorted(rng.sample(range(10**15), 3000))
    keys = ["hot"] * 100 + [None] * 20 + [str(number) for number in range(180)]
    return [
        (rng.choice(keys), seq, rng.choice([None, 1, 5])) for seq in sequence_numbers
    ]


def test_range_buckets_split_hot_key(spark, skewed):
    bucketed_df = with_range_buckets(make_df(spark, *skewed), "seq")
    max_group_size = (
        bucketed_df.groupBy("key", SLICE).count().agg(F.max("count")).first()[0]
    )
    assert max_group_size < len(skewed) / 30


def test_previous_row_is_found_across_buckets(spark, skewed):
    latest_by_key, expected = {}, {}
    for key, seq, value in skewed:
        expected[seq], latest_by_key[key] = latest_by_key.get(key), (seq, value)
    bucketed_df = with_range_buckets(make_df(spark, *skewed), "seq")
    result_df = with_previous_row(bucketed_df, ["key"], "seq", ["seq", "value"])
    assert dict(result_df.select("seq", "previous").collect()) == expected


def test_running_sum_accumulates_across_buckets(spark, skewed):
    running_sums, expected = defaultdict(int), {}
    for key, seq, value in skewed:
        expected[seq] = running_sums[key]
        running_sums[key] += value or 0
    bucketed_df = with_range_buckets(make_df(spark, *skewed), "seq")
    result_df = with_exclusive_running_sum(bucketed_df, ["key"], "seq", col("value"))
    assert dict(result_df.select("seq", "total_before").collect()) == expected


@pytest.mark.parametrize("numbers", [[], [4], [4, 4, 4], [1, 2], list(range(30))])
def test_split_by_range_returns_each_row_once_in_order(spark, numbers):
    df = make_df(spark, *(("k", number, 0) for number in numbers))
    batches = split_by_range(df, col("seq"), 3)
    assert [seq for batch in batches for (seq,) in values(batch, "seq")] == numbers
    assert len(batches) == min(3, len(set(numbers)) or 1)


def test_group_ancestors_handles_deep_hierarchies_and_cycles(spark):
    parents = {f"deep{level}": f"deep{level + 1}" for level in range(20)}
    parents |= {"tail": "a", "a": "b", "b": "c", "c": "a", "self": "self", "root": None}
    expected = set()
    for group in parents:
        path = [group]
        while parents.get(path[-1]) not in (None, *path):
            path.append(parents[path[-1]])
            expected.add((group, path[-1], len(path) - 1))
    edges = [
        {"group_id": group, "parent_group_id": parent}
        for group, parent in parents.items()
    ]
    result_df = group_ancestors(frame(spark, "management_groups", edges))
    assert values(result_df, "*") == sorted(expected)
