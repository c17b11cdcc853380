"""Tests for the minimum-cost flow solver and resharding."""

from collections import defaultdict
from itertools import permutations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from costlake.llm.min_cost_flow import solve_min_cost_transfers
from costlake.llm.shards import ShardedCorpus
from costlake.session import overriding
from tests.llm.corpus import (
    assert_only_filtered,
    documents,
    edge_case_rows,
    generate_prose,
)


def collect_shard_rows(corpus):
    """Return each shard's rows in slot order, asserting that slots are contiguous from zero."""
    shards = defaultdict(list)
    for row in sorted(corpus.read().collect(), key=lambda row: row.slot):
        assert row.slot == len(shards[row.shard])
        shards[row.shard].append(row)
    return shards


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.integers(0, 3), max_size=5),
    st.lists(st.integers(0, 3), min_size=5, max_size=6),
    arrays(np.int64, (4, 4), elements=st.integers(0, 20)),
)
def test_transfer_cost_matches_brute_force_minimum(sources, targets, costs):
    sizes, capacities = (
        np.bincount(np.int64(shards), minlength=4) for shards in (sources, targets)
    )
    flow = solve_min_cost_transfers(sizes, capacities, costs)
    assert (
        (flow >= 0).all()
        and (flow.sum(1) == sizes).all()
        and (flow.sum(0) <= capacities).all()
    )
    move_costs = (costs * (1 - np.eye(4, dtype=int))).tolist()
    assignments = set(permutations(targets, len(sources)))
    assert (flow * move_costs).sum() == min(
        sum(move_costs[a][b] for a, b in zip(sources, dests)) for dests in assignments
    )


def test_transfers_only_bytes_over_capacity():
    assert solve_min_cost_transfers([9, 2, 1], [6, 6]).tolist() == [
        [6, 3],
        [0, 2],
        [0, 1],
    ]
    with pytest.raises(ValueError, match="do not fit"):
        solve_min_cost_transfers([9], [4, 4])


def test_adding_shards_minimizes_data_movement_and_preserves_existing_files(
    spark, tmp_path
):
    texts = [generate_prose(i // 2, 20) for i in range(600)] + [
        generate_prose("hot", 20)
    ] * 300
    docs = documents(spark, enumerate(texts))
    with overriding(spark, {"spark.sql.shuffle.partitions": "12"}):
        original = ShardedCorpus.create(docs, f"{tmp_path}/old + 100%", 2)
    original_files = {path: path.read_bytes() for path in tmp_path.rglob("part-*")}
    capacities = original.even_capacities(3)
    resharded = original.reshard(f"{tmp_path}/new", capacities)
    before = collect_shard_rows(original)
    after = collect_shard_rows(resharded)

    tolerance = 2 * max(len(text.encode()) + 1 for text in texts)
    for shard, capacity in enumerate(capacities):
        assert abs(sum(row.size for row in after[shard]) - capacity) <= tolerance
    source_shard_by_id = {
        row.document.doc_id: shard for shard, rows in before.items() for row in rows
    }
    resharded_rows = [row for rows in after.values() for row in rows]
    moved_bytes = sum(
        row.size
        for row in resharded_rows
        if row.shard != source_shard_by_id[row.document.doc_id]
    )
    assert (
        moved_bytes
        <= sum(max(s - c, 0) for s, c in zip(original.sizes(), capacities)) + tolerance
    )
    assert sorted(row.document.doc_id for row in resharded_rows) == list(
        range(len(texts))
    )
    assert all(path.read_bytes() == content for path, content in original_files.items())
    reused_entries = [
        entry for entry in resharded.manifest().collect() if "/old " in entry.file
    ]
    assert sum(entry.n_bytes for entry in reused_entries) > sum(capacities) / 3
    assert resharded.read(shard=2).count() == len(after[2])


def test_merging_shards_preserves_edge_case_rows_and_all_columns(spark, tmp_path):
    docs = documents(spark, edge_case_rows())
    original = ShardedCorpus.create(docs, f"{tmp_path}/old", 4)
    resharded = original.reshard(f"{tmp_path}/new", original.even_capacities(1))
    assert resharded.sizes() == [
        sum(len((text or "").encode()) + 1 for _, text in edge_case_rows())
    ]
    assert_only_filtered(resharded.read().select("document.*"), docs, edge_case_rows())
    with pytest.raises(FileExistsError):
        ShardedCorpus.create(docs, resharded.path, 2)


def test_resharding_empty_corpus_produces_no_rows(spark, tmp_path):
    original = ShardedCorpus.create(documents(spark, []), f"{tmp_path}/old", 2)
    assert (
        original.reshard(f"{tmp_path}/new", original.even_capacities(3)).read().count()
        == 0
    )
