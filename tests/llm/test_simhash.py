"""Tests for SimHash fingerprints, Golay keys and near-duplicate grouping against brute-force references."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from costlake.llm import golay, jobs
from costlake.llm.components import connected_components
from costlake.llm.simhash import SimHash
from tests.llm.corpus import (
    assert_only_filtered,
    to_multiset,
    documents,
    edge_case_rows,
    generate_prose,
    sample_rows,
    table,
)


def fingerprint(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def group_by_hamming_distance(values, max_distance):
    groups = []
    for value in set(values):
        matching_groups = [
            g
            for g in groups
            if any(((value ^ v) % 2**64).bit_count() <= max_distance for v in g)
        ]
        groups = [group for group in groups if group not in matching_groups] + [
            {value}.union(*matching_groups)
        ]
    return {frozenset(group) for group in groups}


def expected_report(rows):
    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in rows]
    min_doc_ids = {}
    for group in group_by_hamming_distance([bits for _, bits in fingerprints], 2):
        ids = [
            doc_id
            for doc_id, bits in fingerprints
            if bits in group and doc_id is not None
        ]
        min_doc_ids |= dict.fromkeys(group, min(ids, default=None))
    return Counter(
        (doc_id, f"{bits:016x}", min_doc_ids[bits]) for doc_id, bits in fingerprints
    )


def as_groups(components):
    groups = {}
    for node, component in components.collect():
        groups.setdefault(component, set()).add(node)
    return {frozenset(group) for group in groups.values()}


def test_golay_code_is_perfect():
    assert set(np.bincount(golay.decode(np.arange(1 << 23)))) == {2048}


def test_words_at_hamming_distance_one_share_a_key():
    # The code is linear, so testing every error pattern around a few codewords covers all cases.
    words = (np.array([0, 1, 1234, 4095])[:, None] << 11 | np.arange(2048)).ravel()
    keys = golay.fuzzy_keys(words)
    assert {len(set(row)) for row in keys.tolist()} == {1, 6}
    for bit in range(golay.WORD_BITS):
        neighbor_keys = golay.fuzzy_keys(words ^ 1 << bit)
        assert (keys[:, :, None] == neighbor_keys[:, None, :]).any(axis=(1, 2)).all()


@pytest.mark.parametrize(
    ("distance", "max_bucket"), [(2, 1000), (2, 1), (3, 4), (1, 4)]
)
def test_components_match_brute_force_for_small_and_oversized_buckets(
    spark, distance, max_bucket
):
    rng = random.Random(distance)
    fingerprints = set()
    for cluster_size in (150, *[4] * 100):
        center = rng.getrandbits(64)
        for _ in range(cluster_size):
            flipped_bits = rng.sample(range(64), rng.randrange(4))
            fingerprints.add((center ^ sum(1 << bit for bit in flipped_bits)) - 2**63)
    nodes = table(spark, "bits long", [(value,) for value in fingerprints])
    components = SimHash(max_distance=distance, max_bucket=max_bucket).components(nodes)
    assert as_groups(components) == {
        g for g in group_by_hamming_distance(fingerprints, distance) if len(g) > 1
    }


def test_connected_components_span_multiple_blocks(spark):
    chain = [(node, node + 1) for node in range(300)]
    star = [(1000, node) for node in range(1001, 1100)]
    edges = table(
        spark, "left long, right long", [*chain, *star, (-1, -2), (-2, -1), (-7, -7)]
    )
    expected = [range(301), range(1000, 1100), (-1, -2), (-7,)]
    assert as_groups(connected_components(edges, block_links=64)) == set(
        map(frozenset, expected)
    )


def test_report_matches_reference_on_edge_case_rows(spark):
    rows = [
        *edge_case_rows(),
        (40, generate_prose("twice").upper()),
        (41, generate_prose("long", 59_999)),
    ]
    expected = expected_report(rows)
    assert to_multiset(SimHash().report(documents(spark, rows)), "*") == expected
    assert {(-2, "0" * 16, -3), (None, "0" * 16, -3)} <= expected.keys()
    assert [component for doc_id, _, component in expected if doc_id == 41] == [20]


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    expected = [
        (1, generate_prose(1, 5000)),
        (3, generate_prose(2)),
        (3, generate_prose(3)),
        (5, None),
        (None, generate_prose(4)),
    ]
    duplicates = [
        (2, generate_prose(1, 4999)),
        (3, generate_prose(2)),
        (6, ""),
        (None, generate_prose(4)),
        (None, generate_prose(3)),
    ]
    docs = documents(spark, duplicates + expected)
    assert_only_filtered(SimHash().keep_first(docs), docs, expected)


def test_job_matches_reference_on_sample_documents(spark, sample_root):
    data_dir = f"{sample_root}/sf0.001"
    expected = expected_report(sample_rows(data_dir))
    assert to_multiset(jobs.group_near_duplicates(spark, data_dir), "*") == expected
