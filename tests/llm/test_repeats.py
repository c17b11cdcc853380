"""Tests for suffix arrays and substring deduplication against brute-force references."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from costlake.llm import jobs
from costlake.llm.anchors import AnchorSelector
from costlake.llm.induced_sort import permuted_lcp, suffix_array
from costlake.llm.repeats import SubstringDeduplicator
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_only_filtered,
    to_multiset,
    documents,
    generate_prose,
    sample_rows,
)

small_alphabet_bytes = st.lists(st.sampled_from([0, 1, 255]), max_size=120).map(bytes)


def brute_force_remove_repeats(rows, window):
    """Return the removed spans and remaining bytes for each distinct row."""
    seen, results = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: (row[0] is None, row[0])):
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                removal_mask[start : start + window] = b"\1" * window
            seen.add(data[start : start + window])
        spans = tuple(run.span() for run in re.finditer(b"\1+", removal_mask))
        results[doc_id, text] = spans, bytes(
            b for b, is_removed in zip(data, removal_mask) if not is_removed
        )
    return results


def assert_matches_brute_force(spark, rows, deduplicator):
    expected = brute_force_remove_repeats(rows, deduplicator.min_bytes)
    report = deduplicator.report(documents(spark, rows)).collect()
    actual = [
        (row.doc_id, tuple(map(tuple, row.spans)), bytes(row.kept)) for row in report
    ]
    assert Counter(actual) == Counter((row[0], *expected[row]) for row in rows)


@settings(max_examples=300, deadline=None)
@given(small_alphabet_bytes | st.binary(max_size=60))
def test_suffix_array_and_lcp_match_brute_force(data):
    text = np.frombuffer(data, np.uint8)
    expected = sorted(range(len(data)), key=lambda start: data[start:])
    order = suffix_array(text)
    assert order.tolist() == expected
    adjacent_pairs = zip(expected, [len(data), *expected])
    expected_lcp = [
        len(os.path.commonprefix([data[curr:], data[prev:]]))
        for curr, prev in adjacent_pairs
    ]
    assert permuted_lcp(text, order)[order].tolist() == expected_lcp


def test_suffix_array_handles_deep_recursion_and_large_alphabets():
    prev_word, fibonacci_word = b"a", b"ab"
    while len(fibonacci_word) < 4000:
        prev_word, fibonacci_word = fibonacci_word, fibonacci_word + prev_word
    noise = random.Random(0).randbytes(120_000)
    for data in (fibonacci_word, noise + noise[:50]):
        order = suffix_array(np.frombuffer(data, np.uint8)).tolist()
        assert sorted(order) == list(range(len(data)))
        assert all(
            data[a : a + 5000] < data[b : b + 5000] for a, b in zip(order, order[1:])
        )


@pytest.mark.parametrize("window", [1, 5, 20, 100])
def test_runs_cover_each_window_once_and_equal_windows_share_an_anchor(window):
    long_text = generate_prose(0, 7000).encode()
    texts = [
        b"",
        long_text,
        b"ab" * 200,
        b"",
        b"x" * (window - 1),
        long_text[777:],
        b"y" * window,
    ]
    covered, anchors = [], {}
    for block in AnchorSelector(window).runs(texts):
        for text_index, start, end, anchor, anchor_offset in zip(
            *(column.tolist() for column in block)
        ):
            for pos in range(start, end):
                covered.append((text_index, pos))
                window_anchor = (anchor, anchor_offset - (pos - start))
                assert (
                    anchors.setdefault(
                        texts[text_index][pos : pos + window], window_anchor
                    )
                    == window_anchor
                )
    assert covered == [
        (n, pos) for n, t in enumerate(texts) for pos in range(len(t) - window + 1)
    ]


def test_deduplication_handles_edge_case_rows_and_window_boundaries(spark):
    passage = "".join(random.Random(1).choices("abcdefgh", k=100))
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (30, f"[{passage}]"),
        (-5, f"<{passage}>"),
        (31, f"({passage[:99]})"),
        (32, passage[:50]),
        (33, passage[50:]),
        (34, generate_prose("long", 60_000)),
        (35, generate_prose("long", 60_000)[1000:] + generate_prose("tail")),
        (36, generate_prose("twice")),
        (36, generate_prose("twice")),
        (36, generate_prose("same id")),
        (37, generate_prose("within", 40) * 3),
        (None, generate_prose("twice")),
    ]
    assert_matches_brute_force(spark, rows, SubstringDeduplicator(shard_bytes=200_000))
    expected = brute_force_remove_repeats(rows, 100)
    assert expected[30, f"[{passage}]"] == (((1, 101),), b"[]")
    assert expected[8, "a" * 5000] == (((1, 5000),), b"a")


@pytest.mark.parametrize("window", [12, 100])
def test_splitting_skewed_anchors_preserves_results(spark, window):
    rng = random.Random(window)
    boilerplate = generate_prose("boilerplate", 100)[: window * 9 // 10]

    def generate_noise():
        return "".join(rng.choices("ab", k=rng.randrange(window)))

    rows = [
        (doc_id, generate_noise() + boilerplate + generate_noise())
        for doc_id in range(150)
    ]
    assert_matches_brute_force(
        spark, rows, SubstringDeduplicator(window, shard_bytes=30_000, max_group=3)
    )


def test_removal_preserves_valid_utf8_and_drops_emptied_documents(spark):
    passage = generate_prose(1, 40).encode("ascii", "ignore").decode()
    # The characters around the passage differ by one UTF-8 byte, so the repeat starts and ends mid-character.
    first = f"1\N{COPYRIGHT SIGN}{passage}é1"
    second = f"2é{passage}è2"
    docs = documents(spark, [(1, first), (2, second), (3, passage), (4, None), (5, "")])
    expected = [(1, first), (2, "22"), (4, None), (5, "")]
    assert_only_filtered(SubstringDeduplicator().remove(docs), docs, expected)


def test_job_matches_reference_on_sample_documents(spark, sample_root):
    rows = sample_rows(f"{sample_root}/sf0.001")
    expected = Counter(
        (
            doc_id,
            (size := len(text.encode())),
            size - len(remaining_bytes),
            len(spans),
            digest,
        )
        for (doc_id, text), (spans, remaining_bytes) in brute_force_remove_repeats(
            rows, 100
        ).items()
        for digest in [hashlib.sha256(remaining_bytes).hexdigest()]
    )
    assert (
        to_multiset(jobs.measure_repeats(spark, f"{sample_root}/sf0.001"), "*")
        == expected
    )
