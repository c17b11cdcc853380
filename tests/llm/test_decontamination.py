"""Tests for benchmark decontamination against a dynamic programming reference. All items are synthetic."""

import random
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from costlake.llm import jobs
from costlake.llm.decontamination import (
    Decontaminator,
    PieceIndex,
    substring_edit_distance,
)
from tests.llm.corpus import (
    assert_only_filtered,
    to_multiset,
    documents,
    edge_case_rows,
    generate_prose,
    sample_rows,
    table,
)

ITEM_SCHEMA = "item_id long, text string"
QUESTION = "Which river carries the most water into the northern sea?"

words = st.lists(st.sampled_from("abc"), max_size=80)


def reference_edit_distance(pattern, text):
    row = [0] * (len(text) + 1)
    for i, pattern_token in enumerate(pattern, start=1):
        prev_row, row = row, [i]
        for j, text_token in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (text_token != pattern_token),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


@settings(max_examples=300, deadline=None)
@given(st.lists(words.filter(len), max_size=3), words, st.sampled_from([0, 20, 50, 99]))
def test_search_returns_exactly_the_items_within_max_edit_distance(
    items, text, max_edit_percent
):
    index = PieceIndex(
        list(enumerate(map(" ".join, items))), max_edit_percent, min_item_words=1
    )
    distances = [reference_edit_distance(item, text) for item in items]
    expected = [
        (n, d)
        for n, d in enumerate(distances)
        if d <= len(items[n]) * max_edit_percent // 100
    ]
    assert sorted(index.search(" ".join(text))) == expected


def test_edit_distance_handles_patterns_longer_than_a_machine_word():
    rng = random.Random(0)
    pattern = rng.choices("ab", k=200)
    text = rng.choices("ab", k=500)
    assert substring_edit_distance(pattern, text) == reference_edit_distance(
        pattern, text
    )


def test_detects_fuzzy_matches_among_edge_case_rows(spark):
    contaminated_rows = [
        (
            50,
            f"{generate_prose('long', 60_000)} WHICH river,\ncarries the most water into the northern sea",
        ),
        (51, "which big river carries the most rain into the northern sea"),
        (51, "which big river carries the most rain into the northern sea"),
        (None, f"{QUESTION} 問題は東京の天気です"),
    ]
    clean_rows = [
        *edge_case_rows(),
        (51, "which big river carries the most rain into the sea"),
        (52, "yes"),
    ]
    docs = documents(spark, contaminated_rows + clean_rows)
    items = [
        (1, QUESTION),
        (1, QUESTION),
        (None, "東京の天気"),
        (2, None),
        (3, ""),
        (4, "yes"),
    ]
    benchmark = table(spark, ITEM_SCHEMA, items)

    multi_block_decontaminator = Decontaminator(block_bytes=250)
    expected = {(50, 1, 0): 1, (51, 1, 2): 2, (None, 1, 0): 1, (None, None, 0): 1}
    assert (
        to_multiset(multi_block_decontaminator.matches(docs, benchmark), "*")
        == expected
    )
    assert_only_filtered(Decontaminator().keep_clean(docs, benchmark), docs, clean_rows)
    report = Decontaminator().report(docs, benchmark.limit(0))
    assert to_multiset(report, "contaminated", "n_items") == {
        (False, 0): len(contaminated_rows + clean_rows)
    }


def test_job_detects_benchmark_items_in_sample_documents(spark, sample_dir):
    items = [
        row.text for row in jobs.read_table(spark, sample_dir, "benchmark").collect()
    ]
    report_by_id = {
        row.doc_id: row for row in jobs.find_contamination(spark, sample_dir).collect()
    }
    confusion_matrix = Counter()
    for doc_id, text in sample_rows(sample_dir):
        confusion_matrix[
            any(item in text for item in items), report_by_id[doc_id].contaminated
        ] += 1
    assert confusion_matrix[True, True] > 0 == confusion_matrix[True, False]
    assert confusion_matrix[False, True] <= confusion_matrix[True, True] / 10
