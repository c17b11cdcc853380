"""Tests for quality rules based on word counts and compression ratios."""

import base64
import random
import re
from collections import Counter

import pytest

from costlake.llm import jobs
from costlake.llm.__main__ import main
from costlake.llm.compression_bands import CompressionBand, CompressionRules
from tests.llm.corpus import (
    assert_only_filtered,
    to_multiset,
    documents,
    edge_case_rows,
    generate_prose,
    sample_rows,
)

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected_counts(text):
    words = WORD.findall(text := text or "")
    lines = [line for line in text.split("\n") if WORD.search(line)]
    trigrams = [tuple(words[start : start + 3]) for start in range(len(words) - 2)]
    counts = Counter(trigrams)
    repeated_positions = {
        start + i
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for i in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        sum(count - 1 for count in Counter(lines).values()),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


def generate_base64_noise(n_bytes):
    """Return seeded random bytes encoded as line-wrapped base64."""
    return base64.encodebytes(random.Random(n_bytes).randbytes(n_bytes)).decode()


def test_counts_match_reference_on_edge_case_rows(spark):
    rows = [
        *edge_case_rows(),
        (50, "a b c x a b c d\n<#>\n \n \n<#>\n<#>\r"),
        (51, "go go go go"),
    ]
    report = CompressionRules().report(documents(spark, rows))
    assert to_multiset(report, "doc_id", *COUNT_COLUMNS) == Counter(
        (i, *expected_counts(text)) for i, text in rows
    )
    assert expected_counts(rows[-2][1]) == (11, 17, 9, 1, 6, True)


def test_reports_each_rejection_reason(spark):
    texts = {
        None: generate_prose(1, 2000),
        "too_short": generate_prose(2, 49),
        "repeated_phrases": generate_prose(3, 60) + " " + generate_prose(3, 30),
        "repetitive": " ".join(f"{'=' * 40}{i}" for i in range(100)),
        "incompressible": generate_base64_noise(6000),
        "repetitive_parts": generate_prose(4, 2000) + " " + "-" * 7000,
        "noisy_parts": generate_prose(5, 2000) + " " + generate_base64_noise(6000),
    }
    docs = documents(spark, enumerate(texts.values()))
    expected = Counter(
        (doc_id, reason, reason is None) for doc_id, reason in enumerate(texts)
    )
    assert (
        to_multiset(CompressionRules().report(docs), "doc_id", "reason", "kept")
        == expected
    )
    assert_only_filtered(CompressionRules().keep(docs), docs, [(0, texts[None])])


def test_compression_thresholds_depend_on_document_length(spark):
    rules = CompressionRules(
        bands=(CompressionBand(0, 0.5, 2.0), CompressionBand(1000, 0.0, 0.2))
    )
    docs = documents(spark, [(1, generate_prose(1, 50)), (2, generate_prose(1, 500))])
    assert to_multiset(rules.report(docs), "doc_id", "reason") == {
        (1, None): 1,
        (2, "incompressible"): 1,
    }
    assert rules.report(docs.limit(0)).count() == 0
    with pytest.raises(ValueError, match="ascend"):
        CompressionRules(bands=(CompressionBand(100, 0.1, 0.9),))


def test_job_reports_exact_counts_and_keeps_high_quality_documents(
    spark, sample_dir, tmp_path
):
    main(["judge_by_compression", sample_dir, f"{tmp_path}/report"])
    report = spark.read.parquet(f"{tmp_path}/report")
    expected = Counter(
        (doc_id, *expected_counts(text)) for doc_id, text in sample_rows(sample_dir)
    )
    assert to_multiset(report, "doc_id", *COUNT_COLUMNS) == expected
    high_quality_df = report.join(
        jobs.read_table(spark, sample_dir, "labels"), "doc_id"
    ).filter("quality = 1")
    assert to_multiset(high_quality_df.filter("NOT base_failed"), "kept").keys() == {
        (True,)
    }
