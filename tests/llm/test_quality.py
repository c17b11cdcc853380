"""Tests for the rule ensemble and the quality classifier."""

import numpy as np
import pytest
from pyspark.sql.functions import struct

from costlake.llm import jobs
from costlake.llm.quality import QualityClassifier, measure_text
from costlake.llm.rule_ensemble import RuleEnsemble, RuleLearner, fit_lasso_logistic
from tests.helpers import physical_plan
from tests.llm.corpus import (
    assert_only_filtered,
    to_multiset,
    documents,
    edge_case_rows,
    generate_prose,
    table,
)

LABEL_SCHEMA = "doc_id long, quality int"


def generate_junk_text(seed):
    """Return synthetic low-quality text in uppercase with excessive punctuation."""
    return generate_prose(seed).upper().replace(" ", "!! ")


def test_computes_statistics_for_short_text():
    stats = measure_text(b"Go go go 42 #now!\nend.\nend.")
    assert (stats.words, stats.mean_word_length, stats.top_word_share) == (7, 3, 2 / 7)
    assert (stats.repeated_pair_share, stats.repeated_line_share) == (1 / 6, 1 / 3)
    assert (stats.digit_share, stats.symbol_share) == (2 / 21, 1 / 21)
    assert stats.upper_case_share == 1 / 15
    assert set(measure_text(b"")) == {0}


def test_lasso_weights_satisfy_optimality_conditions():
    rng = np.random.default_rng(0)
    design_matrix = np.column_stack([np.ones(2000, bool), rng.random((2000, 20)) < 0.4])
    labels = (
        rng.random(2000)
        < 1 / (1 + np.exp(2 * design_matrix[:, 1] - 3 * design_matrix[:, 2]))
    ) * 1
    weights = fit_lasso_logistic(design_matrix, labels, penalty=0.02)
    gradient = (
        design_matrix.T
        @ (1 / (1 + np.exp(-(design_matrix @ weights))) - labels)
        / len(labels)
    )
    assert np.flatnonzero(weights[1:]).tolist() == [0, 1]
    assert gradient[:3] == pytest.approx([0, 0.02, -0.02], abs=1e-4)
    assert np.abs(gradient[3:]).max() <= 0.02


def test_learns_conjunction_and_compiles_to_spark_expression(spark):
    features = np.random.default_rng(1).random((3000, 4))
    true_labels = (features[:, 0] > 0.4) & (features[:, 1] <= 0.7)
    noisy_labels = true_labels ^ (np.arange(3000) % 25 == 0)
    model = RuleLearner(penalty=0.01).fit(
        "abcd", features[:2000], noisy_labels[:2000] * 1
    )
    assert len(model.rules) <= 12
    assert {condition.feature for condition in model.rules[0][0]} == {"a", "b"}
    assert RuleEnsemble.from_json(model.to_json()) == model

    held_out_df = table(
        spark, "a double, b double, c double, d double", features[2000:].tolist()
    )
    scores = held_out_df.select(model.probability(struct("*"))).toArrow()[0].to_numpy()
    assert ((scores > 0.5) == true_labels[2000:]).mean() > 0.99


def test_classifier_handles_invalid_labels_and_edge_case_rows(spark):
    good_rows = [(100 + i, generate_prose(i)) for i in range(40)]
    junk_rows = [(200 + i, generate_junk_text(i)) for i in range(20)]
    labels = [(doc_id, 1) for doc_id, _ in good_rows[:30]] + [
        (doc_id, 0) for doc_id, _ in junk_rows[:10]
    ]
    edge_case_labels = [
        (None, 0),
        (130, None),
        (131, 7),
        (210, 0),
        (210, 1),
        (999, 0),
        labels[0],
    ]
    docs = documents(spark, good_rows + junk_rows)
    classifier = QualityClassifier.fit(
        docs.union(docs), table(spark, LABEL_SCHEMA, labels + edge_case_labels)
    )
    assert classifier == QualityClassifier.fit(docs, table(spark, LABEL_SCHEMA, labels))

    filtered_df = classifier.keep(docs)
    assert physical_plan(filtered_df).count("ArrowEvalPython") == 1
    assert_only_filtered(filtered_df, docs, good_rows)
    scored_rows = classifier.report(documents(spark, edge_case_rows())).collect()
    assert len(scored_rows) == len(edge_case_rows())
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)
        for row in scored_rows
    )


def test_accepts_all_documents_when_fit_without_labels(spark):
    docs = documents(spark, [(1, generate_junk_text(1)), (2, None)])
    classifier = QualityClassifier.fit(docs, table(spark, LABEL_SCHEMA, []))
    assert to_multiset(classifier.report(docs), "predicted") == {(1,): 2}


def test_held_out_per_class_recall_on_sample_documents(spark, sample_dir):
    labels = jobs.read_table(spark, sample_dir, "labels")
    held_out_df = (
        jobs.score_quality(spark, sample_dir).filter("held_out").join(labels, "doc_id")
    )
    confusion_matrix = to_multiset(held_out_df, "quality", "predicted")
    for label in (0, 1):
        assert (
            confusion_matrix[label, label]
            >= 0.95 * (confusion_matrix[label, 0] + confusion_matrix[label, 1])
            > 0
        )
