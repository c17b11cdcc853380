"""Predict cost centers for new or unassigned resources.

The model is a decision list. Each resource feature, such as a resource group or a tag, yields a
rule that predicts the most frequent cost center among training resources with that feature. The
matching rule with the highest confidence determines the prediction. Training is an aggregation and
inference is a join, so neither the features nor the cost centers need to fit on one machine.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    inline,
    lit,
    max_by,
    struct,
    transform,
)

from costlake.functions.tags import tag_pairs
from costlake.functions.text import ascii_lower, empty_as_null
from costlake.operators.keys import group_by_key
from costlake.operators.skew import salted_join
from costlake.storage import materialize

_RESOURCE_ATTRIBUTES = (
    "resource_group",
    "subscription_id",
    "invoice_section_id",
    "tags",
)
# Pseudo-count, in resources, for smoothing a rule's confidence toward its feature kind's prior.
_PRIOR_WEIGHT = 4


def _extract_features(resources: DataFrame) -> DataFrame:
    """Return one row per resource and feature: its ``kind`` (e.g. ``tag team``) and ``value``."""

    def make_feature(kind: Column, value: Column) -> Column:
        return struct(kind.alias("kind"), value.alias("value"))

    resource_group = ascii_lower("resource_group")
    scope_features = array(
        make_feature(lit("resource group"), resource_group),
        make_feature(lit("subscription"), col("subscription_id")),
        make_feature(
            lit("subscription and group"),
            concat("subscription_id", lit("/"), resource_group),
        ),
        make_feature(lit("invoice section"), col("invoice_section_id")),
    )
    tag_features = transform(
        tag_pairs(col("tags")),
        lambda pair: make_feature(concat(lit("tag "), pair.tag_key), pair.tag_value),
    )
    features = inline(concat(scope_features, coalesce(tag_features, array())))
    return resources.select("resource_key", "known_center", features).filter(
        "value <> ''"
    )


def _most_frequent_center(labelled: DataFrame, *group_cols: str) -> DataFrame:
    """Return the most frequent ``center`` per group, breaking ties by lowest value.

    ``hits`` is that center's row count and ``seen`` is the group's total row count.
    """
    return (
        labelled.groupBy(*group_cols, "known_center")
        .count()
        .groupBy(*group_cols)
        .agg(
            F.min(struct(-col("count"), "known_center")).known_center.alias("center"),
            F.max("count").alias("hits"),
            F.sum("count").alias("seen"),
        )
    )


def learn_rules(training_set: DataFrame) -> DataFrame:
    """Learn one rule per feature, with its predicted ``center`` and ``confidence``.

    The first resource with a feature trivially matches its own label, so it is excluded from the
    counts. Rules with low support are smoothed toward a prior from all rules of the same kind.
    """
    rules = materialize(
        _most_frequent_center(_extract_features(training_set), "kind", "value"),
        "center-counts",
    )
    hits = col("hits") - 1
    support = col("seen") - 1
    priors = rules.groupBy("kind").agg(
        ((F.sum(hits) + 1) / (F.sum(support) + 2)).alias("prior")
    )
    confidence = (hits + _PRIOR_WEIGHT * col("prior")) / (support + _PRIOR_WEIGHT)
    return salted_join(rules, priors, ["kind"], spread_by="value").select(
        "kind", "value", "center", confidence.alias("confidence")
    )


def predict_cost_center(lines: DataFrame, new_since: date) -> DataFrame:
    """Predict a cost center for each resource unassigned or first used on or after ``new_since``.

    All other resources form the training set. Features come from each resource's latest line and
    never include ``known_center``, so comparing it with ``predicted_center`` for labelled new
    resources measures the model's accuracy.
    """
    keyed_lines = lines.filter(
        "usage_date IS NOT NULL AND resource_id IS NOT NULL"
    ).withColumn("resource_key", ascii_lower("resource_id"))
    attributes = struct(
        empty_as_null("cost_center").alias("known_center"), *_RESOURCE_ATTRIBUTES
    )
    resources = materialize(
        group_by_key(keyed_lines, ["resource_key"])
        .agg(
            max_by(attributes, "line_id").alias("latest"),
            F.min("usage_date").alias("first_used"),
        )
        .select("resource_key", "first_used", "latest.*"),
        "resources",
    )
    is_training = col("known_center").isNotNull() & (col("first_used") < new_since)
    training_set = resources.filter(is_training)
    inference_set = resources.filter(~is_training)

    # Fall back to the most frequent cost center overall when no rule matches.
    baseline = _most_frequent_center(training_set).select(
        "center", col("hits") / col("seen")
    )
    default_center, default_confidence = baseline.first()
    best_rules = (
        _extract_features(inference_set)
        .join(learn_rules(training_set), ["kind", "value"])
        .groupBy("resource_key")
        .agg(F.max(struct("confidence", "center")).alias("rule"))
    )
    return inference_set.join(best_rules, "resource_key", "left").select(
        "resource_key",
        "known_center",
        coalesce("rule.center", lit(default_center)).alias("predicted_center"),
        coalesce("rule.confidence", lit(default_confidence)).alias("confidence"),
    )
