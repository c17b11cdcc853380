"""Sparse rule ensembles (RuleFit; Friedman and Popescu, 2008).

Shallow gradient-boosted trees generate candidate rules: the path to each node is a conjunction of
threshold conditions. Logistic regression with an L1 (lasso) penalty then selects a small subset.
The resulting model is small enough to read and compiles to a native Spark expression.
"""

import json
import operator
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import exp, lit, when

_NOISE = 0.25
_NOISE_ROWS = 5000
_MAX_NEWTON_STEPS = 50
_MAX_SWEEPS = 200
_TOLERANCE = 1e-6


class Condition(NamedTuple):
    """The predicate ``feature > threshold`` if ``above`` is true, else ``feature <= threshold``."""

    feature: str
    above: bool
    threshold: float

    def holds(self, features):
        """Evaluate the condition on features indexed by name: NumPy arrays or a struct column."""
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def _evaluate_rule(rule: Rule, features):
    return reduce(operator.and_, (condition.holds(features) for condition in rule))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


@dataclass(frozen=True)
class RuleEnsemble:
    """A model whose log-odds are the ``intercept`` plus the weights of all matching rules."""

    intercept: float
    rules: tuple[tuple[Rule, float], ...]

    def probability(self, features: Column) -> Column:
        """Return the predicted probability as an expression over a struct of features."""
        terms = [lit(self.intercept)]
        for rule, weight in self.rules:
            terms.append(when(_evaluate_rule(rule, features), weight).otherwise(0.0))
        # Sum pairwise to keep the expression tree shallow even with many rules.
        while len(terms) > 1:
            terms = [
                reduce(operator.add, terms[i : i + 2]) for i in range(0, len(terms), 2)
            ]
        return 1 / (1 + exp(-terms[0]))

    def to_json(self) -> str:
        return json.dumps({"intercept": self.intercept, "rules": self.rules})

    @classmethod
    def from_json(cls, text: str) -> "RuleEnsemble":
        payload = json.loads(text)
        rules = [
            (tuple(map(Condition._make, rule)), weight)
            for rule, weight in payload["rules"]
        ]
        return cls(payload["intercept"], tuple(rules))

    def __str__(self) -> str:
        lines = [
            f"{weight:+.3f} if {' and '.join(map(str, rule))}"
            for rule, weight in self.rules
        ]
        return "\n".join([f"{self.intercept:+.3f}", *lines])


@dataclass(frozen=True)
class RuleLearner:
    """Fits a ``RuleEnsemble`` to an in-memory sample. Training is deterministic.

    Attributes:
        trees: Number of boosted trees used to generate candidate rules.
        depth: Maximum number of conditions per rule.
        shrinkage: Boosting learning rate.
        row_share: Fraction of rows sampled for each tree.
        feature_share: Fraction of features sampled for each tree.
        penalty: L1 regularisation strength, relative to the mean log loss.
    """

    trees: int = 60
    depth: int = 3
    shrinkage: float = 0.1
    row_share: float = 0.8
    feature_share: float = 0.5
    penalty: float = 1e-3
    seed: int = 0

    def fit(
        self, names: Sequence[str], values: np.ndarray, labels: np.ndarray
    ) -> RuleEnsemble:
        """Fit a model to the feature matrix ``values``, which has one row per 0/1 label.

        Unless both classes are present, the model has no rules and assigns a probability of 0.99
        to the only observed class, or to class 1 if the sample is empty.
        """
        if labels.all() or not labels.any():
            return RuleEnsemble(float(np.log(99) if labels.all() else -np.log(99)), ())
        features = dict(zip(names, np.ascontiguousarray(values.T)))
        rules = self._distinct(self._boosted_paths(features, labels), features)
        rule_masks = [_evaluate_rule(rule, features) for rule in rules]
        design = np.column_stack([np.ones(len(labels), bool), *rule_masks])
        intercept, *weights = fit_lasso_logistic(design, labels, self.penalty).tolist()
        selected = [(rule, weight) for rule, weight in zip(rules, weights) if weight]
        return RuleEnsemble(
            intercept, tuple(sorted(selected, key=lambda pair: -abs(pair[1])))
        )

    def _distinct(self, rules: Iterator[Rule], features: dict) -> list[Rule]:
        """Deduplicate rules that split the sample identically, keeping the most robust to noise.

        A small sample cannot distinguish such rules, and the one with the widest margins
        generalises best.
        """
        rng = np.random.default_rng(self.seed)
        n_samples = len(next(iter(features.values())))
        rows = np.arange(max(n_samples, _NOISE_ROWS)) % n_samples
        noisy_features = {
            name: rng.normal(values[rows], _NOISE * values.std())
            for name, values in features.items()
        }
        rules_by_split = defaultdict(list)
        for rule in dict.fromkeys(rules):
            mask = _evaluate_rule(rule, features)
            n_flips = np.count_nonzero(
                _evaluate_rule(rule, noisy_features) != mask[rows]
            )
            # A rule and its complement are equivalent in a model with an intercept.
            rules_by_split[np.packbits(mask ^ mask[0]).tobytes()].append(
                (n_flips, len(rule), rule)
            )
        return [min(candidates)[-1] for candidates in rules_by_split.values()]

    def _boosted_paths(self, features: dict, labels: np.ndarray) -> Iterator[Rule]:
        rng = np.random.default_rng(self.seed)
        logits = np.full(len(labels), np.log(labels.mean() / (1 - labels.mean())))
        features_per_tree = max(1, round(self.feature_share * len(features)))
        for _ in range(self.trees):
            probs = _sigmoid(logits)
            residuals = labels - probs
            hessians = probs * (1 - probs)
            names = rng.choice(
                list(features), features_per_tree, replace=False
            ).tolist()
            nodes = [((), np.flatnonzero(rng.random(len(labels)) < self.row_share))]
            while nodes:
                path, rows = nodes.pop()
                split = None
                if len(path) < self.depth:
                    node_features = {name: features[name][rows] for name in names}
                    split = _best_split(node_features, residuals[rows], hessians[rows])
                if split:
                    for branch in (split, split._replace(above=False)):
                        nodes.append(
                            ((*path, branch), rows[branch.holds(node_features)])
                        )
                        yield tuple(sorted((*path, branch)))
                elif path:
                    leaf_value = residuals[rows].sum() / (hessians[rows].sum() + 1)
                    logits[_evaluate_rule(path, features)] += (
                        self.shrinkage * leaf_value
                    )


def _best_split(
    features: dict, residuals: np.ndarray, hessians: np.ndarray
) -> Condition | None:
    """Return the midpoint split that reduces the loss most, or None if no split reduces it."""
    best = None
    best_gain = residuals.sum() ** 2 / (hessians.sum() + 1) + _TOLERANCE
    for name, values in features.items():
        levels, bin_ids = np.unique(values, return_inverse=True)
        if len(levels) < 2:
            continue
        cum_resid, cum_hess = (
            np.cumsum(np.bincount(bin_ids, stat)) for stat in (residuals, hessians)
        )
        left_gains = cum_resid[:-1] ** 2 / (cum_hess[:-1] + 1)
        gains = left_gains + (cum_resid[-1] - cum_resid[:-1]) ** 2 / (
            cum_hess[-1] - cum_hess[:-1] + 1
        )
        if gains[i := gains.argmax()] > best_gain:
            best = Condition(name, True, float(levels[i : i + 2].mean()))
            best_gain = gains[i]
    return best


def fit_lasso_logistic(
    design: np.ndarray, labels: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit weights for a boolean design matrix, minimising mean log loss + ``penalty`` * L1 norm.

    The first column is the intercept and is not penalised. Each Newton step solves a quadratic
    approximation by coordinate descent, and is halved until the objective decreases.
    """
    packed = np.packbits(np.column_stack([design, labels.astype(bool)]), axis=1)
    _, unique_rows, counts = np.unique(
        packed, axis=0, return_index=True, return_counts=True
    )
    design, labels, row_weights = (
        design[unique_rows].astype(float),
        labels[unique_rows],
        counts / counts.sum(),
    )
    penalties = np.append(0.0, np.full(design.shape[1] - 1, penalty))

    def objective(weights: np.ndarray) -> float:
        logits = design @ weights
        return row_weights @ (
            np.logaddexp(0, logits) - labels * logits
        ) + penalties @ np.abs(weights)

    weights = np.zeros(design.shape[1])
    for _ in range(_MAX_NEWTON_STEPS):
        probs = _sigmoid(design @ weights)
        scaled = (
            design
            * np.sqrt(row_weights * np.maximum(probs * (1 - probs), _TOLERANCE))[
                :, None
            ]
        )
        gradient = design.T @ (row_weights * (probs - labels))
        step = (
            _coordinate_descent(scaled.T @ scaled, gradient, weights, penalties)
            - weights
        )
        prev_objective = objective(weights)
        while (
            objective(weights + step) > prev_objective
            and np.abs(step).max() > _TOLERANCE
        ):
            step /= 2
        weights = weights + step
        if prev_objective - objective(weights) < _TOLERANCE * prev_objective:
            break
    return weights


def _coordinate_descent(
    hessian: np.ndarray,
    gradient: np.ndarray,
    initial_weights: np.ndarray,
    penalties: np.ndarray,
) -> np.ndarray:
    weights = initial_weights.copy()
    gradient = gradient.copy()
    for _ in range(_MAX_SWEEPS):
        max_change = 0.0
        for index in np.flatnonzero(
            (weights != 0) | (np.abs(gradient) > penalties)
        ).tolist():
            curvature = hessian[index, index]
            rho = curvature * weights[index] - gradient[index]
            new_weight = (
                np.sign(rho) * max(abs(rho) - penalties[index], 0.0) / curvature
            )
            if change := new_weight - weights[index]:
                weights[index] = new_weight
                gradient += change * hessian[index]
                max_change = max(max_change, abs(change) * curvature)
        if max_change < _TOLERANCE:
            break
    return weights
