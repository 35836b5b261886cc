"""A rule ensemble classifier: a sparse linear model over interpretable decision rules.

Based on Friedman and Popescu, "Predictive Learning via Rule Ensembles" (2008): every path in a set of
shallow boosted trees is a candidate rule, and a lasso logistic regression selects a small subset.
"""

import json
from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import exp, lit, when

_NUM_BINS = 64
_MIN_LEAF_ROWS = 5
_LEARNING_RATE = 0.3
_NEWTON_STEPS = 25
_MAX_DESCENT_ITERATIONS = 30
_TOLERANCE = 1e-4


@dataclass(frozen=True, order=True)
class Condition:
    """A split predicate: `feature > threshold` if `is_above`, else `feature <= threshold`."""

    feature: str
    is_above: bool
    threshold: float

    def holds(self, features):
        """Evaluate the condition on a struct column or a dict of arrays."""
        value = features[self.feature]
        return value > self.threshold if self.is_above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.is_above else '<='} {self.threshold:.4g}"


@dataclass(frozen=True)
class Rule:
    """A decision rule that adds `weight` to the log-odds of a row that meets all `conditions`."""

    weight: float
    conditions: tuple[Condition, ...]

    def __str__(self) -> str:
        return f"{self.weight:+.3f} if {' and '.join(map(str, self.conditions))}"


@dataclass(frozen=True)
class RuleEnsemble:
    """A model whose log-odds are the `intercept` plus the weights of all matching `rules`."""

    intercept: float
    rules: tuple[Rule, ...]

    def probability(self, features: Column) -> Column:
        """Return the predicted probability as a column expression over a struct of features."""
        terms = [
            when(
                _evaluate_conditions(rule.conditions, features), rule.weight
            ).otherwise(0.0)
            for rule in self.rules
        ]
        return 1 / (1 + exp(-_balanced_sum([lit(self.intercept), *terms])))

    def to_json(self) -> str:
        """Serialize the model to JSON."""
        return json.dumps(astuple(self))

    @classmethod
    def from_json(cls, text: str) -> "RuleEnsemble":
        """Deserialize a model written by `to_json`."""
        intercept, rules = json.loads(text)
        return cls(
            intercept,
            tuple(
                Rule(weight, tuple(Condition(*fields) for fields in path))
                for weight, path in rules
            ),
        )

    def __str__(self) -> str:
        return "\n".join([f"{self.intercept:+.3f}", *map(str, self.rules)])


def fit_rule_ensemble(
    features: dict[str, np.ndarray],
    labels: np.ndarray,
    num_trees: int = 30,
    max_depth: int = 3,
    sparsity: float = 0.1,
) -> RuleEnsemble:
    """Fit a rule ensemble to labels between 0 and 1. The lasso penalty is `sparsity / sqrt(rows)`.

    Empty input gives a model that always predicts 0.5; constant labels give an intercept-only model.
    """
    base_rate = (labels.sum() + 0.5) / (len(labels) + 1)
    base_margin = float(np.log(base_rate / (1 - base_rate)))
    if len(np.unique(labels)) < 2:
        return RuleEnsemble(base_margin, ())
    paths_by_coverage = {}
    for path in sorted(
        set(
            _generate_boosted_paths(features, labels, base_margin, num_trees, max_depth)
        ),
        key=lambda path: (len(path), path),
    ):
        paths_by_coverage.setdefault(
            np.packbits(_evaluate_conditions(path, features)).tobytes(), path
        )
    paths = list(paths_by_coverage.values())
    design_matrix = np.column_stack(
        [
            np.ones(len(labels), bool),
            *(_evaluate_conditions(path, features) for path in paths),
        ]
    )
    intercept, *weights = fit_lasso_logistic(
        design_matrix, labels, sparsity / np.sqrt(len(labels))
    ).tolist()
    rules = [Rule(weight, path) for weight, path in zip(weights, paths) if weight]
    return RuleEnsemble(
        intercept, tuple(sorted(rules, key=lambda rule: -abs(rule.weight)))
    )


def fit_lasso_logistic(
    design_matrix: np.ndarray, labels: np.ndarray, penalty: float
) -> np.ndarray:
    """Minimize mean log-loss plus `penalty` times the L1 norm of the weights, excluding the first (the intercept).

    Each Newton step solves a quadratic approximation by coordinate descent, with a backtracking line search.
    """
    design_matrix = design_matrix.astype(np.float32)
    penalties = np.r_[0.0, np.full(design_matrix.shape[1] - 1, penalty)]

    def compute_margins(weights: np.ndarray) -> np.ndarray:
        return (design_matrix @ weights.astype(np.float32)).astype(np.float64)

    def compute_loss(weights: np.ndarray) -> float:
        margin = compute_margins(weights)
        return np.mean(np.logaddexp(0, margin) - labels * margin) + penalties @ np.abs(
            weights
        )

    weights = np.zeros(design_matrix.shape[1])
    for _ in range(_NEWTON_STEPS):
        probs = _sigmoid(compute_margins(weights))
        scaled_matrix = (
            design_matrix
            * np.sqrt(probs * (1 - probs) + 1e-6, dtype=np.float32)[:, None]
        )
        hessian = (scaled_matrix.T @ scaled_matrix).astype(np.float64) / len(labels)
        gradient = ((probs - labels).astype(np.float32) @ design_matrix).astype(
            np.float64
        ) / len(labels)
        step = _run_coordinate_descent(weights, gradient, hessian, penalties) - weights
        previous_loss = compute_loss(weights)
        while (
            compute_loss(weights + step) > previous_loss
            and np.abs(step).max() > _TOLERANCE
        ):
            step /= 2
        weights = weights + step
        if previous_loss - compute_loss(weights) < _TOLERANCE * previous_loss:
            break
    return weights


def _run_coordinate_descent(
    initial_weights: np.ndarray,
    gradient: np.ndarray,
    hessian: np.ndarray,
    penalties: np.ndarray,
) -> np.ndarray:
    weights = initial_weights.copy()
    gradient = gradient.copy()
    for _ in range(_MAX_DESCENT_ITERATIONS):
        for column in np.flatnonzero((weights != 0) | (np.abs(gradient) > penalties)):
            rho = weights[column] * hessian[column, column] - gradient[column]
            new_weight = (
                np.sign(rho)
                * max(abs(rho) - penalties[column], 0)
                / hessian[column, column]
            )
            gradient += (new_weight - weights[column]) * hessian[column]
            weights[column] = new_weight
    return weights


def _generate_boosted_paths(
    features: dict[str, np.ndarray],
    labels: np.ndarray,
    base_margin: float,
    num_trees: int,
    max_depth: int,
) -> Iterator[tuple[Condition, ...]]:
    """Boost trees on the logistic loss, sampling half the features per tree, and yield the path to every non-root node."""
    rng = np.random.default_rng(0)
    thresholds = {
        name: _candidate_thresholds(values) for name, values in features.items()
    }
    bins = {
        name: np.searchsorted(thresholds[name], values)
        for name, values in features.items()
    }
    margin = np.full(len(labels), base_margin)
    for _ in range(num_trees):
        probs = _sigmoid(margin)
        residuals = labels - probs
        sampled_features = rng.permutation(list(features))[
            : (len(features) + 1) // 2
        ].tolist()
        stack = [((), np.arange(len(labels)))]
        while stack:
            path, rows = stack.pop()
            candidate_features = sampled_features if len(path) < max_depth else ()
            splits = [
                (*_find_best_split(bins[name][rows], residuals[rows]), name)
                for name in candidate_features
            ]
            gain, split_bin, name = max(splits, default=(0, 0, ""))
            if gain <= 0:
                margin[rows] += (
                    _LEARNING_RATE
                    * residuals[rows].sum()
                    / (1 + np.sum(probs[rows] * (1 - probs[rows])))
                )
                continue
            for is_above in (False, True):
                child_path = (
                    *path,
                    Condition(name, is_above, float(thresholds[name][split_bin])),
                )
                stack.append(
                    (child_path, rows[(bins[name][rows] > split_bin) == is_above])
                )
                # Keep only the last condition per feature and direction, since it is the tightest bound.
                yield tuple(
                    sorted(
                        {
                            (condition.feature, condition.is_above): condition
                            for condition in child_path
                        }.values()
                    )
                )


def _candidate_thresholds(values: np.ndarray) -> np.ndarray:
    """Return quantiles plus evenly spaced thresholds, so a split can fall well inside the gap between two clusters."""
    quantiles = np.quantile(values, np.linspace(0.002, 0.998, _NUM_BINS))
    return np.unique([quantiles, np.linspace(quantiles[0], quantiles[-1], _NUM_BINS)])


def _find_best_split(bins: np.ndarray, residuals: np.ndarray) -> tuple[float, int]:
    """Return the largest reduction in squared error and the bin to split after, using the middle bin on ties."""
    left_count = np.cumsum(np.bincount(bins))
    left_sum = np.cumsum(np.bincount(bins, residuals - residuals.mean()))
    right_count = len(bins) - left_count
    is_allowed = np.minimum(left_count, right_count) >= _MIN_LEAF_ROWS
    gains = np.where(
        is_allowed, left_sum**2 * len(bins) / np.maximum(left_count * right_count, 1), 0
    )
    best_bins = np.flatnonzero(gains == gains.max())
    return round(float(gains.max()), 12), int(best_bins[len(best_bins) // 2])


def _evaluate_conditions(conditions: Sequence[Condition], features):
    return reduce(
        lambda left, right: left & right,
        (condition.holds(features) for condition in conditions),
    )


def _balanced_sum(terms: Sequence[Column]) -> Column:
    """Sum columns pairwise to keep the expression tree shallow."""
    middle = len(terms) // 2
    return (
        _balanced_sum(terms[:middle]) + _balanced_sum(terms[middle:])
        if middle
        else terms[0]
    )


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margin))
