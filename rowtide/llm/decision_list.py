"""Learn an ordered list of threshold rules by sequential covering, as in IREP and RIPPER."""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from rowtide.operators.rows import all_of

# Minimum precision a rule must reach on held-out examples.
MIN_PRECISION = 2 / 3


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def holds(
        self, features: pd.DataFrame | Mapping[str, Column]
    ) -> pd.Series | Column:
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def first_matching_rule(rules: list[Rule], features: Mapping[str, Column]) -> Column:
    """Build a single CASE expression that returns the text of the first matching rule, or null."""
    case_expr = F.when(F.lit(False), F.lit(None).cast("string"))
    for rule in rules:
        case_expr = case_expr.when(
            all_of(condition.holds(features) for condition in rule),
            " and ".join(map(str, rule)),
        )
    return case_expr


def _rule_coverage_mask(rule: Rule, features: pd.DataFrame) -> np.ndarray:
    return np.logical_and.reduce(
        [condition.holds(features).to_numpy() for condition in rule]
    )


def _find_best_condition(
    features: pd.DataFrame, is_positive: np.ndarray
) -> Condition | None:
    """Find the split with the highest FOIL gain, with its threshold midway between two observed values.

    Ties are broken by feature order, then in favor of an upper bound, then by the lowest threshold.
    """
    best_condition, best_gain = None, 0.0
    for name, column in features.items():
        values, inverse = np.unique(column.to_numpy(), return_inverse=True)
        cum_rows, cum_positives = (
            np.cumsum(np.bincount(inverse, weights))[:-1]
            for weights in (None, is_positive)
        )
        counts_by_side = {
            False: (cum_positives, cum_rows),
            True: (is_positive.sum() - cum_positives, len(is_positive) - cum_rows),
        }
        for above, (true_positives, num_covered) in counts_by_side.items():
            gains = true_positives * np.log(
                np.maximum(true_positives, 1) / num_covered / is_positive.mean()
            )
            if len(gains) and gains.max() > best_gain:
                split_index = gains.argmax()
                best_condition = Condition(
                    name, above, float(values[split_index : split_index + 2].mean())
                )
                best_gain = gains[split_index]
    return best_condition


def _grow_rule(
    features: pd.DataFrame, is_positive: np.ndarray, max_conditions: int | None
) -> Rule:
    rule: Rule = ()
    while (
        len(rule) != max_conditions
        and is_positive.any()
        and (condition := _find_best_condition(features, is_positive))
    ):
        rule += (condition,)
        covered = _rule_coverage_mask((condition,), features)
        features = features[covered]
        is_positive = is_positive[covered]
    return rule


def _prune_rule(rule: Rule, features: pd.DataFrame, is_positive: np.ndarray) -> Rule:
    """Return the rule prefix with the best smoothed precision, or an empty rule if below ``MIN_PRECISION``."""

    def smoothed_precision(conditions: Rule) -> float:
        covered_labels = is_positive[_rule_coverage_mask(conditions, features)]
        return (covered_labels.sum() + 1) / (len(covered_labels) + 2)

    best_prefix = max(
        (rule[:length] for length in range(1, len(rule) + 1)),
        key=smoothed_precision,
        default=(),
    )
    return (
        best_prefix
        if best_prefix and smoothed_precision(best_prefix) >= MIN_PRECISION
        else ()
    )


def learn_rules(
    features: pd.DataFrame,
    is_positive: np.ndarray,
    max_rules: int | None = None,
    max_conditions: int | None = None,
) -> list[Rule]:
    """Learn rules that predict ``is_positive``. The examples must be in random order.

    Each rule is grown on two thirds of the examples not covered by earlier rules and pruned on the
    held-out third. If pruning rejects it, each of the other two folds is tried as the holdout.
    Learning continues until no rule is found or the optional ``max_rules`` limit is reached.
    """
    rules: list[Rule] = []
    while len(rules) != max_rules:
        holdout_masks = (np.arange(len(is_positive)) % 3 == fold for fold in range(3))
        grown_rules = (
            (
                _grow_rule(features[~holdout], is_positive[~holdout], max_conditions),
                holdout,
            )
            for holdout in holdout_masks
        )
        pruned_rules = (
            _prune_rule(rule, features[holdout], is_positive[holdout])
            for rule, holdout in grown_rules
        )
        rule = next(filter(None, pruned_rules), ())
        if not rule:
            break
        rules.append(rule)
        uncovered = ~_rule_coverage_mask(rule, features)
        features, is_positive = features[uncovered], is_positive[uncovered]
    return rules
