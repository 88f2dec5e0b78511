"""Logistic regression on low-cardinality categorical features.

For such features, the positive and negative counts per pattern (combination of levels) are
sufficient statistics. Spark aggregates them in a single pass over any number of examples. The count
table is bounded by the product of the cardinalities, and the weights are solved from it exactly, so
cross-fitting and retraining need no extra pass and training is deterministic.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass
from typing import NamedTuple, Self

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, expr, lit, pmod, when, xxhash64

from ballotlink.sources.store import Store

NUM_FOLDS = 5

_L2_PENALTY = 1.0
_MAX_NEWTON_STEPS = 100

# Maps each feature name to its number of levels. Levels are zero-indexed.
Features = Mapping[str, int]


class PatternCounts(NamedTuple):
    """Positive and negative example counts for one fold and feature pattern."""

    fold: int
    pattern: tuple[int, ...]
    positives: int
    negatives: int


def assign_fold(*cols: Column | str) -> Column:
    """Assign a fold by hashing the given columns, so that duplicate examples are held out together."""
    return pmod(xxhash64(*cols), lit(NUM_FOLDS)).cast("int")


def level(*conditions: Column) -> Column:
    """Return the index of the first true condition, or the number of conditions if none is true."""
    branches = [when(condition, index) for index, condition in enumerate(conditions)]
    return coalesce(*branches, lit(len(conditions)))


def count_labels_by_pattern(
    examples: DataFrame, features: Features
) -> list[PatternCounts]:
    """Sum the ``positives`` and ``negatives`` of the examples per ``fold`` and pattern."""
    sums = (
        examples.filter("positives + negatives > 0")
        .groupBy("fold", array(*features))
        .agg(F.sum("positives"), F.sum("negatives"))
    )
    return sorted(
        PatternCounts(fold, tuple(pattern), *counts)
        for fold, pattern, *counts in sums.collect()
    )


def _sigmoid(log_odds):
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


@dataclass(frozen=True)
class Scorecard:
    """Logistic regression model with an intercept and one weight per level of each feature."""

    intercept: float
    weights: dict[str, list[float]]

    @classmethod
    def fit(cls, features: Features, pattern_counts: Sequence[PatternCounts]) -> Self:
        """Maximise the L2-penalised likelihood. With no examples, the model always predicts 0.5."""
        offsets = np.cumsum([1, *features.values()])
        design = np.zeros((len(pattern_counts), offsets[-1]))
        for row, counts in zip(design, pattern_counts):
            row[[0, *(offsets[:-1] + counts.pattern)]] = 1
        positives = np.array(
            [counts.positives for counts in pattern_counts], dtype=float
        )
        totals = positives + [counts.negatives for counts in pattern_counts]

        coefs = np.zeros(offsets[-1])
        for _ in range(_MAX_NEWTON_STEPS):
            prob = _sigmoid(design @ coefs)
            gradient = design.T @ (positives - totals * prob) - _L2_PENALTY * coefs
            hessian = (design.T * (totals * prob * (1 - prob))) @ design
            step = np.linalg.solve(hessian + _L2_PENALTY * np.eye(len(coefs)), gradient)
            # Damp large Newton steps, which can overshoot when the classes are nearly separable.
            coefs += step / max(1.0, np.abs(step).max())
            if np.abs(step).max() < 1e-9:
                break
        _, *feature_weights = np.split(coefs, offsets[:-1])
        return cls(
            float(coefs[0]),
            {name: w.tolist() for name, w in zip(features, feature_weights)},
        )

    def chance(self, pattern: Sequence[int]) -> float:
        """Return the probability that an example with these feature levels is positive."""
        weight_sum = sum(
            weights[index] for weights, index in zip(self.weights.values(), pattern)
        )
        return float(_sigmoid(self.intercept + weight_sum))

    def score(self) -> Column:
        """Return :meth:`chance` as a Spark expression over the feature columns."""
        weight_exprs = [
            f"array({', '.join(f'{weight!r}D' for weight in weights)})[{feature}]"
            for feature, weights in self.weights.items()
        ]
        return expr(
            f"1 / (1 + exp(-({self.intercept!r}D + {' + '.join(weight_exprs)})))"
        )


def compute_metrics(
    predictions: Iterable[tuple[float, PatternCounts]],
) -> dict[str, float | None]:
    """Compute accuracy, precision and recall, treating a probability of 0.5 or more as positive."""
    tp = fp = fn = tn = 0
    for prob, (_, _, positives, negatives) in predictions:
        if prob >= 0.5:
            tp, fp = tp + positives, fp + negatives
        else:
            fn, tn = fn + positives, tn + negatives
    total = tp + fp + fn + tn
    ratios = {
        "accuracy": (tp + tn, total),
        "precision": (tp, tp + fp),
        "recall": (tp, tp + fn),
    }
    metrics = {
        name: numer / denom if denom else None
        for name, (numer, denom) in ratios.items()
    }
    return {"examples": total, **metrics}


@dataclass(frozen=True)
class CrossFittedScorecard:
    """One scorecard per fold, each trained on the other folds to prevent label leakage."""

    cards: list[Scorecard]

    @classmethod
    def fit(cls, features: Features, pattern_counts: Sequence[PatternCounts]) -> Self:
        """Train each fold's scorecard."""
        train_sets = [
            [counts for counts in pattern_counts if counts.fold != fold]
            for fold in range(NUM_FOLDS)
        ]
        return cls([Scorecard.fit(features, train_set) for train_set in train_sets])

    def score(self) -> Column:
        """Return the out-of-fold probability, using the scorecard for each row's ``fold``."""
        fold = col("fold")
        return coalesce(
            *[when(fold == n, card.score()) for n, card in enumerate(self.cards)]
        )

    def held_out_quality(
        self, pattern_counts: Sequence[PatternCounts]
    ) -> dict[str, float | None]:
        """Apply :func:`compute_metrics` to the pooled out-of-fold predictions."""
        return compute_metrics(
            (self.cards[counts.fold].chance(counts.pattern), counts)
            for counts in pattern_counts
        )

    def save(self, store: Store, name: str) -> None:
        """Save the weights so that later runs can score without retraining."""
        store.save_json(asdict(self), f"models/{name}")

    @classmethod
    def load(cls, store: Store, name: str) -> Self:
        """Load the model most recently saved under ``name``."""
        return cls(
            [Scorecard(**card) for card in store.load_json(f"models/{name}")["cards"]]
        )
