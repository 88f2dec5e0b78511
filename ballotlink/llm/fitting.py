"""Bounded sampling of training data, and convex solvers shared by the models."""

from collections import deque
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from ballotlink.llm.tasks import sanitize_text
from ballotlink.sources.folders import materialize


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, label_col: str, max_examples: int
) -> DataFrame:
    """Sample up to ``max_examples`` documents by hash, returning ``text`` and a boolean ``label``.

    Null labels and labels with no matching document are ignored. Texts are deduplicated so that a
    large group of duplicates cannot bias a model. A text with conflicting labels is positive.
    """
    valid_labels = (
        labels.select("doc_id", (col(label_col).cast("int") != 0).alias("label"))
        .filter("doc_id IS NOT NULL AND label IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id", "semi")
    )
    sampled_labels = valid_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    texts = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    deduplicated = texts.groupBy(sanitize_text("text").alias("text")).agg(
        F.max("label").alias("label")
    )
    return materialize(deduplicated)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


def minimize(
    loss_fn: Callable[[np.ndarray], tuple[float, np.ndarray]],
    initial_weights: np.ndarray,
    l1_penalty: np.ndarray | float = 0.0,
    max_steps: int = 150,
) -> np.ndarray:
    """Return the weights that minimise a smooth convex loss plus ``l1_penalty * abs(weights)``.

    ``loss_fn`` returns the loss and its gradient. Uses orthant-wise L-BFGS (OWL-QN; Andrew and Gao,
    ICML 2007), which reduces to plain L-BFGS for weights without an L1 penalty.
    """
    is_penalised = np.broadcast_to(l1_penalty, initial_weights.shape) > 0
    weights, (loss, gradient) = initial_weights, loss_fn(initial_weights)
    loss += np.sum(l1_penalty * abs(weights))
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=10)
    for _ in range(max_steps):
        gradient_at_zero = np.sign(gradient) * np.maximum(abs(gradient) - l1_penalty, 0)
        pseudo_gradient = np.where(
            weights == 0, gradient_at_zero, gradient + l1_penalty * np.sign(weights)
        )
        direction = -_inverse_hessian_times(pseudo_gradient, history)
        direction[
            is_penalised & (weights == 0) & (direction * pseudo_gradient >= 0)
        ] = 0
        orthant = np.where(weights == 0, -np.sign(pseudo_gradient), np.sign(weights))
        for n_backtracks in range(30):
            trial_weights = weights + direction / 2**n_backtracks
            trial_weights[is_penalised & (np.sign(trial_weights) != orthant)] = 0
            trial_loss, trial_gradient = loss_fn(trial_weights)
            trial_loss += np.sum(l1_penalty * abs(trial_weights))
            if trial_loss < loss + 1e-4 * min(
                0, pseudo_gradient @ (trial_weights - weights)
            ):
                break
        else:
            return weights
        if loss - trial_loss < 1e-6 * max(1, abs(loss)):
            return trial_weights
        if (trial_weights - weights) @ (trial_gradient - gradient) > 0:
            history.append((trial_weights - weights, trial_gradient - gradient))
        weights = trial_weights
        loss = trial_loss
        gradient = trial_gradient
    return weights


def _inverse_hessian_times(vector: np.ndarray, history: deque) -> np.ndarray:
    """Apply the L-BFGS two-loop recursion over the recent weight and gradient deltas."""
    if not history:
        return vector / max(1, np.linalg.norm(vector))
    alphas = []
    for step, grad_delta in reversed(history):
        alphas.append(step @ vector / (step @ grad_delta))
        vector = vector - alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    vector = vector * (step @ grad_delta / (grad_delta @ grad_delta))
    for (step, grad_delta), alpha in zip(history, reversed(alphas)):
        vector = vector + step * (alpha - grad_delta @ vector / (step @ grad_delta))
    return vector
