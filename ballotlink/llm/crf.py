"""A linear-chain conditional random field (CRF) with binary labels.

The score of a label sequence is the sum of its emission scores, which are linear in the features
of the positions labelled 1, and the transition scores between adjacent labels (Lafferty, McCallum
and Pereira, ICML 2001).
"""

from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np

from ballotlink.llm.fitting import minimize


@dataclass(frozen=True)
class LinearChainCrf:
    """A CRF with feature ``weights`` for label 1 and ``transitions[a, b]`` from label a to b."""

    weights: np.ndarray
    transitions: np.ndarray

    def decode(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Viterbi-decode each sequence delimited by ``offsets``. Ties resolve to label 1."""
        (trans_00, trans_01), (trans_10, trans_11) = self.transitions.tolist()
        emissions = (features @ self.weights).tolist()
        labels = [False] * len(emissions)
        for start, stop in pairwise(offsets.tolist()):
            if start == stop:
                continue
            score_0 = 0.0
            score_1 = emissions[start]
            backpointers = []
            for emission in emissions[start + 1 : stop]:
                scores_to_0 = score_0 + trans_00, score_1 + trans_10
                scores_to_1 = score_0 + trans_01, score_1 + trans_11
                backpointers.append(
                    (scores_to_0[1] >= scores_to_0[0], scores_to_1[1] >= scores_to_1[0])
                )
                score_0 = max(scores_to_0)
                score_1 = max(scores_to_1) + emission
            labels[stop - 1] = score_1 >= score_0
            for position in range(stop - 1, start, -1):
                labels[position - 1] = backpointers.pop()[labels[position]]
        return np.array(labels, bool)

    def log_loss(
        self, features: np.ndarray, labels: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Return the negative log-likelihood and its gradient for equal-length labelled sequences.

        ``features`` has axes (position, sequence, feature) and ``labels`` has (position, sequence).
        """
        emissions = (features @ self.weights)[..., None] * [0, 1]
        forward = emissions.copy()
        backward = np.zeros_like(emissions)
        log_potentials = self.transitions + emissions[1:, :, None, :]
        for t in range(len(log_potentials)):
            forward[t + 1] = np.logaddexp.reduce(
                forward[t, :, :, None] + log_potentials[t], axis=1
            )
        for t in reversed(range(len(log_potentials))):
            backward[t] = np.logaddexp.reduce(
                backward[t + 1, :, None] + log_potentials[t], axis=2
            )
        log_partition = np.logaddexp.reduce(forward[-1], axis=1)
        forward -= log_partition[:, None]
        positive_marginals = np.exp(forward[..., 1] + backward[..., 1])
        transition_marginals = np.exp(
            forward[:-1, ..., None] + log_potentials + backward[1:, :, None]
        )
        transition_counts = np.bincount(
            (2 * labels[:-1] + labels[1:]).ravel(), minlength=4
        )
        score = (
            emissions[..., 1][labels].sum()
            + transition_counts @ self.transitions.ravel()
        )
        gradient = (
            np.tensordot(positive_marginals - labels, features, 2),
            transition_marginals.sum(axis=(0, 1)).ravel() - transition_counts,
        )
        return log_partition.sum() - score, np.concatenate(gradient)

    def fitted(
        self, features: np.ndarray, labels: np.ndarray, prior_strength: float
    ) -> Self:
        """Return the MAP fit to labelled sequences under a Gaussian prior centred on this model."""
        prior = np.append(self.weights, self.transitions)

        def build_model(parameters: np.ndarray) -> Self:
            return type(self)(parameters[:-4], parameters[-4:].reshape(2, 2))

        def loss(parameters: np.ndarray) -> tuple[float, np.ndarray]:
            value, gradient = build_model(parameters).log_loss(features, labels)
            delta = parameters - prior
            return (
                value + prior_strength / 2 * delta @ delta,
                gradient + prior_strength * delta,
            )

        return build_model(minimize(loss, prior, max_steps=60))
