"""Linear-chain conditional random fields with two labels, for many sequences at once.

The score of a labelling is the sum of weights . features over the places labelled 1, plus a weight for
each pair of neighbouring labels. Sequences lie one behind the other; `first` says where each begins.
With two labels a message is one number, the odds of label 1 against label 0.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

LIMIT = 30.0


def steps(first: np.ndarray) -> list[np.ndarray]:
    """The places that are n-th in their sequence, for n = 0, 1, ..., each in the same order of sequences."""
    sizes = np.diff(first)
    order = np.argsort(-sizes, kind="stable")
    begins, sizes = first[:-1][order], sizes[order]
    longest = int(sizes[0]) if len(sizes) else 0
    open_at = np.searchsorted(-sizes, -np.arange(longest), "left")
    return [begins[:count] + n for n, count in enumerate(open_at.tolist())]


def odds(scores: np.ndarray, pairs: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward and backward odds of label 1 at every place; their product is the odds of the marginal."""
    own = np.exp(np.clip(scores, -LIMIT, LIMIT))
    (a00, a01), (a10, a11) = np.exp(pairs).astype(own.dtype)
    forward, backward = own.copy(), np.ones_like(own)
    places = steps(first)
    for at in places[1:]:
        before = forward[at - 1]
        forward[at] *= (a01 + before * a11) / (a00 + before * a10)
    for at in reversed(places[1:]):
        after = own[at] * backward[at]
        backward[at - 1] = (a10 + after * a11) / (a00 + after * a01)
    return forward, backward


def marginals(scores: np.ndarray, pairs: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Probability of label 1 at every place."""
    forward, backward = odds(scores, pairs, first)
    both = forward * backward
    return both / (1 + both)


@dataclass
class Chain:
    """A trained field: weights of the features, and of the label pairs (row: label before, column: label after)."""

    weights: np.ndarray
    pairs: np.ndarray

    def marginals(self, features: np.ndarray, first: np.ndarray) -> np.ndarray:
        return marginals(features @ self.weights, self.pairs, first)


def fit_chain(features: np.ndarray, labels: np.ndarray, first: np.ndarray, rounds: int = 150, penalty: float = 1e-4) -> Chain:
    """The field that makes the labels likeliest, by gradient steps whose size adapts to each weight (Adam)."""
    size = features.shape[1]
    theta, mean, spread = np.zeros(size + 4), np.zeros(size + 4), np.zeros(size + 4)
    inner = np.ones(len(labels), bool)
    inner[first[:-1][np.diff(first) > 0]] = False
    after = np.flatnonzero(inner)
    given = np.bincount(2 * labels[after - 1] + labels[after], minlength=4)
    wanted = np.r_[features.T @ labels, given]
    for n in range(1, rounds + 1):
        pairs = theta[size:].reshape(2, 2)
        scores = features @ theta[:size]
        forward, backward = odds(scores, pairs, first)
        both = forward * backward
        own = np.exp(np.clip(scores[after], -LIMIT, LIMIT)) * backward[after]
        weights = np.exp(pairs)
        joint = np.stack([np.full(len(after), weights[0, 0]), own * weights[0, 1], forward[after - 1] * weights[1, 0], forward[after - 1] * own * weights[1, 1]])
        expected = np.r_[features.T @ (both / (1 + both)), (joint / joint.sum(axis=0)).sum(axis=1)]
        slope = (expected - wanted) / max(1, len(labels)) + penalty * theta
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        theta -= 0.1 * (mean / (1 - 0.9**n)) / (np.sqrt(spread / (1 - 0.99**n)) + 1e-8)
    return Chain(theta[:size], theta[size:].reshape(2, 2))


def fit_logistic(features: np.ndarray, labels: np.ndarray, rounds: int = 25, penalty: float = 1.0) -> np.ndarray:
    """Weights of a logistic regression by Newton's method; the first feature is the constant 1."""
    weights = np.zeros(features.shape[1])
    ridge = np.diag(np.r_[1e-6, np.full(features.shape[1] - 1, penalty)])
    for _ in range(rounds):
        chance = logistic(features @ weights)
        slope = features.T @ (chance - labels) + ridge @ weights
        curve = (features * (chance * (1 - chance))[:, None]).T @ features + ridge
        weights -= np.linalg.solve(curve, slope)
    return weights


def logistic(scores: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(scores, -LIMIT, LIMIT)))
