"""Linear-chain conditional random field (CRF) that tags each token as inside or outside a span.

A tag sequence's score is the sum of its inside tokens' feature weights, plus one transition weight
per pair of adjacent inside tokens. With only two tags, other transition weights would be redundant.
Sequences are processed in batches, concatenated and delimited by ``offsets``.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np

MAX_LOG_ODDS = 30.0
TOKENS_PER_BATCH = 1 << 17
# Step size multipliers for when a weight's gradient changes sign, is zero, or keeps its sign.
RPROP_STEP_FACTORS = np.array([0.5, 1.0, 1.2], np.float32)


class Posterior(NamedTuple):
    """Per-token marginal probabilities.

    ``inside`` is the probability that the token is inside a span, and ``continued`` that both it
    and the previous token are. Summed over a sequence, ``log_partition`` is the negative log
    probability that no token is inside.
    """

    inside: np.ndarray
    continued: np.ndarray
    log_partition: np.ndarray


@dataclass(frozen=True)
class ChainCRF:
    weights: np.ndarray
    bias: float
    transition: float

    def posterior(
        self,
        features: np.ndarray,
        offsets: np.ndarray,
        token_idx: np.ndarray | slice = slice(None),
    ) -> Posterior:
        """Compute marginals for the tokens whose feature ids are ``features[:, token_idx]``."""
        scores = sum((self.weights[row] for row in features), np.float64(self.bias))[
            token_idx
        ]
        marginals = np.empty((len(Posterior._fields), len(scores)))
        batch_starts = np.flatnonzero(
            np.diff(offsets[:-1] // TOKENS_PER_BATCH, prepend=-1)
        )
        for start, end in pairwise([*batch_starts, len(offsets) - 1]):
            batch = slice(offsets[start], offsets[end])
            batch_offsets = offsets[start : end + 1] - offsets[start]
            marginals[:, batch] = forward_backward(
                scores[batch], self.transition, batch_offsets
            )
        return Posterior(*marginals)


def fit_crf(
    features: np.ndarray,
    token_idx: np.ndarray,
    tags: np.ndarray,
    offsets: np.ndarray,
    n_features: int,
    l2: float = 0.3,
    n_steps: int = 40,
) -> ChainCRF:
    """Maximise the L2-regularised likelihood of ``tags`` with resilient backpropagation (Rprop).

    Column ``token_idx[i]`` of ``features`` holds the feature ids of token ``i``.
    """
    parameters = np.zeros(n_features + 2, np.float32)
    parameters[-2] = math.log((tags.sum() + 1e-6) / (len(tags) - tags.sum() + 1))
    has_prev = _has_predecessor(offsets)
    n_transitions = np.count_nonzero(tags[1:] & tags[:-1] & has_prev[1:])
    step_sizes = np.full_like(parameters, 0.2)
    prev_sign = np.zeros(len(parameters), np.int8)

    def build_model() -> ChainCRF:
        return ChainCRF(parameters[:-2], float(parameters[-2]), float(parameters[-1]))

    def compute_gradient() -> np.ndarray:
        posterior = build_model().posterior(features, offsets, token_idx)
        residuals = np.bincount(token_idx, posterior.inside - tags, features.shape[1])
        gradient = l2 * parameters
        for row in features:
            np.add.at(gradient, row, residuals.astype(np.float32))
        gradient[-2] = residuals.sum()
        gradient[-1] += posterior.continued.sum() - n_transitions
        return gradient

    for _ in range(n_steps if tags.any() else 0):
        gradient_sign = np.sign(compute_gradient()).astype(np.int8)
        sign_product = gradient_sign * prev_sign
        step_sizes = np.minimum(step_sizes * RPROP_STEP_FACTORS[sign_product + 1], 1)
        prev_sign = np.where(sign_product < 0, 0, gradient_sign)
        parameters -= step_sizes * prev_sign
    return build_model()


def forward_backward(
    scores: np.ndarray, transition: float, offsets: np.ndarray
) -> Posterior:
    """Compute exact marginals from each token's score for the inside tag."""
    emission = np.exp(np.clip(scores, -MAX_LOG_ODDS, MAX_LOG_ODDS))
    coupling = np.where(_has_predecessor(offsets), math.exp(transition), 1.0)
    forward = _compute_forward_odds(emission, coupling)
    backward = _compute_forward_odds(emission[::-1], np.roll(coupling, -1)[::-1])[::-1]
    odds = forward * backward / emission
    inside_prob = odds / (1 + odds)
    prev_odds = np.roll(forward, 1) * coupling * _has_predecessor(offsets)
    return Posterior(
        inside_prob, inside_prob * prev_odds / (1 + prev_odds), np.log1p(forward)
    )


def _has_predecessor(offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the tokens that are not the first in their sequence."""
    has_prev = np.ones(offsets[-1] + 1, bool)
    has_prev[offsets] = False
    return has_prev[:-1]


def _compute_forward_odds(emission: np.ndarray, coupling: np.ndarray) -> np.ndarray:
    """Evaluate ``odds = emission * (1 + coupling * odds) / (1 + odds)``, starting from 0.

    This is a blocked prefix scan in which each step is a 2 x 2 matrix. The matrix product of each
    block of tokens gives the odds at every block's start, and the recurrence is then run within
    each block. Both passes are vectorised across blocks.
    """
    n_tokens = len(emission)
    block_size = math.isqrt(n_tokens) // 4 + 1
    emission, coupling = (
        np.pad(values, (0, -n_tokens % block_size), constant_values=1)
        .reshape(-1, block_size)
        .T.copy()
        for values in (emission, coupling)
    )
    inside, outside = np.eye(2)[:, :, None] * np.ones(emission.shape[1])
    for emission_t, coupling_t in zip(emission, coupling):
        total = inside + outside
        scale = total.sum(axis=0)
        inside = (outside + coupling_t * inside) * (emission_t / scale)
        outside = total / scale
    start_odds = [0.0]
    for a, b, c, d in zip(*inside.tolist(), *outside.tolist()):
        start_odds.append((a * start_odds[-1] + b) / (c * start_odds[-1] + d))
    odds = np.array(start_odds[:-1])
    for emission_t, coupling_t in zip(emission, coupling):
        emission_t *= (1 + coupling_t * odds) / (1 + odds)
        odds = emission_t
    return emission.T.ravel()[:n_tokens]
