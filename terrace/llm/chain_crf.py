"""A binary linear-chain conditional random field (CRF) over concatenated sequences.

The score of a labelling is the sum of the feature weights of its positive tokens, plus ``coupling`` for each
adjacent pair of positive tokens. With two labels, this single parameter replaces the full transition matrix.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import cycle, islice
from typing import NamedTuple

import numpy as np

_MAX_SCORE = 30.0


class TokenBatch(NamedTuple):
    """A batch of concatenated token sequences."""

    features: (
        np.ndarray
    )  # Indices into the weights, with one row per feature type and one column per token.
    follows: np.ndarray  # Whether the previous token belongs to the same sequence.


@dataclass(frozen=True)
class ChainCrf:
    """The parameters of a binary linear-chain CRF."""

    weights: np.ndarray
    bias: float
    coupling: float

    def marginals(self, tokens: TokenBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the probability that each token, and each adjacent pair, is positive, using forward-backward."""
        scores = (
            sum(self.weights.take(row) for row in tokens.features).astype(float)
            + self.bias
        )
        emissions = np.exp(scores.clip(-_MAX_SCORE, _MAX_SCORE))
        transitions = np.where(tokens.follows, np.exp(self.coupling), 1.0)
        forward = _compute_forward_odds(emissions, transitions)
        backward = _compute_forward_odds(
            emissions[::-1], np.roll(transitions, -1)[::-1]
        )[::-1]
        odds = forward * backward / emissions
        pair_odds = forward[:-1] * transitions[1:] * backward[1:]
        return odds / (1 + odds), tokens.follows[1:] * pair_odds / (
            1 + forward[:-1] + backward[1:] + pair_odds
        )


def fit_chain_crf(
    batches: Sequence[tuple[TokenBatch, np.ndarray]],
    num_features: int,
    min_steps: int = 300,
    epochs: int = 3,
    learning_rate: float = 1.5,
    initial_accumulator: float = 100.0,
) -> ChainCrf:
    """Fit a CRF to batches of tokens and boolean labels by maximising the conditional likelihood with AdaGrad.

    The squared-gradient sums start at ``initial_accumulator``, so frequent features are learned before rare ones.
    """
    num_positive = sum(labels.sum() for _, labels in batches)
    num_tokens = sum(len(labels) for _, labels in batches)
    # The last two parameters are the bias and the coupling.
    parameters = np.zeros(num_features + 2, np.float32)
    grad_squares = np.full(num_features + 2, initial_accumulator, np.float32)
    parameters[-2] = np.log((num_positive + 1e-3) / (num_tokens - num_positive + 1))
    compacted = [
        _compact_features(tokens, num_features) + (labels,)
        for tokens, labels in batches
    ]
    for feature_ids, tokens, labels in islice(
        cycle(compacted), max(min_steps, epochs * len(batches))
    ):
        token_probs, pair_probs = ChainCrf(
            parameters[feature_ids], *parameters[-2:]
        ).marginals(tokens)
        errors = labels - token_probs
        coupling_grad = (
            labels[:-1] & labels[1:] & tokens.follows[1:]
        ).sum() - pair_probs.sum()
        grad = np.append(
            sum(np.bincount(row, errors, len(feature_ids)) for row in tokens.features),
            [errors.sum(), coupling_grad],
        )
        update_indices = np.append(feature_ids, [num_features, num_features + 1])
        grad_squares[update_indices] += grad**2
        parameters[update_indices] += (
            learning_rate * grad / np.sqrt(grad_squares[update_indices])
        )
    return ChainCrf(parameters[:-2], float(parameters[-2]), float(parameters[-1]))


def _compact_features(
    tokens: TokenBatch, num_features: int
) -> tuple[np.ndarray, TokenBatch]:
    """Return the batch's feature ids and the tokens reindexed against them, so a step updates only those weights."""
    is_present = np.zeros(num_features, bool)
    is_present[tokens.features] = True
    compact_ids = np.cumsum(is_present, dtype=np.int32) - 1
    return np.flatnonzero(is_present).astype(np.int32), TokenBatch(
        compact_ids[tokens.features], tokens.follows
    )


def _compute_forward_odds(emissions: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return the odds that each token is positive, given the tokens up to and including it.

    The recurrence is ``x[t] = emissions[t] * (transitions[t] * x[t-1] + 1) / (x[t-1] + 1)``.
    """
    return _solve_recurrence(
        emissions * transitions, emissions, np.ones(len(emissions))
    )


def _solve_recurrence(p: np.ndarray, q: np.ndarray, r: np.ndarray) -> np.ndarray:
    """Return every value of the recurrence ``x -> (p[t] * x + q[t]) / (r[t] * x + 1)``, starting from ``x = 0``.

    Two steps compose into one of the same form, so a prefix scan halves the sequence until one step is left.
    This takes O(n) work in O(log n) array operations, regardless of the individual sequence lengths.
    """
    if len(q) <= 1:
        return q
    even_len = len(q) // 2 * 2
    (p1, q1, r1), (p2, q2, r2) = (
        (p[part], q[part], r[part])
        for part in (slice(0, even_len, 2), slice(1, even_len, 2))
    )
    scale = 1 / (r2 * q1 + 1)
    values = np.empty(len(q))
    values[0] = q[0]
    values[1::2] = _solve_recurrence(
        (p2 * p1 + q2 * r1) * scale, (p2 * q1 + q2) * scale, (r2 * p1 + r1) * scale
    )
    previous = values[1:-1:2]
    values[2::2] = (p[2::2] * previous + q[2::2]) / (r[2::2] * previous + 1)
    return values
