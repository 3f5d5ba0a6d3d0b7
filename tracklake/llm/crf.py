"""A binary linear-chain conditional random field (CRF), vectorised over batches of sequences."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from tracklake.llm import ragged
from tracklake.llm.training import minimise_with_adam, sigmoid

# Keeps both label probabilities nonzero at every position, so that no message underflows to zero.
_MAX_LOG_ODDS = 25.0

_LINKS_AT_ONCE = 1 << 14


@dataclass(frozen=True)
class LinearChainCRF:
    """A linear-chain CRF with labels 0 and 1.

    The emission score for label 1 is ``features @ weights``, and the transition score from label
    ``i`` to label ``j`` is ``transitions[i, j]``.
    """

    weights: np.ndarray
    transitions: np.ndarray

    def marginals(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 at each position, given its whole sequence."""
        return self.smooth(features @ self.weights, offsets)

    def smooth(self, scores: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Convert emission ``scores`` to marginals in place, one block at a time.

        A sequence that crosses a block boundary passes one message across it in each direction.
        """
        steps = np.exp(self.transitions)
        uniform = np.ones(2)
        starts = range(0, len(scores), _LINKS_AT_ONCE)

        def get_block(start: int) -> tuple[np.ndarray, np.ndarray]:
            block_scores = scores[start : start + _LINKS_AT_ONCE]
            return _emissions(block_scores), np.clip(
                offsets - start, 0, len(block_scores)
            )

        forward_init = {0: uniform}
        backward_init = uniform
        for start, next_start in pairwise(starts):
            last_message = _forward_messages(
                *get_block(start), steps, forward_init[start]
            )[:, -1]
            forward_init[next_start] = (
                uniform if next_start in offsets else last_message @ steps
            )
        for start in reversed(starts):
            emissions, block_offsets = get_block(start)
            forward = _forward_messages(
                emissions, block_offsets, steps, forward_init[start]
            )
            backward = _backward_messages(
                emissions, block_offsets, steps, backward_init
            )
            beliefs = forward * backward / emissions
            scores[start : start + _LINKS_AT_ONCE] = beliefs[1] / beliefs.sum(0)
            backward_init = uniform if start in offsets else steps @ backward[:, 0]
        return scores

    def forward_backward(
        self, features: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the marginals and the expected transition counts summed over all sequences."""
        emissions = _emissions(features @ self.weights)
        steps = np.exp(self.transitions)
        forward = _forward_messages(emissions, offsets, steps)
        backward = _backward_messages(emissions, offsets, steps)
        beliefs = forward * backward / emissions
        non_first = np.flatnonzero(ragged.places(offsets))
        pair_beliefs = (
            forward[:, None, non_first - 1]
            * steps[:, :, None]
            * backward[None, :, non_first]
        )
        return beliefs[1] / beliefs.sum(0), (
            pair_beliefs / pair_beliefs.sum((0, 1))
        ).sum(2)


def fit_crf(
    features: np.ndarray, labels: np.ndarray, offsets: np.ndarray, penalty: float = 1e-3
) -> LinearChainCRF:
    """Fit a CRF by maximising the per-position conditional log-likelihood with an L2 ``penalty``."""
    model = LinearChainCRF(np.zeros(features.shape[1]), np.zeros((2, 2)))

    def compute_gradients(sequence_ids: np.ndarray) -> list[np.ndarray]:
        positions, batch_offsets = ragged.gather_indices(offsets, sequence_ids)
        inputs = features[positions].astype(np.float64)
        targets = labels[positions]
        marginals, expected = model.forward_backward(inputs, batch_offsets)
        non_first = np.flatnonzero(ragged.places(batch_offsets))
        observed = np.bincount(
            2 * targets[non_first - 1] + targets[non_first], minlength=4
        ).reshape(2, 2)
        n_positions = max(len(positions), 1)
        return [
            (marginals - targets) @ inputs / n_positions + penalty * model.weights,
            (expected - observed) / n_positions + penalty * model.transitions,
        ]

    parameters = [model.weights, model.transitions]
    minimise_with_adam(
        parameters,
        compute_gradients,
        len(offsets) - 1,
        steps=300,
        batch_size=256,
        rate=0.1,
    )
    return model


def _emissions(scores: np.ndarray) -> np.ndarray:
    positive_prob = sigmoid(np.clip(scores, -_MAX_LOG_ODDS, _MAX_LOG_ODDS))
    return np.stack([1 - positive_prob, positive_prob])


def _backward_messages(
    emissions: np.ndarray,
    offsets: np.ndarray,
    steps: np.ndarray,
    initial: np.ndarray | float = 1.0,
) -> np.ndarray:
    return _forward_messages(
        emissions[:, ::-1], offsets[-1] - offsets[::-1], steps.T, initial
    )[:, ::-1]


def _forward_messages(
    emissions: np.ndarray,
    offsets: np.ndarray,
    steps: np.ndarray,
    initial: np.ndarray | float = 1.0,
) -> np.ndarray:
    """Return the label distribution at each position, given the sequence up to that position.

    ``steps`` holds the transition potentials, and ``initial`` is the message into the first position.
    This is a prefix scan over 2 x 2 matrix products. Each pass doubles the span the products cover,
    so a sequence of a million positions takes twenty passes.
    """
    positions = ragged.places(offsets)
    products = np.where(positions > 0, steps[:, :, None], 1.0) * emissions
    products[:, :, 0] *= initial
    stride, active = 1, np.flatnonzero(positions)
    while len(active):
        left = products.take(active - stride, axis=2)
        right = products.take(active, axis=2)
        combined = left[:, :1] * right[:1] + left[:, 1:] * right[1:]
        products[:, :, active] = combined / combined.sum((0, 1))
        stride *= 2
        active = active[positions[active] >= stride]
    return products[0] / products[0].sum(0)
