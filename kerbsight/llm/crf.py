"""A linear-chain conditional random field with two labels (Lafferty, McCallum and Pereira, 2001).

Each input sequence is a matrix with one row of bit-packed binary features per position.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from kerbsight.llm.descent import adam

Example = tuple[np.ndarray, np.ndarray]

_TRAINING_BATCH_SIZE = 64
_TRAINING_LENGTH = 48
_ROWS_PER_CHUNK = 4096


def _unpack_features(sequence: np.ndarray) -> np.ndarray:
    return np.unpackbits(sequence.view(np.uint8), axis=1, bitorder="little")


@dataclass(frozen=True)
class LinearChainCrf:
    """``weights`` give the emission score for label True; ``transitions[a, b]`` scores label ``b`` following ``a``."""

    weights: np.ndarray
    transitions: np.ndarray

    def decode(self, sequence: np.ndarray) -> list[bool]:
        """Return the most likely label sequence using Viterbi decoding. Ties resolve to True."""
        if not len(sequence):
            return []
        scores = []
        for start in range(0, len(sequence), _ROWS_PER_CHUNK):
            scores += (
                _unpack_features(sequence[start : start + _ROWS_PER_CHUNK])
                @ self.weights
            ).tolist()
        (trans_00, trans_01), (trans_10, trans_11) = self.transitions.tolist()
        best_0, best_1, backpointers = 0.0, scores[0], []
        for score in scores[1:]:
            backpointers.append(
                (
                    best_1 + trans_10 >= best_0 + trans_00,
                    best_1 + trans_11 >= best_0 + trans_01,
                )
            )
            best_0, best_1 = (
                max(best_0 + trans_00, best_1 + trans_10),
                max(best_0 + trans_01, best_1 + trans_11) + score,
            )
        labels = [best_1 >= best_0]
        for prev_labels in reversed(backpointers):
            labels.append(prev_labels[labels[-1]])
        return labels[::-1]

    def gradients(self, examples: Sequence[Example]) -> tuple[np.ndarray, np.ndarray]:
        """Compute negative log-likelihood gradients (expected minus observed counts) by batched forward-backward."""
        lengths = np.array([len(labels) for _, labels in examples])
        mask = np.arange(lengths.max()) < lengths[:, None]
        features = _unpack_features(
            np.concatenate([sequence for sequence, _ in examples])
        ).astype(float)
        observed = np.zeros((*mask.shape, 2))
        observed[mask] = np.eye(2)[
            np.concatenate([labels for _, labels in examples]).astype(int)
        ]
        emissions = np.ones_like(observed)
        exp_transitions = np.exp(self.transitions)
        emissions[mask, 1] = np.exp(features @ self.weights)

        forward = emissions.copy()
        backward = np.ones_like(emissions)
        for t in range(1, lengths.max()):
            forward[:, t] *= (
                forward[:, t - 1] / forward[:, t - 1].sum(1, keepdims=True)
            ) @ exp_transitions
        for t in range(lengths.max() - 1, 0, -1):
            message = (emissions[:, t] * backward[:, t]) @ exp_transitions.T
            backward[:, t - 1] = np.where(
                mask[:, t, None], message / message.sum(1, keepdims=True), 1
            )

        unary = (forward * backward)[mask]
        pair_mask = mask[:, 1:]
        pairwise = (
            forward[:, :-1][pair_mask][:, :, None]
            * exp_transitions
            * (emissions * backward)[:, 1:][pair_mask][:, None, :]
        )
        expected_transitions = (pairwise / pairwise.sum((1, 2), keepdims=True)).sum(0)
        return (
            (unary[:, 1] / unary.sum(1) - observed[mask, 1]) @ features,
            expected_transitions
            - observed[:, :-1][pair_mask].T @ observed[:, 1:][pair_mask],
        )


def fit(
    examples: Sequence[Example],
    prior: np.ndarray,
    steps: int = 250,
    l2_penalty: float = 0.002,
) -> LinearChainCrf:
    """Fit by MAP estimation with a Gaussian prior centred on ``prior``. Long sequences are split into chunks."""
    model = LinearChainCrf(prior.astype(float), np.zeros((2, 2)))
    chunks = [
        (
            sequence[start : start + _TRAINING_LENGTH],
            labels[start : start + _TRAINING_LENGTH],
        )
        for sequence, labels in examples
        for start in range(0, len(labels), _TRAINING_LENGTH)
    ]
    rng = np.random.default_rng(0)

    def compute_gradients() -> list[np.ndarray]:
        batch_indices = rng.integers(len(chunks), size=_TRAINING_BATCH_SIZE)
        weight_grad, transition_grad = model.gradients(
            [chunks[i] for i in batch_indices]
        )
        return [
            weight_grad / _TRAINING_BATCH_SIZE + l2_penalty * (model.weights - prior),
            transition_grad / _TRAINING_BATCH_SIZE + l2_penalty * model.transitions,
        ]

    if chunks:
        adam([model.weights, model.transitions], compute_gradients, steps, rate=0.2)
    return model
