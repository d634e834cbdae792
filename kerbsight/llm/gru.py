"""A bidirectional GRU (Cho et al., 2014) for byte-level sequence labelling.

Inputs are symbol matrices of shape (time step, window), so each step is a few matrix operations over a batch of
windows. Gates use the hard sigmoid, which costs an eighth as much as the logistic sigmoid.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

# Padding symbol for short windows. It forces the update gate to zero, leaving the hidden state unchanged.
PADDING = 256

_UPDATE, _RESET, _CANDIDATE = range(3)
_DIRECTIONS = (slice(None), slice(None, None, -1))


def _softmax(logits: np.ndarray) -> np.ndarray:
    logits -= logits.max(1, keepdims=True)
    np.exp(logits, out=logits)
    logits /= logits.sum(1, keepdims=True)
    return logits


@dataclass(frozen=True)
class ByteGru:
    """GRU weights. Axis 0 is the direction, except in ``bias``. Axis 1 of ``inputs`` and ``recurrent`` is the gate."""

    inputs: np.ndarray
    recurrent: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def initial(cls, n_hidden: int, n_labels: int, rng: np.random.Generator) -> ByteGru:
        def normal(std: float, *shape: int) -> np.ndarray:
            return rng.normal(0, std, shape).astype(np.float32)

        inputs = normal(0.05, 2, 3, PADDING + 1, n_hidden)
        inputs[:, _UPDATE] += 0.3
        inputs[:, _RESET] += 0.5
        inputs[:, _UPDATE, PADDING] = -1e4
        std = n_hidden**-0.5
        return cls(
            inputs,
            normal(std / 2, 2, 3, n_hidden, n_hidden),
            normal(std, 2, n_labels, n_hidden),
            normal(0, n_labels),
        )

    @property
    def weights(self) -> list[np.ndarray]:
        return [self.inputs, self.recurrent, self.output, self.bias]

    def _run(
        self, direction: int, symbols: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the new hidden state, the gate activations and the candidate's recurrent projection at each step."""
        inputs = self.inputs[direction]
        recurrent = self.recurrent[direction]
        state = np.zeros((symbols.shape[1], recurrent.shape[-1]), recurrent.dtype)
        for step_symbols in symbols:
            gates = inputs.take(step_symbols, axis=1)
            recurrent_proj = state @ recurrent
            update, reset, candidate = gates
            gates[:_CANDIDATE] += recurrent_proj[:_CANDIDATE]
            gates[:_CANDIDATE].clip(0, 1, out=gates[:_CANDIDATE])
            candidate += reset * recurrent_proj[_CANDIDATE]
            np.tanh(candidate, out=candidate)
            state = state + update * (candidate - state)
            yield state, gates, recurrent_proj[_CANDIDATE]

    def probabilities(self, symbols: np.ndarray) -> np.ndarray:
        """Return probabilities of shape (time step, label, window), with zeros at padded positions."""
        logits = np.empty(
            (len(symbols), len(self.bias), symbols.shape[1]), self.bias.dtype
        )
        logits[:] = self.bias[:, None]
        for direction, order in enumerate(_DIRECTIONS):
            for step_logits, (state, _, _) in zip(
                logits[order], self._run(direction, symbols[order])
            ):
                step_logits += self.output[direction] @ state.T
        return np.multiply(_softmax(logits), (symbols != PADDING)[:, None], out=logits)

    def gradients(self, symbols: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Compute mean cross-entropy gradients by backpropagation through time. Each byte uses its window's label."""
        caches = [
            [
                np.stack(activations)
                for activations in zip(*self._run(direction, symbols[order]))
            ]
            for direction, order in enumerate(_DIRECTIONS)
        ]
        logits = self.bias[:, None] + sum(
            output @ cache[0][order].mT
            for output, cache, order in zip(self.output, caches, _DIRECTIONS)
        )
        d_logits, valid_mask = _softmax(logits), symbols != PADDING
        d_logits[:, labels, np.arange(len(labels))] -= 1
        d_logits *= valid_mask[:, None] / valid_mask.sum()
        direction_grads = [
            self._backward(
                direction, symbols[order], d_logits[order], *caches[direction]
            )
            for direction, order in enumerate(_DIRECTIONS)
        ]
        return [
            *(np.stack(grads) for grads in zip(*direction_grads)),
            d_logits.sum((0, 2)),
        ]

    def _backward(
        self,
        direction: int,
        symbols: np.ndarray,
        d_logits: np.ndarray,
        states: np.ndarray,
        gates: np.ndarray,
        candidate_proj: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        prev_states = np.concatenate([np.zeros_like(states[:1]), states[:-1]])
        update, reset, candidate = gates.swapaxes(0, 1)
        # Local derivatives of the hidden state with respect to each gate's input and recurrent projections.
        wrt_candidate = update * (1 - candidate * candidate)
        wrt_update = (candidate - prev_states) * ((update > 0) & (update < 1))
        wrt_reset = wrt_candidate * candidate_proj * ((reset > 0) & (reset < 1))
        d_gates = np.stack([wrt_update, wrt_reset, wrt_candidate], 1)
        d_recurrent_proj = np.stack([wrt_update, wrt_reset, wrt_candidate * reset], 1)

        d_from_output = d_logits.mT @ self.output[direction]
        d_state = np.zeros_like(states[0])
        for step in reversed(range(len(symbols))):
            d_state += d_from_output[step]
            d_gates[step] *= d_state
            d_recurrent_proj[step] *= d_state
            d_state = d_state * (1 - update[step]) + (
                d_recurrent_proj[step] @ self.recurrent[direction].mT
            ).sum(0)

        unit_grads = d_gates.transpose(1, 3, 0, 2).reshape(-1, symbols.size)
        d_inputs = np.array(
            [np.bincount(symbols.ravel(), grad, PADDING + 1) for grad in unit_grads],
            states.dtype,
        )
        return (
            d_inputs.reshape(3, -1, PADDING + 1).mT,
            (prev_states.mT[:, None] @ d_recurrent_proj).sum(0),
            (d_logits @ states).sum(0),
        )
