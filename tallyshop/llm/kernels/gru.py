"""A bidirectional GRU (Cho et al., 2014) that labels every byte of a text.

Texts are split into fixed-length windows, which are processed in batches. A ``symbols`` array has
shape (positions, windows).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from tallyshop.llm.kernels.adam import Adam
from tallyshop.llm.kernels.ragged import RaggedArray

WINDOW = 64
INFERENCE_BATCH_SIZE = 1024
TRAINING_BATCH_SIZE = 64
LEARNING_RATE = 0.03
MAX_GRADIENT_NORM = 1.0
# Pads the last window of a text. Its input weights stay zero, so a zero hidden state is unchanged.
PAD = 256


def _softsign_inplace(values: np.ndarray) -> None:
    """Apply softsign in place, mapping values to (-1, 1) with only basic arithmetic.

    On some processors, tanh would take longer than the rest of the network combined.
    """
    scale = np.abs(values)
    scale += 1
    values /= scale


def _softsign_derivative(activations: np.ndarray) -> np.ndarray:
    """Compute the softsign derivative from the activations produced by ``_softsign_inplace``."""
    return np.square(1 - np.abs(activations))


@dataclass(frozen=True)
class _GRULayer:
    """A unidirectional GRU layer.

    Axis 0 of the input and recurrent weights is: reset gate, update gate, candidate state.
    """

    inputs: np.ndarray
    recurrent: np.ndarray
    outputs: np.ndarray

    @classmethod
    def random(
        cls, hidden_size: int, num_classes: int, rng: np.random.Generator
    ) -> _GRULayer:
        shapes = (
            (3, PAD + 1, hidden_size),
            (3, hidden_size, hidden_size),
            (num_classes, hidden_size),
        )
        layer = cls(*(rng.normal(0, 0.1, shape).astype(np.float32) for shape in shapes))
        # Stagger the update gate biases so that units start with a range of memory timescales.
        layer.inputs[1] -= np.linspace(0, 1.5, hidden_size)
        layer.inputs[:, PAD] = 0
        return layer

    def states(self, symbols: np.ndarray, tape: list | None = None) -> np.ndarray:
        """Return the initial zero state and the state after each position. ``tape`` records the gates."""
        seq_len, batch_size = symbols.shape
        states = np.empty(
            (seq_len + 1, batch_size, self.inputs.shape[2]), self.inputs.dtype
        )
        states[0] = 0
        for position, (prev_state, next_state) in enumerate(zip(states, states[1:])):
            gates = self.inputs.take(symbols[position], axis=1)
            hidden_proj = prev_state @ self.recurrent
            reset_and_update, (reset, update, candidate) = gates[:2], gates
            reset_and_update += hidden_proj[:2]
            _softsign_inplace(reset_and_update)
            reset_and_update += 1
            reset_and_update *= 0.5
            candidate += reset * hidden_proj[2]
            _softsign_inplace(candidate)
            np.subtract(candidate, prev_state, out=next_state)
            next_state *= update
            next_state += prev_state
            if tape is not None:
                tape.append((reset, update, candidate, hidden_proj[2]))
        return states

    def logits(self, states: np.ndarray) -> np.ndarray:
        """Return this direction's logits with shape (positions, classes, windows)."""
        return self.outputs @ states[1:].mT

    def gradients(
        self,
        symbols: np.ndarray,
        states: np.ndarray,
        tape: list,
        grad_logits: np.ndarray,
    ) -> list[np.ndarray]:
        """Backpropagate through time. ``grad_x`` is the loss gradient with respect to ``x``."""
        hidden_size = states.shape[2]
        grad_states = grad_logits.mT @ self.outputs
        grad_state = 0
        grad_gates, grad_hidden_proj = np.empty(
            (2, 3, *grad_states.shape), states.dtype
        )
        for position in reversed(range(len(symbols))):
            reset, update, candidate, hidden_proj = tape[position]
            grad_state = grad_state + grad_states[position]
            grad_delta = grad_state * update
            grad_candidate = grad_delta * _softsign_derivative(candidate)
            grad_update = (
                grad_state
                * (candidate - states[position])
                * _softsign_derivative(2 * update - 1)
                / 2
            )
            grad_reset = (
                grad_candidate * hidden_proj * _softsign_derivative(2 * reset - 1) / 2
            )
            grad_gates[:, position] = grad_reset, grad_update, grad_candidate
            grad_hidden_proj[:, position] = (
                grad_reset,
                grad_update,
                grad_candidate * reset,
            )
            grad_state = (
                grad_state
                - grad_delta
                + (grad_hidden_proj[:, position] @ self.recurrent.mT).sum(0)
            )
        grad_inputs = np.zeros_like(self.inputs)
        flat_indices = (
            hidden_size * symbols[:, :, None] + np.arange(hidden_size)
        ).ravel()
        for grad_input, grad_gate in zip(grad_inputs, grad_gates):
            np.add.at(grad_input.reshape(-1), flat_indices, grad_gate.ravel())
        grad_inputs[:, PAD] = 0
        return [
            grad_inputs,
            (states[:-1].mT @ grad_hidden_proj).sum(1),
            (grad_logits @ states[1:]).sum(0),
        ]


@dataclass(frozen=True)
class ByteTagger:
    """Forward and backward GRU layers whose logits are summed at every position."""

    forward: _GRULayer
    backward: _GRULayer

    @classmethod
    def random(
        cls, hidden_size: int, num_classes: int, rng: np.random.Generator
    ) -> ByteTagger:
        """Create an untrained network with ``hidden_size`` units in each direction."""
        return cls(*(_GRULayer.random(hidden_size, num_classes, rng) for _ in range(2)))

    @property
    def parameters(self) -> list[np.ndarray]:
        """All weight arrays, in the same order as ``gradients``."""
        return [*vars(self.forward).values(), *vars(self.backward).values()]

    def _softmax(
        self, symbols: np.ndarray, fwd_states: np.ndarray, bwd_states: np.ndarray
    ) -> np.ndarray:
        logits = (
            self.forward.logits(fwd_states) + self.backward.logits(bwd_states)[::-1]
        )
        exp_logits = np.exp(logits - logits.max(1, keepdims=True))
        return exp_logits * ((symbols != PAD) / exp_logits.sum(1))[:, None]

    def probabilities(self, symbols: np.ndarray) -> np.ndarray:
        """Return probabilities with shape (positions, classes, windows), all zero on padding."""
        fwd_states = self.forward.states(symbols)
        bwd_states = self.backward.states(symbols[::-1])
        return self._softmax(symbols, fwd_states, bwd_states)

    def gradients(self, symbols: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Compute gradients of the mean cross-entropy, giving each byte its window's label."""
        fwd_tape = []
        bwd_tape = []
        is_byte = symbols != PAD
        fwd_states = self.forward.states(symbols, fwd_tape)
        bwd_states = self.backward.states(symbols[::-1], bwd_tape)
        grad_logits = self._softmax(symbols, fwd_states, bwd_states)
        grad_logits[:, labels, np.arange(len(labels))] -= is_byte
        grad_logits /= is_byte.sum()
        return [
            *self.forward.gradients(symbols, fwd_states, fwd_tape, grad_logits),
            *self.backward.gradients(
                symbols[::-1], bwd_states, bwd_tape, grad_logits[::-1]
            ),
        ]

    def fit(
        self,
        texts: RaggedArray,
        labels: np.ndarray,
        steps: int,
        rng: np.random.Generator,
    ) -> None:
        """Train on random windows with class-balanced sampling. Texts must be non-empty."""
        sample_weights = 1 / np.bincount(labels)[labels]
        padded = np.append(texts.values, np.int16(PAD))
        optimiser = Adam(self.parameters)
        for step in range(steps):
            rows = rng.choice(
                len(texts), TRAINING_BATCH_SIZE, p=sample_weights / sample_weights.sum()
            )
            window_starts = rng.integers(np.maximum(texts.sizes[rows] - WINDOW, 0) + 1)
            positions = texts.offsets[rows] + window_starts + np.arange(WINDOW)[:, None]
            symbols = padded[
                np.where(positions < texts.offsets[rows + 1], positions, -1)
            ]
            gradients = self.gradients(symbols, labels[rows])
            norm = np.sqrt(sum(np.square(grad).sum() for grad in gradients))
            clipped = [grad / max(1, norm / MAX_GRADIENT_NORM) for grad in gradients]
            optimiser.step(clipped, LEARNING_RATE * min(1, 2 - 2 * step / steps))

    def _read_all(self, texts: RaggedArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the symbols and probabilities of all windows in bounded batches."""
        pad_positions = np.repeat(texts.offsets[1:], -texts.sizes % WINDOW)
        windows = np.insert(texts.values.astype(np.int16), pad_positions, PAD).reshape(
            -1, WINDOW
        )
        for batch in np.array_split(windows, len(windows) // INFERENCE_BATCH_SIZE + 1):
            symbols = batch.T.astype(np.intp, order="C")
            yield symbols, self.probabilities(symbols)

    def labels(self, texts: RaggedArray) -> RaggedArray:
        """Predict the most likely class for every byte."""
        batch_labels = [
            probs.argmax(1).T[symbols.T != PAD]
            for symbols, probs in self._read_all(texts)
        ]
        return texts.holding(np.concatenate(batch_labels))

    def pooled(self, texts: RaggedArray) -> np.ndarray:
        """Mean-pool the byte probabilities into an array with shape (texts, classes)."""
        window_sums = np.hstack([probs.sum(0) for _, probs in self._read_all(texts)])
        window_counts = -(-texts.sizes // WINDOW)
        sums = np.array(
            [
                RaggedArray.from_sizes(row, window_counts).sums(np.float64)
                for row in window_sums
            ]
        )
        return np.minimum(sums / np.maximum(texts.sizes, 1), 1).T
