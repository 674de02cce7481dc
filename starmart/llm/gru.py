"""A byte-level bidirectional GRU that classifies every position.

Texts are split into windows, which are batched as the columns of a ``(step, window)`` matrix.
Gates and candidates use the softsign activation ``x / (1 + |x|)``, which numpy computes several
times faster than sigmoid or tanh. Short windows are right-padded with :data:`PADDING`, which closes
the update gate, so padding does not affect the hidden state in either direction.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from starmart.llm import ragged

PADDING = 256

_UPDATE, _RESET, _CANDIDATE = range(3)
_CLOSED_GATE_LOGIT = -1e9


def make_windows(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the text bytes as a padded ``(step, window)`` matrix, plus per-text window offsets."""
    data, offsets = ragged.to_bytes(texts)
    counts = -(-np.diff(offsets) // width)
    remaining_bytes = np.repeat(
        np.diff(offsets), counts
    ) - width * ragged.concat_ranges(0, counts)
    symbols = np.full((len(remaining_bytes), width), PADDING, np.int16)
    symbols[np.arange(width) < remaining_bytes[:, None]] = data
    return symbols.T, ragged.offsets_from_sizes(counts)


@dataclass(frozen=True)
class Network:
    """GRU weights. Axes, where present, are ordered as gate, direction, input, output."""

    embedding: np.ndarray
    recurrence: np.ndarray
    readout: np.ndarray
    bias: np.ndarray

    @classmethod
    def random(
        cls, n_classes: int, hidden_size: int, rng: np.random.Generator
    ) -> "Network":
        embedding = rng.normal(0, 0.3, (3, 2, PADDING + 1, hidden_size))
        embedding[_UPDATE] -= 1
        embedding[_UPDATE, :, PADDING] = _CLOSED_GATE_LOGIT
        recurrence = rng.normal(0, hidden_size**-0.5, (3, 2, hidden_size, hidden_size))
        readout = rng.normal(0, hidden_size**-0.5, (2, hidden_size, n_classes))
        weights = embedding, recurrence, readout, np.zeros(n_classes)
        return cls(*(array.astype(np.float32) for array in weights))

    @property
    def weights(self) -> tuple[np.ndarray, ...]:
        return self.embedding, self.recurrence, self.readout, self.bias

    def probabilities(self, symbols: np.ndarray) -> np.ndarray:
        """Return per-position class probabilities with shape ``(class, step, window)``."""
        return self._classify(self._run(_bidirectional_indices(symbols)))

    def gradients(
        self, symbols: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Backpropagate the mean cross-entropy of all positions through time."""
        inputs = _bidirectional_indices(symbols)
        activations = []
        states = self._run(inputs, activations)
        d_logits = self._classify(states)
        d_logits[labels, :, np.arange(len(labels))] -= 1
        d_logits *= (symbols != PADDING) / np.count_nonzero(symbols != PADDING)
        d_logits = np.stack([d_logits, d_logits[:, ::-1]]).transpose(0, 2, 3, 1).copy()

        d_outputs = d_logits @ self.readout[:, None].mT
        d_inputs = np.empty((3, *d_outputs.shape), states.dtype)
        d_recurrent = np.empty_like(d_inputs)
        d_state = np.zeros_like(states[:, 0])
        for step, (activation, recurrent) in reversed(list(enumerate(activations))):
            d_state += d_outputs[:, step]
            update, reset = 0.5 + 0.5 * activation[:_CANDIDATE]
            d_gates = np.square(1 - np.abs(activation))
            d_gates[_CANDIDATE] *= d_state * update
            d_gates[_RESET] *= 0.5 * d_gates[_CANDIDATE] * recurrent
            d_gates[_UPDATE] *= (
                0.5 * d_state * (activation[_CANDIDATE] - states[:, step])
            )
            d_inputs[:, :, step] = d_gates
            d_gates[_CANDIDATE] *= reset
            d_recurrent[:, :, step] = d_gates
            d_state = d_state * (1 - update) + (d_gates @ self.recurrence.mT).sum(
                axis=0
            )

        hidden_size = states.shape[-1]
        indices = (inputs[..., None] * hidden_size + np.arange(hidden_size)).ravel()
        d_embed = [
            np.bincount(indices, grad.ravel(), self.embedding[0].size)
            for grad in d_inputs
        ]
        return (
            np.reshape(d_embed, self.embedding.shape),
            states[:, :-1].reshape(2, -1, hidden_size).mT
            @ d_recurrent.reshape(3, 2, -1, hidden_size),
            states[:, 1:].reshape(2, -1, hidden_size).mT
            @ d_logits.reshape(2, -1, len(self.bias)),
            d_logits[0].sum(axis=(0, 1)),
        )

    def _run(self, inputs: np.ndarray, activations: list | None = None) -> np.ndarray:
        """Return hidden states as ``(direction, step, window, unit)``; step 0 is the zero state."""
        _, steps, n_windows = inputs.shape
        hidden_size = self.embedding.shape[-1]
        embedding = self.embedding.reshape(3, -1, hidden_size)
        states = np.zeros((2, steps + 1, n_windows, hidden_size), embedding.dtype)
        state = states[:, 0].copy()
        for step in range(steps):
            activation = embedding.take(inputs[:, step], axis=1)
            recurrent = state @ self.recurrence
            gates = activation[:_CANDIDATE]
            candidate = activation[_CANDIDATE]
            gates += recurrent[:_CANDIDATE]
            update, reset = 0.5 + 0.5 * _activate_in_place(gates)
            candidate += reset * recurrent[_CANDIDATE]
            state += update * (_activate_in_place(candidate) - state)
            states[:, step + 1] = state
            if activations is not None:
                activations.append((activation, recurrent[_CANDIDATE]))
        return states

    def _classify(self, states: np.ndarray) -> np.ndarray:
        _, steps, n_windows, hidden_size = states.shape
        directional_logits = self.readout.mT @ states.reshape(2, -1, hidden_size).mT
        forward, backward = directional_logits.reshape(2, -1, steps, n_windows)
        logits = forward[:, 1:] + backward[:, :0:-1] + self.bias[:, None, None]
        exp_logits = np.exp(logits - logits.max(axis=0))
        return exp_logits / exp_logits.sum(axis=0)


def train(
    symbols: np.ndarray,
    labels: np.ndarray,
    hidden_size: int,
    steps: int,
    batch_size: int = 64,
    learning_rate: float = 0.05,
    seed: int = 0,
) -> Network:
    """Train a network on labelled windows using Adam and class-balanced sampling."""
    rng = np.random.default_rng(seed)
    class_counts = np.bincount(labels)
    network = Network.random(len(class_counts), hidden_size, rng)
    sample_weights = 1 / class_counts[labels]
    batches = rng.choice(
        len(labels), (steps, batch_size), p=sample_weights / sample_weights.sum()
    )
    moments = [np.zeros((2, *weights.shape)) for weights in network.weights]
    for step, batch in enumerate(batches, 1):
        gradients = network.gradients(symbols[:, batch], labels[batch])
        grad_norm = np.sqrt(sum(np.square(gradient).sum() for gradient in gradients))
        lr = (
            learning_rate
            * (1 - (step - 1) / steps)
            * np.sqrt(1 - 0.99**step)
            / (1 - 0.9**step)
        )
        for weights, gradient, moment in zip(
            network.weights, gradients, moments, strict=True
        ):
            clipped, (first_moment, second_moment) = (
                gradient / max(1, grad_norm),
                moment,
            )
            first_moment += 0.1 * (clipped - first_moment)
            second_moment += 0.01 * (np.square(clipped) - second_moment)
            weights -= lr * first_moment / (np.sqrt(second_moment) + 1e-6)
    return network


def _bidirectional_indices(symbols: np.ndarray) -> np.ndarray:
    """Return embedding indices as ``(direction, step, window)``, the second direction reversed."""
    return np.stack([symbols, symbols[::-1] + PADDING + 1]).astype(np.intp, order="C")


def _activate_in_place(values: np.ndarray) -> np.ndarray:
    """Apply softsign in place, mapping ``values`` into (-1, 1)."""
    scale = np.abs(values)
    scale += 1
    values /= scale
    return values
