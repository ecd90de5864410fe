"""A small bidirectional gated recurrent unit (GRU) network that classifies each byte of a window."""

from dataclasses import dataclass
from typing import Self

import numpy as np

PADDING = 256


@dataclass(frozen=True)
class ByteGru:
    """A byte-level bidirectional GRU.

    The first axis of each weight tensor is the direction. Gates are ordered update, reset,
    candidate. Input windows are byte values of shape (step, window), padded with `PADDING`.
    """

    inputs: np.ndarray
    recurrent: np.ndarray
    outputs: np.ndarray
    bias: np.ndarray

    @classmethod
    def random(
        cls, hidden_size: int, num_classes: int, rng: np.random.Generator
    ) -> Self:
        """Create a randomly initialized network with `hidden_size` units per direction."""
        shapes = [
            (2, 3, PADDING + 1, hidden_size),
            (2, 3, hidden_size, hidden_size),
            (2, hidden_size, num_classes),
        ]
        scales = [0.1, hidden_size**-0.5, hidden_size**-0.5]
        weights = [
            rng.normal(0, *init_args).astype(np.float32)
            for init_args in zip(scales, shapes)
        ]
        # Bias the update gates towards 0 so the state spans several words from the start of training.
        weights[0][:, 0] -= 1
        return cls(*weights, np.zeros(num_classes, np.float32))

    @property
    def weights(self) -> list[np.ndarray]:
        """All weights, in the same order as `gradients`."""
        return [self.inputs, self.recurrent, self.outputs, self.bias]

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return class probabilities of shape (step, class, window), with 0 at padded positions."""
        forward = self._states(0, windows)
        backward = self._states(1, windows[::-1])
        return self._classify(forward[1:], backward[:0:-1], windows)

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Compute gradients of the mean per-byte cross-entropy by backpropagation through time."""
        sequences = [windows, windows[::-1]]
        gate_caches: list[list] = [[], []]
        states = [
            self._states(direction, sequences[direction], gate_caches[direction])
            for direction in (0, 1)
        ]
        d_logits = (
            self._classify(states[0][1:], states[1][:0:-1], windows)
            .transpose(0, 2, 1)
            .copy()
        )
        valid_mask = windows != PADDING
        d_logits[:, np.arange(len(labels)), labels] -= valid_mask
        d_logits /= int(valid_mask.sum())
        grads_by_direction = [
            self._backpropagate(
                direction,
                sequences[direction],
                states[direction],
                gate_caches[direction],
                d_seq_logits,
            )
            for direction, d_seq_logits in enumerate([d_logits, d_logits[::-1]])
        ]
        return [*map(np.stack, zip(*grads_by_direction)), d_logits.sum(axis=(0, 1))]

    def _states(
        self, direction: int, windows: np.ndarray, gate_cache: list | None = None
    ) -> np.ndarray:
        """Return the initial and per-step hidden states, saving gates to `gate_cache` if given."""
        inputs = self.inputs[direction]
        recurrent = self.recurrent[direction]
        states = np.empty(
            (len(windows) + 1, windows.shape[1], inputs.shape[-1]), inputs.dtype
        )
        states[0] = 0
        for step, symbols in enumerate(windows):
            state = states[step]
            gates = inputs.take(symbols, axis=1)
            hidden_proj = state @ recurrent
            sigmoid_gates, candidate = gates[:2], gates[2]
            sigmoid_gates += hidden_proj[:2]
            # Compute sigmoid(2x) as (tanh(x) + 1) / 2.
            np.tanh(sigmoid_gates, out=sigmoid_gates)
            sigmoid_gates *= 0.5
            sigmoid_gates += 0.5
            candidate += gates[1] * hidden_proj[2]
            np.tanh(candidate, out=candidate)
            delta = candidate - state
            delta *= gates[0]
            np.add(state, delta, out=states[step + 1])
            if gate_cache is not None:
                gate_cache.append((*gates, hidden_proj[2]))
        return states

    def _classify(
        self, forward: np.ndarray, backward: np.ndarray, windows: np.ndarray
    ) -> np.ndarray:
        scores = self.outputs[0].T @ forward.transpose(0, 2, 1)
        scores += self.outputs[1].T @ backward.transpose(0, 2, 1)
        scores += self.bias[:, None]
        scores -= scores.max(axis=1, keepdims=True)
        np.exp(scores, out=scores)
        scores *= (windows != PADDING)[:, None] / scores.sum(axis=1, keepdims=True)
        return scores

    def _backpropagate(
        self,
        direction: int,
        windows: np.ndarray,
        states: np.ndarray,
        gate_cache: list,
        d_logits: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Compute the gradients of one direction's input, recurrent and output weights."""
        hidden_size = states.shape[-1]
        d_output = d_logits @ self.outputs[direction].T
        recurrent_t = self.recurrent[direction].transpose(0, 2, 1).copy()
        d_input, d_hidden_proj = np.empty((2, 3, *states[1:].shape), states.dtype)
        d_state = np.zeros_like(states[0])
        for step in reversed(range(len(windows))):
            update, reset, candidate, hidden_proj = gate_cache[step]
            d_state += d_output[step]
            d_candidate = d_state * update * (1 - candidate * candidate)
            d_input[0, step] = (
                d_state * (candidate - states[step]) * 2 * update * (1 - update)
            )
            d_input[1, step] = d_candidate * hidden_proj * 2 * reset * (1 - reset)
            d_input[2, step] = d_candidate
            d_hidden_proj[:2, step] = d_input[:2, step]
            d_hidden_proj[2, step] = d_candidate * reset
            d_state = d_state * (1 - update) + (
                d_hidden_proj[:, step] @ recurrent_t
            ).sum(axis=0)
        flat_idx = (
            windows.reshape(-1, 1).astype(np.intp) * hidden_size
            + np.arange(hidden_size)
        ).ravel()
        d_embeddings = [
            np.bincount(flat_idx, d_gate.ravel(), (PADDING + 1) * hidden_size)
            for d_gate in d_input
        ]
        return (
            np.reshape(d_embeddings, (3, -1, hidden_size)),
            states[:-1].reshape(-1, hidden_size).T
            @ d_hidden_proj.reshape(3, -1, hidden_size),
            states[1:].reshape(-1, hidden_size).T
            @ d_logits.reshape(-1, d_logits.shape[-1]),
        )


def train_gru(
    windows: np.ndarray,
    labels: np.ndarray,
    num_classes: int,
    hidden_size: int,
    steps: int,
    seed: int,
    batch_size: int = 96,
    learning_rate: float = 0.04,
) -> ByteGru:
    """Train a network with Adam, decaying the learning rate linearly to 0."""
    rng = np.random.default_rng(seed)
    network = ByteGru.random(hidden_size, num_classes, rng)
    moments = [np.zeros((2, *weight.shape)) for weight in network.weights]
    for step in range(1, steps + 1):
        batch_idx = rng.integers(len(labels), size=batch_size)
        gradients = network.gradients(windows[:, batch_idx], labels[batch_idx])
        step_size = (
            learning_rate
            * (1 - (step - 1) / steps)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for weight, gradient, (first_moment, second_moment) in zip(
            network.weights, gradients, moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient * gradient - second_moment)
            weight -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return network
