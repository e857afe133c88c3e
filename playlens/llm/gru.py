"""A bidirectional GRU (Cho et al., 2014) that labels every byte in a window of text."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

# Right-pads short windows. UTF-8 never uses this byte, and its weights are fixed at 0, so a zero state stays zero.
PAD = 0xFF


class ByteTagger(NamedTuple):
    """Model weights. Gates are ordered (update, reset, candidate) and directions (forward, backward)."""

    inputs: np.ndarray  # (gate, direction * 256 + byte, unit)
    recurrent: np.ndarray  # (gate, direction, unit, unit)
    outputs: np.ndarray  # (direction, label, unit)
    bias: np.ndarray  # (label,)

    @classmethod
    def untrained(
        cls, num_labels: int, units: int, rng: np.random.Generator
    ) -> ByteTagger:
        inputs = rng.normal(0, 0.1, (3, 512, units))
        # Bias the update gate towards the previous state to retain longer-range context.
        inputs[0] += 1.5
        inputs[:, PAD::256] = 0
        recurrent = rng.normal(0, 0.5 / np.sqrt(units), (3, 2, units, units))
        outputs = rng.normal(0, 1 / np.sqrt(units), (2, num_labels, units))
        return cls(
            *(
                weights.astype(np.float32)
                for weights in (inputs, recurrent, outputs, np.zeros(num_labels))
            )
        )

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Map bytes of shape (position, window) to probabilities of shape (label, position, window), 0 at padding."""
        return self._softmax(self._states(_bidirectional_indices(windows))) * (
            windows != PAD
        )

    def gradients(
        self, windows: np.ndarray, labels: np.ndarray
    ) -> tuple[float, Sequence[np.ndarray]]:
        """Return the mean per-byte cross-entropy loss and its gradients, using backpropagation through time."""
        input_ids = _bidirectional_indices(windows)
        cache = []
        states = self._states(input_ids, cache)
        probs = self._softmax(states)
        one_hot = labels == np.arange(len(self.bias))[:, None, None]
        loss_weights = (windows != PAD).astype(probs.dtype) / max(
            int((windows != PAD).sum()), 1
        )
        loss = -float(
            (np.log((probs * one_hot).sum(axis=0) + 1e-30) * loss_weights).sum()
        )

        grad_logits = (probs - one_hot) * loss_weights
        grad_by_direction = np.stack([grad_logits, grad_logits[:, ::-1]]).reshape(
            2, len(grad_logits), -1
        )
        grad_outputs = grad_by_direction @ states.reshape(2, -1, states.shape[-1])
        grad_states = (grad_by_direction.transpose(0, 2, 1) @ self.outputs).reshape(
            states.shape
        )

        grad_gates = np.empty((len(windows), 3, *states[:, 0].shape), states.dtype)
        grad_recurrent = np.zeros_like(self.recurrent)
        grad_next = 0
        for step, (prev_state, (update, reset), hidden_proj, candidate) in reversed(
            list(enumerate(cache))
        ):
            grad_hidden = grad_states[:, step] + grad_next
            grad_step_gates = grad_gates[step]
            grad_step_gates[2] = grad_hidden * (1 - update) * (1 - candidate**2)
            grad_step_gates[1] = grad_step_gates[2] * hidden_proj * reset * (1 - reset)
            grad_step_gates[0] = (
                grad_hidden * (prev_state - candidate) * update * (1 - update)
            )
            grad_hidden_proj = grad_step_gates.copy()
            grad_hidden_proj[2] *= reset
            grad_recurrent += prev_state.swapaxes(-1, -2) @ grad_hidden_proj
            grad_next = grad_hidden * update + (
                grad_hidden_proj @ self.recurrent.swapaxes(-1, -2)
            ).sum(axis=0)

        grad_inputs = np.zeros_like(self.inputs)
        for gate, unit in np.ndindex(3, states.shape[-1]):
            grad_inputs[gate, :, unit] = np.bincount(
                input_ids.ravel(), grad_gates[:, gate, ..., unit].ravel(), 512
            )
        grad_inputs[:, PAD::256] = 0
        return loss, (
            grad_inputs,
            grad_recurrent,
            grad_outputs,
            grad_logits.sum(axis=(1, 2)),
        )

    def _states(self, input_ids: np.ndarray, cache: list | None = None) -> np.ndarray:
        """Return hidden states of shape (direction, step, window, unit). ``cache`` collects activations for backprop."""
        steps, _, batch_size = input_ids.shape
        states = np.empty(
            (2, steps, batch_size, self.inputs.shape[-1]), self.inputs.dtype
        )
        state = np.zeros_like(states[:, 0])
        for step in range(steps):
            gates = self.inputs.take(input_ids[step], axis=1)
            hidden_proj = state @ self.recurrent
            gates[:2] += hidden_proj[:2]
            update, reset = _sigmoid(gates[:2])
            gates[2] += reset * hidden_proj[2]
            candidate = _tanh(gates[2])
            if cache is not None:
                cache.append((state, (update, reset), hidden_proj[2], candidate))
            states[:, step] = state = candidate + update * (state - candidate)
        return states

    def _softmax(self, states: np.ndarray) -> np.ndarray:
        _, steps, batch_size, units = states.shape
        forward, backward = (
            self.outputs @ states.reshape(2, -1, units).swapaxes(1, 2)
        ).reshape(2, -1, steps, batch_size)
        logits = forward + backward[:, ::-1] + self.bias[:, None, None]
        logits -= logits.max(axis=0)
        np.exp(logits, out=logits)
        return logits / logits.sum(axis=0)


def _bidirectional_indices(windows: np.ndarray) -> np.ndarray:
    """Return the row indices into the input weights for each step and direction."""
    byte_ids = windows.astype(np.intp, order="C")
    return np.stack([byte_ids, byte_ids[::-1] + 256], axis=1)


def _sigmoid(values: np.ndarray, slope: float = 1.0, scale: float = 1.0) -> np.ndarray:
    """Apply the logistic function in place."""
    values *= -slope
    with np.errstate(over="ignore"):
        np.exp(values, out=values)
    values += 1
    return np.divide(scale, values, out=values)


def _tanh(values: np.ndarray) -> np.ndarray:
    """Apply tanh in place using ``np.exp``, which is twice as fast as ``np.tanh``."""
    return np.subtract(_sigmoid(values, 2.0, 2.0), 1, out=values)
