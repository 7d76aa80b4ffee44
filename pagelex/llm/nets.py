"""Small recurrent networks in numpy.

A cell runs over ``inputs`` of shape (steps, rows, gates), which are already
projected to its gates, and returns its state after each step. ``backward``
takes the gradient of those states and returns that of the inputs, adding up
the gradient of the recurrent weights. Rows are independent sequences.
"""

from __future__ import annotations

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Gru:
    """Gated recurrent unit; the gates are update, reset and candidate."""

    gates = 3

    def forward(self, inputs: np.ndarray, weights: np.ndarray, keep: bool = False) -> np.ndarray:
        size = len(weights)
        state = np.zeros((inputs.shape[1], size), inputs.dtype)
        states = np.empty((*inputs.shape[:2], size), inputs.dtype)
        self.kept, self.inputs, self.weights = [], inputs, weights
        for t, x in enumerate(inputs):
            own = state @ weights
            gate = sigmoid(x[:, :2 * size] + own[:, :2 * size])
            update, reset = gate[:, :size], gate[:, size:]
            new = np.tanh(x[:, 2 * size:] + reset * own[:, 2 * size:])
            if keep:
                self.kept.append((state, update, reset, new, own[:, 2 * size:]))
            state = new + update * (state - new)
            states[t] = state
        return states

    def backward(self, gradient: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        inputs, weights = np.empty_like(self.inputs), np.zeros_like(self.weights)
        later = np.zeros_like(gradient[0])
        for t in reversed(range(len(gradient))):
            before, update, reset, new, own = self.kept[t]
            d = gradient[t] + later
            raw = d * (1 - update) * (1 - new * new)
            gates = np.concatenate((d * (before - new) * update * (1 - update), raw * own * reset * (1 - reset), raw), 1)
            inputs[t] = gates
            gates = np.concatenate((gates[:, :-raw.shape[1]], raw * reset), 1)
            weights += before.T @ gates
            later = d * update + gates @ self.weights.T
        return inputs, weights


class Lstm:
    """Long short-term memory; the gates are input, forget, output and candidate."""

    gates = 4

    def forward(self, inputs: np.ndarray, weights: np.ndarray, keep: bool = False) -> np.ndarray:
        size = len(weights)
        state, memory = np.zeros((2, inputs.shape[1], size), inputs.dtype)
        states = np.empty((*inputs.shape[:2], size), inputs.dtype)
        self.kept, self.inputs, self.weights = [], inputs, weights
        for t, x in enumerate(inputs):
            own = x + state @ weights
            gate, new = sigmoid(own[:, :3 * size]), np.tanh(own[:, 3 * size:])
            take, hold, show = gate[:, :size], gate[:, size:2 * size], gate[:, 2 * size:]
            now = hold * memory + take * new
            shown = np.tanh(now)
            if keep:
                self.kept.append((state, memory, take, hold, show, new, shown))
            state, memory = show * shown, now
            states[t] = state
        return states

    def backward(self, gradient: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        inputs, weights = np.empty_like(self.inputs), np.zeros_like(self.weights)
        later, memory = np.zeros((2, *gradient[0].shape), gradient.dtype)
        for t in reversed(range(len(gradient))):
            before, held, take, hold, show, new, shown = self.kept[t]
            d = gradient[t] + later
            memory = memory + d * show * (1 - shown * shown)
            gates = np.concatenate((memory * new * take * (1 - take), memory * held * hold * (1 - hold),
                                    d * shown * show * (1 - show), memory * take * (1 - new * new)), 1)
            inputs[t] = gates
            weights += before.T @ gates
            later, memory = gates @ self.weights.T, memory * hold
        return inputs, weights


class Adam:
    """Adam steps on a dictionary of arrays, changed in place."""

    def __init__(self, weights: dict[str, np.ndarray], rate: float):
        self.weights, self.rate, self.steps = weights, rate, 0
        self.mean = {k: np.zeros_like(v) for k, v in weights.items()}
        self.square = {k: np.zeros_like(v) for k, v in weights.items()}

    def step(self, gradients: dict[str, np.ndarray]) -> None:
        self.steps += 1
        rate = self.rate * np.sqrt(1 - 0.999**self.steps) / (1 - 0.9**self.steps)
        for k, g in gradients.items():
            self.mean[k] += 0.1 * (g - self.mean[k])
            self.square[k] += 0.001 * (g * g - self.square[k])
            self.weights[k] -= (rate * self.mean[k] / (np.sqrt(self.square[k]) + 1e-7)).astype(self.weights[k].dtype)
