"""A gated recurrent layer in numpy, forwards and backwards, and the Adam optimiser."""

from __future__ import annotations

import numpy as np

Params = dict[str, np.ndarray]


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def gru_forward(inputs: np.ndarray, state: np.ndarray, recurrent: np.ndarray, trace: list | None = None) -> np.ndarray:
    """States after each step. ``inputs`` (steps, rows, 3 * width) holds the update, reset and candidate inputs.

    ``trace`` collects what ``gru_backward`` needs.
    """
    steps, rows, _ = inputs.shape
    width = len(recurrent)
    states = np.empty((steps, rows, width), np.float32)
    for t in range(steps):
        own = state @ recurrent
        gates = sigmoid(inputs[t, :, : 2 * width] + own[:, : 2 * width])
        update, reset = gates[:, :width], gates[:, width:]
        candidate = np.tanh(inputs[t, :, 2 * width :] + reset * own[:, 2 * width :])
        if trace is not None:
            trace.append((state, update, reset, candidate, own[:, 2 * width :]))
        state = candidate + update * (state - candidate)
        states[t] = state
    return states


def gru_backward(gradient: np.ndarray, recurrent: np.ndarray, trace: list) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the inputs and of the recurrent weights, from those of the states."""
    steps, rows, width = gradient.shape
    to_inputs = np.empty((steps, rows, 3 * width), np.float32)
    to_recurrent = np.zeros_like(recurrent)
    later = np.zeros((rows, width), np.float32)
    for t in reversed(range(steps)):
        state, update, reset, candidate, own = trace[t]
        now = later + gradient[t]
        into = now * (1 - update) * (1 - candidate * candidate)
        to_inputs[t, :, :width] = now * (state - candidate) * update * (1 - update)
        to_inputs[t, :, width : 2 * width] = into * own * reset * (1 - reset)
        to_inputs[t, :, 2 * width :] = into
        to_own = to_inputs[t].copy()
        to_own[:, 2 * width :] *= reset
        to_recurrent += state.T @ to_own
        later = now * update + to_own @ recurrent.T
    return to_inputs, to_recurrent


def add_rows(table: np.ndarray, at: np.ndarray, rows: np.ndarray) -> None:
    """table[at] += rows, where places can repeat."""
    order = np.argsort(at, kind="stable")
    ordered = at[order]
    firsts = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])) if len(at) else order
    if len(at):
        table[ordered[firsts]] += np.add.reduceat(rows[order], firsts, axis=0)


class Adam:
    """Adam with gradients cut to a norm of 1."""

    def __init__(self, params: Params, rate: float):
        self.params, self.rate, self.step = params, rate, 0
        self.mean = {k: np.zeros_like(v) for k, v in params.items()}
        self.square = {k: np.zeros_like(v) for k, v in params.items()}

    def update(self, gradients: Params) -> None:
        self.step += 1
        norm = np.sqrt(sum(float((g * g).sum()) for g in gradients.values()))
        scale = np.float32(1 / max(1.0, norm))
        rate = np.float32(self.rate * np.sqrt(1 - 0.999**self.step) / (1 - 0.9**self.step))
        for k, g in gradients.items():
            g = g * scale
            self.mean[k] += np.float32(0.1) * (g - self.mean[k])
            self.square[k] += np.float32(0.001) * (g * g - self.square[k])
            self.params[k] -= rate * self.mean[k] / (np.sqrt(self.square[k]) + np.float32(1e-7))
