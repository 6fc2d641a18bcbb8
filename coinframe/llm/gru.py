"""A small bidirectional gated recurrent network over bytes, in numpy.

Each byte of a short sequence gets a distribution over labels. The network
reads the sequence in both directions; training goes back through all steps.
"""

from __future__ import annotations

import numpy as np

HIDDEN = 16


def new_network(labels: int, seed: int = 1, hidden: int = HIDDEN) -> dict[str, np.ndarray]:
    """Weights of both directions (``f``, ``b``) and of the output layer."""
    rng = np.random.default_rng(seed)
    net = {"out_bias": np.zeros(labels)}
    for side in "fb":
        net |= {f"{side}_in": rng.normal(0, 0.3, (256, 3 * hidden)), f"{side}_rec": rng.normal(0, hidden ** -0.5, (hidden, 3 * hidden)),
                f"{side}_bias": np.zeros(3 * hidden), f"{side}_out": rng.normal(0, 0.1, (hidden, labels))}
    return {k: v.astype(np.float32) for k, v in net.items()}


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _forward(net: dict, side: str, steps: np.ndarray, keep: bool) -> tuple[np.ndarray, list]:
    """States after each step (time, batch, hidden) and what going back needs."""
    recurrent, h = net[f"{side}_rec"], net[f"{side}_rec"].shape[0]
    inputs = net[f"{side}_in"] + net[f"{side}_bias"]
    state = np.zeros((steps.shape[1], h), dtype=inputs.dtype)
    states, saved = np.empty((len(steps), *state.shape), dtype=inputs.dtype), []
    for t, byte in enumerate(steps):
        x, u = inputs[byte], state @ recurrent
        gates = _sigmoid(x[:, :2 * h] + u[:, :2 * h])
        update, reset = gates[:, :h], gates[:, h:]
        new = np.tanh(x[:, 2 * h:] + reset * u[:, 2 * h:])
        if keep:
            saved.append((state, update, reset, new, u[:, 2 * h:]))
        state = new + update * (state - new)
        states[t] = state
    return states, saved


def _backward(net: dict, side: str, steps: np.ndarray, saved: list, from_out: np.ndarray, grads: dict) -> None:
    recurrent, h = net[f"{side}_rec"], net[f"{side}_rec"].shape[0]
    d_state = np.zeros_like(from_out[0])
    for t in range(len(steps) - 1, -1, -1):
        before, update, reset, new, u_new = saved[t]
        d = d_state + from_out[t]
        d_new = d * (1 - update) * (1 - new * new)
        d_update = d * (before - new) * update * (1 - update)
        d_reset = d_new * u_new * reset * (1 - reset)
        d_x = np.concatenate([d_update, d_reset, d_new], axis=1)
        d_u = np.concatenate([d_update, d_reset, d_new * reset], axis=1)
        np.add.at(grads[f"{side}_in"], steps[t], d_x)
        grads[f"{side}_bias"] += d_x.sum(axis=0)
        grads[f"{side}_rec"] += before.T @ d_u
        d_state = d * update + d_u @ recurrent.T


def _reversed_index(lengths: np.ndarray, steps: int) -> np.ndarray:
    """For each position of a padded sequence, its position when read backwards (padding stays)."""
    t = np.arange(steps)[:, None]
    return np.where(t < lengths, lengths - 1 - t, t)


def label_positions(net: dict, steps: np.ndarray, lengths: np.ndarray, keep: bool = False):
    """Log-probabilities (time, batch, label) of every position of padded byte sequences (time, batch)."""
    back = _reversed_index(lengths, len(steps))
    column = np.arange(steps.shape[1])
    forward, saved_f = _forward(net, "f", steps, keep)
    backward, saved_b = _forward(net, "b", steps[back, column], keep)
    scores = forward @ net["f_out"] + backward[back, column] @ net["b_out"] + net["out_bias"]
    scores -= scores.max(axis=-1, keepdims=True)
    scores -= np.log(np.exp(scores).sum(axis=-1, keepdims=True))
    return (scores, forward, backward, saved_f, saved_b, back, column) if keep else scores


def loss_and_gradients(net: dict, steps: np.ndarray, lengths: np.ndarray, labels: np.ndarray) -> tuple[float, dict]:
    """Mean cross-entropy over all positions, and its gradient for every weight."""
    scores, forward, backward, saved_f, saved_b, back, column = label_positions(net, steps, lengths, keep=True)
    inside = np.arange(len(steps))[:, None] < lengths
    total = inside.sum()
    d = np.exp(scores)
    d[:, column, labels] -= 1
    d *= (inside / total)[..., None]
    d = d.astype(scores.dtype)
    grads = {k: np.zeros_like(v) for k, v in net.items()}
    turned = backward[back, column]
    grads["out_bias"] += d.sum(axis=(0, 1))
    grads["f_out"] += np.einsum("tbh,tbl->hl", forward, d)
    grads["b_out"] += np.einsum("tbh,tbl->hl", turned, d)
    _backward(net, "f", steps, saved_f, d @ net["f_out"].T, grads)
    _backward(net, "b", steps[back, column], saved_b, (d @ net["b_out"].T)[back, column], grads)
    return float(-(scores[:, column, labels] * inside).sum() / total), grads


def train(steps: np.ndarray, lengths: np.ndarray, labels: np.ndarray, classes: int, rounds: int = 800, batch: int = 256, rate: float = 0.01, seed: int = 1) -> dict:
    """Fit a network to labelled sequences with Adam; the same input gives the same weights."""
    rng = np.random.default_rng(seed)
    net = new_network(classes, seed)
    mean, square = ({k: np.zeros_like(v) for k, v in net.items()} for _ in range(2))
    for step in range(1, rounds + 1):
        at = rng.integers(0, len(labels), batch)
        longest = max(1, int(lengths[at].max()))
        _, grads = loss_and_gradients(net, steps[:longest, at], lengths[at], labels[at])
        pace = rate * min(1.0, 2 * (1 - step / (rounds + 1)))
        for k, g in grads.items():
            mean[k] += 0.1 * (g - mean[k])
            square[k] += 0.01 * (g * g - square[k])
            net[k] -= (pace * (mean[k] / (1 - 0.9 ** step)) / (np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-6)).astype(np.float32)
    return net
