"""A small convolutional network over bytes, in numpy, with its training.

A text is read in overlapping chunks. Learned filters slide over the bytes of each
chunk and the largest answer of each filter is kept. The mean and the largest of
these over all chunks of the text give one probability.
"""

from __future__ import annotations

import numpy as np

CHUNK = 256  # bytes
STEP = 240  # from one chunk to the next, so that no filter misses the border between two
WIDTH = 8  # bytes that a filter sees at once
STRIDE = 2
BYTE_SIZE = 8  # numbers that stand for a byte
FILTERS = 32


def new_network(seed: int = 7) -> dict[str, np.ndarray]:
    rng = np.random.default_rng(seed)
    return {k: v.astype(np.float32) for k, v in {
        "bytes": rng.normal(0, 1, (257, BYTE_SIZE)),  # the last one stands for the end of the text
        "filters": rng.normal(0, (WIDTH * BYTE_SIZE) ** -0.5, (WIDTH * BYTE_SIZE, FILTERS)),
        "offsets": np.zeros(FILTERS),
        "weights": np.zeros(2 * FILTERS),
        "start": np.zeros(1),
    }.items()}


def chunks_of(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start of every chunk and the text it belongs to; a text has one at least."""
    count = np.maximum(-(-(np.diff(offsets) - (CHUNK - STEP)) // STEP), 1)
    text = np.repeat(np.arange(len(count)), count)
    return offsets[text] + (np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)) * STEP, text


def chunk_bytes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The bytes of each chunk, one row each; 256 behind the end of its text."""
    at = start[:, None] + np.arange(CHUNK)
    padded = np.append(data, 0).astype(np.int16)
    return np.where(at < end[:, None], padded[np.minimum(at, len(data))], 256)


def windows(net: dict, chunks: np.ndarray) -> np.ndarray:
    """What each position of a filter sees: (chunk, position, numbers)."""
    seen = net["bytes"][chunks].reshape(len(chunks), -1)
    view = np.lib.stride_tricks.sliding_window_view(seen, WIDTH * BYTE_SIZE, axis=1)
    return view[:, ::STRIDE * BYTE_SIZE]


def answers(net: dict, chunks: np.ndarray) -> np.ndarray:
    """Largest answer of each filter in each chunk."""
    seen = windows(net, chunks)
    found = np.ascontiguousarray(seen).reshape(-1, WIDTH * BYTE_SIZE) @ net["filters"]
    return np.maximum(found.reshape(len(chunks), -1, FILTERS).max(axis=1) + net["offsets"], 0)


def pooled(found: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Mean and largest answer over the chunks of each text, which begin at ``first``."""
    count = np.diff(np.append(first, len(found)))[:, None]
    return np.concatenate([np.add.reduceat(found, first) / count, np.maximum.reduceat(found, first)], axis=1)


def probabilities(net: dict, features: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-(features @ net["weights"] + net["start"][0]).astype(np.float64)))


def loss_and_gradients(net: dict, chunks: np.ndarray, first: np.ndarray, target: np.ndarray, weight: np.ndarray) -> tuple[float, dict]:
    """Weighted cross entropy of the texts whose chunks begin at ``first``, and its derivatives."""
    seen = np.ascontiguousarray(windows(net, chunks))
    n, positions, _ = seen.shape
    raw = (seen.reshape(n * positions, -1) @ net["filters"]).reshape(n, positions, FILTERS)
    best = raw.argmax(axis=1)
    top = np.take_along_axis(raw, best[:, None], axis=1)[:, 0] + net["offsets"]
    found = np.maximum(top, 0)
    features = pooled(found, first)
    p = probabilities(net, features)
    loss = -float(np.sum(weight * np.log(np.where(target == 1, p, 1 - p) + 1e-12)))
    off = (weight * (p - target)).astype(found.dtype)
    grads = {"weights": features.T @ off, "start": np.array([off.sum()])}
    text = np.repeat(np.arange(len(first)), np.diff(np.append(first, n)))
    count = np.bincount(text)[:, None].astype(found.dtype)
    into = off[:, None] * net["weights"]
    back = (into[:, :FILTERS] / count)[text]
    largest = found == features[text, FILTERS:]
    back = back + np.where(largest, into[text, FILTERS:] / np.add.reduceat(largest, first, dtype=found.dtype)[text], 0)
    back = np.where(top > 0, back, 0)
    grads["offsets"] = back.sum(axis=0)
    grads["filters"] = np.zeros_like(net["filters"])
    to_bytes = np.zeros((n, CHUNK, BYTE_SIZE), dtype=found.dtype)
    rows = np.arange(n)
    for f in range(FILTERS):
        at = best[:, f]
        grads["filters"][:, f] = seen[rows, at].T @ back[:, f]
        spread = (back[:, f, None] * net["filters"][:, f]).reshape(n, WIDTH, BYTE_SIZE)
        to_bytes[rows[:, None], at[:, None] * STRIDE + np.arange(WIDTH)] += spread
    grads["bytes"] = np.stack([np.bincount(chunks.ravel(), to_bytes[..., k].ravel(), 257) for k in range(BYTE_SIZE)], axis=1)
    return loss, grads


def train(chunks: np.ndarray, first: np.ndarray, target: np.ndarray, weight: np.ndarray, steps: int = 2400, batch: int = 48, rate: float = 4e-3) -> dict:
    """Fit a network to texts given by their chunks; the same input gives the same network."""
    net, rng = new_network(), np.random.default_rng(11)
    mean, square = ({k: np.zeros_like(v) for k, v in net.items()} for _ in range(2))
    end, order = np.append(first[1:], len(chunks)), np.zeros(0, dtype=np.int64)
    for step in range(1, steps + 1):
        if not len(order):
            order = rng.permutation(len(first))
        texts, order = order[:batch], order[batch:]
        rows = np.concatenate([np.arange(first[t], end[t]) for t in texts])
        begins = np.cumsum([0, *(end[texts] - first[texts])[:-1]])
        _, grads = loss_and_gradients(net, chunks[rows], begins, target[texts], weight[texts] / weight[texts].sum())
        for k, g in grads.items():
            mean[k] = 0.9 * mean[k] + 0.1 * g
            square[k] = 0.99 * square[k] + 0.01 * g * g
            moved = mean[k] / (1 - 0.9 ** step) / (np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-8)
            net[k] = (net[k] - rate * (1 - step / (steps + 1)) * moved).astype(np.float32)
    return net
