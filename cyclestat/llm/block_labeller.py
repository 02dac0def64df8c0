"""A bidirectional LSTM in numpy that labels the blocks of a page in context."""

from __future__ import annotations

import numpy as np

HIDDEN = 12
EPOCHS, BATCH, RATE = 40, 32, 0.02

Weights = dict[str, np.ndarray]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def _read(x: np.ndarray, mask: np.ndarray, w: Weights, way: str, keep: bool = False) -> tuple[np.ndarray, list]:
    """Hidden state after each block. ``way`` "f" reads forwards, "b" backwards.
    Padding leaves the state as it is."""
    pages, steps = mask.shape
    h, c = np.zeros((pages, HIDDEN), np.float32), np.zeros((pages, HIDDEN), np.float32)
    out, cache, given = np.zeros((pages, steps, HIDDEN), np.float32), [], x @ w[way + "x"] + w[way + "0"]
    for t in range(steps) if way == "f" else range(steps - 1, -1, -1):
        z, m = given[:, t] + h @ w[way + "h"], mask[:, t, None]
        gates, new = _sigmoid(z[:, : 3 * HIDDEN]), np.tanh(z[:, 3 * HIDDEN :])
        put, hold, show = np.split(gates, 3, axis=1)
        cell = hold * c + put * new
        seen = np.tanh(cell)
        if keep:
            cache.append((t, m, h, c, put, hold, show, new, seen))
        h, c = m * show * seen + (1 - m) * h, m * cell + (1 - m) * c
        out[:, t] = h
    return out, cache


def _learn_back(x: np.ndarray, cache: list, wanted: np.ndarray, w: Weights, way: str) -> Weights:
    """Gradients of one direction from the gradients ``wanted`` of its states."""
    dh, dc = np.zeros_like(wanted[:, 0]), np.zeros_like(wanted[:, 0])
    dz_all, d_hidden = np.zeros((*wanted.shape[:2], 4 * HIDDEN), np.float32), np.zeros_like(w[way + "h"])
    for t, m, h, c, put, hold, show, new, seen in reversed(cache):
        dh = dh + wanted[:, t]
        d_seen = m * dh * show
        d_cell = m * dc + d_seen * (1 - seen**2)
        dz = np.concatenate([
            d_cell * new * put * (1 - put), d_cell * c * hold * (1 - hold), m * dh * seen * show * (1 - show), d_cell * put * (1 - new**2),
        ], axis=1)
        dz_all[:, t] = dz
        d_hidden += h.T @ dz
        dh, dc = (1 - m) * dh + dz @ w[way + "h"].T, (1 - m) * dc + d_cell * hold
    return {way + "h": d_hidden, way + "x": np.einsum("pti,ptz->iz", x, dz_all), way + "0": dz_all.sum(axis=(0, 1))}


def _padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    steps = max(map(len, pages))
    x, mask = np.zeros((len(pages), steps, pages[0].shape[1]), np.float32), np.zeros((len(pages), steps), np.float32)
    for i, page in enumerate(pages):
        x[i, : len(page)], mask[i, : len(page)] = page, 1
    return x, mask


def train(pages: list[np.ndarray], labels: list[np.ndarray], path_features: int) -> Weights:
    """Fit the labeller to pages of block features. Labels are 1 for main text, 0
    for the rest and -1 for blocks that nobody labelled.

    In a third of the readings the first ``path_features`` features are blanked,
    so that words and neighbours also count.
    """
    rng = np.random.default_rng(5)
    size = pages[0].shape[1]
    w = {}
    for way in "fb":
        w[way + "x"] = rng.normal(0, size**-0.5, (size, 4 * HIDDEN)).astype(np.float32)
        w[way + "h"] = rng.normal(0, HIDDEN**-0.5, (HIDDEN, 4 * HIDDEN)).astype(np.float32)
        w[way + "0"] = np.repeat([0, 1, 0, 0], HIDDEN).astype(np.float32)
    w["out"], w["out0"] = rng.normal(0, 0.1, 2 * HIDDEN).astype(np.float32), np.zeros(1, np.float32)
    mean, square, step = {k: 0.0 for k in w}, {k: 0.0 for k in w}, 0
    for epoch in range(EPOCHS):
        order = rng.permutation(len(pages))
        for some in np.array_split(order, -(-len(order) // BATCH)):
            x, mask = _padded([pages[i] for i in some])
            y, _ = _padded([labels[i][:, None] for i in some])
            x[rng.random(len(some)) < 1 / 3, :, :path_features] = 0
            known = mask * (y[:, :, 0] >= 0)
            ahead, ahead_cache = _read(x, mask, w, "f", keep=True)
            back, back_cache = _read(x, mask, w, "b", keep=True)
            states = np.concatenate([ahead, back], axis=2)
            error = known * (_sigmoid(states @ w["out"] + w["out0"]) - y[:, :, 0]) / max(known.sum(), 1)
            wanted = error[:, :, None] * w["out"]
            gradients = {"out": np.einsum("pt,pth->h", error, states), "out0": error.sum(keepdims=True)[0]}
            gradients |= _learn_back(x, ahead_cache, wanted[:, :, :HIDDEN], w, "f") | _learn_back(x, back_cache, wanted[:, :, HIDDEN:], w, "b")
            step += 1
            for k, g in gradients.items():
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.99 * square[k] + 0.01 * g * g
                rate = RATE * (1 - epoch / EPOCHS)
                w[k] = (w[k] - rate * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
    return w


def main_text_chances(pages: list[np.ndarray], w: Weights, batch: int = 128, blocks: int = 20_000) -> list[np.ndarray]:
    """For each page the chance of each block to be main text.

    Pages of like length are read together: ``batch`` of them at most, and no more than
    make ``blocks`` blocks when all are padded to the longest. A longer page is read alone.
    """
    out: list = [np.empty(0)] * len(pages)
    by_length = sorted((i for i in range(len(pages)) if len(pages[i])), key=lambda i: -len(pages[i]))
    start = 0
    while start < len(by_length):
        some = by_length[start : start + max(1, min(batch, blocks // len(pages[by_length[start]])))]
        start += len(some)
        x, mask = _padded([pages[i] for i in some])
        states = np.concatenate([_read(x, mask, w, way)[0] for way in "fb"], axis=2)
        for i, chances in zip(some, _sigmoid(states @ w["out"] + w["out0"])):
            out[i] = chances[: len(pages[i])]
    return out
