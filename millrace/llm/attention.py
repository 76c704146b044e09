"""A small causal self-attention model in numpy over a few token classes."""

from __future__ import annotations

import math

import numpy as np

#: Tokens scored together; each also sees the block before.
BLOCK = 32
#: Windows computed together; more would leave a core's cache.
_AT_ONCE = 64


def windows(tokens: list[np.ndarray], start: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Overlapping context windows over texts.

    Returns inputs (``2 * BLOCK`` per window; -1 marks places without a
    token), targets (``BLOCK`` per window; -1 likewise) and, for each token of
    all texts in order, its place among the targets.  Every token is a target
    once.  ``start`` precedes the first token of a text.
    """
    sizes = np.array([len(t) for t in tokens])
    blocks = -(-sizes // BLOCK)
    first = np.cumsum(blocks) - blocks
    place = np.arange(sizes.sum()) + np.repeat(first * BLOCK - (np.cumsum(sizes) - sizes), sizes)
    target = np.full(int(blocks.sum()) * BLOCK, -1, np.int64)
    target[place] = np.concatenate(tokens)
    own = np.r_[start, target[:-1]]
    own[first * BLOCK] = start
    own[target < 0] = -1
    own = own.reshape(-1, BLOCK)
    earlier = np.roll(own, 1, axis=0)
    earlier[first] = -1
    return np.hstack([earlier, own]), target.reshape(-1, BLOCK), place


def _filled(inputs: np.ndarray) -> tuple[int, int]:
    """Bounds of the places that hold a token in any window; the second half always starts with one."""
    used = np.flatnonzero(inputs.max(0) >= 0)
    return min(int(used[0]), BLOCK), int(used[-1]) + 1


def _sum_by_class(tokens: np.ndarray, values: np.ndarray, out: np.ndarray) -> None:
    """Add each row of ``values`` to the row of ``out`` that its token names; -1 names the last."""
    tokens = tokens.ravel().astype(np.int16)
    order = tokens.argsort(kind="stable")
    tokens = tokens[order]
    starts = np.concatenate([[0], np.flatnonzero(tokens[1:] != tokens[:-1]) + 1])
    out[tokens[starts]] += np.add.reduceat(values.take(order, 0, mode="clip"), starts, axis=0)


class AttentionModel:
    """One attention layer with a learned bias per distance and a residual path.

    A token's projections depend on its class alone, so they are computed once
    per class and looked up.
    """

    def __init__(self, classes: int, width: int = 16, seed: int = 5):
        random = np.random.default_rng(seed)
        near = np.arange(BLOCK)[:, None] + BLOCK - np.arange(2 * BLOCK)
        self._distance, self._hidden = np.maximum(near, 0), np.where(near < 0, np.float32(-1e4), np.float32(0))
        self._classes, self._width = classes, width
        embed, query, key, value, own, out = (random.normal(0, 0.3, s) for s in (
            (classes + 1, width), *[(width, width)] * 4, (width, classes)))
        # A seen token is projected to its key and value, the present one to its query and residual.
        start = {"embed": embed[:-1], "project": np.hstack([key, value, query, own]), "out": out,
                 "near": np.zeros(2 * BLOCK), "bias": np.zeros(classes)}
        self._shapes = {k: w.shape for k, w in start.items()}
        #: All weights in one row, for steps and averages.
        self.flat = np.concatenate([w.ravel() for w in start.values()], dtype=np.float32)

    @property
    def weights(self) -> dict[str, np.ndarray]:
        """Views of the weights by name."""
        out, at = {}, 0
        for name, shape in self._shapes.items():
            size = math.prod(shape)
            out[name] = self.flat[at: at + size].reshape(shape)
            at += size
        return out

    def _by_class(self, w: dict[str, np.ndarray]) -> tuple[np.ndarray, ...]:
        """Projections of each class as a token that is seen and as the present one, and the bias between places.

        The last row, which -1 takes, is zero: places without a token add
        nothing to a mix or to its total, which the last column of ``seen`` counts.
        """
        width = self._width
        projected = w["embed"] @ w["project"]
        seen, now = (np.zeros((self._classes + 1, 2 * width + k), np.float32) for k in (1, 0))
        seen[:-1, :-1], now[:-1] = np.hsplit(projected, 2)
        seen[:-1, -1] = 1
        near = w["near"].take(self._distance) + self._hidden
        # No product of a query and a key is larger than this.
        most = width * np.abs(now[:, :width]).max() * np.abs(seen[:, :width]).max() + w["near"].max()
        return seen, np.ascontiguousarray(seen.T), now, near, most > 60

    def _forward(self, w: dict[str, np.ndarray], by_class: tuple[np.ndarray, ...], inputs: np.ndarray, first: int,
                 last: int) -> tuple[np.ndarray, ...]:
        """``inputs`` are the places from ``first`` to ``last`` of some windows, as ``_filled`` gives them."""
        width = self._width
        seen, across, now, near, steep = by_class
        now = now.take(inputs[:, BLOCK - first:], 0, mode="wrap")
        # Products with a matrix that lies as it is read are much faster than with a transposed one.
        across = across.take(inputs, 1, mode="wrap").transpose(1, 0, 2)
        seen = seen.take(inputs, 0, mode="wrap")
        attend = now[..., :width] @ across[:, :width]
        attend += near[:last - BLOCK, first:last]
        if steep:
            np.minimum(attend, np.float32(60), out=attend)
        np.exp(attend, out=attend)
        mixed = attend @ seen[..., width:]
        total = mixed[..., width:]
        mixed = mixed[..., :width] / total
        state = np.tanh(now[..., width:] + mixed).reshape(-1, width)
        logits = state @ w["out"]
        logits += w["bias"]
        return seen, across, now, attend, total, mixed, state, logits

    def log10_probabilities(self, inputs: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Log10 probability of each target given the tokens before it; padding gets any value."""
        w = self.weights
        by_class = self._by_class(w)
        out = np.zeros(targets.shape, np.float32)
        for k in range(0, len(inputs), _AT_ONCE):
            some = inputs[k: k + _AT_ONCE]
            first, last = _filled(some)
            wanted = np.maximum(targets[k: k + _AT_ONCE, :last - BLOCK], 0)
            logits = self._forward(w, by_class, some[:, first:last], first, last)[-1]
            chosen = logits[np.arange(len(logits)), wanted.ravel()]
            # The state lies between -1 and 1, so the logits stay far below what exp can hold.
            total = np.exp(logits, out=logits) @ np.ones(self._classes, np.float32)
            found = (chosen - np.log(total)) / np.float32(np.log(10))
            out[k: k + _AT_ONCE, :last - BLOCK] = found.reshape(wanted.shape)
        return out

    def slopes(self, inputs: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Slope of the mean cross-entropy by each weight, in the order of ``flat``."""
        w, width = self.weights, self._width
        by_class = self._by_class(w)
        first, last = _filled(inputs)
        inputs, targets = inputs[:, first:last], targets[:, :last - BLOCK]
        share = np.float32(1 / max(1, np.count_nonzero(targets >= 0)))
        d_seen, d_now = (np.zeros((self._classes + 1, 2 * width), np.float32) for _ in range(2))
        d_out, d_bias = np.zeros_like(w["out"]), np.zeros_like(w["bias"])
        d_near = np.zeros(targets.shape[1] * inputs.shape[1], np.float32)
        for k in range(0, len(inputs), _AT_ONCE):
            some, wanted = inputs[k: k + _AT_ONCE], targets[k: k + _AT_ONCE].ravel()
            seen, across, now, attend, total, mixed, state, logits = self._forward(w, by_class, some, first, last)
            # Probabilities less the targets, before each row is divided by its sum.
            error = np.exp(logits, out=logits)
            sums = error @ np.ones(self._classes, np.float32)
            valid = np.flatnonzero(wanted >= 0)
            error[valid, wanted[valid]] -= sums[valid]
            scale = np.zeros(len(sums), np.float32)
            scale[valid] = share / sums[valid]
            d_out += (state * scale[:, None]).T @ error
            d_bias += scale @ error
            inner = (error @ w["out"].T * scale[:, None] * (1 - state * state)).reshape(mixed.shape)
            part = np.empty((*mixed.shape[:2], width + 1), np.float32)
            np.divide(inner, total, out=part[..., :-1])
            np.negative(np.einsum("wpk,wpk->wp", part[..., :-1], mixed), out=part[..., -1])
            d_score = part @ across[:, width:]
            d_score *= attend
            d_near += np.ones(len(d_score), np.float32) @ d_score.reshape(len(d_score), -1)
            back = np.concatenate([d_score.transpose(0, 2, 1) @ now[..., :width],
                                   attend.transpose(0, 2, 1) @ part[..., :-1]], 2)
            _sum_by_class(some, back.reshape(-1, 2 * width), d_seen)
            back = np.concatenate([d_score @ seen[..., :width], inner], 2)
            _sum_by_class(some[:, BLOCK - first:], back.reshape(-1, 2 * width), d_now)
        projected = np.hstack([d_seen, d_now])[:-1]
        slopes = {"embed": projected @ w["project"].T, "project": w["embed"].T @ projected,
                  "out": d_out, "bias": d_bias,
                  "near": np.bincount(self._distance[:last - BLOCK, first:last].ravel(), d_near, 2 * BLOCK)}
        return np.concatenate([slopes[name].ravel() for name in self._shapes], dtype=np.float32)

    def fit(self, inputs: np.ndarray, targets: np.ndarray, epochs: int = 2, rate: float = 0.01,
            batch: int = 128, seed: int = 5) -> AttentionModel:
        """Adam steps on the cross-entropy over shuffled windows, with a falling rate."""
        known = np.bincount(targets[targets >= 0], minlength=self._classes) + 1
        self.weights["bias"][:] = np.log(known / known.sum())
        adam = Adam(self)
        random = np.random.default_rng(seed)
        steps = epochs * -(-len(inputs) // batch)
        for _ in range(epochs):
            order = random.permutation(len(inputs))
            for start in range(0, len(order), batch):
                some = order[start: start + batch]
                adam.step(inputs[some], targets[some], rate * (1 - (adam.done + 1) / (steps + 1)))
        return self


class Adam:
    """Adam steps on the cross-entropy of a model, which changes in place."""

    def __init__(self, model: AttentionModel):
        self._model, self.done = model, 0
        self._mean, self._square = np.zeros_like(model.flat), np.zeros_like(model.flat)

    def step(self, inputs: np.ndarray, targets: np.ndarray, rate: float) -> None:
        self.done += 1
        slope = self._model.slopes(inputs, targets)
        self._mean += np.float32(0.1) * (slope - self._mean)
        self._square += np.float32(0.01) * (slope * slope - self._square)
        size = np.sqrt(self._square / np.float32(1 - 0.99 ** self.done)) + np.float32(1e-8)
        self._model.flat -= np.float32(rate / (1 - 0.9 ** self.done)) * self._mean / size
