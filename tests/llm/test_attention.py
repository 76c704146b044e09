"""Attention model against one token at a time."""

import numpy as np
import pytest

from millrace.llm.attention import BLOCK, AttentionModel, windows


@pytest.fixture
def model():
    model = AttentionModel(7, width=4)
    model.flat += np.random.default_rng(3).normal(0, 0.2, model.flat.shape).astype(np.float32)
    return model


@pytest.fixture
def tokens():
    random = np.random.default_rng(4)
    return [random.integers(0, 7, n) for n in (1, 3, BLOCK, BLOCK + 1, 3 * BLOCK - 5)]


def _plain(model, tokens, start):
    """Log10 probability of each token, one at a time."""
    w = {k: v.astype(float) for k, v in model.weights.items()}
    before = [start, *tokens[:-1]]
    for at, token in enumerate(tokens):
        places = range(max(0, at // BLOCK * BLOCK - BLOCK), at + 1)
        key, value, query, own = np.split(w["embed"] @ w["project"], 4, axis=1)
        attend = np.exp([query[before[at]] @ key[before[k]] + w["near"][at - k] for k in places])
        mixed = attend @ value[[before[k] for k in places]] / attend.sum()
        logits = np.tanh(own[before[at]] + mixed) @ w["out"] + w["bias"]
        yield (logits[token] - np.log(np.exp(logits).sum())) / np.log(10)


def test_probabilities_match_a_plain_computation(model, tokens):
    inputs, targets, place = windows(tokens, 0)
    got = model.log10_probabilities(inputs, targets).ravel()[place]
    assert got == pytest.approx([p for text in tokens for p in _plain(model, text, 0)], abs=1e-5)


def test_slopes_match_small_changes(model, tokens):
    inputs, targets, place = windows(tokens, 0)

    def loss():
        return -np.mean([p for text in tokens for p in _plain(model, text, 0)]) * np.log(10)

    slopes = model.slopes(inputs, targets)
    for at in np.random.default_rng(5).choice(len(slopes), 60, replace=False):
        kept, changed = model.flat[at], []
        for change in (0.01, -0.01):
            model.flat[at] = kept + np.float32(change)
            changed.append(loss())
        model.flat[at] = kept
        assert slopes[at] == pytest.approx((changed[0] - changed[1]) / 0.02, abs=2e-4)
