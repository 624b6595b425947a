"""The recurrent language model: gradients, scores and the shape of its updates."""

import numpy as np
import pytest

from vectorlab.llm.recurrent import GatedModel


def loss(model, inputs, targets):
    """Minus the log probability of all targets, from the plain formulas in double precision."""
    p, n = {k: v.astype(np.float64) for k, v in model.parts(model.vector).items()}, model.hidden
    logistic = lambda x: 1 / (1 + np.exp(-x))
    total = 0.0
    for lane in range(inputs.shape[1]):
        h = np.zeros(n)
        for word, target in zip(inputs[:, lane], targets[:, lane]):
            h = h * (word != model.n_words)
            x = p["embed"][word]
            keep, reset = np.split(logistic(x[: 2 * n] + h @ p["gates"]), 2)
            h = keep * h + (1 - keep) * np.tanh(x[2 * n :] + (reset * h) @ p["state"])
            group, place = divmod(target, model.size)
            for weights, at in ((p["class"], group), (p["word"][group], place)):
                logits = np.append(h, 1) @ weights
                total -= logits[at] - np.log(np.exp(logits).sum())
    return total


def test_gradient_equals_differences_of_the_loss():
    rng = np.random.default_rng(1)
    model = GatedModel(11, hidden=4)
    inputs, targets = rng.integers(0, 12, (6, 3)), rng.integers(0, 11, (6, 3))
    got, _ = model.gradient(model.parts(model.vector), inputs, targets, np.zeros((4, 3), np.float32))
    for i in range(0, len(got), 3):
        kept, found = model.vector[i], []
        if kept < -1e6:  # a place without a word
            continue
        for x in (kept + 0.01, kept - 0.01):
            model.vector[i] = x
            found.append(loss(model, inputs, targets))
        model.vector[i] = kept
        assert got[i] == pytest.approx((found[0] - found[1]) / 0.02, abs=2e-3)


def test_scores_equal_the_plain_formulas():
    rng = np.random.default_rng(2)
    model = GatedModel(11, hidden=4)
    texts = [rng.integers(0, 11, n) for n in (40, 1, 0, 70, 3)]
    want = [-loss(model, np.append(11, t[:-1])[:, None], t[:, None]) / np.log(10) if len(t) else 0 for t in texts]
    for lanes in (2, 256):
        assert model.score(texts, lanes=lanes) == pytest.approx(want, rel=1e-4)


def test_long_streams_are_learned_in_wide_updates():
    widths = []

    class Watched(GatedModel):
        def gradient(self, p, inputs, targets, h):
            widths.append(inputs.shape)
            return np.zeros_like(self.vector), h

    for length, lanes in ((100, 1), (20_000, 64), (1_000_000, 256)):
        widths.clear()
        Watched(11).train(np.ones(length, np.int32), end=0)
        assert {w for _, w in widths} == {lanes}
        assert sum(a * b for a, b in widths) >= length
