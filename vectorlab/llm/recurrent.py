"""A small gated recurrent language model in numpy, with a class-factored softmax.

A word's probability is that of its class times its own within the class, so a step
computes one row per class and one per member instead of one per word. Training cuts
the gradient at the end of each window; the state runs on.
"""

from __future__ import annotations

import heapq
import math

import numpy as np


def to_probabilities(x: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Apply the softmax to each column of ``x`` in place; return the logarithms at the rows ``at``."""
    every = np.arange(x.shape[1])
    x -= x.max(axis=0)
    picked = x[at, every]
    np.exp(x, out=x)
    total = x.sum(axis=0)
    x /= total
    return picked - np.log(total)


def with_one(states: np.ndarray) -> np.ndarray:
    """States as rows instead of columns, with a one at the end of each."""
    steps, n, lanes = states.shape
    out = np.ones((steps, lanes, n + 1), np.float32)
    out[..., :n] = states.transpose(0, 2, 1)
    return out


def keep_freed_memory() -> None:
    """Let the C library reuse the memory of temporary arrays instead of asking the system for new pages.

    It does so for arrays up to the largest size freed so far, 32 MB at most.
    """
    np.empty(30_000_000, np.uint8)


class GatedModel:
    """Words are numbered from 0 by falling frequency; classes are runs of numbers.

    All parameters are one vector. Steps of a window keep a column for each lane, so each
    operation runs over memory without gaps.
    """

    def __init__(self, n_words: int, hidden: int = 24, seed: int = 7):
        self.size = max(1, int(np.ceil(np.sqrt(n_words))))
        self.n_words, self.hidden = n_words, hidden
        classes = -(-n_words // self.size)
        self.shapes = {
            "embed": (n_words + 1, 3 * hidden),  # the input's part of the gates; the last row begins a text
            "gates": (hidden, 2 * hidden),
            "state": (hidden, hidden),
            # The last row of these is added whatever the state is.
            "class": (hidden + 1, classes),
            "word": (classes, hidden + 1, self.size),
        }
        self.vector = np.zeros(sum(map(math.prod, self.shapes.values())), np.float32)
        rng, p = np.random.default_rng(seed), self.parts(self.vector)
        for part in (p["embed"], p["gates"], p["state"], p["class"][:-1], p["word"][:, :-1]):
            part[:] = rng.normal(0, 0.1, part.shape)
        spare = classes * self.size - n_words
        if spare:
            p["word"][-1, -1, -spare:] = -1e9  # places without a word

    def parts(self, vector: np.ndarray) -> dict[str, np.ndarray]:
        """Views of a vector of parameters, or of their gradients."""
        ends = np.cumsum([math.prod(s) for s in self.shapes.values()])
        return {k: v.reshape(s) for (k, s), v in zip(self.shapes.items(), np.split(vector, ends[:-1]))}

    def run(self, p: dict, inputs: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The states after each row of ``inputs``, those before it, the gates with the new parts, and which lanes go on."""
        n = self.hidden
        # The logistic function of x is that of a tangent: (1 + tanh(x / 2)) / 2.
        half = np.repeat(np.float32([0.5, 1]), [2 * n, n])
        x = np.ascontiguousarray((p["embed"] * half)[inputs].transpose(0, 2, 1))
        goes_on = (inputs != self.n_words).astype(np.float32)[:, None]
        old, states = (np.empty((len(inputs), *h.shape), np.float32) for _ in range(2))
        to_gates, to_new = p["gates"].T * np.float32(0.5), p["state"].T
        for before, after, part, on in zip(old, states, x, goes_on):
            np.multiply(h, on, out=before)
            gates, new = part[: 2 * n], part[2 * n :]
            gates += to_gates @ before
            np.tanh(gates, out=gates)
            gates += 1
            gates *= 0.5
            new += to_new @ (gates[n:] * before)
            np.tanh(new, out=new)
            np.subtract(before, new, out=after)
            after *= gates[:n]
            after += new
            h = after
        return states, old, x, goes_on

    def outputs(self, p: dict, h: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, tuple]:
        """The natural log probability of each word after its state (a row of ``h``, with a one at its end).

        The rest serves the gradient: the order of rows by class, the runs of equal classes
        in it, each row's class and place there, and the probabilities of both as columns.
        """
        group, place = np.divmod(words, self.size)
        order = np.argsort(group.astype(np.uint16), kind="stable")
        h, group, place = h[order], group[order], place[order]
        starts = np.flatnonzero(np.diff(group, prepend=-1)).tolist()
        runs = [(int(group[a]), slice(a, b)) for a, b in zip(starts, [*starts[1:], len(group)])]
        classes = p["class"].T @ h.T
        members = np.empty((self.size, len(h)), np.float32)
        for c, rows in runs:
            np.matmul(p["word"][c].T, h[rows].T, out=members[:, rows])
        out = np.empty(len(h), np.float32)
        out[order] = to_probabilities(classes, group) + to_probabilities(members, place)
        return out, (h, order, runs, group, place, classes, members)

    def train(self, stream: np.ndarray, end: int, lanes: int = 256, window: int = 24, rate: float = 0.03, passes: int = 1) -> None:
        """Adam over a stream of words cut into at most ``lanes`` parallel lanes.

        A lane has 64 windows or more, in short streams of 64 lanes or fewer at least four.
        Every word is used; the last lane is filled up from the start of the stream.
        """
        if not len(stream):
            return
        keep_freed_memory()
        lanes = min(lanes, max(64, len(stream) // (64 * window)), max(1, len(stream) // (4 * window)))
        length = -(-len(stream) // lanes)
        data = np.resize(stream, (lanes, length)).T
        before = np.vstack([np.full((1, lanes), self.n_words), np.where(data == end, self.n_words, data)[:-1]])
        first, second, change, root = (np.zeros_like(self.vector) for _ in range(4))
        p = self.parts(self.vector)
        for t, start in enumerate(list(range(0, length, window)) * passes, 1):
            if not start:
                h = np.zeros((self.hidden, lanes), np.float32)
            inputs = before[start : start + window]
            g, h = self.gradient(p, inputs, data[start : start + window], h)
            g *= 10 / inputs.size
            np.clip(g, -1, 1, out=g)
            first += np.multiply(np.subtract(g, first, out=change), 0.1, out=change)
            g *= g
            second += np.multiply(np.subtract(g, second, out=change), 0.01, out=change)
            np.sqrt(np.multiply(second, 1 / (1 - 0.99**t), out=root), out=root)
            root += 1e-6
            np.multiply(first, rate / (1 - 0.9**t), out=change)
            self.vector -= np.divide(change, root, out=change)

    def gradient(self, p: dict, inputs: np.ndarray, targets: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Back-propagation through one window, and the state after it."""
        n, total = self.hidden, np.zeros_like(self.vector)
        g = self.parts(total)
        states, old, x, goes_on = self.run(p, inputs, h)
        _, (rows, order, runs, group, place, classes, members) = self.outputs(p, with_one(states).reshape(-1, n + 1), targets.reshape(-1))
        every = np.arange(len(rows))
        classes[group, every] -= 1
        members[place, every] -= 1
        np.matmul(rows.T, classes.T, out=g["class"])
        d = classes.T @ p["class"].T
        for c, own in runs:
            part = members[:, own].T
            np.matmul(rows[own].T, part, out=g["word"][c])
            d[own] += part @ p["word"][c].T
        dh = np.empty_like(d)
        dh[order] = d
        dh = np.ascontiguousarray(dh.reshape(*inputs.shape, n + 1)[..., :n].transpose(0, 2, 1))

        keep, reset, new = x[:, :n], x[:, n : 2 * n], x[:, 2 * n :]
        by_new, by_keep, by_reset = (1 - keep) * (1 - new * new), (old - new) * keep * (1 - keep), old * reset * (1 - reset)
        d, back = np.empty_like(x), np.zeros_like(h)
        for i in reversed(range(len(x))):
            back += dh[i]
            np.multiply(back, by_new[i], out=d[i, 2 * n :])
            mixed = p["state"] @ d[i, 2 * n :]
            np.multiply(back, by_keep[i], out=d[i, :n])
            np.multiply(mixed, by_reset[i], out=d[i, n : 2 * n])
            back *= keep[i]
            mixed *= reset[i]
            back += mixed
            back += p["gates"] @ d[i, : 2 * n]
            back *= goes_on[i]
        g["state"][:] = ((reset * old) @ d[:, 2 * n :].transpose(0, 2, 1)).sum(axis=0)
        g["gates"][:] = (old @ d[:, : 2 * n].transpose(0, 2, 1)).sum(axis=0)
        words = inputs.reshape(-1)
        for i in range(3 * n):
            g["embed"][:, i] = np.bincount(words, d[:, i].reshape(-1), self.n_words + 1)
        return total, states[-1]

    def score(self, texts: list[np.ndarray], lanes: int = 256, window: int = 64) -> np.ndarray:
        """The log10 probability of each whole text; the state runs through all its windows.

        A lane takes the next text as soon as its own ends, longest texts first.
        """
        out = np.zeros(len(texts))
        queue = sorted(range(len(texts)), key=lambda i: len(texts[i]))
        queue = [i for i in queue if len(texts[i])]
        lane: list[list[int]] = [[] for _ in range(min(lanes, len(queue)))]
        load = [(0, k) for k in range(len(lane))]
        while queue:
            i = queue.pop()
            n, k = heapq.heappop(load)
            lane[k].append(i)
            heapq.heappush(load, (n + len(texts[i]), k))
        if not lane:
            return out
        lane.sort(key=lambda own: -sum(len(texts[i]) for i in own))
        words = [np.concatenate([texts[i] for i in own]) for own in lane]
        owners = [np.repeat(own, [len(texts[i]) for i in own]) for own in lane]
        before = []
        for own, w in zip(lane, words):
            b = np.append(self.n_words, w[:-1])
            b[np.cumsum([0] + [len(texts[i]) for i in own[:-1]])] = self.n_words
            before.append(b)
        sizes = np.array([len(w) for w in words])
        keep_freed_memory()
        p, h = self.parts(self.vector), np.zeros((self.hidden, len(lane)), np.float32)
        for start in range(0, len(words[0]), window):
            # One window of all lanes that still run, as columns of steps.
            live = int((sizes > start).sum())
            inputs, targets, whose = (np.full((window, live), -1) for _ in range(3))
            for k in range(live):
                for table, row in ((inputs, before[k]), (targets, words[k]), (whose, owners[k])):
                    part = row[start : start + window]
                    table[: len(part), k] = part
            states = self.run(p, inputs, h[:, :live])[0]
            h, real = states[-1], targets >= 0
            np.add.at(out, whose[real], self.outputs(p, with_one(states)[real], targets[real])[0])
        return out / np.log(10)
