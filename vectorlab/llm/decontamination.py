"""Benchmark decontamination by greedy string tiling.

Documents and test items share seeds: runs of a few equal words, found by rolling
(Karp-Rabin) hashes. Seeds on one diagonal make a match. The longest match is marked
first; what overlaps it is cut and tried again. The share of an item's words under such
tiles tells whether a document holds it, even with its passages in another order.
"""

from __future__ import annotations

import heapq
from collections import defaultdict

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vectorlab.llm.rows import map_texts
from vectorlab.llm.simhash import LOWER

BASE = np.uint64(0x9E3779B97F4A7C15)


def rolling(ids: np.ndarray, k: int) -> np.ndarray:
    """A polynomial hash of each run of k numbers."""
    out = np.zeros(max(0, len(ids) - k + 1), np.uint64)
    for j in range(k):
        out = out * BASE + ids[j : len(ids) - k + 1 + j].astype(np.uint64) + np.uint64(1)
    return out


def tiles(matches: list[tuple[int, int, int]], least: int) -> int:
    """Words of the item under greedy tiles of (text start, item start, length) matches."""
    heap = [(-n, p, q) for p, q, n in matches]
    heapq.heapify(heap)
    text_used, item_used, covered = set(), set(), 0
    while heap:
        n, p, q = heapq.heappop(heap)
        free = [i for i in range(-n) if p + i not in text_used and q + i not in item_used]
        if len(free) == -n:
            text_used.update(range(p, p - n))
            item_used.update(range(q, q - n))
            covered -= n
            continue
        start = 0
        for i in range(1, len(free) + 1):
            if i == len(free) or free[i] != free[i - 1] + 1:
                if i - start >= least:
                    heapq.heappush(heap, (start - i, p + free[start], q + free[start]))
                start = i
    return covered


class ItemIndex:
    """The seeds of one block of test items."""

    def __init__(self, items: list[tuple[int, str]], seed: int = 5):
        self.seed, self.number, self.ids = seed, {}, []
        hashes, owners, places = [], [], []
        self.words = []
        for item, text in items:
            words = np.array([self.number.setdefault(w, len(self.number)) for w in (text or "").encode().translate(LOWER).split()], np.int64)
            k = min(seed, len(words))
            if not k:
                continue
            found = rolling(words, seed) if k == seed else np.empty(0, np.uint64)
            hashes.append(found)
            owners.append(np.full(len(found), len(self.ids)))
            places.append(np.arange(len(found)))
            self.ids.append(item)
            self.words.append(words)
        joined = np.concatenate(hashes or [np.empty(0, np.uint64)])
        order = np.argsort(joined, kind="stable")
        self.hashes = joined[order]
        self.owners, self.places = (np.concatenate(x or [np.empty(0, np.int64)])[order] for x in (owners, places))

    def coverage(self, text: bytes, least: float) -> list[tuple[int, float]]:
        """(item, covered share) of the items that the text covers to ``least`` or more."""
        get = self.number.get
        ids = np.array([get(w, -1) for w in text.translate(LOWER).split()], np.int64)
        if len(ids) < self.seed or not len(self.hashes):
            return []
        unknown = np.append(0, np.cumsum(ids < 0))
        known = np.flatnonzero(unknown[self.seed :] == unknown[: -self.seed])
        if not len(known):
            return []
        keys = rolling(ids, self.seed)[known]
        low, high = np.searchsorted(self.hashes, keys), np.searchsorted(self.hashes, keys, "right")
        diagonals: dict[int, dict[int, list[int]]] = defaultdict(lambda: defaultdict(list))
        for p, a, b in zip(known[high > low].tolist(), low[high > low].tolist(), high[high > low].tolist()):
            for owner, q in zip(self.owners[a:b].tolist(), self.places[a:b].tolist()):
                if (ids[p : p + self.seed] == self.words[owner][q : q + self.seed]).all():
                    diagonals[owner][p - q].append(q)
        out = []
        for owner, lines in diagonals.items():
            matches = []
            for shift, at in lines.items():
                start = at[0]
                for x, y in zip(at, [*at[1:], -1]):
                    if y != x + 1:
                        matches.append((start + shift, start, x - start + self.seed))
                        start = y
            share = tiles(matches, self.seed) / len(self.words[owner])
            if share >= least:
                out.append((self.ids[owner], share))
        return out


def contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    least: float = 0.6,
    seed: int = 5,
    block_bytes: int = 8_000_000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """(doc_id, item_id, coverage) for each test item that a document covers to ``least``.

    The benchmark is taken in blocks of about ``block_bytes`` of text, each sent to all
    executors and compared with every document. Null texts match nothing, and neither
    do items of fewer than ``seed`` words. Repeated rows repeat their results.
    """
    items = benchmark.select("item_id", "text").where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // block_bytes) or 1
    found = None
    for b in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == b).distinct().collect()
        index = documents.sparkSession.sparkContext.broadcast(ItemIndex(sorted(map(tuple, rows), key=str), seed))

        def make(index=index):
            return lambda texts: [[[{"item_id": i, "coverage": s} for i, s in index.value.coverage(t, least)] for t in texts]]

        part = map_texts(documents, make, "found array<struct<item_id: long, coverage: double>>", id_col, text_col, as_bytes=True)
        part = part.select(id_col, F.explode("found").alias("f")).select(id_col, "f.*")
        found = part if found is None else found.union(part)
    return found
