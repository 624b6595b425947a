"""The arithmetic that fits run in the tasks of each step.

Every Python worker imports this module before its first step, so it needs numpy only.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np

Sums = dict[tuple, np.ndarray]


def merge(a: Sums, b: Sums) -> Sums:
    """Add the vectors of ``b`` to those of ``a`` by key, in place."""
    for key, vec in b.items():
        a[key] = a[key] + vec if key in a else vec
    return a


def fold(blocks: Iterator[tuple], part: Callable[..., Sums]) -> Sums:
    """The sums of what ``part`` returns for each block."""
    total: Sums = {}
    for block in blocks:
        merge(total, part(*block))
    return total


def matrices(row: tuple) -> tuple[tuple, np.ndarray, np.ndarray]:
    """A packed block's key, its rows as a matrix and their labels."""
    *key, d, x, y = row
    return tuple(key), np.frombuffer(x, "<f8").reshape(-1, d), np.frombuffer(y, "<f8")


def hinge_sums(x: np.ndarray, s: np.ndarray, w: np.ndarray) -> np.ndarray:
    """The sum of the hinge subgradients at ``w`` over rows ``x`` with signs ``s``, then of the losses."""
    margin = s * (x @ w)
    hit = margin < 1.0
    return np.append(-(s[hit] @ x[hit]), np.maximum(0.0, 1.0 - margin).sum())
