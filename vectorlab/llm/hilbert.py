"""Positions of points along a Hilbert curve, for whole batches at once."""

from __future__ import annotations

import numpy as np


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """The curve position of each row of non-negative whole coordinates below ``2**bits``.

    Follows Skilling, "Programming the Hilbert curve" (2004): undo the excess rotations
    and reflections from the top bit down, then Gray-decode and interleave the bits. The
    number of coordinates times ``bits`` may be 63 at most.
    """
    x = np.array(cells, dtype=np.int64).T.copy()
    if not len(x):
        return np.zeros(len(cells), dtype=np.int64)
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for i in range(len(x)):
            flip = x[i] >> level & 1 == 1
            swapped = np.where(flip, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(flip, low, swapped)
            x[i] ^= swapped
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] >> level & 1 == 1, (1 << level) - 1, 0)
    x ^= turn
    key = np.zeros_like(turn)
    for level in range(bits - 1, -1, -1):
        for row in x:
            key = key << 1 | (row >> level & 1)
    return key
