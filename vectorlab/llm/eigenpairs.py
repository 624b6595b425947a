"""Leading eigenpairs of a symmetric matrix by spectrum slicing.

Counting the positive pivots of an LDLᵀ factorisation of ``A - s I`` tells how many
eigenvalues lie above ``s``. Halving an interval by such counts isolates the eigenvalue of
a given number, Rayleigh quotient iteration then takes it to full precision, and two more
counts around the result certify its number.
"""

from __future__ import annotations

import numpy as np

#: Bounds the growth of entries under diagonal pivoting (Bunch and Kaufman, 1977).
PIVOT_SHARE = (1 + 17**0.5) / 8


def count_positive(matrix: np.ndarray) -> int:
    """How many eigenvalues of a symmetric matrix are positive, from the signs of its LDLᵀ pivots."""
    rest = np.array(matrix, dtype=np.float64)
    count = 0
    while len(rest):
        below = np.abs(rest[1:, 0])
        r = int(below.argmax()) + 1 if len(below) else 0
        most = below[r - 1] if r else 0.0
        if abs(rest[0, 0]) < PIVOT_SHARE * most:
            others = np.abs(rest[r])
            others[r] = 0.0
            widest = others.max()
            if abs(rest[0, 0]) * widest < PIVOT_SHARE * most**2:
                if abs(rest[r, r]) >= PIVOT_SHARE * widest:
                    swap(rest, 0, r)
                else:
                    # A two-by-two pivot chosen this way has one positive and one negative eigenvalue.
                    swap(rest, 1, r)
                    side = rest[2:, :2]
                    rest = rest[2:, 2:] - side @ np.linalg.solve(rest[:2, :2], side.T)
                    count += 1
                    continue
        pivot = rest[0, 0]
        count += pivot > 0
        side = rest[1:, 0]
        rest = rest[1:, 1:] - np.outer(side, side / pivot) if pivot else rest[1:, 1:]
    return int(count)


def swap(matrix: np.ndarray, i: int, j: int) -> None:
    """Exchange two rows and the same two columns in place."""
    matrix[[i, j]] = matrix[[j, i]]
    matrix[:, [i, j]] = matrix[:, [j, i]]


def leading_eigenpairs(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues, falling, and their unit eigenvectors as columns.

    Equal eigenvalues get orthogonal vectors of their common space. Raises ArithmeticError
    if a result can't be certified.
    """
    size = len(matrix)
    eye = np.eye(size)
    reach = float(np.abs(matrix).sum(axis=1).max(initial=0.0))  # no eigenvalue is larger in size
    if reach == 0.0:
        return np.zeros(min(k, size)), eye[:, :k]
    fine = 8 * size * np.finfo(float).eps * reach
    counts: dict[float, int] = {}

    def above(shift: float) -> int:
        if shift not in counts:
            counts[shift] = count_positive(matrix - shift * eye)
        return counts[shift]

    values, vectors = [], np.zeros((size, 0))
    starts = np.random.default_rng(7).standard_normal((size, min(k, size)))
    for number in range(1, min(k, size) + 1):
        low, high = -reach - fine, reach + fine
        for shift in list(counts):  # earlier counts narrow the interval for free
            if counts[shift] >= number:
                low = max(low, shift)
            else:
                high = min(high, shift)
        while True:
            while high - low > fine and not above(low) == number == above(high) + 1:
                middle = (low + high) / 2
                low, high = (middle, high) if above(middle) >= number else (low, middle)
            value, vector = rayleigh_iteration(matrix, (low + high) / 2, starts[:, number - 1], vectors, fine)
            if low - fine <= value <= high + fine:
                break
            if high - low <= fine:
                raise ArithmeticError(f"eigenvalue {number} did not settle")
            middle = (low + high) / 2
            low, high = (middle, high) if above(middle) >= number else (low, middle)
        if not above(value - fine) >= number > above(value + fine):
            raise ArithmeticError(f"eigenvalue {number} could not be certified")
        values.append(value)
        vectors = np.column_stack([vectors, vector])
    return np.array(values), vectors


def rayleigh_iteration(
    matrix: np.ndarray, shift: float, start: np.ndarray, found: np.ndarray, fine: float, steps: int = 50
) -> tuple[float, np.ndarray]:
    """An eigenpair near ``shift`` whose vector is orthogonal to the columns of ``found``."""
    eye = np.eye(len(matrix))

    def unit(v: np.ndarray) -> np.ndarray:
        for _ in range(2):  # the second time removes what rounding left
            v = v - found @ (found.T @ v)
            v = v / np.linalg.norm(v)
        return v

    vector, best = unit(start), None
    for step in range(steps):
        try:
            vector = unit(np.linalg.solve(matrix - shift * eye, vector))
        except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last digit
            shift += fine / 64
            continue
        value = float(vector @ matrix @ vector)
        residual = float(np.linalg.norm(matrix @ vector - value * vector))
        if best and residual >= best[0] and best[0] <= fine:
            break
        if best is None or residual < best[0]:
            best = residual, value, vector
        if step:  # two steps at the middle of the interval first, so that the nearest pair wins
            shift = value
    return best[1], best[2]
