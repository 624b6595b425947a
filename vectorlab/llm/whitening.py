"""Whitening of embedding vectors along their leading principal components.

Three passes over the vectors: sums, then the covariance of the centred vectors, then the
projection, whose own covariance shows how close to white the result is. Each task adds up
its rows, and partial sums are added as a tree, so only one matrix of the vectors' width
reaches the driver. There the eigenpairs are found by spectrum slicing.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vectorlab.llm.eigenpairs import leading_eigenpairs
from vectorlab.llm.vectors import common_width, is_usable, rows_of
from vectorlab.operators.reduce import pack, sum_by_key


@dataclass
class Whitening:
    """What a fit found. ``scale`` turns centred vectors into whitened ones, one column a component."""

    n: int
    sums: np.ndarray
    trace: float
    values: np.ndarray
    vectors: np.ndarray

    @property
    def scale(self) -> np.ndarray:
        """Null components, whose variance is only rounding, come out as NaN."""
        least = 1e-13 * self.trace
        with np.errstate(invalid="ignore", divide="ignore"):
            return self.vectors / np.sqrt(np.where(self.values > least, self.values, np.nan))


def add_up(vectors: DataFrame, width: int, part) -> np.ndarray:
    """The sum of ``part(matrix)`` over all rows of one width."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                mine = part(rows_of(batch.column(0)).astype(np.float64))
                total = mine if total is None else total + mine
        if total is not None:
            yield pa.RecordBatch.from_pandas(pd.DataFrame({"width": [width], "_v": [pack(total)]}))

    rows = vectors.where(F.size("x") == width).select("x")
    partials = rows.mapInArrow(run, "width long, _v binary")
    return sum_by_key(partials, ["width"], rows.rdd.getNumPartitions(), 1)[(width,)]


def fit_whitening(vectors: DataFrame, k: int = 8) -> Whitening | None:
    """Principal components of the vectors of the common width; None without any vector.

    Sums of whole numbers are exact up to 2**53.
    """
    width, n = common_width(vectors)
    if not n:
        return None
    sums = add_up(vectors, width, lambda x: x.sum(axis=0))
    mean = sums / n

    def products(x: np.ndarray) -> np.ndarray:
        centred = x - mean
        return (centred.T @ centred).ravel()

    covariance = add_up(vectors, width, products).reshape(width, width) / n
    values, axes = leading_eigenpairs((covariance + covariance.T) / 2, k)
    return Whitening(n, sums, float(np.trace(covariance)), values, axes)


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """The largest absolute entry of the whitened vectors' covariance minus the identity."""
    scale, mean = model.scale, model.sums / model.n
    scale = scale[:, np.isfinite(scale).all(axis=0)]
    k = scale.shape[1]

    def moments(x: np.ndarray) -> np.ndarray:
        white = (x - mean) @ scale
        return np.concatenate([white.sum(axis=0), (white.T @ white).ravel()])

    found = add_up(vectors, len(mean), moments)
    centre = found[:k] / model.n
    return float(np.abs(found[k:].reshape(k, k) / model.n - np.outer(centre, centre) - np.eye(k)).max(initial=0.0))


def whiten(table: DataFrame, k: int = 8, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """One row per usable vector and component: (id, component, n, deviation, whitened, explained, identity_error).

    Vectors that are null or empty, or hold a null or non-finite entry, take no part, nor do
    those of another width than most. ``deviation`` is the sum over the entries of
    (n x - sum)², exact for whole numbers and null if it exceeds a long. A component without
    any variance has null ``whitened``. Copies of a row each count and each get their rows.
    """
    schema = f"`{id_col}` {dict(table.dtypes)[id_col]}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    x = F.col(f"`{vector_col}`")
    vectors = table.where(is_usable(x)).select(F.col(f"`{id_col}`").alias("id"), x.alias("x"))
    model = fit_whitening(vectors, k)
    if model is None:
        return table.sparkSession.createDataFrame([], schema)
    error = identity_error(vectors, model)
    n, sums, scale = model.n, model.sums, model.scale
    explained = model.values / model.trace if model.trace else np.zeros(len(model.values))
    k = len(explained)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = rows_of(batch.column(1))
            white = (x - sums / n) @ scale
            rough = ((n * x.astype(np.float64) - sums) ** 2).sum(axis=1)
            fits = rough < 9.2e18
            whole = n * np.where(fits[:, None], x, 0).astype(np.int64) - sums.astype(np.int64)
            deviation = pa.array((whole**2).sum(axis=1), mask=~fits)
            size = len(x)
            arrays = [
                batch.column(0).take(pa.array(np.repeat(np.arange(size), k))),
                pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), size)),
                pa.array(np.full(size * k, n)),
                deviation.take(pa.array(np.repeat(np.arange(size), k))),
                pa.array(white.ravel(), mask=np.isnan(white.ravel())),
                pa.array(np.tile(explained, size)),
                pa.array(np.full(size * k, error)),
            ]
            yield pa.RecordBatch.from_arrays(
                arrays, names=[id_col, "component", "n", "deviation", "whitened", "explained", "identity_error"]
            )

    return vectors.where(F.size("x") == len(sums)).mapInArrow(run, schema)
