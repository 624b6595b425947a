"""Approximate top principal components by randomized subspace iteration.

For wide or very large sets the d x d covariance is the expensive part: it costs
O(n d^2) per pass and its d^2 partial sums travel per task. Subspace iteration
only ever multiplies the centred rows by a d x p block (p = k + oversampling):

    Y = C Q = sum_rows (x - mean) ((x - mean) . Q) / (n - 1)      one pass, O(n d p)
    Q = orth(Y)                                                    on the driver, d x p

Every pass is one ``mapInPandas`` fold (numpy per Arrow batch) plus a keyed sum
of d x p partials, for all sets together. Iteration stops when the Ritz values
of ``Q^T C Q`` change by less than ``tol`` (relative). Ritz values converge
as the square of the subspace angle, so a change of 1e-7 leaves eigenvalues far
inside 1% and separated components with cosines above 0.999. The final Rayleigh-Ritz step gives
orthonormal components; they get the same sign rule as the exact fit.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vectorlab.operators.pca import sign_fix
from vectorlab.operators.reduce import pack, sum_by_key
from vectorlab.operators.stats import group_moments
from vectorlab.sources.storage import reliable


def _block_partials(group_cols: list[str], blocks: dict[tuple, np.ndarray]):
    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        acc: dict[tuple, np.ndarray] = {}
        for pdf in batches:
            if pdf.empty:
                continue
            for key, part in pdf.groupby(group_cols, sort=False, dropna=False):
                key = key if isinstance(key, tuple) else (key,)
                q = blocks.get(key)
                if q is None:
                    continue
                x = np.vstack(part["_c"].to_numpy()).astype(np.float64, copy=False)
                y = x.T @ (x @ q)
                if key in acc:
                    acc[key] += y
                else:
                    acc[key] = y
        yield pd.DataFrame(
            [(*key, pack(y.ravel())) for key, y in acc.items()], columns=[*group_cols, "_v"]
        )

    return fold


def approximate_components(
    vectors: DataFrame,
    group_cols: Sequence[str] = ("set_name",),
    k: int = 8,
    oversample: int = 8,
    max_iter: int = 1000,
    tol: float = 1e-7,
    seed: int = 11,
    features: str = "features",
) -> DataFrame:
    """Top ``k`` components per group: group cols, component, feature, loading, eigenvalue."""
    group_cols = list(group_cols)
    spark = vectors.sparkSession
    key_fields = [f for f in vectors.schema.fields if f.name in group_cols]
    moments = (
        group_moments(vectors, group_cols, features)
        .where((F.col("n") >= 2) & (F.size("mean") >= k))
        .select(*group_cols, "n", "mean")
        .collect()
    )
    # one small row per group, so the means travel as a local table
    means = spark.createDataFrame(
        [(*[r[g] for g in group_cols], list(r["mean"])) for r in moments],
        T.StructType([*key_fields, T.StructField("mean", T.ArrayType(T.DoubleType()))]),
    )
    centred = reliable(
        vectors.join(means, group_cols).select(
            *group_cols,
            F.zip_with(F.col(features), F.col("mean"), lambda a, b: a - b).alias("_c"),
        )
    )
    out_rows = []
    try:
        sizes = {tuple(r[g] for g in group_cols): (int(r["n"]), len(r["mean"])) for r in moments}
        rng = np.random.default_rng(seed)
        blocks: dict[tuple, np.ndarray] = {}
        for key, (_, d) in sorted(sizes.items()):
            p = min(d, k + oversample)
            blocks[key] = np.linalg.qr(rng.standard_normal((d, p)))[0]
        ritz: dict[tuple, np.ndarray] = {}
        result: dict[tuple, tuple] = {}
        active = dict(blocks)
        n_tasks = centred.rdd.getNumPartitions()
        schema = T.StructType([*key_fields, T.StructField("_v", T.BinaryType())])
        for _ in range(max_iter):
            if not active:
                break
            sums = sum_by_key(
                centred.mapInPandas(_block_partials(group_cols, active), schema),
                group_cols, n_tasks, len(active),
            )
            nxt = {}
            for key, q in active.items():
                n, d = sizes[key]
                y = sums[key].reshape(d, q.shape[1]) / (n - 1)
                b = q.T @ y
                values, vecs = np.linalg.eigh((b + b.T) / 2.0)
                order = np.argsort(values)[::-1]
                values, vecs = values[order], vecs[:, order]
                result[key] = (values[:k], q @ vecs[:, :k])
                prev = ritz.get(key)
                ritz[key] = values[:k]
                settled = prev is not None and np.all(
                    np.abs(values[:k] - prev) <= tol * np.maximum(np.abs(values[:k]), 1e-300)
                )
                if q.shape[1] == d or settled:
                    continue
                nxt[key] = np.linalg.qr(y)[0]
            active = nxt
        if active:
            raise RuntimeError(f"components of {len(active)} groups did not settle in {max_iter} passes")
        for key, (values, comps) in result.items():
            comps = sign_fix(comps)
            for c in range(comps.shape[1]):
                for j in range(comps.shape[0]):
                    out_rows.append((*key, c, j, float(comps[j, c]), float(values[c])))
    finally:
        centred.unpersist()
    schema = T.StructType(
        [
            *key_fields,
            T.StructField("component", T.IntegerType()),
            T.StructField("feature", T.IntegerType()),
            T.StructField("loading", T.DoubleType()),
            T.StructField("eigenvalue", T.DoubleType()),
        ]
    )
    return spark.createDataFrame(out_rows, schema)
