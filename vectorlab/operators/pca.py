"""Principal components per data set, and projection without centring.

Fitting is split in two:

1. the sample covariance per group comes from :func:`vectorlab.operators.stats.group_covariance`
   (distributed, partial sums per task);
2. each group's d x d matrix is decomposed with ``numpy.linalg.eigh`` inside
   ``mapInPandas`` over the covariance table, which has one small row per group.

Components are ordered by falling eigenvalue; each is signed so that its loading
of largest magnitude is positive (tie: lower feature index), which makes results
reproducible across runs and engines. Projection is ``X . V`` with the raw
features - the mean is not subtracted - and runs as a native expression after a
join with the small loadings table.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vectorlab.functions.vectors import project
from vectorlab.operators.stats import group_covariance

N_COMPONENTS = 8


def sign_fix(vectors: np.ndarray) -> np.ndarray:
    """Columns of ``vectors`` flipped so each one's largest-magnitude entry is positive."""
    idx = np.argmax(np.abs(vectors), axis=0)
    signs = np.sign(vectors[idx, np.arange(vectors.shape[1])])
    signs[signs == 0] = 1.0
    return vectors * signs


def _decompose(group_cols: list[str], k: int | None, clip: bool):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for rec in pdf.itertuples(index=False):
                d = int(rec.d)
                cov = np.asarray(rec.cov, dtype=np.float64).reshape(d, d)
                cov = (cov + cov.T) / 2.0
                values, vectors = np.linalg.eigh(cov)
                order = np.argsort(values, kind="stable")[::-1]
                values = values[order]
                vectors = sign_fix(vectors[:, order])
                if clip:
                    values = np.where(values < 0, 0.0, values)
                trace = float(np.trace(cov))
                keep = d if k is None else k
                cumulative = 0.0
                for c in range(keep):
                    share = values[c] / trace if trace != 0 else float("nan")
                    cumulative += share
                    rows.append(
                        (
                            *[getattr(rec, g) for g in group_cols],
                            c,
                            float(values[c]),
                            float(share),
                            float(cumulative),
                            vectors[:, c].tolist(),
                        )
                    )
            yield pd.DataFrame(
                rows,
                columns=[
                    *group_cols,
                    "component",
                    "eigenvalue",
                    "share",
                    "cumulative_share",
                    "vector",
                ],
            )

    return run


def eigen_components(
    cov: DataFrame, group_cols: Sequence[str], k: int | None = N_COMPONENTS, clip: bool = False
) -> DataFrame:
    """Top ``k`` (or all when None) eigenpairs per group of a covariance table.

    Groups narrower than ``k`` are skipped. Columns: group cols, component,
    eigenvalue, share (of the trace), cumulative_share, vector ARRAY<DOUBLE>.
    """
    group_cols = list(group_cols)
    if k is not None:
        cov = cov.where(F.col("d") >= k)
    key_schema = [f for f in cov.schema.fields if f.name in group_cols]
    schema = T.StructType(
        [
            *key_schema,
            T.StructField("component", T.IntegerType()),
            T.StructField("eigenvalue", T.DoubleType()),
            T.StructField("share", T.DoubleType()),
            T.StructField("cumulative_share", T.DoubleType()),
            T.StructField("vector", T.ArrayType(T.DoubleType())),
        ]
    )
    return cov.select(*group_cols, "d", "cov").mapInPandas(
        _decompose(group_cols, k, clip), schema
    )


def loadings_matrix(components: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """One row per group with ``loadings`` = ARRAY of component vectors in component order."""
    group_cols = list(group_cols)
    return components.groupBy(*group_cols).agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("component", "vector"))),
            lambda s: s["vector"],
        ).alias("loadings")
    )


def fit_pca(
    vectors: DataFrame,
    group_cols: Sequence[str] = ("set_name",),
    k: int = N_COMPONENTS,
    features: str = "features",
) -> DataFrame:
    """Fit k components per group: group cols, loadings ARRAY<ARRAY<DOUBLE>> (k x d).

    Groups need at least 2 rows and width >= k.
    """
    group_cols = list(group_cols)
    cov = group_covariance(vectors, group_cols, features)
    return loadings_matrix(eigen_components(cov, group_cols, k), group_cols)


def apply_pca(
    vectors: DataFrame,
    model: DataFrame,
    group_cols: Sequence[str] = ("set_name",),
    features: str = "features",
    out: str = "projected",
) -> DataFrame:
    """Project rows onto their group's loadings, without centring.

    The model table has one row per group (k x d doubles) and is broadcast, so a large
    group's rows stay spread; rows of groups without a model are dropped.
    """
    group_cols = list(group_cols)
    return vectors.join(F.broadcast(model), group_cols).withColumn(
        out, project(F.col(features), F.col("loadings"))
    ).drop("loadings")


def loadings_long(components: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """(group, component, feature, loading) rows from a components table."""
    group_cols = list(group_cols)
    return components.select(
        *group_cols, "component", F.posexplode("vector").alias("feature", "loading")
    ).withColumn("feature", F.col("feature").cast("int"))
