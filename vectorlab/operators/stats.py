"""Per-group feature moments and sample covariance of vector columns.

Both are two-level aggregations, so no group is ever gathered in one task:

* moments use ``pyspark.ml.stat.Summarizer``, a JVM aggregate with a map-side
  partial step (count, mean, unbiased variance, min, max per position);
* covariance first centres each row on its group mean (a broadcast join of the
  small means table), then every task folds its rows into one d x d Gram matrix
  per group with numpy (BLAS ``X^T X`` on Arrow batches). The matrices travel in
  pieces of a few rows each. Every piece is summed on its own, in two steps, so no
  task gets a whole matrix from every other one.

Centring before the Gram keeps the sums well conditioned when feature means are
large relative to their spread.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def group_moments(
    vectors: DataFrame, group_cols: Sequence[str], features: str = "features"
) -> DataFrame:
    """Per group: n, mean, variance (divisor n - 1), min, max as arrays."""
    summary = Summarizer.metrics("count", "mean", "variance", "min", "max").summary(
        array_to_vector(F.col(features))
    )
    agg = vectors.groupBy(*group_cols).agg(summary.alias("s"))
    return agg.select(
        *group_cols,
        F.col("s.count").alias("n"),
        vector_to_array(F.col("s.mean")).alias("mean"),
        vector_to_array(F.col("s.variance")).alias("variance"),
        vector_to_array(F.col("s.min")).alias("min"),
        vector_to_array(F.col("s.max")).alias("max"),
    )


def feature_moments_long(moments: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """One row per (group, feature): n, mean, variance (null when n < 2), min, max."""
    exploded = moments.select(
        *group_cols,
        "n",
        F.posexplode(
            F.arrays_zip(
                F.col("mean").alias("mean"),
                F.col("variance").alias("variance"),
                F.col("min").alias("min"),
                F.col("max").alias("max"),
            )
        ).alias("feature", "m"),
    )
    return exploded.select(
        *group_cols,
        F.col("feature").cast("int").alias("feature"),
        "n",
        F.col("m.mean").alias("mean"),
        F.when(F.col("n") >= 2, F.col("m.variance")).alias("variance"),
        F.col("m.min").alias("min"),
        F.col("m.max").alias("max"),
    )


PIECE = 1 << 16  # entries of a matrix that travel together
SLOTS = 64  # sums of a piece that are added apart before they meet


def _gram_partials(group_cols: list[str], piece: int):
    key_fields = group_cols

    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        acc: dict[tuple, np.ndarray] = {}
        for pdf in batches:
            if pdf.empty:
                continue
            for key, part in pdf.groupby(key_fields, sort=False, dropna=False):
                key = key if isinstance(key, tuple) else (key,)
                x = np.vstack(part["centered"].to_numpy()).astype(np.float64, copy=False)
                gram = x.T @ x
                acc[key] = acc[key] + gram if key in acc else gram
        for key, gram in acc.items():
            step = max(1, piece // len(gram))
            for first in range(0, len(gram), step):
                part = gram[first : first + step].ravel()
                yield pd.DataFrame([(*key, first, part)], columns=[*key_fields, "first_row", "gram"])

    return fold


def group_covariance(
    vectors: DataFrame,
    group_cols: Sequence[str],
    features: str = "features",
    moments: DataFrame | None = None,
) -> DataFrame:
    """Sample covariance per group, one row per group.

    Columns: group cols, n, d, mean ARRAY<DOUBLE>, cov ARRAY<DOUBLE> (row-major d x d,
    divisor n - 1; groups with n < 2 are dropped). All rows of a group must have the
    same length.
    """
    group_cols = list(group_cols)
    if moments is None:
        moments = group_moments(vectors, group_cols, features)
    means = moments.select(*group_cols, "n", "mean")
    # Broadcast, as a shuffle by group would send a large group's rows to one task.
    centered = vectors.join(F.broadcast(means.drop("n")), group_cols).select(
        *group_cols,
        F.zip_with(F.col(features), F.col("mean"), lambda a, b: a - b).alias("centered"),
    )
    key_schema = [f for f in vectors.schema.fields if f.name in group_cols]
    out_schema = T.StructType(
        [*key_schema, T.StructField("first_row", T.IntegerType()),
         T.StructField("gram", T.ArrayType(T.DoubleType()))]
    )
    sums = centered.mapInPandas(_gram_partials(group_cols, PIECE), out_schema)
    sums = sums.withColumn("slot", F.pmod(F.spark_partition_id(), F.lit(SLOTS)))
    for keys in ([*group_cols, "first_row", "slot"], [*group_cols, "first_row"]):
        total = Summarizer.sum(array_to_vector("gram"))
        sums = sums.groupBy(*keys).agg(vector_to_array(total).alias("gram"))
    pieces = F.array_sort(F.collect_list(F.struct("first_row", "gram")))
    summed = sums.groupBy(*group_cols).agg(F.flatten(pieces["gram"]).alias("gram"))
    return (
        summed.join(means, group_cols)
        .where(F.col("n") >= 2)
        .select(
            *group_cols,
            "n",
            F.size("mean").alias("d"),
            "mean",
            F.transform(
                "gram", lambda v: v / (F.col("n") - F.lit(1))
            ).alias("cov"),
        )
    )


def covariance_long(cov: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Explode the row-major matrices into (group, i, j, cov)."""
    exploded = cov.select(*group_cols, "d", F.posexplode("cov").alias("k", "cov"))
    return exploded.select(
        *group_cols,
        F.floor(F.col("k") / F.col("d")).cast("int").alias("i"),
        F.pmod(F.col("k"), F.col("d")).cast("int").alias("j"),
        "cov",
    )
