"""Train/test splits and cross-validation folds that depend on the row id only.

``randomSplit`` assigns rows by partition-local random draws, so the same seed
gives different splits on different partitionings or after a retried task. Here
membership is a hash of the row id, so it is stable everywhere and the 60%
training split is always contained in the 70% one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vectorlab.functions.hashing import hash_fold, unit_hash

SEED = 11
N_FOLDS = 3


def with_split(df: DataFrame, row_id: str = "row_id", seed: int = SEED) -> DataFrame:
    """Add u (uniform hash), train_60 and train_70."""
    u = unit_hash(F.col(row_id), "split", seed)
    return (
        df.withColumn("u", u)
        .withColumn("train_60", F.col("u") < F.lit(0.6))
        .withColumn("train_70", F.col("u") < F.lit(0.7))
    )


def is_train(row_id: str, fraction: float, seed: int = SEED):
    return unit_hash(F.col(row_id), "split", seed) < F.lit(fraction)


def with_fold(
    df: DataFrame, row_id: str = "row_id", n_folds: int = N_FOLDS, seed: int = SEED
) -> DataFrame:
    return df.withColumn("fold", hash_fold(F.col(row_id), n_folds, seed))


def expand_fits(train: DataFrame, n_folds: int = N_FOLDS) -> DataFrame:
    """One copy of each training row per fit that uses it.

    Fit k < n_folds leaves fold k out; fit n_folds is the refit on all training
    rows. Each row therefore appears n_folds times.
    """
    folds = F.array(*[F.lit(k) for k in range(n_folds)])
    fits = F.concat(
        F.array(F.lit(n_folds)), F.filter(folds, lambda k: k != F.col("fold"))
    )
    return train.withColumn("fit", F.explode(fits))
