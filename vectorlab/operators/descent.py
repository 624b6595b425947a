"""Full-batch gradient descent for linear SVM and least squares, per group.

The recurrence (step 1.0, no intercept, zero start, full batch)::

    for t = 1..T:   eta = step / sqrt(t)
                    w_t = (1 - eta * reg) * w_(t-1) - eta * mean(g)
    SVM:            reg = 0.01;  s = 2y - 1;  g = -s x  if s (w . x) < 1  else 0
    least squares:  reg = 0;     g = (w . x - y) x
    stop after t >= 2 once |w_t - w_(t-1)| < tol * max(|w_t|, 1)

SVM: the hinge indicator depends on the current weights, so every step needs one
pass over the training rows. All groups advance together: per step, every task
folds its packed blocks of rows into one (k + 1)-vector per group with numpy
(margins as ``X @ w``), and the partials are added as a tree.
Only the weights (groups x k doubles) travel between the driver and the tasks.

Least squares: ``mean(g) = (S w - b) / n`` with ``S = sum x x^T`` and
``b = sum y x``, so one aggregate pass gives every group's sufficient statistics
and the steps replay exactly on k x k matrices, distributed over groups with
``mapInPandas``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vectorlab.functions.vectors import dot
from vectorlab.operators.blocks import RowBlocks
from vectorlab.operators.kernels import hinge_sums
from vectorlab.operators.reduce import pack

SVM_REG = 0.01
MAX_ITER = 100
TOLERANCE = 0.001


def _key_fields(df: DataFrame, group_cols: list[str]) -> list[T.StructField]:
    return [f for f in df.schema.fields if f.name in group_cols]


def hinge_partials(group_cols: list[str], weights: dict[tuple, np.ndarray], k: int):
    """Per task: sum of hinge subgradients (k values) and of hinge losses per group."""

    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        acc: dict[tuple, np.ndarray] = {}
        for pdf in batches:
            if pdf.empty:
                continue
            for key, part in pdf.groupby(group_cols, sort=False, dropna=False):
                key = key if isinstance(key, tuple) else (key,)
                w = weights.get(key)
                if w is None:
                    continue
                x = np.vstack(part["_x"].to_numpy()).astype(np.float64, copy=False)
                s = part["_s"].to_numpy(dtype=np.float64)
                vec = hinge_sums(x, s, w)
                if key in acc:
                    acc[key] += vec
                else:
                    acc[key] = vec
        yield pd.DataFrame(
            [(*key, pack(vec)) for key, vec in acc.items()], columns=[*group_cols, "_v"]
        )

    return fold


def svm_descent(
    examples: DataFrame,
    group_cols: Sequence[str] = ("set_name",),
    features: str = "projected",
    label: str = "label",
    iterations: int = MAX_ITER,
    step: float = 1.0,
    reg: float = SVM_REG,
    tol: float = TOLERANCE,
    trace: bool = False,
) -> tuple[DataFrame, DataFrame | None]:
    """Fit SVM weights per group on ``examples`` (all rows are training rows).

    The rows are packed into blocks once, and every step is one pass over the blocks of all groups.
    Returns ``(weights, trace)``: weights has group cols, weights ARRAY<DOUBLE>,
    iterations INT; trace (when asked) has group cols, t, weight_norm, objective,
    step_change, where objective = mean hinge loss + reg/2 * |w_t|^2.
    """
    group_cols = list(group_cols)
    spark = examples.sparkSession
    key_fields = _key_fields(examples, group_cols)
    with RowBlocks(examples, group_cols, features, label) as blocks:
        shapes = blocks.shapes()
        sizes = {key: n for key, (n, _) in shapes.items()}
        weights = {key: np.zeros(d) for key, (_, d) in shapes.items()}
        done: dict[tuple, int] = {}
        traces: dict[tuple, list] = {key: [] for key in sizes}

        def pass_over(active: dict[tuple, np.ndarray]) -> dict[tuple, tuple[np.ndarray, float]]:
            sums = blocks.add_up(lambda key, x, y: {key: hinge_sums(x, 2.0 * y - 1.0, active[key])} if key in active else {})
            return {key: (vec[:-1], float(vec[-1])) for key, vec in sums.items()}

        for t in range(1, iterations + 1):
            active = {key: w for key, w in weights.items() if key not in done}
            if not active:
                break
            grads = pass_over(active)
            eta = step / math.sqrt(t)
            for key, w in active.items():
                g_sum, hinge = grads[key]
                n = sizes[key]
                if trace and t > 1:
                    traces[key][-1][2] = hinge / n + reg / 2.0 * float(w @ w)
                new_w = (1.0 - eta * reg) * w - eta * (g_sum / n)
                change = float(np.linalg.norm(new_w - w))
                weights[key] = new_w
                if trace:
                    traces[key].append([t, float(np.linalg.norm(new_w)), None, change])
                if t > 1 and change < tol * max(float(np.linalg.norm(new_w)), 1.0):
                    done[key] = t
            if t == iterations:
                for key in active:
                    done.setdefault(key, t)
        if trace and weights:
            final = pass_over(weights)
            for key, w in weights.items():
                if traces[key]:
                    traces[key][-1][2] = final[key][1] / sizes[key] + reg / 2.0 * float(w @ w)

    out_schema = T.StructType(
        [
            *key_fields,
            T.StructField("weights", T.ArrayType(T.DoubleType())),
            T.StructField("iterations", T.IntegerType()),
        ]
    )
    weights_df = spark.createDataFrame(
        [(*key, [float(v) for v in w], int(done.get(key, iterations))) for key, w in weights.items()],
        out_schema,
    )
    trace_df = None
    if trace:
        trace_schema = T.StructType(
            [
                *key_fields,
                T.StructField("t", T.IntegerType()),
                T.StructField("weight_norm", T.DoubleType()),
                T.StructField("objective", T.DoubleType()),
                T.StructField("step_change", T.DoubleType()),
            ]
        )
        trace_df = spark.createDataFrame(
            [(*key, *rec) for key, recs in traces.items() for rec in recs], trace_schema
        )
    return weights_df, trace_df


# --------------------------------------------------------------------------- least squares


def normal_statistics(
    examples: DataFrame,
    group_cols: Sequence[str],
    k: int,
    features: str = "projected",
    label: str = "label",
) -> DataFrame:
    """Per group: n, sum of x x^T (row-major k x k), sum of y x, sum of y^2."""
    group_cols = list(group_cols)
    x = F.col(features)
    y = F.col(label)
    aggs = [F.count(F.lit(1)).alias("n"), F.sum(y * y).alias("yy")]
    aggs += [F.sum(x[i] * x[j]).alias(f"s_{i}_{j}") for i in range(k) for j in range(i, k)]
    aggs += [F.sum(y * x[i]).alias(f"b_{i}") for i in range(k)]
    stats = examples.groupBy(*group_cols).agg(*aggs)
    gram = [F.col(f"s_{min(i, j)}_{max(i, j)}") for i in range(k) for j in range(k)]
    return stats.select(
        *group_cols,
        "n",
        "yy",
        F.array(*gram).alias("xx"),
        F.array(*[F.col(f"b_{i}") for i in range(k)]).alias("xy"),
    )


def _replay_least_squares(
    group_cols: list[str], iterations: int, step: float, tol: float, trace: bool
):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for rec in pdf.itertuples(index=False):
                n = float(rec.n)
                b = np.asarray(rec.xy, dtype=np.float64)
                k = b.shape[0]
                s = np.asarray(rec.xx, dtype=np.float64).reshape(k, k)
                w = np.zeros(k)
                taken = iterations
                steps = []
                with np.errstate(all="ignore"):
                    for t in range(1, iterations + 1):
                        grad = (s @ w - b) / n
                        new_w = w - (step / math.sqrt(t)) * grad
                        change = float(np.linalg.norm(new_w - w))
                        norm = float(np.linalg.norm(new_w))
                        w = new_w
                        steps.append((t, norm, change))
                        if t > 1 and change < tol * max(norm, 1.0):
                            taken = t
                            break
                key = [getattr(rec, g) for g in group_cols]
                if trace:
                    for t, norm, change in steps:
                        rows.append((*key, t, norm, change))
                else:
                    rows.append((*key, w.tolist(), taken))
            cols = (
                [*group_cols, "t", "weight_norm", "step_change"]
                if trace
                else [*group_cols, "weights", "iterations"]
            )
            yield pd.DataFrame(rows, columns=cols)

    return run


def least_squares_descent(
    examples: DataFrame,
    group_cols: Sequence[str] = ("set_name",),
    features: str = "projected",
    label: str = "label",
    k: int = 8,
    iterations: int = MAX_ITER,
    step: float = 1.0,
    tol: float = TOLERANCE,
) -> DataFrame:
    """Least-squares weights per group: group cols, weights ARRAY<DOUBLE>, iterations INT.

    Weights may grow without bound when the step is too large for the data; they
    are returned as computed (see :func:`least_squares_divergence`).
    """
    group_cols = list(group_cols)
    stats = normal_statistics(examples, group_cols, k, features, label)
    schema = T.StructType(
        [
            *_key_fields(examples, group_cols),
            T.StructField("weights", T.ArrayType(T.DoubleType())),
            T.StructField("iterations", T.IntegerType()),
        ]
    )
    return stats.mapInPandas(
        _replay_least_squares(group_cols, iterations, step, tol, False), schema
    )


def least_squares_divergence(
    examples: DataFrame,
    weights: DataFrame,
    group_cols: Sequence[str] = ("set_name",),
    features: str = "projected",
    label: str = "label",
) -> DataFrame:
    """Per group: iterations, train_mse at the final weights, zero_mse, diverged."""
    group_cols = list(group_cols)
    scored = examples.join(weights, group_cols).withColumn(
        "_r", dot(F.col(features), F.col("weights")) - F.col(label)
    )
    agg = scored.groupBy(*group_cols).agg(
        F.first("iterations").alias("iterations"),
        F.avg(F.col("_r") * F.col("_r")).alias("train_mse"),
        F.avg(F.col(label) * F.col(label)).alias("zero_mse"),
    )
    finite = ~F.isnan("train_mse") & (F.abs("train_mse") < F.lit(float("inf")))
    return agg.withColumn(
        "diverged", ~finite | (F.col("train_mse") > F.col("zero_mse"))
    )


def score_linear(
    examples: DataFrame,
    weights: DataFrame,
    group_cols: Sequence[str] = ("set_name",),
    features: str = "projected",
    out: str = "score",
) -> DataFrame:
    """``out`` = w . x for each row of a group that has weights."""
    group_cols = list(group_cols)
    return examples.join(weights.select(*group_cols, "weights"), group_cols).withColumn(
        out, dot(F.col(features), F.col("weights"))
    ).drop("weights")
