"""Summing per-task partial vectors by key, for iterative fits.

Iterative fits (SVM descent, logistic Newton steps) emit one partial vector per
(task, key) and need the per-key totals on the driver to take the next step.
Partials travel as packed float64 bytes (column ``_v``), which costs one Python
object per partial instead of one per number.

They are added as a tree: each task adds at most ``FAN_IN`` partials of a key, until
one vector per key is left for the driver. A key that every task holds rows of
therefore never sends all its partials to one place.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FAN_IN = 64  # partials of one key that a task adds up


def pack(vec: np.ndarray) -> bytes:
    return np.ascontiguousarray(vec, dtype="<f8").tobytes()


def unpack(blob: bytes) -> np.ndarray:
    return np.frombuffer(blob, dtype="<f8").copy()


def _add_by_key(key_cols: list[str]):
    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        acc: dict[tuple, np.ndarray] = {}
        for pdf in batches:
            keys = zip(*(pdf[c].tolist() for c in key_cols))
            for key, blob in zip(keys, pdf["_v"].tolist()):
                vec = unpack(blob)
                if key in acc:
                    acc[key] += vec
                else:
                    acc[key] = vec
        yield pd.DataFrame(
            [(*key, pack(vec)) for key, vec in acc.items()], columns=[*key_cols, "_v"]
        )

    return add


def sum_by_key(
    partials: DataFrame, key_cols: Sequence[str], n_tasks: int, n_keys: int, fan_in: int = FAN_IN
) -> dict[tuple, np.ndarray]:
    """Per-key sum of the packed ``_v`` vectors that ``n_tasks`` partitions hold for ``n_keys`` keys."""
    slots = [*key_cols, "_slot"]
    partials = partials.select(*key_cols, F.spark_partition_id().alias("_slot"), "_v")
    left = n_tasks
    while left > 1:
        left = -(-left // fan_in)
        partials = partials.withColumn("_slot", F.floor(F.col("_slot") / fan_in).cast("int"))
        tasks = max(1, min(n_keys * left, n_tasks))
        partials = partials.repartition(tasks, *slots).mapInPandas(_add_by_key(slots), partials.schema)
    out: dict[tuple, np.ndarray] = {}
    for r in partials.collect():
        key = tuple(r[c] for c in key_cols)
        out[key] = out[key] + unpack(r["_v"]) if key in out else unpack(r["_v"])
    return out
