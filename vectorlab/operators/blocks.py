"""Training rows as packed numeric blocks, for fits that read them many times.

Rows are packed once: each block holds up to ``BLOCK_BYTES`` of one key's rows as a matrix and
their labels. What a task holds meanwhile is bounded too, however many keys there are. The blocks are written to the shared checkpoint folder and cached. A step of a
fit then works on whole matrices, and its sums are added as a tree, so the driver gets one
vector per key.

A step is one small Spark job, of which a fit takes up to a hundred in turn. It runs on the
blocks' partitions directly, as planning a query each time takes longer than the step.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import RDD
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vectorlab.operators.kernels import Sums, fold, matrices, merge
from vectorlab.sources.storage import reliable

BLOCK_BYTES = 4 << 20
HELD_BYTES = 16 * BLOCK_BYTES  # rows of all keys that a task holds before it hands out the largest block
FAN_IN = 64  # sums of one key that are added apart before they meet


def _pack(key_cols: list[str]):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept: dict[tuple, list[tuple[np.ndarray, np.ndarray]]] = {}
        sizes: dict[tuple, int] = {}

        def block(key: tuple) -> pd.DataFrame:
            x, y = (np.concatenate(part) for part in zip(*kept.pop(key)))
            sizes.pop(key)
            return pd.DataFrame([(*key, x.shape[1], x.tobytes(), y.tobytes())], columns=[*key_cols, "_d", "_x", "_y"])

        for pdf in batches:
            for key, rows in pdf.groupby(key_cols, sort=False, dropna=False):
                x = np.vstack(rows["_x"].to_numpy()).astype("<f8", copy=False)
                kept.setdefault(key, []).append((x, rows["_y"].to_numpy(dtype="<f8")))
                sizes[key] = sizes.get(key, 0) + x.nbytes
                if sizes[key] >= BLOCK_BYTES:
                    yield block(key)
                while sum(sizes.values()) > HELD_BYTES:
                    yield block(max(sizes, key=sizes.get))
        for key in list(kept):
            yield block(key)

    return run


class RowBlocks:
    """Blocks of (key, matrix, labels). Use it in a ``with`` block, which frees the cached rows."""

    def __init__(self, rows: DataFrame, key_cols: Sequence[str], features: str, label: str):
        key_cols = list(key_cols)
        plain = rows.select(*key_cols, F.col(features).alias("_x"), F.col(label).cast("double").alias("_y"))
        keys = [f for f in plain.schema.fields if f.name in key_cols]
        packed = [T.StructField("_d", T.IntegerType()), T.StructField("_x", T.BinaryType()), T.StructField("_y", T.BinaryType())]
        self.stored = reliable(plain.mapInPandas(_pack(key_cols), T.StructType([*keys, *packed])), resize=True)
        self.blocks: RDD = self.stored.rdd.map(matrices).persist()

    def __enter__(self) -> RowBlocks:
        return self

    def __exit__(self, *_) -> None:
        self.blocks.unpersist()
        self.stored.unpersist()

    def add_up(self, part: Callable[[tuple, np.ndarray, np.ndarray], Sums]) -> Sums:
        """The sums, by key, of what ``part`` returns for each block."""
        return self.blocks.mapPartitions(lambda blocks: [fold(blocks, part)]).treeAggregate({}, merge, merge)

    def shapes(self) -> dict[tuple, tuple[int, int]]:
        """The number of rows and features of each key."""
        sums = self.add_up(lambda key, x, y: {key: np.array([len(y), x.size])})
        return {key: (int(n), int(size // n)) for key, (n, size) in sums.items()}

    def finish_by_key(self, part: Callable, uses: Callable[[tuple], list[tuple]], finish: Callable) -> dict:
        """``finish(use, sums)`` for every use of the sums that ``part`` returns for each block.

        ``uses`` lists what a block's key counts for. The sums stay in the tasks, where each key's
        are added in two steps, so that no task gets one from every other.
        """

        def slots(index: int, blocks: Iterator[tuple]) -> list[tuple]:
            return [((key, index % FAN_IN), vec) for key, vec in fold(blocks, part).items()]

        tasks = self.blocks.getNumPartitions()
        sums = self.blocks.mapPartitionsWithIndex(slots)
        if tasks > 1:
            sums = sums.reduceByKey(np.add, tasks)
        used = sums.flatMap(lambda item: [(use, item[1]) for use in uses(item[0][0])]).reduceByKey(np.add, tasks)
        return dict(used.map(lambda item: (item[0], finish(*item))).collect())
