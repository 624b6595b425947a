"""Reliable intermediate storage.

Iterative fits re-read their input many times. Their input is materialised with
``DataFrame.checkpoint`` in the cluster's shared checkpoint folder, so losing an
executor costs a re-read, not a replay of the parse and PCA lineage. The folder
comes from the session (``spark.checkpoint.dir``); the library never picks a
machine-local folder of its own.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def checkpoint_root(spark: SparkSession) -> str:
    root = spark.sparkContext.getCheckpointDir()
    if root is None:
        conf = spark.conf.get("spark.checkpoint.dir", None)
        if not conf:
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder"
            )
        spark.sparkContext.setCheckpointDir(conf)
        root = spark.sparkContext.getCheckpointDir()
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for tables written by one run."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/vectorlab-{name}-{uuid.uuid4().hex}"


def stored(table: DataFrame, name: str) -> DataFrame:
    """``table`` as written to the shared folder, so that it is computed once however often it is read.

    Its true size then tells Spark whether a join can broadcast it.
    """
    path = scratch_path(table.sparkSession, name)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


BYTES_PER_TASK = 64 << 20


def _row_bytes(df: DataFrame) -> Column:
    """About how many bytes a row takes: its numbers, the elements of its arrays and its packed values."""
    arrays = [8 * F.greatest(F.size(c), F.lit(0)) for c, kind in df.dtypes if kind.startswith("array")]
    packed = [F.coalesce(F.length(c), F.lit(0)) for c, kind in df.dtypes if kind == "binary"]
    return sum(arrays + packed, F.lit(16 * len(df.columns)))


def reliable(df: DataFrame, resize: bool = False) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and keep it cached.

    The rows are computed once: they are cached first, so writing the checkpoint
    reads the cache instead of recomputing the lineage. The returned DataFrame
    reads from the checkpoint (which is what survives executor loss) and is
    itself cached for the repeated passes of an iterative fit.

    With ``resize``, the rows are first coalesced (no shuffle) to partitions of about
    ``BYTES_PER_TASK``: each pass of an iterative fit then runs as many tasks as the
    data needs, not as many as the upstream shuffle produced.
    """
    checkpoint_root(df.sparkSession)
    staged = df.persist(StorageLevel.MEMORY_AND_DISK)
    sized = staged
    if resize:
        n_bytes = staged.agg(F.sum(_row_bytes(staged).cast("long"))).first()[0] or 0
        wanted = max(1, -(-n_bytes // BYTES_PER_TASK))
        if wanted < staged.rdd.getNumPartitions():
            sized = staged.coalesce(wanted)
    saved = sized.checkpoint(eager=True).persist(StorageLevel.MEMORY_AND_DISK)
    saved.count()
    staged.unpersist()
    return saved
