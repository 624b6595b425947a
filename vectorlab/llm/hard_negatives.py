"""Hard negatives for contrastive training, from blocks of vectors with zone maps.

The vectors are sorted along a Hilbert curve and written as Parquet in blocks of
neighbours. Beside each block stand the smallest and largest value of every dimension and
the labels in it. Interval arithmetic turns these into bounds on the inner products of an
anchor with the whole block, so an anchor's windows of scores read only the blocks that can
reach them. How many blocks that spares depends on the data: with strong clusters most,
with directions spread evenly over many dimensions none.

Windows are searched in batches of bounded size, each against all blocks it needs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vectorlab.llm.hilbert import hilbert_keys
from vectorlab.llm.rows import arrow_rows
from vectorlab.llm.vectors import common_width, is_usable, rows_of
from vectorlab.sources.storage import scratch_path

#: Vectors in a block, and blocks that a task holds at once.
BLOCK_ROWS, BLOCKS_AT_ONCE = 1024, 16
#: Windows searched in one pass over the blocks. They are broadcast.
PASS_WINDOWS = 16_384
#: The curve runs through this many of the most varying dimensions, with this many bits for each.
CURVE_DIMS, CURVE_BITS = 9, 7
#: Scores held at once while a block is compared.
CELLS = 1 << 21
LEAST, MOST = -(1 << 62), 1 << 62

BLOCK = "block long, ids array<long>, kinds array<long>, anchors array<boolean>, x binary, low array<long>, high array<long>, labels array<long>"


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of the whole-numbered rows of ``a`` and ``b``."""
    most = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    if most < 2**53:
        return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64)
    return a @ b.T


def along_curve(vectors: DataFrame) -> DataFrame:
    """``vectors`` (id, kind, anchor, x) with ``place``, their position along the curve."""
    spread = vectors.agg(Summarizer.metrics("variance", "min", "max").summary(array_to_vector(F.col("x").cast("array<double>"))).alias("s"))
    found = spread.select(*(vector_to_array(f"s.{c}").alias(c) for c in ("variance", "min", "max"))).first()
    dims = np.argsort(-np.array(found["variance"]), kind="stable")[:CURVE_DIMS]
    low, high = np.array(found["min"])[dims], np.array(found["max"])[dims]
    size = np.maximum(high - low, 1.0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = rows_of(batch.column("x"))[:, dims] if batch.num_rows else np.zeros((0, len(dims)))
            cells = np.minimum((x - low) / size * (1 << CURVE_BITS), (1 << CURVE_BITS) - 1).astype(np.int64)
            yield batch.append_column("place", pa.array(hilbert_keys(cells, CURVE_BITS)))

    return vectors.mapInArrow(run, "id long, kind long, anchor boolean, x array<long>, place long")


def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of consecutive rows, numbered in the order of the partitions."""
    schema = pa.schema(
        [("block", pa.int64())]
        + [(c, pa.list_(pa.int64())) for c in ("ids", "kinds")]
        + [("anchors", pa.list_(pa.bool_())), ("x", pa.binary())]
        + [(c, pa.list_(pa.int64())) for c in ("low", "high", "labels")]
    )
    number = TaskContext.get().partitionId() << 40

    def block(rows: pa.Table) -> pa.RecordBatch:
        x = rows_of(rows["x"].combine_chunks())
        kinds = rows["kind"].to_numpy()
        cells = [number, rows["id"].to_numpy(), kinds, rows["anchor"].to_pylist(), x.astype("<i8").tobytes(), x.min(axis=0), x.max(axis=0), np.unique(kinds)]
        return pa.RecordBatch.from_arrays([pa.array([c], type=f.type) for c, f in zip(cells, schema)], schema=schema)

    kept, n = [], 0
    for batch in batches:
        kept.append(batch)
        n += batch.num_rows
        while n >= BLOCK_ROWS:
            rows = pa.Table.from_batches(kept)
            yield block(rows.slice(0, BLOCK_ROWS))
            number += 1
            n -= BLOCK_ROWS
            kept = rows.slice(BLOCK_ROWS).to_batches()
    if n:
        yield block(pa.Table.from_batches(kept))


def write_blocks(vectors: DataFrame, path: str) -> DataFrame:
    """Write ``vectors`` (id, kind, anchor, x) in blocks along the curve, and return those."""
    spark = vectors.sparkSession
    # Copies of one vector share their place; the id lets them spread over partitions.
    ordered = along_curve(vectors).repartitionByRange("place", "id").sortWithinPartitions("place", "id")
    with arrow_rows(spark, BLOCK_ROWS):
        ordered.mapInArrow(pack_blocks, BLOCK).write.parquet(path)
    return spark.read.schema(BLOCK).parquet(path)


def block_anchors(blocks: DataFrame) -> DataFrame:
    """(anchor, kind, x, block) for every anchor. An id that occurs again counts once."""
    schema = "anchor long, kind long, x array<long>, block long"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for b in batch.to_pylist():
                ours = np.flatnonzero(b["anchors"])
                x = np.frombuffer(b["x"], "<i8").reshape(len(b["ids"]), -1)[ours]
                arrays = [np.array(b["ids"])[ours], np.array(b["kinds"])[ours], list(x), np.full(len(ours), b["block"])]
                kinds = [pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(a, type=k) for a, k in zip(arrays, kinds)], names=["anchor", "kind", "x", "block"])

    found = blocks.select("block", "ids", "kinds", "anchors", "x").mapInArrow(run, schema)
    first = found.groupBy("anchor").agg(F.min(F.struct("kind", "x", "block")).alias("a"))
    return first.select("anchor", "a.kind", "a.x", "a.block")


class Windows:
    """Some windows of scores, and which rows may fill them: those of the anchor's label, or all others."""

    def __init__(self, table: pa.Table, same: bool, top: int):
        self.anchor, self.partner, self.kind, self.low, self.high = (
            table[c].to_numpy() for c in ("anchor", "partner", "kind", "low", "high")
        )
        self.x = rows_of(table["x"].combine_chunks())
        self.up, self.down = np.maximum(self.x, 0), np.minimum(self.x, 0)
        self.same, self.top = same, top

    def reach(self, low: np.ndarray, high: np.ndarray, labels: np.ndarray, least: np.ndarray) -> np.ndarray:
        """The windows that a block within these bounds may fill with scores of ``least`` or more."""
        low, high = np.array(low)[None], np.array(high)[None]
        most = (products(self.up, high) + products(self.down, low))[:, 0]
        fewest = (products(self.up, low) + products(self.down, high))[:, 0]
        has = np.isin(self.kind, labels)
        fits = has if self.same else ~has | (len(labels) > 1)
        return np.flatnonzero(fits & (most >= np.maximum(self.low, least)) & (fewest <= self.high))

    def matches(self, ours: np.ndarray, ids: np.ndarray, kinds: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, ...]:
        """(window, id, score) of a block's rows that may be among a window's first ``top``."""
        scores = products(self.x[ours], x)
        fits = (scores >= self.low[ours, None]) & (scores <= self.high[ours, None])
        fits &= (self.kind[ours, None] == kinds) == self.same
        fits &= self.anchor[ours, None] != ids
        if len(ids) > self.top:
            least = np.partition(np.where(fits, scores, LEAST), -self.top, axis=1)[:, -self.top]
            fits &= scores >= least[:, None]
        w, c = np.nonzero(fits)
        return ours[w], ids[c], scores[w, c]

    def first(self, window: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> tuple[np.ndarray, ...]:
        """The first ``top`` of each window: higher scores first, then smaller ids."""
        order = np.lexsort((ids, -scores, window))
        window = window[order]
        kept = np.arange(len(window)) - np.searchsorted(window, window) < self.top
        order = order[kept]
        return window[kept], ids[order], scores[order]


def search(blocks: DataFrame, windows: DataFrame, same: bool, top: int) -> DataFrame:
    """The first ``top`` rows for each window: (anchor, partner, id, score, rank).

    ``windows`` has (anchor, partner, kind, x, low, high, block); ``block`` is where the anchor
    lies, so that each pass takes neighbours.
    """
    spark = blocks.sparkSession
    saved, out = scratch_path(spark, "windows"), scratch_path(spark, "found")
    n = windows.count()
    passes = max(1, -(-n // PASS_WINDOWS))
    if passes > 1:
        shares = [i / passes for i in range(1, passes)]
        cuts = windows.agg(F.percentile_approx("block", shares, 100 * passes)).first()[0]
        windows = windows.withColumn("pass", F.size(F.filter(F.lit(cuts), lambda c: c < F.col("block"))))
    else:
        windows = windows.withColumn("pass", F.lit(0))
    windows.write.partitionBy("pass").parquet(saved)
    for i in range(passes if n else 0):
        mine = spark.read.parquet(saved).where(F.col("pass") == i).drop("pass").toArrow()
        if mine.num_rows:
            search_pass(blocks, Windows(mine, same, top)).write.mode("append").parquet(out)
    schema = "anchor long, partner long, id long, score long"
    found = spark.read.schema(schema).parquet(out) if n else spark.createDataFrame([], schema)
    order = Window.partitionBy("anchor", "partner").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def search_pass(blocks: DataFrame, windows: Windows) -> DataFrame:
    """Each task's first rows for these windows, from the blocks that can hold any."""
    shared = blocks.sparkSession.sparkContext.broadcast(windows)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        w = shared.value
        least = np.full(len(w.anchor), LEAST)
        for batch in batches:
            zones = batch.to_pylist()
            needed = [z["block"] for z in zones if len(w.reach(z["low"], z["high"], z["labels"], least))]
            yield pa.RecordBatch.from_arrays([pa.array(needed, type=pa.int64())], names=["block"])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        w = shared.value
        least = np.full(len(w.anchor), LEAST)
        best = tuple(np.zeros(0, dtype=np.int64) for _ in range(3))
        for batch in batches:
            for b in batch.to_pylist():
                ids, kinds = np.array(b["ids"]), np.array(b["kinds"])
                x = np.frombuffer(b["x"], "<i8").reshape(len(ids), -1)
                ours = w.reach(b["low"], b["high"], b["labels"], least)
                step = max(1, CELLS // len(ids))
                parts = [w.matches(ours[i : i + step], ids, kinds, x) for i in range(0, len(ours), step)]
                best = w.first(*(np.concatenate(columns) for columns in zip(best, *parts)))
                # A window that is full only takes scores that reach its last one.
                last = np.flatnonzero(np.bincount(best[0], minlength=len(least)) == w.top)
                least[last] = best[2][np.searchsorted(best[0], last, side="right") - 1]
        arrays = [w.anchor[best[0]], w.partner[best[0]], best[1], best[2]]
        yield pa.RecordBatch.from_arrays([pa.array(a) for a in arrays], names=["anchor", "partner", "id", "score"])

    needed = blocks.select("block", "low", "high", "labels").mapInArrow(choose, "block long")
    rows = blocks.join(needed, "block", "left_semi")
    return rows.mapInArrow(scan, "anchor long, partner long, id long, score long")


def mine_hard_negatives(
    table: DataFrame,
    anchors: Column,
    positives: int = 5,
    negatives: int = 10,
    from_percent: int = 30,
    to_percent: int = 90,
    id_col: str = "vec_id",
    label_col: str = "label",
    vector_col: str = "embedding",
) -> DataFrame:
    """Hard negatives of every anchor and each of its positives.

    ``anchors`` says which rows are anchors. Vectors are whole numbers, scores their inner
    products. An anchor's positives are its best ``positives`` other rows of the same label;
    for each, the negatives are the best ``negatives`` rows of other labels whose score is
    ``from_percent`` to ``to_percent`` of the positive's. Ties go to the smaller id.

    Returns (anchor_id, positive_id, rank, negative_id, positive_score, negative_score). Rows
    with a null id, label or entry take no part, nor do vectors of another width than most or
    with entries too large for exact scores. Repeated rows are candidates each, but an anchor
    that occurs again is searched once.
    """
    spark = table.sparkSession
    x = F.col(f"`{vector_col}`")
    vectors = table.where(is_usable(x) & F.col(f"`{id_col}`").isNotNull() & F.col(f"`{label_col}`").isNotNull()).select(
        F.col(f"`{id_col}`").cast("long").alias("id"),
        F.xxhash64(F.col(f"`{label_col}`")).alias("kind"),
        F.coalesce(anchors, F.lit(False)).alias("anchor"),
        x.cast("array<long>").alias("x"),
    )
    width, _ = common_width(vectors)
    out = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    if not width:
        return spark.createDataFrame([], out)
    largest = int((2**54 / width) ** 0.5)
    vectors = vectors.where((F.size("x") == width) & F.forall("x", lambda c: F.abs(c) <= largest))
    with arrow_rows(spark, BLOCKS_AT_ONCE):
        blocks = write_blocks(vectors, scratch_path(spark, "vector-blocks"))
        seen = scratch_path(spark, "anchors")
        block_anchors(blocks).write.parquet(seen)
        every = spark.read.schema("anchor long, kind long, x array<long>, block long").parquet(seen)
        whole = every.withColumns({"partner": F.lit(0).cast("long"), "low": F.lit(LEAST), "high": F.lit(MOST)})
        partners = search(blocks, whole, same=True, top=positives).select("anchor", F.col("id").alias("partner"), F.col("score").alias("goal"))
        low = F.expr(f"(goal * {from_percent} + pmod(-goal * {from_percent}, 100)) div 100")  # rounded up
        high = F.expr(f"(goal * {to_percent} - pmod(goal * {to_percent}, 100)) div 100")  # rounded down
        ranges = partners.join(every, "anchor").withColumns({"low": low, "high": high})
        found = search(blocks, ranges.drop("goal"), same=False, top=negatives)
    return found.join(partners, ["anchor", "partner"]).select(
        F.col("anchor").alias("anchor_id"),
        F.col("partner").alias("positive_id"),
        F.col("rank").cast("int").alias("rank"),
        F.col("id").alias("negative_id"),
        F.col("goal").alias("positive_score"),
        F.col("score").alias("negative_score"),
    )
