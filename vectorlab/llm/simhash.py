"""SimHash near-duplicates, found with a hierarchical index in Gray order.

Two fingerprints that differ in few bits agree on some choice of blocks of bits. The
upper nodes of the index hold these shared masked patterns. Below a node, fingerprints
stand in the order of their Gray rank, cut into leaves of limited size; a leaf keeps
the bits that all its members share. Whole leaves are skipped when these shared bits
alone differ too much. A frequent pattern spreads over many leaves and tasks.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vectorlab.llm.components import connected_components
from vectorlab.llm.rows import map_texts
from vectorlab.sources.storage import checkpoint_root

LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
LEAF = 1024
NODE_SCHEMA = "mask int, pattern long, leaf long, every long, any long, bits binary, ids binary, a long, b long"


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """The majority of each bit over the XXH64 hashes (seed 42) of a text's word shingles."""
    words = text.translate(LOWER).split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    k = min(shingle, len(words))
    starts = np.append(0, ends[:-1] + 1)[: len(words) - k + 1]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b], 42) for a, b in zip(starts.tolist(), ends[k - 1 :].tolist())], np.uint64)
    ones = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 65536):
        bits = np.unpackbits(hashes[part : part + 65536].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(documents: DataFrame, shingle: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, bits): each text's 64-bit fingerprint as a signed long; null and wordless texts have 0."""

    def make():
        def signed(t: bytes) -> int:
            return (fingerprint(t, shingle) ^ 1 << 63) - (1 << 63)

        return lambda texts: [list(map(signed, texts))]

    return map_texts(documents, make, "bits long", id_col, text_col, as_bytes=True)


def block_masks(distance: int, extra: int = 2) -> list[int]:
    """Masks of ``extra`` blocks out of ``distance + extra``: near fingerprints agree under one."""
    n = distance + extra
    edges = [64 * i // n for i in range(n + 1)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [sum(c) for c in combinations(blocks, extra)]


def star_links(bits: np.ndarray, ids: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the same fingerprints as all pairs within the distance, one per member at most."""
    bits = np.ascontiguousarray(bits).view(np.uint64)  # bitwise_count takes a signed number's absolute value
    label, n, size = np.arange(len(bits)), len(bits), 64
    nodes = [slice(i, min(i + size, n)) for i in range(0, n, size)]
    every = np.array([np.bitwise_and.reduce(bits[s]) for s in nodes])
    some = np.array([np.bitwise_or.reduce(bits[s]) for s in nodes])
    left, right = [], []
    for i, s in enumerate(nodes):
        shared = ~(every[i] ^ some[i]) & ~(every[i:] ^ some[i:])
        for j in i + np.flatnonzero(np.bitwise_count((every[i] ^ every[i:]) & shared) <= distance):
            a, b = np.nonzero(np.bitwise_count(bits[s, None] ^ bits[None, nodes[j]]) <= distance)
            left.append(a + s.start)
            right.append(b + nodes[j].start)
    a, b = np.concatenate(left), np.concatenate(right)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if (new == label).all():
            break
        label = new
    far = np.flatnonzero(label != np.arange(n))
    return ids[far], ids[label[far]]


def _rows(**columns) -> pa.RecordBatch:
    kinds = {"mask": pa.int32(), "bits": pa.binary(), "ids": pa.binary()}
    names = ("mask", "pattern", "leaf", "every", "any", "bits", "ids", "a", "b")
    size = len(next(iter(columns.values())))
    arrays = [pa.array(columns.get(n, [None] * size), kinds.get(n, pa.int64())) for n in names]
    return pa.RecordBatch.from_arrays(arrays, names)


def near_links(index: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``distance`` bits of each other.

    ``index`` has distinct fingerprints: bits, id.
    """
    spark = index.sparkSession
    checkpoint_root(spark)
    masks = [m - (1 << 64) if m >> 63 else m for m in block_masks(distance)]
    entries = index.select("bits", "id", F.posexplode(F.array(*map(F.lit, masks))).alias("mask", "m"))
    ordered = entries.select("mask", F.col("bits").bitwiseAND(F.col("m")).alias("pattern"), "bits", "id")
    ordered = ordered.withColumn("rank", F.col("bits"))
    for shift in (1, 2, 4, 8, 16, 32):
        ordered = ordered.withColumn("rank", F.col("rank").bitwiseXOR(F.shiftrightunsigned("rank", shift)))
    keys = ("mask", "pattern", "rank")
    placed = ordered.repartitionByRange(*keys).sortWithinPartitions(*keys)

    def leaves(batches):
        part, made, first = TaskContext.get().partitionId() << 32, 0, True
        kept = None  # the last group seen so far, which may go on
        split = False  # whether earlier members of that group have become a leaf

        def leaf(mask, pattern, bits, ids, whole):
            nonlocal made
            made += 1
            if len(bits) > 1:
                a, b = star_links(bits, ids, distance)
                if len(a):
                    yield _rows(a=a, b=b)
            if not whole:
                ends = [int(f.reduce(bits)) for f in (np.bitwise_and, np.bitwise_or)]
                yield _rows(mask=[mask], pattern=[pattern], leaf=[part + made], every=ends[:1], any=ends[1:],
                            bits=[bits.tobytes()], ids=[ids.tobytes()])

        for batch in batches:
            got = [batch.column(c).to_numpy(zero_copy_only=False) for c in ("mask", "pattern", "bits", "id")]
            if kept is not None:
                got = [np.concatenate(x) for x in zip(kept, got)]
            mask, pattern, bits, ids = got
            if not len(mask):
                continue
            starts = np.flatnonzero(np.append(True, (mask[1:] != mask[:-1]) | (pattern[1:] != pattern[:-1])))
            stops = np.append(starts[1:], len(mask))
            for k in np.flatnonzero((stops - starts > 1) | (starts == 0)):
                a, b = int(starts[k]), int(stops[k])
                last = b == len(mask)
                while b - a > LEAF or (not last and b > a):
                    end = min(b, a + LEAF)
                    whole = not split and not first and a == starts[k] and end == b
                    yield from leaf(mask[a], pattern[a], bits[a:end], ids[a:end], whole)
                    a, split = end, True
                starts[k] = a
                if not last:
                    first = split = False
            if len(starts) > 1 and stops[-1] - starts[-1] == 1:
                split = first = False
            kept = [x[starts[-1] :] for x in got]
        if kept is not None and len(kept[0]):
            yield from leaf(kept[0][0], kept[1][0], kept[2], kept[3], False)

    found = placed.mapInArrow(leaves, NODE_SCHEMA).checkpoint()
    nodes = found.where(F.col("bits").isNotNull()).drop("a", "b")
    one, two = (nodes.select("mask", "pattern", *(F.col(c).alias(c + n) for c in ("leaf", "every", "any", "bits", "ids"))) for n in "12")
    changed = F.col("every1").bitwiseXOR(F.col("any1")).bitwiseOR(F.col("every2").bitwiseXOR(F.col("any2")))
    apart = F.bit_count(F.col("every1").bitwiseXOR(F.col("every2")).bitwiseAND(F.bitwise_not(changed)))
    pairs = one.join(two, ["mask", "pattern"]).where(F.col("leaf1") < F.col("leaf2")).where(apart <= distance)

    def across(batches):
        for batch in batches:
            for row in batch.to_pylist():
                bits = np.frombuffer(row["bits1"] + row["bits2"], np.int64)
                a, b = star_links(bits, np.frombuffer(row["ids1"] + row["ids2"], np.int64), distance)
                if len(a):
                    yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    crossing = pairs.select("bits1", "bits2", "ids1", "ids2").mapInArrow(across, "a long, b long")
    return found.where(F.col("a").isNotNull()).select("a", "b").union(crossing)


def near_duplicates(
    documents: DataFrame, shingle: int = 3, distance: int = 3, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(id, fingerprint, component_id) for each document; ids are longs.

    Fingerprints link at ``distance`` differing bits or fewer; a component is named by
    its smallest id. Null, empty and wordless texts share the fingerprint zero. Rows
    with a null id get the component of their fingerprint, or null if it has no other.
    """
    checkpoint_root(documents.sparkSession)
    marked = fingerprints(documents.withColumn(id_col, F.col(f"`{id_col}`").cast("long")), shingle, id_col, text_col).checkpoint()
    firsts = marked.groupBy("bits").agg(F.min(id_col).alias("id")).checkpoint()
    groups = connected_components(near_links(firsts.where("id is not null"), distance))
    named = firsts.join(groups, F.col("id") == F.col("node"), "left").select("bits", F.coalesce("component", "id").alias("component_id"))
    return marked.join(named, "bits").select(
        id_col, F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )
