"""Line dedup across documents, with the built-in DataFrame functions only.

Lines are compared in lower case, with runs of white space as one space. Digits and signs
count, so rows that differ in their numbers are different text. Equal lines are one line.
An edit similarity of at least ``similarity`` links others. One occurrence per connected
group stays.

Candidates come from pigeonhole blocks of a wide SimHash. A line's parts are pairs of
neighbouring words, in short lines runs of six characters. Each of ten blocks holds the
majority bits of the parts dealt to it: those whose hashes come next after the block's own
point. A changed word changes only the blocks that its parts were dealt to, so near copies
of any length agree in some block. There each line is first compared with two that stand for
the block, which joins most copies at once. Then all lines of a block that are not connected
yet are compared with each other. Texts are read again for candidates only.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vectorlab.llm.components import connected_components
from vectorlab.sources.storage import checkpoint_root, stored

#: The evenly spaced points in the range of hashes at which the blocks of a fingerprint begin.
POINTS = [(i << 64) // 10 - (1 << 63) for i in range(10)]
#: Lines of up to SHORT characters are compared by runs of characters, those from LONG on by pairs of words.
#: Similar lines differ in length by a fifth at most, so two of them have one kind in common.
GRAM, LONG, SHORT = 6, 60, 75
#: Lines of one block that a task compares with as many others at once; larger blocks are cut up.
CELL = 512

#: Characters between words: white space and ASCII punctuation.
BETWEEN = "".join(f"\\x{ord(c):02x}" for c in sorted(string.whitespace + string.punctuation))


def normal_line(line: Column) -> Column:
    # Single spaces, the most frequent case, need no replacing.
    return F.trim(F.regexp_replace(F.lower(line), r"\s{2,}|[\t\x0B\f\r]", " "))


def has_letter(line: Column) -> Column:
    return line.rlike(f"[^{BETWEEN}0-9]")


def word_pairs(words: Column) -> Column:
    """Hashes of each two neighbouring words; a single word stands alone."""
    size = F.greatest(F.size(words) - 1, F.lit(1))
    return F.zip_with(F.slice(words, 1, size), F.slice(words, 2, size), lambda a, b: F.xxhash64(a, b))


def character_runs(line: Column) -> Column:
    starts = F.sequence(F.lit(1), F.greatest(F.length(line) - GRAM + 1, F.lit(1)))
    return F.transform(starts, lambda i: F.xxhash64(F.substr(line, i, F.lit(GRAM))))


def with_blocks(lines: DataFrame, hashes: str, name: str) -> DataFrame:
    """``lines`` with an array of blocks made from the array column ``hashes``; null where that is null.

    Two hashes are dealt to each block, the next ones from its point on, and after the
    largest the smallest again. A bit is set if more than half of them have it.
    """
    own = lines.withColumn("_own", F.sort_array(F.array_distinct(hashes)))
    placed = own.withColumn("_placed", F.sort_array(F.concat("_own", F.array(*map(F.lit, POINTS))))).withColumn(
        "_ring", F.concat("_own", F.slice("_own", 1, 2), F.slice("_own", 1, 2))
    )

    def block(point: Column, number: Column) -> Column:
        # As many points as the block's number stand before its own.
        at = (F.array_position("_placed", point) - number - 1).cast("int")
        return F.get("_ring", at).bitwiseAND(F.get("_ring", at + 1))

    blocks = F.array_distinct(F.transform(F.array(*map(F.lit, POINTS)), block))
    return placed.withColumn(name, F.when(F.col("_own").isNotNull(), blocks)).drop("_own", "_placed", "_ring")


def line_blocks(lines: DataFrame) -> DataFrame:
    """``lines`` with ``blocks``, the distinct blocks of the column ``line``."""
    size = F.length("line")
    words = lines.withColumn("_words", F.when(size >= LONG, F.split("line", " ")))
    parts = words.withColumn("_pairs", word_pairs(F.col("_words"))).withColumn(
        "_runs", F.when(size <= SHORT, character_runs(F.col("line")))
    )
    both = with_blocks(with_blocks(parts, "_pairs", "_long"), "_runs", "_short")
    none = F.array().cast("array<bigint>")
    return both.withColumn("blocks", F.concat(F.coalesce("_long", none), F.coalesce("_short", none))).drop(
        "_words", "_pairs", "_runs", "_long", "_short"
    )


def shared_blocks(lines: DataFrame) -> DataFrame:
    """(block, key, size, n, low, low_size, high, high_size) for lines that share a block with others.

    ``lines`` has the columns key, size and blocks; equal lines may repeat. ``n`` lines share
    the block, and those with its smallest and largest key stand for it.
    """
    entries = lines.select("key", "size", "blocks").distinct().select("key", "size", F.explode_outer("blocks").alias("block"))
    # Joins filter columns that could be null, each side in its own way; these never are.
    # So one exchange serves the aggregate and the join.
    entries = entries.select(*(F.coalesce(c, F.lit(0)).alias(c) for c in entries.columns)).repartition("block")
    ends = entries.groupBy("block").agg(
        F.count("key").alias("n"),
        F.min("key").alias("low"), F.min_by("size", "key").alias("low_size"),
        F.max("key").alias("high"), F.max_by("size", "key").alias("high_size"),
    ).where("low != high")
    return entries.join(ends, "block")


def lengths_allow(a: Column, b: Column, similarity: float) -> Column:
    return F.abs(a - b) <= F.greatest(a, b) * F.lit(1 - similarity) + F.lit(1e-9)


def head_pairs(shared: DataFrame, similarity: float) -> DataFrame:
    """Pairs (a, b) of each line and the two that stand for its block, if their lengths allow the similarity."""
    heads = F.array(*(F.struct(F.col(c).alias("key"), F.col(f"{c}_size").alias("size")) for c in ("low", "high")))
    met = shared.select("key", "size", F.explode(heads).alias("head"))
    return (
        met.where((F.col("key") != F.col("head.key")) & lengths_allow(F.col("size"), F.col("head.size"), similarity))
        .select(F.least("key", "head.key").alias("a"), F.greatest("key", "head.key").alias("b"))
        .distinct()
    )


def unconnected_pairs(shared: DataFrame, groups: DataFrame, similarity: float, cell: int = CELL) -> DataFrame:
    """All other pairs (a, b) of a block whose lines are in different ``groups`` and have fitting lengths.

    A block of many lines is dealt into parts; each two parts meet in a place of their own.
    """
    # In a block of three, each line has met both others.
    members = shared.where("n > 3").join(groups, F.col("key") == F.col("node"), "left").select(
        "block", "key", "size", F.coalesce("component", "key").alias("group"), F.ceil(F.col("n") / cell).alias("parts")
    )
    members = members.withColumn("part", F.pmod("key", "parts"))
    tasks = int(shared.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    place = ["block", "i", "j"]
    one = members.select("block", F.col("part").alias("i"), F.explode(F.sequence("part", F.col("parts") - 1)).alias("j"), "key", "size", "group")
    two = members.select(
        "block", F.explode(F.sequence(F.lit(0).cast("long"), "part")).alias("i"), F.col("part").alias("j"),
        F.col("key").alias("key2"), F.col("size").alias("size2"), F.col("group").alias("group2"),
    )
    met = one.repartition(tasks, *place).join(two.repartition(tasks, *place), place)
    new = (F.col("group") != F.col("group2")) & ((F.col("i") < F.col("j")) | (F.col("key") < F.col("key2")))
    return (
        met.where(new & lengths_allow(F.col("size"), F.col("size2"), similarity))
        .select(F.least("key", "key2").alias("a"), F.greatest("key", "key2").alias("b"))
        .distinct()
    )


def candidate_texts(texts: DataFrame, lines: DataFrame, keys: DataFrame) -> DataFrame:
    """(key, line) for the distinct ``keys``, read from one document each."""
    places = (
        lines.join(stored(keys, "line-keys"), "key")
        .groupBy("key").agg(F.min(F.struct("doc", "doc2", "pos")).alias("at"))
        .groupBy("at.doc", "at.doc2").agg(F.collect_list(F.struct("at.pos", "key")).alias("wanted"))
    )
    found = texts.join(stored(places, "line-places"), ["doc", "doc2"]).select(F.split("text", "\n").alias("all"), "wanted")
    found = found.select("all", F.explode("wanted").alias("w")).select("w.key", F.get("all", F.col("w.pos")).alias("line"))
    # Copies of a document give the same lines again.
    return stored(found.select("key", normal_line(F.col("line")).alias("line")).dropDuplicates(["key"]), "line-texts")


def similar_pairs(pairs: DataFrame, found: DataFrame, similarity: float) -> DataFrame:
    """The ``pairs`` (a, b) whose texts in ``found`` are similar."""
    # Few bytes can be much work here, so the number of tasks is not left to the size of the data.
    tasks = int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        pairs.join(found.select(F.col("key").alias("a"), F.col("line").alias("x")), "a")
        .repartition(tasks, "b")
        .join(found.select(F.col("key").alias("b"), F.col("line").alias("y")), "b")
        .where(similar(F.col("x"), F.col("y"), similarity))
        .select("a", "b")
    )


def without_common_start(pair: Column) -> Column:
    """The texts ``a`` and ``b`` of a pair from their first difference on, found by halving steps."""
    a, b = pair["a"], pair["b"]
    steps = F.filter(F.array(*(F.lit(1 << i) for i in range(30, -1, -1))), lambda s: s <= F.least(F.length(a), F.length(b)))
    same = F.aggregate(
        steps, F.lit(0), lambda n, s: F.when(F.substr(a, n + 1, s) == F.substr(b, n + 1, s), n + s).otherwise(n)
    )
    return F.transform(
        F.array(same), lambda n: F.struct(F.substr(a, n + 1).alias("a"), F.substr(b, n + 1).alias("b"))
    )[0]


def similar(a: Column, b: Column, similarity: float) -> Column:
    """Whether the edit distance is at most (1 - similarity) of the longer text.

    A common start and end don't change the distance and are cut off first. Narrow bands
    are tried before wide ones, as most candidates differ little.
    """
    longest = F.greatest(F.length(a), F.length(b))
    most = F.floor(longest * F.lit(1 - similarity) + F.lit(1e-9)).cast("int")
    narrow = F.filter(F.array(*map(F.lit, (8, 64, 512, 4096))), lambda n: 2 * n < most)
    bands = F.concat(narrow, F.array(most))
    # One-element arrays name a value, which is then computed once per pair.
    cut = F.transform(F.array(F.struct(a.alias("a"), b.alias("b"))), without_common_start)
    back = F.transform(cut, lambda p: F.struct(F.reverse(p["a"]).alias("a"), F.reverse(p["b"]).alias("b")))
    cut = F.transform(back, without_common_start)
    within = F.exists(cut, lambda p: F.exists(bands, lambda n: F.call_function("levenshtein", p["a"], p["b"], n) >= 0))
    return (F.abs(F.length(a) - F.length(b)) <= most) & within


def text_keys(id_col: str, text_col: str) -> tuple[Column, Column]:
    """Two hashes that name a document row by its id and text; rows equal in both are copies."""
    own, text = (F.col(f"`{c}`") for c in (id_col, text_col))
    return F.xxhash64(own, text), F.xxhash64(text, own)


def removed_lines(lines: DataFrame, groups: DataFrame) -> DataFrame:
    """(doc, doc2, gone): sorted positions of the lines that repeat an earlier one of their group."""
    at = F.struct("id", "doc", "doc2", "pos")
    # A line without a group is named by both of its hashes.
    named = lines.join(groups, F.col("key") == F.col("node"), "left").select(
        at.alias("at"), F.coalesce("component", "key").alias("group"), F.when(F.col("node").isNull(), F.col("key2")).otherwise(0).alias("alone")
    )
    first = named.groupBy("group", "alone").agg(F.min("at").alias("kept"), F.max("at").alias("last")).where("kept != last")
    repeats = named.join(stored(first.drop("last"), "line-groups"), ["group", "alone"]).where("at != kept")
    return repeats.groupBy("at.doc", "at.doc2").agg(F.sort_array(F.collect_set("at.pos")).alias("gone"))


def without_lines(lines: Column, gone: Column) -> Column:
    """An array without the elements at the sorted positions ``gone``, put together from the runs between them."""
    before = F.concat(F.array(F.lit(-1)), gone)
    after = F.concat(gone, F.array(F.size(lines)))
    return F.flatten(F.zip_with(before, after, lambda a, b: F.slice(lines, a + 2, b - a - 1)))


def dedup_lines(
    documents: DataFrame, similarity: float = 0.8, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The documents with repeated lines taken out, plus ``n_lines`` and ``n_removed``.

    The occurrence in the document with the smallest id stays, and its first line there.
    Lines without a letter are never removed. Null and empty texts stay as they are.
    Rows equal in id and text are one document in several copies and share the result.
    Input columns named ``n_lines`` or ``n_removed`` are replaced.
    """
    checkpoint_root(documents.sparkSession)
    doc, check = text_keys(id_col, text_col)
    texts = documents.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"), doc.alias("doc"), check.alias("doc2"))
    raw = texts.select("id", "doc", "doc2", F.posexplode(F.split("text", "\n")).alias("pos", "raw")).where(has_letter(F.col("raw")))
    normal = raw.select("id", "doc", "doc2", "pos", normal_line(F.col("raw")).alias("line"))
    # A line is named by two independent 64-bit hashes.
    lines = line_blocks(normal).select(
        "id", "doc", "doc2", "pos", F.xxhash64("line").alias("key"), F.xxhash64(F.lit(1), "line").alias("key2"),
        F.length("line").alias("size"), "blocks",
    )
    lines = stored(lines, "lines")

    shared = stored(shared_blocks(lines), "line-blocks")
    found = candidate_texts(texts, lines, shared.select("key").distinct())
    groups = stored(connected_components(similar_pairs(head_pairs(shared, similarity), found, similarity)), "line-heads")
    others = stored(unconnected_pairs(shared, groups, similarity), "line-pairs")
    links = groups.select(F.col("node").alias("a"), F.col("component").alias("b")).union(similar_pairs(others, found, similarity))
    groups = stored(connected_components(links), "line-components")

    gone = stored(removed_lines(lines, groups), "lines-removed")
    gone = gone.select(F.col("doc").alias("_doc"), F.col("doc2").alias("_doc2"), F.col("gone").alias("_gone"))
    joined = documents.withColumn("_doc", doc).withColumn("_doc2", check).join(gone, ["_doc", "_doc2"], "left")
    old = joined.withColumn("_lines", F.split(F.col(f"`{text_col}`"), "\n"))
    left = F.array_join(without_lines(F.col("_lines"), F.col("_gone")), "\n")
    return (
        old.withColumn("n_lines", F.when(F.col("_lines").isNull(), 0).otherwise(F.size("_lines")))
        .withColumn("n_removed", F.when(F.col("_gone").isNull(), 0).otherwise(F.size("_gone")))
        .withColumn(text_col, F.when(F.col("_gone").isNull(), F.col(f"`{text_col}`")).otherwise(left))
        .drop("_doc", "_doc2", "_gone", "_lines")
    )
