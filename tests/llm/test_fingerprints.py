"""Document fingerprints: order, copies, edits, on small made-up texts."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from vectorlab.llm.fingerprints import as_text, fingerprints, likeness, with_paragraphs, without_paragraphs


def prints(spark, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "pairs long, text string").repartition(3)
    return {r.pairs: r.print for r in fingerprints(rows).select("pairs", as_text(F.col("lanes")).alias("print")).collect()}


def test_equal_paragraphs_in_any_order_give_equal_fingerprints(spark):
    texts = ["one two\nthree\n\none two", "three\none two\none two\n", "one two\nthree\n", "one two three", None, "", " ", "\n", "é漢 \U0001f600"]
    found = prints(spark, texts)
    assert len(found) == len(texts)
    assert found[0] == found[1] and found[4] == found[5]
    assert len(set(found.values())) == len(texts) - 2


def test_copies_of_a_row_give_one_row(spark):
    rows = [(1, "a b c\nd"), (1, "a b c\nd"), (1, "other"), (None, "a b c\nd"), (None, None)]
    found = fingerprints(spark.createDataFrame(rows, "copies long, text string").repartition(2)).collect()
    assert sorted((r.copies or 0) for r in found) == [0, 0, 1, 1]
    lanes = [tuple(r.lanes) for r in found]
    assert len(set(lanes)) == 3


def test_paragraphs_can_be_added_and_taken_out(spark):
    text, more = "first line here\nsecond line", "a third one\nfirst line here"
    rows = spark.createDataFrame([(text, more, f"{text}\n{more}")], "a string, b string, c string")
    found = [fingerprints(rows.select(F.col(c).alias("text"))).withColumnRenamed("lanes", c) for c in "abc"]
    a, b, c = map(F.col, "abc")
    row = found[0].join(found[1]).join(found[2]).select(with_paragraphs(a, b) == c, without_paragraphs(c, b) == a, a == c).first()
    assert tuple(row) == (True, True, False)


def test_likeness_follows_the_share_of_common_word_pairs(spark):
    rng = random.Random(3)

    def word():
        return "".join(rng.choices("abcdefgh", k=6))

    rows = []
    for i in range(60):
        a, b = ([[word() for _ in range(10)] for _ in range(30)] for _ in range(2))
        for kept in (0, 15, 30):
            rows.append((i, kept, "\n".join(map(" ".join, a)), "\n".join(map(" ".join, a[:kept] + b[kept:]))))
    rows = spark.createDataFrame(rows, "i int, kept int, a string, b string")
    a = fingerprints(rows.select("i", "kept", "a"), "a").withColumnRenamed("lanes", "a")
    b = fingerprints(rows.select("i", "kept", "b"), "b").withColumnRenamed("lanes", "b")
    near = a.join(b, ["i", "kept"]).select("kept", likeness(F.col("a"), F.col("b")).alias("near"))
    found = {r.kept: r for r in near.groupBy("kept").agg(F.avg("near").alias("mean"), F.max("near").alias("most"), F.min("near").alias("least")).collect()}
    assert found[0]["mean"] < 0.1 and found[0]["most"] < 0.4
    assert found[15]["mean"] == pytest.approx(0.5, abs=0.05) and found[15]["least"] > 0.1
    assert found[30]["least"] == 1.0


def test_very_long_and_missing_texts(spark):
    found = prints(spark, ["word " * 300_000, "word " * 299_999, "x" * 2_000_000])
    assert len(set(found.values())) == 3
    assert prints(spark, []) == {}
