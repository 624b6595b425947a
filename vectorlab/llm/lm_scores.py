"""Language-model scores of whole documents.

Word counts and the model come from all training documents. The most frequent words get a gated
recurrent model (see ``recurrent``); every other word has the model's probability for
"another word" times its share among those, so the score is a true log probability.
Counts of frequent words travel to the executors; those of all other words, whose number
has no bound, are joined in a shuffle.

The model learns in rounds. In each, every task goes on from the same parameters with its
part of the texts, and the results are averaged by their numbers of tokens. All rounds
together use each training text.
"""

from __future__ import annotations

import copy
import math
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vectorlab.llm.recurrent import GatedModel
from vectorlab.llm.rows import map_texts
from vectorlab.llm.simhash import LOWER
from vectorlab.operators.reduce import pack, sum_by_key
from vectorlab.sources.storage import checkpoint_root, scratch_path

SMOOTHING = 0.1
ROUNDS = 6
#: With fewer tokens than this for each task, the texts are passed several times, up to MOST_PASSES.
ENOUGH_TOKENS, MOST_PASSES = 1_250_000, 20


def word_counts(training: DataFrame, text_col: str = "text") -> DataFrame:
    """(word, n) over all the texts; counts are first added up inside each task."""

    def make():
        def work(texts: list[bytes]):
            found = Counter()
            for t in texts:
                found.update(t.translate(LOWER).split())
            return [[[{"word": w, "n": n} for w, n in found.items()], *[[]] * (len(texts) - 1)]]

        return work

    rows = training.select(F.lit(0).alias("one"), F.col(f"`{text_col}`").alias("text"))
    found = map_texts(rows, make, "found array<struct<word: binary, n: long>>", "one", "text", as_bytes=True)
    return found.select(F.inline("found")).groupBy("word").agg(F.sum("n").alias("n"))


def frequent_words(counts: DataFrame, most: int) -> list[tuple[bytes, int]]:
    """At most ``most`` of the most frequent words, by falling count.

    A histogram of the counts, in steps of a twelfth of a power of two, gives the
    least count, so no more words than that leave the executors.
    """
    step = F.floor(12 * F.log2("n"))
    held, least = 0, None
    for row in sorted(counts.groupBy(step.alias("step")).count().collect(), reverse=True):
        held += row["count"]
        if held > most:
            break
        least = row.step
    if least is None:
        return []
    return sorted(((bytes(r.word), r.n) for r in counts.where(step >= least).collect()), key=lambda x: (-x[1], x[0]))


def learn(model: GatedModel, texts: DataFrame, tokens: int) -> None:
    """Train ``model`` on all ``texts``: ids (array of word numbers) and the round that uses them."""
    spark = texts.sparkSession
    tasks = texts.rdd.getNumPartitions()
    passes = min(MOST_PASSES, -(-ENOUGH_TOKENS * tasks // max(1, tokens)))
    for number in range(ROUNDS):
        sent = spark.sparkContext.broadcast(model)
        rate = 0.03 / (1 + number / 2)

        def work(batches, sent=sent, rate=rate):
            own, seen = copy.deepcopy(sent.value), 0
            for batch in batches:
                ids = batch.column(0).flatten().to_numpy()
                own.train(ids, end=0, rate=rate, passes=passes)
                seen += len(ids)
            if seen:
                yield pa.RecordBatch.from_pydict({"model": [0], "_v": [pack(np.append(own.vector.astype(np.float64) * seen, seen))]})

        parts = texts.where(F.col("round") == number).select("ids").mapInArrow(work, "model long, _v binary")
        for total in sum_by_key(parts, ["model"], tasks, 1).values():
            model.vector = (total[:-1] / total[-1]).astype(np.float32)
        sent.destroy()


def score_documents(
    documents: DataFrame,
    shortlist: int = 1500,
    sent_words: int = 100_000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per document: held_out, n_tokens, n_known, train_tokens, base_score, score.

    Tokens are lower-cased words and one end. Documents whose id's CRC-32 is a multiple
    of 10 are held out; all others are counted. The recurrent model of ``shortlist``
    words learns from the whole texts of all of these. ``base_score`` is the smoothed
    unigram log10 probability. Null and empty texts are just an end.
    """
    spark = documents.sparkSession
    checkpoint_root(spark)
    name = F.coalesce(F.col(f"`{id_col}`").cast("string"), F.lit("None"))
    docs = documents.select(
        F.col(f"`{id_col}`"), F.col(f"`{text_col}`").alias("text"), (F.crc32(name.cast("binary")) % 10 == 0).alias("held_out")
    )
    docs = docs.select(F.struct(id_col, "held_out", F.monotonically_increasing_id().alias("row")).alias("key"), "text")
    training = docs.where("not key.held_out")
    counts = word_counts(training).checkpoint()
    ends = training.count()
    types, total = counts.agg(F.count("word"), F.coalesce(F.sum("n"), F.lit(0))).first()
    types, total = types + bool(ends), total + ends
    top = frequent_words(counts, sent_words)
    number = {w: i + 2 for i, (w, _) in enumerate(top[: shortlist - 2])}  # 0: the end, 1: any other word
    known_mass = sum(n + SMOOTHING for _, n in top[: shortlist - 2])
    other_mass = max(SMOOTHING, total - ends + SMOOTHING * (types - bool(ends) + 1) - known_mass)

    def numbers():
        return lambda texts: [[[*(number.get(w, 1) for w in t.translate(LOWER).split()), 0] for t in texts]]

    path = scratch_path(spark, "word-numbers")
    numbered = map_texts(training, numbers, "ids array<int>", "key", "text", as_bytes=True)
    numbered.select("ids", F.pmod("key.row", F.lit(ROUNDS)).alias("round")).write.parquet(path)
    model = GatedModel(len(number) + 2)
    learn(model, spark.read.schema("ids array<int>, round long").parquet(path), total)
    sent = spark.sparkContext.broadcast((model, len(number), top))

    def make():
        model, known, top = sent.value
        rank = {w: i for i, (w, _) in enumerate(top)}
        logs = np.log10(np.array([n for _, n in top]) + SMOOTHING)

        def work(texts: list[bytes]):
            streams, rows = [], []
            for t in texts:
                words = t.translate(LOWER).split()
                at = np.array([rank.get(w, -1) for w in words], np.int32)
                ids = np.append(np.where((at >= 0) & (at < known), at + 2, 1), 0)
                rare = [words[i] for i in np.flatnonzero(at < 0).tolist()]
                base, other = (float(logs[at[at >= least]].sum()) for least in (0, known))
                streams.append(ids)
                rows.append((len(ids), len(words) - len(rare), int((ids == 1).sum()), base, other, rare))
            return [*zip(*rows), model.score(streams)]

        return work

    schema = "n_tokens long, sent long, others long, base double, other double, rare array<binary>, model double"
    scored = map_texts(docs, make, schema, "key", "text", as_bytes=True, slice_chars=40_000_000, rows_at_once=10_000).checkpoint()
    rare = scored.select("key.row", F.explode("rare").alias("word")).groupBy("row", "word").agg(F.count("*").alias("times"))
    looked_up = rare.join(counts, "word", "left").groupBy("row").agg(
        F.sum(F.when(F.col("n") > 0, F.col("times")).otherwise(0)).alias("found"),
        F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + F.lit(SMOOTHING))).alias("logs"),
    )
    logs, found = F.coalesce("logs", F.lit(0.0)), F.coalesce("found", F.lit(0))
    every_token = math.log10(total + SMOOTHING * (types + 1))
    return scored.withColumn("row", F.col("key.row")).drop("rare").join(looked_up, "row", "left").select(
        F.col(f"key.{id_col}"),
        "key.held_out",
        "n_tokens",
        (F.col("sent") + found + F.lit(int(ends > 0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + logs + F.lit(math.log10(ends + SMOOTHING)) - F.col("n_tokens") * F.lit(every_token)).alias("base_score"),
        (F.col("model") + F.col("other") + logs - F.col("others") * F.lit(math.log10(other_mass))).alias("score"),
    )
