"""Fingerprints of documents as sums of hashed paragraphs, with the built-in DataFrame functions only.

A paragraph is a line. It is hashed to a wide vector, and a document's fingerprint is the sum
of its paragraphs' vectors, each lane modulo 2**32. So paragraphs may come in any order, and a
paragraph that is added to or taken from a document changes the fingerprint by its own vector:
no other text is read again.

The first lanes are plain hashes of the paragraph; they tell unequal documents apart. The others
add +1 or -1 for each pair of neighbouring words in it. The difference of two documents there is
about as long as the number of word pairs in which they differ, which gives their likeness.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Hashes of 64 bits behind the plain lanes and behind the lanes of signs.
PLAIN, SIGNS = 4, 2
PLAIN_LANES = 2 * PLAIN
LOW = (1 << 32) - 1
#: Bit j of both halves of a hash: two lanes are counted in one long.
BOTH = (1 << 32) + 1


def word_pairs(line: Column) -> Column:
    """A hash for each two neighbouring words of a line; a single word stands alone."""

    def pairs(words: Column) -> Column:
        size = F.greatest(F.size(words) - 1, F.lit(1))
        return F.zip_with(F.slice(words, 1, size), F.slice(words, 2, size), lambda a, b: F.xxhash64(a, b))

    # A one-element array names the words, which are then split once per line.
    return F.transform(F.array(F.split(line, " ")), pairs)[0]


def paragraph_sums(lines: Column) -> Column:
    """The plain lanes of a text: the sums of both halves of its lines' hashes."""

    def halves(line: Column) -> list[Column]:
        hashes = [F.xxhash64(F.lit(i), line) for i in range(PLAIN)]
        return [half for h in hashes for half in (h.bitwiseAND(F.lit(LOW)), F.shiftrightunsigned(h, 32))]

    zero = F.array(*[F.lit(0).cast("long")] * PLAIN_LANES)
    return F.aggregate(lines, zero, lambda sums, line: F.array(*(sums[i] + h for i, h in enumerate(halves(line)))))


def fingerprints(texts: DataFrame, text_col: str = "text") -> DataFrame:
    """The other columns of ``texts`` with ``lanes``, the fingerprint of the text.

    A null text counts as an empty one. Rows that are equal in all columns give one row.
    """
    keys = [c for c in texts.columns if c != text_col]
    own = [f"k{i}" for i in range(len(keys))] + ["plain"]
    lines = F.split(F.coalesce(F.col(f"`{text_col}`"), F.lit("")), "\n")
    named = texts.select(*(F.col(f"`{c}`").alias(k) for k, c in zip(own, keys)), lines.alias("lines"))
    # The plain lanes come before the explode, which would compute them again for each pair.
    named = named.withColumn("plain", paragraph_sums(F.col("lines")))
    pairs = named.select(*own, F.posexplode_outer(F.flatten(F.transform("lines", word_pairs))).alias("at", "s0")).withColumns({f"s{i}": F.xxhash64(F.lit(i), "s0") for i in range(1, SIGNS)})
    counts = {
        f"s{i}_{j}": F.sum(F.shiftrightunsigned(f"s{i}", j).bitwiseAND(F.lit(BOTH))) for i in range(SIGNS) for j in range(32)
    }
    found = pairs.groupBy(*own).agg(
        F.count_if(F.col("at") == 0).alias("copies"), F.count("*").alias("pairs"), *(c.alias(k) for k, c in counts.items())
    )

    def lanes(ones: Column) -> Column:
        """The ones and the minus ones of two lanes, from their counts of ones."""
        return F.array(2 * ones.bitwiseAND(F.lit(LOW)) - F.col("pairs"), 2 * F.shiftrightunsigned(ones, 32) - F.col("pairs"))

    found = found.select(*own, "copies", F.flatten(F.transform(F.array(*counts), lanes)).alias("signs"))
    # Copies of a row were counted together, so each count is a multiple of their number.
    one = modulo(F.concat("plain", F.expr("transform(signs, v -> v div copies)")))
    return found.select(*(F.col(k).alias(c) for k, c in zip(own, keys)), one.alias("lanes"))


def modulo(lanes: Column) -> Column:
    return F.transform(lanes, lambda v: v.bitwiseAND(F.lit(LOW)))


def with_paragraphs(lanes: Column, more: Column) -> Column:
    """The fingerprint of a document after the paragraphs behind ``more`` were added to it."""
    return modulo(F.zip_with(lanes, more, lambda a, b: a + b))


def without_paragraphs(lanes: Column, gone: Column) -> Column:
    """The fingerprint of a document after the paragraphs behind ``gone`` were taken out of it."""
    return modulo(F.zip_with(lanes, gone, lambda a, b: a - b))


def as_text(lanes: Column) -> Column:
    """A fingerprint as a string of hexadecimal digits, eight for each lane."""
    return F.array_join(F.transform(lanes, lambda v: F.lpad(F.lower(F.hex(v)), 8, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """About the share of word pairs that two documents have in common, from 0 to 1.

    The standard error is under 0.1 at any length. Equal fingerprints give 1.
    """

    def signs(lanes: Column) -> Column:
        part = F.slice(lanes, PLAIN_LANES + 1, 64 * SIGNS)
        return F.transform(part, lambda v: F.when(v > LOW // 2, v - (LOW + 1)).otherwise(v).cast("double"))

    both = F.zip_with(signs(a), signs(b), lambda x, y: F.struct((x * y).alias("xy"), (x * x + y * y).alias("xx")))
    zero = F.struct(F.lit(0.0).alias("xy"), F.lit(0.0).alias("xx"))
    sums = F.aggregate(
        both, zero, lambda s, v: F.struct((s["xy"] + v["xy"]).alias("xy"), (s["xx"] + v["xx"]).alias("xx")),
        lambda s: F.when(s["xx"] > 0, 2 * s["xy"] / s["xx"]).otherwise(0.0),
    )
    return F.when(a == b, 1.0).otherwise(F.greatest(F.lit(0.0), F.least(F.lit(1.0), sums)))
