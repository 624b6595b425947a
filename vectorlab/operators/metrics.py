"""Model metrics per group: exact and binned ROC area, mean squared error.

Exact ROC area is ``sum over positives of (negatives scored lower + half the
negatives scored equal) / (P * N)``. It is computed without sending a group to
one task:

1. rows collapse to (group, score) with positive and negative counts (map-side
   partial aggregation), so ties and repeated scores cost nothing;
2. the counts are sorted once across the cluster by group and score. Every partition
   holds a range of them, so a group of any size spreads over as many tasks as it needs;
3. a running sum inside each (group, range) plus the total of the group's earlier
   ranges gives each score's count of lower negatives.

The binned variant assigns scores to at most ``n_bins`` quantile bins per group
and treats each bin as one tied score; its error is bounded by the largest bin.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vectorlab.sources.storage import checkpoint_root


def _score_counts(scored: DataFrame, group_cols: list[str], score: str, label: str) -> DataFrame:
    is_pos = (F.col(label) == F.lit(1.0)).cast("long")
    return scored.groupBy(*group_cols, F.col(score).alias("_score")).agg(
        F.sum(is_pos).alias("_pos"), F.sum(F.lit(1) - is_pos).alias("_neg")
    )


def _with_ranges(counts: DataFrame, group_cols: list[str], value: str, ranges: int | None) -> DataFrame:
    """``counts`` with ``_range``: ascending ranges of ``value`` inside each group.

    The ranges are the partitions of one sort. They are kept in the checkpoint folder, as
    every later step has to see the same ones.
    """
    checkpoint_root(counts.sparkSession)
    keys = [*group_cols, value]
    ordered = counts.repartitionByRange(ranges, *keys) if ranges else counts.repartitionByRange(*keys)
    return ordered.withColumn("_range", F.spark_partition_id()).checkpoint()


def roc_auc(
    scored: DataFrame,
    group_cols: Sequence[str],
    score: str = "score",
    label: str = "label",
    ranges: int | None = None,
) -> DataFrame:
    """Exact ROC area per group: group cols, auc, n_pos, n_neg.

    ``auc`` is null when a group lacks either class. Labels equal to 1.0 are
    positive; anything else is negative. ``ranges`` sets how many partitions the
    scores are sorted into; by default the session's shuffle partitions.
    """
    group_cols = list(group_cols)
    counts = _score_counts(scored, group_cols, score, label)
    ranged = _with_ranges(counts, group_cols, "_score", ranges)
    per_range = ranged.groupBy(*group_cols, "_range").agg(F.sum("_neg").alias("_range_neg"))
    earlier = (
        Window.partitionBy(*group_cols)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = per_range.withColumn(
        "_neg_before", F.coalesce(F.sum("_range_neg").over(earlier), F.lit(0))
    ).drop("_range_neg")
    below = (
        Window.partitionBy(*group_cols, "_range")
        .orderBy("_score")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    within = ranged.withColumn("_neg_below", F.coalesce(F.sum("_neg").over(below), F.lit(0)))
    contrib = within.join(offsets, [*group_cols, "_range"]).withColumn(
        "_wins",
        F.col("_pos").cast("double")
        * (F.col("_neg_before") + F.col("_neg_below") + F.col("_neg") / F.lit(2.0)),
    )
    agg = contrib.groupBy(*group_cols).agg(
        F.sum("_wins").alias("_wins"),
        F.sum("_pos").alias("n_pos"),
        F.sum("_neg").alias("n_neg"),
    )
    return agg.select(
        *group_cols,
        F.when(
            (F.col("n_pos") > 0) & (F.col("n_neg") > 0),
            F.col("_wins") / (F.col("n_pos").cast("double") * F.col("n_neg")),
        ).alias("auc"),
        "n_pos",
        "n_neg",
    )


def roc_auc_binned(
    scored: DataFrame,
    group_cols: Sequence[str],
    score: str = "score",
    label: str = "label",
    n_bins: int = 1000,
) -> DataFrame:
    """ROC area per group from at most ``n_bins`` quantile bins of the score.

    Scores within one bin count as tied. One pass assigns bins and counts classes
    per (group, bin); the only ordered step runs over the small bin table.
    """
    group_cols = list(group_cols)
    grid = [i / n_bins for i in range(1, n_bins)]
    edges = scored.groupBy(*group_cols).agg(
        F.percentile_approx(score, grid, 20 * n_bins).alias("_edges")
    )
    is_pos = (F.col(label) == F.lit(1.0)).cast("long")
    binned = (
        scored.join(edges, group_cols)
        .withColumn(
            "_bin", F.size(F.filter(F.col("_edges"), lambda e: e < F.col(score)))
        )
        .groupBy(*group_cols, "_bin")
        .agg(F.sum(is_pos).alias("_pos"), F.sum(F.lit(1) - is_pos).alias("_neg"))
    )
    earlier = (
        Window.partitionBy(*group_cols).orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    )
    contrib = binned.withColumn(
        "_wins",
        F.col("_pos").cast("double")
        * (F.coalesce(F.sum("_neg").over(earlier), F.lit(0)) + F.col("_neg") / F.lit(2.0)),
    )
    agg = contrib.groupBy(*group_cols).agg(
        F.sum("_wins").alias("_wins"), F.sum("_pos").alias("n_pos"), F.sum("_neg").alias("n_neg")
    )
    return agg.select(
        *group_cols,
        F.when(
            (F.col("n_pos") > 0) & (F.col("n_neg") > 0),
            F.col("_wins") / (F.col("n_pos").cast("double") * F.col("n_neg")),
        ).alias("auc"),
        "n_pos",
        "n_neg",
    )


def mean_squared_error(
    scored: DataFrame, group_cols: Sequence[str], score: str = "score", label: str = "label"
) -> DataFrame:
    """Per group: mse = mean of (label - score)^2, and the row count n."""
    return scored.groupBy(*group_cols).agg(
        F.avg(F.pow(F.col(label) - F.col(score), 2)).alias("mse"),
        F.count(F.lit(1)).alias("n"),
    )


def exact_median(
    df: DataFrame,
    group_cols: Sequence[str],
    value: str,
    ranges: int | None = None,
    out: str = "median",
) -> DataFrame:
    """Exact median of ``value`` per group (mean of the middle two for an even count).

    Nulls are ignored. Values collapse to (group, value, count) and are sorted into
    ranges as in :func:`roc_auc`; running counts inside each range
    plus the counts of earlier ranges give every distinct value's rank interval,
    and the one or two values covering the middle ranks are averaged.
    """
    group_cols = list(group_cols)
    counts = (
        df.where(F.col(value).isNotNull())
        .groupBy(*group_cols, F.col(value).alias("_value"))
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    ranged = _with_ranges(counts, group_cols, "_value", ranges)
    per_range = ranged.groupBy(*group_cols, "_range").agg(F.sum("_n").alias("_range_n"))
    earlier = (
        Window.partitionBy(*group_cols).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    )
    whole = Window.partitionBy(*group_cols)
    offsets = per_range.withColumn(
        "_before", F.coalesce(F.sum("_range_n").over(earlier), F.lit(0))
    ).withColumn("_total", F.sum("_range_n").over(whole)).drop("_range_n")
    inside = (
        Window.partitionBy(*group_cols, "_range").orderBy("_value")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    located = (
        ranged.withColumn("_below", F.coalesce(F.sum("_n").over(inside), F.lit(0)))
        .join(offsets, [*group_cols, "_range"])
        .withColumn("_first", F.col("_before") + F.col("_below"))
        .withColumn("_last", F.col("_first") + F.col("_n") - F.lit(1))
    )
    lo = F.floor((F.col("_total") - F.lit(1)) / F.lit(2))
    hi = F.ceil((F.col("_total") - F.lit(1)) / F.lit(2))
    covers_lo = (F.col("_first") <= lo) & (lo <= F.col("_last"))
    covers_hi = (F.col("_first") <= hi) & (hi <= F.col("_last"))
    picked = located.where(covers_lo | covers_hi).groupBy(*group_cols).agg(
        F.max(F.when(covers_lo, F.col("_value"))).alias("_lo"),
        F.max(F.when(covers_hi, F.col("_value"))).alias("_hi"),
    )
    return picked.select(*group_cols, ((F.col("_lo") + F.col("_hi")) / F.lit(2.0)).alias(out))
