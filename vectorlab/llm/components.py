"""Connected components of a link table, with the built-in DataFrame operations only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vectorlab.sources.storage import checkpoint_root


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of a table of links (a, b).

    The component is its smallest node. Alternating steps hang each node's larger
    neighbours, then its smaller ones, under the smallest (Kiveris et al., "Connected
    Components in MapReduce and Beyond"), until all trees are stars. Each step is one
    aggregate and one join, and its result goes to the shared checkpoint folder.
    Links with a null end and links to oneself are ignored.
    """
    checkpoint_root(links.sparkSession)
    edges = (
        links.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
        .distinct()
        .checkpoint()
    )
    total = None
    while True:
        both = edges.union(edges.select("v", "u"))
        low = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        hung = both.where("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        low = hung.groupBy("u").agg(F.min("v").alias("m"))
        rest = hung.join(low, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = rest.union(low.select("u", F.col("m").alias("v"))).distinct().checkpoint()
        now = edges.agg(F.count("u"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == total:
            break
        total = now
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)
