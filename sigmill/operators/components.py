"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sigmill.session import discard, materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Return (node, component) for every node of ``links`` (a, b).

    ``component`` is the smallest node reachable. Links are rewired to stars
    in alternating steps (each node's larger neighbours to its smallest one,
    then its smaller ones), so the number of steps grows with the logarithm of
    the longest path. Each step is written to shared storage. No node's
    neighbours are gathered in one row. Loops and repeated links do no harm.
    """
    edges = materialize(links.where("a <> b").select(
        F.greatest("a", "b").alias("v"), F.least("a", "b").alias("u")).distinct(), "links")
    seen = None
    while True:
        both = edges.union(edges.select(F.col("u").alias("v"), F.col("v").alias("u")))
        lowest = both.groupBy("v").agg(F.min("u").alias("m")).withColumn("m", F.least("v", "m"))
        large = (both.join(lowest, "v").where("u > v").select(F.col("u").alias("v"), F.col("m").alias("u"))
                 .union(lowest.where("v > m")).distinct())
        small = large.groupBy("v").agg(F.min("u").alias("m"))
        rewired = materialize(large.join(small, "v").select(
            F.explode(F.array(F.struct("v", F.col("m").alias("u")),
                              F.struct(F.col("u").alias("v"), F.col("m").alias("u")))).alias("e"))
            .select("e.*").where("v > u").distinct(), "links")
        discard(edges)
        edges = rewired
        now = edges.agg(F.count("*"), F.sum(F.hash("v", "u").cast("long")),
                        F.sum(F.xxhash64("u", "v") % 1000003)).first()
        if now == seen:
            break
        seen = now
    return edges.select(F.col("v").alias("node"), F.col("u").alias("component")).union(
        edges.select(F.col("u").alias("node"), F.col("u").alias("component")).distinct())
