"""Connected components of a link table by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docfold.llm.rows import saved


def connected_components(links: DataFrame) -> DataFrame:
    """Rows ``(node, component)`` for every node of ``links(a, b)``; a component is named by its smallest node.

    Each round hangs a node's larger neighbours on its smallest one, then its
    smaller ones, so any chain shrinks to a star in a logarithmic number of
    rounds.  Every round is written to the checkpoint folder, and only a count
    and a checksum reach the driver.
    """
    edges = saved(links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    before = None
    while (now := _summary(edges)) != before:
        before = now
        edges = saved(_small_star(_large_star(edges)))
    stars = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return stars.unionByName(stars.select(F.col("component").alias("node"), "component").distinct())


def _summary(edges: DataFrame) -> tuple:
    mixed = F.xxhash64("u", "v")
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.shiftright(mixed, 24)), F.bit_xor(mixed)).collect()[0])


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    low = both.groupBy("u").agg(F.min(F.least("u", "v")).alias("m"))
    return both.where("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    low = edges.groupBy("u").agg(F.min("v").alias("m"))
    hung = edges.join(low, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return hung.unionByName(low.withColumnRenamed("m", "v")).distinct()
