"""Connected components of links between rows, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockline.llm.common import written


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node in ``links`` (``a``, ``b``).

    Each round points the neighbours of a node at the smallest of them, first the larger
    neighbours and then the smaller ones, until every component is a star around its smallest
    node. The number of rounds grows with the logarithm of the links. Rounds are written to the
    shared folder, so a lost executor repeats one round at most.
    """
    edges = written(
        links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component")).where("node <> component").distinct(), "links"
    )
    before = None
    while True:
        mark = tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "component"))).first())
        if mark == before or mark[0] == 0:
            return edges
        before = mark
        both = edges.select(F.col("node").alias("u"), F.col("component").alias("v")).union(edges.select("component", "node"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        larger = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        larger = written(larger, "links")
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(least, "u").where("v <> m").select(F.col("v").alias("node"), F.col("m").alias("component"))
        edges = written(smaller.union(least).distinct(), "links")
