"""Connected components of a large graph by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opslens.llm.tables import written


def component_roots(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links`` (``a, b``, both long), the root being its smallest node.

    Each step hangs a node's larger neighbours, then its smaller ones, on the smallest of them, until
    every component is one star; the number of steps grows with the logarithm of the size. Every step is
    written out, so that hubs are read as plain rows and Spark can split them.
    """
    edges = written(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(), "links")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.bit_xor(F.xxhash64("b", "a"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            )
        before = state
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = written(both.groupBy("a").agg(F.least("a", F.min("b")).alias("low")), "link-lows")
        larger = written(
            both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct(), "links"
        )
        lowest = written(larger.groupBy("a").agg(F.min("b").alias("low")), "link-lows")
        smaller = larger.join(lowest, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = written(smaller.unionByName(lowest.withColumnRenamed("low", "b")).distinct(), "links")
