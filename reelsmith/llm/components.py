"""Connected components of a graph that is held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.joins import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node that each node reaches, for links in the columns ``a`` and ``b``.

    Returns ``node`` and ``component``.  Each step hangs the neighbours of every node on the
    smallest of them, first the larger neighbours and then the smaller ones, until each
    component is a star around its smallest node.  The number of links never grows, and the
    number of steps follows the logarithm of the longest chain.  Links with a null are ignored.
    """
    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, before = materialize(links), None
    while True:
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before = state
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
        links = both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
        smallest = links.groupBy("a").agg(F.min("b").alias("root"))
        links = links.join(smallest, "a").where("b != root").select(F.col("b").alias("a"), F.col("root").alias("b"))
        links = materialize(links.unionByName(smallest.withColumnRenamed("root", "b")).distinct())
