"""Connected components of a distributed edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystream.workspace import checkpoint_table


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def connected(edges: DataFrame, a: str, b: str, label: str = "components") -> DataFrame:
    """(node, component) for every node that has an edge to another; component is the least node reachable.

    Alternates two steps until nothing changes: hang every node's larger neighbours on its
    least neighbour, then hang each node's smaller neighbours there too. Both are a map-side
    combined minimum and a join, so a node with very many neighbours never meets in one task
    (adaptive execution splits the join). Each round is written to the shared folder. Only a
    count and a checksum reach the driver. NULL ends and self-links are ignored.
    """
    spark = edges.sparkSession
    links = edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"), F.col(a).isNull() | F.col(b).isNull())
    links = checkpoint_table(links.where(~links[2] & (links["a"] != links["b"])).select("a", "b").distinct(), spark, label)
    before = _state(links)
    while before[0]:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = checkpoint_table(small.union(least).distinct(), spark, label)
        now = _state(links)
        if now == before:
            break
        before = now
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
