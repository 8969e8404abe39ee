"""Connected groups of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from reelstar.llm.scratch import materialise


def _towards_least(edges: DataFrame, both_ways: bool) -> DataFrame:
    """Link the neighbours of every node to the least one among them and the node.

    ``both_ways``: link the larger neighbours; else the smaller ones and the node.
    """
    near = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if both_ways else edges
    least = near.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    joined = near.join(least, "a")
    if both_ways:
        links = joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        links = (joined.select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .unionByName(least.select("a", F.col("least").alias("b"))))
    return links.where("a > b").distinct()


def _stored(edges: DataFrame) -> tuple[DataFrame, tuple]:
    """The edges in shared storage, and their number and checksum, taken while they are written."""
    seen = Observation()
    edges = materialise(edges.observe(seen, F.count("*").alias("edges"),
                                      F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("checksum")), "links")
    return edges, (seen.get["edges"], seen.get["checksum"])


def connected_components(links: DataFrame) -> DataFrame:
    """Columns id and component (the least id of its group) for every id in ``links`` (a, b).

    Rounds of large and small stars: each shortens the paths to the least node,
    until every node points at it. Direction, repeats and self-links do not
    matter; nodes without another node are left out. No node's neighbours are
    gathered in one place, and each round is written to shared storage.
    """
    edges, now = _stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct())
    state = None
    while now != state and now[0]:
        state = now
        edges, now = _stored(_towards_least(_towards_least(edges, True), False))
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
