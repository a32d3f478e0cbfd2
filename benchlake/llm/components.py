"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from benchlake.workspace import reliable_checkpoint


def _to_smallest(links: DataFrame, keep_self: bool) -> DataFrame:
    """Link the neighbours in `b` of each `a` to the smallest of them and `a`."""
    least = links.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    joined = links.join(least, "a")
    if keep_self:  # all b are smaller than a; a itself is linked too
        moved = joined.select(F.col("b").alias("a"), F.col("m").alias("b")).union(least.select("a", F.col("m").alias("b")))
    else:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.where("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach.

    `links` has the columns `a` and `b` (any order, repeats allowed; links with a null or of a node to
    itself count for nothing). Returns `node` and `component` for every node with a link; its own
    component's smallest node is left out. Neighbours move to the smallest one in turns (large star,
    small star), so stars form in few rounds, hubs only pass minima on, and each round's links are
    checkpointed in the shared folder.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, before = reliable_checkpoint(links), None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        links = reliable_checkpoint(_to_smallest(_to_smallest(both, False), True))
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
