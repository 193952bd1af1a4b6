"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _summary(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first())


def _pull(links: DataFrame, both_ways: bool) -> DataFrame:
    """Link the neighbours of each node to the smallest node among them and itself.

    With ``both_ways`` all neighbours are looked at and the larger ones move; otherwise only
    the smaller ones are looked at, and they and the node itself move.
    """
    if both_ways:
        links = links.union(links.select(F.col("to").alias("node"), F.col("node").alias("to")))
    least = links.groupBy("node").agg(F.least("node", F.min("to")).alias("least"))
    moved = links.join(least, "node")
    if both_ways:
        moved = moved.where("to > node").select(F.col("to").alias("node"), F.col("least").alias("to"))
    else:
        moved = moved.select(F.col("to").alias("node"), F.col("least").alias("to")).union(
            least.select("node", F.col("least").alias("to")))
    return moved.where("node != to").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node it can reach) of every linked node.

    ``links`` has the columns ``node`` and ``to``; null ends, self-links and repetitions are
    ignored.  Larger and smaller neighbours are pulled to the smallest one in turn until
    nothing moves; the number of steps grows with the logarithm of the longest chain.  Every
    step is checkpointed, so a lost executor repeats no more than one step.
    """
    links = (links.where("node != `to`").select(F.greatest("node", "to").alias("node"), F.least("node", "to").alias("to"))
             .distinct().checkpoint())
    before = None
    while before != (now := _summary(links)):
        before = now
        links = _pull(_pull(links, True), False).checkpoint()
    return links.select("node", F.col("to").alias("component"))
