"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulon.llm.tables import stored


def _hang_on_least(links: DataFrame) -> DataFrame:
    """Link each node's greater neighbours to the least node among it and its neighbours."""
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))


def _join_lesser(links: DataFrame) -> DataFrame:
    """Link each node and its lesser neighbours to the least of these neighbours."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    moved = links.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(least.select("a", F.col("least").alias("b")))


def connected_components(links: DataFrame) -> DataFrame:
    """The component of each linked node: ``node`` and ``component``, its least node.

    ``links`` has two integer columns ``a`` and ``b``; direction, order and
    repeats don't matter, and links with a null end or from a node to itself
    are passed over.  Every round replaces the links by fewer and shorter ones
    until each node hangs on the least node of its component; the number of
    rounds grows with the logarithm of the longest chain.  The links of a hub pass
    through a task as a sorted stream and are never held together.  Links stay
    in tables; the driver sees one row of totals a round.
    """
    directed = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    current = stored(directed.where("a IS NOT NULL AND b IS NOT NULL AND a != b").distinct(), "components")
    totals = None
    while True:
        now = current.agg(
            F.count("*").alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("hash")
        ).first()
        if now == totals or not now["n"]:
            break
        totals = now
        current = stored(_join_lesser(_hang_on_least(current).distinct()).distinct(), "components")
    hung = current.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return hung.union(hung.select(F.col("component").alias("node"), "component").distinct())
