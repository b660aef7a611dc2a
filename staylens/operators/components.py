"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.session import written


def _towards_lowest(links: DataFrame, upward: bool) -> DataFrame:
    """Hang neighbours on the lowest id next to them: those above a node if ``upward``, else those below it.

    The lowest neighbour is a partial aggregate and comes back by a plain join, which Spark can split on a hot node.
    """
    sides = links.union(links.select("b", "a")).toDF("node", "next") if upward else links.toDF("node", "next")
    lowest = sides.groupBy("node").agg(F.min("next").alias("low")).select("node", F.least("node", "low").alias("low"))
    near = sides.join(lowest, "node")
    if upward:
        moved = near.where("next > node").select(F.col("next").alias("a"), F.col("low").alias("b"))
    else:
        moved = near.select(F.col("next").alias("a"), F.col("low").alias("b")).union(lowest.toDF("a", "b"))
    return moved.where("a > b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``: the smallest node id reachable from it.

    Loops, repeated links and nulls are allowed; nulls and loops are left out, so a node with no other link has no
    row.  Each pass writes its links to the shared folder; the number of passes grows with the logarithm of the
    longest chain.
    """
    pairs = links.where("a is not null and b is not null and a <> b")
    now = written(pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    seen = None
    while True:
        mark = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == seen or not mark[0]:
            return now.toDF("node", "component")
        seen = mark
        now = written(_towards_lowest(_towards_lowest(now, True), False), "links")
