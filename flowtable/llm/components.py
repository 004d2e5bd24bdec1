"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowtable.llm.scratch import saved


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links`` (columns ``a`` and ``b``).

    ``component`` is the smallest node that links reach.  Each round joins every node to the
    neighbour that comes first in that round's order and keeps only links between different
    joined groups.  The first order is that of the nodes themselves, which settles stars
    around their smallest node at once; later orders are random, which shrinks long chains
    by a constant share a round.  Links, groups and labels stay distributed throughout.
    """
    links = links.select("a", "b").where("a IS NOT NULL AND b IS NOT NULL")
    labels = links.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("component", F.col("node"))
    turn = 0
    while True:
        links = saved(links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                      .distinct(), "components-links")
        if links.isEmpty():
            break
        rank = (lambda c: F.col(c)) if turn == 0 else (lambda c: F.xxhash64(F.lit(turn), F.col(c)))
        ends = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        first = (ends.groupBy("a").agg(F.min(F.struct(rank("b").alias("r"), F.col("b").alias("n"))).alias("first"))
                 .select(F.col("a").alias("node"),
                         F.least("first", F.struct(rank("a").alias("r"), F.col("a").alias("n")))["n"].alias("joined")))
        first = saved(first, "components-joined")
        for end in ("a", "b"):
            links = (links.join(first.withColumnRenamed("node", end), end)
                     .drop(end).withColumnRenamed("joined", end))
        labels = saved(labels.join(first.withColumnRenamed("node", "component"), "component", "left")
                       .select("node", F.coalesce("joined", "component").alias("component")), "components-labels")
        turn += 1
    smallest = labels.groupBy("component").agg(F.min("node").alias("smallest"))
    return labels.join(smallest, "component").select("node", F.col("smallest").alias("component"))
