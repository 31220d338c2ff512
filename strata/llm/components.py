"""Connected components of a link table, computed by joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.storage import stored_table

#: Links that one partition holds. Up to this many in all, the joins need no exchange.
PARTITION_LINKS = 1_000_000


def component_roots(links: DataFrame) -> DataFrame:
    """Map every linked node to one node of its component: columns ``node`` and ``root``.

    ``links`` has columns ``a`` and ``b`` and is read twice, so it should be stored. Each round
    points every remaining node at its smallest neighbour and follows the pointers to their ends,
    doubling the distance each time; nodes with the same end become one. Of two linked nodes the
    larger is never an end, so each round at least halves the nodes. Nodes without a link to another node, and
    links with a null end, are left out. The number of links sets that of the partitions.
    """
    partitions = links.count() // PARTITION_LINKS + 1

    def kept(df: DataFrame) -> DataFrame:
        return stored_table(df.coalesce(partitions))

    links = kept(links.where("a <> b").select("a", "b").distinct())
    roots = None
    while not links.isEmpty():
        both = links.select(F.inline(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))))
        step = kept(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low")).select("node", F.least("node", "low").alias("root")))
        moving = True
        while moving:
            further = step.select(F.col("node").alias("root"), F.col("root").alias("after"))
            jumped = kept(step.join(further, "root").select("node", "root", "after"))
            moving = not jumped.where("after <> root").isEmpty()
            step = jumped.select("node", F.col("after").alias("root"))
        if roots is None:
            roots = step
        else:
            onward = step.select(F.col("node").alias("root"), F.col("root").alias("onward"))
            roots = kept(roots.join(onward, "root", "left").select("node", F.coalesce("onward", "root").alias("root")))
        for side in ("a", "b"):
            links = links.join(step.withColumnRenamed("node", side), side).drop(side).withColumnRenamed("root", side)
        links = kept(links.where("a <> b").select("a", "b").distinct())
    if roots is None:
        return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots
