"""Connected components of a link table, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.sources.tables import materialise


def _stars(links: DataFrame, both_ways: bool) -> DataFrame:
    """Tie the neighbours of each node to the smallest of them and the node itself.

    ``links`` run from the larger ``a`` to the smaller ``b``. With ``both_ways`` a
    node looks at all its neighbours and moves the larger ones; otherwise it
    looks at the smaller ones and moves them and itself. A node with very many
    neighbours is no group here: its smallest one is a partial aggregate, and
    the join that hands it back can split the node's rows.
    """
    if both_ways:
        seen = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = seen.groupBy("a").agg(F.min("b").alias("m")) \
            .select(F.col("a").alias("b"), F.least("a", "m").alias("m"))
        moved = links.join(materialise(least, "components-least"), "b") \
            .select("a", F.col("m").alias("b"))
    else:
        least = materialise(links.groupBy("a").agg(F.min("b").alias("m")), "components-least")
        moved = links.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")) \
            .union(least.select("a", F.col("m").alias("b")))
    return moved.filter("a <> b").distinct()


def connected_components(links: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """Per linked node, the smallest node of its component: ``node``, ``component``.

    Needs about log(longest path) rounds, each written to the checkpoint
    folder. Nodes without a link to another node do not appear. Links with a
    null end are left out.
    """
    links = materialise(
        links.select(F.greatest(left, right).alias("a"), F.least(left, right).alias("b"))
        .filter(F.col(left).isNotNull() & F.col(right).isNotNull())
        .filter("a <> b").distinct(), "components-links")
    while True:
        new = materialise(_stars(materialise(_stars(links, True), "components-links"), False),
                          "components-links")
        # Done when every node has one link, and none of those lead to a node that has one itself.
        if new.join(new.select(F.col("a").alias("b")), "b", "left_semi").isEmpty() \
                and new.groupBy("a").count().filter("count > 1").isEmpty():
            return new.select(F.col("a").alias("node"), F.col("b").alias("component")) \
                .union(new.select("b", "b").distinct())
        links = new
