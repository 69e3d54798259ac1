"""Connected components of links held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node that a link (a, b) names; root is the smallest node of its component.

    Each round points every component at its smallest neighbour, follows the
    pointers to their ends and keeps only links between different ends, so the
    number of rounds grows with the logarithm of the longest path. Null ends
    and links of a node to itself are ignored. Nothing but counts reaches the
    driver.
    """
    edges = stored(links.select("a", "b").where("a != b").distinct(), "links")
    roots = None
    while not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        ends = stored(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("root")), "ends")
        moved = True
        while moved:
            up = ends.select(F.col("node").alias("root"), F.col("root").alias("next"))
            ends = stored(ends.join(up, "root").select("node", F.col("next").alias("root"),
                                                       (F.col("next") != F.col("root")).alias("moved")), "ends")
            moved = not ends.where("moved").isEmpty()
            ends = ends.drop("moved")
        if roots is None:
            roots = ends
        else:
            further = ends.select(F.col("node").alias("root"), F.col("root").alias("next"))
            roots = stored(roots.join(further, "root", "left")
                           .select("node", F.coalesce("next", "root").alias("root")), "roots")
        end = lambda side: ends.select(F.col("node").alias(side), F.col("root").alias(f"{side}_end"))
        edges = stored(edges.join(end("a"), "a").join(end("b"), "b").where("a_end != b_end")
                       .select(F.col("a_end").alias("a"), F.col("b_end").alias("b")).distinct(), "links")
    return roots if roots is not None else edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
