"""Connected components of links that are too many for one machine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadcheck.llm.staging import staged


def _ranked(node: str) -> Column:
    return F.struct(F.xxhash64(node), F.col(node).alias("id"))


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node in `links` (columns a and b); nodes are linked if their roots are equal.

    In each pass every node points to the one of smallest hash among itself and its
    neighbours, and the links between different targets go on to the next pass. Hashes put
    nodes in random order, so even long chains shrink by a constant factor a pass.
    """
    edges, passes = staged(links.select("a", "b").where("a != b").distinct()), []
    while not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        best = F.min(F.least(_ranked("a"), _ranked("b")))["id"]
        target = staged(both.groupBy(F.col("a").alias("node")).agg(best.alias("root")))
        passes.append(target)
        for end in ("a", "b"):
            edges = edges.join(target.withColumnRenamed("node", end), end).drop(end).withColumnRenamed("root", end)
        edges = staged(edges.where("a != b").distinct())
    if not passes:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    found = passes[0]
    for later in passes[1:]:
        later = later.select(F.col("node").alias("root"), F.col("root").alias("_next"))
        found = found.join(later, "root", "left").select("node", F.coalesce("_next", "root").alias("root"))
    return found
