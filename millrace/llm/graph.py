"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.session import Scratch, materialise


def connected_components(edges: DataFrame) -> DataFrame:
    """Component of every node that has an edge to another node.

    ``edges`` has long columns ``a`` and ``b``; direction, repeats and loops
    do not matter.  Returns ``node`` and ``component``, where ``component`` is
    one of the component's nodes.

    Randomised contraction: each round gives the nodes a fresh random order,
    merges every node into the first of its neighbourhood and rewrites the
    edges between the merged nodes.  The edges shrink by a constant factor a
    round whatever the graph's shape, so long chains take few rounds too.
    """
    spark = edges.sparkSession
    with Scratch(spark) as scratch:
        left = scratch.write(edges.where("a <> b").select("a", "b").distinct(), "edges")
        merges = []
        while not left.isEmpty():
            rank = F.xxhash64(F.lit(len(merges)), "b")
            both = left.unionByName(left.select(F.col("b").alias("a"), F.col("a").alias("b")))
            own = left.select("a").unionByName(left.select(F.col("b").alias("a"))).withColumn("b", F.col("a"))
            into = scratch.write(
                both.unionByName(own).groupBy(F.col("a").alias("node"))
                .agg(F.min_by("b", F.struct(rank, "b")).alias("into")), "merge")
            merges.append(into)
            moved = (
                left.join(into.select(F.col("node").alias("a"), F.col("into").alias("to_a")), "a")
                .join(into.select(F.col("node").alias("b"), F.col("into").alias("to_b")), "b")
                .where("to_a <> to_b")
                .select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b"))
                .distinct())
            left = scratch.write(moved, "edges")
        found = spark.createDataFrame([], "node long, component long")
        for into in reversed(merges):
            # A node merged in this round goes on to wherever its target went later.
            later = found.select(F.col("node").alias("into"), F.col("component").alias("later"))
            found = scratch.write(
                into.join(later, "into", "left").select("node", F.coalesce("later", "into").alias("component")), "found")
        return materialise(found, "components")
