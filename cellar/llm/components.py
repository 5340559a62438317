"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellar.session import run_folder


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node of ``edges(a bigint, b bigint)`` to the smallest node it reaches: ``node, component``.

    Each round lets every node choose one node among itself and its neighbours, and contracts the graph onto
    the choices.  The first round chooses the smallest id, which settles stars around their smallest
    node at once.  Later rounds choose by a hash that changes with the round, so that long chains shrink by a
    constant factor as well.  Neighbours are only ever reduced to a minimum, never gathered.  Each round is
    written to the shared run folder.  Self-links, repeated links and null ends have no effect; nodes without
    links do not appear.
    """
    spark, root = edges.sparkSession, run_folder(edges.sparkSession, "components")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{root}/{name}")
        return spark.read.parquet(f"{root}/{name}")

    edges = edges.select("a", "b").filter("a != b")
    edges = stored(edges.union(edges.select("b", "a")).distinct(), "edges")
    found, rounds = None, 0
    while not edges.isEmpty():
        def order(node: str, seed: int = rounds):
            return F.struct(F.xxhash64(F.lit(seed), node) if seed else F.lit(0), F.col(node).alias("id"))

        choice = edges.groupBy(F.col("a").alias("node")).agg(F.min(order("b")).alias("best"))
        choice = stored(choice.select("node", F.least("best", order("node")).getField("id").alias("root")), f"choice{rounds}")
        if found is None:
            found = choice
        else:
            later = choice.select(F.col("node").alias("root"), F.col("root").alias("next"))
            found = found.join(later, "root", "left").select("node", F.coalesce("next", "root").alias("root"))
        edges = (edges.join(choice.select(F.col("node").alias("a"), F.col("root").alias("to_a")), "a")
                 .join(choice.select(F.col("node").alias("b"), F.col("root").alias("to_b")), "b")
                 .select(F.col("to_a").alias("a"), F.col("to_b").alias("b")).filter("a != b").distinct())
        rounds += 1
        edges = stored(edges, f"edges{rounds}")
    if found is None:
        return spark.createDataFrame([], "node bigint, component bigint")
    smallest = found.groupBy("root").agg(F.min("node").alias("component"))
    return stored(found.join(smallest, "root").select("node", "component"), "components")
