"""Connected components by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.storage import stored

# A step runs in one task for each so many edges, so that a short list is not dealt out over a whole cluster.
EDGES_PER_TASK = 200_000


def _large_star(edges: DataFrame, tasks: int) -> DataFrame:
    # Every node hangs its greater neighbours on the least node it knows.
    both = edges.union(edges.select("b", "a")).toDF("u", "v")
    least = both.groupBy("u").agg(F.min("v").alias("m"))
    hung = both.join(least, "u").where(F.col("v") > F.col("u"))
    return hung.select(F.col("v").alias("a"), F.least("u", "m").alias("b")).coalesce(tasks)


def _small_star(edges: DataFrame, tasks: int) -> DataFrame:
    # Every node hangs itself and its smaller neighbours on the least of them.
    down = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    least = down.groupBy("u").agg(F.min("v").alias("m"))
    hung = down.join(least, "u").where(F.col("v") != F.col("m")).select(F.col("v").alias("a"), F.col("m").alias("b"))
    return hung.union(least.select("u", "m")).coalesce(tasks)


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node of an edge list to the least node that it is connected with.

    ``edges`` has two columns of one orderable type; repeated edges, loops and
    nulls are allowed and link nothing more. Returns (node, component) for
    every node but the least of each component. Steps repeat until the edges
    stay the same, a number of times that grows with the logarithm of the
    size. Each keeps no more edges than it was given, and writes them to the
    session's shared folder. A node with very many neighbours is only grouped
    by sums that combine before the shuffle.
    """
    edges = stored(edges.toDF("a", "b").where(F.col("a") != F.col("b")).distinct(), "edges")
    before = None
    while True:
        n, total = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if (n, total) == before or not n:
            return edges.toDF("node", "component")
        before = n, total
        tasks = 1 + n // EDGES_PER_TASK
        starred = _small_star(_large_star(edges.coalesce(tasks), tasks), tasks)
        edges = stored(starred.distinct().coalesce(tasks), "edges")
