"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.texts import spread, staged


def _stars(edges: DataFrame, both_ways: bool) -> DataFrame:
    """Hang neighbours onto each node's smallest neighbour: the larger ones of all
    nodes if ``both_ways``, else each node with its smaller ones."""
    if both_ways:
        edges = edges.union(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
    # Written out, the small side of the join is dealt anew, and a node with very many
    # neighbours can be split over tasks.
    least = staged(edges.groupBy("high").agg(F.min("low").alias("least")), "least")
    hung = edges.join(spread(least), "high")
    if both_ways:
        hung = hung.where("low > high").select(F.col("low").alias("high"), F.least("high", "least").alias("low"))
    else:
        hung = hung.select(F.col("low").alias("high"), F.col("least").alias("low")).union(
            least.select("high", F.col("least").alias("low"))
        )
    return hung.where("high > low").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``edges (high, low)`` but the roots, where
    ``high > low`` and the root is the smallest node that can be reached.

    Alternates large-star and small-star steps until nothing changes; the number
    of rounds grows with the logarithm of the longest chain. Each round's edges
    are written to the shared checkpoint folder.
    """
    edges, before = staged(edges, "edges"), None
    while True:
        edges = staged(_stars(_stars(edges, True), False), "edges")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("root"))
        before = state
