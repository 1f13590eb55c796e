"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.llm.batches import written


def _with_least(edges: DataFrame) -> DataFrame:
    """Each edge (node, other) with the smallest id among the node and its others.

    An aggregate joined back, not a window: a node that most edges share is
    combined before the shuffle, and its rows stay spread over tasks.
    """
    least = edges.groupBy("node").agg(F.min("other").alias("least"))
    least = least.select("node", F.least("node", "least").alias("least"))
    return edges.join(least, "node")


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node of the edges (a, b) to the smallest node it can reach.

    Alternates two star steps: hang every larger neighbour on the smallest
    neighbour, then every smaller one, until only stars are left. Returns
    (node, component); a node without edges to others has no row. Edges are
    written after each round, so lineage stays short.
    """
    edges = edges.filter("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")).distinct()
    edges = written(edges, "links")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
        large = _with_least(both).filter("other > node").select(F.col("other").alias("node"), F.col("least").alias("other"))
        small = _with_least(large.distinct())
        small = small.select(F.explode(F.array("node", "other")).alias("node"), F.col("least").alias("other"))
        edges = written(small.filter("node <> other").distinct(), "links")
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "other")), F.sum(F.hash("node", "other"))).first()
        if state == before:
            return edges.select("node", F.col("other").alias("component")).unionByName(
                edges.select(F.col("other").alias("node"), F.col("other").alias("component")).distinct()
            )
        before = state
