"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docmart.llm.tables import store


def _with_least_neighbour(pairs: DataFrame) -> DataFrame:
    """Give every (node, other) the least of the node and all its others. The
    least is combined before the shuffle and stored before the join, which lets Spark
    split a node with very many neighbours there."""
    least = store(pairs.groupBy("node").agg(F.min("other").alias("least")), "least-neighbours")
    return pairs.join(least.select("node", F.least("node", "least").alias("least")), "node")


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
    linked = _with_least_neighbour(both).where("other > node")
    return linked.select(F.col("other").alias("node"), F.col("least").alias("other")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    linked = _with_least_neighbour(edges)
    others = linked.select(F.col("other").alias("node"), F.col("least").alias("other"))
    return others.union(linked.select("node", F.col("least").alias("other"))).where("node <> other").distinct()


def connected_components(edges: DataFrame, name: str) -> DataFrame:
    """``node, component`` for every node that has an edge; a component is named
    by its least node. ``edges`` has two long columns; nulls and loops are passed over.

    Alternates large-star and small-star steps, which turn each component into
    a star around its least node in a number of steps that grows with the
    logarithm of its size.
    """
    a, b = (F.col(c) for c in edges.columns)
    stars = store(
        edges.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other")).distinct(), name
    )
    seen = None
    while True:
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("node", "other") % F.lit(1 << 40))).first()
        if now == seen or not now[0]:
            return stars.select("node", F.col("other").alias("component")).union(
                stars.select(F.col("other").alias("node"), F.col("other").alias("component")).distinct()
            )
        seen = now
        stars = store(_small_star(_large_star(stars)), name)
