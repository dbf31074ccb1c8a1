"""Connected components by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlkb.session import shared_dir


def _least_neighbour(edges: DataFrame) -> DataFrame:
    """``(a, root)``: the smallest of each node ``a`` and its neighbours ``b``."""
    return edges.groupBy("a").agg(F.min("b").alias("b")).select("a", F.least("a", "b").alias("root"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every neighbour larger than a node to the smallest of the node's neighbourhood."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    larger = both.where(F.col("b") > F.col("a")).join(_least_neighbour(both), "a")
    return larger.select(F.col("b").alias("a"), F.col("root").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them; ``a`` is the larger end."""
    roots = _least_neighbour(edges)
    moved = edges.join(roots, "a").where(F.col("b") != F.col("root")).select(F.col("b").alias("a"), F.col("root").alias("b"))
    return moved.unionByName(roots.select("a", F.col("root").alias("b"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node on an edge; the component is its smallest node.

    ``edges`` has two columns of one orderable type, in either direction; loops and
    repeats do no harm, and an edge with a null end is ignored. Each node's
    neighbourhood is only ever reduced to its minimum and joined back, so a node
    with a third of all edges is no single task's work. Every round ends with a
    checkpoint in the shared folder, and rounds go on until the edges stay the same.
    """
    shared_dir(edges.sparkSession)
    first, second = edges.columns[:2]
    ends = edges.select(F.greatest(first, second).alias("a"), F.least(first, second).alias("b"), F.col(first).isNull().alias("x"), F.col(second).isNull().alias("y"))
    current = ends.where(~F.col("x") & ~F.col("y") & (F.col("a") != F.col("b"))).select("a", "b").distinct().checkpoint()
    state = None
    while True:
        digest = F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
        before, state = state, tuple(current.agg(F.count(F.lit(1)), digest).first())
        if state == before or not state[0]:
            break
        current = _small_star(_large_star(current)).checkpoint()
    roots = current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
