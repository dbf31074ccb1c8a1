"""How central each node of a directed graph is."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlkb.session import save_stage

DAMPING = 0.85
STEPS = 5  # along the edges, between two saved tables
ERROR = 1e-12  # of all importance, that may be missing at the end


def page_rank(edges: DataFrame) -> DataFrame:
    """``(node, n_edges, importance)`` for every node of ``edges``, whose two columns are source and target.

    Repeated edges count once, edges with a null end not at all; an edge from a node
    to itself is an edge. Importance sums to 1. Nodes without outgoing edges give
    theirs to all nodes alike; that changes all values by one common factor, so it is
    left out of the steps and made good by the division at the end.
    """
    source, target = edges.columns[:2]
    edges = edges.select(F.col(source).alias("source"), F.col(target).alias("target")).dropna().distinct()
    outgoing = edges.groupBy("source").agg((DAMPING / F.count(F.lit(1))).alias("part"))
    edges = save_stage(edges.join(outgoing, "source"), "graph_edges")
    ends = edges.select(F.explode(F.array_distinct(F.array("source", "target"))).alias("node"))
    nodes = save_stage(ends.groupBy("node").agg(F.count(F.lit(1)).alias("n_edges")), "graph_nodes")

    values, total = nodes.select("node", F.lit(1.0).alias("value")), float(nodes.count())
    still = DAMPING**STEPS  # at most this share of what is missing before some steps is missing after them
    while True:
        for _ in range(STEPS):
            passed = edges.join(values, F.col("source") == F.col("node")).select(F.col("target").alias("node"), (F.col("value") * F.col("part")).alias("value"))
            values = nodes.select("node", F.lit(1.0).alias("value")).unionAll(passed).groupBy("node").agg(F.sum("value").alias("value"))
        values = save_stage(values, "graph_importance")
        before, total = total, values.agg(F.sum("value")).first()[0] or 0.0
        if (total - before) * still / (1 - still) <= ERROR * total:
            return nodes.join(values, "node").select("node", "n_edges", (F.col("value") / total).alias("importance"))
