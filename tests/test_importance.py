"""Importance of graph nodes against repeated matrix products."""

from collections import defaultdict

import numpy as np
import pytest
from folders import FOLDERS, data_dir

from crawlkb.operators.importance import page_rank
from crawlkb.plans import insights as jobs


def _by_matrix(edges):
    nodes = sorted({end for edge in edges for end in edge})
    at = {node: i for i, node in enumerate(nodes)}
    out = defaultdict(set)
    for a, b in edges:
        out[a].add(b)
    step = np.full((len(nodes), len(nodes)), 1 / len(nodes))
    for a, ends in out.items():
        step[:, at[a]] = 0
        step[[at[b] for b in ends], at[a]] = 1 / len(ends)
    value = np.full(len(nodes), 1 / len(nodes))
    for _ in range(300):
        value = 0.15 / len(nodes) + 0.85 * step @ value
    return dict(zip(nodes, value))


def _check(found, edges):
    want = _by_matrix(edges)
    assert {r[0]: r[2] for r in found} == pytest.approx(want, rel=1e-8)
    assert {r[0]: r[1] for r in found} == {node: sum(node in edge for edge in edges) for node in want}


def test_loops_cycles_repeats_and_nulls(spark):
    edges = [("a", "b"), ("b", "a"), ("a", "b"), ("c", "c"), ("c", "a"), ("d", "e"), ("x", None), (None, "y")]
    found = page_rank(spark.createDataFrame(edges, "value string, part string")).collect()
    _check(found, {edge for edge in edges if None not in edge})


def test_no_edges(spark):
    assert page_rank(spark.createDataFrame([], "a string, b string")).collect() == []


@pytest.mark.parametrize("folder", FOLDERS)
def test_entity_importance(spark, folder):
    base = data_dir(folder)
    edges = {(r.subject_id, r.object_id) for r in jobs.build_knowledge_graph(spark, base).collect()}
    _check(jobs.entity_importance(spark, base).collect(), edges)
