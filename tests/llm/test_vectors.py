"""Vector operators against all pairs of a few hundred vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from crawlkb.llm.near_vectors import near_duplicate_vectors
from crawlkb.llm.nearest import nearest_neighbours


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(300, 16))
    x[100:150] = x[7] + rng.normal(scale=0.05, size=(50, 16))
    x[150:160] = x[8]
    rows = [(i, i % 2 if i < 100 else 1, [float(c) for c in v]) for i, v in enumerate(x)]
    odd = [(300, 1, None), (301, 1, [0.0] * 16), (302, 1, [None] + [1.0] * 15), (303, 1, [float("nan")] * 16), (304, None, rows[7][2])]
    return x, rows, spark.createDataFrame(rows + odd, "vec_id long, label int, embedding array<double>")


def test_links_equal_all_pairs(vectors):
    x, rows, table = vectors
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    label = np.array([r[1] for r in rows])
    linked = (unit @ unit.T >= 0.93) & (label[:, None] == label[None, :])
    np.fill_diagonal(linked, False)
    found = {r.vec_id: r for r in near_duplicate_vectors(table).collect()}
    assert [found[i].n_links for i in range(300)] == linked.sum(axis=1).tolist()
    assert all(found[i].n_links == 0 and found[i].component_id == i for i in range(300, 305))
    assert found[140].component_id == 7


def test_neighbours_are_mostly_the_nearest_and_always_complete(vectors):
    x, _, table = vectors
    found = {}
    for r in nearest_neighbours(table, F.col("vec_id") % 20 == 0, k=10).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert sorted(found) == list(range(0, 300, 20)) and {len(v) for v in found.values()} == {10}
    hits = 0
    for i, got in found.items():
        scores = x @ x[i]
        assert np.allclose([s for _, s in got], scores[[j for j, _ in got if j < 304]]) or 304 in {j for j, _ in got}
        best = sorted((j for j in range(300) if j != i), key=lambda j: (-scores[j], j))[:10]
        hits += len({j for j, _ in got} & set(best))
    assert hits >= 0.9 * 10 * len(found)
