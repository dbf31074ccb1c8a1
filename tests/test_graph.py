"""Components of hand-built graphs: chains, stars, separate parts, odd edges."""

from crawlkb.operators.graph import connected_components
from crawlkb.operators.kb import label_entity_components


def test_components_of_chains_stars_and_odd_edges(spark):
    chain = [(i + 1, i) for i in range(100, 400)]
    star = [(1000, i) for i in range(1001, 1100)]
    odd = [(5, 5), (None, 7), (8, None), (9, 10), (10, 9), (9, 10)]
    edges = spark.createDataFrame(chain + star + odd, "u bigint, v bigint")
    got = {r.node: r.component for r in connected_components(edges).collect()}
    want = {i: 100 for i in range(100, 401)} | {i: 1000 for i in range(1000, 1100)} | {9: 9, 10: 9}
    assert got == want
    assert connected_components(edges.limit(0)).count() == 0


def test_entities_in_a_chain_of_over_200_labels_are_one_component(spark):
    rows = [(f"label {i}", f"/e/{j:05d}") for i in range(260) for j in (i, i + 1)] + [("alone", "/e/99999"), (None, "/e/99998")]
    got = {tuple(r) for r in label_entity_components(spark.createDataFrame(rows, "label string, entity_id string")).collect()}
    want = {(f"/e/{j:05d}", "/e/00000", 261) for j in range(261)} | {(f"/e/{j}", f"/e/{j}", 1) for j in (99998, 99999)}
    assert got == want
