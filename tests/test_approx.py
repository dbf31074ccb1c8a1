"""Approximate mention statistics, within the error each one allows, against exact counts."""

import brute
import pytest
from folders import data_dir

from crawlkb.plans import link


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_surfaces_within_five_percent(spark, folder):
    m = brute.load(data_dir(folder), "mentions")
    exact = m.groupby(m["ent_type"].fillna("<null>"))["surface"].nunique().to_dict()
    got = {("<null>" if r["ent_type"] is None else r["ent_type"]): r["n_surfaces"]
           for r in link.approx_distinct_surfaces(spark, data_dir(folder)).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_top_surfaces_within_bounds(spark, folder):
    m = brute.load(data_dir(folder), "mentions")
    n_rows = len(m)
    counts = m["surface"].value_counts()
    kth = counts.iloc[min(99, len(counts) - 1)]
    got = {r["surface"]: r["n_mentions"] for r in link.approx_top_surfaces(spark, data_dir(folder)).collect()}
    assert len(got) <= 100
    for s, c in got.items():
        assert abs(c - counts[s]) <= 0.001 * n_rows
        assert counts[s] >= kth - 0.002 * n_rows
    for s, c in counts.items():
        if c > kth + 0.002 * n_rows:
            assert s in got


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_mention_quantiles_within_one_percent_of_rank(spark, folder):
    per_doc = sorted(brute.load(data_dir(folder), "mentions").groupby("doc_id").size().tolist())
    n = len(per_doc)
    row = link.approx_mention_quantiles(spark, data_dir(folder)).collect()[0]
    assert row["n_documents"] == n
    assert row["max_mentions"] == per_doc[-1]
    for q, name in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
        v = row[name]
        ranks = [i + 1 for i, x in enumerate(per_doc) if x == v]
        assert ranks, name
        assert min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1
