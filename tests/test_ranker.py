"""The learned ranker on the gold links, and on links made up for the test."""

from collections import defaultdict

import pytest
from folders import data_dir
from pyspark.sql import functions as F

from crawlkb.operators import evaluation
from crawlkb.plans import link
from crawlkb.plans.tables import table


def test_ranks_are_complete_and_as_good_as_a_simple_rule(spark):
    base = data_dir("sf0.01")
    ranks, first = defaultdict(list), {}
    for row in link.learn_link_ranker(spark, base).collect():
        ranks[row.doc_id, row.surface].append(row["rank"])
        if row["rank"] == 1:
            first[row.doc_id, row.surface] = row.entity_id
    assert all(sorted(found) == list(range(1, len(found) + 1)) and len(found) <= 100 for found in ranks.values())
    gold = {(r.doc_id, r.surface): r.entity_id for r in evaluation.latest_annotations(evaluation.parse_annotations(table(spark, base, "gold_lines"), "fail")).collect()}
    called = {r.low: r.entity_id for r in table(spark, base, "kb_labels").groupBy(F.lower("label").alias("low")).agg(F.min("entity_id").alias("entity_id")).collect()}
    rule = sum(called.get(surface.lower()) == entity for (_, surface), entity in gold.items())
    assert sum(first.get(key) == entity for key, entity in gold.items()) >= rule - 0.02 * len(gold)


@pytest.fixture(scope="module")
def small(spark, tmp_path_factory):
    """Folders that differ only in the gold entities of document d7."""
    folders = []
    for wrong in ("/e/1", "/e/2"):
        base = str(tmp_path_factory.mktemp("ranker"))
        names = ["Port Ellen", "Mara Lund", "Port Lund"]
        lines = [("g", i, f"d{i % 12}\\t{names[i % 3]}\\t{wrong if i % 12 == 7 else f'/e/{i % 3}'}".replace("\\t", "\t")) for i in range(60)]
        spark.createDataFrame(lines, "file string, line_no long, line string").write.parquet(f"{base}/gold_lines.parquet")
        labels = [(name, f"/e/{i + 3 * again}") for i, name in enumerate(names) for again in range(2)]
        spark.createDataFrame(labels, "label string, entity_id string").write.parquet(f"{base}/kb_labels.parquet")
        spark.createDataFrame([], "surface string, response string").write.parquet(f"{base}/search_responses.parquet")
        spark.createDataFrame([], "doc_id string, surface string, ent_type string").write.parquet(f"{base}/mentions.parquet")
        folders.append(base)
    return folders


def test_a_documents_own_gold_does_not_change_its_ranks(spark, small):
    found = [sorted(map(tuple, link.learn_link_ranker(spark, base).where("doc_id = 'd7'").collect())) for base in small]
    assert found[0] == found[1] != []
