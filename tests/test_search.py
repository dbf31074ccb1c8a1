"""Label search against a comparison of every surface with every label that shares a term."""

import random

import pytest
from pyspark.sql import functions as F

from crawlkb.operators import linking

WORDS = ["port", "lund", "mara", "ostrava", "council", "of", "the", "new", "É", "9"]


def test_best_candidates_need_few_pairs(spark):
    r = random.Random(3)
    labels = [(" ".join(r.choices(WORDS, range(10, 0, -1), k=r.randint(1, 5))), f"/e/{r.randint(1, 400)}") for _ in range(3000)]
    surfaces = [(" ".join(r.choices(WORDS, k=r.randint(1, 4))),) for _ in range(80)] + [("",), ("nothing",), ("port, Port",)]
    index = linking.build_label_index(spark.createDataFrame(labels, "label string, entity_id string")).cache()
    named = spark.createDataFrame(surfaces, "surface string")
    found = linking.search_candidates(named, index, 10)

    sets = linking.surface_sets(named)
    every = linking.scored_candidates(sets.select("terms").distinct(), index)
    want = sets.join(linking.rank_candidates(every, 10), "terms").select("surface", "rank", "label", "entity_id", (F.col("total_weight") / 1e6).alias("score"))
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, want.collect()))

    single = sets.select("terms").distinct().where("terms not like '% %'")
    assert linking.likely_candidates(single, index, 10).count() <= 10 * single.count() < linking.scored_candidates(single, index).count() / 10


LONG_WORDS = [*WORDS, *"abcdef"]


def _names(r, n, most):
    """Names of 1 to ``most`` words, made up for the test; every tenth name is long."""
    return [" ".join(r.choices(LONG_WORDS, k=r.randint(9, 14) if i % 10 == 0 else r.randint(1, most))) for i in range(n)]


def test_labels_of_common_words_meet_few_sets(spark):
    # every label shares two words with every surface
    index = linking.build_label_index(spark.createDataFrame([(f"fair 2006 l{i}", f"/e/{i}") for i in range(300)], "label string, entity_id string")).cache()
    sets = linking.surface_sets(spark.createDataFrame([(f"fair 2006 s{i}",) for i in range(50)], "surface string")).select("terms")
    assert linking.likely_candidates(sets, index, 5).count() <= 50 * 3 * 5


@pytest.mark.parametrize("match", ["ignore_case", "exact", "none"])
def test_choice_among_deciding_candidates_is_the_same(spark, match):
    r = random.Random(5)
    labels = [(name, f"/e/{r.randint(1, 400)}") for name in _names(r, 1500, 3)]
    index = linking.build_label_index(spark.createDataFrame(labels, "label string, entity_id string")).cache()
    named = [name.title() if i % 2 else name for i, (name, _) in enumerate(labels[:150])] + _names(r, 50, 4) + [""]
    surfaces = spark.createDataFrame([(s,) for s in named], "surface string")
    every, few = linking.search_candidates(surfaces, index, 20), linking.search_candidates(surfaces, index, 20, match)
    choose = lambda found: sorted(map(tuple, linking.choose_link(found, match, 20).collect()))
    assert choose(few) == choose(every)
    assert few.count() < every.count()


def test_sets_of_a_common_word_are_dealt_over_slices(spark, monkeypatch):
    monkeypatch.setattr(linking, "SETS_PER_SLICE", 10)
    asked = spark.createDataFrame([("fair", f"fair s{i}") for i in range(95)] + [("rare", "rare")], "part string, terms string")
    best = spark.createDataFrame([("fair", 1), ("fair", 2), ("rare", 3)], "part string, at int")
    met = linking.with_best(asked, best)
    assert met.select("terms", "at").distinct().count() == met.count() == 95 * 2 + 1
    assert met.where("part = 'fair'").select("slice").distinct().count() == 10


def test_candidates_are_counted_without_pairs(spark):
    r = random.Random(7)
    labels = [(name, f"/e/{i % 300}") for i, name in enumerate(_names(r, 1000, 4))]
    index = linking.build_label_index(spark.createDataFrame(labels, "label string, entity_id string")).cache()
    sets = linking.surface_sets(spark.createDataFrame([(s,) for s in [*_names(r, 100, 4), "", "nothing"]], "surface string")).select("terms").distinct()
    every = linking.scored_candidates(sets, index).groupBy("terms").count()
    assert sorted(map(tuple, linking.count_candidates(sets, index).collect())) == sorted(map(tuple, every.collect()))
