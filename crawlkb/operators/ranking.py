"""A learned candidate ranker for linking, trained on gold links.

The rule linker takes the best-ranked label equal to the surface, else the top
hit. The ranker instead scores every candidate of a mention from features of
the label search (rank, score, score relative to the best), of the label-surface
pair (exact and case-free equality, containment, term overlap), whether a saved
search response also returned the entity, and how often the surface is
mentioned, with a logistic regression fitted on gold annotations. Documents are
dealt into folds by a hash of their id, and each fold is ranked by a model that
has seen the others only.

Everything is a DataFrame job: candidates come from the BM25 label search,
features are built-in column expressions, the model is Spark ML.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crawlkb.functions.text import lower_terms
from crawlkb.operators.linking import TOP_K, flatten_search_hits

FEATURES = [
    "inv_rank",
    "is_top",
    "score",
    "rel_score",
    "label_equal",
    "label_equal_ci",
    "first_equal_ci",
    "label_contains",
    "surface_contains",
    "term_jaccard",
    "len_ratio",
    "n_labels",
    "in_saved",
    "log_mentions",
]

FOLDS = 3


def candidate_features(hits: DataFrame, k: int = TOP_K) -> DataFrame:
    """One row per (surface, entity_id) among the top-``k`` hits ``(surface, rank, label, entity_id, score)``.

    An entity found by several hits of one surface keeps its best rank and score
    and the best pair features.
    """
    hits = hits.where(F.col("entity_id").isNotNull() & (F.col("rank") <= k))
    s, lab = F.col("surface"), F.coalesce(F.col("label"), F.lit(""))
    st, lt = F.array_distinct(lower_terms(s)), F.array_distinct(lower_terms(lab))
    overlap = F.size(F.array_intersect(st, lt)) / F.greatest(F.size(F.array_union(st, lt)), F.lit(1))
    pairs = hits.select(
        "surface",
        "entity_id",
        "rank",
        F.coalesce(F.col("score"), F.lit(0.0)).alias("score"),
        (lab == s).cast("double").alias("label_equal"),
        (F.lower(lab) == F.lower(s)).cast("double").alias("label_equal_ci"),
        F.contains(F.lower(lab), F.lower(s)).cast("double").alias("label_contains"),
        (F.contains(F.lower(s), F.lower(lab)) & (lab != "")).cast("double").alias("surface_contains"),
        overlap.alias("term_jaccard"),
        (F.least(F.length(lab), F.length(s)) / F.greatest(F.length(lab), F.length(s), F.lit(1))).alias("len_ratio"),
    )
    per_entity = pairs.groupBy("surface", "entity_id").agg(
        F.min("rank").alias("rank"),
        F.max("score").alias("score"),
        F.count(F.lit(1)).cast("double").alias("n_labels"),
        *[F.max(c).alias(c) for c in ["label_equal", "label_equal_ci", "label_contains", "surface_contains"]],
        F.max("term_jaccard").alias("term_jaccard"),
        F.max("len_ratio").alias("len_ratio"),
    )
    best = F.max("score").over(Window.partitionBy("surface"))
    # of entities that are called exactly so, the one of smallest id
    first = F.min(F.when(F.col("label_equal_ci") == 1, F.col("entity_id"))).over(Window.partitionBy("surface"))
    return per_entity.select(
        "surface",
        "entity_id",
        "rank",
        (1.0 / F.col("rank")).alias("inv_rank"),
        (F.col("rank") == 1).cast("double").alias("is_top"),
        "score",
        F.when(best > 0, F.col("score") / best).otherwise(F.lit(0.0)).alias("rel_score"),
        "label_equal",
        "label_equal_ci",
        F.coalesce(F.col("entity_id") == first, F.lit(False)).cast("double").alias("first_equal_ci"),
        "label_contains",
        "surface_contains",
        "term_jaccard",
        "len_ratio",
        "n_labels",
    )


def with_context(candidates: DataFrame, responses: DataFrame, mentions: DataFrame) -> DataFrame:
    """Add ``in_saved`` (a saved response for the surface returned the entity) and ``log_mentions``."""
    saved = (
        flatten_search_hits(responses.select("surface", "response").distinct())
        .where(F.col("entity_id").isNotNull())
        .select("surface", "entity_id")
        .distinct()
        .withColumn("in_saved", F.lit(1.0))
    )
    counts = mentions.groupBy("surface").agg(F.log1p(F.count(F.lit(1))).alias("log_mentions"))
    return (
        candidates.join(saved, ["surface", "entity_id"], "left")
        .join(counts, "surface", "left")
        .fillna(0.0, ["in_saved", "log_mentions"])
    )


def training_rows(gold: DataFrame, candidates: DataFrame) -> DataFrame:
    """Every candidate of every gold ``(doc_id, surface, entity_id)`` key, ``label`` 1.0 when it is the gold entity."""
    keys = gold.select("doc_id", "surface", F.col("entity_id").alias("gold_id"), F.pmod(F.xxhash64("doc_id"), F.lit(FOLDS)).alias("fold"))
    return keys.join(candidates, "surface").withColumn("label", (F.col("entity_id") == F.col("gold_id")).cast("double")).drop("gold_id")


def fit_ranker(rows: DataFrame, max_iter: int = 50, reg: float = 0.01) -> PipelineModel | None:
    """Logistic regression over the candidate features, positives weighted up to balance classes; None without any positive."""
    n_all, n_pos = rows.agg(F.count(F.lit(1)), F.count_if(F.col("label") == 1)).first()
    if not n_pos:
        return None
    weight = F.when(F.col("label") == 1, float(n_all - n_pos) / n_pos).otherwise(1.0)
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="features"),
            LogisticRegression(maxIter=max_iter, regParam=reg, weightCol="weight", probabilityCol="probability"),
        ]
    )
    return pipeline.fit(rows.withColumn("weight", weight))


def rank_with_model(model: PipelineModel | None, rows: DataFrame) -> DataFrame:
    """``(doc_id, surface, entity_id, rank)``: all candidates of each key by falling probability, from 1 without ties.

    Equal ones keep the order of the label search. Without a model, labels equal to
    the surface come first.
    """
    if model is None:
        scored = rows.withColumn("p", F.col("first_equal_ci"))
    else:
        scored = model.transform(rows).withColumn("p", F.round(vector_to_array("probability")[1], 6))
    order = Window.partitionBy("doc_id", "surface").orderBy(F.desc("p"), F.col("rank"), "entity_id")
    return scored.select("doc_id", "surface", "entity_id", F.row_number().over(order).alias("rank"))


def cross_fitted_ranks(rows: DataFrame) -> DataFrame:
    """The candidates of every key, ranked by a model that has not seen any key of its document."""
    ranked = [rank_with_model(fit_ranker(rows.where(F.col("fold") != fold)), rows.where(F.col("fold") == fold)) for fold in range(FOLDS)]
    return reduce(DataFrame.unionAll, ranked)
