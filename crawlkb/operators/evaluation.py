"""Scoring links against gold annotations: parsing, last-line-wins, matching, metrics.

Keys are case-sensitive ``(doc_id, surface)`` pairs. Both sides are reduced to
one row per key by an aggregation hashed on the key, and the comparison join
uses the same key, so it reuses that partitioning instead of shuffling again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlkb.functions.text import strip_ws

KEY = ["doc_id", "surface"]


def parse_annotations(lines: DataFrame, on_error: str = "skip") -> DataFrame:
    """Annotation lines ``(file, line_no, line)`` to ``(file, line_no, doc_id, surface, entity_id)``.

    Each line is stripped and split at its first two tabs; further tabs stay in
    ``entity_id``. A line with fewer than two tabs is dropped (``skip``) or stops
    the job (``fail``).
    """
    parts = F.split(strip_ws("line"), "\t", 3)
    bad = F.size(parts) < 3
    if on_error == "fail":
        doc_id = F.when(bad, F.raise_error(F.concat(F.lit("malformed annotation line: "), F.col("line")))).otherwise(
            F.get(parts, 0)
        )
    elif on_error == "skip":
        doc_id = F.get(parts, 0)
    else:
        raise ValueError(f"on_error must be 'fail' or 'skip', not {on_error!r}")
    out = lines.select(
        "file",
        "line_no",
        doc_id.alias("doc_id"),
        F.get(parts, 1).alias("surface"),
        F.get(parts, 2).alias("entity_id"),
        bad.alias("_bad"),
    )
    if on_error == "skip":
        out = out.where(~F.col("_bad"))
    return out.drop("_bad")


def latest_annotations(annotations: DataFrame) -> DataFrame:
    """One entity per key: that of the last line in ``(file, line_no)`` order."""
    return annotations.groupBy(*KEY).agg(
        F.max_by("entity_id", F.struct("file", "line_no")).alias("entity_id")
    )


def compare_annotations(gold: DataFrame, predicted: DataFrame) -> DataFrame:
    """Full outer comparison of de-duplicated keys: ``(doc_id, surface, gold_id, predicted_id)``."""
    g = gold.select(*KEY, F.col("entity_id").alias("gold_id"), F.lit(True).alias("_in_gold"))
    p = predicted.select(*KEY, F.col("entity_id").alias("predicted_id"), F.lit(True).alias("_in_pred"))
    return g.join(p, KEY, "full_outer")


def match_annotations(gold: DataFrame, predicted: DataFrame) -> DataFrame:
    """Keys present in both, with both ids and whether they agree."""
    g = gold.select(*KEY, F.col("entity_id").alias("gold_id"))
    p = predicted.select(*KEY, F.col("entity_id").alias("predicted_id"))
    return g.join(p, KEY).select(*KEY, "gold_id", "predicted_id", (F.col("gold_id") == F.col("predicted_id")).alias("correct"))


def _counts():
    in_gold = F.coalesce(F.col("_in_gold"), F.lit(False))
    in_pred = F.coalesce(F.col("_in_pred"), F.lit(False))
    correct = in_gold & in_pred & (F.col("gold_id") == F.col("predicted_id"))
    return (
        F.count_if(in_gold).alias("n_gold"),
        F.count_if(in_pred).alias("n_predicted"),
        F.count_if(F.coalesce(correct, F.lit(False))).alias("n_correct"),
    )


def _ratios(df: DataFrame) -> DataFrame:
    return df.select(
        *[c for c in df.columns if c not in ("n_gold", "n_predicted", "n_correct")],
        "n_gold",
        "n_predicted",
        "n_correct",
        F.try_divide(F.col("n_correct").cast("double"), F.col("n_predicted")).alias("precision"),
        F.try_divide(F.col("n_correct").cast("double"), F.col("n_gold")).alias("recall"),
        F.try_divide((F.lit(2) * F.col("n_correct")).cast("double"), F.col("n_gold") + F.col("n_predicted")).alias("f1"),
    )


def score_links(gold: DataFrame, predicted: DataFrame) -> DataFrame:
    """Micro precision, recall and F1 over de-duplicated keys; exactly one row.

    A ratio whose denominator is 0 is NULL. Predictions for documents absent from
    the gold set count against precision.
    """
    return _ratios(compare_annotations(gold, predicted).agg(*_counts()))


def document_link_scores(gold: DataFrame, predicted: DataFrame) -> DataFrame:
    """The same metrics per document."""
    return _ratios(compare_annotations(gold, predicted).groupBy("doc_id").agg(*_counts()))


def link_error_report(gold: DataFrame, predicted: DataFrame) -> DataFrame:
    """Every key that is not correct: ``wrong``, ``missing`` (gold only) or ``spurious``."""
    cmp = compare_annotations(gold, predicted)
    in_gold = F.coalesce(F.col("_in_gold"), F.lit(False))
    in_pred = F.coalesce(F.col("_in_pred"), F.lit(False))
    error = (
        F.when(in_gold & in_pred & ~F.col("gold_id").eqNullSafe(F.col("predicted_id")), "wrong")
        .when(in_gold & ~in_pred, "missing")
        .when(~in_gold & in_pred, "spurious")
    )
    return cmp.select(*KEY, error.alias("error"), "gold_id", "predicted_id").where(F.col("error").isNotNull())
