"""Toxicity: a linear classifier on character n-grams, scaled by naive Bayes log-count ratios.

An n-gram's feature is its log-count ratio (how much likelier toxic documents hold
it) if the text holds it, else 0. Logistic regression on these features weighs
them. Learned weights and ratios end up in one table by hashed n-gram, so scoring
is a lookup per character.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlkb.llm.workers import make_room
from crawlkb.session import ship_package

SIZES = (3, 4, 5)  # characters per n-gram
BITS = 18  # n-grams are hashed to 2^18 features
TRAINING_ROWS = 20_000  # labelled documents that the classifier is fitted on at most, chosen by a hash of their id
FIT_TASKS = 16
MIN_DOCUMENTS = 4  # training documents that hold a feature, for it to count
MIN_RATIO = 1.0  # features with a smaller log-count ratio say too little either way

_FACTORS = np.random.default_rng(1).integers(1, 2**31, max(SIZES), np.uint32) * np.uint32(2) + np.uint32(1)


def ngram_features(text: str | None) -> np.ndarray:
    """The feature of every n-gram in turn; case is ignored and a space stands at either end."""
    points = np.frombuffer(f" {(text or '').lower()} ".encode("utf-32-le", "replace"), np.uint32)
    found, total = [], np.zeros(len(points), np.uint32)
    for i, factor in enumerate(_FACTORS):
        if len(points) <= i:
            break
        total = total[: len(points) - i] + points[i:] * factor
        if i + 1 in SIZES:
            found.append(((total ^ (total >> np.uint32(15))) * np.uint32(0x9E3779B1)) >> np.uint32(32 - BITS))
    return np.concatenate(found) if found else np.zeros(0, np.uint32)


def known_features(text: str | None, ratio: np.ndarray) -> np.ndarray:
    """The distinct features of a text that have a log-count ratio."""
    features = ngram_features(text)
    return np.unique(features[ratio[features] != 0])


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For this task's documents: by label, how many there are and how many hold each feature."""
    make_room()
    held, seen = np.zeros((2, 1 << BITS), np.int32), np.zeros(2, np.int64)
    for batch in batches:
        for text, label in zip(batch["text"], batch["label"]):
            held[label, np.unique(ngram_features(text))] += 1
            seen[label] += 1
    yield pd.DataFrame({"seen": [seen.tobytes()], "held": [held.tobytes()]})


def _fit(rows: list[np.ndarray], labels: np.ndarray, ratio: np.ndarray, penalty: float = 1.0) -> tuple[np.ndarray, float]:
    """Logistic regression on the scaled features by accelerated gradient descent: weight per feature, and intercept."""
    used, column = np.unique(np.concatenate(rows) if rows else np.zeros(0, np.uint32), return_inverse=True)
    row = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    value = ratio[used][column]
    weight, intercept = np.zeros(len(used)), 0.0
    ahead, ahead_intercept = weight, intercept
    squares = np.bincount(row, value**2, len(rows))
    step = 4 / (squares.max(initial=1) + 1) if len(rows) else 0.0
    for i in range(300):
        score = np.bincount(row, value * ahead[column], len(rows)) + ahead_intercept
        error = 1 / (1 + np.exp(-np.clip(score, -30, 30))) - labels
        new = ahead - step * (np.bincount(column, value * error[row], len(used)) + penalty * ahead) / max(np.sqrt(len(rows)), 1)
        new_intercept = ahead_intercept - step * error.sum() / max(np.sqrt(len(rows)), 1)
        momentum = i / (i + 3)
        ahead, ahead_intercept = new + momentum * (new - weight), new_intercept + momentum * (new_intercept - intercept)
        weight, intercept = new, new_intercept
    table = np.zeros(1 << BITS)
    table[used] = weight * ratio[used]
    return table, intercept


class ToxicityModel:
    """Weight times ratio of each feature, the intercept, and how many labelled documents they were learned from."""

    def __init__(self, table: np.ndarray, intercept: float, n_labelled: int):
        self.table, self.intercept, self.n_labelled = table.astype(np.float32), float(intercept), n_labelled

    def score(self, text: str | None) -> float:
        total = float(self.table[known_features(text, self.table)].sum()) + self.intercept
        return float(1 / (1 + np.exp(-np.clip(total, -30, 30))))


def train(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on documents of ``(doc_id, text)`` with a label in ``(doc_id, toxic)``.

    At most ``TRAINING_ROWS`` labelled documents are used, all if there are fewer.
    Null labels are left out; a document with both labels is toxic. Without any
    label every score is 0.5.
    """
    ship_package(docs.sparkSession)
    known = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max((F.col("toxic") > 0).cast("int")).alias("label"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS)
    texts = docs.select("doc_id", F.col("text").cast("string")).join(F.broadcast(chosen), "doc_id").select("text", "label")
    texts = texts.repartition(FIT_TASKS).persist()
    counts = texts.mapInPandas(_count, "seen binary, held binary").collect()
    seen = sum(np.frombuffer(r.seen, np.int64) for r in counts)
    held = sum(np.frombuffer(r.held, np.int32).reshape(2, -1).astype(np.int64) for r in counts)
    shares = (held + 0.5) / (np.reshape(seen, (2, 1)) + 1)
    ratio = np.log(shares[1] / shares[0])
    ratio[(held.sum(axis=0) < MIN_DOCUMENTS) | (np.abs(ratio) < MIN_RATIO)] = 0

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"label": batch["label"], "features": [known_features(t, ratio).tobytes() for t in batch["text"]]})

    rows = texts.mapInPandas(features, "label int, features binary").collect()
    texts.unpersist()
    return ToxicityModel(*_fit([np.frombuffer(r.features, np.uint32) for r in rows], np.array([r.label for r in rows], np.float64), ratio), len(rows))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``toxicity`` between 0 and 1; null and empty texts are scored like any other.

    A column named ``toxicity`` is replaced; rows and all other columns stay.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.score(t) for t in texts], dtype="float64")

    return docs.withColumn("toxicity", F.pandas_udf(score, "double")(F.col("text").cast("string")))
