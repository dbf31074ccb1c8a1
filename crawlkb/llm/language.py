"""Language identification by interpolated Kneser-Ney character models, one per language.

Letters fall into 127 classes and everything else is a space, so a language has
128^3 trigrams at most, whatever it is trained on. The trigrams of all languages lie in
one sorted array with a log-probability per language beside it. A text gets the
language of lowest cross-entropy per character; a text whose entropy is far above
what the language's own documents have is marked as not accepted.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlkb.session import ship_package

CLASSES = 128
DISCOUNT = 0.75
REJECT_DEVIATIONS = 6.0
SURE_AFTER = 40  # characters after which further text adds no more confidence

_CLASS: list[np.ndarray] = []


def _classes() -> np.ndarray:
    """The class of each code point: 1 to 127 for letters in either case, 0 for all else."""
    if not _CLASS:
        points = np.zeros(sys.maxunicode + 1, np.uint8)
        for c in range(sys.maxunicode + 1):
            if unicodedata.category(chr(c))[0] == "L":
                low = ord(chr(c).lower()[0])
                points[c] = low - 96 if 97 <= low <= 122 else 27 + low * 7919 % 100
        _CLASS.append(points)
    return _CLASS[0]


def trigrams(text: str | None) -> np.ndarray:
    """Trigram codes in turn, with a space at either end and runs of non-letters as one; none without a letter."""
    found = _classes()[np.frombuffer((text or "").encode("utf-32-le", "replace"), np.uint32)]
    if not found.any():
        return np.zeros(0, np.int32)
    padded = np.concatenate([[0], found, [0]]).astype(np.int32)
    kept = padded[np.concatenate([[True], (padded[1:] > 0) | (padded[:-1] > 0)])]
    return (kept[:-2] * CLASSES + kept[1:-1]) * CLASSES + kept[2:]


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for lang, texts in batch.groupby("lang")["text"]:
            total = np.zeros(CLASSES**3, np.int64)
            held, size = [], 0
            for text in [*texts, None]:
                if text is not None:
                    held.append(trigrams(text))
                    size += len(held[-1])
                if held and (size > 1_000_000 or text is None):
                    total += np.bincount(np.concatenate(held), minlength=CLASSES**3)
                    held, size = [], 0
            code = np.flatnonzero(total)
            yield pd.DataFrame({"lang": lang, "code": code, "n": total[code]})


def kneser_ney(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Interpolated log-probabilities from all trigrams' counts.

    The first array has that of the last character of each trigram. That of a
    trigram never counted is also the sum of the second, by its first two
    characters, and the third, by its last two.
    """
    cube = counts.reshape(CLASSES, CLASSES, CLASSES).astype(np.float64)
    pairs = (cube > 0).sum(axis=0).astype(np.float64)  # distinct characters before each pair
    ends = (pairs > 0).sum(axis=0) + 1.0
    single = ends / ends.sum()
    before = pairs.sum(axis=1, keepdims=True)
    double = (np.maximum(pairs - DISCOUNT, 0) + DISCOUNT * (pairs > 0).sum(axis=1, keepdims=True) * single) / np.maximum(before, 1)
    double = np.where(before > 0, double, single)
    whole = cube.sum(axis=2, keepdims=True)
    left = np.where(whole > 0, DISCOUNT * (cube > 0).sum(axis=2, keepdims=True) / np.maximum(whole, 1), 1.0)
    triple = np.maximum(cube - DISCOUNT, 0) / np.maximum(whole, 1) + left * double
    return tuple(np.log(x).astype(np.float32).ravel() for x in (triple, left, double))


class LanguageModel:
    """Sorted trigram codes, their log-probabilities by language, and those of trigrams that no language has."""

    def __init__(self, languages: list[str], counts: list[np.ndarray]):
        self.languages = languages
        self.codes = np.flatnonzero(sum(counts) > 0).astype(np.int32) if counts else np.zeros(0, np.int32)
        fitted = [kneser_ney(c) for c in counts]
        self.known, self.left, self.double = (np.stack(x, axis=1) for x in zip(*fitted)) if fitted else [np.zeros((0, 0))] * 3
        self.known = self.known[self.codes]
        self.usual = np.full(len(languages), np.inf)

    def entropies(self, codes: np.ndarray) -> np.ndarray:
        """Cross-entropy per character, in nats, under each language's model."""
        at = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
        seen = self.codes[at] == codes
        times = np.bincount(at[seen], minlength=len(self.codes))
        used = np.flatnonzero(times)
        new = codes[~seen]
        rest = self.left[new // CLASSES].sum(axis=0) + self.double[new % CLASSES**2].sum(axis=0)
        return -(times[used] @ self.known[used] + rest) / len(codes)

    def predict(self, text: str | None) -> tuple[str, float, float, bool]:
        """Language, its probability, entropy per character, and whether the entropy is usual for the language."""
        codes = trigrams(text)
        if not len(codes) or not self.languages:
            return "und", 0.0, float("nan"), False
        entropy = self.entropies(codes)
        best = int(entropy.argmin())
        odds = np.exp((entropy[best] - entropy) * min(len(codes), SURE_AFTER))
        return self.languages[best], float(1 / odds.sum()), float(entropy[best]), bool(entropy[best] <= self.usual[best])


def train(docs: DataFrame) -> LanguageModel:
    """Count the trigrams of all rows of ``(text, lang)`` with a language, and fit a model for each language.

    A second pass over the same rows measures each language's usual entropy.
    Rows with a null text or language are left out. Without any row, every text is ``und``.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col("text").cast("string"), F.col("lang").cast("string")).where("text is not null and lang is not null")
    totals = rows.mapInPandas(_count, "lang string, code int, n long").groupBy("lang", "code").agg(F.sum("n").alias("n")).toPandas()
    languages, counts = [], []
    for lang, found in totals.groupby("lang"):
        languages.append(str(lang))
        counts.append(np.zeros(CLASSES**3, np.int64))
        counts[-1][found["code"].to_numpy()] = found["n"].to_numpy()
    model = LanguageModel(languages, counts)
    if not languages:
        return model
    own = identify_languages(rows, model).where("language = lang").groupBy("lang").agg(F.avg("entropy").alias("mean"), F.stddev_pop("entropy").alias("deviation"))
    for row in own.collect():
        model.usual[languages.index(row.lang)] = row["mean"] + REJECT_DEVIATIONS * row["deviation"] + 0.1
    return model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``language``, ``confidence`` (0 to 1), ``entropy`` and ``accepted``.

    A null text, or one without a letter, is ``und`` with confidence 0. Columns of
    these names are replaced; rows and all other columns stay.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    names = ["language", "confidence", "entropy", "accepted"]

    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.predict(t) for t in texts], columns=names, index=texts.index)

    udf = F.pandas_udf(predict, "language string, confidence double, entropy double, accepted boolean")
    found = docs.drop(*names).withColumn("language", udf(F.col("text").cast("string")))
    return found.withColumns({n: F.col(f"language.{n}") for n in names[::-1]})
