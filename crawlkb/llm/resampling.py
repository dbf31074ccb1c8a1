"""Importance resampling: draw the documents whose words look most like those of a target collection.

Every run of one to three words is a feature, hashed into a fixed number of
buckets. How much more often the target uses a bucket than the corpus does is the
gain of its features, and a document's weight is the sum over them. Adding Gumbel
noise to the weights and taking the highest is drawing without replacement.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlkb.llm.radix_sort import radix_ranks
from crawlkb.session import shared_dir, ship_package

BUCKETS = 10_000
LONGEST_RUN = 3  # words
MIN_WORDS = 20  # shorter documents are never drawn
DRAWN_PERCENT = 5
SEED = 42

# ASCII letters and digits and all other characters make words; the rest of ASCII parts them.
_AS_WORDS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
# What a CRC-32 register becomes for each low byte when a zero byte passes through it.
_STEP = np.array([zlib.crc32(bytes([255 ^ b])) ^ 0xFF000000 for b in range(256)], np.uint32)


def _look_up(table: np.ndarray, which: np.ndarray, crcs: np.ndarray) -> np.ndarray:
    found = table[which, 0, crcs & 255]
    for byte in (1, 2, 3):
        found = found ^ table[which, byte, crcs >> np.uint32(8 * byte) & 255]
    return found


@cache
def _shifts(level: int) -> np.ndarray:
    """How each byte of a CRC-32 changes when ``n * 256**level`` zero bytes follow, for ``n`` up to 255."""
    table = np.empty((256, 4, 256), np.uint32)
    table[0] = np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]
    for n in range(1, 256):
        if level == 0:
            table[n] = table[n - 1] >> np.uint32(8) ^ _STEP[table[n - 1] & 255]
        else:
            whole = _shifts(level - 1)
            table[n] = _look_up(whole, np.array(1), _look_up(whole, np.array(255), table[n - 1]))
    return table


def _shift(crcs: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The CRC-32s once ``sizes`` zero bytes follow; with the CRC-32 of what follows they give that of the whole."""
    level = 0
    while sizes.any():
        crcs = _look_up(_shifts(level), sizes & 255, crcs)
        sizes, level = sizes >> 8, level + 1
    return crcs


def feature_buckets(text: str | None) -> tuple[int, np.ndarray]:
    """The number of words of a text and the bucket of each run of one to three of them.

    Hashes of longer runs come from those of their words, for all places at once.
    """
    words = (text or "").encode().translate(_AS_WORDS).split()
    alone = np.fromiter(map(zlib.crc32, words), np.uint32, len(words))
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    spaced = _shift(np.full(len(words), zlib.crc32(b" "), np.uint32), sizes) ^ alone
    runs = [alone]
    for more in range(1, min(LONGEST_RUN, len(words))):
        runs.append(_shift(runs[-1][:-1], sizes[more:] + 1) ^ spaced[more:])
    return len(words), np.concatenate(runs) % BUCKETS


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many features all values of column ``text`` have in each bucket."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in batch["text"]:
                held += np.bincount(feature_buckets(text)[1], minlength=BUCKETS)
        yield pd.DataFrame({"bucket": np.flatnonzero(held), "n": held[held > 0]})

    ship_package(texts.sparkSession)
    found = texts.select(F.col("text").cast("string")).mapInPandas(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    counts = np.zeros(BUCKETS, np.int64)
    for row in found.collect():  # one row for each bucket
        counts[row.bucket] = row.n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log ratio of each bucket's share in the target and in the corpus, rounded down."""
    ratio = (target + 1.0) * (corpus.sum() + BUCKETS) / ((corpus + 1.0) * (target.sum() + BUCKETS))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def importance_weights(docs: DataFrame, target: DataFrame) -> DataFrame:
    """``docs`` with ``n_words``, ``n_features`` and ``weight``: how much its words are those of ``target``.

    Both have a column ``text``; a null or empty one has no features and weight 0.
    Columns of the three new names are replaced, all others kept.
    """
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))

    @F.pandas_udf("n_words long, n_features long, weight long")
    def weigh(texts: pd.Series) -> pd.DataFrame:
        found = [(n, len(at), gains[at].sum()) for n, at in map(feature_buckets, texts)]
        return pd.DataFrame(found, columns=["n_words", "n_features", "weight"]).astype("int64")

    found = docs.select("*", weigh(F.col("text").cast("string")).alias("_importance"))
    return found.withColumns({name: F.col(f"_importance.{name}") for name in ("n_words", "n_features", "weight")}).drop("_importance")


def resample(docs: DataFrame, target: DataFrame, percent: int = DRAWN_PERCENT, seed: int = SEED) -> DataFrame:
    """Draw ``percent`` of the documents of at least 20 words by importance.

    Returns ``(doc_id, n_features, weight, score, rank)`` for every row of ``docs``;
    ``rank`` counts the drawn ones from the highest score, ties going to the smaller
    ``doc_id``, and is null for all others. The noise depends on ``doc_id`` and
    ``seed`` alone, so rows of one id and text are drawn together; a null id is
    hashed as an empty one. An empty target makes rare words weigh most.
    """
    shared_dir(docs.sparkSession)
    drawn_by = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).cast("binary"), 256), 1, 8), 16, 10)
    noise = F.floor(-1000 * F.log(-F.log((drawn_by.cast("double") + 0.5) / float(1 << 32))))
    weighed = importance_weights(docs.select("doc_id", "text"), target).drop("text")
    weighed = weighed.withColumn("score", F.col("weight") + noise).withColumn("row", F.monotonically_increasing_id()).checkpoint()
    able = weighed.where(F.col("n_words") >= MIN_WORDS).select("row", (-F.col("score")).alias("falling"), "doc_id")
    ranks = radix_ranks(able, "falling", "doc_id").where(F.col("rank") <= able.count() * percent // 100)
    return weighed.join(ranks, "row", "left").select("doc_id", "n_features", "weight", "score", "rank")
