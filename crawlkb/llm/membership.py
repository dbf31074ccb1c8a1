"""A bounded filter for rows that a join would drop, so that large columns of theirs are never exchanged."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 1 << 26  # one bit per hash value: 8 MB, whatever the number of rows
BUCKET = 1 << 15  # bits in each of Spark's bitmaps
SPARSE = 128  # bits for each value from which a filter is folded, so that few values take little room


def _bit(column: str) -> Column:
    return F.pmod(F.xxhash64(F.col(column)), F.lit(BITS)) + 1


def folded(held: np.ndarray, values: int) -> np.ndarray:
    """A filter's bytes with its halves laid over each other, as often as ``values`` leave it sparse.

    The length stays a power of two, and a value's bit is its old one modulo the new number of bits.
    """
    while len(held) > 1 and SPARSE * values <= 4 * len(held):
        held = held[: len(held) // 2] | held[len(held) // 2 :]
    return held


def likely_in(wanted: DataFrame, column: str) -> Column:
    """A condition that holds for every row whose ``column`` occurs in ``wanted``, and for few others.

    The values must be of one type on both sides. An exact join has to follow.
    """
    spark = wanted.sparkSession
    maps = wanted.groupBy(F.bitmap_bucket_number(_bit(column)).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(_bit(column))).alias("bits"))
    held, values = np.zeros((BITS // BUCKET, BUCKET // 8), np.uint8), 0
    for row in maps.withColumn("n", F.bitmap_count("bits")).collect():
        held[row.bucket - 1] = np.frombuffer(row.bits, np.uint8)
        values += row.n
    held = folded(held.ravel(), values)
    shared, last = spark.sparkContext.broadcast(held), 8 * len(held) - 1

    def test(bits: pd.Series) -> pd.Series:
        at = (bits.to_numpy() - 1) & last
        return pd.Series((shared.value[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1)

    return F.pandas_udf(test, "boolean")(_bit(column))
