"""Ranks by a distributed radix sort: stable counting passes over the digits of a composite key.

A pass orders all rows by one digit and leaves rows of equal digit as they were.
Rows stand in blocks of consecutive places; the rows of each digit in each block
are counted, running totals of these counts say where they go, and no task ever
sees more than a block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crawlkb.session import shared_dir

DIGIT_BITS = 12
BLOCK_BITS = 16  # a block is 65,536 consecutive places


def _digits(keys: list[Column], rows: DataFrame) -> list[Column]:
    """The digits of all keys, least significant first, as many as their values in ``rows`` need."""
    digits = []
    found = rows.agg(*[F.struct(F.min(key), F.max(key), F.count_if(key.isNull())) for key in keys]).first()
    for key, (least, most, nulls) in reversed(list(zip(keys, found))):
        if least is None:
            continue
        spread = most - least
        # beyond 63 bits the difference overflows; with its sign bit turned, a long orders as an unsigned one
        above = key - F.lit(least) if spread < 1 << 63 else key.bitwiseXOR(F.lit(-1 << 63))
        bits = spread.bit_length() if spread < 1 << 63 else 64
        for shift in range(0, bits, DIGIT_BITS):
            digits.append(F.coalesce(F.shiftrightunsigned(above, shift).bitwiseAND(F.lit((1 << DIGIT_BITS) - 1)), F.lit(0)).cast("int"))
        if nulls:
            digits.append(key.isNull().cast("int"))
    return digits


def _counting_pass(rows: DataFrame, digit: Column) -> DataFrame:
    """Move every row to its place in the stable order by ``digit``."""
    held = rows.withColumn("digit", digit).withColumn("block", F.shiftright("place", BLOCK_BITS))
    counts = held.groupBy("digit", "block").agg(F.count(F.lit(1)).alias("n"))
    first, starts = 0, []
    for found in sorted(counts.groupBy("digit").agg(F.sum("n").alias("n")).collect()):  # at most 4,096 digits
        starts.append((found.digit, first))
        first += found.n
    earlier = Window.partitionBy("digit").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))).drop("n")
    starts = F.broadcast(rows.sparkSession.createDataFrame(starts, "digit int, first long"))
    offsets = before.join(starts, "digit").select("digit", "block", (F.col("first") + F.col("before")).alias("offset"))
    within = F.row_number().over(Window.partitionBy("digit", "block").orderBy("place")) - 1
    moved = held.withColumn("within", within).join(offsets, ["digit", "block"])
    return moved.withColumn("place", F.col("offset") + F.col("within")).select(rows.columns).checkpoint()


def radix_ranks(rows: DataFrame, *keys: str) -> DataFrame:
    """``(row, rank)``: each row's rank, from 1, by ascending integer ``keys``, the first deciding first.

    ``rows`` has a unique long column ``row``, whose order decides between equal
    keys. Nulls come last. The number of passes grows with the range of the keys,
    not with the number of rows; each pass is cut off by a checkpoint.
    """
    shared_dir(rows.sparkSession)
    rows = rows.select("row", *keys, F.col("row").alias("place")).checkpoint()
    digits = _digits([F.col(key) for key in keys], rows)
    for digit in digits or [F.lit(0)]:  # keys that are all equal still need places without gaps
        rows = _counting_pass(rows, digit)
    return rows.select("row", (F.col("place") + 1).alias("rank"))
