"""Bulk-synchronous best-fit packing of pieces into sequences of a fixed capacity.

Each round sorts the unplaced pieces and the gaps of open sequences together by
falling size, in ranges. A sweep over a range gives each piece the smallest free
gap that holds it (its successor in size). Pieces and gaps that a range leaves
over meet across ranges by their rank. Then gaps shrink and the next round starts.
A gap that holds several of the largest waiting piece takes part as several equal
gaps, so short pieces need few rounds. A further sequence is opened only for
pieces that are larger than every gap.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crawlkb.session import shared_dir, ship_package

RANGE_ROWS = 32_768  # pieces and gaps that one task sweeps; once all fit one range, it needs no more exchange

# piece: null for a gap; sequence: null for a piece without one; size: of the piece, or of the gap; free: what its whole sequence has left
SWEPT = "piece_id long, sequence_id long, size long, free long, range int, rank long"


def sweep(pieces: np.ndarray, gaps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Best fit of sizes in falling order: ``(piece index, gap index)`` of the pairs.

    Each gap takes one piece at most; larger pieces choose first, and each takes
    the smallest gap that is free and large enough.
    """
    order = np.lexsort((np.r_[np.zeros(len(gaps)), np.ones(len(pieces))], -np.r_[gaps, pieces]))
    free, pairs = [], []
    for i in order.tolist():
        if i < len(gaps):
            free.append(i)
        elif free:
            pairs.append((i - len(gaps), free.pop()))
    found = np.array(pairs, np.int64).reshape(-1, 2)
    return found[:, 0], found[:, 1]


def _read(batches: Iterator[pd.DataFrame]) -> tuple[np.ndarray, ...]:
    """Ids and sizes of a range's pieces, then ids and sizes of its gaps and what their sequences have left."""
    rows = pd.concat([pd.DataFrame({"piece_id": [], "sequence_id": [], "size": [], "free": []}), *batches])
    is_gap = rows["piece_id"].isna()
    take = lambda which, *names: [rows.loc[which, name].to_numpy(np.int64) for name in names]
    return *take(~is_gap, "piece_id", "size"), *take(is_gap, "sequence_id", "size", "free")


def _swept(piece_id, sequence_id, size, free, rank=None) -> pd.DataFrame:
    """Rows of ``SWEPT``; arguments are arrays, or None for a column of nulls."""
    n = len(size)
    column = lambda x: pd.array([None] * n if x is None else x, "Int64")
    out = {"piece_id": piece_id, "sequence_id": sequence_id, "size": size, "free": free, "rank": rank}
    return pd.DataFrame({k: column(v) for k, v in out.items()}).assign(range=TaskContext.get().partitionId())


def _sweep_range(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One sweep: pairs have a piece and a sequence; what is left over is ranked, gaps from the smallest."""
    piece_id, size, sequence_id, gap, free = _read(batches)
    a, b = sweep(size, gap)
    yield _swept(piece_id[a], sequence_id[b], size[a], free[b])
    rest = np.setdiff1d(np.arange(len(size)), a)
    rest = rest[np.lexsort((piece_id[rest], -size[rest]))]
    yield _swept(piece_id[rest], None, size[rest], None, np.arange(len(rest)))
    rest = np.setdiff1d(np.arange(len(gap)), b)
    rest = rest[np.lexsort((sequence_id[rest], gap[rest]))]
    yield _swept(None, sequence_id[rest], gap[rest], free[rest], np.arange(len(rest)))


def best_fit(pieces: np.ndarray, gaps: np.ndarray, capacity: int) -> np.ndarray:
    """The gap of each piece by best fit in falling order; numbers from ``len(gaps)`` on are new sequences."""
    free, found, opened = sorted(zip(gaps.tolist(), range(len(gaps)))), np.zeros(len(pieces), np.int64), len(gaps)
    for i in np.argsort(-pieces, kind="stable").tolist():
        size = int(pieces[i])
        at = bisect_left(free, (size, -1))
        if at < len(free):
            left, found[i] = free.pop(at)
        else:
            left, found[i] = capacity, opened
            opened += 1
        if left > size:
            insort(free, (left - size, int(found[i])))
    return found


def _place_rest(capacity: int, first_new: int):
    """All pieces left, in one range, which holds ``RANGE_ROWS`` rows at most."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        piece_id, size, sequence_id, gap, _ = _read(batches)
        found = best_fit(size, gap, capacity)
        yield _swept(piece_id, np.r_[sequence_id, first_new + np.arange(len(size))][found], size, None)

    return run


def _meet(counts: list) -> list[tuple[int, int, int, int, int]]:
    """Match leftovers across ranges: ``(range, first rank, last rank, gap range, rank shift)``.

    ``counts`` has each range's leftover pieces and gaps, largest sizes first. A
    piece takes the nearest gap of the ranges before its own, as in one long sweep.
    """
    free, found = [], []
    for at, pieces, gaps in counts:
        done = 0
        while done < pieces and free:
            where, used, there = free.pop()
            n = min(pieces - done, there - used)
            found.append((at, done, done + n - 1, where, used - done))
            done += n
            if used + n < there:
                free.append((where, used + n, there))
        if gaps:
            free.append((at, 0, gaps))
    return found


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """``(piece_id, sequence_id, offset)``: a place for each row of ``(piece_id, length)``.

    ``piece_id`` must be unique and lengths lie between 1 and ``capacity``. Offsets
    leave no gaps between the pieces of a sequence. As many sequences are opened at
    first as the total length needs, more only for pieces that fit no open one.
    Between rounds the driver sees totals and two counts per range, never the rows.
    """
    spark = pieces.sparkSession
    ship_package(spark)
    shared_dir(spark)
    none = F.lit(None).cast("long")
    waiting = pieces.select("piece_id", none.alias("sequence_id"), F.col("length").cast("long").alias("size"), none.alias("free"))
    total_of = lambda column: F.coalesce(F.sum(column), F.lit(0))

    def new_gaps(first: int, n: int) -> DataFrame:
        return spark.range(first, first + n).select(F.col("id").alias("sequence_id"), F.lit(capacity).cast("long").alias("free"))

    n_pieces, total, largest = waiting.agg(F.count("size"), total_of("size"), F.max("size")).first()
    opened = n_gaps = -(-total // capacity)
    gaps, room, placed = new_gaps(0, opened), opened * capacity, []
    while n_pieces and n_pieces + n_gaps > RANGE_ROWS:
        # each part holds any waiting piece; all gaps together have no more parts than there are pieces and gaps
        parts = F.greatest(F.lit(1), F.least(F.floor(F.col("free") / largest), F.ceil(F.col("free") * (n_pieces / room))))
        split = gaps.withColumn("parts", parts.cast("long")).withColumn("part", F.explode(F.sequence(F.lit(1).cast("long"), "parts")))
        split = split.select(none.alias("piece_id"), "sequence_id", F.floor(F.col("free") / F.col("parts")).alias("size"), "free")
        ranges = -(-(2 * n_pieces + n_gaps) // RANGE_ROWS)
        by_size = waiting.unionByName(split).repartitionByRange(ranges, F.desc("size"), F.col("piece_id"), F.col("sequence_id"))
        swept = by_size.mapInPandas(_sweep_range, SWEPT).checkpoint()
        is_piece = F.col("sequence_id").isNull()
        left = swept.where(F.col("rank").isNotNull())
        counts = left.groupBy("range").agg(F.count_if(is_piece), F.count_if(~is_piece)).orderBy("range").collect()
        meeting = spark.createDataFrame(_meet(counts), "range int, low long, high long, gap_range int, shift long")
        # at most two rows per range
        near = (F.col("p.range") == F.col("m.range")) & F.col("p.rank").between(F.col("m.low"), F.col("m.high"))
        asking = (
            left.where(is_piece)
            .alias("p")
            .join(F.broadcast(meeting).alias("m"), near, "left")
            .select(F.col("p.piece_id").alias("asking"), F.col("p.size").alias("asked"), F.col("m.gap_range").alias("range"), (F.col("p.rank") + F.col("m.shift")).alias("rank"))
        )
        columns = ["piece_id", "sequence_id", "size", "free"]
        met = left.where(~is_piece).join(asking.where("range is not null"), ["range", "rank"], "left")
        met = met.select(F.col("asking").alias("piece_id"), "sequence_id", F.coalesce("asked", "size").alias("size"), "free")
        unmet = asking.where("range is null").select(F.col("asking").alias("piece_id"), none.alias("sequence_id"), F.col("asked").alias("size"), none.alias("free"))
        now = swept.where(F.col("rank").isNull()).select(columns).unionByName(met).unionByName(unmet).checkpoint()
        placed.append(now.where("piece_id is not null and sequence_id is not null").select("piece_id", "sequence_id", "size"))
        waiting = now.where("sequence_id is null")
        taken = F.sum(F.when(F.col("piece_id").isNotNull(), F.col("size")).otherwise(0))
        gaps = now.where("sequence_id is not null").groupBy("sequence_id").agg((F.max("free") - taken).alias("free")).where("free > 0").checkpoint()
        widest = gaps.agg(F.coalesce(F.max("free"), F.lit(0))).first()[0]
        n_pieces, least, largest, unfit = waiting.agg(F.count("size"), F.min("size"), F.max("size"), total_of(F.when(F.col("size") > widest, F.col("size")))).first()
        if n_pieces:
            new = -(-unfit // capacity)
            # a gap below the smallest waiting piece stays closed
            gaps, opened = gaps.where(F.col("free") >= least).unionByName(new_gaps(opened, new)), opened + new
            n_gaps, room = gaps.agg(F.count("free"), total_of("free")).first()
    if n_pieces:
        rest = waiting.unionByName(gaps.select(none.alias("piece_id"), "sequence_id", F.col("free").alias("size"), "free"))
        placed.append(rest.coalesce(1).mapInPandas(_place_rest(capacity, opened), SWEPT).select("piece_id", "sequence_id", "size").checkpoint())
    if not placed:
        return spark.createDataFrame([], "piece_id long, sequence_id long, offset long")
    result = placed[0]
    for more in placed[1:]:
        result = result.unionByName(more)
    before = Window.partitionBy("sequence_id").orderBy(F.desc("size"), "piece_id").rowsBetween(Window.unboundedPreceding, -1)
    return result.select("piece_id", "sequence_id", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("offset"))
