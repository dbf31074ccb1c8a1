"""Approximate nearest neighbours by inner product: lists around centroids, scanned a few dimensions at a time.

One more component turns the largest inner product into the smallest distance.
Vectors are rotated at random, so the distance over the first dimensions tells how
far two vectors lie apart in all. Each probed list is scanned in blocks of
columns; after each block a hypothesis test abandons the candidates whose partial
distance is too large for the best ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crawlkb.llm.vectors import runs, usable_vectors
from crawlkb.session import shared_dir, ship_package

SAMPLE = 16_384  # vectors that the lists are fitted on, and that give each query its first bound
LIST_ROWS, MOST_LISTS = 1_000, 1_024
BLOCK_ROWS = 4_096  # vectors of a list that one piece of work scans; longer lists are cut
COLUMNS = 16  # dimensions per block
DOUBT = 2.1  # the test abandons a candidate whose partial distance exceeds its share by this many deviations
RECALL = 0.97  # share of true neighbours that the probed lists must hold, as measured on the sample


class Index:
    """Rotation, centroids and number of lists to probe, fitted on a sample of vectors."""

    def __init__(self, sample: np.ndarray, longest: float, lists: int, k: int):
        rng = np.random.default_rng(7)
        self.longest, self.k = longest, k
        self.rotation = np.linalg.qr(rng.normal(size=(sample.shape[1] + 1, sample.shape[1] + 1)))[0]
        self.sample = sample.astype(np.float32)
        points = self.turned(sample)
        self.centroids = points[rng.choice(len(points), min(lists, len(points)), replace=False)]
        for _ in range(8):
            near = self.order(points)[:, 0]
            sums = np.zeros_like(self.centroids)
            np.add.at(sums, near, points)
            counts = np.bincount(near, minlength=len(self.centroids))
            self.centroids = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], self.centroids)
        self.sample_lists = self.order(points)[:, 0]
        self.probes = self._enough_probes(sample[:500])

    def _enough_probes(self, queries: np.ndarray) -> int:
        """The fewest lists that hold the wanted share of the sample's true neighbours."""
        scores = queries @ self.sample.T.astype(np.float64)
        np.fill_diagonal(scores, -np.inf)
        best = np.argsort(-scores, axis=1)[:, : self.k]
        rank = np.argsort(self.order(self.turned(queries, query=True)), axis=1)
        needed = np.take_along_axis(rank, self.sample_lists[best], axis=1)
        return int(np.quantile(needed, RECALL, method="higher")) + 1

    def turned(self, x: np.ndarray, query: bool = False) -> np.ndarray:
        """Vectors with the additional component (0 for queries), rotated."""
        rest = np.zeros(len(x)) if query else np.sqrt(np.maximum(self.longest**2 - (x**2).sum(axis=1), 0))
        return np.column_stack([x, rest]) @ self.rotation

    def order(self, points: np.ndarray) -> np.ndarray:
        """The lists by distance from each point."""
        return np.argsort((self.centroids**2).sum(axis=1) - 2 * points @ self.centroids.T, axis=1, kind="stable")

    def first_bound(self, x: np.ndarray, asked: np.ndarray) -> np.ndarray:
        """An inner product that ``2 k`` sampled vectors of the lists a query asks reach; the test may lose a few of them."""
        if len(self.sample) <= 2 * self.k:
            return np.full(len(x), -np.inf)
        probed = np.zeros((len(x), len(self.centroids)), bool)
        np.put_along_axis(probed, asked, True, axis=1)
        scores = np.where(probed[:, self.sample_lists], x.astype(np.float32) @ self.sample.T, np.float32(-np.inf))
        return -np.partition(-scores, 2 * self.k, axis=1)[:, 2 * self.k].astype(np.float64) - 1e-4 * self.longest * np.linalg.norm(x, axis=1)


def scan(queries: np.ndarray, bound: np.ndarray, vectors: np.ndarray, index: Index) -> tuple[np.ndarray, np.ndarray]:
    """Pairs ``(query, vector)`` that survive all blocks of columns; ``bound`` is the inner product to reach."""
    q, x = index.turned(queries, query=True), index.turned(vectors)
    # without a bound the radius is infinite, and nothing is abandoned
    radius = np.maximum((q**2).sum(axis=1) + index.longest**2 - 2 * bound, 0)
    partial, size = np.zeros((len(q), len(x))), q.shape[1]
    alive: tuple[np.ndarray, np.ndarray] | None = None
    for start in range(0, size, COLUMNS):
        a, b = q[:, start : start + COLUMNS], x[:, start : start + COLUMNS]
        seen = min(start + COLUMNS, size)
        share = 1.0 if seen == size else seen / size * (1 + DOUBT / np.sqrt(seen)) ** 2
        limit = radius * share + 1e-9 * index.longest**2
        if alive is None:
            partial += (a**2).sum(axis=1)[:, None] + (b**2).sum(axis=1) - 2 * a @ b.T
            near = partial <= limit[:, None]
            if seen == size or np.count_nonzero(near) < near.size // 20:
                alive = np.nonzero(near)
                partial = partial[alive]
        else:
            i, j = alive
            partial = partial + ((a[i] - b[j]) ** 2).sum(axis=1)
            near = partial <= limit[i]
            alive, partial = (i[near], j[near]), partial[near]
    return alive


def nearest_neighbours(vectors: DataFrame, is_query, k: int = 20) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: for each query the ``k`` vectors of largest inner product found.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` is a condition on its
    rows. All other rows are candidates. Scores are in double precision on the given
    vectors; ties go to the smaller ``vec_id``. A query with fewer candidates gets
    them all. Vectors that are null, zero or not finite throughout take no part. Of
    rows with one ``vec_id`` none is a candidate of another.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    shared_dir(spark)
    good, dimension = usable_vectors(vectors.where("vec_id is not null"))
    good = good.select("vec_id", "embedding", is_query.alias("asks"))
    n, longest = good.agg(F.count("vec_id"), F.sqrt(F.max(F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x.cast("double") * x)))).first()
    schema = "query_id long, rank int, vec_id long, score double"
    if n < 2:
        return spark.createDataFrame([], schema)
    sample = [r.embedding for r in good.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).collect()]
    index = spark.sparkContext.broadcast(Index(np.array(sample, np.float64), longest, min(MOST_LISTS, -(-n // LIST_ROWS)), k))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                rows = batch.iloc[at : at + 1000]
                x = np.array([v for v in rows["embedding"]], np.float64)
                own = index.value.order(index.value.turned(x))[:, 0]
                asked = index.value.order(index.value.turned(x, query=True))[:, : index.value.probes]
                asks = rows["asks"].fillna(False).to_numpy(bool)
                yield rows.assign(list=own, asked=[a if q else [] for a, q in zip(asked, asks)], bound=np.where(asks, index.value.first_bound(x, asked), 0.0))

    placed = good.mapInPandas(place, "vec_id long, embedding array<double>, asks boolean, list int, asked array<int>, bound double").checkpoint()
    # one row per list
    blocks = F.broadcast(placed.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).alias("blocks")))
    stored = placed.join(blocks, "list").select(F.lit(False).alias("asks"), "list", F.pmod(F.xxhash64("vec_id"), "blocks").alias("block"), "vec_id", "embedding", F.lit(0.0).alias("bound"))
    asking = placed.where("asks").select("vec_id", "embedding", "bound", F.explode("asked").alias("list")).join(blocks, "list")
    asking = asking.select(F.lit(True).alias("asks"), "list", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), "vec_id", "embedding", "bound")
    work = stored.unionByName(asking).withColumn("work", F.col("list") * F.lit(1 << 32) + F.col("block"))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, x = [], []
        for rows, starts in runs(batches, "work"):
            if starts:
                ids, x = [], []
            asks = rows["asks"].to_numpy(bool)
            if not asks.all():
                ids.append(rows["vec_id"].to_numpy()[~asks])
                x.append(np.array([v for v in rows["embedding"][~asks]], np.float64))
            if not x or not asks.any():
                continue
            ids, x = [np.concatenate(ids)], [np.concatenate(x)]
            queries, q_ids, bound = (rows[c][asks] for c in ("embedding", "vec_id", "bound"))
            for at in range(0, len(queries), 256):
                q, own = np.array([v for v in queries[at : at + 256]], np.float64), q_ids.to_numpy()[at : at + 256]
                i, j = scan(q, bound.to_numpy()[at : at + 256], x[0], index.value)
                i, j = i[own[i] != ids[0][j]], j[own[i] != ids[0][j]]
                score = np.einsum("ij,ij->i", q[i], x[0][j])
                order = np.lexsort((ids[0][j], -score, i))
                i, j, score = i[order], j[order], score[order]
                best = np.arange(len(i)) - np.searchsorted(i, i) < k
                yield pd.DataFrame({"query_id": own[i[best]], "vec_id": ids[0][j[best]], "score": score[best]})

    found = work.repartition("work").sortWithinPartitions("work", "asks").mapInPandas(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
