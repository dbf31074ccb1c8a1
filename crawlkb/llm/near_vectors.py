"""Near-duplicate embeddings by Euclidean p-stable hashing, confirmed by exact cosine.

A table's code of a vector is its place on several random lines, each cut into
equal steps: close vectors mostly share all steps. Vectors with one label and one
code in any of the tables meet in a bucket, where their cosines are computed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlkb.llm.vectors import usable_vectors, whole_groups
from crawlkb.operators.graph import connected_components
from crawlkb.session import shared_dir, ship_package

SIMILAR = 0.93
# Unit vectors of cosine 0.93 share a table's 16 steps of 2.5 in 13 % of tables: 1 pair in 10,000 misses all 64.
TABLES, LINES, STEP = 64, 16, 2.5
BLOCK = 1024  # members of a bucket that meet in one piece of work; larger buckets are cut into pairs of blocks


def _coder(dimension: int):
    rng = np.random.default_rng(9)
    lines, shift = rng.normal(size=(dimension, TABLES * LINES)), rng.uniform(0, STEP, TABLES * LINES)
    weights = rng.integers(1, 2**63, LINES, np.int64) | 1

    def codes(embedding: pd.Series) -> pd.Series:
        x = np.array([v for v in embedding], np.float64).reshape(-1, dimension)
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        steps = np.floor((x @ lines + shift) / STEP).astype(np.int64).reshape(-1, TABLES, LINES)
        return pd.Series(list(((steps * weights).sum(axis=2) >> 32).astype(np.int32)))

    return F.pandas_udf(codes, "array<int>")


def _components(linked: np.ndarray) -> np.ndarray:
    """For each node of a symmetric matrix of links, the first node that it is connected with."""
    root = np.arange(len(linked))
    while True:
        near = np.where(linked, root[None, :], len(root)).min(axis=1)
        new = np.minimum(root, near)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _linked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """``(vec_id, n_links, root)`` of the members of each pair of blocks; a pair of vectors counts in its first common table only."""
    found: list[pd.DataFrame] = []
    for rows in whole_groups(batches, "work"):
        x = np.array([v for v in rows["embedding"]], np.float64)
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        near = x @ x.T >= SIMILAR
        np.fill_diagonal(near, False)
        if not near.any():
            continue
        ids, copies, block = rows["vec_id"].to_numpy(), rows["copies"].to_numpy(), rows["block"].to_numpy()
        table = rows["band"].iloc[0]
        codes = np.array([c[: table + 1] for c in rows["codes"]])
        a, b = np.nonzero(near)
        first = (codes[a] == codes[b]).argmax(axis=1) == table
        if rows["two"].iloc[0]:
            first &= block[a] != block[b]
        counts = np.bincount(a[first], weights=copies[b[first]], minlength=len(ids)).astype(np.int64)
        found.append(pd.DataFrame({"vec_id": ids, "n_links": counts, "root": ids[_components(near)]}))
        if len(found) == 1000:
            yield pd.concat(found)
            found = []
    if found:
        yield pd.concat(found)


def near_duplicate_vectors(vectors: DataFrame) -> DataFrame:
    """``(vec_id, n_links, component_id)`` for each row of ``(vec_id, label, embedding)``.

    Two vectors are linked if their labels are equal and their cosine, in double
    precision, is 0.93 or more. A null label, and a vector that is null, zero or
    not finite throughout, is linked with nothing. ``component_id`` is the smallest
    ``vec_id`` that links lead to. Equal vectors are compared once and counted as
    many. Rows are taken for different vectors even if they share a ``vec_id``;
    their links then add up.
    """
    ship_package(vectors.sparkSession)
    shared_dir(vectors.sparkSession)
    vectors = vectors.select("vec_id", "label", "embedding")
    good, dimension = usable_vectors(vectors.where("label is not null and vec_id is not null"))
    classes = good.groupBy("label", "embedding").agg(F.min("vec_id").alias("first"), F.count(F.lit(1)).alias("copies"))
    coded = classes.withColumn("codes", _coder(dimension)("embedding")).withColumnRenamed("first", "vec_id").checkpoint()

    place = ["label", "band", "code"]
    members = coded.select("vec_id", "label", F.posexplode("codes").alias("band", "code"))
    sizes = members.groupBy(place).count().where("count > 1").withColumn("blocks", F.ceil(F.col("count") / BLOCK))
    crowded = members.join(sizes, place).select("vec_id", *place, "blocks")
    # a member of block i works with every block j; the pair (i, j) has one number whichever side it is seen from
    own = F.pmod(F.xxhash64("vec_id"), "blocks")
    spread = crowded.withColumn("block", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    work = F.xxhash64(*place, F.least("block", "other"), F.greatest("block", "other"))
    # blocks of a pair hold members of both; a block by itself has the same number twice
    tasks = spread.select("vec_id", "label", "band", "block", (F.col("block") != F.col("other")).alias("two"), work.alias("work"))
    full = tasks.join(coded, ["vec_id", "label"])
    found = full.repartition("work").sortWithinPartitions("work").mapInPandas(_linked, "vec_id long, n_links long, root long").checkpoint()

    copies = good.join(coded.select("label", "embedding", F.col("vec_id").alias("first"), "copies"), ["label", "embedding"])
    counts = found.groupBy("vec_id").agg(F.sum("n_links").alias("near")).withColumnRenamed("vec_id", "first")
    per_row = copies.join(counts, "first", "left").select("vec_id", "first", (F.col("copies") - 1 + F.coalesce("near", F.lit(0))).alias("n_links"))
    component = connected_components(found.select("vec_id", "root").union(per_row.select("vec_id", "first")))
    links = per_row.groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))
    result = vectors.select("vec_id").join(links, "vec_id", "left").join(component.withColumnRenamed("node", "vec_id"), "vec_id", "left")
    return result.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
