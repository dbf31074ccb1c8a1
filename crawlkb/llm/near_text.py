"""Near-duplicate documents: MinHash signatures with banding, verification and connected components.

Documents with equal shingle sets are one class, so thousands of copies cost as
much as one. Classes that share a band of minima meet in a bucket. There, every
class is compared with a few pivots of the bucket; once those links are joined to
components, only classes of different components that still share a bucket are
compared with each other, those of large buckets in blocks that return no more than
what links. No pair that could join two components goes unseen, and
a bucket of near copies costs a few comparisons for each member.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlkb.llm.membership import likely_in
from crawlkb.llm.shingles import mix, shingle_set
from crawlkb.llm.workers import make_room
from crawlkb.operators.graph import connected_components
from crawlkb.session import run_dir, ship_package

# 63 bands of 6 minima: the 128 minima are dealt into 21 bands in three ways. Documents of similarity 0.75 share no band
# in 2 of 10,000 cases, those of 0.78 in 1 of 100,000; of documents of similarity 0.3, which need no comparison, 4 % share one.
MINIMA, ROWS, DEALS = 128, 6, 3
SIMILAR = 75  # percent of shared shingles from which documents are linked
# Of 128 minima, equal ones that documents of similarity 0.75 have: 96 on average, under 70 in 1 of 10 million cases.
# Only the last byte of each is kept: equal minima stay equal, and 1 in 256 of the others seems so.
MIN_EQUAL_MINIMA = 70

FEW = 32  # members up to which a bucket's pairs are compared one by one
BLOCK = 256  # members of a larger bucket that are compared with as many others at once

_rng = np.random.default_rng(8)
_FACTOR = _rng.integers(1, 2**63, MINIMA, np.uint64) | np.uint64(1)
_TERM = _rng.integers(0, 2**63, MINIMA, np.uint64)
_BANDS = np.concatenate([_rng.permutation(MINIMA)[: MINIMA // ROWS * ROWS].reshape(-1, ROWS) for _ in range(DEALS)])
# A bucket's pivots are the members whose ids, with some bits turned, are least; the first is that of the smallest id.
_TURNS = (0, 0x2545F4914F6CDD1D, 0x5851F42D4C957F2D, 0x1B873593CC9E2D51)


def minima(hashes: np.ndarray) -> np.ndarray:
    """The least value of each universal hash function ``(a x + b) / 2^32`` over a set; 32 bits each."""
    least = np.full(MINIMA, np.uint32(0xFFFFFFFF))
    for at in range(0, len(hashes), 512):
        values = np.multiply.outer(_FACTOR, hashes[at : at + 512])
        values += _TERM[:, None]
        np.minimum(least, (values.min(axis=1) >> np.uint64(32)).astype(np.uint32), out=least)
    return least


def _signatures(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    make_room()
    for batch in batches:
        for at in range(0, len(batch), 1000):
            rows = batch.iloc[at : at + 1000]
            sets = [shingle_set(t) for t in rows["text"]]
            least = np.stack([minima(s) for s in sets])
            bands = least[:, _BANDS].astype(np.uint64)
            codes = np.tile(np.arange(len(_BANDS), dtype=np.uint64), (len(sets), 1))
            for i in range(ROWS):
                codes = mix(codes + bands[:, :, i])
            yield pd.DataFrame(
                {
                    "doc_id": rows["doc_id"].array,
                    "n_shingles": [len(s) for s in sets],
                    "set_a": np.array([s.sum() for s in sets], np.uint64).view(np.int64),
                    "set_b": np.array([mix(s + np.uint64(1)).sum() for s in sets], np.uint64).view(np.int64),
                    "minima": [x.tobytes() for x in least.astype(np.uint8)],
                    "bands": list(codes.view(np.int64)),
                }
            )


def _shingle_lists(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    make_room()
    for batch in batches:
        for at in range(0, len(batch), 500):
            rows = batch.iloc[at : at + 500]
            yield pd.DataFrame({"doc_id": rows["doc_id"].array, "shingles": [shingle_set(t).tobytes() for t in rows["text"]]})


def _views(values: pa.Array, kind: type) -> Iterator[np.ndarray]:
    """The numbers in each binary value, read where they lie."""
    return (np.frombuffer(value.as_buffer(), kind) for value in values)


def _minima_agree(a: pa.Array, b: pa.Array) -> pa.Array:
    equal = [np.count_nonzero(x == y) for x, y in zip(_views(a, np.uint8), _views(b, np.uint8))]
    return pa.array([n >= MIN_EQUAL_MINIMA for n in equal], "bool")


def _sets_agree(a: pa.Array, b: pa.Array) -> pa.Array:
    def similar(x: np.ndarray, y: np.ndarray) -> bool:
        both = len(np.intersect1d(x, y, assume_unique=True))
        return 100 * both >= SIMILAR * (len(x) + len(y) - both)

    return pa.array([similar(x, y) for x, y in zip(_views(a, np.uint64), _views(b, np.uint64))], "bool")


def _agreeing(pairs: DataFrame, values: DataFrame, column: str, agree) -> DataFrame:
    """The pairs ``(a, b)`` whose two values in ``(doc_id, column)`` pass a test."""
    left = pairs.join(values.select(F.col("doc_id").alias("a"), F.col(column).alias("x")), "a")
    both = left.join(values.select(F.col("doc_id").alias("b"), F.col(column).alias("y")), "b")
    return both.where(F.arrow_udf(agree, "boolean")("x", "y")).select("a", "b")


def _links_across(rows: pd.DataFrame) -> pd.DataFrame:
    """One link for each two components that some rows' shingle sets link, from a matrix of common shingles."""
    sets = [np.frombuffer(x, np.uint64) for x in rows["shingles"]]
    sizes = np.array([len(s) for s in sets])
    _, shingle, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    often = times > 1
    number, owner = np.cumsum(often) - 1, np.repeat(np.arange(len(sets)), sizes)
    shingle, owner = number[shingle[often[shingle]]], owner[often[shingle]]
    order = np.argsort(shingle)
    shingle, owner = shingle[order], owner[order]
    both = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(often.sum()), 4096):
        here = slice(*np.searchsorted(shingle, [start, start + 4096]))
        held = np.zeros((len(sets), 4096), np.float32)
        held[owner[here], shingle[here] - start] = 1
        both += held @ held.T
    component = rows["component"].to_numpy()
    similar = 100 * both >= SIMILAR * (sizes[:, None] + sizes - both)
    a, b = np.nonzero(similar & (component[:, None] < component))
    found = pd.DataFrame({"a": rows["node"].to_numpy()[a], "b": rows["node"].to_numpy()[b], "x": component[a], "y": component[b]})
    return found.drop_duplicates(["x", "y"])[["a", "b"]]


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for each row of ``docs``.

    Documents whose sets of five-word shingles have a similarity of 0.75 or more
    are linked, as confirmed on the full sets; ``component_id`` is the smallest
    ``doc_id`` that links lead to. A document without words is linked with nothing.
    A null ``doc_id`` has a null component. Rows that share a ``doc_id`` are
    joined: links of one hold for the other. Only ``doc_id`` and ``text`` are read.
    """
    spark = docs.sparkSession
    ship_package(spark)
    path = run_dir(spark, "near_text")
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    schema = "doc_id long, n_shingles long, set_a long, set_b long, minima binary, bands array<long>"
    texts.mapInPandas(_signatures, schema).write.parquet(f"{path}/signatures")
    signed = spark.read.parquet(f"{path}/signatures")
    with_words = signed.where((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull())

    same_set = ["n_shingles", "set_a", "set_b"]
    sizes = with_words.groupBy(same_set).agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("n"))
    classes = sizes.where("n > 1").drop("n").checkpoint()
    members = with_words.select("doc_id", *same_set).join(classes, same_set).select("doc_id", "first").distinct()
    # the signature of a class is that of any of its rows; rows without an equal one are classes of their own and stay where they are
    repeated = likely_in(classes, "set_a")
    among = with_words.where(repeated).join(classes, same_set, "left").where("first is null or first = doc_id").drop("first")
    firsts = with_words.where(~repeated).unionByName(among.dropDuplicates(["doc_id", *same_set]))

    banded = firsts.select("doc_id", F.explode("bands").alias("code"))
    buckets = banded.groupBy("code").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("code")
    shared = banded.where(likely_in(buckets, "code")).join(buckets, "code").select("code", F.col("doc_id").alias("node")).checkpoint()

    def shingles_of(asked: DataFrame) -> DataFrame:
        """``(doc_id, shingles)`` of the documents in question, the only ones whose texts are exchanged."""
        return texts.where(likely_in(asked, "doc_id")).join(asked, "doc_id").mapInPandas(_shingle_lists, "doc_id long, shingles binary")

    def links(pairs: DataFrame) -> DataFrame:
        pairs = pairs.checkpoint()
        asked = likely_in(pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")), "doc_id")
        likely = _agreeing(pairs, firsts.select("doc_id", "minima").where(asked), "minima", _minima_agree).checkpoint()
        sets = shingles_of(likely.select(F.col("a").alias("doc_id")).union(likely.select("b")).distinct())
        return _agreeing(likely, sets, "shingles", _sets_agree).checkpoint()

    pivots = F.array_distinct(F.array(*[F.min(F.col("node").bitwiseXOR(F.lit(turn))).bitwiseXOR(F.lit(turn)) for turn in _TURNS]))
    against = shared.join(shared.groupBy("code").agg(pivots.alias("pivots")), "code")
    against = against.select(F.explode("pivots").alias("pivot"), "node").where("pivot != node")
    found = links(against.select(F.least("pivot", "node").alias("a"), F.greatest("pivot", "node").alias("b")).distinct())
    placed = shared.select("code", "node").join(connected_components(found), "node", "left")
    placed = placed.withColumn("component", F.coalesce("component", "node"))
    apart = placed.groupBy("code").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count(F.lit(1)).alias("n")).where("low < high")
    open_buckets = placed.join(apart.select("code", "n"), "code").checkpoint()

    few = open_buckets.where(F.col("n") <= FEW)
    across = few.alias("p").join(few.alias("q"), (F.col("p.code") == F.col("q.code")) & (F.col("p.component") < F.col("q.component")))
    found = found.union(links(across.select(F.least("p.node", "q.node").alias("a"), F.greatest("p.node", "q.node").alias("b")).distinct()))

    many = open_buckets.where(F.col("n") > FEW).withColumn("blocks", F.ceil(F.col("n") / BLOCK).cast("int"))
    many = many.withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int")).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    sets = shingles_of(many.select(F.col("node").alias("doc_id")).distinct()).withColumnRenamed("doc_id", "node")
    blocks = many.join(sets, "node").groupBy("code", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"))
    found = found.union(blocks.applyInPandas(_links_across, "a long, b long").distinct()).checkpoint()

    component = connected_components(found.union(members.select("first", "doc_id")))
    return signed.select("doc_id", "n_shingles").join(component.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )
