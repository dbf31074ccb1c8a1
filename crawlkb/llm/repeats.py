"""Removal of long byte strings that occur more than once, found by sorting sampled suffixes.

Sorting every suffix of a corpus is out of reach, so a cover of sampled places
stands for them: the place of the least 8-byte hash among the first ``REACH``
bytes of a string. Equal strings have it at the same distance, which is what a
difference cover is for. Neighbouring strings mostly share their sampled place and
form a span, so the work goes from spans to single strings:

1. Spans are named by the bytes that they cover, and sampled suffixes by their
   first bytes. Equal names meet in a sort. A span that occurs twice is repeated
   as a whole; one whose suffix occurs once holds no repeat.
2. Spans in between, at the ends of repeated passages, are cut into smaller ones
   by distance from the sampled place, named again, and so on down to single strings.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlkb.llm.membership import likely_in
from crawlkb.llm.shingles import mix
from crawlkb.session import run_dir, ship_package

LENGTH = 400  # bytes of a string that must not occur twice
REACH = 160  # a string's sampled place lies within its first bytes
STEPS = (8, 1)  # sizes of the smaller spans, in strings

_rng = np.random.default_rng(10)
_BYTE = _rng.integers(0, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_EIGHT = _rng.integers(2**62, 2**63, dtype=np.uint64)
_BASE = int(_rng.integers(2**62, 2**63)) | 5
_POWERS: list[np.ndarray] = []


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of an odd base and of its inverse, modulo 2^64."""
    if not _POWERS or len(_POWERS[0]) < n:
        size = max(2 * n, 1 << 16)
        factors = (_BASE, pow(_BASE, -1, 2**64))
        _POWERS[:] = [np.cumprod(np.where(np.arange(size) > 0, np.uint64(b), np.uint64(1)), dtype=np.uint64) for b in factors]
    return _POWERS[0][:n], _POWERS[1][:n]


class Hashes:
    """Hashes of any stretch of a text, from running sums over its bytes."""

    def __init__(self, data: np.ndarray):
        power, self.inverse = _powers(len(data) + 1)
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE[data] * power[:-1])])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.inverse[start] + (end - start).astype(np.uint64))


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbouring values, from running minima within blocks of that width."""
    n = len(values) - width + 1
    blocks = np.concatenate([values, np.full(-len(values) % width, np.iinfo(np.uint64).max)]).reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])


def spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First string, last string and sampled place of each span of a text."""
    if len(data) < LENGTH:
        return (np.zeros(0, np.int64),) * 3
    at = np.arange(len(data) - 7, dtype=np.uint64)
    eight = np.ndarray(len(at), "<u8", data, strides=(1,))  # the 8 bytes from each place on, as a number
    # the hash and, to choose the leftmost of equal ones, the place
    order = (mix(eight + _EIGHT) & np.uint64(~0xFFFFFF & (2**64 - 1))) | (at & np.uint64(0xFFFFFF))
    least = _sliding_minimum(order, REACH)[: len(data) - LENGTH + 1]
    first = np.concatenate([[0], np.flatnonzero(least[1:] != least[:-1]) + 1])
    last = np.concatenate([first[1:], [len(least)]]) - 1
    place = first + ((least[first] & np.uint64(0xFFFFFF)).astype(np.int64) - first) % (1 << 24)
    return first, last, place


def _named(hashes: Hashes, first: np.ndarray, last: np.ndarray, place: np.ndarray, step: int) -> dict:
    """A span's place in its text as one number, the name of what it shares with like spans, and its own name.

    Strings whose distances from the sampled place are the same multiple of ``step``
    share the bytes from the nearest one's start to the farthest one's end.
    """
    near = (place - last) // step * step
    common = hashes.of(place - near, place - near - step + 1 + LENGTH) + near.astype(np.uint64)
    own = hashes.of(first, last + LENGTH) + (place - first).astype(np.uint64)
    span = first << 20 | (last - first) << 10 | (place - first)
    return {"span": span, "suffix": mix(common).view(np.int64), "name": mix(own).view(np.int64)}


def _data(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)


SPAN = "row long, span long, suffix long, name long"
TEXTS = 500  # texts whose spans leave a task together


def _together(found: Iterator[tuple[int, dict]]) -> Iterator[pd.DataFrame]:
    """Rows of ``SPAN`` from each text's row number and the result of ``_named``."""
    while some := list(islice(found, TEXTS)):
        columns = {k: np.concatenate([named[k] for _, named in some]) for k in ("span", "suffix", "name")}
        row = np.repeat([row for row, _ in some], [len(named["span"]) for _, named in some])
        yield pd.DataFrame({"row": row, **columns})


def _opened(span: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First string, last string and sampled place of spans."""
    span = np.sort(np.asarray(span, np.int64))
    return span >> 20, (span >> 20) + (span >> 10 & 1023), (span >> 20) + (span & 1023)


def _all_spans(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    def found() -> Iterator[tuple[int, dict]]:
        for batch in batches:
            for row, text in zip(batch["row"], batch["text"]):
                data = _data(text)
                if len(data) >= LENGTH:
                    yield row, _named(Hashes(data), *spans(data), REACH)

    return _together(found())


def _smaller_spans(step: int):
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def found() -> Iterator[tuple[int, dict]]:
            for batch in batches:
                for row, text, open_spans in zip(batch["row"], batch["text"], batch["spans"]):
                    first, last, place = _opened(open_spans)
                    # strings from first to last, cut where their distance from the sampled place is a multiple of the step
                    size = last - first + 1
                    string = np.repeat(first - np.cumsum(size) + size, size) + np.arange(size.sum())
                    place = np.repeat(place, size)
                    distance = (place - string) // step
                    new = np.concatenate([[True], (distance[1:] != distance[:-1]) | (place[1:] != place[:-1])])
                    start = np.flatnonzero(new)
                    end = np.concatenate([start[1:], [len(string)]]) - 1
                    yield row, _named(Hashes(_data(text)), string[start], string[end], place[start], step)

        return _together(found())

    return cut


def _without(texts: pd.Series, repeated: pd.Series) -> pd.DataFrame:
    """Each text's bytes without those that its repeated spans cover."""
    found = []
    for text, span in zip(texts, repeated):
        data = _data(text)
        change = np.zeros(len(data) + 1, np.int32)
        if span is not None:
            first, last, _ = _opened(span)
            np.add.at(change, first, 1)
            np.add.at(change, last + LENGTH, -1)
        gone = np.cumsum(change) > 0
        found.append((np.count_nonzero(gone), np.count_nonzero(gone[:-1] & ~gone[1:]), data[~gone[:-1]].tobytes()))
    return pd.DataFrame(found, columns=["n_removed", "n_spans", "kept"], index=texts.index)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """All columns of ``docs``, and ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``.

    A byte of the UTF-8 text goes if a 400-byte string that covers it also starts
    anywhere else in the corpus, in the same text too; every occurrence goes.
    ``kept`` is what is left, as bytes, for a cut may fall within a character. A
    null text counts as empty. Repeated rows repeat each other, so texts of 400 bytes
    and more go from all of them. Columns with the names of the new ones are replaced.
    """
    spark = docs.sparkSession
    ship_package(spark)
    path = run_dir(spark, "repeats")
    new = ["n_bytes", "n_removed", "n_spans", "kept"]
    # rows are told apart by a number that is saved with them
    docs.drop(*new).withColumn("repeats_row", F.monotonically_increasing_id()).write.parquet(f"{path}/docs", compression="zstd")
    numbered = spark.read.parquet(f"{path}/docs")
    texts = numbered.select(F.col("repeats_row").alias("row"), F.col("text").cast("string"))

    repeated = None
    found = texts.mapInPandas(_all_spans, SPAN)
    for level, step in enumerate((*STEPS, 0)):
        found.write.parquet(f"{path}/spans-{level}")
        named = spark.read.parquet(f"{path}/spans-{level}")
        again = named.groupBy("suffix").count().where("count > 1").select("suffix").checkpoint()
        named = named.where(likely_in(again, "suffix"))
        names = named.groupBy("suffix", "name").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("row", "span")).alias("one"))
        suffixes = names.groupBy("suffix").agg(F.count(F.lit(1)).alias("names"), F.sum("n").alias("spans")).where("spans > 1")
        classes = names.join(suffixes, "suffix").select("name", "n", "one", "names").checkpoint()
        twice = classes.where("n > 1").select("name")
        whole = named.where(likely_in(twice, "name")).join(twice, "name").select("row", "span")
        repeated = whole if repeated is None else repeated.unionByName(whole)
        if step:
            # one span of each name speaks for all
            open_spans = classes.where("names > 1").select("one.*").groupBy("row").agg(F.collect_list("span").alias("spans")).checkpoint()
            found = texts.where(likely_in(open_spans, "row")).join(open_spans, "row").mapInPandas(_smaller_spans(step), SPAN)
    by_row = repeated.groupBy("row").agg(F.collect_list("span").alias("repeated")).withColumnRenamed("row", "repeats_row").checkpoint()
    touched = likely_in(by_row, "repeats_row")
    columns = numbered.drop("repeats_row").columns
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    cut = F.pandas_udf(_without, "n_removed long, n_spans long, kept binary")(F.col("text").cast("string"), "repeated")
    some = numbered.where(touched).join(by_row, "repeats_row", "left").withColumn("repeats_cut", cut).select(*columns, size, "repeats_cut.*")
    none = F.lit(0).cast("long")
    whole = F.coalesce(F.col("text").cast("string").cast("binary"), F.lit("").cast("binary"))
    return some.unionByName(numbered.where(~touched).select(*columns, size, none.alias("n_removed"), none.alias("n_spans"), whole.alias("kept")))


def as_text(kept):
    """A column of bytes as text, without the parts of characters that a cut has left."""

    def decode(values: pd.Series) -> pd.Series:
        return pd.Series([None if v is None else v.decode("utf-8", "ignore") for v in values], dtype="object")

    return F.pandas_udf(decode, "string")(kept)
