"""Token files of directly addressable codes: any token is read without decoding its neighbours.

An id is split into 8-bit chunks, low chunk first. Level 0 holds the low chunk of
every token, level 1 the next chunk of those tokens that need one, and so on. A
bitmap beside each level marks the tokens that continue on the next, and a rank
directory counts the marks before every 512 tokens, so a token's place on the
next level is one directory entry and the marks of at most 512 bits away.

A file is a Parquet table with one row per segment of whole documents:
``part, segment, first_token, n_tokens, doc_ids, doc_starts, chunks, continues,
ranks``. ``doc_starts`` counts from the segment's first token and ``first_token``
from the part's; a part is a range of ``doc_id``. The table beside it,
``parts``, holds each part's number of tokens.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crawlkb.llm.encoding import document_ids, vocabulary_path
from crawlkb.session import ship_package

SEGMENT_TOKENS = 1 << 18  # a segment is closed at this size; one longer document is a segment of its own
BLOCK = 512  # tokens per entry of a rank directory

SEGMENT = (
    "part int, segment int, first_token long, n_tokens long, doc_ids array<long>, doc_starts array<long>, "
    "chunks array<binary>, continues array<binary>, ranks array<binary>"
)


def encode_levels(ids: np.ndarray) -> tuple[list[bytes], list[bytes], list[bytes]]:
    """The chunks, continuation bitmap and rank directory of each level."""
    chunks, continues, ranks = [], [], []
    rest = ids.astype(np.uint32)
    while True:
        more = rest > 0xFF
        counts = np.add.reduceat(more, np.arange(0, len(more), BLOCK), dtype=np.uint32) if len(more) else np.zeros(0, np.uint32)
        chunks.append((rest & 0xFF).astype(np.uint8).tobytes())
        continues.append(np.packbits(more, bitorder="little").tobytes())
        ranks.append((np.cumsum(counts, dtype=np.uint32) - counts).astype("<u4").tobytes())
        if not more.any():
            return chunks, continues, ranks
        rest = rest[more] >> 8


def tokens_at(at: np.ndarray, chunks: list[bytes], continues: list[bytes], ranks: list[bytes]) -> np.ndarray:
    """The ids at the given places of a segment, each found through the rank directories."""
    out, place, asked = np.zeros(len(at), np.uint32), np.asarray(at, np.int64), np.arange(len(at))
    for level, (chunk, bits, rank) in enumerate(zip(chunks, continues, ranks)):
        out[asked] |= np.frombuffer(chunk, np.uint8)[place].astype(np.uint32) << np.uint32(8 * level)
        marks = np.frombuffer(bits, np.uint8)
        goes_on = (marks[place >> 3] >> (place & 7)) & 1 == 1
        place, asked = place[goes_on], asked[goes_on]
        if not len(place):
            break
        # marks before a place: the directory's count, then those of whole bytes and of single bits after it
        byte, block = place >> 3, place // BLOCK
        low = int(block.min()) * (BLOCK // 8)
        ones = np.concatenate([[0], np.cumsum(np.bitwise_count(marks[low : int(byte.max()) + 1]), dtype=np.int64)])
        whole = ones[byte - low] - ones[block * (BLOCK // 8) - low]
        single = np.bitwise_count(marks[byte] & ((1 << (place & 7)) - 1).astype(np.uint8))
        place = np.frombuffer(rank, "<u4")[block].astype(np.int64) + whole + single
    return out


def write_tokens(docs: DataFrame, path: str, vocabulary: str | None = None) -> None:
    """Encode whole texts and write them to new tables under ``path`` in ascending ``doc_id`` order.

    A null or empty text is the end id alone. A null ``doc_id`` comes first; rows
    that share a ``doc_id`` stand in the order of their texts. Columns other than
    ``doc_id`` and ``text`` are not read.
    """
    ship_package(docs.sparkSession)
    vocabulary = vocabulary_path(vocabulary)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, segment, first = TaskContext.get().partitionId(), 0, 0
        ids: list[bytes] = []
        doc_ids: list[int | None] = []
        starts, size = [], 0

        def segment_row() -> pd.DataFrame:
            row = (part, segment, first, size, doc_ids, starts, *encode_levels(np.frombuffer(b"".join(ids), "<u4")))
            return pd.DataFrame([row], columns=[c.split()[0] for c in SEGMENT.split(", ")])

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].array, batch["text"]):
                own = document_ids(text, vocabulary)
                if size and size + len(own) // 4 > SEGMENT_TOKENS:
                    yield segment_row()
                    segment, first = segment + 1, first + size
                    ids, doc_ids, starts, size = [], [], [], 0
                ids.append(own)
                doc_ids.append(None if pd.isna(doc_id) else int(doc_id))
                starts.append(size)
                size += len(own) // 4
        if size:
            yield segment_row()

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    in_order = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    in_order.mapInPandas(encode, SEGMENT).write.parquet(f"{path}/segments")
    segments = docs.sparkSession.read.parquet(f"{path}/segments")
    segments.groupBy("part").agg(F.sum("n_tokens").alias("n_tokens")).write.parquet(f"{path}/parts")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, start, ids)`` of every document in the files; ``start`` counts all ids before it."""
    ship_package(spark)

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for s in batch.itertuples():
                ids = tokens_at(np.arange(s.n_tokens), s.chunks, s.continues, s.ranks).astype("<u4").tobytes()
                ends = [*s.doc_starts[1:], s.n_tokens]
                yield pd.DataFrame(
                    {
                        "part": s.part,
                        "doc_id": pd.array([None if pd.isna(x) else int(x) for x in s.doc_ids], "Int64"),
                        "start": s.first_token + np.asarray(s.doc_starts, np.int64),
                        "ids": [ids[4 * int(a) : 4 * int(b)] for a, b in zip(s.doc_starts, ends)],
                    }
                )

    # one row per part: as few as the tasks that wrote the files
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = spark.read.parquet(f"{path}/parts").select("part", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("before"))
    found = spark.read.parquet(f"{path}/segments").mapInPandas(decode, "part int, doc_id long, start long, ids binary")
    return found.join(F.broadcast(offsets), "part").select("doc_id", (F.col("start") + F.col("before")).alias("start"), "ids")


def read_token(spark: SparkSession, path: str, position: int) -> int:
    """One token by its place in the whole store, read from its segment alone."""
    before = 0
    for row in spark.read.parquet(f"{path}/parts").orderBy("part").toLocalIterator():
        if position < before + row.n_tokens:
            place = position - before
            segments = spark.read.parquet(f"{path}/segments").where((F.col("part") == row.part) & (F.col("first_token") <= place))
            s = segments.where(F.col("first_token") + F.col("n_tokens") > place).first()
            return int(tokens_at(np.array([place - s.first_token]), s.chunks, s.continues, s.ranks)[0])
        before += row.n_tokens
    raise IndexError(position)
