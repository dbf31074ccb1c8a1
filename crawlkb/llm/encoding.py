"""Token ids of whole texts, from a public ``tokenizers`` vocabulary file.

Token ids travel as one binary value per text: unsigned 32-bit little-endian
integers. ``crc32`` and ``octet_length`` then work on them inside the JVM.
"""

from __future__ import annotations

import os
import unicodedata
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlkb.llm.workers import held
from crawlkb.session import ship_package

END_ID = 1  # closes every document
WORDS_KEPT = 400_000  # words that a Python worker remembers with their ids, and as many that it met before these


def vocabulary_path(path: str | None = None) -> str:
    """The vocabulary file: ``path``, or the 49k word vocabulary in the folder named by TOKENIZER_DIR."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class WordIds(dict):
    """Ids of each word (text without spaces or newlines), found once and remembered.

    The vocabulary drops white space and never joins across it, so the ids of a
    text are those of its words in turn. A plain word of letters goes straight to
    the merge model; any other passes the whole tokenizer.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.older: dict[str, bytes] = {}
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        # byte-level vocabularies show a byte as itself where it prints, else as the next character from 256 on
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in shown]
        self.letters = {b: 256 + i for i, b in enumerate(hidden)}

    def __missing__(self, word: str) -> bytes:
        if word in self.older:
            ids = self.older[word]
        elif len(word) > 1 and word[-1] in ".," and word[:-1].isalpha():
            ids = self[word[:-1]] + self[word[-1]]
        elif word.isalpha() and not {"İ", "Σ"} & set(word) and unicodedata.is_normalized("NFC", word):
            low = word.lower()
            seen = low if low.isascii() else low.encode().decode("latin-1").translate(self.letters)
            ids = np.array([t.id for t in self.model.tokenize(seen)], "<u4").tobytes()
        else:
            ids = np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()
        self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        if len(self) > WORDS_KEPT:
            self.older = dict(self)
            self.clear()
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


def encoder(path: str) -> WordIds:
    """This Python worker's encoder for a vocabulary file."""
    return held(("word ids", path), lambda: WordIds(path))


def document_ids(text: str | None, path: str) -> bytes:
    """The ids of a text (null: none) and the end id."""
    return encoder(path).encode(text or "") + np.uint32(END_ID).tobytes()


def cut_documents(docs: DataFrame, capacity: int, path: str | None = None) -> DataFrame:
    """``(doc_id, piece, start, length, ids)``: each document's ids, cut only where it exceeds ``capacity``.

    All pieces but a document's last hold ``capacity`` ids. A null or empty text
    is the end id alone; repeated rows give repeated pieces. Only ``doc_id`` and
    ``text`` are read.
    """
    ship_package(docs.sparkSession)
    vocabulary, step = vocabulary_path(path), 4 * capacity

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                rows = batch.iloc[at : at + 500]
                found = []
                for doc_id, text in zip(rows["doc_id"].array, rows["text"]):
                    ids = document_ids(text, vocabulary)
                    found += [(doc_id, i, i * capacity, ids[i * step : (i + 1) * step]) for i in range(-(-len(ids) // step))]
                out = pd.DataFrame(found, columns=["doc_id", "piece", "start", "ids"])
                yield out.assign(doc_id=out["doc_id"].astype("Int64"), length=out["ids"].str.len() // 4)

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInPandas(cut, "doc_id long, piece int, start long, length long, ids binary")
