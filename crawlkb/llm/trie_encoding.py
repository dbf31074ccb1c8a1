"""Byte-pair encoding of whole texts by walking a trie of their distinct words, and decoding.

The encoding of a word's beginning is found once for all words that share it. Of
each beginning only the last token is kept: it is the one token at its end that
byte-pair merges leave standing beside the last token of what comes before it, and
following these tokens back from a word's end gives the ids of the word.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from crawlkb.llm.workers import held
from crawlkb.session import ship_package

MEMORY = 40 << 20  # bytes of words met lately, of words met before, and of pairs of tokens, that a Python worker keeps
_ENTRY = 250  # bytes that a remembered string takes beside its letters and ids
_PAIR = 100  # bytes that a remembered pair of tokens takes
_START = -1  # stands for a token before the first letter of a word

# The vocabulary's pattern never joins a space that a visible character follows to what is before it,
_PARTS = re.compile(r"(?= \S)")
# and takes Latin letters after a space as one word; a full stop or comma after them is another.
_PLAIN = re.compile(r"( ?[A-Za-zÀ-ÖØ-öø-ɏ]+)([.,])?")


def vocabulary_path(path: str | None = None) -> str:
    """The vocabulary file: ``path``, or the 50k byte vocabulary in the folder named by TOKENIZER_DIR."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def build_trie(words: Iterable[str]) -> dict:
    """A trie of nested dictionaries by letter; a word stands whole where no other shares its next letter."""
    root: dict = {}
    for word in words:
        node, depth = root, 0
        while True:
            letter = word[depth : depth + 1]  # empty where the word ends
            below = node.get(letter)
            if below is None or below == word:
                node[letter] = word
                break
            depth += 1
            if isinstance(below, str):
                below = node[letter] = {below[depth : depth + 1]: below}
            node = below
    return root


# The file shows a byte as itself where it prints, else as the next character from 256 on.
_SHOWN = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_LETTERS = {256 + i: b for i, b in enumerate(b for b in range(256) if b not in _SHOWN)}


def as_bytes(word: str) -> str:
    """A word with one character, below 256, for each of its bytes."""
    return word if word.isascii() else word.encode().decode("latin-1")


class Merges:
    """A byte-pair vocabulary, its tokens written by ``as_bytes``, and the merges that form them in order."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            found = json.load(file)
        vocabulary = found["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in found["added_tokens"]}
        self.ids: dict[str, int] = {token.translate(BYTE_LETTERS): i for token, i in vocabulary.items()}
        self.parts, self.order = {}, {}
        for order, (left, right) in enumerate(found["model"]["merges"]):
            self.parts[vocabulary[left + right]] = (vocabulary[left], vocabulary[right], order)
            self.order[vocabulary[left], vocabulary[right]] = order
        self.endings_of: dict[int, dict[int, bool]] = {}
        # tokens that their own text is encoded as; parts come before what they form
        whole = {i for i in self.ids.values() if i not in self.parts}
        for token, (left, right, order) in self.parts.items():
            if left in whole and right in whole and self._unmerged(left, right, order):
                whole.add(token)
        self.whole = {token: i for token, i in self.ids.items() if i in whole}
        self.begun = {token[:size] for token in self.whole for size in range(1, len(token) + 1)}
        self.code = {i: i.to_bytes(4, "little") for i in self.ids.values()}
        self.size = {i: len(token) for token, i in self.ids.items()}
        self.states: dict[str, dict] = {}
        self.endings: dict[str, tuple[int, int, dict[int, bool]]] = {}
        self.compared = 0

    def _unmerged(self, left: int, right: int, before: float) -> bool:
        """Whether no merge joins two neighbours at their border by the time ``before``.

        Their own merges are undone one by one, the latest first; a merge over the
        border happens if it comes earlier than the one just undone. Of equal merges
        the left one comes first.
        """
        while True:
            if self.order.get((left, right), before) < before:
                return False
            a, b = self.parts.get(left), self.parts.get(right)
            if a and (not b or a[2] > b[2]):
                left, before = a[1], a[2]
            elif b:
                right, before = b[0], b[2] + 1
            else:
                return True

    def _stand_apart(self, left: int, right: int) -> bool:
        """Whether two tokens stay side by side when their joint text is encoded; remembered with the right one."""
        self.compared += 1
        found = self.endings_of[right][left] = self._unmerged(left, right, len(self.order) + 1)
        return found

    def _state(self, text: str) -> dict:
        """What is known where a beginning of a word ends in ``text``.

        Only the longest end that begins some token matters. Under "" stand the
        tokens that end here, longest first: size, id, and the tokens met before it
        with whether they stand apart. Under a letter stands the state after it.
        """
        while text and text not in self.begun:
            text = text[1:]
        if text not in self.states:
            ends = [text[at:] for at in range(len(text)) if text[at:] in self.whole]
            for token in ends:
                if token not in self.endings:
                    i = self.whole[token]
                    self.endings[token] = (len(token), i, self.endings_of.setdefault(i, {_START: True}))
            self.states[text] = {"": [self.endings[token] for token in ends], "text": text}
        return self.states[text]

    def encode_words(self, words: Iterable[str]) -> Iterator[tuple[str, bytes]]:
        """Each distinct word with its ids (four bytes each), by a depth-first walk of the words' trie."""
        if self.compared * _PAIR > MEMORY:
            self.compared = 0
            for before in self.endings_of.values():
                before.clear()
                before[_START] = True
        size_of, code = self.size, self.code
        # the last token of each beginning of the word at hand, from the empty one on, and what is known there
        tokens, states = [_START], [self._state("")]
        waiting = [(build_trie(words), -1)]  # with the number of letters that a node shares with its neighbours
        while waiting:
            node, shared = waiting.pop()
            del tokens[max(shared, 0) + 1 :], states[max(shared, 0) + 1 :]
            if isinstance(node, dict):
                shared += 1
                waiting += [(below, shared) for below in node.values()]
                continue
            state = states[-1]
            for letter in node[len(tokens) - 1 :]:
                after = state.get(letter)
                if after is None:
                    after = state[letter] = self._state(state["text"] + letter)
                state = after
                for size, token, before in state[""]:
                    left = tokens[-size]
                    apart = before.get(left)
                    if apart or (apart is None and self._stand_apart(left, token)):
                        break
                else:
                    raise ValueError(f"the vocabulary lacks a token for {letter!r}")
                tokens.append(token)
                states.append(state)
            ids, end = b"", len(node)
            while end:
                token = tokens[end]
                ids = code[token] + ids
                end -= size_of[token]
            yield node, ids


class TextEncoder:
    """Ids of whole texts, and texts of ids; what parts of texts gave is remembered within bounded memory."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.merges = Merges(path)
        self.split = Tokenizer.from_file(path).pre_tokenizer.pre_tokenize_str
        self.special = re.compile("(" + "|".join(map(re.escape, self.merges.special)) + ")")
        self.tokens = token_bytes(path)
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def words(self, part: str) -> tuple[str, ...]:
        """The words that the vocabulary's pattern finds in a part of a text."""
        plain = _PLAIN.fullmatch(part)
        if plain:
            return plain.groups() if plain[2] else (part,)
        return tuple(part[start:end] for _, (start, end) in self.split(part))

    def parts(self, text: str) -> list[str]:
        """A text cut where no word crosses; special tokens written in it are parts of their own."""
        if not self.special.search(text):
            return _PARTS.split(text)
        pieces = self.special.split(text)
        return [part for piece in pieces for part in ([piece] if piece in self.merges.special else _PARTS.split(piece))]

    def _unknown(self, wanted: set[str]) -> set[str]:
        """Those of the strings whose ids are not remembered; older ones that are met again stay."""
        missing = wanted - self.known.keys()
        again = missing & self.older.keys()
        self.known |= {string: self.older[string] for string in again}
        return missing - again

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        if len(self.known) * _ENTRY > MEMORY:
            self.known, self.older = {}, self.known
        self.known |= {"": b""} | {content: i.to_bytes(4, "little") for content, i in self.merges.special.items()}
        cut = list(map(self.parts, texts))
        words = {part: self.words(part) for part in self._unknown(set().union(*cut))}
        new = {as_bytes(word): word for word in self._unknown(set().union(*words.values()))}
        self.known |= {new[word]: ids for word, ids in self.merges.encode_words(new)}
        self.known |= {part: b"".join([self.known[word] for word in found]) for part, found in words.items() if len(found) > 1}
        return [np.frombuffer(b"".join(map(self.known.__getitem__, parts)), "<i4") for parts in cut]


def encoder(path: str) -> TextEncoder:
    """This Python worker's encoder for a vocabulary file."""
    return held(("trie", path), lambda: TextEncoder(path))


def token_bytes(path: str) -> dict[int, bytes]:
    """The bytes of each token of a vocabulary file."""
    with open(path, encoding="utf-8") as file:
        found = json.load(file)
    special = {token["id"]: token["content"].encode() for token in found["added_tokens"]}
    return {i: token.translate(BYTE_LETTERS).encode("latin-1") for token, i in found["model"]["vocab"].items()} | special


def decode(ids: np.ndarray, tokens: dict[int, bytes]) -> str:
    """The text of ids by the bytes of each token; bytes that are no UTF-8 become U+FFFD."""
    return b"".join(map(tokens.__getitem__, ids.tolist())).decode("utf-8", "replace")


SLICE = 1 << 20  # letters of text that are encoded together


def _slices(rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The rows in order, cut so that all texts of a part but its last hold less than ``SLICE`` bytes."""
    sizes = pc.fill_null(pc.binary_length(rows["text"]), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    before = np.cumsum(sizes) - sizes
    edges = [*np.unique(before // SLICE, return_index=True)[1].tolist(), len(rows)]
    for start, end in pairwise(edges):
        yield rows.slice(start, end - start)


def decode_ids(ids: Column, path: str | None = None) -> Column:
    """The text of each array of ids; null for null."""
    vocabulary = vocabulary_path(path)

    @F.pandas_udf("string")
    def texts(found: pd.Series) -> pd.Series:
        tokens = held(("token bytes", vocabulary), lambda: token_bytes(vocabulary))
        return pd.Series([None if ids is None else decode(ids, tokens) for ids in found], dtype="object")

    return texts(ids)


def encode_documents(docs: DataFrame, path: str | None = None, decoded: str | None = None) -> DataFrame:
    """``docs`` with ``token_ids``, the ids of ``text`` as an array; all other columns and repeated rows stay.

    A null or empty text has no ids. ``decoded`` names a further column for the text
    that the ids decode to, found in the same pass. New columns replace those of the same name.
    """
    ship_package(docs.sparkSession)
    vocabulary = vocabulary_path(path)
    new = ["token_ids", *([decoded] if decoded else [])]
    rows = docs.withColumn("text", F.col("text").cast("string")).drop(*new)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = encoder(vocabulary)
        for batch in batches:
            for part in _slices(batch):
                ids = found.encode([text or "" for text in part["text"].to_pylist()])
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                part = part.append_column("token_ids", pa.ListArray.from_arrays(ends, np.concatenate(ids)))
                yield part.append_column(decoded, pa.array([decode(i, found.tokens) for i in ids], "string")) if decoded else part

    types = StructType([*rows.schema.fields, StructField("token_ids", ArrayType(IntegerType()))])
    return rows.mapInArrow(encode, types.add(decoded, "string") if decoded else types)
