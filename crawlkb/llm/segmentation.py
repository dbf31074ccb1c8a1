"""N-best SentencePiece segmentation and decoding.

A text is a lattice whose arcs are the vocabulary's pieces. A forward Viterbi pass
gives the best score of every prefix. An A-star search from the end uses these as
its heuristic; being exact, they make it reach segmentations in order of score. No
piece has a space mark after another character, so the lattice is a chain of
words' lattices, and a text's next best segmentations differ from its best in the
few words whose second choice costs least.
"""

from __future__ import annotations

import heapq
import os
import re
import sys
from array import array
from collections.abc import Iterable, Iterator
from functools import cached_property
from itertools import chain, filterfalse, product
from math import inf, log

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlkb.llm.workers import held
from crawlkb.session import ship_package

WORD = re.compile("\n|▁*[^▁\n]+|▁+")  # no piece joins a newline, or a space mark, to what stands before it
WORDS_KEPT = 100_000  # new words after which a task forgets those that it has not met since as many before
TOGETHER = 250  # texts whose new words are segmented at once
SHORT_WORD = 24  # characters up to which words are segmented together

LONG_WORD = 100  # characters from which a word's parts are remembered instead of the word


def pieces_path(path: str | None = None) -> str:
    """The model file: ``path``, or the 32k piece vocabulary in the folder named by TOKENIZER_DIR."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def packed(ids: Iterable[int]) -> bytes:
    """Ids as unsigned 32-bit little-endian integers."""
    found = array("I", ids)
    if sys.byteorder == "big":
        found.byteswap()
    return found.tobytes()


class PieceTexts:
    """What each piece of a model stands for; all that decoding needs."""

    def __init__(self, model):
        size = model.get_piece_size()
        self.texts = [model.id_to_piece(i) for i in range(size)]
        self.byte = {int(self.texts[i][3:5], 16): i for i in range(size) if model.is_byte(i)}
        for value in range(128):
            self.texts[self.byte[value]] = chr(value)

    def decode(self, ids: bytes) -> str:
        """The text of a segmentation, without the space that encoding puts in front."""
        if not ids:
            return ""
        known = np.frombuffer(ids, "<u4").tolist()
        text = "".join(map(self.texts.__getitem__, known))
        if "<0x" in text:
            value = {i: bytes([b]) for b, i in self.byte.items()}
            text = b"".join(value[i] if i in value else self.texts[i].encode() for i in known).decode("utf-8", "replace")
        return text.replace("▁", " ").removeprefix(" ")


class Pieces(PieceTexts, dict):
    """Each word's best segmentation: ``(ids, score, cost of the second best)``, found once and remembered."""

    def __init__(self, model):
        super().__init__(model)
        self.older: dict[str, tuple[bytes, float, float]] = {}
        self.normalize = model.normalize
        plain = [i for i in range(model.get_piece_size()) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        scores = {i: model.get_score(i) for i in plain}
        if min(scores.values()) < -1000:
            # the file has merge ranks instead of log-probabilities; by Zipf's law a piece's frequency falls as its rank
            scores = {i: -log(2 + rank) for rank, i in enumerate(plain)}
        texts = {model.id_to_piece(i): (packed([i]), score) for i, score in scores.items()}
        self.joined = {text[i : i + 2] for text in texts for i in range(len(text) - 1)}  # characters side by side in some piece
        self.byte_score = min(scores.values()) - 1
        # ids and score of each piece; None for what only begins one
        self.arcs: dict[str, tuple[bytes, float] | None] = {text[:i]: None for text in texts for i in range(1, len(text))} | texts
        for text in [text for text, arc in self.arcs.items() if arc is None and len(text) == 1]:
            self.arcs[text] = self.as_bytes(text)

    def as_bytes(self, character: str) -> tuple[bytes, float]:
        """The arc of a character without a piece of its own: bytes stand in for it."""
        ids = [self.byte[b] for b in character.encode("utf-8", "replace")]
        return packed(ids), len(ids) * self.byte_score

    def from_place(self, word: str, start: int) -> Iterator[tuple[int, bytes, float]]:
        """The arcs that leave a place of a word: end, ids and score."""
        for end in range(start + 1, len(word) + 1):
            arc = self.arcs.get(word[start:end], 0)
            if arc:
                yield end, *arc
            elif arc == 0:
                return

    def parts(self, word: str) -> list[str]:
        """A word cut at every place that no piece crosses; each part chooses for itself."""
        cuts = [i for i in range(1, len(word)) if word[i - 1 : i + 1] not in self.joined]
        return [word[a:b] for a, b in zip([0, *cuts], [*cuts, len(word)])]

    def __missing__(self, word: str) -> tuple[bytes, float, float]:
        if word in self.older:
            self[word] = self.older.pop(word)
            return self[word]
        if len(word) > 1 and word[-2:] not in self.joined:
            ids, scores, gaps = zip(*map(self.__getitem__, self.parts(word)))
            self[word] = found = b"".join(ids), sum(scores), min(gaps)
            return found
        # forward Viterbi with the two best scores of every prefix
        n, arcs, known = len(word), self.arcs, self.arcs.get
        best, second, last = [0.0] + [-inf] * n, [-inf] * (n + 1), [(0, b"")] * (n + 1)
        for start, character in enumerate(word):
            if character not in arcs:
                arcs[character] = self.as_bytes(character)
            here, below = best[start], second[start]
            for end in range(start + 1, n + 1):
                arc = known(word[start:end], 0)
                if arc:
                    ids, score = arc
                    total, other = here + score, below + score
                    if total > best[end]:
                        total, best[end], last[end] = best[end], total, (start, ids)
                    if total > second[end]:
                        second[end] = total
                    if other > second[end]:
                        second[end] = other
                elif arc == 0:
                    break
        parts, at = [], n
        while at:
            at, ids = last[at]
            parts.append(ids)
        parts.reverse()
        self[word] = found = b"".join(parts), best[n], best[n] - second[n]
        return found

    @cached_property
    def trie(self) -> tuple[np.ndarray, ...]:
        """The pieces' characters as steps between nodes.

        Sorted steps (a node's number and the next character's), the node that each
        leads to, and the id and score of each node's piece; node 0 is the beginning.
        Characters that several bytes stand in for are left out.
        """
        size = {text: len(arc[0]) // 4 if arc else 0 for text, arc in self.arcs.items()}
        nodes = [text for text, ids in size.items() if ids < 2]
        number = {"": 0} | {text: i for i, text in enumerate(nodes, 1)}
        steps = np.array([number.get(text[:-1], len(number)) << 21 | ord(text[-1]) for text in nodes] + [1 << 62])
        order = np.argsort(steps, kind="stable")
        ids = np.array([0] + [int.from_bytes(self.arcs[text][0], "little") if size[text] else 0 for text in nodes], np.uint32)
        scores = np.array([-inf] + [self.arcs[text][1] if size[text] else -inf for text in nodes])
        return steps[order], order + 1, ids, scores

    def learn(self, words: Iterable[str]) -> None:
        """Segment all new words at once; long ones, and those with characters that have no piece, are left for later."""
        if len(self) > WORDS_KEPT:
            self.older = dict(self)
            self.clear()
        new = set(filterfalse(self.older.__contains__, filterfalse(self.__contains__, words)))
        cut = {word for word in new if len(word) > 1 and word[-2:] not in self.joined}
        new = (new - cut).union(filterfalse(self.__contains__, chain.from_iterable(map(self.parts, cut))))
        new = [word for word in new if len(word) <= SHORT_WORD]
        if not new:
            return
        steps, leads_to, piece, scores = self.trie
        length = np.array(list(map(len, new)))
        longest = int(length.max())
        text = "".join([word.ljust(longest, "\0") for word in new]).encode("utf-32-le", "surrogatepass")
        characters = np.ascontiguousarray(np.frombuffer(text, "<u4").reshape(-1, longest).T.astype(np.int64))
        # forward Viterbi over all words, with the two best scores of every prefix
        shape = longest + 1, len(new)
        best, second = np.full(shape, -inf), np.full(shape, -inf)
        best[0] = 0
        came_from, by = np.zeros(shape, np.int8), np.zeros(shape, np.int32)
        whole = np.ones(len(new), bool)
        for start in range(longest):
            word = np.flatnonzero((length > start) & whole)
            node = np.zeros(len(word), np.int64)
            for end in range(start + 1, longest + 1):
                step = node << 21 | characters[end - 1, word]
                at = np.searchsorted(steps, step)
                known = steps[at] == step
                if end == start + 1:
                    whole[word[~known]] = False
                word, node = word[known], leads_to[at[known]]
                if not len(word):
                    break
                ends = scores[node] > -inf
                here, arc = word[ends], node[ends]
                total, old = best[start, here] + scores[arc], best[end, here]
                other = second[start, here] + scores[arc]
                second[end, here] = np.maximum(np.maximum(second[end, here], np.minimum(total, old)), other)
                best[end, here] = np.maximum(total, old)
                better = total > old
                came_from[end, here[better]], by[end, here[better]] = start, arc[better]
        word = np.flatnonzero(whole)
        at, path = length[word], []
        while at.any():
            path.append(np.where(at > 0, by[at, word], 0))
            at = came_from[at, word].astype(np.int64)
        if not path:
            return
        path = np.array(path[::-1]).T
        ids = piece[path[path > 0]].astype("<u4").tobytes()
        ends = (4 * np.cumsum(np.count_nonzero(path, axis=1))).tolist()
        score = best[length[word], word]
        gap = score - second[length[word], word]
        for i, a, b, x, y in zip(word.tolist(), [0, *ends], ends, score.tolist(), gap.tolist()):
            self[new[i]] = ids[a:b], x, y

    def n_best(self, word: str, n: int) -> list[tuple[float, bytes]]:
        """The ``n`` best segmentations of a word, from an A-star search back from its end."""
        self[word]  # gives every character an arc
        best = [0.0] + [-inf] * len(word)
        ending: list[list] = [[] for _ in best]
        for start in range(len(word)):
            for end, ids, score in self.from_place(word, start):
                best[end] = max(best[end], best[start] + score)
                ending[end].append((start, score, ids))
        found, order = [], 0
        heap = [(-best[-1], 0, len(word), 0.0, None)]
        while heap and len(found) < n:
            cost, _, at, behind, path = heapq.heappop(heap)
            if not at:
                ids = []
                while path:
                    own, path = path
                    ids.append(own)
                found.append((-cost, b"".join(ids)))
                continue
            for start, score, own in ending[at]:
                order += 1
                heapq.heappush(heap, (-(best[start] + score + behind), order, start, score + behind, (own, path)))
        return found

    def words(self, text: str) -> list[str]:
        """A text's words, long ones in parts."""
        words = WORD.findall(self.normalize(text))
        if words and len(max(words, key=len)) >= LONG_WORD:
            words = [part for word in words for part in (self.parts(word) if len(word) >= LONG_WORD else [word])]
        return words

    def segment_all(self, texts: Iterable[str], n: int) -> Iterator[list[tuple[float, bytes]]]:
        """The result of ``segment`` for each text; their new words are segmented together."""
        found = list(map(self.words, texts))
        self.learn(chain.from_iterable(found))
        return (self.choose(words, n) for words in found)

    def segment(self, text: str, n: int) -> list[tuple[float, bytes]]:
        """The ``n`` best segmentations of a text, best first: score and ids."""
        return next(self.segment_all([text], n))

    def choose(self, words: list[str], n: int) -> list[tuple[float, bytes]]:
        """The ``n`` best segmentations of a text given as words."""
        if not words:
            return [(0.0, b"")]
        ids, scores, gaps = map(list, zip(*map(self.__getitem__, words)))
        total = sum(scores)
        # n - 1 changes at most, each in one of the words whose second choice costs least
        open_words = [i for _, i in heapq.nsmallest(n - 1, zip(gaps, range(len(gaps))))]
        choices = [self.n_best(words[i], n) for i in open_words]
        ways = product(*(range(len(c)) for c in choices))
        costs = sorted((sum(c[0][0] - c[k][0] for c, k in zip(choices, way)), way) for way in ways)
        out = []
        for cost, way in costs[:n]:
            for i, c, k in zip(open_words, choices, way):
                ids[i] = c[k][1]
            out.append((total - cost, b"".join(ids)))
        return out


def _model(path: str):
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_file=path)


def pieces(path: str) -> Pieces:
    """This Python worker's pieces of a model file, with the words that it remembers."""
    return held(("pieces", path), lambda: Pieces(_model(path)))


def piece_texts(path: str) -> PieceTexts:
    """This Python worker's texts of a model file's pieces. A worker that decodes keeps no words."""
    return held(("piece texts", path), lambda: PieceTexts(_model(path)))


def encode_n_best(docs: DataFrame, n: int = 3, path: str | None = None, decoded: str | None = None) -> DataFrame:
    """``(doc_id, rank, score, ids)``: each text's ``n`` best segmentations, fewer if it has fewer.

    Ids are packed as unsigned 32-bit little-endian integers. A null or empty text
    has one segmentation, without ids. Repeated rows repeat in the result; columns
    other than ``doc_id`` and ``text`` are not read. With ``decoded``, a column of
    that name has the text that each segmentation's ids decode to, found in the same
    Python worker; with ``decode_pieces``, each task would need a second one.
    """
    ship_package(docs.sparkSession)
    path = pieces_path(path)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), TOGETHER):
                rows = batch.iloc[at : at + TOGETHER]
                known = pieces(path)
                ways = known.segment_all([t or "" for t in rows["text"]], n)
                found = [(d, i + 1, *x) for d, way in zip(rows["doc_id"].array, ways) for i, x in enumerate(way)]
                out = pd.DataFrame(found, columns=["doc_id", "rank", "score", "ids"])
                if decoded:
                    out[decoded] = pd.Series(map(known.decode, out["ids"]), dtype="object")
                yield out.assign(doc_id=out["doc_id"].astype("Int64"))

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInPandas(encode, "doc_id long, rank int, score double, ids binary" + (f", `{decoded}` string" if decoded else ""))


def decode_pieces(ids, path: str | None = None):
    """A column of packed ids as text."""
    path = pieces_path(path)

    def decode(values: pd.Series) -> pd.Series:
        return pd.Series([None if v is None else piece_texts(path).decode(v) for v in values], dtype="object")

    return F.pandas_udf(decode, "string")(ids)
