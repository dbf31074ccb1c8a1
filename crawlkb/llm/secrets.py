"""Secret scan: credential patterns, and strings whose entropy within a sliding window gives them away.

Kinds of span: ``assign`` (the value given to a password, token or key), ``access``
(an access key id), ``hex`` (a long run of hex digits), and ``random_hex``,
``random_base32``, ``random_base36`` (letters of one case and digits) and
``random_base64`` (a candidate string that holds a window of high Shannon entropy
for its class of characters, and that no allow-list rule explains).
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from math import log2

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlkb.session import ship_package

KINDS = ("assign", "access", "hex", "random_hex", "random_base32", "random_base36", "random_base64")

NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
ASSIGN = re.compile(r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")  # as long runs of [0-9a-f]+ only, without stopping at every short one
MIN_ASSIGNED, MIN_ACCESS = 8, 16

CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
WINDOW = 20
PART = re.compile(r"[A-Za-z0-9]{20,}")  # a key within a path or behind a name has a class of its own
# The first class that a string matches gives its kind, and the bits per character that a window must reach: what 199 of
# 200 random windows of the class do. Words joined by marks, or without a digit, reach as much, so the last asks for more.
CLASSES = (
    ("random_hex", re.compile(r"[0-9a-fA-F]+"), 2.84),
    ("random_base32", re.compile(r"(?=.*[2-7])([A-Z2-7]+|[a-z2-7]+)=*"), 3.3),
    ("random_base36", re.compile(r"(?=.*[0-9])([A-Z0-9]+|[a-z0-9]+)"), 3.34),
    ("random_base64", re.compile(r"(?=.*[0-9])(?=.*[A-Z])(?=.*[a-z])[A-Za-z0-9+/]+=*"), 3.62),
    ("random_base64", re.compile(r".+"), 3.8),
)
# A candidate that one of these explains is no secret: a UUID; words, names or paths joined by marks; a sequence of counted digits.
ALLOWED = (
    re.compile(r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"),
    re.compile(r"[+/_=-]*([A-Z]?[a-z]+|[A-Z]+|[0-9]{1,4})([+/_=-]+([A-Z]?[a-z]+|[A-Z]+|[0-9]{1,4}))*[+/_=-]*"),  # a part matches in one way only
    re.compile(r".*(EXAMPLE|example|0123456789|abcdefghij|ABCDEFGHIJ).*"),
    re.compile(r"[0-9+/_=-]+"),
)


def highest_entropy(text: str, window: int = WINDOW) -> float:
    """The largest Shannon entropy, in bits per character, of any window of the text.

    Counts change by one character in and one out per step, and with them the sum
    of ``n log n`` that the entropy is read from. A text shorter than the window is
    one window.
    """
    size = min(window, len(text))
    if not size:
        return 0.0
    weight = [0.0] + [n * log2(n) for n in range(1, size + 1)]
    counts = Counter(text[:size])
    held = least = sum(weight[n] for n in counts.values())
    for gone, new in zip(text, text[size:]):
        if gone != new:
            a, b = counts[gone], counts[new]
            held += weight[a - 1] - weight[a] + weight[b + 1] - weight[b]
            counts[gone], counts[new] = a - 1, b + 1
            least = min(least, held)
    return log2(size) - least / size


def base_spans(text: str) -> list[tuple[int, int, str]]:
    """``(start, end, kind)`` of the credential patterns, leftmost first and not overlapping within a kind."""
    found = []
    low = text.lower()
    if any(name in low for name in NAMES):
        found += [(*m.span(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= MIN_ASSIGNED]
    if "AKIA" in text:
        found += [(*m.span(), "access") for m in ACCESS.finditer(text) if len(m[0]) >= MIN_ACCESS]
    return found + [(*m.span(), "hex") for m in HEX.finditer(text)]


def random_kind(word: str) -> str | None:
    """The kind of a candidate that is random for its class as a whole or in a part between marks, else None."""
    for text in dict.fromkeys([word, *PART.findall(word)]):
        kind, least = next((kind, least) for kind, made_of, least in CLASSES if made_of.fullmatch(text))
        if highest_entropy(text) >= least:
            return kind
    return None


def random_spans(text: str, known: list[tuple[int, int, str]]) -> list[tuple[int, int, str]]:
    """Candidate strings with a window of high entropy for their class.

    Left out are those on the allow-list and those inside a ``known`` span.
    """
    found = []
    for m in CANDIDATE.finditer(text):
        word = m[0]
        if any(start <= m.start() and m.end() <= end for start, end, _ in known):
            continue
        kind = None if any(rule.fullmatch(word) for rule in ALLOWED) else random_kind(word)
        if kind:
            found.append((*m.span(), kind))
    return found


def secret_spans(text: str | None) -> list[tuple[int, int, str]]:
    """All spans of a text (null: none) by start, then in the order of ``KINDS``."""
    text = text or ""
    known = base_spans(text)
    return sorted(known + random_spans(text, known), key=lambda s: (s[0], KINDS.index(s[2]), s[1]))


def redacted(text: str, spans: list[tuple[int, int, str]]) -> str:
    """The text with every covered stretch replaced by ``[SECRET]``; touching spans become one mark."""
    out, at = [], 0
    for start, end, _ in spans:
        if start > at or not out:
            out += [text[at:start], "[SECRET]"]
        at = max(at, end)
    return "".join(out) + text[at:] if spans else text


def scan_secrets(docs: DataFrame, redact: bool = False) -> DataFrame:
    """All columns of ``docs`` and ``secret_spans``: an array of ``(start, end, kind)`` in code points, end exclusive.

    A null text has no spans. With ``redact``, ``text`` has each secret replaced
    by a mark. Repeated rows stay; ``secret_spans`` replaces a column of that name.
    """
    ship_package(docs.sparkSession)
    docs = docs.drop("secret_spans")

    @F.pandas_udf("text string, spans array<struct<start:int,end:int,kind:string>>")
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            spans = [secret_spans(t) for t in texts]
            clean = [redacted(t, s) if s else None for t, s in zip(texts, spans)] if redact else None
            yield pd.DataFrame({"text": clean, "spans": [[dict(zip(("start", "end", "kind"), x)) for x in s] for s in spans]}, index=texts.index)

    found = docs.withColumn("secret_spans", scan(F.col("text").cast("string")))
    if redact:
        found = found.withColumn("text", F.coalesce("secret_spans.text", "text"))
    return found.withColumn("secret_spans", F.col("secret_spans.spans"))
