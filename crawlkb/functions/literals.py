"""Decoding printed Python tuples from linker stage files.

A stage line is the printed tuple ``(doc_id, surface, candidate)``; the candidate
is itself a printed tuple ``(label, entity_id, score)``, or ``'[]'`` (no
candidate) or ``'None'`` (lookup error). Lines are read with
``ast.literal_eval``: both quote styles and every escape are honoured, and no
code is evaluated. The decoder is a vectorised pandas UDF, so lines travel to
Python in Arrow batches.
"""

from __future__ import annotations

import ast

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField, StructType

LINKED, NO_CANDIDATE, ERROR, UNREADABLE = "linked", "no_candidate", "error", "unreadable"

DECODED_LINK = StructType(
    [
        StructField("readable", BooleanType(), False),
        StructField("doc_id", StringType(), True),
        StructField("surface", StringType(), True),
        StructField("status", StringType(), True),
        StructField("label", StringType(), True),
        StructField("entity_id", StringType(), True),
        StructField("score", DoubleType(), True),
    ]
)

_BAD = (False, None, None, UNREADABLE, None, None, None)


def _literal(text: str):
    try:
        value = ast.literal_eval(text)
        # an escape such as \ud800 gives half a character, which no table can hold
        if isinstance(value, tuple):
            "".join(v for v in value if isinstance(v, str)).encode()
        return True, value
    except (ValueError, SyntaxError, TypeError, MemoryError, RecursionError):
        return False, None


def decode_line(line: str | None) -> tuple:
    """Decode one stage line to ``(readable, doc_id, surface, status, label, entity_id, score)``."""
    if line is None:
        return _BAD
    ok, outer = _literal(line)
    if not ok or not isinstance(outer, tuple) or len(outer) != 3 or not all(isinstance(v, str) for v in outer):
        return _BAD
    doc_id, surface, candidate = outer
    ok, inner = _literal(candidate)
    if not ok:
        return _BAD
    if inner is None:
        return (True, doc_id, surface, ERROR, None, None, None)
    if isinstance(inner, list) and not inner:
        return (True, doc_id, surface, NO_CANDIDATE, None, None, None)
    if (
        isinstance(inner, tuple)
        and len(inner) == 3
        and isinstance(inner[0], str)
        and isinstance(inner[1], str)
        and isinstance(inner[2], (int, float))
        and not isinstance(inner[2], bool)
    ):
        return (True, doc_id, surface, LINKED, inner[0], inner[1], float(inner[2]))
    return _BAD


@F.pandas_udf(DECODED_LINK)
def _decode_lines(lines: pd.Series) -> pd.DataFrame:
    rows = [decode_line(v) for v in lines]
    return pd.DataFrame(rows, columns=[f.name for f in DECODED_LINK.fields])


def decode_link_line(line: str | Column) -> Column:
    """Struct column with the decoded fields of a stage line (see ``DECODED_LINK``)."""
    return _decode_lines(F.col(line) if isinstance(line, str) else line)


def decode_strings(line: str | Column, n: int, optional: tuple[int, ...] = ()) -> Column:
    """The values of a printed tuple of ``n`` strings, as mention and relation files hold; NULL for any other line.

    At the places named in ``optional``, ``None`` may stand instead of a string.
    """

    def fits(value) -> bool:
        return isinstance(value, tuple) and len(value) == n and all(isinstance(v, str) or (v is None and i in optional) for i, v in enumerate(value))

    def decode(lines: pd.Series) -> pd.Series:
        found = [_literal(v)[1] if v is not None else None for v in lines]
        return pd.Series([list(v) if fits(v) else None for v in found], dtype="object")

    return F.pandas_udf(decode, "array<string>")(F.col(line) if isinstance(line, str) else line)


def print_strings(*columns: str) -> Column:
    """Each row's values as Python prints a tuple of them, NULL as ``None``; line breaks are written as escapes."""

    def show(*values: pd.Series) -> pd.Series:
        return pd.Series([repr(row) for row in zip(*(v.where(v.notna(), None) for v in values))], dtype="object")

    return F.pandas_udf(show, "string")(*[F.col(c).cast("string") for c in columns])
