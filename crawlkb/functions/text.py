"""Column expressions for text: whitespace, header values, entities, word joins.

Everything here is a native Spark expression, so it stays inside whole-stage
code generation and runs the same way on every executor.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Python's str.isspace() set as a Java regex class: tab to CR, the four
# information separators, NEL and every Unicode space, line or paragraph
# separator (no-break and ideographic spaces included). Java's \s misses most.
WS = r"[\t-\r\x1c-\x1f\x85\p{Z}]"

# The 32 ASCII punctuation characters (Python's string.punctuation).
ASCII_PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"

# Letters and digits, the characters of a search term or token body.
ALNUM = r"[\p{L}\p{Nd}]"

CRLF2 = "\r\n\r\n"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: str | Column) -> Column:
    """Remove leading and trailing whitespace (Python ``str.strip()``)."""
    return F.regexp_replace(col(c), rf"\A{WS}++|(?<!{WS}){WS}++\z", "")


def collapse_ws(c: str | Column) -> Column:
    """Strip, then turn every inner whitespace run into one ASCII space."""
    return F.regexp_replace(strip_ws(c), f"{WS}+", " ")


def is_blank(c: str | Column) -> Column:
    """True for NULL, empty or whitespace-only text."""
    return col(c).isNull() | ~col(c).rlike(rf"[^\t-\r\x1c-\x1f\x85\p{{Z}}]")


def has_ascii_punctuation(c: str | Column) -> Column:
    return col(c).rlike(r"\p{Punct}")


def is_ascii(c: str | Column) -> Column:
    return ~col(c).rlike(r"[^\x00-\x7F]")


def header_value(block: str | Column, name: str) -> Column:
    """Trimmed value of the first ``name:`` line of a CRLF header block, empty if it has none; NULL without the line."""
    line = rf"(?:\A|\r\n){name}:([^\r\n]*)"
    return F.when(col(block).rlike(line), strip_ws(F.regexp_extract(col(block), line, 1)))


def after_blank_lines(c: str | Column, n: int) -> Column:
    """Text after the ``n``-th blank CRLF line, later blank lines included; NULL if none."""
    return F.get(F.split(col(c), CRLF2, n + 1), n)


def decoded_utf8(binary: str | Column) -> Column:
    """Binary to text, each invalid UTF-8 sequence replaced by U+FFFD."""
    return F.make_valid_utf8(col(binary).cast("string"))


def lower_terms(c: str | Column) -> Column:
    """Lower-cased maximal runs of letters and digits, in order, repeats kept."""
    return F.regexp_extract_all(F.lower(col(c)), F.lit(f"({ALNUM}+)"), 1)


def join_words(tokens: str | Column) -> Column:
    """Rebuild text from an ordered array of ``struct(word, space_after)``.

    Each word is followed by one space when ``space_after`` is true, except the last.
    """
    arr = col(tokens)
    n = F.size(arr)
    pieces = F.transform(
        arr,
        lambda t, i: F.concat(t["word"], F.when(t["space_after"] & (i < n - 1), F.lit(" ")).otherwise(F.lit(""))),
    )
    return F.array_join(pieces, "")


def _code_point(n: Column) -> Column:
    """The character for a code point, NULL when it is not a valid scalar value."""
    valid = (n >= 0) & (n <= 0x10FFFF) & ~((n >= 0xD800) & (n <= 0xDFFF))
    return F.when(valid, F.decode(F.unhex(F.lpad(F.hex(n), 8, "0")), "UTF-32"))


# Named character references decoded by the text extractors, with their values.
NAMED_REFERENCES = [
    ("&lt;", "<"),
    ("&gt;", ">"),
    ("&quot;", '"'),
    ("&apos;", "'"),
    ("&nbsp;", "\u00a0"),
    ("&copy;", "\u00a9"),
    ("&middot;", "\u00b7"),
    ("&amp;", "&"),
]


def decode_references(c: str | Column) -> Column:
    """Decode the supported character references in one left-to-right pass.

    The text is cut before every ``&``; each piece decodes at most the reference it
    starts with, so a decoded ``&`` never starts another reference.
    """
    text = col(c)

    def piece(p: Column) -> Column:
        expr = None
        for ref, value in NAMED_REFERENCES:
            cond = p.startswith(ref)
            rest = F.substring(p, len(ref) + 1, 1 << 30)
            out = F.concat(F.lit(value), rest)
            expr = F.when(cond, out) if expr is None else expr.when(cond, out)
        dec = F.regexp_extract(p, r"^&#0*([0-9]{1,8});", 1)
        hexa = F.regexp_extract(p, r"^&#[xX]0*([0-9a-fA-F]{1,8});", 1)
        dec_char = _code_point(dec.cast("long"))
        hex_char = _code_point(F.conv(hexa, 16, 10).cast("long"))
        expr = expr.when(
            (dec != "") & dec_char.isNotNull(),
            F.concat(dec_char, F.regexp_replace(p, r"^&#[0-9]+;", "")),
        ).when(
            (hexa != "") & hex_char.isNotNull(),
            F.concat(hex_char, F.regexp_replace(p, r"^&#[xX][0-9a-fA-F]+;", "")),
        )
        return expr.otherwise(p)

    decoded = F.array_join(F.transform(F.split(text, "(?=&)"), piece), "")
    return F.when(text.contains("&"), decoded).otherwise(text)


def element_pattern(*names: str) -> str:
    """Regex for whole elements: opening tag to the first closing tag, or the end."""
    alt = "|".join(names)
    return rf"(?is)<({alt})(?=[\s/>])[^>]*>.*?(?:</\1\s*>|\z)"


COMMENT = r"<!--.*?(?:-->|\z)"
TAG = r"<[A-Za-z/!][^>]*>"


def remove_hidden(c: str | Column) -> Column:
    """Drop comments and script and style elements in one pass."""
    pattern = rf"(?is){COMMENT}|<(script|style)(?=[\s/>])[^>]*>.*?(?:</\1\s*>|\z)"
    return F.regexp_replace(col(c), pattern, "")
