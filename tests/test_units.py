"""Operators on small rows built here, including the odd cases the crawl produces.

All page markup, stage lines and annotation lines below are made up for the tests.
"""

import gzip

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from crawlkb.functions.literals import decode_line
from crawlkb.operators import evaluation as ev
from crawlkb.sources.lines import read_lines
from crawlkb.sources.warc import decode_records, read_warc, warc_pages

# ---------------------------------------------------------------- printed tuples


@pytest.mark.parametrize(
    "line, expected",
    [
        ("('d1', 'Boton', \"('Boton', '/e/1', 2.5)\")", ("linked", "d1", "Boton", "Boton", "/e/1", 2.5)),
        ('("d1", "O\'Neil", "(\\"O\'Neil\\", \'/e/2\', 3)")', ("linked", "d1", "O'Neil", "O'Neil", "/e/2", 3.0)),
        ("('d1', 'a\\xa0b', \"('a\\\\xa0b', '/e/3', 0.5)\")", ("linked", "d1", "a\xa0b", "a\xa0b", "/e/3", 0.5)),
        ("('d1', 'caf\\u00e9', '[]')", ("no_candidate", "d1", "café", None, None, None)),
        ("('d1', 'x', 'None')", ("error", "d1", "x", None, None, None)),
        ("u('d1', 'x', 'None')", ("unreadable", None, None, None, None, None)),
        ("('d1', 'x', \"('x', '/e/4'", ("unreadable", None, None, None, None, None)),
        ("", ("unreadable", None, None, None, None, None)),
        ("('d1', 'x', \"('x', '/e/4', True)\")", ("unreadable", None, None, None, None, None)),
        ("__import__('os')", ("unreadable", None, None, None, None, None)),
    ],
)
def test_decode_line(line, expected):
    readable, doc_id, surface, status, label, entity_id, score = decode_line(line)
    assert (status, doc_id, surface, label, entity_id, score) == expected
    assert readable == (status != "unreadable")


# ---------------------------------------------------------------- page text


def _text(spark, fn, html):
    df = spark.createDataFrame([("d", html)], "doc_id string, html string")
    return fn(df).collect()[0]["text"]


# ---------------------------------------------------------------- archive records


def _record(key_line: str, body: bytes, warc_type: str = "response") -> bytes:
    head = f"WARC/1.0\r\nWARC-Type: {warc_type}\r\n{key_line}WARC-Target-URI: http://h.example/p\r\n\r\n"
    return head.encode() + b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n" + body


def test_pages_decode_invalid_bytes_and_drop_missing_keys(spark):
    rows = [
        ("f", 0, bytearray(_record("WARC-TREC-ID:  k1 \r\n", b"ok \xff\xfe end\r\n\r\nmore"))),
        ("f", 10, bytearray(_record("WARC-TREC-ID: \r\n", b"empty key"))),
        ("f", 20, bytearray(_record("", b"no key"))),
    ]
    df = spark.createDataFrame(rows, "file string, offset long, record binary")
    pages = warc_pages(decode_records(df)).collect()
    assert [(p["doc_id"], p["warc_type"], p["url"], p["html"]) for p in pages] == [
        ("k1", "response", "http://h.example/p", "ok �� end\r\n\r\nmore")
    ]


def test_read_warc_splits_plain_and_gzipped_files_alike(spark, tmp_path):
    a = _record("WARC-TREC-ID: a\r\n", b"body with WARC/1.0\r\n inside")
    b = _record("WARC-TREC-ID: b\r\n", b"second")
    (tmp_path / "one.warc").write_bytes(a + b)
    with gzip.open(tmp_path / "two.warc.gz", "wb") as fh:
        fh.write(a + b)
    rows = read_warc(spark, str(tmp_path)).orderBy("file", "seq").collect()
    per_file = {}
    for r in rows:
        per_file.setdefault(r["file"], []).append(r["record"])
    assert per_file["one.warc"] == per_file["two.warc.gz"]
    assert len(per_file["one.warc"]) == 3
    first, middle, last = per_file["one.warc"]
    assert first.endswith("body with ")
    assert middle == " inside"
    assert last == b[len(b"WARC/1.0\r\n") :].decode()


# ---------------------------------------------------------------- annotation lines


def test_annotation_lines_strip_split_and_keep_the_last(spark, tmp_path):
    (tmp_path / "gold.tsv").write_text(
        " d1\tBoton\t/e/1\tnote\r\nd1\tBoton\t/e/2\n d2\tA  B\t/e/3 \nd3 x y\n", encoding="utf-8"
    )
    lines = read_lines(spark, str(tmp_path / "gold.tsv"))
    parsed = ev.parse_annotations(lines, "skip")
    assert sorted(tuple(r[2:]) for r in parsed.collect()) == [
        ("d1", "Boton", "/e/1\tnote"),
        ("d1", "Boton", "/e/2"),
        ("d2", "A  B", "/e/3"),
    ]
    latest = ev.latest_annotations(parsed).collect()
    assert sorted(tuple(r) for r in latest) == [("d1", "Boton", "/e/2"), ("d2", "A  B", "/e/3")]
    with pytest.raises(PySparkException):
        ev.parse_annotations(lines, "fail").collect()


def test_read_lines_numbers_lines_in_file_order(spark, tmp_path):
    (tmp_path / "a.txt").write_text("".join(f"line {i}\n" for i in range(1, 2001)))
    rows = read_lines(spark, str(tmp_path / "a.txt")).select("line_no", "line").collect()
    assert all(r["line"] == f"line {r['line_no']}" for r in rows)
    assert sorted(r["line_no"] for r in rows) == list(range(1, 2001))


def test_latest_annotations_prefers_later_files(spark):
    df = spark.createDataFrame(
        [("b.tsv", 1, "d\ts\t/e/2"), ("a.tsv", 9, "d\ts\t/e/1")], "file string, line_no long, line string"
    )
    out = ev.latest_annotations(ev.parse_annotations(df)).select(F.col("entity_id")).collect()
    assert [r[0] for r in out] == ["/e/2"]
