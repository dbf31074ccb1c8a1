"""Texts, made up for the test, that once stopped or stalled a job."""

import datetime
import time

from crawlkb.functions.literals import decode_line
from crawlkb.functions.text import decode_references, header_value
from crawlkb.streaming.archive import file_stream, first_copies, run_until_caught_up


def _value(spark, text, expression):
    return spark.createDataFrame([(text,)], "t string").select(expression.alias("v")).first().v


def test_references_of_any_length_and_empty_headers(spark):
    assert _value(spark, "&#0000000065;&#x00000000042;&#99999999999;", decode_references("t")) == "AB&#99999999999;"
    block = "WARC/1.0\r\nWARC-Type:\r\nDate: now"
    assert _value(spark, block, header_value("t", "WARC-Type")) == "" and _value(spark, block, header_value("t", "Host")) is None


def test_half_characters_make_a_line_unreadable():
    assert decode_line(r"('d', '\ud800', 'None')")[0] is False
    assert decode_line(r"""('d', 's', "('\\udc00', 'e', 1.0)")""")[0] is False


def test_documents_that_are_months_late_still_arrive_once(spark, tmp_path):
    def arrive(name, key, day):
        record = f"WARC/1.0\r\nWARC-Type: response\r\nWARC-TREC-ID: {key}\r\nWARC-Date: {day}T00:00:00Z\r\n\r\nHTTP/1.1 200\r\n\r\nbody"
        rows = [("f", 0, bytearray(record.encode()))]
        spark.createDataFrame(rows, "file string, offset long, record binary").coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
        stream = first_copies(file_stream(spark, str(tmp_path / "in"))).select("doc_id")
        run_until_caught_up(stream.writeStream.format("parquet").option("path", str(tmp_path / "out")), str(tmp_path / "state"))

    day = datetime.date(2026, 6, 1)
    for i, (key, behind) in enumerate([("new", 0), ("late", 120), ("new", -90), ("next", -91)]):
        arrive(str(i), key, day - datetime.timedelta(days=behind))
    assert sorted(r.doc_id for r in spark.read.parquet(str(tmp_path / "out")).collect()) == ["late", "new", "next"]
