"""Web archive (WARC) records: reading archive files and projecting pages.

A record is ``WARC/1.0`` CRLF, WARC header lines, a blank CRLF line, HTTP header
lines, a blank CRLF line and the body. Records arrive either as archive files
(plain or gzipped) or as a table ``(file, offset, record binary)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crawlkb.functions.text import CRLF2, after_blank_lines, decoded_utf8, header_value, is_blank, strip_ws
from crawlkb.sources.lines import number_lines

DEFAULT_DELIMITER = "WARC/1.0\r\n"
KEY_HEADER = "WARC-TREC-ID"


def decode_records(records: DataFrame) -> DataFrame:
    """``(file, offset, record binary)`` to text, keeping the byte length.

    Invalid UTF-8 becomes U+FFFD; ``n_bytes`` is the stored length in bytes.
    """
    return records.select(
        "file",
        "offset",
        decoded_utf8("record").alias("record"),
        F.octet_length("record").alias("n_bytes"),
    )


def warc_headers(records: DataFrame, key_header: str = KEY_HEADER) -> DataFrame:
    """Add ``doc_id``, ``warc_type``, ``url`` and ``warc_date`` from the WARC header block.

    Each value is the trimmed text of the first matching line before the first blank
    CRLF line; NULL when the header is absent.
    """
    block = F.substring_index(F.col("record"), CRLF2, 1)
    return records.withColumns(
        {
            "doc_id": header_value(block, key_header),
            "warc_type": header_value(block, "WARC-Type"),
            "url": header_value(block, "WARC-Target-URI"),
            "warc_date": header_value(block, "WARC-Date"),
        }
    )


def body(record: str = "record"):
    """Everything after the second blank CRLF line, or '' when there is none."""
    return F.coalesce(after_blank_lines(record, 2), F.lit(""))


def warc_pages(records: DataFrame, key_header: str = KEY_HEADER) -> DataFrame:
    """Records with a non-empty key, as ``(file, offset, doc_id, warc_type, url, html)``.

    The record type is not checked; repeated rows stay repeated.
    """
    return (
        warc_headers(records, key_header)
        .where(F.col("doc_id").isNotNull() & (F.col("doc_id") != ""))
        .select("file", "offset", "doc_id", "warc_type", "url", body().alias("html"))
    )


def first_per_key(df: DataFrame, key: str = "doc_id") -> DataFrame:
    """One row per key: the one with the smallest ``(file, offset)``.

    ``row_number() == 1`` lets Spark insert a partial group limit before the
    shuffle, so repeated copies in one partition are cut before they move.
    """
    w = Window.partitionBy(key).orderBy("file", "offset")
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def unique_pages(records: DataFrame, key_header: str = KEY_HEADER, in_place: bool = False) -> DataFrame:
    """Pages ``(doc_id, html)`` from decoded records, one per document key (smallest file, offset).

    With ``in_place``, for input that already lies in enough partitions, only the keys
    are exchanged to find repeated ones; pages of other keys stay where they are
    read. Otherwise the records move once, hashed by key over enough tasks for the
    text work that follows, which also brings copies together.
    """
    from crawlkb.operators.joins import broadcast_if_small, work_partitions

    pages = warc_pages(records, key_header)
    if not in_place:
        pages = pages.repartition(work_partitions(records.sparkSession), "doc_id")
        return first_per_key(pages).select("doc_id", "html")
    again = broadcast_if_small(pages.groupBy("doc_id").count().where("count > 1").select("doc_id"))
    copies = first_per_key(pages.join(again, "doc_id", "left_semi"))
    return pages.join(again, "doc_id", "left_anti").select("doc_id", "html").unionByName(copies.select("doc_id", "html"))


def filter_responses(pages: DataFrame) -> DataFrame:
    """Keep ``response`` pages with a non-empty URL and a non-blank body; trim the body."""
    return (
        pages.where((F.col("warc_type") == "response") & F.col("url").isNotNull() & (F.col("url") != ""))
        .withColumn("html", strip_ws("html"))
        .where(F.col("html") != "")
    )


def load_records(spark: SparkSession, path: str) -> DataFrame:
    """Read a ``(file, offset, record)`` Parquet table and decode it."""
    return decode_records(spark.read.parquet(path))


def read_warc(spark: SparkSession, path: str, delimiter: str = DEFAULT_DELIMITER) -> DataFrame:
    """Split plain or gzipped archive files into records at ``delimiter``.

    Returns ``(file, seq, record)``: the source file name, the 0-based position of
    the piece in its file and the piece without the delimiter, with invalid UTF-8
    replaced. The empty piece before the first delimiter is dropped. Gzipped files
    are decompressed by the text source (one task per gzip file); plain files are
    split across tasks and numbered without a shuffle of the records.
    """
    lines = spark.read.option("lineSep", delimiter).text(path)
    numbered = number_lines(lines, value="value", start=0, drop_leading_empty=True)
    return numbered.select("file", F.col("line_no").alias("seq"), F.make_valid_utf8("value").alias("record"))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Archive files as decoded records ``(file, offset, record, n_bytes)``, as the page jobs take them.

    ``offset`` is the record's position in its file, counted in records.
    """
    found = read_warc(spark, path).withColumnRenamed("seq", "offset")
    return found.withColumn("n_bytes", F.octet_length("record"))


def blank_body(record: str = "record"):
    """True when the body after the second blank CRLF line is absent or whitespace."""
    return is_blank(after_blank_lines(record, 2))
