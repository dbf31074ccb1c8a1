"""Archive-level reports and de-duplication over decoded records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlkb.functions.text import is_blank, strip_ws
from crawlkb.sources.warc import KEY_HEADER, blank_body, body, first_per_key, warc_headers

def non_empty_key():
    return F.col("doc_id").isNotNull() & (F.col("doc_id") != "")


def archive_record_summary(records: DataFrame) -> DataFrame:
    """Per ``(file, warc_type)``: records, keyless records, blank bodies and bytes.

    One pass with partial aggregation; only per-file counters are shuffled.
    """
    return (
        warc_headers(records)
        .groupBy("file", "warc_type")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(~non_empty_key() | F.col("doc_id").isNull()).alias("n_keyless"),
            F.count_if(blank_body()).alias("n_blank_body"),
            F.sum("n_bytes").cast("long").alias("n_bytes"),
        )
    )


def dedupe_recrawled_records(records: DataFrame, key_header: str = KEY_HEADER) -> DataFrame:
    """One row per document key: the first ``(file, offset)`` and the number of copies.

    Only the key and position columns are shuffled, never the record bodies.
    """
    keyed = warc_headers(records.select("file", "offset", "record"), key_header).where(non_empty_key())
    return keyed.groupBy("doc_id").agg(
        F.min(F.struct("file", "offset")).alias("first"),
        F.count(F.lit(1)).alias("n_copies"),
    ).select("doc_id", "first.file", "first.offset", "n_copies")


def response_pages(records: DataFrame) -> DataFrame:
    """Keyed ``response`` records with a non-empty URL: ``(file, offset, doc_id, url, html)``; repeats stay."""
    keyed = warc_headers(records).where(non_empty_key() & (F.col("warc_type") == "response"))
    return keyed.where(F.col("url") != "").select("file", "offset", "doc_id", "url", body().alias("html"))


def host_of(url: str = "url"):
    """Lower-cased host (port kept): the text after ``://`` up to ``/``, ``?``, ``#`` or the end."""
    return F.lower(F.regexp_substr(F.col(url), F.lit(r"(?<=://)[^/?#]*")))


def host_page_counts(records: DataFrame) -> DataFrame:
    """Response pages and their body characters per web host.

    The aggregation combines map-side, so one host serving a large share of the
    crawl adds one partial row per task, not its pages.
    """
    sizes = response_pages(records).select("file", "offset", "doc_id", "url", F.length("html").alias("n_chars"))
    return (
        first_per_key(sizes)
        .groupBy(host_of().alias("host"))
        .agg(F.count(F.lit(1)).alias("n_pages"), F.sum("n_chars").cast("long").alias("n_chars"))
    )


def peek_pages(records: DataFrame, id_contains: str = "-0000-", n: int = 1) -> DataFrame:
    """The trimmed bodies of the first ``n`` response pages whose key contains a substring.

    The pages are chosen by key and position alone; only theirs are trimmed.
    """
    pages = response_pages(records).where(F.col("doc_id").contains(id_contains) & ~is_blank("html"))
    first = pages.groupBy("doc_id").agg(F.min(F.struct("file", "offset")).alias("at")).orderBy("doc_id").limit(n)
    chosen = pages.join(F.broadcast(first.select("doc_id", "at.*")), ["doc_id", "file", "offset"])
    return chosen.dropDuplicates(["doc_id"]).select("doc_id", strip_ws("html").alias("html"))
