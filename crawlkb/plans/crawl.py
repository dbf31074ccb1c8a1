"""Jobs over archive records: pages, text, sentences and archive reports.

Each job takes a session and the folder holding the input tables, and returns a
DataFrame. Pages are one per document key (the record with the smallest file
and offset) unless a job says otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlkb.operators import records as rec
from crawlkb.operators import text
from crawlkb.plans.tables import records
from crawlkb.session import save_stage
from crawlkb.sources import warc


def pages(spark: SparkSession, base: str) -> DataFrame:
    """``(doc_id, html)``: one page per key, spread over the cluster for text work."""
    found = records(spark, base)
    return warc.unique_pages(found, in_place=found.rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism)


def warc_pages(spark: SparkSession, base: str) -> DataFrame:
    """Every keyed record with its type, URL and body; repeats kept."""
    return warc.warc_pages(records(spark, base))


def filter_responses(spark: SparkSession, base: str) -> DataFrame:
    """Response pages with a URL and a non-blank, trimmed body."""
    return warc.filter_responses(warc.warc_pages(records(spark, base))).select("file", "offset", "doc_id", "url", "html")


def visible_text(spark: SparkSession, base: str) -> DataFrame:
    return text.visible_text(pages(spark, base))


def body_text(spark: SparkSession, base: str) -> DataFrame:
    return text.body_text(pages(spark, base))


def flatten_breaks(spark: SparkSession, base: str) -> DataFrame:
    return text.flatten_breaks(pages(spark, base).withColumnRenamed("html", "text"))


def split_paragraphs(spark: SparkSession, base: str) -> DataFrame:
    return text.split_paragraphs(pages(spark, base).withColumnRenamed("html", "text"))


def split_sentences(spark: SparkSession, base: str) -> DataFrame:
    """Sentences of each page's markup-stripped text."""
    stripped = text.strip_angle_tags(pages(spark, base).withColumnRenamed("html", "text"))
    return text.split_sentences(stripped)


def peek_pages(spark: SparkSession, base: str, id_contains: str = "-0000-", n: int = 1) -> DataFrame:
    return rec.peek_pages(records(spark, base), id_contains, n)


def archive_record_summary(spark: SparkSession, base: str) -> DataFrame:
    return rec.archive_record_summary(records(spark, base))


def host_page_counts(spark: SparkSession, base: str) -> DataFrame:
    return rec.host_page_counts(records(spark, base))


def dedupe_recrawled_records(spark: SparkSession, base: str) -> DataFrame:
    """First copy per document key with its copy count, saved as a table."""
    return save_stage(rec.dedupe_recrawled_records(records(spark, base)), "dedupe_recrawled_records")


def tokenized_sentences(page_texts: DataFrame) -> DataFrame:
    """Visible text to sentences with their tokens: breaks flattened, sentences split, words tokenised."""
    return text.tokenized_sentences(text.split_sentences(text.flatten_breaks(page_texts)))


def sentence_tokens(page_texts: DataFrame) -> DataFrame:
    """Visible text to tokens, one row each."""
    return text.each_token(tokenized_sentences(page_texts))


def sentence_text_from_tokens(tokens: DataFrame) -> DataFrame:
    """One sentence per ``(doc_id, seg_id)``: words in order, each followed by its space."""
    pieces = F.transform(
        F.array_sort(F.collect_list(F.struct("tok_id", "word", "space_after"))),
        lambda t: F.concat(t["word"], F.when(t["space_after"], F.lit(" ")).otherwise(F.lit(""))),
    )
    return tokens.groupBy("doc_id", "seg_id").agg(F.array_join(pieces, "").alias("text"))
