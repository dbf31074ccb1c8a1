"""Streaming jobs over a folder of input tables.

Each job streams its input table from ``base``, keeps its checkpoint and output
under a job folder in the shared folder (the same inputs give the same folder, so
a rerun resumes rather than restarts), and returns the output table as it stands
once the stream has caught up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crawlkb.plans import link
from crawlkb.plans.tables import table
from crawlkb.session import job_dir
from crawlkb.streaming import archive


def _path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def stream_daily_record_counts(spark: SparkSession, base: str) -> DataFrame:
    out = job_dir(spark, "stream_daily_record_counts", base)
    return archive.stream_daily_record_counts(spark, _path(base, "crawl_records"), out)


def stream_dedupe_records(spark: SparkSession, base: str) -> DataFrame:
    out = job_dir(spark, "stream_dedupe_records", base)
    return archive.stream_dedupe_records(spark, _path(base, "crawl_records"), out)


def stream_accept_links(spark: SparkSession, base: str) -> DataFrame:
    out = job_dir(spark, "stream_accept_links", base)
    return archive.stream_accept_links(spark, _path(base, "link_lines"), out)


def stream_link_pages(spark: SparkSession, base: str) -> DataFrame:
    out = job_dir(spark, "stream_link_pages", base)
    labels = table(spark, base, "kb_labels")
    return archive.stream_link_pages(spark, _path(base, "crawl_records"), labels, link.label_index(spark, base), out)
