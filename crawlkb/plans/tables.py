"""Access to the input tables of a data folder, one Parquet table per name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crawlkb.sources.warc import decode_records


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read ``<base>/<name>.parquet``."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def records(spark: SparkSession, base: str) -> DataFrame:
    """Archive records ``(file, offset, record, n_bytes)`` decoded as UTF-8."""
    return decode_records(table(spark, base, "crawl_records"))
