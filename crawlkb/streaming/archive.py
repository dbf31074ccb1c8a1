"""Structured Streaming jobs over archive records and linker stage lines.

Each job reads its input table as a file stream, keeps its progress and state in
a checkpoint under the shared folder, and writes to an output folder beside it.
``run_until_caught_up`` processes everything available and stops (the
``availableNow`` trigger); run the same job again after new files land and it
continues from its checkpoint, so no input is lost or counted twice. A
long-running deployment starts the same queries with a processing-time trigger.

Outputs written with ``foreachBatch`` go to one folder per micro-batch id, and
a replayed batch overwrites its own folder, which makes every sink idempotent.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from crawlkb.operators import linking
from crawlkb.session import ship_package
from crawlkb.sources.warc import decode_records, warc_headers

# Records may arrive this far behind the newest event time seen so far.
LATENESS = "21 days"


def file_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet table as a stream with the table's own schema.

    A folder is watched for new files; a single local file is watched through its
    folder with a file-name filter, since file streams read folders.
    """
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if "://" not in path and os.path.isfile(path):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)


def run_until_caught_up(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process all available input from the checkpoint onwards, then stop."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _batch_folder(path: str, batch_id: int) -> str:
    return os.path.join(path, f"batch_id={batch_id}")


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(_batch_folder(path, batch_id))


def _event_time(c: str = "warc_date"):
    """ISO 8601 UTC timestamps such as ``2026-02-18T22:37:30Z``."""
    return F.to_timestamp(F.col(c), "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]X")


def keyed_records(records: DataFrame) -> DataFrame:
    """Stream of ``(file, offset, record)`` to keyed records with header values and event time."""
    heads = warc_headers(decode_records(records))
    return heads.where(F.col("doc_id").isNotNull() & (F.col("doc_id") != "")).withColumn(
        "event_time", _event_time()
    )


# ---------------------------------------------------------------- daily counts


def daily_document_updates(records: DataFrame) -> DataFrame:
    """Running row counts per (crawl day, document) of response records.

    Grouping on a one-day event-time window lets the watermark retire a day's
    state once no record can still arrive for it; until then late records update
    their own day.
    """
    responses = keyed_records(records).where(F.col("warc_type") == "response")
    return (
        responses.withWatermark("event_time", LATENESS)
        .groupBy(F.window("event_time", "1 day").alias("day_window"), "doc_id")
        .agg(F.count(F.lit(1)).alias("n_records"))
        .select(F.to_date(F.col("day_window.start")).alias("day"), "doc_id", "n_records")
    )


def daily_counts_from_updates(updates: DataFrame) -> DataFrame:
    """Latest count per (day, document) across batches, rolled up per day."""
    latest = updates.groupBy("day", "doc_id").agg(F.max_by("n_records", "batch_id").alias("n_records"))
    return latest.groupBy("day").agg(
        F.sum("n_records").cast("bigint").alias("n_records"), F.count(F.lit(1)).alias("n_documents")
    )


def stream_daily_record_counts(spark: SparkSession, records_path: str, out: str) -> DataFrame:
    """Count response records and distinct documents per crawl day as records arrive.

    The stream runs in update mode; every micro-batch writes the (day, document)
    counts it changed, and the result keeps the newest count per pair.
    """
    updates = daily_document_updates(file_stream(spark, records_path))
    writer = updates.writeStream.outputMode("update").foreachBatch(
        lambda df, batch_id: _write_batch(df, f"{out}/updates", batch_id)
    )
    run_until_caught_up(writer, f"{out}/_checkpoint")
    return daily_counts_from_updates(spark.read.parquet(f"{out}/updates"))


# ---------------------------------------------------------------- first copy of each document


def first_copies(records: DataFrame) -> DataFrame:
    """Keyed records with re-crawled copies and repeated rows dropped, however late they arrive.

    The stream remembers every key it has seen. On a cluster, keep that state on
    disk with Spark's RocksDB state store.
    """
    return keyed_records(records).dropDuplicates(["doc_id"])


def stream_dedupe_records(spark: SparkSession, records_path: str, out: str) -> DataFrame:
    """Append each newly seen document ``(doc_id, warc_date, url)`` to a table."""
    firsts = first_copies(file_stream(spark, records_path)).select(
        "doc_id", F.col("event_time").alias("warc_date"), "url"
    )
    writer = firsts.writeStream.format("parquet").option("path", f"{out}/documents").outputMode("append")
    run_until_caught_up(writer, f"{out}/_checkpoint")
    return spark.read.parquet(f"{out}/documents")


# ---------------------------------------------------------------- link acceptance


def _accept_batch(out: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        linking.unreadable_lines(batch).select("file", "line_no", "line").write.mode("overwrite").parquet(
            _batch_folder(f"{out}/quarantine", batch_id)
        )
        accepted = linking.accept_links(linking.readable_links(batch))
        _write_batch(accepted.select("doc_id", "surface", "entity_id"), f"{out}/accepted", batch_id)
        batch.unpersist()

    return write


def stream_accept_links(spark: SparkSession, lines_path: str, out: str) -> DataFrame:
    """Accept linker stage lines as they are written; unreadable lines are quarantined."""
    decoded = linking.decode_links(file_stream(spark, lines_path))
    run_until_caught_up(decoded.writeStream.foreachBatch(_accept_batch(out)), f"{out}/_checkpoint")
    return spark.read.parquet(f"{out}/accepted").drop("batch_id")


# ---------------------------------------------------------------- page linking


def stream_link_pages(spark: SparkSession, records_path: str, labels: DataFrame, index: DataFrame, out: str) -> DataFrame:
    """Link each newly arriving page and append its accepted links.

    Pages are de-duplicated across batches by the stream; each micro-batch then
    runs the batch page linker against the saved label index.
    """
    from crawlkb.plans.link import link_page_mentions, mentions_of_pages

    ship_package(spark)
    pages = first_copies(file_stream(spark, records_path)).select(
        "doc_id", F.coalesce(F.get(F.split("record", "\r\n\r\n", 3), 2), F.lit("")).alias("html")
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        mentions = mentions_of_pages(batch, labels).persist()
        links = link_page_mentions(mentions, index)
        _write_batch(links.select("doc_id", "surface", "entity_id"), f"{out}/links", batch_id)
        mentions.unpersist()

    run_until_caught_up(pages.writeStream.foreachBatch(write), f"{out}/_checkpoint")
    return spark.read.parquet(f"{out}/links").drop("batch_id")
