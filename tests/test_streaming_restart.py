"""Streams resume from their checkpoint: a second run reads only the new files."""

import os

import brute
import pandas as pd
from compare import _key, _norm, diff, rows_of_spark
from folders import data_dir

from crawlkb.streaming import archive


def test_accept_links_resumes_without_loss_or_repeats(spark, tmp_path):
    lines = pd.read_parquet(os.path.join(data_dir("sf0.001"), "link_lines.parquet"))
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    out = str(tmp_path / "out")
    half = len(lines) // 2
    lines.iloc[:half].to_parquet(inbox / "part-0.parquet")
    first = archive.stream_accept_links(spark, str(inbox), out).count()
    lines.iloc[half:].to_parquet(inbox / "part-1.parquet")
    got = rows_of_spark(archive.stream_accept_links(spark, str(inbox), out))
    assert 0 < first < len(got)

    lines.to_parquet(tmp_path / "link_lines.parquet")
    want = sorted((tuple(_norm(x, 6) for x in r) for r in brute.accept_links(str(tmp_path))), key=_key)
    assert diff(got, want) == ""


def _dates(records: pd.DataFrame) -> pd.Series:
    text = records["record"].map(lambda b: bytes(b).decode("utf-8", errors="replace"))
    return pd.to_datetime(text.str.extract(r"WARC-Date: ([^\r]*)")[0].str.slice(0, 10))


def test_daily_counts_resume_and_count_late_records_in_their_day(spark, tmp_path):
    records = pd.read_parquet(os.path.join(data_dir("sf0.001"), "crawl_records.parquet"))
    dates = _dates(records)
    # The second run brings newer records and records up to two weeks behind the
    # newest of the first run, which must still count in their own day.
    late = (dates >= "2026-02-01") & (dates <= "2026-02-07")
    first = (dates <= "2026-02-14") & ~late
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    out = str(tmp_path / "out")
    records[first].to_parquet(inbox / "part-0.parquet")
    archive.stream_daily_record_counts(spark, str(inbox), out).collect()
    records[~first].to_parquet(inbox / "part-1.parquet")
    got = rows_of_spark(archive.stream_daily_record_counts(spark, str(inbox), out))

    records.to_parquet(tmp_path / "crawl_records.parquet")
    want = sorted((tuple(_norm(x, 6) for x in r) for r in brute.stream_daily_record_counts(str(tmp_path))), key=_key)
    assert late.any()
    assert diff(got, want) == ""


def test_streamed_page_links_equal_the_batch_job(spark):
    from crawlkb.plans import link, stream

    base = data_dir("sf0.001")
    got = rows_of_spark(stream.stream_link_pages(spark, base))
    want = rows_of_spark(link.link_pages(spark, base))
    assert len(want) > 0
    assert diff(got, want) == ""
