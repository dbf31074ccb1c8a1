"""Jobs that SQL cannot state, against plain-Python versions of the same rules."""

import brute
import pytest
from compare import _key, _norm, diff, rows_of_spark
from folders import FOLDERS, data_dir

from crawlkb.plans import crawl, link, parse, stream

JOBS = {
    "decode_link_lines": link.decode_link_lines,
    "filter_resolved_links": link.filter_resolved_links,
    "filter_surface_form": link.filter_surface_form,
    "filter_ascii_surfaces": link.filter_ascii_surfaces,
    "filter_label_contains": link.filter_label_contains,
    "accept_links": link.accept_links,
    "link_outcome_counts": link.link_outcome_counts,
    "rejection_reasons": link.rejection_reasons,
    "exact_match_rates": link.exact_match_rates,
    "entity_mention_counts": link.entity_mention_counts,
    "inconsistent_surface_links": link.inconsistent_surface_links,
    "score_link_stage": link.score_link_stage,
    "warc_pages": crawl.warc_pages,
    "filter_responses": crawl.filter_responses,
    "archive_record_summary": crawl.archive_record_summary,
    "dedupe_recrawled_records": crawl.dedupe_recrawled_records,
    "host_page_counts": crawl.host_page_counts,
    "peek_pages": crawl.peek_pages,
    "flatten_breaks": crawl.flatten_breaks,
    "split_paragraphs": crawl.split_paragraphs,
    "split_sentences": crawl.split_sentences,
    "tag_keywords": link.tag_keywords,
    "extract_mentions": parse.extract_mentions,
    "attach_heads": parse.attach_heads,
    "stream_daily_record_counts": stream.stream_daily_record_counts,
    "stream_dedupe_records": stream.stream_dedupe_records,
    "stream_accept_links": stream.stream_accept_links,
}


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_brute_force(spark, name, folder):
    base = data_dir(folder)
    got = rows_of_spark(JOBS[name](spark, base))
    want = sorted((tuple(_norm(x, 6) for x in r) for r in getattr(brute, name)(base)), key=_key)
    assert diff(got, want) == ""


@pytest.mark.parametrize("folder", FOLDERS)
def test_link_saved_responses(spark, folder):
    base = data_dir(folder)
    fixed, keys, several = brute.link_saved_responses(base)
    rows = link.link_saved_responses(spark, base).collect()
    assert sorted(map(repr, (tuple(r[:3]) for r in rows))) == sorted(map(repr, keys))
    got = sorted((tuple(_norm(x, 6) for x in r) for r in rows if r["surface"] not in several), key=_key)
    want = sorted((tuple(_norm(x, 6) for x in r) for r in fixed), key=_key)
    assert diff(got, want) == ""
