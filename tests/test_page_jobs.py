"""The page jobs from archive files to links and relations, on pages and labels made up for the test."""

import gzip

import pytest
from pyspark.sql import functions as F

from crawlkb.operators import kb, linking, tagging
from crawlkb.plans import link, parse
from crawlkb.sources.lines import MENTION_FIELDS, read_tuples
from crawlkb.sources.warc import decode_records, read_archives, unique_pages

PAGES = {
    "d1": "<p>Mara Lund visited Port Ellen. The Ostrava council met.</p>",
    "d2": "<head><title>Mara Lund</title></head>In 2020, Quillon praised Port Ellen!",
    "d3": "<p>nothing here</p>",
}
LABELS = [
    ("Mara Lund", "/e/1", "PERSON"),
    ("MARA LUND", "/e/1", "PERSON"),
    ("Port Ellen", "/e/2", "GPE"),
    ("Ellen", "/e/3", "PERSON"),
    ("Ostrava council", "/e/4", None),
]


def _record(key, html, kind="response"):
    return f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-TREC-ID: {key}\r\n\r\nHTTP/1.1 200 OK\r\n\r\n{html}\r\n"


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("pages")
    spark.createDataFrame(LABELS, "label string, entity_id string, ent_type string").write.parquet(f"{folder}/kb_labels.parquet")
    words = [("the", "the", "DT", "O"), ("in", "in", "IN", "O"), ("visited", "visit", "VBD", "O"), ("praised", "praise", "VBD", "O")]
    spark.createDataFrame(words, "word string, lemma string, pos string, ent_type string").write.parquet(f"{folder}/word_lexicon.parquet")
    with gzip.open(f"{folder}/crawl.warc.gz", "wb") as out:
        # the last record is a later copy of a page and must not count
        out.write("".join([*(_record(k, h) for k, h in PAGES.items()), _record("d3", "Mara Lund")]).encode())
    return str(folder)


@pytest.fixture(scope="module")
def archive(spark, base):
    return read_archives(spark, f"{base}/crawl.warc.gz")


def test_mentions_of_an_archive_file(spark, base, archive):
    found = link.extract_page_mentions(spark, base, archive)
    assert sorted((r.doc_id, r.surface, r.ent_type) for r in found.collect()) == [
        ("d1", "Mara Lund", "PERSON"),
        ("d1", "Port Ellen", "GPE"),
        ("d1", "The Ostrava", "NAME"),
        ("d2", "In", "NAME"),
        ("d2", "Port Ellen", "GPE"),
        ("d2", "Quillon", "NAME"),
    ]


def test_links_of_an_archive_file_outlast_later_runs(spark, base, archive):
    links = link.link_pages(spark, base, archive)
    # "The Ostrava" finds a label that does not contain it, "Quillon" and "In" find none
    expected = [("d1", "Mara Lund", "/e/1"), ("d1", "Port Ellen", "/e/2"), ("d2", "Port Ellen", "/e/2")]
    link.link_pages(spark, base, archive.limit(1)).count()
    assert sorted(map(tuple, links.collect())) == expected


def test_own_text_and_mention_steps(spark, base, archive):
    upper = lambda pages: pages.select("doc_id", F.upper("html").alias("text"))
    whole = lambda texts: texts.where("text like '%MARA LUND%'").select("doc_id", F.lit("mara lund").alias("surface"), F.lit("PERSON").alias("ent_type"))
    links = link.link_pages(spark, base, archive, upper, whole)
    assert sorted(map(tuple, links.collect())) == [("d1", "mara lund", "/e/1"), ("d2", "mara lund", "/e/1")]


def test_relations_of_an_archive_file(spark, base, archive):
    found = {(r.doc_id, r.subject, r.object) for r in parse.extract_relations(spark, base, archive).collect()}
    assert found == {("d1", "Mara Lund", "Port Ellen"), ("d2", "Quillon", "Port Ellen")}


def test_pages_in_place_equal_pages_moved(spark):
    rows = [("f", i, bytearray(_record(k, h).encode())) for i, (k, h) in enumerate([("a", "1"), ("b", "2"), ("a", "3"), ("", "4")])]
    records = decode_records(spark.createDataFrame([*rows, rows[1]], "file string, offset long, record binary"))
    for in_place in (True, False):
        assert sorted((r.doc_id, r.html.strip()) for r in unique_pages(records, in_place=in_place).collect()) == [("a", "1"), ("b", "2")]


def test_keywords_within_words_and_without_letters(spark):
    pages = spark.createDataFrame([("p", "a party -> at Port Ellen"), ("q", ""), ("r", None)], "doc_id string, html string")
    names = ["art", "->", "t P", "Port  Ellen", "Port Ellen", "", "party at", " ", "ellen", None]
    labels = spark.createDataFrame([(n, "/e/1") for n in names], "label string, entity_id string")
    found = kb.tag_keywords(pages, labels).collect()
    assert sorted((r.doc_id, r.surface) for r in found) == [("p", s) for s in sorted(["art", "->", "t P", "Port Ellen", " "])]


def test_overlapping_matches_are_taken_from_the_left(spark):
    tokens = spark.createDataFrame([("d", 0, i, w, True) for i, w in enumerate("a b c d e".split())], "doc_id string, seg_id int, tok_id int, word string, space_after boolean")
    names = spark.createDataFrame([("a b", "X"), ("b c d", "X"), ("c d", "Z"), ("c d", "Y"), ("d e", "X"), ("e", "X")], "label string, ent_type string")
    found = tagging.gazetteer_matches(tokens, names).collect()
    assert sorted((r.start, r.text, r.ent_type) for r in found) == [(0, "a b", "X"), (2, "c d", "Y"), (4, "e", "X")]


def test_single_terms_and_sets_of_terms_rank_alike(spark):
    labels = spark.createDataFrame([("Port Ellen", "/e/2"), ("Ellen", "/e/3"), ("Port", "/e/1")], "label string, entity_id string")
    surfaces = spark.createDataFrame([("ellen",), ("Ellen!",), ("ellen port",), ("?",), (None,)], "surface string")
    found = linking.search_candidates(surfaces, linking.build_label_index(labels)).orderBy("surface", "rank").collect()
    assert [(r.surface, r.rank, r.label) for r in found] == [
        ("Ellen!", 1, "Ellen"), ("Ellen!", 2, "Port Ellen"), ("ellen", 1, "Ellen"), ("ellen", 2, "Port Ellen"),
        ("ellen port", 1, "Port Ellen"), ("ellen port", 2, "Port"), ("ellen port", 3, "Ellen"),
    ]


def test_mention_files(spark, tmp_path):
    (tmp_path / "m").write_text("('d', \"O'Neil\", 'PERSON')\n('d', 'x')\n")
    found = read_tuples(spark, str(tmp_path / "m"), MENTION_FIELDS).orderBy("line_no").collect()
    assert [(r.line_no, r.doc_id, r.surface, r.ent_type) for r in found] == [(1, "d", "O'Neil", "PERSON"), (2, None, None, None)]


def test_labels_that_share_single_words_are_not_looked_up(spark, monkeypatch):
    saved = {}
    monkeypatch.setattr(kb, "save_stage", lambda rows, name: saved.setdefault(name, rows.cache()))
    words = [f"w{i:02}" for i in range(20)]
    labels = spark.createDataFrame([(f"{a} {b}", "/e/1") for a in words for b in words], "label string, entity_id string")
    found = kb.tag_keywords(spark.createDataFrame([("p", " ".join(words))], "doc_id string, html string"), labels)
    assert sorted(r.surface for r in found.collect()) == [f"{a} {b}" for a, b in zip(words, words[1:])]
    assert saved["keywords"].count() == 19
