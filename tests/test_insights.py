"""Entity reports against plain-Python versions of the same rules."""

import re
from collections import Counter, defaultdict
from datetime import date, datetime, timezone
from itertools import combinations

import brute
import pytest
from folders import FOLDERS, data_dir

from crawlkb.operators import evaluation, insights
from crawlkb.plans import insights as jobs
from crawlkb.plans.tables import table

WS = re.compile(r"[\t-\r\x1c-\x1f\x85\s]+")


def _found(df):
    return sorted((tuple(round(v, 9) if isinstance(v, float) else v for v in row) for row in df.collect()), key=str)


def _want(rows):
    return sorted((tuple(round(v, 9) if isinstance(v, float) else v for v in row) for row in rows), key=str)


def _accepted(folder):
    """``(doc_id, surface, entity_id, score)`` of the accepted links."""
    lines = [brute.decode(line) for line in brute.load(folder, "link_lines")["line"]]
    return [(doc, surface, entity, score) for status, doc, surface, label, entity, score in lines if status == "linked" and brute.reason(surface, label) == "accepted"]


def _mapped(value):
    return None if value is None or value != value else value


@pytest.mark.parametrize("folder", FOLDERS)
def test_related_entities(spark, folder, monkeypatch):
    monkeypatch.setattr(insights, "PAIR_BLOCK", 3)
    named = defaultdict(set)
    for doc, _, entity, _ in _accepted(data_dir(folder)):
        named[doc].add(entity)
    reach = Counter(e for entities in named.values() for e in entities)
    both = Counter(pair for entities in named.values() for pair in combinations(sorted(entities), 2))
    want = [(a, b, n, n / (reach[a] + reach[b] - n)) for (a, b), n in both.items()]
    assert _found(jobs.related_entities(spark, data_dir(folder))) == _want(want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_link_threshold_curve(spark, folder):
    base = data_dir(folder)
    gold = {(r.doc_id, r.surface): r.entity_id for r in evaluation.latest_annotations(evaluation.parse_annotations(table(spark, base, "gold_lines"))).collect()}
    best = {}
    for doc, surface, entity, score in _accepted(base):
        best[doc, surface] = min(best.get((doc, surface), (0.0, "~")), (-score, entity))
    want = []
    for least in {-falling for falling, _ in best.values()}:
        kept = [key for key, (falling, _) in best.items() if -falling >= least]
        right = sum(gold.get(key) == best[key][1] for key in kept)
        want.append((least, len(kept), right, right / len(kept), right / len(gold), 2 * right / (len(kept) + len(gold))))
    assert _found(jobs.link_threshold_curve(spark, base)) == _want(want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_build_knowledge_graph(spark, folder):
    base = data_dir(folder)
    name = lambda s: WS.sub(" ", s.lower()).strip()
    any_type, typed = defaultdict(set), defaultdict(set)
    for r in brute.load(base, "kb_labels").itertuples():
        any_type[name(r.label)].add(r.entity_id)
        typed[name(r.label), _mapped(r.ent_type)].add(r.entity_id)
    rows, docs, lost = Counter(), defaultdict(set), 0
    for r in brute.load(base, "relation_rows").itertuples():
        if _mapped(r.object_type) in (None, "", "O"):
            continue
        ends = any_type.get(name(r.subject)), typed.get((name(r.object), r.object_type))
        if all(ends):
            edge = (min(ends[0]), r.object_type, min(ends[1]))
            rows[edge] += 1
            docs[edge].add(r.doc_id)
        else:
            lost += 1
    assert _found(jobs.build_knowledge_graph(spark, base)) == _want([(*edge, n, len(docs[edge])) for edge, n in rows.items()])
    assert jobs.read_stage(spark, "knowledge_graph-unmatched").count() == lost


@pytest.mark.parametrize("folder", FOLDERS)
def test_missing_entities(spark, folder):
    base = data_dir(folder)
    name = lambda s: " ".join("".join(c if c.isalpha() or c.isdecimal() else " " for c in s.lower()).split())
    known = {name(label) for label in brute.load(base, "kb_labels")["label"]}
    found = defaultdict(list)
    for r in brute.load(base, "mentions").itertuples():
        if r.ent_type in ("PERSON", "ORG", "GPE") and len(r.surface.split(" ")) <= 4 and "  " not in r.surface and name(r.surface) not in known | {""}:
            found[name(r.surface)].append((r.surface, r.ent_type, r.doc_id))
    most = lambda values: min(Counter(values).items(), key=lambda x: (-x[1], x[0]))[0]
    want = [(n, most(r[0] for r in rows), most(r[1] for r in rows), len(rows), len({r[2] for r in rows})) for n, rows in found.items()]
    assert _found(jobs.missing_entities(spark, base)) == _want(want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_entity_trends(spark, folder):
    base, days = data_dir(folder), {}
    for record in brute.load(base, "crawl_records")["record"]:
        head = record.split(b"\r\n\r\n")[0].decode("utf-8", "replace")
        doc, when = (re.search(rf"(?:^|\r\n){name}:([^\r\n]*)", head) for name in ("WARC-TREC-ID", "WARC-Date"))
        if doc and doc[1].strip() and when:
            day = datetime.fromisoformat(when[1].strip()).astimezone(timezone.utc)
            days[doc[1].strip()] = min(day, days.get(doc[1].strip(), day))
    linked = {(entity, doc) for doc, _, entity, _ in _accepted(base) if doc in days}
    totals, counts = Counter(d.date() for d in days.values()), Counter((entity, days[doc].date()) for entity, doc in linked)
    assert _found(jobs.entity_trends(spark, base)) == _want([(e, d, n, n / totals[d]) for (e, d), n in counts.items()])


def test_crawl_days_of_odd_dates(spark):
    dates = {"a": "2026-02-01T23:30:00-02:00", "b": "2026-02-01", "c": "soon", "d": "2026-02-30T00:00:00Z", "e": "2026-02-01T00:10:00.123Z", "f": "2026-02-01T00:10Z"}
    rows = [(f"WARC/1.0\r\nWARC-TREC-ID: {doc} \r\nWARC-Date: {when}\r\n\r\nWARC-Date: 2020-01-01\r\n\r\nbody".encode(),) for doc, when in dates.items()]
    found = {r.doc_id: r.day for r in insights.crawl_days(spark.createDataFrame(rows, "record binary")).collect()}
    assert found == {"a": date(2026, 2, 2), "b": date(2026, 2, 1), "e": date(2026, 2, 1), "f": date(2026, 2, 1)}
