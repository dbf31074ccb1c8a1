"""Plain-Python statements of job results, for jobs SQL cannot state.

Each function reads the input tables with pandas and computes the expected rows
one record or line at a time, straight from the rules the jobs implement. They
are slow and only meant for the small test folders.
"""

from __future__ import annotations

import ast
import os
import re
import string
from collections import Counter, defaultdict

import pandas as pd


def load(folder: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(os.path.join(folder, f"{name}.parquet"))


# ---------------------------------------------------------------- stage lines


def _literal(text):
    try:
        return True, ast.literal_eval(text)
    except (ValueError, SyntaxError, TypeError, MemoryError, RecursionError):
        return False, None


def decode(line):
    """(status, doc_id, surface, label, entity_id, score), status 'unreadable' when not a link line."""
    ok, outer = _literal(line)
    if not (ok and isinstance(outer, tuple) and len(outer) == 3 and all(isinstance(v, str) for v in outer)):
        return ("unreadable", None, None, None, None, None)
    doc_id, surface, cand = outer
    ok, inner = _literal(cand)
    if ok and inner is None:
        return ("error", doc_id, surface, None, None, None)
    if ok and inner == [] and isinstance(inner, list):
        return ("no_candidate", doc_id, surface, None, None, None)
    if (
        ok
        and isinstance(inner, tuple)
        and len(inner) == 3
        and isinstance(inner[0], str)
        and isinstance(inner[1], str)
        and isinstance(inner[2], (int, float))
        and not isinstance(inner[2], bool)
    ):
        return ("linked", doc_id, surface, inner[0], inner[1], float(inner[2]))
    return ("unreadable", None, None, None, None, None)


def decoded_lines(folder: str):
    """(file, line_no, status, doc_id, surface, label, entity_id, score) per distinct line."""
    lines = load(folder, "link_lines").drop_duplicates(["file", "line_no"])
    return [(r.file, int(r.line_no), *decode(r.line)) for r in lines.itertuples()]


def _link_row(d):
    file, line_no, status, doc_id, surface, label, entity_id, score = d
    return (file, line_no, doc_id, surface, status, label, entity_id, score)


PUNCT = set(string.punctuation)


def reason(surface: str, label: str) -> str:
    if surface == "":
        return "empty"
    if any(c in PUNCT for c in surface):
        return "punctuation"
    if surface[0] == " ":
        return "leading_space"
    if surface[0].isdecimal():
        return "leading_digit"
    if surface.lower() not in label.lower():
        return "containment"
    if any(ord(c) > 127 for c in surface):
        return "non_ascii"
    return "accepted"


def linked(folder: str):
    return [d for d in decoded_lines(folder) if d[2] == "linked"]


def decode_link_lines(folder):
    return [_link_row(d) for d in decoded_lines(folder) if d[2] != "unreadable"]


def filter_resolved_links(folder):
    return [_link_row(d) for d in linked(folder)]


def filter_surface_form(folder):
    out = []
    for d in linked(folder):
        s = d[4]
        if s and not any(c in PUNCT for c in s) and s[0] != " " and not s[0].isdecimal():
            out.append(_link_row(d))
    return out


def filter_ascii_surfaces(folder):
    return [_link_row(d) for d in linked(folder) if all(ord(c) < 128 for c in d[4])]


def filter_label_contains(folder):
    return [_link_row(d) for d in linked(folder) if d[4].lower() in d[5].lower()]


def accept_links(folder):
    return [(d[3], d[4], d[6]) for d in linked(folder) if reason(d[4], d[5]) == "accepted"]


def link_outcome_counts(folder):
    groups = defaultdict(list)
    for d in decoded_lines(folder):
        groups[d[2]].append(d[4])
    return [(k, len(v), None if k == "unreadable" else len(set(v))) for k, v in groups.items()]


def rejection_reasons(folder):
    return list(Counter(reason(d[4], d[5]) for d in linked(folder)).items())


def exact_match_rates(folder):
    ls = linked(folder)
    return [(len(ls), sum(d[4].lower() == d[5].lower() for d in ls), sum(d[4] == d[5] for d in ls))]


def entity_mention_counts(folder):
    groups = defaultdict(list)
    for d in linked(folder):
        groups[d[6]].append(d)
    return [(e, len(v), len({d[3] for d in v}), len({d[4] for d in v})) for e, v in groups.items()]


def inconsistent_surface_links(folder):
    groups = defaultdict(list)
    for d in decoded_lines(folder):
        if d[2] != "unreadable":
            groups[d[4]].append(d)
    out = []
    for s, v in groups.items():
        outcomes = {(d[2], d[6]) for d in v}
        if len(outcomes) > 1:
            out.append((s, len(outcomes), len(v), len({d[3] for d in v})))
    return out


def _annotations(folder, name, skip):
    rows = []
    lines = load(folder, name).drop_duplicates(["file", "line_no"]).sort_values(["file", "line_no"])
    for r in lines.itertuples():
        parts = r.line.strip().split("\t", 2)
        if len(parts) < 3:
            if skip:
                continue
            raise ValueError(r.line)
        rows.append(tuple(parts))
    latest = {}
    for doc_id, surface, entity_id in rows:
        latest[(doc_id, surface)] = entity_id
    return latest


def _scores(gold, pred):
    n_g, n_p = len(gold), len(pred)
    n_c = sum(1 for k, v in pred.items() if gold.get(k) == v)
    return [(n_g, n_p, n_c, n_c / n_p if n_p else None, n_c / n_g if n_g else None,
             2 * n_c / (n_g + n_p) if n_g + n_p else None)]


def score_link_stage(folder):
    pred = {}
    for d in sorted(linked(folder), key=lambda d: (d[0], d[1])):
        if reason(d[4], d[5]) == "accepted":
            pred[(d[3], d[4])] = d[6]
    return _scores(_annotations(folder, "gold_lines", False), pred)


# ---------------------------------------------------------------- archive records


def records(folder: str):
    """(file, offset, text, n_bytes, doc_id, warc_type, url, warc_date, html or None) per row."""
    out = []
    for r in load(folder, "crawl_records").itertuples():
        raw = bytes(r.record)
        text = raw.decode("utf-8", errors="replace")
        block = text.split("\r\n\r\n", 1)[0]
        heads = {}
        for ln in block.split("\r\n"):
            for name in ("WARC-TREC-ID", "WARC-Type", "WARC-Target-URI", "WARC-Date"):
                if ln.startswith(name + ":") and name not in heads:
                    heads[name] = ln[len(name) + 1 :].strip()
        parts = text.split("\r\n\r\n", 2)
        html = parts[2] if len(parts) == 3 else None
        out.append((r.file, int(r.offset), text, len(raw), heads.get("WARC-TREC-ID"), heads.get("WARC-Type"),
                    heads.get("WARC-Target-URI"), heads.get("WARC-Date"), html))
    return out


def first_per_key(rows, keep=lambda r: True):
    best = {}
    for r in rows:
        if r[4] and keep(r):
            k = r[4]
            if k not in best or (r[0], r[1]) < (best[k][0], best[k][1]):
                best[k] = r
    return best


def warc_pages(folder):
    return [(r[0], r[1], r[4], r[5], r[6], r[8] or "") for r in records(folder) if r[4]]


def filter_responses(folder):
    out = []
    for r in records(folder):
        if r[4] and r[5] == "response" and r[6] and (r[8] or "").strip():
            out.append((r[0], r[1], r[4], r[6], r[8].strip()))
    return out


def archive_record_summary(folder):
    groups = defaultdict(lambda: [0, 0, 0, 0])
    for r in records(folder):
        g = groups[(r[0], r[5])]
        g[0] += 1
        g[1] += 0 if r[4] else 1
        g[2] += 1 if r[8] is None or not r[8].strip() else 0
        g[3] += r[3]
    return [(*k, *v) for k, v in groups.items()]


def dedupe_recrawled_records(folder):
    rows = records(folder)
    counts = Counter(r[4] for r in rows if r[4])
    return [(k, r[0], r[1], counts[k]) for k, r in first_per_key(rows).items()]


def _host(url: str) -> str:
    rest = url.split("://", 1)[1] if "://" in url else url
    return re.split(r"[/?#]", rest, maxsplit=1)[0].lower()


def host_page_counts(folder):
    pages = first_per_key(records(folder), lambda r: r[5] == "response" and r[6])
    groups = defaultdict(lambda: [0, 0])
    for r in pages.values():
        g = groups[_host(r[6])]
        g[0] += 1
        g[1] += len(r[8] or "")
    return [(h, *v) for h, v in groups.items()]


def peek_pages(folder, id_contains="-0000-", n=1):
    cands = {}
    for r in records(folder):
        if r[4] and id_contains in r[4] and r[5] == "response" and r[6] and (r[8] or "").strip():
            cands.setdefault(r[4], []).append(r)
    out = []
    for k in sorted(cands)[:n]:
        r = min(cands[k], key=lambda r: (r[0], r[1]))
        out.append((k, r[8].strip()))
    return out


def pages(folder):
    """doc_id -> html of the first copy of each keyed record."""
    return {k: r[8] or "" for k, r in first_per_key(records(folder)).items()}


def flatten_breaks(folder):
    return [(k, re.sub(r"[\n\t]+", " ", h)) for k, h in pages(folder).items()]


def split_paragraphs(folder):
    out = []
    for k, h in pages(folder).items():
        pieces = [p for p in re.split(r"[\n\t]", h) if p != ""]
        out.extend((k, i, p) for i, p in enumerate(pieces))
    return out


def split_sentences(folder):
    out = []
    for k, h in pages(folder).items():
        text = re.sub(r"<[^>]*>", "", h)
        pieces = [p.strip() for p in re.split(r"(?<=[.!?])(?=\s)", text)]
        out.extend((k, i, p) for i, p in enumerate(p for p in pieces if p))
    return out


def tag_keywords(folder):
    labels = load(folder, "kb_labels")[["label", "entity_id"]].drop_duplicates()
    labels = [(r.label, r.entity_id) for r in labels.itertuples() if r.label != ""]
    out = []
    for k, h in pages(folder).items():
        for label, entity_id in labels:
            if label in h:
                out.append((k, label, entity_id))
    return out


def stream_daily_record_counts(folder):
    import datetime as dt

    groups = defaultdict(lambda: [0, set()])
    for r in records(folder):
        if r[4] and r[5] == "response":
            day = dt.date.fromisoformat(r[7][:10])
            groups[day][0] += 1
            groups[day][1].add(r[4])
    return [(d, n, len(s)) for d, (n, s) in groups.items()]


def stream_dedupe_records(folder):
    import datetime as dt

    out = {}
    for r in records(folder):
        if r[4] and r[4] not in out:
            out[r[4]] = (r[4], dt.datetime.strptime(r[7], "%Y-%m-%dT%H:%M:%SZ"), r[6])
    return list(out.values())


stream_accept_links = accept_links


def _kept_mentions(folder):
    m = load(folder, "mentions")
    out = []
    for r in m.itertuples():
        s = r.surface
        if r.ent_type in ("PERSON", "ORG", "GPE") and len(s.split(" ")) <= 4 and "  " not in s:
            out.append((r.doc_id, s, r.ent_type))
    return out


def _choice(surface, response):
    import json

    try:
        obj = json.loads(response)
    except ValueError:
        return ("error", None, None, None)
    hits = obj.get("hits", {}).get("hits") if isinstance(obj, dict) and isinstance(obj.get("hits"), dict) else None
    if not isinstance(hits, list):
        return ("error", None, None, None)
    if not hits:
        return ("no_candidate", None, None, None)

    def cand(h):
        src = h.get("_source") or {}
        score = h.get("_score")
        return (src.get("label"), src.get("resource"), None if score is None else float(score))

    cands = [cand(h) for h in hits]
    for label, eid, score in cands[:100]:
        if label is not None and label.lower() == surface.lower():
            return ("linked", label, eid, score)
    return ("linked", *cands[0])


def link_saved_responses(folder):
    """Rows for surfaces with one distinct saved response, and the (doc_id, surface, ent_type) of all rows."""
    r = load(folder, "search_responses")[["surface", "response"]].drop_duplicates()
    per_surface = r.groupby("surface")["response"].apply(list).to_dict()
    fixed, keys = [], []
    for doc_id, s, t in _kept_mentions(folder):
        keys.append((doc_id, s, t))
        responses = per_surface.get(s, [])
        if len(responses) == 0:
            fixed.append((doc_id, s, t, "error", None, None, None))
        elif len(responses) == 1:
            fixed.append((doc_id, s, t, *_choice(s, responses[0])))
    return fixed, keys, {s for s, v in per_surface.items() if len(v) > 1}


# ---------------------------------------------------------------- token rules


def _sentences(folder):
    t = load(folder, "parsed_tokens").drop_duplicates(["doc_id", "seg_id", "tok_id"])
    t = t.sort_values(["doc_id", "seg_id", "tok_id"])
    for key, g in t.groupby(["doc_id", "seg_id"], sort=False):
        yield key, list(g.itertuples())


def _join(tokens):
    return "".join(t.word + (" " if t.space_after and i < len(tokens) - 1 else "") for i, t in enumerate(tokens))


def extract_mentions(folder):
    import unicodedata

    labels = load(folder, "kb_labels")
    gaz = defaultdict(set)
    for r in labels.itertuples():
        if r.ent_type is not None:
            gaz[r.label].add(r.ent_type)
    out = []
    for (doc_id, seg_id), toks in _sentences(folder):
        cands = []
        for i in range(len(toks)):
            for n in range(1, 5):
                if i + n <= len(toks):
                    text = _join(toks[i : i + n])
                    for t in gaz.get(text, ()):
                        cands.append((toks[i].tok_id, n, t, i, text))
        cands.sort(key=lambda c: (c[0], -c[1], c[2]))
        covered, last_end = set(), -1
        for start, n, t, i, text in cands:
            if start > last_end:
                out.append((doc_id, int(seg_id), int(start), text, t))
                last_end = start + n - 1
                covered.update(range(i, i + n))
        run = []
        for i, tok in enumerate(toks + [None]):
            ok = tok is not None and i not in covered and tok.word[:1] and unicodedata.category(tok.word[0]) == "Lu"
            if ok and (not run or toks[run[-1]].tok_id + 1 == tok.tok_id):
                run.append(i)
                continue
            if run:
                out.append((doc_id, int(seg_id), int(toks[run[0]].tok_id), _join([toks[j] for j in run]), "NAME"))
            run = [i] if ok else []
    return out


def attach_heads(folder):
    out = []
    for (doc_id, seg_id), toks in _sentences(folder):
        n = len(toks)
        is_chunk = [t.pos in ("DT", "JJ", "CD") or t.pos.startswith("NN") for t in toks]
        is_verb = [t.pos.startswith("VB") for t in toks]
        head = [t.tok_id for t in toks]
        dep = ["ROOT"] * n
        chunk = [None] * n
        c, i = 0, 0
        while i < n:
            if not is_chunk[i]:
                i += 1
                continue
            j = i
            while j + 1 < n and is_chunk[j + 1]:
                j += 1
            for k in range(i, j + 1):
                chunk[k] = c
            for k in range(i, j):
                head[k], dep[k] = toks[j].tok_id, "compound"
            if j + 1 < n and is_verb[j + 1]:
                head[j], dep[j] = toks[j + 1].tok_id, "nsubj"
            elif i > 0 and is_verb[i - 1]:
                head[j], dep[j] = toks[i - 1].tok_id, "attr" if toks[i - 1].lemma == "be" else "dobj"
            elif i > 0 and toks[i - 1].pos == "IN":
                head[j], dep[j] = toks[i - 1].tok_id, "pobj"
            c += 1
            i = j + 1
        for k in range(n):
            if toks[k].pos == "IN":
                for m in range(k - 1, -1, -1):
                    last_of_chunk = is_chunk[m] and (m + 1 >= n or not is_chunk[m + 1])
                    if last_of_chunk or is_verb[m]:
                        head[k], dep[k] = toks[m].tok_id, "prep"
                        break
        for k in range(n):
            out.append((doc_id, int(seg_id), int(toks[k].tok_id), int(head[k]), dep[k], chunk[k]))
    return out

