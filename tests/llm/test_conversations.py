"""Conversation repair against a shortest-path search over all edits. The chat turns are made up for the test."""

import hashlib
import heapq
import random

import pytest

from crawlkb.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string, place string"
AFTER = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}


def _faults(turns):
    seen, found = set(), []
    for _, role, text in turns:
        end = (text or "").rstrip(" \t\n\v\f\r")[-1:]
        found.append("blank" if not end else "duplicate" if (role, text) in seen else "" if end in ".!?" else "truncated")
        seen.add((role, text))
    return found


def _cheapest(turns):
    """``(cost, edits, lines)`` by Dijkstra's search; equal costs come out in ASCII order of the edits."""
    faults, waiting, done = _faults(turns), [(0, "", 0, "", ())], set()
    while True:
        cost, edits, at, last, lines = heapq.heappop(waiting)
        if at == len(turns) and last in ("", "a"):
            return cost, edits, lines
        if (at, last) in done:
            continue
        done.add((at, last))
        step = lambda more, edit, to, role, line: heapq.heappush(waiting, (cost + more, edits + edit, to, AFTER[last, role], (*lines, line))) if (last, role) in AFTER else None
        for name in ("user", "assistant"):
            step(2, "I", at, name[0], f"{name}:")
        if at < len(turns):
            _, role, text = turns[at]
            heapq.heappush(waiting, (cost + 3, edits + "D", at + 1, last, lines))
            if faults[at] not in ("blank", "duplicate"):
                extra = faults[at] == "truncated"
                step(extra, "K", at + 1, (role or "")[:1], f"{role or ''}:{text}")
                for name in ("user", "assistant"):
                    step(2 + extra, "R", at + 1, name[0], f"{name}:{text}")


def _made_up(sizes, seed=11):
    r = random.Random(seed)
    roles, texts = ["user", "assistant", "user", "assistant", "system", "tool", None], ["Hello.", "Yes?", "No", " \n", "", None, "Fine!", "Tea. "]
    return [(conv, turn, r.choice(roles), r.choice(texts) if r.random() < 0.4 else f"Turn {r.random()}.") for conv, size in enumerate(sizes) for turn in range(size)]


@pytest.mark.parametrize("bits", [conversations.STRETCH_BITS, 2])
def test_repairs_are_the_cheapest(spark, monkeypatch, bits):
    monkeypatch.setattr(conversations, "STRETCH_BITS", bits)
    rows = _made_up([1, 2, 3, 5, 8, 13, 90] * 8)
    found = conversations.repair_report(spark.createDataFrame([(*row, "kept out") for row in rows], SCHEMA)).collect()
    assert len(found) == 56
    for row in found:
        turns = [tuple(r[1:]) for r in rows if r[0] == row.conv_id]
        cost, edits, lines = _cheapest(turns)
        faults, initials = _faults(turns), [(t[1] or "")[:1] for t in turns]
        assert (row.cost, row.audit) == (cost, edits)
        assert row.repaired_sha256 == hashlib.sha256("\n".join(lines).encode()).hexdigest()
        assert [row.blank, row.duplicate, row.truncated] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        assert row.illegal == sum(a + b not in conversations.LEGAL for a, b in zip(initials, initials[1:])) and row.gaps == 0


def test_missing_numbers_and_repeated_rows(spark):
    rows = [(7, None, "user", "A."), (7, 2, "assistant", "B."), (7, 5, "user", "C."), (7, 5, "user", "C."), (None, None, "user", "D."), (2**60 + 1, 1, "user", "")]
    turns = spark.createDataFrame([(*row, None) for row in rows], SCHEMA)
    found = {r.conv_id: r for r in conversations.repair_report(turns).collect()}
    assert (found[7].gaps, found[7].duplicate, found[7].audit, found[7].cost) == (2, 1, "KKKDI", 5)
    assert (found[None].gaps, found[None].audit) == (0, "KI")
    assert (found[2**60 + 1].audit, found[2**60 + 1].repaired_sha256) == ("D", hashlib.sha256(b"").hexdigest())


def test_no_conversations(spark):
    assert conversations.repair_report(spark.createDataFrame([], SCHEMA)).count() == 0
