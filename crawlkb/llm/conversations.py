"""Repair the structure of conversations at least cost.

A sound conversation is an optional system turn, then pairs of a user and an
assistant turn. Each turn can be kept, given to the other side, or deleted, and
empty turns can be inserted. The cheapest edits come from weighted interval
parsing: a cell holds, for a span of turns and each kind of turn sequence that the
span can be made into, the least cost and the edits that reach it, and cells of
longer spans are combined from those of shorter ones.

A kind is named by the initials of its first and last turn (``ua``: user to
assistant), which alone decide what may follow. So any two neighbouring spans
combine, also those of a long conversation that different tasks have parsed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlkb.session import shared_dir, ship_package

REROLE, DELETE, INSERT, CUT_SHORT = 2, 3, 2, 1  # costs; the last is for each truncated turn that stays
STRETCH_BITS = 10  # turns, and then cells, that one row brings together: 1,024
CHART = 8  # spans that one chart covers

LEGAL = ("su", "ua", "au")
KINDS = ("", "uu", "ua", "au", "aa", "ss", "su", "sa")
SOUND = ("", "ua", "sa")  # what a whole conversation may be
# The grammar, two parts to a rule: (left kind, right kind, kind of both together).
RULES = [(x, y, (x or y)[:1] + (y or x)[-1:]) for x in KINDS for y in KINDS if not x or not y or x[1] + y[0] in LEGAL]

Cell = dict[str, tuple[int, str]]


def _combine(left: Cell, right: Cell, into: Cell) -> Cell:
    """Add to a cell what two neighbouring cells give together; of equal costs the least edits in ASCII stay."""
    for x, y, kind in RULES:
        if x in left and y in right:
            (cost, edits), (more, rest) = left[x], right[y]
            if kind not in into or (cost + more, edits + rest) < into[kind]:
                into[kind] = (cost + more, edits + rest)
    return into


def _with_insertions(cell: Cell) -> Cell:
    """The cell once any number of turns may be inserted before and after its span."""
    inserted: Cell = {"uu": (INSERT, "I"), "aa": (INSERT, "I")}
    while True:
        wider = _combine(cell, inserted, _combine(inserted, cell, dict(cell)))
        if wider == cell:
            return cell
        cell = wider


@lru_cache(maxsize=None)  # one entry for each of the 12 codes
def turn_cell(code: str) -> Cell:
    """What one turn can become. A code is the role's initial (``x`` if unknown), in capitals if truncated, or a digit if it must go."""
    cell: Cell = {"": (DELETE, "D")}
    if not code.isdigit():
        extra = CUT_SHORT * code.isupper()
        cell |= {"uu": (REROLE + extra, "R"), "aa": (REROLE + extra, "R")}
        if code.lower() != "x":
            cell[code.lower() * 2] = (extra, "K")
    return _with_insertions(cell)


def parse(cells: list[Cell]) -> Cell:
    """The cell of a whole sequence of neighbouring spans, from a chart filled by rising span length.

    Sequences beyond a chart's size are parsed in groups first, as any cut gives the same result.
    """
    while len(cells) > CHART:
        cells = [parse(cells[at : at + CHART]) for at in range(0, len(cells), CHART)]
    chart = {(i, i + 1): cell for i, cell in enumerate(cells)}
    for length in range(2, len(cells) + 1):
        for start in range(len(cells) - length + 1):
            end, cell = start + length, {}
            for middle in range(start + 1, end):
                _combine(chart[start, middle], chart[middle, end], cell)
            chart[start, end] = cell
    return chart[0, len(cells)]


@lru_cache(maxsize=20_000)
def _parse_codes(codes: str) -> Cell:
    return parse([turn_cell(code) for code in codes])


def parse_codes(codes: str) -> Cell:
    """The cell of a stretch of turns, given by their codes; short stretches are remembered."""
    return parse([_parse_codes(codes[at : at + CHART]) for at in range(0, len(codes), CHART)])


_INITIAL = {**{c: c for c in "suax"}, **{c.upper(): c for c in "suax"}, **dict(zip("1234", "suax"))}
CELL = "struct<first: string, last: string, illegal: long, kinds: array<struct<kind: string, cost: long, edits: string>>>"


EDITS = "array<struct<edit: string, turn: int, role: string>>"


def _summary(cell: Cell, first: str, last: str, illegal: int) -> dict:
    return {"first": first, "last": last, "illegal": illegal, "kinds": [{"kind": kind, "cost": cost, "edits": edits} for kind, (cost, edits) in cell.items()]}


def _stretch_cells(stretches: pd.Series) -> pd.DataFrame:
    """The cell of each stretch of turns and the number of illegal neighbours in it."""
    found = []
    for codes in stretches:
        roles = [_INITIAL[code] for code in codes]
        illegal = sum(a + b not in LEGAL for a, b in zip(roles, roles[1:]))
        found.append(_summary(parse_codes(codes), roles[0], roles[-1], illegal))
    return pd.DataFrame(found)


def _joined_cells(groups: pd.Series) -> pd.DataFrame:
    """The cell of each group of neighbouring cells."""
    joined = []
    for group in groups:
        cells = [{found["kind"]: (found["cost"], found["edits"]) for found in part["kinds"]} for part in group]
        between = sum(a["last"] + b["first"] not in LEGAL for a, b in zip(group, group[1:]))
        joined.append(_summary(parse(cells), group[0]["first"], group[-1]["last"], between + sum(part["illegal"] for part in group)))
    return pd.DataFrame(joined)


def ordered_turns(turns: DataFrame) -> DataFrame:
    """``(conv_id, turn, role, text, place, code)``: all turns, numbered through in the order of conversations and turns.

    Turns without a number come first, and turns of one number in order of role and
    text. The rows are sorted by ranges and saved, so no task holds a conversation.
    ``code`` says what is wrong with a turn (see ``turn_cell``): it is blank, repeats
    an earlier one of the conversation, or does not end in ``.``, ``!`` or ``?``.
    """
    shared_dir(turns.sparkSession)
    order = ["conv_id", "turn", "role", "text"]
    saved = turns.select(order).repartitionByRange(*order).sortWithinPartitions(*order)
    saved = saved.withColumns({"part": F.spark_partition_id(), "at": F.monotonically_increasing_id()}).checkpoint()
    sizes = saved.groupBy("part").agg(F.count(F.lit(1)).alias("n"), F.min("at").alias("from")).orderBy("part").collect()
    starts, before = [], 0
    for row in sizes:  # one row for each partition
        starts.append((row.part, before - row["from"]))
        before += row.n
    starts = F.broadcast(turns.sparkSession.createDataFrame(starts, "part int, shift long"))
    placed = saved.join(starts, "part").withColumn("place", F.col("at") + F.col("shift")).drop("part", "at", "shift")

    end = F.substring(F.rtrim(F.coalesce("text", F.lit("")), F.lit(" \t\n\v\f\r")), -1, 1)
    same = [F.coalesce("conv_id", F.lit(0)).alias("c"), F.col("conv_id").isNull().alias("n"), F.sha2(F.to_json(F.struct("role", "text")), 256).alias("said")]
    placed = placed.withColumn("end", end).select("*", *same)
    repeated = placed.where("end != ''").groupBy("c", "n", "said").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("times")).where("times > 1")
    found = placed.join(repeated.drop("times"), ["c", "n", "said"], "left")
    kind = F.when(F.substring("role", 1, 1).isin("s", "u", "a"), F.substring("role", 1, 1)).otherwise("x")
    fault = F.when(F.col("end") == "", "blank").when(F.col("place") > F.col("first"), "duplicate").when(~F.col("end").isin(".", "!", "?"), "truncated")
    gone = F.translate(kind, "suax", "1234")
    code = F.when(fault.isin("blank", "duplicate"), gone).when(fault == "truncated", F.upper(kind)).otherwise(kind)
    return found.select(*order, "place", fault.alias("fault"), code.alias("code")).checkpoint()


def _together(rows: DataFrame, value: str, level: int) -> DataFrame:
    """``(conv_id, place, values)``: the values of up to 1,024 neighbours of one conversation, in order."""
    group = F.shiftright("place", STRETCH_BITS * level).alias("stretch")
    held = rows.groupBy("conv_id", group).agg(F.array_sort(F.collect_list(F.struct("place", value))).alias("held"))
    return held.select("conv_id", F.col("held")[0]["place"].alias("place"), F.col(f"held.{value}").alias("values"))


def cheapest_edits(ordered: DataFrame) -> DataFrame:
    """``(conv_id, place, illegal, cost, edits)`` for each conversation of ``ordered_turns``.

    ``place`` is that of its first turn, ``illegal`` the number of neighbours whose
    roles may not follow each other. ``edits`` has a letter for each edit in order:
    K(eep), R(erole), D(elete), I(nsert).
    """
    ship_package(ordered.sparkSession)
    last = ordered.agg(F.max("place")).first()[0] or 0
    cells = _together(ordered, "code", 1).select("conv_id", "place", F.pandas_udf(_stretch_cells, CELL)(F.array_join("values", "")).alias("cell"))
    level = 1
    while last >> (STRETCH_BITS * level):
        level += 1
        cells = _together(cells, "cell", level).select("conv_id", "place", F.pandas_udf(_joined_cells, CELL)("values").alias("cell"))
    sound = F.filter("cell.kinds", lambda found: found["kind"].isin(*SOUND))
    best = F.array_min(F.transform(sound, lambda found: F.struct(found["cost"].alias("cost"), found["edits"].alias("edits"))))
    return cells.select("conv_id", "place", "cell.illegal", best.alias("best")).select("conv_id", "place", "illegal", "best.*")


def _lasting_edits(edits: pd.Series) -> pd.Series:
    """Each edit but deletions, with the turn that it is about (from 0, none if inserted) and the role that it gives."""
    found = []
    for letters in edits:
        stay, turn, listed = len(letters) - letters.count("D"), 0, []
        for letter in letters:
            if letter != "D":
                role = ("user", "assistant")[(len(listed) - stay % 2) % 2] if letter in "RI" else None
                listed.append({"edit": letter, "turn": None if letter == "I" else turn, "role": role})
            turn += letter != "I"
        found.append(listed)
    return pd.Series(found, dtype="object")


def repaired_turns(ordered: DataFrame, edits: DataFrame) -> DataFrame:
    """``(conv_id, position, edit, role, text)``: the turns of each repaired conversation, inserted ones with empty text."""
    listed = edits.select("conv_id", "place", F.posexplode(F.pandas_udf(_lasting_edits, EDITS)("edits")).alias("position", "e"))
    listed = listed.select("conv_id", "position", "e.edit", F.col("e.role").alias("new"), (F.col("place") + F.col("e.turn")).alias("place"))
    found = listed.join(ordered.select("place", "role", "text"), "place", "left")
    text = F.when(F.col("edit") == "I", "").otherwise(F.col("text"))
    return found.select("conv_id", "position", "edit", F.coalesce("new", "role").alias("role"), text.alias("text"))


def _digests(turns: DataFrame) -> DataFrame:
    """``(conv_id, repaired_sha256)`` of each conversation's ``role:text`` lines, read in order a batch at a time."""

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        at, state, done = None, None, []
        for batch in batches:
            for conv_id, line in zip(batch["conv_id"], batch["line"]):
                if state is None or conv_id != at:
                    done += [(at, state.hexdigest())] if state else []
                    at, state = conv_id, hashlib.sha256(line.encode())
                else:
                    state.update(b"\n" + line.encode())
            yield pd.DataFrame(done, columns=["conv_id", "repaired_sha256"])
            done = []
        if state:
            yield pd.DataFrame([(at, state.hexdigest())], columns=["conv_id", "repaired_sha256"])

    line = F.concat(F.coalesce("role", F.lit("")), F.lit(":"), F.coalesce("text", F.lit("")))
    lines = turns.select(F.col("conv_id").cast("string"), "position", line.alias("line"))
    lines = lines.repartition("conv_id").sortWithinPartitions("conv_id", "position").select("conv_id", "line")
    return lines.mapInPandas(digest, "conv_id string, repaired_sha256 string")


def repair_report(turns: DataFrame) -> DataFrame:
    """What is wrong with each conversation of ``(conv_id, turn, role, text)`` rows, and its cheapest repair.

    One row per ``conv_id``, a null one included: missing turn numbers (``gaps``),
    the turns that are blank, duplicate or truncated, counting each for its first
    fault, neighbours of illegal roles, the cost and the edits of the repair
    (``audit``) and a digest of the repaired turns. A null role or text counts as
    empty. Other columns are not read.
    """
    ordered = ordered_turns(turns)
    edits = cheapest_edits(ordered).checkpoint()
    span = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    faults = [F.count_if(F.col("fault") == fault).alias(fault) for fault in ("blank", "duplicate", "truncated")]
    counts = ordered.groupBy("conv_id").agg(F.coalesce(span, F.lit(0)).cast("long").alias("gaps"), *faults)
    digests = _digests(repaired_turns(ordered, edits)).withColumn("conv_id", F.col("conv_id").cast(ordered.schema["conv_id"].dataType))
    same = lambda a, b: F.col(f"{a}.conv_id").eqNullSafe(F.col(f"{b}.conv_id"))
    found = counts.alias("c").join(edits.alias("e"), same("c", "e")).join(digests.alias("d"), same("c", "d"), "left")
    digest = F.coalesce("repaired_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256")
    return found.select("c.*", "illegal", "cost", F.col("edits").alias("audit"), digest)
