"""Entity linking: mention filters, the BM25 label index, search, choice and acceptance.

The search server of a classic linker is replaced by joins: surfaces and labels
are split into terms, joined on the term, scored by summing integer BM25 term
weights, and ranked per surface with a window whose ``row_number <= k`` filter
Spark turns into a group limit applied before and after the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crawlkb.functions.literals import LINKED, NO_CANDIDATE, ERROR, decode_link_line
from crawlkb.functions.text import has_ascii_punctuation, is_ascii, lower_terms
from crawlkb.operators.joins import broadcast_if_small, work_partitions
from crawlkb.session import save_stage, ship_package

LINKABLE_TYPES = ("PERSON", "ORG", "GPE")
TOP_K = 100
MAX_WORDS = 4
MAX_PART_TERMS = 8  # sets and labels of more terms meet on pairs of terms, not on all subsets
CANDIDATES_PER_TASK = 1_000_000
SETS_PER_SLICE = 5_000

# BM25 parameters: term-frequency saturation and length normalisation.
BM25_K1 = 1.2
BM25_B = 0.75
BM25_K1_PLUS_1 = 2.2
WEIGHT_SCALE = 1_000_000

LINK_COLUMNS = ["file", "line_no", "doc_id", "surface", "status", "label", "entity_id", "score"]

HITS_SCHEMA = (
    "struct<hits: struct<hits: array<struct<_score: double, "
    "_source: struct<label: string, resource: string>>>>>"
)


# ---------------------------------------------------------------- mention filters


def filter_mention_types(mentions: DataFrame, types=LINKABLE_TYPES) -> DataFrame:
    """Keep mentions whose type is exactly one of ``types``; case matters."""
    return mentions.where(F.col("ent_type").isin(list(types)))


def mention_shape_ok(surface: str = "surface", max_words: int = MAX_WORDS):
    """At most ``max_words`` pieces when split at single spaces, and no double space."""
    s = F.col(surface)
    return (F.size(F.split(s, " ", -1)) <= max_words) & ~s.contains("  ")


def filter_mention_shape(mentions: DataFrame, max_words: int = MAX_WORDS) -> DataFrame:
    """Drop surfaces with too many space-separated pieces or a double space; no trimming."""
    return mentions.where(mention_shape_ok("surface", max_words))


def linkable_mentions(mentions: DataFrame, types=LINKABLE_TYPES, max_words: int = MAX_WORDS) -> DataFrame:
    return filter_mention_shape(filter_mention_types(mentions, types), max_words)


# ---------------------------------------------------------------- stage lines


def decode_links(lines: DataFrame) -> DataFrame:
    """Decode stage lines ``(file, line_no, line)`` to links plus a ``readable`` flag.

    Unreadable rows keep their ``file`` and ``line_no`` and have status
    ``unreadable``; ``readable_links`` and ``unreadable_lines`` split them.
    """
    ship_package(lines.sparkSession)
    d = decode_link_line("line")
    return lines.select("file", "line_no", "line", d.alias("d")).select(
        "file",
        "line_no",
        "line",
        "d.readable",
        "d.doc_id",
        "d.surface",
        "d.status",
        "d.label",
        "d.entity_id",
        "d.score",
    )


def readable_links(decoded: DataFrame) -> DataFrame:
    return decoded.where("readable").select(*LINK_COLUMNS)


def unreadable_lines(decoded: DataFrame) -> DataFrame:
    return decoded.where(~F.col("readable")).select("file", "line_no", "line")


def filter_resolved(links: DataFrame) -> DataFrame:
    """Drop ``no_candidate`` and ``error`` rows."""
    return links.where(F.col("status") == LINKED)


def surface_form_ok(surface: str = "surface"):
    """Non-empty, no ASCII punctuation, and not starting with a space or a decimal digit."""
    s = F.col(surface)
    return (s != "") & ~has_ascii_punctuation(s) & ~s.rlike(r"^[ \p{Nd}]")


def filter_surface_form(links: DataFrame) -> DataFrame:
    return links.where(surface_form_ok())


def filter_ascii(df: DataFrame, cols=("surface",)) -> DataFrame:
    """Keep rows whose columns hold only U+0000 to U+007F (the 'English' test)."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & is_ascii(c)
    return df.where(cond)


def label_contains_surface(surface: str = "surface", label: str = "label"):
    """The lower-cased surface is a substring of the lower-cased label."""
    return F.lower(F.col(label)).contains(F.lower(F.col(surface)))


def filter_label_contains(links: DataFrame) -> DataFrame:
    return links.where(label_contains_surface())


def accept_links(links: DataFrame) -> DataFrame:
    """The acceptance rules in order: resolved, surface form, ASCII, containment.

    A rejected link does not fall back to another candidate; the surface, not the
    label, is returned.
    """
    accepted = filter_label_contains(filter_ascii(filter_surface_form(filter_resolved(links))))
    return accepted.select("doc_id", "surface", "entity_id")


def rejection_reason():
    """The first acceptance rule a linked row fails, or ``accepted``."""
    s = F.col("surface")
    return (
        F.when(s == "", "empty")
        .when(has_ascii_punctuation(s), "punctuation")
        .when(s.startswith(" "), "leading_space")
        .when(s.rlike(r"^\p{Nd}"), "leading_digit")
        .when(~label_contains_surface(), "containment")
        .when(~is_ascii(s), "non_ascii")
        .otherwise("accepted")
    )


# ---------------------------------------------------------------- label index and search


def label_documents(labels: DataFrame) -> DataFrame:
    """Search documents: the distinct ``(label, entity_id)`` pairs."""
    return labels.select("label", "entity_id").distinct()


def build_label_index(labels: DataFrame) -> DataFrame:
    """Term index ``(term, label, entity_id, weight long)`` with integer BM25 weights.

    ``weight = round(1e6 * idf * tf * (k1 + 1) / (tf + k1 * (1 - b + b * len / avg_len)))``
    with ``idf = ln(1 + (N - df + 0.5) / (df + 0.5))``. The corpus size and mean
    length are one aggregate row; document frequencies are a term-keyed
    aggregate joined back, so a frequent term is pre-combined before it shuffles.
    """
    docs = label_documents(labels).withColumn("terms", lower_terms("label"))
    totals = docs.agg(F.count(F.lit(1)).alias("n"), F.avg(F.size("terms")).alias("avg_len")).first()
    n_docs, avg_len = float(totals["n"]), float(totals["avg_len"] or 0.0)
    postings = (
        docs.select("label", "entity_id", F.size("terms").alias("len"), F.explode("terms").alias("term"))
        .groupBy("term", "label", "entity_id", "len")
        .agg(F.count(F.lit(1)).alias("tf"))
    )
    dfs = postings.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    idf = F.log(F.lit(1.0) + (F.lit(n_docs) - F.col("df") + F.lit(0.5)) / (F.col("df") + F.lit(0.5)))
    tf = F.col("tf").cast("double")
    norm = F.lit(BM25_K1) * (F.lit(1.0 - BM25_B) + F.lit(BM25_B) * F.col("len") / F.lit(avg_len))
    weight = F.round(F.lit(float(WEIGHT_SCALE)) * idf * tf * F.lit(BM25_K1_PLUS_1) / (tf + norm)).cast("long")
    return postings.join(dfs, "term").select("term", "label", "entity_id", weight.alias("weight"))


def surface_sets(surfaces: DataFrame) -> DataFrame:
    """``(surface, terms)``: each distinct surface with its distinct terms, sorted and joined by spaces.

    Surfaces of the same terms have the same candidates, so these are searched once.
    """
    terms = F.array_join(F.array_sort(F.array_distinct(lower_terms("surface"))), " ")
    return surfaces.select("surface").distinct().withColumn("terms", terms)


def scored_candidates(sets: DataFrame, index: DataFrame) -> DataFrame:
    """``(terms, label, entity_id, total_weight)``: every label document that shares a term with a set.

    Sets are few bytes but each fans out to many candidates, so they are spread over
    ``work_partitions`` tasks. With an index of checked small size broadcast to these,
    the sum and the ranking after it run where the sets already are; a larger index is
    joined on the term by a shuffle.
    """
    single = sets.select("terms", F.explode(F.split("terms", " ")).alias("term"))
    return (
        single.repartition(work_partitions(sets.sparkSession), "terms")
        .join(broadcast_if_small(index), "term")
        .groupBy("terms", "label", "entity_id")
        .agg(F.sum("weight").alias("total_weight"))
    )


def rank_candidates(scored: DataFrame, k: int = TOP_K) -> DataFrame:
    """Rank per set of terms by score desc, entity_id, label; keep ranks ``1..k``."""
    w = Window.partitionBy("terms").orderBy(F.desc("total_weight"), "entity_id", "label")
    return scored.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def held_terms(sets: DataFrame, index: DataFrame) -> DataFrame:
    """``(label, entity_id, held)``: each label document with those of its terms that any set has, sorted, and their weights."""
    wanted = sets.select(F.explode(F.split("terms", " ")).alias("term")).distinct()
    held = F.array_sort(F.collect_list(F.struct("term", "weight"))).alias("held")
    return index.join(wanted, "term", "left_semi").groupBy("label", "entity_id").agg(held)


def _parts(held):
    """``(part, weight)`` for every non-empty subset of at most ``MAX_PART_TERMS`` weighted terms, or for the single terms of more."""
    single = F.transform(held, lambda t: F.struct(t["term"].alias("part"), t["weight"].alias("weight")))

    def extend(parts, t):
        wider = F.transform(parts, lambda p: F.struct(F.concat(p["part"], F.lit(" "), t["part"]).alias("part"), (p["weight"] + t["weight"]).alias("weight")))
        return F.concat(parts, F.array(t), wider)

    every = F.aggregate(single, F.filter(single, lambda t: F.lit(False)), extend)
    return F.when(F.size(held) <= MAX_PART_TERMS, every).otherwise(single)


def set_parts(sets: DataFrame) -> DataFrame:
    """The sets with one row per ``part``, the same subsets of their terms as documents are kept by."""
    terms = F.transform(F.split("terms", " "), lambda t: F.struct(t.alias("term"), F.lit(0).cast("long").alias("weight")))
    return sets.withColumn("part", F.explode(_parts(terms)["part"]))


def best_of_parts(docs: DataFrame, k: int = TOP_K) -> DataFrame:
    """``(part, label, entity_id, weight, at)``: the ``k`` best label documents that hold all terms of a part, in the order of candidates."""
    w = Window.partitionBy("part").orderBy(F.desc("weight"), "entity_id", "label")
    parts = docs.select("label", "entity_id", F.explode(_parts(F.col("held"))).alias("p")).select("p.part", "label", "entity_id", "p.weight")
    return parts.withColumn("at", F.row_number().over(w)).where(F.col("at") <= k)


def _pairs(terms):
    """All pairs of a sorted array's entries, the smaller first."""
    return F.flatten(F.transform(terms, lambda a: F.transform(F.filter(terms, lambda b: b > a), lambda b: F.struct(a.alias("a"), b.alias("b")))))


def sharing_two_terms(sets: DataFrame, docs: DataFrame) -> DataFrame:
    """The sets with ``(label, entity_id, total_weight, n_shared)`` of the label documents that share at least two terms with them.

    Sets and documents meet on pairs of terms, which are far rarer than terms. A
    document that shares more than two is taken once, by the first two.
    """
    parts = F.split("terms", " ")
    asked = sets.withColumns({"asked": parts, "pair": F.explode(_pairs(parts))})
    docs = docs.select("label", "entity_id", "held", F.explode(_pairs(F.col("held.term"))).alias("pair"))
    shared = F.filter("held", lambda found: F.array_contains("asked", found["term"]))
    met = docs.join(asked, "pair").withColumn("shared", shared)
    once = met.where((F.col("shared")[0]["term"] == F.col("pair.a")) & (F.col("shared")[1]["term"] == F.col("pair.b")))
    total = F.aggregate("shared", F.lit(0).cast("long"), lambda sum_, found: sum_ + found["weight"])
    return once.select(*sets.columns, "label", "entity_id", total.alias("total_weight"), F.size("shared").alias("n_shared"))


def sharing_beyond_parts(sets: DataFrame, docs: DataFrame) -> DataFrame:
    """``sharing_two_terms`` for the sets and documents of so many terms that only their single terms are parts."""
    several, many = sets.where(F.col("terms").contains(" ")), F.size("held") > MAX_PART_TERMS
    long_sets = several.where(F.size(F.split("terms", " ")) > MAX_PART_TERMS)
    return sharing_two_terms(several, docs.where(many)).unionByName(sharing_two_terms(long_sets, docs.where(~many)))


def count_candidates(sets: DataFrame, index: DataFrame) -> DataFrame:
    """``(terms, n_candidates)``: how many label documents share a term with each set, without forming the pairs.

    The documents that hold all terms of a part are counted once per part. Their
    counts add up to the candidates by inclusion and exclusion: those of one term, less
    those of two, and so on.
    """
    docs = save_stage(held_terms(sets, index), "held_terms")
    sizes = docs.select(F.explode(_parts(F.col("held"))["part"]).alias("part")).groupBy("part").agg(F.count(F.lit(1)).alias("n"))
    even = F.size(F.split("part", " ")) % 2 == 0
    counted = set_parts(sets).join(sizes, "part").select("terms", F.when(even, -F.col("n")).otherwise(F.col("n")).alias("n"))
    again = sharing_beyond_parts(sets, docs).select("terms", (1 - F.col("n_shared")).cast("long").alias("n"))
    return counted.unionByName(again).groupBy("terms").agg(F.sum("n").alias("n_candidates"))


def likely_candidates(sets: DataFrame, index: DataFrame, k: int = TOP_K) -> DataFrame:
    """``(terms, label, entity_id, total_weight)`` with every set's ``k`` best candidates among few others.

    A document can be among a set's ``k`` best only if it is among the ``k`` best of
    the terms that they share: all that precede it there also precede it for the set,
    as further terms only add weight. So each set takes at most ``k`` documents per
    part of its terms, however many labels have common words.
    """
    return _likely(sets.withColumn("floor", F.lit(0).cast("long")), held_terms(sets, index), k, work_partitions(sets.sparkSession))


def _sliced(rows: DataFrame, hot: DataFrame, slices) -> DataFrame:
    """``rows`` with the ``slice`` of their part that ``slices`` takes from the number of its slices, 1 for most parts."""
    n = F.coalesce("n_slices", F.lit(1))
    return rows.join(F.broadcast(hot), "part", "left").withColumn("slice", slices(n)).drop("n_slices")


def with_best(asked: DataFrame, best: DataFrame) -> DataFrame:
    """The sets of ``set_parts`` with the best documents of their parts.

    A word that very many sets hold would bring all their candidates into one task, so its
    sets are dealt over slices and its documents, ``k`` at most, go to each.
    """
    hot = asked.groupBy("part").agg(F.ceil(F.count(F.lit(1)) / SETS_PER_SLICE).cast("int").alias("n_slices")).where("n_slices > 1")
    dealt = _sliced(asked, hot, lambda n: F.pmod(F.hash("terms"), n))
    copied = _sliced(best, hot, lambda n: F.explode(F.sequence(F.lit(0), n - 1)))
    return dealt.join(copied, ["part", "slice"])


def _likely(sets: DataFrame, docs: DataFrame, k: int, tasks: int) -> DataFrame:
    """``likely_candidates`` of at least the weight ``floor``, and the best of each part."""
    best = with_best(set_parts(sets), best_of_parts(docs, k)).where((F.col("at") == 1) | (F.col("weight") >= F.col("floor")))
    met = best.select("terms", "label", "entity_id", F.col("weight").alias("total_weight"))
    both = met.unionByName(sharing_beyond_parts(sets, docs).select(*met.columns))
    # the maximum and the ranking after it share one exchange
    return both.repartition(tasks, "terms").groupBy("terms", "label", "entity_id").agg(F.max("total_weight").alias("total_weight"))


def matching_floor(named: DataFrame, docs: DataFrame, match: str) -> DataFrame:
    """``(terms, floor)``: the least weight of a label that matches a surface of the set, NULL if none does."""
    if match == "none":
        return named.select("terms", F.lit(None).cast("long").alias("floor")).distinct()
    key = F.lower if match == "ignore_case" else F.col
    total = F.aggregate("held", F.lit(0).cast("long"), lambda sum_, t: sum_ + t["weight"])
    names = docs.groupBy(key("label").alias("name")).agg(F.min(total).alias("floor"))
    return named.withColumn("name", key("surface")).join(names, "name", "left").groupBy("terms").agg(F.min("floor").alias("floor"))


def search_candidates(surfaces: DataFrame, index: DataFrame, k: int = TOP_K, match: str | None = None) -> DataFrame:
    """Top-``k`` label candidates per distinct surface: ``(surface, rank, label, entity_id, score)``.

    With ``match``, as ``choose_link`` takes it, candidates that come after all
    matching ones are left out, but for the first. The choice among the rest is the
    same, and few rows per surface move instead of ``k``.
    """
    named = save_stage(surface_sets(surfaces), "surface_sets")
    sets = named.select("terms").distinct()
    docs = save_stage(held_terms(sets, index), "held_terms")
    asked = sets.withColumn("floor", F.lit(0).cast("long")) if match is None else matching_floor(named, docs, match)
    # sets fan out, so tasks grow in number with the sets
    tasks = max(work_partitions(named.sparkSession), named.count() * (k if match is None else 1) // CANDIDATES_PER_TASK)
    likely = _likely(asked, docs, k, tasks)
    score = (F.col("total_weight") / F.lit(float(WEIGHT_SCALE))).alias("score")
    return named.join(rank_candidates(likely, k), "terms").select("surface", "rank", "label", "entity_id", score)


def _is_match(match: str):
    if match == "ignore_case":
        return F.lower(F.col("label")) == F.lower(F.col("surface"))
    if match == "exact":
        return F.col("label") == F.col("surface")
    if match == "none":
        return F.lit(False)
    raise ValueError(f"match must be 'ignore_case', 'exact' or 'none', not {match!r}")


def choose_link(candidates: DataFrame, match: str = "ignore_case", k: int = TOP_K) -> DataFrame:
    """One candidate per surface: the best-ranked match within the top ``k``, else rank 1.

    Each task first reduces a surface's candidates to one, so only choices move.
    """
    m = F.coalesce(_is_match(match), F.lit(False))
    order = F.struct(F.when(m & (F.col("rank") <= k), 0).otherwise(1), F.col("rank"))
    rest = [c for c in candidates.columns if c != "surface"]
    return candidates.groupBy("surface").agg(F.min_by(F.struct(*rest), order).alias("c")).select("surface", "c.*")


def attach_links(mentions: DataFrame, chosen: DataFrame) -> DataFrame:
    """Exactly one link row per mention row: ``linked`` with the choice, else ``no_candidate``."""
    c = chosen.select(
        "surface", F.col("label").alias("_label"), F.col("entity_id").alias("_eid"), F.col("score").alias("_score")
    )
    joined = mentions.join(c, "surface", "left")
    linked = F.col("_eid").isNotNull() | F.col("_label").isNotNull()
    return joined.select(
        "doc_id",
        "surface",
        "ent_type",
        F.when(linked, F.lit(LINKED)).otherwise(F.lit(NO_CANDIDATE)).alias("status"),
        F.col("_label").alias("label"),
        F.col("_eid").alias("entity_id"),
        F.col("_score").alias("score"),
    )


def link_mentions(mentions: DataFrame, index: DataFrame, k: int = TOP_K, match: str = "ignore_case") -> DataFrame:
    """Search each distinct kept surface once, choose, and attach to every mention row."""
    kept = linkable_mentions(mentions)
    chosen = choose_link(search_candidates(kept, index, k, match), match, k)
    return attach_links(kept, chosen)


# ---------------------------------------------------------------- saved search responses


def parse_hits(response: str = "response"):
    """The ``hits.hits`` array of a JSON response; NULL when not valid JSON or absent."""
    return F.from_json(F.col(response), HITS_SCHEMA)["hits"]["hits"]


def ranked_hits(response: str = "response"):
    """Hits as ``struct(rank, label, entity_id, score)`` in response order, rank 1 first."""
    return F.transform(
        parse_hits(response),
        lambda h, i: F.struct(
            (i + 1).cast("int").alias("rank"),
            h["_source"]["label"].alias("label"),
            h["_source"]["resource"].alias("entity_id"),
            h["_score"].alias("score"),
        ),
    )


def flatten_search_hits(responses: DataFrame) -> DataFrame:
    """One row per hit: ``(surface, rank, label, entity_id, score)``; repeats stay."""
    return responses.select("surface", F.explode(ranked_hits()).alias("h")).select(
        "surface", "h.rank", "h.label", "h.entity_id", "h.score"
    )


def choose_from_response(responses: DataFrame, match: str = "ignore_case", k: int = TOP_K) -> DataFrame:
    """The link choice for each response row, done inside the row with array functions.

    ``error`` when the response is not usable, ``no_candidate`` for no hits, else
    ``linked`` with the first top-``k`` label matching the surface, else rank 1.
    """
    hits = ranked_hits()
    first = F.get(hits, 0)
    if match == "none":
        pick = first
    else:
        surface = F.col("surface")

        def matches(h):
            if match == "ignore_case":
                return F.lower(h["label"]) == F.lower(surface)
            if match == "exact":
                return h["label"] == surface
            raise ValueError(f"match must be 'ignore_case', 'exact' or 'none', not {match!r}")

        pick = F.coalesce(F.get(F.filter(F.slice(hits, 1, k), matches), 0), first)
    status = F.when(hits.isNull(), F.lit(ERROR)).when(F.size(hits) == 0, F.lit(NO_CANDIDATE)).otherwise(F.lit(LINKED))
    return responses.select("surface", "response", status.alias("status"), pick.alias("c")).select(
        "surface",
        "response",
        "status",
        F.col("c.rank").alias("rank"),
        F.col("c.label").alias("label"),
        F.col("c.entity_id").alias("entity_id"),
        F.col("c.score").alias("score"),
    )


def candidate_profiles(responses: DataFrame) -> DataFrame:
    """Per ``(surface, entity_id)``: hits, distinct labels, best rank and top score."""
    return (
        flatten_search_hits(responses.select("surface", "response").distinct())
        .where(F.col("entity_id").isNotNull())
        .groupBy("surface", "entity_id")
        .agg(
            F.count(F.lit(1)).alias("n_hits"),
            F.array_sort(F.collect_set("label")).alias("labels"),
            F.min("rank").alias("best_rank"),
            F.max("score").alias("max_score"),
        )
    )


def link_with_responses(mentions: DataFrame, responses: DataFrame, k: int = TOP_K) -> DataFrame:
    """Link kept mentions with saved responses; a surface without one is an ``error``.

    Each surface keeps one choice (a usable response first), then a left join on
    the surface attaches it to every mention row.
    """
    chosen = choose_from_response(responses.select("surface", "response").distinct(), "ignore_case", k)
    pref = F.struct(
        (F.col("status") == ERROR).alias("is_error"),
        F.col("response"),
    )
    one = chosen.groupBy("surface").agg(
        F.min_by(F.struct("status", "label", "entity_id", "score"), pref).alias("c")
    )
    kept = linkable_mentions(mentions)
    joined = kept.join(one, "surface", "left")
    return joined.select(
        "doc_id",
        "surface",
        "ent_type",
        F.coalesce(F.col("c.status"), F.lit(ERROR)).alias("status"),
        F.col("c.label").alias("label"),
        F.col("c.entity_id").alias("entity_id"),
        F.col("c.score").alias("score"),
    )
