"""Knowledge-base structure: ambiguous labels, entity clusters and keyword tagging."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlkb.functions.text import ALNUM
from crawlkb.operators.graph import connected_components
from crawlkb.operators.joins import broadcast_if_small
from crawlkb.session import save_stage


def ambiguous_labels(labels: DataFrame) -> DataFrame:
    """Labels (exact strings) naming two or more entities, with the sorted ids."""
    return (
        labels.select("label", "entity_id")
        .distinct()
        .groupBy("label")
        .agg(F.count(F.lit(1)).alias("n_entities"), F.array_sort(F.collect_list("entity_id")).alias("entity_ids"))
        .where(F.col("n_entities") >= 2)
    )


def label_entity_components(labels: DataFrame) -> DataFrame:
    """Connected components of the label-entity graph, named by their smallest entity id.

    Entities that share a label are linked to the label's smallest entity, so a
    label of many entities adds one link for each, and the star steps of
    ``connected_components`` run until nothing moves, however long a chain is.
    """
    named = labels.select("label", "entity_id").where(F.col("entity_id").isNotNull()).distinct()
    first = named.groupBy("label").agg(F.min("entity_id").alias("first"))
    found = connected_components(named.join(first, "label").select("entity_id", "first"))
    comp = (
        named.select("entity_id")
        .distinct()
        .join(found.withColumnRenamed("node", "entity_id"), "entity_id", "left")
        .select("entity_id", F.coalesce("component", "entity_id").alias("component"))
    )
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return comp.join(sizes, "component").select("entity_id", "component", "component_size")


# A piece of text: a whole run of letters and digits, or any other single character.
PIECE = rf"({ALNUM}++|[^\p{{L}}\p{{Nd}}])"
WORD = rf"({ALNUM}++)"
GRAMS = (1, 2, 4, 8)  # lengths of the strings by which pieces of labels and pages meet


def _pieces(c: str):
    return F.explode(F.array_distinct(F.regexp_extract_all(F.col(c), F.lit(PIECE), 1)))


def keyword_anchors(labels: DataFrame) -> DataFrame:
    """``(label, anchor)``: the piece of each label that fewest labels share, words before other characters."""
    parts = labels.where(F.col("label") != "").select("label").distinct().select("label", _pieces("label").alias("piece"))
    shared = parts.groupBy("piece").agg(F.count(F.lit(1)).alias("n"))
    order = F.struct(~F.col("piece").rlike(ALNUM), "n", -F.length("piece"), "piece")
    return parts.join(shared, "piece").groupBy("label").agg(F.min_by("piece", order).alias("anchor"))


def _words(c: str):
    return F.regexp_extract_all(F.col(c), F.lit(WORD), 1)


def _neighbours(words: str):
    """One row for each distinct two words that follow each other in an array, joined by a space."""
    n = F.greatest(F.size(words) - 1, F.lit(0))
    pairs = F.zip_with(F.slice(words, F.lit(1), n), F.slice(words, F.lit(2), n), lambda a, b: F.concat(a, F.lit(" "), b))
    return F.explode(F.array_distinct(pairs))


def _halves(pair: str, a: str, b: str):
    return F.substring_index(pair, " ", 1).alias(a), F.substring_index(pair, " ", -1).alias(b)


def keyword_pairs(labels: DataFrame) -> DataFrame:
    """``(label, a, b)``: the two neighbouring words of each label of several words that fewest labels share."""
    parts = labels.select("label").distinct().withColumn("words", _words("label")).select("label", _neighbours("words").alias("pair"))
    shared = parts.groupBy("pair").agg(F.count(F.lit(1)).alias("n"))
    return parts.join(shared, "pair").groupBy("label").agg(F.min_by("pair", F.struct("n", "pair")).alias("pair")).select("label", *_halves("pair", "a", "b"))


def pieces_with_anchors(pieces: DataFrame, anchors: DataFrame) -> DataFrame:
    """``(piece, anchor)`` for every distinct piece of the pages and every anchor within it.

    They meet on the anchor's first 8, 4, 2 or 1 characters, whichever it has.
    """
    grams = F.concat(*[F.regexp_extract_all("piece", F.lit(rf"(?s)(?=(.{{{n}}}))"), 1) for n in GRAMS])
    by_gram = pieces.distinct().select("piece", F.explode(F.array_distinct(grams)).alias("gram"))
    size = F.greatest(*[F.when(F.length("anchor") >= n, n).otherwise(1) for n in GRAMS])
    wanted = anchors.select("anchor").distinct().withColumn("gram", F.col("anchor").substr(F.lit(1), size))
    return by_gram.join(wanted, "gram").where(F.col("piece").contains(F.col("anchor"))).select("piece", "anchor")


def tag_keywords(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """``(doc_id, surface, entity_id)`` for every keyword label occurring verbatim in a page.

    Matching is case-sensitive and includes markup; a label may start or end within
    a word. A label of several words is looked up by two neighbouring ones, as many
    labels share each word but few share two; any other label by one piece of it.
    Both are looked up among the distinct pieces of all pages. A label that is a
    single piece is then found; longer ones are confirmed on the text of the pages.
    """
    pairs = save_stage(keyword_pairs(labels), "keyword_pairs")
    anchors = save_stage(keyword_anchors(labels.where(F.size(_words("label")) < 2)), "keyword_anchors")
    wanted = anchors.select("anchor").union(pairs.select("a")).union(pairs.select("b"))
    held = save_stage(pieces_with_anchors(pages.select(_pieces("html").alias("piece")), wanted), "page_pieces")

    single = broadcast_if_small(held.join(anchors, "anchor", "left_semi"))
    anchored = pages.select("doc_id", _pieces("html").alias("piece")).join(single, "piece").select("doc_id", "anchor").distinct()
    alone = anchored.join(anchors, "anchor").select("doc_id", "label", (F.col("label") == F.col("anchor")).alias("whole"))

    ends = held.where(F.col("piece").endswith(F.col("anchor"))).select(F.col("piece").alias("first"), F.col("anchor").alias("a"))
    starts = held.where(F.col("piece").startswith(F.col("anchor"))).select(F.col("piece").alias("second"), F.col("anchor").alias("b"))
    ends, starts = broadcast_if_small(ends.join(pairs, "a", "left_semi")), broadcast_if_small(starts.join(pairs, "b", "left_semi"))
    follow = pages.select("doc_id", _words("html").alias("words")).select("doc_id", _neighbours("words").alias("pair"))
    follow = follow.select("doc_id", *_halves("pair", "first", "second")).join(ends, "first").join(starts, "second")
    together = follow.join(pairs, ["a", "b"]).select("doc_id", "label", F.lit(False).alias("whole"))

    likely = save_stage(alone.unionByName(together), "keywords")
    asked = likely.where(~F.col("whole")).groupBy("doc_id").agg(F.collect_set("label").alias("labels"))
    confirmed = pages.join(asked, "doc_id").select("doc_id", "html", F.explode("labels").alias("label")).where(F.col("html").contains(F.col("label")))
    found = likely.where("whole").select("doc_id", "label").unionByName(confirmed.select("doc_id", "label"))
    return found.join(labels.select("label", "entity_id").distinct(), "label").select("doc_id", F.col("label").alias("surface"), "entity_id")
