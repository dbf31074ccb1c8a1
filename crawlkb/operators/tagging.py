"""Tokens to tags and mentions: lexicon tagging, stop words, token maps and mention rules.

Token tables are ``(doc_id, seg_id, tok_id, word, space_after, ...)``; every window
is keyed by the sentence ``(doc_id, seg_id)`` so a sentence is the unit of work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crawlkb.functions.text import ALNUM, join_words
from crawlkb.operators.joins import broadcast_if_small

SENTENCE = ["doc_id", "seg_id"]
NO_ENTITY = "O"
MAX_MATCH_TOKENS = 4


def entity_or_o(c: str = "ent_type"):
    """``O`` for NULL or empty entity tags."""
    return F.when(F.col(c).isNull() | (F.col(c) == ""), F.lit(NO_ENTITY)).otherwise(F.col(c))


def annotate_tokens(tokens: DataFrame, lexicon: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Lemma, part of speech and entity tag from a word list, with shape rules otherwise.

    Unknown words: no letter or digit gives ``PUNCT``/``O``; decimal digits only give
    ``CD``/``CARDINAL``; an upper-case first letter gives ``NNP``/``NAME``; anything
    else ``NN``/``O``. The lemma of an unknown word is its lower case. Columns named
    in ``keep`` are carried through unchanged. The word list is broadcast, so the
    tokens never shuffle.
    """
    lex = broadcast_if_small(
        lexicon.select(
            F.col("word").alias("_lw"),
            F.col("lemma").alias("_lemma"),
            F.col("pos").alias("_pos"),
            F.col("ent_type").alias("_ent"),
        )
    )
    t = tokens.select("doc_id", "seg_id", "tok_id", "word", *keep).withColumn("_key", F.lower("word"))
    joined = t.join(lex, F.col("_key") == F.col("_lw"), "left")
    w = F.col("word")
    known = F.col("_lw").isNotNull()
    shape_pos = (
        F.when(~w.rlike(ALNUM), "PUNCT").when(w.rlike(r"^\p{Nd}+$"), "CD").when(w.rlike(r"^\p{Lu}"), "NNP").otherwise("NN")
    )
    shape_ent = (
        F.when(~w.rlike(ALNUM), NO_ENTITY)
        .when(w.rlike(r"^\p{Nd}+$"), "CARDINAL")
        .when(w.rlike(r"^\p{Lu}"), "NAME")
        .otherwise(NO_ENTITY)
    )
    return joined.select(
        "doc_id",
        "seg_id",
        "tok_id",
        "word",
        F.when(known, F.col("_lemma")).otherwise(F.col("_key")).alias("lemma"),
        F.when(known, F.col("_pos")).otherwise(shape_pos).alias("pos"),
        F.when(known, F.col("_ent")).otherwise(shape_ent).alias("ent_type"),
        *keep,
    )


def stop_words(lexicon: DataFrame) -> DataFrame:
    """Lexicon words that are determiners, prepositions, conjunctions or forms of 'be'."""
    return lexicon.where(F.col("pos").isin("DT", "IN", "CC") | (F.col("lemma") == "be")).select(
        F.col("word").alias("_stop")
    ).distinct()


def content_tokens(tokens: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Drop stop words (ignoring case) and tokens with no letter or digit."""
    stops = broadcast_if_small(stop_words(lexicon))
    kept = tokens.where(F.col("word").rlike(ALNUM))
    return kept.join(stops, F.lower(F.col("word")) == F.col("_stop"), "left_anti")


def acronym_mentions(tokens: DataFrame) -> DataFrame:
    """Short all-capital tokens (under five characters, at least one cased letter) as ``ORG``."""
    w = F.col("word")
    return tokens.where((w == F.upper(w)) & (w != F.lower(w)) & (F.length(w) < 5)).select(
        "doc_id", "seg_id", "tok_id", w.alias("surface"), F.lit("ORG").alias("ent_type")
    )


def token_map(tokens: DataFrame) -> DataFrame:
    """One row per sentence with ``map<tok_id, struct(word, lemma, pos, ent_type)>``."""
    entry = F.struct(F.col("tok_id"), F.struct("word", "lemma", "pos", "ent_type"))
    return tokens.groupBy(*SENTENCE).agg(F.map_from_entries(F.collect_list(entry)).alias("tokens"))


def merge_tag_runs(tokens: DataFrame) -> DataFrame:
    """Rule-based mentions from singular and proper nouns.

    Tokens tagged exactly ``NN`` or ``NNP`` are kept first, so kept tokens are
    adjacent across dropped words; runs with the same tag other than ``O`` merge,
    and each ``O`` noun is a mention of its own.
    """
    kept = tokens.where(F.col("pos").isin("NN", "NNP")).select(
        *SENTENCE, "tok_id", "word", entity_or_o().alias("ent_type")
    )
    order = Window.partitionBy(*SENTENCE).orderBy("tok_id")
    prev = F.lag("ent_type").over(order)
    starts = (F.col("ent_type") == NO_ENTITY) | prev.isNull() | (prev != F.col("ent_type"))
    runs = kept.withColumn("_start", F.when(starts, 1).otherwise(0)).withColumn(
        "_run", F.sum("_start").over(order.rowsBetween(Window.unboundedPreceding, 0))
    )
    return runs.groupBy(*SENTENCE, "_run").agg(
        F.min("tok_id").alias("_first"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("tok_id", "word"))), lambda x: x["word"]), " ").alias(
            "surface"
        ),
        F.first("ent_type").alias("ent_type"),
    ).select(*SENTENCE, F.col("_first").alias("tok_id"), "surface", "ent_type")


def span_text(tokens: DataFrame, spans: DataFrame, span_cols: list[str]) -> DataFrame:
    """Text of each span ``[start_tok, end_tok]`` rebuilt from its tokens.

    Spans are exploded to their token positions and equi-joined to the tokens, so
    the work is linear in span length (no range join).
    """
    pos = spans.select(*span_cols, F.explode(F.sequence("start_tok", "end_tok")).alias("tok_id"))
    t = tokens.select(*SENTENCE, "tok_id", "word", "space_after")
    joined = pos.join(t, [*SENTENCE, "tok_id"])
    return joined.groupBy(*span_cols).agg(
        join_words(F.array_sort(F.collect_list(F.struct("tok_id", "word", "space_after")))).alias("surface")
    )


def dedupe_sentence_mentions(tokens: DataFrame, spans: DataFrame) -> DataFrame:
    """One mention per surface per sentence from entity spans; the last type wins."""
    entities = spans.where(F.col("kind") == "entity").select(*SENTENCE, "start_tok", "end_tok", "ent_type").distinct()
    texts = span_text(tokens, entities, [*SENTENCE, "start_tok", "end_tok", "ent_type"])
    return texts.groupBy(*SENTENCE, "surface").agg(
        F.min("start_tok").alias("tok_id"),
        F.max_by("ent_type", "start_tok").alias("_last_type"),
    ).select(*SENTENCE, "tok_id", "surface", F.col("_last_type").alias("ent_type"))


def token_ngrams(tokens: DataFrame, max_len: int = MAX_MATCH_TOKENS) -> DataFrame:
    """Every run of 1 to ``max_len`` consecutive tokens: ``(doc_id, seg_id, start, n, text)``."""
    order = Window.partitionBy(*SENTENCE).orderBy("tok_id")
    t = tokens.select(*SENTENCE, "tok_id", "word", "space_after")
    for j in range(1, max_len):
        t = t.withColumn(f"_w{j}", F.lead("word", j).over(order)).withColumn(
            f"_s{j}", F.lead("space_after", j).over(order)
        )
    return _joined_runs(t, max_len)


def sentence_ngrams(sentences: DataFrame, max_len: int = MAX_MATCH_TOKENS) -> DataFrame:
    """``token_ngrams`` of sentences that hold their tokens in an array; nothing is exchanged or sorted."""
    run = F.transform("tokens", lambda t, i: F.slice("tokens", i + 1, max_len))
    t = sentences.select(*SENTENCE, F.posexplode(run).alias("tok_id", "_run"))
    later = [F.get("_run", F.lit(j))[name].alias(f"{short}{j}") for j in range(1, max_len) for name, short in (("word", "_w"), ("space_after", "_s"))]
    first = F.get("_run", F.lit(0))
    return _joined_runs(t.select(*SENTENCE, "tok_id", first["word"].alias("word"), first["space_after"].alias("space_after"), *later), max_len)


def _joined_runs(t: DataFrame, max_len: int) -> DataFrame:
    """The n-grams of tokens that have the words after them beside them."""
    grams = []
    text = F.col("word")
    for j in range(max_len):
        if j > 0:
            prev_sp = F.col("space_after") if j == 1 else F.col(f"_s{j - 1}")
            text = F.concat(text, F.when(prev_sp, F.lit(" ")).otherwise(F.lit("")), F.col(f"_w{j}"))
        grams.append(F.struct(F.lit(j + 1).alias("n"), text.alias("text")))
    return t.select(*SENTENCE, F.col("tok_id").alias("start"), F.explode(F.array(*grams)).alias("g")).select(
        *SENTENCE, "start", "g.n", "g.text"
    ).where(F.col("text").isNotNull())


def _non_overlapping(matches):
    """Of matches sorted by start, those that start after the end of every kept one before them."""

    def step(kept, match):
        end = (match["start"] + match["n"] - 1).alias("end")
        more = F.struct(end, F.concat(kept["matches"], F.array(match)).alias("matches"))
        return F.when(match["start"] > kept["end"], more).otherwise(kept)

    none = F.struct(F.lit(-1).alias("end"), F.filter(matches, lambda m: F.lit(False)).alias("matches"))
    return F.aggregate(matches, none, step, lambda kept: kept["matches"])


def gazetteer_matches(tokens: DataFrame, gazetteer: DataFrame, max_len: int = MAX_MATCH_TOKENS, ngrams: DataFrame | None = None) -> DataFrame:
    """Non-overlapping gazetteer matches: by start, longest first, then type.

    ``gazetteer`` is ``(label, ent_type)``, and ``ngrams`` are those of the tokens, if they are at hand. Token runs are equi-joined to labels on
    their text; at each start only the longest can survive. Matches that overlap
    form a chain, and each chain, a few words long as a rule, is resolved by itself.
    """
    typed = gazetteer.where(F.col("ent_type").isNotNull())
    types = typed.groupBy(F.col("label").alias("text")).agg(F.min("ent_type").alias("ent_type"))
    ngrams = token_ngrams(tokens, max_len) if ngrams is None else ngrams
    found = ngrams.join(broadcast_if_small(types), "text")
    longest = found.groupBy(*SENTENCE, "start").agg(F.max(F.struct("n", "text", "ent_type")).alias("m"))
    longest = longest.select(*SENTENCE, "start", "m.*")
    order = Window.partitionBy(*SENTENCE).orderBy("start")
    reach = F.max(F.col("start") + F.col("n") - 1).over(order.rowsBetween(Window.unboundedPreceding, -1))
    linked = longest.withColumn("_new", F.when(F.col("start") <= reach, 0).otherwise(1))
    chains = linked.withColumn("_chain", F.sum("_new").over(order)).groupBy(*SENTENCE, "_chain")
    sorted_chain = chains.agg(F.array_sort(F.collect_list(F.struct("start", "n", "text", "ent_type"))).alias("m"))
    return sorted_chain.select(*SENTENCE, F.explode(_non_overlapping(F.col("m"))).alias("m")).select(*SENTENCE, "m.*")


def extract_mentions(tokens: DataFrame, gazetteer: DataFrame | None = None, ngrams: DataFrame | None = None) -> DataFrame:
    """Typed gazetteer matches, then runs of capitalised uncovered tokens as ``NAME``.

    ``ngrams`` are those of the tokens, if they are at hand.
    Returns ``(doc_id, seg_id, tok_id, surface, ent_type)`` with ``tok_id`` the first token.
    """
    t = tokens.select(*SENTENCE, "tok_id", "word", "space_after")
    capitals = t.where(F.col("word").rlike(r"^\p{Lu}"))
    if gazetteer is None:
        named = capitals.withColumn("match", F.lit(None).cast("struct<start: int, text: string, ent_type: string>"))
    else:
        tok_id = F.explode(F.sequence("start", F.col("start") + F.col("n") - 1)).alias("tok_id")
        covered = gazetteer_matches(t, gazetteer, ngrams=ngrams).select(*SENTENCE, tok_id, F.struct("start", "text", "ent_type").alias("match"))
        named = capitals.join(covered, [*SENTENCE, "tok_id"], "full")
    named = named.withColumn("_free", F.col("match").isNull())
    order = Window.partitionBy(*SENTENCE, "_free").orderBy("tok_id")
    spans = named.withColumn("_span", F.coalesce("match.start", F.col("tok_id") - F.row_number().over(order)))
    words = join_words(F.array_sort(F.collect_list(F.struct("tok_id", "word", "space_after"))))
    return spans.groupBy(*SENTENCE, "_free", "_span").agg(
        F.min("tok_id").alias("_first"),
        F.coalesce(F.first("match.text"), words).alias("surface"),
        F.coalesce(F.first("match.ent_type"), F.lit("NAME")).alias("ent_type"),
    ).select(*SENTENCE, F.col("_first").alias("tok_id"), "surface", "ent_type")
