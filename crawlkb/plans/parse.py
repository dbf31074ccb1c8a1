"""Jobs over parser output (tokens, spans) and relation tables, and the relation job."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlkb.operators import relations as rel
from crawlkb.operators import tagging, text
from crawlkb.operators.joins import work_partitions
from crawlkb.plans import crawl
from crawlkb.plans.tables import table
from crawlkb.session import save_stage
from crawlkb.sources.stages import write_stage
from crawlkb.sources.warc import unique_pages


def _tokens(spark: SparkSession, base: str) -> DataFrame:
    return table(spark, base, "parsed_tokens")


def _spans(spark: SparkSession, base: str) -> DataFrame:
    return table(spark, base, "token_spans")


def content_tokens(spark: SparkSession, base: str) -> DataFrame:
    return tagging.content_tokens(_tokens(spark, base), table(spark, base, "word_lexicon"))


def annotate_tokens(spark: SparkSession, base: str) -> DataFrame:
    return tagging.annotate_tokens(_tokens(spark, base), table(spark, base, "word_lexicon"))


def acronym_mentions(spark: SparkSession, base: str) -> DataFrame:
    return tagging.acronym_mentions(_tokens(spark, base))


def token_map(spark: SparkSession, base: str) -> DataFrame:
    return tagging.token_map(_tokens(spark, base))


def merge_tag_runs(spark: SparkSession, base: str) -> DataFrame:
    return tagging.merge_tag_runs(_tokens(spark, base))


def dedupe_sentence_mentions(spark: SparkSession, base: str) -> DataFrame:
    return tagging.dedupe_sentence_mentions(_tokens(spark, base), _spans(spark, base))


def extract_mentions(spark: SparkSession, base: str) -> DataFrame:
    """Gazetteer matches from the typed knowledge-base labels, then capitalised runs."""
    gazetteer = table(spark, base, "kb_labels").select("label", "ent_type")
    return tagging.extract_mentions(_tokens(spark, base), gazetteer)


def tokenize_sentences(spark: SparkSession, base: str) -> DataFrame:
    """Re-tokenise the sentences rebuilt from the parser's words."""
    return text.tokenize(crawl.sentence_text_from_tokens(_tokens(spark, base)))


def attach_heads(spark: SparkSession, base: str) -> DataFrame:
    tokens = _tokens(spark, base).select("doc_id", "seg_id", "tok_id", "word", "lemma", "pos")
    return rel.attach_heads(tokens).select("doc_id", "seg_id", "tok_id", "head_id", "dep", "chunk_id")


def merge_spans(spark: SparkSession, base: str) -> DataFrame:
    return rel.merge_spans(_tokens(spark, base), _spans(spark, base))


def subject_object_relations(spark: SparkSession, base: str) -> DataFrame:
    return rel.subject_object_relations(rel.merge_spans(_tokens(spark, base), _spans(spark, base)))


def preposition_relations(spark: SparkSession, base: str) -> DataFrame:
    return rel.preposition_relations(rel.merge_spans(_tokens(spark, base), _spans(spark, base)))


def extract_relations_from_parse(spark: SparkSession, base: str) -> DataFrame:
    """Relations from the parser output, saved as a stage table."""
    return write_stage(rel.relations_from_parse(_tokens(spark, base), _spans(spark, base)), "extract_relations_from_parse")


def typed_relations(spark: SparkSession, base: str) -> DataFrame:
    return rel.typed_relations(table(spark, base, "relation_rows"))


def normalize_relations(spark: SparkSession, base: str) -> DataFrame:
    return rel.normalize_relations(table(spark, base, "relation_rows"))


def clean_relations(spark: SparkSession, base: str) -> DataFrame:
    """Typed, whitespace-normalised relations, written as the cleaned relations table."""
    return write_stage(rel.clean_relations(table(spark, base, "relation_rows")), "clean_relations")


def relation_counts(spark: SparkSession, base: str) -> DataFrame:
    return rel.relation_counts(table(spark, base, "relation_rows"))


def parse_pages(tokens: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Tag page tokens with the lexicon and give them shallow dependency edges."""
    return rel.attach_heads(tagging.annotate_tokens(tokens, lexicon, keep=("space_after",)))


def extract_relations(
    spark: SparkSession,
    base: str,
    records: DataFrame | None = None,
    page_text: Callable[[DataFrame], DataFrame] = text.visible_text,
) -> DataFrame:
    """The relation job: pages to cleaned, typed ``(doc_id, subject, object_type, object)``.

    Visible text, sentences and tokens; lexicon tags; shallow heads; chunk spans
    merged into tokens; subject-object pattern; typed objects; clean text.
    ``records`` are those of ``base``, or others such as ``read_archives`` returns;
    ``page_text`` turns pages ``(doc_id, html)`` into ``(doc_id, text)``.
    """
    pages = crawl.pages(spark, base) if records is None else unique_pages(records)
    # texts move once, by document; the tokens made of them are many times larger and stay there
    texts = page_text(pages).repartition(work_partitions(spark), "doc_id")
    parsed = parse_pages(crawl.sentence_tokens(texts), table(spark, base, "word_lexicon"))
    merged = rel.repoint_heads(save_stage(rel.merge_chunks(parsed), "parsed_pages"), rel.ARGUMENTS)
    return write_stage(rel.clean_relations(rel.subject_object_relations(merged)), "extract_relations")


def explode_mention_lists(spark: SparkSession, base: str, max_list: int = 10_000) -> DataFrame:
    """Build per-document mention lists, then unnest them to ``(doc_id, surface)``.

    Lists are cut into parts of at most ``max_list`` entries (by position within
    the input split), so a document with a huge share of the rows never becomes
    one unbounded group.
    """
    m = table(spark, base, "mentions").withColumn(
        "_part", F.floor(F.monotonically_increasing_id() / F.lit(max_list))
    )
    lists = m.groupBy("doc_id", "_part").agg(F.collect_list(F.struct("surface", "ent_type")).alias("mentions"))
    return lists.select("doc_id", F.explode("mentions").alias("m")).select("doc_id", F.col("m.surface").alias("surface"))


# ---------------------------------------------------------------- DuckDB statements of the results
#
# DuckDB statements of what the jobs above return, over views named after the
# input tables. Tests compare each job with its statement.

# Python's whitespace set as an RE2 class.
_WS = r"[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]"


def _clean(c: str) -> str:
    return f"regexp_replace(regexp_replace({c}, '^{_WS}+|{_WS}+$', '', 'g'), '{_WS}+', ' ', 'g')"


_TYPED = "object_type IS NOT NULL AND object_type NOT IN ('', 'O')"

TYPED_RELATIONS_SQL = f"SELECT doc_id, subject, object_type, object FROM relation_rows WHERE {_TYPED}"

NORMALIZE_RELATIONS_SQL = f"SELECT doc_id, {_clean('subject')} AS subject, object_type, {_clean('object')} AS object FROM relation_rows"

CLEAN_RELATIONS_SQL = NORMALIZE_RELATIONS_SQL + f" WHERE {_TYPED}"

RELATION_COUNTS_SQL = f"""
SELECT subject, object_type, object, count(*) AS n_rows, count(DISTINCT doc_id) AS n_documents
FROM ({CLEAN_RELATIONS_SQL}) GROUP BY subject, object_type, object
"""

EXPLODE_MENTION_LISTS_SQL = "SELECT doc_id, surface FROM mentions"

CONTENT_TOKENS_SQL = r"""
SELECT * FROM parsed_tokens
WHERE lower(word) NOT IN (SELECT word FROM word_lexicon WHERE pos IN ('DT', 'IN', 'CC') OR lemma = 'be')
  AND regexp_matches(word, '[\p{L}\p{Nd}]')
"""

ACRONYM_MENTIONS_SQL = """
SELECT doc_id, seg_id, tok_id, word AS surface, 'ORG' AS ent_type FROM parsed_tokens
WHERE word = upper(word) AND word <> lower(word) AND length(word) < 5
"""

ANNOTATE_TOKENS_SQL = r"""
SELECT t.doc_id, t.seg_id, t.tok_id, t.word,
       coalesce(l.lemma, lower(t.word)) AS lemma,
       CASE WHEN l.word IS NOT NULL THEN l.pos
            WHEN NOT regexp_matches(t.word, '[\p{L}\p{Nd}]') THEN 'PUNCT'
            WHEN regexp_full_match(t.word, '\p{Nd}+') THEN 'CD'
            WHEN regexp_matches(t.word, '^\p{Lu}') THEN 'NNP' ELSE 'NN' END AS pos,
       CASE WHEN l.word IS NOT NULL THEN l.ent_type
            WHEN NOT regexp_matches(t.word, '[\p{L}\p{Nd}]') THEN 'O'
            WHEN regexp_full_match(t.word, '\p{Nd}+') THEN 'CARDINAL'
            WHEN regexp_matches(t.word, '^\p{Lu}') THEN 'NAME' ELSE 'O' END AS ent_type
FROM parsed_tokens t LEFT JOIN word_lexicon l ON l.word = lower(t.word)
"""

TOKEN_MAP_SQL = """
SELECT doc_id, seg_id,
       map(list(tok_id ORDER BY tok_id),
           list(struct_pack(word := word, lemma := lemma, pos := pos, ent_type := ent_type) ORDER BY tok_id)) AS tokens
FROM parsed_tokens GROUP BY doc_id, seg_id
"""

_TOKEN = r"([\p{L}\p{Nd}]+(?:[-''][\p{L}\p{Nd}]+)*|[^\t-\r\x{1c}-\x{1f}\x{85}\p{Z}])([\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]?)"

TOKENIZE_SENTENCES_SQL = f"""
WITH s AS (
  SELECT doc_id, seg_id,
         string_agg(word || CASE WHEN space_after THEN ' ' ELSE '' END, '' ORDER BY tok_id) AS text
  FROM parsed_tokens GROUP BY doc_id, seg_id
),
t AS (
  SELECT doc_id, seg_id, regexp_extract_all(text, '{_TOKEN}', 1) AS words,
         regexp_extract_all(text, '{_TOKEN}', 2) AS gaps FROM s
)
SELECT doc_id, seg_id, (i - 1)::INT AS tok_id, words[i] AS word, gaps[i] <> '' AS space_after
FROM (SELECT *, unnest(range(1, len(words) + 1)) AS i FROM t)
"""

MERGE_TAG_RUNS_SQL = """
WITH kept AS (
  SELECT doc_id, seg_id, tok_id, word, CASE WHEN ent_type IS NULL OR ent_type = '' THEN 'O' ELSE ent_type END AS t
  FROM parsed_tokens WHERE pos IN ('NN', 'NNP')
),
marked AS (
  SELECT *, CASE WHEN t <> 'O' AND lag(t) OVER (PARTITION BY doc_id, seg_id ORDER BY tok_id) = t THEN 0 ELSE 1 END AS brk
  FROM kept
),
grouped AS (
  SELECT *, sum(brk) OVER (PARTITION BY doc_id, seg_id ORDER BY tok_id ROWS UNBOUNDED PRECEDING) AS g FROM marked
)
SELECT doc_id, seg_id, min(tok_id) AS tok_id, string_agg(word, ' ' ORDER BY tok_id) AS surface, any_value(t) AS ent_type
FROM grouped GROUP BY doc_id, seg_id, g
"""

DEDUPE_SENTENCE_MENTIONS_SQL = """
WITH txt AS (
  SELECT s.doc_id, s.seg_id, s.start_tok, s.ent_type,
         string_agg(t.word || CASE WHEN t.space_after AND t.tok_id < s.end_tok THEN ' ' ELSE '' END, '' ORDER BY t.tok_id) AS surface
  FROM token_spans s JOIN parsed_tokens t
    ON t.doc_id = s.doc_id AND t.seg_id = s.seg_id AND t.tok_id BETWEEN s.start_tok AND s.end_tok
  WHERE s.kind = 'entity'
  GROUP BY s.doc_id, s.seg_id, s.start_tok, s.end_tok, s.ent_type
)
SELECT doc_id, seg_id, min(start_tok) AS tok_id, surface, arg_max_null(ent_type, start_tok) AS ent_type
FROM txt GROUP BY doc_id, seg_id, surface
"""

# The span-merged parse: overlapping spans of a sentence merge into their union,
# which becomes one token at its root; heads into a union point to the root.
_MERGED_CTE = """
sp AS (SELECT DISTINCT doc_id, seg_id, start_tok, end_tok FROM token_spans),
o AS (
  SELECT *, max(end_tok) OVER (PARTITION BY doc_id, seg_id ORDER BY start_tok, end_tok
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end
  FROM sp
),
g AS (
  SELECT *, sum(CASE WHEN prev_end IS NULL OR start_tok > prev_end THEN 1 ELSE 0 END)
            OVER (PARTITION BY doc_id, seg_id ORDER BY start_tok, end_tok ROWS UNBOUNDED PRECEDING) AS gid
  FROM o
),
unions AS (SELECT doc_id, seg_id, min(start_tok) AS u_start, max(end_tok) AS u_end FROM g GROUP BY doc_id, seg_id, gid),
tok AS (
  SELECT t.*, u.u_start, u.u_end FROM parsed_tokens t LEFT JOIN unions u
    ON t.doc_id = u.doc_id AND t.seg_id = u.seg_id AND t.tok_id BETWEEN u.u_start AND u.u_end
),
roots AS (
  SELECT doc_id, seg_id, u_start,
         max(tok_id) FILTER (WHERE head_id = tok_id OR head_id < u_start OR head_id > u_end) AS root,
         string_agg(word || CASE WHEN space_after AND tok_id < u_end THEN ' ' ELSE '' END, '' ORDER BY tok_id) AS text
  FROM tok WHERE u_start IS NOT NULL GROUP BY doc_id, seg_id, u_start, u_end
),
pointer AS (
  SELECT t.doc_id, t.seg_id, t.tok_id, coalesce(r.root, t.tok_id) AS target
  FROM tok t LEFT JOIN roots r ON r.doc_id = t.doc_id AND r.seg_id = t.seg_id AND r.u_start = t.u_start
),
kept AS (
  SELECT t.doc_id, t.seg_id, t.tok_id, coalesce(r.text, t.word) AS word, t.ent_type, t.head_id, t.dep
  FROM tok t LEFT JOIN roots r ON r.doc_id = t.doc_id AND r.seg_id = t.seg_id AND r.u_start = t.u_start
  WHERE t.u_start IS NULL OR t.tok_id = r.root
),
merged AS (
  SELECT k.doc_id, k.seg_id, k.tok_id, k.word,
         CASE WHEN k.ent_type IS NULL OR k.ent_type = '' THEN 'O' ELSE k.ent_type END AS ent_type,
         coalesce(p.target, k.head_id) AS head_id, k.dep
  FROM kept k LEFT JOIN pointer p ON p.doc_id = k.doc_id AND p.seg_id = k.seg_id AND p.tok_id = k.head_id
),
subjects AS (
  SELECT doc_id, seg_id, head_id, min(tok_id) AS s_tok FROM merged WHERE dep = 'nsubj' GROUP BY doc_id, seg_id, head_id
),
so AS (
  SELECT o.doc_id, o.seg_id, s.word AS subject, o.ent_type AS object_type, o.word AS object
  FROM merged o
  JOIN subjects sj ON sj.doc_id = o.doc_id AND sj.seg_id = o.seg_id AND sj.head_id = o.head_id AND sj.s_tok < o.head_id
  JOIN merged s ON s.doc_id = o.doc_id AND s.seg_id = o.seg_id AND s.tok_id = sj.s_tok
  WHERE o.dep IN ('attr', 'dobj')
)"""

MERGE_SPANS_SQL = f"WITH {_MERGED_CTE} SELECT doc_id, seg_id, tok_id, word, ent_type, head_id, dep FROM merged"

SUBJECT_OBJECT_RELATIONS_SQL = f"WITH {_MERGED_CTE} SELECT * FROM so"

PREPOSITION_RELATIONS_SQL = f"""WITH {_MERGED_CTE}
SELECT p.doc_id, p.seg_id, h.word AS subject, p.ent_type AS object_type, p.word AS object
FROM merged p
JOIN merged r ON r.doc_id = p.doc_id AND r.seg_id = p.seg_id AND r.tok_id = p.head_id AND r.dep = 'prep'
JOIN merged h ON h.doc_id = r.doc_id AND h.seg_id = r.seg_id AND h.tok_id = r.head_id
WHERE p.dep = 'pobj'
"""

EXTRACT_RELATIONS_FROM_PARSE_SQL = f"""WITH {_MERGED_CTE}
SELECT doc_id, {_clean('subject')} AS subject, object_type, {_clean('object')} AS object
FROM so WHERE object_type <> 'O'
"""
