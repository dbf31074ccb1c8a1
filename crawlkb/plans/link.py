"""Linking, stage-file and scoring jobs, and the end-to-end page linker.

Stage-line tables are ``(file, line_no, line)``: the lines of linker output or
annotation files in file order. ``crawlkb.sources.lines.read_lines`` produces the
same shape from raw text files.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlkb.functions.literals import LINKED
from crawlkb.operators import evaluation as ev
from crawlkb.operators import kb, linking, stats, tagging, text
from crawlkb.plans import crawl
from crawlkb.plans.tables import table
from crawlkb.session import job_dir, run_dir, save_stage
from crawlkb.sources.lines import read_label_file as read_label_lines
from crawlkb.sources.lines import write_label_file, write_tsv
from crawlkb.sources.stages import read_stage, stage_versions, write_stage
from crawlkb.sources.warc import unique_pages

# Types linked by the page job: the linker's three plus untyped capitalised names.
PAGE_LINK_TYPES = (*linking.LINKABLE_TYPES, "NAME")


# ---------------------------------------------------------------- stage lines


def _decoded(spark: SparkSession, base: str) -> DataFrame:
    return linking.decode_links(table(spark, base, "link_lines"))


def _links(spark: SparkSession, base: str) -> DataFrame:
    return linking.readable_links(_decoded(spark, base))


def decode_link_lines(spark: SparkSession, base: str) -> DataFrame:
    """Typed links from the stage lines; unreadable lines go to a rejects table."""
    decoded = _decoded(spark, base).cache()
    write_stage(linking.unreadable_lines(decoded), "decode_link_lines-rejects")
    links = write_stage(linking.readable_links(decoded), "decode_link_lines")
    decoded.unpersist()
    return links


def filter_resolved_links(spark: SparkSession, base: str) -> DataFrame:
    return linking.filter_resolved(_links(spark, base))


def filter_surface_form(spark: SparkSession, base: str) -> DataFrame:
    return linking.filter_surface_form(linking.filter_resolved(_links(spark, base)))


def filter_ascii_surfaces(spark: SparkSession, base: str) -> DataFrame:
    return linking.filter_ascii(linking.filter_resolved(_links(spark, base)), ["surface"])


def filter_label_contains(spark: SparkSession, base: str) -> DataFrame:
    return linking.filter_label_contains(linking.filter_resolved(_links(spark, base)))


def accept_links(spark: SparkSession, base: str, tsv: str | None = None) -> DataFrame:
    """Accepted ``(doc_id, surface, entity_id)`` from the stage lines, saved and written as TSV.

    The TSV goes to ``tsv``, which must be new, or to a folder of its own; the stage
    table ``accept_links-tsv`` says where that of the latest run lies. Unreadable
    lines are quarantined with their file and line number.
    """
    decoded = _decoded(spark, base).cache()
    write_stage(linking.unreadable_lines(decoded), "accept_links-quarantine")
    accepted = write_stage(linking.accept_links(linking.readable_links(decoded)), "accept_links")
    tsv = tsv or run_dir(spark, "accept_links-tsv")
    write_tsv(accepted, ["doc_id", "surface", "entity_id"], tsv)
    write_stage(spark.range(1).select(F.lit(tsv).alias("path")), "accept_links-tsv")
    decoded.unpersist()
    return accepted


def link_outcome_counts(spark: SparkSession, base: str) -> DataFrame:
    return stats.link_outcome_counts(_decoded(spark, base))


def rejection_reasons(spark: SparkSession, base: str) -> DataFrame:
    return stats.rejection_reasons(_links(spark, base))


def exact_match_rates(spark: SparkSession, base: str) -> DataFrame:
    return stats.exact_match_rates(_links(spark, base))


def entity_mention_counts(spark: SparkSession, base: str) -> DataFrame:
    return stats.entity_mention_counts(_links(spark, base))


def inconsistent_surface_links(spark: SparkSession, base: str) -> DataFrame:
    return stats.inconsistent_surface_links(_links(spark, base))


# ---------------------------------------------------------------- annotations and scores


def _gold(spark: SparkSession, base: str, on_error: str = "fail") -> DataFrame:
    return ev.parse_annotations(table(spark, base, "gold_lines"), on_error)


def _predictions(spark: SparkSession, base: str) -> DataFrame:
    return ev.parse_annotations(table(spark, base, "prediction_lines"), "skip")


def parse_annotation_lines(spark: SparkSession, base: str) -> DataFrame:
    return _predictions(spark, base)


def latest_annotations(spark: SparkSession, base: str) -> DataFrame:
    return ev.latest_annotations(_gold(spark, base))


def match_annotations(spark: SparkSession, base: str) -> DataFrame:
    return ev.match_annotations(ev.latest_annotations(_gold(spark, base)), ev.latest_annotations(_predictions(spark, base)))


def score_link_files(spark: SparkSession, base: str) -> DataFrame:
    """Micro precision, recall and F1; a malformed gold line fails the job."""
    return ev.score_links(ev.latest_annotations(_gold(spark, base)), ev.latest_annotations(_predictions(spark, base)))


def document_link_scores(spark: SparkSession, base: str) -> DataFrame:
    return ev.document_link_scores(
        ev.latest_annotations(_gold(spark, base)), ev.latest_annotations(_predictions(spark, base))
    )


def link_error_report(spark: SparkSession, base: str) -> DataFrame:
    return ev.link_error_report(ev.latest_annotations(_gold(spark, base)), ev.latest_annotations(_predictions(spark, base)))


def score_link_stage(spark: SparkSession, base: str) -> DataFrame:
    """Accept the stage file's links, then score them against the gold annotations."""
    links = _links(spark, base)
    kept = linking.filter_label_contains(linking.filter_ascii(linking.filter_surface_form(linking.filter_resolved(links))))
    predicted = ev.latest_annotations(kept.select("file", "line_no", "doc_id", "surface", "entity_id"))
    return ev.score_links(ev.latest_annotations(_gold(spark, base)), predicted)


# ---------------------------------------------------------------- index and search


def _labels(spark: SparkSession, base: str) -> DataFrame:
    return table(spark, base, "kb_labels")


def label_index(spark: SparkSession, base: str) -> DataFrame:
    """The label index, built once for the label files as they are and saved for later searches.

    The index is written to a folder of its own; a small table, written last, says
    where it is. Changed label files give another key, so a new index.
    """
    labels = _labels(spark, base)
    file = F.xxhash64("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")
    state = labels.select(file.alias("file")).distinct().agg(F.sum(F.col("file").cast("decimal(38,0)"))).first()[0]
    place = job_dir(spark, "label_index", base, str(state))
    try:
        return spark.read.parquet(spark.read.parquet(place).first().path)
    except (AnalysisException, AttributeError):  # not built yet, or not to the end
        path = run_dir(spark, "label_index")
        linking.build_label_index(labels).write.parquet(path)
        spark.createDataFrame([(path,)], "path string").coalesce(1).write.mode("overwrite").parquet(place)
        return spark.read.parquet(path)


def build_label_index(spark: SparkSession, base: str) -> DataFrame:
    return label_index(spark, base)


def search_candidates(spark: SparkSession, base: str) -> DataFrame:
    return linking.search_candidates(table(spark, base, "mentions"), label_index(spark, base))


def candidate_blowup_surfaces(spark: SparkSession, base: str) -> DataFrame:
    return stats.candidate_blowup_surfaces(table(spark, base, "mentions"), label_index(spark, base))


def link_mentions(spark: SparkSession, base: str) -> DataFrame:
    """Link every kept mention by BM25 label search, saved as a links stage table."""
    mentions = table(spark, base, "mentions")
    return write_stage(linking.link_mentions(mentions, label_index(spark, base)), "link_mentions")


def _responses(spark: SparkSession, base: str) -> DataFrame:
    return table(spark, base, "search_responses")


def flatten_search_hits(spark: SparkSession, base: str) -> DataFrame:
    return linking.flatten_search_hits(_responses(spark, base))


def candidate_profiles(spark: SparkSession, base: str) -> DataFrame:
    return linking.candidate_profiles(_responses(spark, base))


def choose_link(spark: SparkSession, base: str, match: str = "ignore_case", k: int = linking.TOP_K) -> DataFrame:
    """The link choice for each distinct saved response."""
    distinct = _responses(spark, base).select("surface", "response").distinct()
    return linking.choose_from_response(distinct, match, k).drop("response")


def link_saved_responses(spark: SparkSession, base: str) -> DataFrame:
    """Link kept mentions with the saved responses, saved as a links stage table."""
    links = linking.link_with_responses(table(spark, base, "mentions"), _responses(spark, base))
    return write_stage(links, "link_saved_responses")


def update_link_table(links: DataFrame, name: str = "links") -> DataFrame:
    """Put a linker run's links into the stage table ``name``: they replace all links of the documents they cover.

    Documents without a row in ``links`` keep theirs. Running the same update again
    changes nothing, and a failed one leaves the earlier table.
    """
    spark = links.sparkSession
    if stage_versions(spark, name).isEmpty():
        return write_stage(links, name)
    covered = links.select(F.col("doc_id").alias("covered")).distinct()
    kept = read_stage(spark, name).join(covered, F.col("doc_id").eqNullSafe(F.col("covered")), "left_anti")
    return write_stage(kept.unionByName(links), name)


# ---------------------------------------------------------------- knowledge base


def ambiguous_labels(spark: SparkSession, base: str) -> DataFrame:
    return kb.ambiguous_labels(_labels(spark, base))


def label_entity_components(spark: SparkSession, base: str) -> DataFrame:
    return kb.label_entity_components(_labels(spark, base))


def read_label_file(spark: SparkSession, base: str) -> DataFrame:
    """Write the label list as a tab-separated file and read it back with its schema."""
    path = run_dir(spark, "read_label_file")
    write_label_file(_labels(spark, base), path)
    return read_label_lines(spark, path)


def tag_keywords(spark: SparkSession, base: str) -> DataFrame:
    return kb.tag_keywords(crawl.pages(spark, base), _labels(spark, base))


# ---------------------------------------------------------------- mention profiles


def _mentions(spark: SparkSession, base: str) -> DataFrame:
    return table(spark, base, "mentions")


def mentions_per_document(spark: SparkSession, base: str) -> DataFrame:
    return stats.mentions_per_document(_mentions(spark, base))


def filter_mention_types(spark: SparkSession, base: str) -> DataFrame:
    return linking.filter_mention_types(_mentions(spark, base))


def filter_mention_shape(spark: SparkSession, base: str) -> DataFrame:
    return linking.filter_mention_shape(_mentions(spark, base))


def approx_distinct_surfaces(spark: SparkSession, base: str) -> DataFrame:
    return stats.approx_distinct_surfaces(_mentions(spark, base))


def approx_top_surfaces(spark: SparkSession, base: str) -> DataFrame:
    return stats.top_surfaces(_mentions(spark, base), 100)


def approx_mention_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return stats.approx_mention_quantiles(_mentions(spark, base))


# ---------------------------------------------------------------- end-to-end page jobs


def mentions_of_sentences(sentences: DataFrame, labels: DataFrame) -> DataFrame:
    """Tokenised sentences to typed mentions, one per surface per sentence (the last type wins)."""
    found = tagging.extract_mentions(text.each_token(sentences), labels.select("label", "ent_type"), tagging.sentence_ngrams(sentences))
    return found.groupBy("doc_id", "seg_id", "surface").agg(
        F.min("tok_id").alias("tok_id"), F.max_by("ent_type", "tok_id").alias("ent_type")
    ).select("doc_id", "seg_id", "tok_id", "surface", "ent_type")


def mentions_of_pages(pages: DataFrame, labels: DataFrame, page_text: Callable[[DataFrame], DataFrame] = text.visible_text) -> DataFrame:
    """``(doc_id, html)`` pages to typed mentions.

    The tokens are saved first, as label matches and capitalised runs both read them.
    They are read in the session of the labels: pages of a stream belong to one that
    plans without adaptive execution.
    """
    sentences = save_stage(crawl.tokenized_sentences(page_text(pages)), "page_tokens", labels.sparkSession)
    return mentions_of_sentences(sentences, labels)


def extract_page_mentions(
    spark: SparkSession,
    base: str,
    records: DataFrame | None = None,
    page_text: Callable[[DataFrame], DataFrame] = text.visible_text,
    find_mentions: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """The crawl job: archive records to a saved mentions stage table.

    ``records`` are those of ``base``, or others such as ``read_archives`` returns.
    ``page_text`` turns pages ``(doc_id, html)`` into ``(doc_id, text)``, and
    ``find_mentions`` texts into ``(doc_id, surface, ent_type)`` rows, for users who
    have a trained model; without it, labels and capital letters decide.
    """
    pages = crawl.pages(spark, base) if records is None else unique_pages(records)
    if find_mentions is None:
        mentions = mentions_of_pages(pages, _labels(spark, base), page_text)
    else:
        mentions = find_mentions(page_text(pages))
    return write_stage(mentions, "page_mentions")


def link_page_mentions(mentions: DataFrame, index: DataFrame) -> DataFrame:
    """Mentions to accepted links: type and shape filters, search, choice, acceptance."""
    kept = linking.linkable_mentions(mentions, PAGE_LINK_TYPES)
    chosen = linking.choose_link(linking.search_candidates(kept, index, match="ignore_case"))
    links = linking.attach_links(kept, chosen)
    return linking.accept_links(links)


def link_pages(
    spark: SparkSession,
    base: str,
    records: DataFrame | None = None,
    page_text: Callable[[DataFrame], DataFrame] = text.visible_text,
    find_mentions: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """The flagship job: archive pages to accepted ``(doc_id, surface, entity_id)`` links.

    Options are those of ``extract_page_mentions``. The mentions stage is saved
    first: linking reads it twice (distinct surfaces to search, every row to attach).
    """
    mentions = extract_page_mentions(spark, base, records, page_text, find_mentions)
    return link_page_mentions(mentions, label_index(spark, base))


def link_and_score_pages(spark: SparkSession, base: str) -> DataFrame:
    """Link the pages, then score the accepted links against the gold annotations."""
    links = link_pages(spark, base)
    predicted = links.select("doc_id", "surface", "entity_id").dropDuplicates(["doc_id", "surface", "entity_id"])
    # One id per key: pages give no line order, so the smallest id stands for a key.
    predicted = predicted.groupBy("doc_id", "surface").agg(F.min("entity_id").alias("entity_id"))
    return ev.score_links(ev.latest_annotations(_gold(spark, base)), predicted)


def linked_only(df: DataFrame) -> DataFrame:
    return df.where(F.col("status") == LINKED)


# ---------------------------------------------------------------- learned ranking


def learn_link_ranker(spark: SparkSession, base: str) -> DataFrame:
    """Rank the label search's candidates of every gold key with models learnt from the gold links of other documents.

    Returns ``(doc_id, surface, entity_id, rank)``. Saved responses and mentions add
    features. A ranker trained on all documents is saved for new ones; the stage
    table ``link_ranker-model`` holds its path.
    """
    from crawlkb.operators import ranking

    gold = ev.latest_annotations(_gold(spark, base))
    hits = linking.search_candidates(gold.select("surface"), label_index(spark, base))
    candidates = ranking.with_context(ranking.candidate_features(hits), _responses(spark, base), _mentions(spark, base))
    rows = save_stage(ranking.training_rows(gold, candidates), "link_ranker-rows")
    model = ranking.fit_ranker(rows)
    if model is not None:
        path = run_dir(spark, "link_ranker-model")
        model.save(path)
        write_stage(spark.range(1).select(F.lit(path).alias("path")), "link_ranker-model")
    return write_stage(ranking.cross_fitted_ranks(rows), "link_ranker")


# ---------------------------------------------------------------- DuckDB statements of the results
#
# DuckDB statements of what the jobs above return, over views named after the
# input tables. Tests compare each job with its statement.

# Python's whitespace set as an RE2 class (tab to CR, information separators,
# NEL, Unicode spaces and line/paragraph separators).
_WS = r"[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]"

_LINKABLE = "('PERSON', 'ORG', 'GPE')"

MENTIONS_PER_DOCUMENT_SQL = f"""
SELECT doc_id, count(*) AS n_mentions, count(DISTINCT surface) AS n_surfaces,
       count(*) FILTER (WHERE ent_type IN {_LINKABLE}) AS n_linkable
FROM mentions GROUP BY doc_id
"""

FILTER_MENTION_TYPES_SQL = f"SELECT doc_id, surface, ent_type FROM mentions WHERE ent_type IN {_LINKABLE}"

FILTER_MENTION_SHAPE_SQL = """
SELECT doc_id, surface, ent_type FROM mentions
WHERE len(string_split(surface, ' ')) <= 4 AND strpos(surface, '  ') = 0
"""

AMBIGUOUS_LABELS_SQL = """
SELECT label, count(DISTINCT entity_id) AS n_entities, list_sort(list(DISTINCT entity_id)) AS entity_ids
FROM kb_labels GROUP BY label HAVING count(DISTINCT entity_id) >= 2
"""

READ_LABEL_FILE_SQL = "SELECT label, entity_id FROM kb_labels"

LABEL_ENTITY_COMPONENTS_SQL = """
WITH RECURSIVE docs AS (SELECT DISTINCT label, entity_id FROM kb_labels),
adj AS (SELECT DISTINCT a.entity_id AS src, b.entity_id AS dst FROM docs a JOIN docs b USING (label)),
reach(src, dst) AS (
  SELECT src, dst FROM adj
  UNION
  SELECT r.src, a.dst FROM reach r JOIN adj a ON r.dst = a.src
)
SELECT src AS entity_id, min(dst) AS component, count(DISTINCT dst) AS component_size
FROM reach GROUP BY src
"""

# Label documents, their terms and BM25 weights.
_INDEX_CTE = r"""
docs AS (SELECT DISTINCT label, entity_id FROM kb_labels),
doc_terms AS (
  SELECT label, entity_id, regexp_extract_all(lower(label), '[\p{L}\p{Nd}]+') AS terms FROM docs
),
n_docs AS (SELECT count(*) AS n, avg(len(terms)) AS avg_len FROM doc_terms),
tf AS (
  SELECT label, entity_id, term, count(*) AS tf, any_value(n_terms) AS len
  FROM (SELECT label, entity_id, unnest(terms) AS term, len(terms) AS n_terms FROM doc_terms)
  GROUP BY label, entity_id, term
),
df AS (SELECT term, count(*) AS df FROM tf GROUP BY term),
idx AS (
  SELECT tf.term, tf.label, tf.entity_id,
         round(1e6 * ln(1 + (n - df + 0.5) / (df + 0.5)) * tf * 2.2
               / (tf + 1.2 * (0.25 + 0.75 * len / avg_len)))::BIGINT AS weight
  FROM tf JOIN df USING (term), n_docs
)"""

BUILD_LABEL_INDEX_SQL = f"WITH {_INDEX_CTE} SELECT term, label, entity_id, weight FROM idx"

_SURFACE_SCORES_CTE = (
    _INDEX_CTE
    + r""",
surfaces AS (SELECT DISTINCT surface FROM {mentions}),
surface_terms AS (
  SELECT DISTINCT surface, unnest(regexp_extract_all(lower(surface), '[\p{L}\p{Nd}]+')) AS term FROM surfaces
),
scored AS (
  SELECT s.surface, i.label, i.entity_id, sum(i.weight) / 1e6 AS score
  FROM surface_terms s JOIN idx i USING (term) GROUP BY s.surface, i.label, i.entity_id
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY surface ORDER BY score DESC, entity_id, label) AS rank FROM scored
)"""
)

SEARCH_CANDIDATES_SQL = "WITH " + _SURFACE_SCORES_CTE.replace("{mentions}", "mentions") + """
SELECT surface, rank::INT AS rank, label, entity_id, score FROM ranked WHERE rank <= 100
"""

CANDIDATE_BLOWUP_SURFACES_SQL = "WITH " + _SURFACE_SCORES_CTE.replace("{mentions}", "mentions") + """,
counts AS (SELECT surface, count(*) AS n_candidates FROM scored GROUP BY surface HAVING count(*) > 100)
SELECT c.surface, c.n_candidates, (SELECT count(*) FROM mentions m WHERE m.surface = c.surface) AS n_mentions
FROM counts c
"""

_KEPT_MENTIONS = f"""(SELECT doc_id, surface, ent_type FROM mentions
  WHERE ent_type IN {_LINKABLE} AND len(string_split(surface, ' ')) <= 4 AND strpos(surface, '  ') = 0)"""

LINK_MENTIONS_SQL = "WITH kept AS " + _KEPT_MENTIONS + ", " + _SURFACE_SCORES_CTE.replace("{mentions}", "kept") + """,
chosen AS (
  SELECT surface, arg_min(struct_pack(label := label, entity_id := entity_id, score := score),
                          CASE WHEN lower(label) = lower(surface) THEN rank ELSE 1000 + rank END) AS pick
  FROM ranked WHERE rank <= 100 GROUP BY surface
)
SELECT k.doc_id, k.surface, k.ent_type,
       CASE WHEN c.pick IS NULL THEN 'no_candidate' ELSE 'linked' END AS status,
       c.pick.label AS label, c.pick.entity_id AS entity_id, c.pick.score AS score
FROM kept k LEFT JOIN chosen c USING (surface)
"""

# Annotation lines: stripped, split at the first two tabs, last line per key wins.
_ANNOTATION_CTE = r"""
{name}_split AS (
  SELECT file, line_no, regexp_replace(line, '^{ws}+|{ws}+$', '', 'g') AS s FROM {table}
),
{name}_parsed AS (
  SELECT file, line_no,
         regexp_extract(s, '(?s)^([^\t]*)\t([^\t]*)\t(.*)$', 1) AS doc_id,
         regexp_extract(s, '(?s)^([^\t]*)\t([^\t]*)\t(.*)$', 2) AS surface,
         regexp_extract(s, '(?s)^([^\t]*)\t([^\t]*)\t(.*)$', 3) AS entity_id
  FROM {name}_split WHERE regexp_matches(s, '(?s)^[^\t]*\t[^\t]*\t')
),
{name} AS (
  SELECT doc_id, surface, entity_id FROM (
    SELECT *, row_number() OVER (PARTITION BY doc_id, surface ORDER BY file DESC, line_no DESC) AS r
    FROM {name}_parsed) WHERE r = 1
)"""


def _annotations(name: str, table: str) -> str:
    return _ANNOTATION_CTE.replace("{name}", name).replace("{table}", table).replace("{ws}", _WS)


_GOLD_AND_PREDICTED = "WITH " + _annotations("gold", "gold_lines") + "," + _annotations("pred", "prediction_lines")

PARSE_ANNOTATION_LINES_SQL = (
    "WITH "
    + _annotations("pred", "prediction_lines")
    + " SELECT file, line_no, doc_id, surface, entity_id FROM pred_parsed"
)

LATEST_ANNOTATIONS_SQL = "WITH " + _annotations("gold", "gold_lines") + " SELECT * FROM gold"

MATCH_ANNOTATIONS_SQL = _GOLD_AND_PREDICTED + """
SELECT doc_id, surface, g.entity_id AS gold_id, p.entity_id AS predicted_id, g.entity_id = p.entity_id AS correct
FROM gold g JOIN pred p USING (doc_id, surface)
"""

SCORE_LINK_FILES_SQL = _GOLD_AND_PREDICTED + """,
c AS (
  SELECT (SELECT count(*) FROM gold) AS n_gold, (SELECT count(*) FROM pred) AS n_predicted,
         (SELECT count(*) FROM gold g JOIN pred p USING (doc_id, surface) WHERE g.entity_id = p.entity_id) AS n_correct
)
SELECT n_gold, n_predicted, n_correct,
       CASE WHEN n_predicted = 0 THEN NULL ELSE n_correct / n_predicted END AS precision,
       CASE WHEN n_gold = 0 THEN NULL ELSE n_correct / n_gold END AS recall,
       CASE WHEN n_gold + n_predicted = 0 THEN NULL ELSE 2 * n_correct / (n_gold + n_predicted) END AS f1
FROM c
"""

DOCUMENT_LINK_SCORES_SQL = _GOLD_AND_PREDICTED + """,
j AS (
  SELECT coalesce(g.doc_id, p.doc_id) AS doc_id, g.entity_id AS gid, p.entity_id AS pid
  FROM gold g FULL OUTER JOIN pred p USING (doc_id, surface)
),
c AS (
  SELECT doc_id, count(gid) AS n_gold, count(pid) AS n_predicted,
         count(*) FILTER (WHERE gid = pid) AS n_correct
  FROM j GROUP BY doc_id
)
SELECT doc_id, n_gold, n_predicted, n_correct,
       CASE WHEN n_predicted = 0 THEN NULL ELSE n_correct / n_predicted END AS precision,
       CASE WHEN n_gold = 0 THEN NULL ELSE n_correct / n_gold END AS recall,
       2 * n_correct / (n_gold + n_predicted) AS f1
FROM c
"""

LINK_ERROR_REPORT_SQL = _GOLD_AND_PREDICTED + """
SELECT doc_id, surface,
       CASE WHEN g.entity_id IS NULL THEN 'spurious' WHEN p.entity_id IS NULL THEN 'missing' ELSE 'wrong' END AS error,
       g.entity_id AS gold_id, p.entity_id AS predicted_id
FROM gold g FULL OUTER JOIN pred p USING (doc_id, surface)
WHERE g.entity_id IS DISTINCT FROM p.entity_id
"""

# Saved search responses: parsed hits with their 1-based rank.
_HITS_CTE = """
parsed AS (
  SELECT surface, response, json_extract(response, '$.hits.hits') AS hits
  FROM {responses} WHERE json_valid(response)
),
hits AS (
  SELECT surface, response, (i + 1)::INT AS rank,
         json_extract_string(hits, '$[' || i || ']._source.label') AS label,
         json_extract_string(hits, '$[' || i || ']._source.resource') AS entity_id,
         json_extract_string(hits, '$[' || i || ']._score')::DOUBLE AS score
  FROM (SELECT *, unnest(range(json_array_length(hits)::BIGINT)) AS i FROM parsed WHERE json_type(hits) = 'ARRAY')
)"""

FLATTEN_SEARCH_HITS_SQL = (
    "WITH " + _HITS_CTE.replace("{responses}", "search_responses") + " SELECT surface, rank, label, entity_id, score FROM hits"
)

CANDIDATE_PROFILES_SQL = "WITH " + _HITS_CTE.replace("{responses}", "(SELECT DISTINCT * FROM search_responses)") + """
SELECT surface, entity_id, count(*) AS n_hits, coalesce(list_sort(list(DISTINCT label) FILTER (WHERE label IS NOT NULL)), []::VARCHAR[]) AS labels,
       min(rank) AS best_rank, max(score) AS max_score
FROM hits WHERE entity_id IS NOT NULL GROUP BY surface, entity_id
"""

CHOOSE_LINK_SQL = "WITH " + _HITS_CTE.replace("{responses}", "(SELECT DISTINCT surface, response FROM search_responses)") + """,
picks AS (
  SELECT surface, response,
         arg_min(struct_pack(rank := rank, label := label, entity_id := entity_id, score := score),
                 CASE WHEN rank <= 100 AND lower(label) = lower(surface) THEN rank ELSE 1000 + rank END) AS pick
  FROM hits GROUP BY surface, response
),
usable AS (
  SELECT surface, response FROM parsed WHERE json_type(hits) = 'ARRAY'
)
SELECT d.surface,
       CASE WHEN u.response IS NULL THEN 'error' WHEN p.pick IS NULL THEN 'no_candidate' ELSE 'linked' END AS status,
       p.pick.rank AS rank, p.pick.label AS label, p.pick.entity_id AS entity_id, p.pick.score AS score
FROM (SELECT DISTINCT surface, response FROM search_responses) d
LEFT JOIN usable u ON d.surface = u.surface AND d.response = u.response
LEFT JOIN picks p ON d.surface = p.surface AND d.response = p.response
"""
