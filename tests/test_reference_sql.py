"""Each job against its DuckDB statement, on the smallest tables and the odd-rows copy."""

import pytest
from compare import diff, duckdb_over, rows_of_spark, rows_of_sql
from folders import FOLDERS, data_dir

from crawlkb.plans import link, parse

CASES = {
    "mentions_per_document": (link.mentions_per_document, link.MENTIONS_PER_DOCUMENT_SQL),
    "filter_mention_types": (link.filter_mention_types, link.FILTER_MENTION_TYPES_SQL),
    "filter_mention_shape": (link.filter_mention_shape, link.FILTER_MENTION_SHAPE_SQL),
    "ambiguous_labels": (link.ambiguous_labels, link.AMBIGUOUS_LABELS_SQL),
    "read_label_file": (link.read_label_file, link.READ_LABEL_FILE_SQL),
    "label_entity_components": (link.label_entity_components, link.LABEL_ENTITY_COMPONENTS_SQL),
    "build_label_index": (link.build_label_index, link.BUILD_LABEL_INDEX_SQL),
    "search_candidates": (link.search_candidates, link.SEARCH_CANDIDATES_SQL),
    "candidate_blowup_surfaces": (link.candidate_blowup_surfaces, link.CANDIDATE_BLOWUP_SURFACES_SQL),
    "link_mentions": (link.link_mentions, link.LINK_MENTIONS_SQL),
    "parse_annotation_lines": (link.parse_annotation_lines, link.PARSE_ANNOTATION_LINES_SQL),
    "latest_annotations": (link.latest_annotations, link.LATEST_ANNOTATIONS_SQL),
    "match_annotations": (link.match_annotations, link.MATCH_ANNOTATIONS_SQL),
    "score_link_files": (link.score_link_files, link.SCORE_LINK_FILES_SQL),
    "document_link_scores": (link.document_link_scores, link.DOCUMENT_LINK_SCORES_SQL),
    "link_error_report": (link.link_error_report, link.LINK_ERROR_REPORT_SQL),
    "flatten_search_hits": (link.flatten_search_hits, link.FLATTEN_SEARCH_HITS_SQL),
    "candidate_profiles": (link.candidate_profiles, link.CANDIDATE_PROFILES_SQL),
    "choose_link": (link.choose_link, link.CHOOSE_LINK_SQL),
    "typed_relations": (parse.typed_relations, parse.TYPED_RELATIONS_SQL),
    "normalize_relations": (parse.normalize_relations, parse.NORMALIZE_RELATIONS_SQL),
    "clean_relations": (parse.clean_relations, parse.CLEAN_RELATIONS_SQL),
    "relation_counts": (parse.relation_counts, parse.RELATION_COUNTS_SQL),
    "explode_mention_lists": (parse.explode_mention_lists, parse.EXPLODE_MENTION_LISTS_SQL),
    "content_tokens": (parse.content_tokens, parse.CONTENT_TOKENS_SQL),
    "acronym_mentions": (parse.acronym_mentions, parse.ACRONYM_MENTIONS_SQL),
    "annotate_tokens": (parse.annotate_tokens, parse.ANNOTATE_TOKENS_SQL),
    "token_map": (parse.token_map, parse.TOKEN_MAP_SQL),
    "tokenize_sentences": (parse.tokenize_sentences, parse.TOKENIZE_SENTENCES_SQL),
    "merge_tag_runs": (parse.merge_tag_runs, parse.MERGE_TAG_RUNS_SQL),
    "dedupe_sentence_mentions": (parse.dedupe_sentence_mentions, parse.DEDUPE_SENTENCE_MENTIONS_SQL),
    "merge_spans": (parse.merge_spans, parse.MERGE_SPANS_SQL),
    "subject_object_relations": (parse.subject_object_relations, parse.SUBJECT_OBJECT_RELATIONS_SQL),
    "preposition_relations": (parse.preposition_relations, parse.PREPOSITION_RELATIONS_SQL),
    "extract_relations_from_parse": (parse.extract_relations_from_parse, parse.EXTRACT_RELATIONS_FROM_PARSE_SQL),
}


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, name, folder):
    job, sql = CASES[name]
    base = data_dir(folder)
    got = rows_of_spark(job(spark, base))
    want = rows_of_sql(duckdb_over(base), sql)
    assert diff(got, want) == ""
