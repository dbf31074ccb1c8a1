"""Reports on entities and on the linker, from links, relations and mentions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlkb.operators import evaluation as ev
from crawlkb.operators import insights, linking
from crawlkb.operators.importance import page_rank
from crawlkb.plans.tables import table
from crawlkb.session import save_stage
from crawlkb.sources.stages import read_stage, write_stage


def _accepted(spark: SparkSession, base: str) -> DataFrame:
    """Accepted links of the linker's stage lines, with their scores."""
    links = linking.filter_resolved(linking.readable_links(linking.decode_links(table(spark, base, "link_lines"))))
    return linking.filter_label_contains(linking.filter_ascii(linking.filter_surface_form(links)))


def related_entities(spark: SparkSession, base: str) -> DataFrame:
    """Entities that documents name together, and how strongly they belong together."""
    return insights.related_entities(_accepted(spark, base))


def link_threshold_curve(spark: SparkSession, base: str) -> DataFrame:
    """Precision, recall and F1 of the linker for every least score, to choose a cut-off."""
    gold = ev.latest_annotations(ev.parse_annotations(table(spark, base, "gold_lines")))
    return insights.link_threshold_curve(_accepted(spark, base), gold)


def build_knowledge_graph(spark: SparkSession, base: str) -> DataFrame:
    """Relations between entities, saved as the stage table ``knowledge_graph``; those with an unknown end go to ``knowledge_graph-unmatched``."""
    resolved = save_stage(insights.resolve_relations(table(spark, base, "relation_rows"), table(spark, base, "kb_labels")), "resolved_relations")
    write_stage(resolved.where(F.col("subject_id").isNull() | F.col("object_id").isNull()), "knowledge_graph-unmatched")
    return write_stage(insights.graph_edges(resolved), "knowledge_graph")


def entity_importance(spark: SparkSession, base: str) -> DataFrame:
    """How central each entity is among the relations, to choose between entities that share a name."""
    edges = insights.graph_edges(insights.resolve_relations(table(spark, base, "relation_rows"), table(spark, base, "kb_labels")))
    return page_rank(edges.select("subject_id", "object_id")).toDF("entity_id", "n_facts", "importance")


def missing_entities(spark: SparkSession, base: str) -> DataFrame:
    """Names that pages mention but the knowledge base lacks, as a work list for extending it."""
    return insights.missing_entities(table(spark, base, "mentions"), table(spark, base, "kb_labels"))


def entity_trends(spark: SparkSession, base: str) -> DataFrame:
    """Each entity's share of every day's documents."""
    return insights.entity_trends(_accepted(spark, base), insights.crawl_days(table(spark, base, "crawl_records")))
