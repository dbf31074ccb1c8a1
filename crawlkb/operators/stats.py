"""Profiles of the mention and link stages, exact and approximate.

The approximate reports use Spark's sketches (HyperLogLog++ for distinct counts,
Greenwald-Khanna for quantiles), which merge map-side and never gather a group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlkb.functions.literals import LINKED
from crawlkb.operators.linking import LINKABLE_TYPES, TOP_K, count_candidates, rejection_reason, surface_sets

# Relative standard deviation of the distinct-count sketch (about 1%).
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile sketch: rank error about 1 / accuracy.
QUANTILE_ACCURACY = 10_000


def mentions_per_document(mentions: DataFrame) -> DataFrame:
    """Per document: mention rows, distinct surfaces and linkable-type rows."""
    return mentions.groupBy("doc_id").agg(
        F.count(F.lit(1)).alias("n_mentions"),
        F.countDistinct("surface").alias("n_surfaces"),
        F.count_if(F.coalesce(F.col("ent_type").isin(*LINKABLE_TYPES), F.lit(False))).alias("n_linkable"),
    )


def approx_distinct_surfaces(mentions: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct surfaces per entity type (NULL is its own group)."""
    return mentions.groupBy("ent_type").agg(F.approx_count_distinct("surface", rsd).alias("n_surfaces"))


def approx_mention_quantiles(mentions: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Mentions per document: count, approximate median, p90, p99 and exact maximum."""
    per_doc = mentions.groupBy("doc_id").agg(F.count(F.lit(1)).alias("m"))
    q = F.percentile_approx("m", [0.5, 0.9, 0.99], accuracy)
    return per_doc.agg(
        F.count(F.lit(1)).alias("n_documents"), q.alias("q"), F.max("m").alias("max_mentions")
    ).select(
        "n_documents",
        F.get("q", 0).cast("long").alias("p50"),
        F.get("q", 1).cast("long").alias("p90"),
        F.get("q", 2).cast("long").alias("p99"),
        F.col("max_mentions").cast("long").alias("max_mentions"),
    )


def top_surfaces(mentions: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` most frequent surfaces with their counts.

    Counts combine map-side and the top ``n`` is taken per partition before the
    final merge, so no step holds more than the distinct surfaces of one task.
    """
    counts = mentions.groupBy("surface").agg(F.count(F.lit(1)).alias("n_mentions"))
    return counts.orderBy(F.desc("n_mentions"), "surface").limit(n)


def link_outcome_counts(decoded: DataFrame) -> DataFrame:
    """Stage lines per outcome, with distinct surfaces (NULL for unreadable lines)."""
    return decoded.groupBy("status").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.when(F.col("status") == "unreadable", F.lit(None).cast("long"))
        .otherwise(F.countDistinct("surface"))
        .alias("n_surfaces"),
    )


def rejection_reasons(links: DataFrame) -> DataFrame:
    """Linked lines per first failed acceptance rule (or ``accepted``)."""
    return links.where(F.col("status") == LINKED).groupBy(rejection_reason().alias("reason")).agg(
        F.count(F.lit(1)).alias("n_lines")
    )


def exact_match_rates(links: DataFrame) -> DataFrame:
    """How often the chosen label equals the surface, ignoring case and exactly."""
    linked = links.where(F.col("status") == LINKED)
    return linked.agg(
        F.count(F.lit(1)).alias("n_linked"),
        F.count_if(F.lower("surface") == F.lower("label")).alias("n_exact_ignore_case"),
        F.count_if(F.col("surface") == F.col("label")).alias("n_exact_case"),
    )


def entity_mention_counts(links: DataFrame) -> DataFrame:
    """Per linked entity: lines, distinct documents and distinct surfaces."""
    return links.where(F.col("status") == LINKED).groupBy("entity_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.countDistinct("doc_id").alias("n_documents"),
        F.countDistinct("surface").alias("n_surfaces"),
    )


def inconsistent_surface_links(links: DataFrame) -> DataFrame:
    """Surfaces whose lines disagree on ``(status, entity_id)``; NULL ids count as a value."""
    outcome = F.struct("status", F.coalesce(F.col("entity_id"), F.lit("\u0000null")).alias("e"))
    return (
        links.groupBy("surface")
        .agg(
            F.countDistinct(outcome).alias("n_outcomes"),
            F.count(F.lit(1)).alias("n_lines"),
            F.countDistinct("doc_id").alias("n_documents"),
        )
        .where(F.col("n_outcomes") > 1)
    )


def candidate_blowup_surfaces(mentions: DataFrame, index: DataFrame, limit: int = TOP_K) -> DataFrame:
    """Surfaces whose search returns more than ``limit`` label documents (uncapped count)."""
    named = surface_sets(mentions)
    counts = count_candidates(named.select("terms").distinct(), index)
    n_cand = named.join(counts.where(F.col("n_candidates") > limit), "terms")
    n_ment = mentions.groupBy("surface").agg(F.count(F.lit(1)).alias("n_mentions"))
    return n_cand.join(n_ment, "surface").select(
        "surface", "n_candidates", "n_mentions"
    )
