"""What the links and relations of a crawl say about entities: company, trends, gaps, a graph, and the linker's cut-off."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crawlkb.functions.text import CRLF2, collapse_ws, decoded_utf8, header_value, lower_terms
from crawlkb.operators.linking import linkable_mentions
from crawlkb.operators.relations import typed_relations
from crawlkb.session import save_stage
from crawlkb.sources.warc import KEY_HEADER

# A date, and perhaps a time and a zone; without a zone it is UTC.
ISO_TIME = r"^(\d{4}-\d\d-\d\d)(?:T(\d\d:\d\d)(:\d\d(?:\.\d+)?)?(Z|[+-]\d\d:?\d\d)?)?$"

PAIR_BLOCK = 1_000  # entities of a document whose pairs one key holds


def related_entities(links: DataFrame) -> DataFrame:
    """``(entity_a, entity_b, n_documents, similarity)`` for all entities that some document of ``links`` names together.

    The entities of a document are dealt into blocks, and each pair of blocks is a
    join key of its own, so a document with very many entities is spread over tasks.
    """
    named = save_stage(links.select("doc_id", "entity_id").distinct(), "document_entities")
    sizes = named.groupBy("doc_id").agg(F.ceil(F.count(F.lit(1)) / PAIR_BLOCK).cast("int").alias("blocks"))
    placed = named.join(sizes, "doc_id").withColumn("own", F.pmod(F.xxhash64("entity_id"), "blocks").cast("int"))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    first = placed.select("doc_id", F.col("own").alias("i"), F.col("other").alias("j"), F.col("entity_id").alias("entity_a"))
    second = placed.select("doc_id", F.col("other").alias("i"), F.col("own").alias("j"), F.col("entity_id").alias("entity_b"))
    pairs = first.join(second, ["doc_id", "i", "j"]).where("entity_a < entity_b")
    counts = pairs.groupBy("entity_a", "entity_b").agg(F.count(F.lit(1)).alias("n_documents"))
    reach = named.groupBy("entity_id").agg(F.count(F.lit(1)).alias("n"))
    either = F.col("n_a") + F.col("n_b") - F.col("n_documents")
    return (
        counts.join(reach.select(F.col("entity_id").alias("entity_a"), F.col("n").alias("n_a")), "entity_a")
        .join(reach.select(F.col("entity_id").alias("entity_b"), F.col("n").alias("n_b")), "entity_b")
        .select("entity_a", "entity_b", "n_documents", (F.col("n_documents") / either).alias("similarity"))
    )


def totals_from_highest(rows: DataFrame, by: str, *values: str) -> DataFrame:
    """``rows``, distinct in ``by``, with each value replaced by its total over all rows of the same or a higher ``by``.

    Rows are sorted by ranges; totals run within each range and start from the sum
    of the ranges above, of which the driver sees one row each.
    """
    ranged = rows.repartitionByRange(F.desc(by)).withColumn("part", F.spark_partition_id())
    saved = save_stage(ranged, "ranges")
    before, starts = [0] * len(values), []
    for part, *sums in saved.groupBy("part").agg(*[F.sum(v) for v in values]).orderBy("part").collect():
        starts.append((part, *before))
        before = [a + b for a, b in zip(before, sums)]
    names = [f"before_{v}" for v in values]
    offsets = rows.sparkSession.createDataFrame(starts, ", ".join(["part int", *[f"{n} long" for n in names]]))
    order = Window.partitionBy("part").orderBy(F.desc(by)).rowsBetween(Window.unboundedPreceding, 0)
    totals = {v: F.sum(v).over(order) + F.col(n) for v, n in zip(values, names)}
    return saved.join(F.broadcast(offsets), "part").withColumns(totals).select(rows.columns)


def link_threshold_curve(links: DataFrame, gold: DataFrame) -> DataFrame:
    """Precision, recall and F1 at each score of ``(doc_id, surface, entity_id, score)`` links, taken as the least allowed.

    A key predicts the entity of its best link, the smallest id of equal ones.
    ``gold`` has one ``entity_id`` per ``(doc_id, surface)``.
    """
    best = links.groupBy("doc_id", "surface").agg(F.min(F.struct((-F.col("score")).alias("falling"), "entity_id")).alias("best"))
    truth = gold.select("doc_id", "surface", F.col("entity_id").alias("truth"))
    judged = best.join(truth, ["doc_id", "surface"], "left")
    correct = F.count_if(F.col("best.entity_id") == F.col("truth")).alias("n_correct")
    counts = judged.groupBy((-F.col("best.falling")).alias("threshold")).agg(F.count(F.lit(1)).alias("n_predicted"), correct)
    n_gold, right = F.lit(gold.count()), F.col("n_correct")
    return totals_from_highest(counts, "threshold", "n_predicted", "n_correct").select(
        "*",
        (right / F.col("n_predicted")).alias("precision"),
        F.when(n_gold > 0, right / n_gold).alias("recall"),
        (2 * right / (F.col("n_predicted") + n_gold)).alias("f1"),
    )


def _name(c: str) -> Column:
    return collapse_ws(F.lower(F.col(c)))


def resolve_relations(relations: DataFrame, labels: DataFrame) -> DataFrame:
    """Typed relations with ``subject_id`` and ``object_id``, the smallest entity called so; null where none is.

    Case and white space don't matter. An object is only looked up among labels of its type.
    """
    named = labels.select(_name("label").alias("name"), "ent_type", "entity_id")
    subjects = named.groupBy(F.col("name").alias("subject_name")).agg(F.min("entity_id").alias("subject_id"))
    objects = named.groupBy(F.col("name").alias("object_name"), F.col("ent_type").alias("object_type")).agg(F.min("entity_id").alias("object_id"))
    found = typed_relations(relations).withColumns({"subject_name": _name("subject"), "object_name": _name("object")})
    found = found.join(subjects, "subject_name", "left").join(objects, ["object_name", "object_type"], "left")
    return found.select("doc_id", "subject", "object_type", "object", "subject_id", "object_id")


def graph_edges(resolved: DataFrame) -> DataFrame:
    """``(subject_id, object_type, object_id, n_rows, n_documents)`` of relations that have both ends."""
    whole = resolved.where(F.col("subject_id").isNotNull() & F.col("object_id").isNotNull())
    return whole.groupBy("subject_id", "object_type", "object_id").agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("doc_id").alias("n_documents"))


def missing_entities(mentions: DataFrame, labels: DataFrame) -> DataFrame:
    """``(name, surface, ent_type, n_mentions, n_documents)`` of names that no label has, whatever their case and punctuation.

    ``surface`` and ``ent_type`` are the most frequent ones. Equal mentions are
    counted before they move, so a name with a third of all mentions is a few rows.
    """
    name = F.array_join(lower_terms("surface"), " ")
    known = labels.select(F.array_join(lower_terms("label"), " ").alias("name")).distinct()
    kept = linkable_mentions(mentions).select(name.alias("name"), "surface", "ent_type", "doc_id").where("name != ''")
    counted = kept.groupBy("name", "surface", "ent_type", "doc_id").agg(F.count(F.lit(1)).alias("n"))
    counted = save_stage(counted.join(known, "name", "left_anti"), "unknown_names")

    def most_frequent(column: str) -> DataFrame:
        sums = counted.groupBy("name", column).agg(F.sum("n").alias("n"))
        return sums.groupBy("name").agg(F.min(F.struct((-F.col("n")).alias("n"), column))[column].alias(column))

    reach = counted.groupBy("name").agg(F.sum("n").alias("n_mentions"), F.count_distinct("doc_id").alias("n_documents"))
    found = reach.join(most_frequent("surface"), "name").join(most_frequent("ent_type"), "name")
    return found.select("name", "surface", "ent_type", "n_mentions", "n_documents")


def crawl_days(records: DataFrame) -> DataFrame:
    """``(doc_id, day)``: the UTC day on which each document of ``(record)`` archive rows was first crawled.

    Only the first header block of a record is decoded; its body is never exchanged.
    """
    head = decoded_utf8(F.substring_index(F.col("record").cast("string"), CRLF2, 1).cast("binary"))
    found = records.select(head.alias("head")).select(header_value("head", KEY_HEADER).alias("doc_id"), header_value("head", "WARC-Date").alias("date"))
    part = lambda i, missing: F.when(F.regexp_extract("date", ISO_TIME, i) == "", missing).otherwise(F.regexp_extract("date", ISO_TIME, i))
    time = F.concat(part(1, "no date"), F.lit("T"), part(2, "00:00"), part(3, ":00"), part(4, "Z")).try_cast("timestamp")
    found = found.withColumn("time", time).where("doc_id != '' and time is not null")
    first = found.groupBy("doc_id").agg(F.min("time").alias("time"))
    return first.select("doc_id", F.to_date(F.to_utc_timestamp("time", F.current_timezone())).alias("day"))


def entity_trends(links: DataFrame, days: DataFrame) -> DataFrame:
    """``(entity_id, day, n_documents, share)``: how many of each day's documents link to each entity."""
    totals = days.groupBy("day").agg(F.count(F.lit(1)).alias("all"))
    dated = links.select("entity_id", "doc_id").distinct().join(days, "doc_id")
    counts = dated.groupBy("entity_id", "day").agg(F.count(F.lit(1)).alias("n_documents"))
    return counts.join(totals, "day").select("entity_id", "day", "n_documents", (F.col("n_documents") / F.col("all")).alias("share"))
