"""Corpus preparation for model training: from raw documents to packed token sequences.

``STAGES`` lists the steps in order. Each takes a session, the documents that the
step before has kept and the folder of tables, and returns the documents that go
on; the last returns the packed pieces. ``run`` applies them all to ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlkb.llm import jobs, near_text, repeats, secrets, toxicity
from crawlkb.plans.tables import table
from crawlkb.session import run_dir

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_toxic(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that the classifier, trained on ``labels``, gives less than an even chance of being toxic; all if no document has a label."""
    model = toxicity.train(docs, table(spark, base, "labels"))
    if not model.n_labelled:
        return docs.select(COLUMNS)
    scored = toxicity.score_toxicity(docs, model)
    return scored.where("toxicity < 0.5").select(COLUMNS)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document of each group of near-duplicates, the one of smallest ``doc_id``; those without an id all stay."""
    kept = near_text.near_duplicates(docs).where("doc_id = component_id").select("doc_id").distinct()
    return docs.join(kept, "doc_id").dropDuplicates(["doc_id"]).unionByName(docs.where("doc_id is null")).select(COLUMNS)


def cut_repeats(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """All documents, without the passages of 400 bytes and more that occur elsewhere too."""
    found = repeats.remove_repeats(docs).withColumn("text", F.when(F.col("n_removed") > 0, repeats.as_text("kept")).otherwise(F.col("text")))
    return found.withColumn("n_chars", F.length("text").cast("long")).select(COLUMNS)


def mask_secrets(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """All documents, with a mark in place of each secret."""
    found = secrets.scan_secrets(docs, redact=True)
    return found.withColumn("n_chars", F.length("text").cast("long")).select(COLUMNS)


def pack(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """The place of every piece of every document in sequences of 4096 tokens."""
    return jobs.pack_sequences(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeats),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is saved as Parquet in the shared folder and read again."""
    path = run_dir(spark, "corpus")
    docs = table(spark, base, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, base).write.parquet(f"{path}/{number}")
        docs = spark.read.parquet(f"{path}/{number}")
    return docs
