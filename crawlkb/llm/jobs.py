"""Corpus jobs over a folder of tables: each takes a session and the folder and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlkb.llm import encoding, language, near_text, near_vectors, nearest, packing, repeats, resampling, secrets, segmentation, token_store, toxicity, trie_encoding
from crawlkb.plans.tables import table
from crawlkb.session import run_dir, shared_dir, ship_package

SEQUENCE_TOKENS = 4096


def store_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Write all documents' tokens to token files, then describe each document as read back from them."""
    path = run_dir(spark, "tokens")
    token_store.write_tokens(table(spark, base, "documents"), path)
    found = token_store.read_tokens(spark, path)
    return found.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def pack_sequences(docs: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenise documents and pack them, best fit, into as few sequences of ``capacity`` ids as found.

    One row per piece: where it stands in its document (``piece``, ``start``,
    ``length``) and in its sequence (``sequence_id``, ``offset``).
    """
    shared_dir(docs.sparkSession)
    pieces = encoding.cut_documents(docs, capacity).select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    pieces = pieces.withColumn("piece_id", F.monotonically_increasing_id()).checkpoint()
    return pieces.join(packing.pack(pieces, capacity), "piece_id").drop("piece_id")


def packed_documents(spark: SparkSession, base: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens."""
    return pack_sequences(table(spark, base, "documents"))


def scanned_documents(spark: SparkSession, base: str) -> DataFrame:
    """Secrets in every document: counts by credential kind, a digest of their spans, and all spans as text."""
    found = secrets.scan_secrets(table(spark, base, "documents"))
    of_kind = lambda *kinds: F.filter("secret_spans", lambda s: s["kind"].isin(*kinds))
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    counts = [F.size(of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in secrets.KINDS[:3]]
    digest = F.sha2(written(of_kind(*secrets.KINDS[:3])), 256).alias("base_sha256")
    return found.select("doc_id", *counts, digest, written(F.col("secret_spans")).alias("spans"))


def near_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """Groups of near-duplicate documents; one document of each group is marked as kept."""
    found = near_text.near_duplicates(table(spark, base, "documents"))
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def near_duplicate_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """Links and groups of near-duplicate embeddings of one label; one vector of each group is marked as kept."""
    found = near_vectors.near_duplicate_vectors(table(spark, base, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def nearest_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """The 20 nearest others of every embedding whose id is divisible by 20."""
    return nearest.nearest_neighbours(table(spark, base, "embeddings"), F.col("vec_id") % 20 == 0)


def _share(parts: int) -> Column:
    """A document's part of a fixed split by its id; null ids count as the text 'null'."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("null"))) % parts


def toxic_documents(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of every document; the fifth of the ids marked ``held_out`` plays no part in training."""
    docs = table(spark, base, "documents")
    model = toxicity.train(docs, table(spark, base, "labels").where(_share(5) != 0))
    found = toxicity.score_toxicity(docs, model).select("doc_id", (_share(5) == 0).alias("held_out"), F.col("toxicity").alias("score"))
    return found.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Language of every document; the third of the ids marked ``held_out`` plays no part in training."""
    docs = table(spark, base, "documents")
    found = language.identify_languages(docs, language.train(docs.where(_share(3) != 1)))
    return found.select("doc_id", (_share(3) == 1).alias("held_out"), F.col("language").alias("lang_pred"), F.col("confidence").alias("score"), "accepted")


def document_segmentations(spark: SparkSession, base: str) -> DataFrame:
    """The three best SentencePiece segmentations of every document, and a digest of the text each decodes to."""
    ship_package(spark)
    found = segmentation.encode_n_best(table(spark, base, "documents"), decoded="decoded")
    return found.select(
        "doc_id",
        "rank",
        "score",
        (F.octet_length("ids") / 4).cast("long").alias("n_pieces"),
        F.crc32("ids").alias("ids_crc32"),
        F.crc32(F.col("decoded").cast("binary")).alias("text_crc32"),
    )


def documents_without_repeats(spark: SparkSession, base: str) -> DataFrame:
    """What is left of every document once 400-byte strings that occur twice are removed."""
    found = repeats.remove_repeats(table(spark, base, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def encoded_documents(spark: SparkSession, base: str) -> DataFrame:
    """Byte-pair ids of every document and the text that they decode to, each as a digest."""
    found = trie_encoding.encode_documents(table(spark, base, "documents").select("doc_id", "text"), decoded="decoded")
    return found.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def resampled_documents(spark: SparkSession, base: str) -> DataFrame:
    """Draw a twentieth of the documents, those most like the benchmark texts first."""
    return resampling.resample(table(spark, base, "documents"), table(spark, base, "benchmark"))
