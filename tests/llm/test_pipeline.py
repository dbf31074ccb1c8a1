"""Stages of the corpus pipeline on small tables."""

import corpus_pipeline

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def test_without_labels_all_documents_stay(spark, tmp_path):
    docs = spark.createDataFrame([(i, f"text {i}", "en", "web", 6) for i in range(5)], DOCUMENTS)
    for name, rows in (("none", []), ("of others", [(99, 1)])):
        spark.createDataFrame(rows, "doc_id long, toxic int").write.parquet(f"{tmp_path}/{name}/labels.parquet")
        assert corpus_pipeline.drop_toxic(spark, docs, f"{tmp_path}/{name}").count() == 5
