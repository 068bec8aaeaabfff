from pyspark.sql import functions as F

import corpus_pipeline
from batchyard.llm import quality_classifier, substring_dedup, toxicity


def made_up_text(name, n):
    return " ".join(f"{name}{i}" for i in range(n))


def deduplicated(spark, rows):
    docs = spark.createDataFrame([(i, t, len(t)) for i, t in rows], "doc_id long, text string, n_chars long")
    for stage in (corpus_pipeline.one_of_near_copies, corpus_pipeline.remove_repeated_passages):
        docs = stage(spark, docs, "")
    return sorted(((r.doc_id, r.text) for r in docs.collect()), key=str)


def test_one_of_repeated_rows_stays(spark):
    long, short, other = made_up_text("a", 60), made_up_text("b", 10), made_up_text("c", 50)
    rows = [(1, long), (1, long), (2, short), (2, short), (3, other), (4, long)]
    assert deduplicated(spark, rows) == [(1, long), (2, short), (3, other)]


def test_rows_without_doc_id_are_documents_too(spark, small_dir):
    texts = [made_up_text(name, 60) for name in "abc"]
    shared = made_up_text("s", 40)
    rows = [(None, texts[0]), (None, texts[1] + " " + shared), (None, texts[0]), (5, texts[2] + " " + shared)]
    assert deduplicated(spark, rows) == sorted([(None, texts[0]), (None, texts[1]), (5, texts[2])], key=str)
    docs = spark.createDataFrame([(None, texts[0], 1), (7, texts[1], 1)], "doc_id long, text string, n_chars long")
    assert {r.doc_id for r in corpus_pipeline.reject_toxic(spark, docs, small_dir).collect()} == {None, 7}


def test_repeats_among_rows_without_doc_id(spark):
    text = made_up_text("a", 60)
    docs = spark.createDataFrame([(None, text), (None, text), (None, made_up_text("b", 40))], "doc_id long, text string")
    rows = substring_dedup.remove_repeats(docs).collect()
    assert sorted((r.n_words, r.n_removed) for r in rows) == [(40, 0), (60, 60), (60, 60)]


def test_judging_stages_keep_rows_as_they_are(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").withColumn("_score", F.lit("mine"))
    docs = docs.unionAll(docs.limit(5))
    for stage, judged in ((corpus_pipeline.reject_toxic, lambda labels: toxicity.toxicity(
            docs, toxicity.fit_on_labels(docs, labels)).where("not toxic")),
            (corpus_pipeline.reject_low_quality, lambda labels: quality_classifier.quality(
                docs, quality_classifier.fit_on_labels(docs, labels)).where("predicted = 1"))):
        kept = stage(spark, docs, small_dir)
        assert kept.schema == docs.schema and kept.exceptAll(docs).isEmpty()
        expected = judged(spark.read.parquet(f"{small_dir}/labels.parquet")).select("doc_id").collect()
        assert sorted(r.doc_id for r in kept.collect()) == sorted(r.doc_id for r in expected) != []
        assert stage(spark, docs.limit(0), small_dir).collect() == []
