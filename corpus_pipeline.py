"""A corpus pipeline: from raw documents to packed training sequences.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame.  It is written to the
shared checkpoint folder and read again as the next stage's ``docs``.  All stages but the
last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchyard.llm import ngram_join, packing, quality_classifier, substring_dedup, toxicity
from batchyard.llm.storage import materialize, number_rows, read_table


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are not toxic."""
    model = toxicity.fit_on_labels(docs, read_table(spark, sf_dir, "labels"))
    return toxicity.clean_rows(docs, model)


def reject_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = quality_classifier.fit_on_labels(docs, read_table(spark, sf_dir, "labels"))
    return quality_classifier.good_rows(docs, model)


def one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near copies, that with the smallest doc_id; of rows with the
    same doc_id too, only one stays."""
    rows = number_rows(docs)
    groups = ngram_join.ngram_groups(rows.select(F.col("_row").alias("doc_id"), "text")).select(
        F.col("doc_id").alias("_row"), "component_id")
    first = rows.select("_row", "doc_id").join(groups, "_row").groupBy("component_id").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row")).alias("first"))
    return rows.join(first.select("first._row"), "_row", "left_semi").select(docs.columns)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that occur elsewhere too.  Texts that lose words have
    single spaces between the others; documents that lose all their words go."""
    rows = number_rows(docs)
    found = substring_dedup.remove_from_rows(rows).where("n_removed > 0").select("_row", F.col("kept").alias("_kept"))
    text = F.coalesce("_kept", "text")
    return (rows.join(found, "_row", "left").where("_kept is null or _kept <> ''")
            .withColumn("text", text)
            .withColumn("n_chars", F.when(F.col("_kept").isNull(), F.col("n_chars")).otherwise(F.length(text).cast("long")))
            .select(docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents packed into training sequences."""
    return packing.packed_sequences(docs)


STAGES = [
    ("toxicity", reject_toxic),
    ("quality classifier", reject_low_quality),
    ("n-gram Jaccard join", one_of_near_copies),
    ("substring dedup", remove_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
