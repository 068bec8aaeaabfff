"""Quality rules in DataFrame expressions alone.

Simple counts rule out texts that are too short or repeat themselves.  The others are
judged by a log-likelihood ratio: words and pairs of neighbours hash to buckets, whose
shares among trusted documents are compared with their shares in the whole corpus.  The
mean over a text's buckets says whether it reads like a trusted one, whatever its length.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from batchyard.llm.storage import read_table

BUCKETS = 10_000
LEAST_RATIO = -0.25
BROADCAST_ROWS = 2_000_000
_BETWEEN = "[\\x20\\x09-\\x0D]+"
_SPACES = " \t\n\x0b\x0c\r"
_SYMBOLS = "#*$%&|<>"


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), _BETWEEN), "")


def _length_without(text: Column, characters: str) -> Column:
    return F.length(F.translate(text, characters, ""))


def _buckets(hashes: Column) -> Column:
    """Bucket of each word and of each word with its predecessor."""
    return F.concat(F.transform(hashes, lambda x: F.pmod(x, F.lit(BUCKETS)).cast("int")),
                    F.zip_with(F.slice(hashes, 2, F.greatest(F.size(hashes), F.lit(1))), F.slice(hashes, 1, F.greatest(F.size(hashes) - 1, F.lit(0))),
                               lambda a, b: F.pmod(F.xxhash64(a, b), F.lit(BUCKETS)).cast("int")))


def bucket_ratios(docs: DataFrame, trusted: DataFrame) -> list[float]:
    """Log ratio of each bucket's share among ``trusted`` (doc_id) to its share in ``docs``.

    Counts cover all documents.  Without trusted documents every ratio is 0."""
    trusted = trusted.select("doc_id").distinct().withColumn("trusted", F.lit(1))
    if trusted.count() <= BROADCAST_ROWS:
        trusted = F.broadcast(trusted)
    found = (docs.select("doc_id", F.transform(_words(F.col("text")), lambda w: F.xxhash64(w)).alias("hashes"))
             .join(trusted, "doc_id", "left")
             .select(F.coalesce("trusted", F.lit(0)).alias("trusted"), F.explode(_buckets(F.col("hashes"))).alias("bucket"))
             .groupBy("bucket").agg(F.count("*").alias("n"), F.sum("trusted").alias("n_trusted")).collect())
    everywhere, among = [1.0] * BUCKETS, [1.0] * BUCKETS
    for row in found:
        everywhere[row.bucket] += row.n
        among[row.bucket] += row.n_trusted
    if sum(among) == BUCKETS:
        return [0.0] * BUCKETS
    shift = math.log(sum(everywhere) / sum(among))
    return [math.log(a / b) + shift for a, b in zip(among, everywhere)]


def _repeated_places(sorted_: Column) -> Column:
    """Places of the values that occur twice or more; ``sorted_`` holds (value, place)."""
    value = lambda i: F.get(sorted_, i)["value"]
    return F.sort_array(F.transform(
        F.filter(sorted_, lambda x, i: F.coalesce(value(i) == value(i - 1), F.lit(False))
                 | F.coalesce(value(i) == value(i + 1), F.lit(False))), lambda x: x["place"]))


def rate(docs: DataFrame, ratios: list[float], least_ratio: float = LEAST_RATIO) -> DataFrame:
    """Return the counts and the verdict for each row of ``docs`` (doc_id, text).

    Columns: doc_id, n_words, word_chars (characters in words), n_symbols (characters of
    ``#*$%&|<>``), n_dup_lines (lines with a word that equal an earlier line),
    n_repeat_words (words in 3-word windows found twice or more in the text), base_failed
    (under 50 words, or more than half of them repeated), kept and ratio (the mean log
    ratio).  A null or empty text has no words and fails.
    """
    text = F.coalesce("text", F.lit(""))
    weights = F.split(F.lit(",".join(f"{x:.5f}" for x in ratios)), ",").cast("array<double>")
    lines = F.filter(F.split(text, "\n"), lambda x: F.translate(x, _SPACES, "") != "")
    counted = docs.select("doc_id", _words(F.col("text")).alias("words"), lines.alias("lines"),
                          _length_without(text, _SPACES).cast("long").alias("word_chars"),
                          (F.length(text) - _length_without(text, _SYMBOLS)).cast("long").alias("n_symbols"))
    hashed = counted.select("doc_id", "word_chars", "n_symbols", F.size("words").cast("long").alias("n_words"),
                            (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
                            F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"))
    n = F.size("hashes")
    grams = F.when(n >= 3, F.zip_with(
        F.zip_with(F.slice("hashes", 1, F.greatest(n - 2, F.lit(0))), F.slice("hashes", 2, F.greatest(n - 2, F.lit(0))), lambda a, b: F.xxhash64(a, b)),
        F.slice("hashes", 3, F.greatest(n - 2, F.lit(0))), lambda a, b: F.xxhash64(a, b))).otherwise(F.array().cast("array<bigint>"))
    # each ratio is added up once; the weights are one constant array
    total = F.aggregate(_buckets(F.col("hashes")), F.lit(0.0), lambda s, b: s + F.get(weights, b))
    windows = hashed.select("*", grams.alias("grams")).withColumn("ratio", total / F.greatest(2 * n - 1, F.lit(1)))
    several = F.size(F.array_distinct("grams")) < F.size("grams")
    placed = windows.withColumn("sorted", F.when(several, F.sort_array(F.transform(
        "grams", lambda x, i: F.struct(x.alias("value"), i.alias("place"))))))
    repeated = placed.withColumn("places", F.when(F.col("sorted").isNotNull(), _repeated_places(F.col("sorted"))))
    covered = F.aggregate(F.zip_with("places", F.slice("places", 2, F.greatest(F.size("places"), F.lit(1))),
                                     lambda a, b: F.least(F.coalesce(b - a, F.lit(3)), F.lit(3))),
                          F.lit(0).cast("long"), lambda s, x: s + x)
    base = repeated.withColumn("n_repeat_words", F.coalesce(F.when(F.size("places") > 0, covered), F.lit(0).cast("long")))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return base.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                       failed.alias("base_failed"), (~failed & (F.col("ratio") >= least_ratio)).alias("kept"), "ratio")


def document_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and verdict for every document; those labelled as good are the trusted ones."""
    docs = read_table(spark, base_dir, "documents")
    trusted = read_table(spark, base_dir, "labels").where("quality = 1")
    return rate(docs, bucket_ratios(docs, trusted))
