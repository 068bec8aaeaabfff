"""Word counting over lines of text files.

Tokens follow the word-count rule of ``batchyard.functions.text``: split on
U+0020 only, trailing empty tokens dropped.  Words are the non-empty tokens,
compared exactly (case, punctuation and Unicode form matter).

Input table ``text_lines``: (file_name, line_no, line), one row per line as a
line reader gives it; repeated rows are separate rows.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from batchyard.functions.text import token_count, tokens, words
from batchyard.operators import aggregates
from batchyard.sources.tables import read_table

TABLE = "text_lines"

# DuckDB statements over the table ``text_lines`` that state the exact results.
_TOKEN_COUNT_SQL = ("CASE WHEN line <> '' AND rtrim(line, ' ') = '' THEN 0 "
                    "ELSE len(string_split(rtrim(line, ' '), ' ')) END")

TOTAL_WORD_COUNT_SQL = (
    f"SELECT coalesce(sum({_TOKEN_COUNT_SQL}), 0)::BIGINT AS n_words FROM text_lines")

LINE_TOKENS_SQL = (
    "SELECT file_name, line_no, CASE WHEN line <> '' AND rtrim(line, ' ') = '' "
    "THEN []::VARCHAR[] ELSE string_split(rtrim(line, ' '), ' ') END AS tokens FROM text_lines")

TOKEN_ROWS_SQL = (
    "SELECT file_name, line_no, (i - 1)::INTEGER AS pos, tokens[i] AS token "
    f"FROM ({LINE_TOKENS_SQL}) t, range(1, len(tokens) + 1) r(i)")

WORD_FREQUENCIES_SQL = (
    "SELECT token AS word, count(*)::BIGINT AS n "
    f"FROM ({TOKEN_ROWS_SQL}) w WHERE token <> '' GROUP BY token")

TOP_WORDS_SQL = (
    "SELECT row_number() OVER (ORDER BY n DESC, word)::INTEGER AS rank, word, n "
    f"FROM ({WORD_FREQUENCIES_SQL}) f ORDER BY n DESC, word LIMIT 100")

WORDS_PER_FILE_SQL = (
    f"SELECT file_name, count(*)::BIGINT AS n_lines, sum({_TOKEN_COUNT_SQL})::BIGINT AS n_words "
    "FROM text_lines GROUP BY file_name")

DISTINCT_WORDS_SQL = (
    f"SELECT count(DISTINCT word)::BIGINT AS n_distinct FROM ({WORD_FREQUENCIES_SQL}) f")


# -- building blocks --------------------------------------------------------

def split_lines(lines: DataFrame) -> DataFrame:
    """(file_name, line_no, tokens) per input row."""
    return lines.select("file_name", "line_no", tokens("line").alias("tokens"))


def explode_tokens(lines: DataFrame) -> DataFrame:
    """(file_name, line_no, pos, token): one row per token, 0-based position."""
    return lines.select("file_name", "line_no",
                        F.posexplode(tokens("line")).alias("pos", "token"))\
        .select("file_name", "line_no", F.col("pos").cast("int").alias("pos"), "token")


def word_rows(lines: DataFrame) -> DataFrame:
    """One row per word occurrence (non-empty tokens)."""
    return lines.select(F.explode(words("line")).alias("word"))


def count_words_by_value(lines: DataFrame) -> DataFrame:
    """(word, n): occurrences of each distinct word; the partial aggregate
    runs in the same stage as the explode, so only (word, partial n) pairs
    are shuffled."""
    return word_rows(lines).groupBy("word").agg(F.count(F.lit(1)).cast("long").alias("n"))


def rank_words(freqs: DataFrame, k: int) -> DataFrame:
    """(rank, word, n) for the k most frequent words, ties by word.

    ``orderBy().limit()`` plans as a per-task top-k and one merge of k rows per
    task; numbering then runs over those k rows only.
    """
    top = freqs.orderBy(F.desc("n"), F.asc("word")).limit(k)
    order = Window.orderBy(F.desc("n"), F.asc("word"))
    return top.select(F.row_number().over(order).cast("int").alias("rank"), "word", "n")


def count_per_file(lines: DataFrame) -> DataFrame:
    """(file_name, n_lines, n_words) per file."""
    return lines.groupBy("file_name").agg(
        F.count(F.lit(1)).cast("long").alias("n_lines"),
        F.sum(token_count("line")).cast("long").alias("n_words"))


def estimate_distinct_words(lines: DataFrame, lg_nominal_entries: int = 14) -> DataFrame:
    """One row, n_distinct, from a theta sketch of the words.

    Each task builds a sketch and the sketches merge, so only bounded
    summaries are shuffled.  With 2^14 nominal entries the sketch is exact
    while it holds fewer distinct words than that, and beyond it the
    relative standard error is under 1%.
    """
    sketch = F.theta_sketch_agg("word", lg_nominal_entries)
    return word_rows(lines).agg(
        F.theta_sketch_estimate(sketch).cast("long").alias("n_distinct"))


def estimate_top_words(lines: DataFrame, k: int = 100, eps: float = 0.0005) -> DataFrame:
    """Up to k (word, n_est) pairs whose estimates are within eps*N of the
    exact counts.

    Spark's ``approx_top_k`` keeps a frequent-items sketch per task and merges
    the sketches, so only bounded summaries are shuffled and a very frequent
    word costs no more than a rare one.  The sketch tracks 8/eps items, which
    keeps its error bound (a few times N over the number of tracked items)
    below eps*N; it reports only words it has seen.
    """
    tracked = max(k, math.ceil(8.0 / eps))
    top = word_rows(lines).agg(
        F.expr(f"approx_top_k(word, {int(k)}, {int(tracked)})").alias("top"))
    return top.select(F.explode("top").alias("t")).select(
        F.col("t.item").alias("word"), F.col("t.count").cast("long").alias("n_est"))


def characteristic_words(lines: DataFrame, k: int = 10) -> DataFrame:
    """(file_name, rank, word, n, n_files, score): each file's k best words by
    ``n * ln(files / n_files)``, ties by word.  Copies of a line count once.

    Words are counted where the lines are read, so that a task adds up the words of
    neighbouring lines before they are shuffled; surplus copies are then taken off.
    """
    copies = lines.groupBy("file_name", "line_no", "line").agg(F.count(F.lit(1)).alias("copies")).filter("copies > 1")
    weighted = lines.select("file_name", "line", F.lit(1).alias("times"))\
        .union(copies.select("file_name", "line", 1 - F.col("copies")))
    counts = weighted.select("file_name", "times", F.explode(words("line")).alias("word"))\
        .groupBy("file_name", "word").agg(F.sum("times").alias("n"))
    # reading n here lets both uses of ``counts`` share one shuffle
    spread_over = counts.groupBy("word").agg(F.count_if(F.col("n") > 0).alias("n_files"))
    files = lines.agg(F.count_distinct("file_name").alias("files"))
    scored = counts.join(spread_over, "word").join(F.broadcast(files))\
        .withColumn("score", F.round(F.col("n") * F.log(F.col("files") / F.col("n_files")), 6))
    best = Window.partitionBy("file_name").orderBy(F.desc("score"), "word")
    return scored.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)\
        .select("file_name", "rank", "word", "n", "n_files", "score")


# -- queries ------------------------------------------------------------------

def total_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """One number: all tokens of all lines, as the word-count demo prints."""
    return aggregates.total_word_count(read_table(spark, base_dir, TABLE))


def line_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    return split_lines(read_table(spark, base_dir, TABLE))


def token_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return explode_tokens(read_table(spark, base_dir, TABLE))


def word_frequencies(spark: SparkSession, base_dir: str) -> DataFrame:
    return count_words_by_value(read_table(spark, base_dir, TABLE))


def top_words(spark: SparkSession, base_dir: str, k: int = 100) -> DataFrame:
    return rank_words(count_words_by_value(read_table(spark, base_dir, TABLE)), k)


def words_per_file(spark: SparkSession, base_dir: str) -> DataFrame:
    return count_per_file(read_table(spark, base_dir, TABLE))


def approx_distinct_words(spark: SparkSession, base_dir: str) -> DataFrame:
    return estimate_distinct_words(read_table(spark, base_dir, TABLE))


def approx_top_words(spark: SparkSession, base_dir: str, k: int = 100,
                     eps: float = 0.0005) -> DataFrame:
    return estimate_top_words(read_table(spark, base_dir, TABLE), k, eps)


def file_keywords(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten most characteristic words of each text file."""
    return characteristic_words(read_table(spark, base_dir, TABLE))
