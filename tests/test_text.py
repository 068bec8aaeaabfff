import re

import pytest

from batchyard.functions.text import token_count, tokens
from batchyard.plans import text
from tests.conftest import assert_matches_sql, duck

# The word-count splitting rule on edge cases: (line, tokens).
SPLIT_CASES = [
    ("", [""]),
    ("  ", []),
    (" a", ["", "a"]),
    ("a a ", ["a", "a"]),
    ("a  a", ["a", "", "a"]),
    ("a\ta", ["a\ta"]),
    ("a　b c", ["a　b", "c"]),
    ("  x  y   ", ["", "", "x", "", "y"]),
]


def java_split(line: str) -> list[str]:
    """Java's String.split(" "): trailing empty strings removed; an input
    with no separator match at all is kept whole."""
    parts = line.split(" ")
    while len(parts) > 1 and parts[-1] == "":
        parts.pop()
    if parts == [""] and line != "":
        return []
    return parts


def test_split_rule_edge_cases(spark):
    df = spark.createDataFrame([(s,) for s, _ in SPLIT_CASES], "line string")
    got = df.select("line", tokens("line").alias("t"), token_count("line").alias("n")).collect()
    for row, (line, expected) in zip(sorted(got, key=lambda r: r.line), sorted(SPLIT_CASES)):
        assert row.line == line
        assert row.t == expected
        assert row.n == len(expected)


def test_split_rule_matches_java_on_all_short_strings(spark):
    import itertools
    alphabet = ["a", " ", "\t"]
    lines = ["".join(p) for n in range(0, 6) for p in itertools.product(alphabet, repeat=n)]
    df = spark.createDataFrame([(s,) for s in lines], "line string")
    got = {r.line: (r.t, r.n) for r in df.select("line", tokens("line").alias("t"),
                                                 token_count("line").alias("n")).collect()}
    for line in lines:
        assert got[line][0] == java_split(line), repr(line)
        assert got[line][1] == len(java_split(line)), repr(line)


def test_total_word_count(spark, sf_dir):
    assert_matches_sql(text.total_word_count(spark, sf_dir), sf_dir, text.TOTAL_WORD_COUNT_SQL)


def test_total_word_count_empty(spark):
    from batchyard.operators.aggregates import total_word_count
    empty = spark.createDataFrame([], "file_name string, line_no long, line string")
    assert total_word_count(empty).collect()[0].n_words == 0


def test_line_tokens(spark, sf_dir):
    assert_matches_sql(text.line_tokens(spark, sf_dir), sf_dir, text.LINE_TOKENS_SQL)


def test_token_rows(spark, sf_dir):
    assert_matches_sql(text.token_rows(spark, sf_dir), sf_dir, text.TOKEN_ROWS_SQL)


def test_word_frequencies(spark, sf_dir):
    assert_matches_sql(text.word_frequencies(spark, sf_dir), sf_dir, text.WORD_FREQUENCIES_SQL)


def test_top_words(spark, sf_dir):
    got = [tuple(r) for r in text.top_words(spark, sf_dir).orderBy("rank").collect()]
    _, expected = duck(sf_dir, text.TOP_WORDS_SQL)
    assert got == [tuple(r) for r in expected]


def test_words_per_file(spark, sf_dir):
    assert_matches_sql(text.words_per_file(spark, sf_dir), sf_dir, text.WORDS_PER_FILE_SQL)


def test_approx_distinct_words(spark, sf_dir):
    got = text.approx_distinct_words(spark, sf_dir).collect()[0].n_distinct
    _, exact = duck(sf_dir, text.DISTINCT_WORDS_SQL)
    exact = exact[0][0]
    if exact <= 1000:
        assert got == exact
    else:
        assert abs(got - exact) <= 0.05 * exact


def test_approx_distinct_words_small_is_exact(spark):
    rows = [(f"w{i} w{i} W{i}",) for i in range(700)]
    df = spark.createDataFrame(rows, "line string")
    assert text.estimate_distinct_words(df).collect()[0].n_distinct == 1400


@pytest.mark.parametrize("eps", [0.0005, 0.01])
def test_approx_top_words_bounds(spark, sf_dir, eps):
    k = 50
    got = {r.word: r.n_est for r in text.approx_top_words(spark, sf_dir, k=k, eps=eps).collect()}
    _, exact_rows = duck(sf_dir, text.WORD_FREQUENCIES_SQL)
    exact = dict(exact_rows)
    total = sum(exact.values())
    assert len(got) <= k
    for word, n_est in got.items():
        assert word in exact
        assert abs(n_est - exact[word]) <= eps * total
    kth = sorted(exact.values(), reverse=True)[k - 1]
    for word, n in exact.items():
        if n > kth + 2 * eps * total:
            assert word in got


def test_approx_top_words_on_a_long_tail(spark):
    import random
    from collections import Counter
    # made-up words: a Zipf-like head and a long tail of words seen once
    rng = random.Random(3)
    lines = []
    for _ in range(20000):
        head = [f"w{int(1 / (rng.random() + 1e-9)) % 3000}" for _ in range(5)]
        tail = [f"s{rng.randint(0, 10 ** 7)}" for _ in range(5)]
        lines.append(" ".join(head + tail))
    exact = Counter(w for line in lines for w in line.split(" "))
    total = sum(exact.values())
    df = spark.createDataFrame([(line,) for line in lines], "line string").repartition(8)
    for eps, k in ((0.002, 30), (0.0005, 100)):
        got = {r.word: r.n_est for r in text.estimate_top_words(df, k=k, eps=eps).collect()}
        assert len(got) <= k
        assert all(abs(n - exact[w]) <= eps * total for w, n in got.items())
        kth = sorted(exact.values(), reverse=True)[k - 1]
        assert all(w in got for w, n in exact.items() if n > kth + 2 * eps * total)


def test_distinct_words_large_vocabulary_within_five_percent(spark):
    # made-up vocabulary of 60,000 distinct words, a third of them repeated
    words = [f"v{i}" for i in range(60000)]
    lines = [" ".join(words[i:i + 20]) for i in range(0, len(words), 20)]
    lines += lines[: len(lines) // 3]
    df = spark.createDataFrame([(line,) for line in lines], "line string").repartition(8)
    got = text.estimate_distinct_words(df).collect()[0].n_distinct
    assert abs(got - 60000) <= 0.05 * 60000


def test_characteristic_words(spark):
    lines = spark.createDataFrame([("f", 1, "a a b"), ("f", 1, "a a b"), ("g", 1, "b c"), ("h", 1, " ")],
                                  "file_name string, line_no long, line string")
    got = [tuple(r) for r in text.characteristic_words(lines, k=1).orderBy("file_name").collect()]
    assert got == [("f", 1, "a", 2, 1, 2.197225), ("g", 1, "c", 1, 1, 1.098612)]


def test_characteristic_words_of_odd_lines(spark):
    """Null names, numbers and lines, copies, and lines that share a number but not their text."""
    lines = spark.createDataFrame(
        [("f", 1, "a b")] * 3 + [("f", 1, "a c"), ("f", None, "a"), ("f", None, "a"), ("f", 2, None), ("g", 1, "a b"),
                                 (None, 1, "a d"), (None, 1, "a d"), ("h", 1, ""), ("i", 1, None)],
        "file_name string, line_no long, line string")
    got = {(r.file_name, r.word): (r.rank, r.n, r.n_files, r.score) for r in text.characteristic_words(lines).collect()}
    assert got == {("f", "c"): (1, 1, 1, 1.386294), ("f", "a"): (2, 3, 3, 0.863046), ("f", "b"): (3, 1, 2, 0.693147),
                   ("g", "b"): (1, 1, 2, 0.693147), ("g", "a"): (2, 1, 3, 0.287682),
                   (None, "d"): (1, 1, 1, 1.386294), (None, "a"): (2, 1, 3, 0.287682)}
    assert text.characteristic_words(lines.limit(0)).collect() == []


def test_characteristic_words_shuffles_counts_by_file_once(spark, small_dir):
    words = text.file_keywords(spark, small_dir)
    words.collect()
    plan = words._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert len(re.findall(r"(?<!, )Exchange hashpartitioning\(file_name#\d+, word#\d+", plan)) == 1
