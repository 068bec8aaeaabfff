import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from batchyard.llm import language_model, quality_classifier, quality_rules, substring_dedup, toxicity, vector_search
from batchyard.llm.quality_classifier import held_out

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD = [(901, None), (902, ""), (903, " \n\t"), (904, "word " * 3000), (905, "same words " * 30), (906, "same words " * 30)]


def made_up_texts(seed=5, n=40):
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdé") for _ in range(rng.randint(1, 5)))
    passage = [word() for _ in range(50)]
    rows = []
    for i in range(n):
        words = [word() for _ in range(rng.randint(1, 150))]
        if i % 4 == 0:
            at, a = rng.randrange(len(words)), rng.randrange(20)
            words[at:at] = passage[a:a + rng.randint(10, 50)]
        rows.append((i, "\n ".join(words)))
    return rows + ODD


def test_repeats_equal_brute_force(spark):
    rows, size = made_up_texts(), 35
    texts = {i: WORD.findall(t or "") for i, t in rows}
    count = Counter(tuple(w[k:k + size]) for w in texts.values() for k in range(len(w) - size + 1))
    expected = {}
    for i, w in texts.items():
        gone = {k + j for k in range(len(w) - size + 1) if count[tuple(w[k:k + size])] > 1 for j in range(size)}
        kept = " ".join(x for k, x in enumerate(w) if k not in gone)
        expected[i] = (len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest())
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, live int")
    got = {r.doc_id: (r.n_words, r.n_removed, hashlib.sha256(r.kept.encode()).hexdigest())
           for r in substring_dedup.remove_repeats(docs).collect()}
    assert got == expected and any(v[1] for v in expected.values())


def test_nearest_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    rows = [(i, [float(x) for x in rng.integers(-2, 3, 4) / 2]) for i in range(90)]
    rows += [(100, None), (120, [1.0, None, 0.0, 0.0]), (140, [float("nan")] * 4), (160, [float("inf")] * 4), (180, [1.0, 2.0])]
    whole = {i: np.floor(64 * np.array(v)) for i, v in rows[:90]}
    expected = []
    for q in range(0, 90, 20):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:20]
        expected += [(q, k + 1, i, -s) for k, (s, i) in enumerate(best)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    assert sorted(map(tuple, vector_search.nearest(table).collect())) == expected


def test_nearest_with_large_scores_and_many_ties(spark):
    high = 2.0 ** 22
    rows = [(i, [high + (i % 7 == 3), high]) for i in range(1, 200)] + [(0, [high, 0.0])]
    whole = {i: [int(64 * x) for x in v] for i, v in rows}
    expected = []
    for q in range(0, 200, 20):
        best = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:20]
        expected += [(q, k + 1, i, -s) for k, (s, i) in enumerate(best)]
    table = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<double>, slot int")
    assert sorted(map(tuple, vector_search.nearest(table).collect())) == expected
    assert vector_search.nearest(table.limit(0)).collect() == []
    with pytest.raises(ValueError):
        vector_search.best_in_tile(*[np.array([0]), np.full((1, 2), 2.0**40)] * 2, 20)


def test_rule_counts_equal_brute_force(spark):
    rows = made_up_texts(7) + [(950, "# a|b\na b c\na b c\n\n \n a b c"), (951, "x y x y x y z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    ratios = quality_rules.bucket_ratios(docs, docs.where("doc_id < 10"))
    for r in quality_rules.rate(docs, ratios).collect():
        text = dict(rows)[r.doc_id] or ""
        w = WORD.findall(text)
        windows = [tuple(w[k:k + 3]) for k in range(len(w) - 2)]
        count = Counter(windows)
        repeated = {k + j for k, x in enumerate(windows) if count[x] > 1 for j in range(3)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        failed = len(w) < 50 or 100 * len(repeated) > 50 * len(w)
        assert r.__fields__[7:] == ["kept", "ratio"] and tuple(r)[1:7] == (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)),
                                 len(lines) - len(set(lines)), len(repeated), failed)
        assert not (failed and r.kept)


def test_repeats_far_apart_in_a_very_long_text(spark):
    text = " ".join(map(str, range(1_100_000))) + " 0 1 2"
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    row = quality_rules.rate(docs, [0.0] * quality_rules.BUCKETS).first()
    assert (row.n_words, row.n_repeat_words, row.base_failed) == (1_100_003, 6, False)


def test_models_on_unseen_labels(spark, sf_dir):
    sf_dir = f"{sf_dir}/../sf0.1"  # enough toxic documents to hold some out
    docs, labels = spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/labels.parquet")
    rated = quality_classifier.quality(docs, quality_classifier.fit_on_labels(docs, labels)).join(labels, "doc_id")
    rows = rated.where("held_out").select("quality", "predicted").collect()
    # the rarer label has to be found as well, which a constant answer would not do
    for label in (0, 1):
        own = [r.predicted == label for r in rows if r.quality == label]
        assert sum(own) >= 0.7 * len(own)
    seen = labels.where(~held_out(0))
    found = toxicity.toxicity(docs, toxicity.fit_on_labels(docs, seen)).withColumnRenamed("toxic", "found")
    rows = found.join(labels.where(held_out(0)), "doc_id").select("toxic", "found").collect()
    for label in (0, 1):
        own = [r.found == bool(label) for r in rows if r.toxic == label]
        assert sum(own) >= 0.8 * len(own)


def test_models_without_labels_or_rows(spark):
    docs = spark.createDataFrame(ODD, "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert {r.toxic for r in toxicity.toxicity(docs, toxicity.fit_on_labels(docs, none)).collect()} == {False}
    assert {r.score for r in quality_classifier.quality(docs, quality_classifier.fit_on_labels(docs, none)).collect()} == {0.5}


def test_model_beats_word_counts_on_held_out_texts(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    rows = language_model.score_texts(docs.where(held_out(1)), docs.where(~held_out(1))).collect()
    assert rows and sum(r.score for r in rows) > sum(r.base_score for r in rows)
