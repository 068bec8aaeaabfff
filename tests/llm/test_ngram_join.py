import random

import pytest

from batchyard.llm import ngram_join
from batchyard.llm.ngram_join import ngram_groups


def brute_force(rows, words, percent):
    """Every pair compared, links followed to the smallest reachable id."""
    import re
    fold = {c: c + 32 for c in range(65, 91)}
    sets = {}
    for doc_id, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(fold))
        sets[doc_id] = {tuple(w[i:i + words]) for i in range(max(1, len(w) - words + 1))} if w else set()
    least = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                both, union = len(sets[a] & sets[b]), len(sets[a] | sets[b])
                if both and 100 * both >= percent * union and least[b] < least[a]:
                    least[a], changed = least[b], True
    return {i: (len(sets[i]), least[i]) for i in sets}


def made_up_rows():
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 4)))
    line = [word() for _ in range(12)]
    rows = []
    for n in [1, 2, 3, 4, 5, 6, 7, 9, 12, 20, 40, 80, 200]:
        base = [word() for _ in range(n)]
        for _ in range(9):
            copy = list(base)
            for _ in range(rng.randint(0, 1 + n // 25)):
                copy[rng.randrange(len(copy))] = word()
            if rng.random() < 0.3:
                copy = line + copy
            rows.append("\t ".join(copy) if rng.random() < 0.5 else " ".join(copy).upper().replace("É", "é"))
    rows += [None, "", " \n\x0b ", "one word", "a a a a a a a a a", "a a a a a"]
    ids = rng.sample(range(1000), len(rows))
    return list(zip(ids, rows))


@pytest.mark.parametrize("words,percent", [(4, 85), (5, 80)])
def test_groups_equal_brute_force(spark, words, percent):
    rows = made_up_rows()
    docs = spark.createDataFrame([(i, t, "x", 0) for i, t in rows], "doc_id long, text string, component_id string, set_id int")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_groups(docs, words, percent).collect()}
    assert got == brute_force(rows, words, percent)


def test_blocks_of_a_large_cluster(spark, monkeypatch):
    monkeypatch.setattr("batchyard.llm.ngram_join.BLOCK", 7)
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_groups(docs, 4, 85).collect()}
    assert got == brute_force(rows, 4, 85)


def test_empty_table_and_repeated_rows(spark):
    schema = "doc_id long, text string"
    assert ngram_groups(spark.createDataFrame([], schema)).collect() == []
    twice = spark.createDataFrame([(5, "a b c d e f")] * 2 + [(3, "A b c d e f")], schema)
    assert sorted(map(tuple, ngram_groups(twice).collect())) == [(3, 2, 3), (5, 2, 3), (5, 2, 3)]


def test_rows_without_ids_link_others(spark):
    words = [str(i) for i in range(100)]
    changed = lambda n: " ".join(["x"] * n + words[n:])
    # 3 and 7 are alike only by way of the text between them, which has no id
    rows = [(3, changed(0)), (None, changed(10)), (7, changed(18)), (None, "a b c d e f"), (None, "a b c d e f"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(((r.doc_id, r.component_id) for r in ngram_groups(docs, 4, 85).collect()), key=str)
    assert got == sorted([(3, 3), (None, 3), (7, 3), (None, None), (None, None), (None, None)], key=str)


def test_a_passage_that_many_unlike_texts_share(spark, monkeypatch):
    tiles = []
    monkeypatch.setattr("batchyard.llm.ngram_join.materialize",
                        lambda df, label, keep=ngram_join.materialize: tiles.append((label, keep(df, label))) or tiles[-1][1])
    rng = random.Random(8)
    words = lambda n: " ".join(str(rng.randrange(10**6)) for _ in range(n))
    passage = words(60)
    rows = [(i, f"{words(90)} {passage} {words(90)}") for i in range(0, 3000, 2)]
    rows += [(i + 1, f"{text} end") for i, text in rows[:50]]  # a near copy each
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in ngram_groups(docs).collect()}
    assert got == {i: i - i % 2 for i, _ in rows}
    candidates = next(df for label, df in tiles if label == "clusters")
    assert candidates.groupBy("component").count().agg({"count": "max"}).first()[0] < 150
