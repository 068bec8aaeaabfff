import hashlib
import math

import numpy as np

from batchyard.llm import vector_codes


def brute_force(rows, parts, entries, rounds=2, scale=256):
    """The same codes by plain loops over vectors and entries."""
    whole = {i: [math.floor(scale * x) for x in v] for i, v in rows}
    width = len(rows[0][1]) // parts
    cut = lambda v, p: v[p * width:(p + 1) * width]
    distance = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    books = [[cut(whole[i], p) for i in sorted(whole)[:entries]] for p in range(parts)]

    def nearest(part, book):
        return min((distance(part, entry), k) for k, entry in enumerate(book))

    for _ in range(rounds):
        for p in range(parts):
            groups = {}
            for v in whole.values():
                groups.setdefault(nearest(cut(v, p), books[p])[1], []).append(cut(v, p))
            books[p] = [[sum(c) // len(groups[k]) for c in zip(*groups[k])] if k in groups else entry
                        for k, entry in enumerate(books[p])]
    found = {i: [nearest(cut(v, p), books[p]) for p in range(parts)] for i, v in whole.items()}
    text = ",".join(str(x) for book in books for entry in book for x in entry)
    return ({i: (bytes(k for _, k in f), sum(d for d, _ in f)) for i, f in found.items()},
            hashlib.sha256(text.encode()).hexdigest())


def test_codes_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    rows = [(int(i), [float(x) for x in rng.integers(-3, 4, 8) / 4 + rng.normal(0, .01, 8) * (i % 3)])
            for i in rng.permutation(150)]
    unusable = [(-5, None), (-4, []), (-3, [None] * 8), (-2, [float("nan")] * 8), (-1, [float("-inf")] * 8)]
    table = spark.createDataFrame([(i, v, "x") for i, v in rows + unusable],
                                  "vec_id long, embedding array<float>, code string")
    rows = [(i, [float(np.float32(x)) for x in v]) for i, v in rows]
    expected, digest = brute_force(rows, parts=4, entries=10)
    got = vector_codes.compress(table, parts=4, entries=10).collect()
    assert {r.vec_id: (bytes(r.code), r.error) for r in got} == expected
    assert {r.codebooks_sha256 for r in got} == {digest}


def test_a_trie_in_small_blocks_gives_the_same(monkeypatch):
    rng = np.random.default_rng(5)
    parts, entries = rng.integers(-4, 5, (500, 3)), rng.integers(-4, 5, (7, 3))
    monkeypatch.setattr(vector_codes, "NODES", 3)
    trie = vector_codes.PartTrie(parts)
    codes, errors = trie.nearest(entries)
    distances = ((parts[:, None] - entries[None]) ** 2).sum(axis=2)
    assert (codes[trie.leaf_of] == distances.argmin(axis=1)).all()
    assert (errors[trie.leaf_of] == distances.min(axis=1)).all()
    assert trie.weights.sum() == 500 and len(trie.parts) == len({tuple(p) for p in parts.tolist()})


def test_lengths_repeats_and_empty_tables(spark):
    rows = [(1, [0.5, 1.0, 2.0], 7), (1, [0.5, 1.0, 2.0], 7), (None, [0.5, 1.0, 2.5], None), (2, [1.0], 7)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = vector_codes.compress(table, ["vec_id", "label"], parts=2, entries=2).collect()
    assert len(got) == 4 and sorted((r.vec_id, r.label) for r in got if r.vec_id) == [(1, 7), (1, 7), (2, 7)]
    assert len({r.codebooks_sha256 for r in got}) == 2
    assert vector_codes.compress(table.limit(0)).collect() == []


def test_query_sums_errors_by_label(spark, small_dir):
    rows = vector_codes.embedding_codes(spark, small_dir).collect()
    assert rows and all(len(r.code) == 32 for r in rows)
    labels = {r.vec_id: r.label for r in spark.read.parquet(f"{small_dir}/embeddings.parquet").collect()}
    sums = {}
    for r in rows:
        sums[labels[r.vec_id]] = sums.get(labels[r.vec_id], 0) + r.error
    assert all(r.label_error == sums[labels[r.vec_id]] for r in rows)
