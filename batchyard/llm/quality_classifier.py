"""Quality of documents, from learned vectors of words and parts of words.

Each word and each run of four characters inside a word has a vector, shared by those
that hash to the same bucket.  A document is the average of its vectors; a softmax layer
turns that into the probability of label 1.  Vectors and layer are trained together by
stochastic gradient descent, one document at a time.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchyard.llm.storage import read_table, rows_by_verdict
from batchyard.llm.words import char_ngrams, split_words, sums_by_text, text_slices

BUCKETS = 1 << 17
SIZE = 8
SAMPLE_ROWS = 6_000
PASSES = 4
KEEP_FROM = 0.3


def _features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Buckets of the texts' words, then of their character runs, each with bounds by text."""
    words = split_words(texts)
    grams, bounds = char_ngrams(words, 4)
    half = np.uint64(BUCKETS // 2 - 1)
    yield (words.hashes & half).astype(np.int64), words.bounds
    yield (grams & half).astype(np.int64) + BUCKETS // 2, bounds


class AveragedVectors:
    """A trained model, reduced to one number per bucket: the buckets' vectors times the
    difference of the two output vectors."""

    def __init__(self, pull: np.ndarray, bias: float):
        self.pull, self.bias = pull, bias

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability of label 1; without words, that of an average document."""
        total, count = np.zeros(len(texts)), np.zeros(len(texts))
        for buckets, bounds in _features(texts):
            total += sums_by_text(self.pull[buckets], bounds)
            count += np.diff(bounds)
        return 1 / (1 + np.exp(-np.clip(total / np.maximum(count, 1) + self.bias, -60, 60)))


def fit(texts: pa.Array, labels: np.ndarray, passes: int = PASSES, rate: float = 0.5, seed: int = 1) -> AveragedVectors:
    """Train on labelled texts.  With one label only, or none, every score is its share."""
    labels = np.asarray(labels, np.int64)
    share = (labels.sum() + 1) / (len(labels) + 2)
    bias = float(np.log(share / (1 - share)))
    if len(np.unique(labels)) < 2:
        return AveragedVectors(np.zeros(BUCKETS, np.float32), bias)
    docs = []
    for part in text_slices(pa.record_batch([texts], ["text"])):
        (a, a_at), (b, b_at) = _features(part.column("text"))
        docs += [np.unique(np.r_[a[a_at[i]:a_at[i + 1]], b[b_at[i]:b_at[i + 1]]], return_counts=True) for i in range(part.num_rows)]
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / SIZE, 1 / SIZE, (BUCKETS, SIZE)).astype(np.float32)
    out, offset = np.zeros((SIZE, 2), np.float32), np.array([0, bias], np.float32)
    steps, done = passes * len(docs), 0
    for _ in range(passes):
        for i in rng.permutation(len(docs)):
            buckets, counts = docs[i]
            now, done = rate * (1 - done / steps), done + 1
            weights = (counts / max(1, counts.sum())).astype(np.float32)
            mean = weights @ vectors[buckets]
            logits = mean @ out + offset
            p = np.exp(logits - logits.max())
            p /= p.sum()
            p[labels[i]] -= 1
            back = out @ p
            out -= now * np.outer(mean, p)
            offset -= 0.02 * now * p
            vectors[buckets] -= now * weights[:, None] * 20 * back
    return AveragedVectors(vectors @ (out[:, 1] - out[:, 0]), float(offset[1] - offset[0]))


def held_out(fold: int):
    """Whether a document is kept from training: crc32 of its id as text, modulo 5."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == fold, F.lit(False))


def fit_on_labels(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> AveragedVectors:
    """Train on at most ``sample_rows`` labelled documents that are not held out, chosen by
    a hash of doc_id."""
    known = labels.where("quality is not null").where(~held_out(0)).select("doc_id", F.col("quality").cast("int").alias("quality"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    rows = docs.select("doc_id", "text").join(chosen, "doc_id").orderBy("doc_id").select("text", "quality").toArrow().combine_chunks()
    texts = rows.column("text").combine_chunks() if rows.num_rows else pa.array([], pa.string())
    return fit(texts, rows.column("quality").to_numpy())


def _score(model: AveragedVectors, carried: Sequence[str] = ("doc_id",), name: str = "score"):
    """``carried`` columns of each row, and the score of its text as ``name``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                yield pa.record_batch([*(part.column(c) for c in carried), pa.array(model.score(part.column("text")))], [*carried, name])
    return run


def quality(docs: DataFrame, model: AveragedVectors, keep_from: float = KEEP_FROM) -> DataFrame:
    """Return (doc_id, held_out, score, predicted) for each row of ``docs`` (doc_id, text).

    ``score`` is the probability of label 1; ``predicted`` is 1 from ``keep_from`` on."""
    scored = docs.select("doc_id", "text").mapInArrow(_score(model), "doc_id long, score double")
    return scored.select("doc_id", held_out(0).alias("held_out"), "score",
                         (F.col("score") >= keep_from).cast("int").alias("predicted"))


def good_rows(docs: DataFrame, model: AveragedVectors, keep_from: float = KEEP_FROM) -> DataFrame:
    """The rows of ``docs`` that the model predicts to be good, with all their columns."""
    return rows_by_verdict(docs, lambda columns, name: _score(model, columns, name), lambda v: v >= keep_from)


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of every document, learnt from the labelled ones."""
    docs = read_table(spark, base_dir, "documents")
    return quality(docs, fit_on_labels(docs, read_table(spark, base_dir, "labels")))
