"""Toxicity as a severity grade, by cumulative-link ordinal regression.

A document's grade runs from 0 (clean) to GRADES.  The model is
``P(grade > k) = sigmoid(w.x - t_k)``: one weight vector shared by all ordered
thresholds ``t_0 < t_1 < ...``, over sparse features that say which words a text
holds.  The expected severity is the sum of these probabilities.

The labels only say whether a document is toxic.  The grades above 0 split the toxic
documents of the sample by how often they use words that are typical of toxic ones.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchyard.llm.storage import materialize, read_table, rows_by_verdict
from batchyard.llm.words import split_letters, text_slices

GRADES = 3
SAMPLE_ROWS = 20_000
REJECT_FROM = 0.25


def _distinct_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each labelled text its distinct words as hashes, and how often each occurs."""
    for batch in batches:
        for part in text_slices(batch):
            words = split_letters(part.column("text"))
            kinds, counts = [], []
            for a, b in zip(words.bounds[:-1], words.bounds[1:]):
                kind, count = np.unique(words.hashes[a:b], return_counts=True)
                kinds.append(kind.view(np.int64))
                counts.append(count)
            yield pa.record_batch([part.column("toxic"), pa.array(kinds, pa.list_(pa.int64())),
                                   pa.array(counts, pa.list_(pa.int64()))], ["toxic", "kinds", "counts"])


def _only(words: np.ndarray):
    """The same rows with no other words than ``words`` (ascending)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kinds, counts = [], []
            for kind, count in zip(batch.column("kinds"), batch.column("counts")):
                kind, count = kind.values.to_numpy(), count.values.to_numpy()
                kept = np.isin(kind, words)
                kinds.append(kind[kept])
                counts.append(count[kept])
            yield pa.record_batch([batch.column("toxic"), pa.array(kinds, pa.list_(pa.int64())),
                                   pa.array(counts, pa.list_(pa.int64()))], ["toxic", "kinds", "counts"])
    return run


def _typical(in_toxic, in_texts, n_toxic, n_clean, log=np.log):
    """Whether words are common in toxic texts and much rarer in clean ones, and their log odds."""
    odds = log((in_toxic + 0.5) / (n_toxic + 1)) - log((in_texts - in_toxic + 0.5) / (n_clean + 1))
    return (in_toxic >= 2) & (in_toxic >= 0.005 * n_toxic) & (odds > 1), odds


class OrdinalModel:
    """Weights of hashed words (ascending) and the ordered thresholds."""

    def __init__(self, kinds: np.ndarray, weights: np.ndarray, thresholds: np.ndarray):
        self.kinds, self.weights, self.thresholds = kinds, weights, thresholds

    def severity(self, sums: np.ndarray) -> np.ndarray:
        """Expected grade for sums of the weights of the words a text holds."""
        return (1 / (1 + np.exp(np.clip(self.thresholds[None, :] - sums[:, None], -60, 60)))).sum(axis=1)


def _grades(toxic: np.ndarray, owner: np.ndarray, column: np.ndarray, counts: np.ndarray, odds: np.ndarray) -> np.ndarray:
    """0 for clean texts; toxic ones from 1 to GRADES by their uses of typical words."""
    uses = np.bincount(owner, np.where(odds[column] > 2.0, counts, 0), minlength=len(toxic))
    grade = np.zeros(len(toxic), int)
    cuts = np.quantile(uses[toxic], np.arange(1, GRADES) / GRADES)
    grade[toxic] = 1 + np.searchsorted(cuts, uses[toxic], side="left")
    return grade


def _steepest(owner: np.ndarray, column: np.ndarray, weight: np.ndarray, n: int) -> float:
    """Upper bound of the loss's curvature, by power iteration over words and thresholds."""
    x, t, size = np.ones(n), 1.0, 1.0
    for _ in range(20):
        sums = (np.bincount(owner, x[column], minlength=len(weight)) + t) * weight
        x, t = np.bincount(column, sums[owner], minlength=n), sums.sum()
        size = np.sqrt((x**2).sum() + t**2)
        x, t = x / size, t / size
    return 0.3 * GRADES * size + 1e-9


def fit(toxic: np.ndarray, kinds: list[np.ndarray], counts: list[np.ndarray], steps: int = 600,
        penalty: float = 1e-3) -> OrdinalModel:
    """Fit by accelerated proximal gradient steps with an L1 penalty, which leaves weight
    only on words that tell the grades apart.

    Without both toxic and clean texts there is nothing to learn: every severity is then
    close to 0."""
    toxic = np.asarray(toxic, bool)
    if not toxic.any() or toxic.all():
        return OrdinalModel(np.empty(0, np.int64), np.empty(0), np.full(GRADES, 60.0))
    owner = np.repeat(np.arange(len(kinds)), [len(k) for k in kinds])
    names, column, in_texts = np.unique(np.concatenate(kinds), return_inverse=True, return_counts=True)
    counts = np.concatenate(counts)
    in_toxic = np.bincount(column, toxic[owner], minlength=len(names))
    n_toxic, n_clean = toxic.sum(), (~toxic).sum()
    common, odds = _typical(in_toxic, in_texts, n_toxic, n_clean)
    grade = _grades(toxic, owner, column, counts, np.where(common, odds, 0))
    kept = common[column]
    owner, column = owner[kept], (np.cumsum(common) - 1)[column[kept]]
    names, n = names[common], int(common.sum())
    above = (grade[:, None] > np.arange(GRADES)).astype(float)
    weight = np.where(toxic, 0.5 / n_toxic, 0.5 / n_clean)
    w, look, t = np.zeros(n), np.zeros(n), np.arange(GRADES) * 0.5 + 1.0
    rate, momentum = 1 / _steepest(owner, column, weight, n), 1.0
    for _ in range(steps):
        sums = np.bincount(owner, look[column], minlength=len(toxic))
        p = 1 / (1 + np.exp(np.clip(t[None, :] - sums[:, None], -60, 60)))
        slope = (p - above) * weight[:, None]
        step = look - rate * np.bincount(column, slope.sum(axis=1)[owner], minlength=n)
        new = np.sign(step) * np.maximum(np.abs(step) - rate * penalty, 0)
        after = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        look, w, momentum = new + (momentum - 1) / after * (new - w), new, after
        t = np.maximum.accumulate(t + rate * slope.sum(axis=0))
    used = w != 0
    return OrdinalModel(names[used], w[used], t)


def fit_on_labels(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> OrdinalModel:
    """Fit on at most ``sample_rows`` labelled documents, chosen by a hash of doc_id.

    Only the uses of words that are typical of toxic texts come to the driver; no other word
    has a part in the model."""
    known = labels.where("toxic is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    schema = "toxic int, kinds array<long>, counts array<long>"
    # sample_rows bounds what is broadcast
    rows = materialize(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")
                       .mapInArrow(_distinct_words, schema), "labelled-words")
    n_toxic, n_clean = rows.agg(F.count_if(F.col("toxic") > 0), F.count_if(F.col("toxic") <= 0)).first()
    words = rows.select("toxic", F.explode("kinds").alias("kind")).groupBy("kind").agg(
        F.count_if(F.col("toxic") > 0).alias("in_toxic"), F.count(F.lit(1)).alias("in_texts"))
    typical, _ = _typical(F.col("in_toxic"), F.col("in_texts"), n_toxic, n_clean, F.log)
    names = words.where(typical).select("kind").toArrow().column("kind").to_numpy()
    found = rows.mapInArrow(_only(np.sort(names)), schema).toArrow()
    split = lambda name: [np.asarray(x.values) for x in found.column(name)]
    return fit(found.column("toxic").to_numpy() > 0, split("kinds"), split("counts"))


def _score(model: OrdinalModel, carried: Sequence[str] = ("doc_id",), name: str = "severity"):
    """``carried`` columns of each row, and the severity of its text as ``name``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                words = split_letters(part.column("text"))
                values = words.hashes.view(np.int64)
                spot = np.searchsorted(model.kinds, values)
                spot[spot == len(model.kinds)] = 0
                hit = np.flatnonzero(model.kinds[spot] == values) if len(model.kinds) else np.empty(0, int)
                # a word counts once for each text
                pairs = np.unique(words.text_index()[hit] * max(1, len(model.kinds)) + spot[hit])
                sums = np.bincount(pairs // max(1, len(model.kinds)), model.weights[pairs % max(1, len(model.kinds))],
                                   minlength=part.num_rows) if len(pairs) else np.zeros(part.num_rows)
                yield pa.record_batch([*(part.column(c) for c in carried), pa.array(model.severity(sums))], [*carried, name])
    return run


def toxicity(docs: DataFrame, model: OrdinalModel, reject_from: float = REJECT_FROM) -> DataFrame:
    """Return (doc_id, severity, toxic) for each row of ``docs`` (doc_id, text).

    ``severity`` is the expected grade, from 0 to GRADES; ``toxic`` is true from
    ``reject_from`` on.  A null or empty text gets the severity of a text without known
    words; repeated rows get equal results."""
    scored = docs.select("doc_id", "text").mapInArrow(_score(model), "doc_id long, severity double")
    return scored.withColumn("toxic", F.col("severity") >= reject_from)


def clean_rows(docs: DataFrame, model: OrdinalModel, reject_from: float = REJECT_FROM) -> DataFrame:
    """The rows of ``docs`` that are not toxic, with all their columns."""
    return rows_by_verdict(docs, lambda columns, name: _score(model, columns, name), lambda v: v < reject_from)


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Expected severity of every document, learnt from the labelled ones."""
    docs = read_table(spark, base_dir, "documents")
    return toxicity(docs, fit_on_labels(docs, read_table(spark, base_dir, "labels")))
