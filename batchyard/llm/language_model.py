"""Scores of whole texts under a log-bilinear language model.

Every word that the training texts hold at least LEAST times has vectors of its own; so has
the end of a text, and the rarer words share one entry.  Entries fall into classes of
neighbours in frequency, and the model gives ``P(class | two words before) *
P(entry | class, two words before)``.

Both factors are log-bilinear: the position-weighted vectors of the two words before add up
to a prediction, whose inner products with the vectors of all classes, or of all entries of
one class, are the scores.  Both are normalised over all of these.  Within the shared entry,
words have the shares of their counts, with half a count for an unknown word.

Training is noise-contrastive.  One task learns a start from a bounded share of the texts.
From there each partition learns from all its texts, and the results are averaged, each
entry's by how often the partitions hold it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchyard.llm.quality_classifier import held_out
from batchyard.llm.storage import materialize, read_table
from batchyard.llm.words import Words, split_words, sums_by_text, text_slices

LEAST = 2
SIZE = 16  # the last place of a prediction is 1, so that of a class or an entry is its bias
NOISE_CLASSES = 64
NOISE_WORDS = 2
EXAMPLES = 1024
RATE = 0.1
START_TOKENS = 1_000_000
START_PASSES = 4
BLOCK = 1 << 15


@dataclass
class Lexicon:
    """The entries, from the most frequent on, and the hashes of those that are words."""

    hashes: np.ndarray  # ascending
    entries: np.ndarray  # entry of each hash
    counts: np.ndarray  # count of each hash
    weights: np.ndarray  # count of each entry, with half a count for every word
    end: int
    rare: int

    def __post_init__(self):
        # as many classes as make their number and the mean size of a token's class alike
        place = np.cumsum(np.sqrt(self.weights / self.weights.sum()))
        self.classes = np.unique(place.astype(np.int64), return_inverse=True)[1].astype(np.int32)
        self.bounds = np.searchsorted(self.classes, np.arange(self.classes[-1] + 2))
        of_class = np.add.reduceat(self.weights, self.bounds[:-1])
        self.log_class = np.log(of_class / of_class.sum()).astype(np.float32)
        self.log_inside = np.log(self.weights / of_class[self.classes]).astype(np.float32)

    def look_up(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Entry of each word, and its count or 0 if it has no entry of its own."""
        values = words.hashes.view(np.int64)
        entries, counts = np.full(len(values), self.rare, np.int32), np.zeros(len(values), np.int64)
        if len(self.hashes):
            order = np.argsort(values)  # in order, near values are near in memory
            spot = np.empty(len(values), np.int64)
            spot[order] = np.searchsorted(self.hashes, values[order])
            spot[spot == len(self.hashes)] = 0
            hit = self.hashes[spot] == values
            entries[hit], counts[hit] = self.entries[spot[hit]], self.counts[spot[hit]]
        return entries, counts

    def with_ends(self, entries: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Entries with an end after each text, and the two entries before each of them; a
        text starts as if after two ends."""
        n = len(bounds) - 1
        now = np.full(len(entries) + n, self.end, np.int32)
        now[np.arange(len(entries)) + np.repeat(np.arange(n), np.diff(bounds))] = entries
        one, two = np.r_[now[-1:], now[:-1]], np.r_[now[-1:], now[-1:], now[:-2]][: len(now)]
        two[bounds[:-1] + np.arange(n)] = self.end
        return now, one, two


def make_lexicon(hashes: np.ndarray, counts: np.ndarray, n_docs: int, rare_weight: float) -> Lexicon:
    """Entries for words with these counts, the end of a text and all rarer words together."""
    weights = np.r_[counts + 0.5, n_docs + 0.5, rare_weight]
    order = np.lexsort((np.r_[hashes, 0, 1], -weights))
    entry = np.empty(len(order), np.int32)
    entry[order] = np.arange(len(order))
    ascending = np.argsort(hashes)
    return Lexicon(hashes[ascending], entry[:-2][ascending], counts[ascending], weights[order], int(entry[-2]), int(entry[-1]))


def _descend(table: np.ndarray, squares: np.ndarray, rows: np.ndarray, slopes: np.ndarray, rate: float) -> None:
    """Move rows of a table against the sum of their slopes, by less the more they have moved."""
    order = np.argsort(rows)
    rows = rows.take(order)
    first = np.flatnonzero(np.r_[True, rows[1:] != rows[:-1]])
    # complex numbers add up two places at a time
    total = np.add.reduceat(slopes.take(order, axis=0).view(np.complex64), first).view(np.float32)
    rows = rows.take(first)
    squares[rows] += np.einsum("ij,ij->i", total, total)
    total *= (rate / np.sqrt(1 + squares[rows]))[:, None]
    table[rows] -= total


def _sigmoid(x: np.ndarray) -> np.ndarray:
    """The logistic function, in place."""
    np.clip(x, -30, 30, out=x)
    np.exp(np.negative(x, out=x), out=x)
    x += 1
    return np.reciprocal(x, out=x)


def _with_offsets(vectors: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Vectors that give scores plus offsets as logs to base 2, which are the fastest to raise."""
    table = vectors.astype(np.float32)
    table[:, -1] += offsets
    table *= np.float32(1 / np.log(2))
    return table


def _log_sums(predicted: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Log to base 2 of the sum of each prediction's powers of 2."""
    step = max(64, (1 << 16) // len(table))  # scores that stay in a core's cache
    sums, ones = np.empty(len(predicted), np.float32), np.ones(len(table), np.float32)
    room = np.empty((min(step, len(predicted)), len(table)), np.float32)
    with np.errstate(over="ignore", under="ignore", divide="ignore"):
        for at in range(0, len(predicted), step):
            part = predicted[at : at + step]
            scores = np.matmul(part, table.T, out=room[: len(part)])
            sums[at : at + step] = np.exp2(scores, out=scores) @ ones
        out = np.log2(sums)
    far = np.flatnonzero(~((sums > 1e-30) & (sums < 1e30)))  # beyond what a plain sum holds
    for at in range(0, len(far), step):
        rows = far[at : at + step]
        scores = predicted[rows] @ table.T
        most = scores.max(axis=1)
        out[rows] = np.log2(np.exp2(scores - most[:, None]).sum(axis=1)) + most
    return out


class LogBilinear:
    """Vectors of a lexicon's entries, before a word and as the word, and of its classes."""

    def __init__(self, lexicon: Lexicon, before: np.ndarray, after: np.ndarray, classes: np.ndarray, places: np.ndarray):
        self.lexicon = lexicon
        self.before, self.after, self.classes, self.places = before, after, classes.astype(np.float32), places.astype(np.float32)
        self.tables = None

    def predict(self, one: np.ndarray, two: np.ndarray) -> np.ndarray:
        """Predictions from the vectors of the entries before."""
        out = one * self.places[0]
        out += two * self.places[1]
        out[:, -1] = 1
        return out

    def learn(self, now: np.ndarray, one: np.ndarray, two: np.ndarray, squares: list[np.ndarray], rng: np.random.Generator) -> None:
        """One pass over examples in random order.  Noise words are other examples' words of
        the same class; noise classes are drawn by frequency."""
        lexicon, kinds = self.lexicon, self.lexicon.classes[now]
        sizes = np.bincount(kinds, minlength=len(self.classes))
        ahead = (np.cumsum(sizes) - sizes)[kinds]
        spots = ahead[:, None] + (rng.random((len(now), NOISE_WORDS), np.float32) * 0.999999 * sizes[kinds][:, None]).astype(np.int64)
        words = np.c_[now, now[np.argsort(kinds, kind="stable")][spots]]
        shares = np.cumsum(np.exp(lexicon.log_class.astype(np.float64)))
        self.tables = None
        self.before, self.after = (x.astype(np.float32, copy=False) for x in (self.before, self.after))
        order = rng.permutation(len(now))
        for at in range(0, len(order), EXAMPLES):
            pick = order[at : at + EXAMPLES]
            a, b, own, chosen = one[pick], two[pick], kinds[pick], words.take(pick, axis=0)
            vector_a, vector_b = self.before.take(a, axis=0), self.before.take(b, axis=0)
            predicted = self.predict(vector_a, vector_b)
            drawn = np.searchsorted(shares[:-1], rng.random(NOISE_CLASSES), side="right")
            vectors, true = self.classes[drawn], self.classes.take(own, axis=0)
            # offsets are the logs of the noise's shares, which cancel
            noise = _sigmoid(predicted @ vectors.T - np.float32(np.log(NOISE_CLASSES)))
            miss = _sigmoid(np.einsum("ij,ij->i", predicted, true) - np.float32(np.log(NOISE_CLASSES))) - 1
            inside = self.after.take(chosen, axis=0)
            slope = _sigmoid(np.einsum("ij,ikj->ik", predicted, inside) - np.float32(np.log(NOISE_WORDS)))
            slope[:, 0] -= 1
            back = noise @ vectors + miss[:, None] * true + np.einsum("ik,ikj->ij", slope, inside)
            back[:, -1] = 0
            _descend(self.classes, squares[2], np.r_[drawn, own], np.r_[noise.T @ predicted, miss[:, None] * predicted], RATE)
            _descend(self.after, squares[1], chosen.ravel(), (slope[:, :, None] * predicted[:, None, :]).reshape(-1, SIZE), RATE)
            turn = np.stack([np.einsum("ij,ij->j", back, x) for x in (vector_a, vector_b)]) / np.float32(len(pick))
            _descend(self.before, squares[0], np.r_[a, b], np.r_[back * self.places[0], back * self.places[1]], RATE)
            self.places -= RATE * turn

    def log_probabilities(self, now: np.ndarray, one: np.ndarray, two: np.ndarray) -> np.ndarray:
        """Natural log of each entry's probability after the two before it."""
        lexicon = self.lexicon
        if self.tables is None:
            self.tables = _with_offsets(self.classes, lexicon.log_class), _with_offsets(self.after, lexicon.log_inside)
        classes, entries = self.tables
        order = np.argsort(lexicon.classes[now], kind="stable")
        now = now[order]
        kinds = lexicon.classes[now]
        predicted = self.predict(self.before.take(one[order], axis=0), self.before.take(two[order], axis=0))
        found = np.einsum("ij,ij->i", predicted, classes[kinds] + entries[now]) - _log_sums(predicted, classes)
        cuts = np.searchsorted(kinds, np.arange(len(classes) + 1))
        for k in np.flatnonzero(np.diff(cuts)).tolist():
            own = slice(cuts[k], cuts[k + 1])
            found[own] -= _log_sums(predicted[own], entries[lexicon.bounds[k] : lexicon.bounds[k + 1]])
        out = np.empty_like(found)
        out[order] = found * np.float32(np.log(2))
        return out


def new_vectors(lexicon: Lexicon, seed: int = 1) -> list[np.ndarray]:
    """Vectors that give every entry its share of the counts, whatever is before it."""
    rng, n = np.random.default_rng(seed), len(lexicon.weights)
    before = rng.normal(0, 0.3, (n, SIZE)).astype(np.float16)
    return [before, np.zeros((n, SIZE), np.float16), np.zeros((lexicon.classes[-1] + 1, SIZE), np.float32),
            np.repeat(np.array([[1], [0.5]], np.float32), SIZE, axis=1)]


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch):
            kinds, counts = np.unique(split_words(part.column("text"), fold_case=True).hashes, return_counts=True)
            yield pa.record_batch([pa.array(kinds.view(np.int64)), pa.array(counts)], ["word", "n"])


def _learn(shared, passes: int):
    """Train on a partition's texts; give the vectors of each block of entries that occur, with
    their counts, and as block -1 those of the classes and places."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon, vectors = shared.value
        parts = (part for batch in batches for part in text_slices(batch))
        if passes > 1:
            parts = list(parts) * passes
        model, seen, task = None, np.zeros(len(lexicon.weights), np.float32), TaskContext.get().partitionId()
        rng = np.random.default_rng(task)
        for part in parts:
            if model is None:
                model = LogBilinear(lexicon, *vectors)
                squares = [np.zeros(len(x), np.float32) for x in vectors[:3]]
            words = split_words(part.column("text"), fold_case=True)
            now, one, two = lexicon.with_ends(lexicon.look_up(words)[0], words.bounds)
            model.learn(now, one, two, squares, rng)
            seen += np.bincount(now, minlength=len(seen))
        if model is None:
            return
        row = lambda block, *arrays: pa.record_batch(
            [pa.array([block], pa.int32()), pa.array([task], pa.int32()), *(pa.array([x.tobytes()], pa.binary()) for x in arrays)],
            ["block", "task", "entries", "counts", "vectors"])
        yield row(-1, np.zeros(1, np.int32), seen.sum(keepdims=True), np.r_[model.classes, model.places].ravel())
        for at in range(0, len(seen), BLOCK):
            entries = np.flatnonzero(seen[at : at + BLOCK]).astype(np.int32)
            if len(entries):
                rows = entries + at
                yield row(at // BLOCK, entries, seen[rows], np.c_[model.before[rows], model.after[rows]].astype(np.float16))
    return run


def _average(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Mean vectors of each block, weighted by counts; rows come by block."""
    def mean():
        rows = np.flatnonzero(weight)
        values = total[rows] / weight[rows, None]
        return pa.record_batch([pa.array([block], pa.int32()), pa.array([rows.astype(np.int32).tobytes()], pa.binary()),
                                pa.array([values.astype(np.float32 if block < 0 else np.float16).tobytes()], pa.binary())],
                               ["block", "entries", "vectors"])

    block = None
    for batch in batches:
        for key, entries, counts, vectors in zip(*(batch.column(k) for k in ("block", "entries", "counts", "vectors"))):
            rows, counts = np.frombuffer(entries.as_buffer(), np.int32), np.frombuffer(counts.as_buffer(), np.float32)
            values = np.frombuffer(vectors.as_buffer(), np.float32 if key.as_py() < 0 else np.float16).reshape(len(rows), -1)
            if key.as_py() != block:
                if block is not None:
                    yield mean()
                block, n = key.as_py(), 1 if key.as_py() < 0 else BLOCK
                total, weight = np.zeros((n, values.shape[1])), np.zeros(n)
            total[rows] += values * counts[:, None].astype(np.float64)
            weight[rows] += counts
    if block is not None:
        yield mean()


def train(training: DataFrame, lexicon: Lexicon, total: int) -> list[np.ndarray]:
    """Vectors learnt from all of ``training`` (text), which has ``total`` tokens."""
    context, vectors = training.sparkSession.sparkContext, new_vectors(lexicon)
    texts = training.select("text")
    share = min(1.0, START_TOKENS / max(total, 1))
    start = texts.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(1_000_000 * share)).repartition(1)
    for part, passes in ((start, START_PASSES), (texts, 1)):
        shared = context.broadcast((lexicon, vectors))
        learnt = (part.mapInArrow(_learn(shared, passes), "block int, task int, entries binary, counts binary, vectors binary")
                  .repartition("block").sortWithinPartitions("block", "task")
                  .mapInArrow(_average, "block int, entries binary, vectors binary"))
        for batch in learnt.toArrow().to_batches():
            for block, entries, values in zip(*(batch.column(k) for k in range(3))):
                if block.as_py() < 0:
                    both = np.frombuffer(values.as_buffer(), np.float32).reshape(-1, SIZE)
                    vectors[2], vectors[3] = both[:-2].copy(), both[-2:].copy()
                else:
                    rows = np.frombuffer(entries.as_buffer(), np.int32) + block.as_py() * BLOCK
                    both = np.frombuffer(values.as_buffer(), np.float16).reshape(-1, 2 * SIZE)
                    vectors[0][rows], vectors[1][rows] = both[:, :SIZE], both[:, SIZE:]
        shared.unpersist()
    return vectors


def _score(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon, vectors = shared.value
        model = None
        for batch in batches:
            for part in text_slices(batch):
                model = model or LogBilinear(lexicon, *vectors)
                words = split_words(part.column("text"), fold_case=True)
                entries, counts = lexicon.look_up(words)
                found = model.log_probabilities(*lexicon.with_ends(entries, words.bounds)) / np.log(10)
                among_rare = np.where(counts > 0, 0, np.log10(lexicon.weights[lexicon.rare]))
                scores = (sums_by_text(found, words.bounds + np.arange(len(words.bounds)))
                          - sums_by_text(among_rare, words.bounds))
                known = sums_by_text(np.where(counts > 0, np.log10(counts + 0.5), 0), words.bounds)
                # words without an entry of their own are counted by a join
                rare, owner = words.hashes.view(np.int64)[counts == 0], words.text_index()[counts == 0]
                cuts = np.searchsorted(owner, np.arange(part.num_rows + 1)).astype(np.int32)
                yield pa.record_batch([
                    part.column("doc_id"), pa.array(words.counts + 1, pa.int64()),
                    pa.array(sums_by_text(counts > 0, words.bounds).astype(np.int64)), pa.array(known), pa.array(scores),
                    pa.ListArray.from_arrays(pa.array(cuts), pa.array(rare))],
                    ["doc_id", "n_tokens", "n_frequent", "frequent", "model", "rare"])
    return run


def score_texts(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Return (doc_id, n_tokens, n_known, train_tokens, base_score, score) for each row of
    ``docs`` (doc_id, text), learning from ``training`` (text).

    Only A-Z are lowered.  A text's tokens are its words and one end.  ``n_known`` of them
    occur in the training texts, which have ``train_tokens`` tokens.  Both scores are log10
    probabilities of the text: ``score`` by the model, ``base_score`` by the tokens' counts
    alone, each with half a count more.  A null or empty text is one end.
    """
    n_docs = training.count()
    words = materialize(training.select("text").mapInArrow(_count_words, "word long, n long")
                        .groupBy("word").agg(F.sum("n").alias("n")), "words")
    frequent = words.where(F.col("n") >= LEAST).toArrow()
    total, kinds = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    hashes, counts = (frequent.column(k).to_numpy() for k in ("word", "n"))
    lexicon = make_lexicon(hashes, counts, n_docs, total - int(counts.sum()) + 0.5 * (kinds - len(hashes) + 1))
    total, kinds = total + n_docs, kinds + (n_docs > 0)
    shared = docs.sparkSession.sparkContext.broadcast((lexicon, train(training, lexicon, total)))

    scored = materialize(docs.select("doc_id", "text").mapInArrow(
        _score(shared), "doc_id long, n_tokens long, n_frequent long, frequent double, model double, rare array<long>")
        .withColumn("row", F.monotonically_increasing_id()), "scored")
    rare = (scored.select("row", F.explode("rare").alias("word")).join(words.where(F.col("n") < LEAST), "word")
            .groupBy("row").agg(F.count("*").alias("n_rare"), F.sum(F.log10(F.col("n") + 0.5)).alias("rare_sum")))
    half = float(np.log10(0.5))
    n_known = F.col("n_frequent") + F.coalesce("n_rare", F.lit(0))
    in_rare = F.coalesce("rare_sum", F.lit(0.0)) + (F.col("n_tokens") - 1 - n_known) * F.lit(half)
    return (scored.drop("rare").join(rare, "row", "left").select(
        "doc_id", "n_tokens", (n_known + F.lit(int(n_docs > 0))).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (F.col("frequent") + in_rare + F.lit(float(np.log10(n_docs + 0.5)))
         - F.col("n_tokens") * F.lit(float(np.log10(total + 0.5 * (kinds + 1))))).alias("base_score"),
        (F.col("model") + in_rare).alias("score")))


def document_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scores of all documents by a model that has not seen the held-out fifth."""
    docs = read_table(spark, base_dir, "documents")
    scores = score_texts(docs, docs.where(~held_out(1)))
    return scores.select("doc_id", held_out(1).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
