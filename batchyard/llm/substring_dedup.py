"""Removal of passages that occur more than once in a corpus, found by doubling.

A window of ``min_words`` words can only repeat if its parts of half that length do.

1. Of the half-length windows inside each full window, the one with the smallest hash is
   its anchor: equal windows have equal anchors, and few windows differ in theirs.
   Anchors that occur once in the corpus rule out their windows.
2. Only windows with a repeated anchor are extended to the full length and counted.

Documents with the same word sequence are counted through one of them, and lose all their
words if they hold a whole window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchyard.llm.storage import materialize, number_rows, read_table
from batchyard.llm.words import Words, mix, split_words, text_slices, window_hashes

MIN_WORDS = 35


def _anchors(words: Words, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each full window the hash and the place of its anchor, and the index of its first
    word.  Of equal hashes in a window, the first is the anchor."""
    half, n = -(-min_words // 2), len(words.hashes)
    first = words.windows(min_words)[1] if n >= min_words else np.empty(0, np.int64)
    if not len(first):
        return np.empty(0, np.int64), first, first
    parts = window_hashes(words.hashes, np.arange(n - half + 1), half)
    lesser = lambda a, b: np.where(parts[b] < parts[a], b, a)
    place, width, span = np.arange(len(parts)), min_words - half + 1, 1
    while 2 * span <= width:
        place = lesser(place[:-span], place[span:])
        span *= 2
    place = lesser(place[first], place[first + width - span])
    return parts[place].view(np.int64), place, first


def _by_text(anchors: np.ndarray, places: np.ndarray) -> np.ndarray:
    """A text's anchors, each twice if it has several places there."""
    new = np.r_[True, places[1:] != places[:-1]] if len(places) else np.empty(0, bool)
    kinds, counts = np.unique(anchors[new], return_counts=True)
    return np.repeat(kinds, np.minimum(counts, 2))


def _describe(min_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                words = split_words(part.column("text"))
                anchors, places, first = _anchors(words, min_words)
                cuts = np.searchsorted(first, words.bounds)
                sequence = np.zeros(len(words.hashes) + 1, np.uint64)
                place = np.arange(len(words.hashes)) - np.repeat(words.bounds[:-1], words.counts)
                np.cumsum(mix(words.hashes + mix(place.astype(np.uint64), 3), 5), out=sequence[1:])
                yield pa.record_batch([
                    part.column("_row"), pa.array(words.counts, pa.int64()),
                    pa.array((sequence[words.bounds[1:]] - sequence[words.bounds[:-1]]).view(np.int64)),
                    pa.array([_by_text(anchors[a:b], places[a:b]) for a, b in zip(cuts, cuts[1:])], pa.list_(pa.int64()))],
                    ["_row", "n_words", "sequence", "anchors"])
    return run


def _windows(min_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(batch.column("live").is_valid())
            for part in text_slices(batch):
                words = split_words(part.column("text"))
                anchors, _, first = _anchors(words, min_words)
                first = first[np.isin(anchors, part.column("live").flatten().to_numpy())]
                owner = np.searchsorted(words.bounds, first, side="right") - 1
                yield pa.record_batch([
                    part.column("_row").take(pa.array(owner)), part.column("times").take(pa.array(owner)),
                    pa.array(window_hashes(words.hashes, first, min_words).view(np.int64)),
                    pa.array((first - words.bounds[owner]).astype(np.int32))], ["_row", "times", "window", "start"])
    return run


def _remove(min_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                words = split_words(part.column("text"))
                raw, kept, removed = words.data.tobytes(), [], []
                for i, (starts, copied) in enumerate(zip(part.column("starts"), part.column("copied").to_pylist())):
                    a, b = int(words.bounds[i]), int(words.bounds[i + 1])
                    keep = np.full(b - a, not copied)
                    if starts.is_valid and not copied:
                        cover = np.zeros(b - a + 1, np.int64)
                        at = starts.values.to_numpy()
                        np.add.at(cover, at, 1)
                        np.add.at(cover, at + min_words, -1)
                        keep = np.cumsum(cover)[:-1] == 0
                    spots = (a + np.flatnonzero(keep)).tolist()
                    kept.append(b" ".join([raw[s:e] for s, e in zip(words.starts[spots].tolist(), words.ends[spots].tolist())]))
                    removed.append(b - a - len(spots))
                yield pa.record_batch([part.column("_row"), part.column("doc_id"), pa.array(words.counts, pa.int64()),
                                       pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
                                      ["_row", "doc_id", "n_words", "n_removed", "kept"])
    return run


def remove_from_rows(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``remove_repeats`` for rows that ``number_rows`` has stored; ``_row`` stays."""
    docs = docs.select("_row", "doc_id", "text")
    described = materialize(docs.mapInArrow(
        _describe(min_words), "_row long, n_words long, sequence long, anchors array<long>"), "anchors")
    long_enough = described.where(F.col("n_words") >= min_words)
    same = long_enough.groupBy("sequence").agg(F.least(F.count("*"), F.lit(2)).cast("int").alias("times"),
                                               F.min("_row").alias("first"))
    counted = long_enough.join(same, "sequence").where("_row = first")
    anchors = counted.select("_row", "times", F.explode("anchors").alias("anchor"))
    repeated = anchors.groupBy("anchor").agg(F.sum("times").alias("n")).where("n > 1").select("anchor")
    live = materialize(anchors.join(repeated, "anchor").groupBy("_row").agg(
        F.first("times").alias("times"), F.collect_set("anchor").alias("live")), "live")
    copies = materialize(long_enough.join(same.where("times > 1"), "sequence").select("_row"), "copies")

    # both joins below read the texts from one exchange
    windows = docs.join(live, "_row", "left").mapInArrow(
        _windows(min_words), "_row long, times int, window long, start int")
    twice = windows.groupBy("window").agg(F.sum("times").alias("n")).where("n > 1").select("window")
    starts = (windows.where("times = 1").join(twice, "window").groupBy("_row")
              .agg(F.collect_list("start").alias("starts")))
    marks = starts.withColumn("copied", F.lit(False)).unionByName(
        copies.select("_row", F.lit(None).cast("array<int>").alias("starts"), F.lit(True).alias("copied")))
    return docs.join(marks, "_row", "left").mapInArrow(
        _remove(min_words), "_row long, doc_id long, n_words long, n_removed long, kept string")


def remove_repeats(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Return (doc_id, n_words, n_removed, kept) for each row of ``docs`` (doc_id, text).

    A word goes if it lies in a window of ``min_words`` words of one document whose word
    sequence starts anywhere else too, in the same document or another; windows are judged
    on the texts as given.  ``kept`` joins the other words by single spaces.  A null or
    blank text has no words and keeps an empty text.  Rows count as documents of their own,
    also where ``doc_id`` is null or occurs twice, so repeated rows are copies of each other.
    """
    return remove_from_rows(number_rows(docs.select("doc_id", "text")), min_words).drop("_row")


def documents_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """What stays of each document once passages of 35 repeated words are removed."""
    return remove_repeats(read_table(spark, base_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
