"""Compress vectors to one byte for each part, by codebooks learned from all vectors.

Components become whole numbers and a vector is cut into equal parts; each part position
has a codebook.  In every pass a task sorts the distinct parts of its vectors into a
lexicographic trie.  Going down the trie adds one component's squared distances to those
of the components before, for all entries at once, so parts that begin alike share that
work.  A leaf takes the nearest entry and adds its part, times the number of vectors that
have it, to the entry's sum.  Only these sums leave a task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from batchyard.llm.storage import materialize, read_table

PARTS = 16
ENTRIES = 64
ROUNDS = 2
SCALE = 256.0

# Trie nodes whose distances are held at once, and numbers whose vectors share a trie.
NODES = 4096
SLICE = 4_000_000


class PartTrie:
    """Distinct parts in lexicographic order; a node at depth d stands for all parts with
    the same first d + 1 components.

    ``parts`` are the distinct ones, ``weights`` how often each occurs and ``leaf_of`` the
    place of each given part among them."""

    def __init__(self, parts: np.ndarray):
        order = np.lexsort(parts.T[::-1])
        ranked = parts[order]
        new = np.ones(parts.shape, bool)
        new[1:] = np.logical_or.accumulate(ranked[1:] != ranked[:-1], axis=1)
        starts = [np.flatnonzero(column) for column in new.T]
        self.values = [ranked[rows, depth] for depth, rows in enumerate(starts)]
        number = np.cumsum(new, axis=0) - 1
        self.parents = [np.zeros(len(starts[0]), np.int64)] + [
            number[rows, depth] for depth, rows in enumerate(starts[1:])]
        self.children = [np.append(number[rows, depth + 1], len(below))
                         for depth, (rows, below) in enumerate(zip(starts, starts[1:]))]
        self.parts = ranked[starts[-1]]
        self.leaf_of = np.empty(len(parts), np.int64)
        self.leaf_of[order] = number[:, -1]
        self.weights = np.bincount(number[:, -1])

    def nearest(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each distinct part, the number of its nearest entry and the squared distance.

        Subtrees are visited depth first in blocks of nodes, so no more than one block of
        distances for each depth is held.  Ties go to the lower number."""
        codes, errors = np.empty(len(self.parts), np.int64), np.empty(len(self.parts), np.int64)
        stack = [(0, 0, len(self.values[0]), np.zeros((1, len(entries)), np.int64), 0)]
        while stack:
            depth, low, high, above, first = stack.pop()
            steps = self.values[depth][low:high, None] - entries[None, :, depth]
            distances = above[self.parents[depth][low:high] - first] + steps * steps
            if depth + 1 == len(self.values):
                codes[low:high], errors[low:high] = distances.argmin(axis=1), distances.min(axis=1)
                continue
            start, stop = int(self.children[depth][low]), int(self.children[depth][high])
            stack += [(depth + 1, at, min(at + NODES, stop), distances, low) for at in range(start, stop, NODES)]
        return codes, errors


def _cut(vectors: np.ndarray, parts: int) -> np.ndarray:
    """(vector, part, component); a length that parts do not divide is filled up with zeros."""
    rows, length = vectors.shape
    width = -(-length // parts)
    return np.pad(vectors, ((0, 0), (0, width * parts - length))).reshape(rows, parts, width)


def _slices(batches: Iterator[pa.RecordBatch], length: int, parts: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rows gathered until they hold about SLICE numbers, and their vectors cut into parts."""
    most, held, rows = isqrt(2**61 // length), [], 0

    def joined() -> tuple[pa.RecordBatch, np.ndarray]:
        batch = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
        vectors = batch.column("whole").flatten().to_numpy().reshape(-1, length)
        if vectors.max() > most or vectors.min() < -most:
            raise ValueError(f"components over {most} in size after scaling have no exact distances")
        return batch, _cut(vectors, parts)

    for batch in batches:
        if batch.num_rows:
            held.append(batch)
            rows += batch.num_rows
        if rows * length >= SLICE:
            yield joined()
            held, rows = [], 0
    if held:
        yield joined()


def _entry_sums(codebooks: np.ndarray, length: int):
    """Sum of the parts nearest to each entry, and their number, as (slot, total) rows."""
    parts, entries, width = codebooks.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((parts, entries, width + 1), np.int64)
        for _, vectors in _slices(batches, length, parts):
            for place in range(parts):
                trie = PartTrie(vectors[:, place])
                codes, _ = trie.nearest(codebooks[place])
                np.add.at(totals[place], codes, np.c_[trie.parts * trie.weights[:, None], trie.weights])
        slots = np.flatnonzero(totals)
        yield pa.record_batch([pa.array(slots), pa.array(totals.ravel()[slots])], ["slot", "total"])
    return run


def _encode(codebooks: np.ndarray, length: int):
    parts = len(codebooks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, vectors in _slices(batches, length, parts):
            codes, error = np.empty((len(vectors), parts), np.uint8), np.zeros(len(vectors), np.int64)
            for place in range(parts):
                trie = PartTrie(vectors[:, place])
                nearest, distance = trie.nearest(codebooks[place])
                codes[:, place] = nearest[trie.leaf_of]
                error += distance[trie.leaf_of]
            packed = pa.FixedSizeBinaryArray.from_buffers(pa.binary(parts), len(codes), [None, pa.py_buffer(codes.tobytes())])
            carried = batch.drop_columns(["whole"])
            yield pa.record_batch([*carried.columns, packed.cast(pa.binary()), pa.array(error)],
                                  [*carried.schema.names, "code", "error"])
    return run


def whole_vectors(embeddings: DataFrame, keep: Sequence[str], scale: float = SCALE) -> DataFrame:
    """``keep`` and ``whole``, the vector as floor(scale * x), of each usable row."""
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return embeddings.where(usable & (F.size("embedding") > 0)).select(
        *keep, F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("whole"))


def learn_codebooks(vectors: DataFrame, length: int, parts: int = PARTS, entries: int = ENTRIES,
                    rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks (part, entry, component) of ``vectors`` (vec_id, whole), all of one length.

    They begin as the parts of the vectors with the smallest ids.  In each round an entry
    becomes the rounded-down mean of the parts nearest to it; one without parts stays.
    ``entries * (length + parts)`` sums at most come to the driver in a round."""
    first = vectors.orderBy(F.asc_nulls_last("vec_id"), "whole").select("whole").limit(entries).collect()
    books = np.ascontiguousarray(_cut(np.array([r.whole for r in first], np.int64), parts).transpose(1, 0, 2))
    for _ in range(rounds):
        sums = vectors.select("whole").mapInArrow(_entry_sums(books, length), "slot long, total long")
        totals = np.zeros((*books.shape[:2], books.shape[2] + 1), np.int64)
        for row in sums.groupBy("slot").agg(F.sum("total").alias("total")).collect():
            totals.flat[row.slot] = row.total
        counts = totals[:, :, -1:]
        books = np.where(counts > 0, totals[:, :, :-1] // np.maximum(counts, 1), books)
    return books


def codebook_digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all entries' components in order, as decimal numbers joined by commas."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def compress(embeddings: DataFrame, keep: Sequence[str] = ("vec_id",), parts: int = PARTS, entries: int = ENTRIES,
             rounds: int = ROUNDS, scale: float = SCALE) -> DataFrame:
    """Return ``keep``, code (one byte for each part), error and codebooks_sha256 for each
    usable row of ``embeddings`` (vec_id, embedding).

    ``error`` is the squared distance between a vector and what its code stands for.
    Vectors that are null, empty or hold a null, NaN or infinite component have no row.
    Vectors of each length have codebooks of their own; with fewer vectors than
    ``entries``, there are as many entries as vectors.  Repeated rows get equal codes.
    Other columns are ignored, and an empty table gives an empty result.
    """
    if not 0 < entries <= 256:
        raise ValueError("a code of one byte can name 1 to 256 entries")
    columns = [*keep, *(() if "vec_id" in keep else ("vec_id",))]
    whole = materialize(whole_vectors(embeddings, columns, scale), "whole-vectors")
    kept = T.StructType([whole.schema[name] for name in columns])
    schema = T.StructType([*kept, T.StructField("code", T.BinaryType()), T.StructField("error", T.LongType())])
    coded = whole.sparkSession.createDataFrame([], schema).withColumn("codebooks_sha256", F.lit(""))
    for (length,) in whole.select(F.size("whole")).distinct().collect():
        vectors = whole.where(F.size("whole") == length)
        books = learn_codebooks(vectors, length, parts, entries, rounds)
        coded = coded.unionAll(vectors.mapInArrow(_encode(books, length), schema)
                               .withColumn("codebooks_sha256", F.lit(codebook_digest(books))))
    return coded.select(*keep, "code", "error", "codebooks_sha256")


def embedding_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Codes of all embeddings, with the error summed over the embeddings of each label."""
    coded = materialize(compress(read_table(spark, base_dir, "embeddings"), ["vec_id", "label"]), "codes")
    by_label = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of")), "left").select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", "codebooks_sha256")
