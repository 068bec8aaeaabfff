"""Exact nearest neighbours by inner product, in tiles of matrix products.

Vectors are gathered in shards and queries in blocks.  Every block meets every shard in
one matrix product; of each product only the best rows per query stay.  These lists are
merged in two steps: first those that one task holds, then those of all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from batchyard.llm.storage import materialize, read_table

SHARD = 8192
BLOCK = 1024
TOP = 20
SCALE = 64.0


def _whole_numbers(scale: float):
    """Gather usable vectors of equal length; components become floor(scale * x)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held: dict[int, list] = {}
            for vec_id, vector in zip(batch.column("vec_id").to_pylist(), batch.column("embedding")):
                if vec_id is not None and vector.is_valid and len(vector) and not vector.values.null_count:
                    held.setdefault(len(vector), []).append((vec_id, vector.values))
            for dim, rows in held.items():
                values = np.floor(scale * np.array([v.to_numpy() for _, v in rows], np.float64))
                ids, fine = np.array([i for i, _ in rows], np.int64), np.isfinite(values).all(axis=1)
                ids, values = ids[fine], values[fine]
                for at in range(0, len(ids), SHARD):
                    yield pa.record_batch([pa.array([dim], pa.int32()), pa.array([ids[at : at + SHARD].tobytes()], pa.binary()),
                                           pa.array([values[at : at + SHARD].tobytes()], pa.binary())], ["dim", "ids", "vectors"])
    return run


def _blocks(every: int):
    """The queries among the vectors of each shard, in blocks."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for dim, ids, vectors in zip(*(batch.column(k).to_pylist() for k in ("dim", "ids", "vectors"))):
                ids, vectors = np.frombuffer(ids, np.int64), np.frombuffer(vectors).reshape(-1, dim)
                asked = np.flatnonzero(ids % every == 0)
                for at in range(0, len(asked), BLOCK):
                    part = asked[at : at + BLOCK]
                    yield pa.record_batch([pa.array([dim], pa.int32()), pa.array([ids[part].tobytes()], pa.binary()),
                                           pa.array([vectors[part].tobytes()], pa.binary())], ["dim", "query_ids", "queries"])
    return run


def _products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers; ValueError where one may not fit 64 bits."""
    longest = [float(np.sqrt((x * x).sum(axis=1).max(initial=0))) for x in (queries, vectors)]
    # no partial sum of an inner product exceeds the product of the lengths
    if longest[0] * longest[1] < 2**52:
        return (queries @ vectors.T).astype(np.int64)
    if max(longest) >= 2**62 or longest[0] * longest[1] >= 2**62:
        raise ValueError("components are too large for scores of 64 bits")
    return queries.astype(np.int64) @ vectors.astype(np.int64).T


def best_in_tile(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, top: int):
    """(query, vec_id, score) of the best ``top`` rows for each query; ties go to smaller ids."""
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order]
    scores = _products(queries, vectors)
    n, own = len(ids), np.iinfo(np.int64).min
    scores[query_ids[:, None] == ids[None, :]] = own
    chosen = scores != own
    if n > top:
        least = np.partition(scores, n - top, axis=1)[:, n - top, None]
        chosen &= scores >= least
        for k in np.flatnonzero(chosen.sum(axis=1) > top):  # more rows tie for the last places than there are
            tied = np.flatnonzero(chosen[k] & (scores[k] == least[k]))
            chosen[k, tied[len(tied) - (chosen[k].sum() - top) :]] = False
    row, column = np.nonzero(chosen)
    return query_ids[row], ids[column], scores[row, column]


def _search(top: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                dim = batch.column("dim")[k].as_py()
                get = lambda name, kind: np.frombuffer(batch.column(name)[k].as_py(), kind)
                found = best_in_tile(get("query_ids", np.int64), get("queries", float).reshape(-1, dim),
                                     get("ids", np.int64), get("vectors", float).reshape(-1, dim), top)
                yield pa.record_batch([pa.array(x) for x in found], ["query_id", "vec_id", "score"])
    return run


def nearest(embeddings: DataFrame, every: int = 20, top: int = TOP, scale: float = SCALE) -> DataFrame:
    """Return (query_id, rank, vec_id, score) for ``embeddings`` (vec_id, embedding).

    Queries are the rows whose vec_id is divisible by ``every``; they are compared with
    all rows but their own.  Components become ``floor(scale * x)``, and the score is the
    inner product of these whole numbers; a ValueError says if it may not fit 64 bits.
    Equal scores rank by vec_id.  Vectors that are null or hold a null, NaN or infinite
    component take no part, nor do rows without a vec_id; vectors of another length are
    not compared.  Rows with one vec_id are ranked together, as one query.
    """
    shards = materialize(embeddings.select("vec_id", "embedding").mapInArrow(
        _whole_numbers(scale), "dim int, ids binary, vectors binary"), "shards")
    blocks = shards.mapInArrow(_blocks(every), "dim int, query_ids binary, queries binary")
    # every shard is in one of as many slots as there are shards, and every block goes to
    # each slot once, so that vectors of one length do not meet in one task
    slots = max(1, shards.count())
    placed = shards.withColumn("slot", F.pmod(F.xxhash64("ids"), F.lit(slots)))
    asked = blocks.withColumn("slot", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(slots - 1).cast("long"))))
    tiles = asked.join(placed, ["dim", "slot"])
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (tiles.select("dim", "query_ids", "queries", "ids", "vectors")
            .mapInArrow(_search(top), "query_id long, vec_id long, score long")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest rows of every twentieth embedding."""
    return nearest(read_table(spark, base_dir, "embeddings"))
