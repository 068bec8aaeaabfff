"""Packing of token sequences for training, by first-fit decreasing.

Documents are dealt at random into groups of bounded size, and each group is packed on
its own.  Of a document, as many whole sequences as possible are cut first; the rests are
placed, longest first, into the first sequence with room.  A tournament tree over the
free room of all sequences finds it in a logarithmic number of steps.  The gaps that
remain are filled with cuts from the emptiest sequences.  What is left at the end of a
group goes to sequences whose lengths are powers of two, which need no padding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from batchyard.llm.storage import parts_for, read_table, text_bytes
from batchyard.llm.tokenize import default_tokenizer, open_tokenizer

SEQUENCE = 4096
END = 2
GROUP_BYTES = 24_000_000

Piece = tuple[int, int, int]  # document, start, length


def first_fit(sizes: list[int], capacity: int) -> list[int]:
    """The bin of each item: the first one with room, from a tournament of free rooms."""
    leaves = 1 << max(0, (len(sizes) - 1).bit_length())
    room = [capacity] * (2 * leaves)
    bins = []
    for size in sizes:
        at = 1
        while at < leaves:
            at *= 2
            if room[at] < size:
                at += 1
        bins.append(at - leaves)
        room[at] -= size
        while at > 1:
            at //= 2
            room[at] = max(room[2 * at], room[2 * at + 1])
    return bins


def pack(lengths: list[int], capacity: int = SEQUENCE) -> list[list[Piece]]:
    """Sequences of pieces that hold each token of each document once.

    All sequences are full but for some at the end, whose lengths are powers of two."""
    full, rests = [], []
    for i, n in enumerate(lengths):
        full += [[(i, at, capacity)] for at in range(0, n - capacity + 1, capacity)]
        if n % capacity:
            rests.append((i, n - n % capacity, n % capacity))
    rests.sort(key=lambda p: (-p[2], p[0]))
    bins = first_fit([p[2] for p in rests], capacity)
    open_: list[list[Piece]] = [[] for _ in range(max(bins, default=-1) + 1)]
    for piece, k in zip(rests, bins):
        open_[k].append(piece)
    used = [sum(p[2] for p in pieces) for pieces in open_]
    order = sorted(range(len(open_)), key=lambda k: -used[k])
    fullest, emptiest = 0, len(order) - 1
    while fullest < emptiest:
        to, of = order[fullest], order[emptiest]
        if used[to] == capacity:
            fullest += 1
        elif not open_[of]:
            emptiest -= 1
        else:
            doc, start, n = open_[of].pop()
            take = min(n, capacity - used[to])
            open_[to].append((doc, start, take))
            used[to] += take
            used[of] -= take
            if take < n:
                open_[of].append((doc, start + take, n - take))
    last = order[fullest] if order else None
    if last is not None and used[last] < capacity:
        left, open_[last] = open_[last], []
        bit = capacity
        while left:
            total = sum(p[2] for p in left)
            while bit > total:
                bit //= 2
            part, room = [], bit
            while room:
                doc, start, n = left.pop()
                take = min(n, room)
                part.append((doc, start, take))
                room -= take
                if take < n:
                    left.append((doc, start + take, n - take))
            open_.append(part)
    return full + [pieces for pieces in open_ if pieces]


def _pack_group(tokenizer: str, end: int, capacity: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, tail = open_tokenizer(tokenizer).encode, np.array([end], "<u4").tobytes()
        docs = []
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                docs.append((doc_id, encode(text.as_py()) + tail))
        # the order within a group does not depend on the order in which rows arrive
        docs.sort(key=lambda d: (d[0] is not None, d[0] or 0, d[1]))
        group = TaskContext.get().partitionId() << 32
        rows = []
        for number, pieces in enumerate(pack([len(ids) // 4 for _, ids in docs], capacity)):
            offset = 0
            for doc, start, n in pieces:
                doc_id, ids = docs[doc]
                rows.append((doc_id, start, n, ids[4 * start : 4 * (start + n)], len(ids) // 4, group + number, offset))
                offset += n
            if len(rows) >= 2000:
                yield _pieces(rows)
                rows = []
        yield _pieces(rows)
    return run


_FIELDS = {"doc_id": pa.int64(), "start": pa.int64(), "length": pa.int64(), "ids": pa.binary(),
           "doc_tokens": pa.int64(), "sequence_id": pa.int64(), "offset": pa.int64()}


def _pieces(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(_FIELDS)
    return pa.record_batch([pa.array(c, t) for c, t in zip(columns, _FIELDS.values())], list(_FIELDS))


def pack_documents(docs: DataFrame, tokenizer: str, end: int = END, capacity: int = SEQUENCE,
                   group_bytes: int = GROUP_BYTES) -> DataFrame:
    """Return one row per piece: (doc_id, start, length, ids, doc_tokens, sequence_id, offset).

    ``ids`` holds the piece's token ids as little-endian unsigned 32-bit integers.  A
    document's tokens are those of its text and ``end``; a null or empty text has only
    the latter.  ``sequence_id`` and ``offset`` say where the piece stands.  ``capacity``
    must be a power of two.  Each row of ``docs`` (doc_id, text) counts as a document.
    """
    docs = docs.select("doc_id", "text")
    groups = parts_for(docs.sparkSession, text_bytes(docs), group_bytes)
    return (docs.repartition(groups, "doc_id")
            .mapInArrow(_pack_group(tokenizer, end, capacity),
                        "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"))


def packed_sequences(docs: DataFrame) -> DataFrame:
    """The pieces of ``pack_documents`` with a checksum in place of the ids."""
    return pack_documents(docs, default_tokenizer()).selectExpr(
        "doc_id", "start", "length", "crc32(ids) as ids_crc32", "doc_tokens", "sequence_id", "offset")


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens."""
    return packed_sequences(read_table(spark, base_dir, "documents"))
