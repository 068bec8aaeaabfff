"""Compressed storage of token ids: context mixing and a range coder.

A segment holds the ids of consecutive documents, cut into blocks of BLOCK ids.  Each
block starts from the same state and has its own checksum, so blocks are coded and read
side by side: every numpy operation below handles one id of each block.

For the next id three predictions are mixed.  Order 2 and order 1 name the id that
followed the last two ids, or the last one, before; order 0 gives the ids' frequencies in
the segment.  How much range each of them gets follows from how often it was right in
this block when the predictions were as reliable as now.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from batchyard.llm.storage import parts_for, read_table, text_bytes
from batchyard.llm.tokenize import default_tokenizer, open_tokenizer
from batchyard.llm.words import text_slices
from batchyard.session import scratch_path

BLOCK = 2048
SEGMENT_IDS = 3_000_000
PART_BYTES = 24_000_000
TEXT_BYTES = 12_000_000
END = 2
_MAGIC = b"TIDS3"
_HEAD = struct.Struct("<5s?IQII")
_U = np.uint64
_LOW_WORD, _FULL = _U(0xFFFFFFFF), _U(0xFFFFFFFFFFFFFFFF)
_ONE, _TWO = np.uint32(1), np.uint8(2)


class _Mixer:
    """Predictions and their weights in each block, after the ids seen so far.

    An entry of ``seen`` is an id times 4 plus how sure it is (0 to 3).  Each block has 256
    rows of 8 entries.  The last id names the row, which starts with order 1's entry; the id
    before it names one of the others, order 2's, so both come with one memory access.

    A weight holds the shares that order 2 and order 1 have earned, in 16 bits each: every
    id takes 1/32 of both and gives GAIN to the one that was right."""

    GAIN = 2000
    GAINS = np.array([GAIN, GAIN << 16, 0], np.uint32)
    SURER = np.array([1, 2, 3, 3, 0], np.int32)

    def __init__(self, blocks: int):
        self.lane, self.blocks = np.arange(blocks), np.int64(blocks)
        self.rows, self.contexts = self.lane * 2048, self.lane * 32
        self.seen, self.at = np.zeros(blocks * 2048, np.int32), np.empty((2, blocks), np.int64)
        sure2, sure1, apart = np.arange(32) >> 2 & 3, np.arange(32) & 3, np.arange(32) >> 4
        right2, right1 = 1 + 12 * sure2, (1 + 6 * sure1) * apart
        share = 32 * self.GAIN / (right2 + right1 + 12)
        self.weights = np.tile((right2 * share).astype(np.uint32) | (right1 * share + 32).astype(np.uint32) << 16, blocks)
        self.last, self.before = np.zeros(blocks, np.int64), np.ones(blocks, np.int64)
        self.named = np.zeros((3, blocks), np.int64)
        self.bounds = np.zeros((4, blocks), np.int64)
        self.bounds[3] = 4096

    def predict(self) -> tuple[np.ndarray, np.ndarray]:
        """The ids that orders 2 and 1 name, with room for order 0's, and the bounds of the
        parts of 4096 that the three get."""
        mixed = self.last * 40503
        np.add(mixed >> 3 & 2040, self.rows, out=self.at[1])
        np.add(self.at[1], self.before, out=self.at[0])
        self.before = np.maximum(mixed >> 16 & 7, 1)
        self.entry = self.seen.take(self.at, mode="clip")
        sure, named = self.entry & 3, np.right_shift(self.entry, 2, out=self.named[:2])
        self.context = self.contexts + (sure[0] * 4 + sure[1]) + (named[0] != named[1]) * 16
        self.weight = self.weights.take(self.context, mode="clip")
        np.right_shift(self.weight & 0xFFFF, 4, out=self.bounds[1])
        np.add(self.bounds[1], self.weight >> 20, out=self.bounds[2])
        return self.named, self.bounds

    def part(self, which: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where order 2 (0), order 1 (1) or order 0 (2) stands in ``named`` and ``bounds``, where
        its part begins, and the part's size."""
        at = which * self.blocks + self.lane
        start = self.bounds.take(at, mode="clip")
        return at, start, self.bounds.take(at + self.blocks, mode="clip") - start

    def learn(self, ids: np.ndarray, which: np.ndarray) -> None:
        self.weights[self.context] = self.weight - (self.weight >> 5 & 0x07FF07FF) + self.GAINS.take(which, mode="clip")
        fresh = ids.astype(np.int32) << 2
        self.seen[self.at] = fresh + self.SURER.take(self.entry ^ fresh, mode="clip")
        self.last = ids


def _slots(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First slot and number of slots, of 65536, that order 0 gives each id from 1 on; none has
    0 slots.  Place 0 stands for an id that another order named and has them all."""
    share = 1 + (counts * (65536 - len(counts)) // max(1, counts.sum())).astype(np.int64)
    share[np.argmax(counts)] += 65536 - share.sum()
    return np.r_[0, 0, np.cumsum(share)[:-1]], np.r_[65536, share]


def _distinct(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct ids, the place of each id among them, and their counts."""
    if not len(ids) or ids.max() >= 1 << 22:
        return np.unique(ids, return_inverse=True, return_counts=True)
    counts = np.bincount(ids)  # no sorting where ids are as small as a vocabulary's
    names = np.flatnonzero(counts)
    place = np.zeros(len(counts), np.int32)
    place[names] = np.arange(len(names))
    return names, place.take(ids), counts[names]


def encode_segment(doc_ids: list[int | None], docs: list[np.ndarray]) -> bytes:
    """Code the ids of some documents.  Where there are more distinct ids than order 0 has
    shares, each id is coded as two halves."""
    ids = np.concatenate([np.asarray(d, "<u4") for d in docs]) if docs else np.empty(0, "<u4")
    names, ids_at, counts = _distinct(ids)
    halves = len(names) > 65_536
    if halves:
        ids = ids.view("<u2")
        names, ids_at, counts = _distinct(ids)
    blocks = -(-len(ids) // BLOCK)
    words, begin = np.zeros(blocks * (BLOCK + 2), "<u4"), np.arange(blocks) * (BLOCK + 2)
    filled = begin.copy()
    if blocks:
        first, share = _slots(counts)
        steps = np.full((blocks, BLOCK), ids_at[-1] + 1, np.int64)  # 0 stands for no prediction
        steps.reshape(-1)[: len(ids)] = ids_at + 1
        mixer, low, wide = _Mixer(blocks), np.zeros(blocks, _U), np.full(blocks, _FULL)
        for now in np.ascontiguousarray(steps.T[: len(ids)]):
            hit2, hit1 = mixer.predict()[0][:2] == now
            which = ~hit2 * (_TWO - hit1)
            _, start, size = mixer.part(which)
            named = now * (which == 2)
            part, before = wide >> _U(28), low
            low = before + part * ((start << 16) + size * first.take(named, mode="clip")).view(_U)
            wide = part * (size * share.take(named, mode="clip")).view(_U)
            carry = filled[low < before]
            while len(carry):
                carry = carry - 1
                words[carry] += _ONE
                carry = carry[words[carry] == 0]
            k = np.flatnonzero(wide <= _LOW_WORD)
            ready = low[k]
            words[filled[k]] = ready >> _U(32)
            filled[k] += 1
            low[k] = ready << _U(32)
            wide[k] <<= _U(32)
            mixer.learn(now, which)
        words[filled], words[filled + 1] = low >> _U(32), low & _LOW_WORD
        filled += 2 - begin
    sums = [zlib.crc32(ids[i * BLOCK : (i + 1) * BLOCK].astype("<u4").tobytes()) for i in range(blocks)]
    table = zlib.compress(b"".join([
        np.array([d is not None for d in doc_ids], np.uint8).tobytes(), np.array([d or 0 for d in doc_ids], "<i8").tobytes(),
        np.array([len(d) for d in docs], "<i8").tobytes(), names.astype("<u4").tobytes(), counts.astype("<i8").tobytes(),
        filled.astype("<i8").tobytes(), np.array(sums, "<u4").tobytes()]))
    body = b"".join(words[a : a + n].tobytes() for a, n in zip(begin.tolist(), filled.tolist()))
    return _HEAD.pack(_MAGIC, halves, len(docs), len(ids), len(names), len(table)) + table + body


def decode_segment(data: bytes) -> tuple[list[int | None], list[np.ndarray]]:
    """The documents of a segment; raises ValueError if a block does not match its checksum."""
    magic, halves, n_docs, n_ids, n_names, size = _HEAD.unpack_from(data)
    if magic != _MAGIC:
        raise ValueError("not a segment of token ids")
    table, blocks = zlib.decompress(data[_HEAD.size : _HEAD.size + size]), -(-n_ids // BLOCK)
    fields, at = [], 0
    for kind, n in (("u1", n_docs), ("<i8", n_docs), ("<i8", n_docs), ("<u4", n_names), ("<i8", n_names),
                    ("<i8", blocks), ("<u4", blocks)):
        fields.append(np.frombuffer(table, kind, n, at))
        at += fields[-1].nbytes
    there, doc_ids, lengths, names, counts, filled, sums = fields
    ids = np.zeros((min(BLOCK, n_ids), blocks), np.int32)
    if blocks:
        first, share = _slots(counts)
        by_slot = np.repeat(np.arange(1, n_names + 1, dtype=np.int32), share[1:])
        words = np.append(np.frombuffer(data, "<u4", offset=_HEAD.size + size), np.zeros(2, "<u4")).astype(_U)
        read = np.cumsum(filled) - filled + 2
        mixer, wide = _Mixer(blocks), np.full(blocks, _FULL)
        code = words.take(read - 2, mode="clip") << _U(32) | words.take(read - 1, mode="clip")  # from the range's start
        for t in range(len(ids)):
            (*_, named), bounds = mixer.predict()
            part = wide >> _U(28)
            spot = (code // part).view(np.int64)
            share_at = spot >> 16
            which = (share_at >= bounds[1]).view(np.uint8) + (share_at >= bounds[2]).view(np.uint8)
            at, start, size = mixer.part(which)
            start <<= 16
            known = by_slot.take(((spot - start) / size).astype(np.int64), mode="clip")  # exact: below 2**28
            np.multiply(known, which == 2, out=named)
            now = mixer.named.take(at, mode="clip")
            code -= part * (start + size * first.take(named, mode="clip")).view(_U)
            wide = part * (size * share.take(named, mode="clip")).view(_U)
            k = np.flatnonzero(wide <= _LOW_WORD)
            code[k] = code[k] << _U(32) | words.take(read[k], mode="clip")
            read[k] += 1
            wide[k] <<= _U(32)
            mixer.learn(now, which)
            ids[t] = now
    flat = names.take(ids.T.reshape(-1)[:n_ids] - 1) if n_ids else np.empty(0, "<u4")
    for i in range(blocks):
        if zlib.crc32(flat[i * BLOCK : (i + 1) * BLOCK].tobytes()) != sums[i]:
            raise ValueError(f"block {i} is damaged")
    if halves:
        flat = flat.astype("<u2").view("<u4")
    return ([d if ok else None for d, ok in zip(doc_ids.tolist(), there)], np.split(flat, np.cumsum(lengths)[:-1]) if n_docs else [])


def _write(tokenizer: str, end: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, tail, part = open_tokenizer(tokenizer).encode_all, np.array([end], "<u4"), TaskContext.get().partitionId()
        number, doc_ids, docs, held = 0, [], [], 0

        def segment():
            return pa.record_batch([pa.array([part], pa.int32()), pa.array([number], pa.int32()), pa.array([held], pa.int64()),
                                    pa.array([encode_segment(doc_ids, docs)], pa.binary())], ["part", "number", "n_ids", "segment"])

        for texts in (texts for batch in batches for texts in text_slices(batch, limit=TEXT_BYTES)):
            for doc_id, ids in zip(texts.column("doc_id").to_pylist(), encode(texts.column("text"))):
                ids = np.append(ids, tail)
                doc_ids.append(doc_id)
                docs.append(ids)
                held += len(ids)
                if held >= SEGMENT_IDS:
                    yield segment()
                    number, doc_ids, docs, held = number + 1, [], [], 0
        if docs:
            yield segment()
    return run


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for base, segment in zip(batch.column("base").to_pylist(), batch.column("segment")):
            doc_ids, docs = decode_segment(segment.as_py())
            lengths = np.array([len(d) for d in docs], np.int64)
            yield pa.record_batch([pa.array(doc_ids, pa.int64()), pa.array(base + np.cumsum(lengths) - lengths),
                                   pa.array([d.tobytes() for d in docs], pa.binary())], ["doc_id", "start", "ids"])


def write_token_ids(docs: DataFrame, path: str, tokenizer: str, end: int = END) -> None:
    """Write the token ids of ``docs`` (doc_id, text) to ``path`` in ascending doc_id order.

    Each document ends with ``end``; a null or empty text has only that.  The segments are
    kept in Parquet files, so any storage that Spark reaches will do and a stopped task
    leaves nothing behind.  An empty table gives no segments."""
    docs = docs.select("doc_id", "text")
    parts = parts_for(docs.sparkSession, text_bytes(docs), PART_BYTES)
    (docs.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(_write(tokenizer, end), "part int, number int, n_ids long, segment binary")
     .write.option("compression", "none").parquet(path))


def read_token_ids(spark: SparkSession, path: str) -> DataFrame:
    """Return (doc_id, start, ids) from files written by ``write_token_ids``.

    ``start`` counts the ids of all documents before; ``ids`` holds little-endian unsigned
    32-bit integers."""
    segments = spark.read.parquet(path)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = segments.groupBy("part").agg(F.sum("n_ids").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("part_start"))
    inside = Window.partitionBy("part").orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
    starts = segments.select("part", "number", F.coalesce(F.sum("n_ids").over(inside), F.lit(0)).alias("inside"))
    placed = starts.join(parts, "part").select("part", "number", (F.col("part_start") + F.col("inside")).alias("base"))
    return (segments.join(placed, ["part", "number"]).select("base", "segment")
            .mapInArrow(_read, "doc_id long, start long, ids binary"))


def stored_token_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all documents' token ids and report what reading them back gives."""
    path = scratch_path(spark, "token-ids")
    write_token_ids(read_table(spark, base_dir, "documents"), path, default_tokenizer())
    return read_token_ids(spark, path).selectExpr(
        "doc_id", "start", "cast(length(ids) / 4 as long) as n_tokens", "crc32(ids) as ids_crc32")
