"""Words of Arrow text columns as numpy arrays of 64-bit hashes.

A word is a longest run of characters other than space, tab, line feed,
vertical tab, form feed and carriage return.  Texts are handled in slices of a
megabyte, each holding at least one whole text, so memory stays bounded
however many rows a batch holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1_000_000

_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1
_CODES = np.random.default_rng(20240101).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FOLDED = _CODES.copy()
_FOLDED[65:91] = _CODES[97:123]
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_IS_MARK = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def _powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, by doubling."""
    out = np.ones(max(n, 1), np.uint64)
    have = 1
    while have < n:
        step = min(have, n - have)
        out[have : have + step] = out[:step] * np.uint64(pow(base, have, 1 << 64))
        have += step
    return out


class _PowerTable:
    """Powers of an odd base and of its inverse, grown on demand."""

    def __init__(self, base: int):
        self.base, self.inverse = base, pow(base, -1, 1 << 64)
        self.up = self.down = np.ones(1, np.uint64)

    def get(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            self.up, self.down = _powers(self.base, n), _powers(self.inverse, n)
        return self.up, self.down


_BYTE_POWERS = _PowerTable(_BASE)
_WORD_POWERS = _PowerTable(0xD6E8FEB86659FD93)


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x + np.uint64((0x9E3779B97F4A7C15 * (seed + 1)) & _MASK)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """The words of some texts, in order.

    ``bounds[i]:bounds[i + 1]`` are the words of text i; ``starts`` and ``ends``
    are byte positions in ``data``, the UTF-8 bytes of all texts.
    """

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray
    byte_sums: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def text_index(self) -> np.ndarray:
        """For each word, the number of its text."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all windows of so many words within one text, and the index of
        each one's first word."""
        n = len(self.hashes)
        if n < length:
            return np.empty(0, np.uint64), np.empty(0, np.int64)
        last = np.repeat(self.bounds[1:], self.counts)
        first = np.flatnonzero(np.arange(n) + length <= last)
        return window_hashes(self.hashes, first, length), first


def window_hashes(hashes: np.ndarray, first: np.ndarray, length: int) -> np.ndarray:
    """Hash of ``length`` consecutive values from each index in ``first``."""
    up, down = _WORD_POWERS.get(len(hashes) + 1)
    total = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * up[: len(hashes)], out=total[1:])
    return mix((total[first + length] - total[first]) * down[first], length)


def split_letters(texts: pa.Array) -> Words:
    """Like ``split_words``, but ASCII characters other than letters and digits separate
    words too, and case does not count: punctuation does not hide a word."""
    return split_words(texts, True, _IS_MARK)


def split_words(texts: pa.Array, fold_case: bool = False, between: np.ndarray = _IS_SPACE) -> Words:
    """Words of an Arrow string array; a null text has none.

    ``between`` says for each byte value whether it separates words."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    base = int(offsets[0])
    data = np.frombuffer(raw, np.uint8)[base : int(offsets[-1])] if raw is not None else np.empty(0, np.uint8)
    offsets = offsets - base
    n = len(data)
    inside = np.zeros(n + 1, bool)
    inside[:n] = ~between[data]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    edges = offsets[(offsets > 0) & (offsets < n)]
    starts[edges] = inside[edges]
    starts = np.flatnonzero(starts)
    stops = ~inside
    stops[edges] = True
    stops = np.flatnonzero(stops)
    ends = stops[np.searchsorted(stops, starts, side="right")] if len(starts) else starts
    up, down = _BYTE_POWERS.get(n + 1)
    total = np.zeros(n + 1, np.uint64)
    codes = (_FOLDED if fold_case else _CODES)[data]
    codes *= up[:n]
    np.cumsum(codes, out=total[1:])
    hashes = mix((total[ends] - total[starts]) * down[starts])
    return Words(data, offsets, starts, ends, hashes, np.searchsorted(starts, offsets), total)


def char_ngrams(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of so many characters inside one word, and the bounds of each
    text's runs."""
    characters = np.flatnonzero((words.data & 0xC0) != 0x80)
    if len(characters) < length or not len(words.starts):
        return np.empty(0, np.uint64), np.zeros(len(words.bounds), np.int64)
    after = np.append(characters[length:], len(words.data))
    first = characters[: len(after)]
    word = np.searchsorted(words.starts, first, side="right") - 1
    inside = (word >= 0) & (after <= words.ends[np.maximum(word, 0)])
    first, after = first[inside], after[inside]
    _, down = _BYTE_POWERS.get(len(words.data) + 1)
    grams = mix((words.byte_sums[after] - words.byte_sums[first]) * down[first], length)
    return grams, np.searchsorted(first, words.offsets)


def text_slices(batch: pa.RecordBatch, column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts take about ``limit`` bytes."""
    if not batch.num_rows:
        return
    size = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    at = 0
    while at < batch.num_rows:
        before = size[at - 1] if at else 0
        stop = max(at + 1, int(np.searchsorted(size, before + limit, side="right")))
        yield batch.slice(at, stop - at)
        at = stop


def sums_by_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of the values of each text's words; 0 for a text without words."""
    total = np.zeros(len(values) + 1, np.float64)
    np.cumsum(values, out=total[1:])
    return total[bounds[1:]] - total[bounds[:-1]]
