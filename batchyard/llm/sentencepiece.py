"""SentencePiece encoding and decoding by the best-scoring segmentation.

An Aho-Corasick automaton over all pieces reads a text once.  At each position it names
every piece that ends there, the longest first and the others over its output links, and
each of them may improve the best score of the position.  Characters that no piece covers
fall back to their bytes.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from batchyard.llm.storage import read_table
from batchyard.llm.tokenize import PieceMemory
from batchyard.llm.words import text_slices

SPACE = "▁"
_UNIT = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
_OPEN: dict[str, Segmenter] = {}


class Segmenter:
    """Encodes with the pieces and scores of a SentencePiece model file.

    In the scores of a BPE model, which are merge ranks, piece r counts as the r-th most
    frequent one and gets the logarithm of that frequency under Zipf's law."""

    def __init__(self, path: str):
        import ahocorasick
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        normal = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        scores = np.array([model.get_score(i) for i in normal])
        if (scores == -np.arange(len(scores))).all():
            scores = -np.log(np.arange(len(scores)) + 2.0)
        self._bytes = {int(model.id_to_piece(i)[1:-1], 16): i for i in ids if model.is_byte(i)}
        self._fallback = float(scores.min()) - 10
        self._automaton = ahocorasick.Automaton()
        self.texts = [b""] * len(ids)
        for i, score in zip(normal, scores.tolist()):
            piece = model.id_to_piece(i)
            self._automaton.add_word(piece, (len(piece), i, score))
            self.texts[i] = piece.replace(SPACE, " ").encode()
        for value, i in self._bytes.items():
            self.texts[i] = bytes([value])
        self._automaton.make_automaton()
        # words can be encoded apart from each other if no piece reaches from one into the next
        self._apart = not any(SPACE in model.id_to_piece(i).lstrip(SPACE) for i in normal)
        self._memory = PieceMemory(lambda units: [(u, self._bytes_of(u)) for u in units])

    def best(self, text: str) -> list[int]:
        """Ids of the segmentation with the highest sum of scores; SPACE stands for a space."""
        n = len(text)
        score, back = [0.0] + [-np.inf] * n, [(0, -1)] * (n + 1)
        done = 0
        for last, (length, piece, value) in self._automaton.iter(text):
            while done < last:
                done += 1
                if score[done - 1] + self._fallback > score[done]:
                    score[done], back[done] = score[done - 1] + self._fallback, (done - 1, -1)
            start = last + 1 - length
            if score[start] + value > score[last + 1]:
                score[last + 1], back[last + 1] = score[start] + value, (start, piece)
        while done < n:
            done += 1
            if score[done - 1] + self._fallback > score[done]:
                score[done], back[done] = score[done - 1] + self._fallback, (done - 1, -1)
        found = []
        while n:
            start, piece = back[n]
            found += [piece] if piece >= 0 else [self._bytes[b] for b in reversed(text[start:n].encode())]
            n = start
        return found[::-1]

    def _bytes_of(self, unit: str) -> bytes:
        return np.array(self.best(unit), "<u4").tobytes()

    def encode(self, text: str | None) -> np.ndarray:
        """Ids of a text, which gets a space in front; none for a null or empty text.

        The space character of the pieces is an ordinary character in a text, and is
        spelt in bytes to tell it from a space."""
        if not text:
            return np.empty(0, "<u4")
        spelt = np.array([self._bytes[b] for b in SPACE.encode()], "<u4").tobytes()
        out = []
        for i, part in enumerate(text.split(SPACE)):
            marked = (SPACE if not i else "") + part.replace(" ", SPACE)
            out.append(self._memory.ids(_UNIT.findall(marked) if self._apart else [marked]))
        return np.frombuffer(spelt.join(out), "<u4")

    def decode(self, ids: np.ndarray) -> str:
        """The text that ``encode`` turned into these ids."""
        return b"".join(map(self.texts.__getitem__, ids.tolist()))[1:].decode(errors="replace")


def open_segmenter(path: str) -> Segmenter:
    if path not in _OPEN:
        _OPEN[path] = Segmenter(path)
    return _OPEN[path]


def _encode(model: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = open_segmenter(model).encode
        for batch in batches:
            for part in text_slices(batch):
                ids = [encode(t.as_py()) for t in part.column("text")]
                ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                values = pa.array(np.concatenate(ids).astype(np.int32))
                yield pa.record_batch([part.column("doc_id"), pa.ListArray.from_arrays(pa.array(ends), values)], ["doc_id", "piece_ids"])
    return run


def _decode(model: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = open_segmenter(model).decode
        for batch in batches:
            yield pa.record_batch([batch.column("doc_id"), pa.array(
                [decode(x.values.to_numpy()) if x.is_valid else None for x in batch.column("piece_ids")], pa.string())], ["doc_id", "text"])
    return run


def encode_pieces(docs: DataFrame, model: str) -> DataFrame:
    """Return (doc_id, piece_ids) for each row of ``docs`` (doc_id, text); a null or empty
    text has no pieces."""
    return docs.select("doc_id", "text").mapInArrow(_encode(model), "doc_id long, piece_ids array<int>")


def decode_pieces(encoded: DataFrame, model: str) -> DataFrame:
    """Return (doc_id, text) for rows of (doc_id, piece_ids): exactly the texts encoded,
    but empty for a null one."""
    return encoded.select("doc_id", "piece_ids").mapInArrow(_decode(model), "doc_id long, text string")


def documents_in_pieces(spark: SparkSession, base_dir: str) -> DataFrame:
    """Piece ids of every document, by the model in the folder that TOKENIZER_DIR names."""
    return encode_pieces(read_table(spark, base_dir, "documents"),
                         os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
