"""Token ids of whole texts by a public tokenizer whose words do not affect each other."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_OPEN: dict[str, WordTokenizer] = {}


class PieceMemory:
    """Ids of text pieces, each worked out once by ``learn(pieces)``.

    At most about 2 * ``remembered`` pieces are kept: the ones met since the newer half
    last filled up, and those before."""

    def __init__(self, learn: Callable[[list[str]], Iterable[tuple[str, bytes]]], remembered: int = 250_000):
        self._learn, self._remembered, self._new, self._old = learn, remembered, {}, {}

    def ids(self, pieces: list[str]) -> bytes:
        """Ids of all pieces in turn, as little-endian unsigned 32-bit integers."""
        try:
            return b"".join(map(self._new.__getitem__, pieces))
        except KeyError:
            pass
        if len(self._new) > self._remembered:
            self._new, self._old = {}, self._new
        missing = []
        for piece in set(pieces):
            if piece not in self._new:
                known = self._old.get(piece)
                if known is None:
                    missing.append(piece)
                else:
                    self._new[piece] = known
        self._new.update(self._learn(missing))
        return b"".join(map(self._new.__getitem__, pieces))


class _WordIds(dict):
    """Ids of words, each worked out by the tokenizer's merges when first asked for.

    About 2 * ``remembered`` words are kept, as in PieceMemory."""

    def __init__(self, tokenizer, model: dict, remembered: int = 400_000):
        from tokenizers import models

        super().__init__()
        # Each word comes here once, so a cache inside the model would only cost time.
        merges = [tuple(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
        options = {k: v for k, v in model.items() if k not in ("type", "vocab", "merges") and v}
        self._merge = models.BPE(model["vocab"], merges, cache_capacity=0, **options).tokenize
        self._spell = tokenizer.pre_tokenizer.pre_tokenize_str
        self._remembered, self._old = remembered, {}
        self._bytes = [i.to_bytes(4, "little") for i in range(max(tokenizer.get_vocab().values()) + 1)]

    def __missing__(self, word: str) -> bytes:
        ids = self._old.get(word)
        if ids is None:
            own = self._bytes
            ids = b"".join([own[t.id] for t in self._merge(word if word.isascii() else self._spell(word)[0][0])])
        self[word] = ids
        return ids

    def make_room(self) -> None:
        if len(self) > self._remembered:
            self._old = dict(self)
            self.clear()

    def ids(self, words: list[str]) -> bytes:
        self.make_room()
        return b"".join(map(self.__getitem__, words))


def _runs(values: np.ndarray, sizes: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``values`` are runs of ``sizes``.  Returns the runs that ``which`` names, one after the
    other, and where each begins and the last one ends."""
    counts = sizes[which]
    ends = np.append(0, np.cumsum(counts))
    at = np.repeat((np.cumsum(sizes) - sizes)[which] - ends[:-1], counts)
    at += np.arange(len(at))
    return values[at], ends


class WordTokenizer:
    """Gives the same ids as the tokenizer on the whole text.

    The tokenizer lower-cases a text, drops white space and treats each run of letters,
    digit or run of other signs alone, so each distinct one is encoded once.  A text in
    which ASCII and the letters of Latin-1 are all there is gets cut into these words
    here; any other text is cut at spaces and line feeds, and the tokenizer does the rest.
    Files of tokenizers that cut words in another way are refused with a ValueError."""

    SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
    _LATIN = re.compile("[ \t\n\x0b\x0c\r!-~À-ÖØ-öø-ÿ]*")
    _LATIN_WORDS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[!-/:-@\[-`{-~]+")

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            parts = json.load(file)
        steps = [s["type"] for s in (parts["normalizer"] or {}).get("normalizers", [])]
        cuts = (parts["pre_tokenizer"] or {}).get("pretokenizers", [{}])
        if steps != ["NFC", "Replace", "Lowercase"] or cuts[0].get("pattern") != {"Regex": self.SPLIT}:
            raise ValueError(f"{path} does not cut texts into lower-case words")
        self._tokenizer = Tokenizer.from_file(path)
        special = self._tokenizer.get_added_tokens_decoder()
        self._mark_id, self._mark = next((i, t.content) for i, t in special.items() if not t.normalized)
        self._special = [t.content for t in special.values()]
        self._memory, self._words = PieceMemory(self._learn), _WordIds(self._tokenizer, parts["model"])

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, "<u4")

    def _learn(self, pieces: list[str]) -> Iterator[tuple[str, bytes]]:
        plain = [p for p in pieces if self._mark not in p]
        for at in range(0, len(plain), 5000):
            part = plain[at : at + 5000]
            ids = self._ids(self._mark.join(part))
            cuts = [-1, *np.flatnonzero(ids == self._mark_id).tolist(), len(ids)]
            for piece, a, b in zip(part, cuts, cuts[1:]):
                yield piece, ids[a + 1 : b].tobytes()
        for piece in pieces:
            if self._mark in piece:
                yield piece, self._ids(piece).tobytes()

    def _is_latin(self, text: str) -> bool:
        return self._LATIN.fullmatch(text) is not None and not any(s in text for s in self._special)

    def encode_all(self, texts: pa.Array) -> list[np.ndarray]:
        """Ids of each text of a column, as ``encode`` gives them.  What stands between white
        space is cut into words once, however often the column holds it."""
        values = [t or "" for t in texts.to_pylist()]
        latin = [self._is_latin(t) for t in values]
        lists = pc.ascii_split_whitespace(pc.utf8_lower(pa.array([t for t, ok in zip(values, latin) if ok], pa.large_string())))
        pieces = lists.flatten().dictionary_encode()
        cut = pc.ascii_split_whitespace(pc.replace_substring_regex(pieces.dictionary, self._LATIN_WORDS.pattern, r"\0 "))
        words = cut.flatten().dictionary_encode()
        names = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        self._words.make_room()
        found = list(map(self._words.__getitem__, names))
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        ids, ends = _runs(np.frombuffer(b"".join(found), "<u4"), sizes, words.indices.to_numpy())
        sizes = np.diff(ends[np.append(0, np.cumsum(pc.list_value_length(cut).to_numpy()))])
        ids, ends = _runs(ids, sizes, pieces.indices.to_numpy())
        stops = ends[np.cumsum(pc.list_value_length(lists).to_numpy())].tolist()
        parts = iter([ids[a:b] for a, b in zip([0, *stops], stops)])
        return [next(parts) if ok else np.frombuffer(self.encode(t), "<u4") for t, ok in zip(values, latin)]

    def encode(self, text: str | None) -> bytes:
        """Ids as little-endian unsigned 32-bit integers; none for a null text."""
        text = text or ""
        if self._is_latin(text):
            return self._words.ids(self._LATIN_WORDS.findall(text.lower()))
        return self._memory.ids(text.replace("\n", " ").split(" "))


def open_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer for each path and Python process; the file must be on every machine."""
    if path not in _OPEN:
        _OPEN[path] = WordTokenizer(path)
    return _OPEN[path]


def default_tokenizer() -> str:
    """The word-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
