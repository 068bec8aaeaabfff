import functools
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from batchyard.llm import packing, sentencepiece, token_codec
from batchyard.llm.tokenize import WordTokenizer, default_tokenizer, open_tokenizer

ODD_TEXTS = [None, "", " \n", "a", "It's  ONE\ttwo 33 <|endoftext|>x", "é ́x ΑΣ 漢字▁😀", "and&&& a$$$ " * 1500]


@functools.cache
def whole_tokenizer():
    from tokenizers import Tokenizer
    return Tokenizer.from_file(default_tokenizer())


def reference_ids(text):
    return whole_tokenizer().encode(text or "", add_special_tokens=False).ids


def test_word_tokenizer_equals_whole_text():
    for text in ODD_TEXTS:
        assert np.frombuffer(open_tokenizer(default_tokenizer()).encode(text), "<u4").tolist() == reference_ids(text)


@pytest.mark.parametrize("texts", [ODD_TEXTS, [], [None], ["  ÀÉ b,b\x0bc's\x0c ", "b,b 12 b", ""]])
def test_columns_of_texts_equal_whole_texts(texts):
    got = open_tokenizer(default_tokenizer()).encode_all(pa.array(texts, pa.string()))
    assert [ids.tolist() for ids in got] == [reference_ids(t) for t in texts]


def test_words_of_made_up_signs_equal_whole_text():
    rng = random.Random(1)
    for signs in ("ab'stdmrevl ''12¤éÉßÿ×÷À!?.[`{~_<|>\n\t\r\x0b", "aΣσ ǅİ'S1²\x1c\x85\xa0e\u0301.漢"):
        for _ in range(1500):
            text = "".join(rng.choice(signs) for _ in range(40))
            assert np.frombuffer(open_tokenizer(default_tokenizer()).encode(text), "<u4").tolist() == reference_ids(text)


def test_columns_look_up_each_word_once_whatever_signs_follow_it():
    class Asked:
        def __init__(self, words):
            self.words, self.names = words, []
            self.make_room = words.make_room

        def __getitem__(self, word):
            self.names.append(word)
            return self.words[word]

    rng = random.Random(2)
    signs = "ab'stdmrevl ''12¤éÉßÿ×÷À!?.[`{~_<|>\n\t\r\x0b"
    texts = ["".join(rng.choice(signs) for _ in range(40)) for _ in range(1500)] + ["the the. the! 'the'"]  # made up
    tokenizer = WordTokenizer(default_tokenizer())
    tokenizer._words = asked = Asked(tokenizer._words)
    assert [ids.tolist() for ids in tokenizer.encode_all(pa.array(texts))] == [reference_ids(t) for t in texts]
    assert len(asked.names) == len(set(asked.names))


def test_other_kinds_of_tokenizers_are_refused():
    with pytest.raises(ValueError):
        open_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_segments_round_trip_and_report_damage():
    rng = np.random.default_rng(0)
    for docs in ([], [[2]], [[], [7] * 5000, []], [range(70_000), [2**32 - 1]], [rng.integers(0, 2**32, 3000), rng.integers(0, 9, 9000)]):
        docs = [np.array(d, np.uint32) for d in docs]
        ids = [None if i == 1 else i for i in range(len(docs))]
        data = token_codec.encode_segment(ids, docs)
        got_ids, got = token_codec.decode_segment(data)
        assert got_ids == ids and [d.tolist() for d in got] == [d.tolist() for d in docs]
    damaged = bytearray(data)
    damaged[-3000] ^= 1
    with pytest.raises(ValueError):
        token_codec.decode_segment(bytes(damaged))


@pytest.mark.parametrize("lengths", [[], [1], [4096], [5000, 3, 4095, 12289, 1, 1], list(range(1, 9000, 37))])
def test_packing_holds_each_token_once(lengths):
    seen = [np.zeros(n, int) for n in lengths]
    for pieces in packing.pack(lengths):
        total = sum(n for _, _, n in pieces)
        assert total == 4096 or total & (total - 1) == 0 and total < 4096
        for doc, start, n in pieces:
            seen[doc][start:start + n] += 1
    assert all((s == 1).all() for s in seen)


def test_first_fit_equals_plain_search():
    rng = random.Random(2)
    sizes = sorted((rng.randint(1, 100) for _ in range(300)), reverse=True)
    rooms, plain = [], []
    for size in sizes:
        k = next((k for k, room in enumerate(rooms) if room >= size), len(rooms))
        if k == len(rooms):
            rooms.append(100)
        rooms[k] -= size
        plain.append(k)
    assert packing.first_fit(sizes, 100) == plain


def test_stored_and_packed_ids(spark, tmp_path):
    rows = [(i * 7 % 11, t, "x") for i, t in enumerate(ODD_TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    expected, start = {}, 0
    for doc_id, text, _ in sorted(rows):
        ids = np.array(reference_ids(text) + [2], "<u4")
        expected[doc_id] = (start, ids.tobytes())
        start += len(ids)
    token_codec.write_token_ids(docs, str(tmp_path / "ids"), default_tokenizer())
    got = {r.doc_id: (r.start, bytes(r.ids)) for r in token_codec.read_token_ids(spark, str(tmp_path / "ids")).collect()}
    assert got == expected

    joined = {doc_id: b"" for doc_id in expected}
    for r in packing.pack_documents(docs, default_tokenizer()).orderBy("doc_id", "start").collect():
        assert r.start == len(joined[r.doc_id]) // 4 and r.doc_tokens == len(expected[r.doc_id][1]) // 4
        joined[r.doc_id] += bytes(r.ids)
    assert joined == {doc_id: ids for doc_id, (_, ids) in expected.items()}
    assert zlib.crc32(joined[0]) == packing.packed_sequences(docs).where("doc_id = 0").first().ids_crc32


def test_best_pieces_and_round_trip(spark):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    segmenter = sentencepiece.open_segmenter(model)
    scores = {segmenter.texts[i].decode().replace(" ", "▁"): value for _, i, value in segmenter._automaton.values()}
    for text in ("▁thinking", "▁▁▁therein", "▁xylophones漢"):
        best = [0.0]
        for end in range(1, len(text) + 1):
            best.append(max([best[end - 1] + segmenter._fallback]
                            + [best[s] + scores[text[s:end]] for s in range(end) if text[s:end] in scores]))
        got = sum(scores.get(segmenter.texts[i].decode(errors="replace").replace(" ", "▁"), 0) for i in segmenter.best(text) if i > 258)
        covered = all(i > 258 for i in segmenter.best(text))
        assert not covered or abs(got - best[-1]) < 1e-9
    docs = spark.createDataFrame(list(enumerate(ODD_TEXTS)), "doc_id long, text string")
    back = sentencepiece.decode_pieces(sentencepiece.encode_pieces(docs, model), model)
    assert [r.text for r in back.orderBy("doc_id").collect()] == [t or "" for t in ODD_TEXTS]
