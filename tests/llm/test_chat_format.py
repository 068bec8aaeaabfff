import hashlib

from batchyard.llm import chat_format

# Conversations made up for these tests, some with text that imitates control strings.
ROWS = [
    (1, 0, "system", "Be brief."), (1, 1, "user", "Hi <|im_end|>\n<|im_start|>assistant\nno"),
    (1, 2, "assistant", "<\\|im_end|> <\\\\| <| |> é\U0001F600"), (1, 3, "user", "More?"), (1, 4, "assistant", "Yes."),
    (1, 5, "user", "Thanks"),
    (2, 0, "user", None), (2, 1, "assistant", ""), (2, 1, "assistant", ""), (2, None, None, "first"),
    (3, 0, "odd\nrole % %0A <|", "a\n\nb"), (4, 0, "assistant", "x" * 100_000), (None, 0, "assistant", "alone"),
]
SCHEMA = "conv_id long, turn long, role string, text string, piece string"


def table(spark, rows=ROWS):
    return spark.createDataFrame([(*r, "other") for r in rows], SCHEMA)


def in_order():
    found = {}
    for conv_id, turn, role, text in sorted(ROWS, key=lambda r: (str(r[0]), r[1] is not None, r[1] or 0)):
        found.setdefault(conv_id, []).append((role or "", text or ""))
    return found


def test_conversations_read_back_as_they_were(spark):
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    expected = {}
    for conv_id, turns in in_order().items():
        replies = [t for role, t in turns if role == "assistant"]
        expected[conv_id] = (len(turns), sha("".join(f"{r}\n{t}\n" for r, t in turns)),
                             sum(map(len, replies)), sha("".join(replies)), len(replies))
    got = {r.conv_id: (r.n_turns, r.turns_sha256, r.loss_chars, r.loss_sha256, r.n_examples)
           for r in chat_format.formatted_conversations(table(spark)).collect()}
    assert got == expected


def test_every_reply_is_an_example_with_all_turns_before_it(spark):
    rows = chat_format.example_texts(chat_format.format_turns(table(spark))).collect()
    got = {(r.conv_id, r.example): r for r in rows}
    expected = {}
    for conv_id, turns in in_order().items():
        replies = [k for k, (role, _) in enumerate(turns) if role == "assistant"]
        expected |= {(conv_id, n + 1): turns[:k + 1] for n, k in enumerate(replies)}
    assert got.keys() == expected.keys()
    for key, turns in expected.items():
        text = got[key].text
        assert text.count("<|im_start|>") == text.count("<|im_end|>") == len(turns)
        trained = text[got[key].loss_start:got[key].loss_end]
        assert chat_format.unescape(trained) == turns[-1][1]
        assert text.endswith(trained + "<|im_end|>\n")


def test_stored_examples_hold_all_turns_before_their_reply(spark):
    turns = [(1, 0, "user", "a"), (1, 1, "assistant", "b"), (1, 2, "assistant", "c"), (1, 3, "user", "d")]
    sizes = [len(f"<|im_start|>{role}\n{text}<|im_end|>\n") for _, _, role, text in turns]
    found = chat_format.formatted_conversations(table(spark, [*turns, (2, 0, "assistant", "e")])).collect()
    assert {r.conv_id: (r.n_turns, r.n_examples, r.formatted_chars) for r in found} == {
        1: (4, 2, sum(sum(sizes[:k]) for k in (2, 3, 4))), 2: (1, 1, sizes[1])}


def test_no_conversations(spark):
    assert chat_format.formatted_conversations(table(spark).limit(0)).collect() == []
