import hashlib
import heapq
import random
import re

import pytest

from batchyard.llm import conversation_repair
from batchyard.llm.conversation_repair import cheapest_edits

SOUND = re.compile(r"(s?(ua)+)?")


def brute_force(letters):
    """Cheapest edits by a search over all of them, cheapest and ASCII-least first."""
    heap, done = [(0, "", 0, "")], set()
    while heap:
        cost, audit, at, roles = heapq.heappop(heap)
        if at == len(letters) and SOUND.fullmatch(roles):
            return cost, audit
        if (at, roles[-1:], audit) in done or not re.fullmatch(r"s?(ua)*u?", roles):
            continue
        done.add((at, roles[-1:], audit))
        for role in "ua":
            if not audit.endswith("II"):
                heapq.heappush(heap, (cost + 2, audit + "I", at, roles + role))
        if at < len(letters):
            letter = letters[at]
            heapq.heappush(heap, (cost + 3, audit + "D", at + 1, roles))
            if letter != "-":
                extra = int(letter.isupper())
                heapq.heappush(heap, (cost + extra, audit + "K", at + 1, roles + letter.lower()))
                for role in "ua":
                    heapq.heappush(heap, (cost + 2 + extra, audit + "R", at + 1, roles + role))


def test_edits_equal_brute_force():
    rng = random.Random(1)
    sequences = ["", "s", "a", "-", "ss", "xx", *("".join(rng.choice("suaaxSUAX-") for _ in range(rng.randint(1, 6)))
                                                 for _ in range(250))]
    found = cheapest_edits(sequences)
    assert found == {s: brute_force(s) for s in sequences}


def test_long_sequences_and_ropes(monkeypatch):
    sequence = "sua" + "uaUa-xau" * 40
    expected = cheapest_edits([sequence])
    monkeypatch.setattr(conversation_repair, "LEAF", 3)
    assert cheapest_edits([sequence, sequence[3:]])[sequence] == expected[sequence]
    assert cheapest_edits(["ua" * 100_000]) == {"ua" * 100_000: (0, "K" * 200_000)}


def test_rules_spell_their_sequences():
    rng = random.Random(2)
    sequences = ["".join(rng.choice("ua-") for _ in range(rng.randint(0, 40))) for _ in range(60)] + ["a" * 9, "aaaa"]
    rules, written = conversation_repair.pair_rules(sequences)
    spell = lambda x: chr(x) if x < 256 else "".join(map(spell, rules[x - 256]))
    assert ["".join(map(spell, row)) for row in written] == sequences
    assert rules


# Conversations made up for this test, with deliberate faults.
ROWS = [
    (1, 0, "system", "Be brief."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello. \n"),
    (2, 0, "user", "What"), (2, 3, "user", "Why?"), (2, 4, "assistant", "So."), (2, 4, "assistant", "So."),
    (3, 1, "tool", "Result."), (3, 2, None, None), (4, None, "assistant", "No turn."),
    (None, 5, "user", " \u2003"),  # not one of the blanks
    (6, 0, "user", " \t\n"),
]


def test_conversations(spark):
    table = spark.createDataFrame([(*r, 1) for r in ROWS], "conv_id long, turn long, role string, text string, cost int")
    ids = spark.createDataFrame([(i,) for i in (1, 2, 3, 4, 5, 5, None)], "conv_id long")
    got = {r.conv_id: tuple(r)[1:] for r in conversation_repair.repair_report(table, ids).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert got == {
        # gaps, blank, duplicate, truncated, illegal, cost, audit, repaired text
        1: (0, 0, 0, 0, 0, 0, "KKK", sha("system:Be brief.\nuser:Hi!\nassistant:Hello. \n")),
        2: (2, 0, 1, 1, 2, 6, "DKKD", sha("user:Why?\nassistant:So.")),
        3: (0, 1, 0, 0, 1, 6, "DD", sha("")),
        4: (0, 0, 0, 0, 0, 2, "IK", sha("user:\nassistant:No turn.")),
        5: (0, 0, 0, 0, 0, 0, "", sha("")),
        6: (0, 1, 0, 0, 0, 3, "D", sha("")),
        None: (0, 0, 0, 1, 0, 3, "D", sha("")),
    }
    rows = sorted((r.conv_id, r.position, r.role, r.text) for r in conversation_repair.repair(table).collect()
                  if r.conv_id in (1, 4))
    assert rows == [(1, 1, "system", "Be brief."), (1, 2, "user", "Hi!"), (1, 3, "assistant", "Hello. \n"),
                    (4, 1, "user", ""), (4, 2, "assistant", "No turn.")]


def test_no_conversations(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversation_repair.repair_report(empty, empty.select("conv_id")).collect() == []
    assert conversation_repair.repair(empty).collect() == []
