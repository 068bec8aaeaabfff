"""Find faults in conversations and repair them with the cheapest edits.

A sound conversation is empty, or an optional system turn followed by user and assistant
turns in alternation that end with an assistant's.  Whether and how a turn can stay
depends only on its role and its fault, so a conversation is a sequence over nine letters.

Sequences have much in common.  Re-Pair therefore replaces frequent pairs of neighbours by
rules until no pair repeats.  Each rule gets one matrix: for every state before and after
it, the least cost of its turns' edits and the edits that reach it.  A rule's matrix is the
min-plus product of its two halves' matrices, so a passage that many conversations share is
solved once.  The edits are kept as ropes, which share their parts too.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchyard.llm.storage import materialize

# Letters of all turns that are solved with one grammar.
GRAMMAR = 1_000_000
# Ropes up to this length are plain strings.
LEAF = 2048

_CONTENT = re.compile(r"[^\x20\x09-\x0D]")
_LAST = re.compile(r"[^\x20\x09-\x0D](?=[\x20\x09-\x0D]*\Z)")

# States: nothing yet, after the system turn, after a user's, after an assistant's.
_FINAL = (0, 3)
_NEXT = (2, 2, 3, 2)  # after a user's turn comes an assistant's, otherwise a user's
_KEPT = {"s": {0: 1}, "u": {0: 2, 1: 2, 3: 2}, "a": {2: 3}}

Matrix = list[dict[int, tuple[int, object]]]


# -- ropes of edits ---------------------------------------------------------------

def join(left, right):
    """The rope of ``left`` followed by ``right``: a string, or a pair of ropes if it is long."""
    if isinstance(left, str) and isinstance(right, str) and len(left) + len(right) <= LEAF:
        return left + right
    return (left, right) if left and right else left or right


def leaves(rope) -> Iterator[str]:
    stack = [rope]
    while stack:
        top = stack.pop()
        if isinstance(top, str):
            yield top
        else:
            stack += top[::-1]


def earlier(left, right) -> bool:
    """Whether ``left`` comes before ``right`` in ASCII order."""
    if isinstance(left, str) and isinstance(right, str):
        return left < right
    ours, theirs, a, b = leaves(left), leaves(right), "", ""
    while True:
        a, b = a or next(ours, ""), b or next(theirs, "")
        n = min(len(a), len(b))
        if not n:
            return len(a) < len(b)
        if a[:n] != b[:n]:
            return a < b
        a, b = a[n:], b[n:]


# -- cheapest edits ----------------------------------------------------------------

def chain(first: Matrix, then: Matrix) -> Matrix:
    """Min-plus product.  Of edits that cost the same the earlier in ASCII order stay; none
    of these begins with another, so the order holds whatever comes before or after."""
    product = []
    for row in first:
        best: dict[int, tuple[int, object]] = {}
        for middle, (cost, edits) in row.items():
            for state, (more, rest) in then[middle].items():
                old = best.get(state)
                if old is None or cost + more < old[0]:
                    best[state] = cost + more, join(edits, rest)
                elif cost + more == old[0] and earlier(joined := join(edits, rest), old[1]):
                    best[state] = old[0], joined
        product.append(best)
    return product


def _inserted() -> Matrix:
    """Up to two inserted turns: a third would only return to a state passed before."""
    rows: Matrix = []
    for state in range(4):
        row, at = {state: (0, "")}, state
        for n in (1, 2):
            at = _NEXT[at]
            row.setdefault(at, (2 * n, "I" * n))
        rows.append(row)
    return rows


INSERTED = _inserted()


def turn_matrix(letter: str) -> Matrix:
    """Edits of one turn, and turns inserted before it.

    ``-`` is a turn that has to go.  Otherwise the letter is the role's initial, or ``x`` for
    one that cannot stay; a capital means that the text is truncated."""
    rows: Matrix = [{state: (3, "D")} for state in range(4)]
    if letter != "-":
        extra = int(letter.isupper())
        for state, row in enumerate(rows):
            row[_NEXT[state]] = 2 + extra, "R"
            if state in (kept := _KEPT.get(letter.lower(), {})):
                row[kept[state]] = extra, "K"
    return chain(INSERTED, rows)


def pair_rules(sequences: Iterable[str]) -> tuple[list[tuple[int, int]], list[list[int]]]:
    """Re-Pair: rules (left, right), and each sequence in characters and rules.

    Rule k has the number 256 + k.  Pairs are replaced from the most frequent on; one pass
    replaces all pairs that cannot overlap each other, until no pair occurs twice."""
    codes = np.frombuffer("".join(f"{s}\n" for s in sequences).encode("ascii"), np.uint8).astype(np.int64)
    codes[codes == ord("\n")] = -1
    rules: list[tuple[int, int]] = []
    while True:
        spots = np.flatnonzero((codes[:-1] >= 0) & (codes[1:] >= 0))
        pairs, which, counts = np.unique(codes[spots] << 32 | codes[spots + 1], return_inverse=True, return_counts=True)
        rule, lefts, rights = np.full(len(pairs), -1), set(), set()
        for k in np.argsort(-counts, kind="stable"):
            if counts[k] < 2:
                break
            left, right = int(pairs[k]) >> 32, int(pairs[k]) & 0xFFFFFFFF
            if left not in rights and right not in lefts:
                lefts.add(left)
                rights.add(right)
                rule[k] = 256 + len(rules)
                rules.append((left, right))
        if not lefts:
            break
        new = rule[which]
        at, new = spots[new >= 0], new[new >= 0]
        # only a pair of equal letters overlaps itself: in each run every second one counts
        begins = np.r_[True, np.diff(at) != 1]
        second = (at - at[begins][np.cumsum(begins) - 1]) % 2 == 1
        codes[at[~second]] = new[~second]
        codes = np.delete(codes, at[~second] + 1)
    ends = np.flatnonzero(codes < 0)
    return rules, [codes[a:b].tolist() for a, b in zip(np.r_[0, ends[:-1] + 1], ends)] if len(ends) else []


def cheapest_edits(sequences: Iterable[str]) -> dict[str, tuple[int, str]]:
    """Cost and edits for each distinct sequence of turn letters.

    K keeps a turn (0), R gives it the role that is due (2), D deletes it (3) and I inserts
    an empty turn (2); a truncated turn that stays costs 1 more."""
    distinct = sorted(set(sequences))
    rules, written = pair_rules(distinct)
    matrices = {ord(letter): turn_matrix(letter) for letter in "suaxSUAX-"}
    for k, (left, right) in enumerate(rules):
        matrices[256 + k] = chain(matrices[left], matrices[right])
    found = {}
    for sequence, symbols in zip(distinct, written):
        row = [matrices[x] for x in symbols]
        while len(row) > 1:  # neighbours first, which keeps ropes shallow
            row = [chain(*row[i:i + 2]) if i + 1 < len(row) else row[i] for i in range(0, len(row), 2)]
        ends = chain(row[0], INSERTED)[0] if row else {0: (0, "")}
        cost, edits = min((ends[state][0], "".join(leaves(ends[state][1]))) for state in _FINAL if state in ends)
        found[sequence] = cost, edits
    return found


# -- conversations ------------------------------------------------------------------

class _Conversation:
    """Counts and letters of one conversation, turn by turn in order."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self.letters, self.before = conv_id, bytearray(), None
        self.blank = self.duplicate = self.truncated = self.illegal = self.distinct = 0
        self.first = self.last = None
        self.seen: set[bytes] = set()

    def add(self, turn: int | None, role: str, text: str) -> None:
        if turn is not None and turn != self.last:
            self.first, self.last = turn if self.first is None else self.first, turn
            self.distinct += 1
        initial = role[:1]
        if self.before is not None and self.before + initial not in ("su", "ua", "au"):
            self.illegal += 1
        self.before = initial
        letter = initial if initial in ("s", "u", "a") else "x"
        last = _LAST.search(text)
        key = hashlib.blake2b(f"{len(role)} {role}{text}".encode(), digest_size=16).digest()
        if last is None:
            self.blank, letter = self.blank + 1, "-"
        elif key in self.seen:
            self.duplicate, letter = self.duplicate + 1, "-"
        elif last[0] not in ".!?":
            self.truncated, letter = self.truncated + 1, letter.upper()
        self.seen.add(key)
        self.letters += letter.encode()

    def row(self) -> tuple:
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.distinct
        return (self.conv_id, gaps, self.blank, self.duplicate, self.truncated, self.illegal, self.letters.decode())


_FOUND = pa.schema([("conv_id", pa.int64()), *((name, pa.int64()) for name in (
    "gaps", "blank", "duplicate", "truncated", "illegal", "cost")), ("audit", pa.string())])


def _examine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def solved(rows: list[tuple]) -> pa.RecordBatch:
        edits = cheapest_edits(r[-1] for r in rows)
        rows = [(*r[:-1], *edits[r[-1]]) for r in rows]
        return pa.record_batch([pa.array(*column) for column in zip(zip(*rows), _FOUND.types)], schema=_FOUND)

    now, done, letters = None, [], 0
    for batch in batches:
        for conv_id, turn, role, text in zip(*(batch.column(k).to_pylist() for k in ("conv_id", "turn", "role", "text"))):
            if now is None or conv_id != now.conv_id:
                if now:
                    done.append(now.row())
                    letters += len(now.letters)
                if letters >= GRAMMAR:
                    yield solved(done)
                    done, letters = [], 0
                now = _Conversation(conv_id)
            now.add(turn, role, text)
    if now:
        yield solved([*done, now.row()])


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, int, str, str]]:
    """(conv_id, position, role, text) of repaired turns.  Each conversation's edits come
    ahead of its turns."""
    conv_id, edits, at, state, position = None, "", 0, 0, 0

    def inserted() -> Iterator[tuple[int | None, int, str, str]]:
        nonlocal at, state, position
        while at < len(edits) and edits[at] == "I":
            at, state, position = at + 1, _NEXT[state], position + 1
            yield conv_id, position, "user" if state == 2 else "assistant", ""

    for batch in batches:
        for key, audit, role, text in zip(*(batch.column(k).to_pylist() for k in ("conv_id", "audit", "role", "text"))):
            if audit is not None:
                yield from inserted()
                conv_id, edits, at, state, position = key, audit, 0, 0, 0
                continue
            yield from inserted()
            edit, at = edits[at], at + 1
            if edit == "D":
                continue
            if edit == "R":
                role = "user" if _NEXT[state] == 2 else "assistant"
            state, position = _KEPT[role[0]][state], position + 1
            yield conv_id, position, role, text
    yield from inserted()


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []
    schema = pa.schema([("conv_id", pa.int64()), ("position", pa.int64()), ("role", pa.string()), ("text", pa.string())])
    size = 0
    pack = lambda: pa.record_batch([pa.array(*column) for column in zip(zip(*held), schema.types)], schema=schema)
    for row in _edited(batches):
        held.append(row)
        size += len(row[3]) + 50
        if size > 4_000_000:
            yield pack()
            held, size = [], 0
    if held:
        yield pack()


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def pack(rows: list[tuple[int | None, str]]) -> pa.RecordBatch:
        return pa.record_batch([pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.string())],
                               ["conv_id", "repaired_sha256"])

    done, digest, now = [], None, None
    for conv_id, position, role, text in _edited(batches):
        if position == 1:
            done += [(now, digest.hexdigest())] if digest else []
            now, digest = conv_id, hashlib.sha256()
        digest.update(("\n" if position > 1 else "").encode() + f"{role}:{text}".encode())
        if len(done) >= 10_000:
            yield pack(done)
            done = []
    if digest:
        yield pack([*done, (now, digest.hexdigest())])


def _plain(conversations: DataFrame) -> DataFrame:
    return conversations.select("conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))


def find_faults(conversations: DataFrame) -> DataFrame:
    """Return (conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit) for each
    conversation of ``conversations`` (conv_id, turn, role, text).

    ``gaps`` counts missing turn numbers.  A turn's first fault counts: blank, duplicate (an
    earlier turn has the same role and text) or truncated (no ``.``, ``!`` or ``?`` at the
    end).  ``illegal`` counts neighbours whose roles do not follow each other.  ``audit`` has
    one letter for each edit of the cheapest repair; see ``cheapest_edits``.

    Turns are taken by (turn, role, text), nulls first; a null role or text is an empty one.
    Repeated rows are turns like others, and rows with a null conv_id are one conversation.
    A conversation is read turn by turn, and 16 bytes of each turn are remembered.
    """
    return (_plain(conversations).repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
            .mapInArrow(_examine, "conv_id long, gaps long, blank long, duplicate long, truncated long, "
                                  "illegal long, cost long, audit string"))


def _with_edits(conversations: DataFrame, faults: DataFrame) -> DataFrame:
    """Turns in order, and ahead of each conversation's turns a row with its edits."""
    edits = faults.select("conv_id", F.lit(None).cast("long").alias("turn"), F.lit(None).cast("string").alias("role"),
                          F.lit(None).cast("string").alias("text"), "audit")
    turns = _plain(conversations).withColumn("audit", F.lit(None).cast("string"))
    return turns.unionAll(edits).repartition("conv_id").sortWithinPartitions(
        "conv_id", F.col("audit").isNull(), "turn", "role", "text")


def repair(conversations: DataFrame, faults: DataFrame | None = None) -> DataFrame:
    """Return the repaired conversations as (conv_id, position, role, text).

    ``faults`` is the result of ``find_faults`` if it is there already.  Conversations of
    which nothing stays have no rows."""
    faults = materialize(find_faults(conversations), "faults") if faults is None else faults
    return _with_edits(conversations, faults).mapInArrow(_rows, "conv_id long, position long, role string, text string")


def repair_report(conversations: DataFrame, conv_ids: DataFrame) -> DataFrame:
    """The faults of each conversation named in ``conv_ids`` (conv_id), with the SHA-256 of its
    repaired turns as ``role:text`` lines.  A conversation without turns has no faults."""
    faults = materialize(find_faults(conversations), "faults")
    digests = _with_edits(conversations, faults).mapInArrow(_digests, "conv_id long, repaired_sha256 string")
    numbers = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    found = faults.unionByName(conv_ids.select("conv_id"), allowMissingColumns=True).unionByName(
        digests, allowMissingColumns=True)
    return found.groupBy("conv_id").agg(
        *(F.coalesce(F.max(c), F.lit(0)).alias(c) for c in numbers),
        F.coalesce(F.max("audit"), F.lit("")).alias("audit"),
        F.coalesce(F.max("repaired_sha256"), F.lit(hashlib.sha256().hexdigest())).alias("repaired_sha256"))
