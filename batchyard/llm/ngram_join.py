"""Documents whose sets of word n-grams are alike, by a prefix-tree join.

Two documents link when ``100 * |A & B| >= percent * |A | B|`` for their sets of
distinct n-grams; the result names each document's group of linked documents.

1. Documents with equal sets become one node, so copies cost nothing further.
2. Sets that link differ in a bounded number D of n-grams.  The n-gram space is cut
   into more than D ranges, hence linked sets agree on a whole range.  Nodes that
   share the contents of a range are candidates.  Passages that many documents have
   in common do not make candidates, since whole ranges must be equal.
3. The sets of each cluster of candidates are put in one order and stored in a
   prefix tree.  Looking up a set walks the tree once, shares the overlap found
   along common paths and leaves a subtree when the n-grams still to come cannot
   make up for those missed.  Subtrees that are already connected to the set
   are skipped, so a large group of near copies does not cost all its pairs.
   Large clusters are cut into blocks that are joined pair by pair.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from batchyard.operators.components import connected_components
from batchyard.llm.storage import materialize, read_table
from batchyard.llm.words import mix, split_words, text_slices

BLOCK = 2000


def shingle_sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed n-grams of each text, ascending, and the bounds of each text's run.

    A text with fewer words than an n-gram has its whole word sequence as the only one."""
    found = split_words(texts, fold_case=True)
    grams, first = found.windows(words)
    owner = found.text_index()[first]
    counts = found.counts
    short = np.flatnonzero((counts > 0) & (counts < words))
    if len(short):
        whole = np.array([int(mix(found.hashes[found.bounds[i]:found.bounds[i + 1]]
                                  * np.arange(1, 2 * counts[i], 2, dtype=np.uint64), 99).sum()) & (2**64 - 1)
                          for i in short], np.uint64)
        grams, owner = np.concatenate([grams, whole]), np.concatenate([owner, short])
    order = np.lexsort((grams, owner))
    grams, owner = grams[order], owner[order]
    new = np.ones(len(grams), bool)
    new[1:] = (grams[1:] != grams[:-1]) | (owner[1:] != owner[:-1])
    grams, owner = grams[new], owner[new]
    return grams, np.searchsorted(owner, np.arange(len(texts) + 1))


def set_ids(grams: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One signed 64-bit id for each set; equal sets get equal ids."""
    total = np.zeros(len(grams) + 1, np.uint64)
    np.cumsum(mix(grams, 7), out=total[1:])
    return mix(total[bounds[1:]] - total[bounds[:-1]] + np.diff(bounds).astype(np.uint64)).view(np.int64)


def _size_classes(percent: int, most: int) -> np.ndarray:
    """Largest size of each class; sets that link lie in the same class or in neighbours."""
    tops, low = [0], 1
    while tops[-1] < most:
        tops.append(low * 100 // percent)
        low = tops[-1] + 1
    tops.append(low * 100 // percent)
    return np.array(tops)


def _ranges(tops: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each size class, how many ranges its sets are cut into, how many of these may be
    empty (rarely exceeded by the smallest sets that are cut this way), and how many a set
    may leave out (at most 255)."""
    differ = 2 * tops * (100 - percent) // (100 + percent) + 1
    spared = np.minimum(2 + differ // 4, 255)
    smallest = np.r_[0, 0, tops[:-2]][: len(tops)] + 1
    expected = (differ + spared) * np.exp(-smallest / (differ + spared))
    spare = 3 + np.ceil(expected + 4 * np.sqrt(expected)).astype(np.int64)
    return differ + spare + spared, spare, spared


def shared_range_keys(grams: np.ndarray, bounds: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the contents of each set's ranges, with the number of the set.

    Each set is cut as its own size class and as the next one ask, so that neighbours in size
    are cut alike.  The lowest byte of a key says how many keys of this cut the set may leave
    out; linked sets have more than that in common.  Some ranges are
    empty by chance.  These are left out, which the number of ranges allows for; only a set
    with more of them than that has keys for its empty ranges as well."""
    sizes = np.diff(bounds)
    if not len(grams):
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    tops = _size_classes(percent, int(sizes.max()))
    own = np.searchsorted(tops, sizes)
    ranges, spares, spared = _ranges(tops, percent)
    marked = lambda k, key: key & ~np.uint64(255) | spared[k].astype(np.uint64)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    total = np.zeros(len(grams) + 1, np.uint64)
    np.cumsum(mix(grams, 11), out=total[1:])
    keys, sets = [], []
    for step in (0, 1):
        kind = own + step
        parts = ranges[kind]
        which = ((grams >> np.uint64(32)) * parts[owner].astype(np.uint64) >> np.uint64(32)).astype(np.int64)
        start = np.flatnonzero(np.r_[True, (which[1:] != which[:-1]) | (owner[1:] != owner[:-1])])
        end = np.r_[start[1:], len(grams)]
        salt = lambda k, w: mix(k.astype(np.uint64) << np.uint64(40) | w.astype(np.uint64), 13)
        kinds = kind[owner[start]]
        keys.append(marked(kinds, mix(total[end] - total[start] + salt(kinds, which[start]), 17)))
        sets.append(owner[start])
        empty = parts - np.bincount(owner[start], minlength=len(sizes))
        for i in np.flatnonzero((empty > spares[kind]) & (sizes > 0)):
            none = np.setdiff1d(np.arange(parts[i]), which[bounds[i]:bounds[i + 1]])
            kinds = np.full(len(none), kind[i])
            keys.append(marked(kinds, mix(salt(kinds, none), 17)))
            sets.append(np.full(len(none), i))
    return np.concatenate(keys), np.concatenate(sets)


def _describe(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                grams, bounds = shingle_sets(part.column("text"), words)
                yield pa.record_batch([part.column("doc_id"), part.column("doc_key"), pa.array(np.diff(bounds), pa.int64()),
                                       pa.array(set_ids(grams, bounds))], ["doc_id", "doc_key", "n_shingles", "set_id"])
    return run


def _keys(words: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()  # copies in one task need their keys once
        for batch in batches:
            for part in text_slices(batch):
                grams, bounds = shingle_sets(part.column("text"), words)
                ids = set_ids(grams, bounds)
                fresh = np.zeros(len(ids), bool)
                for i, x in enumerate(ids.tolist()):
                    if x not in seen:
                        seen.add(x)
                        fresh[i] = True
                keys, sets = shared_range_keys(grams, bounds, percent)
                take = fresh[sets]
                yield pa.record_batch([pa.array(keys[take].view(np.int64)), pa.array(ids[sets[take]])], ["key", "set_id"])
    return run


def _members(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                grams, bounds = shingle_sets(part.column("text"), words)
                at = pa.py_buffer((bounds * 8).astype(np.int32).tobytes())
                sets = pa.Array.from_buffers(pa.binary(), part.num_rows, [None, at, pa.py_buffer(grams.tobytes())])
                out = pa.record_batch([part.column("cluster"), part.column("blocks"), part.column("set_id"), sets],
                                      ["cluster", "blocks", "set_id", "grams"])
                # where a doc_id is not unique, another row's text may have come along
                yield out.filter(pa.array(set_ids(grams, bounds) == part.column("set_id").to_numpy()))
    return run


class PrefixTree:
    """Sets as ascending arrays in a tree whose nodes hold the run of values that the sets
    below share; looks up linked sets that are not yet in the same group.

    For each branch at the root it also keeps the least and greatest number of values
    that its sets have in each residue class modulo RANGES.  From these follows, for all
    branches at once, how many values must differ at least."""

    RANGES = 64

    def __init__(self, percent: int, size: int):
        self.percent = percent
        self.branches: dict[int, int] = {}
        self.nodes: list[list] = []  # run, children, longest set below, number of the set that ends there
        self.low = np.full((size, self.RANGES), 32767, np.int16)
        self.high = np.zeros((size, self.RANGES), np.int16)
        self.longest = np.zeros(size, np.int64)
        self.group = list(range(size))

    def find(self, i: int) -> int:
        while self.group[i] != i:
            self.group[i] = self.group[self.group[i]]
            i = self.group[i]
        return i

    def _profile(self, values: np.ndarray) -> np.ndarray:
        counts = np.bincount(values % self.RANGES, minlength=self.RANGES)
        return np.minimum(counts, 32766).astype(np.int16)

    def add(self, i: int, values: np.ndarray) -> None:
        size, at = len(values), 0
        branch = self.branches.setdefault(int(values[0]), len(self.branches))
        profile = self._profile(values)
        np.minimum(self.low[branch], profile, out=self.low[branch])
        np.maximum(self.high[branch], profile, out=self.high[branch])
        self.longest[branch] = max(self.longest[branch], size)
        if branch == len(self.nodes):
            self.nodes.append([values, {}, size, i])
            return
        node = self.nodes[branch]
        while True:
            run, below = node[0], node[2]
            n = min(len(run), size - at)
            apart = np.flatnonzero(run[:n] != values[at : at + n])
            same = int(apart[0]) if len(apart) else n
            at += same
            if same < len(run) or (node[3] is not None and at < size):  # cut the run where the new set leaves it
                rest = [run[same:], node[1], below, node[3]]
                node[0], node[1], node[3] = run[:same], {int(run[same]) if same < len(run) else -1: rest}, None
            elif at == size and node[3] is not None:
                return
            node[2] = max(below, size)
            key = int(values[at]) if at < size else -1
            if key not in node[1]:
                node[1][key] = [values[at:], {}, size, i]
                return
            node = node[1][key]

    def links(self, i: int, values: np.ndarray) -> Iterator[int]:
        """Linked sets, at most one for each group that i is not in yet."""
        size, percent, used = len(values), self.percent, len(self.nodes)
        profile = self._profile(values)
        least = (np.maximum(self.low[:used] - profile, 0) + np.maximum(profile - self.high[:used], 0)).sum(axis=1)
        near = np.flatnonzero(least <= (size + self.longest[:used]) * (100 - percent) // (100 + percent))
        stack = [(self.nodes[k], 0, 0) for k in near.tolist()]
        while stack:
            (run, children, longest, end), passed, missed = stack.pop()
            if end is not None and self.find(end) == self.find(i):
                continue
            if len(run):
                rest = values[passed:]
                own = int(np.searchsorted(rest, run[-1], side="right"))
                spot = np.searchsorted(rest[:own], run) if own else None
                both = int(np.count_nonzero(rest[np.minimum(spot, own - 1)] == run)) if own else 0
                missed += len(run) + own - 2 * both
                passed += own
            if missed > (size + longest) * (100 - percent) // (100 + percent):
                continue
            if end is not None:
                common = (longest + passed - missed) // 2
                if 100 * common >= percent * (size + longest - common):
                    yield end
                continue
            stack += [(node, passed, missed) for node in children.values()]


def rare_first(sets: list[np.ndarray]) -> list[np.ndarray]:
    """The sets with each n-gram replaced by its rank, from the rarest n-gram on.

    Passages that many sets hold then stand at the end and do not bring unlike sets
    together in one branch of the tree."""
    names, at, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rank = np.empty(len(names), np.int64)
    rank[np.lexsort((names, counts))] = np.arange(len(names))
    return [np.sort(part) for part in np.split(rank[at], np.cumsum([len(s) for s in sets])[:-1])]


def link_sets(ids: list[int], sets: list[np.ndarray], sides: list[int], percent: int) -> list[tuple[int, int]]:
    """For each set that is linked to others, its id and one that stands for its group.

    With sides 1 and 2, only links between the sides are looked for; side 0 is one block
    joined with itself."""
    tree, sets = PrefixTree(percent, len(ids)), rare_first(sets)
    for i in sorted(range(len(ids)), key=lambda i: (sides[i], len(sets[i]))):
        if sides[i] != 1:
            for j in tree.links(i, sets[i]):
                a, b = tree.find(i), tree.find(j)
                if ids[a] > ids[b]:
                    a, b = b, a
                tree.group[b] = a
        if sides[i] != 2:
            tree.add(i, sets[i])
    return [(ids[i], ids[tree.find(i)]) for i in range(len(ids)) if tree.find(i) != i]


def _join_blocks(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(ids, sets, sides):
            pairs = link_sets(ids, sets, sides, percent)
            return pa.record_batch([pa.array([p[k] for p in pairs], pa.int64()) for k in (0, 1)], ["a", "b"])

        tile, held = None, ([], [], [])
        for batch in batches:
            for key, node, side, grams in zip(*(batch.column(k).to_pylist() for k in ("tile", "set_id", "side", "grams"))):
                if key != tile and held[0]:
                    yield links(*held)
                    held = ([], [], [])
                tile = key
                for to, x in zip(held, (node, np.frombuffer(grams, np.uint64), side)):
                    to.append(x)
        if held[0]:
            yield links(*held)
    return run


def ngram_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Return (doc_id, n_shingles, component_id) for each row of ``docs`` (doc_id, text).

    ``n_shingles`` is the size of the set of distinct n-grams of lower-cased words
    (only A-Z are lowered).  ``component_id`` is the smallest doc_id that the document
    reaches over links.  A null, empty or blank text has an empty set and is a
    component of its own.  Repeated rows are copies of each other; an empty table gives
    an empty result.  Rows without a doc_id link others as well; their component_id is
    null if they reach no doc_id.
    """
    # finds the texts of chosen sets again; texts that come along by chance are left out there
    docs = docs.select("doc_id", "text", F.coalesce("doc_id", F.xxhash64("text")).alias("doc_key"))
    described = materialize(docs.mapInArrow(_describe(words), "doc_id long, doc_key long, n_shingles long, set_id long"), "sets")
    sets = described.where("n_shingles > 0")
    keys = docs.mapInArrow(_keys(words, percent), "key long, set_id long")
    shared = keys.withColumn("crowd", F.count(F.lit(1)).over(Window.partitionBy("key"))).where("crowd > 1")
    # most crowded first; any order will do that is the same for all sets, and copies rank alike
    spared = F.col("key").bitwiseAND(255)
    place = F.dense_rank().over(Window.partitionBy("set_id", spared).orderBy(F.desc("crowd"), "key"))
    keys = shared.withColumn("place", place).where(F.col("place") > spared)
    # the running first value links each set to the smallest one with its key, row by row
    ahead = F.first("set_id").over(Window.partitionBy("key").orderBy("set_id")
                                   .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    edges = keys.withColumn("b", ahead).where("set_id <> b").select(F.col("set_id").alias("a"), "b")
    clusters = materialize(connected_components(edges), "clusters")
    sizes = clusters.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    first = sets.groupBy("set_id").agg(F.min("doc_id").alias("doc_id"), F.min("doc_key").alias("doc_key"))
    members = (first.join(clusters, first.set_id == clusters.node).join(sizes, "component")
               .select("doc_key", "set_id", F.col("component").alias("cluster"), "blocks"))
    chosen = docs.join(members, "doc_key")
    block = F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int")
    tiles = (chosen.mapInArrow(_members(words), "cluster long, blocks int, set_id long, grams binary")
             .withColumn("block", block)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select(F.xxhash64("cluster", F.least("block", "other"), F.greatest("block", "other")).alias("tile"),
                     F.when(F.col("block") == F.col("other"), 0).when(F.col("block") < F.col("other"), 1)
                     .otherwise(2).alias("side"), "set_id", "grams"))
    links = tiles.repartition("tile").sortWithinPartitions("tile").mapInArrow(_join_blocks(percent), "a long, b long")
    joined = connected_components(links)
    groups = materialize(joined, "groups")
    named = (groups.join(first, groups.node == first.set_id).groupBy("component").agg(F.min("doc_id").alias("least_id")))
    by_set = groups.join(named, "component").select(F.col("node").alias("set_id"), "least_id")
    alone = first.select("set_id", F.col("doc_id").alias("own_id"))
    least = alone.join(by_set, "set_id", "left").select("set_id", F.coalesce("least_id", "own_id").alias("component_id"))
    return (described.join(least, "set_id", "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")))


def near_copy_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their four-word n-grams."""
    return ngram_groups(read_table(spark, base_dir, "documents"), words=4, percent=85)
