"""Near-duplicate groups by an exact Jaccard join of word n-grams over a prefix tree.

Each document is its set of n-grams, in one global order with the corpus's
common n-grams last. Two sets that are similar enough share one of their
first n-grams, so candidates meet there. Candidates are compared in a prefix
tree: sets that begin alike share a path, its overlap with the probe is
counted once, and a branch is left as soon as what remains can't suffice.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.llm.components import components
from threadlens.llm.repeats import BYTE_VALUES, gram_hashes, span_hashes
from threadlens.sources.stored import stored
from threadlens.llm.text import documents, utf8

WORDS = 5
PERCENT = 75
COMMON = 2000  # an n-gram is common if more than one document in so many has it
FEW = 500_000  # sets, of 16 bytes each, that are sent to all tasks at most
ROUND = 16  # how much further each round of comparisons goes than the one before
BITS = 4096  # at most, of the parity sketch that rules out most candidates


def ngrams(text: bytes, size: int = WORDS) -> np.ndarray:
    """Hashes of the different word n-grams, ascending; A-Z count as a-z.

    A text with fewer words has them all as its one n-gram, and a text
    without words has none.
    """
    words = text.lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    letters = np.frombuffer(b" ".join([*words, b""]), np.uint8)
    ends = np.flatnonzero(letters == 32)
    hashes = span_hashes(BYTE_VALUES[letters], np.concatenate([[0], ends[:-1] + 1]), ends)
    grams = np.sort(gram_hashes(hashes, min(size, len(words))))
    return grams[np.append(True, grams[1:] != grams[:-1])]


def in_order(grams: np.ndarray, common: np.ndarray) -> np.ndarray:
    """Common n-grams last, otherwise by hash; ``common`` ascends."""
    if not len(common):
        return grams
    last = common[np.minimum(np.searchsorted(common, grams), len(common) - 1)] == grams
    return np.concatenate([grams[~last], grams[last]])


def sketch(grams: np.ndarray) -> bytes:
    """Parity bits: two sets differ in at least as many n-grams as their sketches in bits.

    A power of two of them, at least twice as many as n-grams up to ``BITS``.
    """
    width = min(BITS, max(64, 1 << (2 * len(grams) - 1).bit_length()))
    odd = np.bincount((grams % np.uint64(width)).astype(int), minlength=width) & 1
    return np.packbits(odd.astype(bool)).tobytes()


def required(n: int, m: int, percent: int = PERCENT) -> int:
    """The least overlap with which sets of these sizes are similar enough."""
    return -(-percent * (n + m) // (100 + percent))


class PrefixTree:
    """Sets in global order; sets that begin alike share a path."""

    def __init__(self, sets: list[tuple[int, list[int]]]):
        self.root: dict = {}
        for name, grams in sets:
            node = self.root
            for depth, gram in enumerate(grams):
                if gram not in node:  # a path that no other set shares stays in one piece
                    node[gram] = (name, grams[depth + 1:])
                    break
                below = node[gram]
                if isinstance(below, tuple):
                    other, rest = below
                    below = node[gram] = {rest[0]: (other, rest[1:])} if rest else {None: other}
                node = below
            else:
                node[None] = name

    def similar(self, probe: set[int], sizes: dict[int, int], percent: int) -> Iterator[int]:
        """Names of the sets similar enough to the probe."""
        least = -(-percent * len(probe) // 100)  # no smaller overlap can do
        allowed = 100 * len(probe) // percent - least  # n-grams of a partner that the probe may lack
        stack = [(self.root, 0, 0)]
        while stack:
            node, shared, missed = stack.pop()
            for gram, below in node.items():
                if gram is None:
                    if shared >= required(len(probe), sizes[below], percent):
                        yield below
                    continue
                hit = gram in probe
                s, m = shared + hit, missed + (not hit)
                if m > allowed:
                    continue
                if isinstance(below, tuple):
                    name, rest = below
                    if s + len(rest) >= (need := required(len(probe), sizes[name], percent)):
                        if s + len(probe.intersection(rest)) >= need:
                            yield name
                else:
                    stack.append((below, s, m))


def _runs(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.Table]:
    """Rows that share a value of the sorted column, as tables of whole runs."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        values = batch.column(column).to_numpy()
        if held and len(values) and values[-1] != held[0].column(column)[0].as_py() or len(values) and values[0] != values[-1]:
            cut = int(np.searchsorted(values, values[-1]))
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
            batch = batch.slice(cut)
        if len(batch):
            held.append(batch)
    if held:
        yield pa.Table.from_batches(held)


def _hub_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The first set of each n-gram with every other one that has it, and the sizes of both."""
    for run in _runs(batches, "gram"):
        gram, id_, n = (run[c].to_numpy() for c in ("gram", "id", "n"))
        begin = np.flatnonzero(np.diff(gram, prepend=gram[0] - 1) != 0) if len(gram) else np.zeros(0, int)
        size = np.diff(np.append(begin, len(gram)))
        columns = np.repeat(id_[begin], size), id_, gram, np.repeat(size, size), np.repeat(n[begin], size), n
        keep = columns[0] != id_
        if keep.any():
            yield pa.RecordBatch.from_arrays([pa.array(c[keep]) for c in columns], ["a", "b", "gram", "members", "n", "m"])


class Sketches:
    """A column of sketches, each also folded to all smaller widths: width w, in words, lies at [w, 2w)."""

    def __init__(self, column: pa.ChunkedArray | pa.Array):
        values = column.to_pylist()
        self.widths = np.array([len(v) // 8 for v in values], int)
        words = np.frombuffer(b"".join(values), np.uint64)
        begins = np.cumsum(self.widths) - self.widths
        width = BITS // 64
        self.folds = np.zeros((len(values), 2 * width), np.uint64)
        while width:
            if 2 * width <= BITS // 64:
                self.folds[:, width:2 * width] = self.folds[:, 2 * width:3 * width] ^ self.folds[:, 3 * width:4 * width]
            own = np.flatnonzero(self.widths == width)
            self.folds[own, width:2 * width] = words[begins[own][:, None] + np.arange(width)]
            width //= 2

    def differ(self, rows: np.ndarray, other: Sketches, others: np.ndarray) -> np.ndarray:
        """In how many bits each row differs from its partner, at the smaller width of both."""
        widths = np.minimum(self.widths[rows], other.widths[others])
        result = np.zeros(len(rows), np.int64)
        for w in np.unique(widths).tolist():
            at = np.flatnonzero(widths == w)
            bits = self.folds[rows[at], w:2 * w] ^ other.folds[others[at], w:2 * w]
            result[at] = np.bitwise_count(bits).sum(axis=1, dtype=np.int64)
        return result


def _may_link(differ: np.ndarray, n: np.ndarray, m: np.ndarray, percent: int) -> np.ndarray:
    """Sets of these sizes that differ in so many n-grams at least can still be similar enough."""
    return differ * (100 + percent) <= (100 - percent) * (n + m)


def _open_pairs(percent: int, first: int, last: int):
    """Pairs of sets that share an n-gram but, so far, no component.

    One of each pair has a place from ``first`` up to ``last`` among those
    that have the n-gram, the other a later one.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _runs(batches, "gram"):
            gram, id_, part, n = (table[c].to_numpy() for c in ("gram", "id", "component", "n"))
            sketches = Sketches(table["sketch"])
            begin = np.flatnonzero(np.diff(gram, prepend=gram[0] - 1) != 0) if len(gram) else np.zeros(0, int)
            for a, b in zip(begin, np.append(begin[1:], len(gram))):
                for i in range(a + first, min(a + last, b - 1)):
                    rest = np.arange(i + 1, b)[part[i + 1:b] != part[i]]
                    rest = rest[100 * np.minimum(n[i], n[rest]) >= percent * np.maximum(n[i], n[rest])]
                    rest = rest[_may_link(sketches.differ(np.full(len(rest), i), sketches, rest), n[i], n[rest], percent)]
                    if len(rest):
                        yield pa.RecordBatch.from_arrays([pa.array(np.full(len(rest), id_[i])), pa.array(id_[rest])], ["a", "b"])

    return run


def _compared(percent: int, ordered: Callable[[bytes], np.ndarray], block: int = 2000):
    """Compare each probe with the prefix tree of its candidates; the probe comes first."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        probe_id, probe, held = None, set(), []

        def links() -> list[tuple[int, int]]:
            sizes = {name: len(grams) for name, grams in held}
            return [(probe_id, name) for name in PrefixTree(held).similar(probe, sizes, percent)] if held else []

        for batch in batches:
            out = []
            for a, b, text in zip(batch.column("a").to_pylist(), batch.column("b").to_pylist(), utf8(batch.column("text"))):
                if a != probe_id or len(held) >= block:
                    out += links()
                    held = []
                members = ordered(text).tolist()
                if a != probe_id:
                    probe_id, probe = a, set()
                if a == b:
                    probe = set(members)
                else:
                    held.append((b, members))
            yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in out], pa.int64()) for k in (0, 1)], ["a", "b"])
        last = links()
        yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in last], pa.int64()) for k in (0, 1)], ["a", "b"])

    return run


def near_duplicates(docs: DataFrame, words: int = WORDS, percent: int = PERCENT,
                    key: str = "doc_id", text: str = "text") -> DataFrame:
    """Group documents whose n-gram sets overlap by ``percent`` of their union or more.

    Returns key, ``n_shingles`` (the set's size) and ``component_id``, the
    smallest key reachable over such links. Null texts and texts without
    words have no n-grams and no links. Texts with equal sets, repeated rows
    among them, are one node, so copies cost nothing further. ``key`` is a
    whole number.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    total = docs.count()

    def common_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # What more than one document in COMMON has, some batch has as often.
        for batch in batches:
            grams = [ngrams(t, words) for t in utf8(batch.column("text"))]
            found, count = np.unique(np.concatenate(grams), return_counts=True) if grams else (np.zeros(0, np.uint64),) * 2
            found = found[count > max(3, len(grams) // COMMON)]
            yield pa.RecordBatch.from_arrays([pa.array(found.view("i8")), pa.array(np.full(len(found), len(grams)))], ["gram", "n"])

    # At most COMMON times the usual number of n-grams in a text, whatever the corpus's size.
    often = (docs.mapInArrow(common_ngrams, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
             .where(F.col("n") * 20 > total))
    common = np.sort(np.array([r["gram"] for r in often.collect()], np.int64).view(np.uint64))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part, rows = batch.slice(at, 1000), []
                for t in utf8(part.column("text")):
                    grams = ngrams(t, words)
                    n = len(grams)
                    first = in_order(grams, common)[:n - -(-percent * n // 100) + 1] if n else grams
                    id_ = int(span_hashes(grams, np.array([0]), np.array([n]))[0].view(np.int64)) if n else None
                    rows.append((id_, n, sketch(grams) if n else None, first.view("i8")))
                kinds = (pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays(
                    [part.column("key"), *(pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds))],
                    ["key", "id", "n", "sketch", "first"])

    described = stored(docs.mapInArrow(describe, "key long, id long, n long, sketch binary, first array<long>"), "ngrams")
    nodes = stored(described.where("id IS NOT NULL").groupBy("id").agg(
        F.min("key").alias("key"), F.first("n").alias("n"), F.first("sketch").alias("sketch"), F.first("first").alias("first")),
        "nodes")
    about = nodes.select("id", "n", "sketch")
    by_gram = nodes.select("id", "n", F.explode("first").alias("gram")).repartition("gram").sortWithinPartitions("gram", "id")
    met = stored(by_gram.mapInArrow(_hub_pairs, "a long, b long, gram long, members long, n long, m long"), "met")

    def linked(pairs: DataFrame) -> DataFrame:
        """Those of the stored pairs that are similar enough, by their whole sets."""
        probes = pairs.select("a", F.col("a").alias("b")).distinct()
        wanted = pairs.union(probes)
        needed = wanted.select(F.col("b").alias("id")).distinct().join(nodes.select("id", "key"), "id")

        # Few texts are picked out where they lie, many are sorted to their places.
        needed = F.broadcast(needed) if needed.count() <= FEW else needed
        # Texts travel rather than n-grams: they compress, and hashes don't.
        texts = docs.join(needed, "key").select(F.col("id").alias("b"), "text").dropDuplicates(["b"])
        return (wanted.join(texts, "b").select("a", "b", "text", (F.col("a") != F.col("b")).alias("other"))
                .repartition("a").sortWithinPartitions("a", "other").drop("other")
                .mapInArrow(_compared(percent, lambda text: in_order(ngrams(text, words), common)), "a long, b long"))

    def possible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.arange(len(batch))
            differ = Sketches(batch.column("sketch")).differ(rows, Sketches(batch.column("other")), rows)
            keep = _may_link(differ, batch.column("n").to_numpy(), batch.column("m").to_numpy(), percent)
            yield batch.select(["a", "b"]).filter(pa.array(keep))

    # Sizes rule most pairs out, before any sketch travels.
    hubs = (met.where(f"100 * least(n, m) >= {percent} * greatest(n, m)").select("a", "b").distinct()
            .join(about.toDF("a", "n", "sketch"), "a").join(about.toDF("b", "m", "other"), "b")
            .mapInArrow(possible, "a long, b long"))
    links = stored(linked(stored(hubs, "pairs")), "links")
    groups = components(links)

    # What shares an n-gram with others but not their component: compare there
    # too. Each round takes more sets of an n-gram to compare the later ones
    # with, so that a large group has merged before it has many pairs.
    members = met.where("members > 2").select("gram", F.col("b").alias("id"), "members")
    most, first = members.agg(F.max("members")).first()[0] or 0, 0
    while first < most - 2:
        last = max(2, ROUND * first)
        open_sets = (members.where(F.col("members") > first + 2).join(groups, "id", "left")
                     .select("gram", "id", F.coalesce("component", "id").alias("component")))
        # Of n-grams with the same sets, such as those of one passage, one is enough.
        several = (open_sets.groupBy("gram").agg(F.min("component").alias("x"), F.max("component").alias("y"),
                                                 F.count("*").alias("sets"), F.bit_xor(F.xxhash64("id")).alias("all"))
                   .where("x != y").groupBy("x", "y", "sets", "all").agg(F.min("gram").alias("gram")))
        # Sketches travel last, with the sets that are left.
        pairs = (open_sets.join(several.select("gram"), "gram").join(about, "id")
                 .repartition("gram").sortWithinPartitions("gram", "id")
                 .select("gram", "id", "component", "n", "sketch")
                 .mapInArrow(_open_pairs(percent, first, last), "a long, b long").distinct())
        pairs = stored(pairs, "pairs")
        if not pairs.isEmpty():
            links = links.union(stored(linked(pairs), "links"))
            groups = components(links)
        first = last

    smallest = nodes.select("id", "key").join(groups, "id").groupBy("component").agg(F.min("key").alias("component_id"))
    grouped = groups.join(smallest, "component").select("id", "component_id")
    alone = nodes.select("id", F.col("key").alias("own"))
    return (described.select("key", "id", "n").join(alone, "id", "left").join(grouped, "id", "left")
            .select(F.col("key").alias(key), F.col("n").alias("n_shingles"),
                    F.coalesce("component_id", "own", "key").alias("component_id")))


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(documents(spark, root))
