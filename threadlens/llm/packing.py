"""Best-fit packing of tokenised documents into sequences of fixed length.

Lengths are whole numbers up to the capacity, so the whole packing problem is
a histogram of bounded size. The driver solves it there (linear grouping of
the large lengths, configurations of few sizes, best fit of the small ones)
and returns runs: "the items of this length from this rank on go to the
sequences from here on". The executors number the items of each length and
look up their run.
"""

from __future__ import annotations

import json
import os
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path
from string import ascii_lowercase, punctuation
from struct import pack as packed

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from threadlens.sources.stored import stored
from threadlens.llm.text import documents, utf8

CAPACITY = 2048
GROUPS = 500  # of large lengths, each with as many items
LINE = 1000  # words that are tokenised in one text
SPLIT = 8_000_000  # bytes of text whose words are held at once at most
CACHED = 600_000  # words whose ids a process keeps at most


@dataclass(frozen=True)
class Run:
    """Items [rank, rank + items) of a length lie from ``sequence`` on, ``each`` to a sequence, from ``offset`` on."""

    length: int
    rank: int
    items: int
    sequence: int
    each: int
    offset: int


def _best_filling(sizes: list[int], left: list[int], capacity: int) -> dict[int, int]:
    """The fullest configuration that holds the largest size left: how often it takes each size."""
    first = next(i for i, n in enumerate(left) if n)
    room = capacity - sizes[first]
    reached = np.full(room + 1, -1, np.int32)  # the size that last reached a sum
    reached[0] = len(sizes)
    for i in range(first, len(sizes)):
        for _ in range(min(left[i] - (i == first), room // sizes[i])):
            new = (reached[:-sizes[i]] >= 0) & (reached[sizes[i]:] < 0) if sizes[i] <= room else np.zeros(0, bool)
            if not new.any():
                break
            reached[sizes[i]:][new] = i
        if reached[room] >= 0:
            break
    total = int(np.flatnonzero(reached >= 0)[-1])
    taken: dict[int, int] = defaultdict(int, {first: 1})
    while total:
        taken[int(reached[total])] += 1
        total -= sizes[int(reached[total])]
    return taken


def plan_packing(histogram: dict[int, int], capacity: int = CAPACITY, groups: int = GROUPS) -> list[Run]:
    """Pack ``histogram[length]`` items of each length into few sequences.

    Large lengths (over an eighth of the capacity) are put in descending
    order and cut into groups with equally many items, whose lengths round
    up to the group's largest. For these few sizes the fullest configuration
    with the largest size left is used as often as it can be, again and
    again. Then the groups' real items take the places, and the small ones
    go where they fit best.
    """
    runs: list[Run] = []
    space: dict[int, list[tuple[int, int]]] = defaultdict(list)  # free tokens: (first sequence, how many)
    free: list[int] = []  # the keys of space, in order
    sequences = 0

    def add_space(room: int, first: int, count: int) -> None:
        if count and room:
            if room not in space:
                insort(free, room)
            space[room].append((first, count))

    large = [n for n in sorted(histogram, reverse=True) if n > capacity // 8 and histogram[n]]
    ends = np.cumsum([histogram[n] for n in large]) if large else np.zeros(0, int)
    total = int(ends[-1]) if large else 0
    cuts = sorted({total * g // groups for g in range(groups + 1)})
    sizes = [large[int(np.searchsorted(ends, a, side="right"))] for a in cuts[:-1]]
    left = [b - a for a, b in zip(cuts, cuts[1:])]
    at = cuts[:-1]  # the next item of each group, in descending order of length

    while any(left):
        taken = _best_filling(sizes, left, capacity)
        times = min(left[i] // n for i, n in taken.items())
        places = []  # the first item of each place
        for i, n in taken.items():
            places += [at[i] + k * times for k in range(n)]
            at[i], left[i] = at[i] + n * times, left[i] - n * times
        # Between these borders every place holds one length.
        borders = {0, times} | {int(e) - p for p in places for e in ends[np.searchsorted(ends, p, side="right"):
                                                                        np.searchsorted(ends, p + times)]}
        borders = sorted(borders)
        for a, b in zip(borders, borders[1:]):
            offset = 0
            for p in places:
                k = int(np.searchsorted(ends, p + a, side="right"))
                begin = int(ends[k]) - histogram[large[k]]
                runs.append(Run(large[k], p + a - begin, b - a, sequences + a, 1, offset))
                offset += large[k]
            add_space(capacity - offset, sequences + a, b - a)
        sequences += times

    for length in sorted((n for n in histogram if n <= capacity // 8 and histogram[n]), reverse=True):
        rank, items = 0, histogram[length]
        while rank < items:
            k = bisect_left(free, length)
            if k == len(free):
                new = -(-(items - rank) // (capacity // length))
                add_space(capacity, sequences, new)
                sequences += new
                continue
            room = free[k]
            first, count = space[room].pop()
            if not space[room]:
                del space[room], free[k]
            each = min(room // length, items - rank)
            used = min(count, (items - rank) // each)
            runs.append(Run(length, rank, each * used, first, each, capacity - room))
            rank += each * used
            add_space(room, first + used, count - used)
            add_space(room - each * length, first, used)
    return runs


class _Words:
    """Ids of texts, word by word: the tokenizer never merges over white space."""

    def __init__(self, spec: str):
        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.ids: dict[bytes, bytes] = {}
        vocabulary = self.tokenizer.get_vocab()
        suffix = json.loads(spec)["model"].get("end_of_word_suffix")
        self.ends = None  # by id, whether a token ends a word, if the tokenizer marks that
        if suffix and all(letter + suffix in vocabulary for letter in ascii_lowercase):
            self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
            self.ends[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True

    def _learn(self, words: list[bytes]) -> None:
        """Tokenise new words.

        Those of letters, and of letters with punctuation behind, go in long
        lines, which takes half the time. There they are told apart by the
        tokens that end a part: one in a word of letters, two in the others.
        """
        kinds: tuple[list[bytes], ...] = [], [], []  # by the number of parts, or none if it isn't known
        for word in words:
            letters = (whole := word.decode()).rstrip(punctuation)
            kinds[(1 if letters == whole else 2) if self.ends is not None and letters.isalpha() else 0].append(word)
        single = kinds[0]
        for parts in (1, 2):
            lines = [kinds[parts][at:at + LINE] for at in range(0, len(kinds[parts]), LINE)]
            for line, found in zip(lines, self._encoded([b" ".join(line) for line in lines])):
                ids = np.array(found.ids, "<u4")
                ends = (np.flatnonzero(self.ends[ids]) + 1) * 4
                if len(ends) != parts * len(line):
                    single += line
                    continue
                whole, begin = ids.tobytes(), 0
                for word, end in zip(line, ends[parts - 1::parts].tolist()):
                    self.ids[word] = whole[begin:end]
                    begin = end
        for word, found in zip(single, self._encoded(single)):
            ids = found.ids
            self.ids[word] = packed(f"<{len(ids)}I", *ids)

    def _encoded(self, texts: list[bytes]) -> list:
        return self.tokenizer.encode_batch_fast([t.decode() for t in texts], add_special_tokens=False)

    def encode(self, texts: list[bytes]) -> Iterator[bytes]:
        """Little-endian 32-bit ids of each text; words that are new to all of them are tokenised together."""
        if len(self.ids) > CACHED:
            self.ids = {}
        # Words are split once, and hashed once, unless long texts would take much memory that way.
        short = sum(map(len, texts)) <= SPLIT
        split = [text.split() for text in texts] if short else map(bytes.split, texts)
        new: set[bytes] = set()
        for words in split:
            new.update(words)
        self._learn(list(new.difference(self.ids)))
        for words in split if short else map(bytes.split, texts):
            yield b"".join(map(self.ids.__getitem__, words))


@lru_cache(maxsize=1)
def _words(spec: str) -> _Words:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return _Words(spec)


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY,
                 key: str = "doc_id", text: str = "text", end: int = 0) -> DataFrame:
    """Cut each document's token ids into pieces that fit a sequence.

    A document is its ids and the id ``end``; a null or empty text is ``end``
    alone. Returns key, piece (from 0), start, length and ids (little-endian
    32-bit). Only documents longer than a sequence are cut.
    """
    spec = Path(tokenizer_file).read_text()
    width = 4 * capacity

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _words(spec)
        for batch in batches:
            for at in range(0, len(batch), 512):
                part = batch.slice(at, 512)
                row, piece, ids = [], [], []
                for i, found in enumerate(words.encode(list(utf8(part.column(text))))):
                    whole = found + packed("<I", end)
                    for k in range(0, len(whole), width):
                        row.append(i)
                        piece.append(k // width)
                        ids.append(whole[k:k + width])
                piece = np.array(piece, np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column(key).take(pa.array(row)), pa.array(piece), pa.array(piece.astype("i8") * capacity),
                     pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())],
                    ["key", "piece", "start", "length", "ids"])

    kind = docs.schema[key].dataType.simpleString()
    return (docs.select(key, text).mapInArrow(run, f"key {kind}, piece int, start long, length long, ids binary")
            .withColumnRenamed("key", key))


def pack(pieces: DataFrame, capacity: int = CAPACITY, key: str = "doc_id") -> DataFrame:
    """Give every piece a ``sequence_id`` and an ``offset``.

    ``pieces`` has key, piece and length (1 to capacity), and is read more
    than once. Sequences are filled without gaps. Pieces of one length are
    numbered in salted groups, so a length that most pieces share is no
    single task. Repeated rows each get a place; an empty table gives an
    empty table.
    """
    spark = pieces.sparkSession
    salts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    salted = pieces.withColumn("_salt", F.expr(f"pmod(xxhash64(`{key}`, piece), {salts})"))
    counts = salted.groupBy("length", "_salt").agg(F.count("*").alias("_n"))
    before = Window.partitionBy("length").orderBy("_salt").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("length", "_salt", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    # One row for each length, so at most as many as the capacity.
    histogram = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    runs = spark.createDataFrame(
        [(r.length, r.rank, r.rank + r.items, r.sequence, r.each, r.offset) for r in plan_packing(histogram, capacity)],
        "length long, _from long, _to long, _sequence long, _each long, _offset long")
    order = [c for c in pieces.columns if c not in (key, "piece", "length")]
    numbered = (salted.withColumn("_rank", F.row_number().over(
                    Window.partitionBy("length", "_salt").orderBy(key, "piece", *order)) - 1)
                .join(starts, ["length", "_salt"])
                .withColumn("_rank", F.col("_rank") + F.col("_before")))
    nth = F.col("_rank") - F.col("_from")
    return (numbered.join(F.broadcast(runs), ["length"])  # its size depends on the capacity, not on the pieces
            .where("_rank >= _from AND _rank < _to")
            .select(*pieces.columns,
                    (F.col("_sequence") + F.floor(nth / F.col("_each"))).alias("sequence_id"),
                    (F.col("_offset") + nth % F.col("_each") * F.col("length")).alias("offset")))


def pack_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Tokenise documents, cut the long ones, and pack all into sequences."""
    pieces = token_pieces(docs, tokenizer_file).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack(stored(pieces, "pieces"))


def packed_documents(spark: SparkSession, root: str, tokenizer_file: str | None = None) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(documents(spark, root), tokenizer_file).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
