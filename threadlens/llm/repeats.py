"""Find windows that occur more than once in a corpus, by their minimisers.

A window is a fixed number of units (words or bytes). Its minimiser is the
short run of units inside it with the smallest hash, so equal windows have
equal minimisers. Consecutive windows with the same minimiser form a run and
travel together, as one packed string, to the minimiser's bucket. Runs whose
minimiser is unique in the corpus can't repeat and stay where they are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlens.sources.stored import stored
from threadlens.llm.text import free_name, utf8

BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
PLACE = np.uint64((1 << 28) - 1)  # the low bits, which hold a position
BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
BUCKET = 4000  # runs of one minimiser that stay together; more are dealt out by the minimiser's place
_powers: dict[int, np.ndarray] = {}


def _powers_of(base: np.uint64, count: int) -> np.ndarray:
    known = _powers.get(int(base))
    if known is None or len(known) < count:
        size = max(count, 1 << 16)
        known = _powers[int(base)] = np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(size, base)]))
    return known[:count]


def mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    return h ^ (h >> np.uint64(29))


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of ``values[start:end]`` for each pair; equal content, equal hash."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers_of(BASE, len(values)), out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * _powers_of(BASE_INVERSE, len(values) + 1)[starts])


def gram_hashes(values: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` values."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers_of(BASE, len(values)), out=sums[1:])
    return mixed((sums[size:] - sums[:-size]) * _powers_of(BASE_INVERSE, len(values) + 1 - size))


@dataclass(frozen=True)
class Windows:
    """What a window is: how many units, and how a text becomes units.

    ``units(text)`` gives the text in its plain form, a value for each unit
    and the bytes at which the units begin, with the end as a last one.
    """

    size: int
    gram: int
    units: Callable[[bytes], tuple[bytes, np.ndarray, np.ndarray]]

    def runs(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First window, minimiser's hash and minimiser's place of each run of a text."""
        if len(values) < self.size:
            return np.zeros(0, int), np.zeros(0, np.uint64), np.zeros(0, int)
        hashes = gram_hashes(values, self.gram)
        least = (hashes & ~PLACE) | np.arange(len(hashes), dtype=np.uint64)  # of equal ones the leftmost
        width, span = self.size - self.gram + 1, 1
        while span * 2 <= width:
            least = np.minimum(least[:-span], least[span:])
            span *= 2
        if rest := width - span:
            least = np.minimum(least[:-rest], least[rest:])
        place = (least & PLACE).astype(int)
        first = np.flatnonzero(np.diff(place, prepend=-1))
        return first, hashes[place[first]], place[first]


def _run_rows(windows: Windows, text: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """All runs: where they begin, how many windows they have, minimiser and a hash of their content."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[np.ndarray] = []
            columns: list[tuple[np.ndarray, ...]] = []
            for i, t in enumerate(utf8(batch.column(text))):
                values = windows.units(t)[1]
                first, minimiser, _ = windows.runs(values)
                if len(first):
                    last = np.append(first[1:], len(values) - windows.size + 1)
                    content = span_hashes(values, first, last + windows.size - 1)
                    rows.append(np.full(len(first), i))
                    columns.append((first.astype("i4"), (last - first).astype("i4"), minimiser.view("i8"), content.view("i8")))
            if rows:
                take = pa.array(np.concatenate(rows))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("_a").take(take), batch.column("_b").take(take),
                     *(pa.array(np.concatenate(c)) for c in zip(*columns))],
                    ["_a", "_b", "first", "windows", "minimiser", "content"])

    return run


def _packed_runs(windows: Windows, text: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The runs named by ``_firsts``, each with its bytes, cut into ``_parts`` by the minimiser's place."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[tuple] = []
            for i, t in enumerate(utf8(batch.column(text))):
                wanted = dict(zip(batch.column("_firsts")[i].as_py(), batch.column("_parts")[i].as_py()))
                plain, values, begins = windows.units(t)
                first, minimiser, place = (x.tolist() for x in windows.runs(values))
                last = [*first[1:], len(values) - windows.size + 1]
                for start, end, gram, at in zip(first, last, minimiser, place):
                    if (parts := wanted.get(start)) is None:
                        continue
                    # A hot minimiser's windows are dealt out by where it stands in them.
                    cuts = [start, end]
                    if parts > 1:
                        part = (at - np.arange(start, end)) * min(parts, windows.size) // windows.size
                        cuts = [start, *(start + 1 + np.flatnonzero(np.diff(part))).tolist(), end]
                    for s, e in zip(cuts, cuts[1:]):
                        out.append((i, s, e - s, gram - (1 << 63), (at - s) * min(parts, windows.size) // windows.size,
                                    plain[begins[s]:begins[e + windows.size - 1]]))
            if out:
                row, start, count, minimiser, part, body = zip(*out)
                take = pa.array(row)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("_a").take(take), batch.column("_b").take(take), pa.array(start, pa.int32()), pa.array(count, pa.int32()),
                     pa.array(minimiser, pa.int64()), pa.array(part, pa.int32()), pa.array(body, pa.binary())],
                    ["_a", "_b", "first", "windows", "minimiser", "part", "body"])

    return run


def _judged(repeated: Callable[[list[bytes]], list[np.ndarray]], most: int = 1_000_000):
    """Judge whole buckets, some at a time; rows come ordered by bucket.

    ``repeated`` gets the different strings of some buckets and tells for
    each window in them whether it occurs twice.
    """
    def judge(rows: list[tuple]) -> Iterator[pa.RecordBatch]:
        copies: dict[tuple, int] = {}
        strings: dict[tuple, set] = {}
        for *_, minimiser, part, body in rows:
            copies[minimiser, part, body] = copies.get((minimiser, part, body), 0) + 1
            strings.setdefault((minimiser, part), set()).add(body)
        # A bucket with one string needs no comparison: its windows differ from each other.
        several = [(key, body) for key, bodies in strings.items() if len(bodies) > 1 for body in bodies]
        flags = dict(zip(((*key, body) for key, body in several), repeated([body for _, body in several])))
        out = []
        for a, b, first, count, *bucket in rows:
            if copies[tuple(bucket)] > 1:
                out.append((a, b, first, count, None))  # another copy of the whole run
            elif (flag := flags.get(tuple(bucket))) is not None and flag.any():
                out.append((a, b, first, count, np.packbits(flag).tobytes()))
        if out:
            kinds = (pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*out), kinds)],
                                             ["_a", "_b", "first", "windows", "flags"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, bucket = [], 0, None
        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("_a", "_b", "first", "windows", "minimiser", "part", "body"))):
                if size > most and row[4:6] != bucket:
                    yield from judge(held)
                    held, size = [], 0
                held.append(row)
                size += len(row[6])
                bucket = row[4:6]
        if held:
            yield from judge(held)

    return run


def repeated_runs(docs: DataFrame, windows: Windows, repeated: Callable[[list[bytes]], list[np.ndarray]],
                  name: str, key: str, text: str) -> DataFrame:
    """Add a last column: where windows begin that also occur elsewhere, as (first, windows, flags).

    Without flags all ``windows`` windows from ``first`` on repeat, else
    those whose bit is set. Rows are told
    apart by key and text; equal rows count as copies of each other.
    """
    added = free_name(docs, "runs")
    docs = docs.select(F.struct("*").alias("row"), F.xxhash64(key, text).alias("_a"), F.hash(text, key).alias("_b"))
    slim = docs.select("_a", "_b", F.col("row")[text].alias("text"))
    runs = slim.mapInArrow(_run_rows(windows, "text"),
                           "_a long, _b int, first int, windows int, minimiser long, content long")
    # Counted before they are shuffled, so that a very common minimiser is no single task. Written, so that
    # Spark knows the table's size and can split a common minimiser's runs in the join.
    common = stored(runs.groupBy("minimiser").agg(F.count("*").alias("n"), F.min("content").alias("least"),
                                                  F.max("content").alias("most"))
                    # Where all runs of a minimiser are copies of one, there is nothing left to compare.
                    .where("n > 1").select("minimiser", F.expr("least = most").alias("whole"),
                                           F.ceil(F.col("n") / BUCKET).cast("int").alias("parts")), f"{name}-common")
    shared = stored(runs.join(common, "minimiser")
                    .select("_a", "_b", "first", "windows", "minimiser", "content", "whole", "parts"), f"{name}-shared")
    # Of runs with the same content one goes to the bucket and speaks for all: that they repeat is known already.
    kinds = stored(shared.where("NOT whole").groupBy("minimiser", "content").agg(
        F.min(F.struct("_a", "_b", "first", "parts")).alias("one"), F.count("*").alias("copies")), f"{name}-kinds")
    wanted = kinds.select("one.*").groupBy("_a", "_b").agg(
        F.collect_list("first").alias("_firsts"), F.collect_list("parts").alias("_parts"))
    packed = slim.join(wanted, ["_a", "_b"]).mapInArrow(
        _packed_runs(windows, "text"), "_a long, _b int, first int, windows int, minimiser long, part int, body binary")
    judged = (packed.repartition("minimiser", "part").sortWithinPartitions("minimiser", "part")
              .mapInArrow(_judged(repeated), "_a long, _b int, first int, windows int, flags binary"))
    copied = shared.where("NOT whole").join(kinds.where("copies > 1").select("minimiser", "content"), ["minimiser", "content"])
    whole = (shared.where("whole").unionByName(copied.select(shared.columns))
             .select("_a", "_b", "first", "windows", F.lit(None).cast("binary").alias("flags")))
    found = whole.union(judged).groupBy("_a", "_b").agg(F.collect_set(F.struct("first", "windows", "flags")).alias("runs"))
    return docs.join(found, ["_a", "_b"], "left").select("row.*", F.col("runs").alias(added))


def covered(size: int, counts: list[int], runs: pa.ListArray) -> Iterator[np.ndarray | None]:
    """For each text with its number of units: which of them lie in a repeated window of ``size`` units.

    None where no window repeats.
    """
    offsets, fields = runs.offsets.to_numpy(), runs.values
    firsts, windows = fields.field("first").to_numpy(), fields.field("windows").to_numpy()
    flags, whole = fields.field("flags"), fields.field("flags").is_null().to_numpy(zero_copy_only=False)
    for count, begin, end in zip(counts, offsets, offsets[1:]):
        if begin == end:
            yield None
            continue
        change = np.zeros(count + 1, np.int32)
        every = begin + np.flatnonzero(whole[begin:end])
        np.add.at(change, firsts[every], 1)
        np.add.at(change, firsts[every] + windows[every] + size - 1, -1)
        for k in (begin + np.flatnonzero(~whole[begin:end])).tolist():
            where = firsts[k] + np.flatnonzero(np.unpackbits(np.frombuffer(flags[k].as_py(), np.uint8), count=windows[k]))
            change[where] += 1
            change[where + size] -= 1
        yield np.cumsum(change)[:-1] > 0
