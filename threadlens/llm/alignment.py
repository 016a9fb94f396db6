"""Alignment of two tokenizers over the same texts.

Both tokenizers cut a text's bytes into tokens. Where a token of either ends
at the same byte, the text falls into groups that correspond as wholes; inside
a group, tokens are linked if they share bytes. The merge walks all texts of a
batch at once: one vector of positions per tokenizer, advanced step by step.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from pathlib import Path
from struct import pack

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto
from tokenizers import Tokenizer

from threadlens.llm.byte_bpe import PATTERN
from threadlens.sources.stored import stored
from threadlens.llm.text import documents, utf8

SPACE = "▁"  # the piece model's sign for a space
BLOCK = 1 << 21  # bytes of text that are merged together; a longer text has a block to itself
LANE = 1 << 10  # tokens after which a long text is cut, so that it doesn't keep the others waiting
TRIES = 16  # tokens that are tried for such a cut
CACHED = 300_000  # words whose ids a process keeps at most
# Neither tokenizer has a token that goes on past a space behind a word, so a
# text's words, with the white space before them, can be encoded on their own.
WORD = re.compile(r"\s+\S*(?:[^\S ]\s*\S*)*")


def byte_level_alphabet() -> dict[str, int]:
    """The byte for each character of a byte-level vocabulary.

    Printable characters of Latin-1 stand for themselves, the other bytes for
    the characters from 256 on, in order.
    """
    printable = {*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)}
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


class Tokenizers:
    """A byte-level tokenizer A and a sentencepiece model B, with the bytes of their tokens."""

    def __init__(self, spec: str, model: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self.a = Tokenizer.from_str(spec)
        self.a.encode_special_tokens = True  # their strings in a text are plain text
        prefixed = ModelProto.FromString(model)
        prefixed.normalizer_spec.add_dummy_prefix = False  # words bring their own space
        self.b = SentencePieceProcessor(model_proto=prefixed.SerializeToString())
        pieces = [(self.b.id_to_piece(i), self.b.is_byte(i)) for i in range(self.b.get_piece_size())]
        if any(SPACE in p.lstrip(SPACE) for p, _ in pieces):
            raise ValueError("pieces go on past a space")
        alphabet = byte_level_alphabet()
        entries = {i: t for t, i in self.a.get_vocab(with_added_tokens=False).items()}
        self.a_bytes = [bytes(map(alphabet.__getitem__, entries.get(i, ""))) for i in range(max(entries) + 1)]
        merges = (m.split(" ") if isinstance(m, str) else m for m in json.loads(spec)["model"]["merges"])
        order = [self.a.token_to_id("".join(m)) for m in merges]
        # With ids in the order of merges, tiktoken gives the same ids in a fraction of the time.
        self.ranked = tiktoken.Encoding("a", pat_str=PATTERN, mergeable_ranks={t: i for i, t in enumerate(self.a_bytes) if t},
                                        special_tokens={}) if order == sorted(order) else None
        self.b_bytes = [bytes([int(p[1:-1], 16)]) if byte else p.replace(SPACE, " ").encode() for p, byte in pieces]
        self.a_sizes, self.b_sizes = (np.array([len(t) for t in side]) for side in (self.a_bytes, self.b_bytes))
        self.lossy: set[str] = set()  # words that a tokenizer doesn't give back byte by byte
        self.words: tuple[dict[str, bytes], dict[str, bytes]] = {}, {}

    def encode(self, texts: list[bytes]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Ids of a space and each text, by A and by B: all in one array, and where each text's begin.

        A text has none if their bytes aren't just its own.
        """
        rows = [WORD.findall(" " + t.decode()) if t else [] for t in texts]
        self._learn(set(chain.from_iterable(rows)))
        rows = [[] if self.lossy and not self.lossy.isdisjoint(row) else row for row in rows]
        out = []
        for known in self.words:
            ids = [b"".join(map(known.__getitem__, row)) for row in rows]
            out.append((np.frombuffer(b"".join(ids), "<u4").astype("i8"), np.cumsum([0, *map(len, ids)]) // 4))
        return out

    def _learn(self, words: set[str]) -> None:
        if len(self.words[0]) > CACHED:
            self.words, self.lossy = ({}, {}), set()
        new = sorted(words.difference(self.words[0]), key=str.isascii)
        # The libraries may follow different versions of Unicode, but agree on ASCII.
        others = bisect_left(new, True, key=str.isascii) if self.ranked else len(new)
        by_a = [e.ids for e in self.a.encode_batch_fast(new[:others], add_special_tokens=False)]
        by_a += map(self.ranked.encode_ordinary, new[others:]) if self.ranked else []
        by_b = self.b.encode(new, num_threads=1)
        for ids, table, known in zip((by_a, by_b), (self.a_bytes, self.b_bytes), self.words):
            for word, row in zip(new, ids):
                known[word] = pack(f"<{len(row)}I", *row)
                if b"".join([table[i] for i in row]) != word.encode():
                    self.lossy.add(word)


def merge(a_ends: np.ndarray, b_ends: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of A and B tokens that share bytes, as positions in the two arrays of ends.

    ``a_ends`` and ``b_ends`` are ends in one row of bytes; ``starts`` are the
    places in ``a_ends`` where texts begin. Every text is a lane, and a long
    one several, cut where both tokenizers end a token. All lanes take a step
    together: each links its two current tokens and moves on in the tokenizer
    whose token ends first, or in both. Finished lanes leave the vectors.
    """
    # Whether B ends a token there too, for some tokens about every full lane.
    tried = np.arange(LANE, len(a_ends), LANE)[:, None] + np.arange(TRIES)
    tried = np.minimum(tried, len(a_ends) - 1)
    shared = b_ends[np.searchsorted(b_ends, a_ends[tried])] == a_ends[tried]
    cuts = tried[np.arange(len(tried)), shared.argmax(axis=1)][shared.any(axis=1)] + 1
    a = np.unique(np.concatenate([starts, cuts[cuts < len(a_ends)]]))
    last = np.append(a[1:], len(a_ends)) - 1
    b = np.where(a > 0, np.searchsorted(b_ends, a_ends[a - 1]) + 1, 0)
    a_links, b_links = [], []
    while len(a):
        a_links.append(a)
        b_links.append(b)
        a_end, b_end = a_ends[a], b_ends[b]
        going = (a != last) | (a_end != b_end)
        a, b = a + (a_end <= b_end), b + (b_end <= a_end)
        if not going.all():
            a, b, last = a[going], b[going], last[going]
    return np.concatenate(a_links), np.concatenate(b_links)


@lru_cache(maxsize=1)
def _written(size: int) -> list[bytes]:
    """Numbers below ``size`` with the mark behind them: inside a list, behind the A tokens, behind the B tokens."""
    return [b"%d%c" % (i, mark) for mark in b",|;" for i in range(size)]


class Aligned:
    """Tokens of a block of texts, joined in two arrays, with their links and common ends."""

    def __init__(self, tokenizers: Tokenizers, texts: list[bytes]):
        self.ids = max(len(tokenizers.a_bytes), len(tokenizers.b_bytes))  # above every id
        (self.a, self.a_offsets), (self.b, self.b_offsets) = tokenizers.encode(texts)
        a_ends, b_ends = np.cumsum(tokenizers.a_sizes[self.a]), np.cumsum(tokenizers.b_sizes[self.b])
        self.a_links = self.b_links = np.zeros(0, "i8")
        if len(self.a):
            starts = self.a_offsets[:-1][np.diff(self.a_offsets) > 0]
            self.a_links, self.b_links = merge(a_ends, b_ends, starts)
        closing = a_ends[self.a_links] == b_ends[self.b_links]
        # How many tokens lie before the end of each group.
        self.a_cuts = np.sort(self.a_links[closing]) + 1
        self.b_cuts = np.sort(self.b_links[closing]) + 1
        self.groups = np.searchsorted(self.a_cuts, self.a_offsets, side="right")  # before each text

    def group_lists(self) -> pa.Array:
        """For each text its groups, as structs of two lists of ids."""
        lists = [pa.ListArray.from_arrays(pa.array(np.append(0, cuts), pa.int32()), pa.array(ids, pa.int32()))
                 for cuts, ids in ((self.a_cuts, self.a), (self.b_cuts, self.b))]
        return pa.ListArray.from_arrays(pa.array(self.groups, pa.int32()), pa.StructArray.from_arrays(lists, ["a", "b"]))

    def group_digests(self) -> Iterator[str]:
        """SHA-256 of each text's groups, written ``a1,a2|b1;a3|b2,b3``; empty without tokens."""
        names, size = _written(self.ids), self.ids
        a, b = self.a.copy(), self.b.copy()
        a[self.a_cuts - 1] += size
        b[self.b_cuts - 1] += 2 * size
        # Groups alternate: the A tokens of one, then its B tokens.
        places = np.arange(len(a)) + np.append(0, self.b_cuts)[np.searchsorted(self.a_cuts, np.arange(len(a)), side="right")]
        row, free = np.empty(len(a) + len(b), "i8"), np.ones(len(a) + len(b), bool)
        row[places], free[places] = a, False
        row[free] = b
        bounds = self.a_offsets + self.b_offsets
        for start, stop in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            written = b"".join([names[i] for i in row[start:stop].tolist()])
            yield hashlib.sha256(written[:-1]).hexdigest() if written else ""

    def pair_counts(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Linked ids of each text: where a text's begin, ``b << 32 | a``, and how many links hold them."""
        if not len(self.a):
            return np.zeros_like(self.a_offsets), self.a, self.a
        size = self.a.max() + 1, self.b.max() + 1
        text = np.searchsorted(self.a_offsets, self.a_links, side="right") - 1
        keys, times = np.unique((text * size[1] + self.b[self.b_links]) * size[0] + self.a[self.a_links], return_counts=True)
        rest, a = np.divmod(keys, size[0])
        text, b = np.divmod(rest, size[1])
        return np.searchsorted(text, np.arange(len(self.a_offsets))), b << 32 | a, times


@lru_cache(maxsize=1)
def _tokenizers(spec: str, model: bytes) -> Tokenizers:
    """One pair of tokenizers for each Python process."""
    return Tokenizers(spec, model)


def _blocks(batches: Iterator[pa.RecordBatch], text: str) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Slices of the batches that hold at most ``BLOCK`` bytes of text, or one row."""
    for batch in batches:
        texts, start, size = list(utf8(batch.column(text))), 0, 0
        for i, t in enumerate(texts):
            if i > start and size + len(t) > BLOCK:
                yield batch.slice(start, i - start), texts[start:i]
                start, size = i, 0
            size += len(t)
        if texts:
            yield batch.slice(start), texts[start:]


def _fields(df: DataFrame, without: list[str]) -> tuple[list[str], str]:
    kept = [f for f in df.schema.fields if f.name not in without]
    return [f.name for f in kept], "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in kept)


def align_texts(docs: DataFrame, byte_file: str, piece_file: str, text: str = "text") -> DataFrame:
    """Add ``groups``: the ids of both tokenizers, cut where both end a token.

    ``byte_file`` is a byte-level tokenizer (A), ``piece_file`` a
    sentencepiece model (B); A encodes the text with a space before it, as B
    puts one there. Texts that are null or empty, or that a tokenizer doesn't
    give back byte by byte, have no groups. Other columns pass through, and a
    column named ``groups`` is replaced.
    """
    spec, model = Path(byte_file).read_text(), Path(piece_file).read_bytes()
    names, kept = _fields(docs, ["groups"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in _blocks(batches, text):
            groups = Aligned(_tokenizers(spec, model), texts).group_lists()
            yield pa.RecordBatch.from_arrays([*batch.columns, groups], [*names, "groups"])

    return docs.select([F.col(f"`{n}`") for n in names]).mapInArrow(
        run, kept + "groups array<struct<a: array<int>, b: array<int>>>")


SUMMARY = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
SCORES = "n_best long, count_sum long"


def link_counts(described: DataFrame) -> DataFrame:
    """How many links hold each pair of ids, over all texts: (block, pair, links, best).

    One row for each block that has the pair, so that even the most common
    pair has few rows. ``best`` tells whether no other A id is linked more
    often with the pair's B id.
    """
    in_block = (described.select("block", F.explode(F.arrays_zip("pairs", "times")).alias("at"))
                .groupBy("block", F.col("at.pairs").alias("pair")).agg(F.sum("at.times").alias("links")))
    in_block = stored(in_block, "pairs")
    of_b = Window.partitionBy(F.shiftright("pair", 32))  # at most as many rows as A has ids
    total = in_block.groupBy("pair").agg(F.sum("links").alias("links")).withColumn(
        "best", F.col("links") == F.max("links").over(of_b))
    return in_block.select("block", "pair").join(total, "pair")


def summarize_alignment(docs: DataFrame, byte_file: str, piece_file: str, text: str = "text") -> DataFrame:
    """Align every text and score its links by how common they are in all texts.

    Adds the numbers of A tokens, B tokens, groups and links; ``n_best``, the
    links whose A id is the one most often linked with their B id, ties
    included; ``count_sum``, over the text's links, of how many links hold the
    same ids; and a digest of the groups. Texts without groups have zeros and
    an empty digest. The text column is left out; others pass through, but
    those named like a new one are replaced.

    Texts are described in blocks. Counts of pairs are summed over all
    blocks and come back to each block, which looks up its texts' pairs.
    """
    spec, model = Path(byte_file).read_text(), Path(piece_file).read_bytes()
    added = [f.split(" ")[0] for f in f"{SUMMARY}, {SCORES}, block, pairs, times".split(", ")]
    names, kept = _fields(docs, [text, *added])

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        for k, (batch, texts) in enumerate(_blocks(batches, "_of")):
            block = Aligned(_tokenizers(spec, model), texts)
            starts, pairs, times = block.pair_counts()
            links = np.bincount(np.searchsorted(block.a_offsets, block.a_links, side="right") - 1, minlength=len(texts))
            columns = [pa.array(v, pa.int64()) for v in (
                np.diff(block.a_offsets), np.diff(block.b_offsets), np.diff(block.groups), links)]
            columns += [pa.array(block.group_digests(), pa.string()), pa.array([first + k] * len(texts), pa.int64())]
            columns += [pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(v, pa.int64())) for v in (pairs, times)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], *columns],
                [*names, "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "block", "pairs", "times"])

    described = stored(docs.select([F.col(f"`{n}`") for n in names] + [F.col(f"`{text}`").alias("_of")]).mapInArrow(
        describe, f"{kept}{SUMMARY}, block long, pairs array<long>, times array<long>"), "aligned")

    def score(rows: pa.Table, counts: pa.Table) -> pa.Table:
        """Sums over each text's pairs, by the counts of its block."""
        counts = counts.sort_by("pair")
        pair, links, best = (counts[c].to_numpy() for c in ("pair", "links", "best"))
        pairs, times = (rows[c].combine_chunks() for c in ("pairs", "times"))
        at = np.searchsorted(pair, pairs.flatten().to_numpy())
        ends = np.cumsum(np.append(0, pairs.value_lengths().to_numpy()))
        for name, value in (("n_best", best.astype("i8")), ("count_sum", links)):
            sums = np.cumsum(np.append(0, times.flatten().to_numpy() * value[at]))
            rows = rows.append_column(name, pa.array(np.diff(sums[ends]), pa.int64()))
        return rows.drop_columns(["block", "pairs", "times"])

    return described.groupBy("block").cogroup(link_counts(described).groupBy("block")).applyInArrow(
        score, f"{kept}{SUMMARY}, {SCORES}")


def document_alignment(spark: SparkSession, root: str, byte_file: str | None = None, piece_file: str | None = None) -> DataFrame:
    """How two tokenizers agree on every document."""
    byte_file = byte_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    piece_file = piece_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return summarize_alignment(documents(spark, root).select("doc_id", "text"), byte_file, piece_file).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
