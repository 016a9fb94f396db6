"""Byte-level byte-pair encoding by ranks, and decoding.

Most pre-tokens of a corpus are entries of the vocabulary themselves. One
probe of a minimal perfect hash finds these. Only the others are merged, on a
linked list of their bytes, with a heap that gives the pair of lowest rank.
"""

from __future__ import annotations

import hashlib
import os
import re
from base64 import b64decode
from functools import lru_cache
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
import xxhash
from pyspark.sql import DataFrame, SparkSession

from threadlens.llm.bpe import OffsetTable
from threadlens.llm.text import add_columns, documents, utf8

# How texts are split before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CACHED = 500_000  # words whose ids a process keeps at most
UNASSIGNED = "\U000e0fff"  # neither letter, number nor space in any version of Unicode

# A word with the space before it, or the white space between words. The
# pattern above never matches across these borders, so words stand alone.
# White space is that of Unicode; the regular expressions of Python's own
# library would add four control characters.
_SPACES = "".join(map(chr, (*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)))
WORD = re.compile(f" ?[^{_SPACES}]+|[{_SPACES}]+(?![^{_SPACES}])|[{_SPACES}]+")


class PerfectHash:
    """The place of each of ``n`` different strings in ``range(n)``, without gaps.

    Strings fall into buckets. The largest come first, and each gets the
    first shift that sends its strings to free places; a string alone in its
    bucket takes any free place. What isn't one of the strings gets a place
    too, so the caller compares it with what lies there.
    """

    def __init__(self, strings: list[bytes]):
        self.size = n = len(strings)
        buckets: list[list[int]] = [[] for _ in range(n // 2 + 1)]
        for h in map(xxhash.xxh3_64_intdigest, strings):
            buckets[h % len(buckets)].append(h)
        self.shifts = [0] * len(buckets)
        taken = bytearray(n)
        for b in sorted(range(len(buckets)), key=lambda b: -len(buckets[b])):
            if len(buckets[b]) < 2:
                break
            shift = 0
            while True:
                places = {((h >> 32) + shift * (h & 0xFFFFFFFF | 1)) % n for h in buckets[b]}
                if len(places) == len(buckets[b]) and not any(map(taken.__getitem__, places)):
                    break
                shift += 1
                if shift > 100 * n:
                    raise ValueError("strings repeat, or their hashes do")
            self.shifts[b] = shift
            for p in places:
                taken[p] = 1
        free = (p for p in range(n) if not taken[p])
        for b, held in enumerate(buckets):
            if len(held) == 1:
                self.shifts[b] = -1 - next(free)

    def __call__(self, string: bytes) -> int:
        h = xxhash.xxh3_64_intdigest(string)
        shift = self.shifts[h % len(self.shifts)]
        return -1 - shift if shift < 0 else ((h >> 32) + shift * (h & 0xFFFFFFFF | 1)) % self.size


def read_ranks(spec: bytes) -> dict[bytes, int]:
    """Entries and their ranks, from lines of base64 and a number."""
    return {b64decode(entry): int(rank) for entry, rank in map(bytes.split, spec.splitlines()) if entry}


@lru_cache(maxsize=1)
def newer_characters() -> str:
    """Letters and numbers that the splitter of this module knows and the tiktoken library doesn't.

    The two may follow different versions of Unicode.
    """
    known = regex.findall(r"[\p{L}\p{N}]", "".join(map(chr, (*range(0xD800), *range(0xE000, 0x110000)))))
    library = tiktoken.Encoding("classes", pat_str=r"[\p{L}\p{N}]", mergeable_ranks={bytes([b]): b for b in range(256)},
                                special_tokens={})
    return "".join(sorted(set(known).difference(bytes(library.encode_ordinary("".join(known))).decode())))


class ByteCodec:
    """Encodes and decodes by a rank file."""

    def __init__(self, spec: bytes, newer: str = "", cached: int = CACHED):
        ranks = read_ranks(spec)
        self.place = PerfectHash(list(ranks))
        self.entries: list[bytes] = [b""] * len(ranks)
        self.ranks = [0] * len(ranks)
        for entry, rank in ranks.items():
            p = self.place(entry)
            self.entries[p], self.ranks[p] = entry, rank
        by_rank = [b""] * (max(self.ranks) + 1)
        for entry, rank in ranks.items():
            by_rank[rank] = entry
        self.table = OffsetTable(by_rank)
        self.bytes = [ranks[bytes([b])] for b in range(256)]
        # What two neighbours merge into, for every way to cut an entry in two.
        self.pairs = {left << 32 | right: rank for entry, rank in ranks.items() for cut in range(1, len(entry))
                      if (left := ranks.get(entry[:cut])) is not None and (right := ranks.get(entry[cut:])) is not None}
        self.pattern = regex.compile(PATTERN)
        self.newer = dict.fromkeys(map(ord, newer), UNASSIGNED)
        self.cached, self.words = cached, {}

    def rank(self, piece: bytes) -> int | None:
        """The rank of an entry; None if there is no such entry."""
        p = self.place(piece)
        return self.ranks[p] if self.entries[p] == piece else None

    def merge(self, piece: bytes) -> list[int]:
        """Ids of a pre-token that is no entry: lowest rank first, of equal ones the leftmost."""
        size, merged = len(piece), self.pairs.get
        ids = [self.bytes[b] for b in piece]  # the part that begins here; -1 if none does
        after = list(range(1, size + 1))  # where the part that begins here ends
        before = list(range(-1, size))  # where the part that ends here begins
        heap = [r * size + i for i in range(size - 1) if (r := merged(ids[i] << 32 | ids[i + 1])) is not None]
        heapify(heap)
        while heap:
            r, i = divmod(heappop(heap), size)
            middle = after[i]
            # The heap keeps pairs whose parts have merged with others since.
            if ids[i] < 0 or middle == size or merged(ids[i] << 32 | ids[middle]) != r:
                continue
            end = after[i] = after[middle]
            ids[i], ids[middle] = r, -1
            if end < size:
                before[end] = i
                if (new := merged(r << 32 | ids[end])) is not None:
                    heappush(heap, new * size + i)
            if i and (new := merged(ids[before[i]] << 32 | r)) is not None:
                heappush(heap, new * size + before[i])
        return [part for part in ids if part >= 0]

    def _word(self, word: str) -> bytes:
        ids, at = [], 0
        # Characters that the library doesn't know yet split as unassigned ones.
        for shown in self.pattern.findall(word if word.isascii() else word.translate(self.newer)):
            piece = word[at:at + len(shown)].encode()
            at += len(shown)
            whole = self.rank(piece)
            ids += self.merge(piece) if whole is None else [whole]
        return np.array(ids, "<u4").tobytes()

    def encode(self, text: bytes) -> np.ndarray:
        """Ids of a text."""
        words = WORD.findall(text.decode())
        if len(self.words) > self.cached:
            self.words = {}
        known = self.words
        for word in set(words).difference(known):
            known[word] = self._word(word)
        return np.frombuffer(b"".join(map(known.__getitem__, words)), "<u4")

    def decode(self, ids: np.ndarray) -> bytes:
        return self.table.join(ids)


@lru_cache(maxsize=1)
def _codec(spec: bytes, newer: str) -> ByteCodec:
    """One codec for each Python process, so that tasks share the words it knows."""
    return ByteCodec(spec, newer)


def encode_bytes(docs: DataFrame, rank_file: str, text: str = "text") -> DataFrame:
    """Add ``ids``, the token ids of every text, as an array.

    Null and empty texts have no ids, and strings of special tokens are plain
    text. Each row stands alone, so repeats are alike; other columns pass
    through, and a column named ``ids`` is replaced.
    """
    spec, newer = Path(rank_file).read_bytes(), newer_characters()
    return add_columns(docs, "ids array<int>", lambda batch: [pa.array(
        [_codec(spec, newer).encode(t).astype("i4") for t in utf8(batch.column(text))], pa.list_(pa.int32()))])


def decode_bytes(encoded: DataFrame, rank_file: str, ids: str = "ids") -> DataFrame:
    """Add ``decoded``, the bytes that the array ``ids`` stands for; null gives none.

    They are binary, as ids that were cut or put together anew need not be UTF-8.
    """
    spec, newer = Path(rank_file).read_bytes(), newer_characters()
    return add_columns(encoded, "decoded binary", lambda batch: [pa.array(
        [_codec(spec, newer).decode(np.array(row.as_py() or [], "i8")) for row in batch.column(ids)], pa.binary())])


def digest_bytes(docs: DataFrame, rank_file: str, text: str = "text") -> DataFrame:
    """Add the number of ids and the SHA-256 of the ids and of the decoded bytes.

    The same encoding and decoding as ``encode_bytes`` and ``decode_bytes``, in
    one pass that ships no ids. Ids count as little-endian 32-bit numbers.
    """
    spec, newer = Path(rank_file).read_bytes(), newer_characters()

    def columns(batch: pa.RecordBatch) -> list[pa.Array]:
        codec, rows = _codec(spec, newer), []
        for t in utf8(batch.column(text)):
            ids = codec.encode(t)
            rows.append((len(ids), hashlib.sha256(ids.tobytes()).hexdigest(), hashlib.sha256(codec.decode(ids)).hexdigest()))
        return [pa.array([r[k] for r in rows], kind) for k, kind in enumerate((pa.int64(), pa.string(), pa.string()))]

    return add_columns(docs, "n_tokens long, ids_sha256 string, decoded_sha256 string", columns)


def document_byte_digests(spark: SparkSession, root: str, rank_file: str | None = None) -> DataFrame:
    """Round trip of every document through the byte-level encoder and decoder, as digests."""
    rank_file = rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return digest_bytes(documents(spark, root).select("doc_id", "text"), rank_file).select(
        "doc_id", "n_tokens", "ids_sha256", "decoded_sha256")
