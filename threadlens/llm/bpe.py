"""Byte-pair encoding by backtracking over longest matches, and decoding.

Merging pairs rule by rule costs time for every merge. Here an Aho-Corasick
automaton finds the longest vocabulary entry at each position in one pass,
and a table of compatible neighbours tells whether two entries can stand
side by side in the merged result. Where they can't, the encoder tries a
shorter entry or steps back. The outcome is the one that merging gives.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from pathlib import Path
from struct import pack
from unicodedata import normalize

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from threadlens.llm.text import add_columns, documents, utf8

CACHED = 500_000  # words whose ids a process keeps at most
LAST = "\uffff"  # stands for the end of a word inside the automaton
STABLE = "\u0250"  # below this, letters and their cases are the same in all versions of Unicode

# The vocabulary writes each byte as one printable character: itself where it
# is one, else the next free character from 256 on.
_PRINTED = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTE_SIGNS = {b: 256 + n for n, b in enumerate(b for b in range(256) if b not in _PRINTED)}


class Merges:
    """The vocabulary of a merge table: longest matches and neighbours."""

    def __init__(self, vocab: dict[str, int], merges: list[list[str]], suffix: str):
        self.suffix = suffix
        self.rank: dict[int, int] = {}  # of the merge that makes an entry
        self.halves: dict[int, tuple[int, int]] = {}
        self.pairs: dict[tuple[int, int], int] = {}
        for rank, (left, right) in enumerate(merges):
            pair, made = (vocab[left], vocab[right]), vocab[left + right]
            self.pairs[pair] = rank
            if made not in self.halves:
                self.halves[made], self.rank[made] = pair, rank
        units = {id_: self._units(token) for token, id_ in vocab.items()}
        # Some entries never come out of merging, as earlier merges split them.
        for id_ in sorted(self.halves, key=self.rank.__getitem__):
            left, right = self.halves[id_]
            if left not in units or right not in units or not self._border(left, right, self.rank[id_]):
                del units[id_]
        ids = {u: id_ for id_, u in units.items()}
        self.length = {id_: len(u) for id_, u in units.items()}
        self.shorter: dict[int, int | None] = {}  # the next shorter entry that begins alike
        self.automaton = ahocorasick.Automaton()
        for id_, word in units.items():
            starts = (ids.get(word[:n]) for n in range(len(word) - 1, 0, -1))
            self.shorter[id_] = next((s for s in starts if s is not None), None)
            self.automaton.add_word(word, (len(word), id_))
        self.automaton.make_automaton()
        self.known: dict[tuple[int, int], bool] = {}

    def _units(self, token: str) -> str:
        return token[:-len(self.suffix)] + LAST if self.suffix and token.endswith(self.suffix) else token

    def compatible(self, left: int, right: int) -> bool:
        """Whether merging leaves a border between these two entries."""
        if (result := self.known.get((left, right))) is None:
            result = self.known[left, right] = self._border(left, right, len(self.pairs))
        return result

    def _border(self, left: int, right: int, before: int) -> bool:
        """Whether no merge earlier than ``before`` joins the two across their border.

        Undoes the merges on both sides from the latest to the earliest. If
        the parts that then touch could have merged earlier, they would have.
        """
        while self.pairs.get((left, right), before) >= before:
            a, b = self.rank.get(left, -1), self.rank.get(right, -1)
            if a < 0 and b < 0:
                return True
            if a > b:
                before, left = a, self.halves[left][1]
            else:  # of equal merges the one further left comes first
                before, right = b + 1, self.halves[right][0]
        return False

    def encode(self, word: str) -> list[int]:
        """Ids of one pre-token, given in the characters of the vocabulary."""
        text = word + LAST if self.suffix else word
        size = len(text)
        longest: list[int | None] = [None] * (size + 1)
        for end, (length, id_) in self.automaton.iter(text):
            longest[end - length + 1] = id_
        out: list[int] = []
        known, length, shorter = self.known, self.length, self.shorter
        dead, at, token = set(), 0, longest[0]
        while at < size:
            while token is not None:
                end = at + length[token]
                if end not in dead and (end == size or longest[end] is not None):
                    if not out or ((fits := known.get((out[-1], token))) is None and self.compatible(out[-1], token)) or fits:
                        break
                token = shorter[token]
            if token is not None:
                out.append(token)
                at, token = end, longest[end]
            else:
                if not out:
                    raise ValueError(f"no encoding for {word!r}")
                dead.add(at)
                token = out.pop()
                at -= self.length[token]
        return out


class OffsetTable:
    """Strings by id in one buffer, cut out for many ids at once."""

    def __init__(self, strings: list[bytes]):
        self.buffer = np.frombuffer(b"".join(strings), np.uint8)
        self.offsets = np.concatenate([[0], np.cumsum([len(s) for s in strings])])

    def join(self, ids: np.ndarray) -> bytes:
        starts, lengths = self.offsets[ids], self.offsets[ids + 1] - self.offsets[ids]
        shift = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
        return self.buffer[shift + np.arange(len(shift))].tobytes()


class Codec:
    """Encodes and decodes as the tokenizer file says."""

    def __init__(self, spec: str, cached: int = CACHED):
        self.tokenizer = Tokenizer.from_str(spec)  # normalises and splits rare characters by its own tables
        model, added = json.loads(spec)["model"], json.loads(spec)["added_tokens"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.merges = Merges(model["vocab"], merges, model.get("end_of_word_suffix") or "")
        self.pattern = regex.compile(json.loads(spec)["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.special = {t["content"]: t["id"] for t in added}
        self.cut = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")")
        self.hint = os.path.commonprefix(list(self.special)) or " "  # words without it hold no special token
        names = {i: t for t, i in (model["vocab"] | self.special).items()}
        size = max(names) + 1
        # Without a decoder of its own, the tokenizer's text is its entries joined by spaces.
        self.names = OffsetTable([names.get(i, "").encode() + b" " for i in range(size)])
        self.numbers = OffsetTable([b"%d " % i for i in range(size)])
        self.cached = cached
        self.words: dict[bytes, bytes] = {}
        self.pieces: dict[str, bytes] = {}

    def _word(self, word: bytes) -> bytes:
        ids = b""
        for part in self.cut.split(text) if self.hint in (text := word.decode()) else (text,):
            if part in self.special:
                ids += pack("<I", self.special[part])
            elif part:
                for piece in self._split(part):
                    if (known := self.pieces.get(piece)) is None:
                        found = self.merges.encode(piece.encode().decode("latin-1").translate(BYTE_SIGNS))
                        known = self.pieces[piece] = pack(f"<{len(found)}I", *found)
                    ids += known
        return ids

    def _split(self, word: str) -> list[str]:
        """Pre-tokens of a word, normalised."""
        if word.isascii() or max(word) < STABLE:
            return self.pattern.findall(normalize("NFC", word).lower())
        normal = self.tokenizer.normalizer.normalize_str(word)
        return [normal[a:b] for _, (a, b) in self.tokenizer.pre_tokenizer.pre_tokenize_str(normal)]

    def encode(self, text: bytes) -> np.ndarray:
        """Ids of a text. White space never takes part in an entry, so words stand alone."""
        words = text.split()
        if len(self.words) > self.cached:
            self.words, self.pieces = {}, {}
        known = self.words
        for word in set(words).difference(known):
            known[word] = self._word(word)
        return np.frombuffer(b"".join(map(known.__getitem__, words)), "<u4")

    def decode(self, ids: np.ndarray) -> bytes:
        return self.names.join(ids)[:-1]

    def decimal(self, ids: np.ndarray) -> bytes:
        return self.numbers.join(ids)[:-1]


def _digests(codec: Codec, texts: Iterable[bytes]) -> Iterator[tuple[int, str, str]]:
    for text in texts:
        ids = codec.encode(text)
        yield (len(ids), hashlib.sha256(codec.decimal(ids)).hexdigest(), hashlib.sha256(codec.decode(ids)).hexdigest())


@lru_cache(maxsize=1)
def _codec(spec: str) -> Codec:
    """One codec for each Python process, so that tasks share the words it knows."""
    return Codec(spec)


def encode(docs: DataFrame, tokenizer_file: str, text: str = "text") -> DataFrame:
    """Add ``ids``, the token ids of every text, as an array.

    Null and empty texts have no ids. Strings of special tokens inside a
    text become those tokens. Each row stands alone, so repeats are alike;
    other columns pass through, and a column named ``ids`` is replaced.
    """
    spec = Path(tokenizer_file).read_text()
    return add_columns(docs, "ids array<int>", lambda batch: [pa.array(
        [_codec(spec).encode(t).astype("i4") for t in utf8(batch.column(text))], pa.list_(pa.int32()))])


def decode(encoded: DataFrame, tokenizer_file: str, ids: str = "ids") -> DataFrame:
    """Add ``decoded``, the text that the array ``ids`` stands for; null is empty."""
    spec = Path(tokenizer_file).read_text()
    return add_columns(encoded, "decoded string", lambda batch: [pa.array(
        [_codec(spec).decode(np.array(row.as_py() or [], "i8")).decode() for row in batch.column(ids)], pa.string())])


def digest(docs: DataFrame, tokenizer_file: str, text: str = "text") -> DataFrame:
    """Add the number of ids and the SHA-256 of the ids and of the decoded text.

    The same encoding and decoding as ``encode`` and ``decode``, in one pass
    that ships no ids.
    """
    spec = Path(tokenizer_file).read_text()

    def columns(batch: pa.RecordBatch) -> list[pa.Array]:
        rows = list(_digests(_codec(spec), utf8(batch.column(text))))
        return [pa.array([r[k] for r in rows], kind) for k, kind in enumerate((pa.int64(), pa.string(), pa.string()))]

    return add_columns(docs, "n_tokens long, ids_sha256 string, decoded_sha256 string", columns)


def document_token_digests(spark: SparkSession, root: str, tokenizer_file: str | None = None) -> DataFrame:
    """Round trip of every document through the encoder and decoder, as digests."""
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return digest(documents(spark, root).select("doc_id", "text"), tokenizer_file).select(
        "doc_id", "n_tokens", "ids_sha256", "decoded_sha256")
