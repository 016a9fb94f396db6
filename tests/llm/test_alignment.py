"""Alignment of two tokenizers against a plain pairwise version, on texts made up for the test."""

import hashlib
import os
import random
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from threadlens.llm import alignment

TOKENIZERS = os.environ["TOKENIZER_DIR"]
BYTE_FILE = os.path.join(TOKENIZERS, "byte_bpe_50k.json")
PIECE_FILE = os.path.join(TOKENIZERS, "piece_bpe_32k.model")

rng = random.Random(11)
WORDS = ["".join(rng.choice("abcdehinorstéß中ж") for _ in range(rng.randint(1, 9))) for _ in range(200)]
TEXTS = [None, "", " ", "a", "  two  spaces\n", "tabs\tand\r\nlines", "<|endoftext|> and </s> <s> <unk> <0x41>", "▁", "\x00 nul",
         "日本語のテキスト 😀😀", "é ﬁ ½ ﻿", "a" * 5000, "long " + " ".join(rng.choices(WORDS, k=6000)),
         *[" ".join(rng.choices(WORDS, k=n)) for n in (1, 5, 40, 300)]]
TEXTS += [TEXTS[-1], TEXTS[-1]]


def _tokens(text):
    """Ids and byte ranges by both tokenizers, or None if their bytes aren't those of the text."""
    a_library, b_library = Tokenizer.from_file(BYTE_FILE), SentencePieceProcessor(model_file=PIECE_FILE)
    a_library.encode_special_tokens = True
    alphabet = alignment.byte_level_alphabet()
    a = [(i, bytes(alphabet[c] for c in a_library.id_to_token(i)))
         for i in a_library.encode(" " + text, add_special_tokens=False).ids]
    b = [(i, bytes([int(b_library.id_to_piece(i)[3:5], 16)]) if b_library.is_byte(i)
          else b_library.id_to_piece(i).replace("▁", " ").encode()) for i in b_library.encode(text)]
    if not text or any(b"".join(t for _, t in x) != b" " + text.encode() for x in (a, b)):
        return None
    ranges = []
    for tokens in (a, b):
        at, out = 0, []
        for i, t in tokens:
            out.append((i, at, at + len(t)))
            at += len(t)
        ranges.append(out)
    return ranges


def _plain(text):
    """Groups and linked id pairs of one text."""
    if (ranges := _tokens(text or "")) is None:
        return [], []
    a, b = ranges
    common = sorted({end for *_, end in a} & {end for *_, end in b})
    groups, start = [], 0
    for end in common:
        groups.append(tuple([i for i, s, e in side if start <= s and e <= end] for side in (a, b)) if len(common) < 500 else None)
        start = end
    links, first = [], 0
    for i, s, e in a:
        while b[first][2] <= s:
            first += 1
        k = first
        while k < len(b) and b[k][1] < e:
            links.append((i, b[k][0]))
            k += 1
    return groups, links


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "x", 1) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, block string, groups int").repartition(3)


def test_groups_are_cut_at_common_ends(docs):
    found = {r.doc_id: r.groups for r in alignment.align_texts(docs, BYTE_FILE, PIECE_FILE).collect()}
    for i, text in enumerate(TEXTS):
        for got, expected in zip(found[i], groups := _plain(text)[0], strict=True):
            assert expected is None or (got.a, got.b) == expected, i
        assert bool(groups) == (_tokens(text or "") is not None)


def test_links_are_scored_by_their_counts_in_all_texts(docs):
    plain = {i: _plain(text) for i, text in enumerate(TEXTS)}
    counts = Counter(link for _, links in plain.values() for link in links)
    best = Counter()
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    groups = {r.doc_id: r.groups for r in alignment.align_texts(docs, BYTE_FILE, PIECE_FILE).collect()}
    rows = alignment.summarize_alignment(docs, BYTE_FILE, PIECE_FILE).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(TEXTS)))
    for r in rows:
        links = plain[r.doc_id][1]
        assert (r.n_links, r.n_best, r.count_sum) == (
            len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links)), r.doc_id
        written = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups[r.doc_id])
        assert r.groups_sha256 == (hashlib.sha256(written.encode()).hexdigest() if written else "")
        assert (r.n_groups, r.n_a, r.n_b) == (len(groups[r.doc_id]), *(sum(len(g[k]) for g in groups[r.doc_id]) for k in (0, 1)))


def test_empty_tables_and_texts_without_tokens(docs):
    assert alignment.summarize_alignment(docs.limit(0), BYTE_FILE, PIECE_FILE).isEmpty()
    bare = alignment.summarize_alignment(docs.where("text IS NULL OR text = ''"), BYTE_FILE, PIECE_FILE).collect()
    assert [(r.n_a, r.n_links, r.count_sum, r.groups_sha256) for r in bare] == [(0, 0, 0, "")] * 2
