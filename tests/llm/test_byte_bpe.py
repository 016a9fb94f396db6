"""Byte-level encoding by ranks against the tiktoken library, on texts made up for the test."""

import hashlib
import os
import random

import pytest
import tiktoken

from threadlens.llm import byte_bpe

RANK_FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
PARTS = [" ", "  ", "\n", "\t", "\x1c", "\x85", "\xa0", " ", "　", "​", "\x00", "'s", "'", "'ll", "é", "中", "½", "٣", "😀",
         "́", "-", "!!", "the", "ing", "﻿", "<|endoftext|>", "\U000e0fff", "\U0001e6e0", "Ᲊ"]


@pytest.fixture(scope="module")
def library():
    ranks = byte_bpe.read_ranks(open(RANK_FILE, "rb").read())
    return tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_random_texts_encode_as_the_library_does(library):
    rng = random.Random(5)
    codec = byte_bpe.ByteCodec(open(RANK_FILE, "rb").read(), byte_bpe.newer_characters(), cached=1000)
    for _ in range(20_000):
        text = "".join(rng.choice(PARTS) if rng.random() < .7 else chr(rng.choice((rng.randrange(0x3000), rng.randrange(0xE000, 0x110000))))
                       for _ in range(rng.randrange(12)))
        ids = codec.encode(text.encode())
        assert ids.tolist() == library.encode_ordinary(text), ascii(text)
        assert codec.decode(ids) == text.encode()


def test_perfect_hash_gives_each_string_its_own_place():
    strings = [b"%d" % i for i in range(5000)]
    place = byte_bpe.PerfectHash(strings)
    assert sorted(map(place, strings)) == list(range(5000))
    assert place(b"other") in range(5000)
    with pytest.raises(ValueError):
        byte_bpe.PerfectHash([b"twice", b"twice"])


def test_documents_with_odd_texts(spark, library):
    texts = [None, "", " \n", "a" * 30_000, "ß中 " * 9000, "one two", "one two"]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, ids int").repartition(3)
    expected = {i: library.encode_ordinary(t or "") for i, t in enumerate(texts)}
    found = byte_bpe.decode_bytes(byte_bpe.encode_bytes(docs, RANK_FILE), RANK_FILE).collect()
    assert {r.doc_id: r.ids for r in found} == expected
    assert {r.doc_id: bytes(r.decoded) for r in found} == {i: (t or "").encode() for i, t in enumerate(texts)}
    digests = {r.doc_id: r for r in byte_bpe.digest_bytes(docs, RANK_FILE).collect()}
    for i, ids in expected.items():
        packed = b"".join(n.to_bytes(4, "little") for n in ids)
        assert (digests[i].n_tokens, digests[i].ids_sha256) == (len(ids), hashlib.sha256(packed).hexdigest())
        assert digests[i].decoded_sha256 == hashlib.sha256((texts[i] or "").encode()).hexdigest()
    assert byte_bpe.digest_bytes(docs.limit(0), RANK_FILE).isEmpty()
