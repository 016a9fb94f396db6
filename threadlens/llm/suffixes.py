"""Remove text that occurs elsewhere, found by sorting suffixes.

Suffixes are sorted by a difference cover: of every three positions two are
sampled, their triples are sorted and named, the names form a shorter text
that is sorted the same way, and the remaining suffixes are merged in. After
that, equal passages are neighbours. The work is dealt out over the cluster
by minimisers (see ``repeats``), so that passages which may be equal meet in
one bucket and no part of the corpus is sorted against all of it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from threadlens.llm.repeats import BYTE_VALUES, Windows, covered, repeated_runs
from threadlens.llm.text import add_columns, documents, utf8

LENGTH = 200
GRAM = 80  # bytes of a minimiser: long enough that only passages share one


def _names(keys: np.ndarray) -> tuple[np.ndarray, int]:
    """Rank of each key from 1 on, the same for equal keys, and how many differ."""
    order = np.argsort(keys)
    sorted_keys = keys[order]
    names = np.empty(len(keys), np.int64)
    names[order] = 1 + np.concatenate([[0], np.cumsum(sorted_keys[1:] != sorted_keys[:-1])])[:len(keys)]
    return names, int(names.max(initial=0))


def suffix_ranks(symbols: np.ndarray, first_names: np.ndarray | None = None) -> np.ndarray:
    """The place of each suffix in the order of all, from 0 on.

    ``symbols`` are whole numbers from 1 on; a text ends before any symbol.
    ``first_names`` may rank all positions by some symbols, three at least.
    """
    n = len(symbols)
    if n < 3:
        return np.argsort(sorted(range(n), key=lambda i: symbols[i:].tolist()))
    s = np.concatenate([symbols, np.zeros(3, np.int64)])
    ones, twos, zeros = np.arange(1, n, 3), np.arange(2, n, 3), np.arange(0, n, 3)
    sample = np.concatenate([ones, twos])
    wide = np.int64(max(n, int(s.max())) + 2)
    if first_names is None:
        pairs, _ = _names(s[sample] * wide + s[sample + 1])
        names, different = _names(pairs * wide + s[sample + 2])
    else:
        names, different = _names(first_names[sample])
    if different < len(sample):
        # The 1 between the halves keeps suffixes of the first from running into the second.
        names = np.delete(suffix_ranks(np.concatenate([names[:len(ones)] + 1, [1], names[len(ones):] + 1])), len(ones))
        names = _names(names)[0]
    rank = np.zeros(n + 3, np.int64)
    rank[sample] = names

    # Merge the remaining suffixes in. One of them compares with a sampled
    # one by its first symbol, or its first two, and the sampled suffix after.
    after, _ = _names(np.concatenate([s[zeros + 1] * wide + rank[zeros + 2], s[twos + 1] * wide + rank[twos + 2]]))
    by_one = s[zeros] * wide + rank[zeros + 1]
    below = (np.searchsorted(np.sort(s[ones] * wide + rank[ones + 1]), by_one)
             + np.searchsorted(np.sort(s[twos] * wide + after[len(zeros):]), s[zeros] * wide + after[:len(zeros)]))
    result = np.empty(n, np.int64)
    order = np.argsort(by_one)
    result[zeros[order]] = below[order] + np.arange(len(zeros))
    result[sample] = names - 1 + np.searchsorted(below[order], names - 1, side="right")
    return result


def repeated_strings(length: int):
    """Sort the suffixes of some packed runs and compare each with its neighbour."""
    def repeated(strings: list[bytes]) -> list[np.ndarray]:
        if not strings:
            return []
        text = np.frombuffer(b"".join([*strings, bytes(8)]), np.uint8)
        n = len(text) - 8
        eight = np.zeros(n, np.uint64)  # the first names: eight bytes at a time
        for k in range(8):
            eight = (eight << np.uint64(8)) | text[k:k + n]
        rank = suffix_ranks(text[:n].astype(np.int64) + 1, eight)
        sizes = np.array([len(s) for s in strings])
        counts = sizes - length + 1
        begins = np.cumsum(sizes) - sizes
        own = np.repeat(begins - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
        order = np.argsort(rank[own])
        left, right = own[order[:-1]], own[order[1:]]
        same = np.arange(len(left))
        for at in [*range(length - 8, 0, -8), 0]:  # unequal neighbours mostly differ at the end
            same = same[eight[left[same] + at] == eight[right[same] + at]]
        flags = np.zeros(len(own), bool)
        flags[order[same]] = flags[order[same + 1]] = True
        return np.split(flags, np.cumsum(counts)[:-1])

    return repeated


def _bytes(text: bytes) -> tuple[bytes, np.ndarray, np.ndarray]:
    return text, BYTE_VALUES[np.frombuffer(text, np.uint8)], range(len(text) + 1)


def remove_repeated_text(docs: DataFrame, length: int = LENGTH, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Add ``kept``, the UTF-8 bytes outside every ``length``-byte string that also starts elsewhere.

    Also adds ``n_bytes``, ``n_removed`` and ``n_spans``, the number of
    unbroken removed stretches. Strings stay inside a document; all copies
    go. Shorter, empty and null texts lose nothing. Rows that repeat count
    as copies. Other columns pass through; those named like a new one are
    replaced.
    """
    found = repeated_runs(docs, Windows(length, min(GRAM, length), _bytes), repeated_strings(length), "bytes", key, text)
    runs = found.columns[-1]

    def columns(batch: pa.RecordBatch) -> list[pa.Array]:
        rows = []
        texts = list(utf8(batch.column(text)))
        for t, gone in zip(texts, covered(length, [len(t) for t in texts], batch.column(runs))):
            if gone is None:
                rows.append((len(t), 0, 0, t))
                continue
            spans = int(gone[0]) + int(np.count_nonzero(gone[1:] & ~gone[:-1]))
            rows.append((len(t), int(np.count_nonzero(gone)), spans, np.frombuffer(t, np.uint8)[~gone].tobytes()))
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
        return [pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)]

    return add_columns(found, "n_bytes long, n_removed long, n_spans long, kept binary", columns).drop(runs)


def document_repeated_text(spark: SparkSession, root: str) -> DataFrame:
    """What remains of every document without text that occurs elsewhere, as a digest."""
    kept = remove_repeated_text(documents(spark, root).select("doc_id", "text"))
    return kept.selectExpr("doc_id", "n_bytes", "n_removed", "n_spans", "sha2(kept, 256) AS kept_sha256")
