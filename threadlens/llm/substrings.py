"""Remove passages of words that occur elsewhere, by super-k-mer partitioning."""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from threadlens.llm.repeats import BYTE_VALUES, Windows, covered, gram_hashes, repeated_runs, span_hashes
from threadlens.llm.text import add_columns, documents, utf8

WINDOW = 35
OTHER_VALUES = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64)


def _word_hashes(plain: bytes, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word of a text whose words each end with one space, and where they begin."""
    letters = np.frombuffer(plain, np.uint8)
    ends = np.flatnonzero(letters == 32)
    begins = np.concatenate([[0], ends + 1])
    return span_hashes(values[letters], begins[:-1], ends), begins


def _words(text: bytes) -> tuple[bytes, np.ndarray, np.ndarray]:
    words = text.split()
    plain = b" ".join([*words, b""])
    return plain, *_word_hashes(plain, BYTE_VALUES)


def repeated_windows(size: int):
    """Sort the windows of some packed runs and tell which come more than once."""
    def repeated(strings: list[bytes]) -> list[np.ndarray]:
        if not strings:
            return []
        plain = b"".join(strings)
        # Two independent hashes of 64 bits stand for the words of a window.
        first, begins = _word_hashes(plain, BYTE_VALUES)
        first, second = gram_hashes(first, size), gram_hashes(_word_hashes(plain, OTHER_VALUES)[0], size)
        ends = np.searchsorted(begins, np.cumsum([len(s) for s in strings]))  # in words
        starts = np.concatenate([[0], ends[:-1]])
        own = np.concatenate([np.arange(a, b - size + 1) for a, b in zip(starts, ends)])  # not across two runs
        first, second = first[own], second[own]
        order = np.lexsort((second, first))
        same = (np.diff(first[order]) == 0) & (np.diff(second[order]) == 0)
        flags = np.zeros(len(own), bool)
        flags[order[1:][same]] = flags[order[:-1][same]] = True
        return np.split(flags, np.cumsum(ends - starts - size + 1)[:-1])

    return repeated


def remove_repeated_words(docs: DataFrame, window: int = WINDOW, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Add ``kept``, the words outside every window of ``window`` words that also occurs elsewhere.

    Also adds ``n_words`` and ``n_removed``. Words are joined by one space;
    windows stay inside a document, and all copies of one go. Texts shorter
    than a window, empty and null texts lose nothing. Rows that repeat count
    as copies. Other columns pass through; those named like a new one are
    replaced.
    """
    windows = Windows(window, min(8, window), _words)
    found = repeated_runs(docs, windows, repeated_windows(window), "words", key, text)
    runs = found.columns[-1]

    def columns(batch: pa.RecordBatch) -> list[pa.Array]:
        rows = []
        texts = [t.split() for t in utf8(batch.column(text))]
        for words, gone in zip(texts, covered(window, [len(words) for words in texts], batch.column(runs))):
            kept = words if gone is None else compress(words, (~gone).tolist())
            rows.append((len(words), 0 if gone is None else int(np.count_nonzero(gone)), b" ".join(kept)))
        return [pa.array([r[k] for r in rows], kind) for k, kind in enumerate((pa.int64(), pa.int64(), pa.string()))]

    return add_columns(found, "n_words long, n_removed long, kept string", columns).drop(runs)


def document_repeated_words(spark: SparkSession, root: str) -> DataFrame:
    """What remains of every document without its repeated word passages, as a digest."""
    kept = remove_repeated_words(documents(spark, root).select("doc_id", "text"))
    return kept.selectExpr("doc_id", "n_words", "n_removed", "sha2(kept, 256) AS kept_sha256")
