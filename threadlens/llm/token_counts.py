"""Token counts from pre-token frequencies, without making token ids."""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterable
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from threadlens.llm.text import add_columns, documents

SPACE = "▁"  # the model's sign for a space
CACHED = 800_000  # pre-tokens whose count a process keeps at most
# A run of spaces with what follows it, or a line break. No piece of the
# model holds a space after another character, nor a line break, so no merge
# crosses these borders.
PRE_TOKEN = re.compile(f"{SPACE}+[^{SPACE}\n]*|[^{SPACE}\n]+|\n")


class PieceCounter:
    """Counts a text's pieces: each distinct pre-token is encoded once."""

    def __init__(self, model: bytes, cached: int = CACHED):
        spec = ModelProto.FromString(model)
        # Pre-tokens carry their own leading space.
        spec.normalizer_spec.add_dummy_prefix = False
        self.model = sentencepiece.SentencePieceProcessor(model_proto=spec.SerializeToString())
        crossing = [p for p in map(self.model.id_to_piece, range(self.model.get_piece_size()))
                    if "\n" in p or SPACE in p.lstrip(SPACE)]
        if crossing:
            raise ValueError(f"pieces cross the borders of pre-tokens: {crossing[:5]}")
        self.cached, self.pieces = cached, {}

    def count(self, texts: Iterable[str]) -> list[int]:
        """The number of pieces of each text; an empty text has none."""
        # The model puts one space before a text.
        frequencies = [Counter(PRE_TOKEN.findall(SPACE + t.replace(" ", SPACE))) if t else {} for t in texts]
        new = list({p for f in frequencies for p in f if p not in self.pieces})
        if len(self.pieces) + len(new) > self.cached:
            self.pieces = {}
            new = list({p for f in frequencies for p in f})
        self.pieces.update(zip(new, map(len, self.model.encode(new, num_threads=1))))
        return [sum(n * self.pieces[p] for p, n in f.items()) for f in frequencies]


@lru_cache(maxsize=1)
def _counter(model: bytes) -> PieceCounter:
    """One counter for each Python process, so that tasks share what it counted."""
    return PieceCounter(model)


def count_tokens(docs: DataFrame, model_file: str, text: str = "text", limit: int = 4096) -> DataFrame:
    """Add ``n_bytes``, ``n_tokens`` and ``over_limit`` to every document.

    Within a process the pieces of each distinct pre-token are counted once and
    joined to the documents' pre-token frequencies; nothing is shuffled.
    Null texts count as empty, with 0 bytes and 0 tokens. Other columns pass
    through; a column named like a result is replaced. ``model_file`` is
    read on the driver and sent to the executors.
    """
    model = Path(model_file).read_bytes()

    def columns(batch: pa.RecordBatch) -> list[pa.Array]:
        texts, counts = pc.fill_null(batch.column(text), ""), []
        for at in range(0, len(texts), 256):
            counts += _counter(model).count(texts.slice(at, 256).to_pylist())
        return [pc.binary_length(texts).cast(pa.int64()), pa.array(counts, pa.int64())]

    counted = add_columns(docs, "n_bytes long, n_tokens long", columns)
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, root: str, model_file: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 4,096 tokens."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    counted = count_tokens(documents(spark, root).select("doc_id", "text"), model_file)
    return counted.select("doc_id", "n_bytes", "n_tokens", "over_limit")
