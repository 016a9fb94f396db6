"""The corpus pipeline: from raw documents to packed training sequences.

Each stage reads the table that the one before it wrote, and its decisions
take effect there.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.llm.ngram_join import near_duplicates
from threadlens.llm.packing import pack_documents
from threadlens.llm.pii import find_personal_data, redact
from threadlens.llm.quality import only_kept
from threadlens.sources.stored import stored
from threadlens.llm.suffixes import remove_repeated_text


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return only_kept(docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Of near-duplicate documents keep the one with the smallest id; of repeated rows one."""
    others = near_duplicates(docs).where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(docs.columns).dropDuplicates(["doc_id", "text"])


def remove_shared_text(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut passages that occur elsewhere; documents that lose everything go.

    A cut can split a character; the broken rest of it goes too.
    """
    cut = remove_repeated_text(docs)
    whole = F.regexp_replace(F.make_valid_utf8(F.col("kept").cast("string")), "�", "")
    return (cut.withColumn("text", F.when(F.col("n_removed") > 0, whole).otherwise(F.col("text")))
            .where("n_removed < n_bytes OR n_bytes = 0")
            .withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns))


def hide_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Put a tag in place of personal data."""
    return (redact(find_personal_data(docs))
            .withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Give every piece of a document its place in a training sequence."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_one_of_each_group),
    ("shared text", remove_shared_text),
    ("personal data", hide_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents; each stage's table is written and read again."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
