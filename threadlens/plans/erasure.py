"""Erasing content from every stored table once it is gone from the forum."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ..session import job_dir
from ..sources.tables import write_table
from . import pipeline as P
from .comments import GONE, is_gone


def gone_items(landed: DataFrame, key: str, text: str) -> DataFrame:
    """Items whose author or text is marked as gone in their newest landing: (key, no_author, no_text)."""
    newest = [F.max(F.struct("landed_at", is_gone(c).alias("gone")))["gone"].alias(name)
              for c, name in (("author", "no_author"), (text, "no_text"))]
    return landed.groupBy(key).agg(*newest).where("no_author OR no_text")


def erase(table: DataFrame, gone: DataFrame, key: str, text: str) -> DataFrame:
    """Stored rows with the values of gone items replaced, and whether each was: ``_author``, ``_text``.

    Nulls and marks stay as they are.
    """
    def replaced(c: str, flag: str) -> Column:
        return F.coalesce(F.col(flag), F.lit(False)) & F.col(c).isNotNull() & ~is_gone(c)

    flagged = table.join(gone, key, "left").withColumns({"_author": replaced("author", "no_author"), "_text": replaced(text, "no_text")})
    return flagged.select(*[F.when(F.col(flag), F.lit(GONE[0])).otherwise(F.col(c)).alias(c) if (
        flag := {"author": "_author", text: "_text"}.get(c)) else F.col(c) for c in table.columns], "_author", "_text")


def erase_deleted_content(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write the landed posts, landed comments and history without content that is gone; report what was erased.

    The tables go to a new folder, or to ``target``; the given ones stay as
    they are, for their owner to replace. One row per item with a replaced
    value.
    """
    target = target or job_dir(spark, "erased", uuid.uuid4().hex)
    posts, comments = P.load_landed(spark, root), P.load(spark, root, "landed_comments")
    gone_posts, gone_comments = gone_items(posts, "id", "selftext"), gone_items(comments, "comment_id", "body")
    counts = []
    for name, table, gone, key, text in (
            ("landed_posts", posts, gone_posts, "id", "selftext"), ("landed_comments", comments, gone_comments, "comment_id", "body"),
            ("history_posts", P.load(spark, root, "history_posts"), gone_posts, "id", "selftext")):
        erased = erase(table, gone, key, text)
        write_table(erased.drop("_author", "_text"), f"{target}/{name}.parquet", "fail")
        counts.append(erased.where("_author OR _text").select(
            F.lit("comment" if key == "comment_id" else "post").alias("kind"), F.col(key).cast("string").alias("id"), "_author", "_text"))
    return counts[0].unionByName(counts[1]).unionByName(counts[2]).groupBy("kind", "id").agg(
        F.count_if("_author").alias("authors_erased"), F.count_if("_text").alias("texts_erased"))
