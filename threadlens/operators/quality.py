"""Data-quality checks on the enriched table.

Each check returns the offending rows, so an empty result is a pass.
Comparisons that a default SQL collation would make case- and
trailing-space-insensitive use ``fold``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from ..functions.text import fold
from .clean import DELETED_AUTHOR
from .dedup import dense_rank_duplicates

DATE_FLOOR = "1990-01-01 00:00:00"


def row_faults(as_of, floor: str = DATE_FLOOR) -> dict[str, Column]:
    """For each check on single rows of the enriched table, the condition that a faulty row meets."""
    return {"null_id": F.col("id").isNull(), "untrimmed_id": F.rtrim("id").startswith(" "),
            "deleted_author": _gone("author"), "null_url": F.col("url").isNull(),
            "date_out_of_range": _outside("issue_raise_date", floor, as_of)}


def _gone(author: str, sentinel: str = DELETED_AUTHOR) -> Column:
    return F.col(author).isNull() | (fold(author) == fold(F.lit(sentinel)))


def _outside(time: str, floor: str, as_of) -> Column:
    t = F.col(time)
    return t.isNull() | (t < F.lit(floor).cast("timestamp")) | (t > F.lit(as_of).cast("timestamp"))


def dq_missing_values(df: DataFrame, columns=("id", "url"), key: str = "id") -> DataFrame:
    """One row per (row, checked column) whose value is NULL."""
    checks = F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns])
    return (df.select(F.explode(F.array_compact(checks)).alias("check_column"),
                      F.col(key).alias("id")))


def dq_repeated_keys(df: DataFrame, key: str = "id") -> DataFrame:
    """Folded keys held by two or more rows; NULL keys never count."""
    return (df.filter(F.col(key).isNotNull())
              .groupBy(fold(key).alias("id_folded"))
              .agg(F.count(F.lit(1)).alias("n"))
              .filter(F.col("n") > 1))


def dq_untrimmed(df: DataFrame, key: str = "id", exact: bool = False) -> DataFrame:
    """Keys that start with a space (or end with one, in exact mode)."""
    k = F.col(key)
    cond = F.rtrim(k).startswith(" ")
    if exact:
        cond = k.startswith(" ") | k.endswith(" ")
    return df.filter(k.isNotNull() & cond).select(key)


def dq_deleted_authors(df: DataFrame, author: str = "author", key: str = "id",
                       sentinel: str = DELETED_AUTHOR) -> DataFrame:
    return df.filter(_gone(author, sentinel)).select(key, author)


def dq_duplicate_texts(df: DataFrame, text: str = "user_issue", key: str = "id") -> DataFrame:
    return dense_rank_duplicates(df, text, key).select(key, text, "rank_issue")


def dq_date_range(df: DataFrame, as_of, column: str = "issue_raise_date",
                  lo: str = DATE_FLOOR, key: str = "id") -> DataFrame:
    """Rows whose time is NULL, before ``lo`` or after ``as_of`` (bounds pass)."""
    return df.filter(_outside(column, lo, as_of)).select(key, column)


QUALITY_CHECKS = ("null_id", "repeated_id", "untrimmed_id", "deleted_author",
                  "null_url", "duplicate_text", "date_out_of_range")


def count_text_repeats(df: DataFrame, text: str = "user_issue", key: str = "id") -> DataFrame:
    """One row, ``duplicate_text``: how many rows ``dq_duplicate_texts`` lists, without ranking them.

    Those are a text's rows but for the ones with its smallest key. Rows are
    counted per text and key first, so a text with very many rows is small
    when it reaches one task.
    """
    by_key = df.groupBy(F.sha2(fold(text), 256).alias("text"), F.col(key).alias("key")).agg(F.count(F.lit(1)).alias("n"))
    by_text = by_key.groupBy("text").agg((F.sum("n") - F.min(F.struct("key", "n"))["n"]).alias("repeats"))
    return by_text.where("text IS NOT NULL").agg(F.coalesce(F.sum("repeats"), F.lit(0)).alias("duplicate_text"))


def quality_report(enriched: DataFrame, as_of, counted: dict[str, int] | None = None) -> DataFrame:
    """check_no, check_name, failures, passed for the seven checks.

    Three counts give all of it: of rows, of rows per id, and of rows per
    text. ``counted`` may bring the counts of ``row_faults`` from the load
    that wrote the rows; then two are left.
    """
    if counted is None:
        rows = enriched.agg(*[F.count_if(F.coalesce(faulty, F.lit(False))).alias(c) for c, faulty in row_faults(as_of).items()])
    else:
        rows = enriched.sparkSession.range(1).select(*[F.lit(counted[c]).alias(c) for c in row_faults(as_of)])
    ids = dq_repeated_keys(enriched).agg(F.count(F.lit(1)).alias("repeated_id"))
    parts = [counts.select(F.inline(F.array(*[
        F.struct(F.lit(QUALITY_CHECKS.index(c) + 1).alias("check_no"), F.lit(c).alias("check_name"),
                 F.col(c).cast("bigint").alias("failures")) for c in counts.columns])))
        for counts in (rows, ids, count_text_repeats(enriched))]
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).withColumn("passed", F.col("failures") == 0)
