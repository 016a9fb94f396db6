"""Deduplication operators.

All of them are expressed as aggregations or semi joins rather than
windows over the duplicate group, so a hot group (for example thousands of
empty-text posts) is reduced map-side by partial aggregation instead of
being sorted inside one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from ..functions.text import col, fold
from ..session import ensure_checkpoint_dir


def first_per_group(df: DataFrame, by: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keep one row per ``by`` group: the smallest by ``order``, nulls first.

    ``order`` should end in a set of columns that makes rows unique; ties
    beyond it are exact duplicates, so any survivor is the same row.  Runs as
    ``min(struct(...))`` - a partially aggregated group-by.
    """
    rest = [c for c in df.columns if c not in by and c not in order]
    packed = F.struct(*[F.col(c) for c in list(order) + rest])
    out = df.groupBy(*by).agg(F.min(packed).alias("__row"))
    return out.select(*[F.col(c) if c in by else F.col(f"__row.{c}") for c in df.columns])


def smallest_id_per_content(df: DataFrame, subset: Sequence[str] = ("title", "selftext"),
                            key: str = "id") -> DataFrame:
    """One row per exact ``subset`` value (NULL equals NULL) with its smallest key."""
    return df.groupBy(*subset).agg(F.min(key).alias(key))


def _smallest_key_nulls_first(df: DataFrame, group_col, key: str) -> DataFrame:
    return (df.groupBy(group_col.alias("__g"))
              .agg(F.max(F.col(key).isNull()).alias("__has_null"),
                   F.min(key).alias("__min"))
              .select("__g", F.when(F.col("__has_null"), F.lit(None))
                               .otherwise(F.col("__min")).alias("__win")))


def text_digest(text, folded: bool = True) -> Column:
    """SHA-256 of a text, under ``fold`` unless ``folded`` is false; equal texts have equal digests."""
    return F.unhex(F.sha2(fold(text) if folded else col(text), 256))


def keep_smallest_key(df: DataFrame, text_col: str, key: str = "id",
                      folded: bool = True) -> DataFrame:
    """Rows whose key is the smallest (NULL first) among rows with the same text.

    The text is compared under ``fold`` unless ``folded`` is false.  Texts
    are compared by their digest, computed once per row: sorting for the
    join would otherwise fold two texts again at every comparison.
    """
    rows = df.withColumn("__text", text_digest(text_col, folded))
    return keep_smallest_in_group(rows, "__text", key).drop("__text")


def keep_smallest_in_group(rows: DataFrame, group: str, key: str = "id") -> DataFrame:
    """Rows whose key is the smallest (NULL first) of their group; NULL is a group too.

    Every row carrying the winning key stays.  The winners are found with one
    aggregation, then matched back by (group, key) with a semi join, so the
    join is partitioned by both columns and a hot group spreads by key.
    """
    winners = _smallest_key_nulls_first(rows, F.col(group), key)
    cond = [F.col(group).eqNullSafe(F.col("__g")), F.col(key).eqNullSafe(F.col("__win"))]
    return rows.join(winners, cond, "left_semi")


def dense_rank_within(pairs: DataFrame, group: str, key: str, out: str) -> DataFrame:
    """Dense rank of distinct ``key`` values inside each ``group`` (NULL first).

    ``pairs`` must hold distinct (group, key) rows.  A hot group is not
    ranked in one task: the pairs are range-partitioned on (group, key), so
    a large group spans several partitions; each partition ranks its own
    slice, and the slice's offset is the number of the group's keys in
    earlier partitions, taken from a small per-(group, partition) count.
    """
    g = F.col(group).asc_nulls_first()
    k = F.col(key).asc_nulls_first()
    sliced = pairs.repartitionByRange(g, k).withColumn("__p", F.spark_partition_id())
    local = sliced.withColumn(
        "__local", F.row_number().over(Window.partitionBy("__p", group).orderBy(k)))
    sizes = sliced.groupBy("__p", group).agg(F.count(F.lit(1)).alias("__n"))
    before = Window.partitionBy(group).orderBy("__p").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("__p", F.col(group).alias("__og"),
                           F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__off"))
    cond = [F.col("__p") == F.col("__op"), F.col(group).eqNullSafe(F.col("__og"))]
    joined = local.join(offsets.withColumnRenamed("__p", "__op"), cond, "inner")
    return joined.select(group, key, (F.col("__local") + F.col("__off")).cast("int").alias(out))


def dense_rank_duplicates(df: DataFrame, text_col: str, key: str = "id",
                          out: str = "rank_issue") -> DataFrame:
    """Rows whose key ranks above 1 among the distinct keys of their folded text.

    Keys are dense-ranked in binary order with NULL first.  Ranking runs on
    the distinct (text, key) pairs of texts that have at least two keys
    (found by a partially aggregated count), so repeated rows and unique
    texts cost nothing extra, and a text with very many keys is ranked
    across tasks (see ``dense_rank_within``).
    """
    g = fold(F.col(text_col))
    pairs = df.select(g.alias("__g"), F.col(key).alias("__k")).distinct()
    multi = (pairs.groupBy("__g").agg(F.count(F.lit(1)).alias("__n"))
                  .filter(F.col("__n") > 1).select(F.col("__g").alias("__mg")))
    candidates = pairs.join(multi, F.col("__g").eqNullSafe(F.col("__mg")), "left_semi")
    # The range partitioning samples its input before shuffling it; the
    # checkpoint (on the shared checkpoint folder) keeps that sample from
    # recomputing everything upstream of the candidates.
    ensure_checkpoint_dir(df.sparkSession)
    candidates = candidates.checkpoint(eager=True)
    ranked = dense_rank_within(candidates, "__g", "__k", out).filter(F.col(out) > 1)
    cond = [g.eqNullSafe(F.col("__g")), F.col(key).eqNullSafe(F.col("__k"))]
    return df.join(ranked, cond, "inner").drop("__g", "__k")
