"""What became of every source post on its way through the layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..functions.taxonomy import UNCATEGORIZED, Taxonomy, classify_keywords
from ..functions.text import fold
from ..operators.clean import KEY_WIDTH, filter_valid_key
from . import pipeline as P


def trace_posts(history: DataFrame, landed: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """The fate of each post of the typed history and the landed posts: (id, outcome, kept_id).

    A post is dropped for a missing id (``null_id``), as an exact repeat of
    another's title and body (``exact_repeat``), or as a repeat of its text
    but for case and trailing spaces (``text_repeat``). Otherwise it is
    published as ``categorized`` or ``uncategorized``. ``kept_id`` is the
    published post with its text.

    Texts travel as digests. Equal rows are counted, not listed, so a text
    that very many posts share is reduced before it is shuffled.
    """
    merged = P.merged_history_fresh(filter_valid_key(history), P.current_posts(landed)).drop("score")
    # Which of equal posts bronze keeps is decided by these columns, in this order.
    order = [c for c in merged.columns if c not in ("title", "selftext")]
    text = P.with_issue_text(merged, "_text").withColumn("_low", F.lower("_text"))
    copies = (text.select(
        *order, F.sha2(F.to_json(F.struct("title", "selftext")), 256).alias("_content"),  # null and '' differ
        F.sha2(fold("_text"), 256).alias("_folded"),
        (classify_keywords("_low", taxonomy) != UNCATEGORIZED).alias("_tagged"))
        .groupBy("_content", "_folded", "_tagged", *order).agg(F.count(F.lit(1)).alias("_copies")))
    first = copies.groupBy("_content").agg(F.min(F.struct(*order)).alias("_first"))
    # Joined on all columns, the copies of one text spread over the tasks.
    first = first.select(F.col("_content").alias("_c"), *[F.col(f"_first.{c}").alias(f"_{c}") for c in order])
    same = F.col("_content") == F.col("_c")
    for c in order:
        same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
    rows = copies.join(first, same, "left").select(
        F.substring("id", 1, KEY_WIDTH).alias("id"), "_folded", "_tagged", "_copies", F.col("_c").isNotNull().alias("_survives"))
    kept = rows.where("_survives").groupBy("_folded").agg(F.min("id").alias("kept_id"))
    published = F.when(F.col("id") != F.col("kept_id"), "text_repeat").when(
        F.col("_tagged"), "categorized").otherwise("uncategorized")
    repeats = F.array_repeat(F.lit("exact_repeat"), (F.col("_copies") - F.col("_survives").cast("int")).cast("int"))
    outcomes = F.when(F.col("_survives"), F.concat(F.array(published), repeats)).otherwise(repeats)
    traced = rows.join(kept, "_folded").select("id", F.explode(outcomes).alias("outcome"), "kept_id")
    lost = history.where("id IS NULL").select("id", F.lit("null_id").alias("outcome"), F.lit(None).cast("string").alias("kept_id"))
    return traced.unionByName(lost)


def post_fate_report(spark: SparkSession, root: str) -> DataFrame:
    """Published in which gold view, or dropped, and as a repeat of which post."""
    return trace_posts(P.typed_history(P.load(spark, root, "history_posts")), P.load_landed(spark, root),
                       P.load_taxonomy_table(spark, root))


# ---- the same result in SQL (DuckDB, source tables as views) --------------

POST_FATE_REPORT_SQL = f"""WITH {P.LAYER_CTES_SQL},
posts AS (SELECT substr(id, 1, 30) AS id, rn, lower(rtrim({P.SQL_TEXT_OF}, ' ')) AS folded FROM bronze_pick),
published AS (
  SELECT lower(rtrim(user_issue, ' ')) AS folded, min(id) AS kept_id, bool_or(issue_category <> 'Uncategorized') AS tagged
  FROM enriched GROUP BY 1)
SELECT p.id, CASE WHEN p.rn > 1 THEN 'exact_repeat' WHEN p.id <> k.kept_id THEN 'text_repeat'
                  WHEN k.tagged THEN 'categorized' ELSE 'uncategorized' END AS outcome, k.kept_id
FROM posts p JOIN published k ON p.folded = k.folded
UNION ALL SELECT NULL, 'null_id', NULL FROM typed_hist WHERE id IS NULL"""
