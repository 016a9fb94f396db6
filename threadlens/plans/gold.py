"""Gold-layer jobs: routed views, label analytics, rankings, publication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from ..operators import analytics as A
from ..operators.labels import explode_labels, post_label_set
from ..sources.standing import refill
from . import pipeline as P
from .layers import define_gold_views, new_layers, view_row_counts

_LABEL_COLS = ("user_id", "username", "num_of_comments", "issue_raise_date",
               "car_model", "year_model", "mileage")


def _labels(spark, root, keep=("user_id",)) -> DataFrame:
    return P.labels_from_root(spark, root, keep=keep)


def route_uncategorized_job(spark: SparkSession, root: str) -> DataFrame:
    """Gold view of enriched posts that matched no category."""
    return P.uncategorized_from_root(spark, root)


def route_categorized_job(spark: SparkSession, root: str) -> DataFrame:
    """Gold view of enriched posts with at least one category."""
    return P.categorized_from_root(spark, root)


def explode_issue_labels(spark: SparkSession, root: str) -> DataFrame:
    """One row per label of each categorized post."""
    return _labels(spark, root)


# ---- the five published analysis views, as functions of gold rows --------

def top_issues_of(categorized: DataFrame) -> DataFrame:
    return A.count_rows(explode_labels(categorized), ["issue"])


def top_models_of(categorized: DataFrame) -> DataFrame:
    return A.count_rows(categorized.filter(F.col("car_model").isNotNull()), ["car_model"])


def trending_daily_of(categorized: DataFrame) -> DataFrame:
    return A.daily_mentions(explode_labels(categorized, keep=("issue_raise_date",)))


def engagement_per_issue_of(categorized: DataFrame) -> DataFrame:
    return A.engagement(explode_labels(categorized, keep=("num_of_comments",)), "issue")


def issue_split_of(categorized: DataFrame, who: str = "user_id") -> DataFrame:
    return A.distinct_count(explode_labels(categorized, keep=(who,)), "issue", who,
                            "customers_with_issue")


def top_issues(spark: SparkSession, root: str) -> DataFrame:
    """Mentions per issue label across categorized posts."""
    return top_issues_of(P.categorized_from_root(spark, root))


def top_models(spark: SparkSession, root: str) -> DataFrame:
    """Categorized posts per named model."""
    return top_models_of(P.categorized_from_root(spark, root))


def trending_issues_daily(spark: SparkSession, root: str) -> DataFrame:
    """Label mentions per UTC day of posting."""
    return trending_daily_of(P.categorized_from_root(spark, root))


def trending_issues_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Label mentions per calendar month of posting."""
    return A.monthly_mentions(trending_issues_daily(spark, root))


def seasonal_issue_profile(spark: SparkSession, root: str) -> DataFrame:
    """Label mentions by month of the year, all years pooled."""
    return A.seasonal_mentions(trending_issues_monthly(spark, root))


def engagement_per_issue(spark: SparkSession, root: str) -> DataFrame:
    """Integer average and total comments and mentions per label."""
    return engagement_per_issue_of(P.categorized_from_root(spark, root))


def engagement_per_model(spark: SparkSession, root: str) -> DataFrame:
    """Integer average and total comments and mentions per named model."""
    g = P.categorized_from_root(spark, root).filter(F.col("car_model").isNotNull())
    return A.engagement(g, "car_model")


def issue_split_summary(spark: SparkSession, root: str) -> DataFrame:
    """Exact distinct post ids per label."""
    return issue_split_of(P.categorized_from_root(spark, root))


def issue_author_reach(spark: SparkSession, root: str) -> DataFrame:
    """Exact distinct authors per label."""
    return A.distinct_count(_labels(spark, root, ("username",)), "issue", "username", "authors")


def top_issues_ranked(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k most mentioned labels, ranked."""
    order = [F.col("mentions").desc(), F.col("issue").asc()]
    return A.rank_top(top_issues(spark, root), order, k).select("rank", "issue", "mentions")


def most_engaging_issues(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k labels with the most comments, ranked."""
    order = [F.col("total_comments").desc_nulls_last(), F.col("issue").asc()]
    return (A.rank_top(engagement_per_issue(spark, root), order, k)
            .select("rank", "issue", "total_comments", "avg_comments", "total_mentions"))


def model_issue_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Label mentions per named model."""
    labels = _labels(spark, root, ("car_model",)).filter(F.col("car_model").isNotNull())
    return A.count_rows(labels, ["car_model", "issue"])


def model_year_issue_profile(spark: SparkSession, root: str) -> DataFrame:
    """Label mentions per model year named in the post."""
    labels = _labels(spark, root, ("year_model",)).filter(F.col("year_model").isNotNull())
    return A.count_rows(labels, ["year_model", "issue"])


def mileage_band_issues(spark: SparkSession, root: str, width: int = 25000) -> DataFrame:
    """Label mentions per mileage band of ``width`` miles."""
    labels = _labels(spark, root, ("mileage",)).filter(F.col("mileage").isNotNull())
    band = (F.floor(F.col("mileage") / F.lit(width)) * F.lit(width)).cast("bigint")
    return A.count_rows(labels.withColumn("band_start", band), ["band_start", "issue"])


def issue_month_over_month(spark: SparkSession, root: str) -> DataFrame:
    """Monthly mentions against the previous calendar month."""
    return A.month_over_month(trending_issues_monthly(spark, root))


def issue_cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of distinct labels raised in the same categorized post."""
    g = P.categorized_from_root(spark, root)
    from ..functions.taxonomy import split_labels
    pairs = g.select(F.explode(A.label_pairs(split_labels(F.col("issue_category")),
                                             "label_a", "label_b")).alias("p"))
    return (pairs.groupBy(F.col("p.label_a").alias("label_a"), F.col("p.label_b").alias("label_b"))
                 .agg(F.count(F.lit(1)).alias("posts")))


def top_posts_of(categorized: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most commented posts of each label, ranked.

    Every task keeps only its own first k posts of a label before the
    shuffle, so a label with very many posts doesn't weigh on one task.
    """
    labels = categorized.withColumn("issue", F.explode(post_label_set("issue_category")))
    order = Window.partitionBy("issue").orderBy(
        F.desc_nulls_last("num_of_comments"), *map(F.asc_nulls_first, ("user_id", "user_issue", "source_url")))
    return labels.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "issue", "rank", "user_id", "num_of_comments", "source_url")


def top_posts_per_issue(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The discussions behind each label's engagement."""
    return top_posts_of(P.categorized_from_root(spark, root), k)


def approx_distinct_authors_per_issue(spark: SparkSession, root: str,
                                      rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct authors per label (1% standard error)."""
    labels = _labels(spark, root, ("username",))
    return labels.groupBy("issue").agg(
        F.approx_count_distinct("username", rsd).cast("double").alias("authors_approx"))


def approx_comment_quantiles(spark: SparkSession, root: str,
                             accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of comments per label."""
    labels = _labels(spark, root, ("num_of_comments",)).filter(
        F.col("num_of_comments").isNotNull())
    q = F.percentile_approx("num_of_comments", [0.5, 0.9, 0.99], accuracy)
    return (labels.groupBy("issue")
                  .agg(F.count(F.lit(1)).alias("n"), q.alias("__q"))
                  .select("issue", "n",
                          F.col("__q")[0].cast("int").alias("p50"),
                          F.col("__q")[1].cast("int").alias("p90"),
                          F.col("__q")[2].cast("int").alias("p99")))


def gold_views_publish(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Publish the gold views over the enriched rows; report their row counts.

    The rows go to a layer database of their own without a key check, so that
    the views can be looked at even when the enriched load turns them down.
    """
    database = new_layers(spark, "gold_views")
    refill(P.enriched_from_root(spark, root, as_of), f"{database}.enriched")
    define_gold_views(spark, database)
    return view_row_counts(spark, database)


# ---- the same results in SQL (DuckDB, source tables as views) -------------

_GOLD = f"WITH {P.LAYER_CTES_SQL}"

ROUTE_UNCATEGORIZED_SQL = f"{_GOLD}\nSELECT * FROM uncategorized"
ROUTE_CATEGORIZED_SQL = f"{_GOLD}\nSELECT * FROM categorized"
EXPLODE_ISSUE_LABELS_SQL = f"{_GOLD}\nSELECT user_id, issue FROM labels"
TOP_ISSUES_SQL = f"{_GOLD}\nSELECT issue, count(*) AS mentions FROM labels GROUP BY issue"
TOP_MODELS_SQL = f"""{_GOLD}
SELECT car_model, count(*) AS mentions FROM categorized WHERE car_model IS NOT NULL GROUP BY car_model"""
TRENDING_ISSUES_DAILY_SQL = f"""{_GOLD}
SELECT CAST(issue_raise_date AS DATE) AS issue_date, issue, count(*) AS mentions
FROM labels WHERE issue_raise_date IS NOT NULL GROUP BY ALL"""
TRENDING_ISSUES_MONTHLY_SQL = f"""{_GOLD}
SELECT CAST(date_trunc('month', issue_raise_date) AS DATE) AS month, issue, count(*) AS mentions
FROM labels WHERE issue_raise_date IS NOT NULL GROUP BY ALL"""
SEASONAL_ISSUE_PROFILE_SQL = f"""{_GOLD}
SELECT CAST(month(issue_raise_date) AS INTEGER) AS month_of_year, issue, count(*) AS mentions
FROM labels WHERE issue_raise_date IS NOT NULL GROUP BY ALL"""
_ENGAGEMENT = """CAST(sum(num_of_comments) // nullif(count(num_of_comments), 0) AS BIGINT) AS avg_comments,
  CAST(sum(num_of_comments) AS BIGINT) AS total_comments, count(*) AS total_mentions"""
ENGAGEMENT_PER_ISSUE_SQL = f"""{_GOLD}
SELECT issue, {_ENGAGEMENT} FROM labels GROUP BY issue"""
ENGAGEMENT_PER_MODEL_SQL = f"""{_GOLD}
SELECT car_model, {_ENGAGEMENT} FROM categorized WHERE car_model IS NOT NULL GROUP BY car_model"""
ISSUE_SPLIT_SUMMARY_SQL = f"""{_GOLD}
SELECT issue, count(DISTINCT user_id) AS customers_with_issue FROM labels GROUP BY issue"""
ISSUE_AUTHOR_REACH_SQL = f"""{_GOLD}
SELECT issue, count(DISTINCT username) AS authors FROM labels GROUP BY issue"""
TOP_ISSUES_RANKED_SQL = f"""{_GOLD},
t AS (SELECT issue, count(*) AS mentions FROM labels GROUP BY issue)
SELECT CAST(row_number() OVER (ORDER BY mentions DESC, issue) AS INTEGER) AS rank, issue, mentions
FROM t ORDER BY mentions DESC, issue LIMIT 10"""
MOST_ENGAGING_ISSUES_SQL = f"""{_GOLD},
t AS (SELECT issue, {_ENGAGEMENT} FROM labels GROUP BY issue)
SELECT CAST(row_number() OVER (ORDER BY total_comments DESC NULLS LAST, issue) AS INTEGER) AS rank,
       issue, total_comments, avg_comments, total_mentions
FROM t ORDER BY total_comments DESC NULLS LAST, issue LIMIT 10"""
MODEL_ISSUE_MATRIX_SQL = f"""{_GOLD}
SELECT car_model, issue, count(*) AS mentions FROM labels WHERE car_model IS NOT NULL GROUP BY ALL"""
MODEL_YEAR_ISSUE_PROFILE_SQL = f"""{_GOLD}
SELECT year_model, issue, count(*) AS mentions FROM labels WHERE year_model IS NOT NULL GROUP BY ALL"""
MILEAGE_BAND_ISSUES_SQL = f"""{_GOLD}
SELECT CAST(floor(mileage / 25000) * 25000 AS BIGINT) AS band_start, issue, count(*) AS mentions
FROM labels WHERE mileage IS NOT NULL GROUP BY ALL"""
ISSUE_MONTH_OVER_MONTH_SQL = f"""{_GOLD},
m AS (SELECT CAST(date_trunc('month', issue_raise_date) AS DATE) AS month, issue, count(*) AS mentions
      FROM labels WHERE issue_raise_date IS NOT NULL GROUP BY ALL)
SELECT a.month, a.issue, a.mentions, coalesce(b.mentions, 0) AS prev_mentions,
       a.mentions - coalesce(b.mentions, 0) AS change
FROM m a LEFT JOIN m b ON b.issue = a.issue AND b.month = CAST(a.month - INTERVAL 1 MONTH AS DATE)"""
ISSUE_COOCCURRENCE_SQL = f"""{_GOLD},
r AS (SELECT row_number() OVER () AS rid, issue_category FROM categorized),
l AS (SELECT DISTINCT r.rid, trim(t.p, ' ') AS issue
      FROM r CROSS JOIN unnest(string_split(r.issue_category, ',')) AS t(p) WHERE trim(t.p, ' ') <> '')
SELECT a.issue AS label_a, b.issue AS label_b, count(*) AS posts
FROM l a JOIN l b ON a.rid = b.rid AND a.issue < b.issue GROUP BY ALL"""
TOP_POSTS_PER_ISSUE_SQL = f"""{_GOLD},
r AS (SELECT row_number() OVER () AS rid, * FROM categorized),
l AS (SELECT DISTINCT r.rid, trim(t.p, ' ') AS issue
      FROM r CROSS JOIN unnest(string_split(r.issue_category, ',')) AS t(p) WHERE trim(t.p, ' ') <> '')
SELECT issue, CAST(row_number() OVER (PARTITION BY issue ORDER BY num_of_comments DESC NULLS LAST, user_id NULLS FIRST,
         user_issue NULLS FIRST, source_url NULLS FIRST) AS INTEGER) AS rank, user_id, num_of_comments, source_url
FROM l JOIN r ON l.rid = r.rid QUALIFY rank <= 10"""
GOLD_VIEWS_PUBLISH_SQL = f"""{_GOLD}
SELECT 'categorized' AS view_name, (SELECT count(*) FROM categorized) AS row_count
UNION ALL SELECT 'uncategorized', (SELECT count(*) FROM uncategorized)
UNION ALL SELECT 'top_issues', (SELECT count(DISTINCT issue) FROM labels)
UNION ALL SELECT 'top_models', (SELECT count(DISTINCT car_model) FROM categorized)
UNION ALL SELECT 'trending_issues', (SELECT count(*) FROM (SELECT DISTINCT CAST(issue_raise_date AS DATE), issue FROM labels WHERE issue_raise_date IS NOT NULL))
UNION ALL SELECT 'engagement_per_issue', (SELECT count(DISTINCT issue) FROM labels)
UNION ALL SELECT 'issue_split_summary', (SELECT count(DISTINCT issue) FROM labels)"""
