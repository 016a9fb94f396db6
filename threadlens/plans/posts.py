"""Jobs over landed rows and current post snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from ..functions.extract import extract_model
from ..functions.taxonomy import with_categories
from ..functions.terms import term_counts, terms
from ..functions.text import concat_text
from ..operators import activity as ACT
from ..operators.clusters import repost_clusters as cluster_posts
from ..operators.labels import post_label_set
from . import pipeline as P


def _posts(spark, root) -> DataFrame:
    return P.current_posts(P.load_landed(spark, root))


def _posts_with_labels(spark, root) -> DataFrame:
    """Current posts with their distinct labels ('Uncategorized' included)."""
    posts = P.with_issue_text(_posts(spark, root), "__text")
    tagged = with_categories(posts, "__text", P.load_taxonomy_table(spark, root))
    return tagged.withColumn("labels", post_label_set(F.col("categories"))).drop("__text")


def posting_activity_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Posts, upvotes and comments per month of posting, each post once."""
    return ACT.posting_activity(P.load_landed(spark, root), "month")


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    """Landed rows and posts per run month by months between posting and landing."""
    return ACT.late_arrivals(P.load_landed(spark, root))


def feed_yield_per_run(spark: SparkSession, root: str) -> DataFrame:
    """Rows, posts and first-time posts per feed and run."""
    return ACT.feed_yield(P.load_landed(spark, root))


def feed_overlap_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Posts listed by two feeds in the same run, per pair of feeds."""
    return ACT.feed_overlap(P.load_landed(spark, root))


def forum_subscriber_trend(spark: SparkSession, root: str) -> DataFrame:
    """Subscribers per forum per run with month-over-month growth."""
    return ACT.subscriber_trend(P.load_landed(spark, root))


def engagement_growth_per_post(spark: SparkSession, root: str) -> DataFrame:
    """Each post's comments and score per run, with the change since its last run."""
    return ACT.engagement_growth(P.load_landed(spark, root))


def author_activity_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per author: posts, upvotes, comments, first and last post, forums."""
    return ACT.author_summary(_posts(spark, root))


def weekly_posting_pattern(spark: SparkSession, root: str) -> DataFrame:
    """Current posts per UTC weekday and hour."""
    return ACT.weekly_pattern(_posts(spark, root))


def model_attention(spark: SparkSession, root: str) -> DataFrame:
    """Posts, upvotes, comments and mean upvote ratio per named model."""
    models = P.load_model_list(spark, root)
    posts = _posts(spark, root).withColumn(
        "car_model", extract_model(concat_text("title", "selftext"), models))
    return (posts.filter(F.col("car_model").isNotNull())
                 .groupBy("car_model")
                 .agg(F.count(F.lit(1)).alias("posts"),
                      F.sum("score").cast("bigint").alias("total_score"),
                      F.sum("num_comments").cast("bigint").alias("total_comments"),
                      F.avg("upvote_ratio").alias("avg_upvote_ratio")))


def flair_issue_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Posts per (flair, label); a NULL flair is its own group."""
    posts = _posts_with_labels(spark, root)
    return (posts.select("link_flair_text", F.explode("labels").alias("issue"))
                 .groupBy("link_flair_text", "issue").agg(F.count(F.lit(1)).alias("posts")))


def subreddit_issue_share(spark: SparkSession, root: str) -> DataFrame:
    """Posts per (forum, label) and their share of the forum's posts.

    Each post contributes one row per label plus one total row, so a single
    aggregation yields both counts; the forum total is then attached by a
    window over the aggregated rows (one small group per forum).
    """
    posts = _posts_with_labels(spark, root)
    entries = F.concat(
        F.transform("labels", lambda l: F.struct(l.alias("issue"), F.lit(False).alias("is_total"))),
        F.array(F.struct(F.lit(None).cast("string").alias("issue"), F.lit(True).alias("is_total"))))
    counts = (posts.select("subreddit", F.explode(entries).alias("e"))
                   .groupBy("subreddit", F.col("e.issue").alias("issue"), F.col("e.is_total").alias("is_total"))
                   .agg(F.count(F.lit(1)).alias("posts")))
    total = F.max(F.when(F.col("is_total"), F.col("posts"))).over(Window.partitionBy("subreddit"))
    return (counts.withColumn("__total", total).filter(~F.col("is_total"))
                  .select("subreddit", "issue", "posts", (F.col("posts") / F.col("__total")).alias("share")))


def upvote_ratio_by_issue(spark: SparkSession, root: str) -> DataFrame:
    """Posts, mean upvote ratio and total score per label."""
    posts = _posts_with_labels(spark, root)
    return (posts.select(F.explode("labels").alias("issue"), "upvote_ratio", "score")
                 .groupBy("issue")
                 .agg(F.count(F.lit(1)).alias("posts"),
                      F.avg("upvote_ratio").alias("avg_upvote_ratio"),
                      F.sum("score").cast("bigint").alias("total_score")))


def keyword_hit_counts(spark: SparkSession, root: str) -> DataFrame:
    """Current posts containing each taxonomy keyword (zero included).

    One pass: a conditional count per keyword in a single aggregation, then
    unpivoted to one row per keyword row of the taxonomy.
    """
    tax = P.load_taxonomy_table(spark, root)
    distinct_kws = sorted({kw for _, kw in tax.keyword_rows()})
    low = F.lower(concat_text("title", "selftext"))
    posts = _posts(spark, root).select(low.alias("__t"))
    sums = posts.agg(*[F.count(F.when(F.col("__t").contains(F.lit(kw)), 1)).alias(f"k{i}")
                       for i, kw in enumerate(distinct_kws)])
    cells = F.array(*[F.struct(F.lit(kw).alias("keyword"), F.col(f"k{i}").alias("posts"))
                      for i, kw in enumerate(distinct_kws)])
    per_kw = sums.select(F.inline(cells))
    keywords = P.load(spark, root, "issue_keywords").select("category", "keyword").distinct()
    return (keywords.join(per_kw, "keyword", "left")
                    .select("category", "keyword",
                            F.coalesce("posts", F.lit(0)).cast("bigint").alias("posts")))


def taxonomy_keyword_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Keyword pairs of different categories where one contains the other.

    Containment is turned into an equi-join: every keyword is expanded into
    its distinct substrings (the empty one included), which are joined to
    the keywords by equality.  The work grows with the total substring
    count, not with the square of the keyword count.
    """
    kw = P.load(spark, root, "issue_keywords").select("category", "keyword").distinct()
    b = kw.select(F.col("keyword").alias("keyword_b"), F.col("category").alias("category_b"))
    n = F.length("keyword_b")
    subs = F.array_union(F.array(F.lit("")), F.flatten(F.transform(
        F.sequence(F.lit(1), F.greatest(n, F.lit(1))),
        lambda i: F.transform(F.sequence(F.lit(1), F.greatest(n - i + 1, F.lit(1))),
                              lambda m: F.substring(F.col("keyword_b"), i, m)))))
    pieces = b.select("keyword_b", "category_b", F.explode(subs).alias("keyword_a"))
    a = kw.select(F.col("keyword").alias("keyword_a"), F.col("category").alias("category_a"))
    return (pieces.join(a, "keyword_a")
                  .filter(F.col("category_a") != F.col("category_b"))
                  .select("keyword_a", "category_a", "keyword_b", "category_b"))


def repost_clusters(spark: SparkSession, root: str, min_body: int = 40) -> DataFrame:
    """Connected components of posts linked by equal folded text or long body."""
    return cluster_posts(_posts(spark, root), min_body=min_body)


def _post_terms(df: DataFrame, text) -> DataFrame:
    return df.select(F.col("id"), terms(text).alias("__terms"))


def uncategorized_term_frequency(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The k most frequent terms of uncategorized posts."""
    rows = P.uncategorized_from_root(spark, root)
    counts = term_counts(rows.select(terms(F.col("user_issue")).alias("ts")), "ts")
    return (counts.orderBy(F.col("posts").desc(), F.col("occurrences").desc(), F.col("term").asc())
                  .limit(k))


def approx_heavy_terms(spark: SparkSession, root: str, support: float = 0.01) -> DataFrame:
    """Terms used by at least ``support`` of current posts, with post counts.

    Each post contributes each of its distinct terms once; the per-term
    count is a partially aggregated group-by (memory per task is bounded and
    spills), and only terms above the support survive the final filter.
    The counts reported are exact, which satisfies any error bound.
    """
    posts = _posts(spark, root)
    n_posts = posts.count()
    t = posts.select(F.explode(F.array_distinct(terms(concat_text("title", "selftext")))).alias("term"))
    counts = t.groupBy("term").agg(F.count(F.lit(1)).alias("posts_est"))
    return counts.filter(F.col("posts_est") >= F.lit(support * n_posts))




# ---- the same results in SQL (DuckDB, source tables as views) -------------

_L = f"WITH {P.LANDED_CTES_SQL}"
_RUN = "CAST(date_trunc('month', landed_at) AS DATE)"
_POST_TS = "make_timestamp(CAST(round(created_utc * 1000000) AS BIGINT))"
# Current posts with their distinct labels ('Uncategorized' included).
_POST_LABELS = f"""{_L},
sp AS (SELECT *, {P.SQL_TEXT_OF} AS text FROM snap),
sp_hits AS (SELECT DISTINCT s.id, k.category FROM sp s JOIN kw k ON contains(lower(s.text), k.keyword)),
sp_labels AS (
  SELECT DISTINCT h.id, trim(t.p, ' ') AS issue
  FROM sp_hits h CROSS JOIN unnest(string_split(h.category, ',')) AS t(p) WHERE trim(t.p, ' ') <> ''
  UNION SELECT id, 'Uncategorized' FROM sp WHERE id NOT IN (SELECT id FROM sp_hits)),
pl AS (SELECT s.*, l.issue FROM sp s JOIN sp_labels l ON s.id = l.id)"""

POSTING_ACTIVITY_MONTHLY_SQL = f"""{_L},
per AS (SELECT id, min(created_utc) AS created_utc, max(score) AS score, max(num_comments) AS nc
        FROM lp GROUP BY id)
SELECT CAST(date_trunc('month', {_POST_TS}) AS DATE) AS period, count(*) AS posts,
       CAST(sum(score) AS BIGINT) AS total_score, CAST(sum(nc) AS BIGINT) AS total_comments
FROM per GROUP BY 1"""
LATE_ARRIVAL_REPORT_SQL = f"""{_L},
r AS (SELECT id, {_RUN} AS run_month, CAST(date_trunc('month', {_POST_TS}) AS DATE) AS post_month FROM lp)
SELECT run_month,
  CAST((year(run_month) - year(post_month)) * 12 + month(run_month) - month(post_month) AS INTEGER) AS months_late,
  count(*) AS rows, count(DISTINCT id) AS posts
FROM r GROUP BY 1, 2"""
FEED_YIELD_PER_RUN_SQL = f"""{_L},
r AS (SELECT source, id, {_RUN} AS run_month FROM lp),
f AS (SELECT id, min(run_month) AS first_month FROM r GROUP BY id)
SELECT r.source, r.run_month, count(*) AS rows, count(DISTINCT r.id) AS posts,
       count(DISTINCT CASE WHEN f.first_month = r.run_month THEN r.id END) AS new_posts
FROM r JOIN f ON r.id = f.id GROUP BY 1, 2"""
FEED_OVERLAP_PAIRS_SQL = f"""{_L},
s AS (SELECT DISTINCT {_RUN} AS run, id, source FROM lp)
SELECT a.source AS feed_a, b.source AS feed_b, count(*) AS shared_posts
FROM s a JOIN s b ON a.run = b.run AND a.id = b.id AND a.source < b.source GROUP BY 1, 2"""
FORUM_SUBSCRIBER_TREND_SQL = f"""{_L},
r AS (SELECT subreddit, {_RUN} AS run_month, max(subreddit_subscribers) AS subscribers
      FROM lp WHERE subreddit_subscribers IS NOT NULL GROUP BY 1, 2)
SELECT subreddit, run_month, subscribers,
       subscribers - lag(subscribers) OVER (PARTITION BY subreddit ORDER BY run_month) AS growth
FROM r"""
ENGAGEMENT_GROWTH_PER_POST_SQL = f"""{_L},
r AS (SELECT id, {_RUN} AS run_month, max(num_comments) AS num_comments, max(score) AS score
      FROM lp GROUP BY 1, 2)
SELECT id, run_month, num_comments, score,
  num_comments - lag(num_comments) OVER (PARTITION BY id ORDER BY run_month) AS comments_delta,
  score - lag(score) OVER (PARTITION BY id ORDER BY run_month) AS score_delta
FROM r"""
AUTHOR_ACTIVITY_SUMMARY_SQL = f"""{_L}
SELECT author, count(*) AS posts, CAST(sum(score) AS BIGINT) AS total_score,
  CAST(sum(num_comments) AS BIGINT) AS total_comments,
  min({_POST_TS}) AS first_post, max({_POST_TS}) AS last_post, count(DISTINCT subreddit) AS forums
FROM snap WHERE author IS NOT NULL GROUP BY author"""
WEEKLY_POSTING_PATTERN_SQL = f"""{_L}
SELECT CAST(isodow({_POST_TS}) AS INTEGER) AS day_of_week, CAST(hour({_POST_TS}) AS INTEGER) AS hour,
       count(*) AS posts
FROM snap GROUP BY 1, 2"""
MODEL_ATTENTION_SQL = f"""{_L},
sp AS (SELECT *, {P.SQL_TEXT_OF} AS text FROM snap),
cand AS MATERIALIZED (SELECT s.id, s.text, m.model, m.priority FROM sp s
                      JOIN model_names m ON contains(lower(s.text), lower(m.model))),
found AS (SELECT id, arg_min(model, priority) AS car_model FROM cand
          WHERE {P.SQL_MODEL_MATCH.format(text="text", model="model")} GROUP BY id)
SELECT f.car_model, count(*) AS posts, CAST(sum(s.score) AS BIGINT) AS total_score,
       CAST(sum(s.num_comments) AS BIGINT) AS total_comments, avg(s.upvote_ratio) AS avg_upvote_ratio
FROM sp s JOIN found f ON s.id = f.id GROUP BY f.car_model"""
FLAIR_ISSUE_BREAKDOWN_SQL = f"""{_POST_LABELS}
SELECT link_flair_text, issue, count(*) AS posts FROM pl GROUP BY 1, 2"""
SUBREDDIT_ISSUE_SHARE_SQL = f"""{_POST_LABELS},
tot AS (SELECT subreddit, count(*) AS n FROM sp GROUP BY subreddit)
SELECT pl.subreddit, pl.issue, count(*) AS posts, count(*) / max(tot.n) AS share
FROM pl JOIN tot ON pl.subreddit IS NOT DISTINCT FROM tot.subreddit GROUP BY 1, 2"""
UPVOTE_RATIO_BY_ISSUE_SQL = f"""{_POST_LABELS}
SELECT issue, count(*) AS posts, avg(upvote_ratio) AS avg_upvote_ratio,
       CAST(sum(score) AS BIGINT) AS total_score
FROM pl GROUP BY issue"""
KEYWORD_HIT_COUNTS_SQL = f"""{_L},
sp AS (SELECT lower({P.SQL_TEXT_OF}) AS text FROM snap),
k AS (SELECT DISTINCT category, keyword FROM issue_keywords)
SELECT k.category, k.keyword, count(sp.text) AS posts
FROM k LEFT JOIN sp ON contains(sp.text, k.keyword) GROUP BY 1, 2"""
TAXONOMY_KEYWORD_OVERLAP_SQL = """
WITH k AS (SELECT DISTINCT category, keyword FROM issue_keywords)
SELECT a.keyword AS keyword_a, a.category AS category_a, b.keyword AS keyword_b, b.category AS category_b
FROM k a JOIN k b ON a.category <> b.category AND contains(b.keyword, a.keyword)"""
UNCATEGORIZED_TERM_FREQUENCY_SQL = f"""WITH {P.LAYER_CTES_SQL},
r AS (SELECT row_number() OVER () AS rid, user_issue FROM uncategorized),
t AS (SELECT rid, unnest(regexp_extract_all(lower(user_issue), '[\\p{{L}}\\p{{N}}]+')) AS term FROM r),
c AS (SELECT term, count(DISTINCT rid) AS posts, count(*) AS occurrences FROM t GROUP BY term)
SELECT term, posts, occurrences FROM c ORDER BY posts DESC, occurrences DESC, term LIMIT 100"""
APPROX_HEAVY_TERMS_SQL = f"""{_L},
t AS (SELECT DISTINCT id, unnest(regexp_extract_all(lower({P.SQL_TEXT_OF}), '[\\p{{L}}\\p{{N}}]+')) AS term FROM snap),
c AS (SELECT term, count(*) AS posts_est FROM t GROUP BY term)
SELECT term, posts_est FROM c WHERE posts_est >= 0.01 * (SELECT count(*) FROM snap)"""
