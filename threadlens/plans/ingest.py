"""Ingest jobs: captured listing pages to landing records and files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F, types as T

from ..functions.calendar import utc_month
from ..schemas import LANDING, LANDING_COLUMNS
from ..session import job_dir
from ..sources import listing as L
from ..sources.files import read_csv, write_csv_by_month, write_landing_json
from . import pipeline as P

# The feed table is a fixed configuration table (one row per listing feed);
# it is broadcast only after its size is checked.
MAX_FEEDS_BROADCAST = 100_000


def parse_listing_pages(spark: SparkSession, root: str) -> DataFrame:
    """One row per child post of each captured page with a children list."""
    return L.parse_listing(P.load(spark, root, "listing_pages"))


def cap_listing_pages(spark: SparkSession, root: str, max_posts: int = L.DEFAULT_MAX_POSTS) -> DataFrame:
    """Pages kept under the paging stop rules, per crawl."""
    return L.cap_listing_pages(P.load(spark, root, "listing_pages"), max_posts)


def crawl_health_report(spark: SparkSession, root: str,
                        max_posts: int = L.DEFAULT_MAX_POSTS) -> DataFrame:
    """Per crawl: pages, kept pages and posts, stop reason, pages after the stop."""
    return L.crawl_health(P.load(spark, root, "listing_pages"), max_posts)


def _feeds(spark, root) -> DataFrame:
    feeds = P.load(spark, root, "feed_sources").select(
        "endpoint", F.col("source").alias("feed"), F.col("max_posts").alias("feed_max_posts"))
    if feeds.count() <= MAX_FEEDS_BROADCAST:
        return F.broadcast(feeds)
    return feeds


def landing_records(pages: DataFrame, feeds: DataFrame) -> DataFrame:
    """Kept child posts labelled with their feed and run month."""
    # A crawl has one endpoint, so the feed join keeps or drops whole crawls
    # and the crawl's first fetch can be taken after it, in the same
    # per-crawl partitioning as the stop rules.
    paged = (pages.join(feeds, "endpoint", "inner")
                  .withColumn("__first", F.min("fetched_at").over(Window.partitionBy("crawl_id"))))
    ruled = L.apply_stop_rules(L.page_flags(paged), F.col("feed_max_posts")).filter(F.col("kept"))
    with_month = L.parse_listing(ruled, keep=("request_id", "crawl_id", "endpoint", "page_no", "feed",
                                              "__first"))
    cols = [c for c in LANDING_COLUMNS if c != "source"]
    return with_month.select("request_id", "position", *cols, F.col("feed").alias("source"),
                             utc_month("__first").alias("run_month"))


def monthly_landing_ingest(spark: SparkSession, root: str, write: bool = True,
                           out: str | None = None) -> DataFrame:
    """Landing records from captured pages, written as JSON Lines per run month."""
    pages = P.load(spark, root, "listing_pages")
    records = landing_records(pages, _feeds(spark, root))
    if write:
        path = out or job_dir(spark, "landing", root) + "/json"
        write_landing_json(records.drop("request_id", "position"), path)
    return records


def landing_csv_export(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Landed records as CSV, one folder per run month; returns the files read back."""
    landed = P.load_landed(spark, root).withColumn("run_month", utc_month("landed_at"))
    path = out or job_dir(spark, "landing", root) + "/csv"
    write_csv_by_month(landed, path)
    schema = T.StructType(list(LANDING.fields) + [T.StructField("run_month", T.DateType())])
    return read_csv(spark, path, schema)


# ---- the same results in SQL (DuckDB, source tables as views) -------------

_CHILD_FIELDS = (("id", "VARCHAR"), ("subreddit", "VARCHAR"), ("title", "VARCHAR"),
                 ("selftext", "VARCHAR"), ("author", "VARCHAR"), ("created_utc", "DOUBLE"),
                 ("score", "BIGINT"), ("num_comments", "BIGINT"), ("upvote_ratio", "DOUBLE"),
                 ("link_flair_text", "VARCHAR"))
_TAIL_FIELDS = (("url", "VARCHAR"), ("subreddit_subscribers", "BIGINT"))


def _sql_field(name: str, typ: str) -> str:
    if typ == "VARCHAR":
        return f"json_extract_string(c, '$.data.{name}') AS {name}"
    return f"TRY_CAST(json_extract(c, '$.data.{name}') AS {typ}) AS {name}"


_PAGES_SQL = """pg AS (
  SELECT request_id, crawl_id, endpoint, page_no, status,
    CAST(fetched_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS fetched_at,
    CASE WHEN json_valid(body) AND json_type(body, '$.data.children') = 'ARRAY'
         THEN json_extract(body, '$.data.children') END AS children,
    CASE WHEN json_valid(body) AND json_type(body, '$.data.children') = 'ARRAY'
         THEN CAST(json_array_length(body, '$.data.children') AS INTEGER) END AS n_posts,
    CASE WHEN json_valid(body) THEN coalesce(json_type(body, '$.data.after'), 'NULL') <> 'NULL' ELSE false END AS has_after
  FROM listing_pages)"""

_RULES_SQL = """ruled AS (
  SELECT *,
    coalesce(max(CASE WHEN status = 200 AND n_posts > 0 AND has_after THEN 0 ELSE 1 END)
      OVER (PARTITION BY crawl_id ORDER BY page_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS broken_before,
    CAST(coalesce(sum(coalesce(n_posts, 0))
      OVER (PARTITION BY crawl_id ORDER BY page_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS BIGINT) AS posts_before,
    lag(has_after) OVER (PARTITION BY crawl_id ORDER BY page_no) AS prev_after
  FROM {source}),
kept AS (
  SELECT *, status = 200 AND n_posts IS NOT NULL AND n_posts > 0 AND broken_before = 0
            AND posts_before < {cap} AS is_kept
  FROM ruled)"""


def _children_sql(source: str, keep: str) -> str:
    fields = ",\n    ".join([_sql_field(n, t) for n, t in _CHILD_FIELDS] +
                            ["'https://forum.example' || coalesce(json_extract_string(c, '$.data.permalink'), '') AS permalink"] +
                            [_sql_field(n, t) for n, t in _TAIL_FIELDS])
    return f"""SELECT {keep}, CAST(i AS INTEGER) AS position,
    {fields}
  FROM {source} CROSS JOIN LATERAL (
    SELECT i, json_extract(children, '$[' || i || ']') AS c FROM range(n_posts) AS r(i))"""


PARSE_LISTING_PAGES_SQL = f"""WITH {_PAGES_SQL},
ch AS ({_children_sql("(SELECT * FROM pg WHERE n_posts > 0)", "request_id, crawl_id, endpoint, page_no")})
SELECT request_id, crawl_id, endpoint, page_no, position, id, subreddit, title, selftext, author,
  created_utc, score, num_comments, upvote_ratio, link_flair_text, permalink, url,
  subreddit_subscribers, endpoint AS source
FROM ch"""

CAP_LISTING_PAGES_SQL = f"""WITH {_PAGES_SQL}, {_RULES_SQL.format(source="pg", cap=100)}
SELECT request_id, crawl_id, endpoint, page_no, n_posts, posts_before FROM kept WHERE is_kept"""

CRAWL_HEALTH_REPORT_SQL = f"""WITH {_PAGES_SQL}, {_RULES_SQL.format(source="pg", cap=100)},
reasons AS (
  SELECT *, CASE WHEN prev_after = false THEN 'end_of_listing'
                 WHEN posts_before >= 100 THEN 'cap_reached'
                 WHEN status <> 200 THEN 'error_status'
                 WHEN n_posts IS NULL THEN 'bad_body'
                 ELSE 'empty_page' END AS reason
  FROM kept)
SELECT crawl_id, min(endpoint) AS endpoint, count(*) AS pages,
  count(*) FILTER (WHERE is_kept) AS kept_pages,
  CAST(coalesce(sum(n_posts) FILTER (WHERE is_kept), 0) AS BIGINT) AS kept_posts,
  coalesce(arg_min(reason, page_no) FILTER (WHERE NOT is_kept), 'last_page') AS stop_reason,
  count(*) - count(*) FILTER (WHERE is_kept) AS pages_after_stop
FROM reasons GROUP BY crawl_id"""

MONTHLY_LANDING_INGEST_SQL = f"""WITH {_PAGES_SQL},
fp AS (SELECT pg.*, f.source AS feed, f.max_posts AS cap,
              min(pg.fetched_at) OVER (PARTITION BY pg.crawl_id) AS first_fetch
       FROM pg JOIN feed_sources f ON pg.endpoint = f.endpoint),
{_RULES_SQL.format(source="fp", cap="cap")},
ch AS ({_children_sql("(SELECT * FROM kept WHERE is_kept)", "request_id, feed, first_fetch")})
SELECT request_id, position, id, subreddit, title, selftext, author, created_utc, score, num_comments,
  upvote_ratio, link_flair_text, permalink, url, subreddit_subscribers, feed AS source,
  CAST(date_trunc('month', first_fetch) AS DATE) AS run_month
FROM ch"""

LANDING_CSV_EXPORT_SQL = f"""WITH {P.LANDED_CTES_SQL}
SELECT {", ".join(LANDING_COLUMNS)}, CAST(date_trunc('month', landed_at) AS DATE) AS run_month FROM lp"""
