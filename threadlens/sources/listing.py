"""Captured listing responses: flattening and the paging stop rules.

A crawl pages through one listing endpoint.  The live loop stops at an
error, an empty page, a missing cursor or once enough posts were seen; the
same rules are applied here to a table of captured responses with one
window per crawl, so any number of crawls is processed in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F, types as T

from ..functions.text import prefix_permalink
from ..schemas import LANDING_FIELDS

SITE_BASE = "https://forum.example"
DEFAULT_MAX_POSTS = 100

# Fields read from each child post, by exact name.
_POST = T.StructType([T.StructField(n, t, True) for n, t in LANDING_FIELDS if n != "source"])
LISTING_BODY = T.StructType([T.StructField("data", T.StructType([
    T.StructField("after", T.StringType(), True),
    T.StructField("children", T.ArrayType(T.StructType([
        T.StructField("data", _POST, True)])), True),
]), True)])
# The stop rules need only the cursor and the number of children.
_PAGE_SHAPE = T.StructType([T.StructField("data", T.StructType([
    T.StructField("after", T.StringType(), True),
    T.StructField("children", T.ArrayType(T.StringType()), True),
]), True)])


def parse_listing(pages: DataFrame, body_col: str = "body", base: str = SITE_BASE,
                  keep=("request_id", "crawl_id", "endpoint", "page_no")) -> DataFrame:
    """One row per child post of every page whose body holds a children list."""
    parsed = pages.select(*keep, F.from_json(F.col(body_col), LISTING_BODY).alias("__b"))
    rows = parsed.select(*keep, F.posexplode(F.col("__b.data.children")).alias("position", "__c"))
    post = [F.col(f"__c.data.{n}").alias(n) for n, _ in LANDING_FIELDS if n not in ("permalink", "source")]
    out = rows.select(*keep, F.col("position").cast("int").alias("position"), *post,
                      prefix_permalink(F.col("__c.data.permalink"), base).alias("permalink"),
                      F.col("endpoint").alias("source"))
    order = list(keep) + ["position"] + [n for n, _ in LANDING_FIELDS]
    return out.select(*order)


def page_flags(pages: DataFrame, body_col: str = "body") -> DataFrame:
    """Adds n_posts (NULL when the body has no children list) and has_after."""
    shape = F.from_json(F.col(body_col), _PAGE_SHAPE)
    return (pages.withColumn("__s", shape)
                 .withColumn("n_posts", F.size(F.col("__s.data.children"), ).cast("int"))
                 .withColumn("n_posts", F.when(F.col("__s.data.children").isNotNull(), F.col("n_posts")))
                 .withColumn("has_after", F.col("__s.data.after").isNotNull())
                 .drop("__s"))


def apply_stop_rules(flagged: DataFrame, max_posts: Column | int = DEFAULT_MAX_POSTS,
                     crawl: str = "crawl_id") -> DataFrame:
    """Adds kept, posts_before and stop_reason (for pages not kept).

    One window per crawl ordered by page number: a page is kept when it is a
    non-empty 200 page with a children list, every earlier page was kept and
    had a cursor, and earlier pages held fewer than ``max_posts`` children.
    """
    cap = F.lit(max_posts) if isinstance(max_posts, int) else max_posts
    ok = (F.col("status") == 200) & F.col("n_posts").isNotNull() & (F.col("n_posts") > 0)
    w_before = (Window.partitionBy(crawl).orderBy("page_no")
                .rowsBetween(Window.unboundedPreceding, -1))
    w_prev = Window.partitionBy(crawl).orderBy("page_no")
    broken = (~(ok & F.col("has_after"))).cast("int")
    df = (flagged.withColumn("__ok", ok)
                 .withColumn("__broken_before", F.coalesce(F.max(broken).over(w_before), F.lit(0)))
                 .withColumn("posts_before", F.coalesce(
                     F.sum(F.coalesce(F.col("n_posts"), F.lit(0))).over(w_before), F.lit(0)).cast("bigint"))
                 .withColumn("__prev_after", F.lag("has_after").over(w_prev)))
    kept = F.col("__ok") & (F.col("__broken_before") == 0) & (F.col("posts_before") < cap)
    reason = (F.when(F.col("__prev_after") == F.lit(False), "end_of_listing")
               .when(F.col("posts_before") >= cap, "cap_reached")
               .when(F.col("status") != 200, "error_status")
               .when(F.col("n_posts").isNull(), "bad_body")
               .otherwise("empty_page"))
    return (df.withColumn("kept", kept)
              .withColumn("stop_reason", F.when(~F.col("kept"), reason))
              .drop("__ok", "__broken_before", "__prev_after"))


def cap_listing_pages(pages: DataFrame, max_posts: Column | int = DEFAULT_MAX_POSTS) -> DataFrame:
    """The pages the paging loop would have kept, with n_posts and posts_before."""
    return (apply_stop_rules(page_flags(pages), max_posts)
            .filter(F.col("kept"))
            .select("request_id", "crawl_id", "endpoint", "page_no", "n_posts", "posts_before"))


def crawl_health(pages: DataFrame, max_posts: Column | int = DEFAULT_MAX_POSTS) -> DataFrame:
    """Per crawl: pages, kept pages and posts, why it stopped, pages after the stop."""
    ruled = apply_stop_rules(page_flags(pages), max_posts)
    first_stop = F.min_by("stop_reason", F.when(~F.col("kept"), F.col("page_no")))
    return (ruled.groupBy("crawl_id")
                 .agg(F.min("endpoint").alias("endpoint"),
                      F.count(F.lit(1)).alias("pages"),
                      F.count(F.when(F.col("kept"), 1)).alias("kept_pages"),
                      F.coalesce(F.sum(F.when(F.col("kept"), F.col("n_posts"))), F.lit(0))
                       .cast("bigint").alias("kept_posts"),
                      first_stop.alias("stop_reason"))
                 .select("crawl_id", "endpoint", "pages", "kept_pages", "kept_posts",
                         F.coalesce("stop_reason", F.lit("last_page")).alias("stop_reason"),
                         (F.col("pages") - F.col("kept_pages")).alias("pages_after_stop")))


def union_sources(feeds: dict[str, DataFrame]) -> DataFrame:
    """Append per-feed frames, labelling each row with its feed."""
    out = None
    for label, df in feeds.items():
        df = df.withColumn("source", F.lit(label))
        out = df if out is None else out.unionByName(df)
    if out is None:
        raise ValueError("no feeds given")
    return out
