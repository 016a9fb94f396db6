"""Activity metrics over landed rows and current snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from ..functions.calendar import (iso_weekday, months_between_starts, utc_date, utc_hour,
                                  utc_month)
from ..functions.text import epoch_to_timestamp
from .analytics import label_pairs


def posting_activity(landed: DataFrame, grain: str = "month") -> DataFrame:
    """Posts, upvotes and comments per period, each id once at its highest counts."""
    per_post = landed.groupBy("id").agg(
        F.min("created_utc").alias("created_utc"),
        F.max("score").alias("score"),
        F.max("num_comments").alias("num_comments"))
    ts = epoch_to_timestamp("created_utc")
    period = F.trunc(utc_date(ts), grain)
    return (per_post.groupBy(period.alias("period"))
                    .agg(F.count(F.lit(1)).alias("posts"),
                         F.sum("score").cast("bigint").alias("total_score"),
                         F.sum("num_comments").cast("bigint").alias("total_comments")))


def late_arrivals(landed: DataFrame) -> DataFrame:
    run_month = utc_month("landed_at")
    post_month = utc_month(epoch_to_timestamp("created_utc"))
    return (landed.select(run_month.alias("run_month"),
                          months_between_starts(run_month, post_month).alias("months_late"), "id")
                  .groupBy("run_month", "months_late")
                  .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("id").alias("posts")))


def feed_yield(landed: DataFrame) -> DataFrame:
    """Rows, distinct posts and never-seen-before posts per (feed, run month).

    One partially aggregated count per (feed, run month, post); the post's
    first run month is then a window over its own aggregated rows, which
    number at most feeds x runs, so even a post landed very often forms a
    small group.
    """
    rows = landed.select("source", "id", utc_month("landed_at").alias("run_month"))
    per_feed = rows.groupBy("source", "run_month", "id").agg(F.count(F.lit(1)).alias("n"))
    first = F.min("run_month").over(Window.partitionBy("id"))
    joined = per_feed.withColumn("first_month", first)
    return joined.groupBy("source", "run_month").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("posts"),
        F.count(F.when(F.col("first_month") == F.col("run_month"), 1)).alias("new_posts"))


def feed_overlap(landed: DataFrame) -> DataFrame:
    """Unordered pairs of feeds listing the same post in the same run."""
    sets = (landed.groupBy(utc_month("landed_at").alias("run"), "id")
                  .agg(F.collect_set("source").alias("feeds"))
                  .filter(F.size("feeds") > 1))
    pairs = sets.select(F.explode(label_pairs(F.col("feeds"), "feed_a", "feed_b")).alias("p"))
    return (pairs.groupBy(F.col("p.feed_a").alias("feed_a"), F.col("p.feed_b").alias("feed_b"))
                 .agg(F.count(F.lit(1)).alias("shared_posts")))


def subscriber_trend(landed: DataFrame) -> DataFrame:
    per_run = (landed.filter(F.col("subreddit_subscribers").isNotNull())
                     .groupBy("subreddit", utc_month("landed_at").alias("run_month"))
                     .agg(F.max("subreddit_subscribers").alias("subscribers")))
    w = Window.partitionBy("subreddit").orderBy("run_month")
    return per_run.withColumn("growth", F.col("subscribers") - F.lag("subscribers").over(w))


def engagement_growth(landed: DataFrame) -> DataFrame:
    per_run = (landed.groupBy("id", utc_month("landed_at").alias("run_month"))
                     .agg(F.max("num_comments").alias("num_comments"),
                          F.max("score").alias("score")))
    w = Window.partitionBy("id").orderBy("run_month")
    return (per_run
            .withColumn("comments_delta", F.col("num_comments") - F.lag("num_comments").over(w))
            .withColumn("score_delta", F.col("score") - F.lag("score").over(w)))


def author_summary(posts: DataFrame) -> DataFrame:
    ts = epoch_to_timestamp("created_utc")
    return (posts.filter(F.col("author").isNotNull())
                 .groupBy("author")
                 .agg(F.count(F.lit(1)).alias("posts"),
                      F.sum("score").cast("bigint").alias("total_score"),
                      F.sum("num_comments").cast("bigint").alias("total_comments"),
                      F.min(ts).alias("first_post"), F.max(ts).alias("last_post"),
                      F.count_distinct("subreddit").alias("forums")))


def weekly_pattern(posts: DataFrame) -> DataFrame:
    ts = epoch_to_timestamp("created_utc")
    return (posts.groupBy(iso_weekday(utc_date(ts)).alias("day_of_week"),
                          utc_hour(ts).alias("hour"))
                 .agg(F.count(F.lit(1)).alias("posts")))
