"""Issues raised in the discussions below posts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ..functions.taxonomy import UNCATEGORIZED, Taxonomy, category_hits, split_labels
from ..functions.text import fold
from ..operators.dedup import first_per_group
from ..operators.labels import route_uncategorized
from ..session import ensure_checkpoint_dir
from ..sources.standing import refill
from . import pipeline as P
from .layers import define_gold_views, new_layers

GONE = ("[deleted]", "[removed]")


def is_gone(value) -> Column:
    """Whether a name or text is the mark of deleted content; null is not."""
    return F.coalesce(fold(value).isin(*GONE), F.lit(False))


def current_comments(landed: DataFrame) -> DataFrame:
    """Each comment as it landed last; of equally late rows the one with the higher score."""
    order = {"_late": -F.unix_micros("landed_at"), "_unscored": F.col("score").isNull(), "_low": -F.col("score")}
    rest = [c for c in landed.columns if c not in ("comment_id", "landed_at", "score")]
    return first_per_group(landed.withColumns(order), ["comment_id"], [*order, *rest]).select(landed.columns)


def comment_categories(body: str, taxonomy: Taxonomy) -> Column:
    """The categories whose keywords a comment holds; none if it is gone."""
    return F.when(F.col(body).isNull() | is_gone(body), F.array().cast("array<string>")).otherwise(
        category_hits(F.lower(body), taxonomy))


def _labels(categories: Column) -> Column:
    """Categories as labels; a name that holds commas gives several."""
    return F.array_distinct(split_labels(F.array_join(categories, ",")))


def labelled(landed_comments: DataFrame, landed_posts: DataFrame, taxonomy: Taxonomy) -> tuple[DataFrame, DataFrame]:
    """Current comments and current posts, each with its array of ``labels``."""
    comments = current_comments(landed_comments).select(
        "comment_id", "post_id", "parent_id", _labels(comment_categories("body", taxonomy)).alias("labels"))
    posts = P.with_issue_text(P.current_posts(landed_posts)).select(
        F.col("id").alias("post_id"), _labels(category_hits(F.lower("issue"), taxonomy)).alias("post_labels"))
    return comments, posts


def mentions_of(comments: DataFrame, posts: DataFrame) -> DataFrame:
    """Comments and threads per label, and the threads whose post doesn't have it."""
    threads = comments.select("post_id", F.explode("labels").alias("issue")).groupBy("post_id", "issue").agg(
        F.count(F.lit(1)).alias("comments"))
    only = ~F.coalesce(F.array_contains("post_labels", F.col("issue")), F.lit(False))
    return threads.join(posts, "post_id", "left").groupBy("issue").agg(
        F.sum("comments").alias("comments"), F.count(F.lit(1)).alias("threads"), F.count_if(only).alias("comment_only_threads"))


def comment_issue_mentions(spark: SparkSession, root: str) -> DataFrame:
    """Problems that are reported in comments, also where the post is about something else."""
    return mentions_of(*labelled(P.load(spark, root, "landed_comments"), P.load_landed(spark, root), P.load_taxonomy_table(spark, root)))


def raised_by(comments: DataFrame) -> DataFrame:
    """For each comment the nearest one with labels, itself or above it: (comment_id, source).

    ``source`` is null if there is none: the chain of answers ends, leads to a
    comment that isn't there, or runs in a circle. Every round doubles the
    number of steps that a comment looks up, so chains of any depth take few.
    """
    ensure_checkpoint_dir(comments.sparkSession)
    found = F.size("labels") > 0
    state = comments.select("comment_id", F.when(found, F.col("comment_id")).alias("source"),
                            F.when(~found, F.col("parent_id")).alias("above")).checkpoint()
    steps, total = 1, state.count()
    while steps <= total and not state.where("above IS NOT NULL").isEmpty():
        upper = state.select(F.col("comment_id").alias("above"), F.col("source").alias("_source"), F.col("above").alias("_above"))
        state = state.join(upper, "above", "left").select(
            "comment_id", F.coalesce("source", "_source").alias("source"), F.col("_above").alias("above")).checkpoint()
        steps *= 2
    return state.select("comment_id", "source")


def discussion_of(comments: DataFrame, posts: DataFrame) -> DataFrame:
    """Comments and threads per label, each comment counted where its discussion began."""
    ensure_checkpoint_dir(comments.sparkSession)
    comments = comments.checkpoint()
    sources = comments.select(F.col("comment_id").alias("source"), F.col("labels").alias("raised"))
    by = (comments.select("comment_id", "post_id").join(raised_by(comments), "comment_id").join(sources, "source", "left")
          .groupBy("post_id", "raised").agg(F.count(F.lit(1)).alias("comments")).join(posts, "post_id", "left"))
    post = F.when(F.size("post_labels") > 0, F.col("post_labels")).otherwise(F.array(F.lit(UNCATEGORIZED)))
    threads = by.select("post_id", "comments", F.explode(F.coalesce("raised", post)).alias("issue")).groupBy(
        "post_id", "issue").agg(F.sum("comments").alias("comments"))
    return threads.groupBy("issue").agg(F.sum("comments").alias("comments"), F.count(F.lit(1)).alias("threads"))


def issue_discussion_volume(spark: SparkSession, root: str) -> DataFrame:
    """How much is said about each issue, following answers up to the comment that raised it."""
    return discussion_of(*labelled(P.load(spark, root, "landed_comments"), P.load_landed(spark, root), P.load_taxonomy_table(spark, root)))


def categories_from_comments(posts: DataFrame, comments: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """The category that most comments of each post name: (user_id, issue_category, comments).

    Ties go to the category that comes first in the taxonomy. Posts whose
    comments name none are left out.
    """
    rank = F.array_position(F.array(*map(F.lit, taxonomy.names)), F.col("issue_category"))
    named = comments.select(F.col("post_id").alias("user_id"), F.explode(comment_categories("body", taxonomy)).alias("issue_category"))
    counts = named.groupBy("user_id", "issue_category").agg(F.count(F.lit(1)).alias("comments"))
    best = counts.groupBy("user_id").agg(F.max(F.struct("comments", -rank, "issue_category")).alias("best"))
    return best.join(posts.select("user_id").distinct(), "user_id", "left_semi").select(
        "user_id", "best.issue_category", "best.comments")


def uncategorized_posts_from_comments(spark: SparkSession, root: str) -> DataFrame:
    """Categorize posts without an issue by their comments, in the enriched table, and report them."""
    database, taxonomy = new_layers(spark, "from_comments"), P.load_taxonomy_table(spark, root)
    define_gold_views(spark, database)
    enriched, _ = refill(P.enriched_from_root(spark, root), f"{database}.enriched")
    found = categories_from_comments(route_uncategorized(enriched), current_comments(P.load(spark, root, "landed_comments")), taxonomy)
    new = found.select(F.col("user_id").alias("id"), F.col("issue_category").alias("_found"))
    category = F.when(F.col("issue_category") == UNCATEGORIZED, F.coalesce("_found", "issue_category")).otherwise(F.col("issue_category"))
    refill(enriched.join(new, "id", "left").withColumn("issue_category", category), f"{database}.enriched")
    return found
