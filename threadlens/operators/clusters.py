"""Repost clusters: connected components of posts sharing a text.

Posts and the texts they carry form a bipartite graph (post -> folded full
text, post -> folded long body).  Components are found by min-label
propagation: every round each text takes the smallest label of its posts,
then each post the smallest label of its texts.  Links are never expanded
into post pairs, so a text shared by a million posts costs a million edges,
not a trillion.  Each round is two partially aggregated group-bys and two
joins (adaptive execution splits a hot text's join partition); the label
table is checkpointed to the shared checkpoint folder every round so the
lineage stays short and a lost executor recomputes one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ..functions.text import concat_text, fold
from ..session import ensure_checkpoint_dir


def text_links(posts: DataFrame, min_body: int = 40) -> DataFrame:
    """(id, key) edges: the folded full text, and the folded body if long enough."""
    full = F.concat(F.lit("t:"), fold(concat_text("title", "selftext")))
    body = fold("selftext")
    long_body = F.when(F.length(body) >= min_body, F.concat(F.lit("b:"), body))
    keys = F.array_compact(F.array(full, long_body))
    return posts.select("id", F.explode(keys).alias("key"))


def connected_labels(edges: DataFrame) -> DataFrame:
    """(id, label) with label the smallest id of the id's component."""
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    edges = edges.checkpoint()
    labels = edges.select("id").distinct().withColumn("label", F.col("id")).checkpoint()
    while True:
        key_label = (edges.join(labels, "id")
                          .groupBy("key").agg(F.min("label").alias("klabel")))
        offered = (edges.join(key_label, "key")
                        .groupBy("id").agg(F.min("klabel").alias("offer")))
        updated = (labels.join(offered, "id", "left")
                         .select("id", F.least("label", F.coalesce("offer", "label")).alias("label"),
                                 (F.col("offer") < F.col("label")).alias("__moved")))
        updated = updated.checkpoint()
        moved = updated.filter(F.col("__moved")).limit(1).count()
        labels = updated.drop("__moved")
        if moved == 0:
            return labels


def repost_clusters(posts: DataFrame, min_body: int = 40) -> DataFrame:
    """id, cluster_id (smallest id of its component) and cluster_size."""
    labels = connected_labels(text_links(posts, min_body))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (labels.join(sizes, "label")
                  .select("id", F.col("label").alias("cluster_id"), "cluster_size"))
