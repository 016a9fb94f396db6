"""Streaming jobs resume from their checkpoints without losing or repeating rows.

Landed files arrive in three batches; after each, the streamed result must
equal the batch computation over everything landed so far, and a run with
no new files must change nothing.
"""

import datetime as dt
import glob
import os
import shutil
import tempfile

from pyspark.sql import functions as F

from threadlens.operators.snapshots import snapshot_rows, upsert_snapshots
from threadlens.plans import pipeline as P
from threadlens.schemas import LANDED, LANDING_COLUMNS
from threadlens.streaming import jobs

from .conftest import data_root


def _row(pid, title, body, landed, comments=1, score=1):
    return (pid, "Forum", title, body, "someone", 1_700_000_000.0, score, comments, 0.9, None,
            f"https://forum.example/r/Forum/comments/{pid}/", "https://img.example/x", 1000, "Forum_new",
            landed)


# Made-up posts for the test.  The second batch repeats a post with a later
# snapshot, repeats a row exactly, and adds a post with a NULL body.
BATCHES = [
    [_row("p1", "battery drains", "overnight", dt.datetime(2024, 1, 1, 0, 0, 5)),
     _row("p2", "hello", "just bought one", dt.datetime(2024, 1, 1, 0, 0, 5))],
    [_row("p1", "battery drains", "overnight", dt.datetime(2024, 2, 1, 0, 0, 5), comments=9),
     _row("p2", "hello", "just bought one", dt.datetime(2024, 1, 1, 0, 0, 5)),
     _row("p3", "rattle", None, dt.datetime(2024, 2, 1, 0, 0, 5))],
    [_row("p4", "BATTERY warning", "and a rattle", dt.datetime(2024, 3, 1, 0, 0, 5))],
]


def _land(spark, folder, n, rows, scratch):
    out = os.path.join(scratch, f"write-{n}")
    spark.createDataFrame(rows, LANDED).coalesce(1).write.parquet(out)
    part = glob.glob(os.path.join(out, "part-*.parquet"))[0]
    shutil.copy(part, os.path.join(folder, f"batch-{n}.parquet"))


def _sorted(rows):
    return sorted((tuple(r) for r in rows), key=repr)


def _expected_counts(spark, rows, taxonomy):
    labelled = jobs._labels_of(spark.createDataFrame(rows, LANDED), taxonomy)
    pairs = labelled.select("id", F.explode("labels").alias("issue")).distinct()
    return pairs.groupBy("issue").agg(F.count(F.lit(1)).alias("posts"))


def test_streams_resume_without_loss_or_repeats(spark):
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    # The keyword table sits beside the landed files; the glob keeps it out
    # of the stream.
    shutil.copy(os.path.join(data_root("sf0.001"), "issue_keywords.parquet"), landing)
    taxonomy = P.load_taxonomy_table(spark, landing)
    glob_ = "batch-*.parquet"
    seen = []
    for n, rows in enumerate(BATCHES):
        _land(spark, landing, n, rows, scratch)
        seen += rows
        for _ in range(2):
            staged = jobs.incremental_landing_stream(spark, landing, os.path.join(scratch, "inc"),
                                                     file_glob=glob_)
            assert _sorted(staged.collect()) == _sorted(spark.createDataFrame(seen, LANDED).collect())

            current = jobs.streaming_post_upsert(spark, landing, os.path.join(scratch, "ups"),
                                                 file_glob=glob_)
            want = snapshot_rows(upsert_snapshots(spark.createDataFrame(seen, LANDED)))
            assert _sorted(current.collect()) == _sorted(want.collect())

            counts = jobs.streaming_issue_counts(spark, landing, os.path.join(scratch, "cnt"),
                                                 file_glob=glob_)
            assert _sorted(counts.collect()) == _sorted(_expected_counts(spark, seen, taxonomy).collect())
    last = jobs.streaming_post_upsert(spark, landing, os.path.join(scratch, "ups"), file_glob=glob_)
    p1 = last.filter(F.col("id") == "p1").collect()[0]
    assert p1.num_comments == 9 and p1.runs == 2
    assert last.select(*LANDING_COLUMNS).count() == 4


def test_streams_read_a_table_of_part_files_whole(spark, scratch_dir):
    root = data_root("sf0.001")
    single = spark.read.parquet(f"{root}/landed_posts.parquet")
    single.repartition(3).write.parquet(f"{scratch_dir}/tables/landed_posts.parquet")
    spark.read.parquet(f"{root}/issue_keywords.parquet").write.parquet(f"{scratch_dir}/tables/issue_keywords.parquet")
    for name in ("incremental_landing_stream", "streaming_post_upsert", "streaming_issue_counts", "streaming_trending_issues"):
        run = getattr(jobs, name)
        parts = run(spark, f"{scratch_dir}/tables", workdir=f"{scratch_dir}/{name}-parts")
        whole = run(spark, root, workdir=f"{scratch_dir}/{name}-whole")
        assert parts.count() > 0
        assert parts.exceptAll(whole).isEmpty() and whole.exceptAll(parts).isEmpty(), name
