"""Jobs over comments against plain versions, on small rows made up for the test."""

import random
from collections import Counter, defaultdict
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from threadlens.functions.taxonomy import load_taxonomy
from threadlens.plans import comments as C
from threadlens.plans import erasure

from .conftest import data_root

KIND = "comment_id long, post_id string, parent_id long, author string, body string, created_utc double, score long, landed_at timestamp"


def _at(month):
    return datetime(2025, month, 1, tzinfo=timezone.utc)


def test_the_current_comment_landed_last_with_the_highest_score(spark):
    rows = [(1, "p", None, "a", "old", 1.0, 9, _at(1)), (1, "p", None, "a", "late", 1.0, None, _at(2)),
            (1, "p", None, "a", "late, liked", 1.0, 2, _at(2)), (2, "p", 1, None, "b", 1.0, -1, _at(1)),
            (2, "p", 1, None, "a", 1.0, -1, _at(1)), (2, "p", 1, None, "a", 1.0, -1, _at(1))]
    landed = spark.createDataFrame(rows, KIND)
    assert sorted((r.comment_id, r.body) for r in C.current_comments(landed).collect()) == [(1, "late, liked"), (2, "a")]


def test_discussions_are_followed_up_to_their_issue(spark):
    rng = random.Random(6)
    rows = {i: (f"p{i % 7}", rng.choice([None, 999, rng.randrange(i), i - 1] if i else [None]), rng.choice([[]] * 5 + [["Engine"], ["Engine", "Leaks"]]))
            for i in range(300)}
    rows |= {400 + i: ("p1", 399 + i if i else None, []) for i in range(150)}  # a deep chain
    rows |= {600: ("p2", 601, []), 601: ("p2", 602, []), 602: ("p2", 600, []), 603: ("p9", 600, [])}  # a circle
    posts = {"p1": ["Wheels"], "p2": [], "p3": ["Engine"]}

    def labels(i):
        seen, own = set(), rows[i][0]
        while i in rows and i not in seen:
            if rows[i][2]:
                return rows[i][2]
            seen.add(i)
            i = rows[i][1]
        return posts.get(own) or ["Uncategorized"]

    volume, threads, mentions, spoken = Counter(), defaultdict(set), Counter(), defaultdict(set)
    for i, (post, _, own) in rows.items():
        for label in labels(i):
            volume[label] += 1
            threads[label].add(post)
        for label in own:
            mentions[label] += 1
            spoken[label].add(post)
    comments = spark.createDataFrame([(i, *r) for i, r in rows.items()], "comment_id long, post_id string, parent_id long, labels array<string>")
    labelled = spark.createDataFrame(list(posts.items()), "post_id string, post_labels array<string>")
    assert {r.issue: (r.comments, r.threads) for r in C.discussion_of(comments, labelled).collect()} == {
        x: (n, len(threads[x])) for x, n in volume.items()}
    assert {r.issue: r[1:] for r in C.mentions_of(comments, labelled).collect()} == {
        x: (n, len(spoken[x]), sum(x not in posts.get(p, []) for p in spoken[x])) for x, n in mentions.items()}


def test_posts_take_the_category_that_most_comments_name(spark):
    taxonomy = load_taxonomy(spark.createDataFrame(
        [("Wheels, Tires", 1, "rim"), ("Engine", 2, "misfire"), ("Gone", 3, "deleted")], "category string, category_rank int, keyword string"))
    bodies = {"a": ["rim", "Misfire!", "misfire and rim", "nothing"], "b": ["[Deleted] ", None, "fine"], "c": ["misfire"], "x": ["rim"]}
    comments = spark.createDataFrame([(p, b) for p, held in bodies.items() for b in held], "post_id string, body string")
    posts = spark.createDataFrame([("a",), ("a",), ("b",), ("c",), ("d",)], "user_id string")
    assert sorted(map(tuple, C.categories_from_comments(posts, comments, taxonomy).collect())) == [
        ("a", "Wheels, Tires", 2), ("c", "Engine", 1)]


def test_content_that_is_gone_is_erased_everywhere(spark):
    rows = [("a", "ann", "text", 1), ("a", "[Deleted] ", "text", 2), ("a", "ann", "[removed]", 2), ("b", "[deleted]", "x", 1), ("b", "bo", "x", 2)]
    landed = spark.createDataFrame([(i, a, t, _at(m)) for i, a, t, m in rows], "id string, author string, selftext string, landed_at timestamp")
    gone = erasure.gone_items(landed, "id", "selftext")
    assert list(map(tuple, gone.collect())) == [("a", True, True)]
    stored = spark.createDataFrame([("a", "ann", ""), ("a", None, "[removed]"), ("b", "bo", "x"), (None, "x", "y")],
                                   "id string, author string, selftext string")
    assert sorted(map(tuple, erasure.erase(stored, gone, "id", "selftext").collect()), key=str) == sorted([
        ("a", "[deleted]", "[deleted]", True, True), ("a", None, "[removed]", False, False), ("b", "bo", "x", False, False),
        (None, "x", "y", False, False)], key=str)


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_a_second_erasure_finds_nothing(spark, scratch_dir, scale):
    found = erasure.erase_deleted_content(spark, data_root(scale), f"{scratch_dir}/once")
    assert found.count() == found.where(F.col("authors_erased") + F.col("texts_erased") > 0).count() > 0
    assert erasure.erase_deleted_content(spark, f"{scratch_dir}/once", f"{scratch_dir}/twice").isEmpty()


def test_comment_reports_over_tables(spark):
    root = data_root("sf0.001")
    total = C.current_comments(spark.read.parquet(f"{root}/landed_comments.parquet")).count()
    said = {r.issue: r.comments for r in C.comment_issue_mentions(spark, root).collect()}
    volume = {r.issue: r.comments for r in C.issue_discussion_volume(spark, root).collect()}
    assert sum(volume.values()) >= total and all(volume[x] >= n for x, n in said.items())
    assert not C.uncategorized_posts_from_comments(spark, root).where("issue_category = 'Uncategorized'").count()
