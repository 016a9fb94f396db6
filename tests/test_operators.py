"""Operators on small rows built here, including odd ones."""

import datetime as dt
import itertools
import json
import os
import random

from pyspark.sql import functions as F

from threadlens.functions.taxonomy import load_taxonomy
from threadlens.functions.extract import load_models
from threadlens.operators import quality as Q
from threadlens.operators.activity import feed_overlap
from threadlens.operators.analytics import label_pairs
from threadlens.operators.clusters import repost_clusters
from threadlens.operators.dedup import (dense_rank_duplicates, first_per_group, keep_smallest_key,
                                        smallest_id_per_content)
from threadlens.operators.merge import field_conflicts, merge_coalesce
from threadlens.operators.snapshots import landed_to_state, merge_snapshots, snapshot_rows
from threadlens.plans import pipeline as P
from threadlens.schemas import HISTORY_TEXT, LANDED
from threadlens.sources.listing import cap_listing_pages, crawl_health, parse_listing

T0 = dt.datetime(2024, 1, 1)


def landed_row(id_, title, body=None, author=None, created=1704067200.0, score=1,
               comments=None, landed=T0, source="F_new", url=None, subreddit="Orvex", flair=None):
    return (id_, subreddit, title, body, author, created, score, comments, None, flair,
            f"https://forum.example/r/{id_}", url, None, source, landed)


def test_merge_coalesce_fresh_wins_and_nulls_pair(spark):
    history = spark.createDataFrame([
        ("a1", "A4 coolant", "at 85k", "ann", "3"), ("a2", "ECU", None, "[deleted]", "5"),
        (None, "h-null", None, "x", "1"), ("a1", "dup", None, None, "2")],
        "id string, title string, selftext string, author string, num_comments string")
    fresh = spark.createDataFrame([
        ("a1", "A4 coolant", None, None, "4", 7), ("a4", "new", "b", "cy", "9", 1),
        (None, "f-null", "body", None, None, 2)],
        "id string, title string, selftext string, author string, num_comments string, score int")
    out = merge_coalesce(history, fresh)
    assert out.columns == ["id", "title", "selftext", "author", "num_comments"]
    rows = sorted(out.collect(), key=lambda r: (str(r.id), r.title))
    by = [(r.id, r.title, r.selftext, r.author, r.num_comments) for r in rows]
    assert ("a1", "A4 coolant", "at 85k", "ann", "4") in by
    assert ("a1", "A4 coolant", None, None, "4") in by  # second history a1 meets the same fresh row
    assert (None, "f-null", "body", "x", "1") in by  # NULL key matches NULL key
    assert ("a2", "ECU", None, "[deleted]", "5") in by and ("a4", "new", "b", "cy", "9") in by
    assert len(by) == 5


def test_field_conflicts(spark):
    h = spark.createDataFrame([("a", "t1", "x"), ("a", "t1", None), ("b", "same", "y"), (None, "n", "n")],
                              "id string, title string, author string")
    f = spark.createDataFrame([("a", "T1", "x"), ("b", "same", "z"), (None, "m", "m")],
                              "id string, title string, author string")
    got = sorted(tuple(r) for r in field_conflicts(h, f, ["title", "author"]).collect())
    assert got == [("a", "title", "t1", "T1"), ("a", "title", "t1", "T1"), ("b", "author", "y", "z")]


def test_first_per_group_and_smallest_id(spark):
    df = spark.createDataFrame([
        ("a2", "t", "b", 1), ("a1", "t", "b", 5), ("a1", "t", "b", 3), ("z", None, None, 1),
        ("y", None, None, 2), ("c", "t", "B", 1)], "id string, title string, selftext string, n int")
    kept = first_per_group(df, ["title", "selftext"], ["id", "n"])
    got = sorted((r.id, r.title, r.selftext, r.n) for r in kept.collect())
    assert got == [("a1", "t", "b", 3), ("c", "t", "B", 1), ("y", None, None, 2)]
    assert sorted(tuple(r) for r in first_per_group(kept, ["title", "selftext"], ["id", "n"]).collect()) == \
        sorted(tuple(r) for r in kept.collect())
    sm = sorted((r.title, r.selftext, r.id) for r in smallest_id_per_content(df).collect()
                if r.title is not None)
    assert sm == [("t", "B", "c"), ("t", "b", "a1")]


def test_keep_smallest_key_folds_and_keeps_ties(spark):
    df = spark.createDataFrame([
        ("b", "Hello"), ("a", "hello  "), ("a", "hello"), ("c", "other"), (None, "x"), ("d", "X"),
        ("e", "Hello ")], "id string, issue string")
    got = sorted((str(r.id), r.issue) for r in keep_smallest_key(df, "issue").collect())
    assert got == [("None", "x"), ("a", "hello"), ("a", "hello  "), ("c", "other")]
    again = keep_smallest_key(keep_smallest_key(df, "issue"), "issue")
    assert sorted((str(r.id), r.issue) for r in again.collect()) == got


def test_dense_rank_duplicates(spark):
    df = spark.createDataFrame([("b", "T"), ("a", "t "), ("c", "t"), ("c", "T"), ("x", "u"), ("x", "u")],
                               "id string, user_issue string")
    got = sorted(tuple(r) for r in dense_rank_duplicates(df, "user_issue").select("id", "rank_issue").collect())
    assert got == [("b", 2), ("c", 3), ("c", 3)]


def test_dense_rank_hot_group_brute_force(spark):
    rnd = random.Random(11)
    rows = [(f"k{rnd.randrange(600):04d}", "Hot text ") for _ in range(1500)]
    rows += [(None, "hot TEXT"), (None, "hot text"), ("k0001", "HOT TEXT")]
    rows += [(f"z{rnd.randrange(40)}", rnd.choice(["a", "b", "c", None])) for _ in range(200)]
    df = spark.createDataFrame(rows, "id string, user_issue string").repartition(7)
    got = sorted(((r.id, r.user_issue, r.rank_issue) for r in
                  dense_rank_duplicates(df, "user_issue").select("id", "user_issue", "rank_issue").collect()),
                 key=repr)
    groups = {}
    for i, t in rows:
        groups.setdefault(None if t is None else t.lower().rstrip(" "), set()).add(i)
    want = []
    for i, t in rows:
        keys = sorted(groups[None if t is None else t.lower().rstrip(" ")], key=lambda k: (k is not None, k or ""))
        rank = keys.index(i) + 1
        if rank > 1:
            want.append((i, t, rank))
    assert got == sorted(want, key=repr)


def test_snapshot_merge_is_order_independent(spark):
    runs = [dt.datetime(2024, m, 1, 0, 0, 5) for m in (1, 2, 3)]
    rows = [
        landed_row("p1", "t", comments=1, score=1, landed=runs[0], source="A"),
        landed_row("p1", "t", comments=4, score=2, landed=runs[1], source="A"),
        landed_row("p1", "t", comments=4, score=2, landed=runs[1], source="B"),
        landed_row("p1", "t", comments=None, score=9, landed=runs[1], source="C"),
        landed_row("p2", "u", comments=None, score=3, landed=runs[2], source="A"),
        landed_row("p2", "u", comments=None, score=3, landed=runs[2], source="A"),
        landed_row("p2", "u", comments=2, score=1, landed=runs[0], source="A"),
    ]
    landed = spark.createDataFrame(rows, LANDED)
    whole = sorted(tuple(r) for r in snapshot_rows(merge_snapshots(landed_to_state(landed))).collect())
    by_id = {r[0]: r for r in whole}
    assert by_id["p1"][13] == "A" and by_id["p1"][7] == 4 and by_id["p1"][16] == 2
    assert by_id["p1"][15] == runs[0]
    assert by_id["p2"][14] == runs[2] and by_id["p2"][16] == 2
    months = [landed.filter(F.col("landed_at") == r) for r in runs]
    for order in itertools.permutations(range(3)):
        state = None
        for i in order + (order[0],):  # re-merging a month changes nothing
            batch = landed_to_state(months[i])
            state = merge_snapshots(batch if state is None else state.unionByName(batch))
        assert sorted(tuple(r) for r in snapshot_rows(state).collect()) == whole


def test_label_pairs_brute_force(spark):
    random.seed(3)
    sets = [[random.choice("abcdef") for _ in range(random.randint(0, 6))] for _ in range(40)]
    df = spark.createDataFrame([(s,) for s in sets], "labels array<string>")
    got = [sorted((p.a, p.b) for p in r[0]) for r in df.select(label_pairs("labels", "a", "b")).collect()]
    want = [sorted(itertools.combinations(sorted(set(s)), 2)) for s in sets]
    assert got == want


def test_feed_overlap_counts_distinct_pairs(spark):
    rows = [landed_row("p1", "t", source=s) for s in ("A", "B", "C", "B")] + \
           [landed_row("p1", "t", source="A", landed=dt.datetime(2024, 2, 1)),
            landed_row("p2", "t", source="A")]
    got = sorted(tuple(r) for r in feed_overlap(spark.createDataFrame(rows, LANDED)).collect())
    assert got == [("A", "B", 1), ("A", "C", 1), ("B", "C", 1)]


def enriched_rows(spark, rows):
    schema = ("id string, author string, num_of_comments int, url string, user_issue string, "
              "issue_raise_date timestamp, issue_category string, car_model string, year_model int, "
              "mileage int, dwh_create_date timestamp")
    full = [r + (None,) * (11 - len(r)) for r in rows]
    return spark.createDataFrame(full, schema)


def test_quality_checks(spark):
    as_of = "2025-06-01 00:00:00"
    ok_time = dt.datetime(2024, 1, 1)
    df = enriched_rows(spark, [
        ("x1", "ann", 1, "u1", "t1", ok_time), (None, "bob", 1, "u2", "t2", ok_time),
        ("x2", "cy", 1, None, "t3", ok_time), ("X1 ", "di", 1, "", "t4", ok_time),
        (None, None, 1, "u5", "t5", ok_time), (" y", "[Deleted]", 1, "u6", "t6", ok_time),
        ("z ", "[deleted]", 1, "u7", "t7", dt.datetime(1990, 1, 1)),
        ("w", "n/a", 1, "u8", "T1", dt.datetime(1989, 12, 31, 23, 59, 59)),
        ("v", "", 1, "u9", "t9", dt.datetime(2025, 6, 1, 0, 0, 1)),
        ("v2", "e", 1, "u10", "t10", dt.datetime(2025, 6, 1)), ("v3", "f", 1, "u11", "t11", None)])
    missing = sorted((r.check_column, r.id) for r in Q.dq_missing_values(df).collect())
    assert missing == [("id", None), ("id", None), ("url", "x2")]
    assert sorted(tuple(r) for r in Q.dq_repeated_keys(df).collect()) == [("x1", 2)]
    assert [r.id for r in Q.dq_untrimmed(df).collect()] == [" y"]
    assert sorted(r.id for r in Q.dq_untrimmed(df, exact=True).collect()) == [" y", "X1 ", "z "]
    assert sorted(str(r.id) for r in Q.dq_deleted_authors(df).collect()) == [" y", "None", "z "]
    assert [(r.id, r.rank_issue) for r in Q.dq_duplicate_texts(df).collect()] == [("x1", 2)]
    assert sorted(r.id for r in Q.dq_date_range(df, as_of).collect()) == ["v", "v3", "w"]
    report = {r.check_name: (r.check_no, r.failures, r.passed) for r in Q.quality_report(df, as_of).collect()}
    assert report == {"null_id": (1, 2, False), "repeated_id": (2, 1, False), "untrimmed_id": (3, 1, False),
                      "deleted_author": (4, 3, False), "null_url": (5, 1, False),
                      "duplicate_text": (6, 1, False), "date_out_of_range": (7, 3, False)}


def page(crawl, no, n, after="c", status=200, body=None):
    if body is None:
        children = [{"kind": "t3", "data": {"id": f"{crawl}{no}{i}", "title": "t", "score": i,
                                            "created_utc": 1704067200.5, "permalink": f"/r/x/{i}"}}
                    for i in range(n)]
        body = json.dumps({"kind": "Listing", "data": {"after": after, "children": children}})
    return (crawl * 100 + no, crawl, "/r/X/new", no, status, T0, body)


PAGES = "request_id bigint, crawl_id bigint, endpoint string, page_no int, status int, fetched_at timestamp, body string"


def test_paging_stop_rules(spark):
    pages = [
        page(1, 0, 100), page(1, 1, 100),
        page(2, 0, 60), page(2, 1, 60), page(2, 2, 60),
        page(3, 0, 40, after=None), page(3, 1, 40),
        page(4, 0, 40), page(4, 1, 0, status=429, body='{"error": 429}'), page(4, 2, 40),
        page(5, 0, 0), page(5, 1, 40),
        page(6, 0, 10), page(6, 1, 0, body='{"data": {"children": [{"data": {"id"'),
        page(7, 0, 10, body=json.dumps({"data": {"children": [{"data": {"id": "a"}}]}})),
    ]
    df = spark.createDataFrame(pages, PAGES)
    kept = cap_listing_pages(df, 100)
    per_crawl = {}
    for r in kept.collect():
        per_crawl.setdefault(r.crawl_id, 0)
        per_crawl[r.crawl_id] += r.n_posts
    assert per_crawl == {1: 100, 2: 120, 3: 40, 4: 40, 6: 10, 7: 1}
    health = {r.crawl_id: (r.pages, r.kept_pages, r.kept_posts, r.stop_reason, r.pages_after_stop)
              for r in crawl_health(df, 100).collect()}
    assert health == {1: (2, 1, 100, "cap_reached", 1), 2: (3, 2, 120, "cap_reached", 1),
                      3: (2, 1, 40, "end_of_listing", 1), 4: (3, 1, 40, "error_status", 2),
                      5: (2, 0, 0, "empty_page", 2), 6: (2, 1, 10, "bad_body", 1),
                      7: (1, 1, 1, "last_page", 0)}


def test_parse_listing_fields(spark):
    body = json.dumps({"data": {"after": None, "children": [
        {"data": {"id": "a", "title": "Ünïcödé “q”", "permalink": "/r/x/a", "score": -3,
                  "created_utc": 1.5, "upvote_ratio": None}},
        {"data": {"id": "b", "selftext": ""}}]}})
    df = spark.createDataFrame([(1, 9, "/r/x/new", 0, 503, T0, body), (2, 9, "/r/x/new", 1, 200, T0, "<html>")], PAGES)
    rows = parse_listing(df).collect()
    assert [(r.position, r.id, r.title, r.score, r.permalink, r.source) for r in rows] == [
        (0, "a", "Ünïcödé “q”", -3, "https://forum.example/r/x/a", "/r/x/new"),
        (1, "b", None, None, "https://forum.example", "/r/x/new")]
    assert rows[1].selftext == "" and rows[0].created_utc == 1.5


def test_repost_clusters_brute_force(spark):
    random.seed(11)
    titles = ["Hello", "hello ", "other", "Other", "x", "y"]
    bodies = [None, "", "a body long enough to link two posts together!!", "short",
              "A BODY LONG ENOUGH TO LINK TWO POSTS TOGETHER!!  "]
    posts = [(f"p{i:03d}", random.choice(titles), random.choice(bodies)) for i in range(60)]
    df = spark.createDataFrame(posts, "id string, title string, selftext string")
    got = {r.id: (r.cluster_id, r.cluster_size) for r in repost_clusters(df).collect()}

    def fold(s):
        return (s or "").rstrip(" ").lower()
    parent = {p[0]: p[0] for p in posts}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x
    for a, b in itertools.combinations(posts, 2):
        same_text = fold((a[1] or "") + " " + (a[2] or "")) == fold((b[1] or "") + " " + (b[2] or ""))
        same_body = a[2] is not None and b[2] is not None and len(fold(a[2])) >= 40 and fold(a[2]) == fold(b[2])
        if same_text or same_body:
            ra, rb = find(a[0]), find(b[0])
            parent[max(ra, rb)] = min(ra, rb)
    comps = {}
    for p in posts:
        comps.setdefault(find(p[0]), []).append(p[0])
    want = {m: (min(ms), len(ms)) for ms in comps.values() for m in ms}
    assert got == want


def test_history_schema_is_text(spark):
    assert all(f.dataType.simpleString() == "string" for f in HISTORY_TEXT.fields)


def test_config_tables_load_in_order(spark, taxonomy_df, models_df):
    tax = load_taxonomy(taxonomy_df)
    assert tax.names[0] == "Engine" and tax.names[3] == "Wheels, Tires, Alignment"
    assert load_models(models_df)[:3] == ("R3", "R5", "V5")
    assert P.MAX_EPOCH_SECONDS > 0


def test_outer_join_suffixes_and_null_keys(spark):
    from threadlens.operators.merge import outer_join
    history = spark.createDataFrame([("a", "h1", 1), (None, "hn", 2), ("a", "h2", 3)],
                                    "id string, title string, only_h int")
    fresh = spark.createDataFrame([("a", "f1", "x"), (None, "fn", "y"), ("b", "fb", "z")],
                                  "id string, title string, only_f string")
    out = outer_join(history, fresh)
    assert out.columns == ["id", "title_csv", "only_h", "title_json", "only_f"]
    got = sorted((tuple(r) for r in out.collect()), key=repr)
    want = sorted([("a", "h1", 1, "f1", "x"), ("a", "h2", 3, "f1", "x"), (None, "hn", 2, "fn", "y"),
                   ("b", None, None, "fb", "z")], key=repr)
    assert got == want


def test_keyword_overlap_brute_force(spark, scratch_dir):
    from threadlens.plans.posts import taxonomy_keyword_overlap
    # A made-up taxonomy with an empty keyword, a keyword shared by two
    # categories, non-ASCII text and a repeated row.
    rows = [("A", 1, "ac", 1), ("A", 1, "", 2), ("B", 2, "rack", 1), ("B", 2, "ac", 2),
            ("C", 3, "20″ rim", 1), ("D", 4, "rim", 1), ("D", 4, "rim", 1), ("E", 5, "ü", 1),
            ("F", 6, "glühbirne", 1)]
    spark.createDataFrame(rows, "category string, category_rank int, keyword string, keyword_rank int") \
        .write.parquet(os.path.join(scratch_dir, "issue_keywords.parquet"))
    got = sorted(tuple(r) for r in taxonomy_keyword_overlap(spark, scratch_dir).collect())
    kws = sorted({(c, k) for c, _, k, _ in rows})
    want = sorted({(ka, ca, kb, cb) for ca, ka in kws for cb, kb in kws if ca != cb and ka in kb})
    assert got == want


def test_keep_smallest_key_joins_on_ready_columns(spark):
    df = spark.createDataFrame([("b", "Text "), ("a", "text"), ("c", None), (None, None)], "id string, t string")
    kept = keep_smallest_key(df, "t")
    assert {tuple(r) for r in kept.collect()} == {("a", "text"), (None, None)}
    joins = [line for line in kept._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Join" in line]
    assert joins and not any("lower(" in line for line in joins)


def test_snapshots_are_filtered_and_joined_by_id_without_more_work(spark):
    # Made-up landings of two posts.
    rows = [landed_row("a", "t", comments=1), landed_row("a", "t", comments=2), landed_row(None, "t", comments=3)]
    posts = snapshot_rows(merge_snapshots(landed_to_state(spark.createDataFrame(rows, LANDED))))
    lost = posts.where("id IS NULL")
    assert [r.num_comments for r in lost.collect()] == [3]
    plan = lost._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Aggregate") < plan.index("Filter")  # the filter lies below
    plan = posts.groupBy("id").count()._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
