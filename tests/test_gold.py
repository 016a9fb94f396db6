"""Gold reports on small made-up rows with worked-out results."""

from threadlens.functions.taxonomy import load_taxonomy
from threadlens.plans import gold, trace
from threadlens.plans import pipeline as P
from threadlens.plans.pipeline import typed_history
from threadlens.schemas import HISTORY_TEXT, LANDED

from .conftest import data_root


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_top_posts_rank_ties_and_missing_counts(spark):
    rows = [("b", "t", "u2", 5), ("a", "t", "u1", 5), ("c", "t", None, None), ("d", "t", "u4", 9), ("d", "t", "u4", 9)]
    posts = spark.createDataFrame([(*r, "Engine, Wheels, Engine" if r[0] == "a" else "Engine") for r in rows],
                                  "user_id string, user_issue string, source_url string, num_of_comments int, issue_category string")
    top = gold.top_posts_of(posts, 4)
    assert _rows(top) == [("Engine", 1, "d", 9, "u4"), ("Engine", 2, "d", 9, "u4"), ("Engine", 3, "a", 5, "u1"),
                          ("Engine", 4, "b", 5, "u2"), ("Wheels", 1, "a", 5, "u1")]
    assert _rows(gold.top_posts_of(posts))[4] == ("Engine", 5, "c", None, None)
    # Each task drops all but its first posts before the shuffle.
    plan = top._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan[plan.index("Exchange"):]


def test_every_source_post_has_one_fate(spark):
    post = lambda i, title, body, **more: tuple(({"id": i, "title": title, "selftext": body} | more).get(f.name) for f in HISTORY_TEXT.fields)
    history = spark.createDataFrame([
        post("b", "Misfire", "today"), post("b", "Misfire", "today"), post("c", "Misfire", "today", author="x"),
        post("a", "MISFIRE", "today  "), post("d", "Nice", None), post("e", "Nice", ""), post(None, "Lost", "")], HISTORY_TEXT)
    taxonomy = load_taxonomy(spark.createDataFrame([("Engine", 1, "misfire")], "category string, category_rank int, keyword string"))
    # An empty text of the export means a missing one, so d and e are equal.
    assert _rows(trace.trace_posts(typed_history(history), spark.createDataFrame([], LANDED), taxonomy)) == sorted([
        ("a", "categorized", "a"), ("b", "text_repeat", "a"), ("b", "exact_repeat", "a"), ("c", "exact_repeat", "a"),
        ("d", "uncategorized", "d"), ("e", "exact_repeat", "d"), (None, "null_id", None)], key=str)


def test_filters_on_tags_read_them_ready_made(spark):
    plan = P.categorized_from_root(spark, data_root("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert "issue_category" in plan and "Contains(" not in plan and "contains(" not in plan


def test_label_counts_do_not_read_stored_texts(spark):
    plan = gold.top_issues(spark, data_root("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "digest" in plan and "issue#" not in plan[plan.index("FileScan"):].split("ReadSchema")[0]
