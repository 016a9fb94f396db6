"""Standing tables and views: refills, failed checks, and views defined once."""


import uuid

import pytest
from pyspark.sql import functions as F

from threadlens.functions.taxonomy import load_taxonomy
from threadlens.plans import gold, layers
from threadlens.schemas import ENRICHED
from threadlens.sources.standing import create_standing_table, refill
from threadlens.sources.tables import KeyCheckError

from .conftest import data_root


@pytest.fixture()
def table(spark, scratch_dir):
    spark.sql("CREATE DATABASE IF NOT EXISTS standing")
    name = f"standing.t{uuid.uuid4().hex}"
    create_standing_table(spark, name, spark.createDataFrame([], "id string, n long").schema, scratch_dir)
    return name


def _rows(spark, name):
    return sorted(map(tuple, spark.table(name).collect()))


def test_a_view_shows_each_version_and_old_frames_keep_theirs(spark, table):
    spark.sql(f"CREATE VIEW {table}_view AS SELECT count(*) AS c, sum(n) AS s FROM {table}")
    readings = [spark.table(f"{table}_view")]
    for rows in ([("a", 1), ("b", 2)], [("c", 5)]):
        # Columns are matched by name, and others left out.
        refill(spark.createDataFrame([(n, i, 0) for i, n in rows], "n int, id string, more int"), table)
        readings.append(spark.table(f"{table}_view"))
    assert [tuple(r.first()) for r in readings] == [(0, None), (2, 3), (1, 5)]
    assert _rows(spark, table) == [("c", 5)]


def test_a_failed_key_check_keeps_the_old_rows_and_lists_the_keys(spark, table):
    refill(spark.createDataFrame([("a", 1)], "id string, n long"), table, key="id")
    bad = spark.createDataFrame([("x", 1), ("X ", 2), ("y", 3), (None, 4)], "id string, n long")
    with pytest.raises(KeyCheckError) as err:
        refill(bad, table, key="id")
    assert _rows(spark, table) == [("a", 1)]
    assert {r.key for r in spark.read.parquet(err.value.offending).collect()} == {"x", None}
    assert spark.read.parquet(err.value.rejected).count() == 4


def test_a_refill_that_dies_keeps_the_old_rows(spark, table):
    refill(spark.createDataFrame([("a", 1)], "id string, n long"), table)
    with pytest.raises(Exception, match="made to fail"):
        refill(spark.range(1000).select(F.raise_error(F.lit("made to fail")).cast("string").alias("id"), F.lit(1).alias("n")), table)
    assert _rows(spark, table) == [("a", 1)]


def test_faulty_rows_are_counted_while_they_are_written(spark, table):
    rows = spark.createDataFrame([("a", 1), (" b", None), (None, -3)], "id string, n long")
    _, counts = refill(rows, table, checks={"no_id": F.col("id").isNull(), "untrimmed": F.col("id").startswith(" "),
                                            "negative": F.col("n") < 0})
    assert counts == {"rows": 3, "no_id": 1, "untrimmed": 1, "negative": 1}


def _posts(spark, posts):
    """Enriched rows made up for the test: (id, text, category, comments, time)."""
    return spark.createDataFrame(posts, "id string, user_issue string, issue_category string, num_of_comments int, t string").select(
        *[(F.to_timestamp("t") if f.name == "issue_raise_date" else F.col(f.name) if f.name in (
            "id", "user_issue", "issue_category", "num_of_comments") else F.lit(None)).cast(f.dataType).alias(f.name)
          for f in ENRICHED.fields])


def test_gold_views_and_their_worked_out_rows(spark):
    db = layers.new_layers(spark, "views_test")
    layers.define_gold_views(spark, db)
    assert {r.view_name: r.row_count for r in layers.view_row_counts(spark, db).collect()} == dict.fromkeys(layers.GOLD_VIEWS, 0)
    refill(_posts(spark, [("a", "x", "Engine, Wheels", 3, "2025-01-31 23:59:59"), ("b", "y", "Engine", None, "2025-01-31 00:00:00"),
                          ("c", "z", "Engine", 4, None), ("d", "w", "Uncategorized", 9, "2025-02-01 00:00:00")]), f"{db}.enriched")
    read = lambda name: sorted(map(tuple, spark.table(f"{db}.{name}").collect()), key=str)
    assert read("top_issues") == [("Engine", 3), ("Wheels", 1)]
    assert read("engagement_per_issue") == [("Engine", 3, 7, 3), ("Wheels", 3, 3, 1)]
    assert [(str(d), i, n) for d, i, n in read("trending_issues")] == [("2025-01-31", "Engine", 2), ("2025-01-31", "Wheels", 1)]
    assert [r[0] for r in read("uncategorized")] == ["d"] and len(read("categorized")) == 3
    assert spark.table(f"{db}.categorized").columns[:4] == ["user_id", "username", "num_of_comments", "source_url"]


def test_retagging_changes_tags_alone_and_settles(spark):
    db = layers.new_layers(spark, "retag_test")
    layers.define_gold_views(spark, db)
    refill(_posts(spark, [("a", "Noisy FAN", "Uncategorized", 1, None), ("b", "rim bent, fan", "Wheels", 2, None),
                          ("c", "nothing", "Uncategorized", 3, None)]), f"{db}.enriched")
    others = lambda: sorted(map(tuple, spark.table(f"{db}.enriched").drop("issue_category").collect()))
    before = others()
    taxonomy = load_taxonomy(spark.createDataFrame(
        [("Wheels", 1, "rim"), ("Climate", 2, "fan")], "category string, category_rank int, keyword string"))
    assert sorted(map(tuple, layers.retag_enriched(spark, db, taxonomy).collect())) == [
        ("a", "Uncategorized", "Climate"), ("b", "Wheels", "Wheels, Climate")]
    assert others() == before
    assert {r.user_id for r in spark.table(f"{db}.categorized").collect()} == {"a", "b"}
    assert layers.retag_enriched(spark, db, taxonomy).isEmpty()


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_monthly_refresh_ends_at_the_published_mentions(spark, scale):
    rows = layers.monthly_refresh_changes(spark, data_root(scale)).collect()
    assert all(r.change == r.mentions_after - r.mentions_before for r in rows)
    if any(r.change for r in rows):
        assert {(r.issue, r.mentions_after) for r in rows if r.mentions_after} == {
            tuple(r) for r in gold.top_issues(spark, data_root(scale)).collect()}
