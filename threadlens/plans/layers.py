"""The standing layers: declared tables, and gold views defined once over them.

A layer database holds the tables ``bronze``, ``silver_base`` and ``enriched``
and the seven gold views. Each load refills a table; the views are read from
whatever the enriched table holds at that time, and need no new definition.
With a metastore, all of it outlives the session.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..functions.calendar import utc_month
from ..functions.taxonomy import UNCATEGORIZED, Taxonomy, with_categories
from ..functions.text import sql_string
from ..operators.clean import cast_bronze_staged, normalize_columns
from ..operators.changes import version_changes
from ..schemas import BASE, BRONZE, ENRICHED, GOLD_RENAMES
from ..session import job_dir
from ..sources.standing import create_standing_table, refill
from ..sources.tables import KeyCheckError
from . import pipeline as P

log = logging.getLogger(__name__)

LAYERS = {"bronze": BRONZE, "silver_base": BASE, "enriched": ENRICHED}

_GOLD_COLUMNS = ", ".join(f"{a} AS {b}" for a, b in GOLD_RENAMES)
_LABELS = ("(SELECT *, explode(filter(transform(split(issue_category, ','), x -> trim(x)), x -> x <> '')) AS issue "
           "FROM {db}.categorized)")
# UTC whatever the session's time zone.
_DAY = "date_from_unix_date(CAST(floor(unix_micros(issue_raise_date) / 86400000000) AS INT))"

GOLD_VIEWS = {
    "categorized": f"SELECT {_GOLD_COLUMNS} FROM {{db}}.enriched WHERE issue_category <> {sql_string(UNCATEGORIZED)}",
    "uncategorized": f"SELECT {_GOLD_COLUMNS} FROM {{db}}.enriched WHERE issue_category = {sql_string(UNCATEGORIZED)}",
    "top_issues": f"SELECT issue, count(*) AS mentions FROM {_LABELS} GROUP BY issue",
    "top_models": "SELECT car_model, count(*) AS mentions FROM {db}.categorized WHERE car_model IS NOT NULL GROUP BY car_model",
    "trending_issues": f"SELECT {_DAY} AS issue_date, issue, count(*) AS mentions FROM {_LABELS} "
                       f"WHERE issue_raise_date IS NOT NULL GROUP BY {_DAY}, issue",
    "engagement_per_issue": "SELECT issue, sum(num_of_comments) div nullif(count(num_of_comments), 0) AS avg_comments, "
                            f"sum(num_of_comments) AS total_comments, count(*) AS total_mentions FROM {_LABELS} GROUP BY issue",
    "issue_split_summary": f"SELECT issue, count(DISTINCT user_id) AS customers_with_issue FROM {_LABELS} GROUP BY issue",
}


def create_layers(spark: SparkSession, database: str, folder: str) -> str:
    """Create the layer tables from their declared columns, where they don't exist yet; returns ``database``."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for name, schema in LAYERS.items():
        create_standing_table(spark, f"{database}.{name}", schema, f"{folder}/{database}/{name}")
    return database


def layers_of(spark: SparkSession, root: str) -> str:
    """The layer database that the jobs over one folder of source tables share."""
    folder = job_dir(spark, "layers", root)
    return create_layers(spark, f"threadlens_{folder.rsplit('/', 1)[1]}", folder)


def new_layers(spark: SparkSession, job: str) -> str:
    """Empty layers of their own for one run of a job."""
    run = f"{job}_{uuid.uuid4().hex}"
    return create_layers(spark, run, job_dir(spark, job, run))


def define_gold_views(spark: SparkSession, database: str) -> None:
    """Define, or replace, the seven gold views over the enriched table of a layer database."""
    for name, query in GOLD_VIEWS.items():
        spark.sql(f"CREATE OR REPLACE VIEW {database}.{name} AS {query.format(db=database)}")


def view_row_counts(spark: SparkSession, database: str) -> DataFrame:
    """The number of rows each gold view has now, counted in one job."""
    counts = [spark.table(f"{database}.{name}").agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(name).alias("view_name"), "row_count") for name in GOLD_VIEWS]
    rows = counts[0]
    for more in counts[1:]:
        rows = rows.unionByName(more)
    return rows


def load_bronze_merged(spark: SparkSession, database: str, history: DataFrame, landed: DataFrame) -> DataFrame:
    """Refill bronze with the export merged with the landed posts, without repeats."""
    return refill(P.bronze_merged(history, landed), f"{database}.bronze")[0]


def load_bronze_staged(spark: SparkSession, database: str, staging: DataFrame) -> DataFrame:
    """Refill bronze from the staging table as it is, with columns cast."""
    return refill(cast_bronze_staged(normalize_columns(staging)), f"{database}.bronze")[0]


def load_enriched(spark: SparkSession, database: str, taxonomy: Taxonomy, models: tuple[str, ...], as_of) -> DataFrame:
    """Refill the enriched table from bronze; ``KeyCheckError`` if an id is missing or repeated."""
    rows = P.enriched_from_bronze(spark.table(f"{database}.bronze"), taxonomy, models, as_of)
    return refill(rows, f"{database}.enriched", key="id")[0]


def _load_without_and_with_newest_run(spark: SparkSession, root: str, database: str) -> Iterator[DataFrame]:
    """Load the layers twice, as a monthly refresh does; gives the enriched rows of each load.

    A load with missing or repeated ids is logged with the table that lists
    them. Its rows come too, but the enriched table stays as it was.
    """
    history, landed = P.load(spark, root, "history_posts"), P.load_landed(spark, root)
    newest = landed.agg(F.max(utc_month("landed_at"))).collect()[0][0]
    taxonomy, models, as_of = P.load_taxonomy_table(spark, root), P.load_model_list(spark, root), P.default_as_of(spark, root)
    for posts in (landed.where(utc_month("landed_at") < F.lit(newest)), landed):
        load_bronze_merged(spark, database, history, posts)
        try:
            rows = load_enriched(spark, database, taxonomy, models, as_of)
        except KeyCheckError as err:
            log.error("%s; the enriched table and the gold views keep their rows", err)
            rows = spark.read.schema(ENRICHED).parquet(err.rejected)
        yield rows


def monthly_refresh_changes(spark: SparkSession, root: str) -> DataFrame:
    """How the newest landing run changes each issue's published mentions.

    The gold views are defined once, before the first load, and read after
    each.
    """
    database = new_layers(spark, "monthly_refresh")
    define_gold_views(spark, database)
    # A frame keeps the version of the table that it was made from.
    before, after = (spark.table(f"{database}.top_issues") for _ in _load_without_and_with_newest_run(spark, root, database))
    none = F.lit(0).cast("long")
    return (before.select("issue", F.col("mentions").alias("before"), none.alias("after"))
            .unionByName(after.select("issue", none.alias("before"), F.col("mentions").alias("after"))).groupBy("issue")
            .agg(F.sum("before").alias("mentions_before"), F.sum("after").alias("mentions_after"))
            .withColumn("change", F.col("mentions_after") - F.col("mentions_before")))


def enriched_reload_changes(spark: SparkSession, root: str) -> DataFrame:
    """The posts that the newest landing run adds to the enriched table, removes from it or changes."""
    old, new = _load_without_and_with_newest_run(spark, root, new_layers(spark, "reload"))
    return version_changes(old.drop("dwh_create_date"), new.drop("dwh_create_date"), "id")


def bronze_loader_comparison(spark: SparkSession, root: str) -> DataFrame:
    """How many rows each post id has in bronze after either of its two loaders."""
    database = new_layers(spark, "bronze_loaders")
    history = P.load(spark, root, "history_posts")
    load_bronze_merged(spark, database, history, P.load_landed(spark, root))
    merged = spark.table(f"{database}.bronze").select("id", F.lit(1).alias("merged"), F.lit(0).alias("staged"))
    load_bronze_staged(spark, database, history)
    staged = spark.table(f"{database}.bronze").select("id", F.lit(0).alias("merged"), F.lit(1).alias("staged"))
    return merged.unionByName(staged).groupBy("id").agg(
        F.sum("merged").alias("merged_rows"), F.sum("staged").alias("staged_rows"))


def retag_enriched(spark: SparkSession, database: str, taxonomy: Taxonomy) -> DataFrame:
    """Tag the stored posts by a revised taxonomy; returns those whose categories change.

    Only ``issue_category`` changes, from the texts that the enriched table
    holds; bronze and silver aren't rebuilt, and the gold views show the new
    categories. Returns id, old_categories and new_categories, repeats kept.
    """
    stored = spark.table(f"{database}.enriched")
    tagged = with_categories(stored, "user_issue", taxonomy, "new_categories")
    refill(tagged.withColumn("issue_category", F.col("new_categories")), f"{database}.enriched")
    return tagged.where(~F.col("issue_category").eqNullSafe(F.col("new_categories"))).select(
        "id", F.col("issue_category").alias("old_categories"), "new_categories")


# ---- the same results in SQL (DuckDB, source tables as views) -------------

BRONZE_LOADER_COMPARISON_SQL = f"""WITH {P.LAYER_CTES_SQL},
both_loads AS (
  SELECT id, 1 AS m, 0 AS s FROM bronze
  UNION ALL SELECT substr(id, 1, 30), 0, 1 FROM history_posts WHERE id IS NOT NULL)
SELECT id, CAST(sum(m) AS BIGINT) AS merged_rows, CAST(sum(s) AS BIGINT) AS staged_rows
FROM both_loads GROUP BY id"""
