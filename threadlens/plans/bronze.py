"""Bronze-layer jobs: typed export, snapshots, merge, dedup, loads, audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..functions.text import INTEGER_PATTERN
from ..operators.clean import KEY_WIDTH, normalize_columns
from ..operators.dedup import smallest_id_per_content
from ..operators.merge import field_conflicts
from ..session import job_dir
from ..sources.tables import write_table
from . import pipeline as P
from .layers import layers_of, load_bronze_merged, load_bronze_staged

TEXT_FIELDS = ("subreddit", "title", "selftext", "author", "link_flair_text", "permalink", "url")


def read_history_csv(spark: SparkSession, root: str) -> DataFrame:
    """The historical export with declared types and missing tokens as NULL."""
    return P.typed_history(P.load(spark, root, "history_posts"))


def post_snapshot_upsert(spark: SparkSession, root: str) -> DataFrame:
    """One current row per post: the newest landing wins.

    All runs are merged at once here; ``operators.snapshots.upsert_snapshots``
    merges one run (or any batch) into a stored current table with the same
    result.
    """
    return P.current_posts(P.load_landed(spark, root))


def merge_history_fresh(spark: SparkSession, root: str) -> DataFrame:
    """Typed export merged with each post's current snapshot, fresh values first."""
    history = read_history_csv(spark, root)
    return P.merged_history_fresh(history, post_snapshot_upsert(spark, root))


def dedup_exact_content(spark: SparkSession, root: str) -> DataFrame:
    """One row per exact (title, selftext) with its smallest id."""
    return smallest_id_per_content(P.load_landed(spark, root))


def history_fresh_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Text fields where the export and the current snapshot disagree."""
    history = read_history_csv(spark, root)
    return field_conflicts(history, post_snapshot_upsert(spark, root), TEXT_FIELDS)


def staging_reject_rows(spark: SparkSession, root: str, write: bool = True) -> DataFrame:
    """Staging rows the staged load drops or alters, one row per reason.

    The report is also kept as a quarantine table beside bronze.
    """
    df = normalize_columns(P.load(spark, root, "history_posts"))
    cu = F.col("created_utc")
    reasons = F.array(
        F.when(F.col("id").isNull(), F.lit("null_id")),
        F.when(F.length("id") > KEY_WIDTH, F.lit("id_cut")),
        F.when(cu.isNotNull() & ~cu.rlike(INTEGER_PATTERN), F.lit("created_utc_unreadable")))
    out = df.select(F.explode(F.array_compact(reasons)).alias("reason"),
                    "id", F.col("created_utc").cast("string").alias("created_utc"))
    if write:
        path = job_dir(spark, "layers", root) + "/bronze_quarantine"
        write_table(out, path, "replace")
        return spark.read.parquet(path)
    return out


def bronze_merged_load(spark: SparkSession, root: str) -> DataFrame:
    """Refill the bronze table with the export merged with snapshots, deduplicated and cast."""
    return load_bronze_merged(spark, layers_of(spark, root), P.load(spark, root, "history_posts"), P.load_landed(spark, root))


def bronze_staged_load(spark: SparkSession, root: str) -> DataFrame:
    """Refill the same bronze table from the staging table, without deduplication."""
    return load_bronze_staged(spark, layers_of(spark, root), P.load(spark, root, "history_posts"))


# ---- the same results in SQL (DuckDB, source tables as views) -------------

READ_HISTORY_CSV_SQL = f"""WITH {P.LANDED_CTES_SQL}
SELECT * FROM typed_hist"""

POST_SNAPSHOT_UPSERT_SQL = f"""WITH {P.LANDED_CTES_SQL}
SELECT * FROM snap"""

MERGE_HISTORY_FRESH_SQL = f"""WITH {P.LANDED_CTES_SQL}
{P.MERGE_HISTORY_FRESH_SQL_BODY}"""

DEDUP_EXACT_CONTENT_SQL = f"""WITH {P.LANDED_CTES_SQL}
SELECT title, selftext, min(id) AS id FROM lp GROUP BY title, selftext"""

HISTORY_FRESH_CONFLICTS_SQL = f"""WITH {P.LANDED_CTES_SQL},
pairs AS (SELECT h.id, {", ".join(f"h.{c} AS h_{c}, s.{c} AS f_{c}" for c in TEXT_FIELDS)}
          FROM typed_hist h JOIN snap s ON h.id = s.id WHERE h.id IS NOT NULL)
{" UNION ALL ".join(f"SELECT id, '{c}' AS column_name, h_{c} AS history_value, f_{c} AS fresh_value FROM pairs WHERE h_{c} IS NOT NULL AND f_{c} IS NOT NULL AND h_{c} <> f_{c}" for c in TEXT_FIELDS)}"""

_STAGED_INT = "' *[+-]?[0-9]+ *'"

STAGING_REJECT_ROWS_SQL = f"""
SELECT 'null_id' AS reason, id, created_utc FROM history_posts WHERE id IS NULL
UNION ALL
SELECT 'id_cut', id, created_utc FROM history_posts WHERE length(id) > 30
UNION ALL
SELECT 'created_utc_unreadable', id, created_utc FROM history_posts
WHERE created_utc IS NOT NULL AND NOT regexp_full_match(created_utc, {_STAGED_INT})"""

BRONZE_STAGED_LOAD_SQL = f"""
SELECT substr(id, 1, 30) AS id, subreddit, title, selftext, author,
  CASE WHEN regexp_full_match(created_utc, {_STAGED_INT}) THEN TRY_CAST(trim(created_utc) AS BIGINT) END AS created_utc,
  num_comments, upvote_ratio, link_flair_text, permalink, url, subreddit_subscribers, source
FROM history_posts WHERE id IS NOT NULL"""

BRONZE_MERGED_LOAD_SQL = f"""WITH {P.LAYER_CTES_SQL}
SELECT * FROM bronze"""
