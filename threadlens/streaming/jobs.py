"""Streaming jobs over landed records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..functions.calendar import utc_date
from ..functions.taxonomy import Taxonomy, classify_keywords
from ..functions.text import concat_text, epoch_to_timestamp
from ..operators.labels import post_label_set
from ..operators.snapshots import landed_to_state, merge_snapshots, snapshot_rows
from ..plans import pipeline as P
from ..schemas import LANDED
from ..session import job_dir
from ..sources.tables import path_exists
from .increments import BatchIncrements


def landed_stream(spark: SparkSession, folder: str, file_glob: str | None = "landed_posts.parquet",
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed records as a stream of Parquet files with the declared schema.

    ``folder`` holds the table; ``file_glob`` names it (the default is the
    landed table of a table folder; pass None to take every file of a
    landing folder). A table may be one file or a folder of part files.
    """
    reader = spark.readStream.schema(LANDED)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if not file_glob:
        return reader.parquet(folder)
    # As a pattern, the path takes in a single file as well as a folder's files.
    pattern = file_glob if set(file_glob) & set("*?[{") else f"{file_glob[:-1]}[{file_glob[-1]}]"
    return reader.parquet(f"{folder}/{pattern}")


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def _labels_of(df: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    text = F.lower(concat_text("title", "selftext"))
    return df.withColumn("labels", post_label_set(classify_keywords(text, taxonomy)))


# ---- append to staging -----------------------------------------------------

def append_to_staging(stream: DataFrame, staging: str, checkpoint: str) -> None:
    """Append every unprocessed file's rows, unchanged, to the staging table."""
    _run(stream.writeStream.format("parquet").option("path", staging), checkpoint)


def incremental_landing_stream(spark: SparkSession, root: str, workdir: str | None = None,
                               file_glob: str | None = "landed_posts.parquet") -> DataFrame:
    """Append newly landed records to staging, stop when caught up; returns staging."""
    workdir = workdir or job_dir(spark, "incremental_landing", root)
    append_to_staging(landed_stream(spark, root, file_glob), f"{workdir}/staging",
                      f"{workdir}/checkpoint")
    return spark.read.schema(LANDED).parquet(f"{workdir}/staging")


# ---- current-post upsert -----------------------------------------------------

def streaming_post_upsert(spark: SparkSession, root: str, workdir: str | None = None,
                          file_glob: str | None = "landed_posts.parquet",
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Merge landed records into the current-post table by id.

    Each batch stores only its own reduced rows. The merge gives the same
    table in any order, so reading merges the increments.
    """
    workdir = workdir or job_dir(spark, "streaming_post_upsert", root)
    table = BatchIncrements(f"{workdir}/current")

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        table.write(merge_snapshots(landed_to_state(batch)), batch_id)

    stream = landed_stream(spark, root, file_glob, max_files_per_trigger)
    _run(stream.writeStream.foreachBatch(merge_batch), f"{workdir}/checkpoint")
    empty = merge_snapshots(landed_to_state(spark.createDataFrame([], LANDED)))
    return snapshot_rows(merge_snapshots(table.read(spark, empty.schema)))


# ---- running label counts ----------------------------------------------------

def streaming_issue_counts(spark: SparkSession, root: str, workdir: str | None = None,
                           file_glob: str | None = "landed_posts.parquet",
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Distinct posts per label, kept current as landed records arrive.

    The stream's own state holds the (label, id) pairs already counted, so
    repeated rows and later snapshots of a post never count twice, and the
    state survives restarts through the checkpoint.
    """
    workdir = workdir or job_dir(spark, "streaming_issue_counts", root)
    taxonomy = P.load_taxonomy_table(spark, root)
    result = f"{workdir}/result"
    stream = landed_stream(spark, root, file_glob, max_files_per_trigger)
    pairs = (_labels_of(stream, taxonomy)
             .select("id", F.explode("labels").alias("issue"))
             .dropDuplicates(["issue", "id"]))
    counts = pairs.groupBy("issue").agg(F.count(F.lit(1)).alias("posts"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(result)

    if not path_exists(spark, result):
        spark.createDataFrame([], "issue string, posts bigint").write.parquet(result)
    _run(counts.writeStream.outputMode("complete").foreachBatch(publish), f"{workdir}/checkpoint")
    return spark.read.schema("issue string, posts bigint").parquet(result)


# ---- daily trend with late rows ---------------------------------------------

def _post_day_state(rows: DataFrame) -> DataFrame:
    """Per id: smallest post time and the union of its labels (mergeable)."""
    return rows.groupBy("id").agg(
        F.min("created_utc").alias("created_utc"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("labels")))).alias("labels"))


def trend_from_state(state: DataFrame) -> DataFrame:
    day = utc_date(epoch_to_timestamp("created_utc"))
    return (state.select(day.alias("issue_date"), F.explode("labels").alias("issue"), "id")
                 .groupBy("issue_date", "issue").agg(F.count(F.lit(1)).alias("posts")))


def streaming_trending_issues(spark: SparkSession, root: str, workdir: str | None = None,
                              file_glob: str | None = "landed_posts.parquet",
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Distinct posts per (day of posting, label), updated as late rows land.

    Per-post state (earliest post time, labels seen) is merged batch by
    batch, so a row landing months after its post still updates that past
    day; no watermark drops it.
    """
    workdir = workdir or job_dir(spark, "streaming_trending_issues", root)
    taxonomy = P.load_taxonomy_table(spark, root)
    table = BatchIncrements(f"{workdir}/posts")

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        table.write(_post_day_state(_labels_of(batch, taxonomy).select("id", "created_utc", "labels")), batch_id)

    stream = landed_stream(spark, root, file_glob, max_files_per_trigger)
    _run(stream.writeStream.foreachBatch(merge_batch), f"{workdir}/checkpoint")
    return trend_from_state(_post_day_state(table.read(spark, "id string, created_utc double, labels array<string>")))


# ---- the final results in SQL (DuckDB, source tables as views) ------------

_ROW_LABELS = f"""WITH {P.LANDED_CTES_SQL},
lt AS (SELECT row_number() OVER () AS rid, id, created_utc, lower({P.SQL_TEXT_OF}) AS low FROM lp),
hits AS (SELECT DISTINCT l.rid, l.id, k.category FROM lt l JOIN kw k ON contains(l.low, k.keyword)),
pairs AS (
  SELECT DISTINCT h.id, trim(t.p, ' ') AS issue
  FROM hits h CROSS JOIN unnest(string_split(h.category, ',')) AS t(p) WHERE trim(t.p, ' ') <> ''
  UNION SELECT id, 'Uncategorized' FROM lt WHERE rid NOT IN (SELECT rid FROM hits))"""

INCREMENTAL_LANDING_STREAM_SQL = f"""WITH {P.LANDED_CTES_SQL}
SELECT * FROM lp"""

STREAMING_POST_UPSERT_SQL = f"""WITH {P.LANDED_CTES_SQL}
SELECT * FROM snap"""

STREAMING_ISSUE_COUNTS_SQL = f"""{_ROW_LABELS}
SELECT issue, count(*) AS posts FROM pairs GROUP BY issue"""

STREAMING_TRENDING_ISSUES_SQL = f"""{_ROW_LABELS},
day AS (SELECT id, CAST(make_timestamp(CAST(round(min(created_utc) * 1000000) AS BIGINT)) AS DATE) AS issue_date
        FROM lp GROUP BY id)
SELECT d.issue_date, p.issue, count(*) AS posts FROM pairs p JOIN day d ON p.id = d.id GROUP BY 1, 2"""
