"""The bronze -> silver -> gold pipeline as composable DataFrame builders.

Layer builders take DataFrames and return DataFrames; the ``load_*``
helpers read the source tables of a root folder.  Nothing here collects
rows except the two fixed configuration tables (taxonomy and model
dictionary), which are size-checked before they are compiled into
expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..functions.calendar import utc_month
from ..functions.extract import extract_mileage, extract_model_among, extract_year, load_models
from ..functions.taxonomy import Taxonomy, categories_and_words, load_taxonomy
from ..functions.text import concat_text, epoch_to_timestamp, parse_whole
from ..operators.clean import (cast_bronze_merged, conform_columns, drop_columns,
                               filter_valid_key, mask_sentinel, type_history)
from ..operators.dedup import first_per_group, keep_smallest_in_group, keep_smallest_key, text_digest
from ..operators.labels import explode_labels, route_categorized, route_uncategorized
from ..operators.merge import merge_coalesce
from ..operators.snapshots import landed_to_state, merge_snapshots, snapshot_rows
from ..schemas import BRONZE_COLUMNS, LANDING_COLUMNS
from ..sources.stored import stored

# Epoch seconds beyond this many are not a plausible post time and would
# overflow the microsecond timestamp; they read as NULL.
MAX_EPOCH_SECONDS = 9_000_000_000_000


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def load_landed(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "landed_posts")


def load_taxonomy_table(spark: SparkSession, root: str) -> Taxonomy:
    return load_taxonomy(load(spark, root, "issue_keywords"))


def load_model_list(spark: SparkSession, root: str) -> tuple[str, ...]:
    return load_models(load(spark, root, "model_names"))


def default_as_of(spark: SparkSession, root: str) -> str:
    """Check time: the start of the month of the most recent landing run."""
    row = load_landed(spark, root).agg(F.max(utc_month("landed_at")).alias("m")).collect()[0]
    if row["m"] is None:
        return "1970-01-01 00:00:00"
    return f"{row['m'].isoformat()} 00:00:00"


# ---- text enrichment -----------------------------------------------------

def post_time(c) -> F.Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.when(F.abs(c) < F.lit(MAX_EPOCH_SECONDS), epoch_to_timestamp(c))


def with_issue_text(df: DataFrame, out: str = "issue") -> DataFrame:
    """Merged issue text (title, space, body); an absent column counts as empty."""
    title = F.col("title") if "title" in df.columns else F.lit(None).cast("string")
    body = F.col("selftext") if "selftext" in df.columns else F.lit(None).cast("string")
    return df.withColumn(out, concat_text(title, body))


def with_tags(df: DataFrame, text: str, taxonomy: Taxonomy, models: tuple[str, ...],
              lowered: str | None = None) -> DataFrame:
    """Adds categories and car_model, by the keywords and names in ``text``.

    One search finds both.  ``lowered`` may name a column that has the text
    in lower case already.
    """
    searched = df.withColumn("__found", categories_and_words(lowered or F.lower(text), taxonomy, models))
    return (searched.withColumn("categories", F.col("__found.categories"))
                    .withColumn("car_model", extract_model_among(text, "__found.words", models))
                    .drop("__found"))


def with_numbers(df: DataFrame, text: str) -> DataFrame:
    """Adds year_model and mileage, by patterns in ``text``."""
    return (df.withColumn("year_model", extract_year(F.col(text)))
              .withColumn("mileage", extract_mileage(F.col(text))))


def enrich_text(df: DataFrame, text: str, taxonomy: Taxonomy,
                models: tuple[str, ...]) -> DataFrame:
    """Adds categories, car_model, year_model and mileage from ``text``.  All narrow: no shuffle."""
    return with_numbers(with_tags(df, text, taxonomy, models), text)


# ---- bronze --------------------------------------------------------------

def typed_history(history_text: DataFrame) -> DataFrame:
    return type_history(history_text)


def current_state(landed: DataFrame) -> DataFrame:
    """Snapshot state (with run months) of landed rows."""
    return merge_snapshots(landed_to_state(landed))


def current_posts(landed: DataFrame) -> DataFrame:
    return snapshot_rows(current_state(landed))


def merged_history_fresh(history: DataFrame, snapshots: DataFrame) -> DataFrame:
    return merge_coalesce(history, snapshots.select(*LANDING_COLUMNS), key="id")


def bronze_merged(history_text: DataFrame, landed: DataFrame) -> DataFrame:
    """History (typed, non-null id) merged with snapshots, deduplicated, cast."""
    history = filter_valid_key(typed_history(history_text))
    merged = drop_columns(merged_history_fresh(history, current_posts(landed)), ["score"])
    order = [c for c in merged.columns if c not in ("title", "selftext")]
    deduped = first_per_group(merged, by=["title", "selftext"], order=order)
    return cast_bronze_merged(deduped)


# ---- silver --------------------------------------------------------------

SILVER_DROPPED = ("title", "selftext", "subreddit", "upvote_ratio", "subreddit_subscribers",
                  "permalink", "source", "link_flair_text", "created_utc")


def _base_text(bronze: DataFrame) -> DataFrame:
    df = with_issue_text(bronze)
    df = df.withColumn("created_datetime", post_time("created_utc")
                       if "created_utc" in df.columns else F.lit(None).cast("timestamp"))
    return drop_columns(df, SILVER_DROPPED)


def _base_enrich(df: DataFrame, taxonomy: Taxonomy, models: tuple[str, ...]) -> DataFrame:
    df = enrich_text(df, "issue", taxonomy, models)
    return df.select("id", "author", "num_comments", "url", "issue", "created_datetime",
                     "categories", "car_model", "year_model", "mileage")


def silver_base(bronze: DataFrame, taxonomy: Taxonomy, models: tuple[str, ...]) -> DataFrame:
    """Bronze rows with merged text, post time, categories, model, year, mileage."""
    return _base_enrich(_base_text(bronze), taxonomy, models)


ENRICHED_MAPPING = (
    ("id", "id"), ("author", "author"), ("num_of_comments", "num_of_comments", "int"),
    ("url", "url"), ("issue", "user_issue"), ("created_datetime", "issue_raise_date"),
    ("categories", "issue_category"), ("car_model", "car_model"),
    ("year_model", "year_model"), ("mileage", "mileage"),
)


def dedup_base(base: DataFrame) -> DataFrame:
    """Rows whose id is the smallest (NULL first) for their folded issue text."""
    return keep_smallest_key(base, "issue", "id")


def conform_enriched(kept: DataFrame, as_of) -> DataFrame:
    """Deleted-author mask, renames, integer comments and the load stamp."""
    staged = (kept.withColumn("author", mask_sentinel("author"))
                  .withColumn("num_of_comments", parse_whole("num_comments")))
    out = conform_columns(staged, ENRICHED_MAPPING)
    return out.withColumn("dwh_create_date", F.lit(as_of).cast("timestamp"))


def silver_enriched(base: DataFrame, as_of) -> DataFrame:
    """Folded-text dedup, deleted-author mask, renames and the load stamp."""
    return conform_enriched(dedup_base(base), as_of)


def enriched_from_bronze(bronze: DataFrame, taxonomy: Taxonomy, models: tuple[str, ...],
                         as_of, materialize: bool = False) -> DataFrame:
    """Bronze to enriched: tagged rows, one text each.

    The folded-text dedup needs only the merged text, and tagging is
    row-wise, so either may come first.  The dedup reads its input twice
    (winners, then the rows carrying them); ``materialize`` tags first and
    stores the tagged rows on the shared folder, so that the bronze merge and
    the search for keywords and models run once, whatever filters and however
    many readers follow.  Each row is stored with the digest of its folded
    text, so that texts are read again only where they are asked for.  Year
    and mileage are found afterwards, in the rows that are kept and only where
    they are read.  Without ``materialize`` the dedup comes first and fewer
    rows are tagged, which suits a single write of all rows.
    """
    rows = _base_text(bronze)
    if not materialize:
        return conform_enriched(_base_enrich(dedup_base(rows), taxonomy, models), as_of)
    # Lower case is made once, for the search and for the digest.
    rows = rows.withColumn("lowered", F.lower("issue"))
    rows = rows.withColumn("digest", text_digest(F.rtrim("lowered"), folded=False))
    tagged = stored(with_tags(rows, "issue", taxonomy, models, "lowered").drop("lowered"), "tagged")
    return conform_enriched(with_numbers(keep_smallest_in_group(tagged, "digest"), "issue"), as_of)


# ---- whole chain from a root folder --------------------------------------

def bronze_from_root(spark: SparkSession, root: str) -> DataFrame:
    return bronze_merged(load(spark, root, "history_posts"), load_landed(spark, root))


def base_from_root(spark: SparkSession, root: str) -> DataFrame:
    return silver_base(bronze_from_root(spark, root), load_taxonomy_table(spark, root),
                       load_model_list(spark, root))


def enriched_from_root(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    as_of = as_of or default_as_of(spark, root)
    return enriched_from_bronze(bronze_from_root(spark, root), load_taxonomy_table(spark, root),
                                load_model_list(spark, root), as_of, materialize=True)


def categorized_from_root(spark: SparkSession, root: str) -> DataFrame:
    return route_categorized(enriched_from_root(spark, root))


def uncategorized_from_root(spark: SparkSession, root: str) -> DataFrame:
    return route_uncategorized(enriched_from_root(spark, root))


def labels_from_root(spark: SparkSession, root: str,
                     keep=("user_id",)) -> DataFrame:
    return explode_labels(categorized_from_root(spark, root), keep=keep)




# ---- the same layers in SQL ----------------------------------------------
#
# DuckDB SQL over the source tables registered as views under their names.
# It restates every layer independently of the DataFrame code above, so
# tests can compare the two.  ``LAYER_CTES_SQL`` is a list of common table
# expressions; queries append their own CTEs and a final SELECT.

def _sql_missing(c: str) -> str:
    tokens = ", ".join("'" + t.replace("'", "''") + "'" for t in
                       ("", "NA", "N/A", "NULL", "null", "NaN", "nan", "None", "n/a", "#N/A", "<NA>"))
    return f"CASE WHEN {c} IN ({tokens}) THEN NULL ELSE {c} END"


_SQL_NUMBER = r"'[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'"


def _sql_double(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, {_SQL_NUMBER}) THEN TRY_CAST({c} AS DOUBLE) END"


def _sql_whole(c: str, to: str = "BIGINT") -> str:
    return f"TRY_CAST(trunc({_sql_double(c)}) AS {to})"


_LANDING = ("id", "subreddit", "title", "selftext", "author", "created_utc", "score", "num_comments",
            "upvote_ratio", "link_flair_text", "permalink", "url", "subreddit_subscribers", "source")
_MERGE_ORDER = ("subreddit", "author", "created_utc", "num_comments", "upvote_ratio",
                "link_flair_text", "permalink", "url", "subreddit_subscribers", "source")
_SNAP_TIES = ("subreddit", "title", "selftext", "author", "created_utc", "upvote_ratio",
              "link_flair_text", "permalink", "url", "subreddit_subscribers", "source")
_SQL_MILEAGE = r"'(?i)([0-9]{1,3},?[0-9]{0,3})[\t\n\x0B\f\r\x{85}\p{Z}]?(miles|mi|k)'"
_SQL_MILES_NUM = f"TRY_CAST(nullif(replace(regexp_extract(issue, {_SQL_MILEAGE}, 1), ',', ''), '') AS INTEGER)"


def _sql_merge(history: str, fresh: str) -> str:
    cols = ",\n    ".join(["coalesce(h.id, s.id) AS id"] +
                          [f"coalesce(s.{c}, h.{c}) AS {c}" for c in _LANDING[1:]])
    return f"""SELECT
    {cols}
  FROM {history} h FULL OUTER JOIN {fresh} s ON h.id IS NOT DISTINCT FROM s.id"""


SQL_TEXT_OF = "coalesce(title, '') || ' ' || coalesce(selftext, '')"
# A dictionary entry occurs as a whole word: some occurrence of it (ignoring
# case) has no letter, digit or underscore directly before or after.  The
# text is split at the occurrences; the neighbours of occurrence j are the
# last character of piece j and the first of piece j+1 (an empty piece means
# the text edge, or the entry itself when occurrences touch).
SQL_MODEL_MATCH = r"""list_bool_or(list_transform(
      range(1, len(string_split(lower({text}), lower({model})))),
      lambda j: NOT regexp_matches(
             CASE WHEN string_split(lower({text}), lower({model}))[j] = ''
                  THEN CASE WHEN j = 1 THEN '' ELSE right(lower({model}), 1) END
                  ELSE right(string_split(lower({text}), lower({model}))[j], 1) END
             || CASE WHEN string_split(lower({text}), lower({model}))[j + 1] = ''
                  THEN CASE WHEN j + 1 = len(string_split(lower({text}), lower({model}))) THEN ''
                            ELSE left(lower({model}), 1) END
                  ELSE left(string_split(lower({text}), lower({model}))[j + 1], 1) END,
             '[\p{{L}}\p{{N}}_]')))"""
SQL_YEAR_OF = "TRY_CAST(nullif(regexp_extract({text}, '(19[89][0-9]|20[0-2][0-9])', 1), '') AS INTEGER)"
SQL_MILEAGE_OF = (f"CASE WHEN lower(regexp_extract(issue, {_SQL_MILEAGE}, 2)) = 'k' "
                  f"THEN {_SQL_MILES_NUM} * 1000 ELSE {_SQL_MILES_NUM} END")

LANDED_CTES_SQL = f"""
lp AS (
  SELECT {", ".join(_LANDING)}, CAST(landed_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS landed_at
  FROM landed_posts),
hist AS (
  SELECT {", ".join(f"{_sql_missing(c)} AS {c}" for c in _LANDING)}
  FROM history_posts),
typed_hist AS (
  SELECT id, subreddit, title, selftext, author,
    {_sql_double("created_utc")} AS created_utc,
    {_sql_whole("score")} AS score,
    {_sql_whole("num_comments")} AS num_comments,
    {_sql_double("upvote_ratio")} AS upvote_ratio,
    link_flair_text, permalink, url,
    {_sql_whole("subreddit_subscribers")} AS subreddit_subscribers,
    source
  FROM hist),
snap_rank AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY landed_at DESC, num_comments DESC NULLS LAST,
    score DESC NULLS LAST, {", ".join(f"{c} NULLS FIRST" for c in _SNAP_TIES)}) AS rn
  FROM lp),
snap_agg AS (
  SELECT id, min(landed_at) AS first_landed_at,
         CAST(count(DISTINCT date_trunc('month', landed_at)) AS INTEGER) AS runs
  FROM lp GROUP BY id),
snap AS (
  SELECT {", ".join(f"r.{c}" for c in _LANDING)}, r.landed_at, a.first_landed_at, a.runs
  FROM snap_rank r JOIN snap_agg a ON r.id = a.id WHERE r.rn = 1),
as_of AS (
  SELECT CAST(date_trunc('month', max(landed_at)) AS TIMESTAMP) AS as_of FROM lp),
kw AS (SELECT DISTINCT category, category_rank, keyword FROM issue_keywords)"""

LAYER_CTES_SQL = LANDED_CTES_SQL + f""",
merged_b AS (
  {_sql_merge("(SELECT * FROM typed_hist WHERE id IS NOT NULL)", "snap")}),
bronze_pick AS (
  SELECT *, row_number() OVER (PARTITION BY title, selftext ORDER BY id NULLS FIRST,
    {", ".join(f"{c} NULLS FIRST" for c in _MERGE_ORDER)}) AS rn
  FROM merged_b),
bronze AS (
  SELECT substr(id, 1, 30) AS id, subreddit, title, selftext, author,
    TRY_CAST(trunc(created_utc) AS BIGINT) AS created_utc,
    CAST(num_comments AS VARCHAR) AS num_comments, CAST(upvote_ratio AS VARCHAR) AS upvote_ratio,
    link_flair_text, permalink, url,
    CAST(subreddit_subscribers AS VARCHAR) AS subreddit_subscribers, source
  FROM bronze_pick WHERE rn = 1),
base0 AS (
  SELECT row_number() OVER () AS rid, id, author, num_comments, url,
    {SQL_TEXT_OF} AS issue,
    CASE WHEN abs(created_utc) < 9000000000000 THEN make_timestamp(created_utc * 1000000) END AS created_datetime
  FROM bronze),
base_cat_hits AS (
  SELECT DISTINCT b.rid, k.category, k.category_rank
  FROM base0 b JOIN kw k ON contains(lower(b.issue), k.keyword)),
base_cats AS (
  SELECT rid, string_agg(category, ', ' ORDER BY category_rank, category) AS categories
  FROM base_cat_hits GROUP BY rid),
base_model_cand AS MATERIALIZED (
  SELECT b.rid, b.issue, m.model, m.priority
  FROM base0 b JOIN model_names m ON contains(lower(b.issue), lower(m.model))),
base_models AS (
  SELECT rid, arg_min(model, priority) AS car_model
  FROM base_model_cand WHERE {SQL_MODEL_MATCH.format(text="issue", model="model")}
  GROUP BY rid),
base AS (
  SELECT b.rid, b.id, b.author, b.num_comments, b.url, b.issue, b.created_datetime,
    coalesce(c.categories, 'Uncategorized') AS categories, m.car_model,
    {SQL_YEAR_OF.format(text="b.issue")} AS year_model,
    {SQL_MILEAGE_OF.replace("issue", "b.issue")} AS mileage
  FROM base0 b LEFT JOIN base_cats c ON b.rid = c.rid LEFT JOIN base_models m ON b.rid = m.rid),
enr_k AS (SELECT *, lower(rtrim(issue, ' ')) AS f FROM base),
enr_w AS (SELECT f, bool_or(id IS NULL) AS hn, min(id) AS mn FROM enr_k GROUP BY f),
enriched AS (
  SELECT k.id,
    CASE WHEN lower(rtrim(k.author, ' ')) = '[deleted]' THEN 'n/a' ELSE k.author END AS author,
    {_sql_whole("k.num_comments", "INTEGER")} AS num_of_comments,
    k.url, k.issue AS user_issue, k.created_datetime AS issue_raise_date,
    k.categories AS issue_category, k.car_model, k.year_model, k.mileage,
    (SELECT as_of FROM as_of) AS dwh_create_date
  FROM enr_k k JOIN enr_w w ON k.f IS NOT DISTINCT FROM w.f
  WHERE (w.hn AND k.id IS NULL) OR (NOT w.hn AND k.id = w.mn)),
gold_rows AS (
  SELECT id AS user_id, author AS username, num_of_comments, url AS source_url, user_issue,
    issue_raise_date, issue_category, car_model, year_model, mileage
  FROM enriched),
categorized AS (SELECT * FROM gold_rows WHERE issue_category <> 'Uncategorized'),
uncategorized AS (SELECT * FROM gold_rows WHERE issue_category = 'Uncategorized'),
labels AS (
  SELECT g.*, trim(t.p, ' ') AS issue
  FROM categorized g CROSS JOIN unnest(string_split(g.issue_category, ',')) AS t(p)
  WHERE trim(t.p, ' ') <> '')"""

MERGE_HISTORY_FRESH_SQL_BODY = _sql_merge("typed_hist", "snap")
