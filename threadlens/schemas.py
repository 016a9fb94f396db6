"""Declared schemas of every layer.

Declaring them (rather than inferring) keeps readers cheap and stable: JSON
and CSV sources never need a sampling pass, and every layer's columns are
fixed in one place.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The fourteen fields of a landing record, in landing order.
LANDING_FIELDS = (
    ("id", T.StringType()),
    ("subreddit", T.StringType()),
    ("title", T.StringType()),
    ("selftext", T.StringType()),
    ("author", T.StringType()),
    ("created_utc", T.DoubleType()),
    ("score", T.LongType()),
    ("num_comments", T.LongType()),
    ("upvote_ratio", T.DoubleType()),
    ("link_flair_text", T.StringType()),
    ("permalink", T.StringType()),
    ("url", T.StringType()),
    ("subreddit_subscribers", T.LongType()),
    ("source", T.StringType()),
)
LANDING_COLUMNS = tuple(name for name, _ in LANDING_FIELDS)


def _struct(fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


LANDING = _struct(LANDING_FIELDS)
# A landing record stamped with the run that landed it.
LANDED = _struct(LANDING_FIELDS + (("landed_at", T.TimestampType()),))
# The current row of each post, kept by the snapshot upsert.
SNAPSHOT = _struct(LANDING_FIELDS + (
    ("landed_at", T.TimestampType()),
    ("first_landed_at", T.TimestampType()),
    ("runs", T.IntegerType()),
))
# The historical export as stored: every column is text.
HISTORY_TEXT = _struct(tuple((n, T.StringType()) for n in LANDING_COLUMNS))

BRONZE_FIELDS = (
    ("id", T.StringType()),
    ("subreddit", T.StringType()),
    ("title", T.StringType()),
    ("selftext", T.StringType()),
    ("author", T.StringType()),
    ("created_utc", T.LongType()),
    ("num_comments", T.StringType()),
    ("upvote_ratio", T.StringType()),
    ("link_flair_text", T.StringType()),
    ("permalink", T.StringType()),
    ("url", T.StringType()),
    ("subreddit_subscribers", T.StringType()),
    ("source", T.StringType()),
)
BRONZE = _struct(BRONZE_FIELDS)
BRONZE_COLUMNS = tuple(n for n, _ in BRONZE_FIELDS)

BASE_FIELDS = (
    ("id", T.StringType()),
    ("author", T.StringType()),
    ("num_comments", T.StringType()),
    ("url", T.StringType()),
    ("issue", T.StringType()),
    ("created_datetime", T.TimestampType()),
    ("categories", T.StringType()),
    ("car_model", T.StringType()),
    ("year_model", T.IntegerType()),
    ("mileage", T.IntegerType()),
)
BASE = _struct(BASE_FIELDS)

ENRICHED_FIELDS = (
    ("id", T.StringType()),
    ("author", T.StringType()),
    ("num_of_comments", T.IntegerType()),
    ("url", T.StringType()),
    ("user_issue", T.StringType()),
    ("issue_raise_date", T.TimestampType()),
    ("issue_category", T.StringType()),
    ("car_model", T.StringType()),
    ("year_model", T.IntegerType()),
    ("mileage", T.IntegerType()),
    ("dwh_create_date", T.TimestampType()),
)
ENRICHED = _struct(ENRICHED_FIELDS)

# Gold routed views: enriched columns under published names, no load time.
GOLD_RENAMES = (
    ("id", "user_id"),
    ("author", "username"),
    ("num_of_comments", "num_of_comments"),
    ("url", "source_url"),
    ("user_issue", "user_issue"),
    ("issue_raise_date", "issue_raise_date"),
    ("issue_category", "issue_category"),
    ("car_model", "car_model"),
    ("year_model", "year_model"),
    ("mileage", "mileage"),
)

LISTING_PAGES = _struct((
    ("request_id", T.LongType()),
    ("crawl_id", T.LongType()),
    ("endpoint", T.StringType()),
    ("page_no", T.IntegerType()),
    ("status", T.IntegerType()),
    ("fetched_at", T.TimestampType()),
    ("body", T.StringType()),
))
