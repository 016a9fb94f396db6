"""Cleaning, casting and column-conforming operators."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, functions as F

from ..functions.text import (MISSING_TOKENS, fold, null_if_missing, number_text,
                              parse_double, parse_integer_text, parse_whole)
from ..schemas import BRONZE_COLUMNS, LANDING_COLUMNS

DELETED_AUTHOR = "[deleted]"
MASK = "n/a"
KEY_WIDTH = 30


def normalize_columns(df: DataFrame) -> DataFrame:
    """Lower-case and strip column names; two names that collide raise."""
    names = [c.strip().lower() for c in df.columns]
    if len(set(names)) != len(names):
        raise ValueError(f"column names collide after normalising: {df.columns}")
    return df.toDF(*names)


def null_missing_tokens(df: DataFrame, columns: Iterable[str] | None = None,
                        tokens: Sequence[str] = MISSING_TOKENS) -> DataFrame:
    """Turn whole-field missing-value tokens into NULL in text columns."""
    cols = set(columns) if columns is not None else set(df.columns)
    return df.select(*[null_if_missing(c, tokens).alias(c) if c in cols else F.col(c)
                       for c in df.columns])


def type_history(df: DataFrame) -> DataFrame:
    """Historical export (all text) to the landing types.

    Missing-value tokens become NULL; epochs and ratios are parsed as
    decimals, counts as decimals truncated toward zero; text is untouched.
    """
    df = normalize_columns(df)
    df = null_missing_tokens(df)
    doubles = {"created_utc", "upvote_ratio"}
    wholes = {"score", "num_comments", "subreddit_subscribers"}
    return df.select(*[
        parse_double(c).alias(c) if c in doubles else
        parse_whole(c).alias(c) if c in wholes else F.col(c)
        for c in LANDING_COLUMNS if c in df.columns])


def filter_valid_key(df: DataFrame, key: str = "id") -> DataFrame:
    """Drop rows whose key is NULL; empty strings pass."""
    return df.filter(F.col(key).isNotNull())


def cut_key(c, width: int = KEY_WIDTH) -> Column:
    """A text key limited to its first ``width`` characters."""
    return F.substring(F.col(c) if isinstance(c, str) else c, 1, width)


def cast_bronze_staged(staging: DataFrame) -> DataFrame:
    """Staging rows to bronze as the staging loader casts them, no dedup.

    The id is cut to 30 characters; ``created_utc`` becomes an integer only
    when the text is a signed integer; rows with a NULL id are dropped.
    """
    kept = filter_valid_key(staging)
    return kept.select(*[
        cut_key("id").alias("id") if c == "id" else
        parse_integer_text("created_utc").alias(c) if c == "created_utc" else
        F.col(c).cast("string").alias(c)
        for c in BRONZE_COLUMNS])


def cast_bronze_merged(merged: DataFrame) -> DataFrame:
    """Merged typed rows to bronze types: text counts, integer epoch."""
    def text_int(c):
        return F.col(c).try_cast("bigint").cast("string")
    return merged.select(
        cut_key("id").alias("id"),
        "subreddit", "title", "selftext", "author",
        F.col("created_utc").try_cast("bigint").alias("created_utc"),
        text_int("num_comments").alias("num_comments"),
        number_text("upvote_ratio").alias("upvote_ratio"),
        "link_flair_text", "permalink", "url",
        text_int("subreddit_subscribers").alias("subreddit_subscribers"),
        "source")


def drop_columns(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Drop the given columns, ignoring those that are absent."""
    present = [c for c in cols if c in df.columns]
    return df.drop(*present)


def mask_sentinel(c, sentinel: str = DELETED_AUTHOR, value: str = MASK) -> Column:
    """Replace a sentinel (compared under ``fold``) by ``value``; NULL stays NULL."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(fold(c) == fold(F.lit(sentinel)), F.lit(value)).otherwise(c)


def conform_columns(df: DataFrame, mapping: Sequence[tuple]) -> DataFrame:
    """Select, rename and cast: ``mapping`` holds (source, target[, type])."""
    out = []
    for item in mapping:
        src, dst = item[0], item[1]
        c = F.col(src)
        if len(item) > 2 and item[2]:
            c = c.try_cast(item[2])
        out.append(c.alias(dst))
    return df.select(*out)


def add_load_timestamp(df: DataFrame, as_of=None, name: str = "dwh_create_date") -> DataFrame:
    """Stamp the load time: ``as_of`` when given, else the current time."""
    stamp = F.current_timestamp() if as_of is None else F.lit(as_of).cast("timestamp")
    return df.withColumn(name, stamp)
