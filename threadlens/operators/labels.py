"""Routing enriched rows to the gold views and splitting their labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F

from ..functions.taxonomy import UNCATEGORIZED, split_labels
from ..schemas import GOLD_RENAMES


def gold_columns(df: DataFrame, renames=GOLD_RENAMES) -> DataFrame:
    return df.select(*[F.col(src).alias(dst) for src, dst in renames])


def route_uncategorized(enriched: DataFrame, category: str = "issue_category") -> DataFrame:
    """Gold rows whose category is exactly the uncategorized label."""
    return gold_columns(enriched.filter(F.col(category) == F.lit(UNCATEGORIZED)))


def route_categorized(enriched: DataFrame, category: str = "issue_category") -> DataFrame:
    """Gold rows with a non-null category other than the uncategorized label."""
    return gold_columns(enriched.filter(F.col(category) != F.lit(UNCATEGORIZED)))


def explode_labels(df: DataFrame, category: str = "issue_category",
                   keep: Sequence[str] = ("user_id",), out: str = "issue") -> DataFrame:
    """One row per label of the joined category text (repeats kept)."""
    return df.select(*keep, F.explode(split_labels(F.col(category))).alias(out))


def post_label_set(categories) -> F.Column:
    """Distinct labels of a post's joined categories."""
    return F.array_distinct(split_labels(categories))
