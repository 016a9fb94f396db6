"""Gold aggregations over labels, models and time.

Each is one group-by; partial aggregation before the shuffle absorbs the
skew of having few labels or few models (every hot key reaches the final
aggregation as one row per map task).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from ..functions.calendar import utc_date


def count_rows(df: DataFrame, by: Sequence[str], out: str = "mentions") -> DataFrame:
    return df.groupBy(*by).agg(F.count(F.lit(1)).alias(out))


def engagement(df: DataFrame, by: str, measure: str = "num_of_comments") -> DataFrame:
    """avg_comments (integer), total_comments and total_mentions per key."""
    m = F.col(measure)
    return df.groupBy(by).agg(
        F.expr(f"sum(`{measure}`) div nullif(count(`{measure}`), 0)").cast("bigint").alias("avg_comments"),
        F.sum(m).cast("bigint").alias("total_comments"),
        F.count(F.lit(1)).alias("total_mentions"))


def distinct_count(df: DataFrame, by: str, who: str, out: str) -> DataFrame:
    """Exact distinct non-null ``who`` per key."""
    return df.groupBy(by).agg(F.count_distinct(who).alias(out))


def daily_mentions(labels: DataFrame, ts: str = "issue_raise_date") -> DataFrame:
    return (labels.filter(F.col(ts).isNotNull())
                  .groupBy(utc_date(ts).alias("issue_date"), "issue")
                  .agg(F.count(F.lit(1)).alias("mentions")))


def monthly_mentions(daily: DataFrame) -> DataFrame:
    """Calendar-month totals from daily rows."""
    return (daily.groupBy(F.trunc("issue_date", "month").alias("month"), "issue")
                 .agg(F.sum("mentions").cast("bigint").alias("mentions")))


def seasonal_mentions(monthly: DataFrame) -> DataFrame:
    return (monthly.groupBy(F.month("month").cast("int").alias("month_of_year"), "issue")
                   .agg(F.sum("mentions").cast("bigint").alias("mentions")))


def rank_top(df: DataFrame, order: Sequence[Column], k: int, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with their 1-based position.

    ``orderBy(...).limit(k)`` plans as a TakeOrderedAndProject: each task
    keeps its own top k and only k rows per task reach the final merge.
    """
    top = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.withColumn(rank, F.row_number().over(w).cast("int"))


def month_over_month(monthly: DataFrame, key: str = "issue") -> DataFrame:
    """Mentions against the label's previous calendar month (0 when absent)."""
    prev = monthly.select(F.add_months("month", 1).alias("month"), key,
                          F.col("mentions").alias("prev_mentions"))
    out = monthly.join(prev, ["month", key], "left")
    return out.select("month", key, "mentions",
                      F.coalesce("prev_mentions", F.lit(0)).cast("bigint").alias("prev_mentions"),
                      (F.col("mentions") - F.coalesce("prev_mentions", F.lit(0))).cast("bigint").alias("change"))


def label_pairs(labels: Sequence[str] | Column, a: str, b: str) -> Column:
    """All unordered pairs of distinct labels of one array, smaller first.

    Pairs are formed inside each row (a post's own label set), never across
    rows, so the work is linear in the data.
    """
    arr = F.array_sort(F.array_distinct(labels if isinstance(labels, Column) else F.col(labels)))
    n = F.size(arr)
    return F.flatten(F.transform(arr, lambda x, i: F.transform(
        F.slice(arr, i + 2, n - i - 1), lambda y: F.struct(x.alias(a), y.alias(b)))))
