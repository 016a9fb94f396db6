"""Merging the historical export with fresh landed rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F


def outer_join(history: DataFrame, fresh: DataFrame, key: str = "id",
               suffixes: tuple[str, str] = ("_csv", "_json")) -> DataFrame:
    """Full outer join on ``key`` with NULL matching NULL.

    The key comes out once; every other column both sides share gets the
    side's suffix; columns of one side only keep their names.  Repeated keys
    multiply, as in any join.  Both sides are shuffled on the key
    (sort-merge), and neither is broadcast.  History rows without a key,
    which may be very many, take no part in the shuffle; ``fresh`` is
    expected to hold few such rows (a snapshot table has at most one).
    """
    if key not in history.columns or key not in fresh.columns:
        raise ValueError(f"both sides need the key column {key!r}")

    def side(df: DataFrame, other: DataFrame, suffix: str, name: str) -> DataFrame:
        return df.select(*[F.col(c).alias(c + suffix if c in other.columns else c) for c in df.columns if c != key],
                         F.col(key).alias(name))

    h, f = side(history, fresh, suffixes[0], "__hk"), side(fresh, history, suffixes[1], "__fk")
    h_lost, f_lost = h.where("__hk IS NULL"), f.where("__fk IS NULL")
    found = h.where("__hk IS NOT NULL").join(f.where("__fk IS NOT NULL"), F.col("__hk") == F.col("__fk"), "full")
    lost = h_lost.join(f_lost, F.lit(True), "left")
    unmatched = f_lost.join(h_lost.limit(1), F.lit(True), "left_anti")
    joined = found.unionByName(lost).unionByName(unmatched, allowMissingColumns=True)
    rest = [c for c in joined.columns if c not in ("__hk", "__fk")]
    return joined.select(F.coalesce("__hk", "__fk").alias(key), *rest)


def merge_coalesce(history: DataFrame, fresh: DataFrame, key: str = "id") -> DataFrame:
    """Outer join on ``key`` in which fresh values win unless NULL.

    Output columns are those both sides have, in history order; columns on
    one side only are dropped.
    """
    shared = [c for c in history.columns if c in fresh.columns]
    joined = outer_join(history.select(shared), fresh.select(shared), key, ("__h", "__f"))
    return joined.select(*[F.col(c) if c == key else F.coalesce(f"{c}__f", f"{c}__h").alias(c) for c in shared])


def field_conflicts(history: DataFrame, fresh: DataFrame, columns: Sequence[str],
                    key: str = "id") -> DataFrame:
    """One row per (key, column) where both sides hold different non-null text."""
    h = history.filter(F.col(key).isNotNull()).select(
        F.col(key).alias("__k"), *[F.col(c).alias(f"h_{c}") for c in columns])
    f = fresh.filter(F.col(key).isNotNull()).select(
        F.col(key).alias("__k"), *[F.col(c).alias(f"f_{c}") for c in columns])
    pairs = h.join(f, "__k", "inner")
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"),
                               F.col(f"h_{c}").cast("string").alias("history_value"),
                               F.col(f"f_{c}").cast("string").alias("fresh_value"))
                      for c in columns])
    return (pairs.select(F.col("__k").alias(key), F.inline(cells))
                 .filter(F.col("history_value").isNotNull()
                         & F.col("fresh_value").isNotNull()
                         & (F.col("history_value") != F.col("fresh_value"))))
