"""Current-post snapshots: one row per post, newest landing wins.

The merge is associative, commutative and idempotent, so the current table
can be built from all runs at once, run by run in any order, or batch by
batch from a stream, with the same result; re-merging a run changes
nothing.  The stored table carries the set of landing months (``run_months``)
so that ``runs`` stays exact across merges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ..functions.calendar import utc_month
from ..schemas import LANDING_COLUMNS

RUN_MONTHS = "run_months"
SNAPSHOT_COLUMNS = LANDING_COLUMNS + ("landed_at", "first_landed_at", "runs")
_TIE_COLUMNS = [c for c in LANDING_COLUMNS if c not in ("id", "num_comments", "score")]


def landed_to_state(landed: DataFrame) -> DataFrame:
    """Landed rows in the stored snapshot shape (each its own candidate)."""
    return landed.select(
        *LANDING_COLUMNS, "landed_at",
        F.col("landed_at").alias("first_landed_at"),
        F.array(utc_month("landed_at")).alias(RUN_MONTHS))


def _winner_key() -> F.Column:
    # Smallest key wins: latest landed_at, then larger comments (NULL
    # lowest), then larger score, then the remaining columns ascending with
    # NULL first.  Each text is in the key once, as the key is what travels.
    return F.struct(
        (-F.unix_micros("landed_at")).alias("k_landed"),
        F.col("num_comments").isNull().alias("k_nc_null"),
        (-F.col("num_comments")).alias("k_nc"),
        (-F.col("score")).alias("k_score"),
        *_TIE_COLUMNS, "num_comments", "score", "landed_at")


def merge_snapshots(state: DataFrame, batch: DataFrame | None = None) -> DataFrame:
    """Merge snapshot-shaped rows (``landed_to_state`` or a stored table) by id.

    One partially aggregated group-by on ``id``: each map task reduces its
    rows per id before the shuffle, so repeated landings of one post cost a
    single shuffled row per task.  The result's id is the grouping column, so
    that filters on it reach the input and a join on it needs no second shuffle.
    """
    rows = state if batch is None else state.unionByName(batch)
    agg = rows.groupBy("id").agg(
        F.min(_winner_key()).alias("__w"),
        F.min("first_landed_at").alias("first_landed_at"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list(RUN_MONTHS)))).alias(RUN_MONTHS))
    return agg.select(*["id" if c == "id" else F.col(f"__w.{c}").alias(c) for c in LANDING_COLUMNS],
                      F.col("__w.landed_at").alias("landed_at"),
                      "first_landed_at", RUN_MONTHS)


def snapshot_rows(state: DataFrame) -> DataFrame:
    """The published snapshot columns of a stored state table."""
    return state.select(*LANDING_COLUMNS, "landed_at", "first_landed_at",
                        F.size(RUN_MONTHS).cast("int").alias("runs"))


def upsert_snapshots(landed: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """Merge landed rows into the current state table (or start one)."""
    batch = landed_to_state(landed)
    return merge_snapshots(batch if current is None else current.unionByName(batch))
