"""Full refresh: rebuild bronze, silver and gold in order and report each step.

Each layer table is refilled and the next layer reads it, so every step starts
from a short lineage and a lost executor never replays earlier layers. A
failed key check leaves the enriched table as it was and skips gold; the
quality report always runs.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from ..operators.quality import QUALITY_CHECKS, quality_report, row_faults
from ..schemas import ENRICHED
from ..session import job_dir
from ..sources.standing import refill
from ..sources.tables import KeyCheckError, write_table
from . import pipeline as P
from .layers import define_gold_views, layers_of, view_row_counts

log = logging.getLogger(__name__)

STEPS = ("bronze_merged_load", "silver_base_load", "silver_enriched_load",
         "gold_views_publish", "enriched_quality_report")


def run_full_refresh(spark: SparkSession, root: str, database: str, as_of=None) -> list[tuple]:
    """Run the layers in order; returns (step_no, step, status, row_count) tuples."""
    as_of = as_of or P.default_as_of(spark, root)
    taxonomy, models = P.load_taxonomy_table(spark, root), P.load_model_list(spark, root)

    def load(rows: DataFrame, table: str) -> int:
        return refill(rows, f"{database}.{table}")[1]["rows"]

    results = [(1, STEPS[0], "written", load(P.bronze_from_root(spark, root), "bronze"))]
    base = P.silver_base(spark.table(f"{database}.bronze"), taxonomy, models)
    results.append((2, STEPS[1], "written", load(base, "silver_base")))
    staged = P.silver_enriched(spark.table(f"{database}.silver_base"), as_of)
    try:
        # The checks on single rows are counted while the table is written.
        enriched, counts = refill(staged, f"{database}.enriched", "id", row_faults(as_of))
        define_gold_views(spark, database)
        results += [(3, STEPS[2], "written", counts["rows"]), (4, STEPS[3], "written", view_row_counts(spark, database).count())]
    except KeyCheckError as err:
        log.error("%s; enriched and gold are left as they were", err)
        enriched, counts = spark.read.schema(ENRICHED).parquet(err.rejected), err.counts
        results += [(3, STEPS[2], "failed", counts["rows"]), (4, STEPS[3], "skipped", None)]
    write_table(quality_report(enriched, as_of, counts), job_dir(spark, "quality_report", database), "replace")
    results.append((5, STEPS[4], "written", len(QUALITY_CHECKS)))
    return results


def full_refresh_run(spark: SparkSession, root: str, as_of=None, database: str | None = None) -> DataFrame:
    """Rebuild every layer from the landed and historical data; one row per step."""
    rows = run_full_refresh(spark, root, database or layers_of(spark, root), as_of)
    return spark.createDataFrame(rows, "step_no int, step string, status string, row_count bigint")


__all__ = ["STEPS", "full_refresh_run", "run_full_refresh"]


# ---- the same result in SQL (DuckDB, source tables as views) --------------

FULL_REFRESH_RUN_SQL = f"""WITH {P.LAYER_CTES_SQL},
bad AS (SELECT (SELECT count(*) FROM enriched WHERE id IS NULL)
             + (SELECT count(*) FROM (SELECT lower(rtrim(id, ' ')) FROM enriched WHERE id IS NOT NULL
                                      GROUP BY 1 HAVING count(*) > 1)) AS n)
SELECT CAST(1 AS INTEGER) AS step_no, 'bronze_merged_load' AS step, 'written' AS status,
       (SELECT count(*) FROM bronze) AS row_count
UNION ALL SELECT 2, 'silver_base_load', 'written', (SELECT count(*) FROM base)
UNION ALL SELECT 3, 'silver_enriched_load', CASE WHEN (SELECT n FROM bad) > 0 THEN 'failed' ELSE 'written' END,
                 (SELECT count(*) FROM enriched)
UNION ALL SELECT 4, 'gold_views_publish', CASE WHEN (SELECT n FROM bad) > 0 THEN 'skipped' ELSE 'written' END,
                 CASE WHEN (SELECT n FROM bad) > 0 THEN NULL ELSE 7 END
UNION ALL SELECT 5, 'enriched_quality_report', 'written', 7"""
