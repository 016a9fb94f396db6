"""Quality jobs over the enriched layer; an empty result is a pass."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import quality as Q
from . import pipeline as P


def _enriched(spark, root, as_of=None):
    return P.enriched_from_root(spark, root, as_of)


def dq_missing_values(spark: SparkSession, root: str) -> DataFrame:
    """Enriched rows whose id or url is NULL, one row per failing column."""
    return Q.dq_missing_values(_enriched(spark, root))


def dq_repeated_ids(spark: SparkSession, root: str) -> DataFrame:
    """Folded ids held by more than one enriched row."""
    return Q.dq_repeated_keys(_enriched(spark, root))


def dq_untrimmed_ids(spark: SparkSession, root: str, exact: bool = False) -> DataFrame:
    """Enriched ids with a leading space (or trailing, in exact mode)."""
    return Q.dq_untrimmed(_enriched(spark, root), exact=exact)


def dq_deleted_authors(spark: SparkSession, root: str) -> DataFrame:
    """Enriched rows whose author is missing or still a deleted-account marker."""
    return Q.dq_deleted_authors(_enriched(spark, root))


def dq_duplicate_texts(spark: SparkSession, root: str) -> DataFrame:
    """Enriched rows repeating a text held by a smaller id."""
    return Q.dq_duplicate_texts(_enriched(spark, root))


def dq_date_out_of_range(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Enriched rows whose post time is missing, before 1990 or after ``as_of``."""
    as_of = as_of or P.default_as_of(spark, root)
    return Q.dq_date_range(_enriched(spark, root, as_of), as_of)


def enriched_quality_report(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Failures of the seven checks, one row per check."""
    as_of = as_of or P.default_as_of(spark, root)
    return Q.quality_report(_enriched(spark, root, as_of), as_of)


# ---- the same results in SQL (DuckDB, source tables as views) -------------

_ENR = f"WITH {P.LAYER_CTES_SQL}"

DQ_MISSING_VALUES_SQL = f"""{_ENR}
SELECT 'id' AS check_column, id FROM enriched WHERE id IS NULL
UNION ALL SELECT 'url', id FROM enriched WHERE url IS NULL"""
DQ_REPEATED_IDS_SQL = f"""{_ENR}
SELECT lower(rtrim(id, ' ')) AS id_folded, count(*) AS n FROM enriched WHERE id IS NOT NULL
GROUP BY 1 HAVING count(*) > 1"""
DQ_UNTRIMMED_IDS_SQL = f"""{_ENR}
SELECT id FROM enriched WHERE id IS NOT NULL AND starts_with(rtrim(id, ' '), ' ')"""
DQ_DELETED_AUTHORS_SQL = f"""{_ENR}
SELECT id, author FROM enriched WHERE author IS NULL OR lower(rtrim(author, ' ')) = '[deleted]'"""
DQ_DUPLICATE_TEXTS_SQL = f"""{_ENR},
p AS (SELECT DISTINCT lower(rtrim(user_issue, ' ')) AS f, id FROM enriched),
r AS (SELECT f, id, CAST(dense_rank() OVER (PARTITION BY f ORDER BY id NULLS FIRST) AS INTEGER) AS rank_issue FROM p)
SELECT e.id, e.user_issue, r.rank_issue FROM enriched e
JOIN r ON lower(rtrim(e.user_issue, ' ')) IS NOT DISTINCT FROM r.f AND e.id IS NOT DISTINCT FROM r.id
WHERE r.rank_issue > 1"""
DQ_DATE_OUT_OF_RANGE_SQL = f"""{_ENR}
SELECT id, issue_raise_date FROM enriched
WHERE issue_raise_date IS NULL OR issue_raise_date < TIMESTAMP '1990-01-01 00:00:00'
   OR issue_raise_date > (SELECT as_of FROM as_of)"""
ENRICHED_QUALITY_REPORT_SQL = f"""{_ENR},
dups AS (SELECT DISTINCT lower(rtrim(user_issue, ' ')) AS f, id FROM enriched),
ranked AS (SELECT f, id, dense_rank() OVER (PARTITION BY f ORDER BY id NULLS FIRST) AS rk FROM dups),
c AS (
  SELECT 1 AS check_no, 'null_id' AS check_name, (SELECT count(*) FROM enriched WHERE id IS NULL) AS failures
  UNION ALL SELECT 2, 'repeated_id', (SELECT count(*) FROM (SELECT lower(rtrim(id, ' ')) FROM enriched WHERE id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 3, 'untrimmed_id', (SELECT count(*) FROM enriched WHERE id IS NOT NULL AND starts_with(rtrim(id, ' '), ' '))
  UNION ALL SELECT 4, 'deleted_author', (SELECT count(*) FROM enriched WHERE author IS NULL OR lower(rtrim(author, ' ')) = '[deleted]')
  UNION ALL SELECT 5, 'null_url', (SELECT count(*) FROM enriched WHERE url IS NULL)
  UNION ALL SELECT 6, 'duplicate_text', (SELECT count(*) FROM enriched e JOIN ranked r ON lower(rtrim(e.user_issue, ' ')) IS NOT DISTINCT FROM r.f AND e.id IS NOT DISTINCT FROM r.id WHERE r.rk > 1)
  UNION ALL SELECT 7, 'date_out_of_range', (SELECT count(*) FROM enriched WHERE issue_raise_date IS NULL OR issue_raise_date < TIMESTAMP '1990-01-01 00:00:00' OR issue_raise_date > (SELECT as_of FROM as_of)))
SELECT CAST(check_no AS INTEGER) AS check_no, check_name, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM c"""
