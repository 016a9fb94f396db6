"""Standing tables in Spark's catalog, refilled as whole versions.

A standing table is created once, from declared columns. Each refill writes
its rows to a new folder, checks them there, and only then points the table
to that folder. Readers, and views over the table, see the old rows until
that moment and the new ones after it. A refill that fails or dies midway
leaves the table as it was. Old versions stay on disk for running readers;
the owner of the folder removes them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession, functions as F, types as T

from ..functions.text import sql_string
from .tables import KeyCheckError, key_violations

_VERSIONS = "threadlens.versions"


def create_standing_table(spark: SparkSession, name: str, schema: T.StructType, folder: str) -> None:
    """Create an empty table with the given columns; one that exists stays as it is.

    ``folder`` holds the table's versions, one subfolder each.
    """
    if spark.catalog.tableExists(name):
        return
    first = f"{folder}/{uuid.uuid4().hex}"
    spark.createDataFrame([], schema).write.parquet(first)
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet LOCATION {sql_string(first)} "
              f"TBLPROPERTIES ({sql_string(_VERSIONS)} = {sql_string(folder)})")


def refill(rows: DataFrame, name: str, key: str | None = None,
           checks: dict[str, Column] | None = None) -> tuple[DataFrame, dict[str, int]]:
    """Replace a standing table's rows; returns the new version and what was counted on the way.

    Columns are taken by name and cast to the declared types. With ``key``,
    that column may hold no null and no value twice, ignoring case and
    trailing spaces. If it does, the table keeps its old rows, and
    ``KeyCheckError`` names a table of all offending keys and the folder of
    the rows that were turned down. The rows are computed once: the check
    reads what was written.

    ``checks`` are conditions that a faulty row meets. Their counts, and the
    number of ``rows``, are taken while the rows are written, without another
    scan.
    """
    spark = rows.sparkSession
    folder = spark.sql(f"SHOW TBLPROPERTIES {name} ({sql_string(_VERSIONS)})").collect()[0]["value"]
    schema = spark.table(name).schema
    version = f"{folder}/{uuid.uuid4().hex}"
    counted = Observation()
    counts = [F.count_if(F.coalesce(faulty, F.lit(False))).alias(c) for c, faulty in (checks or {}).items()]
    (rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
         .observe(counted, F.count(F.lit(1)).alias("rows"), *counts).write.parquet(version))
    written = spark.read.schema(schema).parquet(version)
    if key is not None:
        listed = f"{version}-offending-keys"
        key_violations(written, key).write.parquet(listed)
        if not spark.read.parquet(listed).isEmpty():
            raise KeyCheckError(name, listed, version, counted.get)
    spark.sql(f"ALTER TABLE {name} SET LOCATION {sql_string(version)}")
    return written, counted.get
