"""Plain Parquet tables, and the key check of layer tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..functions.text import fold

_MODES = {"replace": "overwrite", "append": "append", "fail": "errorifexists"}


class KeyCheckError(ValueError):
    """Raised when rows break a table's key.

    ``offending`` is the table that lists the keys, ``rejected`` the folder
    with the rows that were turned down, and ``counts`` what was counted while
    they were written.
    """

    def __init__(self, table: str, offending: str, rejected: str, counts: dict[str, int]):
        self.offending, self.rejected, self.counts = offending, rejected, counts
        super().__init__(f"key check failed for {table}: all offending ids are in the table {offending}")


def write_table(df: DataFrame, path: str, if_exists: str = "replace",
                jdbc: dict | None = None) -> None:
    """Write a frame as a table; ``replace`` also replaces the schema."""
    mode = _MODES[if_exists]
    if jdbc:
        df.write.format("jdbc").options(**jdbc).mode(mode).save()
        return
    df.write.mode(mode).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there; a storage fault raises."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)


def key_violations(df: DataFrame, key: str = "id", folded: bool = True) -> DataFrame:
    """Keys that are NULL or repeated (compared under ``fold`` by default)."""
    k = fold(key) if folded else F.col(key)
    repeated = (df.filter(F.col(key).isNotNull()).groupBy(k.alias("key"))
                  .agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)
                  .select("key"))
    nulls = df.filter(F.col(key).isNull()).select(F.lit(None).cast("string").alias("key")).limit(1)
    return repeated.unionByName(nulls)
