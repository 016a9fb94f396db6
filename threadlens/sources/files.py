"""Landing files: JSON Lines by run month, CSV export and CSV reading."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from ..functions.text import MISSING_TOKENS, null_if_missing
from ..schemas import LANDING, LANDING_COLUMNS

# Options that make CSV lossless: quotes are doubled, nothing is trimmed,
# records may span lines, NULL is an empty unquoted field and the empty
# string a quoted one ("").
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "encoding": "UTF-8",
}
# Spark's reader turns both an empty unquoted field and "" into NULL when
# nullValue is empty, so on read a quoted empty field is first parsed as a
# NUL character and then mapped back to the empty string.  A text value that
# is exactly one NUL character therefore reads back as the empty string.
_EMPTY_MARK = "\u0000"
CSV_READ_OPTIONS = {**CSV_OPTIONS, "emptyValue": _EMPTY_MARK, "multiLine": "true",
                    "mode": "FAILFAST"}


def write_landing_json(df: DataFrame, root: str, month_col: str = "run_month") -> None:
    """Write records as JSON Lines under year=/month= folders of ``month_col``.

    Only the months present in the batch are replaced (dynamic partition
    overwrite); an empty batch therefore writes nothing.  NULL fields are
    written explicitly and text stays UTF-8.
    """
    out = (df.withColumn("year", F.year(month_col))
             .withColumn("month", F.month(month_col))
             .drop(month_col))
    # Large months are split over several tasks and files, small ones stay whole.
    (out.hint("rebalance", "year", "month")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("ignoreNullFields", "false")
        .partitionBy("year", "month")
        .json(root))


def read_landing_json(spark: SparkSession, root: str, schema: T.StructType = LANDING) -> DataFrame:
    """Read JSON Lines landing files with a declared schema (year/month kept)."""
    full = T.StructType(list(schema.fields) + [T.StructField("year", T.IntegerType()),
                                               T.StructField("month", T.IntegerType())])
    return spark.read.schema(full).json(root)


def write_csv_by_month(df: DataFrame, path: str, month_col: str = "run_month",
                       columns: Sequence[str] = LANDING_COLUMNS) -> None:
    """CSV with a header, one folder per month, values unchanged."""
    out = df.select(*columns, month_col)
    writer = out.hint("rebalance", month_col).write.mode("overwrite").partitionBy(month_col)
    for k, v in CSV_OPTIONS.items():
        writer = writer.option(k, v)
    writer.csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType,
             na_values: Sequence[str] | None = None) -> DataFrame:
    """Read CSV with a header and quoted multi-line text under ``schema``.

    ``na_values`` turns whole-field tokens into NULL in text columns.
    """
    reader = spark.read.schema(schema)
    for k, v in CSV_READ_OPTIONS.items():
        reader = reader.option(k, v)
    df = reader.csv(path)
    texts = [f.name for f in schema.fields if isinstance(f.dataType, T.StringType)]
    df = df.select(*[
        F.when(F.col(f.name) == F.lit(_EMPTY_MARK), F.lit("")).otherwise(F.col(f.name)).alias(f.name)
        if f.name in texts else F.col(f.name) for f in schema.fields])
    if na_values:
        df = df.select(*[null_if_missing(f.name, na_values).alias(f.name)
                         if f.name in texts else F.col(f.name) for f in schema.fields])
    return df


def json_to_csv(spark: SparkSession, src: str, dst: str, schema: T.StructType = LANDING,
                multiline: bool = False) -> None:
    """Convert landed JSON (Lines, or one array per file) to lossless CSV."""
    df = spark.read.schema(schema).option("multiLine", str(multiline).lower()).json(src)
    writer = df.write.mode("overwrite")
    for k, v in CSV_OPTIONS.items():
        writer = writer.option(k, v)
    writer.csv(dst)


__all__ = ["CSV_OPTIONS", "CSV_READ_OPTIONS", "MISSING_TOKENS", "json_to_csv", "read_csv", "read_landing_json",
           "write_csv_by_month", "write_landing_json"]
