"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Characters that separate words: space and the ASCII controls tab to return.
# ``bytes.split()`` without arguments splits on exactly these.
WHITE_SPACE = " \t\n\x0b\x0c\r"
WHITE_SPACE_RUN = "[ \\t\\n\\x0B\\f\\r]+"


def documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def utf8(column: pa.Array) -> Iterator[bytes]:
    """The values of an Arrow string column as UTF-8 bytes; null is empty."""
    for value in column.cast(pa.binary()):
        yield value.as_py() or b""


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores before it if the table has such a column."""
    taken = {column.lower() for column in df.columns}
    while name in taken:
        name = f"_{name}"
    return name


def word_array(text: str) -> F.Column:
    """The words of a text column as an array; null and blank texts have none."""
    trimmed = F.btrim(F.coalesce(F.col(text), F.lit("")), F.lit(WHITE_SPACE))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, WHITE_SPACE_RUN))


def add_columns(df: DataFrame, added: str, columns: Callable[[pa.RecordBatch], list[pa.Array]]) -> DataFrame:
    """Add the columns ``added`` ("name type, ...") that ``columns`` makes of each Arrow batch.

    All other columns pass through; those named like a new one are replaced.
    """
    names = [field.split(" ")[0] for field in added.split(", ")]
    df = df.drop(*names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns(batch)], [*batch.schema.names, *names])

    kept = [f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields]
    return df.mapInArrow(run, ", ".join([*kept, added]))
