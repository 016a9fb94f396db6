"""Intermediate tables on the cluster's shared storage."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from ..session import shared_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared folder and read it back.

    Cuts the lineage like a checkpoint, in compact columns, so a lost
    executor costs no earlier work. The files go when the application ends.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/threadlens-{name}-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    files = spark._jvm.org.apache.hadoop.fs.Path(path)
    files.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(files)
    return spark.read.schema(df.schema).parquet(path)
