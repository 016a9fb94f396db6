"""A table kept as one increment for each micro-batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..sources.tables import path_exists


class BatchIncrements:
    """Rows by the batch that brought them; readers merge them by key.

    A batch that runs again after a stop replaces its own folder, so no rows
    double and none are lost.
    """

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.path}/batch={batch_id}")

    def read(self, spark: SparkSession, schema) -> DataFrame:
        """All increments; none before the first batch."""
        if not path_exists(spark, self.path):
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(f"{self.path}/batch=*")
