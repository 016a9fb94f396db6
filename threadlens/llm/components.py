"""Connected components of a large graph, without bringing it to the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlens.sources.stored import stored


def components(edges: DataFrame) -> DataFrame:
    """The smallest id reachable from each id in ``edges`` (a, b): (id, component).

    Every round, an id takes the smallest label around it and then that
    label's own label, so that long chains shorten by more than half. It ends when a
    round changes nothing.
    """
    both = stored(edges.select("a", "b").union(edges.select("b", "a")).distinct(), "edges")
    labels = stored(both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("component"))
                    .withColumnRenamed("a", "id"), "labels")
    while True:
        around = (both.join(labels, both.b == labels.id).groupBy("a").agg(F.min("component").alias("least"))
                  .withColumnRenamed("a", "id"))
        nearer = labels.join(around, "id").select("id", F.col("component").alias("before"),
                                                  F.least("component", "least").alias("via"))
        jump = labels.select(F.col("id").alias("via"), F.col("component").alias("further"))
        new = stored(nearer.join(jump, "via", "left")
                     .select("id", "before", F.least("via", "further").alias("component")), "labels")
        if new.where("before != component").isEmpty():
            return new.select("id", "component")
        labels = new.select("id", "component")
