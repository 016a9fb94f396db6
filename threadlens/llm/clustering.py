"""Clustering of vectors around centroids, in whole numbers.

Everything runs as Spark expressions. Whole numbers make the result exact:
sums don't depend on the order in which tasks deliver them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.sources.stored import stored

SCALE = 1024  # whole steps for each unit of a component
LARGEST = 1 << 27  # with components below this, squared distances fit 64 bits


def whole_vectors(vectors: DataFrame, vector: str, size: int) -> DataFrame:
    """Rows whose vector has ``size`` sound components, with the vector in whole steps, rounded down.

    Components that are null, infinite or no number make a vector unsound, and
    so do those too large for exact distances.
    """
    steps = F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE))
    sound = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < LARGEST // SCALE, F.lit(False)))
    return vectors.where((F.size(vector) == size) & sound).withColumn(vector, steps)


def first_centroids(vectors: DataFrame, key: str, vector: str, k: int, seed: int) -> list[list[int]]:
    """The vectors of the ``k`` keys that come first in a random order, which ``seed`` and the key fix."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")), 256)
    return [r[0] for r in vectors.where(F.col(key).isNotNull()).orderBy(order, vector).limit(k).select(vector).collect()]


def _array(values: list) -> str:
    """A literal array, nested or of whole numbers, as SQL."""
    return f"array({', '.join(_array(v) if isinstance(v, list) else f'{v}L' for v in values)})"


def nearest(vector: str, centroids: list[list[int]]) -> Column:
    """Squared distance and number of the nearest centroid; of equally near ones the first."""
    # One text for all centroids: building it call by call takes longer than a round over a small table.
    distance = "aggregate(zip_with(`{}`, {}, (x, y) -> (x - y) * (x - y)), 0L, (a, b) -> a + b)"
    near = (f"struct({distance.format(vector, _array(c))} AS distance, {i} AS cluster)" for i, c in enumerate(centroids))
    return F.expr(f"array_min(array({', '.join(near)}))")


def cluster_vectors(vectors: DataFrame, k: int, rounds: int, size: int, seed: int = 0,
                    key: str = "id", vector: str = "vector") -> DataFrame:
    """Assign every sound vector to one of ``k`` clusters: k-means in whole numbers.

    Centroids start as ``k`` vectors of the table. Each round assigns all
    vectors to the nearest one and moves each centroid to its vectors' mean,
    rounded down; one without vectors stays. Only the k sums reach the driver.

    Adds ``cluster``, ``distance`` (squared, in steps of 1/1024),
    ``cluster_inertia`` and ``inertia`` (distances summed over the cluster and
    over all) and ``centroid``. Unsound vectors are left out (see
    ``whole_vectors``), repeated rows all count, and a table with fewer than
    k vectors has fewer clusters. Other columns pass through, except those
    named like a new one; the vector comes back in whole steps.
    """
    added = ["cluster", "distance", "cluster_inertia", "inertia", "centroid"]
    whole = stored(whole_vectors(vectors.drop(*added), vector, size), "vectors")
    centroids = first_centroids(whole, key, vector, k, seed)
    if not centroids:
        return whole.select("*", F.lit(0).alias("cluster"), *(F.lit(0).cast("long").alias(c) for c in added[1:4]),
                            F.col(vector).alias("centroid"))
    sums = [F.expr(f"sum(`{vector}`[{i}])") for i in range(size)]
    for _ in range(rounds):
        assigned = whole.select(vector, nearest(vector, centroids)["cluster"].alias("cluster"))
        moved = {row[0]: [total // row[1] for total in row[2:]] for row in assigned.groupBy("cluster").agg(F.count("*"), *sums).collect()}
        if all(centroids[i] == c for i, c in moved.items()):
            break  # further rounds would change nothing
        centroids = [moved.get(i, c) for i, c in enumerate(centroids)]
    assigned = whole.withColumn("_near", nearest(vector, centroids))
    inertia = dict(assigned.groupBy("_near.cluster").agg(F.sum("_near.distance")).collect())
    by_cluster = F.expr(_array([inertia.get(i, 0) for i in range(len(centroids))]))
    cluster = F.col("_near.cluster")
    return assigned.select(
        *whole.columns, cluster, "_near.distance", by_cluster[cluster].alias("cluster_inertia"),
        F.lit(sum(inertia.values())).cast("long").alias("inertia"), F.expr(_array(centroids))[cluster].alias("centroid"))


def embedding_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Eight clusters of the document embeddings, after ten rounds."""
    vectors = spark.read.parquet(f"{root}/embeddings.parquet").select("vec_id", "embedding")
    return cluster_vectors(vectors, k=8, rounds=10, size=64, seed=3, key="vec_id", vector="embedding").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia",
        F.sha2(F.concat_ws(",", F.col("centroid").cast("array<string>")), 256).alias("centroid_sha256"))
