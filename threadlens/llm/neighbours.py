"""Nearest neighbours by inner product through binary codes.

A rotation learned from a sample turns vectors into 64-bit codes whose
Hamming distance follows their angle, whatever their lengths. Codes are
compared by each of four 16-bit parts. Two codes that differ in at most 31
bits differ in at most 7 within some part (pigeonhole), so comparing the parts
at that distance finds every code within the radius; those are ranked by their
exact products. Codes say nothing of lengths, so a long vector at a wide angle
can still have a larger product. An exact check follows: it takes every vector
long enough to reach the k-th product found, and adds those that do.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threadlens.sources.stored import stored

BITS, PARTS = 64, 4
RADIUS = 31  # in bits of the whole code
SAMPLE = 20_000  # vectors that the rotation is learned from, at most
BLOCK = 8192  # vectors, or queries, that one task compares
CHECKED = 256  # queries that are checked together


def learn_rotation(vectors: np.ndarray, bits: int = BITS, rounds: int = 25, seed: int = 5) -> np.ndarray:
    """A matrix to ``bits`` directions whose signs keep most of the vectors' geometry.

    Principal directions, turned until the signs lie closest to the values.
    Vectors with fewer dimensions than bits get further random directions.
    """
    rng = np.random.default_rng(seed)
    _, axes = np.linalg.eigh(vectors.T @ vectors)
    axes = axes[:, ::-1][:, :bits]
    values = vectors @ axes
    turn = np.linalg.qr(rng.normal(size=(axes.shape[1],) * 2))[0]
    for _ in range(rounds):
        u, _, v = np.linalg.svd(values.T @ np.where(values @ turn >= 0, 1.0, -1.0))
        turn = u @ v
    return np.hstack([axes @ turn, rng.normal(size=(vectors.shape[1], bits - axes.shape[1]))])


def codes(vectors: np.ndarray, rotation: np.ndarray) -> np.ndarray:
    """One 64-bit code, as four 16-bit parts, for each vector."""
    return np.packbits(vectors @ rotation >= 0, axis=1).view(np.uint16).reshape(len(vectors), -1)


def within_radius(index: np.ndarray, query: np.ndarray, radius: int = RADIUS) -> np.ndarray:
    """Rows of the index whose code differs from the query's in at most ``radius`` bits."""
    hit = np.zeros(len(index), bool)
    for part in range(index.shape[1]):
        hit |= np.bitwise_count(index[:, part] ^ query[part]) <= radius // index.shape[1]
    rows = np.flatnonzero(hit)
    return rows[np.bitwise_count(index[rows] ^ query).sum(axis=1) <= radius]


def _matrix(table: pa.Table) -> np.ndarray:
    flat = table["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.astype(np.float64).reshape(len(table), -1)


def _directions(x: np.ndarray) -> np.ndarray:
    """The vectors at length 1, so that a long one weighs no more than others."""
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def reaching(x: np.ndarray, q: np.ndarray, least: np.ndarray) -> list[np.ndarray]:
    """For each query in ``q``, the rows of ``x`` whose inner product with it is at least ``least``.

    A product is at most the product of the lengths, so shorter vectors are
    left out. Rows that miss by no more than rounding are returned too.
    """
    lengths, reach = np.linalg.norm(x, axis=1), np.linalg.norm(q, axis=1)
    order = np.argsort(-lengths)
    x, slack = x[order], 1e-12 * lengths.max(initial=0) * reach
    found = []
    for at in range(0, len(q), CHECKED):
        part = slice(at, at + CHECKED)
        bound = (least[part] - slack[part])[:, None]
        long = int(np.searchsorted(-lengths[order], -(bound[:, 0] / reach[part]).min(), side="right"))
        found += [order[:long][row] for row in q[part] @ x[:long].T >= bound]
    return found


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, radius: int = RADIUS) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query.

    Both tables have id and vector. Vectors that are null, zero, or hold a
    null, NaN or infinite component take no part, nor does a query's own id.
    Returns query_id, rank from 1, vec_id and score, ties by the smaller id;
    all other vectors if there are fewer than ``k``.
    All vectors are searched, in blocks; all have the same dimensions. An
    empty table gives an empty result.
    """
    sound = F.expr("""vector IS NOT NULL AND size(vector) > 0 AND exists(vector, x -> x != 0)
        AND forall(vector, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))""")
    base = stored(vectors.select("id", "vector").where(F.coalesce(sound, F.lit(False))), "vectors")
    asked = stored(queries.select("id", "vector").where(F.coalesce(sound, F.lit(False))), "queries")
    blocks, parts = -(-base.count() // BLOCK) or 1, -(-asked.count() // BLOCK) or 1

    sample = base.orderBy(F.xxhash64("id")).limit(SAMPLE).toArrow()
    rotation = learn_rotation(_directions(_matrix(sample))) if len(sample) else np.zeros((1, BITS))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        found: list[tuple[int, int, float]] = []
        if len(left) and len(right):
            x, q = _matrix(left), _matrix(right)
            ids, index, probes = left["id"].to_numpy(), codes(x, rotation), codes(q, rotation)
            queries, least = right["id"].to_numpy(), np.full(len(q), -np.inf)
            for i, query_id in enumerate(queries):
                rows = within_radius(index, probes[i], radius)
                rows = rows[ids[rows] != query_id]
                if len(rows) >= k:  # otherwise the radius holds too few, and the whole block is ranked
                    least[i] = np.partition(x[rows] @ q[i], -k)[-k]
            for i, rows in enumerate(reaching(x, q, least)):
                query_id = int(queries[i])
                rows = rows[ids[rows] != query_id]
                score = (x[rows] * q[i]).sum(axis=1)  # row by row, so that equal vectors tie
                found += [(query_id, int(ids[rows[j]]), float(score[j])) for j in np.lexsort((ids[rows], -score))[:k]]
        return pa.table([pa.array([f[c] for f in found], kind) for c, kind in
                         enumerate((pa.int64(), pa.int64(), pa.float64()))], ["query_id", "vec_id", "score"])

    # Both sides' numbers have one type, or equal ones would go to different tasks.
    dealt = base.withColumns({"x": F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"),
                              "y": F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))})
    probing = asked.withColumns({"y": F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int"),
                                 "x": F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))})
    near = (dealt.groupBy("x", "y").cogroup(probing.groupBy("x", "y"))
            .applyInArrow(search, "query_id long, vec_id long, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    vectors = spark.read.parquet(f"{root}/embeddings.parquet").selectExpr("vec_id AS id", "embedding AS vector")
    return nearest(vectors, vectors.where("id % 20 = 0"))
