"""Nearest neighbours by inner product with randomly rotated one-bit codes.

A vector's difference from the mean is rotated at random and kept as one sign bit per dimension
with two correction scalars.  From these a block's inner products with a query are estimated, with
an error bound.  Vectors whose upper bound reaches the k-th best lower bound are ranked again by
their exact inner product.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

VECTOR_BLOCK = 16384
QUERY_BLOCK = 4096
# Width of the error bound; larger values rank more vectors again and miss fewer.
EPSILON = 3.0
SEED = 7


def sound_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id, embedding`` (doubles) of finite, non-zero vectors."""
    doubles = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    return doubles.where(
        F.col("vec_id").isNotNull()
        & F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
        & F.exists("embedding", lambda x: x != 0)
    )


def usable(vectors: DataFrame) -> DataFrame:
    """The sound vectors of the most common length."""
    sound = sound_vectors(vectors)
    common = sound.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").limit(1).collect()
    return sound.where(F.size("embedding") == (common[0]["n"] if common else 0))


def rotation(dims: int) -> np.ndarray:
    """A random orthogonal matrix, the same for the same ``dims``."""
    q, r = np.linalg.qr(np.random.default_rng(SEED).normal(size=(dims, dims)))
    return (q * np.sign(np.diag(r))).astype(np.float32)


def encode(vectors: np.ndarray, center: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed sign bits, length of the centred vector, and its unit vector's share along the signs."""
    centred = (vectors - center).astype(np.float32)
    length = np.linalg.norm(centred, axis=1)
    turned = centred @ turn.T
    share = np.abs(turned).sum(1) / np.sqrt(vectors.shape[1]) / np.where(length > 0, length, 1)
    return np.packbits(turned > 0, axis=1), length, np.where(length > 0, share, 1)


def estimate(codes, length, share, queries, center, turn) -> tuple[np.ndarray, np.ndarray]:
    """Estimated inner products (queries by vectors) and their error bounds."""
    dims = queries.shape[1]
    signs = np.unpackbits(codes, axis=1, count=dims).astype(np.float32) * 2 - 1
    turned = (queries @ turn.T).astype(np.float32)
    found = turned @ signs.T / np.sqrt(dims) * (length / share) + (queries @ center)[:, None]
    error = np.sqrt(np.maximum(1 - share**2, 0)) / share * length * EPSILON / np.sqrt(max(dims - 1, 1))
    return found, np.linalg.norm(turned, axis=1)[:, None] * error + 1e-5 * (1 + np.abs(found))


def best_of_block(query_ids, queries, vec_ids, vectors, center, k: int) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each query its k best vectors of one block: query ids, vector ids, exact scores."""
    turn = rotation(vectors.shape[1])
    codes, length, share = encode(vectors, center, turn)
    out = []
    for s in range(0, len(queries), 256):
        about, error = estimate(codes, length, share, queries[s : s + 256], center, turn)
        # one more than k, as the query itself may be among them
        at = max(about.shape[1] - k - 1, 0)
        floor = np.partition(about - error, at, axis=1)[:, at]
        for i, near in enumerate(about + error >= floor[:, None]):
            rows = np.flatnonzero(near & (vec_ids != query_ids[s + i]))
            scores = np.einsum("ij,j->i", vectors[rows], queries[s + i])
            top = np.lexsort((vec_ids[rows], -scores))[:k]
            out.append((np.full(len(top), query_ids[s + i]), vec_ids[rows][top], scores[top]))
    return out


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    lists = table["embedding"].combine_chunks()
    return table["vec_id"].to_numpy(), lists.flatten().to_numpy().reshape(table.num_rows, -1)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` vectors of largest inner product for each query: ``query_id, rank, vec_id, score``.

    Both tables hold ``vec_id`` (an integer) and ``embedding``.  A query is not its own neighbour.
    Ties go to the smaller ``vec_id``; with fewer than ``k`` candidates all are returned.  Null,
    zero and non-finite vectors take no part, nor do those whose length is not the most common one
    among ``vectors``.  Rows of ``vectors`` that repeat an id are each a neighbour; of queries that do, the
    one with the smallest vector counts.  Queries and vectors meet in blocks, so no task holds more
    than one block of each.
    """
    rows = usable(vectors)
    stats = rows.select(F.posexplode("embedding").alias("i", "x")).groupBy("i").agg(F.avg("x").alias("mean"), F.count("*").alias("n")).orderBy("i").collect()
    center = np.array([r["mean"] for r in stats])
    fitting = sound_vectors(queries).where(F.size("embedding") == len(stats))
    asked = fitting.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    n_vectors = -(-(stats[0]["n"] if stats else 1) // VECTOR_BLOCK)
    n_queries = -(-max(asked.count(), 1) // QUERY_BLOCK)

    def block(of: int, seed: int):
        return F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(of)).cast("int")

    def every(of: int):
        return F.explode(F.sequence(F.lit(0), F.lit(of - 1)))

    left = asked.select("vec_id", "embedding", block(n_queries, 1).alias("q"), every(n_vectors).alias("v"))
    right = rows.select("vec_id", "embedding", every(n_queries).alias("q"), block(n_vectors, 2).alias("v"))

    def search(of_queries: pa.Table, of_vectors: pa.Table) -> pa.Table:
        found = []
        if of_queries.num_rows and of_vectors.num_rows:
            found = best_of_block(*_matrix(of_queries), *_matrix(of_vectors), center, k)
        columns = [np.concatenate(c) for c in zip(*found)] or [[], [], []]
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()))], names=["query_id", "vec_id", "score"])

    found = left.groupBy("q", "v").cogroup(right.groupBy("q", "v")).applyInArrow(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
