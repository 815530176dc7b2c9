"""Hard negatives: for an anchor and a positive, the most similar rows of other labels within a window of scores.

Candidates are dealt into blocks with a cover tree each.  A further component gives all vectors of a block the same
length, so that a large inner product with an anchor means a small distance, and a node's covering radius bounds the inner products of
all that it holds from both sides.  A search descends best-first, leaves out nodes outside its window, verifies leaves
exactly, and stops once no node can hold anything better than the k-th found.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from panelops.llm.tables import written

BLOCK = 8192  # candidates of one tree
ASKS = 2048  # searches that one task runs through one tree
LEAF = 64
FIRST_NODES = 8  # nodes opened in the first step of a search
SHRINK = 0.7  # radius of a level against that of the level above
SCALE = 256  # components are compared as whole 256ths
MOST_TASKS = 20_000

TREE = "ids array<long>, labels array<int>, vectors array<double>, center array<int>, radius array<double>, first array<int>, last array<int>, is_leaf array<boolean>"


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id, label, vector`` of labelled rows whose components are all finite, as whole 256ths.

    A repeated ``vec_id`` counts once, with its smallest label.  Shorter vectors are filled with zeros.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    sound = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite)
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("double")).alias("vector")
    once = sound.groupBy("vec_id").agg(F.min(F.struct(F.col("label").cast("int").alias("label"), whole)).alias("_r"))
    rows = written(once.select("vec_id", "_r.*"), "whole-vectors")
    size = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    return rows.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0.0), F.lit(size) - F.size("vector"))))


def cover_tree(points: np.ndarray) -> tuple[np.ndarray, dict[str, list]]:
    """The order of ``points`` in the leaves, and the nodes: centre, covering radius, and their children or points as a range.

    The points of a node are covered by balls of a smaller radius, whose centres lie further apart than that.
    """
    nodes = {"center": [], "radius": [], "first": [], "last": [], "is_leaf": []}
    order: list[np.ndarray] = []
    placed = 0

    def add(center: int, distances: np.ndarray) -> None:
        nodes["center"].append(center)
        nodes["radius"].append(float(distances.max(initial=0)))

    def far(rows: np.ndarray, center: int) -> np.ndarray:
        return np.linalg.norm(points[rows] - points[center], axis=1)

    waiting = [np.arange(len(points))]
    add(0, far(waiting[0], 0))
    for at, rows in enumerate(waiting):  # grows while it is read
        radius = nodes["radius"][at]
        leaf = len(rows) <= LEAF or radius == 0
        nodes["is_leaf"].append(leaf)
        if leaf:
            order.append(rows)
            nodes["first"].append(placed)
            placed += len(rows)
            nodes["last"].append(placed)
            continue
        nodes["first"].append(len(waiting))
        center = nodes["center"][at]
        while len(rows):
            distances = far(rows, center)
            near = distances <= radius * SHRINK
            add(center, distances[near])
            waiting.append(rows[near])
            rows = rows[~near]
            center = int(rows[0]) if len(rows) else 0
        nodes["last"].append(len(waiting))
    return np.concatenate(order), nodes


def trees(rows: DataFrame) -> DataFrame:
    """One row per block of candidates: its ids, labels and vectors in the order of the leaves, and its nodes."""
    blocks = max(1, math.ceil(rows.count() / BLOCK))

    def build(table: pa.Table) -> pa.Table:
        ids, labels = table["vec_id"].to_numpy(), table["label"].to_numpy()
        vectors = table["vector"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        squares = (vectors**2).sum(1)
        level = np.column_stack([vectors, np.sqrt(squares.max() - squares)])  # all of the same length
        order, nodes = cover_tree(level)
        nodes["center"] = np.argsort(order)[nodes["center"]]  # as a place in the new order
        columns = {"ids": ids[order], "labels": labels[order], "vectors": vectors[order].ravel(), **nodes}
        return pa.table({name: pa.array([values], schema.field(name).type) for name, values in columns.items()})

    types = {"long": pa.int64(), "int": pa.int32(), "double": pa.float64(), "boolean": pa.bool_()}
    fields = [f.split() for f in TREE.split(", ")]
    schema = pa.schema([(name, pa.list_(types[t[6:-1]])) for name, t in fields])
    dealt = rows.withColumn("_block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks))).repartition(min(blocks, MOST_TASKS), "_block")
    return written(dealt.groupBy("_block").applyInArrow(build, TREE), "cover-trees")


def ranges(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The numbers from each ``first`` up to its ``last``, one range after the other."""
    sizes = last - first
    return np.arange(sizes.sum()) + np.repeat(first - np.cumsum(sizes) + sizes, sizes)


class Tree:
    """A block's tree as arrays, with the bounds of its nodes for one anchor at a time."""

    def __init__(self, row: dict[str, np.ndarray]):
        self.__dict__.update(row)
        self.vectors = self.vectors.reshape(len(self.ids), -1)
        self.centers = self.vectors[self.center]

    def aim(self, vector: np.ndarray) -> None:
        self.vector = vector
        middle = self.centers @ vector
        reach = np.linalg.norm(vector) * self.radius
        slack = 1e-9 * (1 + np.abs(middle) + reach)  # for rounding in the radii
        self.upper, self.lower = middle + reach + slack, middle - reach - slack
        self.scores = np.full(len(self.ids), np.nan)  # verified rows

    def verified(self, rows: np.ndarray) -> np.ndarray:
        fresh = rows[np.isnan(self.scores[rows])]
        self.scores[fresh] = self.vectors[fresh] @ self.vector
        return self.scores[rows]

    def best(self, anchor: int, label: int, same: bool, low: float, high: float, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best rows with a score from ``low`` to ``high``; equal scores by smaller id.

        The most promising nodes are opened first, twice as many each time.
        """
        ids, scores = np.zeros(0, np.int64), np.zeros(0)
        waiting, opened = np.zeros(1, np.int64), FIRST_NODES
        while len(waiting):
            least = max(low, scores[-1]) if len(scores) == k else low
            waiting = waiting[(self.upper[waiting] >= least) & (self.lower[waiting] <= high)]
            if len(waiting) > opened:
                waiting = waiting[np.argpartition(-self.upper[waiting], opened)]
            now, waiting = waiting[:opened], waiting[opened:]
            opened *= 2
            leaf = self.is_leaf[now]
            inner, leaves = now[~leaf], now[leaf]
            waiting = np.concatenate([waiting, ranges(self.first[inner], self.last[inner])])
            rows = ranges(self.first[leaves], self.last[leaves])
            found = self.verified(rows)
            fits = (found >= least) & (found <= high) & ((self.labels[rows] == label) == same) & (self.ids[rows] != anchor)
            ids, scores = np.concatenate([ids, self.ids[rows[fits]]]), np.concatenate([scores, found[fits]])
            top = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[top], scores[top]
        return ids, scores


def search(forest: DataFrame, asks: DataFrame, same_label: bool, k: int) -> DataFrame:
    """``anchor_id, ask, rank, vec_id, score``: the k best rows for each of ``asks`` (``anchor_id, ask, label, vector, low, high``).

    Searches are packed into blocks, and each block meets each tree.
    """
    packs = max(1, math.ceil(asks.count() / ASKS))
    packed = asks.groupBy(F.pmod(F.xxhash64("anchor_id"), F.lit(packs)).alias("pack")).agg(F.sort_array(F.collect_list(F.struct("anchor_id", "ask", "label", "low", "high", "vector"))).alias("asks"))
    pairs = forest.withColumn("pack", F.explode(F.sequence(F.lit(0), F.lit(packs - 1)))).join(packed, "pack")
    tasks = min(MOST_TASKS, max(1, packs * forest.count()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                tree = Tree({f: batch[f][i].values.to_numpy(zero_copy_only=False) for f in ("ids", "labels", "vectors", "center", "radius", "first", "last", "is_leaf")})
                asked = batch["asks"][i].values
                plain = [asked.field(f).to_pylist() for f in ("anchor_id", "ask", "label", "low", "high")]
                vectors = asked.field("vector").flatten().to_numpy().reshape(len(asked), -1)
                found, aimed = [], None
                for vector, anchor, ask, label, low, high in zip(vectors, *plain):
                    if anchor != aimed:  # an anchor's searches follow each other
                        tree.aim(vector)
                        aimed = anchor
                    found.append(tree.best(anchor, label, same_label, low, high, k))
                of_ask = np.repeat(np.arange(len(asked)), [len(ids) for ids, _ in found])
                anchors, numbers = (asked.field(f).take(pa.array(of_ask)) for f in ("anchor_id", "ask"))
                ids, scores = (pa.array(np.concatenate(c).astype(np.int64)) for c in zip(*found))
                yield pa.record_batch([anchors, numbers, ids, scores], ["anchor_id", "ask", "vec_id", "score"])

    found = written(pairs.repartition(tasks).mapInArrow(run, "anchor_id long, ask long, vec_id long, score long"), "tree-results")
    place = F.row_number().over(Window.partitionBy("anchor_id", "ask").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("anchor_id", "ask", "rank", "vec_id", "score")


def mine(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 3, window: tuple[int, int] = (50, 95)) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``vectors`` has ``vec_id, label, embedding``; ``anchors`` the ``vec_id`` of those to mine for.  An anchor's positives are its
    best other rows of the same label.  Its negatives for one of them are the best rows of other labels that score between the two percentages
    of ``window`` of the positive's score.  Scores are inner products of whole 256ths, exact up to 2^53.  Rows without a label or
    with a missing or infinite component take no part; other columns are ignored, and an empty table gives an empty result.
    """
    rows = usable(vectors)
    forest = trees(rows)
    asked = written(rows.join(anchors.select("vec_id").distinct(), "vec_id", "left_semi").withColumnRenamed("vec_id", "anchor_id"), "anchors")
    everything = asked.select("*", F.lit(0).cast("long").alias("ask"), F.lit(float("-inf")).alias("low"), F.lit(float("inf")).alias("high"))
    near = written(search(forest, everything, True, positives).select("anchor_id", F.col("vec_id").alias("ask"), F.col("score").alias("positive_score")), "positives")
    low, high = (F.col("positive_score") * share / 100 for share in window)
    found = search(forest, near.join(asked, "anchor_id").select("anchor_id", "ask", "label", "vector", low.alias("low"), high.alias("high")), False, negatives)
    return found.join(near, ["anchor_id", "ask"]).select(
        "anchor_id", F.col("ask").alias("positive_id"), "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
