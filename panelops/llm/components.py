"""Connected components of large graphs by repeated contraction, with DataFrame operations only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelops.llm.exact_dedup import filter_words, with_suspicion
from panelops.llm.tables import written


def edges_between(df: DataFrame, a: Column, b: Column) -> DataFrame:
    """Distinct edges with the smaller node first, without loops."""
    return df.select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).where("a < b").distinct()


def shared_keys(members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Blocks of nodes that share a key, from ``members`` (key, node).

    A key has each node once.  The first result has a row per key of two nodes or more: its smallest
    and largest node and their number ``n``.  The second has the members of keys with more than two.
    Of keys with the same nodes, told by their ends, number and a 64-bit hash, only one is returned.  Keys are counted before
    anything is joined, and the join reads a written table, so that a key with a large share of all
    nodes can be split.
    """
    ends = [F.min("node").alias("low"), F.max("node").alias("high"), F.count("*").alias("n")]
    keys = members.groupBy("key").agg(*ends, F.bit_xor(F.xxhash64("node")).alias("mark")).where("low < high")
    blocks = written(keys.groupBy("low", "high", "n", "mark").agg(F.min("key").alias("key")).drop("mark"), "blocks")
    large = blocks.where("n > 2")
    # most members share no key; a Bloom filter spares them the way to the join
    likely = with_suspicion(members, filter_words(large, "key"), "key").where("_suspect").drop("_suspect")
    return blocks, written(likely.join(large, "key"), "block-members")


def edges_to_ends(blocks: DataFrame, inner: DataFrame) -> DataFrame:
    """Edges (a, b) from each node to the smallest and the largest node of its blocks, from both results of ``shared_keys``."""
    low, high, node = F.col("low"), F.col("high"), F.col("node")
    return edges_between(blocks, low, high).union(edges_between(inner, low, node)).union(edges_between(inner, node, high)).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (a, b); the component is its smallest node.

    In each step every node points to its first neighbour in some order, if that comes before the
    node itself, and the graph is contracted along these pointers.  The order is drawn anew each
    time, so the number of steps grows with the logarithm of the longest path.  Each step is written
    to the shared store: plans stay short, and a lost executor costs one step.
    """
    edges = written(edges_between(edges, F.col("a"), F.col("b")), "edges")
    steps: list[DataFrame] = []
    while not edges.isEmpty():
        drawn = F.lit(len(steps)).cast("long")

        def order(node: str) -> Column:
            return F.struct((F.xxhash64(node, drawn) if steps else drawn).alias("at"), F.col(node).alias("node"))

        both = edges.select("a", "b").union(edges.select("b", "a"))
        first = both.groupBy("a").agg(F.min(order("b")).alias("first"))
        pointers = written(first.select(F.col("a").alias("node"), F.least(F.col("first"), order("a"))["node"].alias("parent")), "pointers")
        left = pointers.select(F.col("node").alias("a"), F.col("parent").alias("pa"))
        right = pointers.select(F.col("node").alias("b"), F.col("parent").alias("pb"))
        edges = written(edges_between(edges.join(left, "a").join(right, "b"), F.col("pa"), F.col("pb")), "edges")
        steps.append(pointers)
    if not steps:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = steps.pop()
    while steps:
        later = roots.select(F.col("node").alias("parent"), F.col("parent").alias("root"))
        roots = written(steps.pop().join(later, "parent", "left").select("node", F.coalesce("root", "parent").alias("parent")), "roots")
    smallest = written(roots.groupBy("parent").agg(F.min("node").alias("component")), "components")
    return roots.join(smallest, "parent").select("node", "component")
