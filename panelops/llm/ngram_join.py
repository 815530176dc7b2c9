"""Similarity join of documents on word n-grams with a tree over count vectors.

Documents are linked when the Jaccard index of their sets of five-word shingles is 0.8 or more.

1. Equal sets are one class; one document of each class goes on.
2. Linked sets must share one of the first shingles in any common order, with a prefix of a fifth
   of the set.  Frequent shingles come last in the order, so that passages which many documents
   share hardly ever bring documents together.  Sets with a common first shingle form a block.
3. Each set is counted by hash groups, and the counts of a block are points of an R-tree.  The overlap
   of a set with a node is at most the sum of the smaller counts, coordinate by coordinate.  Sets that
   this bound connects may be linked; no others can.
4. The texts of connected documents meet in buckets of bounded size, where pairs that pass the bound
   are compared exactly, unless they are already connected.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelops.llm.components import connected_components, edges_between, shared_keys
from panelops.llm.exact_dedup import filter_words, with_suspicion
from panelops.llm.tables import PART, binary_column, map_batches, slices, written

WORDS = 5
# Linked when 100 * intersection >= PERCENT * union.
PERCENT = 80
# Coordinates of the tree's points, and entries of a tree node.
GROUPS = 64
FAN = 16
# Shingles that one bucket compares; larger connected sets are split into pairs of parts.
BUCKET = 2_000_000
# A shingle counts as frequent when batches that have it twice or more hold it so many times in all.
FREQUENT = 4
# The order knows at most so many frequent shingles; others are taken as rare, with the same result.
KNOWN_FREQUENT = 1 << 20
# Blocks of up to so many documents are searched with a tree; larger ones stay connected as a whole.
LARGE_BLOCK = 2000
# Block members that one task compares at a time, give or take a block.
MEMBERS = 10_000
SLICE = 1 << 17

_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
_CODE = np.random.default_rng(11).integers(1, 1 << 63, 256, np.uint64) | np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_BACK = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    p = np.full(n, base)
    p[:1] = 1
    return np.cumprod(p, dtype=np.uint64)


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words, A-Z in lower case, and the number of words before each text's end."""
    data = [t.encode().lower() for t in texts]
    raw = np.frombuffer(b" ".join(data) + b" ", np.uint8)
    space = _SPACE[raw]
    edge = np.flatnonzero(np.diff(np.concatenate([[True], space]).astype(np.int8)))
    start, end = edge[::2], edge[1::2]
    # a word's hash is a polynomial of its bytes, read off the running sum over all bytes
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_CODE[raw] * _powers(_STEP, len(raw)), dtype=np.uint64)])
    words = (total[end] - total[start]) * _powers(_BACK, len(raw))[start]
    return _mix(words), np.searchsorted(start, np.cumsum([len(d) + 1 for d in data]))


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct values and how often each occurs; plain sorting beats ``np.unique`` here."""
    values = np.sort(values)
    starts = np.flatnonzero(np.concatenate([[len(values) > 0], values[1:] != values[:-1]]))
    return values[starts], np.diff(starts, append=len(values))


def shingle_sets(texts: list[str]) -> list[np.ndarray]:
    """Each text's distinct shingles as sorted 64-bit hashes; a text of fewer words is one shingle."""
    words, ends = word_hashes(texts)
    scales = _powers(np.uint64(0xC2B2AE3D27D4EB4F), WORDS + 1)
    n = max(len(words) - WORDS + 1, 0)
    rolled = _mix(sum((words[j : j + n] * scales[j + 1] for j in range(WORDS)), np.zeros(n, np.uint64)))
    sets, a = [], 0
    for b in ends.tolist():
        if b - a >= WORDS:
            sets.append(distinct(rolled[a : b - WORDS + 1])[0])
        else:
            few = words[a:b] * scales[1 : b - a + 1]
            sets.append(_mix(few.sum(dtype=np.uint64, keepdims=True) + np.uint64(b - a)) if b > a else words[:0])
        a = b
    return sets


def repeated_shingles(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The sorted shingles that two or more of the texts have, and how many have them."""
    found = np.concatenate([s for a, b in slices(texts, SLICE) for s in shingle_sets(texts[a:b])])
    found.sort()
    # most shingles are in one text only; they go before anything is counted, which saves memory
    same = found[1:] == found[:-1]
    return distinct(found[np.append(same, False) | np.append(False, same)] if len(found) else found)


def frequent_shingles(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Shingles that many documents share, sorted, with their counts over all batches that repeat them."""

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        shingle, n = repeated_shingles(batch.column(0).to_pylist())
        return pa.record_batch([pa.array(shingle.view(np.int64)), pa.array(n)], ["shingle", "n"])

    counts = map_batches(docs.select(F.coalesce("text", F.lit("")).alias("text")), count, "shingle long, n long")
    top = counts.groupBy("shingle").agg(F.sum("n").alias("n")).where(F.col("n") >= FREQUENT).orderBy(F.desc("n"), "shingle").limit(KNOWN_FREQUENT).toPandas()
    shingles = top["shingle"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(shingles)
    return shingles[order], top["n"].to_numpy(np.int64)[order]


def prefix(shingles: np.ndarray, frequent: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The first shingles in the common order; linked sets share at least one of them."""
    size = len(shingles) - -(-PERCENT * len(shingles) // 100) + 1
    known, counts = frequent
    if not len(known):
        return shingles[:size]
    at = np.minimum(np.searchsorted(known, shingles), len(known) - 1)
    often = known[at] == shingles
    rare = shingles[~often]
    if len(rare) >= size:
        return rare[:size]
    rest = shingles[often]
    return np.concatenate([rare, rest[np.lexsort((rest, counts[at[often]]))][: size - len(rare)]])


def signatures(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, digest, counts, prefix``: each set's size, digest, count vector and first shingles."""
    shared = docs.sparkSession.sparkContext.broadcast(frequent_shingles(docs))
    kind = docs.schema["doc_id"].dataType.simpleString()

    names = ["doc_id", "n_shingles", "digest", "counts", "prefix"]

    def sign(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts, sizes, digests, counts, first = batch.column(1).to_pylist(), [], [], [], []
        for a, b in slices(texts, SLICE):
            for s in shingle_sets(texts[a:b]):
                sizes.append(len(s))
                digests.append(hashlib.blake2b(s.tobytes(), digest_size=16).digest())
                counts.append(group_counts(s).tobytes())
                first.append(prefix(s, shared.value) if len(s) else s)
        offsets = np.concatenate([[0], np.cumsum([len(p) for p in first])]).astype(np.int32)
        lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(first).view(np.int64)))
        return pa.record_batch([batch.column(0), pa.array(sizes, pa.int64()), binary_column(digests), binary_column(counts), lists], names)

    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return map_batches(rows, sign, f"doc_id {kind}, n_shingles long, digest binary, counts binary, prefix array<long>", PART)


def group_counts(shingles: np.ndarray) -> np.ndarray:
    """How many shingles fall into each hash group; longer sets have more groups, at least ``GROUPS``.

    A group holds two to four shingles on average, so a byte is enough for a count.
    """
    groups = max(GROUPS, 1 << max(len(shingles).bit_length() - 2, 0))
    return np.bincount((shingles % np.uint64(groups)).astype(np.int64), minlength=groups).astype(np.uint8)


def folded(counts: np.ndarray, groups: int) -> np.ndarray:
    """The counts by fewer groups."""
    return counts.reshape(-1, groups).sum(0, dtype=np.int32)


def may_link(overlap: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """intersection >= p * union, where the union is the sum of both ``sizes`` less the intersection."""
    return (100 + PERCENT) * overlap >= PERCENT * sizes


class CountTree:
    """An R-tree over count vectors, packed from the points by splitting at medians."""

    def __init__(self, points: np.ndarray, sizes: np.ndarray):
        self.order = np.concatenate(self._split(points, np.arange(len(points))))
        corners, least = points[self.order], sizes[self.order]
        self.levels = [(corners, least)]  # of the points, then of nodes of FAN entries, up to one node
        while len(corners) > 1:
            starts = np.arange(0, len(corners), FAN)
            corners, least = np.maximum.reduceat(corners, starts), np.minimum.reduceat(least, starts)
            self.levels.append((corners, least))

    def _split(self, points: np.ndarray, rows: np.ndarray) -> list[np.ndarray]:
        if len(rows) <= FAN:
            return [rows]
        own = points[rows]
        widest = int(np.argmax(own.max(0) - own.min(0)))
        # whole nodes to the left, so that nodes keep to the halves
        middle = -(-len(rows) // FAN) // 2 * FAN
        order = rows[np.argsort(own[:, widest], kind="stable")]
        return self._split(points, order[:middle]) + self._split(points, order[middle:])

    def search(self, point: np.ndarray, size: int) -> np.ndarray:
        """Points whose overlap with ``point`` may suffice for a link."""
        at = np.zeros(1, np.int64)
        for depth, (corners, least) in enumerate(reversed(self.levels)):
            if depth:
                at = (at[:, None] * FAN + np.arange(FAN)).ravel()
                at = at[at < len(corners)]
            overlap = np.minimum(corners[at], point).sum(1)
            at = at[may_link(overlap, size + least[at])]
        return self.order[at]


def connecting_pairs(counts: list[np.ndarray], sizes: np.ndarray, sets: list[np.ndarray] | None = None) -> Iterator[tuple[int, int]]:
    """Pairs of linked sets, without those that earlier pairs connect already.

    Without ``sets``, pairs count as linked if their counts allow it.
    """
    points = np.stack([folded(c, GROUPS) for c in counts])
    tree, component = CountTree(points, sizes), np.arange(len(sizes))
    for i in range(len(sizes)):
        near = tree.search(points[i], sizes[i])
        near = near[near < i]
        while len(near := near[component[near] != component[i]]):
            j, near = near[0], near[1:]
            groups = min(len(counts[i]), len(counts[j]))
            overlap = np.minimum(folded(counts[i], groups), folded(counts[j], groups)).sum()
            if sets and may_link(overlap, sizes[i] + sizes[j]):
                at = np.minimum(np.searchsorted(sets[i], sets[j]), sizes[i] - 1)
                overlap = np.count_nonzero(sets[i][at] == sets[j])
            if may_link(overlap, sizes[i] + sizes[j]):
                component[component == component[j]] = component[i]
                yield i, j


def groups_of(keys: np.ndarray) -> list[np.ndarray]:
    """The rows of each distinct key."""
    order = np.argsort(keys, kind="stable")
    return np.split(order, np.flatnonzero(np.diff(keys[order])) + 1)


def edge_table(edges: list[tuple[int, int]]) -> pa.Table:
    return pa.table([pa.array([e[k] for e in edges], pa.int64()) for k in (0, 1)], names=["a", "b"])


def candidate_edges(classes: DataFrame) -> DataFrame:
    """Edges (a, b) that connect all sets which may be linked, from ``node, n_shingles, counts, prefix``."""
    blocks, inner = shared_keys(classes.select(F.explode("prefix").alias("key"), "node"))
    two = blocks.where("n = 2").select("key", F.explode(F.array("low", "high")).alias("node"))
    members = two.union(inner.where(F.col("n") <= LARGE_BLOCK).select("key", "node"))
    total = blocks.where(F.col("n") <= LARGE_BLOCK).agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]

    def search(table: pa.Table) -> pa.Table:
        nodes, sizes = table["node"].to_numpy(), table["n_shingles"].to_numpy()
        counts = [np.frombuffer(c, np.uint8) for c in table["counts"].to_pylist()]
        found = []
        for rows in groups_of(table["key"].to_numpy()):
            found += [(nodes[rows[i]], nodes[rows[j]]) for i, j in connecting_pairs([counts[r] for r in rows], sizes[rows])]
        return edge_table(found)

    counted = members.join(classes.select("node", "n_shingles", "counts"), "node")
    near = counted.groupBy(F.pmod(F.xxhash64("key"), F.lit(total // MEMBERS + 1)).alias("bucket")).applyInArrow(search, "a long, b long")
    large = edges_between(inner.where(F.col("n") > LARGE_BLOCK), F.col("low"), F.col("node"))
    return near.union(large)


def links(ids: np.ndarray, texts: list[str], groups: np.ndarray) -> list[tuple[int, int]]:
    """Pairs of linked documents that connect whatever is connected within each of the ``groups``."""
    sets = [s for a, b in slices(texts, SLICE) for s in shingle_sets(texts[a:b])]
    sizes, found = np.array([len(s) for s in sets], np.int64), []
    for rows in groups_of(groups):
        own = [sets[r] for r in rows]
        found += [(ids[rows[i]], ids[rows[j]]) for i, j in connecting_pairs([group_counts(s) for s in own], sizes[rows], own)]
    return found


def linked_documents(docs: DataFrame, bucket_shingles: int = BUCKET) -> DataFrame:
    """Per row of ``docs``: ``doc_id, n_shingles, component_id``.

    ``component_id`` is the smallest ``doc_id`` that links lead to, the document itself included.
    Null and empty texts have no shingles and no links.  Rows that repeat a ``doc_id`` count as the
    same document.  An empty table gives an empty result; other columns are ignored.
    """
    signed = written(signatures(docs), "shingle-signatures")
    linkable = signed.where("n_shingles > 0 and doc_id is not null")
    # one document of each class of equal sets, however many copies there are
    classes = written(
        linkable.groupBy("digest").agg(F.min("doc_id").alias("node"), *[F.first(c).alias(c) for c in ("n_shingles", "counts", "prefix")]), "shingle-classes"
    )
    maybe = connected_components(candidate_edges(classes))

    sized = written(maybe.join(classes.select("node", "n_shingles"), "node"), "candidates")
    total = sized.agg(F.coalesce(F.sum("n_shingles"), F.lit(0))).first()[0]
    parts = sized.groupBy("component").agg(F.ceil(F.sum("n_shingles") / bucket_shingles).cast("int").alias("parts"))
    placed = written(
        sized.join(parts, "component")
        .withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int"))
        # small components share buckets; parts of a large one meet each other part in a bucket of their own
        .withColumn("bucket", F.when(F.col("parts") == 1, F.pmod(F.xxhash64("component"), F.lit(total // bucket_shingles + 1))).otherwise(F.col("component")))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select(F.col("node").alias("doc_id"), "component", "bucket", "parts", F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j")),
        "buckets",
    )

    def compare(table: pa.Table) -> pa.Table:
        return edge_table(links(table["doc_id"].to_numpy(), table["text"].to_pylist(), table["component"].to_numpy()))

    # a Bloom filter spares most other texts the way to the join
    asked = with_suspicion(docs.select("doc_id", "text").where("text is not null"), filter_words(placed, "doc_id"), "doc_id").where("_suspect")
    texts = asked.select("doc_id", "text").join(placed, "doc_id")
    found = texts.groupBy("bucket", "parts", "i", "j").applyInArrow(compare, "a long, b long")
    components = connected_components(found)

    # joined by the digest's text: both sides are plain exchanges, so many copies of one text can be split
    named = (
        classes.join(components, "node", "left").select(F.hex("digest").alias("name"), F.coalesce("component", "node").alias("component_id"))
    )
    return signed.withColumn("name", F.when(F.col("n_shingles") > 0, F.hex("digest"))).join(named, "name", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """The documents without near copies, with all their columns: of each component the smallest ``doc_id`` stays."""
    dropped = linked_documents(docs).where("component_id != doc_id").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])
