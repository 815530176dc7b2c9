"""Removal of repeated and nearly repeated lines across documents.

Lines are compared by their sets of character shingles: every ``SHINGLE`` characters in a row, also
in text without spaces.  A line that is shorter is one shingle.  Lines are near copies when the
Jaccard index of the sets is 0.8 or more.

The keys of a line are the smallest hashes of its phrases, which are every ``PHRASE`` words in a row.
Short lines and those with long words, such as text without spaces, also have a key for each two
neighbours among the smallest hashes of their shingles.  By calculation at least 99 of 100 near copies
have a key in common, also where their changes are spread evenly.  Lines that share one form a block,
in which every two lines are compared unless they are linked already.

All lines of a block are first compared with its first and last line.  Blocks that then still hold
several components are compared pair by pair, unless they are very large.  Those, such as lines of one
template, are split by the size of the lines, then by shingles, those rare in the block first: near
copies share one of the first fifth of their shingles in any common order, so no split parts them.
Sizes and short sketches of the sets rule out most pairs before they are stored or a text is read.  Connected lines form
a component, of which the first line in document order stays.

Everything is DataFrame operations.  Equal lines are one node from the start, so a line that stands
in a third of all documents costs no more than any other.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import add, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelops.llm.components import connected_components, edges_to_ends, shared_keys
from panelops.llm.exact_dedup import filter_words, single_spaced, with_suspicion
from panelops.llm.tables import written

SHINGLE = 8
# Words of a phrase, and characters a word from which a line also has keys of its shingles; from twice as many, only these.
PHRASE = 4
LONG_WORDS = 9
SIGNATURE = 8
SIMILARITY = 0.8
# 64-bit words of a sketch, a power of two.
SKETCH = 8
# Blocks of up to this many lines are compared pair by pair; the limit grows with each split, so splitting ends.
PAIRED = 1024
GROWTH = 4
# Of more possible pairs than this, the most alike of each line are compared first, as they may link all others.
MANY = 500_000
# About this many lines of a block tell which shingles are common in it.
SAMPLE = 16


def comparable(line: Column) -> Column:
    """What is compared of a line: lower case, white space as single spaces, none at the ends."""
    uneven = reduce(or_, [F.contains(line, F.lit(space)) for space in ("  ", "\t", "\v", "\f", "\r")])  # a plain search is cheaper than a pattern
    return F.lower(F.trim(F.when(uneven, single_spaced(line)).otherwise(line)))


def shingles(line: str) -> Column:
    """Hashes of every ``SHINGLE`` characters in a row; in UTF-32, they are found without going through the line for each."""
    starts = F.sequence(F.lit(1), F.greatest(4 * (F.char_length(line) - SHINGLE) + 1, F.lit(1)), F.lit(4))
    hashed = F.transform(F.array(F.encode(line, "UTF-32")), lambda wide: F.transform(starts, lambda i: F.xxhash64(F.substring(wide, i, F.lit(4 * SHINGLE)))))
    return F.array_distinct(hashed[0])


def numbered_lines(docs: DataFrame, asked: DataFrame | None = None) -> DataFrame:
    """``doc_id, line_no, clean, name``: ``clean`` is what is compared and ``name`` its digest, null for blank lines.

    With ``asked``, a Bloom filter of places (struct of doc_id and line_no), only lines that it lets through.
    """
    lines = docs.select("doc_id", F.posexplode(F.split(F.coalesce("text", F.lit("")), "\n")).alias("line_no", "line"))
    if asked is not None:
        lines = with_suspicion(lines.withColumn("first", F.struct("doc_id", "line_no")), asked, "first").where("_suspect")
    cleaned = lines.select("doc_id", "line_no", comparable(F.col("line")).alias("clean"))
    return cleaned.withColumn("name", F.when(F.col("clean") != "", F.unhex(F.md5("clean"))))


def keyed_lines(docs: DataFrame) -> DataFrame:
    """``doc_id, line_no, name, keys`` of every line, written once: near copies have one of the ``keys`` in common."""

    def phrases(words: Column) -> Column:
        last = F.greatest(F.size(words) - PHRASE + 1, F.lit(0))
        return F.array_distinct(F.transform(F.slice(words, 1, last), lambda w, i: F.xxhash64(w, *[F.get(words, i + j) for j in range(1, PHRASE)])))

    def bands(hashes: Column) -> Column:
        least = F.slice(F.sort_array(hashes), 1, SIGNATURE)
        return F.transform(F.slice(least, 1, F.greatest(F.size(least) - 1, F.lit(1))), lambda h, i: F.xxhash64(h, F.get(least, i + 1)))

    def chosen(words: Column, found: Column) -> Column:
        length = F.char_length("clean") / F.size(words)
        first = F.when(length < 2 * LONG_WORDS, F.slice(F.sort_array(found), 1, SIGNATURE)).otherwise(F.array().cast("array<bigint>"))
        few = (F.size(found) < SIGNATURE) | (length >= LONG_WORDS)
        return F.when(few, F.array_distinct(F.concat(first, F.transform(F.array(shingles("clean")), bands)[0]))).otherwise(first)

    # within an array, a value is made once a line
    keys = F.transform(F.array(F.split("clean", " ")), lambda words: F.transform(F.array(phrases(words)), lambda found: chosen(words, found))[0])[0]
    return written(numbered_lines(docs).select("doc_id", "line_no", "name", F.when(F.col("name").isNotNull(), keys).alias("keys")), "keyed-lines")


def signed_lines(docs: DataFrame, asked: DataFrame | None = None) -> DataFrame:
    """``numbered_lines`` that are not blank, with their number of shingles as ``size``."""
    return numbered_lines(docs, asked).where("name is not null").withColumn("size", F.size(shingles("clean")))


def of_like_size(pairs: DataFrame, sizes: DataFrame) -> DataFrame:
    """``pairs`` (a, b) without those whose ``sizes`` (node, size) alone rule out that they are near copies."""
    left = sizes.select(F.col("node").alias("a"), F.col("size").alias("_s"))
    right = sizes.select(F.col("node").alias("b"), F.col("size").alias("_t"))
    return pairs.join(left, "a").join(right, "b").where(F.least("_s", "_t") >= SIMILARITY * F.greatest("_s", "_t")).select("a", "b")


def sketched(texts: DataFrame) -> DataFrame:
    """``node, size, sketch`` of ``texts`` (node, clean, size): each shingle flips one bit of the sketch."""
    hashes = texts.select("node", "size", F.explode(shingles("clean")).alias("_h"))
    word, bit = F.expr(f"shiftright(_h, 6) & {SKETCH - 1}"), F.expr("shiftleft(1L, cast(_h & 63 as int))")
    flipped = [F.bit_xor(F.when(word == i, bit).otherwise(F.lit(0).cast("long"))).alias(f"_w{i}") for i in range(SKETCH)]
    rows = hashes.groupBy("node", "size").agg(*flipped)
    return rows.select("node", "size", F.array(*[f"_w{i}" for i in range(SKETCH)]).alias("sketch"))


def unlike_bits() -> Column:
    """The number of bits in which the sketches ``_x`` and ``_y`` differ."""
    return reduce(add, [F.bit_count(F.get("_x", F.lit(i)).bitwiseXOR(F.get("_y", F.lit(i)))) for i in range(SKETCH)])


def may_be_copies() -> Column:
    """Whether sizes ``_s`` and ``_t`` and sketches ``_x`` and ``_y`` allow that two lines are near copies.

    Sketches differ in no more bits than the sets in shingles, and near copies differ in at most a
    ninth of the shingles of both.
    """
    most = (1 - SIMILARITY) / (1 + SIMILARITY) + 1e-9
    return (F.least("_s", "_t") >= SIMILARITY * F.greatest("_s", "_t")) & (unlike_bits() <= most * (F.col("_s") + F.col("_t")))


def of_like_sketch(pairs: DataFrame, sketches: DataFrame) -> DataFrame:
    """``pairs`` (a, b) without those whose ``sketches`` (node, size, sketch) rule out that they are near copies."""
    left = sketches.select(F.col("node").alias("a"), F.col("size").alias("_s"), F.col("sketch").alias("_x"))
    right = sketches.select(F.col("node").alias("b"), F.col("size").alias("_t"), F.col("sketch").alias("_y"))
    return pairs.join(left, "a").join(right, "b").where(may_be_copies()).select("a", "b")


def possible_copies(members: DataFrame, sketches: DataFrame) -> DataFrame:
    """``a, b, apart`` of lines in one block of ``members`` (key, node, component) but not in one component.

    Only pairs that their ``sketches`` (node, size, sketch) let through leave the join; ``apart`` is
    the number of bits in which these differ.
    """
    known = members.select("key", "node", "component").join(sketches, "node")
    left = known.select("key", F.col("node").alias("a"), F.col("component").alias("_a"), F.col("size").alias("_s"), F.col("sketch").alias("_x"))
    right = known.select("key", F.col("node").alias("b"), F.col("component").alias("_b"), F.col("size").alias("_t"), F.col("sketch").alias("_y"))
    return left.join(right, "key").where("a < b and _a != _b").where(may_be_copies()).select("a", "b", unlike_bits().alias("apart")).distinct()


def near_copies(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Those of ``pairs`` (a, b), a written table, whose ``texts`` (node, clean, size) have similar enough sets of shingles."""
    # a Bloom filter spares the texts of all other lines the way to the joins
    asked = filter_words(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct(), "node")
    texts = with_suspicion(texts.select("node", "clean"), asked, "node").where("_suspect")

    def alike(p: Column) -> Column:
        both = F.size(F.array_intersect(p["s"], p["t"]))
        return both >= SIMILARITY * (F.size(p["s"]) + F.size(p["t"]) - both)

    left = texts.select(F.col("node").alias("a"), F.col("clean").alias("s"))
    right = texts.select(F.col("node").alias("b"), F.col("clean").alias("t"))
    sets = F.array(F.struct(shingles("s").alias("s"), shingles("t").alias("t")))  # within an array, they are made once a pair
    return pairs.join(left, "a").join(right, "b").where(F.exists(sets, alike)).select("a", "b")


def split_blocks(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Smaller blocks (key, node) of ``members`` (key, node, n) that still hold every pair of near copies.

    Each node goes to a block for each of its first shingles, those rare in the old block first.
    The sample decides only the order, which may be any as long as a block has one.
    """
    # sets of shingles take many times the room of a text, so they are made where they are used
    texts = with_suspicion(texts.select("node", "clean"), filter_words(members.select("node").distinct(), "node"), "node").where("_suspect").drop("_suspect")
    sampled = members.where(F.pmod(F.xxhash64("node", "key"), F.col("n")) < SAMPLE).join(texts, "node")
    seen = sampled.select("key", F.explode(shingles("clean")).alias("shingle")).groupBy("key", "shingle").count().where("count > 1")
    common = seen.groupBy("key").agg(F.collect_list("shingle").alias("common"))
    known = F.coalesce("common", F.array().cast("array<bigint>"))

    def first(found: Column) -> Column:
        ordered = F.concat(F.sort_array(F.array_except(found, known)), F.sort_array(F.array_intersect(found, known)))
        size = F.size(found)
        # near copies have at least this share of either set in common
        return F.slice(ordered, 1, (size - F.ceil(size * SIMILARITY - 1e-6) + 1).cast("int"))

    chosen = F.transform(F.array(shingles("clean")), first)[0]  # within an array, a set is made once a member
    parts = members.join(texts, "node").join(common, "key", "left").select("key", "node", F.explode(chosen).alias("shingle"))
    return parts.select(F.xxhash64("key", "shingle").alias("key"), "node")


def split_by_size(members: DataFrame, sizes: DataFrame) -> DataFrame:
    """Smaller blocks (key, node) of ``members`` (key, node) that hold lines of like size, so every pair of near copies."""
    step = F.floor(F.log(F.col("size")) / -math.log(SIMILARITY) + 1e-6)
    return members.join(sizes.select("node", "size"), "node").select(F.explode(F.array(step, step + 1)).alias("step"), "key", "node").select(F.xxhash64("key", "step").alias("key"), "node")


def not_connected(pairs: DataFrame, components: DataFrame) -> DataFrame:
    """``pairs`` (a, b) without those in one of the ``components`` (node, component)."""
    left = components.select(F.col("node").alias("a"), F.col("component").alias("_a"))
    right = components.select(F.col("node").alias("b"), F.col("component").alias("_b"))
    return pairs.join(left, "a", "left").join(right, "b", "left").where("_a is null or _b is null or _a != _b").select("a", "b")


def linked_lines(blocks: DataFrame, inner: DataFrame, texts: DataFrame) -> DataFrame:
    """``node, component`` of all lines with near copies in their blocks (see ``shared_keys``)."""
    sketches = written(sketched(texts), "line-sketches")
    links, paired, sized = None, PAIRED, False
    while True:
        ends = written(of_like_sketch(of_like_size(edges_to_ends(blocks, inner), sketches), sketches), "line-pairs")
        found = written(near_copies(ends, texts), "line-links")
        links = found if links is None else links.union(found)
        components = written(connected_components(links), "linked-lines")
        # up to three lines have all been compared by now
        placed = inner.where("n > 3").select("key", "node", "n").join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
        several = placed.groupBy("key").agg(F.min("component").alias("_low"), F.max("component").alias("_high")).where("_low < _high").select("key")
        unsettled = written(placed.join(several, "key"), "unsettled-blocks")
        if unsettled.isEmpty():
            return components
        pairs = written(possible_copies(unsettled.where(F.col("n") <= paired), sketches), "line-pairs")
        if pairs.count() > MANY:
            nearest = written(pairs.groupBy("a").agg(F.min(F.struct("apart", "b"))["b"].alias("b")), "line-pairs")
            links = links.union(written(near_copies(nearest, texts), "line-links"))
            pairs = written(not_connected(pairs, written(connected_components(links), "linked-lines")), "line-pairs")
        links = links.union(written(near_copies(pairs.select("a", "b"), texts), "line-links"))
        large = unsettled.where(F.col("n") > paired)
        if large.isEmpty():
            return connected_components(links)
        if sized:
            parts, paired = split_blocks(large, texts), paired * GROWTH
        else:
            parts, sized = split_by_size(large, sketches), True
        blocks, inner = shared_keys(written(parts, "split-blocks"))


def line_components(docs: DataFrame, lines: DataFrame) -> DataFrame:
    """``name, first`` of each distinct line: the first line of its component (struct of doc_id and line_no)."""
    distinct = lines.where("name is not null").groupBy("name").agg(F.min(F.struct("doc_id", "line_no")).alias("first"), F.first("keys").alias("keys"))
    # numbered as written, so that the graph works on short ids
    nodes = written(distinct.withColumn("node", F.monotonically_increasing_id()), "distinct-lines")
    blocks, inner = shared_keys(nodes.select("node", F.explode("keys").alias("key")))

    # only lines that a Bloom filter of the blocks' lines lets through are read again with their text
    grouped = blocks.select(F.explode(F.array("low", "high")).alias("node")).union(inner.select("node")).distinct()
    asked = written(nodes.select("node", "name", "first").join(grouped, "node"), "asked-lines")
    possible = signed_lines(docs, filter_words(asked, "first")).select("name", "clean", "size")
    texts = possible.dropDuplicates(["name"]).join(asked.select("node", "name"), "name")
    known = written(texts.select("node", "clean", "size"), "line-texts")  # sets of shingles take many times the room

    named = nodes.select("node", "name", "first").join(linked_lines(blocks, inner, known), "node", "left")
    own = named.where("component is null").select("name", "first")
    shared = named.where("component is not null")
    firsts = shared.groupBy("component").agg(F.min("first").alias("_first"))
    return own.unionByName(shared.join(firsts, "component").select("name", F.col("_first").alias("first")))


def mark_lines(docs: DataFrame) -> DataFrame:
    """Per line of ``docs``: ``doc_id, line_no, first_doc_id, first_line_no, kept``.

    The first line of each component is kept; so is every blank line, which has no first line.
    Null texts count as one blank line.  Rows that repeat a ``doc_id`` each give their lines, and a
    first line that they repeat is kept in each.  Other columns are ignored.
    """
    lines = keyed_lines(docs)
    known = written(line_components(docs, lines), "line-components")
    first = F.col("first")
    kept = first.isNull() | ((first["doc_id"].eqNullSafe(F.col("doc_id"))) & (first["line_no"] == F.col("line_no")))
    return lines.select("doc_id", "line_no", "name").join(known, "name", "left").select(
        "doc_id", "line_no", first["doc_id"].alias("first_doc_id"), first["line_no"].alias("first_line_no"), kept.alias("kept")
    )


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` without the lines that are not kept; a text may become empty.

    Of rows that repeat a ``doc_id`` all lose the same line numbers.
    """
    dropped = mark_lines(docs).where("not kept").groupBy("doc_id").agg(F.collect_set("line_no").alias("_dropped"))
    rest = F.expr("array_join(filter(split(text, '\\n'), (x, i) -> not array_contains(_dropped, i)), '\\n')")
    joined = docs.join(dropped, "doc_id", "left")
    return joined.withColumn("text", F.when(F.col("_dropped").isNull(), F.col("text")).otherwise(rest)).select(*[F.col(f"`{c}`") for c in docs.columns])
