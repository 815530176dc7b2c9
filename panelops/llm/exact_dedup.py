"""Exact deduplication of texts by two-pass Bloom filtering.

Texts are equal when they are identical after each run of white space became one space.

* First pass: every text sets ``HASHES`` positions of a bit array of fixed size.  Only positions
  that were hit at least twice are kept.  A text whose positions are not all among them is
  certainly unique.
* Second pass: texts that may be repeated (true repeats and a few accidental hits) are shuffled
  by their full SHA-256 and grouped; all others go straight through.

The filter never decides equality, so false positives cost a little shuffle and nothing else.
Its broadcast size is bounded by ``filter_bits`` whatever the input size; when the corpus
outgrows the filter, more rows take the grouped path and results stay the same.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HASHES = 2
FILTER_BITS = 1 << 27


def normalized(text: Column) -> Column:
    """The text compared: null counts as empty, each run of white space is one space."""
    return single_spaced(F.coalesce(text, F.lit("")))


def single_spaced(text: Column) -> Column:
    """Each run of white space as one space; the many single spaces need no replacement."""
    return F.regexp_replace(text, r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")


def _positions(digest: str, bits: int) -> list[Column]:
    return [F.pmod(F.xxhash64(F.col(digest), F.lit(i)), F.lit(bits)) for i in range(HASHES)]


def repeated_positions(digests: DataFrame, digest: str = "text_sha256", bits: int = FILTER_BITS) -> DataFrame:
    """The filter: rows (word, bits) with the positions that at least two rows hit, 64 to a word."""
    return filter_words(digests, digest, bits, times=2)


def filter_words(keys: DataFrame, key: str, bits: int = FILTER_BITS, times: int = 1) -> DataFrame:
    """A Bloom filter as rows (word, bits): the positions hit by at least ``times`` of the keys."""
    hits = keys.select(F.explode(F.array(*_positions(key, bits))).alias("position"))
    known = hits.groupBy("position").count().where(F.col("count") >= times)
    return known.groupBy(F.shiftright("position", 6).alias("word")).agg(
        F.expr("bit_or(shiftleft(1L, cast(position & 63 as int)))").alias("bits")
    )


def with_suspicion(df: DataFrame, words_of_filter: DataFrame, digest: str = "text_sha256", bits: int = FILTER_BITS) -> DataFrame:
    """Add ``_suspect``: whether all positions of the row are in the filter (bounded, so broadcast)."""
    out = df
    for i, position in enumerate(_positions(digest, bits)):
        words = F.broadcast(words_of_filter.select(F.col("word").alias(f"_word{i}"), F.col("bits").alias(f"_bits{i}")))
        out = out.withColumn(f"_at{i}", position).join(words, F.shiftright(f"_at{i}", 6) == F.col(f"_word{i}"), "left")
    hit = [F.coalesce(F.expr(f"getbit(_bits{i}, cast(_at{i} & 63 as int)) = 1"), F.lit(False)) for i in range(HASHES)]
    suspect = hit[0]
    for h in hit[1:]:
        suspect = suspect & h
    return out.withColumn("_suspect", suspect).drop(*[f"{c}{i}" for i in range(HASHES) for c in ("_at", "_word", "_bits")])


def duplicate_groups(docs: DataFrame, filter_bits: int = FILTER_BITS) -> DataFrame:
    """Per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    ``keep_id`` is the smallest ``doc_id`` with an equal text.  Null texts count as empty.  Rows
    that repeat a ``doc_id`` each give a row.  Other columns are ignored; an empty table gives an
    empty result.
    """
    rows = docs.select("doc_id", F.sha2(normalized(F.col("text")), 256).alias("text_sha256"))
    tested = with_suspicion(rows, repeated_positions(rows, bits=filter_bits), bits=filter_bits)
    unique = tested.where("not _suspect").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "text_sha256"
    )
    suspects = tested.where("_suspect")
    # grouped by the binary digest and joined by its text: both join sides are then plain
    # exchanges, which adaptive execution splits when one text holds a large share of the rows
    groups = (
        suspects.groupBy(F.unhex("text_sha256").alias("_digest"))
        .agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .select(F.lower(F.hex("_digest")).alias("text_sha256"), "keep_id", "group_size")
    )
    repeated = suspects.join(groups, "text_sha256").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )
    return unique.unionByName(repeated)


def drop_exact_copies(docs: DataFrame, filter_bits: int = FILTER_BITS) -> DataFrame:
    """The documents without exact copies, with all their columns.

    Of equal texts the row with the smallest ``doc_id`` stays, one row even where a ``doc_id``
    repeats.  Rows that cannot have a copy are not shuffled.
    """
    keyed = docs.withColumn("_digest", F.sha2(normalized(F.col("text")), 256))
    words = repeated_positions(keyed.select("_digest"), "_digest", filter_bits)
    tested = with_suspicion(keyed, words, "_digest", filter_bits)
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    order = F.struct(F.col("doc_id").isNull(), F.col("doc_id"))
    # one surviving row per group and task before the shuffle, however many copies there are
    first = tested.where("_suspect").groupBy("_digest").agg(F.min_by(row, order).alias("_row")).select("_row.*")
    return tested.where("not _suspect").select(*[F.col(f"`{c}`") for c in docs.columns]).unionByName(first)
