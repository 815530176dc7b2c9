"""Packing documents into fixed-length training sequences by cutting-stock column generation.

Documents are tokenised and cut at full sequences; what remains of each is one item.  The items'
length histogram is the demand of a cutting-stock problem: a linear program over patterns (how many
items of each length fill one sequence), whose columns a knapsack dynamic program prices until no
better pattern exists.  Patterns that fill a sequence are laid out over the items, ranked within
their length.  Items that no full pattern takes (what rounding leaves over, or a length that nothing
matches) are strung together and cut at sequence ends, and the last, incomplete sequence is split at
powers of two, which need no padding.

The histogram has at most ``length / unit`` bins however many documents there are, so the linear
program is small and solved on the driver; texts, ids and items stay distributed.
"""

from __future__ import annotations

import json
import unicodedata
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from panelops.llm.tables import PART, binary_column, bound_batches, loaded, slices, written
from panelops.llm.token_counts import Remembered, byte_symbols

LENGTH = 2048
# Lengths are counted in units of so many tokens; the padding this causes is under a unit an item.
UNIT = 8
END_ID = 1
# Items ranked by one task.
SHARD = 1_000_000
# A pattern must improve the program by this share to be worth another step.
TOLERANCE = 1e-3
# A pattern is used when it leaves at most this share of a sequence empty.
SLACK = 1 / 128

# Characters that end a word for the tokenizer but not for bytes.split().
OTHER_SPACE = "\x85\xa0     　" + "".join(map(chr, range(0x2000, 0x200B)))


# Punctuation that forms one piece where it follows a word; an apostrophe may belong to the word.
MARKS = b".,;:!?)]}\"#$%&*"


class WordIds:
    """Ids (little-endian int32) of a word between white space, computed at first sight.

    Meant for tokenizers that drop white space and ignore case, so that words are independent.
    Plain lower-case words go straight to the merging model, others through the whole tokenizer.
    """

    def __init__(self, vocabulary: bytes):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(vocabulary.decode())
        self.model = self.tokenizer.model
        self.symbol = byte_symbols()
        self.special = [t["content"].encode() for t in json.loads(vocabulary).get("added_tokens", [])]
        self.known = Remembered(self.word)

    def word(self, word: bytes) -> bytes:
        text = word.decode()
        stem = word.rstrip(MARKS)
        # The tokenizer looks at the word in lower case, where a letter may end in a mark that belongs to the punctuation.
        if len(stem) < len(word) and stem and stem.decode().lower()[-1].isalpha():
            return self.known[stem] + self.known[word[len(stem) :]]
        if text.isalpha() and text == text.lower() and unicodedata.is_normalized("NFC", text):
            symbols = text if text.isascii() else "".join([self.symbol[b] for b in word])
            return array("i", [t.id for t in self.model.tokenize(symbols)]).tobytes()
        return self.whole(text)

    def whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<i4").tobytes()

    def encode(self, text: str) -> bytes:
        plain = text
        if not text.isascii():
            for c in OTHER_SPACE:
                if c in plain:
                    plain = plain.replace(c, " ")
        data = plain.encode().lower()
        if any(s in data for s in self.special):  # matched before letters change case, so the case matters
            return self.whole(text)
        return b"".join(map(self.known.__getitem__, data.split()))


def word_ids(vocabulary: bytes) -> WordIds:
    return loaded((WordIds, hash(vocabulary)), lambda: WordIds(vocabulary))


def tokenized_pieces(docs: DataFrame, vocabulary: bytes, length: int = LENGTH, end_id: int = END_ID) -> DataFrame:
    """``doc_id, start, length, doc_tokens, ids``: each document's ids and ``end_id``, cut every ``length`` ids.

    ``ids`` holds unsigned little-endian 32-bit numbers.  Null texts count as empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    end = np.array([end_id], "<i4").tobytes()
    kind = docs.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", "start", "length", "doc_tokens", "ids"]

    def cut(batches):
        known = word_ids(shared.value)
        for batch in batches:
            sizes = pc.binary_length(batch.column(1)).to_pylist()
            for a, b in slices([range(n) for n in sizes], PART):  # Python strings of one part at a time
                row, start, total, ids = [], [], [], []
                for i, text in enumerate(batch.column(1).slice(a, b - a).to_pylist(), a):
                    data = known.encode(text) + end
                    for s in range(0, len(data), 4 * length):
                        row.append(i)
                        start.append(s // 4)
                        total.append(len(data) // 4)
                        ids.append(data[s : s + 4 * length])
                size = [len(x) // 4 for x in ids]
                yield pa.record_batch(
                    [batch.column(0).take(pa.array(row)), pa.array(start, pa.int64()), pa.array(size, pa.int64()), pa.array(total, pa.int64()), binary_column(ids)], names
                )

    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    bound_batches(docs.sparkSession)
    return rows.mapInArrow(cut, f"doc_id {kind}, start long, length long, doc_tokens long, ids binary")


def best_pattern(prices: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The most valuable way to fill ``capacity``, where ``prices[i]`` is the value of an item of size i + 1."""
    value, chosen = np.zeros(capacity + 1), np.zeros(capacity + 1, np.int64)
    for room in range(1, capacity + 1):
        n = min(room, len(prices))
        options = value[room - n : room][::-1] + prices[:n]
        i = int(options.argmax())
        if options[i] > value[room - 1]:
            value[room], chosen[room] = options[i], i + 1
        else:
            value[room] = value[room - 1]
    items, room = np.zeros(len(prices)), capacity
    while room:
        size = chosen[room]
        if size:
            items[size - 1] += 1
        room -= max(size, 1)
    return float(value[capacity]), items


def cutting_patterns(demand: np.ndarray, capacity: int) -> list[tuple[np.ndarray, int]]:
    """Patterns (items by size) and how often to use each, rounded down.

    ``demand[i]`` is the number of items of size i + 1.  The simplex method starts from one pattern
    a size; each step prices all patterns at once by a knapsack and exchanges one.
    """
    rows = np.flatnonzero(demand)
    if not len(rows):
        return []
    fits = capacity // (rows + 1)
    patterns = np.diag(fits.astype(float))
    inverse, amount = np.diag(1 / fits), demand[rows] / fits
    while True:
        prices = np.zeros(len(demand))
        prices[rows] = inverse.sum(0)
        value, items = best_pattern(prices, capacity)
        if value <= 1 + TOLERANCE:
            break
        change = inverse @ items[rows]
        ratio = np.where(change > 1e-9, amount / np.where(change > 1e-9, change, 1), np.inf)
        out = int(ratio.argmin())
        step = ratio[out]
        amount -= step * change
        amount[out] = step
        amount = np.maximum(amount, 0)
        pivot = inverse[out] / change[out]
        inverse -= np.outer(change, pivot)
        inverse[out] = pivot
        patterns[:, out] = items[rows]
    found = []
    for i, times in enumerate(np.floor(amount + 1e-6).astype(np.int64)):
        items = np.zeros(len(demand), np.int64)
        items[rows] = patterns[:, i].round()
        if times > 0 and (items * np.arange(1, len(items) + 1)).sum() >= capacity * (1 - SLACK):
            found.append((items, int(times)))
    return found


def layout(patterns: list[tuple[np.ndarray, int]], demand: np.ndarray) -> tuple[list[tuple[int, int, int, int, int]], int]:
    """Which ranks of each size go to which sequences: rows (size, from, to, first sequence, items a sequence)."""
    used, rows, sequence = np.zeros(len(demand), np.int64), [], 0
    for items, times in patterns:
        # rounding may ask for an item more than there is
        times = min([times, *((demand[i] - used[i]) // items[i] for i in np.flatnonzero(items))])
        for i in np.flatnonzero(items) if times > 0 else []:
            n = int(items[i] * times)
            rows.append((int(i) + 1, int(used[i]), int(used[i]) + n, sequence, int(items[i])))
            used[i] += n
        sequence += int(max(times, 0))
    return rows, sequence


def string_together(items: DataFrame, length: int, sequence: int) -> DataFrame:
    """Lay items (``piece, length, size, shard``) end to end and cut them at sequence ends.

    Result: ``piece, skipped, taken, sequence_id, offset``.  Sequences hold ``length`` tokens; the
    rest at the end is split at powers of two.
    """
    # running sums within a shard, and over the shards' sums: one row per size and shard
    sums = items.groupBy("size", "shard").agg(F.sum("length").alias("held"))
    total = sums.agg(F.coalesce(F.sum("held"), F.lit(0))).first()[0]
    over = Window.orderBy("size", "shard").rowsBetween(Window.unboundedPreceding, -1)
    bases = sums.select("size", "shard", F.coalesce(F.sum("held").over(over), F.lit(0)).alias("base"))
    within = Window.partitionBy("size", "shard").orderBy("piece").rowsBetween(Window.unboundedPreceding, 0)
    laid = items.withColumn("last", F.sum("length").over(within)).join(bases, ["size", "shard"]).select(
        "piece", (F.col("base") + F.col("last") - F.col("length")).alias("start"), (F.col("base") + F.col("last")).alias("end")
    )
    whole, cells, at = total // length, [], total // length * length
    for bit in range(length.bit_length(), -1, -1):
        if total % length >> bit & 1:
            cells.append(f"named_struct('at', {at}L, 'past', {at + (1 << bit)}L, 'id', {sequence + whole + len(cells)}L)")
            at += 1 << bit
    full = f"""transform(sequence(start div {length}, (least(end, {whole * length}L) - 1) div {length}),
        s -> named_struct('at', s * {length}L, 'past', (s + 1) * {length}L, 'id', s + {sequence}L))"""
    tail = f"filter(array({', '.join(cells)}), c -> c.at < end and c.past > start)" if cells else None
    in_full = f"if(start < {whole * length}L, {full}, array())"
    return (
        laid.withColumn("cell", F.explode(F.expr(f"concat({in_full}, {tail})" if tail else in_full)))
        .withColumn("from", F.greatest("start", F.col("cell")["at"]))
        .select(
            "piece",
            (F.col("from") - F.col("start")).alias("skipped"),
            (F.least("end", F.col("cell")["past"]) - F.col("from")).alias("taken"),
            F.col("cell")["id"].alias("sequence_id"),
            (F.col("from") - F.col("cell")["at"]).alias("offset"),
        )
    )


def pack(docs: DataFrame, vocabulary: bytes, length: int = LENGTH, end_id: int = END_ID, unit: int = UNIT) -> DataFrame:
    """Pack all documents; one row per piece of a document.

    ``doc_id, start, length, doc_tokens, ids, sequence_id, offset``: the piece's place in its
    document and in its sequence, with its ids as little-endian 32-bit numbers.  Every id lies in
    exactly one piece.  Sequences have at most ``length`` ids; shorter ones are to be padded, unless
    their size is a power of two.  Null texts count as empty, repeated rows are packed like any
    others, an empty table gives an empty result; columns other than ``doc_id`` and ``text`` are
    ignored.
    """
    spark = docs.sparkSession
    pieces = written(tokenized_pieces(docs, vocabulary, length, end_id).withColumn("piece", F.monotonically_increasing_id()), "token-pieces")
    whole = F.col("length") == length
    items = pieces.where(~whole).select("piece", "length", F.ceil(F.col("length") / unit).cast("int").alias("size"))

    capacity = length // unit
    demand = np.zeros(capacity, np.int64)
    for r in items.groupBy("size").count().collect():
        demand[r["size"] - 1] = r["count"]
    segments, sequences = layout(cutting_patterns(demand, capacity), demand)

    # ranks within a size, counted in shards so that a common length is not ranked by one task
    shards = int(demand.sum()) // SHARD + 1
    sharded = items.withColumn("shard", F.pmod(F.xxhash64("piece"), F.lit(shards)))
    before = Window.partitionBy("size").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = sharded.groupBy("size", "shard").count().select("size", "shard", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("ranked"))
    ranked = sharded.join(starts, ["size", "shard"]).withColumn(
        "rank", F.col("ranked") + F.row_number().over(Window.partitionBy("size", "shard").orderBy("piece")) - 1
    )
    # at most one row per pattern and size
    table = spark.createDataFrame(segments, "of_size int, first long, past long, sequence long, each long")
    placed = written(
        ranked.join(F.broadcast(table), (F.col("size") == F.col("of_size")) & (F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("past")), "left").select(
            "piece", "length", "size", "shard", (F.col("sequence") + F.floor((F.col("rank") - F.col("first")) / F.col("each"))).alias("sequence_id")
        ),
        "packed-items",
    )
    strung = string_together(placed.where("sequence_id is null"), length, sequences)

    within = Window.partitionBy("sequence_id").orderBy(F.desc("size"), "piece").rowsBetween(Window.unboundedPreceding, -1)
    fitted = placed.where("sequence_id is not null").select(
        "piece", F.lit(0).cast("long").alias("skipped"), F.col("length").alias("taken"), "sequence_id", F.coalesce(F.sum("length").over(within), F.lit(0)).alias("offset")
    )
    plan = fitted.unionByName(strung)
    packed = pieces.where(~whole).join(plan, "piece").select(
        "doc_id",
        (F.col("start") + F.col("skipped")).alias("start"),
        F.col("taken").alias("length"),
        "doc_tokens",
        F.expr("substring(ids, cast(4 * skipped as int) + 1, cast(4 * taken as int))").alias("ids"),
        "sequence_id",
        "offset",
    )
    # pieces that fill a sequence need no plan; their sequences count down from -1
    full = pieces.where(whole).select(
        "doc_id", "start", "length", "doc_tokens", "ids", (-1 - F.col("piece")).alias("sequence_id"), F.lit(0).cast("long").alias("offset")
    )
    return full.unionByName(packed)
