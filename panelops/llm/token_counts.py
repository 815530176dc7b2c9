"""Token counts of whole texts by byte-pair merging, without building the tokens' ids.

A text is cut where the tokenizer cuts it; in each piece the adjacent pair of lowest rank is
popped from a heap and merged in a linked list until no known pair is left.  The piece then
counts its first symbols (bytes) less the merges.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from heapq import heapify, heappop, heappush
from itertools import chain

import pyarrow as pa
import re
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelops.llm.tables import PART, map_batches

# Unicode's white space, as the tokenizers' patterns understand \s.
SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
# The published split pattern of the byte-level vocabularies, with \s written out.
PIECE = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
# Coarser cuts at white space, which the pattern above never crosses: cheap to find and to look up.
CHUNK = re.compile(f" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
# Results that a worker remembers of late, and as many from before; bounds its memory, never the result.
REMEMBERED = 1 << 18


class Remembered(dict):
    """Results of ``compute`` by text, of which those not asked for lately are forgotten.

    When the dictionary is full it becomes the older half; what is asked for again moves back.
    """

    def __init__(self, compute: Callable[[str], int | bytes], longest: int = 64):
        self.compute, self.longest, self.older = compute, longest, {}

    def __missing__(self, text: str) -> int | bytes:
        found = self.older.get(text)
        if found is None:
            found = self.compute(text)
        if len(text) < self.longest:
            if len(self) >= REMEMBERED:
                self.older = dict(self)
                self.clear()
            self[text] = found
        return found


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = set(chain(range(0x21, 0x7F), range(0xA1, 0xAD), range(0xAE, 0x100)))
    spare = iter(range(0x100, 0x200))
    return [chr(b) if b in shown else chr(next(spare)) for b in range(256)]


def symbols_left(symbols: list[str], ranks: dict[tuple[str, str], int]) -> int:
    """How many symbols remain after merging the lowest-ranked adjacent pair again and again."""
    n = len(symbols)
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    # rank and position in one number: the lowest rank first, then the leftmost pair
    heap = [r * n + i for i, pair in enumerate(zip(symbols, symbols[1:])) if (r := ranks.get(pair)) is not None]
    heapify(heap)
    merges = 0
    while heap:
        rank, i = divmod(heappop(heap), n)
        j = after[i]
        if j >= n or symbols[i] is None or ranks.get((symbols[i], symbols[j])) != rank:
            continue  # one of the two was merged meanwhile
        symbols[i] += symbols[j]
        symbols[j] = None
        merges += 1
        after[i] = k = after[j]
        if k < n:
            before[k] = i
            if (r := ranks.get((symbols[i], symbols[k]))) is not None:
                heappush(heap, r * n + i)
        if (h := before[i]) >= 0 and (r := ranks.get((symbols[h], symbols[i]))) is not None:
            heappush(heap, r * n + h)
    return n - merges


class PieceCounts:
    """Tokens of texts under one vocabulary."""

    def __init__(self, vocabulary: bytes):
        spec = json.loads(vocabulary)
        self.ranks = {tuple(m if isinstance(m, list) else m.split(" ")): i for i, m in enumerate(spec["model"]["merges"])}
        self.symbol = byte_symbols()
        self.pieces = Remembered(lambda piece: symbols_left([self.symbol[b] for b in piece.encode()], self.ranks))
        self.chunks = Remembered(lambda chunk: sum(map(self.pieces.__getitem__, PIECE.findall(chunk))))
        special = [regex.escape(t["content"]) for t in spec.get("added_tokens", [])]
        self.special = regex.compile("|".join(special)) if special else None

    def count(self, text: str) -> int:
        parts = self.special.split(text) if self.special else [text]
        # each special string in the text is one token and separates what stands around it
        return sum(sum(map(self.chunks.__getitem__, CHUNK.findall(p))) for p in parts) + len(parts) - 1


_LOADED: dict[int, PieceCounts] = {}


def counter(vocabulary: bytes) -> PieceCounts:
    """The counter of a vocabulary, built once per worker process."""
    key = hash(vocabulary)
    if key not in _LOADED:
        _LOADED[key] = PieceCounts(vocabulary)
    return _LOADED[key]


def count_tokens(docs: DataFrame, vocabulary: bytes, limit: int = 512) -> DataFrame:
    """Per row of ``docs``: ``doc_id, n_bytes, n_tokens, over_limit``.

    ``vocabulary`` is the content of a byte-level BPE file in the JSON format of the tokenizers
    library.  Null texts count as empty and have 0 tokens; repeated rows each give a row; other
    columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        known = counter(shared.value)
        totals = [known.count(t) for t in batch.column(2).to_pylist()]
        return pa.record_batch([batch.column(0), batch.column(1), pa.array(totals, pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_batches(rows, count, f"doc_id {kind}, n_bytes long, n_tokens long", PART).withColumn("over_limit", F.col("n_tokens") > limit)
