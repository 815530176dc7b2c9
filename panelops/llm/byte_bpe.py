"""Byte-level BPE encoding and decoding as tree reductions.

Encoding is a monoid: two encoded neighbours join into the encoding of their concatenation.  A
long piece is halved, its halves are encoded and then joined: the tokens at the seam are encoded
again in a window that grows until both its ends are stable.  Stable means that the token outside
and the token inside the window's edge, encoded together, stay these two tokens.  A sequence whose
neighbours all have that property is the encoding of its bytes, so nothing further out can change.
Decoding concatenates the tokens' bytes up the same tree.
"""

from __future__ import annotations

import base64
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from panelops.llm.tables import PART, binary_column, int_lists, map_batches
from panelops.llm.token_counts import CHUNK, PIECE, REMEMBERED, Remembered

# Pieces up to this many bytes are merged directly; longer ones are halved.
LEAF = 16
# Up to so many bytes, looking through all pairs for the lowest is faster than keeping a heap.
SHORT = 64
# Stands for pairs that are no token.
UNRANKED = 1 << 60
# Ids that one leaf of the decoding tree turns into bytes.
DECODE_LEAF = 4096


def read_ranks(content: bytes) -> dict[bytes, int]:
    """Ranks by token from lines of base64 token and rank."""
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in content.splitlines() if line.strip())}


class Encoder:
    """Ids (little-endian int32) of texts under one set of ranks."""

    def __init__(self, content: bytes):
        self.ranks = read_ranks(content)
        self.pairs: dict[tuple[bytes, bytes], bool] = {}
        self.pieces = Remembered(self.piece)
        self.chunks = Remembered(lambda chunk: b"".join(map(self.pieces.__getitem__, PIECE.findall(chunk))))

    def merge(self, data: bytes) -> list[bytes]:
        """Tokens of ``data`` by merging its lowest-ranked neighbours, leftmost first."""
        return self.merge_short(data) if len(data) <= SHORT else self.merge_long(data)

    def merge_short(self, data: bytes) -> list[bytes]:
        rank = self.ranks.get
        parts = [data[i : i + 1] for i in range(len(data))]
        pairs = [rank(data[i : i + 2], UNRANKED) for i in range(len(data) - 1)]
        while pairs and (lowest := min(pairs)) < UNRANKED:
            i = pairs.index(lowest)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            del pairs[i]
            if i:
                pairs[i - 1] = rank(parts[i - 1] + parts[i], UNRANKED)
            if i < len(pairs):
                pairs[i] = rank(parts[i] + parts[i + 1], UNRANKED)
        return parts

    def merge_long(self, data: bytes) -> list[bytes]:
        ranks, n = self.ranks, len(data)
        parts = [data[i : i + 1] for i in range(n)]
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [r * n + i for i in range(n - 1) if (r := ranks.get(data[i : i + 2])) is not None]
        heapify(heap)
        while heap:
            rank, i = divmod(heappop(heap), n)
            j = after[i]
            if parts[i] is None or j >= n or ranks.get(parts[i] + parts[j]) != rank:
                continue
            parts[i] += parts[j]
            parts[j] = None
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                if (r := ranks.get(parts[i] + parts[k])) is not None:
                    heappush(heap, r * n + i)
            if (h := before[i]) >= 0 and (r := ranks.get(parts[h] + parts[i])) is not None:
                heappush(heap, r * n + h)
        return [p for p in parts if p is not None]

    def stable(self, left: bytes, right: bytes) -> bool:
        """Whether two neighbouring tokens stay as they are when encoded together."""
        key = (left, right)
        known = self.pairs.get(key)
        if known is None:
            if len(self.pairs) >= REMEMBERED:
                self.pairs.clear()
            known = self.pairs[key] = self.merge(left + right) == [left, right]
        return known

    def join(self, left: list[bytes], right: list[bytes]) -> list[bytes]:
        """The encoding of two encoded neighbours' concatenation."""
        if not left or not right:
            return left + right
        i = j = 1
        while True:
            i, j = min(i, len(left)), min(j, len(right))
            window = self.merge(b"".join(left[-i:]) + b"".join(right[:j]))
            left_ok = i == len(left) or self.stable(left[-i - 1], window[0])
            right_ok = j == len(right) or self.stable(window[-1], right[j])
            if left_ok and right_ok:
                return left[:-i] + window + right[j:]
            i, j = i if left_ok else 2 * i, j if right_ok else 2 * j

    def tree(self, data: bytes) -> list[bytes]:
        if len(data) <= LEAF:
            return self.merge(data)
        middle = len(data) // 2
        return self.join(self.tree(data[:middle]), self.tree(data[middle:]))

    def piece(self, piece: str) -> bytes:
        data = piece.encode()
        whole = self.ranks.get(data)
        ids = [whole] if whole is not None else [self.ranks[t] for t in self.tree(data)]
        return np.array(ids, "<i4").tobytes()

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.chunks.__getitem__, CHUNK.findall(text)))


class Decoder:
    def __init__(self, content: bytes):
        ranks = read_ranks(content)
        self.tokens = [b""] * (max(ranks.values(), default=-1) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token

    def decode(self, ids: np.ndarray) -> bytes:
        if len(ids) <= DECODE_LEAF:
            return b"".join(map(self.tokens.__getitem__, ids.tolist()))
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])


_LOADED: dict[tuple[type, int], Encoder | Decoder] = {}


def _loaded(kind: type, content: bytes):
    key = (kind, hash(content))
    if key not in _LOADED:
        _LOADED[key] = kind(content)
    return _LOADED[key]


def encode_texts(docs: DataFrame, ranks: bytes) -> DataFrame:
    """Per row of ``docs``: ``doc_id`` and the text's token ``ids`` (array of int).

    ``ranks`` is the content of a rank file.  Special strings are ordinary text.  Null and empty
    texts have no ids; repeated rows each give a row; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def encode(batch: pa.RecordBatch) -> pa.RecordBatch:
        encoder = _loaded(Encoder, shared.value)
        return pa.record_batch([batch.column(0), int_lists([encoder.encode(t) for t in batch.column(1).to_pylist()])], ["doc_id", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_batches(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")), encode, f"doc_id {kind}, ids array<int>", PART)


def decode_ids(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """Add ``decoded`` (binary) to rows holding an array ``ids``: the bytes of their tokens."""
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)
    names = encoded.columns
    at = names.index("ids")

    def decode(batch: pa.RecordBatch) -> pa.RecordBatch:
        decoder, ids = _loaded(Decoder, shared.value), batch.column(at)
        flat, ends = ids.values.to_numpy(zero_copy_only=False), ids.offsets.to_numpy()
        texts = [decoder.decode(flat[a:b]) for a, b in zip(ends[:-1], ends[1:])]
        return pa.record_batch([*batch.columns, binary_column(texts)], [*names, "decoded"])

    schema = StructType([*encoded.schema.fields, StructField("decoded", BinaryType())])
    return map_batches(encoded, decode, schema, PART)
