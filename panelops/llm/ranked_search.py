"""Ranked lexical search with the Best Position Algorithm over blocks of documents.

Each block of documents holds, for every term of the queries, a list of its documents by falling impact.  A query reads its
terms' lists from the top; every document met is scored at once by direct access to its other lists, and the places
found there count as seen too.  No unseen document can score more than the impacts at the last
places up to which each list is seen without a gap.  Once that sum is strictly below the k-th best score, the block is done.
The best of all blocks are then ranked together.  Scores are integers, so they are exact and ties are true ties.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from panelops.llm.tables import PART, int_lists, map_batches, slices, written

# Queries searched together: bounds the vocabulary that each task is given.
QUERY_BLOCK = 2000
# Postings (document and term) that a task ranks at a time, 24 bytes each.
POSTINGS = 8_000_000
FIRST_DEPTH = 32

# Everything in ASCII but letters and digits parts terms; A-Z are lower-cased, other characters stay.
FOLDED = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms(text: str) -> list[bytes]:
    """The terms of a text in UTF-8, in order, with repeats."""
    return text.encode("utf-8", "surrogatepass").translate(FOLDED).split()


def term_counts(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """``doc_id, n_terms`` and, for the terms of ``vocabulary``, their numbers and counts in the document."""

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = batch["text"]
        lengths, numbers, times = [], [], []
        for start, end in slices_of(texts):
            for text in texts.slice(start, end - start).to_pylist():
                found = terms(text or "")
                lengths.append(len(found))
                known = Counter(map(vocabulary.get, found))
                known.pop(None, None)
                numbers.append(np.fromiter(known.keys(), np.int32, len(known)).tobytes())
                times.append(np.fromiter(known.values(), np.int32, len(known)).tobytes())
        return pa.record_batch([batch["doc_id"], pa.array(lengths, pa.int64()), int_lists(numbers), int_lists(times)], ["doc_id", "n_terms", "terms", "times"])

    return map_batches(docs.select("doc_id", "text"), count, "doc_id long, n_terms long, terms array<int>, times array<int>")


def slices_of(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Ranges of rows whose texts hold about ``PART`` bytes together."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_pylist()
    return slices([range(n) for n in sizes], PART)


def impacts(times: np.ndarray, weights: np.ndarray, lengths: np.ndarray, n_docs: int, n_terms: int) -> np.ndarray:
    """Share of each posting in its document's score: rare terms weigh more, repeats ever less, long documents less."""
    m = 100 - 90 + (90 * lengths * n_docs) // n_terms
    return weights * ((1_000_000_000 * times) // (1000 * times + 8 * m))


class Block:
    """Impact lists of one block of documents, for the terms that weigh anything."""

    def __init__(self, doc: np.ndarray, term: np.ndarray, impact: np.ndarray, n_docs: int):
        self.n_docs = n_docs
        order = np.lexsort((doc, term))
        doc, term, impact = doc[order], term[order], impact[order]
        names, starts = np.unique(term, return_index=True)
        self.lists = {}
        for name, start, end in zip(names.tolist(), starts, [*starts[1:], len(term)]):
            docs, values = doc[start:end], impact[start:end]
            by_impact = np.argsort(-values, kind="stable")
            place = np.empty(len(docs), np.int64)
            place[by_impact] = np.arange(len(docs))
            self.lists[name] = docs, values, by_impact, place

    def best(self, query: list[int], k: int, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Documents and scores of the k best above 0, equal scores by ``ids``."""
        lists = [self.lists[t] for t in query if t in self.lists]
        scores = np.full(self.n_docs, -1, np.int64)  # -1: not met yet
        seen = [np.zeros(len(docs) + 1, bool) for docs, *_ in lists]  # never true at the end
        best_place = [0] * len(lists)
        depth, step = 0, FIRST_DEPTH
        met = []
        while any(depth < len(docs) for docs, *_ in lists):
            fresh = np.unique(np.concatenate([docs[by_impact[depth : depth + step]] for docs, _, by_impact, _ in lists]))
            fresh = fresh[scores[fresh] < 0]
            scores[fresh] = 0
            met.append(fresh)
            for i, (docs, values, by_impact, place) in enumerate(lists):
                at = np.searchsorted(docs, fresh)
                hit = docs[np.minimum(at, len(docs) - 1)] == fresh
                scores[fresh[hit]] += values[at[hit]]
                seen[i][place[at[hit]]] = True
                best_place[i] += int(np.argmin(seen[i][best_place[i] :]))
            depth, step = depth + step, step * 2
            found = np.concatenate(met)
            # Beyond a list's end nothing is unseen, so it adds nothing.
            bound = sum(int(values[by_impact[p - 1]]) for (docs, values, by_impact, _), p in zip(lists, best_place) if p < len(docs))
            if len(found) >= k and np.partition(scores[found], len(found) - k)[len(found) - k] > bound:
                break
        found = np.concatenate(met) if met else np.zeros(0, np.int64)
        found = found[scores[found] > 0]
        top = found[np.lexsort((ids[found], -scores[found]))[:k]]
        return top, scores[top]


def best_of_blocks(counted: DataFrame, queries: list[tuple[int, list[int]]], weights: np.ndarray, n_docs: int, n_terms: int, k: int) -> DataFrame:
    """``query, doc_id, score``: for each query the k best documents of every block."""

    def rank(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(batches).combine_chunks()
        ids = table["doc_id"].combine_chunks() if table.num_rows else pa.array([], pa.int64())
        lists = pc.list_value_length(table["terms"]).to_numpy()
        doc = np.repeat(np.arange(table.num_rows), lists)
        term, times = (pc.list_flatten(table[c]).to_numpy().astype(np.int64) for c in ("terms", "times"))
        impact = impacts(times, weights[term], table["n_terms"].to_numpy()[doc], n_docs, n_terms)
        some = impact > 0
        block = Block(doc[some], term[some], impact[some], table.num_rows)
        sortable = pc.fill_null(ids, np.iinfo(np.int64).max).to_numpy(zero_copy_only=False)
        found = [(number, *block.best(query, k, sortable)) for number, query in queries]
        rows = np.concatenate([top for _, top, _ in found])
        numbers = np.repeat([n for n, *_ in found], [len(top) for _, top, _ in found])
        return pa.record_batch([pa.array(numbers, pa.int64()), ids.take(pa.array(rows)), pa.array(np.concatenate([s for *_, s in found]), pa.int64())], ["query", "doc_id", "score"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, postings = [], 0
        for batch in batches:
            held.append(batch)
            postings += len(batch["terms"].flatten()) + batch.num_rows
            if postings >= POSTINGS:
                yield rank(held)
                held, postings = [], 0
        if held:
            yield rank(held)

    return counted.mapInArrow(run, "query long, doc_id long, score long")


def search(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """``item_id, rank, doc_id, score``: the k best documents above 0 for each item, equal scores by smaller ``doc_id``.

    A query's terms count once each; a document's length and its terms' repeats enter its score.  Null and empty texts have
    no terms: such an item finds nothing, such a document is never found.  Repeated items are searched one by one, repeated
    documents are found one by one.  Other columns are ignored.
    """
    spark = docs.sparkSession
    schema = f"item_id {items.schema['item_id'].dataType.simpleString()}, rank int, doc_id long, score long"
    ranked = spark.createDataFrame([], schema)
    for block in batched(items.select("item_id", "text").toLocalIterator(), QUERY_BLOCK):
        vocabulary: dict[bytes, int] = {}
        queries = [(i, sorted({vocabulary.setdefault(t, len(vocabulary)) for t in terms(item.text or "")})) for i, item in enumerate(block)]
        counted = written(term_counts(docs, vocabulary), "term-counts")
        n_docs, n_terms = counted.agg(F.count_if(F.col("n_terms") > 0), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
        if not n_docs or not vocabulary:
            continue
        held = np.zeros(len(vocabulary), np.int64)
        for term, df in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # a row per query term
            held[term] = df
        weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(df) + 1))) for df in held], np.int64)
        best = written(best_of_blocks(counted, queries, weights, n_docs, n_terms, k), "block-results")
        place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id")))
        names = spark.createDataFrame([(i, item.item_id) for i, item in enumerate(block)], f"query long, item_id {items.schema['item_id'].dataType.simpleString()}")
        top = best.withColumn("rank", place).where(F.col("rank") <= k).join(F.broadcast(names), "query")  # one block of items
        ranked = ranked.unionByName(top.select("item_id", "rank", "doc_id", "score"))
    return ranked
