"""Ranked search against scores worked out for every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from panelops.llm import ranked_search
from tests.conftest import data_dir

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def plain_search(docs, items, k=10):
    counted = [(i, Counter(plain_terms(t))) for i, t in docs]
    counted = [(i, c, c.total()) for i, c in counted if c]
    n_docs, n_terms = len(counted), sum(n for *_, n in counted)
    df = Counter(t for _, c, _ in counted for t in c)
    out = []
    for item, text in items:
        query = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) for t in plain_terms(text)}
        scored = []
        for i, c, n in counted:
            m = 10 + 90 * n * n_docs // n_terms
            scored.append((-sum(w * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * m)) for t, w in query.items()), i))
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(x for x in scored if x[0] < 0)[:k], 1)]
    return sorted(out)


def found(spark, docs, items):
    d = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, item_id string")
    q = spark.createDataFrame([(i, t, 0) for i, t in items], "item_id long, text string, score int")
    return sorted(tuple(r) for r in ranked_search.search(d, q).collect())


def test_odd_rows_and_ties(spark):
    docs = [(i, "Same Words é-É") for i in range(30, 0, -1)] + [(40, None), (41, ""), (42, "..."), (43, "words " * 50_000), (44, "É ١ é\x00b_c"), (30, "same")]
    items = [(1, "words SAME words"), (2, None), (3, "!"), (4, "absent"), (5, "É b"), (5, "É b")]
    assert found(spark, docs, items) == plain_search(docs, items)
    assert found(spark, [], items) == found(spark, docs, []) == []


@pytest.mark.parametrize("postings", [300, ranked_search.POSTINGS])
def test_blocks_stop_early_without_losing_documents(spark, monkeypatch, postings):
    monkeypatch.setattr(ranked_search, "POSTINGS", postings)
    monkeypatch.setattr(ranked_search, "QUERY_BLOCK", 7)
    rng = random.Random(5)
    words = [f"w{i}" for i in range(60)]
    docs = [(i, " ".join(rng.choices(words, [1 / (j + 1) for j in range(60)], k=rng.randint(1, 40)))) for i in range(400)]
    items = [(i, " ".join(rng.choices(words, k=rng.randint(1, 8)))) for i in range(20)]
    assert found(spark, docs, items) == plain_search(docs, items)


def test_a_search_reads_only_the_top_of_its_lists():
    n = 10_000
    doc = np.concatenate([np.arange(n), np.arange(n)])
    block = ranked_search.Block(doc, np.repeat([0, 1], n), np.concatenate([np.arange(n, 0, -1), np.arange(n, 0, -1)]), n)
    calls = []
    searchsorted = np.searchsorted
    ranked_search.np.searchsorted = lambda a, v: calls.append(len(v)) or searchsorted(a, v)
    try:
        top, scores = block.best([0, 1], 10, np.arange(n))
    finally:
        ranked_search.np.searchsorted = searchsorted
    assert top.tolist() == list(range(10)) and scores[0] == 2 * n and sum(calls) < 200


def test_whole_tables(spark):
    root = data_dir("odd")
    docs, items = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("documents", "benchmark"))
    want = plain_search([(r.doc_id, r.text) for r in docs.collect()], [(r.item_id, r.text) for r in items.collect()])
    assert sorted(tuple(r) for r in ranked_search.search(docs, items).collect()) == want
