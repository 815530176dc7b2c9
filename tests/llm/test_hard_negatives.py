"""Mined negatives against a comparison of every anchor with every row."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from panelops.llm import hard_negatives

SCHEMA = "vec_id long, label int, embedding array<float>, ask string"


def plain_mine(rows, anchors):
    whole = {i: (label, [math.floor(256 * float(np.float32(x))) for x in v]) for i, label, v, _ in rows if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}

    def ranked(a, same):
        label, v = whole[a]
        return sorted((-sum(x * y for x, y in zip(v, w)), i) for i, (other, w) in whole.items() if i != a and (other == label) == same)

    out = []
    for a in anchors:
        if a in whole:
            others = ranked(a, False)
            for s, p in ranked(a, True)[:5]:
                fits = [(n, i) for n, i in others if 50 * -s <= 100 * -n <= 95 * -s][:3]
                out += [(a, p, rank, i, -s, -n) for rank, (n, i) in enumerate(fits, 1)]
    return sorted(out)


def mined(spark, rows, anchors):
    vectors = spark.createDataFrame(rows, SCHEMA)
    return sorted(tuple(r) for r in hard_negatives.mine(vectors, vectors.where(vectors.vec_id.isin(anchors))).collect())


@pytest.mark.parametrize("block", [40, hard_negatives.BLOCK])
def test_equals_comparing_everything(spark, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "BLOCK", block)
    monkeypatch.setattr(hard_negatives, "LEAF", 4)
    monkeypatch.setattr(hard_negatives, "ASKS", 7)
    rng = random.Random(3)
    centers = [[rng.gauss(0, 1) for _ in range(6)] for _ in range(5)]
    rows = [(i, rng.randrange(3), [round(c + rng.gauss(0, 0.3), 1) for c in rng.choice(centers)], "x") for i in range(300)]
    rows += [(300 + i, rng.randrange(3), rows[i][2], None) for i in range(40)]  # the same vectors once more: ties
    rows += [(900, None, [1.0] * 6, ""), (901, 1, None, ""), (902, 1, [None] * 6, ""), (903, 1, [math.nan] * 6, ""), (904, 1, [math.inf] * 6, ""), (905, 1, [0.0] * 6, ""), (906, 2, [-3.0], "")]
    anchors = [*range(0, 300, 10), 900, 903, 905, 906]
    found = mined(spark, rows, anchors)
    assert found == plain_mine(rows, anchors) and len(found) > 200


def test_repeated_rows_count_once_and_empty_tables_give_nothing(spark):
    rows = [(1, 0, [1.0, 0.0], ""), (2, 0, [1.0, 0.1], ""), (3, 1, [0.8, 0.0], "")]
    want = [(1, 2, 1, 3, 65536, 256 * 204)]
    assert mined(spark, rows, [1]) == mined(spark, rows * 3, [1]) == want
    assert mined(spark, [], [1]) == mined(spark, rows, [9]) == []


def test_a_search_skips_most_leaves():
    rng = np.random.default_rng(1)
    points = np.repeat(rng.normal(size=(40, 16)) * 300, 100, axis=0) + rng.normal(size=(4000, 16)) * 5
    squares = (points**2).sum(1)
    order, nodes = hard_negatives.cover_tree(np.column_stack([points, np.sqrt(squares.max() - squares)]))
    assert sorted(order.tolist()) == list(range(4000))
    nodes["center"] = np.argsort(order)[nodes["center"]]
    tree = hard_negatives.Tree({"ids": order, "labels": np.zeros(4000, int), "vectors": points[order].ravel(), **{k: np.array(v) for k, v in nodes.items()}})
    tree.aim(points[7])
    best = tree.best(7, 0, True, -math.inf, math.inf, 5)
    scores = points @ points[7]
    assert best[0].tolist() == [i for i in np.argsort(-scores).tolist() if i != 7][:5]
    assert np.isfinite(tree.scores).sum() < 800
