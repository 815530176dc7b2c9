"""The pipeline from raw documents to sequences, on invented documents."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def kept(spark):
    def run(rows, folder):
        spark.createDataFrame([(i, t, lang, "s", None) for i, t, lang in rows], SCHEMA).write.parquet(f"{folder}/documents.parquet")
        found = corpus_pipeline.run(spark, str(folder)).select("doc_id", "start", "length", "doc_tokens").collect()
        whole = {r.doc_id: r.doc_tokens for r in found}
        assert {i: sum(r.length for r in found if r.doc_id == i) for i in whole} == whole
        return set(whole)

    return run


def texts(n, seed):
    rng = random.Random(seed)
    words = ["river", "stone", "quiet", "market", "yellow", "winter", "garden", "teacher", "window", "history", "music", "bridge"]
    return [" ".join(rng.choices(words, k=60)) for _ in range(n)]


def test_copies_and_texts_without_letters_go(kept, tmp_path):
    assert os.environ["TOKENIZER_DIR"]
    plain = texts(20, 1)
    rows = [(i, t, "en") for i, t in enumerate(plain)]
    rows += [(100, plain[3].replace(" ", "  "), "en"), (101, plain[4] + " extra", None), (102, None, "en"), (103, "123 456", None), (104, "", None)]
    found = kept(rows, tmp_path)
    assert found & set(range(3)) == {0, 1, 2} and len(found) == 20
    assert 3 in found and 100 not in found and len(found & {4, 101}) == 1 and not found & {102, 103, 104}


def test_unlabelled_documents_stay(kept, tmp_path):
    assert kept([(i, t, None) for i, t in enumerate(texts(10, 2))], tmp_path) == set(range(10))


def test_no_documents_give_no_sequences(kept, tmp_path):
    assert kept([], tmp_path) == set()
