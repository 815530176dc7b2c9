"""Corpus operators on small invented documents, against brute force and exact round trips."""

from __future__ import annotations

import hashlib
import os
import random
import re
import tracemalloc
import weakref

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from panelops.llm import byte_bpe, components, exact_dedup, language_id, line_dedup, ngram_join, packing, token_counts
from panelops.llm.tables import map_batches, tokenizer_file

# All texts here are made up for the tests.
WORDS = "the cat sat on a mat and saw two dogs run over hills near some old river banks while rain fell softly".split()
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def invented(seed: int = 3) -> list[str | None]:
    draw = random.Random(seed)
    texts: list[str | None] = [None, "", "  \n ", "one", "one two three", "One  two\tthree", "¡Señor! 漢字 😀", "a" * 3000, "x<|endoftext|>y", " ".join(WORDS * 300)]
    for _ in range(12):
        base = [draw.choice(WORDS) + str(draw.randint(0, 99)) for _ in range(60)]
        texts.append(" ".join(base))
        for changes in (0, 1, 2, 3, 6):
            copy = list(base)
            for _ in range(changes):
                copy[draw.randrange(60)] = "changed" + str(draw.randint(0, 999))
            texts.append(" ".join(copy).title() if changes == 1 else " ".join(copy))
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "left", 1.5) for i, t in enumerate(invented())]
    # columns whose names the operators use themselves must do no harm
    return spark.createDataFrame(rows, "doc_id long, text string, kept string, score double").repartition(3).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], "doc_id long, text string, lang string")


def table(df) -> dict[int, tuple]:
    return {r[0]: tuple(r)[1:] for r in df.collect()}


def components_by_hand(n: int, linked) -> list[int]:
    label = list(range(n))
    for i in range(n):
        for j in range(i):
            if label[i] != label[j] and linked(i, j):
                a, b = sorted((label[i], label[j]))
                label = [a if x == b else x for x in label]
    return label


def test_exact_copies(docs, none):
    texts = [re.sub(r"[ \t-\r]+", " ", t or "") for t in invented()]
    got = table(exact_dedup.duplicate_groups(docs))
    for i, t in enumerate(texts):
        same = [j for j, u in enumerate(texts) if u == t]
        assert got[i] == (same[0], len(same), i == same[0], hashlib.sha256(t.encode()).hexdigest())
    tiny = table(exact_dedup.duplicate_groups(docs, filter_bits=64))
    assert tiny == got  # a filter that lets everything through changes nothing
    kept = exact_dedup.drop_exact_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({v[0] for v in got.values()})
    assert exact_dedup.drop_exact_copies(docs.union(docs)).count() == kept.count()
    assert exact_dedup.duplicate_groups(none).count() == 0


def test_token_counts(docs, none):
    from tokenizers import Tokenizer

    known = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    got = table(token_counts.count_tokens(docs, tokenizer_file("byte_bpe_50k.json")))
    for i, t in enumerate(invented()):
        n = len(known.encode(t or "", add_special_tokens=False).ids)
        assert got[i] == (len((t or "").encode()), n, n > 512)
    assert token_counts.count_tokens(none, tokenizer_file("byte_bpe_50k.json")).count() == 0


def test_byte_bpe_matches_and_round_trips(docs):
    import tiktoken

    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    known = tiktoken.Encoding("known", pat_str=PATTERN, mergeable_ranks=byte_bpe.read_ranks(ranks), special_tokens={})
    got = table(byte_bpe.decode_ids(byte_bpe.encode_texts(docs, ranks), ranks))
    for i, t in enumerate(invented()):
        assert got[i][0] == known.encode_ordinary(t or "")
        assert bytes(got[i][1]) == (t or "").encode()


def test_joining_encodings_at_any_cut():
    encoder, draw = byte_bpe.Encoder(tokenizer_file("byte_bpe_multi_50k.tiktoken")), random.Random(5)
    for _ in range(300):
        data = "".join(draw.choice("aeinst thor") for _ in range(draw.randint(2, 60))).encode()
        cut = draw.randrange(len(data) + 1)
        assert encoder.join(encoder.merge(data[:cut]), encoder.merge(data[cut:])) == encoder.merge(data)


def test_near_copies(docs, none):
    def shingles(text):
        words = re.findall(r"[^ \t-\r]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()

    sets = [shingles(t) for t in invented()]
    labels = components_by_hand(len(sets), lambda i, j: bool(sets[i]) and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]))
    want = {i: (len(s), labels[i]) for i, s in enumerate(sets)}
    assert len(set(labels)) < len(labels) - 12
    assert table(ngram_join.linked_documents(docs)) == want
    assert table(ngram_join.linked_documents(docs, bucket_shingles=100)) == want  # large components are split
    assert {r.doc_id for r in ngram_join.drop_near_copies(docs).collect()} == set(labels)
    assert ngram_join.linked_documents(none).count() == 0


def peak_memory(call):
    """The result of ``call`` and the most bytes that it held at a time."""
    tracemalloc.start()
    try:
        return call(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_repeated_shingles_are_counted_in_little_memory():
    draw = random.Random(8)
    texts = [" ".join(f"{draw.randrange(10**6)}" for _ in range(400)) for _ in range(1500)]
    texts += [texts[0], texts[1], texts[1], ""]
    every, n = np.unique(np.concatenate(ngram_join.shingle_sets(texts)), return_counts=True)
    (shingles, counts), peak = peak_memory(lambda: ngram_join.repeated_shingles(texts))
    assert shingles.tolist() == every[n > 1].tolist() and counts.tolist() == n[n > 1].tolist()
    assert set(counts.tolist()) == {2, 3}
    assert peak < 4 * 8 * n.sum()
    assert [len(x) for x in ngram_join.repeated_shingles([""])] == [0, 0]


def test_components_of_a_long_path(spark):
    ids = list(range(200))
    random.Random(1).shuffle(ids)
    edges = [*zip(ids, ids[1:]), (500, 501), (501, 500), (700, 700)]
    got = table(components.connected_components(spark.createDataFrame(edges, "a long, b long")))
    assert got == {**{i: (0,) for i in ids}, 500: (500,), 501: (500,)}


def test_words_have_the_ids_of_the_whole_tokenizer():
    words = packing.WordIds(tokenizer_file("word_bpe_49k.json"))
    odd = ["DİYARBAKIRLİ. İ, İ!", "ß. ŉ, ǰ!! don't. it's, x's) 'tis' 3.14, a.b. é. É*** ﬁ.", "a<|endoftext|>b <|ENDOFTEXT|>", "x\u0301. x.\u0301 \"a\" (b)]", ""]
    for text in odd:
        assert words.encode(text) == words.whole(text), text


def test_workers_do_not_keep_vocabularies_of_earlier_jobs():
    words = packing.word_ids(tokenizer_file("word_bpe_49k.json"))
    assert packing.word_ids(tokenizer_file("word_bpe_49k.json")) is words
    assert words.encode("some words")
    left = weakref.ref(words)
    del words
    language_id.characters(["another job"])
    assert left() is None


def test_workers_get_large_texts_in_small_batches(spark):
    def measure(batch):
        return pa.record_batch([pa.array([batch.nbytes])], ["size"])

    texts = spark.range(5000, numPartitions=1).selectExpr("repeat('made up ', 500) AS text")
    sizes = [r["size"] for r in map_batches(texts, measure, "size long").collect()]
    assert sum(sizes) >= 5000 * 4000 and max(sizes) < 6 << 20


def test_packing_places_every_id_once(docs, none):
    from tokenizers import Tokenizer

    known = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rows = packing.pack(docs, tokenizer_file("word_bpe_49k.json"), length=256, unit=4).collect()
    for i, t in enumerate(invented()):
        pieces = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        ids = np.concatenate([np.frombuffer(p.ids, "<u4") for p in pieces]).tolist()
        assert ids == [*known.encode(t or "", add_special_tokens=False).ids, 1]
        assert [p.start for p in pieces] == np.cumsum([0, *(p.length for p in pieces)])[:-1].tolist()
        assert {p.doc_tokens for p in pieces} == {len(ids)}
    held = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == held.get(r.sequence_id, 0)
        held[r.sequence_id] = r.offset + r.length
    assert max(held.values()) <= 256
    padding = sum(256 - n for n in held.values() if n & (n - 1))
    assert padding < 0.03 * sum(held.values())
    assert packing.pack(none, tokenizer_file("word_bpe_49k.json")).count() == 0


def test_patterns_fill_sequences():
    demand = np.array([0, 0, 50, 0, 40, 0, 90, 0, 0, 0])
    patterns = packing.cutting_patterns(demand, 10)
    assert all((items * np.arange(1, 11)).sum() <= 10 for items, _ in patterns)
    assert sum(times for _, times in patterns) <= 90  # each 7 with a 3, and the 5s in pairs, need 110 with 40 threes left
    assert packing.cutting_patterns(np.zeros(10, int), 10) == []


def test_languages(spark, sf_dir):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    model = language_id.fit(docs.where("doc_id % 3 != 1"))
    held = docs.where("doc_id % 3 = 1 and lang is not null")
    found = language_id.identify(held, model).join(held.select("doc_id", "lang"), "doc_id").collect()
    assert np.mean([r.lang == r.lang_pred for r in found]) > 0.98
    assert np.mean([r.accepted for r in found]) > 0.99
    odd = spark.createDataFrame([(1, None), (2, "12 34 !"), (3, "щука и рыба " * 9)], "doc_id long, text string")
    got = table(language_id.identify(odd, model))
    assert got[1] == got[2] == ("und", 0.0, False)
    assert not got[3][2]


def test_clean_short_texts_are_accepted(spark):
    draw = random.Random(4)
    rows = [(i, " ".join(draw.choices(WORDS, k=80)), "en") for i in range(200)]
    rows += [(200 + i, text, "en") for i, text in enumerate(("Quick jazz", "Fjord hymn", "Why vex Zoe?"))]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = language_id.identify(labelled, language_id.fit(labelled, docs_per_language=20)).collect()
    assert len(found) == 203 and all(r.accepted for r in found)


def test_compared_lines_take_little_disk(spark, tmp_path):
    draw = random.Random(6)
    lines = ["".join(draw.choices("abcdefghijklmnopqrstuvwxyz ", k=2000)) for _ in range(200)]  # made up
    docs = spark.createDataFrame([(2 * i + j, t + "." * j) for i, t in enumerate(lines) for j in range(2)], "doc_id long, text string")
    before = spark.conf.get("panelops.store.dir")
    spark.conf.set("panelops.store.dir", str(tmp_path))
    try:
        marked = line_dedup.mark_lines(docs).collect()
    finally:
        spark.conf.set("panelops.store.dir", before)
    assert {(r.doc_id, r.first_doc_id) for r in marked} == {(i, i - i % 2) for i in range(400)}
    assert sum(f.stat().st_size for f in tmp_path.rglob("*.parquet")) < 2 * 400 * 2000


def test_lines_with_a_passage_in_common_take_little_disk(spark, tmp_path):
    draw = random.Random(7)
    passage = " ".join(WORDS)

    def made_up() -> str:
        return " ".join("".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=5)) for _ in range(20))

    lines = [f"{made_up()} {passage} {made_up()}" for _ in range(600)]
    docs = spark.createDataFrame(list(enumerate(lines + [t + " end" for t in lines[:50]])), "doc_id long, text string")
    before = spark.conf.get("panelops.store.dir")
    spark.conf.set("panelops.store.dir", str(tmp_path))
    try:
        marked = line_dedup.mark_lines(docs).collect()
    finally:
        spark.conf.set("panelops.store.dir", before)
    assert {r.doc_id: r.first_doc_id for r in marked} == {i: i if i < 600 else i - 600 for i in range(650)}
    # pairs that cannot be near copies are told apart without their texts
    stored = [pq.read_metadata(f).num_rows for f in tmp_path.glob("line-pairs-*/*.parquet")]
    assert 50 <= sum(stored) < 1000


def test_odd_labelled_texts_do_not_let_others_pass(spark):
    draw = random.Random(5)
    # made-up noise, most of it with a label, and made-up texts of a rare language with many letters
    noise = ["".join(draw.choices("abcdefghijklmnopqrstuvwxyz ", k=300)) for _ in range(14)]
    rare = ["".join(chr(0x4E00 + min(int(draw.expovariate(0.05)), 400)) for _ in range(300)) for _ in range(15)]
    rows = [(i, " ".join(draw.choices(WORDS, k=60)), "en") for i in range(200)] + [(200 + i, t, "zh") for i, t in enumerate(rare)]
    rows += [(300 + i, t, "en" if i < 10 else None) for i, t in enumerate(noise)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    accepted = {r.doc_id for r in language_id.identify(docs, language_id.fit(docs, docs_per_language=40)).collect() if r.accepted}
    assert accepted >= set(range(215)) and not accepted & set(range(310, 314))


def test_language_of_long_texts_only_is_learned(spark, monkeypatch):
    monkeypatch.setattr(language_id, "SAMPLE_CHARS", 200)
    rows = [(i, "kurz und gut " * 5, "de") for i in range(8)] + [(10 + i, "très long déjà " * 40, "fr") for i in range(8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r.doc_id: (r.lang_pred, r.accepted) for r in language_id.identify(docs, language_id.fit(docs)).collect()}
    assert found == {i: (lang, True) for i, _, lang in rows}


def test_language_probabilities_sum_to_one():
    model = language_id.fit_texts({"x": ["abracadabra banana", "cabana bandana"], "y": ["zig zag zog"]})
    letters = sorted(set("abracadabra banana cabana bandana zig zag zog"))
    texts = ["ban" + c for c in letters]
    codes, _ = language_id.characters(texts)
    last = model.log_probabilities(codes).reshape(len(texts), -1, 2)[:, -1]
    assert np.all(np.exp(last).sum(0) < 1.05)


def test_many_texts_are_scored_in_little_memory():
    model = language_id.fit_texts({"x": [" ".join(WORDS)], "y": ["zig zag zog"]})
    texts = [" ".join(WORDS * 20)] * 500
    model.measure(texts[:1])
    (entropy, size), peak = peak_memory(lambda: model.measure(texts))
    assert np.allclose(entropy, model.measure(texts[:1])[0]) and len(set(size.tolist())) == 1
    assert peak < 32 << 20


def test_model_without_labels(none, docs):
    got = language_id.identify(docs, language_id.fit(none)).collect()
    assert {r.lang_pred for r in got} == {"und"}


def test_lines(spark):
    long = " ".join(WORDS * 2)
    texts = {1: f"{long}\nshort\n\n{long}", 2: f"{long.replace('river', 'brook', 1)}\nother words here", 3: None, 4: f"  {long.upper()} \nshort"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    kept = {(r.doc_id, r.line_no) for r in line_dedup.mark_lines(docs).collect() if r.kept}
    assert kept == {(1, 0), (1, 1), (1, 2), (2, 1), (3, 0)}
    left = table(line_dedup.drop_repeated_lines(docs))
    assert left == {1: (f"{long}\nshort\n",), 2: ("other words here",), 3: (None,), 4: ("",)}


def test_lines_of_unlike_size_are_not_compared(spark):
    docs = spark.createDataFrame([(n, "".join(chr(0x4E00 + i) for i in range(n + 7))) for n in (79, 80, 100)], "doc_id long, text string")
    signed = line_dedup.signed_lines(docs)
    assert {r.doc_id: r["size"] for r in signed.collect()} == {79: 79, 80: 80, 100: 100}
    pairs = spark.createDataFrame([(79, 80), (79, 100), (80, 100), (100, 80)], "a long, b long")
    left = line_dedup.of_like_size(pairs, signed.select(signed["doc_id"].alias("node"), "size"))
    assert {tuple(r) for r in left.collect()} == {(79, 80), (80, 100), (100, 80)}
    # the first 80 of 100 shingles are just enough for near copies
    assert {r.doc_id: r.first_doc_id for r in line_dedup.mark_lines(docs).collect()} == {79: 79, 80: 79, 100: 79}


def test_near_copies_among_lines_of_one_template(spark):
    draw = random.Random(5)
    fixed = [f"fixed{i:02}" for i in range(17)]

    def line() -> list[str]:
        return fixed + [f"{draw.randrange(10**7):07}" for _ in range(7)]

    lines = [line() for _ in range(1500)]
    copies = [[*x[:-1], "changed"] for x in lines[:100]]
    rows = [(i, " ".join(x)) for i, x in enumerate(lines + copies)]
    marked = line_dedup.mark_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.first_doc_id for r in marked} == {i: i if i < 1500 else i - 1500 for i in range(1600)}


def test_hundreds_of_lines_are_compared_without_storing_their_shingles(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(line_dedup, "MANY", 0, raising=False)
    draw = random.Random(8)
    fixed = [f"fixed{i:02}" for i in range(17)]
    lines = [fixed + [f"{draw.randrange(10**7):07}" for _ in range(7)] for _ in range(300)]  # made up
    rows = [(i, " ".join(x)) for i, x in enumerate(lines + [[*x[:-1], "changed"] for x in lines[:60]])]
    before = spark.conf.get("panelops.store.dir")
    spark.conf.set("panelops.store.dir", str(tmp_path))
    try:
        marked = line_dedup.mark_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    finally:
        spark.conf.set("panelops.store.dir", before)
    assert {r.doc_id: r.first_doc_id for r in marked} == {i: i if i < 300 else i - 300 for i in range(360)}
    assert sum(pq.read_metadata(f).num_rows for f in tmp_path.glob("split-blocks-*/*.parquet")) < 3 * 360


def test_near_copies_without_spaces(spark):
    draw = random.Random(6)
    texts = ["".join(chr(draw.randrange(0x4E00, 0x9F00)) for _ in range(120)) for _ in range(40)]
    rows = [(i, t) for i, t in enumerate(texts + [t[:50] + "字" + t[50:] for t in texts])]
    marked = line_dedup.mark_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.first_doc_id for r in marked} == {i: i % 40 for i in range(80)}


def test_forgetful_workers_and_cut_batches_give_the_same_results(docs, monkeypatch):
    monkeypatch.setattr(token_counts, "REMEMBERED", 3)
    known = token_counts.Remembered(len)
    words = WORDS * 3
    assert [known[w] for w in words] == [len(w) for w in words]
    assert len(known) <= 3 and len(known.older) <= 3

    def measure(batch):
        return pa.record_batch([batch.column(0), pa.array([batch.num_rows] * batch.num_rows, pa.int64())], ["doc_id", "rows"])

    cut = map_batches(docs.select("doc_id", "text"), measure, "doc_id long, rows long", size=1)
    assert sorted(tuple(r) for r in cut.collect()) == [(i, 1) for i in range(docs.count())]


def test_short_and_long_merges_agree():
    encoder = byte_bpe.Encoder(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    for text in invented():
        data = (text or "")[:60].encode()
        assert encoder.merge_short(data) == encoder.merge_long(data)
