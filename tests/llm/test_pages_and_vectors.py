"""Web pages, archives and vector search on small invented input."""

from __future__ import annotations

import hashlib
import io

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from panelops.llm import html_text, vector_search, warc
from panelops.session import fresh_folder


def marked(body: str, name: str) -> str:
    return (
        f"<html><head><title>{name}</title><style>p{{}}</style></head><body><nav><ul><li><a href='/'>Home</a></li><li><a>News</a></li></ul></nav>"
        f"<div class='ad big'>Buy {name}</div><article><header><h1>On {name}</h1></header>{body}<div id=comments><p>So true</p></div></article><footer>&copy; us</footer>"
    )


def unmarked(name: str) -> str:
    return f"<body><div>My site</div><div><p>All about {name}</p><p>{name} are\n  <b>great</b></p></div><div>Write to us</div></body>"


def test_main_text(spark):
    pages = [
        (1, "https://a.example/1", marked("<p>Cats &amp; dogs<br>play<p>a <i>lot</i>", "cats")),
        (2, "https://a.example/2", marked("<script>var t='</p>';</script><p>Only</p><ul><li>one</li><li>two</li></ul>", "birds")),
        (3, "https://b.example/x", unmarked("cats")),
        (4, "https://b.example/y", unmarked("dogs")),
        (8, "https://b.example/w", unmarked("owls")),  # three different pages tell what the host repeats
        (5, "https://b.example/z", ""),
        (6, None, None),
        (7, "not a url", "just text"),
    ]
    got = {r.page_id: r for r in html_text.extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert got[1].text == "On cats\nCats & dogs play\na lot"
    assert got[2].text == "On birds\nOnly\none\ntwo"
    assert got[3].text == "All about cats\ncats are great"
    assert got[4].text == "All about dogs\ndogs are great"
    assert [got[i].text for i in (5, 6, 7)] == ["", "", "just text"]
    assert all(r.n_chars == len(r.text) for r in got.values())


def test_texts_that_a_host_repeats_are_left_out(spark):
    def page(i: int) -> str:
        notice = "<p>Get our app</p>"
        if i < 40:
            return f"<article><h1>On {i}</h1><p>First {i}</p>{notice}<p>Last {i}</p></article>"
        # a layout that few pages have, without an article element
        return f"<div class=story><p>Text {i}</p></div><div class=legal>All rights reserved</div>"

    pages = [(i, f"https://a.example/{i}", page(i)) for i in range(43)]
    got = {r.page_id: r.text for r in html_text.extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert got == {i: f"On {i}\nFirst {i}\nLast {i}" if i < 40 else f"Text {i}" for i in range(43)}


def test_near_copies_on_one_host_keep_their_text(spark):
    shared = [f"Paragraph {i} of this invented report says something of its own, {i * i}." for i in range(9)]

    def page(last: str) -> str:
        return f"<article><h1>The report</h1>{''.join(f'<p>{p}</p>' for p in [*shared, last])}</article>"

    ends = ["It ends well.", "It ends badly.", "It never ends.", "It has no end."]
    pages = [(i, f"https://a.example/{i}", page(end)) for i, end in enumerate(ends)]
    got = {r.page_id: r.text for r in html_text.extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert got == {i: "\n".join(["The report", *shared, end]) for i, end in enumerate(ends)}


def test_the_template_alone_finds_the_text(spark):
    """Class names say nothing here, and no element marks the article."""

    def page(i: int) -> str:
        return f"<div class=x1>Our site<b>Topics</b></div><div class=x2><div class=x3>Story {i}</div><p>It is about {i * 7}</p></div><div class=x4>Write to us</div>"

    pages = [(i, f"https://a.example/{i}", page(i)) for i in range(5)]
    got = {r.page_id: r.text for r in html_text.extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert got == {i: f"Story {i}\nIt is about {i * 7}" for i in range(5)}


def test_empty_page_table_and_clashing_columns(spark):
    schema = "page_id long, url string, html string, host string, template string, text string"
    assert html_text.extract_text(spark.createDataFrame([], schema)).collect() == []
    one = spark.createDataFrame([(1, "https://a.example/", "<p>Yes", "no", "no", "no")] * 2, schema)
    assert [r.text for r in html_text.extract_text(one).collect()] == ["Yes", "Yes"]


@given(st.text("abcdefg", max_size=40), st.text("abcdefg", max_size=40))
def test_aligned_tokens_are_equal_and_in_order(a, b):
    pairs = html_text.alignment(a, b)
    assert all(a[i] == b[j] for i, j in pairs)
    assert all(p < r and q < s for (p, q), (r, s) in zip(pairs, pairs[1:]))
    assert bool(pairs) == bool({*a} & {*b})


def test_layout_names_around_the_article_do_not_hide_it():
    story, aside = "<p>The story</p>", "<div class=sidebar><article>Read more</article></div>"
    sources = [
        f"<body class='no-sidebar'><article>{story}</article>{aside}</body>",
        f"<main class='comments-open'>{story}</main>",
        f"<main><div class='has-sidebar'><article>{story}<p>goes on</p></article>{aside}</div></main>",
        f"<div class='has-sidebar'><div>{story}</div></div>",
    ]
    alone = html_text.Wrapper('{"groups": [], "items": []}')
    assert [alone.main_text(s) for s in sources] == ["The story", "The story", "The story\ngoes on", "The story"]


def test_template_expression():
    pages = [html_text.Page(f"<ul>{'<li>x</li>' * n}</ul><p>{n}</p>{'<hr>' * (n > 2)}<i>same</i>") for n in (1, 2, 3)]
    assert html_text.expression(html_text.infer_template(pages)) == "<ul> (<li> # </li>)+ </ul> <p> # </p> (<hr>)? <i> same </i>"


def test_archives_round_trip(spark):
    long = "<p>ä\r\n\r\nWARC/1.1</p>" * 80
    pages = [(1, "http://a/1", long), (2, "http://a/\n2", long), (3, None, "short"), (4, "http://a/4", "short"), (5, "http://a/5", None), (9, "http://a/9", long)]
    path = fresh_folder(spark, "archives")
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(2), path)
    records = warc.read_archives(spark, path)
    assert {r.record_id: bytes(r.payload).decode() for r in records.where("record_type = 'response'").collect()} == {
        f"urn:record:{i}": h or "" for i, _, h in pages if i not in (1, 2)
    }
    got = {r.page_id: r for r in warc.page_records(records).collect()}
    for i, _, h in pages:
        data, revisit = (h or "").encode(), i in (1, 2)
        assert tuple(got[i])[1:] == (len(data), hashlib.sha1(data).hexdigest(), "revisit" if revisit else "response", 9 if revisit else None)
    revisits = warc.read_archives(spark, path, payload=False, only={"record_type": ["revisit"]}).collect()
    assert {r.target_uri for r in revisits} == {"http://a/1", "http://a/ 2"} and all(r.payload is None for r in revisits)


def test_unwanted_payloads_are_skipped_unread():
    class Watched(io.BytesIO):
        def seek(self, *at):
            skipped.append(at)
            return super().seek(*at)

    skipped: list[tuple] = []
    record = b"WARC/1.1\r\nWARC-Type: %s\r\nContent-Length: 4\r\n\r\ndata\r\n\r\n"
    reader = warc.WarcReader("/nowhere", True, {"record_type": ["response"]})
    rows = list(reader.records(Watched(record % b"metadata" + record % b"response")))
    assert [r[0] for r in rows] == ["response"] and rows[0][-1] == b"data"
    assert skipped == [(4, 1)]


def test_nearest_vectors(spark):
    draw = np.random.default_rng(2)
    vectors = draw.normal(size=(400, 24)).astype(np.float32)
    vectors[7] = vectors[3]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(1000, None), (1001, [0.0] * 24), (1002, [float("nan")] * 24), (1003, [None] * 24), (1004, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = vector_search.nearest(table, table.where("vec_id % 20 = 0"), k=5).collect()
    exact, hits = vectors.astype(float), 0
    for q in range(0, 400, 20):
        scores = exact @ exact[q]
        best = [i for i in np.lexsort((np.arange(400), -scores)) if i != q][:5]
        mine = sorted((r for r in got if r.query_id == q), key=lambda r: r["rank"])
        hits += len({r.vec_id for r in mine} & set(best))
        assert [r["rank"] for r in mine] == [1, 2, 3, 4, 5]
        assert all(abs(r.score - scores[r.vec_id]) < 1e-9 for r in mine)
    assert hits >= 98
    assert vector_search.nearest(table.where("vec_id >= 1000 and vec_id < 1004"), table, k=5).count() == 0


def test_queries_of_other_lengths_and_repeated_rows(spark):
    rows = [(i, [float(i), 1.0, 0.0]) for i in range(1, 9)]
    others = [(i, [1.0, 1.0]) for i in range(20, 24)]  # most queries, but not most vectors
    table = spark.createDataFrame(rows + rows[:2] + others, "vec_id long, embedding array<double>")
    got = vector_search.nearest(table, table.where("vec_id in (1, 2) or vec_id >= 20"), k=3).collect()
    assert sorted((r.query_id, r["rank"], r.vec_id, r.score) for r in got) == [
        (1, 1, 8, 9.0), (1, 2, 7, 8.0), (1, 3, 6, 7.0), (2, 1, 8, 17.0), (2, 2, 7, 15.0), (2, 3, 6, 13.0),
    ]
    assert vector_search.nearest(table.limit(0), table.limit(0)).collect() == []
