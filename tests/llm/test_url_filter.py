"""URL rules on odd addresses, and the language model against a plain version of it."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

from panelops.llm import url_filter
from panelops.llm.url_filter import Rule

PAGES = "page_id long, url string, host int, score string"  # the last two clash with result columns


def test_rules_on_odd_urls(spark):
    cases = {
        "http://a.example.net/en/1?x=/de/#y": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "HTTP://A.Example.NET/EN/1": ("a.example.net", "/EN/1", "net/", "block"),
        "https://example.com/de/": ("example.com", "/de/", "example.com/de/", "block"),
        "https://badexample.com/de/": ("badexample.com", "/de/", None, None),
        "https://net": ("net", "", None, None),
        "https://net/://org/fr/": ("net", "/://org/fr/", "net/", "block"),
        "https://x.org#a/fr/": ("x.org", "", None, None),
        "x.org/fr/": ("", "", None, None),
        "://ÄB.org/fr/é\nq": ("Äb.org", "/fr/é\nq", "org/fr/", "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = [(i, url, 0, "x") for i, url in enumerate(cases)]
    rows += [rows[0], (99, "http://long.net/" + "é/" * 50_000, None, None)]
    found = url_filter.judge(spark.createDataFrame(rows, PAGES)).collect()
    assert len(found) == len(rows)
    by_id = {r.page_id: r for r in found}
    for i, (host, path, rule, verdict) in enumerate(cases.values()):
        r = by_id[i]
        assert (r.host, r.path, r.rule) == (host, path, rule)
        assert r.verdict == verdict if verdict else r.verdict in ("allow", "block")
    assert by_id[99].rule == "net/"


def plain_ratio(allowed: list[str], blocked: list[str]):
    """The same mixture with dictionaries: contexts of two, one and no character."""

    def model(urls):
        counts = defaultdict(Counter)
        for url in urls:
            text = "  " + url.lower()
            for i in range(2, len(text)):
                for n in range(3):
                    counts[text[i - n : i]][text[i]] += 1
        # contexts of one character count the followers of each pair, as the pairs before them differ
        def p(context, c):
            shorter = p(context[1:], c) if context else 1 / 96
            seen = counts.get(context)
            return (seen[c] + len(seen) * shorter) / (seen.total() + len(seen)) if seen else shorter

        return p

    a, b = model(allowed), model(blocked)

    def score(url):
        text = "  " + url.lower()
        return sum(math.log(a(text[i - 2 : i], text[i]) / b(text[i - 2 : i], text[i])) for i in range(2, len(text))) / len(url)

    return score


def test_scores_equal_a_plain_model(spark):
    # invented addresses
    allowed = [f"http://news{i}.org/fr/story-{i * 7}" for i in range(40)]
    blocked = [f"http://win-cash{i}.net/bonus?id={i * 3}" for i in range(40)]
    other = ["http://news.example.com/fr/story-1", "http://cash-bonus.example.com/win", "http://Q_~!.io/"]
    rows = [(i, url, 0, "") for i, url in enumerate(allowed + blocked + other)]
    found = {r.page_id: r for r in url_filter.judge(spark.createDataFrame(rows, PAGES)).collect()}
    score = plain_ratio(allowed, blocked)
    for i, url, *_ in rows:
        assert math.isclose(found[i].score, score(url), rel_tol=1e-4, abs_tol=1e-5), url
    assert (found[80].verdict, found[81].verdict) == ("allow", "block")


def test_without_both_kinds_nothing_more_is_blocked(spark):
    rows = [(1, "http://a.net/", 0, ""), (2, "http://b.com/", 0, "")]
    found = url_filter.judge(spark.createDataFrame(rows, PAGES), [Rule("block", "net")]).collect()
    assert {r.page_id: r.verdict for r in found} == {1: "block", 2: "allow"}
    assert url_filter.judge(spark.createDataFrame([], PAGES)).count() == 0
