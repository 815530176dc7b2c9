"""Main text of web pages by inferring each host's page template.

Pages of one host come from one template, which a union-free regular expression describes: tags,
fixed texts, text slots, optional groups ``( )?`` and repeated groups ``( )+``.  It is inferred by
aligning one page's token stream after the other with what is known so far: a text that differs
becomes a slot, a run of tokens that one side lacks becomes optional, neighbouring equal runs
become one repeated group.

The template covers all pages of a host: pages are reduced to distinct structures, whose templates
are merged in a tree.  For each item it knows the texts that all pages with this item repeat, and
whether these pages differ otherwise: near copies of an article do not make its text boilerplate.

Text slots carry the part of the page they stand in: the article (an article or main element),
what stands beside it (menus, footers, adverts, forms, comments and the like, by element or class
name), or neither.  Every page is then matched with its host's template.  Of the texts in article
slots, or where there are none in slots of neither kind, or else in those beside by class name, the varying blocks are kept: those that the
template does not repeat on every page.
"""

from __future__ import annotations

import hashlib
import html
import json
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelops.llm.tables import written

# About this many templates are merged at a time.
MERGED = 64
# A text is part of the template once this many pages that have little else in common repeat it.
DIFFERENT = 3
# Pages are compared by this many hashes of runs of this many characters; from this share on they are alike.
SKETCH, RUN, ALIKE = 16, 12, 0.6
# Longest run of tokens looked for as a repeated group.
GROUP = 12

TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>
    |<(?P<raw>script|style|noscript|template|title|textarea|svg|math|iframe|object)\b(?:[^>"']|"[^"]*"|'[^']*')*+>.*?(?:</(?P=raw)\s*>|\Z)
    |<(?P<close>/?)(?P<name>[a-z][^\s/>]*)(?P<attributes>(?:[^>"']|"[^"]*"|'[^']*')*+)>
    |(?P<text>[^<]+|<)""",
    re.S | re.I | re.X,
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
BLOCKS = frozenset(
    "address article aside blockquote body caption dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr"
    " html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
ASIDE = frozenset("nav aside footer form dialog menu button select head".split())
# Words in a class, id or role that mark what stands around an article.
ASIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments cookie cookies dialog disqus footer masthead menu"
    " modal nav navbar navigation newsletter notice notices pagination popup promo promoted recommended related share sharing sidebar"
    " social sponsor sponsored subscribe toolbar widget".split()
)
ARTICLE = frozenset(("article", "main"))
# Class names of these never mark their content as beside the article.
WHOLE = ARTICLE | {"html", "body"}


# Keys of texts by the part of the page they stand in; named ones are beside the article by a class name alone.
SLOT, ARTICLE_SLOT, BESIDE_SLOT, NAMED_SLOT = "#", "#article", "#beside", "#named"


def around_article(tokens: list[re.Match]) -> set[int]:
    """Places of the start tags of a page's longest article (or else main) element and of all elements around it.

    Names such as ``has-sidebar`` on these tell of the layout, not of what the elements hold.
    """
    stack: list[tuple[str, int, int]] = []  # name, place of the start tag, characters of text before it
    best, found, length = (False, -1), set(), 0
    opened: Counter[str] = Counter()

    def close() -> None:
        nonlocal best, found
        name, place, before = stack.pop()
        opened[name] -= 1
        if name in ARTICLE and (name == "article", length - before) > best and not any(s[0] in ASIDE for s in stack):
            best, found = (name == "article", length - before), {place, *(s[1] for s in stack)}

    for place, m in enumerate(tokens):
        if m["text"] is not None:
            length += len(m["text"].strip())
        elif m["name"] is not None:
            name = m["name"].lower()
            if not m["close"]:
                if name not in VOID:
                    stack.append((name, place, length))
                    opened[name] += 1
            elif opened[name]:
                while stack[-1][0] != name:
                    close()
                close()
    while stack:
        close()
    return found


class Page:
    """A page's tokens: ``keys`` for the alignment, and for each text its block."""

    def __init__(self, source: str):
        self.keys: list[str] = []
        self.texts: dict[int, tuple[str, int]] = {}
        stack: list[tuple[str, bool, bool, bool]] = []  # name, beside the article by element, by class name, in an article
        opened: Counter[str] = Counter()
        block, tokens = 0, list(TOKEN.finditer(source))
        around = around_article(tokens)
        for place, m in enumerate(tokens):
            if m["text"] is not None:
                beside, named, inside = stack[-1][1:] if stack else (False, False, False)
                text = html.unescape(m["text"])
                if text.strip():
                    self.texts[len(self.keys)] = (text, block)
                    self.keys.append(BESIDE_SLOT if beside else NAMED_SLOT if named else ARTICLE_SLOT if inside else SLOT)
                else:
                    self.space()
                continue
            if m["name"] is None:
                continue
            name = m["name"].lower()
            block += name in BLOCKS
            if m["close"]:
                while opened[name]:
                    last = stack.pop()[0]
                    opened[last] -= 1
                    if last == name:
                        break
                self.keys.append(f"</{name}>")
                continue
            words = " ".join(a or b or c for a, b, c in NAMES.findall(m["attributes"])) if m["attributes"] else ""
            self.keys.append(f"<{name} {words}>" if words else f"<{name}>")
            if name == "br":
                self.space()
            if name in VOID:
                continue
            beside, named, inside = stack[-1][1:] if stack else (False, False, False)
            beside = beside or name in ASIDE or (name == "header" and not inside)
            if place not in around and name not in WHOLE:
                named = named or not ASIDE_WORDS.isdisjoint(re.split(r"[\s_-]+", words.lower()))
            opened[name] += 1
            stack.append((name, beside, named, inside or (name in ARTICLE and not beside and not named)))

    def space(self) -> None:
        """White space after the latest text: between inline elements it separates words."""
        if self.texts:
            last = next(reversed(self.texts))
            text, block = self.texts[last]
            self.texts[last] = (text + " ", block)


def repeated_groups(keys: list[str]) -> set[tuple[str, ...]]:
    """Runs of whole elements that occur twice in a row."""
    found, i = set(), 0
    while i < len(keys):
        if keys[i][:1] == "<" and keys[i][:2] != "</":
            end = f"</{keys[i][1:-1].split(' ')[0]}>"
            for n in range(2, GROUP + 1):
                if keys[i + n - 1 : i + n] == [end] and keys[i : i + n] == keys[i + n : i + 2 * n]:
                    found.add(tuple(keys[i : i + n]))
                    i += n
                    break
        i += 1
    return found


def folded(keys: list[str], groups: list[tuple[str, ...]]) -> tuple[tuple[str, ...], list[int]]:
    """The tokens with each run of a repeated group as one item, and where each item starts."""
    heads: dict[str, list[tuple[str, ...]]] = {}
    for g in groups:
        heads.setdefault(g[0], []).append(g)
    out, starts, i = [], [], 0
    while i < len(keys):
        starts.append(i)
        for g in heads.get(keys[i], ()):
            n = len(g)
            if tuple(keys[i : i + n]) == g:
                while tuple(keys[i : i + n]) == g:
                    i += n
                out.append(f"({' '.join(g)})+")
                break
        else:
            out.append(keys[i])
            i += 1
    return tuple(out), [*starts, len(keys)]


def sketch(text: str) -> str:
    """The smallest hashes of a text's runs of ``RUN`` characters, by which near copies are told."""
    codes = np.frombuffer(text.ljust(RUN).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    n = len(codes) - RUN + 1
    hashes = np.zeros(n, np.uint64)
    for i in range(RUN):
        hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + codes[i : i + n]
    hashes = (hashes ^ (hashes >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(32)
    return " ".join(f"{h:x}" for h in np.unique(hashes)[:SKETCH].tolist())


@lru_cache(1 << 16)
def alike(a: str, b: str) -> bool:
    """Whether two sketched texts have most of their content in common."""
    one, other = ({int(h, 16) for h in x.split()} for x in (a, b))
    least = sorted(one | other)[:SKETCH]
    return len(one.intersection(least) & other) >= ALIKE * len(least)


def page_items(page: Page, groups: list[tuple[str, ...]]) -> list[list]:
    """The template of one page: items of [key, repeated texts, optional, pages].

    The pages are sketches of up to ``DIFFERENT`` pages with the item that have little in common.  Only
    with so many are its texts known to be repeated, and not just near copies of one page or a quotation.
    """
    own = sketch(" ".join(text for i, (text, _) in page.texts.items() if page.keys[i] not in (BESIDE_SLOT, NAMED_SLOT)))
    keys, starts = folded(page.keys, groups)
    return [[k, item_texts(page, a, b), False, [own]] for k, a, b in zip(keys, starts, starts[1:])]


def different(pages: list[str], more: list[str]) -> list[str]:
    for page in more:
        if len(pages) == DIFFERENT:
            break
        if not any(page == p or alike(p, page) for p in pages):
            pages = [*pages, page]
    return pages


def anchors(a: Sequence[str], b: Sequence[str]) -> list[tuple[int, int]]:
    """Places of the longest common sequence of items that stand once in ``a`` and once in ``b``."""
    counts, others = Counter(a), Counter(b)
    places = {k: j for j, k in enumerate(b) if others[k] == 1}
    ends: list[int] = []  # for each length, the least place in b at which a sequence ends
    last: list[tuple] = []
    for i, k in enumerate(a):
        if counts[k] == 1 and k in places:
            n = bisect_left(ends, places[k])
            link = (i, places[k], last[n - 1] if n else None)
            ends[n : n + 1], last[n : n + 1] = [places[k]], [link]
    found, link = [], last[-1] if last else None
    while link:
        found.append(link[:2])
        link = link[2]
    return found[::-1]


def nearest(a: Sequence[str], b: Sequence[str]) -> Iterator[tuple[int, int]]:
    """Places of common items from the start on, each the nearest to the one before."""
    places: dict[str, list[int]] = {}
    for j, k in enumerate(b):
        places.setdefault(k, []).append(j)
    i = j = 0
    while i < len(a) and j < len(b):
        best, step = None, 0
        while i + step < len(a) and (best is None or step < best[0]):
            there = places.get(a[i + step], ())
            at = bisect_left(there, j)
            if at < len(there) and (best is None or step + there[at] - j < best[0]):
                best = (step + there[at] - j, i + step, there[at])
            step += 1
        if best is None:
            return
        yield best[1:]
        i, j = best[1] + 1, best[2] + 1


def alignment(a: Sequence[str], b: Sequence[str]) -> list[tuple[int, int]]:
    """Places of the items that two token streams have in common, in order on both sides.

    Equal starts and ends are matched first, then items that stand once on each side, then what lies between
    these in the same way.  Where all items repeat, each is matched with the nearest.  So long
    pages without a common structure take hardly more time for their length than others.
    """
    found, gaps = [], [(0, len(a), 0, len(b))]
    while gaps:
        i, m, j, n = gaps.pop()
        while i < m and j < n and a[i] == b[j]:
            found.append((i, j))
            i, j = i + 1, j + 1
        while i < m and j < n and a[m - 1] == b[n - 1]:
            m, n = m - 1, n - 1
            found.append((m, n))
        if i == m or j == n:
            continue
        fixed = [(i + p, j + q) for p, q in anchors(a[i:m], b[j:n])]
        if fixed:
            found += fixed
            gaps += [(p + 1, r, q + 1, s) for (p, q), (r, s) in zip([(i - 1, j - 1), *fixed], [*fixed, (m, n)])]
        else:
            found += [(i + p, j + q) for p, q in nearest(a[i:m], b[j:n])]
    return sorted(found)


def merge_items(items: list[list], new: list[list]) -> list[list]:
    """The template of all pages of two templates."""
    merged, i, j = [], 0, 0
    for p, q in [*alignment([x[0] for x in items], [x[0] for x in new]), (len(items), len(new))]:
        merged += [[key, texts, True, pages] for key, texts, _, pages in items[i:p] + new[j:q]]
        if p < len(items):
            (key, texts, optional, pages), other = items[p], new[q]
            merged.append([key, sorted({*texts} & {*other[1]}) if texts and other[1] else [], optional or other[2], different(pages, other[3])])
        i, j = p + 1, q + 1
    return merged


def known_texts(items: list[list]) -> list[list]:
    """Items of [key, repeated texts, optional], with texts only where enough different pages repeat them."""
    return [[key, texts if len(pages) == DIFFERENT else [], optional] for key, texts, optional, pages in items]


def infer_template(pages: list[Page]) -> dict:
    """``groups`` and ``items`` of the template of some pages."""
    pages = [p for p in pages if p.texts]  # empty pages say nothing about the template
    groups = sorted(set().union(*(repeated_groups(p.keys) for p in pages)), key=group_order)
    return {"groups": groups, "items": known_texts(reduce(merge_items, [page_items(p, groups) for p in pages])) if pages else []}


def group_order(group: tuple[str, ...]) -> tuple:
    return -len(group), group


def item_texts(page: Page, start: int, end: int) -> list[str]:
    return sorted({page.texts[i][0] for i in range(start, end) if i in page.texts})


def expression(template: dict) -> str:
    """The template as a union-free regular expression; words that start with ``#`` are text slots."""
    shown = ((texts[0] if key[0] == "#" and texts else key, optional) for key, texts, optional in template["items"])
    return " ".join(f"({x})?" if optional else x for x, optional in shown)


class Wrapper:
    """A template ready to match pages; pages of equal structure are aligned once."""

    def __init__(self, template: str):
        spec = json.loads(template)
        self.groups = [tuple(g) for g in spec["groups"]]
        self.items = [(key, frozenset(texts)) for key, texts, _ in spec["items"]]
        self.known = lru_cache(4096)(self.align)

    def align(self, keys: tuple[str, ...]) -> dict[int, int]:
        return {j: i for i, j in alignment([x[0] for x in self.items], keys)}

    def fixed(self, page: Page) -> set[int]:
        """The texts of a page that the template repeats."""
        keys, starts = folded(page.keys, self.groups)
        at = self.known(keys)
        spans = ((self.items[at[i]][1], starts[i], starts[i + 1]) for i in at)
        return {t for texts, a, b in spans if texts for t in range(a, b) if t in page.texts and page.texts[t][0] in texts}

    def main_text(self, source: str) -> str:
        page = Page(source)
        fixed, kept = self.fixed(page), []
        for slot in (ARTICLE_SLOT, SLOT, NAMED_SLOT):
            kept = kept or [t for t in page.texts if page.keys[t] == slot]
        varying = {page.texts[t][1] for t in kept if t not in fixed}
        if varying:  # pages that are all the same have no varying texts
            kept = [t for t in kept if page.texts[t][1] in varying]
        blocks: dict[int, str] = {}
        for text, block in (page.texts[t] for t in kept):
            blocks[block] = blocks.get(block, "") + text
        return "\n".join(b for b in (" ".join(t.split()) for t in blocks.values()) if b)


@lru_cache(256)
def wrapper(template: str) -> Wrapper:
    return Wrapper(template)


def host(url: Column) -> Column:
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^\w+://([^/:?#]+)", 1))


def host_templates(pages: DataFrame) -> DataFrame:
    """``host, template`` (JSON) from all pages of each host."""
    rows = pages.select(host(F.col("url")).alias("host"), "html").where("html is not null")

    def find_groups(batches):
        for batch in batches:
            found = {(h, json.dumps(g)) for h, source in zip(*(c.to_pylist() for c in batch.columns)) for g in repeated_groups(Page(source).keys)}
            yield pa.record_batch([pa.array([x[i] for x in found], pa.string()) for i in (0, 1)], ["host", "found"])

    groups = written(rows.mapInArrow(find_groups, "host string, found string").groupBy("host").agg(F.collect_set("found").alias("groups")), "page-groups")

    def reduce_pages(batches):
        for batch in batches:
            known: dict[tuple, list[list]] = {}
            for h, source, found in zip(*(c.to_pylist() for c in batch.columns)):
                page = Page(source)
                if page.texts:
                    items = page_items(page, sorted((tuple(json.loads(g)) for g in found or ()), key=group_order))
                    name = (h, "\n".join(i[0] for i in items))
                    known[name] = merge_items(known[name], items) if name in known else items
            columns = [h for h, _ in known], [hashlib.md5(k.encode("utf-8", "surrogatepass")).hexdigest() for _, k in known], [json.dumps(i) for i in known.values()]
            yield pa.record_batch([pa.array(c, pa.string()) for c in columns], ["host", "part", "items"])

    def merge(table: pa.Table) -> pa.Table:
        items = reduce(merge_items, map(json.loads, sorted(table["items"].to_pylist())))
        return pa.table({"host": table["host"][:1], "items": [json.dumps(items)]})

    # pages of the same structure first, then structures in bounded parts
    parts = rows.join(groups, "host", "left").select("host", "html", "groups").mapInArrow(reduce_pages, "host string, part string, items string")
    while True:
        merged = written(parts.groupBy("host", "part").applyInArrow(merge, "host string, items string"), "page-templates")
        counts = merged.groupBy("host").agg(F.count("*").alias("n"))
        if counts.where("n > 1").isEmpty():
            break
        parts = merged.join(counts, "host").select("host", F.pmod(F.xxhash64("items"), F.ceil(F.col("n") / MERGED)).alias("part"), "items")

    def finish(batches):
        for batch in batches:
            rows = zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())
            made = [json.dumps({"groups": sorted((json.loads(g) for g in found or ()), key=group_order), "items": known_texts(json.loads(items))}) for items, found in rows]
            yield pa.record_batch([batch.column(0), pa.array(made, pa.string())], ["host", "template"])

    return merged.join(groups, "host", "left").select("host", "items", "groups").mapInArrow(finish, "host string, template string")


def extract_text(pages: DataFrame) -> DataFrame:
    """Per row of ``pages``: ``page_id, url, text, n_chars``.

    Blocks are separated by one line end, white space inside a block is one space.  Null and empty
    html give an empty text.  Pages without a usable url share one template.  Repeated rows each
    give a row; other columns are ignored.
    """
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"), host(F.col("url")).alias("host"))
    joined = rows.join(written(host_templates(pages), "host-templates"), "host", "left").select("page_id", "url", "html", "template")
    empty = json.dumps({"groups": [], "items": []})

    def extract(batches):
        for batch in batches:
            texts = [wrapper(t or empty).main_text(h) for h, t in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())]
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return joined.mapInArrow(extract, f"page_id {kind}, url string, text string").withColumn("n_chars", F.length("text").cast("long"))
