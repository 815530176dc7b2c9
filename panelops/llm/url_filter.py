"""URL filter: host and path rules, and for the rest a language model of accepted and rejected URLs.

The URLs that a rule decides teach two character models, one of allowed and one of blocked URLs.  Both are smoothed Markov
models of variable order: a character is predicted from the two before it, mixed with the prediction from one and from none
by how many characters are known to follow each context.  The mean log-likelihood difference a character,
against a limit calibrated on the same URLs, judges every other URL.

Everything is a DataFrame expression.  Characters are numbered 0 to 95 (printable ASCII in lower case, one number
for all others), so the differences for all possible triples are a table of 96^3 rows, whatever the size of the corpus.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelops.llm.tables import written

SYMBOLS = 96
START = 0  # the space, which stands before the first character


@dataclass(frozen=True)
class Rule:
    """Allow or block a host with its subdomains, for paths that begin like ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def text(self) -> str:
        return self.host + self.path


RULES = [Rule("block", "net"), Rule("allow", "example.net", "/en/"), Rule("block", "example.com", "/de/"), Rule("allow", "org", "/fr/")]


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty for null and for a text without ``://``."""
    rest = F.when(F.contains(url, F.lit("://")), F.regexp_replace(url, r"(?s)^.*?://", ""))
    host = F.regexp_extract(rest, r"(?s)^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)
    lower = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(lower, F.lit("")), F.coalesce(path, F.lit(""))


def deciding_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """``(text, verdict)`` of the longest rule that fits, else null; of equally long ones the first in the list."""

    def fits(r: Rule) -> Column:
        return ((host == r.host) | F.endswith(host, F.lit(f".{r.host}"))) & F.startswith(path, F.lit(r.path))

    by_length = sorted(rules, key=lambda r: -len(r.text))
    return F.coalesce(*[F.when(fits(r), F.struct(F.lit(r.text).alias("text"), F.lit(r.verdict).alias("verdict"))) for r in by_length], F.lit(None))


def triples(url: Column) -> Column:
    """The number of each character with the two before it, as digits to the base 96."""
    code = F.transform(F.split(F.lower(url), ""), lambda c: F.when(F.ascii(c).between(32, 126), F.ascii(c) - 32).otherwise(SYMBOLS - 1))
    padded = F.concat(F.array(F.lit(START), F.lit(START)), code)

    def windows(codes: Column) -> Column:
        return F.transform(F.sequence(F.lit(2), F.size(codes) - 1), lambda i: (F.get(codes, i - 2) * SYMBOLS + F.get(codes, i - 1)) * SYMBOLS + F.get(codes, i))

    # Bound to a name by the outer transform, or the codes would be worked out again for every character.
    return F.when(F.length(url) > 0, F.get(F.transform(F.array(padded), windows), 0)).otherwise(F.array().cast("array<int>"))


def _mixed(counts: str, followers: str, total: str, shorter: Column) -> Column:
    """Witten-Bell smoothing: the shorter context weighs as much as the context has different followers."""
    n, t, c = (F.coalesce(x, F.lit(0)) for x in (total, followers, counts))
    return F.when(n > 0, (c + t * shorter) / (n + t)).otherwise(shorter)


def fit(labelled: DataFrame) -> DataFrame:
    """``abc, ratio`` for every triple: the log of its last character's likelihood in allowed over that in blocked URLs.

    ``labelled`` has ``url`` and ``verdict``.  All its URLs are counted; the counts are added up in each task first.
    """
    seen = labelled.select("verdict", F.explode(triples(F.col("url"))).alias("abc")).groupBy("abc").pivot("verdict", ["allow", "block"]).count()
    counts = written(seen, "url-triples")
    every = labelled.sparkSession.range(SYMBOLS**3).select(F.col("id").cast("int").alias("abc"))
    # At most 96^3 rows, however many URLs there are.
    table = every.select("abc", (F.col("abc") % SYMBOLS**2).alias("bc"), (F.col("abc") % SYMBOLS).alias("c"), F.floor(F.col("abc") / SYMBOLS).alias("ab"))
    table = table.withColumn("b", F.col("ab") % SYMBOLS).join(counts, "abc", "left")

    def known(df: DataFrame, key: str, of: str, name: str) -> DataFrame:
        """Per ``key``: total and number of different followers, from rows counted as ``of``."""
        return df.groupBy(key).agg(*[x for v in ("allow", "block") for x in (F.sum(f"{of}{v}").alias(f"{name}_n_{v}"), F.count_if(F.col(f"{of}{v}") > 0).alias(f"{name}_t_{v}"))])

    base = table.where("allow > 0 or block > 0")
    pairs = base.groupBy("bc", "b", "c").agg(F.sum("allow").alias("bc_allow"), F.sum("block").alias("bc_block"))
    singles = pairs.groupBy("c").agg(F.sum("bc_allow").alias("c_allow"), F.sum("bc_block").alias("c_block"))
    all_singles = singles.withColumn("one", F.lit(1))
    table = table.withColumn("one", F.lit(1)).join(known(base, "ab", "", "ab"), "ab", "left").join(pairs.drop("b", "c"), "bc", "left")
    table = table.join(known(pairs, "b", "bc_", "b"), "b", "left").join(singles, "c", "left").join(known(all_singles, "one", "c_", "any"), "one", "left")

    def likelihood(v: str) -> Column:
        none = _mixed(f"c_{v}", f"any_t_{v}", f"any_n_{v}", F.lit(1.0 / SYMBOLS))
        one = _mixed(f"bc_{v}", f"b_t_{v}", f"b_n_{v}", none)
        return _mixed(v, f"ab_t_{v}", f"ab_n_{v}", one)

    return written(table.select("abc", F.log(likelihood("allow") / likelihood("block")).alias("ratio")), "url-model")


def url_scores(urls: DataFrame, model: DataFrame) -> DataFrame:
    """``row, score``: the mean difference a character for each ``row, url`` with a URL that is not empty."""
    spelled = urls.select("row", F.explode(triples(F.col("url"))).alias("abc"))
    return spelled.join(F.broadcast(model), "abc").groupBy("row").agg(F.avg("ratio").alias("score"))  # 96^3 rows


def limit(scored: DataFrame) -> float:
    """The score that parts ``scored`` (``verdict, score``) best: the share of allowed URLs below it and of blocked ones from it on is least.

    Scores are rounded to hundredths, at most some thousands of values.  Without URLs of both kinds it is minus infinity: nothing is known to be bad.
    """
    steps = scored.where("score is not null").groupBy(F.round("score", 2).alias("at")).agg(*[F.count_if(F.col("verdict") == v).alias(v) for v in ("allow", "block")])
    found = sorted(steps.collect())
    allowed, blocked = sum(r.allow for r in found), sum(r.block for r in found)
    if not allowed or not blocked:
        return float("-inf")
    best, cut, lost, caught = 1.0, float("-inf"), 0, 0
    for row, after in zip(found, [*found[1:], None]):
        lost, caught = lost + row.allow, caught + row.block
        error = lost / allowed + (blocked - caught) / blocked
        if error < best:
            best, cut = error, (row.at + after.at) / 2 if after else row.at + 0.01
    return cut


def judge(pages: DataFrame, rules: list[Rule] = RULES) -> DataFrame:
    """``page_id, host, path, rule, verdict, score`` for every row of ``pages`` (``page_id, url``).

    The longest rule that fits decides.  Other URLs are blocked if their score is below the calibrated limit; null and
    empty ones, and all if the rules decide no URL or only allow or only block, are allowed.  Repeated rows are judged alike;
    other columns are ignored.
    """
    host, path = url_parts(F.col("url"))
    parts = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    decided = F.col("_rule").isNotNull()
    parts = written(parts.withColumns({"_rule": deciding_rule(F.col("host"), F.col("path"), rules), "row": F.monotonically_increasing_id()}), "url-parts")
    model = fit(parts.where(decided).select("url", "_rule.verdict"))
    scored = written(parts.drop("url").join(url_scores(parts, model), "row", "left"), "url-scores")
    least = limit(scored.where(decided).select("_rule.verdict", "score"))
    own = F.when(F.col("score") < least, "block").otherwise("allow")
    return scored.select("page_id", "host", "path", F.col("_rule.text").alias("rule"), F.coalesce("_rule.verdict", own).alias("verdict"), "score")
