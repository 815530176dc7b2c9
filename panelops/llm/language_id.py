"""Language identification by interpolated Kneser-Ney character models.

Each language gets a character model of order ``ORDER``.  The models of all languages share sorted
arrays of hashed n-grams, so one binary search serves every language.  A text gets the language of
lowest cross-entropy per character; it is rejected when even that is far higher than what is usual for
texts of that language and of its length or longer.  All labelled texts tell what is usual, also those
that the counts leave out.  A few odd or mislabelled ones among them do not raise the limit, and are
rejected themselves.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField, StructType
from pyspark.sql.window import Window

from panelops.llm.tables import PART, loaded, map_batches, slices

ORDER = 4
# The models are fitted on at most this many labelled texts a language, and on at most this many of their characters.
SAMPLE_DOCS = 500
SAMPLE_CHARS = 50_000
# Rejection starts this far above the cross-entropy that this share of a language's labelled texts keep to.
MARGIN = 1.25
USUAL = 0.9
STEPS = 100  # to a nat, in which cross-entropies are counted
UNKNOWN = "und"
EDGE = 2  # code that stands before each text
# Characters that a worker scores at a time; each takes over 100 bytes meanwhile.
WINDOW = 1 << 17


def letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return loaded("letters", lambda: np.fromiter((chr(c).isalpha() for c in range(sys.maxunicode + 1)), bool, sys.maxunicode + 1))


def characters(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all texts' characters, and which text each belongs to.

    Texts are in lower case; whatever stands between letters is one space.  Each text starts with
    edges, so its scores do not depend on the text before it.
    """
    lowered = [chr(EDGE) * (ORDER - 1) + t.lower().replace(chr(EDGE), " ") for t in texts]
    codes = np.frombuffer("".join(lowered).encode("utf-32-le", "surrogatepass"), np.uint32)
    owner = np.repeat(np.arange(len(texts), dtype=np.int32), [len(t) for t in lowered])
    letter = letters()[codes]
    after_letter = np.concatenate([[False], letter[:-1]])
    edge = codes == EDGE
    kept = letter | edge | after_letter
    return np.where(letter | edge, codes, np.uint32(32))[kept], owner[kept]


def ngram_keys(codes: np.ndarray) -> list[np.ndarray]:
    """For each order from 1, the hash of the n-gram that ends at each position."""
    first = (codes.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    keys = [first]
    for _ in range(ORDER - 1):
        before = np.concatenate([np.zeros(1, np.uint64), keys[-1][:-1]])
        keys.append((before ^ (before >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9) + first)
    return keys


@dataclass
class Level:
    """One order: sorted n-grams with log-probabilities, sorted contexts with log-weights, by language."""

    ngrams: np.ndarray
    log_p: np.ndarray
    contexts: np.ndarray
    log_weight: np.ndarray


def find(sorted_keys: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions in ``sorted_keys``, and which of ``keys`` are there."""
    at = np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)
    return at, sorted_keys[at] == keys


@dataclass
class Model:
    languages: list[str]
    levels: list[Level]
    floor: float  # log-probability of a character that no language has
    limits: np.ndarray | None = None  # highest accepted cross-entropy by ``length_class`` and language

    def log_probabilities(self, codes: np.ndarray) -> np.ndarray:
        """Per position and language; unseen n-grams fall back to shorter ones."""
        keys = ngram_keys(codes)
        out = np.zeros((len(codes), len(self.languages)), np.float32)
        left = np.arange(len(codes))
        for k in range(ORDER - 1, -1, -1):
            level = self.levels[k]
            at, seen = find(level.ngrams, keys[k][left])
            out[left[seen]] += level.log_p[at[seen]]
            left = left[~seen]
            if k and len(left):
                at, seen = find(level.contexts, keys[k - 1][left - 1])
                out[left[seen]] += level.log_weight[at[seen]]
        out[left] += self.floor
        return out

    def cross_entropy(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Nats per character of each text and language, and each text's number of characters."""
        codes, owner = characters(texts)
        total, size = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts), np.int64)
        for s in range(0, len(codes), WINDOW):
            lead = min(s, ORDER - 1)
            part, mine = codes[s - lead : s + WINDOW], owner[s : s + WINDOW]
            scored = part[lead:] != EDGE
            values = self.log_probabilities(part)[lead:][scored]
            size += np.bincount(mine[scored], minlength=len(texts))
            for i in range(len(self.languages)):
                total[:, i] -= np.bincount(mine[scored], values[:, i], len(texts))
        return total / np.maximum(size, 1)[:, None], size


    def measure(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """``cross_entropy`` of any number of texts, some at a time."""
        parts = [self.cross_entropy(texts[a:b]) for a, b in slices(texts, WINDOW)]
        return np.concatenate([np.zeros((0, len(self.languages))), *(p[0] for p in parts)]), np.concatenate([np.zeros(0, np.int64), *(p[1] for p in parts)])


def length_class(size: np.ndarray) -> np.ndarray:
    """Texts of up to twice as many characters are in one class."""
    return np.frexp(size)[1]


def _counts(codes: np.ndarray, alphabet: int) -> list[dict[str, np.ndarray]]:
    """Kneser-Ney estimates of one language: for each order its n-grams, contexts and weights.

    Below single characters stands the uniform distribution over an ``alphabet`` of all languages.
    """
    keys, real = ngram_keys(codes), np.flatnonzero(codes != EDGE)
    levels, lower = [], None
    at, count = real, None
    for k in range(ORDER - 1, -1, -1):  # below the top, count the distinct n-grams that end so
        gram, first, n = np.unique(keys[k][at], return_index=True, return_counts=True)
        levels.append({"gram": gram, "at": at[first], "count": n.astype(float)})
        at = at[first]
    levels.reverse()
    for k, level in enumerate(levels):
        n = level["count"]
        once, twice = (n == 1).sum(), (n == 2).sum()
        discount = once / (once + 2 * twice) if once and twice else 0.5
        level["before"] = keys[k - 1][level["at"] - 1] if k else np.zeros(len(n), np.uint64)
        contexts, where = np.unique(level["before"], return_inverse=True)
        total = np.bincount(where, n)
        weight = discount * np.bincount(where) / total
        level["suffix"] = keys[k - 1][level["at"]] if k else None
        if k:
            position, _ = find(lower["gram"], level["suffix"])
            shorter = lower["p"][position]
        else:
            shorter = 1 / alphabet
        level["p"] = (n - discount) / total[where] + weight[where] * shorter
        level["contexts"], level["weight"] = contexts, weight
        lower = level
    return levels


def fit_texts(texts: dict[str, list[str]]) -> Model:
    """A model from texts by language; every fifth text is held back from the counts, so that the rejection limit knows new texts."""
    languages = sorted(x for x, known in texts.items() if any(c.isalpha() for t in known for c in t))
    counted = {x: [t for i, t in enumerate(texts[x]) if i % 5 or len(texts[x]) < 5] for x in languages}
    codes = [characters(counted[x])[0] for x in languages]
    alphabet = len(np.unique(np.concatenate(codes))) if codes else 1
    each = [_counts(c, alphabet) for c in codes]
    levels: list[Level] = []
    for k in range(ORDER if each else 0):
        gram, first = np.unique(np.concatenate([e[k]["gram"] for e in each]), return_index=True)
        before = np.concatenate([e[k]["before"] for e in each])[first]
        contexts = np.unique(np.concatenate([e[k]["contexts"] for e in each]))
        log_p, log_weight = np.zeros((len(gram), len(each)), np.float32), np.zeros((len(contexts), len(each)), np.float32)
        if k:
            suffix, _ = find(levels[k - 1].ngrams, np.concatenate([e[k]["suffix"] for e in each])[first])
        for i, e in enumerate(e[k] for e in each):
            at, known = find(e["contexts"], contexts)
            log_weight[known, i] = np.log(e["weight"][at[known]])
            at, known = find(e["gram"], gram)
            log_p[known, i] = np.log(e["p"][at[known]])
            context, _ = find(contexts, before[~known])
            log_p[~known, i] = log_weight[context, i] + (levels[k - 1].log_p[suffix[~known], i] if k else -np.log(alphabet))
        levels.append(Level(gram, log_p, contexts, log_weight))
    return Model(languages, levels, -float(np.log(1e5)))


def rejection_limits(labelled: DataFrame, model: Model) -> np.ndarray:
    """The limit of each length class and language from all texts of ``labelled``, in one pass."""
    shared = labelled.sparkSession.sparkContext.broadcast(model)

    place = {x: i for i, x in enumerate(model.languages)}

    def own_entropy(batch: pa.RecordBatch) -> pa.RecordBatch:
        entropy, size = shared.value.measure(batch.column(0).to_pylist())
        own = np.array([place.get(x, -1) for x in batch.column(1).to_pylist()], np.int64)
        some = np.flatnonzero((size > 0) & (own >= 0))
        own = own[some]
        steps = np.ceil(entropy[some, own] * STEPS)
        return pa.record_batch([pa.array(length_class(size[some]), pa.int32()), pa.array(own, pa.int32()), pa.array(steps, pa.int32())], ["length", "language", "steps"])

    measured = map_batches(labelled.select("text", "lang"), own_entropy, "length int, language int, steps int", PART)
    counts: dict[tuple[int, int], list[tuple[int, int]]] = {}
    for r in measured.groupBy("length", "language", "steps").count().collect():
        counts.setdefault((r["length"], r["language"]), []).append((r["steps"], r["count"]))
    limits = np.zeros((64, len(place)))
    for at, found in counts.items():
        steps, n = np.array(sorted(found)).T
        limits[at] = MARGIN / STEPS * steps[np.searchsorted(np.cumsum(n), USUAL * n.sum())]
    for i in range(len(place)):
        longest = max((length for length, language in counts if language == i), default=0)
        limits[longest:, i] = limits[longest, i]
    # shorter texts vary more, so what longer ones reach is allowed to them too
    return np.maximum.accumulate(limits[::-1])[::-1]


def fit(labelled: DataFrame, docs_per_language: int = SAMPLE_DOCS) -> Model:
    """Fit on a bounded sample of ``labelled`` (``doc_id, text, lang``), the same for the same rows.

    The rejection limits come from all its rows.  Longer texts are learned from, by their beginnings,
    only where a language has too few shorter ones.

    Rows without language or text are left out.  Without any labelled row the model knows no
    language and answers ``und``.
    """
    usable = labelled.where("lang is not null and text is not null")
    order = Window.partitionBy("lang").orderBy("_long", F.xxhash64("doc_id"), "doc_id")
    chosen = usable.select("doc_id", "lang", (F.length("text") > SAMPLE_CHARS).alias("_long")).withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= docs_per_language)
    rows = usable.join(F.broadcast(chosen.select("doc_id").distinct()), "doc_id", "left_semi").select("lang", F.substring("text", 1, SAMPLE_CHARS).alias("text"), "doc_id").collect()
    texts: dict[str, list[str]] = {}
    for r in sorted(rows, key=lambda r: (r["lang"], r["doc_id"], r["text"])):
        texts.setdefault(r["lang"], []).append(r["text"])
    model = fit_texts(texts)
    if model.languages:
        model.limits = rejection_limits(labelled.where("lang is not null and text is not null"), model)
    return model


def _predictor(docs: DataFrame, model: Model):
    """A function from texts to the columns lang_pred, score and accepted."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(texts: list[str]) -> list[pa.Array]:
        known = shared.value
        best, share, good = [UNKNOWN] * len(texts), np.zeros(len(texts)), np.zeros(len(texts), bool)
        if known.languages:
            entropy, size = known.measure(texts)
            order, lowest = entropy.argmin(1), entropy.min(1)
            some = size > 0
            share[some] = 1 / np.exp(-10 * (entropy - lowest[:, None])).sum(1)[some]
            good = some if known.limits is None else some & (lowest <= known.limits[length_class(size), order])
            best = [known.languages[i] if s else UNKNOWN for i, s in zip(order, some)]
        return [pa.array(best, pa.string()), pa.array(share), pa.array(good)]

    return predict


RESULT = ["lang_pred", "score", "accepted"]


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """Per row of ``docs``: ``doc_id, lang_pred, score, accepted``, from the whole text alone.

    ``lang_pred`` is ``und`` (score 0) for null texts and texts without letters.  ``score`` is the
    language's share among all languages.  ``accepted`` is false for ``und`` and for texts that no
    model explains.  Repeated rows each give a row; other columns are ignored.
    """
    return identify_rows(docs.select("doc_id", "text"), model).drop("text")


def identify_rows(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with all its columns and ``lang_pred, score, accepted``, which replace columns of these names."""
    docs = docs.drop(*RESULT)
    predict, names, at = _predictor(docs, model), docs.columns, docs.columns.index("text")

    def add(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = [t or "" for t in batch.column(at).to_pylist()]
        return pa.record_batch([*batch.columns, *predict(texts)], [*names, *RESULT])

    added = [StructField(c, t()) for c, t in zip(RESULT, (StringType, DoubleType, BooleanType))]
    return map_batches(docs, add, StructType([*docs.schema.fields, *added]), PART)
