"""Toxic passages: maximum-scoring segments over token log-odds, with extreme-value significance.

``fit`` compares the words of labelled toxic and clean documents. Each term's rates are smoothed by a
Dirichlet prior in proportion to its overall rate; terms whose log-odds are significant get their
log-likelihood ratio as score, every other token a small negative one. Terms are words and the first
four to eight letters of longer words, so inflections that no labelled document has still count.

``score`` finds all maximal scoring segments of a text in linear time (Ruzzo and Tompa, 1999). As the
scores are log-likelihood ratios, a clean text of n tokens has K * n * exp(-S) segments that reach S by
chance (Karlin and Altschul, 1990). Several segments count together by their sum statistic (1993): each
gives its score less ln(K * n), so that scattered hits of a long text don't add up. A document's score is
the chance that none as good as its best segment, or as several together, would arise.

Null and empty texts, and texts without a toxic term, score 0.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import collect_small
from .columns import computed
from .storage import written

WORD = re.compile(r"\w+")
STEMS = (8, 7, 6, 5, 4)


def terms(word: str) -> list[str]:
    """The word, then its stems from long to short; stems are marked by a trailing hyphen."""
    return [word, *(word[:n] + "-" for n in STEMS if len(word) > n)]


def fit(docs: DataFrame, labels: DataFrame, sample: int = 12_000, z: float = 2.0, prior: float | None = None,
        least: float = 3.0) -> dict[str, float]:
    """Log-likelihood ratios of toxic terms; ``""`` has that of all other tokens, ``"K"`` the constant K.

    ``labels`` has (doc_id, toxic). At most ``sample`` labelled documents are used, chosen by a hash
    of their ``doc_id``; one labelled both ways counts as toxic. Two thirds give the terms: those with a
    significant ratio of ``least`` or more. The Dirichlet prior weighs ``prior`` documents, by default as many
    as are toxic, so that few labels still show the most telling terms.
    The others, which those terms haven't seen, set K so that a score of 0.7 parts the labels best.
    """
    draw = F.xxhash64("doc_id")
    chosen = (labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id", draw.alias("draw"))
              .agg(F.max("toxic").alias("toxic")).orderBy("draw", "doc_id").limit(sample))
    known = written(docs.where("text IS NOT NULL").select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), "labelled")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for label, texts in batch.groupby("toxic")["text"]:
                found = Counter()
                for text in set(texts):
                    # A term counts once in a document, so that one long text can't decide.
                    found.update({t for w in set(WORD.findall(text.lower())) for t in terms(w)})
                    found[""] += 1
                yield pd.DataFrame({"term": found.keys(), "toxic": int(label), "n": found.values()})

    counts = (known.where("pmod(draw, 3) > 0").mapInPandas(count, "term string, toxic int, n long").groupBy("term")
              .agg(F.sum(F.col("n") * F.col("toxic")).alias("bad"), F.sum(F.col("n") * (1 - F.col("toxic"))).alias("good")))
    counts = written(counts.where("bad > 0"), "terms")
    total = counts.where("term = ''").first()
    if total is None or not total["good"]:
        return {"": 0.0, "K": 1.0}
    bad, good = total["bad"], total["good"]
    prior = float(bad) if prior is None else prior
    alpha = prior * (F.col("bad") + F.col("good")) / (bad + good)
    odds = (F.log((F.col("bad") + alpha) / (bad + prior - F.col("bad") - alpha + 1))
            - F.log((F.col("good") + alpha) / (good + prior - F.col("good") - alpha + 1)))
    error = F.sqrt(1 / (F.col("bad") + alpha) + 1 / (F.col("good") + alpha))
    ratio = F.log((F.col("bad") + 0.5) / (bad + 1)) - F.log((F.col("good") + 0.5) / (good + 1))
    marked = counts.where("term != ''").where((odds / error > z) & (ratio >= least))
    ratios = {r["term"]: r["ratio"] for r in collect_small(marked.select("term", ratio.alias("ratio")), 200_000)} | {"": -0.02}

    def weigh(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [toxic_segments(t, ratios, {}) for t in batch["text"]]
            yield pd.DataFrame({"toxic": batch["toxic"], "excess": [
                math.log(n) - largest_size([s for _, _, s in own], -math.log(0.7)) if own else math.inf for n, own in found]})

    rest = collect_small(known.where("pmod(draw, 3) = 0").mapInPandas(weigh, "toxic int, excess double"), sample)
    right, best, cut = 0, 0, -math.inf
    rest = sorted((r["excess"], r["toxic"]) for r in rest if r["excess"] < math.inf)
    for (excess, toxic), (later, _) in zip(rest, [*rest[1:], (rest[-1][0] + 2, 0)] if rest else []):
        right += 1 if toxic else -1
        if right > best and later > excess:
            best, cut = right, min((excess + later) / 2, excess + 1)
    return ratios | {"K": math.exp(-cut) if best else 1.0}


def segments(hits: list[tuple[int, float]], background: float) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (first token, last token, score).

    ``hits`` are the tokens with a positive score, in order; all others score ``background``.
    """
    found: list[list] = []  # first, last, sum before, sum after
    total, before = 0.0, -1
    for at, score in hits:
        total += background * (at - before - 1)
        new = [at, at, total, total + score]
        total, before = total + score, at
        while True:
            j = len(found) - 1
            while j >= 0 and found[j][2] >= new[2]:
                j -= 1
            if j < 0 or found[j][3] >= new[3]:
                break
            new = [found[j][0], new[1], found[j][2], new[3]]
            del found[j:]
        found.append(new)
    return [(first, last, right - left) for first, last, left, right in found]


def expected_by_chance(scores: list[float], log_size: float) -> float:
    """How many sets of segments as good as the best of these a clean text has; its size is K times its tokens.

    The r best segments have the sum x of their scores, each less ``log_size``. By chance r segments reach x with
    a probability of at most exp(-x) * (1 + x + ... + x^(r-1) / (r-1)!) / r!. As every r is tried, each has a
    share of 2^-r in the error.
    """
    least, x = math.inf, 0.0
    for r, s in enumerate(sorted(scores, reverse=True), 1):
        x += s - log_size
        if x <= 0 and r > 1:
            break  # the segments to come are weaker still
        powers = x if r > 1 else 0.0  # the logarithm of the sum in brackets, bounded by two closed forms
        if r > 1 and x > r - 1:
            powers = min(x, (r - 1) * math.log(x) - math.lgamma(r) - math.log1p(-(r - 1) / x))
        least = min(least, powers - x - math.lgamma(r + 1) + r * math.log(2))
    return math.exp(least) if least < 700 else math.inf


def largest_size(scores: list[float], expected: float) -> float:
    """The logarithm of the largest size for which ``expected_by_chance`` is at most ``expected``."""
    low, high = -50.0, max(scores) + 50.0
    for _ in range(40):
        middle = (low + high) / 2
        if expected_by_chance(scores, middle) <= expected:
            low = middle
        else:
            high = middle
    return low


def toxic_segments(text: str | None, ratios: dict[str, float], known: dict[str, float]) -> tuple[int, list]:
    """The number of tokens, and the maximal segments of a text. ``known`` keeps the scores of words."""
    hits, n = [], 0
    for n, word in enumerate(WORD.findall((text or "").lower()), 1):
        score = known.get(word)
        if score is None:
            score = known[word] = next((ratios[t] for t in terms(word) if t in ratios), 0.0)
        if score:
            hits.append((n - 1, score))
    return n, segments(hits, ratios[""])


def score(docs: DataFrame, ratios: dict[str, float]) -> DataFrame:
    """(doc_id, score, segments): segments has (first, last, score, expected) for each toxic passage."""
    k = ratios["K"]

    def run(texts: list) -> list[tuple]:
        known: dict[str, float] = {}
        rows = []
        for text in texts:
            n, found = toxic_segments(text, ratios, known)
            expected = expected_by_chance([s for _, _, s in found], math.log(k * n)) if found else math.inf
            rows.append((math.exp(-expected), [{"first": first, "last": last, "score": s, "expected": k * n * math.exp(-s)}
                                               for first, last, s in found]))
        return rows

    return computed(docs.select("doc_id", "text"), "text", "score double, "
                    "segments array<struct<first: int, last: int, score: double, expected: double>>", run)
