"""Quality rules whose cutoffs come with a guarantee against rejecting good documents.

Each rule rejects a document whose value is above a cutoff. Cutoffs are chosen on labelled documents, for
each stratum on its own. A cutoff is allowed when an exact binomial test shows that it rejects at most
``risk`` of the good documents. A rule's cutoffs are tested from the loosest to the strictest, up to the first
that fails; so only the number of rules and strata divides the level ``error``, not that of cutoffs. Of the
allowed cutoffs the one that rejects the most bad and the fewest good labelled documents is taken; where
none helps, the rule is off. So a stratum with few labels keeps its documents.

Null and empty texts have no words and fail the base rules. Documents without a stratum form their own.
"""

from __future__ import annotations

import math
import re
from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import collect_small
from .columns import computed

SYMBOLS = "#*$%&|<>"
SPACE = " \t\n\x0b\x0c\r"
#: Each rule's value, 0 for a document without words.
RULES = {"symbols_per_word": "n_symbols / n_words", "repeated_words": "n_repeat_words / n_words",
         "repeated_lines": "n_dup_lines / n_lines", "capitals": "n_capitals / word_chars",
         "marks_per_word": "n_marks / n_words", "word_length": "word_chars / n_words / 50"}
CUTOFFS = [0.02, 0.05, 0.1, 0.15, 0.2, 0.3, 0.4, 0.5, 0.75, 1.0, 2.0]
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_marks"]
_capitals = re.compile(r"[A-ZÀ-ÖØ-Þ]{2,}")
_marks = re.compile(r"[!?;:#*$%&|<>=_~^]")


def repeated_words(words: list, window: int = 5) -> int:
    """The words within windows that occur twice or more."""
    windows = list(zip(*(words[i:] for i in range(window))))
    if len(set(windows)) == len(windows):
        return 0
    times, covered, past = Counter(windows), 0, 0
    for at, found in enumerate(windows):
        if times[found] > 1:
            covered += at + window - max(at, past)
            past = at + window
    return covered


def counts(text: str | None) -> tuple[int, ...]:
    """The values of ``COUNTS`` for one text."""
    text = text or ""
    words = text.encode().split()
    lines = [line for line in text.split("\n") if line.strip(SPACE)]
    return (len(words), len(text) - sum(map(text.count, SPACE)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words), len(lines),
            sum(map(len, _capitals.findall(text))), len(_marks.findall(text)))


def measured(docs: DataFrame, stratum: str) -> DataFrame:
    """(doc_id, stratum), the counts, the rules' values and ``base_failed`` for every row."""
    rows = docs.select("doc_id", F.coalesce(F.col(stratum).cast("string"), F.lit("")).alias("stratum"), "text")
    found = computed(rows, "text", ", ".join(f"{c} long" for c in COUNTS), lambda texts: [counts(t) for t in texts])
    values = {name: F.when(F.col("n_words") > 0, F.expr(rule)).otherwise(0.0) for name, rule in RULES.items()}
    return found.withColumns(values).withColumn(
        "base_failed", (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words")))


def binomial_tail(k: int, n: int, p: float) -> float:
    """The chance of at most k successes in n trials, exactly."""
    def log_term(i: int) -> float:
        return (math.lgamma(n + 1) - math.lgamma(i + 1) - math.lgamma(n - i + 1)
                + i * math.log(p) + (n - i) * math.log1p(-p))
    return min(1.0, math.fsum(math.exp(log_term(i)) for i in range(k + 1)))


def choose_cutoffs(measures: DataFrame, labels: DataFrame, risk: float = 0.05, error: float = 0.05) -> dict:
    """{stratum: {rule: cutoff}} from ``labels`` (doc_id, quality), counted over all labelled documents.

    ``risk`` holds for all rules together; each gets an equal part.
    """
    known = measures.where("NOT base_failed").join(
        labels.where("quality IS NOT NULL").select("doc_id", "quality").dropDuplicates(["doc_id"]), "doc_id")
    above = [F.count_if((F.col(rule) > cut) & (F.col("quality") == label)).alias(f"{rule} {i} {label}")
             for rule in RULES for i, cut in enumerate(CUTOFFS) for label in (0, 1)]
    strata = collect_small(known.groupBy("stratum").agg(F.count_if(F.col("quality") == 1).alias("good"), *above), 100_000)
    level = error / max(len(strata) * len(RULES), 1)
    chosen: dict = {}
    for row in strata:
        for rule in RULES:
            gains = []
            for i, cut in reversed(list(enumerate(CUTOFFS))):
                if binomial_tail(row[f"{rule} {i} 1"], row["good"], risk / len(RULES)) > level:
                    break
                gains.append((row[f"{rule} {i} 0"] - row[f"{rule} {i} 1"], cut))
            gain, cut = max(gains, default=(0, 0.0))
            if gain > 0:
                chosen.setdefault(row["stratum"], {})[rule] = cut
    return chosen


def judged(measures: DataFrame, cutoffs: dict) -> DataFrame:
    """``measures`` with ``kept``: false where a base rule or a chosen cutoff rejects the document."""
    rejected = F.col("base_failed")
    for rule in RULES:
        own = [F.lit(x) for stratum, rules in cutoffs.items() if rule in rules for x in (stratum, rules[rule])]
        if own:
            rejected |= F.coalesce(F.col(rule) > F.create_map(*own)[F.col("stratum")], F.lit(False))
    return measures.withColumn("kept", ~rejected)
