"""Which web pages to keep, by rules on their address and by the reputation of their host.

A rule decides the pages below its host and path. For all other pages the share of bad pages on a host
is estimated from labelled pages. Few hosts have many of those, so each share is shrunk: a host's
beta prior is centred on its registered domain, the domain's on its suffix, and the suffix's on all
suffixes (empirical Bayes). How strongly a level holds its members together is estimated from how much
they differ, and a level of which little is known holds them weakly. A host is blocked when its bad share lies above ``cutoff`` with probability ``sure``.

Labelled pages are counted by host before anything is joined, and the counts are written first, so Spark can
split the pages of a host that holds a third of all rows.

Defined results: an address that is null or has no ``://`` has an empty host and path. Hosts without
labelled pages take over what is known of their domain; without any labelled page nothing is blocked.
Repeated rows count as often as they occur.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .storage import written

#: Suffixes of two labels below which anybody can register a domain; any other suffix is one label.
SUFFIXES = ("co.uk", "org.uk", "ac.uk", "com.au", "co.nz", "co.jp", "com.br", "co.in", "co.za")


def addressed(pages: DataFrame) -> DataFrame:
    """``pages`` with ``host`` (A-Z lower-cased) and ``path`` of their ``url``."""
    def part(pattern: str) -> Column:
        return F.coalesce(F.regexp_extract("url", pattern, 1), F.lit(""))

    return (pages.withColumn("host", F.translate(part("://([^/?#]*)"), string.ascii_uppercase, string.ascii_lowercase))
            .withColumn("path", part("://[^/?#]*([^?#]*)")))


def ruled(pages: DataFrame, rules: Sequence[tuple[str, str]]) -> DataFrame:
    """``pages`` with the ``rule`` that fits best and its ``ruling``, null where none does.

    ``rules`` are (ruling, host and path such as ``example.com/en/``). A rule fits its host and all
    subdomains if the path starts with the rule's; of several the longest wins.
    """
    rule, ruling = F.lit(None).cast("string"), F.lit(None).cast("string")
    for verdict, where in sorted(rules, key=lambda r: len(r[1])):
        host, slash, path = where.partition("/")
        fits = (F.endswith(F.concat(F.lit("."), "host"), F.lit("." + host)) & F.startswith("path", F.lit(slash + path)))
        rule, ruling = F.when(fits, where).otherwise(rule), F.when(fits, verdict).otherwise(ruling)
    return pages.withColumn("rule", rule).withColumn("ruling", ruling)


def beta_above(a: np.ndarray, b: np.ndarray, x: float) -> np.ndarray:
    """The probability that a Beta(a, b) variable exceeds ``x``, by Lentz's continued fraction."""
    # The fraction converges quickly below the mean; above it, the mirrored one does.
    mirrored = x > (a + 1) / (a + b + 2)
    p, q, at = np.where(mirrored, b, a), np.where(mirrored, a, b), np.where(mirrored, 1 - x, x)
    tiny = 1e-300
    c, d = np.ones_like(at), 1 - (p + q) * at / (p + 1)
    d = 1 / np.where(np.abs(d) < tiny, tiny, d)
    total = d.copy()
    for m in range(1, 1000):
        for step in (m * (q - m) * at / ((p + 2 * m - 1) * (p + 2 * m)),
                     -(p + m) * (p + q + m) * at / ((p + 2 * m) * (p + 2 * m + 1))):
            c, d = 1 + step / c, 1 + step * d
            c, d = np.where(np.abs(c) < tiny, tiny, c), 1 / np.where(np.abs(d) < tiny, tiny, d)
            total = total * c * d
        if np.all(np.abs(c * d - 1) < 1e-12):
            break
    below = np.exp(p * np.log(at) + q * np.log1p(-at) + _log_gamma(p + q) - _log_gamma(p) - _log_gamma(q)) * total / p
    return np.clip(np.where(mirrored, below, 1 - below), 0, 1)


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series, after raising small arguments by 8."""
    raised = x + 8
    series = 1 / (12 * raised) - 1 / (360 * raised**3) + 1 / (1260 * raised**5)
    return ((raised - 0.5) * np.log(raised) - raised + np.log(2 * np.pi) / 2 + series
            - sum(np.log(x + i) for i in range(8)))


def _shrunk(level: DataFrame, name: str) -> DataFrame:
    """``level`` (n, bad, centre, firm) with the ``weight`` of each prior, in pages, and the shrunk ``share``.

    How alike the members of one parent are follows from the moments of the beta-binomial:
    n (bad/n - centre)^2 has the mean centre (1 - centre) (1 + (n - 1) r) for the correlation r. The
    centre is known from ``firm`` pages only, and its variance is added to that of the members.
    """
    spread = F.col("centre") * (1 - F.col("centre"))
    apart = F.col("n") * F.pow(F.col("bad") / F.col("n") - F.col("centre"), 2) - spread
    level = written(level, name)
    sums = level.where("n > 0").agg(F.sum(apart), F.sum(spread * (F.col("n") - 1)), F.count(F.lit(1))).first()
    alike = min(max(sums[0] / sums[1], 0.001), 0.9) if sums[1] and sums[2] > 1 else 0.5  # one member can't show it
    weight = 1 / (alike + (1 - alike) / (F.col("firm") + 1)) - 1
    return (level.withColumn("weight", weight)
            .withColumn("share", (F.col("weight") * F.col("centre") + F.col("bad")) / (F.col("weight") + F.col("n"))))


def reputations(hosts: DataFrame, cutoff: float = 0.5, sure: float = 0.95,
                suffixes: Sequence[str] = SUFFIXES) -> DataFrame:
    """(host, share, above, blocked) for every row of ``hosts`` (host, n, bad).

    ``n`` counts a host's labelled pages and ``bad`` those of them that are bad. ``share`` is the
    shrunk share, and ``above`` the probability that the true one is above ``cutoff``.
    """
    labels = F.split("host", r"\.")
    two = F.array_join(F.slice(labels, -2, 2), ".")
    width = F.when(F.size(labels) < 2, 1).when(two.isin(*suffixes), 2).otherwise(1)
    last = F.array_join(F.slice(labels, -width, width), ".")
    more = F.least(width + 1, F.size(labels))
    named = written(hosts.withColumn("suffix", last).withColumn("domain", F.array_join(F.slice(labels, -more, more), ".")),
                    "hosts")
    counts = [F.sum("n").alias("n"), F.sum("bad").alias("bad")]
    domains = written(named.groupBy("suffix", "domain").agg(*counts), "domains")
    every = domains.groupBy("suffix").agg(*counts)
    shares = every.agg(F.count_if(F.col("n") > 0), F.sum(F.try_divide("bad", "n"))).first()
    # Suffixes count once each, however many pages they have, beside a bad and a good one.
    firm = shares[0] + 2.0
    overall = {"centre": F.lit(((shares[1] or 0) + 1) / firm), "firm": F.lit(firm)}
    parent = [F.col("share").alias("centre"), (F.col("weight") + F.col("n")).alias("firm")]
    found = _shrunk(every.withColumns(overall), "suffix-shares")
    found = _shrunk(domains.join(written(found.select("suffix", *parent), "suffix-centres"), "suffix"), "domain-shares")
    found = _shrunk(named.join(written(found.select("suffix", "domain", *parent), "domain-centres"), ["suffix", "domain"]),
                    "host-shares")

    @F.pandas_udf("double")
    def above(bad: pd.Series, good: pd.Series) -> pd.Series:
        return pd.Series(beta_above(bad.to_numpy(), good.to_numpy(), cutoff))

    before = F.col("weight")
    return (found.withColumn("above", above(before * F.col("centre") + F.col("bad"),
                                            before * (1 - F.col("centre")) + F.col("n") - F.col("bad")))
            .select("host", "share", "above", (F.col("above") >= sure).alias("blocked")))


def judged(pages: DataFrame, rules: Sequence[tuple[str, str]], **settings) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``verdict`` (allow or block) and the host's bad ``share``.

    The pages that a rule decides are the labelled ones from which the others' hosts are judged.
    ``settings`` are those of ``reputations``.
    """
    pages = ruled(addressed(pages), rules)
    hosts = pages.groupBy("host").agg(F.count("ruling").alias("n"), F.count_if(F.col("ruling") == "block").alias("bad"))
    known = written(reputations(hosts, **settings), "reputations").withColumnsRenamed(
        {"host": "__host", "share": "__share", "blocked": "__blocked"})
    verdict = F.coalesce("ruling", F.when(F.col("__blocked"), "block").otherwise("allow"))
    return (pages.join(known, F.col("host") == F.col("__host"), "left").withColumn("verdict", verdict)
            .withColumn("share", F.col("__share")).drop("ruling", "above", "__host", "__share", "__blocked"))
