"""Scorecard bins whose default rate only rises or only falls, merged from quantile bins.

Of all ways to merge neighbouring bins, dynamic programming over (start, end) of the last merged bin finds the
one that keeps the most information value. It works on bin counts alone: a few rows for each feature, whatever the
number of loans.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import groupby

from pyspark.sql import DataFrame

from ..session import collect_small

TIE = 1e-12


def information(n_bad: int, n_good: int, bads: int, goods: int) -> tuple[float, float]:
    """The weight of evidence of a bin and its part of the information value; empty shares count as 1e-6."""
    good, bad = (n_good / max(goods, 1)) or 1e-6, (n_bad / max(bads, 1)) or 1e-6
    woe = math.log(good / bad)
    return woe, (good - bad) * woe


def _better(one: tuple, other: tuple | None) -> bool:
    """More information, else fewer bins, else the lower edge where they first differ. Each is (information, ends)."""
    if other is None or abs(one[0] - other[0]) > TIE:
        return other is None or one[0] > other[0]
    return (len(one[1]), one[1]) < (len(other[1]), other[1])


def merged_ends(counts: Sequence[tuple[int, int]]) -> tuple[int, ...]:
    """Where the best merged bins end, for the (n_bad, n_good) of each start bin in order.

    Every merged bin has both classes, and the default rate strictly rises or strictly falls. Where no such way
    exists, one bin holds all.
    """
    k = len(counts)
    bad, good = ([sum(c[i] for c in counts[:end]) for end in range(k + 1)] for i in (0, 1))
    found = None
    for sign in (1, -1):
        best: dict[tuple[int, int], tuple] = {}
        for end in range(1, k + 1):
            for start in range(end):
                own_bad, own_good = bad[end] - bad[start], good[end] - good[start]
                if not own_bad or not own_good:
                    continue
                value = information(own_bad, own_good, bad[k], good[k])[1]
                way = (value, (end,)) if start == 0 else None
                for before in range(start):
                    past = best.get((before, start))
                    # Rates in the order of odds, compared without rounding.
                    if past and sign * (own_bad * (good[start] - good[before]) - (bad[start] - bad[before]) * own_good) > 0:
                        option = (past[0] + value, (*past[1], end))
                        way = option if _better(option, way) else way
                if way:
                    best[start, end] = way
        for start in range(k):
            if (start, k) in best and _better(best[start, k], found):
                found = best[start, k]
    return found[1] if found else (k,)


def monotone_woe_bins(start_bins: DataFrame) -> DataFrame:
    """(feature, bin, lower, upper, n, n_bad, bad_rate, woe, iv_bin) from quantile bins with their class counts."""
    rows = collect_small(start_bins.select("feature", "bin", "lower", "upper", "n_bad", "n_good"), 100_000)
    merged = []
    for feature, own in groupby(sorted(rows, key=lambda r: (r["feature"], r["bin"])), key=lambda r: r["feature"]):
        own = list(own)
        bads, goods = sum(r["n_bad"] for r in own), sum(r["n_good"] for r in own)
        start, lower = 0, own[0]["lower"]
        for number, end in enumerate(merged_ends([(r["n_bad"], r["n_good"]) for r in own])):
            bad, good = (sum(r[c] for r in own[start:end]) for c in ("n_bad", "n_good"))
            merged.append((feature, number, lower, own[end - 1]["upper"], bad + good, bad, bad / (bad + good),
                           *information(bad, good, bads, goods)))
            start, lower = end, own[end - 1]["upper"]
    return start_bins.sparkSession.createDataFrame(
        merged, "feature string, bin int, lower double, upper double, n long, n_bad long, bad_rate double, woe double, iv_bin double")
