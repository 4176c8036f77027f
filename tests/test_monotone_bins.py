"""Monotone bins against every way to merge neighbouring start bins."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from riskloom.operators.monotone_bins import information, merged_ends
from riskloom.plans import loan_reports


def test_merged_bins_match_trying_every_way():
    draw = random.Random(6)
    for _ in range(300):
        counts = [(draw.choice([0, 1, 2, draw.randint(0, 9)]), draw.choice([0, 3, draw.randint(0, 30)]) or 1) for _ in range(draw.randint(1, 8))]
        bads, goods = (sum(c[i] for c in counts) for i in (0, 1))
        ways = []
        for size in range(len(counts)):
            for cuts in combinations(range(1, len(counts)), size):
                ends = (*cuts, len(counts))
                bins = [tuple(sum(c[i] for c in counts[a:b]) for i in (0, 1)) for a, b in zip((0, *cuts), ends)]
                rates = [b / (b + g) for b, g in bins]
                steps = [y - x for x, y in zip(rates, rates[1:])]
                if all(b and g for b, g in bins) and (all(s > 1e-12 for s in steps) or all(s < -1e-12 for s in steps)):
                    ways.append((-round(sum(information(b, g, bads, goods)[1] for b, g in bins), 11), len(ends), ends))
        assert merged_ends(counts) == (min(ways)[2] if ways else (len(counts),)), counts


def test_monotone_bins_of_the_loan_book(spark, small_dir):
    rows = loan_reports.monotone_woe_bins(spark, small_dir).toPandas()
    start = loan_reports.woe_numeric(spark, small_dir, 20).toPandas()
    for feature, own in rows.groupby("feature"):
        before = start[start["feature"] == feature]
        assert own["n"].sum() == before["n"].sum() and own["n_bad"].sum() == before["n_bad"].sum()
        assert set(own["upper"]) <= set(before["upper"]) and own["lower"].iloc[0] == before["lower"].min()
        assert own["bad_rate"].is_monotonic_increasing or own["bad_rate"].is_monotonic_decreasing
        assert own["iv_bin"].sum() <= before["iv_bin"].sum() + 1e-9
    assert rows["feature"].nunique() == start["feature"].nunique() == pytest.approx(11)
