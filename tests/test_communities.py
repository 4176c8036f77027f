"""Communities of accounts: against every possible division of small groups, and the laws of a settled division."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import combinations

import pytest

from riskloom.operators.communities import communities
from riskloom.plans import graph_reports

SHARE = 0.3


def quality(links: set, parts: list[list]) -> float:
    pairs = [frozenset(p) for part in parts for p in combinations(part, 2)]
    return sum(p in links for p in pairs) - SHARE * len(pairs)


def best_quality(accounts: list, links: set) -> float:
    """The best over all divisions, found by adding one account after the other to a part or on its own."""
    best = 0.0

    def place(i: int, parts: list[list], total: float) -> None:
        nonlocal best
        if i == len(accounts):
            best = max(best, total)
            return
        for part in [*parts, []]:
            gain = sum(frozenset((accounts[i], o)) in links for o in part) - SHARE * len(part)
            part.append(accounts[i])
            place(i + 1, parts if len(part) > 1 else [*parts, part], total + gain)
            part.pop()

    place(0, [], 0.0)
    return best


def connected(part: list, links: set) -> bool:
    seen, todo = {part[0]}, [part[0]]
    while todo:
        at = todo.pop()
        new = {o for o in part if o not in seen and frozenset((at, o)) in links}
        seen |= new
        todo += new
    return len(seen) == len(part)


@pytest.fixture(scope="module")
def divided(spark):
    """Made-up groups of up to eight accounts, larger ones, and two full sets of eight joined by one link."""
    draw = random.Random(4)
    groups = {}
    for g in range(42):
        names = [f"{g:02d}-{i:02d}" for i in range(draw.randint(2, 8) if g < 40 else 20)]
        density = draw.choice([0.3, 0.5, 0.7]) if g < 40 else 0.2
        groups[g] = names, {frozenset(p) for p in combinations(names, 2) if draw.random() < density}
    names = [f"z{i:02d}" for i in range(16)]
    groups["rings"] = names, {frozenset(p) for half in (names[:8], names[8:]) for p in combinations(half, 2)} | {frozenset(("z07", "z08"))}
    table = spark.createDataFrame([tuple(sorted(p)) for _, links in groups.values() for p in links], "src string, dst string")
    found = {r["account_id"]: r["community_id"] for r in communities(table, SHARE).collect()}
    parts = {}
    for g, (names, links) in groups.items():
        own = defaultdict(list)
        for n in names:
            own[found.get(n, n)].append(n)
        assert all(min(part) == name for name, part in own.items())
        parts[g] = list(own.values())
    return groups, parts


def test_no_step_raises_the_quality(divided):
    groups, parts = divided
    for g, (names, links) in groups.items():
        assert all(connected(p, links) for p in parts[g])

        def between(one: list, other: list) -> float:
            return sum(frozenset((a, b)) in links for a in one for b in other) - SHARE * len(one) * len(other)

        for one, other in combinations(parts[g], 2):
            assert between(one, other) <= 1e-9
        for part in parts[g]:
            for account in part:
                stay = between([account], [o for o in part if o != account])
                assert stay >= -1e-9 and all(between([account], other) <= stay + 1e-9 for other in parts[g] if other is not part)


def test_quality_is_close_to_the_best_division(divided):
    groups, parts = divided
    shares = []
    for g in range(40):
        names, links = groups[g]
        best = best_quality(names, links)
        assert quality(links, parts[g]) >= 0.8 * best - 1e-9
        shares.append(quality(links, parts[g]) / best if best else 1.0)
    assert sum(shares) / len(shares) > 0.95


def test_joined_rings_come_apart(divided):
    assert sorted(map(len, divided[1]["rings"])) == [8, 8]


def test_every_account_has_a_community(spark, small_dir, scratch_dir):
    rows = graph_reports.account_community_job(spark, small_dir, out_dir=scratch_dir).toPandas()
    assert rows["account_id"].is_unique and len(rows) == graph_reports.tables.account_identities(spark, small_dir).count()
    assert (rows.groupby("community_id")["group_id"].nunique() == 1).all()
    assert (rows.groupby("community_id")["account_id"].transform("size") == rows["community_size"]).all()
    table = spark.read.parquet(f"{scratch_dir}/communities").toPandas()
    assert table["community_size"].sum() == len(rows) and set(table.columns) >= {"n_fraud", "fraud_rate"}
