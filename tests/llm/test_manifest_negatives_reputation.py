"""Dataset manifests, hard negatives and host reputation on small tables, against plain computations."""

from __future__ import annotations

import hashlib
from collections import Counter
from math import comb, inf, nan

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.llm import manifest, negatives, reputation


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(digests: list[str]) -> tuple[str, list[list[tuple[bool, str]]]]:
    """The root, and each leaf's siblings with whether they are on the left."""
    ways, at, level = [[] for _ in digests], list(range(len(digests))), list(digests)
    while len(level) > 1:
        for i, way in enumerate(ways):
            other = at[i] ^ 1
            way.append((other < at[i], level[other] if other < len(level) else ""))
            at[i] //= 2
        level = [sha(*level[i:i + 2]) for i in range(0, len(level), 2)]
    return level[0], ways


@pytest.mark.parametrize("block", [2, 4, 4096])
def test_manifest_matches_a_tree_built_level_by_level(spark, block):
    rows = [("b", i, sha(str(i)), sha(str(i), "x" if i % 5 == 0 else "")) for i in range(37)]
    rows += [(None, 1, "aa", "aa"), ("é", None, "cc", "cc"), ("é", 7, "bb", "bb"), ("é", 7, "bb", "bb"), ("", 2, "dd", "no")]
    table = spark.createDataFrame(rows, "part string, id long, leaf string, received string").withColumn("at", F.lit("x"))
    got = Counter(tuple(r) for r in manifest.manifest(table, "part", "id", block).collect())
    parts = {}
    for row in sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, r[2])):
        parts.setdefault(row[0], []).append(row)
    names = sorted(parts, key=lambda p: (p is not None, (p or "").encode()))
    trees = {p: tree([r[2] for r in parts[p]]) for p in names}
    root, onward = tree([trees[p][0] for p in names])
    want = Counter()
    for part, upper in zip(names, onward):
        for (_, key, leaf, received), way in zip(parts[part], trees[part][1]):
            top = received
            for left, sibling in way + upper:
                top = sha(sibling, top) if left else sha(top, sibling)
            want[key, leaf, trees[part][0], root, sha(*[s for _, s in way + upper]), top, top == root] += 1
    assert got == want


def test_manifest_of_an_empty_table_and_of_one_row(spark):
    table = spark.createDataFrame([("a", 1, "ff", "ff")], "part string, id long, leaf string, received string")
    assert manifest.manifest(table.where("id > 1"), "part", "id").count() == 0
    assert tuple(manifest.manifest(table, "part", "id").first()) == (1, "ff", "ff", "ff", sha(), "ff", True)


def test_row_digests_tell_null_from_text(spark):
    row = spark.createDataFrame([(1, None, "é:")], "a long, b string, c string")
    assert row.select(manifest.row_digest(F.col("a"), F.col("b"), F.col("c"))).first()[0] == sha("1:1", "-", "3:é:")


def plain_negatives(rows: list[tuple]) -> list[tuple]:
    ids, labels = [r[0] for r in rows], [r[1] for r in rows]
    found = []
    for i, anchor in enumerate(ids):
        if anchor % 3:
            continue
        scores = [sum(int(x) * int(y) for x, y in zip(rows[i][2], r[2])) for r in rows]
        order = sorted((j for j in range(len(rows)) if j != i), key=lambda j: (-scores[j], ids[j]))
        for p in [j for j in order if labels[j] == labels[i]][:2]:
            fits = [j for j in order if labels[j] != labels[i] and 80 * scores[p] <= 100 * scores[j] <= 100 * scores[p]]
            found += [(anchor, ids[p], k + 1, ids[j], scores[p], scores[j]) for k, j in enumerate(fits[:3])]
    return sorted(found)


@pytest.mark.parametrize("size", [20, 2 ** 27])
def test_hard_negatives_match_scoring_all_pairs(spark, size):
    draw = np.random.default_rng(3)
    rows = [(i, int(draw.integers(3)), draw.integers(-size, size, 5).astype(float).tolist()) for i in range(150)]
    rows += [(200 + i, i % 3, [0.0] * 5) for i in range(6)] + [(300 + i, i % 3, rows[3][2]) for i in range(40)]
    odd = [(None, 1, [1.0]), (900, None, [1.0]), (903, 1, None), (906, 1, [nan]), (909, 1, [inf]), (912, 1, [1.0, None])]
    schema = "id long, label int, vector array<double>"
    got = negatives.hard_negatives(spark.createDataFrame(rows + odd + rows[:9], schema), F.col("id") % 3 == 0, 2, 3,
                                   block=60, anchor_block=30)
    assert sorted(tuple(r) for r in got.collect()) == plain_negatives(rows)
    assert negatives.hard_negatives(spark.createDataFrame(odd, schema), F.col("id") % 3 == 0).count() == 0


def test_score_bounds_hold_for_every_vector_of_a_window():
    draw = np.random.default_rng(5)
    vectors = draw.integers(-300, 300, (80, 4)).astype(float)
    norms = np.linalg.norm(vectors, axis=1)
    angles = np.arccos(np.clip(vectors @ np.eye(4)[:, :3] / norms[:, None], -1, 1))
    window = np.argsort(angles[:, 0])[:10]
    least, most = negatives.score_bounds(angles, norms, angles[window].min(axis=0), angles[window].max(axis=0),
                                         norms[window].min(), norms[window].max())
    scores = vectors @ vectors[window].T
    assert (least[:, None] <= scores).all() and (scores <= most[:, None]).all()
    assert (most < norms * norms[window].max()).any()


def test_beta_tail_matches_the_binomial():
    for a, b, x in [(1, 1, 0.5), (3, 5, 0.5), (50, 7, 0.5), (7, 50, 0.1), (200, 300, 0.45), (1, 400, 0.001)]:
        n = a + b - 1
        tail = sum(comb(n, k) * x**k * (1 - x) ** (n - k) for k in range(a))
        assert reputation.beta_above(np.array([float(a)]), np.array([float(b)]), x)[0] == pytest.approx(tail, abs=1e-8)


RULES = [("block", "bad.org/"), ("allow", "bad.org/ok"), ("allow", "good.org/"), ("block", "org/x/")]


def test_the_longest_fitting_rule_decides(spark):
    urls = {"http://BAD.org/a?q": ("bad.org", "/a", "bad.org/", "block"), "a://x.bad.org/okay#/": ("x.bad.org", "/okay", "bad.org/ok", "allow"),
            "a://notbad.org/x/": ("notbad.org", "/x/", "org/x/", "block"), "a://bad.org": ("bad.org", "", None, None),
            "none": ("", "", None, None), None: ("", "", None, None), "a://É.org/x/://b.c/": ("É.org", "/x/://b.c/", "org/x/", "block")}
    pages = spark.createDataFrame([(u,) for u in urls], "url string")
    found = reputation.ruled(reputation.addressed(pages), RULES).collect()
    assert {r["url"]: (r["host"], r["path"], r["rule"], r["ruling"]) for r in found} == urls


def test_reputation_is_shrunk_towards_the_domain(spark):
    rows = [(f"h{i}.spam.io", 40, 39) for i in range(5)] + [(f"h{i}.fine.io", 40, 1) for i in range(5)]
    rows += [("new.spam.io", 0, 0), ("new.fine.io", 0, 0), ("one.fine.io", 1, 1), ("a.co.uk", 0, 0), ("", 0, 0), ("localhost", 0, 0)]
    hosts = spark.createDataFrame(rows, "host string, n long, bad long")
    found = {r["host"]: r for r in reputation.reputations(hosts).collect()}
    assert len(found) == len(rows)
    assert {h for h, r in found.items() if r["blocked"]} == {h for h, _, _ in rows if h.endswith("spam.io")}
    assert found["new.fine.io"]["share"] < found["one.fine.io"]["share"] < 0.5 < found["new.spam.io"]["share"]
    assert not any(r["blocked"] for r in reputation.reputations(hosts.withColumns({"n": F.lit(0), "bad": F.lit(0)})).collect())


def test_pages_without_a_rule_follow_their_host(spark):
    urls = [f"a://s.bad.org/{i}" for i in range(60)] + ["a://s.bad.org", "a://new.net/", None, "a://s.bad.org"]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, share string")
    found = {r["page_id"]: r["verdict"] for r in reputation.judged(pages, RULES).collect()}
    assert len(found) == len(urls) and all(found[i] == "block" for i in [*range(61), 63])
    assert found[61] == found[62] == "allow"
    assert reputation.judged(pages.limit(0), RULES).count() == 0
