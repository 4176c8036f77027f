"""Declining payments by expected loss: against a plain least-squares monotone fit."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest

from riskloom.operators.decisions import payment_decisions
from riskloom.plans import fraud_jobs


def monotone_fit(scores: list[float], labels: list[int]) -> tuple[list[float], list[float]]:
    """Known scores and their fitted values: the largest of the smallest means of stretches around each."""
    levels = sorted(set(scores))
    sums = [[sum(l for s, l in zip(scores, labels) if s == v), scores.count(v)] for v in levels]

    def mean(a, b):
        return sum(s for s, _ in sums[a:b + 1]) / sum(n for _, n in sums[a:b + 1])

    k = len(levels)
    return levels, [max(min(mean(a, b) for b in range(i, k)) for a in range(i + 1)) for i in range(k)]


def test_decisions_equal_a_plain_fit(spark):
    draw, end = random.Random(5), dt.datetime(2025, 3, 31)
    rows = []
    for i in range(200):
        score = round(draw.random(), 2)
        rows.append((score, end - dt.timedelta(hours=draw.choice([0, 100, 167, 168, 300])), draw.uniform(1, 40), int(draw.random() < score / 2)))
    rows.append((0.5, end, 10.0, 0))
    got = {(r["probability"], r["decision"]): tuple(r)[2:] for r in payment_decisions(
        spark.createDataFrame(rows, "score double, timestamp timestamp_ntz, amount double, is_fraud int")).collect()}
    cut = end - dt.timedelta(hours=168)
    levels, fitted = monotone_fit(*zip(*[(s, f) for s, t, _, f in rows if t <= cut]))
    for kind in ("raw", "calibrated"):
        for decision in ("approve", "decline"):
            own = []
            for s, t, amount, fraud in rows:
                loss = round((s if kind == "raw" else float(np.interp(s, levels, fitted))) * amount, 6)
                if t > cut and (loss < 5) == (decision == "approve"):
                    own.append((1, fraud, amount, amount * fraud, loss))
            assert got[kind, decision] == pytest.approx([sum(c) for c in zip(*own)] or [0] * 5), (kind, decision)


def test_one_payment_and_none(spark):
    df = spark.createDataFrame([(0.9, dt.datetime(2025, 1, 1), 100.0, 1)], "score double, timestamp timestamp_ntz, amount double, is_fraud int")
    assert [r["n"] for r in payment_decisions(df).collect()] == [0, 1, 0, 1]
    assert [r["n"] for r in payment_decisions(df.where("false")).collect()] == [0, 0, 0, 0]


def test_totals_agree_for_both_probabilities(spark, small_dir):
    rows = fraud_jobs.payment_decision_job(spark, small_dir).toPandas().groupby("probability")[["n", "n_fraud", "amount", "fraud_amount"]].sum()
    assert rows.loc["raw"].tolist() == pytest.approx(rows.loc["calibrated"].tolist()) and rows.loc["raw", "n"] > 0
