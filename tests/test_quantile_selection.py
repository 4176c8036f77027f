"""Exact quantiles against NumPy: ties, tiny groups, special values and inputs that need several rounds."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from riskloom.functions import quantiles
from riskloom.operators.metrics import precision_at_k

PROBS = [0.0, 0.1, 0.25, 0.5, 0.95, 1.0]


@pytest.mark.parametrize("few", [200_000, 40])
def test_quantiles_equal_numpy(spark, monkeypatch, few):
    monkeypatch.setattr(quantiles, "FEW_VALUES", few)
    monkeypatch.setattr(quantiles, "SKETCH_ACCURACY", 20 if few == 40 else 10_000)
    draw = random.Random(3)
    groups = {
        "spread": [draw.gauss(0, 1e6) for _ in range(3000)],
        "tied": [float(draw.choice([0, 0, 0, 1, 2])) for _ in range(2000)],
        "one": [7.5],
        "two": [-1.0, 4.0],
        None: [draw.random() for _ in range(500)],
        "endless": [-math.inf, 1.0, 2.0, 3.0, math.inf],
        "zeros": [0.0, -0.0, 0.0],
    }
    rows = [(g, v) for g, values in groups.items() for v in values]
    rows += [("spread", None), ("tied", math.nan), ("nothing", None), ("nothing", math.nan)]
    draw.shuffle(rows)
    df = spark.createDataFrame(rows, "g string, x double")
    got = {(r["g"], r["prob"]): r for r in quantiles.exact_quantiles(df, "x", PROBS, ["g"]).collect()}
    assert {g for g, _ in got} == set(groups)
    for g, values in groups.items():
        for p in PROBS:
            expected = sorted(values)[round((len(values) - 1) * p)] if g == "endless" and p in (0, 0.25, 0.5, 1) else np.quantile(values, p)
            assert got[g, p]["n"] == len(values)
            if g != "endless" or p in (0, 0.25, 0.5, 1):
                assert got[g, p]["quantile"] == pytest.approx(expected, rel=1e-14), (g, p)


def test_quantiles_without_groups_or_rows(spark):
    df = spark.range(1, 1002).selectExpr("id * 1.5D AS x")
    assert [r["quantile"] for r in quantiles.exact_quantiles(df, "x", [0.5]).collect()] == [751.5]
    assert quantiles.exact_quantiles(df.where("x < 0"), "x", [0.5]).collect() == []


def test_top_k_of_models_with_ties_and_few_rows(spark):
    rows = [("a", 0.9, "e2", 1), ("a", 0.9, "e1", 0), ("a", 0.1, "e3", 1), ("b", 0.5, "e1", 0)]
    df = spark.createDataFrame(rows, "model_name string, score double, entity_id string, label int")
    got = {(r["model_name"], r["k"]): (r["hits"], r["precision"], r["recall"]) for r in precision_at_k(df, ["a", "b", "c"], [1, 2, 5]).collect()}
    assert got["a", 1] == (0, 0.0, 0.0) and got["a", 2] == (1, 0.5, 0.5) and got["a", 5] == (2, 2 / 3, 1.0)
    assert got["b", 5] == (0, 0.0, 0.0) and got["c", 1] == (0, None, 0.0)
