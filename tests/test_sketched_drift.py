"""Drift from stored sketches against the exact index."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from riskloom.operators.drift import psi
from riskloom.operators.sketched_drift import sketch_psi, sketched
from riskloom.plans import monitoring


def test_sketches_agree_with_the_exact_index(spark):
    draw = random.Random(2)
    rows = [(p, draw.gauss(0.4 * (p == 3), 1), float(min(9, int(draw.expovariate(0.5 + 0.2 * (p == 3)))))) for p in (1, 2, 3, 4) for _ in range(6000)]
    rows += [(3, None, float("nan"))]
    df = spark.createDataFrame(rows, "period int, spread double, tied double")
    parts = [sketched(df.where(F.col("period") == p), ["spread", "tied"]).withColumn("period", F.lit(p)) for p in (1, 2, 3, 4)]
    stored = parts[0].union(parts[1]).union(parts[2]).union(parts[3])
    got = {(r["period"], r["feature"]): r for r in sketch_psi(stored, F.col("period") < 3, "period").collect()}
    assert set(got) == {(p, f) for p in (3, 4) for f in ("spread", "tied")}
    for (period, feature), row in got.items():
        side = F.when(F.col("period") < 3, "baseline").when(F.col("period") == period, "current")
        exact = psi(df.withColumn("side", side).where("side IS NOT NULL"), feature, "side").first()
        assert row["n"] == exact["n_current"] and row["psi"] == pytest.approx(exact["psi"], abs=0.01), (period, feature)
        assert (row["psi"] > 0.05) == (period == 3)


def test_months_after_the_baseline_are_reported(spark, small_dir):
    rows = monitoring.monthly_input_drift(spark, small_dir, baseline_months=33).toPandas()
    assert rows["month"].nunique() == 3 and not rows.duplicated(["month", "feature"]).any()
    assert rows["feature"].nunique() == 11 and (rows["psi"] >= 0).all()
