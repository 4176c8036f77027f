"""Beta regression: derivatives, recovery of planted coefficients, and the severity models built on it."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.operators import beta_regression as B
from riskloom.operators.models import fit_design
from riskloom.plans import model_jobs


def test_log_gamma_and_its_derivatives():
    x = np.array([0.01, 0.5, 1.0, 3.7, 12.0, 400.0])
    value, first, second = B.log_gamma_and_derivatives(x)
    assert value == pytest.approx([math.lgamma(v) for v in x], rel=1e-12, abs=1e-12)
    assert first[2] == pytest.approx(-0.5772156649015329, abs=1e-12)
    assert second[[1, 2]] == pytest.approx([math.pi ** 2 / 2, math.pi ** 2 / 6], abs=1e-11)


def test_gradient_and_information_are_the_derivatives():
    draw = np.random.default_rng(1)
    x, y = np.column_stack([np.ones(50), draw.normal(size=(50, 2))]), draw.uniform(0.02, 0.98, 50)
    at, h = np.array([0.3, -0.2, 0.5, 1.1]), 1e-5

    def sums(p):
        return B.likelihood_sums(x, y, p[:-1], p[-1])

    steps = np.eye(4) * h
    slopes = [(sums(at + s) - sums(at - s)) / (2 * h) for s in steps]
    assert sums(at)[1:5] == pytest.approx([s[0] for s in slopes], rel=1e-6)
    assert sums(at)[5:21].reshape(4, 4) == pytest.approx(-np.array([s[1:5] for s in slopes]), rel=1e-5, abs=1e-5)


def test_planted_coefficients_are_recovered(spark):
    draw = np.random.default_rng(7)
    a, c = draw.normal(size=20_000), draw.choice(["p", "q"], 20_000)
    m = 1 / (1 + np.exp(-(0.4 + 0.8 * a - 0.6 * (c == "q"))))
    y = np.clip(draw.beta(m * 6, (1 - m) * 6), 1e-9, 1 - 1e-9)
    rows = spark.createDataFrame([(float(i), 2.0, str(j), float(k)) for i, j, k in zip(a, c, y)],
                                 "a double, same double, c string, y double")
    fit = B.fit_beta(rows, fit_design(rows, ["a", "same"], {"c": "c"}, scale=False), F.col("y"))
    truth = [0.4, 0.8, 0.0, -0.6]
    assert fit.columns == ["x_a", "x_same", "x_c_q"] and fit.coefficients[2] == 0 and fit.errors[2] is None
    for value, error, planted in zip(fit.coefficients, fit.errors, truth):
        assert error is None or abs(value - planted) < 4 * error < 0.1
    assert abs(fit.log_phi - math.log(6)) < 4 * fit.log_phi_error


def test_shares_that_are_all_equal_are_refused(spark):
    rows = spark.createDataFrame([(1.0, 0.5), (2.0, 0.5)], "a double, y double")
    with pytest.raises(ValueError):
        B.fit_beta(rows, fit_design(rows, ["a"]), F.col("y"))


def test_severity_models_are_compared_on_equal_rows(spark, mid_dir, scratch_dir):
    got = {(r["model"], r["split"]): r for r in model_jobs.lgd_benchmark_job(spark, mid_dir, trees=5, out_dir=scratch_dir).collect()}
    assert len(got) == 6
    for split in ("dev", "oot"):
        assert len({(got[m, split]["n"], round(got[m, split]["mean_actual"], 12)) for m in ("beta", "boosted", "mean")}) == 1
    assert got["boosted", "dev"]["mae"] < got["mean", "dev"]["mae"]
    assert got["mean", "dev"]["r2"] == pytest.approx(0, abs=1e-9)
    each = spark.read.parquet(f"{scratch_dir}/predictions").where("model = 'beta'")
    assert each.where("predicted > 0 AND predicted < 1").count() == each.count() > 0
