"""Shapley values of boosted trees against trying every coalition, and their laws on the loan book."""

from __future__ import annotations

from itertools import combinations
from math import factorial, log

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from riskloom.operators import explanations as X
from riskloom.plans import model_jobs as MJ
from riskloom.sources import tables


def plain_tree(lines: list[str], rows: np.ndarray, row: np.ndarray, known: tuple[int, ...]) -> float:
    """The tree's value where inputs outside ``known`` follow the branches of ``rows``."""
    line = lines.pop(0).strip()
    if line.startswith("Predict"):
        return float(line.split(":")[1])
    name, at = int(line.split()[2]), float(line.split()[4].rstrip(")"))
    goes = rows[:, name] <= at
    left = plain_tree(lines, rows[goes], row, known)
    lines.pop(0)
    right = plain_tree(lines, rows[~goes], row, known)
    if name in known:
        return left if row[name] <= at else right
    return left * goes.mean() + right * (1 - goes.mean()) if len(rows) else (left + right) / 2


@pytest.mark.parametrize("tabled", [0, 8])
def test_contributions_match_trying_every_coalition(spark, monkeypatch, tabled):
    monkeypatch.setattr(X, "TABLED", tabled)
    draw = np.random.default_rng(2)
    data = np.round(draw.normal(size=(300, 4)), 1)
    label = (data[:, 0] * data[:, 1] + data[:, 2] + draw.normal(size=300) > 0).astype(float)
    table = spark.createDataFrame([(*map(float, x), float(y)) for x, y in zip(data, label)], "a double, b double, c double, d double, label double")
    table = VectorAssembler(inputCols=list("abcd"), outputCol="features").transform(table)
    model = GBTClassifier(maxIter=3, maxDepth=4, seed=1).fit(table)
    forest = X.Forest(model, table)

    def value(row: np.ndarray, known: tuple[int, ...]) -> float:
        return sum(w * plain_tree(t.toDebugString.splitlines()[1:], data, row, known) for t, w in zip(model.trees, model.treeWeights))

    assert forest.base == pytest.approx(value(data[0], ()), abs=1e-9)
    for row, found in zip(data[:6], forest.contributions(data[:6])):
        for i in range(4):
            others = [j for j in range(4) if j != i]
            want = sum(factorial(k) * factorial(3 - k) / factorial(4) * (value(row, (*s, i)) - value(row, s))
                       for k in range(4) for s in combinations(others, k))
            assert found[i] == pytest.approx(want, abs=1e-9)


def test_explanations_add_up_to_each_loans_log_odds(spark, small_dir):
    rows = MJ.pd_explanations(spark, small_dir, trees=6).toPandas()
    loans = tables.loan_book(spark, small_dir)
    assert len(rows) == 13 * loans.count() and rows["feature"].nunique() == 13 and rows["base_value"].nunique() == 1
    sums = rows.groupby("loan_id").agg(total=("contribution", "sum"), base=("base_value", "first"), pd=("pd", "first"))
    odds = sums["pd"].map(lambda p: log(p / (1 - p)))
    assert np.allclose(sums["base"] + sums["total"], odds, atol=1e-6)


def test_unused_inputs_contribute_nothing(spark, small_dir):
    loans = tables.loan_book(spark, small_dir).withColumn("age", F.lit(40)).withColumn("loan_purpose", F.lit("other"))
    model = MJ.fit_boosted_pd(loans, 3)
    rows = X.explained(model, loans, loans, model.feature_names, "loan_id", also=["loan_purpose"])
    assert rows.where("feature IN ('age', 'loan_purpose') AND contribution != 0").isEmpty()
    assert rows.where("feature = 'loan_purpose'").count() == loans.count()


def test_rows_look_up_groups_of_leaves(spark):
    """Explaining a row costs a few look-ups for each tree, not a visit to every leaf."""
    draw = np.random.default_rng(5)
    data = draw.normal(size=(2000, 6))
    label = (data[:, 0] * data[:, 1] + data[:, 2] * data[:, 3] + data[:, 4] > 0).astype(float)
    table = spark.createDataFrame([(*map(float, x), float(y)) for x, y in zip(data, label)], "a double, b double, c double, d double, e double, f double, label double")
    table = VectorAssembler(inputCols=list("abcdef"), outputCol="features").transform(table)
    forest = X.Forest(GBTClassifier(maxIter=4, maxDepth=4, seed=1).fit(table), table)
    assert not forest.alone and 4 * len(forest.groups) <= len(forest.leaves)
    data[0, 2] = np.nan
    one_by_one = np.zeros(data.shape)
    for leaf in forest.leaves:
        one_by_one[:, leaf.inputs] += leaf.parts(leaf.held(data))
    assert np.allclose(forest.contributions(data), one_by_one, atol=1e-12)
