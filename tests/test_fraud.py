"""Fraud reports: anomaly flags and combined alerts against reference SQL, and the isolation forest."""

import os

import numpy as np
import pytest

from riskloom.operators import anomaly as A
from riskloom.plans import fraud_jobs, oracle

from .helpers import assert_frames_match, duck


@pytest.mark.parametrize("name,key", [("anomaly_flags", ["entity_id"]), ("ensemble_alerts", ["n"])])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, name, key, folder):
    path = os.path.join(data_root, folder)
    expected = duck(path, oracle.with_views(name))
    got = getattr(fraud_jobs, name)(spark, path)
    assert_frames_match(got, expected, key, rel=1e-9)


def test_average_path_constants():
    got = A.average_path([1, 2, 256])
    assert got[0] == 0.0 and got[1] == 1.0
    assert got[2] == pytest.approx(2 * (np.log(255) + 0.5772156649) - 2 * 255 / 256)


def test_planted_outliers_rank_first(spark):
    rng = np.random.default_rng(7)
    normal = rng.normal(0.0, 1.0, size=(600, 3))
    planted = np.array([[8.0, 8.0, 8.0], [-9.0, 7.5, 0.0], [0.0, -8.5, 9.0], [7.0, -7.0, -7.0]])
    rows = [(f"n{i:04d}", *map(float, r)) for i, r in enumerate(normal)]
    rows += [(f"p{i}", *map(float, r)) for i, r in enumerate(planted)]
    df = spark.createDataFrame(rows, "id string, a double, b double, c double")
    forest = A.fit_forest(df, "id", ["a", "b", "c"], trees=50, sample_size=128, seed=3)
    scored = A.score_forest(df, forest, "id").toPandas().sort_values("anomaly_score", ascending=False)
    assert set(scored["id"].head(4)) == {"p0", "p1", "p2", "p3"}
    assert scored["anomaly_score"].between(0.0, 1.0).all()
    # Refitting with the same seed gives the same forest, whatever the partitioning.
    again = A.fit_forest(df.repartition(5), "id", ["a", "b", "c"], trees=50, sample_size=128, seed=3)
    assert again["trees"] == forest["trees"]


def test_forest_scores_fraud_higher_on_the_holdout(spark, data_root):
    # The larger tables: the holdout needs enough frauds for the class means to separate.
    from riskloom.sources import tables
    folder = os.path.join(data_root, "sf0.1")
    got = fraud_jobs.isolation_forest(spark, folder)
    labels = tables.distinct_transactions(tables.card_transactions(spark, folder).select("transaction_id", "is_fraud"))
    j = got.join(labels, "transaction_id").toPandas()
    assert j.anomaly_score.between(0, 1, inclusive="neither").all()
    assert len(j) == got.count() == j.transaction_id.nunique()
    means = j.groupby("is_fraud").anomaly_score.mean()
    assert means[1] > means[0]
