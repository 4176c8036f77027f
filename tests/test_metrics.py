import math

import pytest
from pyspark.sql import functions as F

from riskloom.operators import metrics as M
from riskloom.plans import model_reports, oracle

from .helpers import assert_frames_match, duck

KNOWN = [(0.9, 1), (0.8, 0), (0.7, 1), (0.7, 0), (0.4, 1), (0.3, 0), (0.2, 0), (0.1, 0)]


@pytest.fixture(scope="module")
def known(spark):
    rows = [("m", f"e{i}", s, y) for i, (s, y) in enumerate(KNOWN)]
    return spark.createDataFrame(rows, "model_name string, entity_id string, score double, label int")


def test_known_ranking_metrics(spark, known):
    ladder = M.score_ladder(known)
    r = M.classifier_report(ladder).collect()[0]
    assert r.auc_roc == pytest.approx(0.766667, abs=1e-6)
    assert r.gini == pytest.approx(0.533333, abs=1e-6)
    assert r.ks == pytest.approx(0.6)
    assert r.auc_pr == pytest.approx(0.7)
    assert r.brier == pytest.approx(0.21625)
    assert (r.tp, r.fp, r.tn, r.fn) == (2, 2, 3, 1)
    th = {row.target_recall: row.threshold for row in M.threshold_for_recall(ladder, [0.8, 0.6]).collect()}
    assert th == {0.8: 0.4, 0.6: 0.7}


def test_auc_is_rank_invariant_and_one_class_is_null(spark, known):
    shifted = known.withColumn("score", F.exp(F.col("score") * 3))
    a = M.ranking_summary(M.score_ladder(known)).collect()[0].auc_roc
    b = M.ranking_summary(M.score_ladder(shifted)).collect()[0].auc_roc
    assert a == pytest.approx(b)
    one = known.where(F.col("label") == 0)
    r = M.ranking_summary(M.score_ladder(one)).collect()[0]
    assert r.auc_roc is None and r.auc_pr is None


def test_all_tied_scores(spark):
    rows = [("m", f"e{i}", 0.5, i % 2) for i in range(10)]
    df = spark.createDataFrame(rows, "model_name string, entity_id string, score double, label int")
    r = M.ranking_summary(M.score_ladder(df)).collect()[0]
    assert r.auc_roc == pytest.approx(0.5)
    assert r.ks == pytest.approx(0.0)
    roc = M.roc_curve(M.score_ladder(df)).orderBy(F.col("threshold").asc_nulls_first()).collect()
    assert [(x.fpr, x.tpr) for x in roc] == [(0.0, 0.0), (1.0, 1.0)]


def test_rank_lift_groups_and_review_queue(spark):
    rows = [("m", f"e{i:03d}", float(i % 7), int(i % 5 == 0)) for i in range(13)]
    df = spark.createDataFrame(rows, "model_name string, entity_id string, score double, label int")
    got = {r.group: r.n for r in M.rank_lift(df).collect()}
    # Brute force: rank by score desc, id asc.
    ranked = sorted(rows, key=lambda r: (-r[2], r[1]))
    n = len(ranked)
    exp = {}
    for i, _ in enumerate(ranked, start=1):
        g = max(1, math.ceil(10 * (i - 1) / (n - 1)))
        exp[g] = exp.get(g, 0) + 1
    assert got == exp
    q = {r.pct: (r.k, r.frauds) for r in M.review_queue(df, [10.0, 50.0]).collect()}
    top = [r[3] for r in ranked]
    assert q[10.0] == (1, sum(top[:1]))
    assert q[50.0] == (6, sum(top[:6]))


def test_histogram_edges(spark):
    df = spark.createDataFrame([("a", float(x)) for x in [0, 1, 2, 3, 4]] + [("c", 2.0), ("c", 2.0)],
                               "series string, value double")
    rows = {(r.series, r.bin): r for r in M.histogram(df, bins=4).collect()}
    assert [rows[("a", b)]["count"] for b in range(4)] == [1, 1, 1, 2]
    assert rows[("c", 0)]["count"] == 2 and rows[("c", 0)].density is None


@pytest.mark.parametrize("name,key", [
    ("auc_gini", ["model_name"]), ("ks_statistic", ["model_name"]), ("average_precision", ["model_name"]),
    ("brier_score", ["model_name"]), ("confusion_matrix", ["model_name", "actual", "predicted"]),
    ("threshold_for_recall", ["model_name", "target_recall"]), ("regression_metrics", ["n"]),
    ("roc_curve", ["model_name", "threshold"]), ("pr_curve", ["model_name", "threshold"]),
    ("classifier_report", ["model_name"]), ("calibration_table", ["model_name", "bin"]),
    ("decile_lift", ["model_name", "decile"]), ("rank_lift", ["model_name", "group"]),
    ("precision_at_k", ["model_name", "k"]), ("review_queue", ["pct"]), ("histogram", ["series", "bin"]),
    ("lgd_calibration", ["decile"])])
def test_matches_reference_sql(spark, mid_dir, name, key):
    expected = duck(mid_dir, oracle.with_views(name))
    got = getattr(model_reports, name)(spark, mid_dir)
    assert_frames_match(got, expected, key, rel=1e-9)
