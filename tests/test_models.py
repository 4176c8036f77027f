"""Models: the logistic mapping against an independent Newton solve, the required properties of the
PD, LGD and batch-scoring reports, and saved models that score the same after loading."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.operators import metrics as M
from riskloom.operators import models as MD
from riskloom.plans import model_jobs as MJ


def _newton(x, y, w, C, iters=50):
    """Minimise C * sum w_i * logloss_i + |beta|^2 / 2 (intercept not penalised)."""
    n, k = x.shape
    X = np.hstack([np.ones((n, 1)), x])
    beta = np.zeros(k + 1)
    reg = np.eye(k + 1)
    reg[0, 0] = 0.0
    for _ in range(iters):
        p = 1 / (1 + np.exp(-X @ beta))
        grad = C * X.T @ (w * (p - y)) + reg @ beta
        hess = C * (X * (w * p * (1 - p))[:, None]).T @ X + reg
        beta -= np.linalg.solve(hess, grad)
    return beta


def test_logistic_matches_independent_solve(spark):
    rng = np.random.default_rng(11)
    n = 400
    x = rng.normal(size=(n, 2))
    y = (rng.uniform(size=n) < 1 / (1 + np.exp(-(0.4 + 1.2 * x[:, 0] - 0.7 * x[:, 1])))).astype(int)
    w = np.where(y == 1, n / (2 * y.sum()), n / (2 * (n - y.sum())))
    rows = [(f"r{i}", float(a), float(b), int(c), float(d)) for i, (a, b, c, d) in enumerate(zip(x[:, 0], x[:, 1], y, w))]
    df = spark.createDataFrame(rows, "id string, a double, b double, y int, w double")
    design = MD.fit_design(df, ["a", "b"], scale=False)
    model = MD.logistic_pipeline(design, "y", 0.5, float(w.sum()), "w", 500).fit(df)
    terms = dict(MD.logistic_terms(model, design.feature_names))
    want = _newton(x, y, w, 0.5)
    assert terms["intercept"] == pytest.approx(want[0], abs=1e-5)
    assert terms["a"] == pytest.approx(want[1], abs=1e-5)
    assert terms["b"] == pytest.approx(want[2], abs=1e-5)


def test_logistic_pd_properties_and_saved_model(spark, mid_dir, scratch_dir):
    pd_rows = MJ.logistic_model(spark, mid_dir, out_dir=scratch_dir)
    loans = MJ._dev_loans(MJ.tables.loan_book(spark, mid_dir)).select("loan_id", "split", "default_flag")
    j = pd_rows.join(loans, "loan_id")
    assert j.where((F.col("pd") <= 0) | (F.col("pd") >= 1)).count() == 0
    # With balanced weights and an unpenalised intercept, the class-weighted mean PD of the
    # training rows is exactly one half at the optimum.
    dev = MJ.S.class_weights(j.where(F.col("split") == "dev"), "default_flag")
    wmean = dev.agg(F.sum(F.col("pd") * F.col("balanced_weight")) / F.sum("balanced_weight")).first()[0]
    assert wmean == pytest.approx(0.5, abs=1e-6)
    oot = j.where(F.col("split") == "oot").select(F.lit("m").alias("m"), F.col("pd").alias("score"),
                                                  F.col("default_flag").alias("label"))
    auc = M.ranking_summary(M.score_ladder(oot, ["m"]), ["m"]).first()["auc_roc"]
    assert auc > 0.55
    loaded = MJ.PipelineModel.load(f"{scratch_dir}/model")
    again = MD.positive_probability(loaded, MJ.tables.loan_book(spark, mid_dir)).select("loan_id", F.col("pd").alias("p2"))
    diff = pd_rows.join(again, "loan_id").agg(F.max(F.abs(F.col("pd") - F.col("p2")))).first()[0]
    assert diff < 1e-12


def test_two_stage_lgd_is_the_formula_of_its_parts(spark, mid_dir):
    rows = MJ.two_stage_lgd(spark, mid_dir, trees=5).toPandas()
    sev = rows.severity.clip(0, 1)
    want = ((1 - rows.p_cure) * sev).clip(0, 1)
    assert np.allclose(rows.lgd_pred, want, rtol=0, atol=1e-15)
    assert rows.lgd_pred.between(0, 1).all()
    n_defaults = MJ.tables.loan_book(spark, mid_dir).where(
        (F.col("default_flag") == 1) & F.col("loss_given_default").isNotNull()).count()
    assert len(rows) == n_defaults == rows.loan_id.nunique()


def test_batch_score_formula_and_nulls(spark):
    df = spark.createDataFrame([("a", 0.3, 0.5), ("b", None, 0.2), ("c", 0.0, 0.0)], "loan_id string, x double, z double")
    got = {r.loan_id: r.pd for r in df.select("loan_id", MD.linear_probability(-1.0, {"x": 2.0, "z": -0.5})
                                               .alias("pd")).collect()}
    assert got["a"] == pytest.approx(1 / (1 + np.exp(-(-1.0 + 0.6 - 0.25))))
    assert got["b"] is None
    assert got["c"] == pytest.approx(1 / (1 + np.exp(1.0)))


def test_origination_pd_properties(spark, mid_dir):
    rows = MJ.origination_pd(spark, mid_dir).toPandas()
    assert rows.pd_12m.between(0, 1, inclusive="neither").all()
    assert rows.pd_origination.between(0, 1, inclusive="neither").all()
    loans = MJ.tables.loan_book(spark, mid_dir).select("loan_id", "num_delinquencies_2y", "revolving_utilization").toPandas()
    med = loans.revolving_utilization.median()
    same = loans[(loans.num_delinquencies_2y == 0) & (loans.revolving_utilization == med)].loan_id
    j = rows.set_index("loan_id").loc[same]
    assert np.allclose(j.pd_12m, j.pd_origination, rtol=1e-12)


def _oot_auc(spark, mid_dir, scores, score_col="pd"):
    loans = MJ._dev_loans(MJ.tables.loan_book(spark, mid_dir)).select("loan_id", "split", "default_flag")
    oot = scores.join(loans, "loan_id").where(F.col("split") == "oot").select(
        F.lit("m").alias("m"), F.col(score_col).alias("score"), F.col("default_flag").alias("label"))
    return M.ranking_summary(M.score_ladder(oot, ["m"]), ["m"]).first()["auc_roc"]


def test_boosted_pd_ranks_oot_loans(spark, mid_dir, scratch_dir):
    got = MJ.boosted_classifier(spark, mid_dir, trees=20, out_dir=scratch_dir)
    assert got.where((F.col("pd") < 0) | (F.col("pd") > 1)).count() == 0
    assert _oot_auc(spark, mid_dir, got) > 0.55
    assert got.count() == got.select("loan_id").distinct().count()


def test_feature_importances_are_normalised(spark, mid_dir):
    rows = MJ.feature_importance(spark, mid_dir, trees=20).collect()
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
    assert all(r.importance >= 0 for r in rows)
    imps = [r.importance for r in rows]
    assert imps == sorted(imps, reverse=True) and sum(imps) <= 1 + 1e-9


def test_severity_beats_the_training_mean(spark, mid_dir):
    sev = MJ.severity_model(spark, mid_dir, trees=20)
    train = MJ._defaults(MJ.tables.loan_book(spark, mid_dir)).where(F.col("loss_given_default") > MJ.CURE_THRESHOLD)
    j = sev.join(train.select("loan_id", "loss_given_default"), "loan_id").toPandas()
    model_mae = (j.severity.clip(0, 1) - j.loss_given_default).abs().mean()
    mean_mae = (j.loss_given_default.mean() - j.loss_given_default).abs().mean()
    assert model_mae < mean_mae


def test_recalibration_is_monotone_and_matches_dev_rate(spark, mid_dir):
    got = MJ.score_recalibration(spark, mid_dir).toPandas().sort_values(["score", "calibrated_pd"])
    assert got.calibrated_pd.between(0, 1).all()
    assert (np.diff(got.calibrated_pd.values) >= -1e-15).all()
    loans = MJ._dev_loans(MJ.tables.loan_book(spark, mid_dir)).select("loan_id", "split", "default_flag").toPandas()
    dev = got.merge(loans, on="loan_id")
    dev = dev[dev.split == "dev"]
    assert dev.calibrated_pd.mean() == pytest.approx(dev.default_flag.mean(), abs=1e-9)
