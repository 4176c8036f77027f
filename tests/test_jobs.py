"""End-to-end jobs: the properties each job's result must hold on the mid-size tables."""

import math

import pytest
from pyspark.sql import functions as F

from riskloom.plans import fraud_jobs, model_jobs, scorecard_jobs
from riskloom.plans.scorecard_jobs import BAND_LABELS
from riskloom.sources import tables


def test_transaction_fraud_job(spark, mid_dir, scratch_dir):
    row = fraud_jobs.transaction_fraud_job(spark, mid_dir, out_dir=scratch_dir).first()
    txns = tables.distinct_transactions(tables.card_transactions(spark, mid_dir))
    cutoff = txns.agg(F.max("timestamp")).first()[0]
    import datetime as dt
    oot = txns.where(F.col("timestamp") > F.lit(cutoff - dt.timedelta(days=14)))
    assert row.n == oot.count()
    assert row.n_fraud == oot.agg(F.sum("is_fraud")).first()[0]
    assert row.alerts >= 0.01 * row.n
    assert row.precision == pytest.approx(row.captured / max(row.alerts, 1))
    assert row.recall == pytest.approx(row.captured / max(row.n_fraud, 1))


def test_application_fraud_job(spark, mid_dir, scratch_dir):
    rows = sorted(fraud_jobs.application_fraud_job(spark, mid_dir, out_dir=scratch_dir).collect(),
                  key=lambda r: r.pct)
    apps = tables.loan_applications(spark, mid_dir)
    last = apps.agg(F.max("application_date")).first()[0]
    import datetime as dt
    n = apps.where(F.col("application_date") > F.lit(last - dt.timedelta(days=60))).count()
    assert [r.k for r in rows] == [math.floor(n * r.pct / 100) for r in rows]
    recalls = [r.recall for r in rows]
    assert recalls == sorted(recalls)
    assert len({r.threshold for r in rows}) == 1


def test_pd_model_job(spark, mid_dir, scratch_dir):
    rows = model_jobs.pd_model_job(spark, mid_dir, trees=20, out_dir=scratch_dir).collect()
    got = {(r.model, r.split): r for r in rows}
    assert set(got) == {(m, s) for m in ("logistic", "boosted") for s in ("train", "validation", "oot")}
    for r in rows:
        assert r.gini == pytest.approx(2 * r.auc_roc - 1)
    assert got[("logistic", "oot")].auc_roc > 0.55 and got[("boosted", "oot")].auc_roc > 0.55
    loans = tables.loan_book(spark, mid_dir)
    cut = loans.agg(F.add_months(F.max("origination_date"), -6)).first()[0]
    dev = loans.where(F.col("origination_date") <= F.lit(cut))
    by_class = {r.default_flag: r["count"] for r in dev.groupBy("default_flag").count().collect()}
    want_validation = sum(math.ceil(0.2 * c - 1e-9) for c in by_class.values())
    assert got[("logistic", "validation")].n == want_validation
    assert got[("logistic", "oot")].n == loans.count() - dev.count()


def test_lgd_job(spark, mid_dir, scratch_dir):
    rows = {r.split: r for r in model_jobs.lgd_job(spark, mid_dir, trees=20, out_dir=scratch_dir).collect()}
    assert set(rows) == {"train", "test"}
    d = tables.loan_book(spark, mid_dir).where((F.col("default_flag") == 1) & F.col("loss_given_default").isNotNull())
    assert rows["train"].n + rows["test"].n == d.count()
    assert 0 <= rows["test"].mean_predicted <= 1
    preds = spark.read.parquet(f"{scratch_dir}/predictions")
    assert preds.where((F.col("pred") < 0) | (F.col("pred") > 1)).count() == 0
    assert rows["test"].n == preds.where(F.col("split") == "test").count()


def test_lgd_job_against_always_predicting_the_training_mean(spark, mid_dir, scratch_dir):
    rows = {r.split: r for r in model_jobs.lgd_job(spark, mid_dir, out_dir=scratch_dir).collect()}
    preds = spark.read.parquet(f"{scratch_dir}/predictions")
    plain = {r["split"]: r["mae"] for r in preds.groupBy("split").agg(
        F.avg(F.abs(F.col("actual") - F.lit(rows["train"].mean_actual))).alias("mae")).collect()}
    assert rows["train"].mae < plain["train"]
    assert rows["test"].n < 100 or rows["test"].mae <= 1.1 * plain["test"]


def test_ecl_job(spark, mid_dir, scratch_dir):
    rows = {r.stage: r for r in model_jobs.ecl_job(spark, mid_dir, out_dir=scratch_dir).collect()}
    loans = tables.loan_book(spark, mid_dir)
    defaulted = loans.where(F.col("default_flag") == 1)
    assert rows[3].n_loans == defaulted.count()
    assert rows[3].exposure == pytest.approx(defaulted.agg(F.sum("loan_amount")).first()[0])
    per_loan = spark.read.parquet(f"{scratch_dir}/loan_ecl")
    s3 = per_loan.where(F.col("stage") == 3).agg(F.sum(F.col("lgd") * F.col("exposure"))).first()[0]
    assert rows[3].ecl == pytest.approx(s3)
    assert sum(r.n_loans for r in rows.values()) == loans.count()


def test_scorecard_job(spark, mid_dir, scratch_dir):
    rows = {r.band: r for r in scorecard_jobs.scorecard_job(spark, mid_dir, out_dir=scratch_dir).collect()}
    assert sum(r.n for r in rows.values()) == tables.loan_book(spark, mid_dir).count()
    rates = [rows[b].default_rate for b in BAND_LABELS if b in rows]
    assert rates == sorted(rates, reverse=True)
