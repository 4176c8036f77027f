"""Merchants where card data was probably stolen: against SQL, and at the edges of the time window."""

from __future__ import annotations

import datetime as dt

from .helpers import assert_frames_match, duck
from riskloom.operators.merchants import compromised_merchants
from riskloom.plans import fraud_jobs, oracle


def test_report_equals_sql(spark, mid_dir):
    got = fraud_jobs.compromised_merchant_job(spark, mid_dir)
    assert_frames_match(got.drop("risk_rank"), duck(mid_dir, oracle.with_views("compromised_merchant_job")).drop(columns="risk_rank"),
                        ["merchant_id"])
    rows = got.toPandas()
    assert abs(rows["excess"].sum()) < 1e-6
    assert (rows["risk_rank"] == rows["excess"].rank(method="min", ascending=False)).all()


def test_only_later_fraud_elsewhere_within_the_window_counts(spark):
    start = dt.datetime(2025, 1, 1)
    # Made-up payments: (card, merchant, hours after the start, fraud).
    rows = [(1, 10, 0, 0), (1, 11, 720, 1),                 # the last moment counts
            (2, 10, 0, 0), (2, 11, 721, 1),                 # too late
            (3, 10, 0, 0), (3, 10, 5, 1),                   # at the merchant itself
            (4, 10, 3, 0), (4, 11, 3, 1),                   # at the same moment
            (5, 10, 0, 0), (5, 10, 2, 1), (5, 12, 2, 1)]    # one here, one elsewhere
    df = spark.createDataFrame([(c, m, start + dt.timedelta(hours=h), f) for c, m, h, f in rows],
                               "customer_id long, merchant_id long, timestamp timestamp_ntz, is_fraud int")
    got = {r["merchant_id"]: (r["n_cards"], r["n_hit"]) for r in compromised_merchants(df).collect()}
    assert got == {10: (5, 2), 11: (3, 0), 12: (1, 0)}
    assert compromised_merchants(df.where("false")).collect() == []
