"""Provision moves and scenarios, monthly scoring, drift by day, card history and holdout reports."""

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.operators import drift, ecl, features
from riskloom.plans import ecl_reports, fraud_jobs, loan_reports, model_jobs, oracle
from riskloom.sources import tables

from .helpers import assert_frames_match, duck


def test_scenarios_match_reference_sql(spark, mid_dir):
    expected = duck(mid_dir, oracle.with_views("ecl_scenario_job"))
    assert_frames_match(ecl_reports.ecl_scenario_job(spark, mid_dir), expected, ["scenario", "stage"])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_card_history_matches_reference_sql(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    expected = duck(path, oracle.with_views("card_history_features"))
    assert_frames_match(loan_reports.card_history_features(spark, path), expected, ["transaction_id"])


def test_card_history_of_ties_and_first_payments(spark):
    at = dt.datetime(2025, 3, 9, 1, 30)
    rows = [("a", 1, at, 7, 10.0, 1), ("b", 1, at, 7, 30.0, 0), ("c", 1, at + dt.timedelta(hours=1, microseconds=5), 7, 40.0, 0),
            ("d", 2, at, 7, 5.0, 0), ("e", 1, at + dt.timedelta(days=60), 8, 8.0, 0)]
    txns = spark.createDataFrame(rows, "transaction_id string, customer_id long, timestamp timestamp_ntz, merchant_id long, "
                                       "amount double, is_fraud int")
    found = {r[0]: tuple(r)[1:] for r in features.card_history(txns).collect()}
    assert found["a"] == found["b"] == found["d"] == (0, None, None, 1, None)
    assert found["c"] == (2, 3600.000005, 2.0, 0, 0.5)
    assert found["e"][0] == 3 and found["e"][3] == 1 and found["e"][4] == pytest.approx(1 / 3)


def test_provision_moves_match_two_separate_provisions(spark, mid_dir):
    loans, scores = tables.loan_book(spark, mid_dir), tables.model_scores(spark, mid_dir)
    days = [r[0] for r in scores.where("model_name = 'pd_logistic'").select(F.to_date("scored_at").alias("d")).distinct().orderBy("d").collect()]
    opening, closing = days[len(days) // 3], days[-2]
    before, after = (ecl.provision(loans, scores.where(F.to_date("scored_at") <= F.lit(day))).toPandas().set_index("loan_id")
                     for day in (opening, closing))
    both = after.join(before[["stage", "ecl"]], rsuffix="_before")
    both = both.assign(stage_before=both["stage_before"].fillna(0).astype(int), ecl_before=both["ecl_before"].fillna(0.0))
    expected = both.assign(change=both["ecl"] - both["ecl_before"]).groupby(["stage_before", "stage"]).agg(
        n_loans=("ecl", "size"), exposure=("exposure", "sum"), opening_ecl=("ecl_before", "sum"), closing_ecl=("ecl", "sum"),
        change=("change", "sum")).reset_index().rename(columns={"stage_before": "opening_stage", "stage": "closing_stage"})
    assert_frames_match(ecl.ecl_movement(loans, scores, opening, closing), expected, ["opening_stage", "closing_stage"], abs_tol=1e-4)
    same = ecl.ecl_movement(loans, scores, closing, closing).collect()
    assert same and all(r["opening_stage"] == r["closing_stage"] and r["change"] == 0 for r in same)


def test_each_month_is_scored_once(spark, mid_dir, scratch_dir):
    scores = model_jobs.scheduled_scoring_job(spark, mid_dir, scratch_dir)
    found = {r["loan_id"]: r for r in scores.collect()}
    expected = {r["loan_id"]: r["pd"] for r in model_jobs.logistic_model(spark, mid_dir).collect()}
    loans = tables.loan_book(spark, mid_dir)
    new = {r["loan_id"]: r["origination_date"] for r in model_jobs._dev_loans(loans).where("split = 'oot'").collect()}
    assert found.keys() == new.keys() and len({r["model_version"] for r in found.values()}) == 1
    assert all(abs(r["pd"] - expected[i]) < 1e-4 and r["run_month"] == new[i].replace(day=1) for i, r in found.items())
    # A repeated run, with a loan that is outside every range and of an unknown purpose.
    month = max(r["run_month"] for r in found.values())
    model = model_jobs.PipelineModel.load(f"{scratch_dir}/model")
    odd = loans.where(F.col("loan_id") == max(i for i, r in found.items() if r["run_month"] == month)).withColumns(
        {"annual_income": F.lit(9e9), "age": F.lit(-1), "employment_years": F.lit(None).cast("double"), "loan_purpose": F.lit("new"),
         "loan_id": F.lit("odd")})
    again = loans.where(F.col("loan_id").isin(list(new))).unionByName(odd)
    for _ in range(2):
        model_jobs.score_month(model, again, month, f"{scratch_dir}/scores")
    later = {r["loan_id"]: r for r in spark.read.parquet(f"{scratch_dir}/scores").collect()}
    assert later.keys() == found.keys() | {"odd"} and later["odd"]["n_out_of_range"] >= 2


def test_drift_by_period_matches_a_plain_computation(spark):
    draw = np.random.default_rng(4)
    rows = [(int(p), float(draw.normal(p / 3)) if draw.random() > 0.1 else None, [None, "a", "b", "c"][int(draw.integers(0, 2 + p))])
            for p in draw.integers(0, 3, 3000)]
    table = spark.createDataFrame(rows, "p int, x double, kind string")
    found = {(r["period"], r["feature"]): r for r in drift.psi_by_period(table, "p", 3, ["x"], ["kind"]).collect()}

    def index(base: list, now: list, bins: list) -> float:
        e, a = ([v.count(b) / len(v) or 1e-6 for b in bins] for v in (base, now))
        return sum((y - x) * np.log(y / x) for x, y in zip(e, a))

    edges = np.quantile([x for p, x, _ in rows if p == 0 and x is not None], [i / 10 for i in range(1, 10)])
    for period in (1, 2):
        kinds = [[k for p, _, k in rows if p == q] for q in (0, period)]
        places = [[int(np.searchsorted(edges, x, "right")) for p, x, _ in rows if p == q and x is not None] for q in (0, period)]
        assert found[period, "kind"]["psi"] == pytest.approx(index(*kinds, [None, "a", "b", "c"][:2 + period]))
        assert found[period, "x"]["psi"] == pytest.approx(index(*places, list(range(10))))
        assert found[period, "x"]["n"] == found[period, "kind"]["n"] == len(kinds[1])
    assert [(found[3, f]["n"], found[3, f]["psi"]) for f in ("x", "kind")] == [(0, None)] * 2


def test_drift_of_card_payments_by_day(spark, small_dir):
    rows = fraud_jobs.fraud_monitoring_job(spark, small_dir).collect()
    assert len({(r["day"], r["feature"]) for r in rows}) == len(rows) == 14 * 10
    split = loan_reports.oot_split_days(spark, small_dir).where("split = 'oot'").count()
    assert sum(r["n"] for r in rows if r["feature"] == "channel") == split
    assert all((r["psi"] is None) == (r["status"] is None) for r in rows)


def test_out_of_time_report_of_both_pd_models(spark, mid_dir):
    rows = model_jobs.pd_validation_report_job(spark, mid_dir, trees=5).collect()
    new = model_jobs._dev_loans(tables.loan_book(spark, mid_dir)).where("split = 'oot'")
    n, bads = new.agg(F.count("*"), F.sum("default_flag")).first()
    for model in ("logistic", "boosted"):
        own = sorted((r for r in rows if r["model"] == model), key=lambda r: r["decile"])
        assert (sum(r["n"] for r in own), sum(r["bads"] for r in own)) == (n, bads)
        assert all(a["predicted_rate"] > b["predicted_rate"] for a, b in zip(own, own[1:]))
        assert own[-1]["cum_bads_pct"] == own[-1]["cum_pop_pct"] == 1


def test_holdout_report_of_the_fraud_models(spark, mid_dir):
    rows = {(r["model"], r["split"]): r for r in
            fraud_jobs.transaction_fraud_report_job(spark, mid_dir, trees=3, forest_trees=10).collect()}
    assert rows.keys() == {("boosted", "validation"), ("boosted", "oot"), ("isolation", "oot")}
    assert all(r["tp"] + r["fp"] + r["tn"] + r["fn"] == r["n"] for r in rows.values())
    assert rows["boosted", "oot"]["n"] == rows["isolation", "oot"]["n"] and rows["boosted", "validation"]["recall"] >= 0.8
    flagged = rows["isolation", "oot"]
    assert flagged["tp"] + flagged["fp"] >= 0.01 * flagged["n"]
