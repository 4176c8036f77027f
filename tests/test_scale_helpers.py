"""Running totals, sampling, CSV round trips and job outputs on small hand-made tables."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from riskloom.functions.prefix import running_totals
from riskloom.operators import anomaly, ecl, graph
from riskloom.plans import graph_reports, model_reports, scorecard_jobs, sink_jobs
from riskloom.sources import tables
from riskloom.sources.scores import current_scores


def test_running_totals_spread_rows_that_tie_on_the_first_key(spark):
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(coalesce, "false")
    try:
        df = spark.range(4000).select((F.col("id") % 20 == 0).cast("int").alias("rate"), "id", F.lit(2).alias("v"))
        got = running_totals(df, [], [("rate", False), ("id", True)], ["v"], row_count_col="n")
        per_task = Counter(r[0] for r in df.repartitionByRange(F.col("rate").desc(), F.col("id").asc())
                           .select(F.spark_partition_id()).collect())
        rows = sorted(got.collect(), key=lambda r: (-r["rate"], r["id"]))
    finally:
        spark.conf.unset(coalesce)
    assert [r["cum_v"] for r in rows] == list(range(2, 8002, 2))
    assert {(r["total_v"], r["n"]) for r in rows} == {(8000, 4000)}
    assert max(per_task.values()) < 1500


def test_every_tree_gets_its_full_sample_on_any_partitioning(spark):
    df = spark.range(300).select(F.col("id").cast("string").alias("k"), F.rand(1).alias("a"), F.rand(2).alias("b"))
    df = spark.createDataFrame(df.collect(), df.schema)
    forest = anomaly.fit_forest(df, "k", ["a", "b"], trees=10)
    assert {t["size"][0] for t in forest["trees"]} == {256}
    assert anomaly.fit_forest(df.repartition(7), "k", ["a", "b"], trees=10) == forest


def test_a_giant_component_keeps_its_size(spark):
    rows = [(f"A{i:04d}", f"d{i // 2}", f"i{(i + 1) // 2}", None, i % 2) for i in range(600)]
    rows += [(f"B{i:04d}", None, None, None, 0) for i in range(600)]
    accounts = spark.createDataFrame(rows, "account_id string, device_id string, ip_address string, phone string, is_fraud int")
    found = graph.connected_components(accounts, graph.hub_edges(accounts)).collect()
    assert Counter((r["component_id"][0], r["component_size"]) for r in found) == {("A", 600): 600, ("B", 1): 600}


def test_csv_files_keep_every_value(spark, scratch_dir):
    # Made-up values that CSV readers tend to change.
    texts = [" pos ", "", None, 'say "hi"', "a\\b", "two\nlines", "x,y", "\t", "\\", "end\\\""]
    when = dt.datetime(2025, 1, 2, 3, 4, 5, 678901)
    rows = [(f"T{i}", when, i, None, 0.1 + i, t, t, None, "pos", 3, 0, None) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, tables.CARD_TRANSACTIONS)
    tables.write_csv_table(df, f"{scratch_dir}/csv")
    back = tables.read_csv_table(spark, f"{scratch_dir}/csv", "card_transactions")
    assert sorted(map(tuple, back.collect()), key=lambda r: r[2]) == rows
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        tables.read_csv_table(spark, f"{scratch_dir}/none", "card_transactions")


def test_csv_columns_are_found_by_name(spark, scratch_dir):
    df = spark.createDataFrame([("AC1", None, "x", "", "y", 1)], tables.ACCOUNT_IDENTITIES)
    tables.write_csv_table(df.select(*reversed(df.columns)), f"{scratch_dir}/csv")
    assert tables.read_csv_table(spark, f"{scratch_dir}/csv", "account_identities").collect() == df.collect()


def test_ring_job_writes_all_its_tables(spark, small_dir, scratch_dir):
    rings = graph_reports.fraud_ring_job(spark, small_dir, scratch_dir).count()
    read = {name: spark.read.parquet(f"{scratch_dir}/{name}") for name in ("edges", "components", "account_features", "captured_fraud")}
    assert read["captured_fraud"].first()["n_rings"] == rings
    assert read["components"].count() == read["account_features"].count() == tables.account_identities(spark, small_dir).count()
    assert read["edges"].columns == ["src", "dst", "weight"]


def test_blank_identity_attributes_become_null(spark, scratch_dir):
    rows = [("AC1", "\t", " ", "", "x", 1), ("AC2", " d ", None, "p", "x", 2), (None, "d", None, "p", "x", 0)]
    spark.createDataFrame(rows, tables.ACCOUNT_IDENTITIES).write.parquet(f"{scratch_dir}/in/account_identities.parquet")
    got = sink_jobs.ingest_account_identities(spark, f"{scratch_dir}/in", f"{scratch_dir}/out")
    assert [tuple(r) for r in got.collect()] == [("AC1", None, None, None, "x", 1)]
    assert spark.read.parquet(f"{scratch_dir}/out/quarantine").count() == 2


def test_applications_outside_their_ranges_are_quarantined(spark, small_dir, scratch_dir):
    good = tables.loan_applications(spark, small_dir).limit(50)
    bad = good.limit(1).withColumn("age", F.lit(7))
    good.unionByName(bad).write.parquet(f"{scratch_dir}/in/loan_applications.parquet")
    got = sink_jobs.ingest_loan_applications(spark, f"{scratch_dir}/in", f"{scratch_dir}/out")
    assert got.count() == 50 and spark.read.parquet(f"{scratch_dir}/out/quarantine").first()["reason"] == "age outside 18..120"


def test_given_scorecard_coefficients_are_used(spark, small_dir):
    given = {"intercept": -2.0, "coefficients": {"dti_ratio": -1.0}}
    scores = scorecard_jobs.score_applicants(spark, small_dir, **given)
    assert scores.where("abs(logit - ln(pd / (1 - pd))) > 1e-6").isEmpty()
    assert {r["feature"] for r in scorecard_jobs.points_table(spark, small_dir, **given).select("feature").distinct().collect()} == {"dti_ratio"}
    assert scorecard_jobs.score_bands(spark, small_dir, **given).agg(F.sum("n")).first()[0] == scores.count()


def test_exposure_follows_the_monthly_recurrence(spark):
    loans = spark.createDataFrame([("a", 12_000.0, 6.0, 24), ("b", 5_000.0, 0.0, 12)],
                                  "loan_id string, loan_amount double, interest_rate double, term_months int")
    got = {(r["loan_id"], r["month"]): r["ead"] for r in ecl.ead_schedule(loans).collect()}
    assert len(got) == 36
    for name, amount, rate, months in (("a", 12_000.0, 0.005, 24), ("b", 5_000.0, 0.0, 12)):
        payment = amount * rate / (1 - (1 + rate) ** -months) if rate else amount / months
        for month in range(1, months + 1):
            assert got[name, month] == pytest.approx(amount, abs=1e-6)
            amount = amount * (1 + rate) - payment


def test_lifetime_pd_keeps_ended_loans(spark):
    staged = spark.createDataFrame([(1, 0.1, 12), (1, 0.3, 24), (2, 0.5, 12)], "stage int, pd_12m double, term_months int")
    got = {(r["stage"], r["month"]): r for r in ecl.lifetime_pd_by_stage(staged).collect()}
    assert len(got) == 48
    assert got[1, 24]["n_loans"] == 2 and got[1, 24]["n_running"] == 1
    assert got[1, 24]["mean_cumulative_pd"] == pytest.approx((0.1 + 1 - 0.7 ** 2) / 2)
    assert got[2, 24]["mean_cumulative_pd"] == pytest.approx(0.5)


def test_approval_cutoffs_match_trying_every_score(spark, small_dir):
    loans = {r["loan_id"]: r["default_flag"] for r in tables.loan_book(spark, small_dir).collect()}
    scores = [(r["score"], loans[r["entity_id"]]) for r in current_scores(
        tables.model_scores(spark, small_dir), ["pd_logistic"]).collect()]
    for r in model_reports.approval_cutoffs(spark, small_dir).where("model_name = 'pd_logistic'").collect():
        below = {cut: [bad for s, bad in scores if s <= cut] for cut, _ in scores}
        allowed = [cut for cut, own in below.items() if sum(own) / len(own) <= r["target_rate"]]
        assert r["cutoff"] == max(allowed, default=None)
        assert r["approved"] == (len(below[r["cutoff"]]) if allowed else 0)
