import os

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from riskloom.plans import loan_reports, oracle, sink_jobs
from riskloom.sources import tables
from riskloom.sources.score_table import ScoreTable
from riskloom.streaming import card_stream

from .helpers import assert_frames_match, duck


def test_stream_velocity_equals_batch(spark, mid_dir, scratch_dir):
    got = card_stream.stream_velocity_features(spark, mid_dir, out_dir=scratch_dir).select(
        "transaction_id", F.col("txn_count_1h").alias("s1"), F.col("txn_count_24h").alias("s24"),
        F.col("amount_sum_24h").alias("sa"))
    batch = loan_reports.velocity_features(spark, mid_dir).select(
        "transaction_id", F.col("txn_count_1h").alias("b1"), F.col("txn_count_24h").alias("b24"),
        F.col("amount_sum_24h").alias("ba"))
    j = got.join(batch, on="transaction_id", how="full_outer")
    assert j.where(F.col("s1").isNull() | F.col("b1").isNull()).count() == 0
    bad = j.where((F.col("s1") != F.col("b1")) | (F.col("s24") != F.col("b24")) | (F.abs(F.col("sa") - F.col("ba")) > 1e-6))
    assert bad.count() == 0


def deliver(source: str, folder: str, parts: range, n: int = 6) -> None:
    """Write some of ``n`` deliveries of the payments in ``source``, in the order of their arrival.

    Made up for the test: every seventh payment comes up to three days late, every fiftieth twice.
    """
    rows = pq.read_table(os.path.join(source, "card_transactions.parquet"))
    place, time = np.arange(len(rows)), rows["timestamp"].to_numpy().astype("datetime64[s]").astype("int64")
    late = np.where(place % 7 == 0, place * 7919 % (3 * 86400), 0)
    arrival = np.concatenate([time + late, time[::50] + 3 * 86400])
    place = np.concatenate([place, place[::50]])
    for part, own in enumerate(np.array_split(place[np.argsort(arrival, kind="stable")], n)):
        if part in parts:
            path = os.path.join(folder, f"card_transactions_{part}.parquet")
            pq.write_table(rows.take(own), path)
            os.utime(path, (1_700_000_000 + part, 1_700_000_000 + part))


def test_velocity_over_late_deliveries_and_a_restart_equals_batch(spark, small_dir, scratch_dir):
    feed, out = os.path.join(scratch_dir, "feed"), os.path.join(scratch_dir, "out")
    os.mkdir(feed)
    for parts in (range(4), range(4, 6)):
        deliver(small_dir, feed, parts)
        got = card_stream.stream_velocity_features(spark, feed, out_dir=out, files_per_trigger=1)
    got = got.drop("customer_id", "timestamp")
    batch = loan_reports.velocity_features(spark, small_dir).select(*got.columns)
    assert_frames_match(got, batch.toPandas(), ["transaction_id"])


def test_stream_ingest_matches_batch_and_restarts(spark, mid_dir, scratch_dir):
    first = card_stream.stream_transaction_ingest(spark, mid_dir, out_dir=scratch_dir)
    n1 = first.count()
    again = card_stream.stream_transaction_ingest(spark, mid_dir, out_dir=scratch_dir)
    assert again.count() == n1
    batch = sink_jobs.ingest_card_transactions(spark, mid_dir, out_dir=os.path.join(scratch_dir, "batch")).drop("txn_date")
    assert_frames_match(again, batch.toPandas(), ["transaction_id"])


def test_batch_ingest_is_idempotent_and_quarantines(spark, data_root, scratch_dir):
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables")
    a = sink_jobs.ingest_loan_book(spark, odd, out_dir=scratch_dir).toPandas()
    b = sink_jobs.ingest_loan_book(spark, odd, out_dir=scratch_dir).toPandas()
    assert len(a) == len(b) and a["loan_id"].is_unique
    assert set(a["home_ownership"].dropna()) <= {"RENT", "MORTGAGE", "OWN", "OTHER"}
    raw = tables.loan_book(spark, odd).count()
    quarantined = spark.read.parquet(os.path.join(scratch_dir, "quarantine")).count()
    assert len(a) + quarantined == raw


def test_csv_round_trip(spark, mid_dir, scratch_dir):
    back = sink_jobs.export_transactions_csv(spark, mid_dir, out_dir=scratch_dir)
    src = tables.distinct_transactions(tables.card_transactions(spark, mid_dir))
    pdf = back.toPandas().sort_values("pos")
    assert list(pdf["pos"]) == list(range(1, len(pdf) + 1))
    assert_frames_match(back.drop("pos"), src.toPandas(), ["transaction_id"])


def test_export_bounds_the_rows_of_each_file(spark, mid_dir, scratch_dir, monkeypatch):
    monkeypatch.setattr(sink_jobs, "EXPORT_ROWS", 500, raising=False)
    back = sink_jobs.export_transactions_csv(spark, mid_dir, out_dir=scratch_dir)
    name = F.col("_metadata.file_name")
    files = (tables.read_csv_table(spark, f"{scratch_dir}/transactions_csv", "card_transactions").groupBy(name.alias("file"))
             .agg(F.count("*").alias("n"), F.min("timestamp").alias("first"), F.max("timestamp").alias("last")).orderBy("file").collect())
    assert sum(f["n"] for f in files) == back.count()
    assert max(f["n"] for f in files) <= 1500
    assert all(a["last"] <= b["first"] for a, b in zip(files, files[1:]))
    assert sorted(r["pos"] for r in back.select("pos").collect()) == list(range(1, back.count() + 1))


def test_score_merge_is_order_free_and_idempotent(spark, mid_dir, scratch_dir):
    log = tables.model_scores(spark, mid_dir)
    halves = [log.where(F.col("score_id") % 2 == i) for i in (0, 1)]
    results = {}
    for name, order in (("one", halves), ("two", halves[::-1]), ("twice", [*halves, halves[0]])):
        table = ScoreTable.create(spark, f"{scratch_dir}/{name}", 8)
        for half in order:
            table.merge(half)
        results[name] = table.read()
    expected = results["one"].toPandas()
    assert_frames_match(results["two"], expected, ["model_name", "entity_id"])
    assert_frames_match(results["twice"], expected, ["model_name", "entity_id"])


def test_run_summary_round_trip(spark, mid_dir, scratch_dir):
    back = sink_jobs.ecl_run_summary(spark, mid_dir, out_dir=scratch_dir).collect()
    assert len(back) == 1
    row = back[0]
    assert [s.stage for s in row.stages] == sorted(s.stage for s in row.stages)
    assert row.total_loans == sum(s.n_loans for s in row.stages)
    assert abs(sum(s.share_of_ecl for s in row.stages) - 1) < 1e-9


@pytest.mark.parametrize("name,key", [("upsert_current_scores", ["model_name", "entity_id"]),
                                      ("export_transactions_csv", ["transaction_id"])])
def test_sinks_match_reference_sql(spark, mid_dir, name, key):
    expected = duck(mid_dir, oracle.with_views(name))
    got = getattr(sink_jobs, name)(spark, mid_dir)
    assert_frames_match(got, expected, key, rel=1e-12)
