import os

import pytest
from pyspark.sql import functions as F

from riskloom.operators import splits as S
from riskloom.plans import loan_reports, oracle
from riskloom.sources import tables as tables_mod

from .helpers import assert_frames_match, duck

SQL_CHECKED = [
    ("sample_profile", ["split"]), ("monthly_default_rate", ["month_end"]), ("lgd_profile", ["n"]),
    ("class_weights", ["loan_id"]), ("defaulted_population", ["loan_id"]), ("oot_split_months", ["loan_id"]),
    ("application_features", ["application_id"]), ("transaction_features", ["transaction_id"]),
    ("velocity_features", ["transaction_id"]), ("quantile_bins", ["feature", "bin"]),
    ("woe_numeric", ["feature", "bin"]), ("woe_categorical", ["feature", "level"]),
    ("woe_tables", ["feature", "bin_label"]), ("iv_ranking", ["feature"]), ("iv_selection", ["feature"]),
    ("woe_transform", ["loan_id", "feature"]), ("psi", ["model_name"]), ("feature_psi", ["feature"]),
    ("oot_split_days", ["transaction_id"]), ("standardize", ["loan_id", "feature"]),
    ("one_hot", ["loan_id", "indicator"]), ("transaction_sample_profile", ["split"]),
    ("application_sample_profile", ["split"]),
]


@pytest.mark.parametrize("name,key", SQL_CHECKED)
def test_matches_reference_sql(spark, mid_dir, name, key):
    expected = duck(mid_dir, oracle.with_views(name))
    got = getattr(loan_reports, name)(spark, mid_dir)
    assert_frames_match(got, expected, key, rel=1e-9)


@pytest.mark.parametrize("name,key", SQL_CHECKED)
def test_odd_rows_match_reference_sql(spark, data_root, name, key):
    folder = os.path.join(data_root, "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd tables")
    expected = duck(folder, oracle.with_views(name))
    got = getattr(loan_reports, name)(spark, folder)
    assert_frames_match(got, expected, key, rel=1e-9)


def test_stratified_split_quota_and_rerun(spark):
    rows = [(f"k{i:04d}", int(i % 7 == 0)) for i in range(503)]
    df = spark.createDataFrame(rows, "loan_id string, default_flag int")
    a = S.stratified_split(df, "loan_id", "default_flag", 0.2, seed=7)
    counts = {r.default_flag: r["count"] for r in a.where(F.col("split") == "test").groupBy("default_flag").count().collect()}
    pos = sum(1 for _, y in rows if y == 1)
    neg = len(rows) - pos
    assert counts == {1: S.ceil_fraction(pos, 0.2), 0: S.ceil_fraction(neg, 0.2)}
    b = S.stratified_split(df.repartition(5), "loan_id", "default_flag", 0.2, seed=7)
    ta = {r.loan_id for r in a.where("split = 'test'").collect()}
    tb = {r.loan_id for r in b.where("split = 'test'").collect()}
    assert ta == tb


def test_one_hot_and_standardize(spark, mid_dir):
    oh = loan_reports.one_hot(spark, mid_dir)
    names = {r.indicator for r in oh.select("indicator").distinct().collect()}
    assert "home_ownership_MORTGAGE" not in names and "home_ownership_RENT" in names
    assert "loan_purpose_credit_card" not in names
    per_loan = oh.where(F.col("indicator").startswith("home_ownership")).groupBy("loan_id").agg(F.sum("value").alias("s"))
    assert per_loan.where("s > 1").count() == 0
    st = loan_reports.standardize(spark, mid_dir).groupBy("feature").agg(F.avg("value").alias("m"),
                                                                        F.stddev_pop("value").alias("s"))
    for r in st.collect():
        assert abs(r.m) < 1e-9 and abs(r.s - 1) < 1e-9


def test_woe_transform_maps_out_of_range_to_zero(spark):
    from riskloom.operators import woe as W
    train = spark.createDataFrame([(f"t{i}", float(i), "A" if i % 2 else "B", int(i % 3 == 0)) for i in range(40)],
                                  "loan_id string, x double, c string, default_flag int")
    bins, edges = W.woe_tables(train, "loan_id", "default_flag", ["x"], ["c"], q=4)
    new = spark.createDataFrame([("a", -5.0, "A"), ("b", 100.0, "Z"), ("c", None, None), ("d", 0.0, "B")],
                                "loan_id string, x double, c string")
    got = {(r.loan_id, r.feature): r.woe for r in W.woe_encode(new, "loan_id", bins, edges, ["x"], ["c"]).collect()}
    assert got[("a", "x")] == 0.0 and got[("b", "x")] == 0.0 and got[("c", "x")] == 0.0
    assert got[("b", "c")] == 0.0 and got[("c", "c")] == 0.0
    first = [r.woe for r in bins.collect() if r.feature == "x" and r.bin_label == "0"][0]
    assert got[("d", "x")] == pytest.approx(first)


def test_known_woe(spark):
    from riskloom.operators import woe as W
    rows = [("A", 0)] * 8 + [("A", 1)] * 2 + [("B", 0)] * 2 + [("B", 1)] * 3 + [("C", 0)] * 5
    df = spark.createDataFrame([(f"k{i}", lvl, y) for i, (lvl, y) in enumerate(rows)],
                               "loan_id string, c string, default_flag int")
    out = {r.level: r for r in W.woe_categorical(df, "loan_id", "default_flag", ["c"]).collect()}
    assert out["A"].woe == pytest.approx(0.287682, abs=1e-6)
    assert out["B"].woe == pytest.approx(-1.504077, abs=1e-6)
    assert out["C"].woe == pytest.approx(12.716898, abs=1e-6)
    assert sum(r.iv_bin for r in out.values()) == pytest.approx(4.979214, abs=1e-6)


def test_approx_quantile_bins_rank_error_and_exact_counts(spark, mid_dir):
    got = loan_reports.approx_quantile_bins(spark, mid_dir).toPandas()
    amounts = (tables_mod.distinct_transactions(tables_mod.card_transactions(spark, mid_dir))
               .select("amount").toPandas().amount.to_numpy())
    n = len(amounts)
    assert list(got.level) == pytest.approx([i / 10 for i in range(1, 10)])
    for row in got.itertuples():
        below = int((amounts <= row.edge).sum())
        assert row.n_below == below
        assert abs(below - row.level * n) <= 0.001 * n
