import math

import pytest
from pyspark.sql import functions as F

from riskloom.operators import ecl as E
from riskloom.plans import ecl_reports, oracle

from .helpers import assert_frames_match, duck


def _book(spark, rows):
    schema = ("loan_id string, stage int, pd_12m double, lgd double, loan_amount double, "
              "interest_rate double, term_months int")
    return spark.createDataFrame(rows, schema)


def test_known_loans(spark):
    # Four loans with answers worked out by hand at a 5% discount rate.
    rows = [("a", 1, 0.05, 0.40, 10000.0, 12.0, 24), ("b", 2, 0.10, 0.50, 12000.0, 0.0, 36),
            ("c", 1, 0.02, 0.60, 5000.0, 6.0, 12), ("d", 3, 0.30, 0.45, 8000.0, 9.0, 60)]
    out = {r.loan_id: r for r in E.loan_ecl(_book(spark, rows)).collect()}
    assert math.isclose(out["a"].ecl_12m, 154.513796, rel_tol=1e-8)
    assert math.isclose(out["a"].ecl_lifetime, 206.797094, rel_tol=1e-8)
    assert math.isclose(out["b"].ecl_lifetime, 836.859455, rel_tol=1e-8)
    assert math.isclose(out["b"].ecl, 836.859455, rel_tol=1e-8)
    assert math.isclose(out["c"].ecl_12m, out["c"].ecl_lifetime, rel_tol=1e-12)
    assert math.isclose(out["d"].ecl_12m, 980.495169, rel_tol=1e-8)
    assert out["d"].ecl == pytest.approx(3600.0)


def test_ecl_bounds_and_curves(spark, small_dir):
    ecl = ecl_reports.loan_ecl(spark, small_dir).toPandas()
    assert (ecl.ecl_12m <= ecl.ecl_lifetime + 1e-9).all()
    assert (ecl.ecl_lifetime <= ecl.lgd * ecl.exposure + 1e-9).all()
    marg = ecl_reports.marginal_pd_curve(spark, small_dir)
    cum = ecl_reports.cumulative_pd_curve(spark, small_dir)
    j = (marg.groupBy("loan_id").agg(F.sum("marginal_pd").alias("s"), F.max("month").alias("m"))
         .join(cum, ["loan_id"]).where(F.col("month") == F.col("m")))
    for r in j.collect():
        assert math.isclose(r.s, r.cumulative_pd, rel_tol=1e-9, abs_tol=1e-12)


def test_stage_edge_cases(spark):
    rows = [("x", 0, 0.2, 0.1, 0), ("y", 0, 0.2, 0.09, 0), ("z", 0, 0.2, None, 0),
            ("w", 0, 0.01, 0.01, 2), ("v", 1, 0.0, 0.5, 0), ("u", 0, 0.5, 0.0, 0)]
    df = spark.createDataFrame(rows, "loan_id string, default_flag int, pd_12m double, "
                                     "pd_origination double, num_delinquencies_2y int")
    got = {r.loan_id: r.stage for r in E.ifrs9_stage(df).collect()}
    assert got == {"x": 2, "y": 2, "z": 1, "w": 2, "v": 3, "u": 2}


@pytest.mark.parametrize("name,key", [("loan_ecl", ["loan_id"]), ("ecl_stage_summary", ["stage"]),
                                      ("ecl_portfolio_totals", ["stage"]), ("segment_lgd", ["loan_id"]),
                                      ("ifrs9_stage", ["loan_id"])])
def test_matches_reference_sql(spark, mid_dir, name, key):
    expected = duck(mid_dir, oracle.with_views(name))
    got = getattr(ecl_reports, name)(spark, mid_dir)
    assert_frames_match(got, expected, key)


def _month_by_month(pd_12m, amount, rate_pct, term, months, d=0.05):
    """Direct summation with the balance carried forward month by month."""
    h = 1 - (1 - pd_12m) ** (1 / 12)
    r = rate_pct / 1200
    pay = amount / term if r == 0 else amount * r / (1 - (1 + r) ** -term)
    bal, total = amount, 0.0
    for t in range(1, months + 1):
        total += h * (1 - h) ** (t - 1) * bal * (1 + d) ** (-t / 12)
        bal = bal - (pay - bal * r)
    return total


def test_closed_form_sums_match_direct_summation(spark):
    # Rates include zero and a rate whose growth nearly cancels survival and discount.
    near_one_rate = 1200 * ((1 / ((1 - 0.0005) ** (1 / 12) * 1.05 ** (-1 / 12))) - 1)
    cases = [(pd_, a, r, n) for pd_ in (0.0, 1e-9, 0.0005, 0.03, 0.4, 0.999999, 1.0)
             for a, r, n in ((10_000.0, 0.0, 12), (25_000.0, 6.5, 36), (150_000.0, 29.9, 84),
                             (5_000.0, near_one_rate, 60), (1_000.0, 2.0, 1))]
    df = spark.createDataFrame(cases, "pd_12m double, loan_amount double, interest_rate double, term_months int")
    term = F.col("term_months")
    got = df.select("*", E.discounted_loss_sum(F.col("pd_12m"), F.col("loan_amount"), F.col("interest_rate"),
                                               term, F.least(term, F.lit(12)), 0.05).alias("s12"),
                    E.discounted_loss_sum(F.col("pd_12m"), F.col("loan_amount"), F.col("interest_rate"),
                                          term, term, 0.05).alias("sl")).collect()
    for row in got:
        args = (row.pd_12m, row.loan_amount, row.interest_rate, row.term_months)
        want12 = _month_by_month(*args, min(12, row.term_months))
        wantl = _month_by_month(*args, row.term_months)
        assert row.s12 == pytest.approx(want12, rel=1e-9, abs=1e-6)
        assert row.sl == pytest.approx(wantl, rel=1e-9, abs=1e-6)
