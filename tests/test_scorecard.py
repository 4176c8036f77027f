"""Points scorecard: fit properties, and points, scores, bands and decline reasons for given
coefficients checked against a brute-force computation over the reference WoE tables."""

import math

import numpy as np
import pandas as pd
import pytest

from riskloom.operators import metrics as M
from riskloom.plans import oracle
from riskloom.plans import scorecard_jobs as SC
from riskloom.sources import tables
from pyspark.sql import functions as F

from .helpers import duck


@pytest.fixture(scope="module")
def fitted(spark, mid_dir):
    loans = tables.loan_book(spark, mid_dir)
    return loans, SC.fit_scorecard(loans)


@pytest.fixture(scope="module")
def given(fitted):
    loans, card = fitted
    coef = {f: -0.9 - 0.05 * i for i, f in enumerate(card.features)}
    fixed = SC.Scorecard(card.features, -1.8, coef, card.encoder, card.bins)
    return loans, fixed


def test_fit_has_negative_coefficients_and_beats_single_features(spark, fitted):
    loans, card = fitted
    assert card.features
    assert all(card.coefficients[f] < 0 for f in card.features[:3])
    scored = SC.scored(loans, card).select(F.lit("card").alias("m"), F.col("logit").alias("score"),
                                           F.col("default_flag").alias("label"))
    auc = M.ranking_summary(M.score_ladder(scored, ["m"]), ["m"]).collect()[0]["auc_roc"]
    best = 0.0
    for f in card.features:
        one = card.with_woe(loans).select(F.lit(f).alias("m"), (-F.col(f"woe_{f}")).alias("score"),
                                          F.col("default_flag").alias("label"))
        best = max(best, M.ranking_summary(M.score_ladder(one, ["m"]), ["m"]).collect()[0]["auc_roc"])
    assert auc > best - 0.01


def _brute(mid_dir, card):
    factor = 20 / math.log(2)
    offset = 600 - factor * math.log(50)
    woe = duck(mid_dir, oracle.with_views("woe_transform"))
    woe = woe[woe.feature.isin(card.features)]
    wide = woe.pivot(index="loan_id", columns="feature", values="woe")
    logit = card.intercept + sum(card.coefficients[f] * wide[f] for f in card.features)
    scores = pd.DataFrame({"loan_id": wide.index, "logit": logit.values,
                           "score": np.round(offset - factor * logit.values).astype(np.int64)})
    bins = duck(mid_dir, oracle.with_views("woe_tables"))
    bins = bins[bins.feature.isin(card.features)].copy()
    k = len(card.features)
    bins["points"] = np.round(-(bins.feature.map(card.coefficients) * bins.woe + card.intercept / k) * factor)
    return factor, wide, scores, bins


def test_scores_and_points_match_brute_force(spark, mid_dir, given):
    loans, card = given
    _, _, expected, bins = _brute(mid_dir, card)
    got = SC.scored(loans, card).select("loan_id", "logit", "score").toPandas().set_index("loan_id")
    exp = expected.set_index("loan_id").loc[got.index]
    assert np.allclose(got.logit.values, exp.logit.values, rtol=1e-9, atol=1e-9)
    assert (got.score.values == exp.score.values).all()
    pts = SC.points_frame(card).toPandas().set_index(["feature", "bin_label"])
    want = bins.set_index(["feature", "bin_label"]).loc[pts.index]
    assert (pts.points.values == want.points.values.astype(np.int64)).all()
    assert (pts.base_score == 600).all()


def test_bands_match_brute_force(spark, mid_dir, given):
    loans, card = given
    _, _, expected, _ = _brute(mid_dir, card)
    flags = loans.select("loan_id", "default_flag").toPandas().set_index("loan_id")
    expected = expected.join(flags, on="loan_id")
    cuts = [-np.inf, 540, 580, 620, 660, 700, np.inf]
    expected["band"] = pd.cut(expected.score, cuts, right=True, labels=SC.BAND_LABELS).astype(str)
    want = expected.groupby("band").agg(n=("score", "size"), default_rate=("default_flag", "mean"))
    got = SC.band_table(SC.scored(loans, card)).toPandas().set_index("band")
    assert set(got.index) == set(want.index)
    for b in got.index:
        assert got.loc[b, "n"] == want.loc[b, "n"]
        assert got.loc[b, "default_rate"] == pytest.approx(want.loc[b, "default_rate"])


def test_band_edges_are_right_closed(spark):
    df = spark.createDataFrame([(540, 0), (541, 1), (700, 0), (701, 1)], "score long, default_flag int")
    got = {r.band: (r.lower, r.upper, r.n) for r in SC.band_table(df).collect()}
    assert got == {"<540": (None, 540.0, 1), "540-579": (540.0, 580.0, 1), "660-699": (660.0, 700.0, 1),
                   "700+": (700.0, None, 1)}


def test_decline_reasons_match_brute_force(spark, mid_dir, given):
    loans, card = given
    factor, wide, scores, bins = _brute(mid_dir, card)
    k = len(card.features)
    best = bins.groupby("feature").points.max()
    declined = scores[scores.score <= 580].loan_id
    want = {}
    for loan in declined:
        gaps = []
        for f in card.features:
            pts = np.round(-(card.coefficients[f] * wide.loc[loan, f] + card.intercept / k) * factor)
            gap = int(best[f] - pts)
            if gap > 0:
                gaps.append((-gap, f))
        for i, (g, f) in enumerate(sorted(gaps)[:3]):
            want[(loan, i + 1)] = (f, -g)
    got = {(r.loan_id, r.reason_rank): (r.feature, r.shortfall)
           for r in SC.declined_reasons(loans, card).collect()}
    assert got == want
    assert len(got) > 0
