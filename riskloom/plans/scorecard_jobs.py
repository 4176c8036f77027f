"""Points scorecard: WoE encoding, logistic fit, points scaling, bands and decline reasons.

The fitted WoE tables are small, so encoding is a projection: each feature becomes
one expression (bin by frozen edges, then a literal map from bin to WoE). Scores,
points and decline reasons are per-row expressions; nothing but the bin counts and
the logistic fit shuffles.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import metrics as M
from ..operators import splits as S
from ..operators.woe import WoeEncoder
from ..session import collect_small, materialize, output_dir
from ..sources import tables
from . import loan_reports as LR

BASE_SCORE = 600
BASE_ODDS = 50.0
PDO = 20
# Right-closed band cuts and their labels (540 falls in '<540', 700 in '660-699').
BAND_CUTS = [540, 580, 620, 660, 700]
BAND_LABELS = ["<540", "540-579", "580-619", "620-659", "660-699", "700+"]
DECLINE_CUTOFF = 580


def scaling(base_score: float = BASE_SCORE, base_odds: float = BASE_ODDS, pdo: float = PDO) -> tuple[float, float]:
    """(factor, offset): factor = pdo / ln 2, offset = base_score - factor * ln(base_odds)."""
    factor = pdo / math.log(2)
    return factor, base_score - factor * math.log(base_odds)


@dataclass
class Scorecard:
    features: list[str]
    intercept: float
    coefficients: dict[str, float]
    encoder: WoeEncoder
    bins: DataFrame

    def logit(self) -> Column:
        out = F.lit(self.intercept)
        for f in self.features:
            out = out + F.lit(self.coefficients[f]) * F.col(f"woe_{f}")
        return out

    def with_woe(self, df: DataFrame) -> DataFrame:
        return df.select("*", *[self.encoder.column(f).alias(f"woe_{f}") for f in self.features])

    def feature_points(self, f: str, woe: Column, factor: float) -> Column:
        k = len(self.features)
        return F.bround(-(F.lit(self.coefficients[f]) * woe + F.lit(self.intercept / k)) * factor).cast("long")


def fit_scorecard(loans: DataFrame, min_iv: float = 0.02, C: float = 1.0) -> Scorecard:
    """WoE tables, IV selection and an unweighted, unscaled L2 logistic fit on WoE columns."""
    bins, edges = LR.scorecard_tables(loans)
    kept = [r["feature"] for r in sorted(collect_small(LR.selected_features(bins, min_iv), 1000),
                                         key=lambda r: r["rank"])]
    enc = WoeEncoder.from_tables(bins, edges, kept)
    card = Scorecard(kept, 0.0, {}, enc, bins)
    if not kept:
        return card
    train = materialize(card.with_woe(loans).select("default_flag", *[f"woe_{f}" for f in kept]))
    n = float(train.count())
    assembled = VectorAssembler(inputCols=[f"woe_{f}" for f in kept], outputCol="features").transform(train)
    lr = LogisticRegression(featuresCol="features", labelCol="default_flag", regParam=1.0 / (C * n),
                            elasticNetParam=0.0, standardization=False, maxIter=1000, tol=1e-10).fit(assembled)
    card.intercept = float(lr.intercept)
    card.coefficients = {f: float(c) for f, c in zip(kept, lr.coefficients.toArray())}
    return card


def _card(spark: SparkSession, base_dir: str, intercept: float | None = None,
          coefficients: dict[str, float] | None = None) -> tuple[DataFrame, Scorecard]:
    """The loans and a scorecard: with the given coefficients, or fitted on the loans."""
    loans = tables.loan_book(spark, base_dir)
    if coefficients is None:
        return loans, fit_scorecard(loans)
    bins, edges = LR.scorecard_tables(loans)
    features = list(coefficients)
    return loans, Scorecard(features, float(intercept or 0.0), dict(coefficients),
                            WoeEncoder.from_tables(bins, edges, features), bins)


def scorecard_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Intercept and coefficient of every kept feature of the WoE logistic scorecard."""
    _, card = _card(spark, base_dir)
    rows = [("intercept", card.intercept)] + [(f, card.coefficients[f]) for f in card.features]
    return spark.createDataFrame(rows, "term string, coefficient double")


def points_frame(card: Scorecard, base_score: float = BASE_SCORE) -> DataFrame:
    """(feature, bin_label, n, bad_rate, woe, points, base_score, offset) of the kept features."""
    factor, offset = scaling(base_score)
    b = card.bins.where(F.col("feature").isin(card.features))
    coef = F.create_map(*[x for f in card.features for x in (F.lit(f), F.lit(card.coefficients[f]))]) \
        if card.features else F.create_map()
    k = max(len(card.features), 1)
    pts = F.bround(-(F.element_at(coef, F.col("feature")) * F.col("woe") + F.lit(card.intercept / k)) * factor)
    return b.select("feature", "bin_label", "n", (F.col("n_bad") / F.col("n")).alias("bad_rate"), "woe",
                    pts.cast("long").alias("points"), F.lit(int(base_score)).alias("base_score"),
                    F.lit(offset).alias("offset"))


def points_table(spark: SparkSession, base_dir: str, intercept: float | None = None,
                 coefficients: dict[str, float] | None = None) -> DataFrame:
    """Points per feature bin, for the given coefficients or fitted ones."""
    _, card = _card(spark, base_dir, intercept, coefficients)
    return points_frame(card)


def scored(loans: DataFrame, card: Scorecard) -> DataFrame:
    """Loans with logit, pd and score = round-half-even(offset - factor * logit)."""
    factor, offset = scaling()
    w = card.with_woe(loans)
    logit = card.logit()
    return w.select("*", logit.alias("logit"), (1 / (1 + F.exp(-logit))).alias("pd"),
                    F.bround(F.lit(offset) - F.lit(factor) * logit).cast("long").alias("score"))


def score_applicants(spark: SparkSession, base_dir: str, intercept: float | None = None,
                     coefficients: dict[str, float] | None = None) -> DataFrame:
    """Scorecard score, logit and PD of every loan."""
    loans, card = _card(spark, base_dir, intercept, coefficients)
    return scored(loans, card).select("loan_id", "logit", "pd", "score")


def band_column(score: Column) -> tuple[Column, Column, Column]:
    """(band label, lower bound, upper bound) for right-closed cuts."""
    label = F.when(score <= BAND_CUTS[0], F.lit(BAND_LABELS[0]))
    for i in range(1, len(BAND_CUTS)):
        label = label.when(score <= BAND_CUTS[i], F.lit(BAND_LABELS[i]))
    label = label.otherwise(F.lit(BAND_LABELS[-1]))
    lower = F.lit(None).cast("double")
    upper = F.lit(None).cast("double")
    for i, lab in enumerate(BAND_LABELS):
        lo = float(BAND_CUTS[i - 1]) if i > 0 else None
        hi = float(BAND_CUTS[i]) if i < len(BAND_CUTS) else None
        lower = F.when(label == lab, F.lit(lo).cast("double")).otherwise(lower)
        upper = F.when(label == lab, F.lit(hi).cast("double")).otherwise(upper)
    return label, lower, upper


def band_table(scored_loans: DataFrame) -> DataFrame:
    label, lower, upper = band_column(F.col("score"))
    return (scored_loans.select(label.alias("band"), lower.alias("lower"), upper.alias("upper"), "default_flag")
            .groupBy("band", "lower", "upper")
            .agg(F.count(F.lit(1)).alias("n"), F.avg("default_flag").alias("default_rate")))


def score_bands(spark: SparkSession, base_dir: str, intercept: float | None = None,
                coefficients: dict[str, float] | None = None) -> DataFrame:
    """Loans and default rate per scorecard band."""
    loans, card = _card(spark, base_dir, intercept, coefficients)
    return band_table(scored(loans, card))


def declined_reasons(loans: DataFrame, card: Scorecard, cutoff: int = DECLINE_CUTOFF, top: int = 3) -> DataFrame:
    """(loan_id, reason_rank, feature, shortfall) for loans scoring at or below ``cutoff``.

    shortfall is the feature's best bin points minus the loan's points for that feature; the
    ``top`` largest positive shortfalls are the reasons (ties by feature name). Everything is
    a per-row expression over the loan; only the best points per feature (one number per
    feature) are collected.
    """
    factor, _ = scaling()
    best = {r["feature"]: r["m"] for r in collect_small(
        points_frame(card).groupBy("feature").agg(F.max("points").alias("m")), 10_000)}
    s = scored(loans, card).where(F.col("score") <= cutoff)
    gaps = F.array(*[F.struct((F.lit(int(best.get(f, 0))) - card.feature_points(f, F.col(f"woe_{f}"), factor))
                              .alias("shortfall"), F.lit(f).alias("feature"))
                     for f in card.features]) if card.features else F.array()

    def order(a, b):
        return (F.when(a["shortfall"] > b["shortfall"], F.lit(-1))
                .when(a["shortfall"] < b["shortfall"], F.lit(1))
                .when(a["feature"] < b["feature"], F.lit(-1))
                .when(a["feature"] > b["feature"], F.lit(1)).otherwise(F.lit(0)))

    reasons = F.slice(F.array_sort(F.filter(gaps, lambda g: g["shortfall"] > 0), order), 1, top)
    return (s.select("loan_id", F.posexplode(reasons).alias("i", "r"))
            .select("loan_id", (F.col("i") + 1).cast("int").alias("reason_rank"), F.col("r.feature").alias("feature"),
                    F.col("r.shortfall").cast("long").alias("shortfall")))


def decline_reasons(spark: SparkSession, base_dir: str, cutoff: int = DECLINE_CUTOFF, top: int = 3,
                    intercept: float | None = None, coefficients: dict[str, float] | None = None) -> DataFrame:
    """Top reasons of each declined loan: features with the largest points shortfall against
    the feature's best bin (ties by feature name)."""
    loans, card = _card(spark, base_dir, intercept, coefficients)
    return declined_reasons(loans, card, cutoff, top)


def scorecard_job(spark: SparkSession, base_dir: str, test_fraction: float = 0.25, seed: int = 42,
                  out_dir: str | None = None) -> DataFrame:
    """End-to-end scorecard fitted on a stratified 75% of loans and banded over the whole book.

    Writes WoE tables, the IV ranking, the points table, scored loans and the classifier
    report on train and test under ``out_dir``.
    """
    out_dir = out_dir or output_dir(spark, "scorecard_job")
    loans = tables.loan_book(spark, base_dir)
    split = materialize(S.stratified_split(loans, "loan_id", "default_flag", test_fraction, seed))
    train = split.where(F.col("split") == "train")
    card = fit_scorecard(train)
    card.bins.write.mode("overwrite").parquet(f"{out_dir}/woe_tables")
    LR.selected_features(card.bins, 0.0).write.mode("overwrite").parquet(f"{out_dir}/iv_ranking")
    points_frame(card).write.mode("overwrite").parquet(f"{out_dir}/points_table")
    book = materialize(scored(split, card).select("loan_id", "split", "default_flag", "logit", "pd", "score"))
    book.write.mode("overwrite").parquet(f"{out_dir}/scored_loans")
    ladder = M.score_ladder(book.select("split", F.col("pd").alias("score"), F.col("default_flag").alias("label")),
                            ["split"])
    M.classifier_report(ladder, 0.5, ["split"]).write.mode("overwrite").parquet(f"{out_dir}/classifier_report")
    return band_table(book)
