"""Loan-book, application and payment-feed reports: samples, splits, features, binning and drift.

Each function takes a session and the folder holding the tables and returns the
report as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.quantiles import approx_quantiles, exact_quantiles
from ..operators.monotone_bins import monotone_woe_bins as merge_bins
from ..operators import drift as D
from ..operators import features as FE
from ..operators import splits as S
from ..operators import woe as W
from ..session import collect_small, freeze, materialize
from ..sources import tables
from ..sources.scores import PD_MODELS, current_scores
from ..sources.tables import CATEGORICAL_LOAN_FEATURES, NUMERIC_LOAN_FEATURES, distinct_transactions

CURE_THRESHOLD = 0.25
NEAR_ZERO_LGD = 0.05
SCORECARD_NUMERIC = [f for f in NUMERIC_LOAN_FEATURES if f != "term_months"]


def _loans(spark, base_dir):
    return tables.loan_book(spark, base_dir)


def defaulted_population(spark: SparkSession, base_dir: str, cure_threshold: float = CURE_THRESHOLD) -> DataFrame:
    """Defaulted loans with a realised loss, a cured flag and the severity-sample flag."""
    d = _loans(spark, base_dir).where((F.col("default_flag") == 1) & F.col("loss_given_default").isNotNull()
                                      & ~F.isnan("loss_given_default"))
    cured = (F.col("loss_given_default") <= cure_threshold).cast("int")
    return d.select("loan_id", "loss_given_default", cured.alias("cured"), (1 - cured).alias("severity_sample"))


def oot_split_months(spark: SparkSession, base_dir: str, months: int = 6) -> DataFrame:
    """Out-of-time split of the loan book by calendar months."""
    return S.oot_split_months(_loans(spark, base_dir), "origination_date", months) \
        .select("loan_id", "origination_date", "split", "cutoff")


def oot_split_days(spark: SparkSession, base_dir: str, days: int = 14) -> DataFrame:
    """Out-of-time split of distinct card payments by days before the latest payment."""
    txns = distinct_transactions(tables.card_transactions(spark, base_dir))
    return S.oot_split_days(txns, "timestamp", days).select("transaction_id", "timestamp", "split", "cutoff")


def stratified_split(spark: SparkSession, base_dir: str, test_fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """Seeded holdout of the loan book keeping the default share."""
    loans = _loans(spark, base_dir).select("loan_id", "default_flag")
    return S.stratified_split(loans, "loan_id", "default_flag", test_fraction, seed) \
        .select("loan_id", "default_flag", "split")


def class_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ratio and balanced sample weights of every loan."""
    loans = _loans(spark, base_dir).select("loan_id", "default_flag")
    return S.class_weights(loans, "default_flag")


def standardize(spark: SparkSession, base_dir: str) -> DataFrame:
    """Numeric loan inputs standardised with means and population sds (long form)."""
    loans = _loans(spark, base_dir)
    stats = FE.column_stats(loans, NUMERIC_LOAN_FEATURES)
    cols = FE.standardized(NUMERIC_LOAN_FEATURES, stats)
    return FE.long_form(loans, "loan_id", cols)


def _loan_categories():
    return {"home_ownership": FE.clean_ownership(F.col("home_ownership")), "loan_purpose": F.col("loan_purpose")}


def one_hot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Indicators of the loan categories, first level dropped (long form)."""
    loans = _loans(spark, base_dir)
    cats = _loan_categories()
    levels = FE.category_levels(loans, cats)
    cols = FE.one_hot_columns(cats, levels)
    return FE.long_form(loans, "loan_id", cols, "indicator", "value").withColumn("value", F.col("value").cast("int"))


def transaction_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Night flag, high-amount flag against the exact 95th percentile, and log amount per payment."""
    out = FE.transaction_features(tables.card_transactions(spark, base_dir))
    return out.select("transaction_id", "is_night", "high_amount", "amount_log", "p95")


def application_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nine identity-risk features per credit application."""
    out = FE.application_features(tables.loan_applications(spark, base_dir))
    return out.select("application_id", "new_email", "new_phone", "new_address", "new_employer",
                      "high_inquiries", "income_age_ratio", "young_high_income", "log_income",
                      "identity_mismatch_score")


def velocity_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-card payment counts over the last hour and day, and amount over the last day."""
    txns = distinct_transactions(tables.card_transactions(spark, base_dir))
    return FE.velocity_features(txns).select("transaction_id", "txn_count_1h", "txn_count_24h",
                                             "amount_sum_24h", "velocity_score")


def card_history_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each payment against its card's whole history: time since the last one, amount, merchant and past fraud."""
    return FE.card_history(distinct_transactions(tables.card_transactions(spark, base_dir)))


def sample_profile(spark: SparkSession, base_dir: str, months: int = 6) -> DataFrame:
    """Size, default rate, date range and exposure overall and per out-of-time split."""
    split = S.oot_split_months(_loans(spark, base_dir), "origination_date", months)
    agg = split.rollup("split").agg(
        F.count(F.lit(1)).alias("n"), F.sum("default_flag").cast("long").alias("n_default"),
        F.min("origination_date").alias("first_date"), F.max("origination_date").alias("last_date"),
        F.sum("loan_amount").alias("exposure"), F.grouping("split").alias("__all"))
    return agg.select(F.when(F.col("__all") == 1, F.lit("all")).otherwise(F.col("split")).alias("split"),
                      "n", "n_default", (F.col("n_default") / F.col("n")).alias("default_rate"),
                      "first_date", "last_date", "exposure")


def transaction_sample_profile(spark: SparkSession, base_dir: str, days: int = 14) -> DataFrame:
    """Size, fraud rate, time range and payment volume of the card feed, overall and per
    out-of-time split (the last ``days`` days before the latest payment); copies count once."""
    txns = distinct_transactions(tables.card_transactions(spark, base_dir)).where(F.col("timestamp").isNotNull())
    split = S.oot_split_days(txns, "timestamp", days)
    agg = split.rollup("split").agg(
        F.count(F.lit(1)).alias("n"), F.sum("is_fraud").cast("long").alias("n_fraud"),
        F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"),
        F.sum("amount").alias("amount"), F.grouping("split").alias("__all"))
    return agg.select(F.when(F.col("__all") == 1, F.lit("all")).otherwise(F.col("split")).alias("split"),
                      "n", "n_fraud", (F.col("n_fraud") / F.col("n")).alias("fraud_rate"),
                      "first_ts", "last_ts", "amount")


def application_sample_profile(spark: SparkSession, base_dir: str, days: int = 60) -> DataFrame:
    """Size, fraud rate and date range of credit applications, overall and per out-of-time
    split (applications after the latest date minus ``days`` days are held out)."""
    apps = tables.loan_applications(spark, base_dir)
    split = S.oot_split_days_date(apps, "application_date", days)
    agg = split.rollup("split").agg(
        F.count(F.lit(1)).alias("n"), F.sum("fraud_flag").cast("long").alias("n_fraud"),
        F.min("application_date").alias("first_date"), F.max("application_date").alias("last_date"),
        F.grouping("split").alias("__all"))
    return agg.select(F.when(F.col("__all") == 1, F.lit("all")).otherwise(F.col("split")).alias("split"),
                      "n", "n_fraud", (F.col("n_fraud") / F.col("n")).alias("fraud_rate"),
                      "first_date", "last_date")


def monthly_default_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Default rate per origination month, with every month of the range listed."""
    loans = _loans(spark, base_dir).select(F.last_day("origination_date").alias("month_end"), "default_flag")
    per_month = loans.groupBy("month_end").agg(F.count(F.lit(1)).alias("n"),
                                                F.avg("default_flag").alias("default_rate"))
    bounds = collect_small(loans.agg(F.min("month_end").alias("a"), F.max("month_end").alias("b")), 1)[0]
    if bounds["a"] is None:
        return per_month
    months = spark.range(1).select(F.explode(F.sequence(
        F.lit(bounds["a"]).cast("date"), F.lit(bounds["b"]).cast("date"),
        F.expr("interval 1 month"))).alias("d")).select(F.last_day("d").alias("month_end"))
    j = months.join(F.broadcast(freeze(per_month, 100_000)), on="month_end", how="left")
    return j.select("month_end", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"), "default_rate")


def lgd_profile(spark: SparkSession, base_dir: str, near_zero: float = NEAR_ZERO_LGD) -> DataFrame:
    """Count, mean, exact median and near-zero share of realised LGD among defaults."""
    d = _loans(spark, base_dir).where((F.col("default_flag") == 1) & F.col("loss_given_default").isNotNull()
                                      & ~F.isnan("loss_given_default"))
    med = collect_small(exact_quantiles(d, "loss_given_default", [0.5]), 1)
    median = med[0]["quantile"] if med else None
    return d.agg(F.count(F.lit(1)).alias("n"), F.avg("loss_given_default").alias("mean_lgd"),
                 F.lit(median).cast("double").alias("median_lgd"),
                 F.avg((F.col("loss_given_default") <= near_zero).cast("double")).alias("share_near_zero"))


def quantile_bins(spark: SparkSession, base_dir: str, q: int = 10) -> DataFrame:
    """Quantile bin edges and counts of every numeric loan input (right-closed bins)."""
    long = W.numeric_long(_loans(spark, base_dir), "loan_id", "default_flag", NUMERIC_LOAN_FEATURES)
    return W.quantile_bin_counts(long, q).select("feature", F.col("bin").cast("int"), "lower", "upper", "n")


def approx_quantile_bins(spark: SparkSession, base_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate decile edges of payment amounts (rank error within N / accuracy) with exact
    counts of amounts at or below each edge."""
    txns = distinct_transactions(tables.card_transactions(spark, base_dir)).select("amount")
    levels = [i / 10 for i in range(1, 10)]
    edges = collect_small(approx_quantiles(txns, "amount", levels, accuracy=accuracy), 100)
    edges = sorted((r["prob"], r["quantile"]) for r in edges)
    counts = collect_small(txns.agg(*[F.sum((F.col("amount") <= F.lit(e)).cast("long")).alias(f"c{i}")
                                      for i, (_, e) in enumerate(edges)]), 1)[0]
    rows = [(float(p), float(e), int(counts[f"c{i}"] or 0)) for i, (p, e) in enumerate(edges)]
    return spark.createDataFrame(rows, "level double, edge double, n_below bigint")


def woe_numeric(spark: SparkSession, base_dir: str, q: int = 10) -> DataFrame:
    """WoE and IV per quantile bin of the numeric loan inputs."""
    return W.woe_numeric(_loans(spark, base_dir), "loan_id", "default_flag", NUMERIC_LOAN_FEATURES, q)


def monotone_woe_bins(spark: SparkSession, base_dir: str, q: int = 20) -> DataFrame:
    """Merged quantile bins of the numeric loan inputs whose default rate only rises or only falls."""
    return merge_bins(woe_numeric(spark, base_dir, q))


def woe_categorical(spark: SparkSession, base_dir: str) -> DataFrame:
    """WoE and IV per stored level of the loan categories."""
    return W.woe_categorical(_loans(spark, base_dir), "loan_id", "default_flag", CATEGORICAL_LOAN_FEATURES)


def scorecard_tables(loans: DataFrame):
    """(bin table, numeric edges) of the scorecard: 8 quantile bins, category levels as stored."""
    return W.woe_tables(loans, "loan_id", "default_flag", SCORECARD_NUMERIC, CATEGORICAL_LOAN_FEATURES, q=8)


def woe_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """All scorecard WoE bin tables in one pass."""
    bins, _ = scorecard_tables(_loans(spark, base_dir))
    return bins


def _feature_types(numeric, categorical):
    out = {f: "numeric" for f in numeric}
    out.update({f: "categorical" for f in categorical})
    return out


def iv_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    """Information value of every loan feature, ranked and labelled by strength."""
    loans = _loans(spark, base_dir)
    num = W.woe_numeric(loans, "loan_id", "default_flag", NUMERIC_LOAN_FEATURES, 10).select("feature", "iv_bin")
    cat = W.woe_categorical(loans, "loan_id", "default_flag", CATEGORICAL_LOAN_FEATURES).select("feature", "iv_bin")
    return W.iv_table(num.unionByName(cat), _feature_types(NUMERIC_LOAN_FEATURES, CATEGORICAL_LOAN_FEATURES))


def selected_features(bins: DataFrame, min_iv: float = 0.02) -> DataFrame:
    """(feature, iv, rank) of scorecard features with IV >= min_iv, in IV order."""
    iv = W.iv_table(bins, _feature_types(SCORECARD_NUMERIC, CATEGORICAL_LOAN_FEATURES))
    kept = collect_small(iv.where(F.col("iv") >= min_iv).select("feature", "iv"), 100_000)
    kept = sorted(((r["feature"], r["iv"]) for r in kept), key=lambda r: (-r[1], r[0]))
    return bins.sparkSession.createDataFrame([(f, v, i + 1) for i, (f, v) in enumerate(kept)],
                                             "feature string, iv double, rank int")


def iv_selection(spark: SparkSession, base_dir: str, min_iv: float = 0.02) -> DataFrame:
    """Scorecard features kept by information value, in IV order."""
    bins, _ = scorecard_tables(_loans(spark, base_dir))
    return selected_features(bins, min_iv)


def woe_transform(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every loan's feature values replaced by the WoE of their bin (long form)."""
    loans = _loans(spark, base_dir)
    bins, edges = scorecard_tables(loans)
    return W.woe_encode(loans, "loan_id", bins, edges, SCORECARD_NUMERIC, CATEGORICAL_LOAN_FEATURES)


def _year_sides(loans: DataFrame):
    years = collect_small(loans.agg(F.min(F.year("origination_date")).alias("a"),
                                    F.max(F.year("origination_date")).alias("b")), 1)[0]
    y = F.year("origination_date")
    side = (F.when(y == years["a"], F.lit("baseline")).when(y == years["b"], F.lit("current")))
    return side


def psi(spark: SparkSession, base_dir: str, q: int = 10) -> DataFrame:
    """Stability of the PD scores between the first and the last origination year."""
    loans = _loans(spark, base_dir)
    cur = current_scores(tables.model_scores(spark, base_dir), PD_MODELS).select(
        "model_name", F.col("entity_id").alias("loan_id"), "score")
    j = cur.join(loans.select("loan_id", "origination_date"), on="loan_id", how="inner")
    tagged = materialize(j.select("model_name", "score", _year_sides(loans).alias("side")).where(F.col("side").isNotNull()))
    out = D.psi(tagged, "score", "side", ["model_name"], q)
    return out.select("model_name", F.col("n_baseline").cast("long"), F.col("n_current").cast("long"), "psi",
                      D.psi_band(F.col("psi")).alias("status"))


def feature_psi(spark: SparkSession, base_dir: str, q: int = 10) -> DataFrame:
    """Drift of every numeric loan input between the first and last origination year, ranked."""
    loans = _loans(spark, base_dir)
    tagged = loans.withColumn("side", _year_sides(loans)).where(F.col("side").isNotNull())
    long = (W.numeric_long(tagged, "loan_id", "side", NUMERIC_LOAN_FEATURES))
    out = collect_small(D.psi(long, "value", "side", ["feature"], q).select("feature", "psi"), 10_000)
    rows = sorted(((r["feature"], r["psi"]) for r in out), key=lambda r: (-(r[1] or 0.0), r[0]))
    df = spark.createDataFrame([(f, p, i + 1) for i, (f, p) in enumerate(rows)],
                               "feature string, psi double, rank int")
    return df.select("feature", "psi", D.psi_band(F.col("psi")).alias("band"), "rank")
