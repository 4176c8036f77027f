"""Card and application fraud: anomaly forest, alerts and the end-to-end fraud jobs."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.quantiles import exact_quantiles
from ..operators import anomaly as A
from ..operators import drift as D
from ..operators import features as FE
from ..operators import metrics as M
from ..operators import models as MD
from ..operators.decisions import payment_decisions
from ..operators.merchants import compromised_merchants
from ..operators import splits as S
from ..session import collect_small, materialize, output_dir, scalar
from ..sources import tables
from ..sources.scores import current_scores
from ..sources.tables import distinct_transactions

FOREST_INPUTS = ["amount", "hour_of_day", "txn_count_1h", "txn_count_24h", "amount_sum_24h", "amount_log",
                 "velocity_score"]
TXN_CATEGORIES = {"merchant_category": "merchant_category", "channel": "channel", "country": "country",
                  "device_type": "device_type"}
APP_NUMERIC = ["age", "bureau_score", "months_at_address", "months_at_employer", "num_inquiries_6m",
               "email_age_days", "phone_age_days", "device_seen_before", "ip_country_matches_address",
               "ssn_age_consistent", "new_email", "new_phone", "new_address", "new_employer", "high_inquiries",
               "income_age_ratio", "young_high_income", "log_income", "identity_mismatch_score"]
TREES = 400
TOP_K = [50, 100, 500, 1000, 5000]
QUEUE_PCTS = [0.5, 1.0, 2.0, 5.0, 10.0]


def engineered_transactions(txns: DataFrame) -> DataFrame:
    """Distinct transactions with velocity history, amount_log and velocity_score."""
    distinct = distinct_transactions(txns)
    vel = FE.velocity_features(distinct).select("transaction_id", "txn_count_1h", "txn_count_24h",
                                                "amount_sum_24h", "velocity_score")
    return distinct.join(vel, on="transaction_id").withColumn("amount_log", F.log1p("amount"))


def _standardized_inputs(df: DataFrame, stats: dict) -> DataFrame:
    cols = FE.standardized(FOREST_INPUTS, stats, fill_mean=True)
    return df.select("transaction_id", *[v.alias(k) for k, v in cols.items()])


def forest_scores(train: DataFrame, score_rows: DataFrame, trees: int = 200, seed: int = 42) -> DataFrame:
    """Isolation-forest scores of ``score_rows`` from a forest fitted on ``train`` (inputs
    standardised with the training statistics)."""
    stats = FE.column_stats(train, FOREST_INPUTS)
    forest = A.fit_forest(_standardized_inputs(train, stats), "transaction_id", FOREST_INPUTS, trees=trees,
                          seed=seed)
    return A.score_forest(_standardized_inputs(score_rows, stats), forest, "transaction_id")


def isolation_forest(spark: SparkSession, base_dir: str, days: int = 14) -> DataFrame:
    """Anomaly score of the last ``days`` of payments from a forest fitted on earlier payments."""
    feats = materialize(S.oot_split_days(engineered_transactions(tables.card_transactions(spark, base_dir)),
                                         "timestamp", days))
    return forest_scores(feats.where(F.col("split") == "dev"), feats.where(F.col("split") == "oot"))


def _quantile(df: DataFrame, col: str, p: float):
    q = collect_small(exact_quantiles(df, col, [p]), 1)
    return q[0]["quantile"] if q else None


def anomaly_flags(spark: SparkSession, base_dir: str, level: float = 0.99) -> DataFrame:
    """Current anomaly scores flagged at the batch's interpolated 99th percentile."""
    cur = materialize(current_scores(tables.model_scores(spark, base_dir), ["txn_isolation"])
                      .select("entity_id", "score"))
    cut = _quantile(cur, "score", level)
    return cur.select("entity_id", "score", F.lit(cut).cast("double").alias("cut"),
                      F.coalesce((F.col("score") >= F.lit(cut)).cast("int"), F.lit(0)).alias("flagged"))


def ensemble_alerts(spark: SparkSession, base_dir: str, threshold: float = 0.5, level: float = 0.99) -> DataFrame:
    """Alert when the classifier reaches the threshold or the anomaly score its 99th percentile."""
    cur = current_scores(tables.model_scores(spark, base_dir), ["txn_boosted", "txn_isolation"])
    wide = cur.groupBy("entity_id").agg(
        F.max(F.when(F.col("model_name") == "txn_boosted", F.col("score"))).alias("p"),
        F.max(F.when(F.col("model_name") == "txn_isolation", F.col("score"))).alias("iso"))
    labels = distinct_transactions(tables.card_transactions(spark, base_dir).select("transaction_id", "is_fraud"))
    rows = materialize(wide.where(F.col("p").isNotNull() & F.col("iso").isNotNull())
                       .join(labels.withColumnRenamed("transaction_id", "entity_id"), on="entity_id"))
    cut = _quantile(rows, "iso", level)
    return alert_summary(rows, F.col("p"), F.col("iso"), threshold, cut)


def alert_summary(rows: DataFrame, prob, anomaly, threshold: float, cut) -> DataFrame:
    alert = (prob >= F.lit(threshold)) | (anomaly >= F.lit(cut))
    agg = rows.agg(F.count(F.lit(1)).alias("n"), F.sum(alert.cast("long")).alias("alerts"),
                   F.sum((alert & (F.col("is_fraud") == 1)).cast("long")).alias("captured"),
                   F.sum("is_fraud").alias("frauds"))
    return agg.select("n", F.coalesce("alerts", F.lit(0)).cast("long").alias("alerts"),
                      (F.coalesce("alerts", F.lit(0)) / F.greatest(F.col("n"), F.lit(1))).alias("alert_rate"),
                      F.coalesce("captured", F.lit(0)).cast("long").alias("captured"),
                      (F.coalesce("captured", F.lit(0)) / F.greatest(F.coalesce("alerts", F.lit(0)), F.lit(1)))
                      .alias("precision"),
                      (F.coalesce("captured", F.lit(0)) / F.greatest(F.coalesce("frauds", F.lit(0)), F.lit(1)))
                      .alias("recall"))


def _threshold(scored: DataFrame, label: str, target: float) -> float:
    ladder = M.score_ladder(scored.select(F.lit("m").alias("model_name"), "score", F.col(label).alias("label")))
    row = collect_small(M.threshold_for_recall(ladder, [target]), 1)
    return float(row[0]["threshold"]) if row else 0.0


def _fit_gbt(train: DataFrame, label: str, numeric, categories, trees: int, depth: int,
             min_per_node: int) -> PipelineModel:
    design = MD.fit_design(train, numeric, categories, scale=False)
    w = S.class_weights(train, label)
    model = MD.gbt_classifier_pipeline(design, label, trees, depth, weight_col="ratio_weight",
                                       min_per_node=min_per_node).fit(w)
    model.feature_names = design.feature_names
    return model


@dataclass
class FraudRun:
    """A fitted card fraud model with its scored validation and holdout payments."""

    model: PipelineModel
    validation: DataFrame
    oot: DataFrame
    threshold: float
    anomaly_cut: float | None


def fraud_run(txns: DataFrame, trees: int = TREES, forest_trees: int = 200, days: int = 14, target_recall: float = 0.80,
              seed: int = 42) -> FraudRun:
    """Fit the boosted classifier and the anomaly forest on the training payments and score the rest.

    The threshold is the highest score that reaches ``target_recall`` on the validation payments; the
    anomaly cut is the holdout's 99th percentile.
    """
    feats = materialize(S.oot_split_days(engineered_transactions(txns), "timestamp", days))
    oot = feats.where(F.col("split") == "oot").drop("split", "cutoff")
    dev = S.stratified_split(feats.where(F.col("split") == "dev").drop("split", "cutoff"), "transaction_id",
                             "is_fraud", 0.2, seed, test_name="validation", train_name="train")
    dev = materialize(dev)
    train = dev.where(F.col("split") == "train")
    model = _fit_gbt(train, "is_fraud", FOREST_INPUTS, TXN_CATEGORIES, trees, 6, 5)
    val = materialize(MD.positive_probability(model, dev.where(F.col("split") == "validation"), "score")
                      .select("transaction_id", "is_fraud", "score"))
    threshold = _threshold(val, "is_fraud", target_recall)
    scored = MD.positive_probability(model, oot, "score").select("transaction_id", "is_fraud", "score")
    iso = forest_scores(train, oot, forest_trees, seed)
    both = materialize(scored.join(iso, on="transaction_id"))
    return FraudRun(model, val, both, threshold, _quantile(both, "anomaly_score", 0.99))


def transaction_fraud_job(spark: SparkSession, base_dir: str, trees: int = TREES, forest_trees: int = 200,
                          days: int = 14, target_recall: float = 0.80, seed: int = 42,
                          out_dir: str | None = None) -> DataFrame:
    """Card fraud: boosted classifier with a recall-targeted threshold plus an anomaly forest,
    evaluated as combined alerts on the last ``days`` of payments.

    Writes scored holdout payments, precision at fixed queue sizes, the classifier report and
    confusion matrix at the threshold and the feature importances under ``out_dir``.
    """
    out_dir = out_dir or output_dir(spark, "transaction_fraud_job")
    run = fraud_run(tables.card_transactions(spark, base_dir), trees, forest_trees, days, target_recall, seed)
    model, both, threshold, cut = run.model, run.oot, run.threshold, run.anomaly_cut
    alerts = alert_summary(both, F.col("score"), F.col("anomaly_score"), threshold, cut)
    ladder = M.score_ladder(both.select(F.lit("txn").alias("model_name"), "score",
                                        F.col("is_fraud").alias("label")))
    auc = collect_small(M.ranking_summary(ladder).select("auc_roc", "n_pos", "n"), 1)[0]
    both.write.mode("overwrite").parquet(f"{out_dir}/scored_oot")
    labelled = both.select(F.lit("txn_model").alias("model_name"), F.col("transaction_id").alias("entity_id"),
                           "score", F.col("is_fraud").alias("label"))
    M.precision_at_k(labelled, ["txn_model"], TOP_K).write.mode("overwrite").parquet(f"{out_dir}/precision_at_k")
    M.classifier_report(ladder, threshold).write.mode("overwrite").parquet(f"{out_dir}/classifier_report")
    M.confusion_matrix(ladder, threshold).write.mode("overwrite").parquet(f"{out_dir}/confusion_matrix")
    spark.createDataFrame(MD.importances(model, model.feature_names), "feature string, importance double") \
        .write.mode("overwrite").parquet(f"{out_dir}/feature_importance")
    return alerts.select("n", F.lit(int(auc["n_pos"] or 0)).cast("long").alias("n_fraud"),
                         F.lit(float(threshold)).alias("threshold"), "alerts", "captured", "precision", "recall",
                         F.lit(auc["auc_roc"]).cast("double").alias("auc_roc"))


def transaction_fraud_report_job(spark: SparkSession, base_dir: str, trees: int = TREES, forest_trees: int = 200) -> DataFrame:
    """Ranking, calibration and threshold metrics of the fraud classifier and the anomaly forest on held-out payments."""
    run = fraud_run(tables.card_transactions(spark, base_dir), trees, forest_trees)

    def report(rows: DataFrame, model: str, split: str, score: str, threshold: float) -> DataFrame:
        labelled = rows.select(F.lit(model).alias("model"), F.lit(split).alias("split"), F.col(score).alias("score"),
                               F.col("is_fraud").alias("label"))
        return M.classifier_report(M.score_ladder(labelled, ["model", "split"]), threshold, ["model", "split"])

    return (report(run.validation, "boosted", "validation", "score", run.threshold)
            .unionByName(report(run.oot, "boosted", "oot", "score", run.threshold))
            .unionByName(report(run.oot, "isolation", "oot", "anomaly_score", run.anomaly_cut or 0.0)))


MONITORED_NUMBERS = ["amount", "hour_of_day", "txn_count_1h", "txn_count_24h", "amount_sum_24h", "velocity_score"]


def compromised_merchant_job(spark: SparkSession, base_dir: str, hours: int = 720) -> DataFrame:
    """Merchants ranked by how many more of their customers than usual suffer fraud elsewhere afterwards."""
    return compromised_merchants(distinct_transactions(tables.card_transactions(spark, base_dir)), hours)


def payment_decision_job(spark: SparkSession, base_dir: str, limit: float = 5.0, hours: int = 168) -> DataFrame:
    """Backtest of declining payments by expected fraud loss, with raw and with calibrated scores."""
    payments = distinct_transactions(tables.card_transactions(spark, base_dir)).select(
        F.col("transaction_id").alias("entity_id"), "timestamp", "amount", "is_fraud")
    scores = current_scores(tables.model_scores(spark, base_dir), ["txn_boosted"]).select("entity_id", "score")
    return payment_decisions(materialize(payments.join(scores, "entity_id")), limit, hours)


def fraud_monitoring_job(spark: SparkSession, base_dir: str, days: int = 14) -> DataFrame:
    """Drift of every fraud-model input on each of the last ``days`` days against the payments before them."""
    rows = S.oot_split_days(engineered_transactions(tables.card_transactions(spark, base_dir)), "timestamp", days)
    day = F.ceil(F.expr("timestampdiff(MICROSECOND, cutoff, timestamp)") / FE.MICROS_PER_DAY)
    rows = materialize(rows.select(*MONITORED_NUMBERS, *TXN_CATEGORIES, F.greatest(day, F.lit(0)).cast("int").alias("day")))
    found = D.psi_by_period(rows, "day", days, MONITORED_NUMBERS, list(TXN_CATEGORIES))
    return found.select(F.col("period").alias("day"), "feature", "n", "psi",
                        F.when(F.col("psi").isNotNull(), D.psi_band(F.col("psi"))).alias("status"))


def application_fraud_job(spark: SparkSession, base_dir: str, trees: int = TREES, days: int = 60,
                          target_recall: float = 0.90, seed: int = 42, out_dir: str | None = None) -> DataFrame:
    """Application fraud: identity features, boosted classifier, threshold at the target
    validation recall and review-queue yield on the last ``days`` of applications.

    Writes the holdout classifier report at the threshold, scored applications and the
    feature importances under ``out_dir``.
    """
    out_dir = out_dir or output_dir(spark, "application_fraud_job")
    apps = FE.application_features(tables.loan_applications(spark, base_dir))
    latest = scalar(apps.agg(F.max("application_date")))
    cutoff = latest - dt.timedelta(days=days)
    oot = apps.where(F.col("application_date") > F.lit(cutoff))
    dev = materialize(S.stratified_split(apps.where(F.col("application_date") <= F.lit(cutoff)), "application_id",
                                         "fraud_flag", 0.2, seed, test_name="validation", train_name="train"))
    model = _fit_gbt(dev.where(F.col("split") == "train"), "fraud_flag", APP_NUMERIC, {}, trees, 5, 10)
    val = MD.positive_probability(model, dev.where(F.col("split") == "validation"), "score")
    threshold = _threshold(val, "fraud_flag", target_recall)
    scored = materialize(MD.positive_probability(model, oot, "score").select("application_id", "fraud_flag", "score"))
    labelled = scored.select(F.lit("app").alias("model_name"), F.col("application_id").alias("entity_id"), "score",
                             F.col("fraud_flag").alias("label"))
    queue = M.review_queue(labelled, QUEUE_PCTS).select("pct", "k", "frauds", "precision", "recall",
                                                        F.lit(float(threshold)).alias("threshold"))
    scored.write.mode("overwrite").parquet(f"{out_dir}/scored_applications")
    M.classifier_report(M.score_ladder(labelled), threshold).write.mode("overwrite").parquet(
        f"{out_dir}/classifier_report")
    spark.createDataFrame(MD.importances(model, model.feature_names), "feature string, importance double") \
        .write.mode("overwrite").parquet(f"{out_dir}/feature_importance")
    return queue
