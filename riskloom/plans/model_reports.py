"""Model evaluation reports over the score log and the outcome tables.

Every binary model (PD, application and transaction fraud, anomaly) is evaluated
at once: current scores are joined to their outcome labels and counted into one
score ladder per model, from which each report is an aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.prefix import running_totals
from ..operators import metrics as M
from ..session import materialize
from ..sources import tables
from ..sources.scores import BINARY_MODELS, PROBABILITY_MODELS, current_scores, labelled_scores

TOP_K = [50, 100, 500, 1000, 5000]
QUEUE_PCTS = [0.5, 1.0, 2.0, 5.0, 10.0]


def labelled(spark: SparkSession, base_dir: str, models=None) -> DataFrame:
    """Current score and outcome label of every scored entity of the given models."""
    models = models or BINARY_MODELS
    need_loans = any(m.startswith("pd_") for m in models)
    need_apps = any(m.startswith("app_") for m in models)
    need_txn = any(m.startswith("txn_") for m in models)
    return labelled_scores(
        tables.model_scores(spark, base_dir),
        tables.loan_book(spark, base_dir) if need_loans else None,
        tables.loan_applications(spark, base_dir) if need_apps else None,
        tables.card_transactions(spark, base_dir) if need_txn else None,
        models=models)


def _ladder(spark, base_dir, models=None):
    return M.score_ladder(labelled(spark, base_dir, models))


def roc_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """ROC points of every binary model at each distinct score."""
    return M.roc_curve(_ladder(spark, base_dir))


def auc_gini(spark: SparkSession, base_dir: str) -> DataFrame:
    """AUC (ties count one half) and Gini of every binary model."""
    return M.ranking_summary(_ladder(spark, base_dir)).select("model_name", "n", "auc_roc", "gini")


def ks_statistic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Kolmogorov-Smirnov separation of every binary model, evaluated at distinct scores."""
    return M.ranking_summary(_ladder(spark, base_dir)).select("model_name", "ks", "ks_score")


def pr_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Precision and recall of every binary model at each distinct score."""
    return M.pr_curve(_ladder(spark, base_dir))


def average_precision(spark: SparkSession, base_dir: str) -> DataFrame:
    """Average precision (step area under the precision-recall curve) per binary model."""
    return M.ranking_summary(_ladder(spark, base_dir)).select("model_name", "auc_pr")


def brier_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean squared gap between probability and outcome per probability model."""
    return M.ranking_summary(_ladder(spark, base_dir, PROBABILITY_MODELS)).select("model_name", "n", "brier")


def confusion_matrix(spark: SparkSession, base_dir: str, threshold: float = 0.5) -> DataFrame:
    """Two-by-two confusion counts per binary model at a threshold."""
    return M.confusion_matrix(_ladder(spark, base_dir), threshold)


def classifier_report(spark: SparkSession, base_dir: str, threshold: float = 0.5) -> DataFrame:
    """One-line evaluation of every binary model."""
    return M.classifier_report(_ladder(spark, base_dir), threshold)


def threshold_for_recall(spark: SparkSession, base_dir: str, targets=(0.8, 0.9)) -> DataFrame:
    """Highest threshold reaching each target recall, per binary model."""
    return M.threshold_for_recall(_ladder(spark, base_dir), targets)


def calibration_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted against actual event rate in ten score-quantile bins per probability model."""
    return M.calibration_table(labelled(spark, base_dir, PROBABILITY_MODELS))


def decile_lift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lift in ten score-value bins, riskiest first, per binary model."""
    return M.decile_lift(labelled(spark, base_dir))


def rank_lift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lift in ten equal rank groups of descending score per binary model."""
    return M.rank_lift(labelled(spark, base_dir))


def precision_at_k(spark: SparkSession, base_dir: str, ks=TOP_K) -> DataFrame:
    """Fraud caught in the top k transactions per transaction model."""
    models = ["txn_boosted", "txn_isolation"]
    return M.precision_at_k(labelled(spark, base_dir, models), models, ks)


def review_queue(spark: SparkSession, base_dir: str, pcts=QUEUE_PCTS) -> DataFrame:
    """Yield of review queues holding the top percent of applications by fraud score."""
    lab = labelled(spark, base_dir, ["app_boosted"])
    return M.review_queue(lab, pcts).select("pct", "k", "frauds", "precision", "recall")


def histogram(spark: SparkSession, base_dir: str, bins: int = 40) -> DataFrame:
    """Equal-width histograms of scores per model and class, and of realised LGD."""
    lab = labelled(spark, base_dir)
    scores = lab.select(F.concat_ws(":", "model_name", F.col("label").cast("string")).alias("series"),
                        F.col("score").alias("value"))
    loans = tables.loan_book(spark, base_dir)
    lgd = (loans.where((F.col("default_flag") == 1) & F.col("loss_given_default").isNotNull())
           .select(F.lit("lgd").alias("series"), F.col("loss_given_default").alias("value")))
    return M.histogram(scores.unionByName(lgd), bins)


def _lgd_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    cur = (current_scores(tables.model_scores(spark, base_dir), ["lgd_two_stage"])
           .select(F.col("entity_id").alias("loan_id"), F.col("score").alias("pred")))
    loans = (tables.loan_book(spark, base_dir).where(F.col("loss_given_default").isNotNull())
             .select("loan_id", F.col("loss_given_default").alias("actual")))
    return loans.join(cur, on="loan_id", how="inner")


def regression_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accuracy of the predicted loss given default against realised loss."""
    return M.regression_metrics(_lgd_predictions(spark, base_dir))


def lgd_calibration(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted against realised LGD in ten prediction-quantile bins."""
    out = M.value_calibration(materialize(_lgd_predictions(spark, base_dir)), "pred", "actual")
    return out.select("decile", "n", F.col("actual").alias("actual_lgd"),
                      F.col("predicted").alias("predicted_lgd"), "abs_error")


APPROVAL_TARGETS = [0.05, 0.08, 0.10, 0.12]


def approval_cutoffs(spark: SparkSession, base_dir: str, targets: list[float] = APPROVAL_TARGETS) -> DataFrame:
    """How much of the book each PD model could approve at a target default rate.

    A cutoff approves all loans that score at or below it. It is the highest score at which the
    approved loans' default rate is at most the target; without one, nothing is approved.
    """
    loans = tables.loan_book(spark, base_dir).select(F.col("loan_id").alias("entity_id"), "loan_amount", "default_flag")
    scores = current_scores(tables.model_scores(spark, base_dir), ["pd_logistic", "pd_boosted"])
    counts = (scores.select("model_name", "entity_id", "score").join(loans, "entity_id").groupBy("model_name", "score")
              .agg(F.count(F.lit(1)).alias("n"), F.sum("default_flag").alias("bad"), F.sum("loan_amount").alias("amount")))
    ladder = running_totals(counts, ["model_name"], [("score", True)], ["n", "bad", "amount"])
    target = F.explode(F.array(*[F.lit(float(t)) for t in targets])).alias("target_rate")
    rate = F.col("cum_bad") / F.col("cum_n")
    best = F.max(F.when(rate <= F.col("target_rate"), F.struct("score", "cum_n", "cum_bad", "cum_amount"))).alias("b")
    found = ladder.select("*", target).groupBy("model_name", "target_rate").agg(best, F.max("total_n").alias("n"))
    return found.select("model_name", "target_rate", F.col("b.score").alias("cutoff"),
                        F.coalesce("b.cum_n", F.lit(0)).cast("long").alias("approved"),
                        F.coalesce(F.col("b.cum_n") / F.col("n"), F.lit(0.0)).alias("approval_rate"),
                        (F.col("b.cum_bad") / F.col("b.cum_n")).alias("default_rate"),
                        F.coalesce("b.cum_amount", F.lit(0.0)).alias("approved_amount"))
