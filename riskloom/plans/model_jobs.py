"""Fitted-model reports and the end-to-end PD, LGD and provision jobs.

Models are MLlib pipelines fitted on the training rows named in each report;
scoring is a per-row projection. Tree counts are parameters with the full
settings as defaults.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.ml import PipelineModel
from pyspark.ml.regression import IsotonicRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.quantiles import exact_quantiles
from ..operators import beta_regression as B
from ..operators import drift as D
from ..operators import ecl as E
from ..operators import explanations as X
from ..operators import metrics as M
from ..operators import models as MD
from ..operators import splits as S
from ..session import collect_small, materialize, output_dir
from ..sources import tables
from ..sources.scores import current_scores
from ..sources.tables import NUMERIC_LOAN_FEATURES

LOAN_CATEGORIES = {"home_ownership": MD.OWNERSHIP_SQL, "loan_purpose": "loan_purpose"}
LGD_NUMERIC = ["annual_income", "loan_amount", "interest_rate", "term_months", "dti_ratio",
               "credit_history_years", "revolving_utilization"]
PD_TREES = 400
SEVERITY_TREES = 300
CURE_THRESHOLD = 0.25


def _dev_loans(loans: DataFrame, months: int = 6) -> DataFrame:
    return S.oot_split_months(loans, "origination_date", months)


def _weighted(train: DataFrame, label: str = "default_flag") -> tuple[DataFrame, float, float]:
    """Train rows with ratio and balanced weights, and the sums of each weight."""
    w = S.class_weights(train, label)
    pos, neg = S.class_counts(train, label)
    ratio_sum = neg / max(pos, 1) * pos + neg
    balanced_sum = float(pos + neg)
    return w, ratio_sum, balanced_sum


def fit_logistic_pd(train: DataFrame, C: float = 0.5, balanced: bool = True, max_iter: int = 2000) -> PipelineModel:
    """Class-balanced L2 logistic PD on standardised numerics and one-hot categories."""
    design = MD.fit_design(train, NUMERIC_LOAN_FEATURES, LOAN_CATEGORIES, scale=True)
    w, _, balanced_sum = _weighted(train)
    if balanced:
        pipe = MD.logistic_pipeline(design, "default_flag", C, balanced_sum, "balanced_weight", max_iter)
    else:
        n = float(train.count())
        pipe = MD.logistic_pipeline(design, "default_flag", C, n, None, max_iter)
    model = pipe.fit(w)
    model.feature_names = design.feature_names
    return model


def fit_boosted_pd(train: DataFrame, trees: int = PD_TREES, depth: int = 4) -> PipelineModel:
    """Ratio-weighted boosted trees on unscaled numerics (NULL filled by training mean) and indicators."""
    design = MD.fit_design(train, NUMERIC_LOAN_FEATURES, LOAN_CATEGORIES, scale=False)
    w, _, _ = _weighted(train)
    model = MD.gbt_classifier_pipeline(design, "default_flag", trees, depth, weight_col="ratio_weight").fit(w)
    model.feature_names = design.feature_names
    return model


def _saved(model: PipelineModel, path: str) -> PipelineModel:
    """Write a fitted pipeline and load it back, so what scores the book is the saved model."""
    model.write().overwrite().save(path)
    return PipelineModel.load(path)


def logistic_model(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """PD of every loan from a class-balanced logistic model fitted on the pre-holdout loans.

    The fitted pipeline (frozen preprocessing and coefficients) is saved under ``out_dir``
    and the book is scored with the saved copy.
    """
    out_dir = out_dir or output_dir(spark, "logistic_model")
    loans = _dev_loans(tables.loan_book(spark, base_dir))
    model = _saved(fit_logistic_pd(loans.where(F.col("split") == "dev")), f"{out_dir}/model")
    return MD.positive_probability(model, loans).select("loan_id", "pd")


def boosted_classifier(spark: SparkSession, base_dir: str, trees: int = PD_TREES,
                       out_dir: str | None = None) -> DataFrame:
    """PD of every loan from ratio-weighted boosted trees fitted on the pre-holdout loans.

    The fitted pipeline is saved under ``out_dir`` and the book is scored with the saved copy.
    """
    out_dir = out_dir or output_dir(spark, "boosted_classifier")
    loans = _dev_loans(tables.loan_book(spark, base_dir))
    model = _saved(fit_boosted_pd(loans.where(F.col("split") == "dev"), trees), f"{out_dir}/model")
    return MD.positive_probability(model, loans).select("loan_id", "pd")


def feature_importance(spark: SparkSession, base_dir: str, trees: int = PD_TREES, top: int = 10) -> DataFrame:
    """Top input features of the boosted PD model by normalised importance."""
    loans = _dev_loans(tables.loan_book(spark, base_dir))
    model = fit_boosted_pd(loans.where(F.col("split") == "dev"), trees)
    ranked = sorted(MD.importances(model, model.feature_names), key=lambda r: (-r[1], r[0]))[:top]
    return spark.createDataFrame([(i + 1, n, v) for i, (n, v) in enumerate(ranked)],
                                 "rank int, feature string, importance double")


def pd_explanations(spark: SparkSession, base_dir: str, trees: int = PD_TREES) -> DataFrame:
    """How much each input raises or lowers the log-odds of every loan's boosted PD.

    The indicators of a category count together as that category.
    """
    loans = _dev_loans(tables.loan_book(spark, base_dir))
    train = loans.where(F.col("split") == "dev")
    model = fit_boosted_pd(train, trees)
    names = [next((c for c in LOAN_CATEGORIES if n.startswith(f"{c}_")), n) for n in model.feature_names]
    # A category with one level has no indicator, yet it is an input of the loan.
    missing = [c for c in LOAN_CATEGORIES if c not in names]
    return X.explained(model, train, loans, names, "loan_id", also=missing)


def _defaults(loans: DataFrame) -> DataFrame:
    return loans.where((F.col("default_flag") == 1) & F.col("loss_given_default").isNotNull()
                       & ~F.isnan("loss_given_default"))


def fit_severity(train: DataFrame, trees: int = SEVERITY_TREES, depth: int = 4) -> PipelineModel:
    design = MD.fit_design(train, LGD_NUMERIC, LOAN_CATEGORIES, scale=False)
    return MD.gbt_regressor_pipeline(design, "loss_given_default", trees, depth).fit(train)


def fit_cure(train: DataFrame, C: float = 1.0) -> PipelineModel:
    design = MD.fit_design(train, LGD_NUMERIC, LOAN_CATEGORIES, scale=True)
    n = float(train.count())
    return MD.logistic_pipeline(design, "cured", C, n, None, 1000).fit(train)


def severity_model(spark: SparkSession, base_dir: str, trees: int = SEVERITY_TREES) -> DataFrame:
    """Severity (LGD) of every defaulted loan from boosted regression on non-cured defaults."""
    d = _defaults(tables.loan_book(spark, base_dir))
    model = fit_severity(d.where(F.col("loss_given_default") > CURE_THRESHOLD), trees)
    return MD.regression_prediction(model, d, "severity").select("loan_id", "severity")


def _severity_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Defaulted, non-cured loans with their out-of-time split."""
    loans = _dev_loans(tables.loan_book(spark, base_dir))
    return _defaults(loans).where(F.col("loss_given_default") > CURE_THRESHOLD)


def fit_beta_severity(train: DataFrame) -> tuple[MD.Design, B.BetaFit]:
    """Beta regression of severity on standardised numerics and indicators.

    Severities are drawn slightly towards one half, since a beta distribution has no 0 and no 1.
    """
    design = MD.fit_design(train, LGD_NUMERIC, LOAN_CATEGORIES, scale=True)
    n = train.count()
    share = (F.col("loss_given_default") * (n - 1) + 0.5) / max(n, 1)
    return design, B.fit_beta(train, design, share)


def beta_regression(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each loan input adds to or takes from the expected loss severity, with standard errors."""
    design, fit = fit_beta_severity(_severity_rows(spark, base_dir).where(F.col("split") == "dev"))
    terms = zip(["intercept", *design.feature_names, "log_phi"], [*fit.coefficients, fit.log_phi], [*fit.errors, fit.log_phi_error])
    return spark.createDataFrame(list(terms), "term string, coefficient double, std_error double")


def lgd_benchmark_job(spark: SparkSession, base_dir: str, trees: int = SEVERITY_TREES, out_dir: str | None = None) -> DataFrame:
    """Accuracy of beta regression, boosted trees and the plain mean as severity models.

    All are fitted on the loans before the holdout and compared there and on the later ones. Every
    model's prediction for each loan is written under ``out_dir``.
    """
    out_dir = out_dir or output_dir(spark, "lgd_benchmark_job")
    rows = materialize(_severity_rows(spark, base_dir))
    train = rows.where(F.col("split") == "dev")
    design, fit = fit_beta_severity(train)
    mean = train.agg(F.avg("loss_given_default")).first()[0]
    boosted = MD.regression_prediction(fit_severity(train, trees), rows, "boosted")
    clipped = F.least(F.greatest(F.col("boosted"), F.lit(0.0)), F.lit(1.0))
    predictions = F.explode(F.create_map(F.lit("beta"), fit.mean(), F.lit("boosted"), clipped, F.lit("mean"), F.lit(mean)))
    each = design.transform(boosted).select("loan_id", "split", F.col("loss_given_default").alias("actual"),
                                            predictions.alias("model", "predicted"))
    each.write.mode("overwrite").parquet(f"{out_dir}/predictions")
    written = spark.read.schema(each.schema).parquet(f"{out_dir}/predictions")
    means = written.groupBy("model", "split").agg(F.avg("actual").alias("mean_actual"), F.avg("predicted").alias("mean_predicted"))
    return M.regression_metrics(written, "predicted", "actual", ["model", "split"]).join(means, ["model", "split"]).select(
        "model", "split", "n", "mean_actual", "mean_predicted", "mae", "rmse", "r2")


def _two_stage(d: DataFrame, cure: PipelineModel, sev: PipelineModel) -> DataFrame:
    with_cure = MD.positive_probability(cure, d.withColumn("cured", (F.col("loss_given_default") <= CURE_THRESHOLD)
                                                          .cast("int")), "p_cure")
    both = MD.regression_prediction(sev, with_cure, "severity")
    clipped = F.least(F.greatest(F.col("severity"), F.lit(0.0)), F.lit(1.0))
    pred = F.least(F.greatest((1 - F.col("p_cure")) * clipped, F.lit(0.0)), F.lit(1.0))
    return both.withColumn("lgd_pred", pred)


def two_stage_lgd(spark: SparkSession, base_dir: str, trees: int = SEVERITY_TREES) -> DataFrame:
    """p_cure, severity and combined LGD of every defaulted loan."""
    d = _defaults(tables.loan_book(spark, base_dir)).withColumn(
        "cured", (F.col("loss_given_default") <= CURE_THRESHOLD).cast("int"))
    cure = fit_cure(d)
    sev = fit_severity(d.where(F.col("cured") == 0), trees)
    return _two_stage(d, cure, sev).select("loan_id", "p_cure", "severity", "lgd_pred")


# Illustrative fixed coefficients for scoring the book with a given linear model.
BATCH_INTERCEPT = -3.0
BATCH_COEFFICIENTS = {"dti_ratio": 2.0, "revolving_utilization": 1.5, "num_delinquencies_2y": 0.6,
                      "interest_rate": 0.05}


def batch_score(spark: SparkSession, base_dir: str, intercept: float = BATCH_INTERCEPT,
                coefficients: dict | None = None) -> DataFrame:
    """Apply a given logistic model (intercept and per-column coefficients) to every loan."""
    coefficients = coefficients or BATCH_COEFFICIENTS
    loans = tables.loan_book(spark, base_dir)
    return loans.select("loan_id", MD.linear_probability(intercept, coefficients).alias("pd"))


def with_origination_features(loans: DataFrame, book: DataFrame) -> DataFrame:
    """Loans as at origination: no delinquencies and utilisation at the exact median of ``book``."""
    med = collect_small(exact_quantiles(book.select("revolving_utilization"), "revolving_utilization", [0.5]), 1)
    median = med[0]["quantile"] if med else None
    return loans.withColumn("num_delinquencies_2y", F.lit(0)).withColumn(
        "revolving_utilization", F.lit(median).cast("double"))


def with_both_pds(model: PipelineModel, loans: DataFrame) -> DataFrame:
    """Loans with ``pd_12m`` and ``pd_origination``; the model scores both versions of the same row."""
    changed = ["num_delinquencies_2y", "revolving_utilization"]
    now = MD.positive_probability(model, loans, "pd_12m")
    now = now.select("*", *[F.col(c).alias(f"__{c}") for c in changed])
    both = MD.positive_probability(model, with_origination_features(now, loans), "pd_origination")
    return both.select(*[F.col(f"__{c}").alias(c) if c in changed else c for c in loans.columns], "pd_12m", "pd_origination")


def origination_pd(spark: SparkSession, base_dir: str) -> DataFrame:
    """PD of every loan now and at origination, from the logistic PD model."""
    loans = _dev_loans(tables.loan_book(spark, base_dir))
    model = fit_logistic_pd(loans.where(F.col("split") == "dev"))
    return with_both_pds(model, loans).select("loan_id", "pd_12m", "pd_origination")


def score_recalibration(spark: SparkSession, base_dir: str) -> DataFrame:
    """Isotonic recalibration of the current logistic PD, fitted on pre-holdout loans."""
    loans = _dev_loans(tables.loan_book(spark, base_dir)).select("loan_id", "default_flag", "split")
    cur = current_scores(tables.model_scores(spark, base_dir), ["pd_logistic"]).select(
        F.col("entity_id").alias("loan_id"), "score")
    j = materialize(loans.join(cur, on="loan_id"))
    # One weighted row for each distinct score gives the same fit from fewer rows.
    counts = j.where(F.col("split") == "dev").groupBy("score").agg(
        F.avg("default_flag").alias("rate"), F.count(F.lit(1)).cast("double").alias("n"))
    train = VectorAssembler(inputCols=["score"], outputCol="features").transform(counts)
    iso = IsotonicRegression(featuresCol="features", labelCol="rate", weightCol="n", isotonic=True).fit(train)
    scored = iso.transform(VectorAssembler(inputCols=["score"], outputCol="features").transform(j))
    return scored.select("loan_id", "score",
                         F.least(F.greatest(F.col("prediction"), F.lit(0.0)), F.lit(1.0)).alias("calibrated_pd"))


# ---------------------------------------------------------------- end-to-end jobs

def _pd_splits(loans: DataFrame, seed: int = 42) -> DataFrame:
    """oot by time, then dev split 80/20 into train and validation keeping class shares."""
    timed = _dev_loans(loans)
    dev = S.stratified_split(timed.where(F.col("split") == "dev").drop("split"), "loan_id", "default_flag",
                             0.2, seed, test_name="validation", train_name="train")
    oot = timed.where(F.col("split") == "oot").drop("split")
    return materialize(dev.unionByName(oot.withColumn("split", F.lit("oot"))))


def _fit_both(train: DataFrame, trees: int) -> tuple[PipelineModel, PipelineModel]:
    return fit_logistic_pd(train, C=0.5), fit_boosted_pd(train, trees)


def _scored_by_both(logit: PipelineModel, boost: PipelineModel, data: DataFrame) -> DataFrame:
    """(loan_id, split, default_flag, model, score) of every loan under both models."""
    logistic, boosted = (MD.positive_probability(model, data, "score").select(
        "loan_id", "split", "default_flag", F.lit(name).alias("model"), "score")
        for name, model in (("logistic", logit), ("boosted", boost)))
    return materialize(logistic.unionByName(boosted))


def pd_model_job(spark: SparkSession, base_dir: str, trees: int = PD_TREES, out_dir: str | None = None) -> DataFrame:
    """Time-split PD modelling: logistic and boosted models validated on train, validation and oot.

    Writes both fitted models, the scored loans per split, out-of-time calibration and lift, the top
    ten boosted importances and a JSON run summary under ``out_dir`` (a fresh run folder by default).
    """
    out_dir = out_dir or output_dir(spark, "pd_model_job")
    data = _pd_splits(tables.loan_book(spark, base_dir))
    logit, boost = _fit_both(data.where(F.col("split") == "train"), trees)
    scored = _scored_by_both(logit, boost, data)
    ladder = M.score_ladder(scored.withColumnRenamed("default_flag", "label"), ["model", "split"])
    summary = M.ranking_summary(ladder, ["model", "split"])
    drift_rows = scored.where(F.col("split").isin("train", "oot")).withColumn(
        "side", F.when(F.col("split") == "train", F.lit("baseline")).otherwise(F.lit("current")))
    psi = D.psi(drift_rows, "score", "side", ["model"]).select("model", "psi")
    report = summary.join(psi, on="model", how="left").select(
        "model", "split", "n", (F.col("n_pos") / F.col("n")).alias("positive_rate"), "auc_roc", "gini", "ks",
        "auc_pr", "brier", "psi")
    report = materialize(report)
    oot = scored.where(F.col("split") == "oot").withColumnRenamed("default_flag", "label")
    M.calibration_table(oot, group_cols=["model"]).write.mode("overwrite").parquet(f"{out_dir}/oot_calibration")
    M.decile_lift(oot, group_cols=["model"]).write.mode("overwrite").parquet(f"{out_dir}/oot_lift")
    logit.write().overwrite().save(f"{out_dir}/models/logistic")
    boost.write().overwrite().save(f"{out_dir}/models/boosted")
    scored.write.mode("overwrite").partitionBy("split").parquet(f"{out_dir}/scored_loans")
    top = sorted(MD.importances(boost, boost.feature_names), key=lambda r: (-r[1], r[0]))[:10]
    rows = [r.asDict() for r in report.collect()]
    summary_doc = {"metrics": rows, "top_importances": {n: round(v, 4) for n, v in top}}
    spark.createDataFrame([(json.dumps(summary_doc, default=str),)], "value string") \
        .coalesce(1).write.mode("overwrite").text(f"{out_dir}/run_summary")
    return report


def pd_validation_report_job(spark: SparkSession, base_dir: str, trees: int = PD_TREES) -> DataFrame:
    """Calibration and lift of both PD models on the out-of-time loans, riskiest decile first."""
    data = _pd_splits(tables.loan_book(spark, base_dir))
    logit, boost = _fit_both(data.where(F.col("split") == "train"), trees)
    oot = _scored_by_both(logit, boost, data.where(F.col("split") == "oot")).withColumnRenamed("default_flag", "label")
    # Loans that all have one score have no bins; they are decile 0.
    return M.decile_report(oot, group_cols=["model"]).select(
        "model", F.coalesce("decile", F.lit(0)).alias("decile"), "n", "bads", F.col("bad_rate").alias("actual_rate"),
        "predicted_rate", F.abs(F.col("bad_rate") - F.col("predicted_rate")).alias("abs_error"), "lift", "cum_bads_pct",
        "cum_pop_pct")


def with_input_ranges(model: PipelineModel, train: DataFrame, version: str) -> PipelineModel:
    """``model`` with a first stage that adds ``model_version`` and ``n_out_of_range``: how many numeric
    inputs lie outside the range of the training rows."""
    known = {c: F.nanvl(F.col(c).cast("double"), F.lit(None)) for c in NUMERIC_LOAN_FEATURES}
    seen = train.agg(*[f(x).alias(f"{name}_{c}") for c, x in known.items() for name, f in (("min", F.min), ("max", F.max))]).first()
    outside = [f"CAST(coalesce(nanvl(CAST({c} AS DOUBLE), NULL) NOT BETWEEN {seen[f'min_{c}']!r} AND {seen[f'max_{c}']!r}, false) AS INT)"
               for c in NUMERIC_LOAN_FEATURES if seen[f"min_{c}"] is not None]
    first = SQLTransformer(statement=f"SELECT *, '{version}' AS model_version, {' + '.join(['0', *outside])} AS n_out_of_range "
                                     "FROM __THIS__")
    return PipelineModel([first, *model.stages])


def score_month(model: PipelineModel, loans: DataFrame, month: dt.date, table: str) -> None:
    """Score the loans of one origination month into its partition of the score table.

    A repeated run replaces its own partition, so it adds nothing and touches no other month.
    """
    date = F.col("origination_date")
    own = loans.where((date >= F.lit(month)) & (date < F.add_months(F.lit(month), 1)))
    MD.positive_probability(model, own).select("loan_id", "model_version", "pd", "n_out_of_range").write.mode(
        "overwrite").parquet(f"{table}/run_month={month}")


def scheduled_scoring_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score each new month of loans in its own run with a saved PD model.

    The logistic model is fitted on the loans before the holdout and saved with all that prepares its
    inputs; the runs use only the saved copy. Returns the score table after all runs.
    """
    out_dir = out_dir or output_dir(spark, "scheduled_scoring_job")
    loans = tables.loan_book(spark, base_dir)
    cutoff = S.month_cutoff(loans, "origination_date")
    train = loans.where(F.col("origination_date") <= F.lit(cutoff))
    new = loans.where(F.col("origination_date") > F.lit(cutoff))
    model = _saved(with_input_ranges(fit_logistic_pd(train), train, f"logistic-{cutoff}"), f"{out_dir}/model")
    months = collect_small(new.select(F.trunc("origination_date", "month").alias("month")).distinct().orderBy("month"), 1200)
    for row in months:
        score_month(model, new, row["month"], f"{out_dir}/scores")
    scores = spark.read.schema("loan_id string, model_version string, pd double, n_out_of_range int, run_month date")
    return scores.parquet(f"{out_dir}/scores").select("loan_id", "run_month", "model_version", "pd", "n_out_of_range")


def lgd_job(spark: SparkSession, base_dir: str, trees: int = SEVERITY_TREES, seed: int = 42,
            out_dir: str | None = None) -> DataFrame:
    """Two-stage LGD: cure logistic and severity trees, evaluated on train and test.

    Writes the default profile, per-loan predictions and calibration by prediction
    decile under ``out_dir``.
    """
    out_dir = out_dir or output_dir(spark, "lgd_job")
    d = _defaults(tables.loan_book(spark, base_dir)).withColumn(
        "cured", (F.col("loss_given_default") <= CURE_THRESHOLD).cast("int"))
    split = materialize(S.stratified_split(d, "loan_id", "cured", 0.25, seed))
    train = split.where(F.col("split") == "train")
    cure = fit_cure(train)
    sev = fit_severity(train.where(F.col("cured") == 0), trees)
    pred = materialize(_two_stage(split, cure, sev).select("loan_id", "split", "cured", "p_cure",
                                                           F.col("loss_given_default").alias("actual"),
                                                           F.col("lgd_pred").alias("pred")))
    reg = M.regression_metrics(pred, "pred", "actual", ["split"])
    cure_auc = M.ranking_summary(M.score_ladder(pred.select("split", F.col("p_cure").alias("score"),
                                                            F.col("cured").alias("label")), ["split"]),
                                 ["split"]).select("split", F.col("auc_roc").alias("cure_auc"))
    means = pred.groupBy("split").agg(F.avg("actual").alias("mean_actual"), F.avg("pred").alias("mean_predicted"))
    report = (reg.join(means, on="split").join(cure_auc, on="split", how="left")
              .select("split", "n", "mean_actual", "mean_predicted", "mae", "rmse", "r2", "cure_auc"))
    pred.write.mode("overwrite").parquet(f"{out_dir}/predictions")
    M.value_calibration(pred, "pred", "actual", 10, ["split"]).write.mode("overwrite").parquet(
        f"{out_dir}/calibration")
    med = collect_small(exact_quantiles(d, "loss_given_default", [0.5]), 1)
    d.agg(F.count(F.lit(1)).alias("n"), F.avg("loss_given_default").alias("mean_lgd"),
          F.lit(med[0]["quantile"] if med else None).cast("double").alias("median_lgd"),
          F.avg((F.col("loss_given_default") <= 0.05).cast("double")).alias("share_near_zero")) \
        .write.mode("overwrite").parquet(f"{out_dir}/profile")
    return report


def ecl_job(spark: SparkSession, base_dir: str, discount_rate: float = 0.05, seed: int = 42,
            out_dir: str | None = None) -> DataFrame:
    """IFRS 9 provision from a freshly fitted class-balanced PD model (C = 1).

    Writes the per-loan ECL table, the portfolio totals and a JSON run summary
    under ``out_dir``.
    """
    from . import sink_jobs

    out_dir = out_dir or output_dir(spark, "ecl_job")
    loans = tables.loan_book(spark, base_dir)
    split = S.stratified_split(loans, "loan_id", "default_flag", 0.2, seed)
    model = fit_logistic_pd(split.where(F.col("split") == "train").drop("split"), C=1.0, max_iter=1000)
    staged = with_both_pds(model, loans).withColumn("stage", E.stage_column())
    seg, overall = E.segment_lgd_lookup(loans)
    ecl = materialize(E.loan_ecl(E.with_segment_lgd(staged, seg, overall), discount_rate))
    ecl.write.mode("overwrite").parquet(f"{out_dir}/loan_ecl")
    E.ecl_portfolio_totals(ecl).write.mode("overwrite").parquet(f"{out_dir}/portfolio_totals")
    sink_jobs.write_run_summary(ecl, f"{out_dir}/run_summary", discount_rate)
    return E.ecl_stage_summary(ecl)

