"""Model monitoring over the score log: validation per time split, champion against
challenger, and vintage drift. Each report is one score ladder grouped by model and
segment plus population-stability checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import drift as D
from ..operators import metrics as M
from ..operators import splits as S
from ..operators.sketched_drift import sketch_psi, sketched
from ..session import collect_small, materialize, output_dir
from ..sources import tables
from ..sources.scores import PD_MODELS, current_scores
from ..sources.tables import NUMERIC_LOAN_FEATURES


def _pd_rows(spark: SparkSession, base_dir: str, models=PD_MODELS, months: int = 6) -> DataFrame:
    """Current PD scores joined to their loans, with the out-of-time split of the loan book."""
    loans = S.oot_split_months(tables.loan_book(spark, base_dir), "origination_date", months).select(
        "loan_id", "default_flag", "origination_date", "split")
    cur = current_scores(tables.model_scores(spark, base_dir), models).select(
        "model_name", F.col("entity_id").alias("loan_id"), "score")
    return materialize(cur.join(loans, on="loan_id"))


def _split_psi(rows: DataFrame) -> DataFrame:
    tagged = rows.withColumn("side", F.when(F.col("split") == "dev", F.lit("baseline")).otherwise(F.lit("current")))
    return D.psi(tagged, "score", "side", ["model_name"]).select("model_name", "psi")


def validation_suite(spark: SparkSession, base_dir: str) -> DataFrame:
    """Discrimination and calibration of both PD models per time split, and dev-to-oot drift."""
    rows = _pd_rows(spark, base_dir)
    ladder = M.score_ladder(rows.withColumnRenamed("default_flag", "label"), ["model_name", "split"])
    summ = M.ranking_summary(ladder, ["model_name", "split"])
    return summ.join(_split_psi(rows), on="model_name", how="left").select(
        "model_name", "split", "n", (F.col("n_pos") / F.col("n")).alias("positive_rate"), "auc_roc", "gini", "ks",
        "brier", "psi")


def model_comparison(spark: SparkSession, base_dir: str, champion: str = "pd_logistic",
                     challenger: str = "pd_boosted") -> DataFrame:
    """Champion against challenger on the out-of-time loans, in one row."""
    rows = _pd_rows(spark, base_dir, [champion, challenger])
    ladder = M.score_ladder(rows.withColumnRenamed("default_flag", "label"), ["model_name", "split"])
    summ = {(r["model_name"], r["split"]): r for r in collect_small(M.ranking_summary(ladder, ["model_name", "split"]), 100)}
    psi = {r["model_name"]: r["psi"] for r in collect_small(_split_psi(rows), 100)}
    ch_dev, ch_oot = summ.get((challenger, "dev")), summ.get((challenger, "oot"))
    cp_oot = summ.get((champion, "oot"))

    def get(r, k):
        return None if r is None else r[k]

    n_dev, n_oot = get(ch_dev, "n") or 0, get(ch_oot, "n") or 0
    champ_auc, chall_auc = get(cp_oot, "auc_roc"), get(ch_oot, "auc_roc")
    winner = challenger if (chall_auc is not None and (champ_auc is None or chall_auc > champ_auc)) else champion
    row = (int(n_dev), int(n_oot),
           (get(ch_dev, "n_pos") / n_dev) if n_dev else None, (get(ch_oot, "n_pos") / n_oot) if n_oot else None,
           champ_auc, chall_auc, get(ch_oot, "gini"), psi.get(challenger), winner)
    return spark.createDataFrame([row], "n_dev bigint, n_oot bigint, dev_default_rate double, oot_default_rate double, "
                                        "champion_oot_auc double, challenger_oot_auc double, challenger_oot_gini double, "
                                        "challenger_psi double, winner string")


def vintage_monitoring(spark: SparkSession, base_dir: str, model: str = "pd_boosted") -> DataFrame:
    """Default rate, mean PD, AUC and drift against the first vintage, per origination quarter."""
    rows = _pd_rows(spark, base_dir, [model]).withColumn("vintage", F.trunc("origination_date", "quarter"))
    ladder = M.score_ladder(rows.withColumnRenamed("default_flag", "label"), ["vintage"])
    summ = M.ranking_summary(ladder, ["vintage"]).select("vintage", "n", "auc_roc")
    means = rows.groupBy("vintage").agg(F.avg("default_flag").alias("default_rate"), F.avg("score").alias("mean_pd"))
    first = collect_small(rows.agg(F.min("vintage")), 1)[0][0]
    psi = D.psi_against_baseline(rows, "score", "vintage", first).select("vintage", "psi")
    out = summ.join(means, on="vintage").join(psi, on="vintage", how="left")
    psi_col = F.when(F.col("vintage") == F.lit(first), F.lit(0.0)).otherwise(F.col("psi"))
    return out.select("vintage", "n", "default_rate", "mean_pd", "auc_roc", psi_col.alias("psi"),
                      D.psi_band(psi_col).alias("status"))


def monthly_input_drift(spark: SparkSession, base_dir: str, baseline_months: int = 12, out_dir: str | None = None) -> DataFrame:
    """Drift of every numeric loan input in each month after the first ``baseline_months``, from stored sketches.

    Every month is sketched in a run of its own that reads only its loans; a repeated run replaces its
    month. The drift is computed from the sketches alone.
    """
    out_dir = out_dir or output_dir(spark, "monthly_input_drift")
    loans = tables.loan_book(spark, base_dir)
    date = F.col("origination_date")
    months = [r[0] for r in collect_small(loans.select(F.trunc(date, "month").alias("month")).distinct().orderBy("month"), 1200)]
    for month in months:
        own = loans.where((date >= F.lit(month)) & (date < F.add_months(F.lit(month), 1)))
        sketched(own, NUMERIC_LOAN_FEATURES).write.mode("overwrite").parquet(f"{out_dir}/sketches/month={month}")
    schema = "feature string, n long, sketch binary, month date"
    stored = spark.read.schema(schema).parquet(f"{out_dir}/sketches") if months else spark.createDataFrame([], schema)
    first = F.add_months(F.lit(months[0] if months else None).cast("date"), baseline_months)
    return sketch_psi(stored, F.col("month") < first, "month").select(
        "month", "feature", "n", "psi", F.when(F.col("psi").isNotNull(), D.psi_band(F.col("psi"))).alias("band"))
