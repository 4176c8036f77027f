"""Declining payments whose expected fraud loss is too high, with raw and with calibrated scores."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import collect_small

RESULT = ("probability string, decision string, n long, n_fraud long, amount double, fraud_amount double, "
          "expected_loss double")


def calibrated(rows: DataFrame, known: DataFrame, score: str, label: str, out: str) -> DataFrame:
    """``rows`` with ``out``: the non-decreasing function of ``score`` that fits ``label`` of ``known`` best.

    Linear between neighbouring known scores and constant beyond them. Without known rows the score
    itself is given back.
    """
    # One weighted row for each distinct score gives the same fit from fewer rows.
    counts = known.groupBy(score).agg(F.avg(label).alias("rate"), F.count(F.lit(1)).cast("double").alias("n"))
    if counts.isEmpty():
        return rows.withColumn(out, F.col(score))
    features = VectorAssembler(inputCols=[score], outputCol="features")
    fit = IsotonicRegression(labelCol="rate", weightCol="n", predictionCol=out).fit(features.transform(counts))
    return fit.transform(features.transform(rows)).drop("features")


def payment_decisions(payments: DataFrame, limit: float = 5.0, hours: int = 168) -> DataFrame:
    """Approved and declined payments of the last ``hours``, for each kind of probability.

    ``payments`` (score, timestamp, amount, is_fraud) holds each payment once and is read several times. A
    payment is approved if probability * amount, to 6 decimals, is below ``limit``. Earlier payments
    calibrate the scores. All four rows are always there.
    """
    latest = payments.agg((F.max("timestamp") - F.make_dt_interval(hours=F.lit(hours))).cast("string")).first()[0]
    late = F.col("timestamp") > F.lit(latest).cast("timestamp_ntz")
    tested = calibrated(payments.where(late), payments.where(~late), "score", "is_fraud", "calibrated")
    kinds = F.explode(F.create_map(F.lit("raw"), F.col("score"), F.lit("calibrated"), F.col("calibrated")))
    each = tested.select("amount", "is_fraud", kinds.alias("probability", "p")).withColumn(
        "loss", F.round(F.col("p") * F.col("amount"), 6))
    decision = F.when(F.col("loss") < limit, "approve").otherwise("decline").alias("decision")
    sums = each.groupBy("probability", decision).agg(
        F.count(F.lit(1)), F.sum("is_fraud"), F.sum("amount"), F.sum(F.col("amount") * F.col("is_fraud")), F.sum("loss"))
    found = {(r[0], r[1]): tuple(r)[2:] for r in collect_small(sums, 4)}
    rows = [(p, d, *found.get((p, d), (0, 0, 0.0, 0.0, 0.0))) for p in ("raw", "calibrated") for d in ("approve", "decline")]
    return payments.sparkSession.createDataFrame(rows, RESULT)
