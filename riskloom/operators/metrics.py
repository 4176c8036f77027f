"""Binary-classifier and regression evaluation on Spark.

Most ranking metrics come from one *score ladder*: scored rows are counted per
(group, distinct score) as positives and negatives, then ranked by descending
score with the distributed running total, giving at each distinct score s

    tp = positives with score >= s      fp = negatives with score >= s
    P, N = class totals of the group

From the ladder, ROC, AUC (ties count one half), KS, precision/recall, average
precision, Brier and confusion counts are single aggregates with no further
shuffle of row-level data. Metrics take ``group_cols`` so models, splits and
vintages are evaluated in one pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.prefix import row_ranks, running_totals
from ..functions.quantiles import quantile_edges, right_closed_bin
from ..session import collect_small, freeze, materialize

GROUP = ["model_name"]


def score_ladder(labelled: DataFrame, group_cols: Sequence[str] = GROUP, score_col: str = "score",
                 label_col: str = "label") -> DataFrame:
    """Materialized ladder: group..., score, pos, neg, tp, fp, n_pos, n_neg (tp/fp inclusive of s)."""
    group_cols = list(group_cols)
    counts = (labelled.groupBy(*group_cols, F.col(score_col).alias("score"))
              .agg(F.sum(F.col(label_col)).cast("long").alias("pos"),
                   F.sum(1 - F.col(label_col)).cast("long").alias("neg")))
    counts = materialize(counts)
    ladder = running_totals(counts, group_cols, [("score", False)], ["pos", "neg"])
    ladder = (ladder.withColumnRenamed("cum_pos", "tp").withColumnRenamed("cum_neg", "fp")
              .withColumnRenamed("total_pos", "n_pos").withColumnRenamed("total_neg", "n_neg"))
    return materialize(ladder)


def _div(a: Column, b: Column) -> Column:
    """a / b, NULL when b is 0 or NULL."""
    return F.when(b == 0, F.lit(None).cast("double")).otherwise(a.cast("double") / b)


def roc_curve(ladder: DataFrame, group_cols: Sequence[str] = GROUP) -> DataFrame:
    """(group..., threshold, fpr, tpr) per distinct score, plus a (NULL, 0, 0) start row."""
    group_cols = list(group_cols)
    points = ladder.select(*group_cols, F.col("score").alias("threshold"),
                           _div(F.col("fp"), F.col("n_neg")).alias("fpr"),
                           _div(F.col("tp"), F.col("n_pos")).alias("tpr"))
    starts = ladder.select(*group_cols).distinct().select(
        *group_cols, F.lit(None).cast("double").alias("threshold"),
        F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"))
    return starts.unionByName(points)


def _ranking_aggs():
    """Aggregate expressions over ladder rows of one group."""
    P = F.first("n_pos")
    N = F.first("n_neg")
    auc_num = F.sum(F.col("neg") * (F.col("tp") - F.col("pos") / 2.0))
    Pf = F.greatest(F.col("n_pos"), F.lit(1))
    Nf = F.greatest(F.col("n_neg"), F.lit(1))
    gap = F.abs(F.col("tp") / Pf - F.col("fp") / Nf)
    return [
        F.sum(F.col("pos") + F.col("neg")).alias("n"),
        P.alias("n_pos"), N.alias("n_neg"),
        auc_num.alias("__auc_num"),
        F.max(F.struct(gap.alias("gap"), F.col("score").alias("s"))).alias("__ks"),
        F.sum(F.col("pos") * F.col("tp") / (F.col("tp") + F.col("fp"))).alias("__ap_num"),
        F.sum(F.col("pos") * F.pow(F.col("score") - 1, 2) + F.col("neg") * F.pow(F.col("score"), 2))
        .alias("__sq"),
    ]


def ranking_summary(ladder: DataFrame, group_cols: Sequence[str] = GROUP) -> DataFrame:
    """group..., n, n_pos, n_neg, auc_roc, gini, ks, ks_score, auc_pr, brier."""
    group_cols = list(group_cols)
    agg = ladder.groupBy(*group_cols).agg(*_ranking_aggs())
    auc = F.when((F.col("n_pos") == 0) | (F.col("n_neg") == 0), F.lit(None).cast("double")).otherwise(
        F.col("__auc_num") / (F.col("n_pos").cast("double") * F.col("n_neg")))
    return agg.select(
        *group_cols, F.col("n").cast("long").alias("n"), "n_pos", "n_neg",
        auc.alias("auc_roc"), (2 * auc - 1).alias("gini"),
        F.coalesce(F.col("__ks.gap"), F.lit(0.0)).alias("ks"), F.col("__ks.s").alias("ks_score"),
        _div(F.col("__ap_num"), F.col("n_pos")).alias("auc_pr"),
        _div(F.col("__sq"), F.col("n")).alias("brier"))


def pr_curve(ladder: DataFrame, group_cols: Sequence[str] = GROUP) -> DataFrame:
    """(group..., threshold, precision, recall, base_rate) per distinct score."""
    group_cols = list(group_cols)
    return ladder.select(*group_cols, F.col("score").alias("threshold"),
                         _div(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision"),
                         _div(F.col("tp"), F.col("n_pos")).alias("recall"),
                         _div(F.col("n_pos"), F.col("n_pos") + F.col("n_neg")).alias("base_rate"))


def confusion_counts(ladder: DataFrame, threshold: float, group_cols: Sequence[str] = GROUP) -> DataFrame:
    """group..., tp, fp, tn, fn at ``score >= threshold``."""
    group_cols = list(group_cols)
    above = F.col("score") >= F.lit(threshold)
    return ladder.groupBy(*group_cols).agg(
        F.sum(F.when(above, F.col("pos")).otherwise(0)).cast("long").alias("tp"),
        F.sum(F.when(above, F.col("neg")).otherwise(0)).cast("long").alias("fp"),
        F.sum(F.when(~above, F.col("neg")).otherwise(0)).cast("long").alias("tn"),
        F.sum(F.when(~above, F.col("pos")).otherwise(0)).cast("long").alias("fn"))


def confusion_matrix(ladder: DataFrame, threshold: float = 0.5, group_cols: Sequence[str] = GROUP) -> DataFrame:
    """(group..., actual, predicted, n, rate): all four cells, rate within the actual class."""
    group_cols = list(group_cols)
    c = confusion_counts(ladder, threshold, group_cols)
    cells = F.explode(F.array(
        F.struct(F.lit(1).alias("actual"), F.lit(1).alias("predicted"), F.col("tp").alias("n"),
                 (F.col("tp") + F.col("fn")).alias("m")),
        F.struct(F.lit(1).alias("actual"), F.lit(0).alias("predicted"), F.col("fn").alias("n"),
                 (F.col("tp") + F.col("fn")).alias("m")),
        F.struct(F.lit(0).alias("actual"), F.lit(1).alias("predicted"), F.col("fp").alias("n"),
                 (F.col("fp") + F.col("tn")).alias("m")),
        F.struct(F.lit(0).alias("actual"), F.lit(0).alias("predicted"), F.col("tn").alias("n"),
                 (F.col("fp") + F.col("tn")).alias("m"))))
    return (c.select(*group_cols, cells.alias("c"))
            .select(*group_cols, F.col("c.actual").cast("int").alias("actual"),
                    F.col("c.predicted").cast("int").alias("predicted"), F.col("c.n").cast("long").alias("n"),
                    F.coalesce(_div(F.col("c.n"), F.col("c.m")), F.lit(0.0)).alias("rate")))


def _zero_div(a: Column, b: Column) -> Column:
    return F.when(b == 0, F.lit(0.0)).otherwise(a.cast("double") / b)


def classifier_report(ladder: DataFrame, threshold: float = 0.5, group_cols: Sequence[str] = GROUP) -> DataFrame:
    """One row per group: ranking, calibration and threshold metrics."""
    group_cols = list(group_cols)
    summ = ranking_summary(ladder, group_cols)
    conf = confusion_counts(ladder, threshold, group_cols)
    if group_cols:
        j = summ.join(conf, on=group_cols, how="inner")
    else:
        # Both sides are single whole-input aggregates; join them on a constant key.
        j = (summ.withColumn("__one", F.lit(1)).join(conf.withColumn("__one", F.lit(1)), on="__one")
             .drop("__one"))
    precision = _zero_div(F.col("tp"), F.col("tp") + F.col("fp"))
    recall = _zero_div(F.col("tp"), F.col("tp") + F.col("fn"))
    f1 = F.when(precision + recall == 0, F.lit(0.0)).otherwise(2 * precision * recall / (precision + recall))
    return j.select(*group_cols, "n", _zero_div(F.col("n_pos"), F.col("n")).alias("positive_rate"),
                    "auc_roc", "gini", "ks", "auc_pr", "brier", F.lit(float(threshold)).alias("threshold"),
                    precision.alias("precision"), recall.alias("recall"), f1.alias("f1"),
                    "tp", "fp", "tn", "fn")


def threshold_for_recall(ladder: DataFrame, targets: Sequence[float] = (0.8, 0.9),
                         group_cols: Sequence[str] = GROUP) -> DataFrame:
    """(group..., target_recall, threshold, recall, flagged): the highest score whose recall
    reaches the target; 0.0 when none does (also when P = 0)."""
    group_cols = list(group_cols)
    rows = ladder.select("*", F.explode(F.array(*[F.lit(float(t)) for t in targets])).alias("target_recall"))
    recall = _div(F.col("tp"), F.col("n_pos"))
    best = F.max(F.when(recall >= F.col("target_recall"),
                        F.struct(F.col("score").alias("s"), recall.alias("r"),
                                 (F.col("tp") + F.col("fp")).alias("f"))))
    flagged_at_zero = F.sum(F.when(F.col("score") >= 0.0, F.col("pos") + F.col("neg")).otherwise(0))
    pos_at_zero = F.sum(F.when(F.col("score") >= 0.0, F.col("pos")).otherwise(0))
    agg = rows.groupBy(*group_cols, "target_recall").agg(
        best.alias("b"), flagged_at_zero.alias("f0"), pos_at_zero.alias("p0"), F.first("n_pos").alias("n_pos"))
    return agg.select(
        *group_cols, "target_recall",
        F.coalesce(F.col("b.s"), F.lit(0.0)).alias("threshold"),
        F.when(F.col("b").isNotNull(), F.col("b.r")).otherwise(_div(F.col("p0"), F.col("n_pos"))).alias("recall"),
        F.coalesce(F.col("b.f"), F.col("f0")).cast("long").alias("flagged"))


def _score_counts(labelled: DataFrame, group_cols: list[str]) -> DataFrame:
    """Materialized (group..., score, n, pos): rows and positives per distinct score.

    Quantile edges, binning and the bin totals all read this table, so the scored rows
    (a join of the score log to the outcomes) are computed once.
    """
    return materialize(labelled.where(F.col("score").isNotNull() & ~F.isnan("score"))
                       .groupBy(*group_cols, "score")
                       .agg(F.count(F.lit(1)).cast("long").alias("n"),
                            F.sum("label").cast("long").alias("pos")))


def calibration_table(labelled: DataFrame, q: int = 10, group_cols: Sequence[str] = GROUP) -> DataFrame:
    """(group..., bin, n, actual_rate, predicted_rate, abs_error) in score-quantile bins."""
    group_cols = list(group_cols)
    counts = _score_counts(labelled, group_cols)
    edges = quantile_edges(counts, "score", q, group_cols, count_col="n").select(*group_cols, "edges")
    j = counts.join(F.broadcast(edges), on=group_cols, how="inner")
    binned = j.withColumn("bin", right_closed_bin(F.col("score"), F.col("edges")))
    agg = binned.groupBy(*group_cols, "bin").agg(
        F.sum("n").alias("n"), (F.sum("pos") / F.sum("n")).alias("actual_rate"),
        (F.sum(F.col("score") * F.col("n")) / F.sum("n")).alias("predicted_rate"))
    return agg.select(*group_cols, F.col("bin").cast("int"), "n", "actual_rate", "predicted_rate",
                      F.abs(F.col("actual_rate") - F.col("predicted_rate")).alias("abs_error"))


def decile_lift(labelled: DataFrame, q: int = 10, group_cols: Sequence[str] = GROUP) -> DataFrame:
    """(group..., decile, n, bads, bad_rate, lift, cum_bads_pct, cum_pop_pct); decile 0 is riskiest."""
    return decile_report(labelled, q, group_cols).drop("predicted_rate")


def decile_report(labelled: DataFrame, q: int = 10, group_cols: Sequence[str] = GROUP) -> DataFrame:
    """The columns of ``decile_lift`` and the mean score of each bin as ``predicted_rate``."""
    group_cols = list(group_cols)
    counts = _score_counts(labelled, group_cols)
    edges = quantile_edges(counts, "score", q, group_cols, count_col="n").select(*group_cols, "edges")
    j = counts.join(F.broadcast(edges), on=group_cols, how="inner")
    binned = j.withColumn("decile", (F.size("edges") - 2) - right_closed_bin(F.col("score"), F.col("edges")))
    agg = binned.groupBy(*group_cols, "decile").agg(F.sum("n").cast("long").alias("n"),
                                                    F.sum("pos").cast("long").alias("bads"),
                                                    (F.sum(F.col("score") * F.col("n")) / F.sum("n")).alias("predicted_rate"))
    # At most q rows per group reach these windows.
    g = Window.partitionBy(*group_cols)
    run = g.orderBy("decile").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total_n = F.sum("n").over(g)
    total_b = F.sum("bads").over(g)
    rate = F.col("bads") / F.col("n")
    overall = total_b / total_n
    return agg.select(*group_cols, F.col("decile").cast("int"), "n", "bads", rate.alias("bad_rate"), "predicted_rate",
                      _div(rate, overall).alias("lift"),
                      _div(F.sum("bads").over(run), total_b).alias("cum_bads_pct"),
                      (F.sum("n").over(run) / total_n).alias("cum_pop_pct"))


def rank_lift(labelled: DataFrame, groups: int = 10, group_cols: Sequence[str] = GROUP,
              id_col: str = "entity_id") -> DataFrame:
    """(group..., group, n, bad_rate, lift) in equal rank groups of descending score, ties by id."""
    group_cols = list(group_cols)
    ranked = row_ranks(materialize(labelled.select(*group_cols, "score", id_col, "label")), group_cols,
                       [("score", False), (id_col, True)], rank_col="r", count_col="__n")
    n = F.col("__n")
    grp = F.when(n <= 1, F.lit(1)).otherwise(
        F.greatest(F.lit(1), F.ceil(groups * (F.col("r") - 1) / (n - 1)))).cast("int")
    agg = ranked.groupBy(*group_cols, grp.alias("group")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("label").alias("bad_rate"),
        F.sum("label").alias("__b"), F.first("__n").alias("__tn"))
    g = Window.partitionBy(*group_cols)
    overall = F.sum("__b").over(g) / F.sum("n").over(g)
    return agg.select(*group_cols, "group", "n", "bad_rate", _div(F.col("bad_rate"), overall).alias("lift"))


TOP_K_SCHEMA = T.StructType([
    T.StructField("model_name", T.StringType()), T.StructField("k", T.IntegerType()),
    T.StructField("hits", T.LongType()), T.StructField("precision", T.DoubleType()),
    T.StructField("recall", T.DoubleType())])


def precision_at_k(labelled: DataFrame, models: Sequence[str], ks: Sequence[int], id_col: str = "entity_id") -> DataFrame:
    """(model_name, k, hits, precision, recall) for each model and queue size, ties by id.

    A top-k report: the bound on the row number lets Spark keep only the best max(ks) rows of each
    model and partition before the shuffle, and at most max(ks) labels a model reach the driver.
    """
    rows = materialize(labelled.where(F.col("model_name").isin(*models)).select("model_name", "score", id_col, "label"))
    totals = {r["model_name"]: r for r in rows.groupBy("model_name").agg(
        F.count(F.lit(1)).alias("n"), F.sum("label").alias("hits")).collect()}
    best = Window.partitionBy("model_name").orderBy(F.col("score").desc(), F.col(id_col).asc())
    top = collect_small(rows.withColumn("place", F.row_number().over(best)).where(F.col("place") <= max(ks))
                        .select("model_name", "place", "label"), max(ks) * len(models))
    out = []
    for m in models:
        n, every = (totals[m]["n"], totals[m]["hits"] or 0) if m in totals else (0, 0)
        for k in ks:
            hits = sum(r["label"] or 0 for r in top if r["model_name"] == m and r["place"] <= k)
            out.append((m, int(k), int(hits), hits / min(k, n) if min(k, n) > 0 else None, hits / max(every, 1)))
    return labelled.sparkSession.createDataFrame(out, TOP_K_SCHEMA)


def review_queue(labelled: DataFrame, pcts: Sequence[float], group_cols: Sequence[str] = GROUP,
                 id_col: str = "entity_id") -> DataFrame:
    """(group..., pct, k, frauds, precision, recall) for queues of the top pct percent."""
    group_cols = list(group_cols)
    ranked = row_ranks(materialize(labelled.select(*group_cols, "score", id_col, "label")), group_cols,
                       [("score", False), (id_col, True)], rank_col="r", count_col="__n")
    rows = ranked.select("*", F.explode(F.array(*[F.lit(float(p)) for p in pcts])).alias("pct"))
    k = F.floor(F.col("__n") * F.col("pct") / 100).cast("long")
    agg = rows.groupBy(*group_cols, "pct").agg(
        F.first(k).alias("k"),
        F.sum(F.when(F.col("r") <= k, F.col("label")).otherwise(0)).cast("long").alias("frauds"),
        F.sum("label").alias("n_pos"))
    return agg.select(*group_cols, "pct", "k", "frauds",
                      _div(F.col("frauds"), F.col("k")).alias("precision"),
                      (F.col("frauds") / F.greatest(F.col("n_pos"), F.lit(1))).alias("recall"))


def histogram(values: DataFrame, bins: int = 40, series_col: str = "series", value_col: str = "value",
              max_series: int = 10_000) -> DataFrame:
    """(series, bin, lower, upper, count, density) for every bin of equal-width histograms.

    Bins span each series' own min to max, the last closed on both sides; a constant
    series puts everything in bin 0 (and has NULL density). Bin edges and the
    rounding corrections follow the usual ``linspace`` convention.
    """
    vals = values.where(F.col(value_col).isNotNull() & ~F.isnan(F.col(value_col)))
    ranges = freeze(vals.groupBy(series_col).agg(F.min(value_col).alias("lo"), F.max(value_col).alias("hi"),
                                                 F.count(F.lit(1)).alias("total")), max_series)
    width = (F.col("hi") - F.col("lo")) / bins
    x = F.col(value_col)
    raw = F.when(F.col("hi") == F.col("lo"), F.lit(0)).otherwise(
        F.floor((x - F.col("lo")) * (bins / (F.col("hi") - F.col("lo")))).cast("int"))
    b0 = F.least(F.greatest(raw, F.lit(0)), F.lit(bins - 1))

    def edge(i):
        return F.when(i >= bins, F.col("hi")).otherwise(F.col("lo") + i * width)

    b1 = F.when((x < edge(b0)) & (b0 > 0), b0 - 1).otherwise(b0)
    b2 = (F.when(F.col("hi") == F.col("lo"), F.lit(0))
          .when((x >= edge(b1 + 1)) & (b1 < bins - 1), b1 + 1).otherwise(b1))
    counted = (vals.join(F.broadcast(ranges), on=series_col, how="inner")
               .select(series_col, b2.alias("bin"))
               .groupBy(series_col, "bin").agg(F.count(F.lit(1)).alias("count")))
    grid = ranges.select(series_col, "lo", "hi", "total",
                         F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    j = grid.join(counted, on=[series_col, "bin"], how="left")
    bi = F.col("bin")
    return j.select(series_col, bi.cast("int").alias("bin"),
                    edge(bi).alias("lower"), edge(bi + 1).alias("upper"),
                    F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
                    _div(F.coalesce(F.col("count"), F.lit(0)), F.col("total") * width).alias("density"))


def regression_metrics(df: DataFrame, pred_col: str = "pred", actual_col: str = "actual",
                       group_cols: Sequence[str] = ()) -> DataFrame:
    """(group..., n, mae, rmse, r2) with r2 = 1 - mse / population variance (NULL when 0)."""
    group_cols = list(group_cols)
    err = F.col(pred_col) - F.col(actual_col)
    aggs = [F.count(F.lit(1)).alias("n"), F.avg(F.abs(err)).alias("mae"),
            F.avg(err * err).alias("__mse"), F.var_pop(actual_col).alias("__var")]
    agg = df.groupBy(*group_cols).agg(*aggs) if group_cols else df.agg(*aggs)
    return agg.select(*group_cols, "n", "mae", F.sqrt("__mse").alias("rmse"),
                      F.when(F.col("__var") == 0, F.lit(None).cast("double"))
                      .otherwise(1 - F.col("__mse") / F.col("__var")).alias("r2"))


def value_calibration(df: DataFrame, pred_col: str, actual_col: str, q: int = 10,
                      group_cols: Sequence[str] = ()) -> DataFrame:
    """(group..., decile, n, actual, predicted, abs_error) in prediction-quantile bins from 0 up."""
    group_cols = list(group_cols)
    key = group_cols if group_cols else None
    tagged = df if group_cols else df.withColumn("__g", F.lit(1))
    gc = group_cols or ["__g"]
    edges = quantile_edges(tagged, pred_col, q, gc)
    j = tagged.join(F.broadcast(edges), on=gc, how="inner")
    binned = j.withColumn("decile", right_closed_bin(F.col(pred_col), F.col("edges")))
    agg = binned.groupBy(*gc, "decile").agg(F.count(F.lit(1)).alias("n"), F.avg(actual_col).alias("actual"),
                                            F.avg(pred_col).alias("predicted"))
    out = agg.select(*(group_cols if key else []), F.col("decile").cast("int"), "n", "actual", "predicted",
                     F.abs(F.col("actual") - F.col("predicted")).alias("abs_error"))
    return out
