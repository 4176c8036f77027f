"""Population stability: how far a current distribution has moved from a baseline.

Edges are baseline quantiles at 0, 1/q, ..., 1 with the end edges opened to minus and
plus infinity and then de-duplicated; bins are [lo, hi). With shares e (baseline)
and a (current) per bin, zero shares replaced by 1e-6,

    PSI = sum (a - e) * ln(a / e)

Everything is grouped, so many models or features drift-check in one pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.quantiles import left_closed_bin, quantile_edges
from ..session import materialize

PSI_BANDS = [(0.10, "stable"), (0.25, "moderate drift")]


def psi_band(psi: Column) -> Column:
    """'stable' below 0.10, 'moderate drift' below 0.25, else 'major drift'."""
    return (F.when(psi < PSI_BANDS[0][0], F.lit(PSI_BANDS[0][1]))
            .when(psi < PSI_BANDS[1][0], F.lit(PSI_BANDS[1][1]))
            .otherwise(F.lit("major drift")))


def psi(values: DataFrame, value_col: str, side_col: str, group_cols: Sequence[str] = (),
        q: int = 10, baseline: str = "baseline", current: str = "current") -> DataFrame:
    """(group..., n_baseline, n_current, psi) from rows tagged by ``side_col``.

    NULL and NaN values are left out. A group missing either side has NULL psi.
    """
    group_cols = list(group_cols)
    tagged = values.where(F.col(value_col).isNotNull() & ~F.isnan(F.col(value_col)))
    gc = group_cols or ["__g"]
    if not group_cols:
        tagged = tagged.withColumn("__g", F.lit(1))
    base = tagged.where(F.col(side_col) == baseline)
    edges = quantile_edges(base, value_col, q, gc, open_ends=True)
    j = tagged.join(F.broadcast(edges.select(*gc, "edges")), on=gc, how="inner")
    b = left_closed_bin(F.col(value_col).cast("double"), F.col("edges"))
    counts = (j.select(*gc, F.col(side_col).alias("side"), b.alias("bin"))
              .groupBy(*gc, "bin")
              .agg(F.sum((F.col("side") == baseline).cast("long")).alias("e_n"),
                   F.sum((F.col("side") == current).cast("long")).alias("a_n")))
    totals = counts.groupBy(*gc).agg(F.sum("e_n").alias("n_baseline"), F.sum("a_n").alias("n_current"))
    k = counts.join(totals, on=gc, how="inner")
    e = F.col("e_n") / F.col("n_baseline")
    a = F.col("a_n") / F.col("n_current")
    e = F.when(e == 0, F.lit(1e-6)).otherwise(e)
    a = F.when(a == 0, F.lit(1e-6)).otherwise(a)
    term = F.when((F.col("n_baseline") == 0) | (F.col("n_current") == 0), F.lit(None)).otherwise(
        (a - e) * F.log(a / e))
    out = k.groupBy(*gc).agg(F.first("n_baseline").alias("n_baseline"), F.first("n_current").alias("n_current"),
                             F.sum(term).alias("psi"))
    if not group_cols:
        out = out.drop("__g")
    return out


def psi_against_baseline(values: DataFrame, value_col: str, group_col: str, baseline_group, q: int = 10) -> DataFrame:
    """(group, n_baseline, n_current, psi) of every group's values against one baseline group.

    Edges come once from the baseline group's values; every group is then counted into
    those bins in one aggregate, so the baseline rows are never copied per group.
    """
    vals = values.where(F.col(value_col).isNotNull() & ~F.isnan(F.col(value_col)))
    base = vals.where(F.col(group_col) == F.lit(baseline_group))
    edges_rows = quantile_edges(base.withColumn("__g", F.lit(1)), value_col, q, ["__g"], open_ends=True).collect()
    if not edges_rows:
        return vals.select(group_col).distinct().select(
            group_col, F.lit(0).cast("long").alias("n_baseline"), F.lit(0).cast("long").alias("n_current"),
            F.lit(None).cast("double").alias("psi"))
    edges = F.array(*[F.lit(float(e)) for e in edges_rows[0]["edges"]])
    counts = (vals.select(group_col, left_closed_bin(F.col(value_col).cast("double"), edges).alias("bin"))
              .groupBy(group_col, "bin").agg(F.count(F.lit(1)).alias("a_n")))
    base_counts = counts.where(F.col(group_col) == F.lit(baseline_group)).select("bin", F.col("a_n").alias("e_n"))
    n_base = sum(r["e_n"] for r in base_counts.collect())
    nb = len(edges_rows[0]["edges"]) - 1
    grid = (vals.select(group_col).distinct()
            .select(group_col, F.explode(F.sequence(F.lit(0), F.lit(max(nb - 1, 0)))).alias("bin")))
    j = (grid.join(counts, on=[group_col, "bin"], how="left").join(F.broadcast(base_counts), on="bin", how="left")
         .fillna(0, subset=["a_n", "e_n"]))
    totals = j.groupBy(group_col).agg(F.sum("a_n").alias("n_current"))
    j = j.join(totals, on=group_col)
    e = F.col("e_n") / F.lit(max(n_base, 1))
    a = F.col("a_n") / F.col("n_current")
    e = F.when(e == 0, F.lit(1e-6)).otherwise(e)
    a = F.when(a == 0, F.lit(1e-6)).otherwise(a)
    return (j.groupBy(group_col).agg(F.first("n_current").cast("long").alias("n_current"),
                                     F.sum((a - e) * F.log(a / e)).alias("psi"))
            .withColumn("n_baseline", F.lit(int(n_base)).cast("long")))


def psi_by_period(rows: DataFrame, period_col: str, periods: int, numeric: Sequence[str], categories: Sequence[str],
                  q: int = 10) -> DataFrame:
    """(period, feature, n, psi) of every period from 1 to ``periods`` against period 0.

    Numeric features use the baseline's quantile bins and leave NULL and NaN out. Categories have one
    bin for each value found on either side, NULL included. Rows are counted per distinct value
    first. A period without values has NULL psi.
    """
    def named(cols: Sequence[str], kind: str) -> Column:
        return F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast(kind).alias("value")) for c in cols]))

    def counted(cols: Sequence[str], kind: str) -> DataFrame:
        return (rows.select(F.col(period_col).alias("period"), named(cols, kind).alias("f")).select("period", "f.*")
                .groupBy("feature", "period", "value").agg(F.count(F.lit(1)).alias("n")))

    numbers = materialize(counted(numeric, "double"))
    edges = quantile_edges(numbers.where("period = 0"), "value", q, ["feature"], open_ends=True, count_col="n")
    usable = F.col("value").isNotNull() & ~F.isnan("value") & F.col("edges").isNotNull()
    binned = numbers.join(F.broadcast(edges.select("feature", "edges")), "feature", "left").select(
        "feature", "period", F.when(usable, left_closed_bin(F.col("value"), F.col("edges"))).cast("string").alias("bin"),
        usable.alias("usable"), "n")
    every = binned.unionByName(counted(categories, "string").select(
        "feature", "period", F.col("value").alias("bin"), F.lit(True).alias("usable"), "n"))

    def in_period(i: int) -> Column:
        return F.sum(F.when(F.col("period") == i, F.col("n")).otherwise(0))

    bins = materialize(every.groupBy("feature", "bin", "usable").agg(F.array(*[in_period(i) for i in range(periods + 1)]).alias("n"))
                       .select("feature", "usable", F.col("n")[0].alias("e_n"), F.posexplode("n").alias("period", "a_n"))
                       .where("period > 0"))
    # At most one row for each feature and period.
    totals = bins.groupBy("feature", "period").agg(
        F.sum("a_n").alias("n"), F.sum(F.when(F.col("usable"), F.col("e_n"))).alias("e_all"),
        F.sum(F.when(F.col("usable"), F.col("a_n"))).alias("a_all"))
    e, a = (F.when(F.col(f"{x}_n") == 0, 1e-6).otherwise(F.col(f"{x}_n") / F.nullif(F.col(f"{x}_all"), F.lit(0))) for x in "ea")
    both = (F.col("e_all") > 0) & (F.col("a_all") > 0)
    found = (bins.join(F.broadcast(totals), ["feature", "period"])
             .groupBy("feature", "period").agg(F.first("n").alias("n"), F.sum(F.when(F.col("usable") & both, (a - e) * F.log(a / e))).alias("psi")))
    return found.select("period", "feature", "n", "psi")
