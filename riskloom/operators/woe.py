"""Quantile binning, weight of evidence, information value and WoE encoding.

All features are processed in one pass: inputs are unpivoted to (key, feature,
value) rows, edges for every feature come from one exact-quantile job, and every
bin count is a single ``groupBy(feature, bin)``. Fitted tables (edges and WoE
per bin) are small and frozen, so encoding new rows is a projection with no
shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.quantiles import quantile_edges, right_closed_bin
from ..session import collect_small, freeze

STRENGTH_BANDS = [(0.02, "useless"), (0.10, "weak"), (0.30, "medium"), (0.50, "strong")]


def strength_label(iv: Column) -> Column:
    """'useless' below 0.02, 'weak' below 0.10, 'medium' below 0.30, 'strong' below 0.50,
    otherwise 'suspicious (check leakage)'."""
    out = None
    for cut, label in STRENGTH_BANDS:
        out = F.when(iv < cut, F.lit(label)) if out is None else out.when(iv < cut, F.lit(label))
    return out.otherwise(F.lit("suspicious (check leakage)"))


def numeric_long(df: DataFrame, key_col: str, label_col: str, features: Sequence[str]) -> DataFrame:
    """(key, label, feature, value) for numeric features; NULL and NaN values are left out."""
    pairs = F.explode(F.array(*[F.struct(F.lit(f).alias("f"), F.col(f).cast("double").alias("v"))
                                for f in features]))
    out = (df.select(key_col, label_col, pairs.alias("p"))
           .select(key_col, label_col, F.col("p.f").alias("feature"), F.col("p.v").alias("value")))
    return out.where(F.col("value").isNotNull() & ~F.isnan("value"))


def categorical_long(df: DataFrame, key_col: str, label_col: str, features: Sequence[str]) -> DataFrame:
    """(key, label, feature, level) for categorical features as stored; NULL is left out."""
    pairs = F.explode(F.array(*[F.struct(F.lit(f).alias("f"), F.col(f).cast("string").alias("v"))
                                for f in features]))
    out = (df.select(key_col, label_col, pairs.alias("p"))
           .select(key_col, label_col, F.col("p.f").alias("feature"), F.col("p.v").alias("level")))
    return out.where(F.col("level").isNotNull())


def feature_edges(long_numeric: DataFrame, q: int) -> DataFrame:
    """Frozen (feature, edges, n): de-duplicated interpolated quantile edges per feature."""
    return quantile_edges(long_numeric, "value", q, ["feature"])


def binned(rows: DataFrame, edges: DataFrame) -> DataFrame:
    """Numeric rows with ``bin`` (NULL for features without bins), lower and upper edges."""
    j = rows.join(F.broadcast(edges.select("feature", "edges")), on="feature", how="inner")
    b = right_closed_bin(F.col("value"), F.col("edges"))
    return (j.withColumn("bin", b)
            .withColumn("lower", F.element_at("edges", b + 1))
            .withColumn("upper", F.element_at("edges", b + 2))
            .drop("edges"))


def quantile_bin_counts(long_numeric: DataFrame, q: int = 10) -> DataFrame:
    """(feature, bin, lower, upper, n) for the non-empty bins of every feature."""
    values = long_numeric.select("feature", "value")
    b = binned(values, feature_edges(values, q)).where(F.col("bin").isNotNull())
    return b.groupBy("feature", "bin").agg(F.first("lower").alias("lower"), F.first("upper").alias("upper"),
                                           F.count(F.lit(1)).alias("n"))


def _woe_columns(counts: DataFrame, group: str = "feature") -> DataFrame:
    """Add dist_good, dist_bad, woe and iv_bin to (feature, ..., n, n_bad, n_good) rows,
    with class totals per feature floored at 1 and zero shares replaced by 1e-6."""
    # Bins of one feature are few; this window partitions by feature.
    w = Window.partitionBy(group)
    G = F.greatest(F.sum("n_good").over(w), F.lit(1))
    B = F.greatest(F.sum("n_bad").over(w), F.lit(1))
    dg = F.col("n_good") / G
    db = F.col("n_bad") / B
    out = (counts.withColumn("dist_good", F.when(dg == 0, F.lit(1e-6)).otherwise(dg))
           .withColumn("dist_bad", F.when(db == 0, F.lit(1e-6)).otherwise(db)))
    woe = F.log(F.col("dist_good") / F.col("dist_bad"))
    return out.withColumn("woe", woe).withColumn("iv_bin", (F.col("dist_good") - F.col("dist_bad")) * woe)


def _class_counts():
    return [F.count(F.lit(1)).alias("n"), F.sum("label").cast("long").alias("n_bad"),
            F.sum(1 - F.col("label")).cast("long").alias("n_good")]


def woe_numeric(df: DataFrame, key_col: str, label_col: str, features: Sequence[str], q: int = 10,
                edges: DataFrame | None = None) -> DataFrame:
    """(feature, bin, lower, upper, n, n_bad, n_good, dist_good, dist_bad, woe, iv_bin)."""
    long = numeric_long(df, key_col, label_col, features).withColumnRenamed(label_col, "label")
    b = binned(long, edges if edges is not None else feature_edges(long, q)).where(F.col("bin").isNotNull())
    counts = b.groupBy("feature", "bin").agg(F.first("lower").alias("lower"), F.first("upper").alias("upper"),
                                             *_class_counts())
    return _woe_columns(counts).select("feature", F.col("bin").cast("int"), "lower", "upper", "n", "n_bad",
                                       "n_good", "dist_good", "dist_bad", "woe", "iv_bin")


def woe_categorical(df: DataFrame, key_col: str, label_col: str, features: Sequence[str]) -> DataFrame:
    """(feature, level, n, n_bad, n_good, dist_good, dist_bad, woe, iv_bin) per stored level."""
    long = categorical_long(df, key_col, label_col, features).withColumnRenamed(label_col, "label")
    counts = long.groupBy("feature", "level").agg(*_class_counts())
    return _woe_columns(counts).select("feature", "level", "n", "n_bad", "n_good", "dist_good", "dist_bad",
                                       "woe", "iv_bin")


def woe_tables(df: DataFrame, key_col: str, label_col: str, numeric: Sequence[str],
               categorical: Sequence[str], q: int = 8) -> tuple[DataFrame, DataFrame]:
    """(frozen bin table, frozen numeric edges).

    The bin table has feature, kind, bin_label, lower, upper, n, n_bad, woe, iv_bin; numeric
    bin labels are the bin numbers as text, categorical ones the levels.
    """
    edges = feature_edges(numeric_long(df, key_col, label_col, numeric), q)
    num = woe_numeric(df, key_col, label_col, numeric, q, edges=edges).select(
        "feature", F.lit("numeric").alias("kind"), F.col("bin").cast("string").alias("bin_label"),
        "lower", "upper", "n", "n_bad", "woe", "iv_bin")
    cat = woe_categorical(df, key_col, label_col, categorical).select(
        "feature", F.lit("categorical").alias("kind"), F.col("level").alias("bin_label"),
        F.lit(None).cast("double").alias("lower"), F.lit(None).cast("double").alias("upper"),
        "n", "n_bad", "woe", "iv_bin")
    return freeze(num.unionByName(cat), 1_000_000), edges


def iv_table(bins: DataFrame, features: dict[str, str]) -> DataFrame:
    """(feature, iv, type, strength, rank) for every feature (IV 0 without bins).

    One row per feature, so the ranking is done on the collected IVs.
    """
    spark = bins.sparkSession
    ivs = {r["feature"]: r["iv"] for r in collect_small(
        bins.groupBy("feature").agg(F.sum("iv_bin").alias("iv")), 100_000)}
    rows = [(f, float(ivs.get(f) or 0.0), t) for f, t in features.items()]
    rows.sort(key=lambda r: (-r[1], r[0]))
    ranked = [(f, iv, t, i + 1) for i, (f, iv, t) in enumerate(rows)]
    df = spark.createDataFrame(ranked, "feature string, iv double, type string, rank int")
    return df.select("feature", "iv", "type", strength_label(F.col("iv")).alias("strength"), "rank")


@dataclass
class WoeEncoder:
    """Frozen WoE lookups of the scorecard features."""

    edges: dict[str, list[float]]
    woe: dict[str, dict[str, float]]
    kinds: dict[str, str]

    @classmethod
    def from_tables(cls, bins: DataFrame, edges: DataFrame, features: list[str]) -> "WoeEncoder":
        e = {r["feature"]: list(r["edges"]) for r in collect_small(edges, 100_000)}
        w: dict[str, dict[str, float]] = {}
        kinds: dict[str, str] = {}
        for r in collect_small(bins, 1_000_000):
            if r["feature"] in features:
                w.setdefault(r["feature"], {})[r["bin_label"]] = float(r["woe"])
                kinds[r["feature"]] = r["kind"]
        return cls(e, w, kinds)

    def column(self, feature: str) -> Column:
        """WoE of ``feature`` per row; unseen, NULL and out-of-range values give 0."""
        table = self.woe.get(feature, {})
        if not table:
            return F.lit(0.0)
        lookup = F.create_map(*[x for k, v in sorted(table.items()) for x in (F.lit(k), F.lit(v))])
        if self.kinds.get(feature) == "numeric":
            edges = F.array(*[F.lit(float(x)) for x in self.edges.get(feature, [])])
            key = right_closed_bin(F.col(feature).cast("double"), edges).cast("string")
        else:
            key = F.col(feature).cast("string")
        return F.coalesce(F.try_element_at(lookup, key), F.lit(0.0))


def woe_encode(df: DataFrame, key_col: str, bins: DataFrame, edges: DataFrame,
               numeric: Sequence[str], categorical: Sequence[str]) -> DataFrame:
    """(key, feature, woe) for every feature of the bin table; unseen, NULL and out-of-range give 0.

    A projection per row: the fitted tables are small and become expressions.
    """
    features = [*numeric, *categorical]
    encoder = WoeEncoder.from_tables(bins, edges, features)
    pairs = [F.struct(F.lit(f).alias("feature"), encoder.column(f).alias("woe")) for f in features]
    return df.select(key_col, F.explode(F.array(*pairs)).alias("p")).select(key_col, "p.*")
