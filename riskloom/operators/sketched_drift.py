"""Population stability from stored sketches, so that old rows are never read again.

Each period's values become one small KLL sketch per feature. Sketches of several periods can be merged into
that of all their rows. Shares between quantile edges are differences of ranks in a sketch; at the default
size a rank errs by about a quarter of a percentage point at most.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import freeze

SIZE = 2000


def sketched(rows: DataFrame, features: Sequence[str], size: int = SIZE) -> DataFrame:
    """(feature, n, sketch) of numeric columns. NULL and NaN are left out; a feature without values has no row."""
    pairs = F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features]))
    return (rows.select(pairs.alias("p")).select("p.*").where(F.col("value").isNotNull() & ~F.isnan("value"))
            .groupBy("feature").agg(F.count(F.lit(1)).alias("n"), F.kll_sketch_agg_double("value", size).alias("sketch")))


def _shares(sketches: DataFrame, edges: dict[str, list[float]]) -> Column:
    """Share of each sketch's values in the bins between its feature's ``edges``, which belong to the bin above."""
    found = F.lit(None).cast("array<double>")
    for feature, own in edges.items():
        # A sketch's rank counts the values equal to it, so ask just below.
        below = [F.lit(0.0), *[F.kll_sketch_get_rank_double(sketches["sketch"], F.lit(math.nextafter(e, -math.inf))) for e in own], F.lit(1.0)]
        found = F.when(sketches["feature"] == feature, F.array(*[b - a for a, b in zip(below, below[1:])])).otherwise(found)
    return found


def sketch_psi(sketches: DataFrame, baseline: Column, period_col: str, q: int = 10) -> DataFrame:
    """(period, feature, n, psi) of every period that isn't in the ``baseline``, against all that are.

    ``sketches`` holds the columns of ``sketched`` and the period. Bins lie between the baseline's inner
    quantiles at 1/q, 2/q, ...; zero shares count as 1e-6. Features without baseline have NULL psi.
    """
    merged = sketches.where(baseline).groupBy("feature").agg(F.kll_merge_agg_double("sketch").alias("sketch"))
    inner = F.array(*[F.kll_sketch_get_quantile_double("sketch", F.lit(i / q)) for i in range(1, q)])
    base = freeze(merged.select("feature", "sketch", inner.alias("edges")), 10_000)  # one row per feature
    edges = {r["feature"]: r["edges"] for r in base.collect()}
    expected = base.select("feature", _shares(base, edges).alias("e"))
    later = sketches.where(~baseline)
    actual = later.select(period_col, "feature", "n", _shares(later, edges).alias("a"))

    def term(expected: Column, actual: Column) -> Column:
        e, a = (F.when(x <= 0, 1e-6).otherwise(x) for x in (expected, actual))
        return (a - e) * F.log(a / e)

    psi = F.aggregate(F.zip_with("e", "a", term), F.lit(0.0), lambda total, x: total + x)
    return actual.join(F.broadcast(expected), "feature", "left").select(period_col, "feature", "n", psi.alias("psi"))
