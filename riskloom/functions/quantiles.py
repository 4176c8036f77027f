"""Exact and approximate quantiles, and binning by quantile edges.

``exact_quantiles`` gives the linearly interpolated quantile (position ``(n - 1) * p``
between order statistics) by selection. A sketch proposes values close to the wanted order
statistics, one pass counts how many rows lie between them, and only the rows between two
neighbours of a wanted one are looked at again. So no shuffle grows with the number of
distinct values. The counts decide, not the sketch: a poor sketch costs a further pass,
never exactness.

``approx_quantiles`` trades exactness for one sketch pass (bounded rank error).
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import collect_small, freeze, materialize
from .prefix import running_totals

#: Relative rank error of the sketch that proposes where to look.
SKETCH_ACCURACY = 10_000
#: So many remaining values are counted one by one, and no more than these reach the Spark driver.
FEW_VALUES = 200_000


def _is_value(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c.cast("double"))


@dataclass
class _Stretch:
    """The values of one group strictly between ``low`` and ``high`` (None: no bound)."""

    group: tuple
    low: float | None
    high: float | None
    before: int
    size: int
    ranks: set[int]
    cuts: list[float] = field(default_factory=list)

    def split(self, sizes: dict[int, int], found: dict) -> Iterable["_Stretch"]:
        """Note the wanted ranks that fall on a cut; give the stretches between cuts that hold others.

        Place 2 i + 1 of ``sizes`` counts the rows equal to cut i, place 2 i those just below it.
        """
        before, bounds = self.before, [self.low, *self.cuts, self.high]
        for place in range(2 * len(self.cuts) + 1):
            size = sizes.get(place, 0)
            inside = {r for r in self.ranks if before <= r < before + size}
            if inside and place % 2:
                found.update({(self.group, r): self.cuts[place // 2] for r in inside})
            elif inside:
                yield _Stretch(self.group, bounds[place // 2], bounds[place // 2 + 1], before, size, inside)
            before += size


def _within(values: DataFrame, group_cols: Sequence[str], stretches: list[_Stretch]) -> DataFrame:
    """(group..., v, stretch, cuts) of the values that lie in a stretch; the stretches are few and broadcast."""
    schema = T.StructType([T.StructField("stretch", T.IntegerType()), T.StructField("low", T.DoubleType()),
                           T.StructField("high", T.DoubleType()), T.StructField("cuts", T.ArrayType(T.DoubleType())),
                           *[T.StructField(f"g{i}", values.schema[g].dataType) for i, g in enumerate(group_cols)]])
    table = values.sparkSession.createDataFrame([(i, s.low, s.high, s.cuts, *s.group) for i, s in enumerate(stretches)], schema)
    inside = (F.col("low").isNull() | (F.col("v") > F.col("low"))) & (F.col("high").isNull() | (F.col("v") < F.col("high")))
    for i, g in enumerate(group_cols):
        inside &= values[g].eqNullSafe(F.col(f"g{i}"))
    return values.join(F.broadcast(table), inside).select(*group_cols, "v", "stretch", "cuts")


def order_statistics(df: DataFrame, value_col: str, probs: Sequence[float], group_cols: Sequence[str] = (),
                     max_groups: int = 10_000) -> tuple[dict[tuple, int], dict[tuple, float]]:
    """({group: n}, {(group, rank): value}) for the ranks next to position ``(n - 1) * p``, from 0.

    Reads ``df`` three times when few values remain between the first cuts; otherwise these are
    written once and narrowed further.
    """
    values = df.where(_is_value(F.col(value_col))).select(*group_cols, F.col(value_col).cast("double").alias("v"))
    near = sorted({min(1.0, max(0.0, p + d / SKETCH_ACCURACY)) for p in probs for d in (-2, 2)})
    sketch = F.percentile_approx("v", near, SKETCH_ACCURACY).alias("cuts")
    sizes, found, stretches = {}, {}, []
    for r in collect_small(values.groupBy(*group_cols).agg(F.count("v").alias("n"), sketch), max_groups):
        group, n = tuple(r[g] for g in group_cols), r["n"]
        if n:
            sizes[group] = n
            ranks = {f((n - 1) * p) for p in probs for f in (math.floor, math.ceil)}
            stretches.append(_Stretch(group, None, None, 0, n, ranks, sorted(set(r["cuts"]))))
    while sum(s.size for s in stretches) > FEW_VALUES:
        below = F.size(F.filter("cuts", lambda c: c < F.col("v")))
        place = 2 * below + F.array_contains("cuts", F.col("v")).cast("int")
        counted: dict[int, dict[int, int]] = {}
        for r in _within(values, group_cols, stretches).groupBy("stretch", place.alias("place")).count().collect():
            counted.setdefault(r["stretch"], {})[r["place"]] = r["count"]
        stretches = [part for i, s in enumerate(stretches) for part in s.split(counted.get(i, {}), found)]
        if sum(s.size for s in stretches) > FEW_VALUES:
            values = materialize(_within(values, group_cols, stretches).select(*group_cols, "v"))
            narrower = F.percentile_approx("v", [i / 100 for i in range(101)], SKETCH_ACCURACY)
            for r in _within(values, group_cols, stretches).groupBy("stretch").agg(narrower.alias("cuts")).collect():
                stretches[r["stretch"]].cuts = sorted(set(r["cuts"]))
    if stretches:
        left = _within(values, group_cols, stretches).groupBy("stretch", "v").count()
        each: dict[int, Counter] = {}
        for r in collect_small(left, FEW_VALUES):
            each.setdefault(r["stretch"], Counter())[r["v"]] = r["count"]
        for i, s in enumerate(stretches):
            s.cuts = sorted(each[i])
            list(s.split({2 * j + 1: each[i][v] for j, v in enumerate(s.cuts)}, found))
    return sizes, found


def _interpolated(a, b, t):
    """The value at share ``t`` between a and b, computed from the nearer end as NumPy does."""
    return a if a == b else b - (b - a) * (1 - t) if t >= 0.5 else a + (b - a) * t


def exact_quantiles(df: DataFrame, value_col: str, probs: Sequence[float],
                    group_cols: Sequence[str] = (), max_groups: int = 10_000,
                    count_col: str | None = None) -> DataFrame:
    """Small relation (group..., prob, quantile, n) of linearly interpolated quantiles.

    NULL and NaN values are ignored; a group with no values has no rows. ``df`` is read several
    times, so materialize it first unless it is a plain scan. With ``count_col`` the input is
    already counted: one row per (group, value) carrying the number of occurrences.
    """
    group_cols, probs = list(group_cols), [float(p) for p in probs]
    if count_col is not None:
        return _counted_quantiles(df, value_col, probs, group_cols, max_groups, count_col)
    sizes, found = order_statistics(df, value_col, probs, group_cols, max_groups)
    rows = []
    for group, n in sizes.items():
        for p in probs:
            h = (n - 1) * p
            low, high = found[group, math.floor(h)], found[group, math.ceil(h)]
            rows.append((*group, p, _interpolated(low, high, h - math.floor(h)), n))
    schema = T.StructType([*[T.StructField(g, df.schema[g].dataType) for g in group_cols], T.StructField("prob", T.DoubleType()),
                           T.StructField("quantile", T.DoubleType()), T.StructField("n", T.LongType())])
    return df.sparkSession.createDataFrame(rows, schema)


def _counted_quantiles(df: DataFrame, value_col: str, probs: list[float], group_cols: list[str], max_groups: int,
                       count_col: str) -> DataFrame:
    """``exact_quantiles`` of counted values: the distributed running total of the counts gives each
    value's ranks, and only the values that hold a wanted one are kept."""
    counts = df.where(_is_value(F.col(value_col))).select(*group_cols, F.col(value_col).cast("double").alias("__v"),
                                                          F.col(count_col).cast("long").alias("__c"))
    ladder = running_totals(counts, group_cols, [("__v", True)], ["__c"])
    n = F.col("total___c")
    start = F.col("cum___c") - F.col("__c")
    end = F.col("cum___c") - 1

    def position(p):
        h = (n - 1) * p
        return F.struct(p.alias("p"), h.alias("h"), F.floor(h).alias("lo"), F.ceil(h).alias("hi"))

    targets = F.transform(F.array(*[F.lit(p) for p in probs]), position)
    def inside(t):
        return ((t["lo"] >= start) & (t["lo"] <= end)) | ((t["hi"] >= start) & (t["hi"] <= end))

    picked = (ladder.select(*group_cols, F.col("__v").alias("v"), n.alias("n"),
                            start.alias("__s"), end.alias("__e"),
                            F.explode(F.filter(targets, inside)).alias("t"))
              .select(*group_cols, "v", "n", "__s", "__e", "t.p", "t.h", "t.lo", "t.hi"))

    def holds(c):
        return (F.col(c) >= F.col("__s")) & (F.col(c) <= F.col("__e"))

    agg = (picked.groupBy(*group_cols, "p")
           .agg(F.max(F.when(holds("lo"), F.col("v"))).alias("a"),
                F.max(F.when(holds("hi"), F.col("v"))).alias("b"),
                F.first("h").alias("h"), F.first("lo").alias("lo"), F.first("n").alias("n")))
    t = F.col("h") - F.col("lo")
    a, b = F.col("a"), F.col("b")
    # Same interpolation as NumPy's linear method (computed from the nearer end).
    q = F.when(t >= 0.5, b - (b - a) * (1 - t)).otherwise(a + (b - a) * t)
    out = agg.select(*group_cols, F.col("p").alias("prob"), q.alias("quantile"),
                     F.col("n").cast("long").alias("n"))
    return freeze(out, max_groups * max(1, len(probs)))


def quantile_levels(q: int) -> list[float]:
    """The levels 0, 1/q, ..., 1."""
    return [i / q for i in range(q + 1)]


def quantile_edges(df: DataFrame, value_col: str, q: int, group_cols: Sequence[str] = (),
                   open_ends: bool = False, max_groups: int = 10_000,
                   count_col: str | None = None) -> DataFrame:
    """Frozen relation (group..., edges array<double>, n) of de-duplicated quantile edges.

    Edges are the interpolated quantiles at 0, 1/q, ..., 1 with repeats removed. With
    ``open_ends`` the first and last are replaced by -inf and +inf *before* removing
    repeats (the drift-monitoring convention).
    """
    group_cols = list(group_cols)
    qs = exact_quantiles(df, value_col, quantile_levels(q), group_cols, max_groups, count_col)
    rows = collect_small(qs, max_groups * (q + 1))
    by_group: dict[tuple, list] = {}
    counts: dict[tuple, int] = {}
    for r in rows:
        key = tuple(r[g] for g in group_cols)
        by_group.setdefault(key, []).append((r["prob"], r["quantile"]))
        counts[key] = r["n"]
    records = []
    for key, pairs in by_group.items():
        pairs.sort()
        values = [v for _, v in pairs]
        if open_ends:
            values = [float("-inf")] + values[1:-1] + [float("inf")]
        edges = []
        for v in values:
            if not edges or v != edges[-1]:
                edges.append(float(v))
        records.append(list(key) + [edges, int(counts[key])])
    schema = T.StructType([df.schema[g] for g in group_cols]
                          + [T.StructField("edges", T.ArrayType(T.DoubleType())),
                             T.StructField("n", T.LongType())])
    return df.sparkSession.createDataFrame(records, schema)


def right_closed_bin(x: Column, edges: Column) -> Column:
    """Bin of ``x`` for edges e0 < ... < ek with bins (e_i, e_i+1], the first holding e0.

    Equals the number of inner edges strictly below x. NULL outside [e0, ek], for NULL
    x, and when there are fewer than two edges (no bins).
    """
    k = F.size(edges)
    inner = F.slice(edges, 2, F.greatest(k - 2, F.lit(0)))
    b = F.size(F.filter(inner, lambda e: e < x))
    return (F.when(x.isNull() | F.isnan(x) | (k < 2), F.lit(None))
            .when((x < F.element_at(edges, 1)) | (x > F.element_at(edges, -1)), F.lit(None))
            .otherwise(b).cast("int"))


def left_closed_bin(x: Column, edges: Column) -> Column:
    """Bin of ``x`` for bins [e_i, e_i+1): the number of inner edges at or below x.

    Meant for open-ended edges (-inf ... +inf), where every finite value has a bin.
    """
    k = F.size(edges)
    inner = F.slice(edges, 2, F.greatest(k - 2, F.lit(0)))
    return F.size(F.filter(inner, lambda e: e <= x)).cast("int")


def approx_quantiles(df: DataFrame, value_col: str, probs: Sequence[float],
                     group_cols: Sequence[str] = (), accuracy: int = 10_000,
                     max_groups: int = 10_000) -> DataFrame:
    """Frozen relation (group..., prob, quantile) from one sketch pass.

    The rank error is at most n / accuracy (Greenwald-Khanna via ``percentile_approx``).
    """
    group_cols = list(group_cols)
    probs = [float(p) for p in probs]
    agg = F.percentile_approx(F.col(value_col).cast("double"), probs, accuracy).alias("qs")
    base = df.where(_is_value(F.col(value_col)))
    res = base.groupBy(*group_cols).agg(agg) if group_cols else base.agg(agg)
    out = (res.select(*group_cols, F.posexplode("qs").alias("i", "quantile"))
           .select(*group_cols, F.element_at(F.array(*[F.lit(p) for p in probs]), F.col("i") + 1)
                   .alias("prob"), "quantile"))
    return freeze(out, max_groups * max(1, len(probs)))
