"""Isolation forest (Liu, Ting and Zhou, 2008) fitted and applied with Spark.

Fitting needs at most ``trees * sample_size`` rows, chosen by a seeded hash of their key. That
pool is broadcast, and tasks grow the trees from it. The forest is a few hundred thousand numbers at most,
so it is collected and broadcast, and scoring is a vectorised ``mapInPandas`` pass
with no shuffle.

A point's score is ``2 ** (-mean path length / c(sample_size))`` where a leaf of m
points adds ``c(m) = 2 (ln(m - 1) + 0.5772156649) - 2 (m - 1) / m`` (c(1) = 0,
c(2) = 1) to the depth at which the point reached it. Higher is stranger.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import collect_small

EULER_GAMMA = 0.5772156649

# Ship this module's tree code inside the tasks, so executors need only NumPy and pandas.
try:
    from pyspark import cloudpickle as _cloudpickle

    _cloudpickle.register_pickle_by_value(sys.modules[__name__])
except (ImportError, AttributeError, ValueError):
    pass

TREE_SCHEMA = T.StructType([
    T.StructField("tree", T.IntegerType()),
    T.StructField("feature", T.ArrayType(T.IntegerType())),
    T.StructField("threshold", T.ArrayType(T.DoubleType())),
    T.StructField("left", T.ArrayType(T.IntegerType())),
    T.StructField("right", T.ArrayType(T.IntegerType())),
    T.StructField("size", T.ArrayType(T.IntegerType())),
])


def average_path(m):
    """c(m): expected path length of an unsuccessful search in a binary tree of m points."""
    m = np.asarray(m, dtype=float)
    out = np.zeros_like(m)
    big = m > 2
    out[big] = 2.0 * (np.log(m[big] - 1.0) + EULER_GAMMA) - 2.0 * (m[big] - 1.0) / m[big]
    out[m == 2] = 1.0
    return out


def grow_tree(x: np.ndarray, rng: np.random.Generator, max_depth: int) -> dict:
    """One isolation tree as parallel node arrays (leaves have feature -1)."""
    feature, threshold, left, right, size = [], [], [], [], []

    def node(rows: np.ndarray, depth: int) -> int:
        idx = len(feature)
        feature.append(-1)
        threshold.append(0.0)
        left.append(-1)
        right.append(-1)
        size.append(int(len(rows)))
        if depth >= max_depth or len(rows) <= 1:
            return idx
        sub = x[rows]
        lo, hi = sub.min(axis=0), sub.max(axis=0)
        usable = np.flatnonzero(hi > lo)
        if usable.size == 0:
            return idx
        f = int(rng.choice(usable))
        t = float(rng.uniform(lo[f], hi[f]))
        go_left = sub[:, f] < t
        feature[idx] = f
        threshold[idx] = t
        left[idx] = node(rows[go_left], depth + 1)
        right[idx] = node(rows[~go_left], depth + 1)
        return idx

    node(np.arange(len(x)), 0)
    return {"feature": feature, "threshold": threshold, "left": left, "right": right, "size": size}


def path_lengths(x: np.ndarray, tree: dict, max_depth: int) -> np.ndarray:
    """Depth reached by every row plus c(size) of the leaf, for one tree (vectorised)."""
    feat = np.asarray(tree["feature"])
    thr = np.asarray(tree["threshold"])
    lft = np.asarray(tree["left"])
    rgt = np.asarray(tree["right"])
    size = np.asarray(tree["size"])
    at = np.zeros(len(x), dtype=int)
    depth = np.zeros(len(x), dtype=float)
    rows = np.arange(len(x))
    for _ in range(max_depth + 1):
        f = feat[at]
        inner = f >= 0
        if not inner.any():
            break
        go_left = x[rows[inner], f[inner]] < thr[at[inner]]
        nxt = np.where(go_left, lft[at[inner]], rgt[at[inner]])
        at[inner] = nxt
        depth[inner] += 1.0
    return depth + average_path(size[at])


def fit_forest(df: DataFrame, key_col: str, feature_cols: Sequence[str], trees: int = 200,
               sample_size: int = 256, max_depth: int = 8, seed: int = 42) -> dict:
    """Fit an isolation forest on the rows of ``df``; returns a small, picklable forest.

    The pool is the ``trees * sample_size`` rows with the smallest seeded hash of their key (all
    rows if there are fewer), so it doesn't depend on partitioning. Every tree draws
    min(sample_size, pool) distinct rows from it.
    """
    feature_cols = list(feature_cols)
    draw = F.xxhash64(F.lit(seed), F.col(key_col))
    pool = (df.select(key_col, *[F.col(c).cast("double").alias(c) for c in feature_cols])
            .orderBy(draw, key_col).limit(trees * sample_size).select(*feature_cols).toPandas().to_numpy(dtype=float))
    size = min(sample_size, len(pool))
    shared = df.sparkSession.sparkContext.broadcast(pool)

    def grow(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for t in batch["id"]:
                rng = np.random.default_rng(seed * 100_003 + int(t))
                tree = grow_tree(shared.value[rng.choice(len(shared.value), size, replace=False)], rng, max_depth)
                yield pd.DataFrame({"tree": [int(t)], **{k: [v] for k, v in tree.items()}})

    rows = collect_small(df.sparkSession.range(trees).mapInPandas(grow, TREE_SCHEMA), trees) if size else []
    forest = [{k: list(r[k]) for k in ("feature", "threshold", "left", "right", "size")}
              for r in sorted(rows, key=lambda r: r["tree"])]
    return {"trees": forest, "features": feature_cols, "sample_size": max(size, 1), "max_depth": max_depth}


def score_forest(df: DataFrame, forest: dict, key_col: str, out_col: str = "anomaly_score") -> DataFrame:
    """(key, anomaly score) for every row of ``df``; the forest is broadcast once."""
    sc = df.sparkSession.sparkContext
    shared = sc.broadcast(forest)
    cols = forest["features"]
    norm = float(average_path([forest["sample_size"]])[0]) or 1.0

    def score(batches):
        f = shared.value
        for pdf in batches:
            x = pdf[cols].to_numpy(dtype=float)
            total = np.zeros(len(x))
            for tree in f["trees"]:
                total += path_lengths(x, tree, f["max_depth"])
            mean = total / max(len(f["trees"]), 1)
            yield pd.DataFrame({key_col: pdf[key_col], out_col: np.power(2.0, -mean / norm)})

    schema = T.StructType([df.schema[key_col], T.StructField(out_col, T.DoubleType())])
    return df.select(key_col, *[F.col(c).cast("double").alias(c) for c in cols]).mapInPandas(score, schema)
