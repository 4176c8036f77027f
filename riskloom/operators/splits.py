"""Holdout splits: out-of-time by calendar months or days, and seeded stratified holdouts.

Out-of-time cutoffs are computed once and frozen as literals, so the split filter
is a plain comparison that Spark can push into the scan (and prune partitions by).
The stratified split ranks rows by a seeded hash of their key within each class,
with the distributed running total, so it never depends on row order or partitioning.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.prefix import row_ranks
from ..session import collect_small, scalar


def month_cutoff(df: DataFrame, date_col: str, months: int = 6) -> dt.date | None:
    """Latest date minus ``months`` calendar months (month ends clamp, as add_months does)."""
    return scalar(df.agg(F.add_months(F.max(date_col), -months)))


def day_cutoff(df: DataFrame, ts_col: str, days: int) -> dt.datetime | None:
    """Latest timestamp minus exactly ``days`` days, time of day kept."""
    latest = scalar(df.agg(F.max(ts_col)))
    return None if latest is None else latest - dt.timedelta(days=days)


def split_column(value: Column, cutoff) -> Column:
    """'dev' when value <= cutoff, else 'oot'."""
    return F.when(value <= F.lit(cutoff), F.lit("dev")).otherwise(F.lit("oot"))


def oot_split_months(df: DataFrame, date_col: str = "origination_date", months: int = 6) -> DataFrame:
    """Rows with ``split`` ('dev'/'oot') and the ``cutoff`` date."""
    cutoff = month_cutoff(df, date_col, months)
    return df.withColumn("split", split_column(F.col(date_col), cutoff)) \
             .withColumn("cutoff", F.lit(cutoff).cast("date"))


def oot_split_days(df: DataFrame, ts_col: str = "timestamp", days: int = 14) -> DataFrame:
    """Rows with ``split`` ('dev'/'oot') and the ``cutoff`` timestamp (zone-free)."""
    cutoff = day_cutoff(df, ts_col, days)
    return df.withColumn("split", split_column(F.col(ts_col), cutoff)) \
             .withColumn("cutoff", F.lit(cutoff).cast("timestamp_ntz"))


def oot_split_days_date(df: DataFrame, date_col: str, days: int) -> DataFrame:
    """Out-of-time split on a date column: 'oot' when the date is after max(date) - days."""
    latest = scalar(df.agg(F.max(date_col)))
    cutoff = latest - dt.timedelta(days=days)
    return df.withColumn("split", split_column(F.col(date_col), cutoff)) \
             .withColumn("cutoff", F.lit(cutoff).cast("date"))


def stratified_split(df: DataFrame, key_col: str, label_col: str, test_fraction: float = 0.2,
                     seed: int = 42, test_name: str = "test", train_name: str = "train",
                     split_col: str = "split") -> DataFrame:
    """Seeded holdout keeping class shares: exactly ceil(test_fraction * n_c) rows of each class.

    Rows are ordered within their class by a 64-bit hash of (seed, key) (ties by key), so
    the split depends only on the key set and the seed.
    """
    keyed = df.withColumn("__h", F.xxhash64(F.lit(seed), F.col(key_col)))
    ranked = row_ranks(keyed, [label_col], [("__h", True), (key_col, True)],
                       rank_col="__r", count_col="__nc")
    quota = F.ceil(F.col("__nc") * F.lit(float(test_fraction)) - F.lit(1e-9))
    return (ranked.withColumn(split_col, F.when(F.col("__r") <= quota, F.lit(test_name))
                              .otherwise(F.lit(train_name)))
            .drop("__h", "__r", "__nc"))


def class_counts(df: DataFrame, label_col: str) -> tuple[int, int]:
    """(positives, negatives) of a 0/1 label."""
    rows = collect_small(df.groupBy(label_col).count(), 1000)
    pos = sum(r["count"] for r in rows if r[label_col] == 1)
    neg = sum(r["count"] for r in rows if r[label_col] == 0)
    return pos, neg


def class_weights(df: DataFrame, label_col: str) -> DataFrame:
    """Adds ratio_weight (N / max(P, 1) for positives, 1 otherwise) and balanced_weight
    (n / (2 n_c)) from the class counts of ``df``."""
    pos, neg = class_counts(df, label_col)
    n = pos + neg
    ratio = neg / max(pos, 1)
    bal_pos = n / (2 * pos) if pos else None
    bal_neg = n / (2 * neg) if neg else None
    y = F.col(label_col)
    return (df.withColumn("ratio_weight", F.when(y == 1, F.lit(float(ratio))).otherwise(F.lit(1.0)))
            .withColumn("balanced_weight", F.when(y == 1, F.lit(bal_pos)).otherwise(F.lit(bal_neg))
                        .cast("double")))


def ceil_fraction(n: int, fraction: float) -> int:
    """ceil(fraction * n), guarded against float noise just above an integer."""
    return math.ceil(n * fraction - 1e-9)
