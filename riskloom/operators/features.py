"""Feature engineering: scaling, indicators, payment and identity features, card velocity.

All of it is projection plus, where a statistic is needed (means, levels, a
percentile), one aggregate frozen into literals. Card velocity uses range windows
over day buckets so that a card holder with a very large share of all payments
never lands in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.prefix import running_totals
from ..functions.quantiles import exact_quantiles
from ..session import collect_small, materialize
from ..sources.tables import distinct_transactions

WHITE_SPACE = " \t\n\x0b\x0c\r"
MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def clean_ownership(c: Column) -> Column:
    """home_ownership as the models see it: trimmed and upper-cased."""
    return F.upper(F.btrim(c, F.lit(WHITE_SPACE)))


def column_stats(df: DataFrame, cols: Sequence[str]) -> dict[str, tuple[float | None, float | None]]:
    """{column: (mean, population sd)} over non-NULL values, from one aggregate."""
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        aggs += [F.avg(x).alias(f"m_{c}"), F.stddev_pop(x).alias(f"s_{c}")]
    row = collect_small(df.agg(*aggs), 1)[0]
    return {c: (row[f"m_{c}"], row[f"s_{c}"]) for c in cols}


def standardized(cols: Sequence[str], stats: dict, fill_mean: bool = False) -> dict[str, Column]:
    """{column: (x - mean) / sd} with sd 0 treated as 1; NULL stays NULL unless ``fill_mean``."""
    out = {}
    for c in cols:
        mean, sd = stats[c]
        mean = 0.0 if mean is None else float(mean)
        sd = 1.0 if not sd else float(sd)
        x = F.col(c).cast("double")
        if fill_mean:
            x = F.coalesce(x, F.lit(mean))
        out[c] = (x - F.lit(mean)) / F.lit(sd)
    return out


def long_form(df: DataFrame, key_col: str, values: dict[str, Column], name_col: str = "feature",
              value_col: str = "value") -> DataFrame:
    """(key, name, value) rows from named column expressions (one output row per name)."""
    pairs = F.explode(F.array(*[F.struct(F.lit(k).alias("n"), v.cast("double").alias("v"))
                                for k, v in values.items()]))
    return (df.select(key_col, pairs.alias("__p"))
            .select(key_col, F.col("__p.n").alias(name_col), F.col("__p.v").alias(value_col)))


def category_levels(df: DataFrame, features: dict[str, Column], max_levels: int = 10_000) -> dict[str, list[str]]:
    """{feature: sorted distinct non-NULL levels} (code-point order), bounded in size."""
    pairs = F.explode(F.array(*[F.struct(F.lit(k).alias("f"), v.alias("v")) for k, v in features.items()]))
    rows = collect_small(df.select(pairs.alias("p")).select("p.f", "p.v").where(F.col("v").isNotNull())
                         .distinct(), max_levels)
    out: dict[str, list[str]] = {k: [] for k in features}
    for r in rows:
        out[r["f"]].append(r["v"])
    return {k: sorted(v) for k, v in out.items()}


def one_hot_columns(features: dict[str, Column], levels: dict[str, list[str]],
                    drop_first: bool = True) -> dict[str, Column]:
    """{feature_level: 0/1 indicator}; the first sorted level is dropped; NULL and unseen give 0."""
    out = {}
    for f, expr in features.items():
        kept = levels[f][1:] if drop_first else levels[f]
        for lvl in kept:
            out[f"{f}_{lvl}"] = F.coalesce((expr == F.lit(lvl)).cast("int"), F.lit(0))
    return out


def transaction_features(txns: DataFrame) -> DataFrame:
    """Distinct transactions with is_night, high_amount (amount above the exact p95), amount_log, p95."""
    distinct = distinct_transactions(txns)
    qs = collect_small(exact_quantiles(materialize(distinct.select("amount")), "amount", [0.95]), 1)
    p95 = qs[0]["quantile"] if qs else None
    return distinct.select(
        "*",
        (F.col("hour_of_day") < 6).cast("int").alias("is_night"),
        F.coalesce((F.col("amount") > F.lit(p95)).cast("int"), F.lit(0)).alias("high_amount"),
        F.log1p("amount").alias("amount_log"),
        F.lit(p95).cast("double").alias("p95"))


def application_features(apps: DataFrame) -> DataFrame:
    """Applications with the nine identity-risk features."""
    new_email = (F.col("email_age_days") < 30).cast("int")
    new_phone = (F.col("phone_age_days") < 60).cast("int")
    new_address = (F.col("months_at_address") < 3).cast("int")
    return apps.select(
        "*",
        new_email.alias("new_email"), new_phone.alias("new_phone"), new_address.alias("new_address"),
        (F.col("months_at_employer") < 3).cast("int").alias("new_employer"),
        (F.col("num_inquiries_6m") > 8).cast("int").alias("high_inquiries"),
        (F.col("stated_income") / F.greatest(F.col("age"), F.lit(18))).alias("income_age_ratio"),
        ((F.col("age") < 30) & (F.col("stated_income") > 150000)).cast("int").alias("young_high_income"),
        F.log1p("stated_income").alias("log_income"),
        (new_email + new_phone + new_address + (1 - F.col("ip_country_matches_address"))
         + (1 - F.col("ssn_age_consistent"))).cast("int").alias("identity_mismatch_score"))


def velocity_features(txns: DataFrame, bucket_days: int = 1) -> DataFrame:
    """Per-card history over [t - 1 h, t) and [t - 24 h, t): txn_count_1h, txn_count_24h,
    amount_sum_24h (0.0 when empty) and velocity_score = 3 * count_1h + count_24h.

    Payments of the same card at the same instant do not count each other. Each payment
    is placed in its own time bucket (as a target and a source) and in the next bucket
    (as a source only), and the range window runs per (card, bucket): a card's history is
    split by time, so no card — however active — is processed in a single task.
    Input must be distinct transactions with transaction_id, customer_id, timestamp, amount.
    """
    width = bucket_days * MICROS_PER_DAY
    t = F.unix_micros(F.col("timestamp").cast("timestamp"))
    base = txns.select("transaction_id", "customer_id", "timestamp", "amount", t.alias("__t"))
    own = F.floor(F.col("__t") / F.lit(width))
    copies = base.select("*", F.explode(F.array(
        F.struct(own.alias("b"), F.lit(True).alias("target")),
        F.struct((own + 1).alias("b"), F.lit(False).alias("target")))).alias("__c"))
    copies = copies.select("transaction_id", "customer_id", "timestamp", "amount", "__t",
                           F.col("__c.b").alias("__b"), F.col("__c.target").alias("__target"))
    w = Window.partitionBy("customer_id", "__b").orderBy("__t")
    hour = w.rangeBetween(-MICROS_PER_HOUR, -1)
    day = w.rangeBetween(-MICROS_PER_DAY, -1)
    out = copies.select(
        "transaction_id", "customer_id", "timestamp", "__target",
        F.count(F.lit(1)).over(hour).alias("txn_count_1h"),
        F.count(F.lit(1)).over(day).alias("txn_count_24h"),
        F.coalesce(F.sum("amount").over(day), F.lit(0.0)).alias("amount_sum_24h"))
    return (out.where(F.col("__target")).drop("__target")
            .withColumn("velocity_score", 3 * F.col("txn_count_1h") + F.col("txn_count_24h")))


def card_history(txns: DataFrame) -> DataFrame:
    """Each payment against all earlier payments of its card (payments at the same instant excluded).

    Payments are summed per card and instant, and running totals split busy cards over tasks. The
    instant before is found by its number in the card's order, so no card needs a window of its own.
    ``txns`` must be distinct transactions.
    """
    key = ["customer_id", "timestamp"]
    moments = materialize(txns.groupBy(*key).agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amount"),
                                                 F.sum("is_fraud").alias("fraud"), F.lit(1).alias("moment")))
    totals = materialize(running_totals(moments, ["customer_id"], [("timestamp", True)], ["n", "amount", "fraud", "moment"]))
    last = totals.select("customer_id", (F.col("cum_moment") + 1).alias("cum_moment"), F.col("timestamp").alias("last"))
    history = totals.join(last, ["customer_id", "cum_moment"], "left").select(
        *key, "last", *[(F.col(f"cum_{c}") - F.col(c)).alias(f"past_{c}") for c in ("n", "amount", "fraud")])
    first = materialize(txns.groupBy("customer_id", "merchant_id").agg(F.min("timestamp").alias("first_there")))
    some = F.col("past_n") > 0
    seconds = F.expr("timestampdiff(MICROSECOND, last, timestamp)") / 1e6
    return (txns.select("transaction_id", *key, "merchant_id", "amount").join(history, key).join(first, ["customer_id", "merchant_id"])
            .select("transaction_id", F.col("past_n").alias("prior_count"), seconds.alias("seconds_since_last"),
                    F.when(some, F.try_divide("amount", F.col("past_amount") / F.col("past_n"))).alias("amount_ratio"),
                    (F.col("timestamp") == F.col("first_there")).cast("int").alias("new_merchant"),
                    F.when(some, F.col("past_fraud") / F.col("past_n")).alias("prior_fraud_rate")))
